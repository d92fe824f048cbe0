"""Classification metrics from grouped counts: accuracy and support-weighted F1.

For a class ``k`` let ``support`` count rows labelled ``k``, ``predicted``
count rows predicted ``k`` and ``tp`` count rows that are both.  Then

    accuracy = sum_k tp_k / n
    f1       = sum_k support_k * 2 * tp_k / (support_k + predicted_k) / n

which is MLlib's weighted F1.  A class that is only predicted has weight 0.

Every metric is computed from per-class counts that Spark aggregates
map-side first, so a group holding most of the rows (one taster, one file)
never concentrates its raw rows in a single task: only a handful of partial
counts per partition are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewise.operators.prepare import col, whole_number


def _pairs(df: DataFrame, label: str, prediction: str, by: Sequence[str]) -> DataFrame:
    keep = [col(c) for c in by]
    return df.select(*keep, whole_number(label).alias("__label"), col(prediction).cast("int").alias("__pred")).filter(
        F.col("__label").isNotNull() & F.col("__pred").isNotNull()
    )


def confusion_counts(
    df: DataFrame, label: str = "quality", prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Rows per ``(label, prediction)`` combination that occurs."""
    pairs = _pairs(df, label, prediction, by)
    return pairs.groupBy(*by, F.col("__label").alias("label"), F.col("__pred").alias("prediction")).agg(
        F.count(F.lit(1)).alias("n")
    )


def class_scores(
    df: DataFrame, label: str = "quality", prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Per grade occurring as a label or prediction: ``support``, ``predicted``, ``tp`` and ``f1``.

    Each pair contributes one row for its label and, when different, one
    for its prediction; a single grouped aggregate then yields all counts.
    """
    pairs = _pairs(df, label, prediction, by)
    same = F.col("__label") == F.col("__pred")
    sides = F.when(
        same,
        F.array(F.struct(F.col("__label").alias("grade"), F.lit(1).alias("s"), F.lit(1).alias("p"), F.lit(1).alias("t"))),
    ).otherwise(
        F.array(
            F.struct(F.col("__label").alias("grade"), F.lit(1).alias("s"), F.lit(0).alias("p"), F.lit(0).alias("t")),
            F.struct(F.col("__pred").alias("grade"), F.lit(0).alias("s"), F.lit(1).alias("p"), F.lit(0).alias("t")),
        )
    )
    exploded = pairs.select(*by, F.inline(sides))
    counts = exploded.groupBy(*by, "grade").agg(
        F.sum("s").cast("bigint").alias("support"),
        F.sum("p").cast("bigint").alias("predicted"),
        F.sum("t").cast("bigint").alias("tp"),
    )
    return counts.withColumn("f1", _class_f1(F.col("support"), F.col("predicted"), F.col("tp")))


def _class_f1(support: Column, predicted: Column, tp: Column) -> Column:
    return F.lit(2.0) * tp / (support + predicted)


def evaluate(
    df: DataFrame, label: str = "quality", prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """``n``, ``accuracy`` and weighted ``f1`` overall, or per group of ``by`` columns.

    Without groups the result is always one row; on empty input ``n`` is 0
    and both metrics are null.
    """
    scores = class_scores(df, label, prediction, by)
    agg = scores.groupBy(*by).agg(
        F.coalesce(F.sum("support"), F.lit(0)).cast("bigint").alias("n"),
        F.sum("tp").alias("__tp"),
        F.sum(F.col("support") * F.col("f1")).alias("__wf1"),
    )
    n = F.col("n").cast("double")
    return agg.select(
        *by,
        "n",
        F.try_divide(F.col("__tp").cast("double"), n).alias("accuracy"),
        F.try_divide(F.col("__wf1"), n).alias("f1"),
    )


def majority_scores(df: DataFrame, label: str = "quality", side: str = "side") -> DataFrame:
    """Metrics of always predicting the most common training grade (smaller grade on a tie).

    ``df`` carries a ``side`` column with values 'train' and 'holdout'.  With
    ``s`` the share of labelled holdout rows carrying the majority grade,
    accuracy is ``s`` and weighted F1 is ``s * 2s / (s + 1)``.  Only the
    per-side grade counts (a few rows) are combined after the first
    aggregate.
    """
    y = col(label).cast("int")
    counts = (
        df.filter(y.isNotNull())
        .groupBy(col(side).alias("side"), y.alias("grade"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    is_train = F.col("side") == F.lit("train")
    is_hold = F.col("side") == F.lit("holdout")
    summary = counts.agg(
        F.min_by(F.when(is_train, F.col("grade")), F.when(is_train, F.struct(-F.col("c"), F.col("grade")))).alias("mg"),
        F.coalesce(F.sum(F.when(is_hold, F.col("c"))), F.lit(0)).alias("n"),
        F.map_from_entries(F.collect_list(F.when(is_hold, F.struct(F.col("grade"), F.col("c"))))).alias("hold"),
    )
    hits = F.coalesce(F.try_element_at(F.col("hold"), F.col("mg")), F.lit(0))
    s = F.try_divide(hits.cast("double"), F.col("n").cast("double"))
    return summary.select(
        F.col("mg").cast("int").alias("majority_grade"),
        F.col("n").cast("bigint").alias("n"),
        s.alias("accuracy"),
        (s * F.lit(2.0) * s / (s + F.lit(1.0))).alias("f1"),
    )
