"""Jobs that look closely at the grade classifier over the wine tables.

How well it would have done in the past, what it depends on, how sure its figures
and its own confidence are, and which grades it doubts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.functions.splits import HOLDOUT, TRAIN, keyed_side
from gradewise.operators.intervals import metric_intervals
from gradewise.operators.metrics import evaluate
from gradewise.operators.model import fit_classifier, load_model, predict, save_model
from gradewise.operators.prepare import col
from gradewise.plans.wine import FEATURES, KEY, LABEL, SEED, samples
from gradewise.session import new_path
from gradewise.sources.tables import read_table

PARALLEL_FITS = 4


def _labelled(df: DataFrame) -> DataFrame:
    return df.where(col(LABEL).isNotNull())


def _validation(spark: SparkSession, folder: str) -> DataFrame:
    return _labelled(read_table(spark, folder, "validation_samples"))


def _each(jobs: Iterable[Callable[[], DataFrame]]) -> DataFrame | None:
    """Run jobs side by side, as a fit leaves most of a cluster idle, and put their results together."""
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        results = list(pool.map(lambda job: job(), jobs))
    out = None
    for part in results:
        out = part if out is None else out.unionByName(part)
    return out


def retraining_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Per quarter: a model fitted on what had arrived before it, scored on what was measured in it.

    Samples that arrive later never reach the model of a quarter; those measured
    in the quarter that had arrived before it began are not scored.
    """
    quarter = F.date_trunc("quarter", "measured_at").cast("timestamp_ntz")
    rows = _labelled(samples(spark, folder)).select(
        *FEATURES, LABEL, quarter.alias("quarter"), F.col("received_at").cast("timestamp_ntz").alias("received_at")
    )
    rows = rows.persist(StorageLevel.DISK_ONLY)
    try:
        quarters = [r[0] for r in rows.select("quarter").distinct().orderBy("quarter").collect()]

        def replay(start) -> Callable[[], DataFrame]:
            def run() -> DataFrame:
                begun = F.lit(start).cast("timestamp_ntz")
                known, following = rows.where(F.col("received_at") < begun), rows.where((F.col("quarter") == begun) & (F.col("received_at") >= begun))
                train_rows = known.count()
                if not train_rows or following.isEmpty():
                    return spark.createDataFrame([], schema)
                got = evaluate(predict(fit_classifier(known, LABEL, FEATURES), following), LABEL, "prediction").first()
                name = f"{start.year}-Q{(start.month + 2) // 3}"
                return spark.createDataFrame([(name, train_rows, got.n, got.accuracy, got.f1)], schema)

            return run

        schema = "quarter string, train_rows long, n long, accuracy double, f1 double"
        found = _each(map(replay, quarters))
        return spark.createDataFrame([], schema) if found is None else found
    finally:
        rows.unpersist()


def importance(model: PipelineModel, validation: DataFrame, features: list[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """How far the F1 of a model falls when one measurement is missing in every row.

    One scan: each row is scored as it is and once without each measurement.
    """
    variants = F.explode(F.array(F.lit(""), *map(F.lit, features))).alias("left_out")
    rows = validation.select(*map(col, features), col(label), variants)
    rows = rows.withColumns({x: F.when(F.col("left_out") != x, col(x)) for x in features})
    metrics = {r.left_out: r for r in evaluate(predict(model, rows), label, "prediction", by=["left_out"]).collect()}
    if not metrics:
        return validation.sparkSession.createDataFrame([(x, 0, None, None, None) for x in features], _IMPORTANCE)
    full = metrics[""]
    rows = [(x, full.n, full.f1, metrics[x].f1, full.f1 - metrics[x].f1) for x in features]
    return validation.sparkSession.createDataFrame(rows, _IMPORTANCE)


_IMPORTANCE = "column_name string, n long, f1 double, f1_without double, f1_drop double"


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Per measurement, the validation F1 with it and without it."""
    return importance(fit_classifier(samples(spark, folder), LABEL, FEATURES), _validation(spark, folder))


def validation_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Validation accuracy and F1 of the model fitted on all samples, with 95% intervals."""
    model = fit_classifier(samples(spark, folder), LABEL, FEATURES)
    scored = predict(model, _validation(spark, folder)).select(KEY, LABEL, "prediction")
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return metric_intervals(scored, KEY, LABEL)
    finally:
        scored.unpersist()


def fit_correction(scored: DataFrame, label: str = LABEL) -> PipelineModel:
    """Learn from held-out predictions how often each confidence is right: never less for a higher one.

    The result turns a column ``confidence`` into ``corrected``.
    """
    right = scored.select(confidence(), (F.col("prediction") == col(label)).cast("double").alias("right"))
    as_vector = VectorAssembler(inputCols=["confidence"], outputCol="__gw_confidence")
    monotone = IsotonicRegression(featuresCol="__gw_confidence", labelCol="right", predictionCol="corrected")
    tidy = SQLTransformer(statement="SELECT * EXCEPT (__gw_confidence) FROM __THIS__")
    return Pipeline(stages=[as_vector, monotone, tidy]).fit(right)


def confidence() -> Column:
    """The probability of the predicted grade."""
    return F.array_max("probability").alias("confidence")


def calibration_error(rows: DataFrame, by: str = "stage", bins: int = 10) -> DataFrame:
    """Per group: rows, accuracy, mean confidence and how far both differ, averaged over bins of confidence."""
    place = F.least(F.floor(F.col("confidence") * bins), F.lit(bins - 1))
    counts = rows.groupBy(by, place.alias("bin")).agg(F.count(F.lit(1)).alias("n"), F.sum("right").alias("hits"), F.sum("confidence").alias("total"))
    n = F.sum("n")
    return counts.groupBy(by).agg(
        n.alias("n"), (F.sum("hits") / n).alias("accuracy"), (F.sum("total") / n).alias("mean_confidence"),
        (F.sum(F.abs(F.col("hits") - F.col("total"))) / n).alias("calibration_error"),
    )


def confidence_calibration(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """How far confidence and hit rate differ on the validation samples, before and after a correction.

    Model and correction are saved side by side, as ``model`` and ``correction``
    in ``model_path``, and used as loaded from there.
    """
    path, side = model_path or new_path(spark, "calibrated-model"), keyed_side(KEY, SEED)
    labelled = _labelled(samples(spark, folder))
    save_model(fit_classifier(labelled.where(side == TRAIN), LABEL, FEATURES), f"{path}/model")
    model = load_model(f"{path}/model")
    save_model(fit_correction(predict(model, labelled.where(side == HOLDOUT))), f"{path}/correction")
    scored = predict(model, _validation(spark, folder))
    scored = load_model(f"{path}/correction").transform(scored.select(confidence(), (F.col("prediction") == col(LABEL)).cast("int").alias("right")))
    stages = F.inline(F.array(*(F.struct(F.lit(s).alias("stage"), F.col(c).alias("confidence")) for s, c in (("raw", "confidence"), ("corrected", "corrected")))))
    return calibration_error(scored.select("right", stages))


def doubtful_grades(spark: SparkSession, folder: str, folds: int = 5, least: float = 0.05) -> DataFrame:
    """Samples whose grade is improbable to a model that never saw them, with the tasting panel's view.

    Copies of a sample share a fold, and each fold is judged by the model fitted
    on the others.
    """
    fold = F.conv(F.substring(F.md5(F.concat(F.lit(f"{SEED}:"), F.col(KEY).cast("string"))), 1, 8), 16, 10).cast("long") % folds
    rows = _labelled(samples(spark, folder)).select(KEY, *FEATURES, LABEL, fold.alias("fold")).persist(StorageLevel.DISK_ONLY)
    found = new_path(spark, "doubtful-grades")
    try:

        def judge(number: int) -> Callable[[], DataFrame]:
            def run() -> DataFrame:
                own, others = rows.where(F.col("fold") == number), rows.where(F.col("fold") != number)
                if own.isEmpty() or others.isEmpty():
                    return spark.createDataFrame([], f"{KEY} long, {LABEL} int, probability double, predicted int")
                scored = predict(fit_classifier(others, LABEL, FEATURES), own.dropDuplicates([KEY]))
                given = F.coalesce(F.get("probability", F.col(LABEL)), F.lit(0.0))
                judged = scored.select(KEY, LABEL, given.alias("probability"), F.col("prediction").alias("predicted"))
                return judged.where(F.col("probability") < least)

            return run

        _each(map(judge, range(folds))).write.parquet(found)
    finally:
        rows.unpersist()
    panel = read_table(spark, folder, "panel_grades").dropDuplicates().where("grade is not null")
    views = panel.groupBy(KEY).agg(F.count(F.lit(1)).alias("panel_n"), F.avg("grade").alias("panel_mean"))
    out = spark.read.parquet(found).join(views, KEY, "left")
    return out.withColumn("panel_n", F.coalesce("panel_n", F.lit(0))).select(KEY, LABEL, "probability", "predicted", "panel_n", "panel_mean")
