"""Mixing sources to target weights by capped water-filling.

Every source asks for words in proportion to its weight.  Sources that would
repeat their documents too often are clamped, and what they leave is shared by
the others in proportion to their weights until no source is above its cap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradewise.llm.stored import stored

_STRATA = 4096


def word_count(text: str | Column) -> Column:
    """Words of a text: runs of characters other than space and the control characters 9 to 13 (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, total: Column) -> DataFrame:
    """Add ``target`` to ``sources(source, cap, weight)``: shares of ``total`` by weight, none above its cap.

    In the order in which sources reach their caps, each one is clamped if the
    words left by those before it would lift it over its cap; the first that
    stays below sets the level for all after it.  One row per source, in one task.
    """
    order = [F.col("cap") / F.col("weight"), F.col("source")]
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sum_before = lambda name: F.coalesce(F.sum(name).over(before), F.lit(0.0))
    level = (total - sum_before("cap")) / (F.sum("weight").over(whole) - sum_before("weight"))
    return (
        sources.withColumn("level", level)
        .withColumn("open", F.when(F.col("level") < F.col("cap") / F.col("weight"), F.col("level")))
        .withColumn("common", F.first("open", ignorenulls=True).over(whole))
        .withColumn("target", F.greatest(F.lit(0.0), F.least("cap", F.coalesce(F.col("common") * F.col("weight"), "cap"))))
        .drop("level", "open", "common")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.5,
    max_epochs: float = 2.0,
    min_epochs: float = 0.0,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Decide how often each document is used so that sources reach their target words.

    ``weights`` holds ``source`` and a positive ``weight``; a source without one
    is not used beyond ``min_epochs``.  The mix has ``share`` times the words of
    all documents; no source is used more than ``max_epochs`` times, nor less
    than ``min_epochs``.

    Returns one row per row of ``docs``: id, ``source``, ``size`` (words),
    ``source_size``, ``target`` (words of its source), ``copies`` (whole uses),
    ``part`` (share of one more use, from 0 to 1) and ``taken`` (words).  Which
    documents are used once more depends on a seeded hash of the id: whole
    classes of the hash are taken until the target is reached, and documents of
    the last class are used in part.  A null source is a source of its own; null
    and empty texts have size 0.
    """
    sized = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            word_count(text_col).alias("size"),
            F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(_STRATA)).alias("stratum"),
        ),
        "sizes",
    )
    strata = stored(sized.groupBy("source", "stratum").agg(F.sum("size").alias("stratum_size")), "strata")
    sources = (
        strata.groupBy("source")
        .agg(F.sum("stratum_size").alias("source_size"))
        .join(weights.select(F.col("source").alias("#source"), "weight"), F.expr("source <=> `#source`"), "left")
        .drop("#source")
    )
    whole = F.sum("source_size").over(Window.partitionBy())
    sources = stored(sources.withColumn("words", (share - min_epochs) * whole), "sources")
    cap = ((max_epochs - min_epochs) * F.col("source_size")).alias("cap")
    filled = water_fill(
        sources.where("weight > 0").select("source", F.col("weight").cast("double").alias("weight"), cap, "words"), F.col("words")
    ).select(F.col("source").alias("#source"), F.col("target").alias("filled"))
    plan = (
        sources.join(filled, F.expr("source <=> `#source`"), "left")
        .withColumn("target", F.coalesce("filled", F.lit(0.0)) + min_epochs * F.col("source_size"))
        .withColumn("copies", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .select(F.col("source").alias("#source"), "source_size", "target", "copies")
    )
    before = Window.partitionBy("source").orderBy("stratum").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("target") - F.col("copies") * F.col("source_size") - F.coalesce(F.sum("stratum_size").over(before), F.lit(0))
    part = F.when(F.col("stratum_size") > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), left / F.col("stratum_size"))))
    plan = strata.join(plan, F.expr("source <=> `#source`")).select(
        F.col("source").alias("#source"), F.col("stratum").alias("#stratum"), "source_size", "target", "copies",
        F.coalesce(part, F.lit(0.0)).alias("part"),
    )
    taken = F.col("size") * F.col("copies") + F.round(F.col("size") * F.col("part")).cast("long")
    return sized.join(plan, F.expr("source <=> `#source` and stratum = `#stratum`")).select(
        F.col("id").alias(id_col), "source", "size", "source_size", "target", "copies", "part", taken.alias("taken")
    )
