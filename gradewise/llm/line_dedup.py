"""Removal of boilerplate lines that spread over many sites.

A line's spread is the number of distinct sites that carry it.  It is estimated
for all lines at once by HyperLogLog sketches, which merge before and after the
shuffle, so a line on every page costs no more than a rare one.  Only lines whose
estimate is near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.llm.stored import stored


def boilerplate_lines(lines: DataFrame, min_sites: int, margin: float = 0.2) -> DataFrame:
    """Lines carried by ``min_sites`` sites or more, from rows ``(line, site, place)``.

    Returns ``(line, first)``, with the smallest ``place`` where the line stands.
    Estimates within ``margin`` of the threshold are replaced by exact counts.
    Rows without site add nothing to a line's spread.
    """
    spread = stored(
        lines.groupBy("line")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site")).alias("sites"), F.min("place").alias("first"))
        .where(F.col("sites") >= min_sites * (1 - margin)),
        "spread",
    )
    sure = F.col("sites") > min_sites * (1 + margin)
    near = spread.where(~sure)
    exact = (
        lines.join(near.select("line"), "line", "left_semi")
        .groupBy("line")
        .agg(F.count_distinct("site").alias("exact"))
        .where(F.col("exact") >= min_sites)
    )
    return spread.where(sure).select("line", "first").unionByName(near.join(exact, "line").select("line", "first"))


def drop_boilerplate(
    docs: DataFrame,
    min_sites: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
) -> DataFrame:
    """Remove lines that stand on ``min_sites`` sites or more, but keep each one's first occurrence.

    Lines are compared without outer white space, and blank lines are left
    alone.  The first occurrence is the one in the smallest id, so a document
    copied to many sites survives once.  Returns
    ``docs`` with the remaining text and the columns ``n_lines`` and
    ``n_removed`` (columns of these names are replaced).  A null text stays null
    with 0 lines.  Repeated rows keep the same lines.
    """
    text, key = F.col(text_col), F.xxhash64(text_col)
    pieces = F.split(text, "\n")
    lines = (
        docs.select(F.col(id_col).alias("id"), key.alias("key"), F.col(site_col).alias("site"), F.posexplode(pieces))
        .where(F.col("col").rlike(r"[^\x20\x09-\x0D]"))
        .select("id", "key", "site", "pos", F.xxhash64(F.btrim("col", F.lit(" \t\n\v\f\r"))).alias("line"))
        .withColumn("place", F.struct("id", "key", "pos"))
    )
    common = stored(boilerplate_lines(lines.select("line", "site", "place"), min_sites), "boilerplate")
    removed = (
        lines.join(common, "line")
        .where(~F.col("place").eqNullSafe(F.col("first")))
        .groupBy("id", "key")
        .agg(F.collect_set("pos").alias("#removed"))
        .select(F.col("id").alias("#id"), F.col("key").alias("#key"), "#removed")
    )
    n_removed = F.greatest(F.size("#removed"), F.lit(0))
    kept = F.array_except(F.sequence(F.lit(0), F.size("#lines") - 1), F.col("#removed"))
    shorter = F.array_join(F.transform(kept, lambda i: F.get("#lines", i)), "\n")
    return (
        docs.withColumn("#text", key)
        .join(removed, F.col(id_col).eqNullSafe(F.col("#id")) & (F.col("#text") == F.col("#key")), "left")
        .withColumn("#lines", pieces)
        .withColumns(
            {
                text_col: F.when(n_removed > 0, shorter).otherwise(text),
                "n_lines": F.greatest(F.size("#lines"), F.lit(0)),
                "n_removed": n_removed,
            }
        )
        .drop("#text", "#id", "#key", "#removed", "#lines")
    )
