"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.llm.stored import stored


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links(a, b)`` with the smallest node it reaches.

    Returns ``(node, component)`` for the nodes that have a link to another
    node.  Each pass hooks neighbours to the smallest neighbour, first upwards
    and then downwards, until every component is a star; the number of passes
    grows with the logarithm of the longest chain.  Minima are pre-aggregated,
    so a node with very many links costs no more than its links do, and every
    pass is written to shared storage.
    """
    link = F.array_sort(F.array("a", "b"))
    links = stored(links.where("a != b").select(link[1].alias("a"), link[0].alias("b")).distinct(), "links")
    seen = _checksum(links)
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        upward = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = upward.groupBy("a").agg(F.min("b").alias("m"))
        downward = upward.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(downward.unionAll(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        now = _checksum(links)
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        roots.select("node", F.col("node").alias("component"))
    )
