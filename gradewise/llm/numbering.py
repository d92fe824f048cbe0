"""Consecutive row numbers in the order of some columns, without gathering rows in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradewise.llm.stored import stored

_IN_PARTITION = (1 << 33) - 1


def numbered(df: DataFrame, by: Sequence[str], number: str = "#number") -> DataFrame:
    """Number all rows from 0 in the order of ``by`` (nulls first), in a column ``number``.

    Rows are dealt out by ranges, sorted and written once; where a range begins
    follows from a running sum over the ranges.  The written numbers don't change
    when a task runs again, even if rows are equal in ``by``.
    """
    place = "#place"
    ordered = df.repartitionByRange(*by).sortWithinPartitions(*by).withColumn(place, F.monotonically_increasing_id())
    ordered = stored(ordered, "numbered")
    part = F.shiftright(place, 33)
    parts = ordered.groupBy(part.alias("#part")).agg(F.count(F.lit(1)).alias("#rows"))  # one row for each range
    before = Window.orderBy("#part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("#part", F.coalesce(F.sum("#rows").over(before), F.lit(0)).alias("#before"))
    joined = ordered.withColumn("#part", part).join(F.broadcast(parts), "#part")
    return joined.withColumn(number, F.col("#before") + F.col(place).bitwiseAND(_IN_PARTITION)).drop("#part", "#before", place)
