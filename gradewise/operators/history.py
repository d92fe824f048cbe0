"""Running aggregates of what was known at a time, for keys that may hold much of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradewise.operators.prepare import col


def known_before(
    df: DataFrame, key: str, entity: str, value: str, known_at: str, asked_at: str, count_name: str, mean_name: str, unit: str = "hour"
) -> DataFrame:
    """For each ``key``: count and mean of ``value`` over the other rows of its ``entity`` known before it asks.

    A row's value counts for others from ``known_at`` on, and the row asks at
    ``asked_at``, where only strictly earlier values count.  ``df`` has one row for
    each key.  Without earlier values the count is 0 and the mean null.

    Values are summed up by entity and ``unit`` of time first.  Whole earlier units
    come from a running sum over these few sums; only rows of one entity and one
    unit are put in order together, so a large entity is spread over many tasks.
    """
    entity_, value_ = col(entity).alias("entity"), col(value).cast("double")
    known, asked = (F.date_trunc(unit, col(x)).alias("unit") for x in (known_at, asked_at))
    has = value_.isNotNull()
    counts = df.where(has).select(entity_, known, col(known_at).alias("at"), value_.alias("value"), F.lit(1).alias("one"), F.lit(None).alias("key"))
    asks = df.select(entity_, asked, col(asked_at).alias("at"), F.lit(0.0).alias("value"), F.lit(0).alias("one"), col(key).alias("key"))

    def before(total: str, order: list[Column], *by: str) -> Column:
        window = Window.partitionBy(*by).orderBy(*order)
        return F.coalesce(F.sum(total).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    events = counts.unionByName(asks)
    units = events.groupBy("entity", "unit").agg(F.sum("value").alias("value"), F.sum("one").alias("one"))
    earlier = units.select("entity", "unit", *(before(x, [F.col("unit")], "entity").alias(f"earlier_{x}") for x in ("value", "one")))
    order = [F.col("at"), F.col("one")]  # at the same time, those who ask come first
    within = events.select("*", *(before(x, order, "entity", "unit").alias(f"within_{x}") for x in ("value", "one"))).where("one = 0")
    joined = within.join(earlier, (within.entity.eqNullSafe(earlier.entity)) & (within.unit == earlier.unit))
    sums = joined.select(
        F.col("key").alias(key),
        (F.col("earlier_one") + F.col("within_one")).alias("#n"),
        (F.col("earlier_value") + F.col("within_value")).alias("#total"),
    )
    own = has & (col(known_at) < col(asked_at))  # a row is no part of its own past
    joined = df.select(col(key), entity_.alias(entity), own.cast("int").alias("#own"), F.coalesce(value_, F.lit(0.0)).alias("#value")).join(sums, key)
    n = F.col("#n") - F.col("#own")
    mean = F.when(n > 0, (F.col("#total") - F.col("#own") * F.col("#value")) / n)
    return joined.select(key, entity, n.cast("long").alias(count_name), mean.alias(mean_name))
