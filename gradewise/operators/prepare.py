"""Preparation operators: header cleaning, label checks, casting, filling, assembly, splits."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradewise.functions.splits import HOLDOUT, TRAIN, keyed_side, random_side
from gradewise.functions.text import clean_name
from gradewise.session import new_path

_DRAWN = "__gw_drawn"
DEFAULT_LABEL = "quality"

# Types a feature may have: each has a well-defined conversion to double.
_CASTABLE = (T.NumericType, T.BooleanType, T.StringType, T.TimestampType)


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quote(name))


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column by trimming outer spaces/tabs and then deleting ``"``, ``'`` and ``;``.

    Case, inner spaces, order and values are kept.  Empty names and names
    that collide ignoring case are rejected, because later steps address
    columns by name.
    """
    names = [clean_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, name in zip(df.columns, names):
        if name == "":
            raise ValueError(f"header {raw!r} is empty after cleaning")
        folded = name.lower()
        if folded in seen:
            raise ValueError(f"headers {seen[folded]!r} and {raw!r} collide after cleaning as {name!r}")
        seen[folded] = raw
    return df.toDF(*names)


def require_label(df: DataFrame, label: str = DEFAULT_LABEL) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` when the label column is absent (case-sensitive)."""
    if label not in df.columns:
        raise ValueError(f"the label column {label!r} is missing; found {df.columns}")
    return df


def feature_columns(df: DataFrame, label: str = DEFAULT_LABEL, exclude: Iterable[str] = ()) -> list[str]:
    """All columns but the label and any excluded row keys, in table order."""
    skip = {label, *exclude}
    return [c for c in df.columns if c not in skip]


def check_castable(df: DataFrame, cols: Sequence[str]) -> None:
    """Raise naming every column whose type cannot be converted to double."""
    types = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in cols if c not in types]
    if missing:
        raise ValueError(f"feature columns not found: {missing}")
    bad = [c for c in cols if not isinstance(types[c], _CASTABLE)]
    if bad:
        raise TypeError(f"feature columns cannot be converted to double: {bad}")


def double_value(df: DataFrame, name: str) -> Column:
    """The column as a double; unparsable strings become null instead of failing."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.DoubleType):
        return col(name)
    if isinstance(dtype, T.StringType):
        return F.trim(col(name)).try_cast("double")
    return col(name).try_cast("double")


def cast_features(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Convert each feature column to double in one projection; the label is left alone."""
    check_castable(df, cols)
    return df.withColumns({c: double_value(df, c) for c in cols})


def missing(c: Column) -> Column:
    """True for null or NaN."""
    return c.isNull() | F.isnan(c)


def present_mean(c: Column) -> Column:
    """Mean over values that are neither null nor NaN (null when none are present)."""
    return F.avg(F.when(~F.isnan(c), c))


def fill_means(df: DataFrame, cols: Sequence[str]) -> dict[str, float]:
    """Learn each column's mean over present values in one aggregate (one row reaches the driver)."""
    if not cols:
        return {}
    row = df.agg(*[present_mean(col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    means = {c: row[f"m{i}"] for i, c in enumerate(cols)}
    empty = [c for c, m in means.items() if m is None]
    if empty:
        raise ValueError(f"no present value to fill with in column(s) {empty}")
    return means


def apply_fill(df: DataFrame, means: dict[str, float]) -> DataFrame:
    """Replace null and NaN with the given fill; present values and other columns stay.

    Each column keeps its type, so an integer column receives the fill
    truncated toward zero.
    """
    out = {}
    for c, m in means.items():
        dtype = df.schema[c].dataType
        value = F.when(missing(col(c).cast("double")), F.lit(m)).otherwise(col(c).cast("double"))
        out[c] = value if isinstance(dtype, T.DoubleType) else value.cast(dtype)
    return df.withColumns(out)


def impute_mean(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Fill null and NaN with each column's mean over the whole table, keeping column types."""
    cols = list(cols) if cols is not None else [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    return apply_fill(df, fill_means(df, cols))


def imputer(cols: Sequence[str], outputs: Sequence[str] | None = None) -> Imputer:
    """MLlib mean imputer treating both null and NaN as missing."""
    return Imputer(strategy="mean", inputCols=list(cols), outputCols=list(outputs or cols))


def assemble_features(df: DataFrame, cols: Sequence[str], output: str = "features") -> DataFrame:
    """Append one vector column packing ``cols`` in order; a null or NaN input is an error."""
    if output in df.columns:
        raise ValueError(f"column {output!r} already exists")
    return VectorAssembler(inputCols=list(cols), outputCol=output, handleInvalid="error").transform(df)


def features_array(c: str | Column) -> Column:
    """Flatten a vector column (dense or sparse) to ``array<double>``."""
    return vector_to_array(F.col(c) if isinstance(c, str) else c, dtype="float64")


def with_side(df: DataFrame, key: str | None = None, seed: int = 42, train_fraction: float = 0.7, name: str = "side") -> DataFrame:
    """Append a train/holdout column: keyed by an md5 of ``key`` when given, else random per row."""
    side = keyed_side(key, seed, train_fraction) if key else random_side(seed, train_fraction)
    return df.withColumn(name, side)


def drawn_sides(df: DataFrame, fraction: float, seed: int = 42) -> list[DataFrame]:
    """Draw each row's side once, at random, and return both sides.

    The rows are written with their side to the shared checkpoint folder.  Both
    results read that copy, so no later job can draw again and move a row.
    """
    spark, path = df.sparkSession, new_path(df.sparkSession, "drawn-sides")
    drawn = df.withColumn(_DRAWN, F.rand(seed) < fraction)
    drawn.write.parquet(path)
    kept = spark.read.schema(drawn.schema).parquet(path)
    return [kept.filter(side).drop(_DRAWN) for side in (F.col(_DRAWN), ~F.col(_DRAWN))]


def whole_number(c: str) -> Column:
    """A label as a whole number; null where it is anything else, such as ``NA`` or 5.9."""
    value = col(c).try_cast("double")
    return F.when(value == F.floor(value), value.try_cast("int"))


def split(
    df: DataFrame,
    weights: tuple[float, float] = (0.7, 0.3),
    seed: int = 42,
    key: str | None = None,
) -> list[DataFrame]:
    """Split rows into train and holdout DataFrames.

    With ``key`` the side comes from a hash of the key, which is repeatable
    and independent of partitioning.  Without it see :func:`drawn_sides`.
    """
    total = float(sum(weights))
    fraction = weights[0] / total
    if key is None:
        return drawn_sides(df, fraction, seed)
    side = keyed_side(key, seed, fraction)
    return [df.filter(side == TRAIN), df.filter(side == HOLDOUT)]
