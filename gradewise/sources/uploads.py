"""Parser for uploaded delimited files held as a table of lines.

Uploads arrive as two tables: a catalogue ``files(file_id, uri, role, ...)``
and their text ``lines(file_id, line_no, line)``, one row per physical line
with line 1 the header.  Parsing stays a set of column expressions over
those rows:

* a header is split on the separator and each name cleaned (trim spaces
  and tabs, then delete ``"``, ``'`` and ``;``);
* a data line is split the same way and its fields map to header names by
  position: absent trailing fields are null and extra ones are dropped.

Data lines meet their file's header through :func:`lookup_join`, which
broadcasts the headers when few enough and otherwise salts the join, so a
bulk file holding a large share of all lines never lands in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewise.functions.text import (
    NUMBER_PATTERN,
    WHOLE_PATTERN,
    clean_header_name,
    number_value,
    split_fields,
    whole_value,
)
from gradewise.operators.joins import lookup_join

LABEL = "quality"
LABELLED_ROLES = ("training", "validation")
# The header names a wine upload must carry besides the label, in their usual order.
EXPECTED_FEATURES = (
    "fixed acidity",
    "volatile acidity",
    "citric acid",
    "residual sugar",
    "chlorides",
    "free sulfur dioxide",
    "total sulfur dioxide",
    "density",
    "pH",
    "sulphates",
    "alcohol",
)


def headers(lines: DataFrame, sep: str = ";") -> DataFrame:
    """One row per file: ``file_id``, ``raw_names`` and cleaned ``names`` (arrays in header order)."""
    raw = split_fields(F.col("line"), sep)
    return (
        lines.filter(F.col("line_no") == 1)
        .select("file_id", raw.alias("raw_names"))
        .withColumn("names", F.transform("raw_names", clean_header_name))
    )


def header_names(lines: DataFrame, sep: str = ";") -> DataFrame:
    """One row per file and header position with the raw and cleaned name and any problem.

    ``problem`` is 'empty' for an empty cleaned name and 'duplicate' when
    the name equals, ignoring case, one at a smaller position.
    """
    entries = F.transform(
        "raw_names",
        lambda raw, i: F.struct(
            (i + 1).alias("position"),
            raw.alias("raw_name"),
            F.element_at("names", i + 1).alias("clean_name"),
            # Earlier names equal ignoring case; headers are one line, so the scan stays short.
            F.exists(F.slice("names", 1, i), lambda prev: F.lower(prev) == F.lower(F.element_at("names", i + 1))).alias(
                "seen"
            ),
        ),
    )
    exploded = headers(lines, sep).select("file_id", F.inline(entries))
    problem = F.when(F.col("clean_name") == "", F.lit("empty")).when(F.col("seen"), F.lit("duplicate"))
    return exploded.select("file_id", "position", "raw_name", "clean_name", problem.alias("problem"))


def has_name(names: Column | str, name: str) -> Column:
    return F.array_contains(names, F.lit(name))


def label_presence(files: DataFrame, lines: DataFrame, label: str = LABEL, sep: str = ";") -> DataFrame:
    """Per catalogued file: ``file_id``, ``role`` and ``has_label`` (an exact, case-sensitive match)."""
    hdr = headers(lines, sep)
    joined = files.select("file_id", "role").join(hdr, "file_id", "left")
    return joined.select("file_id", "role", F.coalesce(has_name("names", label), F.lit(False)).alias("has_label"))


def require_labels(presence: DataFrame, label: str = LABEL, roles: Sequence[str] = LABELLED_ROLES) -> DataFrame:
    """Raise naming the label when a labelled-role file lacks it; otherwise return ``presence``."""
    bad = presence.filter(F.col("role").isin(*roles) & ~F.col("has_label")).select("file_id")
    ids = [str(r.file_id) for r in bad.toLocalIterator()]
    if ids:
        raise ValueError(f"the label column {label!r} is missing from {len(ids)} labelled upload(s): {', '.join(ids)}")
    return presence


def feature_lists(lines: DataFrame, label: str = LABEL, exclude: Iterable[str] = (), sep: str = ";") -> DataFrame:
    """Per file: ``features``, every cleaned header name except the label and excluded keys, in order."""
    skip = [label, *exclude]
    keep = F.filter("names", lambda n: ~n.isin(*skip))
    return headers(lines, sep).select("file_id", keep.alias("features"))


def rejection_reason(names: Column, role: Column, label: str = LABEL, expected: Sequence[str] = EXPECTED_FEATURES) -> Column:
    """The first reason a file cannot be used, or null when it is accepted.

    ``bad_header``: an empty name, or two equal ignoring case.
    ``missing_label``: a labelled role without an exact label name.
    ``unexpected_columns``: names besides the label differ from the expected
    set, or a scoring file carries the label.
    """
    lowered = F.transform(names, F.lower)
    bad_header = F.exists(names, lambda n: n == "") | (F.size(F.array_distinct(lowered)) < F.size(names))
    labelled_role = role.isin(*LABELLED_ROLES)
    missing_label = labelled_role & ~F.array_contains(names, F.lit(label))
    others = F.array_sort(F.filter(names, lambda n: n != label))
    wanted = F.array_sort(F.array(*[F.lit(x) for x in expected]))
    unexpected = (others != wanted) | (~labelled_role & F.array_contains(names, F.lit(label)))
    return (
        F.when(bad_header, F.lit("bad_header"))
        .when(missing_label, F.lit("missing_label"))
        .when(unexpected, F.lit("unexpected_columns"))
    )


def file_status(
    files: DataFrame,
    lines: DataFrame,
    label: str = LABEL,
    expected: Sequence[str] = EXPECTED_FEATURES,
    sep: str = ";",
) -> DataFrame:
    """Per catalogued file: ``file_id``, ``role``, cleaned ``names`` and ``reason`` (null when accepted)."""
    hdr = headers(lines, sep).select("file_id", "names")
    joined = files.select("file_id", "role").join(hdr, "file_id", "left")
    names = F.coalesce(F.col("names"), F.array().cast("array<string>"))
    return joined.select("file_id", "role", names.alias("names")).withColumn(
        "reason", rejection_reason(F.col("names"), F.col("role"), label, expected)
    )


def rejected_files(files: DataFrame, lines: DataFrame, **kw) -> DataFrame:
    """Files that cannot be used, with the first reason that applies."""
    return file_status(files, lines, **kw).filter(F.col("reason").isNotNull()).select("file_id", "role", "reason")


def data_lines(lines: DataFrame, file_headers: DataFrame, sep: str = ";", **join_kw) -> DataFrame:
    """Data lines (line_no > 1) with their ``fields`` and the columns of ``file_headers``."""
    body = lines.filter(F.col("line_no") > 1).select("file_id", "line_no", "line")
    joined = lookup_join(body, file_headers, ["file_id"], salt_by=["line_no"], **join_kw)
    return joined.withColumn("fields", split_fields(F.col("line"), sep))


def cells(lines: DataFrame, sep: str = ";", **join_kw) -> DataFrame:
    """One row per data line and header position: the raw field text, or null when empty or absent."""
    body = data_lines(lines, headers(lines, sep).select("file_id", "names"), sep, **join_kw)
    entries = F.transform(
        "names",
        lambda n, i: F.struct(
            (i + 1).alias("position"),
            n.alias("column_name"),
            F.nullif(F.get("fields", i), F.lit("")).alias("value"),
        ),
    )
    return body.select("file_id", "line_no", F.inline(entries))


def field_double(field: Column) -> Column:
    """A feature field as a double: its number, NaN for ``NaN``, 1.0/0.0 for true/false, else null."""
    trimmed = F.trim(field)
    return (
        F.when(trimmed == "NaN", F.lit(float("nan")))
        .when(F.lower(trimmed) == "true", F.lit(1.0))
        .when(F.lower(trimmed) == "false", F.lit(0.0))
        .otherwise(number_value(field))
    )


def cast_cells(lines: DataFrame, label: str = LABEL, sep: str = ";", **join_kw) -> DataFrame:
    """Every feature cell (positions not named as the label) converted to double."""
    return (
        cells(lines, sep, **join_kw)
        .filter(F.col("column_name") != label)
        .select("file_id", "line_no", "position", field_double(F.col("value")).alias("value"))
    )


def column_types(lines: DataFrame, sep: str = ";", **join_kw) -> DataFrame:
    """Per file and header position, the type inference would give: int, bigint, double or string.

    A column with no non-empty field is string.  Counts are aggregated
    map-side, so a bulk file costs no more than its share of partial rows.
    """
    v = F.col("value")
    digits = v.rlike(WHOLE_PATTERN)
    numeric = F.trim(v).rlike(NUMBER_PATTERN) | (F.trim(v) == "NaN")
    stats = (
        cells(lines, sep, **join_kw)
        .filter(v.isNotNull())
        .groupBy("file_id", "position")
        .agg(
            F.count(F.lit(1)).alias("nonempty"),
            F.bool_and(digits & v.try_cast("int").isNotNull()).alias("all_int"),
            F.bool_and(digits & v.try_cast("bigint").isNotNull()).alias("all_bigint"),
            F.bool_and(numeric).alias("all_double"),
        )
    )
    names = headers(lines, sep).select(
        "file_id", F.inline(F.transform("names", lambda n, i: F.struct((i + 1).alias("position"), n.alias("column_name"))))
    )
    joined = names.join(stats, ["file_id", "position"], "left")
    dtype = (
        F.when(F.coalesce(F.col("nonempty"), F.lit(0)) == 0, F.lit("string"))
        .when(F.col("all_int"), F.lit("int"))
        .when(F.col("all_bigint"), F.lit("bigint"))
        .when(F.col("all_double"), F.lit("double"))
        .otherwise(F.lit("string"))
    )
    return joined.select("file_id", "position", "column_name", dtype.alias("data_type"))


def accepted_headers(
    files: DataFrame, lines: DataFrame, roles: Sequence[str], label: str = LABEL, sep: str = ";"
) -> DataFrame:
    """Headers of accepted files whose role is one of ``roles``."""
    return (
        file_status(files, lines, label=label, sep=sep)
        .filter(F.col("reason").isNull() & F.col("role").isin(*roles))
        .select("file_id", "role", "names")
    )


def quarantined_lines(files: DataFrame, lines: DataFrame, label: str = LABEL, sep: str = ";", **join_kw) -> DataFrame:
    """Data lines of accepted files with a wrong field count or a non-numeric non-empty field."""
    hdr = accepted_headers(files, lines, ("training", "validation", "scoring"), label, sep).select("file_id", "names")
    body = data_lines(lines, hdr, sep, **join_kw)
    wrong_count = F.size("fields") != F.size("names")
    bad_value = F.exists("fields", lambda f: (f != "") & ~F.trim(f).rlike(NUMBER_PATTERN))
    reason = F.when(wrong_count, F.lit("field_count")).when(bad_value, F.lit("bad_value"))
    return body.select("file_id", "line_no", reason.alias("reason"), "line").filter(F.col("reason").isNotNull())


def parsed_samples(
    files: DataFrame,
    lines: DataFrame,
    roles: Sequence[str],
    label: str | None = LABEL,
    features: Sequence[str] = EXPECTED_FEATURES,
    sep: str = ";",
    **join_kw,
) -> DataFrame:
    """Data lines of accepted files as typed rows: ``file_id``, ``role``, ``line_no``, features, label.

    Fields are matched to features by header name, so column order may
    differ between files.  A feature field that is not written as a number
    is null; the label is its whole number, else null.
    """
    return typed_lines(lines, accepted_headers(files, lines, roles, label or LABEL, sep), label, features, sep, **join_kw)


def typed_lines(
    lines: DataFrame,
    accepted: DataFrame,
    label: str | None = LABEL,
    features: Sequence[str] = EXPECTED_FEATURES,
    sep: str = ";",
    **join_kw,
) -> DataFrame:
    """The same for files whose headers ``(file_id, role, names)`` are known already."""
    body = data_lines(lines, accepted, sep, **join_kw)

    def field(name: str) -> Column:
        return F.get(F.col("fields"), F.array_position("names", F.lit(name)).cast("int") - 1)

    cols = [F.col("file_id"), F.col("role"), F.col("line_no")]
    cols += [number_value(field(n)).alias(n) for n in features]
    if label is not None:
        cols.append(whole_value(field(label)).alias(label))
    return body.select(*cols)
