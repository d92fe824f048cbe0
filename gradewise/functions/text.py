"""Text rules for delimited uploads: header names and numeric fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field counts as a number when, trimmed of spaces, it is an optionally
# signed run of digits with an optional '.' fraction and an optional exponent.
# Patterns end with \z (end of text), so a trailing line break never matches.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A label field counts as a whole number when it is an optionally signed run of digits.
WHOLE_PATTERN = r"^[+-]?[0-9]+\z"
# Characters deleted from header names after trimming: double quote, single quote, semicolon.
HEADER_DELETE_PATTERN = "[\"';]"
# Outer characters trimmed from header names before deletion: space and tab.
HEADER_TRIM_PATTERN = r"^[ \t]+|[ \t]+\z"


def clean_name(raw: str) -> str:
    """Clean one header name on the driver: trim spaces and tabs, then delete quotes and ';'.

    The order matters: a space inside quotes survives, because trimming
    happens before the quotes are removed.
    """
    trimmed = raw.strip(" \t")
    for ch in "\"';":
        trimmed = trimmed.replace(ch, "")
    return trimmed


def clean_header_name(raw: Column) -> Column:
    """Column version of :func:`clean_name`."""
    trimmed = F.regexp_replace(raw, HEADER_TRIM_PATTERN, "")
    return F.regexp_replace(trimmed, HEADER_DELETE_PATTERN, "")


def split_fields(line: Column, sep: str = ";") -> Column:
    """Split a raw line into its fields, keeping empty trailing fields."""
    return F.split(line, _regex_literal(sep), -1)


def is_number_token(field: Column) -> Column:
    """True when the space-trimmed field is written as a number."""
    return F.trim(field).rlike(NUMBER_PATTERN)


def number_value(field: Column) -> Column:
    """The double a numeric field denotes, else null (empty, ``NA``, ``7,4``, ...)."""
    trimmed = F.trim(field)
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))


def whole_value(field: Column) -> Column:
    """The integer a whole-number field denotes, else null."""
    trimmed = F.trim(field)
    return F.when(trimmed.rlike(WHOLE_PATTERN), trimmed.try_cast("int"))


def _regex_literal(sep: str) -> str:
    specials = set(r"\.^$|?*+()[]{}")
    return "".join("\\" + ch if ch in specials else ch for ch in sep)
