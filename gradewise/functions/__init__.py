"""Column expressions shared by the operators.

Everything here returns a :class:`pyspark.sql.Column`, so it stays inside
Spark's generated code and never calls back into Python per row.
"""

from gradewise.functions.text import (
    NUMBER_PATTERN,
    WHOLE_PATTERN,
    clean_header_name,
    clean_name,
    is_number_token,
    number_value,
    whole_value,
    split_fields,
)
from gradewise.functions.splits import keyed_side, random_side, uniform_hash

__all__ = [
    "NUMBER_PATTERN",
    "WHOLE_PATTERN",
    "clean_header_name",
    "clean_name",
    "is_number_token",
    "number_value",
    "whole_value",
    "split_fields",
    "keyed_side",
    "random_side",
    "uniform_hash",
]
