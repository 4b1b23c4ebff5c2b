"""Parse fields and numbers from raw CSV text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    substr,
    when,
)

from vicinage.functions.numbers import is_finite

# Possessive quantifiers prevent backtracking, keeping matching linear on long or malicious input.
DECIMAL_PATTERN = r"\A\s*+[+-]?(\d++\.?+\d*+|\.\d++)([eE][+-]?\d++)?\s*+\z"
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|[^",][^,]*+|)'


def parse_finite_decimal(column: str) -> Column:
    """Parse a string as a double, returning null unless it is a finite decimal number.

    A cast alone would also accept ``NaN``, ``Infinity``, ``1d`` and ``0x1p3``.
    """
    parsed = col(column).try_cast("double")
    return when(col(column).rlike(DECIMAL_PATTERN) & is_finite(parsed), parsed)


def split_quoted_fields(line: Column | str) -> Column:
    """Split a CSV line into fields, preserving quotes and stopping at the first malformed field."""
    return regexp_extract_all(concat(line, lit(",")), lit(rf"\G({FIELD_PATTERN}),"), 1)


def unquote(field: Column) -> Column:
    """Unquote and unescape a well-formed CSV field, returning null if it is empty."""
    unescaped = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unescaped).otherwise(field), lit(""))
