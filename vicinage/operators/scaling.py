"""Min-max scaling of records into feature vectors."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from vicinage.operators.cleaning import Field, RecordSpec

Ranges = Mapping[str, tuple[float | None, float | None]]


def fit_ranges(
    df: DataFrame, columns: Sequence[str], scopes: Mapping[str, Column] | None = None
) -> DataFrame:
    """Compute ``scope, field_name, n_rows, lowest, highest`` per column and scope in one pass.

    A scope is a named filter condition; the default is a single scope, ``all``. The minimum and
    maximum of an empty scope are null.
    """
    range_structs = [
        struct(
            lit(scope).alias("scope"),
            lit(name).alias("field_name"),
            count_if(condition).alias("n_rows"),
            F.min(when(condition, col(name))).alias("lowest"),
            F.max(when(condition, col(name))).alias("highest"),
        )
        for scope, condition in (scopes or {"all": lit(True)}).items()
        for name in columns
    ]
    return df.agg(array(*range_structs).alias("ranges")).select(inline("ranges"))


def as_ranges(range_rows: Iterable[Row]) -> Ranges:
    """Convert one scope's ``fit_ranges`` rows to the mapping that ``minmax_scale`` expects."""
    return {row.field_name: (row.lowest, row.highest) for row in range_rows}


def minmax_scale(df: DataFrame, spec: RecordSpec, ranges: Ranges) -> DataFrame:
    """Add a ``features`` column containing the ``scaled_features`` vector."""
    return df.withColumn("features", scaled_features(spec, ranges))


def scaled_features(spec: RecordSpec, ranges: Ranges) -> Column:
    """Scale each feature as (x - low) / (high - low), preferring its declared to its fitted range.

    Out-of-range values are not clamped, and a zero-width range scales all non-null values to 0.
    """

    def scale_field(field: Field) -> Column:
        low, high = field.scale or ranges[field.name]
        if low == high:
            return when(isnotnull(field.name), 0.0)
        return (col(field.name) - float(low)) / (high - low)

    return array(*map(scale_field, spec.features))
