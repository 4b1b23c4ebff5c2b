"""Predictions from an array of neighbor labels, nearest first. All return null for an empty array."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_min,
    array_remove,
    array_repeat,
    ceil,
    concat,
    get,
    lit,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)


def plain_mean(labels: Column | str, k: int | None = None) -> Column:
    """Return the mean label. If ``k`` is given, divide by it even when the array is shorter."""
    return when(size(labels) > 0, _array_sum(labels) / _length(labels, k))


def rank_weighted_mean(labels: Column | str, k: int | None = None) -> Column:
    """Return the mean with rank r weighted by k - r + 1. ``k`` defaults to the array length."""
    length = _length(labels, k)
    padded = labels
    if k is not None:
        padded = concat(labels, array_repeat(lit(0.0), k - size(labels)))
    # Reverse so weights depend only on the index, which avoids recomputing the size per element.
    weighted = transform(reverse(padded), lambda label, index: label * (index + 1))
    return when(size(labels) > 0, _array_sum(weighted) / (length * (length + 1) / 2))


def vote(labels: Column | str) -> Column:
    """Return the most frequent label as an integer, breaking ties by lowest label."""
    mismatch_counts = transform(
        array_distinct(labels),
        lambda label: struct(size(array_remove(labels, label)), label.alias("label")),
    )
    return array_min(mismatch_counts)["label"].cast("int")


def label_fraction(labels: Column | str, label: Column) -> Column:
    """Return the fraction of elements equal to ``label``."""
    return try_divide(size(labels) - size(array_remove(labels, label)), size(labels))


def array_quantile(labels: Column | str, quantile: Fraction) -> Column:
    """Return the nearest-rank quantile: the label at 1-based ascending rank ``ceil(size * quantile)``."""
    rank = ceil(size(labels) * quantile.numerator / quantile.denominator)
    return get(sort_array(labels), (rank - 1).cast("int"))


def _length(labels: Column | str, k: int | None) -> Column:
    return (size(labels) if k is None else lit(k)).cast("double")


def _array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
