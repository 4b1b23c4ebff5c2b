"""Predicates and arithmetic for scalar numeric values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, sqrt

SEED = 42


def sql_double(value: float) -> str:
    """Format a float as a lossless SQL expression, including NaN and infinities."""
    return f"double('{float(value)}')"


def is_finite(value: Column | str) -> Column:
    """Return false for both infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def strictly_between(column: str, low: float, high: float) -> Column:
    return (col(column) > low) & (col(column) < high)


def equal_width_band(column: str, low: float, high: float, num_bins: int) -> Column:
    """Return the zero-based bin index when ``low..high`` is split into equal-width bins.

    A value on a boundary falls in the upper bin. Out-of-range values are not clamped.
    """
    if num_bins < 1 or not low < high:
        raise ValueError(
            "bands need a range that is not empty, and there must be at least one"
        )
    return floor((col(column) - low) / ((high - low) / num_bins)).cast("int")


def default_k(num_points: Column | str) -> Column:
    """Return the heuristic k: the square root of the point count, rounded to the nearest integer."""
    return F.round(sqrt(num_points)).cast("int")


def draw(id_column: str, draw_index: int, seed: int = SEED) -> Column:
    """Return a deterministic pseudorandom integer in [0, 2^32) for each row in the given draw.

    Uses the first eight hex digits of the MD5 of ``seed:draw_index:id``. Unlike random sampling,
    this is reproducible across retries, partitionings and other tools.
    """
    return expr(
        f"bigint(conv(left({_digest(id_column, draw_index, seed)}, 8), 16, 10))"
    )


def is_sampled(
    id_column: str, draw_index: int, fraction: float, seed: int = SEED
) -> Column:
    """Check whether ``draw`` / 2^32 is below ``fraction``. Comparing hex strings is twice as fast."""
    threshold = math.ceil(fraction * 2**32)
    if threshold >= 2**32:
        return lit(True)
    return expr(f"{_digest(id_column, draw_index, seed)} < '{threshold:08x}'")


def _digest(id_column: str, draw_index: int, seed: int) -> str:
    return f"md5(concat('{seed:d}:{draw_index:d}:', string(`{id_column}`)))"
