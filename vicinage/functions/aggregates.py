"""Aggregate expressions. All support partial aggregation, so they suit skewed keys and streaming."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    covar_pop,
    greatest,
    least,
    lit,
    signum,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

# Magnitudes between this and its reciprocal can be squared and summed without overflow or underflow.
MAX_SAFE_MAGNITUDE = 2.0**400


def mean_abs_error(expected: str = "expected", predicted: str = "predicted") -> Column:
    return avg(F.abs(col(expected) - col(predicted)))


def mean_abs_pct_error(
    expected: str = "expected", predicted: str = "predicted"
) -> Column:
    """Compute MAPE with the signed expected value as denominator, skipping rows where it is zero."""
    return 100 * avg(try_divide(F.abs(col(expected) - col(predicted)), expected))


def pearson(x: Column, y: Column) -> Column:
    """Return Pearson's r, or null if either column is constant (``corr`` would fail the job)."""

    def compute_correlation(x_scale: float, y_scale: float) -> Column:
        covariance = covar_pop(x * x_scale, y * y_scale)
        return correlation_from_covariance(
            covariance, stddev_or_null(x * x_scale), stddev_or_null(y * y_scale)
        )

    return _aggregate_with_scaling(
        compute_correlation, F.max(F.abs(x)), F.max(F.abs(y))
    )


def pearson_with_centres(
    x: Column, y: Column, x_centre: float, y_centre: float
) -> Column:
    """Return Pearson's r around the given centres, or null if either column always equals its centre."""
    # Halve before subtracting so that the difference cannot overflow.
    half_dx = x / 2 - lit(x_centre) / 2
    half_dy = y / 2 - lit(y_centre) / 2

    def compute_correlation(x_scale: float, y_scale: float) -> Column:
        dx, dy = half_dx * x_scale, half_dy * y_scale
        return correlation_from_covariance(
            F.sum(dx * dy), sqrt(F.sum(dx * dx)), sqrt(F.sum(dy * dy))
        )

    return _aggregate_with_scaling(
        compute_correlation, F.max(F.abs(half_dx)), F.max(F.abs(half_dy))
    )


def mean(x: Column) -> Column:
    """Compute an overflow-safe mean, clamped to the input range to guard against rounding error."""
    value = _aggregate_with_scaling(
        lambda scale: avg(x * scale) / scale, F.max(F.abs(x))
    )
    return least(greatest(value, F.min(x)), F.max(x))


def stddev_or_null(x: Column) -> Column:
    """Return the population stddev, or null for a constant column, where rounding may make it nonzero."""
    return when(F.min(x) < F.max(x), stddev_pop(x))


def correlation_from_covariance(
    covariance: Column, x_stddev: Column, y_stddev: Column
) -> Column:
    """Convert a covariance to Pearson's r, clamped to [-1, 1] to guard against rounding error."""
    correlation = try_divide(covariance, x_stddev * y_stddev)
    return signum(correlation) * least(F.abs(correlation), lit(1.0))


def _aggregate_with_scaling(
    agg_func: Callable[..., Column], *magnitudes: Column
) -> Column:
    """Apply ``agg_func`` with one scale factor per magnitude, so squares don't overflow or underflow.

    Magnitudes are only known after aggregation, so ``agg_func`` is evaluated at every scale.
    """
    if not magnitudes:
        return agg_func()
    scaled_down, scaled_up, unscaled = (
        _aggregate_with_scaling(partial(agg_func, scale), *magnitudes[1:])
        for scale in (MAX_SAFE_MAGNITUDE**-1.5, MAX_SAFE_MAGNITUDE**1.5, 1.0)
    )
    magnitude = magnitudes[0]
    return (
        when(magnitude > MAX_SAFE_MAGNITUDE, scaled_down)
        .when(magnitude < 1 / MAX_SAFE_MAGNITUDE, scaled_up)
        .otherwise(unscaled)
    )
