"""TIMESTAMP_NTZ helpers that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, timestamp_micros, trunc

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def epoch_micros(column: str) -> Column:
    """Return microseconds since the Unix epoch, treating every day as 24 hours (no DST)."""
    seconds = (col(column) - expr("TIMESTAMP_NTZ '1970-01-01'")).cast("decimal(20, 6)")
    return (seconds * 1_000_000).cast("bigint")


def as_instant(column: str) -> Column:
    """Interpret the timestamp as UTC, since watermarks and time windows require an instant."""
    return timestamp_micros(epoch_micros(column))


def month_start(column: str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(col(column).cast("date"), "month")
