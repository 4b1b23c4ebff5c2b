"""Skew-resistant joins that keep partitions balanced in the presence of hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    isnotnull,
    lit,
    nvl2,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from vicinage.session import task_count

SHARES_PER_TASK = 16


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named columns using null-safe equality.

    ``right_df`` is typically aggregated by ``on``. Spark would reuse its partitioning, preventing
    adaptive query execution (AQE) from splitting skewed partitions of ``left_df``. Adding a hash to
    the join key forces the shuffle that AQE needs on each side and provides a numeric sort key.
    """
    key_schema = left_df.select(*on).union(right_df.select(*on)).schema
    key_struct = struct(*(col(field.name).cast(field.dataType) for field in key_schema))
    join_keys = {"value_hash": xxhash64(key_struct), "joined_value": key_struct}
    joined_df = left_df.withColumns(join_keys).join(
        right_df.withColumns(join_keys).drop(*on), list(join_keys), how
    )
    return joined_df.drop(*join_keys)


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    *,
    spread_by: Column | str,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Inner join with salted hot keys, for high fan-out joins whose skew AQE cannot predict.

    A value of ``on[0]`` that exceeds the target bucket size in ``left_df`` gets one salt per
    bucket, and its ``right_df`` rows are replicated for each salt. The number of buckets bounds the
    broadcast table of hot keys. ``counts`` may supply precomputed ``left_df`` row counts by ``on``.
    """
    counts = left_df.groupBy(on[0]).count() if counts is None else counts
    total_rows = counts.agg(F.sum("count")).first()[0] or 0
    bucket_size = max(
        total_rows / (SHARES_PER_TASK * task_count(left_df.sparkSession)), 1
    )
    n_salts = ceil(F.sum("count") / bucket_size).alias("salts")
    hot_keys_df = broadcast(
        counts.filter(col("count") > bucket_size).groupBy(on[0]).agg(n_salts)
    )
    left_salt = nvl2("salts", pmod(xxhash64(spread_by), "salts"), lit(0))
    right_salts = explode(sequence(lit(0), coalesce("salts", lit(1)) - 1))
    left_df, right_df = (
        df.join(hot_keys_df, on[0], "left").withColumn("salt", salt).drop("salts")
        for df, salt in ((left_df, left_salt), (right_df, right_salts))
    )
    # Force a sort-merge join: Spark can badly underestimate the exploded side and broadcast it.
    return left_df.join(right_df.hint("merge"), [*on, "salt"]).drop("salt")


def subtract_rows(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` with no match in ``right_df`` (a null-safe anti join).

    Unlike ``subtract``, this preserves unmatched duplicates. Unlike ``exceptAll``, a single match
    removes every duplicate.
    """
    return null_safe_join(left_df, right_df.select(*on).distinct(), on, "left_anti")


def as_of_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    bucket_width: int,
) -> DataFrame:
    """Join each left row to the latest right row at or before its time, as the struct ``latest``.

    ``time_column`` must hold non-null integers; key matching is null-safe. Ties on time go to the
    greatest right row, compared column by column. To avoid a window over all rows of a key, its
    distinct times are sorted within buckets of ``bucket_width`` units, and one summary row per
    bucket carries forward the latest record from earlier buckets.
    """
    value_columns = [
        name for name in right_df.columns if name not in (*keys, time_column)
    ]
    time_bucket = floor(col(time_column) / bucket_width)
    left_times_df = left_df.select(time_column, *keys).distinct()
    lookups_df = left_times_df.withColumns(
        {"stretch": time_bucket, "is_left": lit(True)}
    )
    latest = F.max(struct(time_column, *value_columns)).alias("latest")
    deduped_right_df = (
        right_df.groupBy(time_column, *keys)
        .agg(latest)
        .withColumn("stretch", time_bucket)
    )
    prior_buckets_window = (
        Window.partitionBy(*keys)
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_forward_df = (
        deduped_right_df.unionByName(
            lookups_df.select("stretch", *keys).distinct(), allowMissingColumns=True
        )
        .groupBy("stretch", *keys)
        .agg(F.max("latest").alias("latest"))
        .withColumn("latest", F.max("latest").over(prior_buckets_window))
        .filter(isnotnull("latest"))
    )
    # Nulls sort first, so the carry-forward row leads its bucket and right rows precede left rows.
    running_window = Window.partitionBy("stretch", *keys).orderBy(
        time_column, "is_left"
    )
    matches_df = (
        lookups_df.unionByName(deduped_right_df, allowMissingColumns=True)
        .unionByName(carry_forward_df, allowMissingColumns=True)
        .withColumn("latest", F.max("latest").over(running_window))
        .filter("is_left")
        .select(time_column, *keys, "latest")
    )
    return null_safe_join(left_df, matches_df, [time_column, *keys])
