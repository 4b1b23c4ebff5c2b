"""Grouped statistics. All aggregate before shuffling, so no task receives all rows of a group."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    avg,
    ceil,
    coalesce,
    col,
    count,
    covar_pop,
    floor,
    get,
    inline,
    lit,
    log1p,
    signum,
    struct,
    transform,
    when,
)

from vicinage.functions.aggregates import (
    MAX_SAFE_MAGNITUDE,
    correlation_from_covariance,
    stddev_or_null,
    mean,
    pearson,
)
from vicinage.functions.vectors import elements
from vicinage.sources.small import collect_small, create_local_table


def column_means(
    df: DataFrame, label_column: str, n_features: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_points``, ``mean_label`` and ``mean_features`` for each group."""
    return df.groupBy(*by).agg(
        count("*").alias("n_points"),
        avg(label_column).alias("mean_label"),
        array(*map(mean, elements("features", n_features))).alias("mean_features"),
    )


def feature_correlations(
    df: DataFrame, label_column: str, n_features: int
) -> DataFrame:
    """Compute pairwise Pearson correlations among the label (index 0) and the features."""
    pairs = list(combinations(range(n_features + 1), 2))
    correlations_df = _correlations(
        df, [col(label_column), *elements("features", n_features)], pairs, []
    )
    pairs_df = correlations_df.select("n_points", inline("pairs"))
    return pairs_df.select("first_no", "second_no", "n_points", "pearson_r")


def correlation_weights(
    df: DataFrame,
    label_column: str,
    n_features: int,
    *,
    signed: bool,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute feature-label correlations as ``weights`` for each group. Assumes few groups.

    Undefined correlations become 0. Weights are rounded to six decimals because floating-point
    sums depend on partitioning, which would otherwise reorder equidistant neighbours between runs.
    """

    def to_weight(r: Column) -> Column:
        return coalesce(F.round(r if signed else F.abs(r), 6), lit(0.0))

    pairs = [(0, i + 1) for i in range(n_features)]
    correlations_df = _correlations(
        df, [col(label_column), *elements("features", n_features)], pairs, by
    )
    return correlations_df.select(
        *by, transform("pairs.pearson_r", to_weight).alias("weights")
    )


def _correlations(
    df: DataFrame,
    columns: Sequence[Column],
    pairs: Sequence[tuple[int, int]],
    by: Sequence[str],
) -> DataFrame:
    """Compute ``n_points`` and ``pairs`` (two column indices and their ``pearson_r``) per group.

    A single pass suffices unless the standard deviations indicate overflow or underflow.
    """

    def aggregate_pairs(agg_func: Callable[[Column, Column], Column]) -> Column:
        structs = (
            struct(lit(a), lit(b), agg_func(columns[a], columns[b])) for a, b in pairs
        )
        data_type = "array<struct<first_no: int, second_no: int, pearson_r: double>>"
        return array(*structs).cast(data_type).alias("pairs")

    def normalise_covariance(pair: Column) -> Column:
        stddevs = (get("deviations", i) for i in (pair.first_no, pair.second_no))
        return pair.withField(
            "pearson_r", correlation_from_covariance(pair.pearson_r, *stddevs)
        )

    grouped = df.groupBy(*by)
    n_points = count("*").alias("n_points")
    stddevs = array(*map(stddev_or_null, columns)).alias("deviations")
    moments_df = grouped.agg(n_points, aggregate_pairs(covar_pop), stddevs)
    moment_rows = collect_small(moments_df)
    if not all(
        d is None or 1 / MAX_SAFE_MAGNITUDE < d < MAX_SAFE_MAGNITUDE
        for row in moment_rows
        for d in row.deviations
    ):
        return grouped.agg(n_points, aggregate_pairs(pearson))
    moments_df = create_local_table(
        df.sparkSession, moment_rows, moments_df.schema.toDDL()
    )
    return moments_df.withColumn("pairs", transform("pairs", normalise_covariance))


def group_mode(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Compute each group's ``mode`` (the lowest value on a tie), ``n_mode`` and ``n_rows``."""
    most_frequent = F.min(
        struct((-col("count")).alias("rarity"), col(column).alias("value"))
    )
    return (
        df.groupBy(*by, column)
        .count()
        .groupBy(*by)
        .agg(
            most_frequent["value"].alias("mode"),
            F.max("count").alias("n_mode"),
            F.sum("count").alias("n_rows"),
        )
    )


def exact_quantiles(
    df: DataFrame,
    column: str,
    quantiles: Mapping[str, Fraction],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute each named quantile q per group as the value at 1-based ascending rank ceil(q * n)."""

    def make_rank_func(quantile: Fraction) -> Callable[[Column], Column]:
        return lambda n: ceil(n * quantile.numerator / quantile.denominator)

    rank_funcs = {
        name: make_rank_func(quantile) for name, quantile in quantiles.items()
    }
    return values_at_ranks(df, column, rank_funcs, by).drop("n_values")


def values_at_ranks(
    df: DataFrame,
    column: str,
    rank_funcs: Mapping[str, Callable[[Column], Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each group's ``n_values`` and the value at each named ascending rank derived from it.

    ``percentile`` would collect a group's values in one task. Instead, this counts each distinct
    value and computes cumulative counts within narrow range buckets. Each bucket starts with an
    offset row holding the total count of all lower buckets.
    """
    bucket = signum(column) * floor(log1p(F.abs(column)) * 1024)
    counts_df = (
        df.dropna(subset=column).groupBy(*by, bucket.alias("slice"), column).count()
    )
    bucket_window = Window.partitionBy(*by).orderBy("slice")
    group_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        counts_df.groupBy(*by, "slice")
        .agg(F.sum("count").alias("size"))
        .select(
            *by,
            "slice",
            (F.sum("size").over(bucket_window) - col("size")).alias("count"),
            F.sum("size").over(group_window).alias("total"),
        )
    )
    running_window = Window.partitionBy(*by, "slice").orderBy(asc_nulls_first(column))
    cumulative_df = counts_df.unionByName(
        offsets_df, allowMissingColumns=True
    ).withColumns(
        {
            "reached": F.sum("count").over(running_window),
            "total": F.max("total").over(running_window),
        }
    )
    value_exprs = (
        F.min(when(col("reached") >= rank_func(col("total")), col(column))).alias(name)
        for name, rank_func in rank_funcs.items()
    )
    return cumulative_df.groupBy(*by).agg(
        F.max("total").alias("n_values"), *value_exprs
    )
