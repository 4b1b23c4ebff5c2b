"""Nearest-neighbour searches that find comparable vehicle sales for each request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, array_min, col, count, lit, try_divide

from vicinage.functions.times import DAY_MICROS, epoch_micros
from vicinage.functions.vectors import distance
from vicinage.operators import knn
from vicinage.operators.knn import IDS_AND_DISTANCES
from vicinage.operators.neighbors import NeighborIndex, between, same
from vicinage.plans.inputs import (
    guides,
    requests,
    sales,
    build_sales_index,
    weight_profiles,
    cross_join_lookup,
)
from vicinage.sources.folders import output_folder
from vicinage.sources.stored import VersionedTable
from vicinage.sources.tables import read_table
from vicinage.vehicles import PRICE_K, VOTE_K, FEATURE_COUNT, has_all_features

SALE_NAMES = {"neighbor_id": "point_id", "neighbor_label": "price"}
LINK = ["request_id", "neighbor_rank", "point_id", "distance"]
LISTS_SCHEMA = """request_id bigint, features array<double>, first_ids array<bigint>,
    neighbor_ids array<bigint>, distances array<double>"""


def knn_join(spark: SparkSession, data_dir: str, *, k: int = PRICE_K) -> DataFrame:
    """Find the exact k nearest sales for each request."""
    requests_df = requests(spark, data_dir)
    index = build_sales_index(spark, data_dir)
    neighbors_df = knn.knn_join(requests_df, index, k, keep=["request_id"])
    return neighbors_df.withColumnsRenamed(SALE_NAMES).select(*LINK, "price")


def approx_knn_join(
    spark: SparkSession, data_dir: str, *, k: int = VOTE_K
) -> DataFrame:
    """Find a short list of nearest sales for each request, without their prices.

    Callers accept approximate results, but the search is exact: with so few features it costs
    little more than an approximate one. The savings come from fewer and narrower rows.
    """
    requests_df = requests(spark, data_dir)
    index = build_sales_index(spark, data_dir)
    neighbors_df = knn.knn_join(
        requests_df, index, k, lists=IDS_AND_DISTANCES, keep=["request_id"]
    )
    return neighbors_df.withColumnsRenamed(SALE_NAMES).select(LINK)


def knn_join_weighted(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Find each request's k nearest sales under every profile with non-negative weights."""
    profiles_df = weight_profiles(spark, data_dir).filter(array_min("weights") >= 0)
    requests_df = cross_join_lookup(requests(spark, data_dir), profiles_df)
    index = build_sales_index(spark, data_dir)
    neighbors_df = knn.knn_join(
        requests_df, index, k, weights=col("weights"), lists=IDS_AND_DISTANCES
    )
    return neighbors_df.withColumnsRenamed(SALE_NAMES).select("profile_name", *LINK)


def knn_join_as_of(
    spark: SparkSession, data_dir: str, *, k: int = 10, days: int = 90
) -> DataFrame:
    """Find each request's k nearest sales in the same market within the preceding ``days`` days."""
    lookback_micros = days * DAY_MICROS
    requested_at = epoch_micros("requested_at")
    requests_df = requests(spark, data_dir, "market_id", "requested_at").withColumns(
        {"earliest": requested_at - lookback_micros, "latest": requested_at - 1}
    )
    rules = [
        same("market_id"),
        between("sold", "earliest", "latest", span=lookback_micros),
    ]
    sales_df = sales(spark, data_dir).withColumn("sold", epoch_micros("sold_at"))
    neighbors_df = knn.knn_join(
        requests_df, NeighborIndex(sales_df, "point_id", "price", rules=rules), k
    )
    return neighbors_df.withColumnsRenamed(SALE_NAMES).select(*LINK, "price")


def pairwise_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from each sale to each guide vehicle, unweighted and per weight profile.

    Where negative weights make the sum of squares negative, the weighted distance is NaN.
    """
    vehicles_df = read_table(spark, data_dir, "vehicle_points", spread=True).filter(
        has_all_features()
    )
    pairs_df = cross_join_lookup(vehicles_df, guides(spark, data_dir))
    pairs_df = pairs_df.withColumn(
        "distance", distance("guide_features", "features", FEATURE_COUNT)
    )
    weighted_distance = distance(
        "guide_features", "features", FEATURE_COUNT, "weights"
    ).alias("weighted_distance")
    pairs_df = cross_join_lookup(pairs_df, weight_profiles(spark, data_dir))
    return pairs_df.select(
        "guide_id", "point_id", "profile_name", "distance", weighted_distance
    )


def pairwise_weighted_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's distance to each guide vehicle, weighted by signed correlations.

    The distance is NaN for pairs where negative correlations make the sum of squares negative.
    """
    weights = (
        knn.label_correlations(build_sales_index(spark, data_dir), signed=True)
        or [0.0] * FEATURE_COUNT
    )
    pairs_df = cross_join_lookup(requests(spark, data_dir), guides(spark, data_dir))
    weighted_distance = distance(
        "guide_features", "features", FEATURE_COUNT, weights
    ).alias("weighted_distance")
    return pairs_df.select("guide_id", "request_id", weighted_distance)


def radius_neighbors(
    spark: SparkSession, data_dir: str, *, radius: float = 1 / 30
) -> DataFrame:
    """Return the count and price statistics of the sales within ``radius`` of each request."""
    stats_df = build_sales_index(spark, data_dir).within(
        requests(spark, data_dir), radius
    )
    return stats_df.select(
        "request_id",
        "n_close",
        try_divide("label_sum", "n_close").alias("mean_price"),
        col("lowest_label").alias("lowest_price"),
        col("highest_label").alias("highest_price"),
    )


def neighbor_influence(
    spark: SparkSession, data_dir: str, *, k: int = PRICE_K
) -> DataFrame:
    """Sum each sale's weight across all predictions, so influential prices can be checked first."""
    requests_df = requests(spark, data_dir)
    index = build_sales_index(spark, data_dir)
    k = max(min(k, index.size), 1)
    total_weight = F.sum(k + 1 - col("neighbor_rank")) / (k * (k + 1) / 2)
    influence_df = (
        knn.knn_join(requests_df, index, k, lists=["neighbor_ids"], keep=["request_id"])
        .groupBy(col("neighbor_id").alias("point_id"))
        .agg(
            count("*").alias("n_requests"),
            total_weight.alias("total_weight"),
            F.min("neighbor_rank").alias("best_rank"),
        )
    )
    sale_ids_df = sales(spark, data_dir).select("point_id")
    return sale_ids_df.join(influence_df, "point_id", "left").fillna(
        0, ["n_requests", "total_weight"]
    )


def refresh_neighbors(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    added_from: str = "2024-10-01",
    retired_before: str = "2024-02-01",
    output: str | None = None,
) -> DataFrame:
    """Incrementally refresh the requests' stored neighbour lists as sales are added and retired.

    Lists missing from ``output`` are initialised from the sales before ``added_from``, and
    ``is_new`` flags neighbours absent from that initial list. Lists for withdrawn requests are
    deleted.
    """

    def is_sold_before(cutoff_date: str) -> Column:
        return col("sold_at") < lit(cutoff_date).cast("timestamp_ntz")

    sales_df = sales(spark, data_dir)
    active_sales_df = sales_df.filter(~is_sold_before(retired_before))
    table = VersionedTable(
        spark, output_folder(spark, output, "neighbor_lists"), LISTS_SCHEMA
    )
    requests_df = requests(spark, data_dir)
    new_requests_df = requests_df.join(table.read(), requests_df.columns, "left_anti")
    if not (table.exists() and new_requests_df.isEmpty()):
        initial_index = NeighborIndex(
            sales_df.filter(is_sold_before(added_from)), "point_id"
        )
        initial_lists_df = initial_index.nearest(
            new_requests_df, k, lists=IDS_AND_DISTANCES
        )
        table.add(initial_lists_df.withColumn("first_ids", col("neighbor_ids")))
    refreshed_df = knn.refresh_neighbor_lists(
        table.read().join(requests_df, requests_df.columns, "left_semi"),
        "request_id",
        k,
        live=NeighborIndex(active_sales_df, "point_id"),
        added=NeighborIndex(
            active_sales_df.filter(~is_sold_before(added_from)), "point_id"
        ),
        retired_ids=sales_df.filter(is_sold_before(retired_before)).select("point_id"),
    )
    table.replace(refreshed_df)
    is_new = ~array_contains("first_ids", col("point_id"))
    neighbors_df = knn.explode_neighbors(table.read()).withColumnsRenamed(SALE_NAMES)
    return neighbors_df.select(*LINK, is_new.alias("is_new"))
