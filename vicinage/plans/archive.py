"""Profile the vehicle sales archive: means, correlations, outliers and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    count,
    desc,
    explode_outer,
    get,
    row_number,
)

from vicinage.operators import knn, statistics
from vicinage.operators.clustering import choose_prototypes, k_means
from vicinage.operators.components import connected_components
from vicinage.operators.joins import null_safe_join
from vicinage.plans.inputs import guides, sales
from vicinage.sources.folders import output_folder
from vicinage.sources.small import collect_small, create_local_table
from vicinage.sources.stored import overwrite_table
from vicinage.vehicles import FEATURE_COUNT


def column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price and the mean of each feature per market."""
    means_df = statistics.column_means(
        sales(spark, data_dir), "price", FEATURE_COUNT, ["market_id"]
    )
    return means_df.withColumnRenamed("mean_label", "mean_price")


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among price (index 0) and the features (indices 1 to 7)."""
    return statistics.feature_correlations(
        sales(spark, data_dir), "price", FEATURE_COUNT
    )


def knn_graph(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Build the k-NN graph of sales and flag mutual edges."""
    return knn.knn_graph(sales(spark, data_dir), "point_id", k)


def isolated_points(
    spark: SparkSession, data_dir: str, *, k: int = 10, top: int = 100
) -> DataFrame:
    """Find the ``top`` outliers by k-th neighbour distance, typically typos or rare vehicles."""
    points_df = sales(spark, data_dir).select("point_id", "price", "features")
    sort_cols = desc("isolation_distance"), asc("point_id")
    return (
        knn.knn_self_join(points_df, "point_id", k, lists=["distances"])
        .select(
            "point_id", get("distances", k - 1).alias("isolation_distance"), "price"
        )
        .dropna(subset="isolation_distance")
        .orderBy(*sort_cols)
        .limit(top)
        .select(
            row_number().over(Window.orderBy(*sort_cols)).alias("isolation_rank"), "*"
        )
    )


def comparable_segments(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Segment sales into the connected components of their k-NN graph.

    Each segment is identified by its lowest point ID.
    """
    points_df = sales(spark, data_dir).select("point_id", "features")
    edges_df = (
        knn.knn_self_join(points_df, "point_id", k, lists=["neighbor_ids"])
        .select("point_id", explode_outer("neighbor_ids").alias("neighbor_id"))
        .select("point_id", coalesce("neighbor_id", "point_id"))
    )
    return connected_components(edges_df).toDF("point_id", "segment_id", "segment_size")


def cluster_around_guides(
    spark: SparkSession, data_dir: str, *, max_iterations: int = 20
) -> DataFrame:
    """Cluster sales into market segments by k-means, with guide vehicles as initial centroids."""
    initial_centroids = dict(sorted(collect_small(guides(spark, data_dir))))
    points_df = sales(spark, data_dir, spread=True)
    clusters = k_means(
        points_df, "point_id", "price", list(initial_centroids.values()), max_iterations
    )
    return create_local_table(
        spark,
        [
            (guide_id, *cluster)
            for guide_id, cluster in zip(initial_centroids, clusters)
        ],
        "guide_id bigint, n_points bigint, mean_price double, centre array<double>",
    )


def condense_points(
    spark: SparkSession,
    data_dir: str,
    *,
    reach: float = 0.1,
    spacing: float = 0.025,
    output: str | None = None,
) -> DataFrame:
    """Write a representative set of prototype sales and return each sale's assigned prototype.

    Every sale lies within ``reach`` of its prototype, and prototypes are over ``spacing`` apart.
    """
    points_df = sales(spark, data_dir, spread=True).select(
        "point_id", "price", "features"
    )
    assignments_df = choose_prototypes(points_df, "point_id", reach, spacing)
    stats_df = assignments_df.groupBy("prototype_id").agg(
        count("*").alias("n_points"), avg("price").alias("prototype_price")
    )
    prototypes_df = assignments_df.filter("point_id = prototype_id").select(
        "prototype_id", "features"
    )
    output_dir = output_folder(spark, output, "prototypes")
    prices_df = overwrite_table(
        prototypes_df.join(stats_df, "prototype_id"), output_dir
    ).drop("features", "n_points")
    joined_df = null_safe_join(assignments_df, prices_df, ["prototype_id"])
    return joined_df.select("point_id", "prototype_id", "distance", "prototype_price")
