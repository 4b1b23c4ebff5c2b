"""Streaming jobs that serve price requests and incrementally update sales summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    inline,
    isnull,
    posexplode,
    row_number,
    when,
)

from vicinage.functions.aggregates import mean, pearson
from vicinage.operators.knn import knn_join, knn_regress
from vicinage.operators.neighbors import NeighborIndex, same
from vicinage.plans.comparables import SALE_NAMES
from vicinage.plans.inputs import guides, build_sales_index
from vicinage.sources.folders import materialize, output_folder
from vicinage.sources.small import as_literal
from vicinage.sources.stored import VersionedTable
from vicinage.sources.tables import stream_table
from vicinage.streaming.running import deduplicate_stream, run
from vicinage.vehicles import PRICE_K, has_all_features, is_usable_sale

ANSWERS_SCHEMA = "request_id bigint, outcome string, predicted double"
COMPARABLES_SCHEMA = """guide_id bigint, market_id bigint, neighbor_rank int, point_id bigint,
    distance double, price double"""


def stream_price_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = PRICE_K,
    lateness: str | None = None,
    output: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Write one response per request: ``priced`` from its k nearest sales, or ``refused``.

    The sales index is built once and reused by every micro-batch.
    """
    output_dir = output_folder(spark, output, "answers")
    index = build_sales_index(spark, data_dir, serving=True)
    table = VersionedTable(spark, f"{output_dir}/answers", ANSWERS_SCHEMA)
    outcome = when(isnull("predicted"), "refused").otherwise("priced").alias("outcome")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch.select("request_id", "features"))
        priced = knn_regress(
            batch.filter(has_all_features()), index, k, averaging="rank"
        )
        responses = priced.unionByName(
            batch.filter(~has_all_features()), allowMissingColumns=True
        )
        table.add(responses.select("request_id", outcome, "predicted"), batch_id)

    requests = stream_table(spark, data_dir, "price_requests", files_per_batch)
    requests = requests.select("request_id", "received_at", "features")
    run(
        deduplicate_stream(requests, "request_id", "received_at", lateness),
        write_batch,
        output_dir,
        interval,
    )
    return table.read()


def stream_feature_statistics(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each feature's range, mean and correlation with price over all sales so far."""
    output_dir = output_folder(spark, output, "feature_statistics")
    value = col("value")
    statistics = (
        stream_table(spark, data_dir, "vehicle_points", files_per_batch)
        .filter(is_usable_sale())
        .select("price", posexplode("features").alias("place", "value"))
        .groupBy((col("place") + 1).alias("feature_no"))
        .agg(
            count("*").alias("n_points"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
            mean(value).alias("mean_value"),
            pearson(value, col("price")).alias("pearson_r"),
        )
    )
    table = VersionedTable(spark, f"{output_dir}/statistics", statistics.schema)
    run(statistics, table.replace, output_dir, interval, mode="complete")
    return table.read()


def stream_guide_neighbors(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = PRICE_K,
    output: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the top-k comparables per guide vehicle and market over all sales so far.

    The output table is the only state: each micro-batch's candidates are merged with the previous
    top k and re-ranked.
    """
    output_dir = output_folder(spark, output, "guide_neighbors")
    table = VersionedTable(spark, f"{output_dir}/comparables", COMPARABLES_SCHEMA)
    guide_array = as_literal(guides(spark, data_dir).toDF("guide_id", "features"))
    rank = row_number().over(
        Window.partitionBy("guide_id", "market_id").orderBy("distance", "point_id")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        index = NeighborIndex(batch, "point_id", "price", rules=[same("market_id")])
        queries = (
            batch.select("market_id")
            .distinct()
            .select(inline(guide_array), "market_id")
        )
        new_neighbors = (
            knn_join(queries, index, k).withColumnsRenamed(SALE_NAMES).drop("features")
        )
        candidates = new_neighbors.unionByName(table.read(before=batch_id))
        top_k = candidates.withColumn("neighbor_rank", rank).filter(
            col("neighbor_rank") <= k
        )
        table.replace(top_k, batch_id)

    sales = stream_table(spark, data_dir, "vehicle_points", files_per_batch)
    run(sales.filter(is_usable_sale()), write_batch, output_dir, interval)
    return table.read()
