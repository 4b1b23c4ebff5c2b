"""Schemas and readers for the input tables, each a file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vicinage.sources.folders import exists, size_in_bytes

_VEHICLE_FIELDS = """market_id bigint, make string, model_name string, price string,
    model_year string, vehicle_condition string, cylinders string, fuel string, odometer string,
    title_status string, transmission string"""

SCHEMAS = {
    "listing_lines": """line_id bigint, market_id bigint, file_name string,
        fetched_at timestamp_ntz, line_text string""",
    "listings": f"listing_id bigint, {_VEHICLE_FIELDS}, posted_at timestamp_ntz",
    "listing_updates": f"""update_id bigint, listing_id bigint, change_kind string,
        changed_at timestamp_ntz, received_at timestamp_ntz, {_VEHICLE_FIELDS}""",
    "vehicle_points": """point_id bigint, market_id bigint, sold_at timestamp_ntz, price double,
        features array<double>""",
    "price_requests": """request_id bigint, market_id bigint, requested_at timestamp_ntz,
        received_at timestamp_ntz, features array<double>""",
    "price_quotes": """quote_id bigint, listing_id bigint, market_id bigint, appraiser string,
        quoted_at timestamp_ntz, received_at timestamp_ntz, asking_price double,
        quoted_price double""",
    "closed_deals": """deal_id bigint, listing_id bigint, closed_at timestamp_ntz,
        received_at timestamp_ntz, final_price double""",
    "markets": "market_id bigint, market_name string, territory string",
    "category_codes": "field_name string, category string, code int",
    "weight_profiles": "profile_name string, weights array<double>",
    "guide_points": "guide_id bigint, guide_name string, features array<double>",
    "embeddings": "vec_id bigint, embedding array<double>, label int",
}

# Bytes per core. Below the lower bound a shuffle costs more than it saves; above the upper bound
# the scan already uses every core.
REPARTITION_BYTES_RANGE = (256 << 10, 32 << 20)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return exists(spark, table_path(data_dir, name))


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job.

    Set ``spread`` when per-row processing is expensive; see ``repartition_small_table``.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return repartition_small_table(df, table_path(data_dir, name)) if spread else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path must be a directory, whereas a glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def repartition_small_table(df: DataFrame, path: str) -> DataFrame:
    """Repartition a table with a few mid-sized files across all cores. Skip large tables.

    A Parquet row group cannot be split across tasks, so such a table would leave cores idle.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= cores:
        return df
    should_repartition = (
        REPARTITION_BYTES_RANGE[0]
        < size_in_bytes(spark, path) / cores
        < REPARTITION_BYTES_RANGE[1]
    )
    return df.repartition(cores, df.columns[0]) if should_repartition else df
