"""Streaming jobs that ingest crawled listings and the listing change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, struct, when

from vicinage.operators.cleaning import (
    validate_lines,
    names,
    split_valid_and_rejected,
    clear_valid_line_text,
)
from vicinage.plans.inputs import load_vehicle_spec
from vicinage.sources.folders import materialize, output_folder
from vicinage.sources.stored import VersionedTable
from vicinage.sources.tables import stream_table
from vicinage.streaming.running import run
from vicinage.vehicles import is_valid_update


def stream_clean_records(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append incoming lines to ``clean`` as typed listings, or to ``quarantine`` with a reason."""
    output_dir = output_folder(spark, output, "clean_stream")
    spec = load_vehicle_spec(spark, data_dir)
    lines = stream_table(spark, data_dir, "listing_lines", files_per_batch)
    lines = clear_valid_line_text(validate_lines(lines, spec))
    codes = array(*names(spec.categories)).alias("codes")

    def route_records(validated: DataFrame) -> dict[str, DataFrame]:
        valid, rejected = split_valid_and_rejected(validated, spec)
        clean = valid.select("line_id", "file_name", *names(spec.numbers), codes)
        return {"quarantine": rejected, "clean": clean}

    tables = {
        name: VersionedTable(spark, f"{output_dir}/{name}", df.schema)
        for name, df in route_records(lines).items()
    }

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        for name, df in route_records(materialize(batch)).items():
            tables[name].add(df, batch_id)

    run(lines, write_batch, output_dir, interval)
    return tables["clean"].read()


def stream_upsert_listings(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest state of each changed listing, handling out-of-order updates.

    Updates are ordered by ``changed_at``, with ties broken by the highest ``update_id``. Deleted
    listings are retained as tombstones with ``is_live`` set to false.
    """
    output_dir = output_folder(spark, output, "listing_states")
    is_live = col("change_kind") == "upsert"
    change = struct(
        "changed_at",
        col("update_id").alias("last_update_id"),
        is_live.alias("is_live"),
        *(when(is_live, col(name)).alias(name) for name in ("market_id", "price")),
    )
    states = (
        stream_table(spark, data_dir, "listing_updates", files_per_batch)
        .filter(is_valid_update())
        .groupBy("listing_id")
        .agg(F.max(change).alias("latest"))
        .select("listing_id", "latest.*")
        .select(
            "listing_id",
            "last_update_id",
            "changed_at",
            "is_live",
            "market_id",
            "price",
        )
    )
    table = VersionedTable(
        spark, f"{output_dir}/listings", states.schema, key=["listing_id"]
    )
    run(states, table.add, output_dir, interval, mode="update")
    return table.read()
