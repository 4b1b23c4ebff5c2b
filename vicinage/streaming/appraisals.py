"""Streaming jobs that track appraisers' quote errors and join quotes to subsequent deals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    create_map,
    date_from_unix_date,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
    pmod,
    sequence,
    unix_micros,
    when,
    window,
)

from vicinage.functions.numbers import is_finite
from vicinage.functions.times import DAY_MICROS
from vicinage.operators.metrics import error_aggregates
from vicinage.session import task_count
from vicinage.sources.folders import output_folder
from vicinage.sources.stored import VersionedTable
from vicinage.sources.tables import read_table, stream_table
from vicinage.streaming.running import deduplicate_stream, run
from vicinage.vehicles import VEHICLE, is_scorable_quote

SHARES_PER_TASK = 8
MIN_SHARE = 32


def stream_rolling_errors(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = 7,
    lateness: str | None = None,
    output: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track errors per appraiser in sliding windows starting each midnight, counting late data."""
    output_dir = output_folder(spark, output, "rolling_errors")
    quotes = (
        stream_table(spark, data_dir, "price_quotes", files_per_batch)
        .filter(is_scorable_quote() & isnotnull("quoted_at"))
        .withColumnsRenamed({"asking_price": "expected", "quoted_price": "predicted"})
        .select("quote_id", "quoted_at", "appraiser", "expected", "predicted")
    )
    start_date = date_from_unix_date(
        (unix_micros("window.start") / DAY_MICROS).cast("int")
    )
    errors = (
        deduplicate_stream(quotes, "quote_id", "quoted_at", lateness)
        .groupBy(window("quoted_at", f"{days} days", "1 day"), "appraiser")
        .agg(*error_aggregates("n_quotes"))
        .select(
            start_date.alias("window_start"), "appraiser", "n_quotes", "mae", "mape"
        )
    )
    upsert_key = ["window_start", "appraiser"]
    table = VersionedTable(spark, f"{output_dir}/errors", errors.schema, upsert_key)
    run(errors, table.add, output_dir, interval, mode="update")
    return table.read()


def stream_match_deals(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = 30,
    lateness: str | None = None,
    output: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join each quote to the deals on its listing that close within ``days`` days after it.

    Either side may arrive first. The join key includes a time bucket, so a deal is never compared
    with a listing's full history. Hot listings are salted to distribute their quotes across tasks.
    """
    output_dir = output_folder(spark, output, "matched_deals")
    window_micros = days * DAY_MICROS

    def to_bucket(micros: Column) -> Column:
        return floor(micros / window_micros)

    num_salts = _salts_by_listing(spark, data_dir, f"{output_dir}/salts")
    quoted_at = unix_micros("quoted_at")
    closed_at = unix_micros("closed_at")
    quotes = (
        stream_table(spark, data_dir, "price_quotes", files_per_batch)
        .filter(is_finite("quoted_price"))
        .selectExpr("quote_id", "listing_id", "quoted_at", "quoted_price AS predicted")
        .dropna()
        .transform(deduplicate_stream, "quote_id", "quoted_at", lateness)
        .withColumns(
            {
                "period": to_bucket(quoted_at),
                "salt": pmod(F.hash("quote_id"), num_salts),
            }
        )
    )
    deals = (
        stream_table(spark, data_dir, "closed_deals", files_per_batch)
        .filter(VEHICLE.in_bounds("final_price"))
        .selectExpr("deal_id", "listing_id", "closed_at", "final_price AS expected")
        .dropna()
        .transform(deduplicate_stream, "deal_id", "closed_at", lateness)
        .withColumn(
            "period",
            explode(array(to_bucket(closed_at - window_micros), to_bucket(closed_at))),
        )
        .withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
    )
    # Spark uses the time range condition to evict state, but evaluates day intervals in the session
    # time zone. Pad the range by one day and apply the exact filter after the join.
    time_range = f"closed_at BETWEEN quoted_at AND quoted_at + INTERVAL {days + 1} DAYS"
    matches = (
        quotes.join(deals, ["listing_id", "period", "salt"])
        .filter(expr(time_range) & (closed_at - quoted_at <= window_micros))
        .select("quote_id", "deal_id", "listing_id", "expected", "predicted")
    )
    table = VersionedTable(spark, f"{output_dir}/pairs", matches.schema)
    run(matches, table.add, output_dir, interval)
    return table.read()


def _salts_by_listing(spark: SparkSession, data_dir: str, path: str) -> Column:
    """Return each listing's salt count, which scales with its quote volume and is usually 1.

    Salts are part of the streaming state, so the counts are computed on the first run and saved.
    """
    table = VersionedTable(spark, path, "listing_id bigint, salts int")
    if not table.exists():
        quotes = read_table(spark, data_dir, "price_quotes").dropna(subset="listing_id")
        rows_per_salt = max(
            quotes.count() / (SHARES_PER_TASK * task_count(spark)), MIN_SHARE
        )
        num_salts = ceil(count("*") / rows_per_salt).cast("int").alias("salts")
        table.replace(quotes.groupBy("listing_id").agg(num_salts).filter("salts > 1"))
    hot_key_salts = dict(table.read().collect())
    salt_map = create_map(
        *(lit(value) for entry in hot_key_salts.items() for value in entry)
    )
    listing_salts = salt_map.cast("map<bigint, int>")[col("listing_id")]
    return when(col("listing_id").isin(list(hot_key_salts)), listing_salts).otherwise(1)
