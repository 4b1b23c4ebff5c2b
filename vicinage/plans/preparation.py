"""Prepare training data from crawled lines: ranges, percentiles, scaling and a holdout split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
)

from vicinage.functions.numbers import SEED
from vicinage.operators.cleaning import convert_fields, names, project_fields
from vicinage.operators.splitting import HoldoutConfig, HoldoutSplits
from vicinage.plans.inputs import (
    CrawlDataset,
    fit_line_ranges,
    read_parsed_lines,
    load_vehicle_spec,
)
from vicinage.sources.folders import output_folder
from vicinage.sources.small import create_local_table
from vicinage.sources.stored import overwrite_table
from vicinage.sources.tables import read_table
from vicinage.vehicles import VEHICLE

POINTS_SCHEMA = "line_id bigint, price double, band int, features array<double>"
RANGES_SCHEMA = "field_name string, lowest double, highest double"


def fit_ranges(spark: SparkSession, source: str) -> DataFrame:
    """Compute the min and max price, year and odometer for all parsed lines and for clean lines.

    The difference shows how much rejected lines would widen the scaling ranges and price bands.
    """
    spec = load_vehicle_spec(spark, source)
    ranges_df = fit_line_ranges(read_parsed_lines(spark, source, spec), spec)
    return ranges_df.withColumnsRenamed({"scope": "line_scope", "n_rows": "n_lines"})


def approx_feature_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: tuple[int, ...] = (1, 25, 50, 75, 99),
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate per-market percentiles of raw numeric fields, to choose bounds and scaling ranges.

    Each estimate is one of the n observed values, with a rank error of at most n / ``accuracy``.
    """
    lines_df = read_table(spark, data_dir, "listing_lines", spread=True)
    percentiles = percentile_approx(
        "value", [percent / 100 for percent in percents], accuracy
    )
    estimates = explode(map_from_arrays(lit(list(percents)), "estimates"))
    return (
        convert_fields(project_fields(lines_df, VEHICLE.numbers), VEHICLE.numbers)
        .unpivot("market_id", names(VEHICLE.numbers), "field_name", "value")
        .dropna(subset="value")
        .groupBy("market_id", "field_name")
        .agg(count("*").alias("n_values"), percentiles.alias("estimates"))
        .select("*", estimates.alias("pct", "estimate"))
        .select("market_id", "field_name", "pct", "n_values", "estimate")
    )


def minmax_scale(
    spark: SparkSession, source: str, *, compat: bool = False, output: str | None = None
) -> DataFrame:
    """Store each clean line's price, price band and seven features min-max scaled to [0, 1].

    Writes ``points`` and the fitted ``ranges``, which together form the model. Returns ``points``.
    """
    folder = output_folder(spark, output, "model")
    dataset = CrawlDataset(spark, source, compat=compat)
    ranges = [
        (name, *dataset.ranges[dataset.scope][name])
        for name in names(dataset.spec.fitted)
    ]
    overwrite_table(
        create_local_table(spark, ranges, RANGES_SCHEMA).coalesce(1), f"{folder}/ranges"
    )
    return overwrite_table(dataset.points(), f"{folder}/points")


def holdout_split(
    spark: SparkSession,
    source: str,
    *,
    test_rows: int | None = 1000,
    fraction: float = 0.2,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Split the clean lines deterministically and write the ``train`` and ``test`` tables.

    Returns each line's split role. A held-out line that duplicates a training line is ``dropped``.
    """
    folder = output_folder(spark, output, "split")
    config = HoldoutConfig(test_rows, fraction, seed)
    dataset = CrawlDataset(spark, source)
    value_cols = names(VEHICLE.fields)
    split_df = HoldoutSplits(
        dataset.records, "line_id", value_cols, config, size=dataset.size
    ).roles()
    for role in ("train", "test"):
        overwrite_table(
            split_df.filter(col("split_role") == role).drop("split_role"),
            f"{folder}/{role}",
        )
    return split_df.select("line_id", "split_role")
