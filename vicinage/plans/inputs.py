"""Readers for the valid rows of each input table. Redelivered rows are deduplicated."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit

from vicinage.functions.numbers import equal_width_band
from vicinage.functions.vectors import is_complete
from vicinage.operators.cleaning import (
    KEPT,
    RecordSpec,
    convert_fields,
    filter_outliers,
    validate_lines,
    names,
)
from vicinage.operators.neighbors import NeighborIndex
from vicinage.operators.scaling import as_ranges, fit_ranges, minmax_scale
from vicinage.operators.splitting import HoldoutConfig, HoldoutSplits
from vicinage.sources.folders import is_parquet, materialize
from vicinage.sources.small import as_literal
from vicinage.sources.tables import has_table, read_table
from vicinage.sources.text import read_numbered_lines
from vicinage.vehicles import (
    PRICE_BANDS,
    VEHICLE,
    FEATURE_COUNT,
    has_all_features,
    is_usable_sale,
)


def load_vehicle_spec(spark: SparkSession, data_dir: str) -> RecordSpec:
    """Return the vehicle record spec, using the folder's ``category_codes`` table if present."""
    if has_table(spark, data_dir, "category_codes"):
        return VEHICLE.with_codes(read_table(spark, data_dir, "category_codes"))
    return VEHICLE


def read_crawled_lines(
    spark: SparkSession,
    source: str,
    digest: Callable[[DataFrame], DataFrame] = lambda lines: lines,
) -> DataFrame:
    """Read crawled lines and apply the ``digest`` transformation to them.

    ``source`` is a data folder with a ``listing_lines`` table, the table itself, or raw text files.
    """
    if has_table(spark, source, "listing_lines"):
        return digest(read_table(spark, source, "listing_lines", spread=True))
    if not is_parquet(spark, source):
        return read_numbered_lines(spark, source, digest)
    lines = spark.read.option("recursiveFileLookup", True).parquet(source)
    if not {"line_id", "file_name", "line_text"} <= set(lines.columns):
        raise ValueError(f"{source} holds Parquet, but no table of crawled lines")
    return digest(lines)


def read_validated_lines(
    spark: SparkSession, source: str, spec: RecordSpec, quoted: bool = False
) -> DataFrame:
    """Return each crawled line's typed fields and validation ``outcome``, without the raw text."""
    return read_crawled_lines(
        spark,
        source,
        lambda lines: validate_lines(lines, spec, quoted=quoted).drop("line_text"),
    )


def read_parsed_lines(
    spark: SparkSession, source: str, spec: RecordSpec, quoted: bool = False
) -> DataFrame:
    """Return typed rows for lines whose numeric fields parse, with ``kept`` flagging valid ones."""
    parsed = read_validated_lines(spark, source, spec, quoted).dropna(
        subset=names(spec.numbers)
    )
    return parsed.select(
        "line_id", *names(spec.fields), (col("outcome") == KEPT).alias("kept")
    )


def fit_line_ranges(parsed: DataFrame, spec: RecordSpec) -> DataFrame:
    """Compute numeric field ranges over all ``parsed`` rows and over the valid (``kept``) ones."""
    return fit_ranges(
        parsed, names(spec.numbers), {"parsed": lit(True), KEPT: col("kept")}
    )


class CrawlDataset:
    """Crawled lines, parsed once and then scaled into labelled points.

    With ``compat``, lines that parse but fail validation still contribute to the scaling ranges and
    price bands, matching legacy reports. With ``quoted``, CSV quoting is honoured.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        *,
        floor: float = VEHICLE.floor,
        ceiling: float = VEHICLE.ceiling,
        quoted: bool = False,
        compat: bool = False,
    ):
        self.spec = replace(
            load_vehicle_spec(spark, source), floor=floor, ceiling=ceiling
        )
        self.scope = "parsed" if compat else KEPT
        parsed = materialize(read_parsed_lines(spark, source, self.spec, quoted))
        self.records = parsed.filter("kept").drop("kept")
        range_rows = fit_line_ranges(parsed, self.spec).collect()
        self.size: int = next(row.n_rows for row in range_rows if row.scope == KEPT)
        self.ranges = {
            scope: as_ranges(row for row in range_rows if row.scope == scope)
            for scope in (KEPT, "parsed")
        }

    def points(self, bands: int = PRICE_BANDS) -> DataFrame:
        """Return ``line_id, price, band, features`` for the valid rows."""
        observed_bounds = (
            price for price in self.ranges[self.scope]["price"] if price is not None
        )
        bounds = [self.spec.floor, self.spec.ceiling, *observed_bounds]
        band = equal_width_band("price", min(bounds), max(bounds), bands)
        scaled = minmax_scale(self.records, self.spec, self.ranges[self.scope])
        return scaled.select("line_id", "price", band.alias("band"), "features")

    def splits(
        self,
        holdout: HoldoutConfig = HoldoutConfig(),
        runs: range = range(1),
        label: str = "price",
        bands: int = PRICE_BANDS,
    ) -> HoldoutSplits:
        """Build holdout splits, matching train/test duplicates on ``label`` and features."""
        points = self.points(bands).select("line_id", label, "features")
        return HoldoutSplits(
            points, "line_id", [label, "features"], holdout, runs, self.size
        )


def listings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "listings")
        .select("listing_id", *columns)
        .distinct()
    )


def priced_listings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read listings, parse ``price`` as a number, and keep those priced within bounds."""
    listings_df = convert_fields(
        listings(spark, data_dir, "price", *columns), [VEHICLE.label]
    )
    return filter_outliers(listings_df, VEHICLE)


def sales(spark: SparkSession, data_dir: str, *, spread: bool = False) -> DataFrame:
    """Read historical sales with a price within bounds and a complete feature vector."""
    return read_table(spark, data_dir, "vehicle_points", spread=spread).filter(
        is_usable_sale()
    )


def build_sales_index(
    spark: SparkSession, data_dir: str, *, serving: bool = False
) -> NeighborIndex:
    """Build a nearest-neighbour index of sold vehicles, with price as the label."""
    return NeighborIndex(sales(spark, data_dir), "point_id", "price", serving=serving)


def split_sales(points: DataFrame, label: str = "price", run: int = 0) -> HoldoutSplits:
    """Build a holdout split of sales, matching train/test duplicates on ``label`` and features."""
    dedup_keys = [label, "features"]
    return HoldoutSplits(
        points.select("point_id", *dedup_keys),
        "point_id",
        dedup_keys,
        runs=range(run, run + 1),
    )


def requests(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read price requests with a complete feature vector."""
    valid_df = read_table(spark, data_dir, "price_requests").filter(has_all_features())
    return valid_df.select("request_id", "features", *columns).distinct()


def quotes(
    spark: SparkSession, data_dir: str, usable: Column, *columns: str
) -> DataFrame:
    """Read quotes that match the ``usable`` predicate.

    The asking price is aliased to ``expected`` and the quoted price to ``predicted``.
    """
    price_cols = col("asking_price").alias("expected"), col("quoted_price").alias(
        "predicted"
    )
    quotes_df = read_table(spark, data_dir, "price_quotes").filter(usable)
    return quotes_df.select("quote_id", "appraiser", *price_cols, *columns).distinct()


def guides(spark: SparkSession, data_dir: str) -> DataFrame:
    guides_df = read_table(spark, data_dir, "guide_points").filter(has_all_features())
    return guides_df.select("guide_id", col("features").alias("guide_features"))


def weight_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weight_profiles").filter(
        is_complete("weights", FEATURE_COUNT)
    )


def cross_join_lookup(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Cross join ``df`` with a small parameter lookup table, after checking the lookup's size."""
    return df.select("*", inline(as_literal(lookup_df)))
