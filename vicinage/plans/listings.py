"""Jobs that maintain, validate and summarise a site's structured listings."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    max_by,
    size,
    struct,
    when,
)

from vicinage.functions.aggregates import mean, pearson, pearson_with_centres
from vicinage.operators import cleaning, joins, statistics
from vicinage.operators.cleaning import convert_fields, names
from vicinage.operators.imputation import impute_missing_features
from vicinage.plans.inputs import listings, priced_listings, load_vehicle_spec
from vicinage.sources import reports
from vicinage.sources.folders import materialize, output_folder
from vicinage.sources.stored import VersionedTable, overwrite_table
from vicinage.sources.tables import read_table
from vicinage.vehicles import (
    CODE_COLUMNS,
    PRICE_BANDS,
    VEHICLE,
    VOTE_K,
    is_valid_update,
    price_band,
)

LISTING_FIELDS = ["market_id", "make", "model_name", *names(VEHICLE.fields)]


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast price, year and odometer to numbers, keeping listings where all are finite decimals."""
    return cleaning.cast_numeric(
        listings(spark, data_dir, *names(VEHICLE.numbers)), VEHICLE
    )


def encode_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode the five categorical fields, dropping listings with an unknown category."""
    spec = load_vehicle_spec(spark, data_dir)
    return cleaning.encode_ordinal(
        listings(spark, data_dir, *names(spec.categories)), spec
    )


def filter_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the listings whose price lies strictly between the fixed lower and upper bounds."""
    return priced_listings(spark, data_dir)


def unknown_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings rejected for each category value missing from the code mappings.

    ``n_sole`` counts the listings where this value is the only unknown category.
    """
    categories = load_vehicle_spec(spark, data_dir).categories
    entry_sql = "named_struct('field_name', '{0}', 'raw_value', {0})".format
    entries = (
        when(field.value().isNull(), expr(entry_sql(field.name)))
        for field in categories
    )
    return (
        listings(spark, data_dir, *names(categories))
        .fillna("")
        .select(array_compact(array(*entries)).alias("unknown"))
        .select(inline("unknown"), (size("unknown") == 1).alias("sole"))
        .groupBy("field_name", "raw_value")
        .agg(count("*").alias("n_listings"), count_if("sole").alias("n_sole"))
    )


def filter_outliers_by_model(
    spark: SparkSession, data_dir: str, *, reach: float = 1.5
) -> DataFrame:
    """Return listings within the fixed price bounds that are outliers for their make and model.

    An outlier lies more than ``reach`` times the interquartile range (IQR) below Q1 or above Q3.
    """
    group_cols = ["make", "model_name"]
    priced_df = materialize(
        priced_listings(spark, data_dir, *group_cols).dropna(subset=group_cols)
    )
    quartiles = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    margin = reach * (col("q3") - col("q1"))
    fences_df = statistics.exact_quantiles(
        priced_df, "price", quartiles, group_cols
    ).withColumns({"low_fence": col("q1") - margin, "high_fence": col("q3") + margin})
    return (
        joins.null_safe_join(priced_df, fences_df, group_cols)
        .filter("price < low_fence OR price > high_fence")
        .select("listing_id", "price", "low_fence", "high_fence")
    )


def subtract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upserts that match no snapshot row on the eight raw vehicle fields."""
    upserts_df = read_table(spark, data_dir, "listing_updates").filter(
        "change_kind = 'upsert'"
    )
    snapshot_df = read_table(spark, data_dir, "listings")
    unmatched_df = joins.subtract_rows(upserts_df, snapshot_df, names(VEHICLE.fields))
    return unmatched_df.select("update_id", "listing_id", "price")


def write_results_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    header: tuple[str, ...] = ("Listing", "Make", "Model", "Price"),
    output: str | None = None,
) -> DataFrame:
    """Write each listing's id, make, model and price to a CSV folder, then read it back."""
    folder = output_folder(spark, output, "listings_csv")
    export_df = convert_fields(
        listings(spark, data_dir, "make", "model_name", "price"), [VEHICLE.label]
    )
    reports.write_results_csv(export_df, header, folder)
    return reports.read_results_csv(spark, folder, export_df.schema)


def merge_listing_updates(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored ``listings`` table, initialised from the snapshot.

    The latest change per listing is applied, with ties broken by the highest update id. Rows record
    their last change and deletes are kept as tombstones, so the merge is idempotent and batches
    may arrive in any order. Only changed rows are written. Updates with an unknown change kind go
    to ``rejected``.
    """
    folder = output_folder(spark, output, "merged_listings")
    feed_df = read_table(spark, data_dir, "listing_updates")
    updates_df = feed_df.filter(is_valid_update()).select(
        "listing_id",
        *LISTING_FIELDS,
        struct("changed_at", "update_id").alias("change"),
        (col("change_kind") == "upsert").alias("is_live"),
    )
    target_table = VersionedTable(
        spark, f"{folder}/listings", updates_df.schema, key=["listing_id"]
    )
    if not target_table.exists():
        null_change = lit(None).cast(updates_df.schema["change"].dataType)
        snapshot_df = listings(spark, data_dir, *LISTING_FIELDS)
        target_table.replace(
            snapshot_df.withColumns({"change": null_change, "is_live": lit(True)})
        )

    rejected_table = VersionedTable(
        spark, f"{folder}/rejected", feed_df.schema, key=["update_id"]
    )
    rejected_table.add(feed_df.filter(~is_valid_update()).distinct())
    latest_row = max_by(struct(*updates_df.columns), "change").alias("row")
    applied_df = (
        target_table.read()
        .dropna(subset="change")
        .selectExpr("listing_id", "change AS applied")
    )
    target_table.add(
        updates_df.groupBy("listing_id")
        .agg(latest_row)
        .join(applied_df, "listing_id", "left")
        .filter("applied IS NULL OR row.change > applied")
        .select("row.*")
    )
    last_update_id = col("change.update_id").alias("last_update_id")
    return (
        target_table.read()
        .filter("is_live")
        .select("listing_id", *LISTING_FIELDS, last_update_id)
    )


def fill_missing_fields(
    spark: SparkSession, data_dir: str, *, k: int = VOTE_K, output: str | None = None
) -> DataFrame:
    """Impute missing features by k-NN and write both the complete and the imputed listings.

    Listings with an unparseable value, or with every feature missing, are dropped.
    """
    spec = load_vehicle_spec(spark, data_dir)
    feature_cols = names(spec.features)
    blank_count = sum(
        (coalesce(name, lit("")) == "").cast("int") for name in feature_cols
    )
    listings_df = listings(spark, data_dir, *names(spec.fields)).withColumn(
        "n_blank", blank_count
    )
    null_count = sum(isnull(name).cast("int") for name in feature_cols)
    is_valid = (
        spec.in_bounds()
        & (null_count == col("n_blank"))
        & (null_count < len(feature_cols))
    )
    listings_df = materialize(convert_fields(listings_df, spec.fields).filter(is_valid))
    donors_df = listings_df.filter("n_blank = 0")
    result_df = donors_df.unionByName(
        impute_missing_features(
            listings_df.filter("n_blank > 0"), donors_df, "listing_id", spec, k
        )
    )
    return overwrite_table(
        result_df.withColumnsRenamed(CODE_COLUMNS),
        output_folder(spark, output, "completed"),
    )


def bucket_equal_width(
    spark: SparkSession, data_dir: str, *, bands: int = PRICE_BANDS
) -> DataFrame:
    """Compute the count and share of each market's listings in each equal-width price band."""
    band_low = VEHICLE.floor + (VEHICLE.ceiling - VEHICLE.floor) / bands * col("band")
    market_total = F.sum("n_listings").over(Window.partitionBy("market_id"))
    return (
        priced_listings(spark, data_dir, "market_id")
        .groupBy("market_id", price_band(bands=bands).alias("band"))
        .agg(count("*").alias("n_listings"))
        .select("market_id", "band", band_low.alias("band_low"), "n_listings")
        .withColumn("market_share", col("n_listings") / market_total)
    )


def group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common price band per make and model, treating null names as empty."""
    group_cols = ["make", "model_name"]
    banded_df = (
        priced_listings(spark, data_dir, *group_cols)
        .fillna("")
        .withColumn("band", price_band())
    )
    modes_df = statistics.group_mode(banded_df, "band", group_cols)
    return modes_df.withColumnsRenamed({"mode": "mode_band", "n_rows": "n_listings"})


def pearson_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate price with odometer for each make, centred on per-make and on global means."""
    priced_df = priced_listings(spark, data_dir, "make", "odometer")
    priced_df = convert_fields(
        priced_df, [field for field in VEHICLE.numbers if field.name == "odometer"]
    )
    priced_df = materialize(
        priced_df.dropna(subset="odometer").fillna("").drop("listing_id")
    )
    corr_cols = col("odometer"), col("price")
    global_means = priced_df.agg(*map(mean, corr_cols)).first()
    return priced_df.groupBy("make").agg(
        count("*").alias("n_listings"),
        pearson(*corr_cols).alias("r_own"),
        pearson_with_centres(*corr_cols, *global_means).alias("r_overall"),
    )
