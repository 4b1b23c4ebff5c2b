"""Evaluate third-party appraisers' quotes against asking prices and final sale prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    grouping_id,
    isnotnull,
    lit,
    nvl2,
    when,
)

from vicinage.functions import aggregates
from vicinage.functions.numbers import is_finite
from vicinage.functions.times import HOUR_MICROS, epoch_micros
from vicinage.operators import metrics
from vicinage.operators.cleaning import KEPT, convert_fields, names
from vicinage.operators.joins import as_of_join, null_safe_join, salted_join
from vicinage.operators.knn import knn_regress
from vicinage.operators.neighbors import NeighborIndex
from vicinage.operators.scaling import minmax_scale
from vicinage.plans.inputs import CrawlDataset, listings, quotes
from vicinage.sources.folders import materialize
from vicinage.sources.tables import read_table
from vicinage.vehicles import (
    PRICE_K,
    VEHICLE,
    has_all_features,
    is_scorable_quote,
    price_band,
)


def mean_abs_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each appraiser's mean absolute error (MAE) against the asking price."""
    quotes_df = quotes(spark, data_dir, is_scorable_quote())
    return quotes_df.groupBy("appraiser").agg(aggregates.mean_abs_error().alias("mae"))


def mean_abs_pct_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each appraiser's mean absolute percentage error (MAPE) against the asking price."""
    quotes_df = quotes(spark, data_dir, is_scorable_quote())
    return quotes_df.groupBy("appraiser").agg(
        aggregates.mean_abs_pct_error().alias("mape")
    )


def regression_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up quote MAE and MAPE by appraiser and territory, by appraiser, and overall."""
    markets_df = read_table(spark, data_dir, "markets")
    grain_map = create_map(*map(lit, (0, "territory", 1, "appraiser", 3, "total")))
    return (
        quotes(spark, data_dir, is_scorable_quote(), "market_id")
        .join(markets_df, "market_id", "left")
        .rollup("appraiser", "territory")
        .agg(
            grain_map[grouping_id().cast("int")].alias("grain"),
            *metrics.error_aggregates("n_quotes"),
        )
        .select("grain", "appraiser", "territory", "n_quotes", "mae", "mape")
    )


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actual, predicted and correctly predicted labels per appraiser and price band."""
    counts_df = metrics.class_counts(_band_pairs(spark, data_dir), ["appraiser"])
    return counts_df.withColumnRenamed("class", "band")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report price band recall, precision and F1 per appraiser, in standard and compat variants."""
    report_df = metrics.classification_report(
        _band_pairs(spark, data_dir), ["appraiser"]
    )
    return report_df.withColumnRenamed("n_pairs", "n_quotes")


def recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the macro and compat recall of each appraiser's price bands."""
    report_df = classification_report(spark, data_dir)
    return report_df.select("appraiser", "macro_recall", "compat_recall")


def precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the micro and compat precision of each appraiser's price bands."""
    report_df = classification_report(spark, data_dir)
    return report_df.select("appraiser", "micro_precision", "compat_precision")


def score_quotes_on_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each appraiser's latest quote as of a deal's closing time against the final price."""
    deal_quotes_df = _join_latest_quotes(spark, data_dir, _load_deals(spark, data_dir))
    return deal_quotes_df.groupBy("appraiser").agg(*metrics.error_aggregates("n_deals"))


def compare_with_appraisers(
    spark: SparkSession, data_dir: str, *, k: int = PRICE_K
) -> DataFrame:
    """Compare each appraiser's error on final prices with that of a k-NN model on the crawl data.

    The model uses each listing's features as of closing time. Errors are computed only on deals
    priced by both the appraiser and the model.
    """
    crawl = CrawlDataset(spark, data_dir)
    deals_df = _load_deals(spark, data_dir)
    feature_cols = names(crawl.spec.features)
    updates_df = read_table(spark, data_dir, "listing_updates").filter(
        "change_kind = 'upsert'"
    )
    updates_df = updates_df.withColumn("time", epoch_micros("changed_at"))
    updates_df = updates_df.select("listing_id", "time", "update_id", *feature_cols)
    sold_df = as_of_join(deals_df, updates_df, ["listing_id"], "time", HOUR_MICROS)
    sold_df = null_safe_join(
        sold_df, listings(spark, data_dir, *feature_cols), ["listing_id"], "left"
    )
    sold_df = sold_df.withColumns(
        {name: nvl2("latest", f"latest.{name}", name) for name in feature_cols}
    )
    sold_df = minmax_scale(
        convert_fields(sold_df, crawl.spec.features), crawl.spec, crawl.ranges[KEPT]
    )
    sold_df = materialize(sold_df.select(*deals_df.columns, "features"))

    index = NeighborIndex(crawl.points(), "line_id", "price", size=crawl.size)
    complete_df = sold_df.filter(has_all_features())
    predictions_df = knn_regress(
        complete_df, index, k, averaging="rank", keep=deals_df.columns
    )
    predictions_df = predictions_df.unionByName(
        sold_df.filter(~has_all_features()), allowMissingColumns=True
    )
    predictions_df = materialize(
        predictions_df.drop("features").withColumnRenamed("predicted", "model")
    )
    deal_quotes_df = _join_latest_quotes(spark, data_dir, predictions_df)
    deal_quotes_df = deal_quotes_df.withColumn(
        "predicted", when(isnotnull("model"), col("predicted"))
    )
    return deal_quotes_df.groupBy("appraiser").agg(
        count("*").alias("n_deals"),
        count("model").alias("n_priced"),
        aggregates.mean_abs_error().alias("appraiser_mae"),
        aggregates.mean_abs_error(predicted="model").alias("model_mae"),
        aggregates.mean_abs_pct_error().alias("appraiser_mape"),
        aggregates.mean_abs_pct_error(predicted="model").alias("model_mape"),
    )


def _load_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        read_table(spark, data_dir, "closed_deals")
        .filter(VEHICLE.in_bounds("final_price"))
        .dropna(subset=["listing_id", "closed_at"])
        .select(
            "deal_id",
            "listing_id",
            epoch_micros("closed_at").alias("time"),
            "final_price",
        )
        .distinct()
    )


def _join_latest_quotes(
    spark: SparkSession, data_dir: str, deals: DataFrame
) -> DataFrame:
    """Join each deal to every appraiser's latest quote as of closing time.

    Adds the final price as ``expected`` and the quote as ``predicted``. Drops unmatched rows.
    """
    quotes_df = (
        read_table(spark, data_dir, "price_quotes")
        .filter(is_finite("quoted_price"))
        .dropna(subset=["listing_id", "quoted_at"])
        .withColumn("time", epoch_micros("quoted_at"))
        .select("listing_id", "appraiser", "time", "quote_id", "quoted_price")
    )
    join_keys = ["listing_id", "appraiser"]
    appraisers_df = quotes_df.select(join_keys).distinct()
    deal_appraisers_df = materialize(
        salted_join(deals, appraisers_df, ["listing_id"], spread_by="deal_id")
    )
    deal_quotes_df = as_of_join(
        deal_appraisers_df, quotes_df, join_keys, "time", HOUR_MICROS
    ).dropna(subset="latest")
    return deal_quotes_df.selectExpr(
        "*", "final_price AS expected", "latest.quoted_price AS predicted"
    )


def _band_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    in_bounds = VEHICLE.in_bounds("asking_price") & VEHICLE.in_bounds("quoted_price")
    band_cols = {name: price_band(name) for name in ("expected", "predicted")}
    return quotes(spark, data_dir, in_bounds).withColumns(band_cols)
