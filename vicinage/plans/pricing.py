"""Jobs that predict vehicle prices with k-nearest neighbours (k-NN)."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    lit,
    size,
    transform,
    unix_date,
    when,
)

from vicinage.functions import numbers
from vicinage.functions.lists import array_quantile
from vicinage.functions.times import month_start
from vicinage.operators import knn
from vicinage.operators.cleaning import clean_records, convert_fields, names
from vicinage.operators.joins import null_safe_join
from vicinage.operators.neighbors import NeighborIndex, same
from vicinage.operators.scaling import as_ranges, fit_ranges, minmax_scale
from vicinage.plans import preparation
from vicinage.plans.inputs import (
    guides,
    listings,
    requests,
    sales,
    build_sales_index,
    load_vehicle_spec,
    cross_join_lookup,
)
from vicinage.sources.folders import list_completed_folders, materialize, output_folder
from vicinage.sources.small import collect_small
from vicinage.sources.stored import load, overwrite_table
from vicinage.sources.tables import read_table
from vicinage.vehicles import (
    PRICE_K,
    VOTE_K,
    FEATURE_COUNT,
    has_all_features,
    price_band,
)


def default_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid historical sales and derive the default k, the square root of the count."""
    count_df = sales(spark, data_dir).agg(count("*").alias("n_points"))
    return count_df.withColumn("k", numbers.default_k("n_points"))


def knn_regress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each request's price as the unweighted mean of its neighbours, with the default k."""
    index = build_sales_index(spark, data_dir)
    predictions_df = knn.knn_regress(requests(spark, data_dir), index)
    return predictions_df.select(
        "request_id", lit(knn.default_k(index.size)).alias("k"), "predicted"
    )


def knn_regress_rank(
    spark: SparkSession, data_dir: str, *, k: int = PRICE_K
) -> DataFrame:
    """Predict prices by rank-weighted mean, along with the neighbours' p10, p50 and p90 prices."""
    summary = {
        "predicted": col("rank_mean"),
        "low_price": array_quantile("labels", Fraction(1, 10)),
        "median_price": array_quantile("labels", Fraction(1, 2)),
        "high_price": array_quantile("labels", Fraction(9, 10)),
    }
    queries_df = requests(spark, data_dir)
    index = build_sales_index(spark, data_dir)
    neighbor_cols = ["labels", "rank_mean"]
    return index.nearest(
        queries_df, k, lists=neighbor_cols, summary=summary, keep=["request_id"]
    )


def approx_knn_regress(
    spark: SparkSession, data_dir: str, *, k: int = PRICE_K, omitted_weight: float = 0.1
) -> DataFrame:
    """Approximate each request's rank-weighted price using only the highest-weighted neighbours.

    The search skips the farthest ranks, whose combined weight is at most ``omitted_weight``.
    """
    queries_df = requests(spark, data_dir)
    index = build_sales_index(spark, data_dir)
    return knn.approx_knn_regress(
        queries_df, index, k, omitted_weight, keep=["request_id"]
    )


def knn_regress_corr(
    spark: SparkSession,
    data_dir: str,
    *,
    averaging: str = "plain",
    signed: bool = False,
) -> DataFrame:
    """Predict prices with the default k, weighting features by their correlation with price.

    With ``signed`` the weights keep their sign. Distant sales can then rank first, so the search
    must scan most of the sales history for every request.
    """
    queries_df = requests(spark, data_dir)
    index = build_sales_index(spark, data_dir)
    weights = knn.label_correlations(index, signed=signed)
    return knn.knn_regress(
        queries_df, index, averaging=averaging, weights=weights, keep=["request_id"]
    )


def knn_regress_corr_rank(
    spark: SparkSession, data_dir: str, *, signed: bool = False
) -> DataFrame:
    """Predict prices using correlation-weighted features and a rank-weighted mean."""
    return knn_regress_corr(spark, data_dir, averaging="rank", signed=signed)


def knn_regress_abs_corr(
    spark: SparkSession, data_dir: str, *, k: int = PRICE_K
) -> DataFrame:
    """Predict mean and rank-weighted prices, weighting features by absolute price correlation."""
    queries_df = requests(spark, data_dir)
    index = build_sales_index(spark, data_dir)
    summary = {"predicted_mean": col("plain_mean"), "predicted_rank": col("rank_mean")}
    mean_cols = ["plain_mean", "rank_mean"]
    weights = knn.label_correlations(index)
    return index.nearest(
        queries_df,
        k,
        weights=weights,
        lists=mean_cols,
        summary=summary,
        keep=["request_id"],
    )


def knn_classify(spark: SparkSession, data_dir: str, *, k: int = VOTE_K) -> DataFrame:
    """Predict each request's price band by majority vote of its k nearest sales."""
    banded_df = sales(spark, data_dir).withColumn("band", price_band())
    index = NeighborIndex(banded_df, "point_id", "band")
    predictions_df = knn.knn_classify(
        requests(spark, data_dir), index, k, keep=["request_id"]
    )
    return predictions_df.select(
        "request_id", col("predicted").alias("predicted_band"), "vote_share"
    )


def knn_regress_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each request's price from sales in the same market, with that market's default k."""
    sales_df = sales(spark, data_dir).dropna(subset="market_id")
    market_counts_df = sales_df.groupBy("market_id").agg(count("*").alias("n_points"))
    queries_df = (
        null_safe_join(
            requests(spark, data_dir, "market_id"),
            market_counts_df,
            ["market_id"],
            "left",
        )
        .fillna({"n_points": 0})
        .withColumn("k", numbers.default_k("n_points"))
    )
    index = NeighborIndex(sales_df, "point_id", "price", rules=[same("market_id")])
    keep_cols = ["request_id", "n_points", "k"]
    return knn.knn_regress(
        queries_df, index, col("k"), averaging="rank", keep=keep_cols
    )


def knn_regress_partial(
    spark: SparkSession, data_dir: str, *, k: int = PRICE_K
) -> DataFrame:
    """Predict prices for incomplete requests, computing distances on their known features only."""
    feature_mask = transform(
        "features", lambda x: when(numbers.is_finite(x), 1.0).otherwise(0.0)
    )
    incomplete_df = (
        read_table(spark, data_dir, "price_requests")
        .filter((size("features") == FEATURE_COUNT) & ~has_all_features())
        .select("request_id", "features")
        .distinct()
        .withColumn("n_known", size(array_remove(feature_mask, 0.0)))
        .filter("n_known > 0")
    )
    index = build_sales_index(spark, data_dir)
    predictions_df = knn.knn_regress(
        incomplete_df, index, k, averaging="rank", weights=feature_mask
    )
    return predictions_df.drop("features")


def price_listings(
    spark: SparkSession, data_dir: str, *, k: int = PRICE_K, output: str | None = None
) -> DataFrame:
    """Save a ``model`` fitted on the crawled lines, then write ``predictions`` for all listings."""
    folder = output_folder(spark, output, "priced_listings")
    model_path = f"{folder}/model"
    preparation.minmax_scale(spark, data_dir, output=model_path)
    return price_with_model(
        spark, data_dir, model=model_path, k=k, output=f"{folder}/predictions"
    )


def price_with_model(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str,
    k: int = PRICE_K,
    output: str | None = None,
) -> DataFrame:
    """Predict and write listing prices using a model saved by ``preparation.minmax_scale``.

    A listing with a missing or unparseable feature gets a null prediction. A listing's own price
    is not used as an input.
    """
    spec = load_vehicle_spec(spark, data_dir)
    ranges = collect_small(load(spark, f"{model}/ranges", preparation.RANGES_SCHEMA))
    points_df = load(spark, f"{model}/points", preparation.POINTS_SCHEMA)
    listings_df = convert_fields(
        listings(spark, data_dir, *names(spec.features)), spec.features
    )
    scaled_df = materialize(
        minmax_scale(listings_df, spec, as_ranges(ranges))["listing_id", "features"]
    )
    index = NeighborIndex(points_df, "line_id", "price")
    predictions_df = knn.knn_regress(
        scaled_df.filter(has_all_features()), index, k, averaging="rank"
    )
    result_df = predictions_df.unionByName(
        scaled_df.filter(~has_all_features()), allowMissingColumns=True
    )
    return overwrite_table(
        result_df.drop("features"), output_folder(spark, output, "predictions")
    )


def find_bargains(
    spark: SparkSession, data_dir: str, *, k: int = PRICE_K, max_ratio: float = 0.5
) -> DataFrame:
    """Return listings priced below ``max_ratio`` times the price predicted from similar listings.

    A listing's duplicates (reposts with equal price and features) are excluded as neighbours.
    """
    spec = load_vehicle_spec(spark, data_dir)
    clean_df = materialize(
        clean_records(listings(spark, data_dir, *names(spec.fields)), spec)
    )
    ranges = as_ranges(fit_ranges(clean_df, names(spec.numbers)).collect())
    points_df = minmax_scale(clean_df, spec, ranges).select(
        "listing_id", "price", "features"
    )
    points_df, index = knn.build_index_excluding_duplicates(
        points_df, "listing_id", "price"
    )
    return (
        knn.knn_regress(points_df, index, k, averaging="rank")
        .filter(col("price") < max_ratio * col("predicted"))
        .select("listing_id", "price", "predicted")
    )


def monthly_price_guide(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write each guide vehicle's predicted price per territory and month, partitioned by month.

    With ``month``, such as ``2024-03``, only that month is computed; other months are preserved.
    """
    folder = output_folder(spark, output, "price_guide")
    territories_df = (
        read_table(spark, data_dir, "markets")
        .dropna(subset="territory")
        .withColumn(
            "territory_no", F.min("market_id").over(Window.partitionBy("territory"))
        )
    )
    sales_df = (
        sales(spark, data_dir)
        .dropna(subset="sold_at")
        .join(territories_df, "market_id")
        .withColumn("sale_month", month_start("sold_at"))
        .withColumn("month_no", unix_date("sale_month"))
    )
    target_month = month and date.fromisoformat(f"{month}-01")
    if target_month:
        sales_df = sales_df.filter(col("sale_month") == target_month)
    groups_df = (
        sales_df.groupBy("territory", "territory_no", "sale_month", "month_no")
        .agg(count("*").alias("n_points"))
        .withColumn("k", numbers.default_k("n_points"))
    )
    queries_df = cross_join_lookup(
        groups_df, guides(spark, data_dir).toDF("guide_id", "features")
    )
    rules = [same("territory_no"), same("month_no")]
    index = NeighborIndex(sales_df, "point_id", "price", rules=rules)
    guide_df = knn.knn_regress(queries_df, index, col("k"), averaging="rank").select(
        "guide_id", "territory", "sale_month", "n_points", "k", "predicted"
    )
    if target_month and list_completed_folders(spark, folder):
        other_months_df = load(spark, folder, guide_df.schema).filter(
            col("sale_month") != target_month
        )
        guide_df = guide_df.unionByName(other_months_df)
    return overwrite_table(
        guide_df.repartition("sale_month"), folder, ["sale_month"]
    ).select(guide_df.columns)
