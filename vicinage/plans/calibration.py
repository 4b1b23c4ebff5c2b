"""Calibrate k-NN price predictions on the sales archive and measure feature effects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    expr,
    first,
    floor,
    inline,
    isnull,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from vicinage.operators.joins import null_safe_join
from vicinage.operators.knn import knn_regress, build_index_excluding_duplicates
from vicinage.operators.statistics import values_at_ranks
from vicinage.plans.inputs import requests, sales, build_sales_index, cross_join_lookup
from vicinage.sources.folders import materialize, output_folder
from vicinage.sources.small import create_local_table
from vicinage.sources.stored import overwrite_table
from vicinage.vehicles import PRICE_K, VEHICLE

# With fewer ratios, even the min-max interval covers less than 90% of new observations.
MIN_RATIOS = 19
# 1-based quantile ranks among n ratios sorted in ascending order.
RATIO_POSITIONS = {
    "low": lambda n: floor((n + 1) / 20),
    "corrected": lambda n: ceil(n / 2),
    "high": lambda n: ceil(19 * (n + 1) / 20),
}


def calibrate_prices(
    spark: SparkSession, data_dir: str, *, k: int = PRICE_K, output: str | None = None
) -> DataFrame:
    """Return a market-calibrated price and a 90% prediction interval for each request.

    Each sale gets a leave-one-out prediction that also excludes its duplicates. Three quantiles of
    the actual-to-predicted ratio are stored per market. Archive-wide quantiles are stored under a
    null ``market_id`` and used as the fallback for markets with too few ratios.
    """
    points_df, leave_one_out_index = build_index_excluding_duplicates(
        sales(spark, data_dir).drop("sold_at"), "point_id", "price"
    )
    calibration_df = knn_regress(
        points_df, leave_one_out_index, k, averaging="rank", keep=["market_id", "price"]
    )
    ratios_df = materialize(
        calibration_df.selectExpr("market_id", "price / predicted AS ratio")
    )
    global_ratios_df = ratios_df.drop("market_id")
    ratios_df = ratios_df.dropna(subset="market_id").unionByName(
        global_ratios_df, allowMissingColumns=True
    )
    quantiles_df = values_at_ranks(ratios_df, "ratio", RATIO_POSITIONS, ["market_id"])
    stored_quantiles_df = overwrite_table(
        quantiles_df, output_folder(spark, output, "price_ratios")
    )

    requests_df = requests(spark, data_dir, "market_id")
    index = build_sales_index(spark, data_dir)
    predictions_df = knn_regress(
        requests_df, index, k, averaging="rank", keep=["request_id", "market_id"]
    )
    has_enough_ratios = col("n_values") >= MIN_RATIOS
    predictions_df = null_safe_join(
        predictions_df,
        stored_quantiles_df.filter(has_enough_ratios),
        ["market_id"],
        "left",
    )
    if global_row := stored_quantiles_df.filter(isnull("market_id")).first():
        predictions_df = predictions_df.fillna(
            {name: x for name, x in global_row.asDict().items() if x is not None}
        )
    price_cols = (
        when(has_enough_ratios, col("predicted") * col(name)).alias(f"{name}_price")
        for name in RATIO_POSITIONS
    )
    n_ratios = zeroifnull("n_values").alias("n_ratios")
    return predictions_df.select("request_id", "predicted", n_ratios, *price_cols)


def feature_price_curves(
    spark: SparkSession, data_dir: str, *, k: int = PRICE_K, steps: int = 10
) -> DataFrame:
    """Compute partial dependence curves by repricing all requests across each feature's range.

    Categorical features take each of their values; numeric features vary in ``steps`` equal steps.
    """
    step_counts = [
        len(field.codes) - 1 if field.codes else steps for field in VEHICLE.features
    ]
    levels = [
        (i, j, j / n_steps)
        for i, n_steps in enumerate(step_counts, start=1)
        for j in range(n_steps + 1)
    ]
    # Feature 0 is the baseline: the unmodified requests.
    schema = "feature_no int, level_no int, feature_value double"
    levels = create_local_table(spark, [(0, 0, 0.0), *levels], schema)
    variants_df = _build_feature_variants(requests(spark, data_dir), levels)
    index = build_sales_index(spark, data_dir)
    predictions_df = knn_regress(variants_df, index, k, averaging="rank", keep=["uses"])
    predictions_df = predictions_df.select(inline("uses"), "predicted")
    n_requests = zeroifnull(F.sum("count"))
    means_df = (
        predictions_df.unionByName(levels, allowMissingColumns=True)
        .groupBy(levels.columns)
        .agg(
            n_requests.alias("n_requests"),
            try_divide(F.sum(col("count") * col("predicted")), n_requests).alias(
                "mean_price"
            ),
        )
    )
    baseline_price = first("mean_price").over(Window.orderBy("feature_no"))
    return means_df.withColumn(
        "price_ratio", col("mean_price") / baseline_price
    ).filter("feature_no > 0")


def _build_feature_variants(vehicles_df: DataFrame, levels_df: DataFrame) -> DataFrame:
    """Build the distinct vectors obtained by setting one feature at a time to each of its levels.

    The ``uses`` column holds each vector's vehicle counts by level. Vehicles that differ only in
    the varied feature are aggregated before the join fans them out to one row per level.
    """

    def replace_feature(value_expr: str) -> Column:
        return expr(
            f"transform(features, (x, i) -> if(i + 1 = feature_no, {value_expr}, x))"
        )

    return materialize(
        cross_join_lookup(
            vehicles_df.groupBy("features").count(),
            levels_df.select("feature_no").distinct(),
        )
        .groupBy("feature_no", replace_feature("0D").alias("features"))
        .agg(F.sum("count").alias("count"))
        .join(broadcast(levels_df), "feature_no")
        .groupBy(replace_feature("feature_value").alias("features"))
        .agg(collect_list(struct(*levels_df.columns, "count")).alias("uses"))
    )
