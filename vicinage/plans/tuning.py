"""Tuning experiments on historical sales: k, feature selection, weights and training set size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_from_unix_date,
    explode,
    lit,
    unix_date,
    when,
)

from vicinage.functions.lists import vote
from vicinage.functions.numbers import is_sampled
from vicinage.functions.times import month_start
from vicinage.operators.experiments import (
    Experiment,
    PredictionConfig,
    cross_validation,
    build_holdout_experiment,
    build_per_run_experiment,
)
from vicinage.operators.knn import knn_regress, knn_self_join
from vicinage.operators.metrics import error_aggregates
from vicinage.operators.neighbors import NeighborIndex, between
from vicinage.operators.tuning import learn_weights, select_features
from vicinage.plans.inputs import sales, split_sales, weight_profiles
from vicinage.sources.folders import output_folder
from vicinage.sources.small import collect_small, create_local_table
from vicinage.sources.stored import overwrite_table
from vicinage.sources.tables import SCHEMAS
from vicinage.vehicles import PRICE_K, VOTE_K, FEATURE_COUNT, price_band

ERRORS = ("n_test", "mae", "mape")


def feature_ablation(
    spark: SparkSession, data_dir: str, *, k: int = PRICE_K
) -> DataFrame:
    """Compute holdout errors with each feature left out in turn; ``left_out`` 0 uses them all."""
    configs = [
        PredictionConfig(
            k, weights=[float(i + 1 != left_out) for i in range(FEATURE_COUNT)]
        )
        for left_out in range(FEATURE_COUNT + 1)
    ]
    errors_df = _build_price_experiment(spark, data_dir).regression_errors(configs)
    return errors_df.select(col("setting").alias("left_out"), *ERRORS)


def compare_weight_profiles(
    spark: SparkSession, data_dir: str, *, k: int = PRICE_K
) -> DataFrame:
    """Evaluate analysts' weight profiles on one holdout, by unweighted and rank-weighted mean."""
    configs = [
        PredictionConfig(k, averaging, profile.weights, name=profile.profile_name)
        for profile in collect_small(weight_profiles(spark, data_dir))
        for averaging in ("plain", "rank")
    ]
    errors_df = _build_price_experiment(spark, data_dir).regression_errors(configs)
    return errors_df.selectExpr("name AS profile_name", "method AS averaging", *ERRORS)


def learning_curve(
    spark: SparkSession, data_dir: str, *, k: int = PRICE_K, halvings: int = 5
) -> DataFrame:
    """Compute errors on one holdout for nested training samples of fraction 1, 1/2, 1/4, etc."""
    splits = split_sales(sales(spark, data_dir))
    sample_factors = [2**step for step in range(halvings + 1)]
    sampled_runs = array(
        *(when(is_sampled("point_id", 1, 1 / run), run) for run in sample_factors)
    )
    train_df = (
        splits.training().withColumn("run", explode(sampled_runs)).dropna(subset="run")
    )
    test_df = splits.tests().withColumnRenamed("price", "expected")
    test_df = test_df.withColumn("run", explode(lit(sample_factors)))
    experiment = build_per_run_experiment(train_df, test_df, "point_id", "price")
    errors_df = experiment.regression_errors(
        [PredictionConfig(k, run=run) for run in sample_factors]
    )
    return errors_df.select(col("run").alias("one_in"), "n_train", *ERRORS)


def cross_validate_k(
    spark: SparkSession,
    data_dir: str,
    *,
    ks: tuple[int, ...] = (5, 10, 15, 50, 105),
    folds: int = 5,
) -> DataFrame:
    """Cross-validate several values of k, predicting each sale from the other folds."""
    experiment = cross_validation(sales(spark, data_dir), "point_id", "price", folds)
    errors_df = experiment.regression_errors([PredictionConfig(k) for k in ks])
    # If all sales fall in one fold there is no training data, so report n_test as 0.
    return errors_df.selectExpr(
        "k", "if(mae IS NULL, 0L, n_test) AS n_test", "mae", "mape"
    )


def sweep_vote_k(
    spark: SparkSession,
    data_dir: str,
    *,
    first_k: int = 5,
    last_k: int = VOTE_K,
    step: int = 5,
) -> DataFrame:
    """Evaluate price band classification for a range of k values on one holdout."""
    banded_df = sales(spark, data_dir).withColumn("band", price_band())
    configs = [PredictionConfig(k, "vote") for k in range(first_k, last_k + 1, step)]
    report_df = build_holdout_experiment(
        split_sales(banded_df, "band"), "band"
    ).classification_report(configs)
    return report_df.select("k", "n_test", "macro_recall", "micro_precision", "f1")


def backtest_by_month(
    spark: SparkSession, data_dir: str, *, k: int = PRICE_K
) -> DataFrame:
    """Run a walk-forward backtest, predicting each month's sale prices from earlier months only.

    ``price_ratio`` is total predicted over total actual price, and deviates from 1 as prices drift.
    """
    sales_df = (
        sales(spark, data_dir)
        .dropna(subset="sold_at")
        .select(
            "point_id",
            "price",
            "features",
            unix_date(month_start("sold_at")).alias("month"),
        )
    )
    index = NeighborIndex(
        sales_df, "point_id", "price", rules=[between("month", "ever", "before")]
    )
    test_df = sales_df.withColumns(
        {"expected": col("price"), "ever": lit(-(2**31)), "before": col("month") - 1}
    )
    price_ratio = (F.sum("predicted") / F.sum("expected")).alias("price_ratio")
    # The unpartitioned window is safe because it runs over one row per month.
    prior_sales_count = F.sum("n_test").over(Window.orderBy("month")) - col("n_test")
    return (
        knn_regress(test_df, index, k, averaging="rank", keep=["month", "expected"])
        .groupBy("month")
        .agg(*error_aggregates("n_test"), price_ratio)
        .withColumn("n_train", prior_sales_count)
        .filter("n_train > 0")
        .withColumn("sale_month", date_from_unix_date("month"))
        .select("sale_month", "n_train", *ERRORS, "price_ratio")
    )


def leave_one_out_confusion(
    spark: SparkSession, data_dir: str, *, k: int = VOTE_K
) -> DataFrame:
    """Compute the price band confusion matrix using leave-one-out classification."""
    banded_df = sales(spark, data_dir).select(
        "point_id", "features", price_band().alias("band")
    )
    band_total = F.sum("n_points").over(Window.partitionBy("expected_band"))
    return (
        knn_self_join(banded_df, "point_id", k, label="band", lists=["labels"])
        .select(
            col("band").alias("expected_band"), vote("labels").alias("predicted_band")
        )
        .groupBy("expected_band", "predicted_band")
        .agg(count("predicted_band").alias("n_points"))
        .filter("n_points > 0")
        .withColumn("band_share", col("n_points") / band_total)
    )


def forward_feature_selection(
    spark: SparkSession, data_dir: str, *, k: int = PRICE_K
) -> DataFrame:
    """Greedily add the best remaining feature until the holdout error stops decreasing."""
    selected = select_features(_build_price_experiment(spark, data_dir), k)
    rows = [
        (step + 1, feature + 1, *errors)
        for step, (feature, *errors) in enumerate(selected)
    ]
    return create_local_table(
        spark, rows, "round_no int, feature_no int, mae double, mape double"
    )


def learn_feature_weights(
    spark: SparkSession, data_dir: str, *, k: int = PRICE_K, output: str | None = None
) -> DataFrame:
    """Learn feature weights on an inner holdout and evaluate them on the unseen outer holdout.

    The weights are saved as the profile ``learned``, using the ``weight_profiles`` table schema.
    """
    splits = split_sales(sales(spark, data_dir))
    inner_holdout = build_holdout_experiment(
        split_sales(splits.training(), run=1), "price"
    )
    weights, tuning_mae, baseline_tuning_mae = learn_weights(
        inner_holdout, FEATURE_COUNT, k
    )
    profile_df = create_local_table(
        spark, [("learned", weights)], SCHEMAS["weight_profiles"]
    )
    overwrite_table(profile_df, output_folder(spark, output, "learned_weights"))
    outer_holdout = build_holdout_experiment(splits, "price")
    test_errors, baseline_test_errors = outer_holdout.errors_of_weights(
        [weights, [1.0] * FEATURE_COUNT], k
    )
    return create_local_table(
        spark,
        [
            (
                weights,
                tuning_mae,
                test_errors[0],
                baseline_tuning_mae,
                baseline_test_errors[0],
            )
        ],
        "weights array<double>, tuning_mae double, test_mae double,"
        "plain_tuning_mae double, plain_test_mae double",
    )


def _build_price_experiment(spark: SparkSession, data_dir: str) -> Experiment:
    return build_holdout_experiment(split_sales(sales(spark, data_dir)), "price")
