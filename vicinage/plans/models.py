"""Fit, save and apply parametric price models, which need no sales history at inference time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vicinage.operators.experiments import build_holdout_experiment
from vicinage.operators.knn import knn_regress
from vicinage.operators.models import LogLinearModel, fit_piecewise_linear, fit_linear
from vicinage.plans.inputs import requests, sales, split_sales
from vicinage.sources.folders import materialize, output_folder
from vicinage.vehicles import PRICE_K, FEATURE_COUNT


def linear_price_model(
    spark: SparkSession,
    data_dir: str,
    *,
    penalty: float = 0.0001,
    output: str | None = None,
) -> DataFrame:
    """Fit and save a baseline ridge regression on log price, then predict each request's price."""
    folder = output_folder(spark, output, "linear_model")
    fit_linear(
        sales(spark, data_dir, spread=True), "price", FEATURE_COUNT, penalty
    ).save(spark, folder)
    predicted = LogLinearModel.load(spark, folder).predicted()
    return requests(spark, data_dir).select("request_id", predicted.alias("predicted"))


def learned_price_model(
    spark: SparkSession, data_dir: str, *, k: int = PRICE_K, output: str | None = None
) -> DataFrame:
    """Fit and save a piecewise linear model, then compare its holdout predictions with k-NN."""
    folder = output_folder(spark, output, "curved_model")
    splits = split_sales(materialize(sales(spark, data_dir, spread=True)))
    fit_piecewise_linear(splits.training(), "price", FEATURE_COUNT).save(spark, folder)
    experiment = build_holdout_experiment(splits, "price")
    return knn_regress(experiment.tests, experiment.index, k, averaging="rank").select(
        "point_id",
        "expected",
        col("predicted").alias("knn_predicted"),
        LogLinearModel.load(spark, folder).predicted().alias("model_predicted"),
    )
