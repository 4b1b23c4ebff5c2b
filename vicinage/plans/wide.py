"""k-NN jobs on high-dimensional vectors. Rows without ``width`` finite values are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vicinage.functions.vectors import is_complete
from vicinage.operators.approximate import approx_nearest_neighbors
from vicinage.operators.experiments import build_holdout_experiment
from vicinage.operators.knn import knn_classify, knn_self_join, explode_neighbors
from vicinage.operators.splitting import HoldoutConfig, HoldoutSplits
from vicinage.sources.tables import read_table


def knn_join_wide(
    spark: SparkSession, data_dir: str, *, width: int = 64, k: int = 10
) -> DataFrame:
    """Find the exact k nearest neighbors of each vector, excluding itself."""
    neighbors = knn_self_join(_load_vectors(spark, data_dir, width), "vec_id", k)
    return explode_neighbors(neighbors.drop("features"))


def approx_knn_wide(
    spark: SparkSession,
    data_dir: str,
    *,
    width: int = 64,
    k: int = 10,
    max_excess: float = 0.03,
    min_recall: float = 0.9,
) -> DataFrame:
    """Find k approximate nearest neighbors of each vector, excluding itself.

    Distances exceed the exact ones by at most ``max_excess``, and overall recall is at least
    ``min_recall``.
    """
    vectors = _load_vectors(spark, data_dir, width)
    return explode_neighbors(
        approx_nearest_neighbors(vectors, "vec_id", k, max_excess, min_recall)
    )


def evaluate_wide_classification(
    spark: SparkSession,
    data_dir: str,
    *,
    width: int = 64,
    test_rows: int | None = 100,
    k: int = 50,
) -> DataFrame:
    """Classify each held-out vector by majority vote of its k nearest training vectors."""
    labeled = _load_vectors(spark, data_dir, width, "label").dropna(subset="label")
    splits = HoldoutSplits(
        labeled, "vec_id", ["label", "features"], HoldoutConfig(test_rows)
    )
    experiment = build_holdout_experiment(splits, "label")
    return knn_classify(experiment.tests, experiment.index, k)[
        "vec_id", "expected", "predicted"
    ]


def _load_vectors(
    spark: SparkSession, data_dir: str, width: int, *columns: str
) -> DataFrame:
    embeddings = read_table(spark, data_dir, "embeddings", spread=True)
    valid_embeddings = embeddings.filter(is_complete("embedding", width))
    return valid_embeddings.selectExpr("vec_id", "embedding AS features", *columns)
