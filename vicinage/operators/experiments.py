"""Evaluate multiple k-NN prediction configs with a single neighbour search."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    when,
)

from vicinage.functions.lists import vote
from vicinage.functions.numbers import SEED, draw
from vicinage.operators.knn import AVERAGING_METHODS
from vicinage.operators.metrics import classification_report, error_aggregates
from vicinage.operators.neighbors import NeighborIndex, bit_unset, different, same
from vicinage.operators.splitting import HoldoutSplits
from vicinage.sources.small import collect_small, create_local_table

PREDICTION_METHODS = {**AVERAGING_METHODS, "vote": vote}


class PredictionConfig(NamedTuple):
    """Hyperparameters for predicting one run's test set. ``name`` labels the config in results.

    With ``compat``, label lists shorter than k are zero-padded before averaging.
    """

    k: int
    method: str = "rank"
    weights: Sequence[float] | None = None
    run: int = 0
    name: str = ""
    compat: bool = False


@dataclass(frozen=True)
class Experiment:
    """A test set (``run``, ``expected``, ``features``) and an index of its training points.

    The ``index`` rules filter the candidates for each test row. ``n_train`` maps each run to its
    training set size.
    """

    index: NeighborIndex
    tests: DataFrame
    n_train: Mapping[int, int]

    def predictions(self, configs: Sequence[PredictionConfig]) -> DataFrame:
        """Predict each test row once per config of its run.

        Adds ``setting`` (the config's index) and ``predicted``. Configs with the same run and
        weights share one search, using their largest k.
        """
        configs_by_search = defaultdict(list)
        for config_idx, config in enumerate(configs):
            if config.k < 1 and self.n_train.get(config.run):
                raise ValueError("k must be at least 1")
            weights = tuple(config.weights or [1.0] * self.index.width)
            entry = config_idx, config.k, config.method, config.compat
            configs_by_search[config.run, weights].append(entry)
        searches_df = create_local_table(
            self.tests.sparkSession,
            [
                (*key, max(entry[1] for entry in entries), entries)
                for key, entries in configs_by_search.items()
            ],
            "run int, weights array<double>, longest int,"
            "uses array<struct<setting: int, k: int, method: string, compat: boolean>>",
        )
        has_weights = any(config.weights for config in configs)
        neighbors_df = self.index.nearest(
            self.tests.join(broadcast(searches_df), "run"),
            col("longest"),
            weights=col("weights") if has_weights else None,
            lists=["labels"],
        )
        method_cases = (
            when(col("use.method") == method, PREDICTION_METHODS[method]("nearest"))
            for method in sorted(
                {config.method for config in configs} or AVERAGING_METHODS
            )
        )
        k, n_labels = col("use.k"), F.size("labels")
        padded_labels = concat("labels", array_repeat(lit(0.0), k - n_labels))
        needs_padding = col("use.compat") & n_labels.between(1, k - 1)
        top_k_labels = when(needs_padding, padded_labels).otherwise(
            F.slice("labels", 1, k)
        )
        return (
            neighbors_df.withColumn("use", explode("uses"))
            .withColumn("nearest", top_k_labels)
            .select(
                *self.tests.columns,
                "use.setting",
                coalesce(*method_cases).alias("predicted"),
            )
        )

    def regression_errors(self, configs: Sequence[PredictionConfig]) -> DataFrame:
        """Return ``name, run, k, method, n_train, n_test, mae, mape`` for each ``setting``."""
        errors_df = (
            self.predictions(configs)
            .groupBy("setting")
            .agg(*error_aggregates("n_test"))
        )
        return self._beside_settings(errors_df, configs)

    def classification_report(self, configs: Sequence[PredictionConfig]) -> DataFrame:
        """Like ``regression_errors``, but with classification metrics instead of errors."""
        scores_df = classification_report(self.predictions(configs), ["setting"])
        return self._beside_settings(
            scores_df.withColumnRenamed("n_pairs", "n_test"), configs
        )

    def errors_of_weights(
        self, candidates: Sequence[Sequence[float]], k: int
    ) -> list[tuple[float | None, float | None]]:
        """Return (mae, mape) of the rank-weighted mean per weight vector. Requires a single run."""
        [run] = self.n_train
        predictions_df = self.predictions(
            [PredictionConfig(k, "rank", weights, run) for weights in candidates]
        )
        rows = (
            predictions_df.groupBy("setting").agg(*error_aggregates("n_test")).collect()
        )
        errors = {row.setting: (row.mae, row.mape) for row in rows}
        return [
            errors.get(config_idx, (None, None))
            for config_idx in range(len(candidates))
        ]

    def _beside_settings(
        self, scores_df: DataFrame, configs: Sequence[PredictionConfig]
    ) -> DataFrame:
        configs_df = create_local_table(
            scores_df.sparkSession,
            [
                (config_idx, name, run, k, method, self.n_train.get(run, 0))
                for config_idx, (k, method, _, run, name, _) in enumerate(configs)
            ],
            "setting int, name string, run int, k int, method string, n_train bigint",
        )
        return configs_df.join(broadcast(scores_df), "setting", "left").fillna(
            {"n_test": 0}
        )


def build_holdout_experiment(splits: HoldoutSplits, label: str) -> Experiment:
    """Build an experiment that predicts ``label`` for each run's test set from its training set."""
    test_df = splits.tests().withColumnRenamed(label, "expected")
    if len(splits.runs) == 1:
        points_df = splits.training()
        size = splits.n_train[splits.runs[0]]
        rules = []
    else:
        points_df = splits.flagged
        size = splits.size
        rules = [bit_unset("held_out", "run_bit")]
    index = NeighborIndex(points_df, splits.id_column, label, rules=rules, size=size)
    return Experiment(index, test_df, splits.n_train)


def build_per_run_experiment(
    train_df: DataFrame, test_df: DataFrame, id_column: str, label: str
) -> Experiment:
    """Build an experiment with a separate training set for each value of ``run``."""
    n_train = dict(collect_small(train_df.groupBy("run").count()))
    size = sum(n_train.values())
    index = NeighborIndex(train_df, id_column, label, rules=[same("run")], size=size)
    return Experiment(index, test_df, n_train)


def cross_validation(
    points_df: DataFrame, id_column: str, label: str, n_folds: int, seed: int = SEED
) -> Experiment:
    """Build a single-run experiment that predicts each point from the other folds.

    Points with a duplicate (same label and features) in another fold are left out of the test set.
    """
    if n_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    folds_df = points_df.withColumn("fold", draw(id_column, 0, seed) % n_folds)
    # Count duplicates to avoid a join. Large groups span several folds, so the explode stays small.
    test_df = (
        folds_df.groupBy(col(label).alias("expected"), "features")
        .agg(
            F.min("fold").alias("fold"),
            F.max("fold").alias("last"),
            count("*").alias("twins"),
        )
        .filter("fold = last")
        .withColumn("run", explode(array_repeat(lit(0), col("twins").cast("int"))))
        .drop("last", "twins")
    )
    index = NeighborIndex(folds_df, id_column, label, rules=[different("fold")])
    return Experiment(index, test_df, {0: index.size})
