"""End-to-end evaluation of k-NN price prediction on crawled listings.

``source`` is a data folder, or a text file, folder or glob pattern of raw CSV lines. ``floor`` and
``ceiling`` bound the prices. About ``test_rows`` rows are held out, capped at ``fraction`` of the
dataset. See ``CrawlDataset`` for ``quoted`` and ``compat``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import partial, reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, posexplode

from vicinage.functions.numbers import SEED
from vicinage.operators.cleaning import KEPT, names
from vicinage.operators.experiments import (
    PredictionConfig,
    build_holdout_experiment,
    build_per_run_experiment,
)
from vicinage.operators.knn import default_k, knn_regress
from vicinage.operators.metrics import CLASSIFICATION_SCORES, error_aggregates
from vicinage.operators.scaling import scaled_features
from vicinage.operators.splitting import MAX_RUNS, HoldoutConfig, HoldoutSplits
from vicinage.operators.statistics import correlation_weights, exact_quantiles
from vicinage.plans.inputs import CrawlDataset
from vicinage.sources.folders import materialize, output_folder
from vicinage.sources.reports import check_header, write_results_csv
from vicinage.sources.small import collect_small
from vicinage.sources.stored import VersionedTable, overwrite_table
from vicinage.vehicles import PRICE_BANDS, PRICE_K, VEHICLE, VOTE_K, FEATURE_COUNT


class WeightingScheme(NamedTuple):
    """A neighbour averaging method, and whether to weight features by correlation with price."""

    name: str
    averaging: str
    by_correlation: bool


# The headers of the two CSV reports, and the weighting schemes in report order.
K_HEADER = ("K", "Average Error", "Average Percent Error")
WEIGHTING_HEADER = ("Test", "Average Error", "Average Percent Error")
SCHEMES = (
    WeightingScheme("No Weights", "plain", by_correlation=False),
    WeightingScheme("Positional Weight", "rank", by_correlation=False),
    WeightingScheme("Correlation Weight", "plain", by_correlation=True),
    WeightingScheme("Correlation & Positional Weight", "rank", by_correlation=True),
)
SWEEP_SCHEMA = (
    "trial int, k int, n_test bigint, mae double, mape double, options string"
)


def evaluate_regression(
    spark: SparkSession,
    source: str,
    *,
    floor: float = VEHICLE.floor,
    ceiling: float = VEHICLE.ceiling,
    test_rows: int | None = 1000,
    fraction: float = 0.2,
    seed: int = SEED,
    k: int = PRICE_K,
    quoted: bool = False,
    compat: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Evaluate rank-weighted k-NN price regression on a holdout set.

    Writes the actual and predicted price of each test row, and returns one row of error metrics.
    """
    dataset = CrawlDataset(
        spark, source, floor=floor, ceiling=ceiling, quoted=quoted, compat=compat
    )
    predictions, n_train = _predict_holdout(
        dataset, HoldoutConfig(test_rows, fraction, seed), k, compat
    )
    predictions = overwrite_table(
        predictions, output_folder(spark, output, "prediction_pairs")
    )
    return predictions.agg(
        lit(n_train).cast("bigint").alias("n_train"), *error_aggregates("n_test")
    )


def prediction_pairs(
    spark: SparkSession,
    source: str,
    *,
    k: int = PRICE_K,
    floor: float = VEHICLE.floor,
    ceiling: float = VEHICLE.ceiling,
    test_rows: int | None = 1000,
    fraction: float = 0.2,
    seed: int = SEED,
    quoted: bool = False,
    compat: bool = False,
) -> DataFrame:
    """Return the actual and predicted price of each held-out listing."""
    dataset = CrawlDataset(
        spark, source, floor=floor, ceiling=ceiling, quoted=quoted, compat=compat
    )
    return _predict_holdout(
        dataset, HoldoutConfig(test_rows, fraction, seed), k, compat
    )[0]


def evaluate_classification(
    spark: SparkSession,
    source: str,
    *,
    floor: float = VEHICLE.floor,
    ceiling: float = VEHICLE.ceiling,
    bands: int = PRICE_BANDS,
    test_rows: int | None = 100,
    fraction: float = 0.2,
    seed: int = SEED,
    k: int = VOTE_K,
    quoted: bool = False,
    compat: bool = False,
) -> DataFrame:
    """Report recall, precision and F1 for majority-vote k-NN classification of price bands."""
    dataset = CrawlDataset(
        spark, source, floor=floor, ceiling=ceiling, quoted=quoted, compat=compat
    )
    splits = dataset.splits(
        HoldoutConfig(test_rows, fraction, seed), label="band", bands=bands
    )
    report = build_holdout_experiment(splits, "band").classification_report(
        [PredictionConfig(k, "vote")]
    )
    return report.select("n_train", "n_test", *CLASSIFICATION_SCORES)


def sweep_k(
    spark: SparkSession,
    source: str,
    *,
    first_k: int = 50,
    last_k: int = 600,
    step: int = 55,
    trials: int = 1,
    resample: bool = True,
    floor: float = VEHICLE.floor,
    ceiling: float = VEHICLE.ceiling,
    test_rows: int | None = 1000,
    fraction: float = 0.2,
    seed: int = SEED,
    quoted: bool = False,
    compat: bool = False,
    header: tuple[str, ...] = K_HEADER,
    output: str | None = None,
) -> DataFrame:
    """Measure the price error over a range of k and write a CSV report, one row per k and trial.

    With ``resample``, each row uses its own holdout split. Otherwise, all k values in a trial share
    a split, which keeps sampling noise out of the comparison and needs only one neighbour search
    per trial. With multiple trials, the returned DataFrame starts with a ``trial`` column.
    """
    check_header(header, len(K_HEADER))
    grid = list(product(range(first_k, last_k + 1, step), range(trials)))
    configs = [
        PredictionConfig(k, run=index if resample else trial, compat=compat)
        for index, (k, trial) in enumerate(grid)
    ]

    def get_configs(splits: HoldoutSplits) -> list[PredictionConfig]:
        return [config for config in configs if config.run in splits.runs]

    n_runs = len({config.run for config in configs})
    dataset = CrawlDataset(
        spark, source, floor=floor, ceiling=ceiling, quoted=quoted, compat=compat
    )
    make_splits = partial(dataset.splits, HoldoutConfig(test_rows, fraction, seed))
    errors = _score_runs(make_splits, range(n_runs), get_configs)
    _write_report(
        errors, "k", ["k", "run"], header, output_folder(spark, output, "sweep_k")
    )
    trial_cols = [(col("run") % trials).alias("trial")] if trials > 1 else []
    return errors.select(*trial_cols, "k", "n_train", "n_test", "mae", "mape")


def compare_weightings(
    spark: SparkSession,
    source: str,
    *,
    trials: int = 3,
    resample: bool = True,
    signed: bool = True,
    floor: float = VEHICLE.floor,
    ceiling: float = VEHICLE.ceiling,
    test_rows: int | None = 1000,
    fraction: float = 0.2,
    seed: int = SEED,
    quoted: bool = False,
    compat: bool = False,
    header: tuple[str, ...] = WEIGHTING_HEADER,
    output: str | None = None,
) -> DataFrame:
    """Compare four neighbour and feature weighting schemes, and write the errors as a CSV report.

    k is the square root of a run's training row count, and correlations are fitted on those rows
    only. They keep their sign unless ``signed`` is false. See ``sweep_k`` for ``resample``.
    """
    check_header(header, len(WEIGHTING_HEADER))
    grid = enumerate(product(range(trials), SCHEMES))
    run_schemes = [
        (index if resample else trial, scheme) for index, (trial, scheme) in grid
    ]

    def get_configs(splits: HoldoutSplits) -> list[PredictionConfig]:
        weighted_runs = [run for run, scheme in run_schemes if scheme.by_correlation]
        weights_by_run = _fit_weights(splits, weighted_runs, signed)
        return [
            PredictionConfig(
                k=default_k(splits.n_train[run]),
                method=scheme.averaging,
                weights=weights_by_run.get(run) if scheme.by_correlation else None,
                run=run,
                name=scheme.name,
                compat=compat,
            )
            for run, scheme in run_schemes
            if run in splits.runs
        ]

    n_runs = len({run for run, _ in run_schemes})
    dataset = CrawlDataset(
        spark, source, floor=floor, ceiling=ceiling, quoted=quoted, compat=compat
    )
    make_splits = partial(dataset.splits, HoldoutConfig(test_rows, fraction, seed))
    errors = _score_runs(make_splits, range(n_runs), get_configs)
    folder = output_folder(spark, output, "compare_weightings")
    _write_report(errors, "name", ["run", "setting"], header, folder)
    trial_col = (
        F.floor(col("run") / (len(SCHEMES) if resample else 1))
        .cast("int")
        .alias("trial")
    )
    scheme_col = col("name").alias("scheme")
    return errors.select(trial_col, scheme_col, "k", "n_train", "n_test", "mae", "mape")


def tune_regression(
    spark: SparkSession,
    source: str,
    *,
    floor: float = 2000.0,
    ceiling: float = 100_000.0,
    seed: int = 7,
    test_rows: int | None = 1000,
    fraction: float = 0.2,
    ks: tuple[int, ...] = (*range(5, 16), *range(50, 601, 55)),
    trials: int = 3,
    signed: bool = True,
    quoted: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Grid-search k and the weighting scheme, then score the best pair on a held-out test set.

    Trials 1 and up use validation splits of the training set; trial 0 is the final test score.
    k is not capped at the training set size: missing neighbours count as zeros, which penalises
    an oversized k.
    """
    dataset = CrawlDataset(spark, source, floor=floor, ceiling=ceiling, quoted=quoted)
    holdout = HoldoutConfig(test_rows, fraction, seed)
    outer_splits = dataset.splits(holdout)
    candidates = list(product(sorted(set(ks)), SCHEMES))

    def make_inner_splits(runs: range) -> HoldoutSplits:
        train_df = outer_splits.training().drop("run")
        return HoldoutSplits(
            train_df,
            outer_splits.id_column,
            outer_splits.on,
            holdout,
            runs,
            outer_splits.n_train[0],
        )

    def get_configs(
        splits: HoldoutSplits, candidates: list = candidates
    ) -> list[PredictionConfig]:
        weights_by_run = _fit_weights(splits, splits.runs, signed)
        return [
            PredictionConfig(
                k,
                averaging,
                weights_by_run.get(run) if weighted else None,
                run,
                name,
                compat=True,
            )
            for run in splits.runs
            for k, (name, averaging, weighted) in candidates
        ]

    errors = _score_runs(make_inner_splits, range(1, trials + 1), get_configs)
    mean_errors = (
        errors.dropna(subset="mae").groupBy("k", "name").agg(F.round(avg("mae"), 4))
    )
    if mae := {(k, name): mean for k, name, mean in mean_errors.collect()}:
        best_params = min(
            candidates, key=lambda candidate: mae[candidate[0], candidate[1].name]
        )
        test_errors = build_holdout_experiment(outer_splits, "price").regression_errors(
            get_configs(outer_splits, [best_params])
        )
        errors = errors.unionByName(materialize(test_errors))
    errors = errors.withColumnsRenamed({"run": "trial", "name": "scheme"})
    report = errors.select("trial", "scheme", "k", "n_train", "n_test", "mae", "mape")
    sorted_report = report.coalesce(1).sortWithinPartitions("trial", "scheme", "k")
    write_results_csv(
        sorted_report, report.columns, output_folder(spark, output, "tune_regression")
    )
    return report


def resume_sweep(
    spark: SparkSession,
    source: str,
    *,
    output: str,
    first_k: int = 5,
    last_k: int = 15,
    trials: int = 3,
    stop_after: int | None = None,
    floor: float = VEHICLE.floor,
    ceiling: float = VEHICLE.ceiling,
    test_rows: int | None = 1000,
    fraction: float = 0.2,
    seed: int = SEED,
    quoted: bool = False,
    compat: bool = False,
) -> DataFrame:
    """Resume a sweep over k by running the trials that are missing from ``output``.

    Each trial is committed atomically as it finishes. ``stop_after`` limits the number of new
    trials. Trials stored with different options are neither counted nor returned.
    """
    holdout = HoldoutConfig(test_rows, fraction, seed)
    ks = range(first_k, last_k + 1)
    options = lit(repr((float(floor), float(ceiling), holdout, quoted, compat))).alias(
        "options"
    )
    table = VersionedTable(spark, output, SWEEP_SCHEMA, key=["options", "trial", "k"])

    def read_results() -> DataFrame:
        return table.read().filter(col("options") == options).drop("options")

    counts = (
        read_results()
        .filter(col("k").between(first_k, last_k))
        .groupBy("trial")
        .count()
    )
    completed_trials = counts.filter(
        (col("count") == len(ks)) & (col("trial") < trials)
    )
    pending_trials = sorted(
        set(range(trials)) - {row.trial for row in completed_trials.collect()}
    )[:stop_after]
    if pending_trials:
        dataset = CrawlDataset(
            spark, source, floor=floor, ceiling=ceiling, quoted=quoted, compat=compat
        )
    for trial in pending_trials:
        experiment = build_holdout_experiment(
            dataset.splits(holdout, range(trial, trial + 1)), "price"
        )
        errors = experiment.regression_errors(
            [PredictionConfig(k, run=trial, compat=compat) for k in ks]
        )
        errors = errors.select(
            col("run").alias("trial"), "k", "n_test", "mae", "mape", options
        )
        table.add(errors.coalesce(1))
    return read_results()


def sweep_k_restart(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Run a fine-grained sweep over small k, stopping after one trial and then resuming."""
    folder = output_folder(spark, output, "sweep_results")
    resume_sweep(spark, source, output=folder, stop_after=1)
    return resume_sweep(spark, source, output=folder)


def compare_scalings(
    spark: SparkSession, source: str, *, k: int = PRICE_K
) -> DataFrame:
    """Measure the effect of year and odometer outliers by comparing three scalings on one split.

    The scaling ranges are fitted on valid rows (``kept``), on all parsed rows (``parsed``), or on
    the 1st and 99th percentiles of the valid rows (``trimmed``).
    """
    dataset = CrawlDataset(spark, source)
    values = dataset.records.unpivot(
        [], names(dataset.spec.fitted), "field_name", "value"
    )
    quantiles = {"lowest": Fraction(1, 100), "highest": Fraction(99, 100)}
    trimmed_ranges = dict(dataset.ranges[KEPT])
    for name, *bounds in exact_quantiles(
        values, "value", quantiles, ["field_name"]
    ).collect():
        trimmed_ranges[name] = bounds
    scalings = {**dataset.ranges, "trimmed": trimmed_ranges}

    scaled_vectors = array(
        *(scaled_features(dataset.spec, ranges) for ranges in scalings.values())
    )
    exploded_features = posexplode(scaled_vectors).alias("run", "features")
    records = dataset.records.withColumn(
        "features", scaled_features(dataset.spec, scalings[KEPT])
    )
    splits = HoldoutSplits(records, "line_id", ["price", "features"], size=dataset.size)
    train_df = splits.training().select("line_id", "price", exploded_features)
    test_df = splits.tests().select(col("price").alias("expected"), exploded_features)
    experiment = build_per_run_experiment(train_df, test_df, "line_id", "price")
    configs = [
        PredictionConfig(k, run=run, name=name) for run, name in enumerate(scalings)
    ]
    errors = experiment.regression_errors(configs)
    return errors.select(col("name").alias("scaling"), "n_test", "mae", "mape")


def _predict_holdout(
    dataset: CrawlDataset, holdout: HoldoutConfig, k: int, compat: bool
) -> tuple[DataFrame, int]:
    """Return ``line_id, expected, predicted`` for the test set, and the training row count."""
    experiment = build_holdout_experiment(dataset.splits(holdout), "price")
    predictions = knn_regress(
        experiment.tests, experiment.index, k, averaging="rank", compat=compat
    )
    return predictions.select("line_id", "expected", "predicted"), experiment.index.size


def _fit_weights(
    splits: HoldoutSplits, runs: Sequence[int], signed: bool
) -> dict[int, list[float]]:
    """Fit feature-price correlations on each run's training set, omitting runs where it is empty."""
    weights_df = correlation_weights(
        splits.training(runs), "price", FEATURE_COUNT, signed=signed, by=["run"]
    )
    return dict(collect_small(weights_df))


def _score_runs(
    draw: Callable[[range], HoldoutSplits],
    runs: range,
    get_configs: Callable[[HoldoutSplits], list[PredictionConfig]],
) -> DataFrame:
    """Score each run's configs on its holdout split, batching up to ``MAX_RUNS`` runs per search."""
    if not runs:
        raise ValueError("there is nothing to run: no k or no trials")
    scores = []
    for start in range(0, len(runs), MAX_RUNS):
        splits = draw(runs[start : start + MAX_RUNS])
        scores.append(
            build_holdout_experiment(splits, "price").regression_errors(
                get_configs(splits)
            )
        )
    return materialize(reduce(DataFrame.unionByName, scores))


def _write_report(
    errors: DataFrame,
    subject: str,
    order: list[str],
    header: tuple[str, ...],
    path: str,
) -> None:
    """Write one sorted CSV file. A single partition suffices, as there is one row per config."""
    report = (
        errors.coalesce(1).sortWithinPartitions(order).select(subject, "mae", "mape")
    )
    write_results_csv(report, header, path)
