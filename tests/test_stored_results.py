"""Tests for persisted job outputs, reruns and non-default options."""

import csv
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql.functions import explode, lit, sequence

from tests.support import assert_same_rows, values_match
from tests.tables import EdgeCaseRows, connect, write_tables
from vicinage.operators.models import Factor, LogLinearModel
from vicinage.plans import comparables, evaluation, listings, preparation, pricing
from vicinage.plans.comparables_sql import REFRESH_NEIGHBORS
from vicinage.plans.evaluation_sql import (
    EVALUATE_REGRESSION,
    PREDICTION_PAIRS,
    SWEEP_K_RESTART,
)
from vicinage.plans.listings_sql import MERGE_LISTING_UPDATES
from vicinage.plans.pricing_sql import PRICE_LISTINGS
from vicinage.sources.stored import load


def read_report_rows(folder):
    [file] = max(folder.glob("edition-*")).glob("*.csv")
    return list(csv.reader(file.read_text().splitlines()))


def make_data_folder(tmp_path, name, **tables):
    (tmp_path / name).mkdir()
    return write_tables(tmp_path / name, **tables)


def test_text_and_table_inputs_give_same_metrics_and_predictions(
    spark, folders, tmp_path
):
    query = "SELECT line_text FROM listing_lines ORDER BY line_id"
    texts = [text for (text,) in connect(folders["small_sample"]).sql(query).fetchall()]
    lines = [
        (line_id, 1, "f", datetime(2024, 1, 1), text)
        for line_id, text in enumerate(texts, 1)
    ]
    conn = connect(make_data_folder(tmp_path, "table", listing_lines=lines))
    (tmp_path / "vehicles.csv").write_text("\n".join(texts) + "\n", encoding="utf-8")
    pairs_path = str(tmp_path / "pairs")
    metrics_df = evaluation.evaluate_regression(
        spark, str(tmp_path / "vehicles.csv"), output=pairs_path
    )
    assert_same_rows(metrics_df.collect(), conn.sql(EVALUATE_REGRESSION).fetchall())
    assert_same_rows(
        load(spark, pairs_path).collect(), conn.sql(PREDICTION_PAIRS).fetchall()
    )


def test_sweep_writes_reports_for_resampled_and_shared_holdouts(
    spark, folders, tmp_path
):
    source = folders["small_sample"]
    output = str(tmp_path)
    resampled_df = evaluation.sweep_k(
        spark, source, first_k=1, last_k=33, step=1, trials=2, output=output
    )
    assert [int(row[0]) for row in read_report_rows(tmp_path)[1:]] == sorted(
        [*range(1, 34)] * 2
    )
    assert len({row.mae for row in resampled_df.collect()}) == 66

    options = {
        "first_k": 5,
        "last_k": 12,
        "step": 7,
        "resample": False,
        "output": output,
    }
    rows = sorted(evaluation.sweep_k(spark, source, **options).collect())
    header, *report_rows = read_report_rows(tmp_path)
    assert header == ["K", "Average Error", "Average Percent Error"]
    assert [tuple(map(float, line)) for line in report_rows] == [
        (r.k, r.mae, r.mape) for r in rows
    ]
    assert values_match(
        rows[0][1:], evaluation.evaluate_regression(spark, source, k=5).first()
    )


@pytest.mark.parametrize("resample", [True, False])
def test_weighting_report_is_in_run_order(spark, folders, tmp_path, resample):
    options = {
        "trials": 2,
        "resample": resample,
        "signed": resample,
        "output": str(tmp_path),
    }
    rows = evaluation.compare_weightings(
        spark, folders["small_sample"], **options
    ).collect()
    mae = {(row.trial, row.scheme): row.mae for row in rows}
    header, *report_rows = read_report_rows(tmp_path)
    assert header == ["Test", "Average Error", "Average Percent Error"]
    expected = [
        (name, mae[trial, name]) for trial in (0, 1) for name, *_ in evaluation.SCHEMES
    ]
    assert [(line[0], float(line[1])) for line in report_rows] == expected
    assert (len({(row.trial, row.n_train) for row in rows}) > 2) == resample


def test_resume_sweep_runs_only_uncommitted_trials(spark, folders, tmp_path):
    source = folders["small_sample"]
    output = str(tmp_path)
    first_df = evaluation.resume_sweep(spark, source, output=output, stop_after=1)
    assert {row.trial for row in first_df.collect()} == {0}
    committed_files = set(tmp_path.glob("*/*.parquet"))

    uncommitted_writer = first_df.selectExpr(
        "1 AS trial", "k", "n_test", "0D AS mae", "mape"
    ).write
    uncommitted_writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    uncommitted_writer.parquet(str(tmp_path / "0000000001-changes"))
    orphan_files = set(tmp_path.glob("*/*.parquet")) - committed_files
    resumed_df = evaluation.resume_sweep(spark, source, output=output)
    assert_same_rows(
        resumed_df.collect(), connect(source).sql(SWEEP_K_RESTART).fetchall()
    )
    final_files = set(tmp_path.glob("*/*.parquet"))
    assert (
        committed_files | orphan_files < final_files
        and len(final_files - orphan_files) == 3
    )

    assert evaluation.resume_sweep(spark, source, output=output).count() == 33
    assert set(tmp_path.glob("*/*.parquet")) == final_files


def test_holdout_split_writes_train_and_test_tables(spark, folders, tmp_path):
    assignments = preparation.holdout_split(
        spark, folders["awkward"], output=str(tmp_path)
    ).collect()
    for role in ("train", "test"):
        stored_rows = load(spark, str(tmp_path / role)).select("line_id").collect()
        assert_same_rows(
            stored_rows, [row[:1] for row in assignments if row.split_role == role]
        )


def test_saved_model_prices_listings_without_training_data(spark, folders, tmp_path):
    model_path = str(tmp_path / "model")
    tables = EdgeCaseRows(400).tables()
    preparation.minmax_scale(spark, folders["awkward"], output=model_path)
    scoring_folder = make_data_folder(
        tmp_path, "data", **{**tables, "listing_lines": []}
    )
    priced_df = pricing.price_with_model(spark, scoring_folder, model=model_path)
    assert_same_rows(
        priced_df.collect(), connect(folders["awkward"]).sql(PRICE_LISTINGS).fetchall()
    )


def test_incremental_merge_is_idempotent_and_order_independent(
    spark, folders, tmp_path
):
    tables = EdgeCaseRows(400).tables()
    output = tmp_path / "out"
    newest_first = sorted(
        tables["listing_updates"], key=lambda update: update[3], reverse=True
    )
    for i, batch in enumerate(
        [newest_first[:150], newest_first[150:], newest_first[100:]]
    ):
        folder = make_data_folder(
            tmp_path, f"feed{i}", **{**tables, "listing_updates": batch}
        )
        merged_df = listings.merge_listing_updates(spark, folder, output=str(output))
    expected = connect(folders["awkward"]).sql(MERGE_LISTING_UPDATES).fetchall()
    assert_same_rows(merged_df.collect(), expected)
    assert spark.read.parquet(str(max(output.glob("listings/*")))).count() == 0
    rejected_ids = {
        row.update_id for row in spark.read.parquet(f"{output}/rejected/*").collect()
    }
    assert rejected_ids == {
        update[0] for update in newest_first if update[2] in (None, "Upsert")
    }


def test_refresh_neighbors_is_idempotent(spark, folders, tmp_path):
    def refresh():
        neighbors_df = comparables.refresh_neighbors(
            spark, folders["awkward"], output=str(tmp_path)
        )
        return neighbors_df.collect()

    assert_same_rows(refresh(), refresh(), tolerance=0)


def test_price_guide_rerun_overwrites_only_the_given_month(spark, tmp_path):
    def publish(name, prices, **options):
        sales = [
            (month, 1, datetime(2024, month, 1), price, [0.0] * 7)
            for month, price in prices
        ]
        static_tables = {
            "markets": [(1, "m", "North")],
            "guide_points": [(1, "g", [0.5] * 7)],
        }
        folder = make_data_folder(tmp_path, name, vehicle_points=sales, **static_tables)
        guide_df = pricing.monthly_price_guide(
            spark, folder, output=f"{tmp_path}/guide", **options
        )
        return {row.sale_month.month: row.predicted for row in guide_df.collect()}

    assert publish("first", [(1, 5e3), (2, 6e3)]) == {1: 5e3, 2: 6e3}
    assert publish("revised", [(1, 7e3), (2, 8e3)], month="2024-02") == {1: 5e3, 2: 8e3}
    assert publish("withdrawn", [(2, 9e3)], month="2024-01") == {2: 8e3}


def test_refresh_neighbors_handles_added_and_deleted_requests(spark, folders, tmp_path):
    tables = EdgeCaseRows(400).tables()
    output = str(tmp_path / "lists")
    initial_requests = [
        *tables["price_requests"][:200],
        (7, 1, None, datetime(2024, 1, 1), [0.0] * 7),
    ]
    folder = make_data_folder(
        tmp_path, "earlier", **{**tables, "price_requests": initial_requests}
    )
    comparables.refresh_neighbors(spark, folder, output=output)
    neighbors_df = comparables.refresh_neighbors(
        spark, folders["awkward"], output=output
    )
    assert_same_rows(
        neighbors_df.collect(),
        connect(folders["awkward"]).sql(REFRESH_NEIGHBORS).fetchall(),
    )


def test_parquet_is_never_read_as_text(spark, folders):
    folder = folders["small_sample"]
    metrics_df = evaluation.evaluate_regression(
        spark, f"{folder}/listing_lines.parquet"
    )
    assert_same_rows(
        metrics_df.collect(), connect(folder).sql(EVALUATE_REGRESSION).fetchall()
    )
    with pytest.raises(ValueError, match="no table of crawled lines"):
        evaluation.evaluate_regression(spark, f"{folder}/markets.parquet")


def test_saved_model_contains_only_numeric_data(spark, tmp_path):
    model = LogLinearModel(
        [[], [Factor(0)], [Factor(0, 0.0, 4.0), Factor(1)]], [1.0, -1.0, 2.0]
    )
    model.save(spark, str(tmp_path))
    assert "string" not in load(spark, str(tmp_path)).schema.simpleString()
    predicted = LogLinearModel.load(spark, str(tmp_path)).predicted()
    assert (
        spark.sql("SELECT array(2D, 1D) AS features").select(predicted).first()[0] == 1
    )


def test_sweep_matches_regression_with_same_options(spark, folders):
    source = folders["small_sample"]
    options = {"floor": 3000, "ceiling": 40_000, "fraction": 0.3, "seed": 5}
    options |= {"quoted": True, "compat": True}
    expected = evaluation.evaluate_regression(spark, source, k=600, **options).first()
    assert expected.n_train < 600
    sweep_row = evaluation.sweep_k(spark, source, first_k=600, **options).first()
    assert values_match(sweep_row[1:], expected)
    assert (
        evaluation.prediction_pairs(spark, source, **options).count() == expected.n_test
    )
    schemes_df = evaluation.compare_weightings(
        spark, source, trials=1, resample=False, **options
    )
    assert {(row.n_train, row.n_test) for row in schemes_df.collect()} == {expected[:2]}


def test_multi_trial_sweep_includes_trial_ids(spark, folders):
    source = folders["small_sample"]
    sweep_df = evaluation.sweep_k(spark, source, first_k=5, last_k=15, step=1, trials=3)
    assert sorted(row[:2] for row in sweep_df.collect()) == list(
        product(range(3), range(5, 16))
    )


def test_resume_sweep_handles_large_history_and_ignores_other_configs(
    spark, folders, tmp_path
):
    source = folders["small_sample"]
    options = {"output": str(tmp_path), "first_k": 5, "last_k": 5}
    initial_rows = evaluation.resume_sweep(spark, source, trials=1, **options).collect()
    stored_df = spark.read.parquet(f"{tmp_path}/*")
    extra_trials_df = stored_df.withColumn(
        "trial", explode(sequence(lit(1), lit(12_000)))
    )
    extra_trials_df.write.parquet(str(tmp_path / "0000000001-changes"))
    assert (
        evaluation.resume_sweep(spark, source, trials=12_002, **options).count()
        == 12_002
    )
    reseeded_rows = evaluation.resume_sweep(
        spark, source, trials=1, seed=1, **options
    ).collect()
    assert len(reseeded_rows) == 1 and reseeded_rows != initial_rows
