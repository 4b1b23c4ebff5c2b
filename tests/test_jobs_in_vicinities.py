"""Test jobs under the vicinities plan, which routes points to queries when both sides are large."""

import pytest

from tests.support import assert_same_rows
from tests.test_jobs_against_sql import JOBS, assert_job_matches_sql, get_reference_sql
from vicinage.operators.neighbors import index
from vicinage.session import session_settings

BOTH_SIDES_LARGE_CONF = {
    "spark.vicinage.broadcast_bytes": "8000",
    "spark.vicinage.scan_probes": "0",
    "spark.vicinage.cores": "1",
}
NAMES = [
    "knn_regress_corr",
    "knn_regress_corr_rank",
    "feature_price_curves",
    "knn_regress_by_market",
    "calibrate_prices",
    "refresh_neighbors",
    "knn_join",
    "knn_regress_abs_corr",
    "compare_with_appraisers",
    "knn_regress_rank",
    "neighbor_influence",
    "approx_knn_regress",
    "backtest_by_month",
    "knn_classify",
    "approx_knn_join",
]


@pytest.mark.parametrize("name", NAMES)
def test_job_returns_same_rows_without_merging_partial_lists(
    spark, folders, monkeypatch, name
):
    job = JOBS[name]
    folder = folders["awkward"]
    ask_calls = []

    def spy_ask(*args, ask=index.Vicinities.ask):
        ask_calls.append(name)
        return ask(*args)

    expected = None if get_reference_sql(name) else job(spark, folder).collect()
    monkeypatch.setattr(index.Vicinities, "ask", spy_ask)
    monkeypatch.delattr(index, "merge_lists")
    with session_settings(spark, BOTH_SIDES_LARGE_CONF):
        if expected is None:
            assert_job_matches_sql(spark, name, folder)
        else:
            assert_same_rows(job(spark, folder).collect(), expected)
    assert ask_calls
