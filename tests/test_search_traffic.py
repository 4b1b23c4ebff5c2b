"""Jobs pass only the required columns into and out of each neighbor search."""

import pytest

from tests.test_jobs_against_sql import JOBS
from vicinage.operators.neighbors import NeighborIndex

# One entry per search in a job: the query's pass-through columns, then the result columns.
EXPECTED_TRAFFIC = {
    "feature_price_curves": ["uses rank_mean"],
    "knn_regress_corr": ["request_id plain_mean"],
    "knn_regress_corr_rank": ["request_id rank_mean"],
    "knn_regress_by_market": ["request_id n_points k rank_mean"],
    "calibrate_prices": ["market_id price rank_mean", "request_id market_id rank_mean"],
    "knn_join": ["request_id distances neighbor_ids labels"],
    "knn_regress_abs_corr": ["request_id plain_mean rank_mean"],
    "compare_with_appraisers": ["deal_id listing_id time final_price rank_mean"],
    "knn_regress_rank": ["request_id labels rank_mean"],
    "neighbor_influence": ["request_id neighbor_ids"],
    "approx_knn_regress": ["request_id labels plain_mean rank_mean"],
    "backtest_by_month": ["month expected rank_mean"],
    "knn_classify": ["request_id labels"],
    "approx_knn_join": ["request_id neighbor_ids distances"],
}


@pytest.fixture
def searches(monkeypatch):
    """Record the query DataFrame and search spec of every search."""
    calls = []

    def record_search(
        index, queries_df, search_spec, original=NeighborIndex._ask_in_place
    ):
        calls.append((queries_df, search_spec))
        return original(index, queries_df, search_spec)

    monkeypatch.setattr(NeighborIndex, "_ask_in_place", record_search)
    return calls


@pytest.mark.parametrize("name", EXPECTED_TRAFFIC)
def test_job_prunes_unused_search_columns(spark, folders, searches, name):
    JOBS[name](spark, folders["awkward"])
    actual = [
        [*df.drop("probe", "bound").columns, *spec.columns] for df, spec in searches
    ]
    assert actual == [columns.split() for columns in EXPECTED_TRAFFIC[name]]


def test_price_curves_deduplicate_query_vectors(spark, folders, searches):
    JOBS["feature_price_curves"](spark, folders["awkward"])
    [(queries_df, _)] = searches
    assert 0 < queries_df.count() == queries_df.select("probe").distinct().count()
