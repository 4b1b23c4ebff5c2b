"""Test each job that has reference SQL against the brute-force result from DuckDB."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows
from tests.tables import connect
from vicinage.cli import discover_jobs
from vicinage.session import session_settings

JOBS = discover_jobs()
# These jobs use the small sample because their reference SQL sorts all pairs dozens of times.
MULTI_SEARCH_JOBS = {"feature_price_curves", "tune_regression"}
DUCKDB_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "INTEGER[]": "array<int>",
    "DOUBLE[]": "array<double>",
}


def get_reference_sql(name):
    """Return the SQL constant named after the job from its sibling `_sql` module, or None."""
    module = f"{JOBS[name].__module__}_sql"
    if importlib.util.find_spec(module):
        return getattr(importlib.import_module(module), name.upper(), None)
    return None


def assert_job_matches_sql(spark, name, folder):
    result_df = JOBS[name](spark, folder)
    expected = connect(folder).sql(get_reference_sql(name))
    types = [
        DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, types))
    assert_same_rows(result_df.collect(), expected.fetchall())


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(spark, folders, name):
    datasets = (
        "small_sample" if name in MULTI_SEARCH_JOBS else "sample",
        "awkward",
        "one_row",
        "empty",
    )
    with ThreadPoolExecutor(len(datasets)) as pool:
        futures = {
            dataset: pool.submit(assert_job_matches_sql, spark, name, folders[dataset])
            for dataset in datasets
        }
    for dataset, future in futures.items():
        if error := future.exception():
            error.add_note(f"on the {dataset} tables")
            raise error


@pytest.mark.parametrize(
    "name",
    [
        "compare_weightings",
        "knn_join_as_of",
        "knn_regress_partial",
        "knn_regress_by_market",
        "radius_neighbors",
        "find_bargains",
        "backtest_by_month",
        "knn_graph",
        "stream_price_requests",
    ],
)
def test_job_matches_reference_sql_with_broadcast_disabled(spark, folders, name):
    no_broadcast_conf = {
        "spark.vicinage.broadcast_bytes": "0",
        "spark.vicinage.cell_points": "100",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, no_broadcast_conf):
        assert_job_matches_sql(spark, name, folders["awkward"])
