"""Bulk queries against a large table return exact results without shuffling partial neighbor lists."""

import numpy as np
import pytest
from pyspark.sql.functions import array, col, floor, lit

from tests.support import assert_same_rows
from tests.test_neighbor_index import (
    QUERIES,
    SCHEMA,
    assert_nearest_neighbors,
    make_rows,
)
from vicinage.operators.neighbors import NeighborIndex, between, different, same
from vicinage.operators.neighbors.vicinities import Vicinities
from vicinage.session import session_settings
from vicinage.sources.folders import materialize

MANY_QUERIES_CONF = {
    "spark.vicinage.broadcast_bytes": "90000",
    "spark.vicinage.scan_probes": "10",
}
POINTS = make_rows(3000, seed=5)


@pytest.fixture
def left_out(spark, monkeypatch):
    """Record, for each search, how many queries were not assigned to a vicinity."""
    counts = []

    def count_unassigned(*args, original=Vicinities.ask):
        result_df, unassigned_df = original(*args)
        counts.append(unassigned_df.count())
        return result_df, unassigned_df

    monkeypatch.setattr(Vicinities, "ask", count_unassigned)
    with session_settings(spark, MANY_QUERIES_CONF):
        yield counts
    assert counts


@pytest.fixture
def points(spark):
    return spark.createDataFrame(POINTS, SCHEMA)


@pytest.fixture
def queries(spark):
    return spark.createDataFrame(QUERIES, SCHEMA)


def test_supports_per_query_k_and_weights(left_out, points, queries):
    k_values = [0, 1, 7, 300, 5000]
    profiles = [[1.0] * 4, [0.0, 1.0, 0.0, 0.5], [0.4, -0.5, 0.3, -0.1], [-1.0] * 4]
    result_df = NeighborIndex(points, "id", "label").nearest(
        queries, lit(k_values)[col("day") % 5], weights=lit(profiles)[col("day") % 4]
    )
    assert_nearest_neighbors(
        result_df,
        POINTS,
        k=lambda q: k_values[q.day % 5],
        weights=lambda q: profiles[q.day % 4],
    )


def test_rules_filter_candidates_before_top_k(left_out, points, queries):
    rules = [same("market"), between("day", "since", "day", span=10), different("id")]
    index = NeighborIndex(points, "id", "label", rules=rules)
    result_df = index.nearest(queries.withColumn("since", col("day") - 10), 30)

    def is_eligible(query, point):
        in_market = query.market is not None and point[3] == query.market
        return (
            in_market
            and query.day - 10 <= point[4] <= query.day
            and point[0] != query.id
        )

    assert_nearest_neighbors(result_df, POINTS, k=lambda q: 30, admits=is_eligible)


def test_queries_exceeding_task_budget_return_all_neighbors(
    spark, left_out, points, queries
):
    with session_settings(spark, {"spark.vicinage.task_bytes": "120000"}):
        index = NeighborIndex(points, "id", "label")
    result_df = index.nearest(queries, lit([20, 2500])[col("day") % 2])
    assert_nearest_neighbors(result_df, POINTS, k=lambda q: [20, 2500][q.day % 2])
    assert 0 < left_out[0] < len(QUERIES)


def test_biased_sample_does_not_drop_neighbors(spark, left_out, monkeypatch):
    points_df = spark.range(30_000).select(
        "id", array(floor(col("id") / 900)).alias("features")
    )

    def sample_lowest_ids(df, *args, original=type(points_df).sample, **kwargs):
        return df.filter("id < 700") if args else original(df, **kwargs)

    monkeypatch.setattr(type(points_df), "sample", sample_lowest_ids)
    queries_df = spark.range(20).select("id", array(-col("id")).alias("features"))
    actual = (
        NeighborIndex(points_df, "id")
        .nearest(queries_df, 800 + 200 * (col("id") % 2))
        .collect()
    )
    expected = {n: list(range(800 + 200 * (n % 2))) for n in range(20)}
    assert (
        len(actual) == 20 and {row.id: row.neighbor_ids for row in actual} == expected
    )


def test_duplicate_rows_and_arbitrary_columns_pass_through(left_out, points, queries):
    extra_columns = (
        "map('a', id) AS home",
        "struct(day, array(market)) AS task",
        "string(id) AS turn",
    )
    queries_df = queries.union(queries).selectExpr(
        "id", "features", "NULL AS nothing", *extra_columns
    )
    result_df = (
        NeighborIndex(points, "id").nearest(queries_df, 50).select(queries_df.columns)
    )
    assert_same_rows(result_df.collect(), queries_df.collect(), tolerance=0)


def test_full_neighbor_lists_are_not_materialized(
    left_out, points, queries, monkeypatch
):
    materialized_schemas = []

    def record_materialize(df):
        materialized_schemas.append(df.schema.simpleString())
        return materialize(df)

    monkeypatch.setattr(
        "vicinage.operators.neighbors.index.materialize", record_materialize
    )
    assert_nearest_neighbors(
        NeighborIndex(points, "id", "label").nearest(queries, 105),
        POINTS,
        k=lambda q: 105,
    )
    assert materialized_schemas and not any(
        "neighbor_ids" in schema for schema in materialized_schemas
    )


def test_summary_query_is_retried_when_bound_is_underestimated(
    spark, left_out, monkeypatch
):
    points_df = spark.range(30_000).select(
        "id", array(floor(col("id") / 900)).alias("features")
    )

    def sample_lowest_ids(df, *args, original=type(points_df).sample, **kwargs):
        return df.filter("id < 700") if args else original(df, **kwargs)

    monkeypatch.setattr(type(points_df), "sample", sample_lowest_ids)
    queries_df = spark.range(20).select("id", array(-col("id")).alias("features"))
    options = {
        "lists": ["plain_mean"],
        "summary": {"mean": col("plain_mean")},
        "keep": ["id"],
    }
    result_df = NeighborIndex(points_df, "id", "id").nearest(
        queries_df, 3 + 600 * (col("id") % 2), **options
    )
    assert sorted(result_df.collect()) == [(n, 1 + 300 * (n % 2)) for n in range(20)]
