"""Test each neighbor search plan against a brute-force sort of all points."""

from itertools import product

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit

from tests.support import distance, make_vectors_with_ties, nearest, values_match
from vicinage.operators.neighbors import (
    NeighborIndex,
    between,
    different,
    questions,
    same,
)
from vicinage.session import session_settings

SCHEMA = "id bigint, label double, features array<double>, market bigint, day bigint"
WIDTH = 4


def make_rows(count, seed, width=WIDTH):
    rng = np.random.default_rng(seed)
    markets = rng.choice([1, 1, 1, 2, 3, 4 + seed, None], count).tolist()
    days = rng.integers(0, 40, count).tolist()
    ids = (rng.permutation(count) * 3 - 100).tolist()
    labels = [float(point_id) for point_id in ids]
    return list(
        zip(ids, labels, make_vectors_with_ties(count, width, seed), markets, days)
    )


POINTS = make_rows(400, seed=1)
QUERIES = make_rows(60, seed=2)


def assert_nearest_neighbors(
    result_df,
    points=POINTS,
    k=lambda q: 7,
    weights=lambda q: None,
    admits=lambda q, p: True,
):
    rows = result_df.collect()
    assert sorted(row.id for row in rows) == sorted(query[0] for query in QUERIES)
    for row in rows:
        candidates = [(point[0], point[2]) for point in points if admits(row, point)]
        expected = nearest(row.features, candidates, k(row), weights(row))
        assert values_match(
            list(zip(row.neighbor_ids, row.distances)), expected, tolerance=0
        )
        assert row.labels == row.neighbor_ids


@pytest.fixture
def points(spark):
    return spark.createDataFrame(POINTS, SCHEMA)


@pytest.fixture
def queries(spark):
    return spark.createDataFrame(QUERIES, SCHEMA)


def test_supports_per_query_k_and_weights(search_plan, points, queries):
    ks = [0, 1, 7, 30, 500]
    profiles = [[1.0] * 4, [0.0, 1.0, 0.0, 0.5], [0.4, -0.5, 0.3, -0.1], [-1.0] * 4]
    result_df = NeighborIndex(points, "id", "label").nearest(
        queries,
        lit(ks)[col("day") % 5],
        weights=lit(profiles)[col("day") % 4],
    )
    assert_nearest_neighbors(
        result_df, k=lambda q: ks[q.day % 5], weights=lambda q: profiles[q.day % 4]
    )


def test_rules_filter_candidates_before_top_k_selection(search_plan, points, queries):
    rules = [same("market"), between("day", "since", "day", span=10), different("id")]
    index = NeighborIndex(points, "id", "label", rules=rules)
    result_df = index.nearest(queries.withColumn("since", col("day") - 10), 7)

    def is_eligible(query, point):
        in_market = query.market is not None and point[3] == query.market
        return (
            in_market
            and query.day - 10 <= point[4] <= query.day
            and point[0] != query.id
        )

    assert_nearest_neighbors(result_df, admits=is_eligible)


def test_high_dimensional_vectors(search_plan, spark):
    high_dim_points = make_rows(150, seed=3, width=24)
    index = NeighborIndex(spark.createDataFrame(high_dim_points, SCHEMA), "id", "label")
    result_df = index.nearest(
        spark.createDataFrame(make_rows(60, seed=2, width=24), SCHEMA), 7
    )
    assert_nearest_neighbors(result_df, high_dim_points)


def test_small_query_set_uses_broadcast_against_large_table(spark, queries):
    point_rows = make_rows(2000, seed=4)
    limits = {
        "spark.vicinage.broadcast_bytes": "20000",
        "spark.vicinage.task_bytes": "3000",
    }
    with session_settings(
        spark, {**limits, "spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        index = NeighborIndex(spark.createDataFrame(point_rows, SCHEMA), "id", "label")
        result_df = index.nearest(queries, 7)
        assert "BroadcastHashJoin" in result_df._jdf.queryExecution().toString()
        assert_nearest_neighbors(result_df, point_rows)


def test_radius_search_aggregates(search_plan, points, queries):
    rows = NeighborIndex(points, "id", "label").within(queries, 0.2).collect()
    assert len(rows) == len(QUERIES)
    assert any(row.n_close == 0 for row in rows)
    for row in rows:
        matches = [
            point[0] for point in POINTS if distance(row.features, point[2]) <= 0.2
        ]
        lowest = min(matches, default=None)
        highest = max(matches, default=None)
        assert row[-5:] == (
            len(matches),
            sum(matches) if matches else None,
            lowest,
            highest,
            lowest,
        )


def test_duplicate_queries_are_preserved(search_plan, points, queries):
    summary = {"nearest_label": get("labels", 0)}
    result_df = NeighborIndex(points, "id", "label").nearest(
        queries.union(queries), 1, summary=summary
    )
    assert result_df.columns == [*queries.columns, "nearest_label"]
    rows = [(row.id, row.nearest_label) for row in result_df.collect()]
    assert len(rows) == 2 * len(set(rows)) == 2 * len(QUERIES)


def test_empty_points_or_queries(search_plan, points, queries):
    empty_index = NeighborIndex(points.limit(0), "id", "label")
    assert_nearest_neighbors(empty_index.nearest(queries, 7), points=[])
    assert {row.n_close for row in empty_index.within(queries, 1.0).collect()} == {0}
    assert NeighborIndex(points, "id").nearest(queries.limit(0), 7).collect() == []


def test_many_partial_lists_are_merged_in_stages(spark, monkeypatch):
    monkeypatch.setattr(questions, "GROUP_NEIGHBORS", 1)
    candidates = [(point[0], point[2]) for point in POINTS]
    weights = {"plain": None, "signed": [0.4, -0.5, 0.3, -0.1], "negative": [-1.0] * 4}
    partials = [("nothing", [], [])] * 3
    for name, start in product(weights, range(0, len(candidates) + 20, 10)):
        neighbors = nearest([0.5] * 4, candidates[start : start + 10], 7, weights[name])
        partials.append(
            (name, [point_id for point_id, _ in neighbors], [d for _, d in neighbors])
        )
    schema = "name string, neighbor_ids array<bigint>, distances array<double>"
    partials_df = spark.createDataFrame(partials, schema)
    merged = questions.merge_lists(
        partials_df, ["name"], lit(7), max_k=7, max_parts=42
    ).collect()
    neighbors_by_name = {
        row.name: list(zip(row.neighbor_ids, row.distances)) for row in merged
    }
    assert len(merged) == 4 and neighbors_by_name.pop("nothing") == []
    for name, neighbors in neighbors_by_name.items():
        assert values_match(
            neighbors, nearest([0.5] * 4, candidates, 7, weights[name]), tolerance=0
        )


def test_extra_columns_of_any_type_pass_through(search_plan, points, queries):
    extras = (
        "map('a', id) AS pairs",
        "struct(day, array(market)) AS deep",
        "date'2024-03-10' AS d",
    )
    queries_df = queries.selectExpr("id", "features", *extras)
    result_df = (
        NeighborIndex(points, "id").nearest(queries_df, 1).select(queries_df.columns)
    )
    assert result_df.orderBy("id").collect() == queries_df.orderBy("id").collect()


def test_rejects_invalid_arguments(points, queries):
    index = NeighborIndex(points, "id")
    with pytest.raises(ValueError, match="at least 1"):
        index.nearest(queries, 0)
    with pytest.raises(PySparkException, match="must have 4 values"):
        index.nearest(
            queries.withColumn("features", F.slice("features", 1, 3)), 1
        ).collect()
    with pytest.raises(PySparkException, match="must have 4 values"):
        index.nearest(queries, 1, weights=[1.0, 1.0]).collect()
    with pytest.raises(PySparkException, match="finite"):
        index.nearest(queries, 1, weights=[1.0, 1.0, 1.0, float("nan")]).collect()
