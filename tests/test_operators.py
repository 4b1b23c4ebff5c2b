"""Test predictors, metrics, joins, statistics and graphs against manual or brute-force results."""

import math
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_same_rows,
    distance,
    make_vectors_with_ties,
    values_match,
)
from vicinage.functions.aggregates import pearson, pearson_with_centres
from vicinage.operators import knn
from vicinage.operators.approximate import approx_nearest_neighbors
from vicinage.operators.clustering import choose_prototypes
from vicinage.operators.components import connected_components
from vicinage.operators.joins import as_of_join, subtract_rows
from vicinage.operators.metrics import classification_report, error_aggregates
from vicinage.operators.neighbors import NeighborIndex
from vicinage.operators.splitting import HoldoutConfig, holdout_split
from vicinage.operators.statistics import exact_quantiles
from vicinage.sources.small import create_local_table

FIVE_POINTS = [
    (1, [0.0, 0.0], 10000.0, 2),
    (2, [0.25, 0.0], 20000.0, 1),
    (3, [0.0, 0.5], 30000.0, 2),
    (4, [0.5, 0.0], 40000.0, 1),
    (5, [1.0, 1.0], 50000.0, 0),
]


@pytest.fixture(scope="module")
def points(spark):
    schema = "id int, features array<double>, price double, class int"
    return create_local_table(spark, FIVE_POINTS, schema)


@pytest.fixture(scope="module")
def origin(spark):
    return create_local_table(spark, [([0.0, 0.0],)], "features array<double>")


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, 15000),
        ({"k": 3}, 20000),
        ({"k": 3, "averaging": "rank"}, 100000 / 6),
        ({"k": 6}, 30000),
        ({"k": 6, "averaging": "rank"}, 350000 / 15),
        ({"k": 6, "compat": True}, 25000),
        ({"k": 6, "averaging": "rank", "compat": True}, 500000 / 21),
        ({"k": 2, "weights": [1, 0]}, 20000),
    ],
)
def test_regression(points, origin, options, expected):
    predictions_df = knn.knn_regress(
        origin, NeighborIndex(points, "id", "price"), **options
    )
    assert predictions_df.first().predicted == pytest.approx(expected)


@pytest.mark.parametrize(("k", "expected"), [(3, (2, 2 / 3)), (4, (1, 0.5))])
def test_classification_breaks_ties_by_lowest_class(points, origin, k, expected):
    assert (
        knn.knn_classify(origin, NeighborIndex(points, "id", "class"), k).first()[1:]
        == expected
    )


def test_negative_squared_distance_yields_nan_and_ranks_last(points, origin):
    rows = knn.knn_join(
        origin, NeighborIndex(points, "id"), 5, weights=[1, -1]
    ).collect()
    actual = [(row.neighbor_id, row.distance) for row in rows]
    assert values_match(actual, [(1, 0), (5, 0), (2, 0.25), (4, 0.5), (3, math.nan)])


def test_correlation_weights(points):
    index = NeighborIndex(points.withColumn("price", -col("price")), "id", "price")
    assert knn.label_correlations(index, signed=True) == [-0.85042, -0.707107]
    assert knn.label_correlations(index) == [0.85042, 0.707107]


def test_correlation_is_null_for_constant_column_and_stays_in_range(spark):
    df = spark.range(1, 50, numPartitions=7).selectExpr("0.1D AS flat", "id / 7 AS x")
    constant, x = col("flat"), col("x")
    actual = df.agg(
        pearson(constant, x),
        pearson_with_centres(constant, x, 0.1, 0),
        pearson(x, -3 * x),
    ).first()
    assert actual[:2] == (None, None)
    assert -1 <= actual[2] < -1 + 1e-12


def test_zero_labels_are_excluded_from_mape_only(spark):
    pairs = [(10000.0, 12000.0), (20000.0, 15000.0), (40000.0, 40000.0), (0.0, 1000.0)]
    df = create_local_table(spark, pairs, "expected double, predicted double")
    assert values_match(df.agg(*error_aggregates("n")).first(), (4, 2000, 15))


@pytest.mark.parametrize(
    ("expected", "predicted", "scores"),
    [
        (
            [0, 0, 0, 1, 1, 2],
            [0, 0, 1, 1, 2, 2],
            [13 / 18, 2 / 3, 52 / 75, 2 / 3, 2 / 3, 2 / 3],
        ),
        ([0, 1, 2, 2], [1, 0, 2, 2], [1 / 3, 0.5, 0.4, 1, 2, 4 / 3]),
        ([0, 1], [1, 0], [0, 0, 0, 1, None, None]),
        ([0, 1], [None, None], [None] * 6),
        ([], [], [None] * 6),
    ],
)
def test_classification_scores(spark, expected, predicted, scores):
    df = create_local_table(
        spark, zip(expected, predicted), "expected int, predicted int"
    )
    assert_same_rows(classification_report(df).collect(), [(len(expected), *scores)])


def test_subtract_rows_is_null_safe_and_keeps_unmatched_duplicates(spark):
    rows = [(1, "a"), (1, "a"), (2, ""), (2, ""), (2, None), (None, "a")]
    right_df = create_local_table(
        spark, [(1, "a"), (2, None), (None, None)], "n int, text string"
    )
    result_df = subtract_rows(
        create_local_table(spark, rows, "n int, text string"), right_df, ["n", "text"]
    )
    assert_same_rows(result_df.collect(), [(2, ""), (2, ""), (None, "a")])


def test_subtract_rows_compares_different_numeric_types_by_value(spark):
    df = spark.range(4).selectExpr("int(id) AS id")
    assert subtract_rows(df, spark.range(3), ["id"]).collect() == [(3,)]


@pytest.mark.parametrize("period", [1, 7, 10**6])
def test_as_of_join_matches_brute_force_for_any_period(spark, period):
    rng = random.Random(period)

    def make_rows():
        keys = rng.choices([0, 0, 0, 1, 2, None], k=150)
        return [(key, rng.randrange(-60, 60), i) for i, key in enumerate(keys)]

    left = [*make_rows(), (9, 0, -1)]
    right = make_rows()
    dfs = (
        create_local_table(spark, side, "key int, time bigint, n int")
        for side in (left, right)
    )
    actual = as_of_join(*dfs, ["key"], "time", period).collect()
    assert_same_rows([row[:3] for row in actual], left)
    for key, time, _, latest in actual:
        candidates = [row[1:] for row in right if row[0] == key and row[1] <= time]
        assert latest == max(candidates, default=None)


def test_exact_quantiles_match_nearest_rank_values(spark):
    rng = random.Random(0)
    groups = {
        "one": [5.0],
        "close": [1e6 + rng.random() for _ in range(200)],
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-9, 300) for _ in range(101)],
        None: [rng.choice([-0.5, 0.0, 0.0, 2.0]) for _ in range(400)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    fractions = {
        "a": Fraction(1, 100),
        "b": Fraction(1, 4),
        "c": Fraction(7, 10),
        "d": Fraction(1),
    }
    result_df = exact_quantiles(
        create_local_table(spark, rows, "g string, x double"), "x", fractions, ["g"]
    )
    expected = [
        (
            name,
            *(
                sorted(values)[math.ceil(f * len(values)) - 1]
                for f in fractions.values()
            ),
        )
        for name, values in groups.items()
    ]
    assert_same_rows(result_df.collect(), expected, tolerance=0)


def test_holdout_split_is_partition_independent_and_prevents_leakage(
    spark, monkeypatch
):
    df = spark.range(600).selectExpr("id", "if(id % 3 = 0, 0, id DIV 3) AS value")
    holdout = HoldoutConfig(test_rows=None, fraction=0.4)
    split = holdout_split(df, "id", ["value"], holdout).collect()
    monkeypatch.setattr("vicinage.operators.splitting.MAX_BROADCAST_ROWS", 0)
    assert_same_rows(
        holdout_split(df.repartition(5), "id", ["value"], holdout).collect(), split
    )
    train, test, dropped = (
        {row.value for row in split if row.split_role == role}
        for role in ("train", "test", "dropped")
    )
    assert len(split) == 600
    assert test and not test & train
    assert dropped and dropped <= train


@pytest.mark.parametrize(
    "options", [{"test_rows": 0}, {"fraction": 0}, {"fraction": 1}]
)
def test_rejects_invalid_holdout_config(options):
    with pytest.raises(ValueError, match="holdout needs"):
        HoldoutConfig(**options)


@pytest.mark.parametrize("remainder_links", [0, 10**6])
def test_connected_components_of_long_chain_star_and_isolated_node(
    spark, remainder_links
):
    chain = [(node, node + 1) for node in range(-5, 120)]
    star = [(node, 1500) for node in range(1000, 1300)]
    edges_df = create_local_table(
        spark, [*chain, *star, *star[:5], (777, 777)], "a int, b int"
    )
    expected = [
        *((node, -5, 126) for node in range(-5, 121)),
        *((node, 1000, 301) for node in [*range(1000, 1300), 1500]),
        (777, 777, 1),
    ]
    assert_same_rows(
        connected_components(edges_df, remainder_links).collect(), expected
    )


def test_prototypes_respect_min_spacing_across_passes(spark):
    vectors = {i: [i / 40, i % 2 / 100] for i in range(16)}
    points = create_local_table(
        spark, vectors.items(), "id bigint, features array<double>"
    )
    rows = choose_prototypes(points, "id", reach=0.1, spacing=0.09).collect()
    prototypes = {row.prototype_id for row in rows}
    assert sorted(row.id for row in rows) == list(vectors)
    for row in rows:
        assert row.distance == distance(row.features, vectors[row.prototype_id]) <= 0.1
    assert all(
        distance(vectors[a], vectors[b]) > 0.09
        for a in prototypes
        for b in prototypes - {a}
    )


def test_approx_neighbors_are_complete_and_deterministic_with_small_buckets(spark):
    vectors = [
        *make_vectors_with_ties(300, 20, seed=5),
        *([100.0 * i] * 20 for i in range(1, 9)),
    ]
    df = create_local_table(
        spark, enumerate(vectors), "id bigint, features array<double>"
    )
    rows = approx_nearest_neighbors(df, "id", 10).collect()
    assert [len(set(row.neighbor_ids) - {row.id}) for row in rows] == [10] * len(
        vectors
    )
    assert_same_rows(
        approx_nearest_neighbors(df.repartition(3), "id", 10).collect(), rows
    )


def test_approx_high_dimensional_search_reaches_90_percent_recall(spark):
    vectors = np.random.default_rng(2).normal(size=(4000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    df = spark.createDataFrame(
        pa.table({"id": range(len(vectors)), "features": list(vectors)})
    )
    true_neighbors = np.argsort(-vectors @ vectors.T)[:, 1:11].tolist()
    rows = approx_nearest_neighbors(df, "id", 10).collect()
    hits = sum(len(set(row.neighbor_ids) & set(true_neighbors[row.id])) for row in rows)
    assert hits >= 0.9 * 10 * len(vectors)


@pytest.mark.parametrize("oddity", ["one outlier", "a remote cloud", "mostly copies"])
def test_approx_high_dimensional_search_meets_error_bound_on_skewed_data(spark, oddity):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(20_000, 16)) @ rng.normal(size=(16, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if oddity == "one outlier":
        vectors[303] *= 300
    elif oddity == "a remote cloud":
        vectors[:100] = 1000 * rng.normal(size=(100, 3)) @ rng.normal(size=(3, 64))
    else:
        vectors[1500:] = vectors[0]
    df = spark.createDataFrame(
        pa.table({"id": range(len(vectors)), "features": list(vectors)})
    )
    actual = (
        approx_nearest_neighbors(df, "id", 10)
        .toArrow()["distances"]
        .combine_chunks()
        .flatten()
    )

    exact_total = 0.0
    squared_norms = np.square(vectors).sum(axis=1)
    for batch in np.array_split(np.arange(len(vectors)), 100):
        squared_dists = (
            squared_norms[batch, None] - 2 * vectors[batch] @ vectors.T + squared_norms
        )
        exact_total += np.sqrt(np.partition(squared_dists, 10)[:, :11].clip(0)).sum()
    assert (
        len(actual) == 10 * len(vectors)
        and actual.to_numpy().sum() <= 1.05 * exact_total
    )
