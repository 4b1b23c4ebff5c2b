"""Test iterative, ML and approximate jobs against NumPy brute force or their stated guarantees."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from tests.support import assert_same_rows, values_match
from tests.tables import connect
from vicinage.plans import (
    archive,
    comparables,
    models,
    preparation,
    pricing,
    tuning,
    wide,
)
from vicinage.plans.inputs_sql import GUIDES, LINES, REQUESTS, complete
from vicinage.session import session_settings
from vicinage.sources.stored import load

WIDTH = 7


class Tables:
    """Valid rows from a data folder, loaded as NumPy arrays sorted by id."""

    def __init__(self, path):
        self.path, self.connection = path, connect(path)
        self.ids, self.prices, self.features = self.load("label", "sales")
        self.request_ids, _, self.requests = self.load("0", "requests")

    def load(self, label_expr, table, width=WIDTH):
        query = f"WITH {REQUESTS}, {GUIDES} SELECT id, {label_expr}, f FROM {table} ORDER BY id"
        rows = self.connection.sql(query).fetchall()
        ids, labels, features = ([row[i] for row in rows] for i in range(3))
        return (
            np.array(ids, int),
            np.array(labels, float),
            np.reshape(features, (-1, width)),
        )

    def split(self, draw=0, among=None):
        """Return the row indices of the training and test sets."""
        among = range(len(self.ids)) if among is None else among
        test_fraction = min(1000 / max(len(among), 1), 0.2)

        def is_holdout(i):
            digest = hashlib.md5(f"42:{draw}:{self.ids[i]}".encode()).hexdigest()
            return int(digest[:8], 16) / 2**32 < test_fraction

        train = [i for i in among if not is_holdout(i)]
        seen = {(self.prices[i], *self.features[i]) for i in train}
        return train, [
            i for i in among if (self.prices[i], *self.features[i]) not in seen
        ]

    def predict(self, vectors, train, weights=None):
        order = ranking(distances(vectors, self.features[train], weights))[:, :105]
        rank_weights = np.arange(order.shape[1], 0, -1)
        return self.prices[train][order] @ rank_weights / rank_weights.sum()

    def errors(self, train, test, weights=None):
        if not (train and test):
            return None, None
        abs_errors = np.abs(
            self.predict(self.features[test], train, weights) - self.prices[test]
        )
        return float(abs_errors.mean()), float(
            100 * (abs_errors / self.prices[test]).mean()
        )


def distances(left, right, weights=None):
    total = np.zeros((len(left), len(right)))
    for dim in range(left.shape[1]):
        diffs = left[:, dim, None] - right[:, dim]
        total += diffs * diffs * (weights[dim] if weights else 1)
    return np.sqrt(total)


def distances_to_others(vectors):
    return distances(vectors, vectors) + np.diag(np.full(len(vectors), np.inf))


def ranking(matrix):
    return np.argsort(matrix, axis=1, kind="stable")


def validate_neighbor_lists(rows, query_ids, point_ids, true_distances, k):
    """Check the size, order and distances of the neighbor lists, and return the distances."""
    neighbors = defaultdict(list)
    for query_id, rank, point_id, distance in sorted(rows):
        neighbors[query_id].append((distance, point_id))
        assert rank == len(neighbors[query_id])
    assert len(rows) == len(query_ids) * k
    for query_id, expected in zip(query_ids, true_distances):
        assert neighbors[query_id] == sorted(set(neighbors[query_id]))
        assert all(
            d == expected[np.searchsorted(point_ids, p)] for d, p in neighbors[query_id]
        )
    return np.reshape(
        [[d for d, _ in neighbors[q]] for q in query_ids], (len(query_ids), k)
    )


@pytest.fixture(scope="module", params=["sample", "awkward", "one_row", "empty"])
def tables(request, folders):
    return Tables(folders[request.param])


def test_forward_selection_adds_best_feature_until_mae_stops_improving(spark, tables):
    (train, test), expected, selected, best_mae = tables.split(), [], [], math.inf
    while train and test and len(selected) < WIDTH:
        errors = {
            feature: tables.errors(
                train, test, [f in (*selected, feature) for f in range(WIDTH)]
            )
            for feature in range(WIDTH)
            if feature not in selected
        }
        best_feature = min(errors, key=lambda feature: round(errors[feature][0], 4))
        if round(errors[best_feature][0], 4) >= best_mae:
            break
        selected.append(best_feature)
        best_mae = round(errors[best_feature][0], 4)
        expected.append((len(selected), best_feature + 1, *errors[best_feature]))
    assert_same_rows(
        tuning.forward_feature_selection(spark, tables.path).collect(), expected
    )


def test_learned_weights_are_locally_optimal_and_report_correct_errors(
    spark, tables, tmp_path
):
    [row] = tuning.learn_feature_weights(
        spark, tables.path, output=str(tmp_path)
    ).collect()
    outer = tables.split()
    inner = tables.split(draw=1, among=outer[0])
    errors = [
        tables.errors(*split, w)[0]
        for w in (row.weights, None)
        for split in (inner, outer)
    ]
    assert values_match(row[1:], errors)
    assert min(row.weights) >= 0 and sum(row.weights) == pytest.approx(1)
    assert load(spark, str(tmp_path)).collect() == [("learned", row.weights)]
    if row.tuning_mae is not None:
        assert row.tuning_mae <= row.plain_tuning_mae
        for feature in range(WIDTH):
            for factor in (0.5, 2):
                perturbed = [
                    w * (factor if f == feature else 1)
                    for f, w in enumerate(row.weights)
                ]
                assert tables.errors(*inner, perturbed)[0] >= 0.99 * row.tuning_mae


def test_nonlinear_model_mae_is_comparable_to_knn(spark, tables):
    rows = sorted(models.learned_price_model(spark, tables.path).collect())
    train, test = tables.split()
    assert [row.point_id for row in rows] == tables.ids[test].tolist()
    if not (train and test):
        assert all(row[2:] == (None, None) for row in rows)
        return
    expected, knn_preds, model_preds = np.array([row[1:] for row in rows]).T
    assert knn_preds == pytest.approx(tables.predict(tables.features[test], train))
    assert np.isfinite(model_preds).all()
    if len(test) >= 200:
        assert (
            np.abs(model_preds - expected).mean()
            <= 1.1 * np.abs(knn_preds - expected).mean()
        )


def test_linear_model_matches_ridge_solution(spark, tables):
    predicted = [None] * len(tables.requests)
    if count := len(tables.ids):
        design = np.column_stack([np.ones(count), tables.features])
        penalty = math.sqrt(0.0001 * count) * np.eye(WIDTH + 1)[1:]
        targets = np.concatenate([np.log(tables.prices), np.zeros(WIDTH)])
        solution = np.linalg.lstsq(np.vstack([design, penalty]), targets)[0]
        predicted = np.exp(solution[0] + tables.requests @ solution[1:]).tolist()
    actual = models.linear_price_model(spark, tables.path).collect()
    assert_same_rows(actual, zip(tables.request_ids.tolist(), predicted))


def test_clusters_match_reference_k_means(spark, tables):
    guide_ids, _, centroids = tables.load("0", "guides")
    assignments = np.full(len(tables.ids), -1)
    for _ in range(20 if len(centroids) else 0):
        previous, assignments = assignments, distances(
            tables.features, centroids
        ).argmin(axis=1)
        for cluster in set(assignments):
            centroids[cluster] = tables.features[assignments == cluster].mean(axis=0)
        if (previous == assignments).all():
            break
    member_prices = [
        tables.prices[assignments == i].tolist() for i in range(len(centroids))
    ]
    expected = [
        (guide_id, len(prices), sum(prices) / len(prices) if prices else None, centroid)
        for guide_id, prices, centroid in zip(
            guide_ids.tolist(), member_prices, centroids.tolist()
        )
    ]
    assert_same_rows(
        archive.cluster_around_guides(spark, tables.path).collect(), expected
    )


def test_segments_match_connected_components_of_knn_graph(spark, tables):
    ids = tables.ids.tolist()
    segment_by_id = {point_id: {point_id} for point_id in ids}
    for point_id, order in zip(ids, ranking(distances_to_others(tables.features))):
        for neighbor in order[:5]:
            if segment_by_id[point_id] is not segment_by_id[ids[neighbor]]:
                merged = segment_by_id[point_id] | segment_by_id[ids[neighbor]]
                segment_by_id.update(dict.fromkeys(merged, merged))
    expected = [
        (point_id, min(segment), len(segment))
        for point_id, segment in segment_by_id.items()
    ]
    assert_same_rows(
        archive.comparable_segments(spark, tables.path).collect(), expected
    )


def test_prototypes_cover_all_points_and_respect_min_spacing(spark, tables, tmp_path):
    rows = sorted(
        archive.condense_points(spark, tables.path, output=str(tmp_path)).collect()
    )
    assert [row.point_id for row in rows] == tables.ids.tolist()
    assignments = np.searchsorted(
        tables.ids, np.array([row.prototype_id for row in rows], int)
    )
    prototypes = np.unique(assignments)
    dist_matrix = distances(tables.features, tables.features)
    assert (assignments[prototypes] == prototypes).all()
    assert (distances_to_others(tables.features[prototypes]) > 0.025).all()
    assert (assignments[:, None] == assignments)[dist_matrix == 0].all()
    for i, row in enumerate(rows):
        assert row.distance == dist_matrix[i, assignments[i]] <= 0.1
        assert row.prototype_price == pytest.approx(
            tables.prices[assignments == assignments[i]].mean()
        )
    stored_df = load(spark, str(tmp_path)).select(
        "prototype_id", "features", "n_points"
    )
    sizes = np.bincount(assignments)[prototypes].tolist()
    expected = zip(
        tables.ids[prototypes].tolist(), tables.features[prototypes].tolist(), sizes
    )
    assert_same_rows(stored_df.collect(), expected)


def test_approx_knn_join_is_exact_for_nearest_90_percent(spark, tables):
    rows = comparables.approx_knn_join(spark, tables.path).collect()
    true_distances = distances(tables.requests, tables.features)
    k = min(50, len(tables.ids))
    actual = validate_neighbor_lists(
        rows, tables.request_ids, tables.ids, true_distances, k
    )
    assert (actual[:, :45] == np.sort(true_distances, axis=1)[:, :45]).all()


def test_approx_prices_are_within_tolerance_of_exact_prices(spark, tables):
    rows = sorted(pricing.approx_knn_regress(spark, tables.path).collect())
    assert [row.request_id for row in rows] == tables.request_ids.tolist()
    if rows:
        exact = tables.predict(tables.requests, range(len(tables.ids)))
        relative_errors = np.abs([row.predicted for row in rows] / exact - 1)
        assert relative_errors.mean() <= 0.05
        assert (relative_errors <= 0.15).mean() >= 0.95
        predictions = {
            (*vector, row.predicted) for vector, row in zip(tables.requests, rows)
        }
        assert len(predictions) == len(np.unique(tables.requests, axis=0))


@pytest.mark.parametrize(
    "job",
    [comparables.approx_knn_join, pricing.approx_knn_regress, wide.approx_knn_wide],
)
def test_approx_results_are_independent_of_plan_and_file_layout(
    spark, folders, tmp_path, job
):
    for name in ("price_requests", "vehicle_points", "embeddings"):
        df = spark.read.parquet(f"{folders['sample']}/{name}.parquet")
        df.repartition(5).write.parquet(f"{tmp_path}/{name}.parquet")
    expected = sorted(job(spark, folders["sample"]).collect())
    for limit in ("100000", "0"):
        settings = {
            "broadcast_bytes": limit,
            "cell_points": "300",
            "sample_bytes": "9000",
        }
        with session_settings(
            spark, {f"spark.vicinage.{k}": v for k, v in settings.items()}
        ):
            assert sorted(job(spark, str(tmp_path)).collect()) == expected


def test_approx_knn_wide_total_distance_is_within_5_percent_of_exact(spark, tables):
    subquery = f"(SELECT vec_id AS id, embedding AS f FROM embeddings WHERE {complete('f', 64)})"
    ids, _, features = tables.load("0", subquery, width=64)
    exact = distances_to_others(features)
    k = min(10, max(len(ids) - 1, 0))
    actual = validate_neighbor_lists(
        wide.approx_knn_wide(spark, tables.path).collect(), ids, ids, exact, k
    )
    assert actual.sum() <= 1.05 * np.sort(exact, axis=1)[:, :k].sum()


def test_approx_quantiles_are_within_rank_error_bound(spark, tables):
    groups = tables.connection.sql(
        f"""WITH {LINES}, placed AS (FROM typed JOIN listing_lines USING (line_id))
        SELECT market_id, name, list(value ORDER BY value)
        FROM (UNPIVOT placed ON price, model_year, odometer) GROUP BY ALL"""
    )
    values_by_group = {
        (market, name): values for market, name, values in groups.fetchall()
    }
    rows = preparation.approx_feature_quantiles(spark, tables.path).collect()
    expected = [
        (*group, percent)
        for group in values_by_group
        for percent in (1, 25, 50, 75, 99)
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    for market, name, percent, count, estimate in rows:
        values = values_by_group[market, name]
        ranks = [rank for rank, value in enumerate(values, 1) if value == estimate]
        assert count == len(values)
        assert (
            min(abs(rank - count * percent / 100) for rank in ranks)
            <= 0.001 * count + 1
        )
