import math

import duckdb
import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows
from vicinage.llm import jobs, jobs_sql
from vicinage.llm.cover_tree import build_tree, find_linked_nodes
from vicinage.llm.embedding_dedup import embedding_clusters, embedding_pairs
from vicinage.sources.small import create_local_table

SCHEMA = "vec_id bigint, embedding array<double>"


def make_clustered_vectors(count, dim, seed):
    """Generate clusters of unit vectors with spreads from well below to well above the threshold."""
    rng = np.random.default_rng(seed)
    cluster_ids = rng.integers(0, 12, count)
    vectors = rng.normal(size=(12, dim))[cluster_ids]
    vectors += (
        rng.normal(size=(count, dim)) * np.geomspace(1e-3, 2, 12)[cluster_ids, None]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("width", [2, 5, 64])
def test_cover_tree_satisfies_nesting_covering_and_separation(width):
    tree = build_tree(make_clustered_vectors(700, width, 1))
    for node in np.flatnonzero((tree.n_children > 0) & (tree.radius > 1e-6)):
        children = tree.first_child[node] + np.arange(tree.n_children[node])
        child_scale = 2.0 ** (math.ceil(math.log2(tree.radius[node])) - 1)
        centres = tree.vectors[tree.centre[children]]
        distances = np.linalg.norm(centres[:, None] - centres, axis=2)
        assert tree.centre[node] in tree.centre[children]
        assert (
            tree.radius[children].max()
            <= child_scale
            < distances[np.triu_indices(len(centres), 1)].min()
        )


@pytest.mark.parametrize(
    "width, threshold", [(2, 0.9), (5, 0.99), (64, 0.9), (64, -0.2), (1, 0.9)]
)
def test_traversal_reports_each_similar_pair_once(width, threshold):
    vectors = make_clustered_vectors(1500, width, 2)
    left_tree = build_tree(vectors[:800])
    right_tree = build_tree(vectors[800:])
    pair_counts = np.zeros((800, 700), int)
    for left, right in find_linked_nodes(left_tree, right_tree, threshold):
        for a, b in zip(left, right):
            pair_counts[
                left_tree.low[a] : left_tree.high[a],
                right_tree.low[b] : right_tree.high[b],
            ] += 1
    cosine = left_tree.vectors[left_tree.order] @ right_tree.vectors[right_tree.order].T
    assert (pair_counts == (cosine >= threshold)).all()


@pytest.mark.parametrize("width", [64, 1024])
def test_cosine_similarity_near_threshold_uses_double_precision(width):
    base, orthogonal = np.linalg.qr(
        np.random.default_rng(6).normal(size=(600, width, 2))
    )[0].T
    cosine = 0.9 + np.resize([1e-12, -1e-12], 600)
    rotated = cosine * base + np.sqrt(1 - cosine**2) * orthogonal
    left_tree = build_tree(base.T)
    right_tree = build_tree(rotated.T)
    matched = np.concatenate(
        [
            left_tree.centre[left]
            for left, _ in find_linked_nodes(left_tree, right_tree, 0.9)
        ]
    )
    assert sorted(matched) == list(range(0, 600, 2))


def test_near_duplicates_yield_single_node_pair():
    vectors = 1 + np.random.default_rng(3).normal(size=(3000, 64)) / 100
    tree = build_tree(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    assert sum(len(left) for left, _ in find_linked_nodes(tree, tree, 0.9)) == 1


def test_clusters_and_pairs_match_brute_force(spark):
    valid = make_clustered_vectors(400, 6, 4)
    invalid = [
        None,
        [],
        [0.0] * 6,
        [1.0, None, 1, 1, 1, 1],
        [math.nan] * 6,
        [math.inf] * 6,
    ]
    embeddings = [
        *valid.tolist(),
        *[valid[7].tolist()] * 150,
        *invalid,
        *invalid,
        [1.0, 2.0],
        [2.0, 4.1],
    ]
    vectors = create_local_table(spark, enumerate(embeddings), SCHEMA)
    clusters = embedding_clusters(
        with_conflicting_columns(vectors, "node", "kept", "cell"), shard_size=40
    )
    conn = duckdb.connect().register("embeddings", vectors.toArrow())
    assert_same_rows(clusters.collect(), conn.sql(jobs_sql.EMBEDDING_DEDUP).fetchall())

    cosine = valid @ valid.T
    expected_pairs = [
        (a, b, cosine[a, b]) for a, b in np.argwhere(np.triu(cosine >= 0.9, 1)).tolist()
    ]
    assert_same_rows(
        embedding_pairs(vectors.limit(550), shard_size=90).collect(), expected_pairs
    )


def test_clusters_match_reference_sql_with_many_small_shards(spark):
    vectors = create_local_table(
        spark, enumerate(make_clustered_vectors(300, 16, 5).tolist()), SCHEMA
    )
    conn = duckdb.connect().register("embeddings", vectors.toArrow())
    expected = conn.sql(jobs_sql.EMBEDDING_DEDUP).fetchall()
    assert_same_rows(embedding_clusters(vectors, shard_size=5).collect(), expected)


def test_handles_extreme_magnitudes_null_ids_and_duplicate_rows(spark):
    rows = [
        (4, [1e300, 1e300]),
        (2, [1e-320, 1e-320]),
        (2, [1e-320, 1e-320]),
        (None, [1.0, 1.0]),
    ]
    actual = embedding_clusters(
        create_local_table(spark, [*rows, (None, [-1.0, -0.0])], SCHEMA)
    ).collect()
    expected = [(4, 3, 2, False), (2, 3, 2, True), (2, 3, 2, True)]
    expected += [(None, 3, 2, False), (None, 0, None, False)]
    assert_same_rows(actual, expected)


def test_empty_input(spark):
    assert embedding_clusters(create_local_table(spark, [], SCHEMA)).collect() == []


def test_job_matches_reference_sql(spark, samples):
    conn = duckdb.connect()
    conn.read_parquet(f"{samples}/embeddings.parquet").create_view("embeddings")
    expected = conn.sql(jobs_sql.EMBEDDING_DEDUP).fetchall()
    assert_same_rows(jobs.embedding_dedup(spark, samples).collect(), expected)
