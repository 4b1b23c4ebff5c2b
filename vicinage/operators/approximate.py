"""Approximate nearest neighbours in high dimensions, where exact search must compare most pairs.

Uses an inverted file (IVF) index (Jégou, Douze and Schmid, TPAMI 2011): each vector is assigned to
the bucket of its nearest centroid, and each query probes only its few nearest buckets. The number
of probes needed depends on the data, so it is tuned on a sample. Sampling and tiling are based on
hashes of the data, so results do not depend on session settings or file layout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    zip_with,
)

from vicinage.functions.numbers import is_sampled
from vicinage.operators.joins import null_safe_join
from vicinage.operators.knn import IDS_AND_DISTANCES, exclude_self_match
from vicinage.operators.neighbors.batches import chunks, to_list_array, to_matrix
from vicinage.operators.neighbors.questions import merge_lists
from vicinage.session import task_count
from vicinage.sources.folders import materialize

SAMPLES_PER_BUCKET = 48
SAMPLE_BYTES = 128 << 20
TUNING_SAMPLE_SIZE = 300
TILE_ROWS = 32_768
SCORES_PER_BATCH = 1 << 19


def approx_nearest_neighbors(
    vectors: DataFrame,
    id_column: str,
    k: int,
    max_excess: float = 0.03,
    min_recall: float = 0.9,
) -> DataFrame:
    """Find k approximate nearest neighbours of each vector, excluding the vector itself.

    Returns ``id_column``, ``neighbor_ids`` and their exact ``distances``. The distances sum to at
    most 1 + ``max_excess`` times the optimum, and recall (the fraction of returned neighbours no
    farther than the true k-th) is at least ``min_recall``. Both are estimated on a sample with a
    margin of three standard errors. Every vector gets k neighbours if that many exist.
    """
    vectors = vectors.select(
        col(id_column).cast("bigint").alias("id"), col("features").cast("array<double>")
    )
    index = _InvertedFileIndex(vectors, k + 1)
    n_probes = index.depth_for(max_excess, min_recall)
    candidates = index.search(index.originals, n_probes)
    neighbors = merge_lists(
        candidates, ["id"], lit(k + 1), max_k=k + 1, max_parts=max(n_probes, k + 1)
    )
    if index.has_copies:
        neighbors_by_features = neighbors.join(index.originals, "id").drop("id")
        neighbors = null_safe_join(vectors, neighbors_by_features, ["features"])
    neighbor_columns = (
        exclude_self_match(name, "id", k).alias(name) for name in IDS_AND_DISTANCES
    )
    return neighbors.select(col("id").alias(id_column), *neighbor_columns)


class _InvertedFileIndex:
    """IVF index for top-``k`` search. Only the first k copies of a duplicate vector are indexed."""

    def __init__(self, vectors: DataFrame, k: int):
        self.k = k
        copy_rank = row_number().over(
            Window.partitionBy(F.hash("features"), "features").orderBy("id")
        )
        self.points = materialize(
            vectors.withColumn("copy", copy_rank).filter(col("copy") <= k)
        )
        self.originals = self.points.filter("copy = 1").drop("copy")
        aggregates = count("*"), F.max(size("features")), F.max("copy") > 1
        n_points, n_dims, self.has_copies = self.points.agg(*aggregates).first()
        # Use large buckets, since each probe costs as much as thousands of comparisons.
        max_buckets = SAMPLE_BYTES / (SAMPLES_PER_BUCKET * 8 * (n_dims or 1))
        n_buckets = math.ceil(min(math.sqrt(n_points) / 12, max_buckets))
        in_sample = is_sampled(
            "id", 0, max(n_buckets * SAMPLES_PER_BUCKET, 4 * k) / max(n_points, 1)
        )
        sample = self.points.filter(in_sample).toArrow().sort_by("id")["features"]
        self.sample = to_matrix(sample).T if len(sample) else np.zeros((1, n_dims or 1))
        self.landmarks = _fit_centroids(self.sample, max(n_buckets, 1))
        self.rows_per_sampled = n_points / len(self.sample)

    def depth_for(self, max_excess: float, min_recall: float) -> int:
        """Estimate the fewest probes that meet both targets, using exhaustive sample queries."""
        n_buckets = len(self.landmarks)
        steps = range(math.ceil(math.log(n_buckets, 1.25)) + 1)
        probe_counts = np.unique(
            [min(math.ceil(1.25**step), n_buckets) for step in steps]
        )
        if n_buckets == 1:
            return n_buckets
        sample = self._trial_vectors()
        queries = self.points.sparkSession.createDataFrame(
            sample.select(["id", "features"])
        )
        step = size(F.filter(lit(probe_counts.tolist()), lambda n: n <= col("order")))
        candidates = self.search(queries, n_buckets, crowded=False).withColumn(
            "step", step
        )
        neighbors = merge_lists(
            candidates, ["id", "step"], lit(self.k), max_k=self.k, max_parts=n_buckets
        )

        step_distances = np.full((len(sample), len(probe_counts), self.k), np.inf)
        position_by_id = {
            row_id: i for i, row_id in enumerate(sample["id"].to_pylist())
        }
        for row_id, step, distances in neighbors.select(
            "id", "step", "distances"
        ).collect():
            step_distances[position_by_id[row_id], step, : len(distances)] = distances
        top_k_by_step = [
            np.sort(step_distances[:, :n_steps].reshape(len(sample), -1))[:, : self.k]
            for n_steps in range(1, len(probe_counts) + 1)
        ]
        exact = top_k_by_step[-1]
        sample_weights = sample["stands_for"].to_numpy()
        meets_targets = (
            _estimate_excess(approx.sum(axis=1), exact.sum(axis=1), sample_weights)
            <= max_excess
            and _estimate_recall(approx, exact, sample_weights) >= min_recall
            for approx in top_k_by_step
        )
        return next(
            (int(n) for n, passed in zip(probe_counts, meets_targets) if passed),
            n_buckets,
        )

    def search(
        self, queries: DataFrame, n_probes: int, crowded: bool = True
    ) -> DataFrame:
        """Search each query's nearest buckets in tiles of bounded size.

        Returns ``id, order`` and the neighbour lists from each tile. A query probes more than
        ``n_probes`` buckets if needed, until their sampled vectors alone number at least k.
        """
        sample_counts, k = self._sampled_visits(1), self.k
        n_shards = self._tiles(sample_counts)
        n_salts = self._tiles(self._sampled_visits(n_probes)) if crowded else lit(1)
        probes = _assign_probe_buckets(
            queries, self.landmarks, n_probes, sample_counts, k
        )
        indexed_points = _assign_probe_buckets(
            self.points, self.landmarks, 1, sample_counts, 0
        )

        def search_tile(tile_queries: pa.Table, tile_points: pa.Table) -> pa.Table:
            if not (len(tile_queries) and len(tile_points)):
                return pa.table({})
            return _nearest_in_tile(tile_queries, tile_points, k)

        tiles = _group_by_tile(probes, ("salt", n_salts), ("shard", n_shards))
        tiles = tiles.cogroup(
            _group_by_tile(indexed_points, ("shard", n_shards), ("salt", n_salts))
        )
        schema = (
            "id bigint, order int, neighbor_ids array<bigint>, distances array<double>"
        )
        return tiles.applyInArrow(search_tile, schema)

    def _trial_vectors(self) -> pa.Table:
        """Select distinct vectors by priority sampling (Duffield, Lund and Thorup, 2007).

        Outliers can dominate a sum of distances, so they are sampled with higher probability.
        """
        centre = np.median(self.sample, axis=0)
        distances = np.linalg.norm(self.sample - centre, axis=1)
        deviations = zip_with(
            "features", lit(centre), lambda x, median: F.abs(x - median)
        )
        weight = array_max(deviations) + float(
            np.median(distances) / len(centre) ** 0.5 + 1e-300
        )
        priority = weight / (F.hash("features") / 2.0**32 + 0.5 + 2.0**-33)
        sample = self.originals.withColumns({"weight": weight, "priority": priority})
        sample = (
            sample.orderBy(desc("priority"), "id").limit(TUNING_SAMPLE_SIZE).toArrow()
        )
        sample_weights = np.maximum(
            sample["priority"][-1].as_py() / sample["weight"].to_numpy(), 1
        )
        return sample.append_column("stands_for", pa.array(sample_weights))

    def _sampled_visits(self, n_probes: int) -> np.ndarray:
        probes = (
            ranking[:, :n_probes].ravel()
            for ranking in _rank_buckets(self.sample, self.landmarks)
        )
        return sum(
            np.bincount(buckets, minlength=len(self.landmarks)) for buckets in probes
        )

    def _tiles(self, sample_counts: np.ndarray) -> Column:
        """Return the number of splits for each row's bucket, given per-bucket sample counts."""
        n_splits = (sample_counts * self.rows_per_sampled // TILE_ROWS + 1).astype(
            np.int32
        )
        return lit(n_splits)[col("bucket")]


def _estimate_excess(
    approx: np.ndarray, exact: np.ndarray, sample_weights: np.ndarray
) -> float:
    """Return an upper confidence bound on relative excess distance, per vector and in total."""
    if not np.isfinite(approx).all():
        return math.inf
    approx, exact, sample_weights = (
        values[exact > 0] for values in (approx, exact, sample_weights)
    )
    excess, estimates = approx / exact - 1, [0.0]
    for raw_weights in (
        (np.ones(len(exact)), exact * sample_weights) if len(exact) else ()
    ):
        weights = raw_weights / raw_weights.sum()
        estimates.append(
            weights @ excess + 3 * np.linalg.norm(weights * (excess - weights @ excess))
        )
    return max(estimates)


def _estimate_recall(
    approx: np.ndarray, exact: np.ndarray, sample_weights: np.ndarray
) -> float:
    """Return a lower confidence bound on recall, given sorted lists of distances.

    The self-match that starts each list is excluded. A tie with the last true neighbour is a hit.
    """
    miss_rate = (approx > exact[:, -1:]).sum(axis=1) / max(exact.shape[1] - 1, 1)
    weights = sample_weights / sample_weights.sum()
    return (
        1
        - weights @ miss_rate
        - 3 * np.linalg.norm(weights * (miss_rate - weights @ miss_rate))
    )


def _fit_centroids(sample: np.ndarray, n_centroids: int) -> np.ndarray:
    """Fit centroids with a few k-means iterations."""
    centroids = np.random.default_rng(0).permutation(np.unique(sample, axis=0))[
        :n_centroids
    ]
    for _ in range(4):
        batches = chunks(sample, SCORES_PER_BATCH // n_centroids)
        nearest = np.concatenate(
            [_distance_scores(batch, centroids).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        cluster_ids, cluster_sizes = np.unique(nearest, return_counts=True)
        centroids = sums[cluster_ids] / cluster_sizes[:, None]
    return centroids


def _assign_probe_buckets(
    vectors: DataFrame,
    centroids: np.ndarray,
    n_probes: int,
    bucket_sizes: np.ndarray,
    min_points: int,
) -> DataFrame:
    """Assign each vector its ``n_probes`` nearest buckets, or more until they hold ``min_points``."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rankings = _rank_buckets(to_matrix(batch["features"]).T, centroids)
            for rows, ranking in zip(
                chunks(batch, SCORES_PER_BATCH // len(centroids)), rankings
            ):
                sizes = bucket_sizes[ranking]
                mask = (np.arange(len(centroids)) < n_probes) | (
                    sizes.cumsum(1) - sizes < min_points
                )
                yield rows.append_column(
                    "buckets", to_list_array(ranking[mask], mask.sum(axis=1))
                )

    schema = "id bigint, features array<double>, buckets array<bigint>"
    assigned = vectors.select("id", "features").mapInArrow(assign_buckets, schema)
    return assigned.select(
        "id", "features", posexplode("buckets").alias("order", "bucket")
    )


def _group_by_tile(
    df: DataFrame, split_by: tuple[str, Column], replicate_by: tuple[str, Column]
):
    df = df.withColumn(split_by[0], pmod(F.hash("id"), split_by[1]))
    df = df.withColumn(replicate_by[0], explode(sequence(lit(0), replicate_by[1] - 1)))
    tile_keys = ["bucket", "shard", "salt"]
    return df.repartition(2 * task_count(df.sparkSession), *tile_keys).groupBy(
        tile_keys
    )


def _nearest_in_tile(tile_queries: pa.Table, tile_points: pa.Table, k: int) -> pa.Table:
    """Select the top k by matrix product, then compute their exact distances in feature order."""
    tile_queries, tile_points = tile_queries.sort_by("id"), tile_points.sort_by("id")
    queries, points, k = (
        to_matrix(tile_queries["features"]),
        to_matrix(tile_points["features"]),
        min(k, len(tile_points)),
    )
    centre = np.median(points, axis=1, keepdims=True)
    point_terms = np.vstack(
        [-2 * (points - centre), np.square(points - centre).sum(axis=0)]
    )
    query_terms = np.vstack([queries - centre, np.ones(len(tile_queries))]).T
    batches = chunks(query_terms, SCORES_PER_BATCH // len(tile_points))
    top_k = np.vstack(
        [(batch @ point_terms).argpartition(k - 1)[:, :k].copy() for batch in batches]
    )
    sq_distances = sum(
        np.square(p[top_k] - q[:, None]) for p, q in zip(points, queries)
    )
    columns = {
        "neighbor_ids": tile_points["id"].to_numpy()[top_k],
        "distances": np.sqrt(sq_distances),
    }
    columns = {
        name: to_list_array(v.ravel(), np.full(len(tile_queries), k))
        for name, v in columns.items()
    }
    return pa.table(
        {"id": tile_queries["id"], "order": tile_queries["order"], **columns}
    )


def _rank_buckets(vectors: np.ndarray, centroids: np.ndarray) -> Iterator[np.ndarray]:
    """Rank each vector's buckets, nearest first. Rounding stops float error from breaking ties."""
    for batch in chunks(vectors, SCORES_PER_BATCH // len(centroids)):
        yield _distance_scores(batch, centroids).astype(np.float32).argsort(
            axis=1, kind="stable"
        )


def _distance_scores(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, minus a per-vector constant."""
    offsets = centroids - centroids[0]
    return np.square(offsets).sum(axis=1) - 2 * (vectors - centroids[0]) @ offsets.T
