"""Brute-force block search: approximate all distances, then compute exact ones for the candidates.

This suits probes for which region pruning is ineffective: high-dimensional vectors, and negative or
many zero weights. It needs no index, so it also suits blocks that receive only a few probes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from vicinage.operators.neighbors.batches import (
    CACHE_CHUNK_SIZE,
    SENTINEL_KEY,
    Points,
    Probes,
    chunks,
    to_keys,
)
from vicinage.operators.neighbors.rules import Rule

SLAB_POINTS = 2048
EPSILON = np.finfo(float).eps
TINY = np.finfo(float).tiny


def screened_search(
    points: Points, rules: Sequence[Rule], probes: Probes, max_k: int
) -> np.ndarray:
    """Return ``max_k`` keys per probe, with the k smallest first. Point ids are array indices."""
    probes = probes._replace(k=np.minimum(probes.k, max_k), bound=probes.bound.copy())
    nearest_keys = np.full((len(probes.k), max_k), SENTINEL_KEY)
    candidates = []
    n_candidates = 0
    flush_threshold = probes.k.sum()
    group_tags = [tags for tags, rule in zip(points.tags, rules) if rule.span < np.inf]
    for point_ids in chunks(
        np.lexsort([points.ids, *reversed(group_tags)]), SLAB_POINTS
    ):
        batch = points.take(point_ids)
        is_eligible = probes.admit(
            rules, batch.tags.min(axis=1), batch.tags.max(axis=1)
        )
        rows = np.flatnonzero(
            is_eligible & (probes.bound[:, None] >= complex(0, batch.ids.min()))
        )
        for probe_idx, point_idx in _screen_candidates(probes.take(rows), batch, rules):
            candidates.append(rows[probe_idx] * len(points.ids) + point_ids[point_idx])
            n_candidates += len(point_idx)
            if n_candidates >= flush_threshold:
                _update_nearest(
                    points, probes, np.concatenate(candidates), nearest_keys
                )
                candidates, n_candidates = [], 0
    if n_candidates:
        _update_nearest(points, probes, np.concatenate(candidates), nearest_keys)
    return np.sort(nearest_keys, axis=1)


def _screen_candidates(
    probes: Probes, points: Points, rules: Sequence[Rule]
) -> Iterator[tuple]:
    """Yield indices of the (probe, point) pairs that satisfy the rules and may be in the top k.

    w (x - q)^2 expands to w x^2 - 2 w q x + w q^2, so one matrix product scores all pairs. Each
    score includes its worst-case rounding error, so the true sum is up to twice that error lower.
    """
    x, q = (batch.features - points.features[:, :1] for batch in (points, probes))
    if len(probes.weights):
        weights = probes.weights
        left = probes.weights
        right = x * x
    else:
        weights = 1.0
        left = np.ones(len(probes.k))
        right = (x * x).sum(axis=0)
    squares = 8 * (q * q + (x * x).max(axis=1, keepdims=True) + TINY)
    error = (
        4 * len(x) * EPSILON * ((np.abs(weights) + TINY) * squares).sum(axis=0) + TINY
    )
    left = np.vstack([left, -2 * weights * q, (weights * q * q).sum(axis=0) + error]).T
    right = np.vstack([right, x, np.ones(len(points.ids))])
    squared_bounds = np.square(probes.bound.real)

    for rows in chunks(
        np.arange(len(probes.k)),
        max(2 * CACHE_CHUNK_SIZE // len(points.ids), len(right)),
    ):
        scores = left[rows] @ right
        tolerance = 2 * error[rows, None]
        upper_bound = squared_bounds[rows, None]
        is_eligible = (
            probes.take(rows).admit(rules, points.tags, points.tags) if rules else True
        )
        if np.isinf(upper_bound).any() and (k := probes.k[rows].max()) <= len(
            points.ids
        ):
            is_nonnegative = (scores >= tolerance) | (
                probes.weights[:, rows, None] >= 0
            ).all(axis=0)
            ranked = np.where(is_eligible & is_nonnegative, scores, np.inf)
            ranked.partition(k - 1, axis=1)
            upper_bound = np.fmin(upper_bound, ranked[:, k - 1, None])
        # Viewed as unsigned integers, negative sums sort last, which matches how they are ranked.
        threshold = upper_bound + tolerance
        is_candidate = scores.view(np.uint64) <= threshold.view(np.uint64)
        is_candidate[~np.isfinite(threshold[:, 0])] = True
        pairs = np.flatnonzero(is_candidate & is_eligible if rules else is_candidate)
        probe_idx = pairs // len(points.ids)
        yield rows[probe_idx], pairs - probe_idx * len(points.ids)


def _update_nearest(
    points: Points, probes: Probes, pairs: np.ndarray, nearest_keys: np.ndarray
) -> None:
    """Merge flat-indexed (probe, point) pairs into ``nearest_keys`` and tighten probe bounds."""
    pairs.sort()
    offsets = np.searchsorted(pairs, np.arange(len(nearest_keys) + 1) * len(points.ids))
    counts = np.diff(offsets)
    # Bucket probes by candidate count to minimise the padding in each matrix.
    buckets = np.ceil(2 * np.log2(counts + 1))
    for bucket in np.unique(buckets[counts > 0]):
        bucket_rows = np.flatnonzero(buckets == bucket)
        slots = np.arange(counts[bucket_rows].max())
        for rows in chunks(
            bucket_rows, CACHE_CHUNK_SIZE // (len(slots) + nearest_keys.shape[1])
        ):
            batch = probes.take(rows)
            n_candidates = counts[rows, None]
            point_ids = pairs[offsets[rows, None] + np.minimum(slots, n_candidates - 1)]
            point_ids -= rows[:, None] * len(points.ids)
            squares = batch.sum_of_squares(
                x.take(point_ids, mode="wrap") for x in points.features
            )
            keys = np.where(
                slots < n_candidates, to_keys(np.sqrt(squares), point_ids), SENTINEL_KEY
            )
            keys = np.hstack([nearest_keys[rows], keys])
            keys.partition(np.unique(batch.k) - 1, axis=1)
            nearest_keys[rows] = keys[:, : nearest_keys.shape[1]]
            probes.bound[rows] = np.minimum(
                batch.bound, nearest_keys[rows, batch.k - 1]
            )
