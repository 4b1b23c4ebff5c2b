"""Spatial index that splits a block into small regions, so a probe searches only nearby ones."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from vicinage.operators.neighbors.batches import (
    CACHE_CHUNK_SIZE,
    SENTINEL_KEY,
    Points,
    Probes,
    chunks,
    to_keys,
)
from vicinage.operators.neighbors.regions import FAN_OUT, NO_NODE, Regions
from vicinage.operators.neighbors.rules import Rule

REGION_POINTS = 96
# A brute-force scan of this many points costs about as much as searching one more region.
SCREENED_PER_REGION = 4000


class Grid:
    """The points of a block in matrices with one row per region, padded to equal length."""

    def __init__(self, points: Points, rules: Sequence[Rule]):
        self.rules, self.size = rules, len(points.ids)
        self.sampled_tags = points.tags[:, :: 1 + self.size // 128].copy()
        self.regions = Regions(points, rules, REGION_POINTS)
        region_ids = self.regions.locate(points)
        sizes = np.bincount(region_ids)[:, None]
        slots = np.arange(REGION_POINTS)
        padded_indices = sizes.cumsum(axis=0) - sizes + np.minimum(slots, sizes - 1)
        self.points = points.take(np.argsort(region_ids, kind="stable")[padded_indices])
        self.filled = slots < sizes
        self.regions.enclose(
            Points(*(values.min(axis=-1) for values in self.points)),
            Points(*(values.max(axis=-1) for values in self.points)),
        )

    def search(self, probes: Probes, length: int) -> tuple[np.ndarray, ...]:
        """Return the ``length`` lowest keys found per probe, and a mask of the resolved probes.

        Each probe starts with a few regions and expands its search while the others could contain
        a nearer point. It is left unresolved once a brute-force scan would be cheaper.
        """
        top_keys = np.full((len(probes.k), length), SENTINEL_KEY)
        bound = probes.bound.copy()
        k = np.minimum(probes.k, length)
        # Regions are about two thirds full, and those that intersect a search ball contain twice
        # as many points as the ball itself.
        widths = 2 + (3 * k / REGION_POINTS / self._admitted_share(probes)).astype(int)
        max_widths = 3 * widths + self.size // SCREENED_PER_REGION
        resolved = np.zeros(len(k), bool)
        while (active := ~resolved & (widths <= max_widths)).any():
            width = widths[active].min()
            current_rows = np.flatnonzero(active & (widths == width))
            for rows in chunks(current_rows, CACHE_CHUNK_SIZE // (FAN_OUT * width)):
                batch = probes.take(rows)._replace(k=k[rows], bound=bound[rows])
                region_ids, horizon = self.regions.most_promising(batch, width)
                top_keys[rows] = self._lowest_keys(batch, region_ids, length)
                kth_key = top_keys[rows, batch.k - 1]
                resolved[rows] = (horizon == SENTINEL_KEY) | (
                    (kth_key < horizon) & (kth_key <= batch.bound)
                )
                bound[rows] = np.minimum(batch.bound, kth_key)
            widths[current_rows] *= 3
        return top_keys, resolved

    def totals(self, probes: Probes, aggregations: Sequence[tuple]) -> list[np.ndarray]:
        """Aggregate the points within each probe's bound.

        Each aggregation is a tuple of (ufunc, values by point id, identity). A node entirely inside
        the search ball contributes its precomputed total, so the cost scales with the boundary of
        the ball rather than the number of points in it.
        """
        regions, agg_states = self.regions, []
        for ufunc, values, identity in aggregations:
            by_point = np.where(self.filled, values[self.points.ids], identity)
            by_node = regions.fold(ufunc, ufunc.reduce(by_point, axis=1))
            agg_states.append(
                (ufunc, identity, by_point, by_node, np.full(len(probes.k), identity))
            )

        rows = np.flatnonzero(probes.k)
        stack = list(
            chunks(np.column_stack([rows, np.zeros_like(rows)]), CACHE_CHUNK_SIZE // 8)
        )
        while stack:
            rows, nodes = stack.pop().T
            batch = probes.take(rows)
            node_column = nodes[:, None]
            overlaps = regions.best_keys(batch, node_column)[:, 0] < SENTINEL_KEY
            max_distance = np.sqrt(
                regions.extreme_sums(batch, node_column, highest=True)[:, 0]
            )
            contained = overlaps & (max_distance <= batch.bound.real) & (not self.rules)
            boundary = np.flatnonzero(
                overlaps & ~contained & (regions.extent[nodes] == 1)
            )
            region_ids = regions.first[nodes[boundary]]
            in_range = (
                self._keys(batch.take(boundary), region_ids[:, None])
                <= batch.bound[boundary, None]
            )
            for ufunc, identity, by_point, by_node, total in agg_states:
                ufunc.at(total, rows[contained], by_node[nodes[contained]])
                values_in_range = np.where(in_range, by_point[region_ids], identity)
                ufunc.at(total, rows[boundary], ufunc.reduce(values_in_range, axis=1))
            to_expand = overlaps & ~contained & (regions.extent[nodes] > 1)
            children = [
                rows[to_expand].repeat(FAN_OUT),
                regions.branches[nodes[to_expand]].ravel(),
            ]
            stack.extend(chunks(np.column_stack(children), CACHE_CHUNK_SIZE // 8))
        return [total for *_, total in agg_states]

    def _admitted_share(self, probes: Probes) -> np.ndarray:
        """Estimate, per probe, the fraction of a nearby region's points that satisfy the rules.

        Rules used to partition the regions match nearly all of a region or none, so are ignored.
        """
        if not self.rules or any(rule.span < np.inf for rule in self.rules):
            return np.ones(len(probes.k))
        eligible = probes.admit(self.rules, self.sampled_tags, self.sampled_tags)
        return np.maximum(eligible.mean(axis=1), 0.1)

    def _lowest_keys(
        self, probes: Probes, region_ids: np.ndarray, length: int
    ) -> np.ndarray:
        """Return at least the k lowest keys in each probe's regions, sorted, padded to ``length``."""
        top_keys = np.full((len(region_ids), length), SENTINEL_KEY)
        width = region_ids.shape[1] * REGION_POINTS
        n_keys = min(probes.k.max(), width)
        for rows in chunks(np.arange(len(region_ids)), CACHE_CHUNK_SIZE // width):
            keys = self._keys(probes.take(rows), region_ids[rows])
            keys.partition(n_keys - 1, axis=1)
            top_keys[rows, :n_keys] = np.sort(keys[:, :n_keys], axis=1)
        return top_keys

    def _keys(self, probes: Probes, region_ids: np.ndarray) -> np.ndarray:
        """Compute the (distance, id) sort keys of all points in each probe's regions."""
        shape = (len(region_ids), region_ids.shape[1] * REGION_POINTS)

        def gather(values: np.ndarray) -> np.ndarray:
            return values.take(region_ids, axis=-2).reshape(values.shape[:-2] + shape)

        distances = np.sqrt(probes.sum_of_squares(map(gather, self.points.features)))
        keys = to_keys(distances, gather(self.points.ids))
        is_valid = (
            self.filled[region_ids] & (region_ids != NO_NODE)[:, :, None]
        ).reshape(shape)
        tags = gather(self.points.tags)
        np.putmask(
            keys, ~(is_valid & probes.admit(self.rules, tags, tags)), SENTINEL_KEY
        )
        return keys
