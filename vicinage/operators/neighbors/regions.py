"""Partition feature space into regions with roughly equal point counts.

When built from a sample, the regions are the cells Spark uses to partition a large table. When
built from one task's points, they act as a spatial index that lets the task prune most points.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from vicinage.operators.neighbors.batches import SENTINEL_KEY, Points, Probes, to_keys
from vicinage.operators.neighbors.rules import Rule

NO_NODE = -1
FAN_OUT = 4


class Regions:
    """A k-d tree whose leaves are the regions. Call ``enclose`` before searching it.

    The arrays have one entry per node, plus a trailing sentinel entry indexed by NO_NODE.
    """

    def __init__(self, points: Points, rules: Sequence[Rule], leaf_size: int):
        self.rules = rules
        self.count = 0
        nodes: list[tuple] = []

        def build_subtree(coordinates: np.ndarray) -> int:
            node_id, first_region = len(nodes), self.count
            nodes.append(())
            split = (
                _median_split(coordinates, rules)
                if coordinates.shape[1] > leaf_size
                else None
            )
            if split:
                is_left = coordinates[split[0]] <= split[1]
                children = [
                    build_subtree(coordinates.compress(mask, axis=1))
                    for mask in (is_left, ~is_left)
                ]
            else:
                split, children = (0, np.inf), [node_id, NO_NODE]
                self.count += 1
            nodes[node_id] = (*split, children, first_region, self.count - first_region)
            return node_id

        build_subtree(_coordinates(points))
        nodes.append((0, np.inf, [NO_NODE, NO_NODE], 0, 0))
        self.axis, self.cut, self.halves, self.first, self.extent = map(
            np.array, zip(*nodes)
        )
        self.branches = self._branches()

    def locate(self, points: Points) -> np.ndarray:
        """Return the region id of each point."""
        coordinates = _coordinates(points).T.copy()
        offsets = np.arange(0, coordinates.size, coordinates.shape[1])
        nodes = np.zeros_like(offsets)
        while self.extent.take(nodes).max() > 1:
            is_right = coordinates.take(
                offsets + self.axis.take(nodes)
            ) > self.cut.take(nodes)
            nodes = self.halves.take(2 * nodes + is_right)
        return self.first[nodes]

    def fold(self, ufunc: np.ufunc, region_values: np.ndarray) -> np.ndarray:
        """Reduce per-region values to one aggregate for each node."""
        padded = np.concatenate([region_values, region_values[..., :1]], axis=-1)
        boundaries = np.column_stack([self.first, self.first + self.extent]).ravel()
        return ufunc.reduceat(padded, boundaries, axis=-1)[..., ::2].copy()

    def enclose(self, lowest: Points, highest: Points) -> None:
        """Set each node's bounding box from the actual minima and maxima of its regions."""
        self.low = Points(*(self.fold(np.minimum, values) for values in lowest))
        self.high = Points(*(self.fold(np.maximum, values) for values in highest))

    def most_promising(
        self, probes: Probes, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return up to ``beam_width`` regions per probe, padded with NO_NODE, and a cutoff key.

        The cutoff is a lower bound on the keys in all other regions, ignoring points beyond the
        probe's bound. It is SENTINEL_KEY when the beam search pruned nothing within the bound.
        """
        rows = np.arange(len(probes.k))
        nodes = np.zeros((len(rows), 1), int)
        cutoff_keys = np.full(len(rows), SENTINEL_KEY)
        while self.extent[nodes].max() > 1:
            nodes = self.branches.take(nodes, axis=0).reshape(len(rows), -1)
            keys = self.best_keys(probes, nodes)
            is_pruned = keys == SENTINEL_KEY
            nodes[is_pruned] = NO_NODE
            n_candidates = nodes.shape[1] - is_pruned.sum(axis=1).min()
            order = np.argsort(keys, axis=1, kind="stable")
            if n_candidates > beam_width:
                cutoff_keys = np.minimum(cutoff_keys, keys[rows, order[:, beam_width]])
            nodes = nodes[
                rows[:, None], order[:, : np.clip(n_candidates, 1, beam_width)]
            ]
        return np.where(nodes == NO_NODE, NO_NODE, self.first[nodes]), cutoff_keys

    def within_bounds(self, probes: Probes, max_regions: int) -> tuple[np.ndarray, ...]:
        """Return all (probe, region) pairs within the probes' bounds, sorted by probe and distance.

        The third array flags probes that exceed ``max_regions``; no pairs are returned for them.
        """
        rows, matches = np.flatnonzero(probes.k > 0), []
        nodes = np.zeros_like(rows)
        counts = np.zeros(len(probes.k), int)
        over_limit = np.zeros(len(counts), bool)
        while len(rows) or not matches:
            keys = self.best_keys(probes.take(rows), nodes[:, None])[:, 0]
            in_bounds = keys != SENTINEL_KEY
            is_leaf = self.extent[nodes] == 1
            over_limit |= (
                counts + np.bincount(rows[in_bounds], minlength=len(counts))
                > max_regions
            )
            is_match = in_bounds & is_leaf
            to_expand = in_bounds & ~is_leaf & ~over_limit[rows]
            counts += np.bincount(rows[is_match], minlength=len(counts))
            matches.append(
                (rows[is_match], self.first[nodes[is_match]], keys[is_match])
            )
            rows = rows[to_expand].repeat(FAN_OUT)
            nodes = self.branches[nodes[to_expand]].ravel()
        rows, regions, keys = map(np.concatenate, zip(*matches))
        order = np.lexsort([keys.imag, keys.real, rows])
        order = order[~over_limit[rows[order]]]
        return rows[order], regions[order], over_limit

    def best_keys(self, probes: Probes, nodes: np.ndarray) -> np.ndarray:
        """Return a lower bound on each node's keys, or SENTINEL_KEY if the node can be pruned."""
        distances = np.sqrt(np.fmax(self.extreme_sums(probes, nodes, highest=False), 0))
        if (probes.weights < 0).any():
            distances[self.extreme_sums(probes, nodes, highest=True) < 0] = np.nan
        keys = to_keys(distances, self.low.ids[nodes])
        is_eligible = probes.admit(
            self.rules, self.low.tags[:, nodes], self.high.tags[:, nodes]
        )
        keys[~is_eligible | (nodes == NO_NODE) | (keys > probes.bound[:, None])] = (
            SENTINEL_KEY
        )
        return keys

    def extreme_sums(
        self, probes: Probes, nodes: np.ndarray, *, highest: bool
    ) -> np.ndarray:
        """Return the minimum or maximum sum of squares over each node's bounding box."""

        def iter_coordinates() -> Iterator[np.ndarray]:
            for feature, query in enumerate(probes.features[:, :, None]):
                low = self.low.features[feature].take(nodes, mode="wrap")
                high = self.high.features[feature].take(nodes, mode="wrap")
                coordinate = np.minimum(np.maximum(low, query), high)
                use_farthest = (
                    (probes.weights[feature] < 0) != highest
                    if len(probes.weights)
                    else highest
                )
                if np.any(use_farthest):
                    coordinate[use_farthest] = np.where(
                        query - low > high - query, low, high
                    )[use_farthest]
                yield coordinate

        return probes.sum_of_squares(iter_coordinates())

    def _branches(self) -> np.ndarray:
        """Return FAN_OUT descendants covering each node, expanding the largest subtree first."""
        rows = np.arange(len(self.halves))
        branches = self.halves.copy()
        while branches.shape[1] < FAN_OUT:
            largest = self.extent[branches].argmax(axis=1)
            branches[rows, largest], right_children = self.halves[
                branches[rows, largest]
            ].T
            branches = np.column_stack([branches, right_children])
        return branches


def _coordinates(points: Points) -> np.ndarray:
    return np.vstack([points.tags, points.features, points.ids], dtype=float)


def _median_split(
    coordinates: np.ndarray, rules: Sequence[Rule]
) -> tuple[int, float] | None:
    """Return the axis and threshold of a median split, or None if the points cannot be split.

    Tags whose spread exceeds their rule's span take priority, then the widest feature. Duplicate
    vectors are split by id, so a large group spans many regions and a search needs only the first.
    """
    spread = coordinates.max(axis=1) - coordinates.min(axis=1)
    wide_tags = [i for i, rule in enumerate(rules) if spread[i] > rule.span]
    widest_feature = len(rules) + int(spread[len(rules) : -1].argmax())
    for axis in (*wide_tags, widest_feature, len(spread) - 1):
        if spread[axis] > 0:
            values = coordinates[axis]
            median = np.partition(values, len(values) // 2)[len(values) // 2]
            more_below = np.count_nonzero(values < median) > np.count_nonzero(
                values > median
            )
            return axis, np.nextafter(median, -np.inf) if more_below else median
    return None
