"""Task-local search of a size-bounded block of points for a batch of probes."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa

from vicinage.operators.neighbors.batches import (
    SENTINEL_KEY,
    Points,
    Probes,
    keys_to_arrow,
    to_list_array,
    to_distances,
)
from vicinage.operators.neighbors.grid import Grid
from vicinage.operators.neighbors.rules import Rule
from vicinage.operators.neighbors.screening import screened_search

# A grid prunes poorly in higher dimensions and is not worth building for fewer probes.
GRID_MAX_FEATURES = 16
GRID_MIN_PROBES = 400


class Block:
    """Points sorted by id. Within the block, each point's index serves as its local id."""

    def __init__(self, points: Points, rules: Sequence[Rule]):
        points = points.take(np.argsort(points.ids, kind="stable"))
        self.ids, self.rules = points.ids, rules
        self.points = points._replace(ids=np.arange(len(points.ids)))
        self._grid: Grid | None = None
        self._probes_seen = 0

    @property
    def grid(self) -> Grid:
        if self._grid is None:
            self._grid = Grid(self.points, self.rules)
        return self._grid

    def nearest(
        self,
        probes: Probes,
        wanted: Iterable[str] = ("neighbor_ids", "distances", "labels"),
    ) -> dict[str, pa.Array]:
        """Return the k nearest points within each probe's bound, nearest first.

        Only the ``wanted`` columns are computed. These can be neighbour lists, label means, or
        ``kth``: the sort key of the k-th neighbour, or SENTINEL_KEY if there are fewer than k.
        """
        probes, inverse_idx = self._distinct(probes)
        max_k = np.clip(probes.k.max(), 1, len(self.ids) + 1)
        top_keys = np.full((len(probes.k), max_k), SENTINEL_KEY)
        is_resolved = probes.k < 1
        probe_idx = np.flatnonzero(~is_resolved & (probes.weights >= 0).all(axis=0))
        # Count probes across batches, since a large k limits each batch to only a few.
        self._probes_seen += len(probe_idx)
        prefer_grid = self._grid or self._probes_seen >= GRID_MIN_PROBES
        if prefer_grid and len(probes.features) <= GRID_MAX_FEATURES:
            top_keys[probe_idx], is_resolved[probe_idx] = self.grid.search(
                probes.take(probe_idx), max_k
            )
        if len(probe_idx := np.flatnonzero(~is_resolved)):
            unresolved = probes.take(probe_idx)
            current_kth = top_keys[probe_idx, np.minimum(unresolved.k, max_k) - 1]
            unresolved = unresolved._replace(
                bound=np.minimum(unresolved.bound, current_kth)
            )
            top_keys[probe_idx] = screened_search(
                self.points, self.rules, unresolved, max_k
            )

        match_mask = (top_keys <= probes.bound[:, None]) & (
            np.arange(max_k) < probes.k[:, None]
        )
        keys = top_keys[match_mask]
        lengths = match_mask.sum(axis=1)
        local_ids = keys.imag.astype(int)
        labels = self.points.labels[local_ids]

        def get_kth_keys() -> pa.Array:
            kth_keys = np.full(len(lengths), SENTINEL_KEY)
            has_kth = (lengths == probes.k) & (lengths > 0)
            kth_idx = lengths.cumsum()[has_kth] - 1
            kth_keys.real[has_kth], kth_keys.imag[has_kth] = (
                keys.real[kth_idx],
                self.ids[local_ids[kth_idx]],
            )
            return keys_to_arrow(kth_keys)

        column_builders = {
            "neighbor_ids": lambda: to_list_array(self.ids[local_ids], lengths),
            "distances": lambda: to_list_array(to_distances(keys), lengths),
            "labels": lambda: to_list_array(labels, lengths),
            "plain_mean": lambda: _mean_labels(labels, match_mask, ranked=False),
            "rank_mean": lambda: _mean_labels(labels, match_mask, ranked=True),
            "kth": get_kth_keys,
        }
        return {name: column_builders[name]().take(inverse_idx) for name in wanted}

    def within(self, probes: Probes) -> dict[str, pa.Array]:
        """Aggregate all points within each probe's bound, returning nulls where none match."""
        probes, inverse_idx = self._distinct(probes)
        aggregations = {
            "n_close": (np.add, np.ones_like(self.ids), 0),
            "label_sum": (np.add, self.points.labels, 0.0),
            "lowest_label": (np.minimum, self.points.labels, np.inf),
            "highest_label": (np.maximum, self.points.labels, -np.inf),
            "lowest_id": (np.minimum, self.ids, self.ids[-1]),
        }
        results = dict(
            zip(aggregations, self.grid.totals(probes, list(aggregations.values())))
        )
        is_empty = results["n_close"][inverse_idx] == 0
        return {
            name: pa.array(values[inverse_idx], mask=is_empty)
            for name, values in results.items()
        }

    def _distinct(self, probes: Probes) -> tuple[Probes, np.ndarray]:
        """Deduplicate probes and widen each bound to include all ids tied at its distance."""
        probes, inverse_idx = probes.distinct()
        probes.bound.imag = len(self.ids)
        return probes, inverse_idx


def _mean_labels(
    labels: np.ndarray, match_mask: np.ndarray, *, ranked: bool
) -> pa.Array:
    """Return the mean label for each row of ``match_mask``, or null for rows with no matches.

    Cumulative sums preserve the summation order of ``functions.lists``, for bit-identical results.
    """
    terms = np.zeros(match_mask.shape)
    lengths = match_mask.sum(axis=1)
    terms[match_mask] = labels
    if ranked:
        terms = (terms * (lengths[:, None] - np.arange(match_mask.shape[1])))[:, ::-1]
    total_weight = lengths * (lengths + 1) / 2 if ranked else lengths
    return pa.array(
        (0.0 + terms.cumsum(axis=1)[:, -1]) / np.maximum(total_weight, 1),
        mask=lengths == 0,
    )
