"""Cover trees over unit vectors, with dual-tree search for a cosine similarity threshold.

Based on Beygelzimer, Kakade and Langford (ICML 2006). A node consists of a centre and the vectors
within a power-of-two radius of it. Its children cover those vectors at half the radius, are
separated by more than that distance, and include the parent's centre. Levels with no splits are not
stored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from vicinage.llm.batches import ranges

TILE_SIZE = 512
# Distances derived from cosines have a rounding error of about 1e-8. Bounds must hold by this margin.
MARGIN = 1e-6
# Up to this size, comparing a node's vectors directly costs no more than checking its bounds.
SMALL_NODE_SIZE = 8


class CoverTree(NamedTuple):
    """Cover tree rooted at node 0. Node n contains ``order[low[n]:high[n]]``; a leaf has one vector."""

    vectors: np.ndarray
    order: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    low: np.ndarray
    high: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray

    def node_totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-vector ``values`` within each node."""
        prefix_sums = np.concatenate([[0], np.cumsum(values[self.order])])
        return prefix_sums[self.high] - prefix_sums[self.low]

    def vector_totals(self, values: np.ndarray) -> np.ndarray:
        """For each vector, sum the per-node ``values`` of all nodes that contain it."""
        deltas = np.zeros(len(self.order) + 1, values.dtype)
        np.add.at(deltas, self.low, values)
        np.subtract.at(deltas, self.high, values)
        return np.cumsum(deltas)[np.argsort(self.order)]

    def members(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the members of ``nodes`` as parallel arrays: index into ``nodes``, vector index."""
        sizes = self.high[nodes] - self.low[nodes]
        return (
            np.repeat(np.arange(len(nodes)), sizes),
            self.order[ranges(self.low[nodes], sizes)],
        )


def build_tree(vectors: np.ndarray, leaf_radii: np.ndarray | None = None) -> CoverTree:
    """Build a cover tree. With ``leaf_radii``, each vector represents a ball of the given radius."""
    leaf_radii = np.zeros(len(vectors)) if leaf_radii is None else leaf_radii
    order = np.arange(len(vectors))
    centre, low, high, first_child, n_children = np.zeros(
        (5, 2 * len(vectors)), np.int64
    )
    radius = np.full(2 * len(vectors), leaf_radii[0])
    high[0], n_nodes = len(vectors), 1
    stack = [0] if len(vectors) > 1 else []
    while stack:
        node = stack.pop()
        members = order[low[node] : high[node]]
        offsets = vectors[members] - vectors[centre[node]]
        distances = np.linalg.norm(offsets, axis=1)
        radius[node] = (distances + leaf_radii[members]).max()

        labels = _next_level(offsets, distances)
        # Sort each centre first in its group, and larger groups first so tiles hold similar nodes.
        sort_idx = np.lexsort(
            (labels != np.arange(len(labels)), labels, -np.bincount(labels)[labels])
        )
        starts = np.flatnonzero(labels[sort_idx] == sort_idx)
        members[:] = members[sort_idx]
        children = np.arange(n_nodes, n_nodes + len(starts))
        first_child[node], n_children[node], n_nodes = (
            n_nodes,
            len(starts),
            n_nodes + len(starts),
        )
        centre[children], radius[children] = (
            members[starts],
            leaf_radii[members[starts]],
        )
        low[children] = low[node] + starts
        high[children] = np.append(low[children[1:]], high[node])
        stack.extend(children[high[children] - low[children] > 1])
    node_arrays = (centre, radius, low, high, first_child, n_children)
    return CoverTree(vectors, order, *(values[:n_nodes] for values in node_arrays))


def find_linked_nodes(
    left_tree: CoverTree, right_tree: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node pairs whose vector pairs all have a cosine similarity of at least ``threshold``.

    Each matching vector pair belongs to exactly one node pair. A node pair is pruned if its lower
    distance bound is too large, accepted in full if its upper bound is small enough, and expanded
    otherwise. Leaves with a nonzero radius are yielded if their balls are close enough to match.
    """
    max_distance = math.sqrt(2 - 2 * threshold)
    # A float32 prefilter prunes most pairs. This bounds the rounding error of its cosines.
    tolerance = (left_tree.vectors.shape[1] + 4) * float(np.finfo(np.float32).eps)
    root = np.zeros(1, np.int64)
    stack = [iter([(root, root, np.ones((1, 1), bool))])]
    while stack:
        tile = next(stack[-1], None)
        if tile is None:
            stack.pop()
            continue
        left, right, active = tile
        approx_cosine = _cosines(left_tree, left, right_tree, right, np.float32)
        cutoff = (
            max_distance
            + left_tree.radius[left].max()
            + right_tree.radius[right].max()
            + MARGIN
        )
        left, right, active = _compact_tile(
            left,
            right,
            active & (approx_cosine >= float(1 - cutoff**2 / 2 - tolerance)),
        )
        if not len(left):
            continue

        cosine = _cosines(left_tree, left, right_tree, right, np.float64)
        distance = np.sqrt(np.maximum(2 - 2 * cosine, 0))
        radii = left_tree.radius[left, None] + right_tree.radius[right]
        both_leaves = (left_tree.n_children[left, None] == 0) & (
            right_tree.n_children[right] == 0
        )
        active &= distance - radii <= max_distance + MARGIN
        all_match = distance + radii <= max_distance - MARGIN
        rows, columns = np.nonzero(
            active & (all_match | both_leaves & ((cosine >= threshold) | (radii > 0)))
        )
        if len(rows):
            yield left[rows], right[columns]
        left, right, active = _compact_tile(
            left, right, active & ~all_match & ~both_leaves
        )
        if len(left):
            stack.append(_descend(left_tree, left, right_tree, right, active))


def _next_level(offsets: np.ndarray, distances: np.ndarray) -> np.ndarray:
    """Assign each vector in a node to a centre at the first lower level with multiple centres."""
    if len(offsets) == 2 or distances.max() < MARGIN:
        return np.arange(len(offsets))
    radius = 2.0 ** (math.ceil(math.log2(distances.max())) - 1)
    while not (labels := _greedy_cover(offsets, distances, radius)).any():
        radius /= 2
    return labels


def _greedy_cover(
    offsets: np.ndarray, distances: np.ndarray, radius: float
) -> np.ndarray:
    """Greedily select uncovered vectors as centres and return each vector's centre index."""
    ones = np.ones(len(offsets))
    # Augment the vectors so that the dot product of a query and a reference is their squared distance.
    queries = np.column_stack([-2 * offsets, distances**2, ones])
    references = np.column_stack([offsets, ones, distances**2])
    labels = np.full(len(offsets), -1)
    while len(uncovered := np.flatnonzero(labels < 0)):
        block = uncovered[:TILE_SIZE]
        covers = np.triu(queries[block] @ references[block].T <= radius**2, 1)
        is_centre = np.ones(len(block), bool)
        for idx in np.flatnonzero(covers.any(axis=1)):
            if is_centre[idx]:
                is_centre &= ~covers[idx]
        centres = block[is_centre]
        sq_distances = queries[uncovered] @ references[centres].T
        is_covered = sq_distances.min(axis=1) <= radius**2
        labels[uncovered[is_covered]] = centres[sq_distances[is_covered].argmin(axis=1)]
        labels[centres] = centres
    return labels


def _cosines(
    left_tree: CoverTree, left, right_tree: CoverTree, right, dtype: type
) -> np.ndarray:
    """Compute pairwise cosine similarities between the centres of nodes ``left`` and ``right``."""
    left_centres = left_tree.vectors[left_tree.centre[left]]
    right_centres = right_tree.vectors[right_tree.centre[right]]
    return (
        left_centres.astype(dtype, copy=False)
        @ right_centres.astype(dtype, copy=False).T
    )


def _compact_tile(left: np.ndarray, right: np.ndarray, active: np.ndarray) -> tuple:
    """Drop the rows and columns of a tile that have no active pairs."""
    row_mask = active.any(axis=1)
    column_mask = active.any(axis=0)
    return left[row_mask], right[column_mask], active[row_mask][:, column_mask]


def _descend(
    left_tree: CoverTree, left, right_tree: CoverTree, right, active
) -> Iterator[tuple]:
    """Expand the highest-level nodes in a tile and split the resulting pairs into new tiles."""
    sides = ((left_tree, left), (right_tree, right))
    max_radius = max(
        (tree.radius[nodes] * (tree.n_children[nodes] > 0)).max()
        for tree, nodes in sides
    )
    (left, left_parent), (right, right_parent) = (
        _expand_nodes(*side, max_radius / 2) for side in sides
    )
    for row_start in range(0, len(left), TILE_SIZE):
        row_block = active[left_parent[row_start : row_start + TILE_SIZE]]
        active_columns = np.flatnonzero(row_block.any(axis=0)[right_parent])
        for column_start in range(0, len(active_columns), TILE_SIZE):
            columns = active_columns[column_start : column_start + TILE_SIZE]
            yield left[row_start : row_start + TILE_SIZE], right[
                columns
            ], row_block.take(right_parent[columns], axis=1)


def _expand_nodes(
    tree: CoverTree, nodes: np.ndarray, min_radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Replace nodes whose radius is at least ``min_radius`` with their children.

    Children with only a few vectors are expanded down to their leaves. Return the resulting nodes
    and, for each one, the index of the input node it came from.
    """
    source_idx = np.arange(len(nodes))
    eligible = tree.radius[nodes] >= min_radius
    while (expand_mask := eligible & (tree.n_children[nodes] > 0)).any():
        counts = np.where(expand_mask, tree.n_children[nodes], 1)
        nodes = ranges(np.where(expand_mask, tree.first_child[nodes], nodes), counts)
        source_idx = source_idx.repeat(counts)
        eligible = tree.high[nodes] - tree.low[nodes] <= SMALL_NODE_SIZE
    return nodes, source_idx
