"""Arrow/NumPy conversions for batches of points and probes, and neighbour sort keys.

Neighbours are ordered by (distance, id). Within a task, that pair is encoded as a complex number,
the sort *key*, because NumPy sorts and compares complex numbers by real and then imaginary part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from vicinage.operators.neighbors.rules import Rule

# Matrices with this many elements fit in the CPU cache.
CACHE_CHUNK_SIZE = 1 << 15
SENTINEL_KEY = complex(np.inf, np.inf)
_OVERFLOW_DISTANCE = np.finfo(float).max
_INVALID_VECTORS_MESSAGE = "vectors must be equally long and hold only finite numbers"


class Points(NamedTuple):
    """A columnar batch of points to search. The last axis of every array indexes the points."""

    ids: np.ndarray
    labels: np.ndarray
    features: np.ndarray
    tags: np.ndarray

    @classmethod
    def from_arrow(cls, batch: pa.Table | pa.RecordBatch) -> Points:
        ids, labels = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("id", "label")
        )
        return cls(ids, labels, to_matrix(batch["features"]), to_matrix(batch["tags"]))

    @classmethod
    def joined(cls, batches: Sequence[Points]) -> Points:
        if len({len(batch.features) for batch in batches}) > 1:
            raise ValueError(_INVALID_VECTORS_MESSAGE)
        return cls(*(np.concatenate(values, axis=-1) for values in zip(*batches)))

    def take(self, indices: np.ndarray) -> Points:
        return Points(*(values.take(indices, axis=-1) for values in self))


class Probes(NamedTuple):
    """A columnar batch of query parameters. The last axis of every array indexes the probes.

    ``weights`` has no rows for unweighted distance, ``terms`` has two rows per rule, and
    ``bound`` is the inclusive upper bound on a neighbour's sort key.
    """

    features: np.ndarray
    weights: np.ndarray
    terms: np.ndarray
    k: np.ndarray
    bound: np.ndarray

    @classmethod
    def from_arrow(cls, batch: pa.RecordBatch) -> Probes:
        *vectors, k = batch["probe"].flatten()
        bound = keys_from_arrow(batch["bound"])
        return cls(*map(to_matrix, vectors), k.to_numpy().astype(np.int64), bound)

    def take(self, indices: np.ndarray) -> Probes:
        return Probes(*(values.take(indices, axis=-1) for values in self))

    def distinct(self) -> tuple[Probes, np.ndarray]:
        """Return the deduplicated probes and the inverse indices mapping each probe to them."""
        bits = np.vstack([self.features, self.weights, self.bound.real]).view(np.int64)
        records = np.ascontiguousarray(np.vstack([bits, self.terms, self.k]).T)
        records = records.view(f"V{records[0].nbytes}").ravel()
        _, unique_idx, inverse_idx = np.unique(
            records, return_index=True, return_inverse=True
        )
        return self.take(unique_idx), inverse_idx

    def admit(
        self, rules: Sequence[Rule], low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return a mask of (probe, candidate) pairs whose candidate tag ranges pass every rule."""
        mask = np.True_
        for i, rule in enumerate(rules):
            terms = self.terms[2 * i : 2 * i + 2, :, None]
            mask = mask & rule.admits(low[i], high[i], *terms)
        return mask

    def sum_of_squares(self, candidate_coords: Iterable[np.ndarray]) -> np.ndarray:
        """Compute squared distances to candidates, overwriting the per-feature input matrices.

        All distances and distance bounds are computed here. The sum runs in feature order and
        floating-point operations are monotonic, so bounds hold exactly despite rounding.
        """
        total = None
        for feature_idx, (probe_values, term) in enumerate(
            zip(self.features, candidate_coords, strict=True)
        ):
            term -= probe_values[:, None]
            term *= term
            if len(self.weights):
                term[self.weights[feature_idx] == 0] = 0
                term *= self.weights[feature_idx, :, None]
            total = term if total is None else np.add(total, term, out=total)
        return total


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists of finite numbers to a matrix with one column per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy(zero_copy_only=False)
    if lists.null_count or np.ptp(lengths) or not np.isfinite(values).all():
        raise ValueError(_INVALID_VECTORS_MESSAGE)
    return np.ascontiguousarray(values.reshape(len(lists), lengths[0]).T)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = pa.array(np.concatenate([[0], lengths.cumsum()]), pa.int32())
    return pa.ListArray.from_arrays(offsets, values)


def to_keys(distances: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Encode (distance, id) as keys that sort finite distances first, then infinity, then NaN."""
    keys = np.empty(distances.shape, complex)
    max_is_finite = distances.max(initial=0) < np.inf
    keys.real = (
        distances
        if max_is_finite
        else np.fmin(np.minimum(distances, _OVERFLOW_DISTANCE), np.inf)
    )
    keys.imag = ids
    return keys


def to_distances(keys: np.ndarray) -> np.ndarray:
    """Decode the original distances from keys produced by ``to_keys``."""
    distances = keys.real.copy()
    distances[distances == np.inf] = np.nan
    distances[distances == _OVERFLOW_DISTANCE] = np.inf
    return distances


def keys_to_arrow(keys: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [to_distances(keys), keys.imag.copy()], ["distance", "id"]
    )


def keys_from_arrow(keys: pa.StructArray) -> np.ndarray:
    return to_keys(*(field.to_numpy() for field in keys.flatten()))


def chunks(items, size: int) -> Iterator:
    """Yield consecutive slices of up to ``size`` items. A ``size`` below 1 is treated as 1."""
    size = max(int(size), 1)
    return (items[start : start + size] for start in range(0, len(items), size))
