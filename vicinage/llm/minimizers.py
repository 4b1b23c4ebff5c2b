"""Split texts into overlapping segments so that identical windows get the same segment anchor.

A window's anchor is the minimum hash of its substrings of a fixed, shorter length (a minimizer;
Roberts et al., 2004). Adjacent windows usually share an anchor and are grouped into one segment.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from vicinage.llm.batches import bytes_and_offsets

STRIDE = 1 << 15
POSITION_BITS = 24
# Odd multipliers with well-mixed bits.
SPREAD = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xBF58476D1CE4E5B9)


class Segments(NamedTuple):
    text: np.ndarray  # index of the source text
    start: np.ndarray  # offset of the segment's first window in that text
    windows: np.ndarray
    anchor: np.ndarray
    periodic: (
        np.ndarray
    )  # whether the segment's windows select the anchor at multiple positions


def split_into_segments(
    texts: pa.Array, window_bytes: int, anchor_bytes: int
) -> Iterator[Segments]:
    """Yield segments that cover every window of every text exactly once, in order."""
    data, offsets = bytes_and_offsets(texts)
    n_candidates = window_bytes - anchor_bytes + 1
    text_boundaries = np.union1d(offsets, offsets - window_bytes + 1)
    positions = np.arange(STRIDE + n_candidates, dtype=np.uint64)
    for base in range(0, len(data) - window_bytes + 1, STRIDE):
        hashes = _rolling_hashes(
            data[base : base + STRIDE + window_bytes - 1], anchor_bytes
        )
        packed_keys = (
            hashes >> POSITION_BITS << POSITION_BITS | positions[: len(hashes)]
        )
        minimizers = _sliding_reduce(packed_keys, n_candidates, np.minimum)

        is_boundary = np.concatenate(
            [[True], minimizers[1:] != minimizers[:-1], [True]]
        )
        is_boundary[
            text_boundaries[
                slice(*text_boundaries.searchsorted([base, base + len(minimizers)]))
            ]
            - base
        ] = True
        boundaries = base + np.flatnonzero(is_boundary)
        text_idx = offsets.searchsorted(boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] + window_bytes <= offsets[text_idx + 1]
        if not in_bounds.any():
            continue
        text_idx = text_idx[in_bounds]
        start = boundaries[:-1][in_bounds]
        n_windows = np.diff(boundaries)[in_bounds]
        anchor = hashes[minimizers[start - base] & (1 << POSITION_BITS) - 1].view(
            np.int64
        )
        start -= offsets[text_idx]

        # Periodic text repeats the same anchor at successive positions; merge those runs.
        is_new_run = (np.diff([text_idx, anchor, start // n_candidates]) != 0).any(
            axis=0
        )
        run_starts = np.flatnonzero(np.concatenate([[True], is_new_run]))
        run_lengths = np.diff(run_starts, append=len(text_idx))
        n_windows = np.add.reduceat(n_windows, run_starts)
        yield Segments(
            text_idx[run_starts],
            start[run_starts],
            n_windows,
            anchor[run_starts],
            run_lengths > 1,
        )


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = left * MIX
        mixed ^= mixed >> 29
        mixed += right
        return mixed

    return _sliding_reduce(data * SPREAD + MIX, length, combine) * SPREAD


def _sliding_reduce(values: np.ndarray, length: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``length`` values by repeatedly doubling the covered span."""
    span = 1
    while span < length:
        step = min(span, length - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values
