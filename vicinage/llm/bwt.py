"""Burrows-Wheeler transform (BWT) and longest common prefix (LCP) arrays for string collections.

Implements the BCR algorithm of Bauer, Cox and Rosone (CPM 2011), with the LCP extension of Cox,
Garofalo, Rosone and Sciortino (2016). Strings are left-aligned and processed column by column, from
last to first. At each column, every string inserts one suffix at the row given by the LF mapping of
its previous suffix. Suffixes are never compared or sorted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from vicinage.llm.batches import bytes_and_offsets
from vicinage.llm.storage import create_file, delete_file, open_file

COLUMNS_PER_PASS = 8


class BurrowsWheelerTransform(NamedTuple):
    """BWT and LCP arrays with one row per suffix, in sorted order.

    The end of a string sorts before any byte. Ties between equal suffixes are broken by descending
    string length, then by input order.
    """

    bwt: np.ndarray  # byte preceding the suffix; zero if the suffix is the full string
    lcp: np.ndarray  # length of the longest common prefix with the previous row
    whole: np.ndarray  # row index of each full string

    def next_rows(self) -> np.ndarray:
        """Map each row to the row of its suffix with the first byte removed (inverse LF mapping)."""
        symbols = self.bwt.astype(np.int16)
        symbols[self.whole] = -1
        return np.argsort(symbols, kind="stable")


def transforms(
    collections: Sequence[pa.Array], scratch_dir: str
) -> Iterator[BurrowsWheelerTransform]:
    """Yield the BWT of each collection. Every collection must be non-empty.

    Partial transforms are spilled sequentially to a file in ``scratch_dir``. Each pass scans that
    file, inserts the next columns and writes a new file, so only one transform is in memory at a
    time. Spill files are private to this call and are deleted once they have been read.
    """
    builders = [_Builder(strings) for strings in collections]
    columns = range(max((builder.width for builder in builders), default=-1), -1, -1)
    prefix = f"{scratch_dir}/{uuid.uuid4().hex}"
    source = pa.BufferReader(b"")
    with ExitStack() as spill_cleanup:
        for offset in range(0, len(columns), COLUMNS_PER_PASS):
            spill_path = f"{prefix}-{offset}.bwt"
            with spill_cleanup.pop_all(), create_file(spill_path) as target:
                spill_cleanup.callback(delete_file, spill_path)
                for builder in builders:
                    bwt, lcp = builder.read(source)
                    for column in columns[offset : offset + COLUMNS_PER_PASS]:
                        bwt, lcp = builder.insert(column, bwt, lcp)
                    target.writelines([bwt, lcp])
            source = spill_cleanup.enter_context(open_file(spill_path))
        for builder in builders:
            yield BurrowsWheelerTransform(*builder.read(source), builder.whole)


class _Builder:
    """In-memory state for one collection, tracking each string's next insertion between columns."""

    def __init__(self, strings: pa.Array):
        self.data, self.offsets = bytes_and_offsets(strings)
        self.lengths = np.diff(self.offsets)
        self.width = int(self.lengths.max())
        self.lcp_type = np.min_scalar_type(self.width)
        self.size = 0
        self.whole = np.empty(len(strings), np.int64)
        # Parallel arrays sorted by rank: the string index, the rank of its next suffix among
        # non-empty suffixes, and that suffix's LCP with the rows above and below it.
        self.strings = self.ranks = self.above = self.below = np.empty(0, np.int64)

    def read(self, file: pa.NativeFile) -> tuple[np.ndarray, np.ndarray]:
        bwt = np.frombuffer(file.read(self.size), np.uint8)
        return bwt, np.frombuffer(
            file.read(self.size * self.lcp_type.itemsize), self.lcp_type
        )

    def insert(
        self, column: int, bwt: np.ndarray, lcp: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Insert the suffixes starting at ``column``. Strings ending there add their empty suffix."""
        if column > self.width:
            return bwt, lcp
        new_string_ids = np.flatnonzero(self.lengths == column)
        string_ids = np.concatenate([new_string_ids, self.strings])
        sentinel_rows = np.arange(len(self.strings), len(string_ids))
        rows = np.concatenate([sentinel_rows, len(string_ids) + self.ranks])

        self.size += len(rows)
        is_existing = np.ones(self.size, bool)
        is_existing[rows] = False
        new_bwt = np.zeros(self.size, np.uint8)
        new_lcp = np.zeros(self.size + 1, self.lcp_type)
        new_bwt[is_existing] = bwt
        new_lcp[:-1][is_existing] = lcp
        new_lcp[rows[len(sentinel_rows) :] + 1] = self.below
        new_lcp[rows[len(sentinel_rows) :]] = self.above
        if column:
            new_bwt[rows] = self.data[self.offsets[string_ids] + column - 1]
            self._step_back(string_ids, rows, new_bwt, new_lcp)
        else:
            self.whole[string_ids] = rows
        return new_bwt, new_lcp[:-1]

    def _step_back(self, string_ids, rows, bwt, lcp) -> None:
        """Apply the LF mapping to the inserted rows to find the next column's insertion positions.

        Each new suffix's neighbours come from the nearest rows with the same symbol. Its LCP with
        a neighbour is one more than the minimum LCP between the two source rows.
        """
        key_type, row_bits = (np.uint32, 24) if self.size < 1 << 24 else (np.int64, 48)
        keys = bwt.astype(key_type)
        keys <<= row_bits
        keys |= np.arange(self.size, dtype=key_type)
        row_keys = keys[rows]
        keys.sort()
        order = np.argsort(bwt[rows], kind="stable")
        ranks = np.empty_like(rows)
        ranks[order] = np.searchsorted(keys, row_keys[order])

        prev_keys = keys.take(ranks - 1, mode="clip")
        next_keys = keys.take(ranks + 1, mode="clip")
        has_above = (prev_keys != row_keys) & ((prev_keys ^ row_keys) >> row_bits == 0)
        has_below = (next_keys != row_keys) & ((next_keys ^ row_keys) >> row_bits == 0)
        boundaries = np.repeat(rows + 1, 3)
        boundaries[0::3] -= (row_keys - prev_keys) * has_above
        boundaries[2::3] += (next_keys - row_keys) * has_below
        next_lcp = np.minimum.reduceat(lcp, boundaries) + 1
        self.strings, self.ranks = string_ids[order], ranks[order]
        self.above = (next_lcp[0::3] * has_above)[order]
        self.below = (next_lcp[1::3] * has_below)[order]
