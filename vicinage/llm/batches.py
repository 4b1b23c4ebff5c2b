"""Helpers for processing Arrow batches within a task using bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

MAX_SLICE_BYTES = 2 << 20


def utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def elementwise_udf(func: Callable, return_type: str) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``func`` on each value, passed as an Arrow scalar."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in slice_by_bytes(batch):
                yield pa.array([func(value) for value in values], arrow_type)

    # Mark as nondeterministic so Catalyst does not duplicate the call in every filter on its result.
    return arrow_udf(apply, spark_type).asNondeterministic()


def slice_by_bytes(
    batch: pa.Array | pa.RecordBatch, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator:
    """Yield consecutive slices of at most ``max_bytes``; an oversized row gets its own slice."""
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from slice_by_bytes(batch[: len(batch) // 2], max_bytes)
        yield from slice_by_bytes(batch[len(batch) // 2 :], max_bytes)
    elif len(batch):
        yield batch


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables of about ``target_rows``, never splitting a key."""
    buffered: list[pa.RecordBatch] = []
    n_buffered, last_key = 0, None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        boundaries = np.flatnonzero(np.r_[keys[0] != last_key, keys[1:] != keys[:-1]])
        start, last_key = 0, keys[-1]
        while (
            idx := np.searchsorted(boundaries, start + target_rows - n_buffered)
        ) < len(boundaries):
            yield pa.Table.from_batches(
                [*buffered, batch[start : boundaries[idx]]]
            ).combine_chunks()
            buffered = []
            n_buffered = 0
            start = boundaries[idx]
        buffered.append(batch[start:])
        n_buffered += len(batch) - start
    if n_buffered:
        yield pa.Table.from_batches(buffered).combine_chunks()


def bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets of their boundaries."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
