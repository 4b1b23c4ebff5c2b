"""Search operations on a block of points, and merging of partial results across blocks."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    first,
    flatten,
    get,
    lit,
    pmod,
    size,
    struct,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StructField,
    StructType,
)

from vicinage.functions.lists import plain_mean, rank_weighted_mean
from vicinage.operators.neighbors.batches import Probes, chunks, to_list_array
from vicinage.operators.neighbors.block import Block

LISTS = {
    "distances": ArrayType(DoubleType()),
    "neighbor_ids": ArrayType(LongType()),
    "labels": ArrayType(DoubleType()),
}
# A task that builds a complete list computes these directly. Spark computes them for merged lists.
MEANS = {"plain_mean": plain_mean, "rank_mean": rank_weighted_mean}
KEY = StructType().add("distance", "double").add("id", "double")
TOTALS = {
    "n_close": (LongType(), F.sum),
    "label_sum": (DoubleType(), F.sum),
    "lowest_label": (DoubleType(), F.min),
    "highest_label": (DoubleType(), F.max),
    "lowest_id": (LongType(), F.min),
}
NEIGHBOR_BYTES = 8 * len(LISTS)
# Maximum number of neighbours per Arrow batch and per merge group.
BATCH_NEIGHBORS = 1 << 20
GROUP_NEIGHBORS = 1 << 16


class SearchOperation(NamedTuple):
    """A ``Block`` search method and the columns to select from its result."""

    ask: Callable[[Block, Probes], Mapping[str, pa.Array]]
    columns: Mapping[str, DataType]

    def schema_after(self, df: DataFrame) -> StructType:
        return StructType(
            [*df.schema, *(StructField(*item) for item in self.columns.items())]
        )

    def no_answer(self) -> dict[str, Column]:
        """Return empty or null result columns for a probe with no matching points."""
        return {
            name: (array() if name in LISTS else lit(None)).cast(dtype)
            for name, dtype in self.columns.items()
        }

    def answer(self, block: Block, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Search ``block`` and yield ``rows`` with the result columns, in bounded-size batches."""
        max_k = min(rows["probe"].field("k").to_numpy().max(initial=1), len(block.ids))
        for batch in chunks(rows, BATCH_NEIGHBORS // max_k):
            with np.errstate(invalid="ignore", over="ignore"):
                result = self.ask(block, Probes.from_arrow(batch))
            columns = [*batch.columns, *(result[name] for name in self.columns)]
            yield pa.record_batch(columns, names=[*batch.schema.names, *self.columns])


def nearest_operation(wanted: Sequence[str]) -> SearchOperation:
    dtypes = {**LISTS, **dict.fromkeys(MEANS, DoubleType()), "kth": KEY}
    columns = {name: dtypes[name] for name in wanted}
    return SearchOperation(partial(Block.nearest, wanted=list(columns)), columns)


def within_operation() -> SearchOperation:
    return SearchOperation(
        Block.within, {name: dtype for name, (dtype, _) in TOTALS.items()}
    )


def merge_totals(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the partial aggregates from ``within_operation`` by key."""
    agg_exprs = (agg_func(name).alias(name) for name, (_, agg_func) in TOTALS.items())
    return parts.groupBy(*keys).agg(*agg_exprs)


def merge_lists(
    parts: DataFrame,
    keys: Sequence[str],
    k: Column,
    *,
    max_k: int,
    max_parts: int,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Merge the partial neighbour lists for each key, keeping the k nearest.

    Uses tree aggregation when keys can have many parts, so no group greatly exceeds
    GROUP_NEIGHBORS. The ``carried`` columns only need to be non-null in one part per key.
    """
    fan_in = max(GROUP_NEIGHBORS // max(max_k, 1), 4)
    while max_parts > fan_in:
        max_parts = math.ceil(max_parts / fan_in)
        bucket = pmod(F.hash(get("neighbor_ids", 0), lit(max_parts)), lit(max_parts))
        parts = _merge_once(
            parts.withColumn("bundle", bucket), [*keys, "bundle"], k, carried
        )
    return _merge_once(parts, keys, k, carried)


def _merge_once(
    parts: DataFrame, keys: Sequence[str], k: Column, carried: Sequence[str]
) -> DataFrame:
    """Collect each key's lists and take the top k in Arrow, much faster than ``sort_array``."""
    list_cols = [name for name in LISTS if name in parts.columns]
    other_cols = [*keys, *carried]
    collected = collect_list(when(size("neighbor_ids") > 0, struct(*list_cols)))
    aggregated = parts.groupBy(*keys).agg(
        *(first(name, ignorenulls=True).alias(name) for name in carried),
        *(flatten(collected[name]).alias(name) for name in list_cols),
    )

    def take_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sort_keys = [
            (name, "ascending") for name in ("row", "distances", "neighbor_ids")
        ]
        for batch in batches:
            sizes = batch["distances"].value_lengths().to_numpy()
            lengths = np.clip(batch["length"].to_numpy(), 0, sizes)
            values = {name: batch[name].flatten() for name in list_cols}
            entries = pa.table({"row": np.arange(len(batch)).repeat(sizes), **values})
            in_top_k = np.arange(len(entries)) < (
                sizes.cumsum() - sizes + lengths
            ).repeat(sizes)
            indices = pc.sort_indices(entries, sort_keys).filter(in_top_k)
            merged = [
                to_list_array(values[name].take(indices), lengths) for name in list_cols
            ]
            yield pa.record_batch(
                [*batch.select(other_cols).columns, *merged], [*other_cols, *list_cols]
            )

    return aggregated.withColumn("length", k).mapInArrow(take_top_k, aggregated.schema)
