"""Search strategies that broadcast the small side to avoid shuffling the other by key."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from vicinage.operators.neighbors.batches import Points
from vicinage.operators.neighbors.block import Block
from vicinage.operators.neighbors.questions import SearchOperation
from vicinage.operators.neighbors.rules import Rule
from vicinage.session import broadcast


def search_broadcast_points(
    probes: DataFrame, broadcast_block: Broadcast, question: SearchOperation
) -> DataFrame:
    """Stream probes against a small broadcast block, returning one complete result per probe."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from question.answer(broadcast_block.value, batch)

    return probes.mapInArrow(search_partition, question.schema_after(probes))


def ask_with_broadcast_probes(
    probes: DataFrame,
    points: DataFrame,
    rules: Sequence[Rule],
    question: SearchOperation,
    block_points: int,
) -> DataFrame:
    """Broadcast the probes and stream the points, returning a partial result per (probe, block)."""
    broadcast_probes = broadcast(probes.sparkSession, probes.toArrow().combine_chunks())

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while block := _next_block(batches, block_points, rules):
            for batch in broadcast_probes.value.to_batches():
                yield from question.answer(block, batch)
            # Free the block and its grid before building the next one to limit peak memory.
            del block

    return points.mapInArrow(search_partition, question.schema_after(probes))


def _next_block(
    batches: Iterator[pa.RecordBatch], target_size: int, rules: Sequence[Rule]
) -> Block | None:
    """Read the next block of about ``target_size`` points, or return None if none remain."""
    point_batches, n_points = [], 0
    for batch in filter(len, batches):
        # Copy the arrays, since a view of one column would keep the whole batch in memory.
        point_batches.append(Points(*map(np.copy, Points.from_arrow(batch))))
        n_points += len(batch)
        if n_points >= target_size:
            break
    if not point_batches:
        return None
    points = Points.joined(point_batches)
    point_batches.clear()
    return Block(points, rules)
