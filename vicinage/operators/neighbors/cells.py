"""Search between two large tables: partition the points by cell and route probes to those cells.

A cell is a region of feature space whose boundaries come from a sample, as in range partitioning.
Spark computes the actual size and bounding box of each cell, so the sample affects load balancing
but never the results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from vicinage.operators.neighbors.batches import (
    SENTINEL_KEY,
    Points,
    Probes,
    chunks,
    to_list_array,
    to_distances,
)
from vicinage.operators.neighbors.block import Block
from vicinage.operators.neighbors.limits import Limits
from vicinage.operators.neighbors.questions import NEIGHBOR_BYTES, SearchOperation
from vicinage.operators.neighbors.regions import NO_NODE, Regions
from vicinage.operators.neighbors.rules import Rule
from vicinage.session import broadcast
from vicinage.sources.folders import materialize, output_folder
from vicinage.sources.stored import overwrite_table

SAMPLES_PER_CELL = 48
VISITS_PER_BATCH = 1 << 17
INITIAL_ROUTE_WIDTH = 32
MAX_PARTITIONS_PER_TASK = 16
# A task makes working copies of its points but not of its results, so results get a larger budget.
RESULT_SIZE_FACTOR = 4
# Maximum number of cells in the IN filter that lets a stored table skip unvisited cells.
MAX_LISTED_CELLS = 4096


class Cells:
    """The points of an index with their cell assignments, and the broadcast cell boundaries."""

    def __init__(
        self,
        points: DataFrame,
        size: int,
        width: int,
        rules: Sequence[Rule],
        limits: Limits,
        clustered: bool,
    ):
        self.rules, self.limits = rules, limits
        self.point_bytes = point_bytes(width, rules)
        spark = points.sparkSession

        target_rows = SAMPLES_PER_CELL * math.ceil(size / limits.cell_points)
        max_rows = max(limits.sample_bytes // self.point_bytes, SAMPLES_PER_CELL)
        sample = points.sample(
            fraction=min(target_rows, max_rows, size) / size, seed=0
        ).toArrow()
        capacity = min(SAMPLES_PER_CELL, limits.cell_points)
        regions = Regions(Points.from_arrow(sample), rules, capacity)
        assigned = _assign_cells(points, regions)
        if clustered:
            n_files = max(
                math.ceil(size * self.point_bytes / limits.task_bytes), limits.tasks
            )
            assigned = assigned.repartition(n_files, "cell").sortWithinPartitions(
                "cell"
            )
            self.points = overwrite_table(assigned, output_folder(spark, None, "cells"))
        else:
            self.points = materialize(assigned)

        # Every cell contains a sampled point, so row i of this table describes cell i.
        cell_stats = (
            self.points.groupBy("cell")
            .agg(
                count("*").alias("size"),
                _bounding_box_corner(F.min, width, len(rules)).alias("low"),
                _bounding_box_corner(F.max, width, len(rules)).alias("high"),
            )
            .toArrow()
            .sort_by("cell")
        )
        corners = (
            pa.Table.from_struct_array(cell_stats[name]) for name in ("low", "high")
        )
        regions.enclose(*map(Points.from_arrow, corners))
        self.outline = broadcast(spark, regions)
        self.count = regions.count
        self.sizes = cell_stats["size"].to_numpy()
        self.shards = _count_splits(self.sizes * self.point_bytes, limits.task_bytes)

    def route(self, probes: DataFrame, max_cells: int) -> DataFrame:
        """Add each probe's top ``max_cells`` candidate ``cells``, excluding ``visited`` ones.

        ``horizon`` is a lower bound on the key of any remaining candidate in other cells.
        ``ticket`` is a surrogate key for the probe, unique within the returned rows.
        """
        regions = self.outline

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _route_rows(
                    regions.value, batch, min(INITIAL_ROUTE_WIDTH, max_cells), max_cells
                )

        if "visited" not in probes.columns:
            probes = probes.withColumn("visited", array().cast("array<bigint>"))
        routing_ddl = (
            "cells array<bigint>, horizon struct<distance: double, id: double>"
        )
        schema = StructType([*probes.schema, *StructType.fromDDL(routing_ddl)])
        routed = probes.mapInArrow(route_batches, schema)
        routed = routed.withColumn("ticket", monotonically_increasing_id())
        return materialize(routed.withColumn("cells", array_except("cells", "visited")))

    def ask(
        self, routed: DataFrame, operation: SearchOperation, keep_cols: Sequence[str]
    ) -> DataFrame:
        """Return ``keep_cols`` and a partial result for each cell in every probe's ``cells``.

        To handle skew, cells with many points are sharded and cells with many probes are salted.
        Each (shard, salt) tile is one group of bounded size, and every probe searches every shard.
        """
        visits = routed.withColumn("cell", explode("cells")).drop("cells")
        plan = self._plan_tiles(visits)
        n_tiles = np.dot(plan["shards"].to_numpy(), plan["salts"].to_numpy())
        n_partitions = int(
            np.clip(n_tiles, 1, MAX_PARTITIONS_PER_TASK * self.limits.tasks)
        )
        points = self.points
        tiles = F.broadcast(routed.sparkSession.createDataFrame(plan))
        if len(plan) <= MAX_LISTED_CELLS:
            points = points.filter(col("cell").isin(plan["cell"].to_pylist()))
        probe_groups = _group_by_tile(
            visits.join(tiles, "cell"), "salt", "probe_hash", "shard", n_partitions
        )
        point_groups = _group_by_tile(
            points.join(tiles, "cell"), "shard", "id", "salt", n_partitions
        )
        rules = self.rules
        output_cols = [*keep_cols, *operation.columns]

        def search_tile(probe_rows: pa.Table, point_rows: pa.Table) -> pa.Table:
            if not (len(probe_rows) and len(point_rows)):
                return pa.table({})
            block = Block(Points.from_arrow(point_rows), rules)
            batches = probe_rows.combine_chunks().to_batches()
            return pa.Table.from_batches(
                part.select(output_cols)
                for batch in batches
                for part in operation.answer(block, batch)
            )

        schema = operation.schema_after(routed.select(*keep_cols))
        return probe_groups.cogroup(point_groups).applyInArrow(search_tile, schema)

    def _plan_tiles(self, visits: DataFrame) -> pa.Table:
        """Compute ``shards``, ``salts`` and ``first_tile`` per visited cell, by descending load.

        This collects at most one row per cell, and the sample limit bounds the number of cells.
        """
        result_bytes = F.sum(
            col("probe.k").cast("bigint") * NEIGHBOR_BYTES + self.point_bytes
        )
        cell_loads = visits.groupBy("cell").agg(result_bytes.alias("load")).toArrow()
        cells, loads = (
            column.to_numpy() for column in cell_loads.sort_by([("load", "descending")])
        )
        # Each salt replicates its cell, so a lightly loaded salt only pays off if cores are idle.
        load_range = (loads.sum() / n for n in (self.limits.tasks, self.limits.cores))
        target_load = np.clip(
            RESULT_SIZE_FACTOR * self.sizes[cells] * self.point_bytes, *load_range
        )
        salts = _count_splits(
            loads, np.minimum(RESULT_SIZE_FACTOR * self.limits.task_bytes, target_load)
        )
        tile_counts = salts * self.shards[cells]
        tiles = {"cell": cells, "shards": self.shards[cells], "salts": salts}
        return pa.table({**tiles, "first_tile": tile_counts.cumsum() - tile_counts})


def point_bytes(width: int, rules: Sequence[Rule]) -> int:
    """Return the size in bytes of one point: id, label, features and tags."""
    return 8 * (2 + width + len(rules))


def _route_rows(
    regions: Regions, batch: pa.RecordBatch, width: int, max_cells: int
) -> Iterator[pa.RecordBatch]:
    """Route probes to at most ``width`` cells, retrying those that need more in smaller chunks."""
    for rows in chunks(batch, VISITS_PER_BATCH // width):
        with np.errstate(invalid="ignore", over="ignore"):
            cells, horizon = regions.most_promising(Probes.from_arrow(rows), width)
        # Route probes with no candidate cell to cell 0 so they still get an empty result.
        cells[:, 0] = np.maximum(cells[:, 0], 0)
        is_valid = cells != NO_NODE
        done = (horizon == SENTINEL_KEY) | (width == max_cells)
        cell_lists = to_list_array(cells[is_valid], is_valid.sum(axis=1))
        horizon_col = [to_distances(horizon), horizon.imag.copy()]
        horizon_col = pa.StructArray.from_arrays(horizon_col, ["distance", "id"])
        yield rows.append_column("cells", cell_lists).append_column(
            "horizon", horizon_col
        ).filter(done)
        yield from _route_rows(
            regions, rows.filter(~done), min(8 * width, max_cells), max_cells
        )


def _count_splits(sizes: np.ndarray, limit: float | np.ndarray) -> np.ndarray:
    return np.ceil(sizes / limit).astype(np.int64)


def _group_by_tile(
    df: DataFrame, split_axis: str, hash_col: str, replica_axis: str, n_partitions: int
) -> GroupedData:
    """Group rows by tile, hashing along one axis of their cell and replicating along the other.

    Tiles are assigned to partitions round-robin, heaviest first. Hash partitioning so few keys
    would cause skew.
    """
    return (
        df.withColumn(split_axis, pmod(xxhash64(hash_col), f"{split_axis}s"))
        .withColumn(
            replica_axis, explode(sequence(lit(0), col(f"{replica_axis}s") - 1))
        )
        .withColumn("tile", expr("int(first_tile + shard * salts + salt)"))
        .drop("cell", "first_tile", "shard", "shards", "salt", "salts")
        .repartitionById(n_partitions, "tile")
        .groupBy("tile")
    )


def _assign_cells(points: DataFrame, regions: Regions) -> DataFrame:
    broadcast_regions = broadcast(points.sparkSession, regions)

    def add_cell_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = broadcast_regions.value.locate(Points.from_arrow(batch))
            yield batch.append_column("cell", pa.array(cells))

    return points.mapInArrow(
        add_cell_column, StructType([*points.schema]).add("cell", "long")
    )


def _bounding_box_corner(
    agg_func: Callable[[Column], Column], width: int, tag_count: int
) -> Column:
    """Aggregate the element-wise min or max of every field into a struct with the point schema."""

    def aggregate_array(name: str, length: int, element_type: str) -> Column:
        values = (agg_func(expr(f"{name}[{position}]")) for position in range(length))
        return array(*values).cast(f"array<{element_type}>").alias(name)

    scalars = (agg_func(col(name)).alias(name) for name in ("id", "label"))
    return struct(
        *scalars,
        aggregate_array("features", width, "double"),
        aggregate_array("tags", tag_count, "bigint"),
    )
