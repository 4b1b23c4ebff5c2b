"""Search large query sets by co-locating points with queries, so no neighbour list is shuffled.

A sample estimates each query's k-th neighbour distance, and therefore which *patches* (fine-grained
cells) it needs. Queries with similar patches share a *vicinity*: one task that receives a replica
of those patches and computes each query's full result. Shuffle size therefore does not grow with k.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    create_map,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from vicinage.operators.neighbors.batches import (
    SENTINEL_KEY,
    Points,
    Probes,
    chunks,
    keys_from_arrow,
    keys_to_arrow,
    to_list_array,
)
from vicinage.operators.neighbors.block import Block
from vicinage.operators.neighbors.cells import SAMPLES_PER_CELL, Cells, point_bytes
from vicinage.operators.neighbors.limits import Limits
from vicinage.operators.neighbors.questions import (
    BATCH_NEIGHBORS,
    NEIGHBOR_BYTES,
    SearchOperation,
    nearest_operation,
)
from vicinage.operators.neighbors.regions import NO_NODE, Regions
from vicinage.operators.neighbors.rules import Rule
from vicinage.sources.folders import materialize

MAX_PATCHES_PER_QUERY = 512
ROUTING_BATCH_SIZE = 256
# Number of buckets for zero-weight masks. Queries ignoring different features need different patches.
KINDS = 127
VICINITIES_PER_CORE = 3
# Skip replication when the queries' neighbour lists are below this fraction of the points' size.
MIN_LOAD_SHARE = 1 / 16
ROUTE_SCHEMA = (
    "bound struct<distance: double, id: double>, home bigint, patches array<int>"
)


class Vicinities:
    """Index points grouped by patch, with a broadcast ``sample`` of ``sample_fraction`` of them."""

    def __init__(
        self,
        points: DataFrame,
        size: int,
        width: int,
        rules: Sequence[Rule],
        limits: Limits,
        sample: Broadcast,
        sample_fraction: float,
    ):
        self.rules = rules
        self.limits = limits
        self.sample = sample
        self.share = sample_fraction
        patch_limits = limits._replace(
            cell_points=SAMPLES_PER_CELL, sample_bytes=limits.broadcast_bytes // 2
        )
        self.patches = Cells(points, size, width, rules, patch_limits, clustered=False)
        self.most = max_patches_per_query(
            point_bytes(width, rules), sample_fraction, limits
        )

    def ask(
        self, queries_df: DataFrame, operation: SearchOperation, use_safe_bounds: bool
    ) -> tuple[DataFrame, DataFrame]:
        """Return ``query, probe, bound`` rows with their results, and the unassigned queries.

        A result is ``proven`` if it has k points within the estimated bound, or if it is unbounded.
        With ``use_safe_bounds`` all are, since the bound covers k points of the sample alone.
        """
        routed_df = self._route(queries_df, 1.0 if use_safe_bounds else self.share)
        assignments, replicas, n_tasks = self._plan(routed_df)
        spark, rules = queries_df.sparkSession, self.rules
        bounded_df = routed_df.select("query", "probe", "bound")
        if not n_tasks:
            empty_result = {**operation.no_answer(), "proven": lit(True)}
            return bounded_df.limit(0).withColumns(empty_result), routed_df
        assignments, replicas = (
            broadcast(spark.createDataFrame(plan)) for plan in (assignments, replicas)
        )
        # Points have a null sort key and come first. Equal probes are adjacent and share a search.
        sort_key = shiftleft("home", 20) + pmod(xxhash64("probe"), lit(1 << 20))
        task_id = (col("first_task") + pmod("ticket", "tasks")).cast("int")
        query_columns = bounded_df.columns
        full_search = nearest_operation([*operation.columns, "kth"])
        assigned_df = routed_df.join(assignments, "home").select(
            *query_columns, task_id.alias("task"), sort_key.alias("turn")
        )
        points_df = self.patches.points.join(replicas, "cell").drop("cell")
        combined_df = _add_missing_columns(assigned_df, points_df).unionByName(
            _add_missing_columns(points_df, assigned_df)
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            point_batches, block = [], None
            for batch in batches:
                if n_points := batch["turn"].null_count:
                    points = Points.from_arrow(batch[:n_points])
                    point_batches.append([values.copy() for values in points])
                if n_points == len(batch):
                    continue
                if block is None:
                    points, point_batches = (
                        Points(*map(np.hstack, zip(*point_batches))),
                        [],
                    )
                    block = Block(points, rules)
                for result in full_search.answer(
                    block, batch[n_points:].select(query_columns)
                ):
                    kth, bound = (
                        keys_from_arrow(result[name]) for name in ("kth", "bound")
                    )
                    is_exact = pa.array(kth <= bound)
                    yield result.select(
                        [*query_columns, *operation.columns]
                    ).append_column("proven", is_exact)

        combined_df = combined_df.repartitionById(n_tasks, "task").sortWithinPartitions(
            "turn"
        )
        schema = operation.schema_after(combined_df.select(query_columns)).add(
            "proven", "boolean"
        )
        return combined_df.mapInArrow(search_partition, schema), routed_df.join(
            assignments, "home", "left_anti"
        )

    def _route(self, queries_df: DataFrame, sample_fraction: float) -> DataFrame:
        """Add each query's ``bound``, the ``patches`` within it, and its routing key ``home``."""
        sample = self.sample
        patch_tree = self.patches.outline
        max_patches = self.most

        def route_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                with np.errstate(invalid="ignore", over="ignore"):
                    probes, inverse_indices = Probes.from_arrow(batch).distinct()
                    probes = probes._replace(
                        bound=_estimate_bounds(sample.value, sample_fraction, probes)
                    )
                    routing_keys, patches = _find_required_patches(
                        patch_tree.value, probes, max_patches
                    )
                batch = batch.drop_columns("bound")
                bound = keys_to_arrow(probes.bound)
                for name, values in (
                    ("bound", bound),
                    ("home", routing_keys),
                    ("patches", patches),
                ):
                    batch = batch.append_column(name, values.take(inverse_indices))
                yield batch

        schema = StructType(
            [*queries_df.drop("bound").schema, *StructType.fromDDL(ROUTE_SCHEMA)]
        )
        routed_df = queries_df.mapInArrow(route_partition, schema)
        return materialize(
            routed_df.withColumn("ticket", monotonically_increasing_id())
        )

    def _plan(self, routed_df: DataFrame) -> tuple[pa.Table, pa.Table, int]:
        """Return the task assignments for routing keys and for patches, and the task count.

        The sample limit bounds the number of patches, and therefore the size of this plan.
        """
        bytes_per_point = self.patches.point_bytes
        load = F.sum(
            greatest("probe.k", lit(0)).cast("bigint") * NEIGHBOR_BYTES
            + bytes_per_point
        )
        requirements_df = (
            routed_df.select("home", explode("patches").alias("patch"))
            .distinct()
            .groupBy("home")
            .agg(collect_list("patch").alias("patches"))
            .filter(F.size("patches") <= 4 * self.most)
            .join(routed_df.groupBy("home").agg(load.alias("load")), "home")
        )
        return _pack_vicinities(
            requirements_df.toArrow().sort_by("home"),
            self.patches.sizes * bytes_per_point,
            self.limits,
        )


def max_patches_per_query(size: int, sample_fraction: float, limits: Limits) -> int:
    """Return the patch limit for one query: about half of a task's memory budget."""
    patch_bytes = SAMPLES_PER_CELL * size / sample_fraction
    return min(int(limits.task_bytes / 2 / patch_bytes), MAX_PATCHES_PER_QUERY)


def _add_missing_columns(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Add placeholders to ``df`` for the columns that exist only in ``other_df``.

    Arrays are empty because Spark takes quadratic time to convert consecutive null arrays to Arrow.
    """

    def make_placeholder(data_type: DataType) -> Column:
        if isinstance(data_type, StructType):
            return struct(
                *(
                    make_placeholder(field.dataType).alias(field.name)
                    for field in data_type
                )
            )
        empty = {ArrayType: array(), MapType: create_map()}.get(
            type(data_type), lit(None)
        )
        return empty.cast(data_type)

    missing = (field for field in other_df.schema if field.name not in df.columns)
    return df.withColumns(
        {field.name: make_placeholder(field.dataType) for field in missing}
    )


def _estimate_bounds(
    sample: Block, sample_fraction: float, probes: Probes
) -> np.ndarray:
    """Return the sample key five standard deviations past the k-th neighbour's expected rank."""
    expected_ranks = sample_fraction * np.maximum(probes.k, 0)
    ranks = np.minimum(
        probes.k,
        np.ceil(expected_ranks + 5 * np.sqrt(expected_ranks) + 4).astype(np.int64),
    )
    bounds = np.full(len(ranks), SENTINEL_KEY)
    for rows in chunks(
        np.flatnonzero(ranks > 0), BATCH_NEIGHBORS // ranks.max(initial=1)
    ):
        result = sample.nearest(probes.take(rows)._replace(k=ranks[rows]), ["kth"])
        bounds[rows] = keys_from_arrow(result["kth"])
    return bounds


def _find_required_patches(
    patch_tree: Regions, probes: Probes, max_patches: int
) -> tuple[pa.Array, pa.Array]:
    """Return each probe's routing key and patches, or NO_NODE and no patches if over the limit."""
    routing_keys, patch_lists = [], []
    for rows in chunks(np.arange(len(probes.k)), ROUTING_BATCH_SIZE):
        batch = probes.take(rows)
        probe_idx, patch_ids, over_limit = patch_tree.within_bounds(batch, max_patches)
        # Route probes with no matching patch to patch 0, so they still produce an empty result.
        unmatched = np.flatnonzero(
            ~over_limit & (np.bincount(probe_idx, minlength=len(rows)) == 0)
        )
        insert_at = np.searchsorted(probe_idx, unmatched)
        probe_idx = np.insert(probe_idx, insert_at, unmatched)
        patch_ids = np.insert(patch_ids, insert_at, 0)
        lengths = np.bincount(probe_idx, minlength=len(rows))
        nearest_patch = np.append(patch_ids, 0)[lengths.cumsum() - lengths]
        bucket = (1 << np.arange(len(batch.weights))) @ (batch.weights == 0) % KINDS
        routing_keys.append(
            np.where(over_limit, NO_NODE, bucket * patch_tree.count + nearest_patch)
        )
        patch_lists.append(to_list_array(patch_ids.astype(np.int32), lengths))
    return pa.array(np.concatenate(routing_keys)), pa.concat_arrays(patch_lists)


def _pack_vicinities(
    requirements: pa.Table, patch_bytes: np.ndarray, limits: Limits
) -> tuple[pa.Table, pa.Table, int]:
    """Bin-pack adjacent routing keys into vicinities, within a task's memory and target load.

    A hot key is spread across several tasks, each with a replica of its patches.
    """
    routing_keys, loads = (requirements[name].to_pylist() for name in ("home", "load"))
    target_load = sum(loads) / (VICINITIES_PER_CORE * limits.cores)
    vicinities = []
    last_vicinity = np.full(len(patch_bytes), -1)
    bin_bytes = bin_load = math.inf
    for routing_key, load, patches in zip(routing_keys, loads, requirements["patches"]):
        patches = patches.values.to_numpy()
        if patch_bytes[patches].sum() > limits.task_bytes:
            continue
        new_patches = patches[last_vicinity[patches] != len(vicinities)]
        if (
            bin_bytes + patch_bytes[new_patches].sum() > limits.task_bytes
            or bin_load + load > target_load
        ):
            vicinities.append(([], [], []))
            bin_bytes, bin_load, new_patches = 0, 0, patches
        last_vicinity[new_patches] = len(vicinities)
        bin_bytes = bin_bytes + patch_bytes[new_patches].sum()
        bin_load = bin_load + load
        for items, item in zip(vicinities[-1], (routing_key, load, new_patches)):
            items.append(item)

    assignments = {"home": [], "first_task": [], "tasks": []}
    replicas = {"cell": [], "task": []}
    n_tasks = 0
    for bin_keys, loads, patches in vicinities:
        patches = np.concatenate(patches)
        if sum(loads) >= MIN_LOAD_SHARE * patch_bytes[patches].sum():
            n_replicas = math.ceil(sum(loads) / target_load)
            assignments["home"] += bin_keys
            assignments["first_task"] += [n_tasks] * len(bin_keys)
            assignments["tasks"] += [n_replicas] * len(bin_keys)
            replicas["cell"] += patches.repeat(n_replicas).tolist()
            replicas["task"] += [*range(n_tasks, n_tasks + n_replicas)] * len(patches)
            n_tasks += n_replicas
    replicas["task"] = pa.array(replicas["task"], pa.int32())
    return pa.table(assignments), pa.table(replicas), n_tasks
