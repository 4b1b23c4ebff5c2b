"""Exact near-duplicate detection for embeddings, using dual-tree traversal of cover trees.

Vectors are deduplicated and partitioned into cells around sampled centres. Each cell is split into
shards of bounded size, with one cover tree per shard. An index tree over the cells identifies which
pairs can contain similar vectors, and only those candidates are compared. Each tree is written once
to shared storage, so shuffle and disk usage scale with the number of vectors rather than the number
of shard pairs. Pruning depends on the data: no cells can be pruned when vectors are uniformly
distributed over many dimensions.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    floor,
    forall,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    transform,
    xxhash64,
)

from vicinage.llm.cover_tree import (
    MARGIN,
    TILE_SIZE,
    CoverTree,
    build_tree,
    find_linked_nodes,
)
from vicinage.llm.forest import UnionFind
from vicinage.llm.storage import open_file, atomic_write, scratch_folder, materialize
from vicinage.operators.components import connected_components
from vicinage.operators.joins import null_safe_join
from vicinage.session import broadcast, task_count
from vicinage.sources.small import collect_small, create_local_table

# Memory budget for all cell centres. Beyond this limit, cells grow and are split into more shards.
CENTRE_BYTES = 32 << 20
# Per-task memory budget for cached trees.
HELD_BYTES = 64 << 20

type Shard = tuple[np.ndarray, np.ndarray, CoverTree]


def embedding_clusters(
    vectors_df: DataFrame, threshold: float = 0.9, *, shard_size: int = 8192
) -> DataFrame:
    """Cluster near-duplicates and return ``vec_id, n_links, component_id, kept`` for every row.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``. Each
    connected component is identified by its lowest id, and that row is kept. Fully linked tree
    nodes are counted without enumerating their pairs, so large near-duplicate clusters are cheap.

    Null, empty and zero vectors have no links, nor do vectors with a null or non-finite element.
    Vectors of different dimensions are never linked. Duplicate rows are counted separately. A row
    with a null id is linked as usual, but is never kept or used as a component id.
    Empty input returns an empty DataFrame, and other columns are ignored.
    """
    rows_df, distinct_df = _distinct_vectors(vectors_df)
    schema = "node bigint, root bigint, n_links bigint"
    links_df = _map_shard_pairs(
        distinct_df, threshold, shard_size, _count_links, schema
    )
    counts_df = links_df.groupBy("node").agg((F.sum("n_links") - 1).alias("n_links"))
    components_df = connected_components(
        links_df.filter("node != root").select("node", "root")
    )
    nodes_df = distinct_df.select("node", "lowest_id").join(counts_df, "node")
    nodes_df = nodes_df.join(components_df, "node", "left")
    nodes_df = materialize(
        nodes_df.withColumn("component", coalesce("component", "node")), "nodes"
    )
    labels_df = nodes_df.groupBy("component").agg(
        F.min("lowest_id").alias("component_id")
    )
    clusters_df = null_safe_join(nodes_df, labels_df, ["component"]).join(
        distinct_df, "node"
    )
    clusters_df = clusters_df.select("embedding", "n_links", "component_id")
    component_id = coalesce("component_id", "vec_id")
    return null_safe_join(rows_df, clusters_df, ["embedding"], "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def embedding_pairs(
    vectors_df: DataFrame, threshold: float = 0.9, *, shard_size: int = 8192
) -> DataFrame:
    """Return ``vec_id, other_id, cosine`` for each linked pair of distinct vectors, lower id first.

    Exact duplicates are represented by their lowest id. Large near-duplicate clusters produce many
    pairs; see ``embedding_clusters`` for output that stays small in that case.
    """
    distinct_df = _distinct_vectors(vectors_df)[1]
    schema = "node bigint, other bigint, cosine double"
    pairs_df = _map_shard_pairs(distinct_df, threshold, shard_size, _list_links, schema)
    ids_df = distinct_df.select("node", "lowest_id")
    pairs_df = pairs_df.join(ids_df, "node").join(
        ids_df.toDF("other", "other_id"), "other"
    )
    id_columns = ("lowest_id", "other_id")
    return pairs_df.select(least(*id_columns), greatest(*id_columns), "cosine").toDF(
        "vec_id", "other_id", "cosine"
    )


def _distinct_vectors(vectors_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all rows, and the distinct valid vectors with their ``node`` id, lowest id and count."""
    # Adding zero normalizes -0.0 to 0.0.
    embedding = transform("embedding", lambda x: x.cast("double") + 0.0)
    rows_df = vectors_df.select("vec_id", embedding.alias("embedding"))
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_df = rows_df.filter(is_finite & exists("embedding", lambda x: x != 0))
    distinct_df = valid_df.groupBy("embedding").agg(
        F.min("vec_id").alias("lowest_id"), F.count("*").alias("copies")
    )
    return rows_df, materialize(
        distinct_df.withColumn("node", monotonically_increasing_id()), "vectors"
    )


def _map_shard_pairs(
    distinct_df: DataFrame,
    threshold: float,
    shard_size: int,
    report: Callable,
    schema: str,
) -> DataFrame:
    """Apply ``report`` to every shard pair that may contain a link, including self-pairs."""
    if not -1 <= threshold <= 1 - 1e-9:
        raise ValueError(
            "the threshold must be a cosine, and below 1 by more than rounding"
        )
    spark = distinct_df.sparkSession
    centres = _choose_centres(distinct_df, shard_size)
    n_tasks = task_count(spark)
    with scratch_folder(spark) as folder:
        assigned_df, cell_trees_bc, n_shards = _assign_shards(
            distinct_df, centres, shard_size, folder
        )

        def index_shard(table: pa.Table) -> pa.Table:
            return _build_shard_tree(table, cell_trees_bc.value, threshold, folder)

        shards = assigned_df.repartition(n_tasks, "shard").groupBy("shard")
        shard_pairs_df = shards.applyInArrow(
            index_shard, "shard bigint, partner bigint"
        )
        shard_pairs_df = materialize(shard_pairs_df, "meetings", folder)

        # Partition shard pairs into square tiles; each needs only the trees of its rows and columns.
        tree_bytes = 8 * shard_size * max(centres, default=1)
        side = max(
            min(HELD_BYTES // tree_bytes, n_shards // math.isqrt(32 * n_tasks)), 1
        )
        tile_keys = [floor(col(name) / side) for name in shard_pairs_df.columns]
        shard_pairs_df = shard_pairs_df.repartition(max(n_tasks, n_shards), *tile_keys)
        shard_pairs_df = shard_pairs_df.sortWithinPartitions(
            *tile_keys, "shard", "partner"
        )
        compare_pairs = partial(_compare_shard_pairs, report, threshold, folder, side)
        return materialize(shard_pairs_df.mapInArrow(compare_pairs, schema), "links")


def _assign_shards(
    distinct_df: DataFrame,
    centres: dict[int, np.ndarray],
    shard_size: int,
    scratch_dir: str,
) -> tuple[DataFrame, Broadcast, int]:
    """Return vectors with their ``shard``, broadcast cell trees by dimension, and the shard count."""
    spark = distinct_df.sparkSession
    assign_cells = partial(_assign_cells, broadcast(spark, centres))
    assigned_df = distinct_df.select("node", "copies", "embedding").mapInArrow(
        assign_cells,
        "node bigint, copies bigint, unit array<double>, width int, cell int, away double",
    )
    assigned_df = materialize(assigned_df, "cells", scratch_dir)
    cells = assigned_df.groupBy("width", "cell").agg(
        F.count("*").alias("size"), F.max("away")
    )
    cells = sorted(cells.collect())

    shard_counts = np.array(
        [math.ceil(size / shard_size) for _, _, size, _ in cells], np.int64
    )
    offsets = np.concatenate([[0], np.cumsum(shard_counts)]).tolist()
    shard_ranges = [
        (*cell[:2], start, end) for cell, start, end in zip(cells, offsets, offsets[1:])
    ]
    cell_trees = {}
    for dim in centres:
        cell_indices = [idx for idx, cell in enumerate(cells) if cell.width == dim]
        cell_radii = np.array([cells[idx][3] + MARGIN for idx in cell_indices])
        cell_tree = build_tree(
            centres[dim][[cells[idx].cell for idx in cell_indices]], cell_radii
        )
        cell_trees[dim] = cell_tree, np.array(
            offsets[cell_indices[0] : cell_indices[-1] + 2]
        )

    shard_ranges = create_local_table(
        spark, shard_ranges, "width int, cell int, start bigint, end bigint"
    )
    shard = col("start") + pmod(xxhash64("node"), col("end") - col("start"))
    assigned_df = assigned_df.join(
        F.broadcast(shard_ranges), ["width", "cell"]
    ).withColumn("shard", shard)
    return assigned_df, broadcast(spark, cell_trees), offsets[-1]


def _choose_centres(distinct_df: DataFrame, shard_size: int) -> dict[int, np.ndarray]:
    """For each embedding dimension, sample enough centres for a typical cell to fit in one shard."""
    vectors_df = distinct_df.select(F.size("embedding").alias("width"), "embedding")
    dim_counts = collect_small(vectors_df.groupBy("width").count())
    cell_counts = [
        (
            dim,
            math.ceil(
                min(
                    1.25 * count / shard_size,
                    CENTRE_BYTES / (8 * dim * len(dim_counts)),
                )
            ),
        )
        for dim, count in dim_counts
    ]
    cell_counts = F.broadcast(
        create_local_table(
            distinct_df.sparkSession, cell_counts, "width int, cells int"
        )
    )
    buckets = vectors_df.join(cell_counts, "width").groupBy(
        "width", pmod(F.hash("embedding"), "cells")
    )
    sample = buckets.agg(
        min_by("embedding", xxhash64("embedding")).alias("embedding")
    ).toArrow()
    return {
        dim: vectors
        for dim, _, vectors in _unit_vectors(sample["embedding"].combine_chunks())
    }


def _unit_vectors(
    vectors: pa.ListArray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each embedding dimension with its row indices and L2-normalized vectors."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims).tolist():
        rows = np.flatnonzero(dims == dim)
        matrix = vectors.take(rows).flatten().to_numpy().reshape(-1, dim)
        # Scaling by a power of two is exact, and keeps the squares from overflowing.
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        yield dim, rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign_cells(centres: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator:
    for batch in batches:
        for dim, rows, vectors in _unit_vectors(batch["embedding"]):
            cell_centres = centres.value[dim]
            blocks = np.array_split(
                vectors, math.ceil(len(vectors) * len(cell_centres) / TILE_SIZE**2 / 16)
            )
            cell_ids = np.concatenate(
                [(block @ cell_centres.T).argmax(axis=1) for block in blocks]
            )
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * dim
            yield pa.record_batch(
                {
                    "node": batch["node"].take(rows),
                    "copies": batch["copies"].take(rows),
                    "unit": pa.ListArray.from_arrays(offsets, vectors.ravel()),
                    "width": np.full(len(rows), dim, np.int32),
                    "cell": cell_ids.astype(np.int32),
                    "away": np.linalg.norm(vectors - cell_centres[cell_ids], axis=1),
                }
            )


def _build_shard_tree(
    table: pa.Table, cell_trees: dict, threshold: float, folder: str
) -> pa.Table:
    """Build and write a shard's tree, and return its candidate pairs with itself and later shards."""
    shard = table["shard"][0].as_py()
    dim = table["width"][0].as_py()
    cell_tree, offsets = cell_trees[dim]
    cell = offsets.searchsorted(shard, "right") - 1
    leaf_mask = (cell_tree.centre == cell) & (cell_tree.n_children == 0)
    query_tree = build_tree(cell_tree.vectors[[cell]], cell_tree.radius[leaf_mask])
    neighbours = np.concatenate(
        [nodes for _, nodes in find_linked_nodes(query_tree, cell_tree, threshold)]
    )
    candidates = (
        n
        for idx in cell_tree.members(neighbours)[1]
        for n in range(*offsets[idx : idx + 2])
    )
    candidates = [candidate for candidate in candidates if candidate >= shard]

    table = table.sort_by("node")
    tree = build_tree(
        table["unit"].combine_chunks().flatten().to_numpy().reshape(-1, dim)
    )
    buffer = io.BytesIO()
    np.savez(buffer, table["node"].to_numpy(), table["copies"].to_numpy(), *tree)
    with atomic_write(f"{folder}/{shard}.npz") as file:
        file.write(buffer.getbuffer())
    return pa.table({"shard": [shard] * len(candidates), "partner": candidates})


def _compare_shard_pairs(
    report: Callable,
    threshold: float,
    folder: str,
    side: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    @lru_cache(side + 2)
    def load_shard(shard: int) -> Shard:
        with open_file(f"{folder}/{shard}.npz") as file:
            node_ids, copies, *tree_arrays = np.load(io.BytesIO(file.read())).values()
        return node_ids, copies, CoverTree(*tree_arrays)

    for batch in batches:
        for pair in batch.to_pylist():
            yield from report(
                load_shard(pair["shard"]), load_shard(pair["partner"]), threshold
            )


def _count_links(
    first: Shard, second: Shard, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield each linked vector's union-find root and linked row count, including its own rows."""
    (left_ids, left_copies, left_tree), (right_ids, right_copies, right_tree) = (
        first,
        second,
    )
    left_totals = left_tree.node_totals(left_copies)
    right_totals = right_tree.node_totals(right_copies)
    left_links = np.zeros_like(left_totals)
    right_links = np.zeros_like(right_totals)
    union_find = UnionFind(len(left_ids) + len(right_ids))
    for left_nodes, right_nodes in find_linked_nodes(left_tree, right_tree, threshold):
        np.add.at(left_links, left_nodes, right_totals[right_nodes])
        np.add.at(right_links, right_nodes, left_totals[left_nodes])
        union_find.join(
            left_tree.centre[left_nodes], len(left_ids) + right_tree.centre[right_nodes]
        )
    for tree, links, offset in (
        (left_tree, left_links, 0),
        (right_tree, right_links, len(left_ids)),
    ):
        nodes = np.flatnonzero(links)
        node_idx, members = tree.members(nodes)
        union_find.join(offset + tree.centre[nodes[node_idx]], offset + members)

    ids = np.concatenate([left_ids, right_ids])
    counts = left_tree.vector_totals(left_links)
    if first is not second:
        counts = np.concatenate([counts, right_tree.vector_totals(right_links)])
    linked = np.flatnonzero(counts)
    columns = {
        "node": ids[linked],
        "root": ids[union_find.root[linked]],
        "n_links": counts[linked],
    }
    yield pa.record_batch(columns)


def _list_links(
    first: Shard, second: Shard, threshold: float
) -> Iterator[pa.RecordBatch]:
    (left_ids, _, left_tree), (right_ids, _, right_tree) = first, second
    for left_nodes, right_nodes in find_linked_nodes(left_tree, right_tree, threshold):
        pair_idx, left_members = left_tree.members(left_nodes)
        for start in range(0, len(pair_idx), TILE_SIZE):
            rows, right_members = right_tree.members(
                right_nodes[pair_idx[start : start + TILE_SIZE]]
            )
            left_block = left_members[start : start + TILE_SIZE]
            right_block, columns = np.unique(right_members, return_inverse=True)
            cosine = (
                left_tree.vectors[left_block] @ right_tree.vectors[right_block].T
            )[rows, columns]
            node_ids = left_ids[left_block[rows]]
            other_ids = right_ids[right_members]
            links = pa.record_batch(
                {"node": node_ids, "other": other_ids, "cosine": cosine}
            )
            yield links.filter(node_ids < other_ids) if first is second else links
