"""SimHash near-duplicate detection with anchor points (Afrati et al., ICDE 2012).

The anchors are the codewords of a covering code: every bit string is within the covering radius of
one, its home anchor. A string within Hamming distance t of another is within radius + t of the
other's home anchor, so probing all anchors within that distance finds every matching pair.

On all 64 bits that would take thousands of probes per fingerprint, so each half has its own
anchors, the 2**26 codewords of the perfect Hamming code of length 31 and radius 1. The threshold is
split between the halves: a distance of at most 4 implies at most 2 in the first half or at most 1
in the second.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched, combinations, islice, repeat
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    from_json,
    isnull,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)
from xxhash import xxh64_digest

from vicinage.llm.batches import elementwise_udf, utf8_bytes, rebatch_by_key
from vicinage.llm.forest import UnionFind
from vicinage.llm.storage import materialize
from vicinage.operators.components import connected_components
from vicinage.operators.joins import null_safe_join
from vicinage.session import task_count

SEED = 42
CHECK_BITS = 5
CODE_LENGTH = 2**CHECK_BITS - 1
COVERING_RADIUS = 1
MAX_DISTANCE = 7
SHINGLES_PER_BATCH = 1 << 15
PROBES_PER_BATCH = 100_000
PROBES_PER_TASK = 4_000_000
DOCUMENT_KEY = ["doc_id", "_text_hash"]


def simhash_clusters(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    tile_size: int = 4096,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id, fingerprint, component_id`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component
    is identified by its lowest id. A text shorter than one shingle is treated as a single shingle.
    Null or blank texts have fingerprint zero and are linked normally. Duplicate rows get the same
    result. Null ids are ignored when choosing a component id. ``tile_size`` bounds the work at a
    skewed anchor and does not affect the result.
    Long texts are not truncated, empty input gives empty output, and other columns are ignored.
    """
    fingerprints_df, clusters_df = _cluster_fingerprints(
        docs, shingle_words, max_distance, tile_size
    )
    return null_safe_join(fingerprints_df, clusters_df, ["fingerprint"]).select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    tile_size: int = 4096,
) -> DataFrame:
    """Keep exactly one row per ``simhash_clusters`` cluster: the one with the lowest id.

    Null ids sort last. Ties are broken by a hash of the text, then by a hash of the other columns.
    The texts are not shuffled as long as the set of rows to drop is small enough to broadcast.
    Long texts are not truncated, empty input gives empty output, and all columns are preserved.
    """
    fingerprints_df, clusters_df = _cluster_fingerprints(
        docs, shingle_words, max_distance, tile_size
    )
    canonical_df = clusters_df.filter("fingerprint = component").select(
        "leader.*", lit(True).alias("stays")
    )
    flagged_df = null_safe_join(
        fingerprints_df.groupBy(DOCUMENT_KEY).count(),
        canonical_df,
        DOCUMENT_KEY,
        "left",
    )
    duplicate_keys_df = flagged_df.filter("stays IS NULL OR count > 1").select(
        *DOCUMENT_KEY, "stays"
    )
    duplicate_keys_df = materialize(duplicate_keys_df, "surplus")
    unique_df = _join_on_document_key(docs, duplicate_keys_df, "left_anti")
    if duplicate_keys_df.filter("stays").isEmpty():
        return unique_df
    exact_duplicates_df = _join_on_document_key(
        docs, materialize(duplicate_keys_df.filter("stays"), "repeated"), "left_semi"
    )
    return unique_df.union(_drop_exact_duplicates(exact_duplicates_df))


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash: the bitwise majority of the XXH64 hashes of the word shingles."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return elementwise_udf(partial(_fingerprint, shingle_words), "bigint")(
        utf8_bytes(text)
    )


def link_similar_fingerprints(
    distinct_df: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Return edges ``a, b`` that form the same components as all pairs within ``max_distance``."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {MAX_DISTANCE}")
    half_thresholds = [
        t for t in (max_distance // 2, (max_distance - 1) // 2) if t >= 0
    ]
    flip_masks = [_flip_masks_by_syndrome(COVERING_RADIUS + t) for t in half_thresholds]
    n_probes = distinct_df.count() * sum(len(table[-1]) for table in flip_masks)
    tile_size = max(tile_size, 4 * n_probes >> CODE_LENGTH - CHECK_BITS)

    # A sample is enough to size the tiles, since any tiling compares the same pairs.
    sample_interval = math.ceil(tile_size / 32)
    sample_df = _generate_probes(
        distinct_df.filter(pmod(xxhash64("fingerprint"), sample_interval) == 0),
        flip_masks,
    )
    skewed_df = sample_df.groupBy("anchor").agg(
        *(
            (floor(count_if(condition) * sample_interval / tile_size) + 1).alias(name)
            for condition, name in ((col("home"), "rows"), (~col("home"), "columns"))
        )
    )
    skewed_df = materialize(skewed_df.filter("rows * columns > 1"), "crowded")
    probes_df = _generate_probes(distinct_df, flip_masks)
    if not skewed_df.isEmpty():
        probes_df = _assign_tiles(
            probes_df.join(skewed_df, "anchor", "left").fillna(1, ["rows", "columns"])
        )
    n_partitions = max(
        task_count(distinct_df.sparkSession), n_probes // PROBES_PER_TASK
    )
    probes_df = probes_df.repartition(n_partitions, "anchor").sortWithinPartitions(
        "anchor"
    )
    return probes_df.mapInArrow(
        partial(_compare_fingerprints, max_distance), "a bigint, b bigint"
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and each distinct one's component and canonical document."""
    fingerprints_df = docs.select(
        "doc_id", xxhash64("text"), fingerprint("text", shingle_words)
    )
    fingerprints_df = materialize(
        fingerprints_df.toDF("doc_id", "_text_hash", "fingerprint"), "fingerprints"
    )
    canonical_doc = F.min(
        struct(isnull("doc_id").alias("last"), "doc_id", "_text_hash")
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(canonical_doc.alias("leader")),
        "distinct",
    )
    edges_df = link_similar_fingerprints(
        distinct_df, max_distance, tile_size
    ).distinct()
    components_df = connected_components(materialize(edges_df, "links")).select(
        "node", "component"
    )
    clustered_df = distinct_df.join(
        components_df.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    clustered_df = materialize(
        clustered_df.withColumn("component", coalesce("component", "fingerprint")),
        "linked",
    )
    canonical_df = clustered_df.groupBy("component").agg(
        F.min("leader").alias("leader")
    )
    return fingerprints_df, null_safe_join(
        clustered_df.drop("leader"), canonical_df, ["component"]
    )


def _join_on_document_key(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    same_id = docs["doc_id"].eqNullSafe(keys_df["doc_id"])
    return docs.join(
        keys_df, (xxhash64(docs["text"]) == keys_df["_text_hash"]) & same_id, how
    )


def _drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate rows by id and text. Each task shuffles only its first row per key."""
    row = struct("*")
    metadata_hash = xxhash64(to_json(row.dropFields("text")))
    keyed_df = docs.select("doc_id", xxhash64("text"), metadata_hash, row).toDF(
        *DOCUMENT_KEY, "rest", "row"
    )
    row_number = F.row_number().over(Window.partitionBy(DOCUMENT_KEY).orderBy("rest"))
    return keyed_df.withColumn("copy", row_number).filter("copy = 1").select("row.*")


def _fingerprint(shingle_words: int, text: pa.BinaryScalar) -> int:
    words = text.as_py().lower().split()
    length = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(length)))
    )
    votes = np.zeros(64, np.int64)
    for hashes in batched(
        map(xxh64_digest, shingles, repeat(SEED)), SHINGLES_PER_BATCH
    ):
        bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(hashes)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), signed=True)


def _flip_masks_by_syndrome(radius: int) -> list[list[int]]:
    """Return all XOR masks of up to ``radius`` bits that yield a codeword, indexed by syndrome."""
    table: list[list[int]] = [[] for _ in range(2**CHECK_BITS)]
    for n_bits in range(radius + 1):
        for positions in combinations(range(1, CODE_LENGTH + 1), n_bits):
            table[reduce(xor, positions, 0)].append(sum(1 << p - 1 for p in positions))
    return table


def _syndrome(word: Column) -> Column:
    """Compute the Hamming syndrome: the XOR of the 1-based positions of the word's set bits."""
    positions = range(1, CODE_LENGTH + 1)
    masks = [
        sum(1 << p - 1 for p in positions if p >> bit & 1) for bit in range(CHECK_BITS)
    ]
    return sum(
        bit_count(word.bitwiseAND(mask)) % 2 * 2**bit for bit, mask in enumerate(masks)
    )


def _generate_probes(
    distinct_df: DataFrame, flip_masks: list[list[list[int]]]
) -> DataFrame:
    """Explode each fingerprint into ``anchor, home, fingerprint`` rows.

    Rows for its home anchors form the build side, and rows for all nearby anchors the probe side.
    """
    dfs = []
    for half, probe_masks in enumerate(flip_masks):
        word = shiftright("fingerprint", 32 * half).bitwiseAND(2**CODE_LENGTH - 1)
        for is_home, table in (
            (True, _flip_masks_by_syndrome(COVERING_RADIUS)),
            (False, probe_masks),
        ):
            masks = from_json(lit(json.dumps(table)), "array<array<int>>")[
                _syndrome(word)
            ]
            anchor = word.bitwiseXOR(col("flip")) + half * 2**CODE_LENGTH
            exploded_df = distinct_df.select(
                "fingerprint", explode(masks).alias("flip")
            )
            dfs.append(exploded_df.select(anchor, lit(is_home), "fingerprint"))
    return reduce(DataFrame.union, dfs).toDF("anchor", "home", "fingerprint")


def _assign_tiles(probes_df: DataFrame) -> DataFrame:
    """Salt skewed anchors by splitting each into a grid of tiles.

    Build-side fingerprints are replicated across one row, and probe-side ones down one column.
    """
    is_home = col("home")
    salt = F.hash("fingerprint")
    replica_idx = explode(sequence(lit(0), expr("if(home, columns, rows) - 1")))
    row = when(is_home, pmod(salt, "rows")).otherwise(col("along"))
    column = when(is_home, col("along")).otherwise(pmod(salt, "columns"))
    anchor = col("anchor") + shiftleft(row * col("columns") + column, CODE_LENGTH + 1)
    return probes_df.withColumn("along", replica_idx).select(
        anchor.alias("anchor"), "home", "fingerprint"
    )


def _compare_fingerprints(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each anchor's probe-side and build-side fingerprints, vectorised across anchors."""
    for table in rebatch_by_key(batches, "anchor", PROBES_PER_BATCH):
        anchors, is_home, fingerprints = (column.to_numpy() for column in table.columns)
        group_ids = np.cumsum(np.concatenate([[False], anchors[1:] != anchors[:-1]]))
        build_sizes = np.bincount(group_ids[is_home], minlength=group_ids[-1] + 1)
        # Sort probes by descending build-side size, so the active probes always form a prefix.
        probe_idx = np.flatnonzero(~is_home & (build_sizes[group_ids] > 0))
        probe_idx = probe_idx[
            np.argsort(-build_sizes[group_ids[probe_idx]], kind="stable")
        ]
        counts = build_sizes[group_ids[probe_idx]]
        offsets = (np.cumsum(build_sizes) - build_sizes)[group_ids[probe_idx]]
        build_side = fingerprints[is_home]
        probe_side = fingerprints[probe_idx]

        values, nodes = np.unique(
            np.concatenate([build_side, probe_side]), return_inverse=True
        )
        union_find = UnionFind(len(values))
        for i, n_active in enumerate(
            np.searchsorted(-counts, -np.arange(counts.max(initial=0)))
        ):
            build_idx = offsets[:n_active] + i
            distances = np.bitwise_count(
                (probe_side[:n_active] ^ build_side[build_idx]).view(np.uint64)
            )
            matches = np.flatnonzero(distances <= max_distance)
            union_find.join(nodes[build_idx[matches]], nodes[len(build_side) + matches])
        is_non_root = union_find.root != np.arange(len(values))
        yield pa.record_batch(
            {"a": values[is_non_root], "b": values[union_find.root[is_non_root]]}
        )
