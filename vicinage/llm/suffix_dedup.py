"""Deduplicate substrings across a corpus using the longest common prefixes (LCP) of suffixes.

The column-wise construction in ``bwt`` runs one iteration per byte of its longest string, so it is
given short, overlapping segments instead of whole documents. Identical windows share an anchor, so
Spark can partition segments by anchor into bounded-size collections without separating duplicates.
A segment whose anchor is unique in the corpus has no duplicates, so its text is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    isnotnull,
    length,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from vicinage.llm.batches import elementwise_udf, utf8_bytes, rebatch_by_key
from vicinage.llm.bwt import BurrowsWheelerTransform, transforms
from vicinage.llm.columns import working_columns
from vicinage.llm.minimizers import Segments, split_into_segments
from vicinage.llm.storage import scratch_folder, materialize
from vicinage.session import task_count

DOCUMENT_KEY = ["_doc", "_variant"]
POSITION_SCHEMA = "_doc bigint, _variant bigint, start bigint, windows bigint"
SEGMENT_SCHEMA = f"{POSITION_SCHEMA}, anchor bigint, periodic boolean"
STRIDES_PER_BATCH = 256
COLLECTIONS_PER_FILE = 64


@working_columns("_doc", "_variant", "_kept")
def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 100, *, collection_size: int = 1000
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs earlier.

    An occurrence is earlier if it has a lower ``doc_id``, or a lower offset in the same document.
    Substrings may overlap, never cross documents, and are matched against the original input. Adds
    the columns ``n_bytes``, ``n_removed``, ``spans`` (the maximal removed byte ranges),
    ``kept_bytes`` and ``kept_text``, which also drops partial characters at span boundaries.

    Null text is treated as empty. Null ids sort last, and different texts with the same id are
    ordered by hash. Rows with the same id and text count as one document and get the same result.
    ``collection_size``, the number of segments transformed together, does not affect the result.
    Long texts are not truncated, empty input gives empty output, and added columns overwrite
    existing columns of the same name.
    """
    if min_bytes < 1 or collection_size < 1:
        raise ValueError("min_bytes and collection_size must be positive")
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(2**63 - 1))
    docs = docs.withColumns({"_doc": doc_id, "_variant": xxhash64(utf8_bytes("text"))})
    texts = docs.select(
        *DOCUMENT_KEY, lit(0).alias("start"), utf8_bytes("text").alias("text")
    )
    with scratch_folder(docs.sparkSession) as scratch_dir:
        spans = materialize(
            _find_duplicate_spans(texts, min_bytes, collection_size, scratch_dir),
            "spans",
        )
    return _remove_spans(
        docs.drop("spans").join(spans, DOCUMENT_KEY, "left").drop(*DOCUMENT_KEY)
    )


def _find_duplicate_spans(
    texts: DataFrame, window: int, collection_size: int, scratch_dir: str
) -> DataFrame:
    candidates = materialize(
        _find_candidate_segments(texts, window), "suspects", scratch_dir
    )
    segments = texts.join(candidates, DOCUMENT_KEY).select(
        *DOCUMENT_KEY, "text", inline("suspects")
    )
    segment_text = col("text").substr(col("start") + 1, col("windows") + window - 1)
    # Overlapping segments compress well, and materializing them frees the full-text shuffle data.
    segments = materialize(
        segments.withColumn("text", segment_text), "segments", scratch_dir
    )
    first_occurrences = _find_first_occurrences(
        segments, window, collection_size, scratch_dir
    )
    first_runs = collect_list(struct("start", "windows")).alias("firsts")
    runs_by_doc = candidates.join(
        first_occurrences.groupBy(DOCUMENT_KEY).agg(first_runs), DOCUMENT_KEY, "left"
    )
    find_spans_udf = elementwise_udf(
        partial(_spans_to_remove, window), "array<struct<start: bigint, end: bigint>>"
    )
    spans = runs_by_doc.select(
        *DOCUMENT_KEY, find_spans_udf(struct("suspects", "firsts")).alias("spans")
    )
    return spans.filter(size("spans") > 0)


def _anchor_lengths(window: int) -> list[int]:
    return [math.ceil(window * thirds / 3) for thirds in (1, 2, 3)]


def _find_candidate_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return each document's segments whose anchor occurs more than once in the corpus."""
    occurrences = texts.mapInArrow(
        partial(_emit_anchor_occurrences, window),
        f"{SEGMENT_SCHEMA}, recurs boolean, salt bigint",
    )
    has_match = count("*").over(Window.partitionBy("anchor", "salt")) > 1
    candidates = occurrences.withColumn("recurs", col("recurs") | has_match).filter(
        "recurs"
    )
    segment = struct("start", "windows", "anchor", "periodic")
    return candidates.groupBy(DOCUMENT_KEY).agg(collect_set(segment).alias("suspects"))


def _emit_anchor_occurrences(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per segment, salting repeated anchors to avoid skew.

    Only an anchor's first segment in each batch needs to be matched against other batches.
    """
    for batch in batches:
        strides = split_into_segments(batch["text"], window, _anchor_lengths(window)[0])
        for stride_group in batched(strides, STRIDES_PER_BATCH):
            segments = Segments(*map(np.concatenate, zip(*stride_group)))
            _, first_indices, group_ids, counts = np.unique(
                segments.anchor, True, True, True
            )
            salt = np.arange(len(group_ids)) - first_indices[group_ids]
            is_repeated = segments.periodic | (counts[group_ids] > 1)
            yield pa.record_batch(
                _segment_columns(batch, segments)
                | {"recurs": is_repeated, "salt": salt}
            )


def _segment_columns(batch: pa.RecordBatch, segments: Segments) -> dict:
    return {name: batch[name].take(segments.text) for name in DOCUMENT_KEY} | {
        "start": batch["start"].to_numpy()[segments.text] + segments.start,
        "windows": segments.windows,
        "anchor": segments.anchor,
        "periodic": segments.periodic,
    }


def _find_first_occurrences(
    segments: DataFrame, window: int, collection_size: int, scratch_dir: str
) -> DataFrame:
    """Return the runs of windows in ``segments`` that have no earlier occurrence."""
    spark = segments.sparkSession
    deduplicated = _deduplicate_segments(segments, scratch_dir)
    n_partitions = max(
        task_count(spark),
        deduplicated.count() // (collection_size * COLLECTIONS_PER_FILE),
    )

    # A common phrase anchors many distinct segments, causing skew. Re-split those segments with
    # progressively longer anchors, up to the full window length.
    unskewed_dfs = []
    for anchor_bytes in _anchor_lengths(window)[1:]:
        anchor_counts = deduplicated.groupBy("anchor").count()
        skewed_anchors = materialize(
            anchor_counts.filter(col("count") > collection_size), "crowded", scratch_dir
        )
        if skewed_anchors.isEmpty():
            break
        unskewed_dfs.append(deduplicated.join(skewed_anchors, "anchor", "left_anti"))
        refined = deduplicated.join(skewed_anchors, "anchor", "left_semi").mapInArrow(
            partial(_refine_segments, window, anchor_bytes),
            f"{SEGMENT_SCHEMA}, text binary",
        )
        deduplicated = _deduplicate_segments(refined, scratch_dir)

    partitioned = reduce(DataFrame.unionByName, unskewed_dfs, deduplicated).repartition(
        n_partitions, "anchor"
    )
    search = partial(_search_collections, window, collection_size, scratch_dir)
    return partitioned.sortWithinPartitions("anchor").mapInArrow(
        search, POSITION_SCHEMA
    )


def _deduplicate_segments(segments: DataFrame, scratch_dir: str) -> DataFrame:
    first_position = F.min(struct(*DOCUMENT_KEY, "start")).alias("place")
    deduplicated = segments.groupBy("anchor", "text", "windows", "periodic").agg(
        first_position
    )
    return materialize(
        deduplicated.select("*", "place.*").drop("place"), "distinct", scratch_dir
    )


def _refine_segments(
    window: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        source_texts = batch["text"].to_pylist()
        for segments in split_into_segments(batch["text"], window, anchor_bytes):
            slices = zip(
                segments.text,
                segments.start,
                segments.start + segments.windows + window - 1,
            )
            texts = pa.array(
                [source_texts[index][start:end] for index, start, end in slices]
            )
            yield pa.record_batch(_segment_columns(batch, segments) | {"text": texts})


def _search_collections(
    window: int, collection_size: int, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    corpus_order = [(name, "ascending") for name in (*DOCUMENT_KEY, "start")]
    for table in rebatch_by_key(
        batches, "anchor", collection_size * COLLECTIONS_PER_FILE
    ):
        # After deduplication, an anchor may have only one segment left.
        counts = np.unique(table["anchor"], return_counts=True)[1]
        needs_search = (counts > 1).repeat(counts) | table["periodic"].to_numpy()
        yield from table.select([*DOCUMENT_KEY, "start", "windows"]).filter(
            ~needs_search
        ).to_batches()
        groups = rebatch_by_key(
            table.filter(needs_search).to_batches(), "anchor", collection_size
        )
        collections = [group.sort_by(corpus_order).to_batches()[0] for group in groups]
        bwts = transforms([segments["text"] for segments in collections], folder)
        for segments, bwt in zip(collections, bwts, strict=True):
            yield _find_first_windows(segments, bwt, window)


def _find_first_windows(
    segments: pa.RecordBatch, bwt: BurrowsWheelerTransform, window: int
) -> pa.RecordBatch:
    """Return the runs of windows that are first occurrences within a collection.

    Adjacent sorted suffixes with an LCP of at least ``window`` start with the same window.
    """
    window_id_by_row = np.cumsum(bwt.lcp < window)
    window_counts = segments["windows"].to_numpy()
    is_valid = np.arange(window_counts.max()) < window_counts[:, None]
    window_ids = np.empty(is_valid.shape, np.int64)
    rows, next_rows = bwt.whole, bwt.next_rows()
    for offset in range(window_counts.max()):
        window_ids[:, offset] = window_id_by_row[rows]
        rows = next_rows[rows]

    is_first = np.zeros_like(is_valid)
    is_first.flat[
        np.flatnonzero(is_valid)[np.unique(window_ids[is_valid], return_index=True)[1]]
    ] = True
    segment_indices, boundaries = np.nonzero(
        np.diff(is_first, prepend=False, append=False)
    )
    segment_indices, starts, ends = (
        segment_indices[::2],
        boundaries[::2],
        boundaries[1::2],
    )
    runs = {
        "start": segments["start"].to_numpy()[segment_indices] + starts,
        "windows": ends - starts,
    }
    return pa.record_batch(
        {name: segments[name].take(segment_indices) for name in DOCUMENT_KEY} | runs
    )


def _spans_to_remove(window: int, evidence: pa.StructScalar) -> list[tuple[int, int]]:
    """Return the merged byte ranges covered by candidate windows that are not first occurrences."""
    candidate_ranges, first_ranges = (
        _runs_to_ranges(evidence[name]) for name in ("suspects", "firsts")
    )
    is_duplicate = np.zeros(max(end for _, end in candidate_ranges), bool)
    for ranges, value in ((candidate_ranges, True), (first_ranges, False)):
        for start, end in ranges:
            is_duplicate[start:end] = value
    spans: list[tuple[int, int]] = []
    for start, end in batched(
        np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False)), 2
    ):
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, end + window - 1))
    return spans


def _runs_to_ranges(runs: pa.ListScalar) -> list[tuple[int, int]]:
    if not runs.is_valid:
        return []
    starts, window_counts = (
        runs.values.field(name).to_numpy() for name in ("start", "windows")
    )
    return list(zip(starts.tolist(), (starts + window_counts).tolist()))


def _remove_spans(docs: DataFrame) -> DataFrame:
    remove_spans_udf = elementwise_udf(
        _remove_spans_from_row, "struct<data: binary, text: string>"
    )
    # Only serialize a text to the Python worker if it has spans to remove.
    affected_text = when(isnotnull("spans"), utf8_bytes("text")).alias("text")
    kept_bytes = coalesce("_kept.data", utf8_bytes("text"))
    output_columns = {
        "n_bytes": length(utf8_bytes("text")).cast("bigint"),
        "n_removed": (length(utf8_bytes("text")) - length(kept_bytes)).cast("bigint"),
        "spans": coalesce("spans", array()),
        "kept_bytes": kept_bytes,
        "kept_text": coalesce("_kept.text", kept_bytes.cast("string")),
    }
    docs = docs.withColumn("_kept", remove_spans_udf(struct(affected_text, "spans")))
    return docs.withColumns(output_columns).drop("_kept")


def _remove_spans_from_row(row: pa.StructScalar) -> tuple[bytes | None, str | None]:
    """Return the remaining bytes and, only if it differs, their text without partial characters."""
    text = row["text"].as_py()
    spans = row["spans"].as_py()
    if text is None:
        return None, None
    boundaries = [0, *(offset for span in spans for offset in span.values()), len(text)]
    chunks = [text[start:end] for start, end in batched(boundaries, 2)]
    kept_bytes = b"".join(chunks)
    kept_text = "".join(chunk.decode(errors="ignore") for chunk in chunks)
    return kept_bytes, None if kept_text.encode() == kept_bytes else kept_text
