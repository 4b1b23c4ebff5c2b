"""Read and write token ids as Stream VByte, ranked by frequency so that most fit in one byte.

A folder contains ``ranks.u32``, which maps each rank to its token id and is written last, and
``tokens-*.svb`` shards whose names sort in ``doc_id`` order. Shard layout (little-endian):

    header      "SVB1", then as int64: global token offset, document count, token count
    documents   per document: doc_id int64, token count uint32, doc_id null flag uint8
    control     one byte per four ids
    data        one to four bytes per id
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    spark_partition_id,
    xxhash64,
)

from vicinage.llm import stream_vbyte
from vicinage.llm.batches import slice_by_bytes
from vicinage.llm.storage import (
    create_empty_folder,
    open_file,
    atomic_write,
    scratch_folder,
    materialize,
)
from vicinage.llm.vocabulary import Vocabulary
from vicinage.llm.word_cache import CachedTokenizer
from vicinage.session import broadcast, task_count
from vicinage.sources.folders import qualify_path

MAGIC = b"SVB1"
HEADER_FORMAT = "<4sqqq"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("no_id", "?")])
RANKS_FILE = "ranks.u32"
COUNTING_TASKS = 128


def write_token_files(
    docs: DataFrame,
    vocabulary: Vocabulary,
    folder: str | None = None,
    *,
    end_id: int = 0,
    shard_tokens: int = 8 << 20,
) -> str:
    """Tokenize each text, append ``end_id``, write the token files and return the output folder.

    Texts are tokenized once into staging shards, which also provide the counts for the frequency
    ranking. Ties are broken by token id. A shard is flushed once it reaches ``shard_tokens`` ids,
    and documents are never split across shards. Null text is treated as empty. Duplicate rows are
    preserved, rows with the same ``doc_id`` are ordered by text hash, and null ids sort last.
    Empty input produces no shards.
    """
    if not 0 <= end_id < len(vocabulary.tokens):
        raise ValueError("end_id must be an id of the vocabulary")
    spark = docs.sparkSession
    folder = create_empty_folder(spark, folder, "tokens")
    text = make_valid_utf8(coalesce("text", lit(""))).alias("text")
    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    sorted_docs = (
        docs.select(col("doc_id").cast("bigint"), text)
        .repartitionByRange(task_count(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("part", spark_partition_id())
    )
    tokenizer = broadcast(spark, CachedTokenizer(vocabulary))
    with scratch_folder(spark) as staging_dir:
        shards = sorted_docs.mapInArrow(
            partial(
                _write_staging_shards, tokenizer, end_id, shard_tokens, staging_dir
            ),
            "part bigint, name string, n_tokens bigint, ids array<bigint>, counts array<bigint>",
        )
        shards = materialize(shards, "shards", staging_dir)
        counts = _sum_token_counts(shards, len(vocabulary.tokens))
        ids_by_rank = np.argsort(-counts, kind="stable").astype("<u4")

        ranks = broadcast(spark, np.argsort(ids_by_rank).astype(np.uint32))
        shard_offsets = _with_start_offsets(shards).repartition(
            task_count(spark), "name"
        )
        written_shards = shard_offsets.mapInArrow(
            partial(_rank_encode_shards, ranks, staging_dir, folder), "name string"
        )
        materialize(written_shards, "written", staging_dir)
    with atomic_write(f"{folder}/{RANKS_FILE}") as file:
        file.write(ids_by_rank)
    return folder


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` for each document; ``ids`` is little-endian uint32."""
    with open_file(f"{qualify_path(spark, folder)}/{RANKS_FILE}") as file:
        ids_by_rank = broadcast(spark, np.frombuffer(file.read(), "<u4"))

    def decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_path in (
            path for batch in batches for path in batch["path"].to_pylist()
        ):
            start, documents, ranks = _read_shard(shard_path)
            offsets = np.concatenate(
                [[0], documents["n_tokens"].cumsum(dtype=np.int64)]
            )
            buffers = [
                None,
                pa.py_buffer(4 * offsets),
                pa.py_buffer(ids_by_rank.value[ranks]),
            ]
            ids = pa.Array.from_buffers(pa.large_binary(), len(documents), buffers)
            columns = {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=documents["no_id"].copy()
                ),
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": ids.cast(pa.binary()),
            }
            yield from slice_by_bytes(pa.record_batch(columns))

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "tokens-*.svb")
        .load(folder)
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return files.select("path").mapInArrow(decode_shards, schema)


def _write_staging_shards(
    tokenizer: Broadcast, end_id: int, shard_tokens: int, folder: str, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    shards = _tokenize_into_shards(tokenizer, end_id, shard_tokens, batches)
    for shard_index, (partition_id, documents, ids) in enumerate(shards):
        name = f"tokens-{partition_id:07d}-{shard_index:06d}.svb"
        _write_shard(f"{folder}/{name}", 0, documents, ids, "zstd")
        counts = np.zeros(len(tokenizer.value.lengths), np.int64)
        np.add.at(counts, ids, 1)
        distinct_ids = np.flatnonzero(counts)
        row = {"part": partition_id, "name": name, "n_tokens": len(ids)}
        yield pa.RecordBatch.from_pylist(
            [row | {"ids": distinct_ids, "counts": counts[distinct_ids]}]
        )


def _tokenize_into_shards(
    tokenizer: Broadcast, end_id: int, shard_tokens: int, batches: Iterator
) -> Iterator:
    """Tokenize a partition and yield ``(partition_id, documents, ids)`` for each shard."""
    buffer, n_tokens, partition_id = [], 0, 0
    for rows in (
        rows
        for batch in batches
        for rows in slice_by_bytes(batch, min(shard_tokens, 4 << 20))
    ):
        ids, offsets = tokenizer.value.encode(rows["text"])
        documents = np.empty(len(rows), DOCUMENT_DTYPE)
        documents["doc_id"] = rows["doc_id"].fill_null(0)
        documents["no_id"] = rows["doc_id"].is_null()
        documents["n_tokens"] = np.diff(offsets) + 1
        buffer.append((documents, np.insert(ids, offsets[1:], end_id)))
        n_tokens = n_tokens + len(ids) + len(rows)
        partition_id = rows["part"][0].as_py()
        if n_tokens >= shard_tokens:
            shard = [*map(np.concatenate, zip(*buffer))]
            buffer = []
            n_tokens = 0
            yield partition_id, *shard
    if buffer:
        yield partition_id, *map(np.concatenate, zip(*buffer))


def _sum_token_counts(shards: DataFrame, vocab_size: int) -> np.ndarray:
    """Sum token counts, pre-aggregating per task to collect at most COUNTING_TASKS vectors."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(vocab_size, np.int64)
        for batch in batches:
            np.add.at(
                totals, *(column.flatten().to_numpy() for column in batch.columns)
            )
        yield pa.record_batch({"totals": [totals]})

    partial_counts = shards.select("ids", "counts").coalesce(COUNTING_TASKS)
    partial_counts = partial_counts.mapInArrow(
        sum_partition, "totals array<bigint>"
    ).toArrow()["totals"]
    return (
        partial_counts.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, vocab_size)
        .sum(axis=0)
    )


def _with_start_offsets(shards: DataFrame) -> DataFrame:
    """Return ``name, start`` per shard: its partition's base offset plus its offset within it."""

    def sum_preceding_tokens(window: WindowSpec) -> Column:
        return F.sum("n_tokens").over(window) - col("n_tokens")

    partitions = shards.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    partitions = partitions.select(
        "part", sum_preceding_tokens(Window.orderBy("part")).alias("base")
    )
    local_offset = sum_preceding_tokens(Window.partitionBy("part").orderBy("name"))
    return shards.join(partitions, "part").select(
        "name", (col("base") + local_offset).alias("start")
    )


def _rank_encode_shards(
    ranks: Broadcast, drafts: str, folder: str, batches: Iterator
) -> Iterator:
    for batch in batches:
        for row in batch.to_pylist():
            _, documents, ids = _read_shard(f"{drafts}/{row['name']}", "zstd")
            _write_shard(
                f"{folder}/{row['name']}", row["start"], documents, ranks.value[ids]
            )
        yield batch.select(["name"])


def _write_shard(path: str, start: int, documents, values, compression=None) -> None:
    with atomic_write(path, compression) as file:
        file.write(
            struct.pack(HEADER_FORMAT, MAGIC, start, len(documents), len(values))
        )
        file.writelines([documents.tobytes(), *stream_vbyte.encode(values)])


def _read_shard(path: str, compression=None) -> tuple[int, np.ndarray, np.ndarray]:
    with open_file(path, compression) as file:
        content = np.frombuffer(file.read(), np.uint8)
    magic, start, n_documents, n_tokens = struct.unpack_from(HEADER_FORMAT, content)
    if magic != MAGIC:
        raise ValueError(f"{path} is not a token shard")
    section_sizes = [
        struct.calcsize(HEADER_FORMAT),
        n_documents * DOCUMENT_DTYPE.itemsize,
        (n_tokens + 3) // 4,
    ]
    _, documents, control, data = np.split(content, np.cumsum(section_sizes))
    return (
        start,
        documents.view(DOCUMENT_DTYPE),
        stream_vbyte.decode(control, data, n_tokens),
    )
