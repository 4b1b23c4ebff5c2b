"""Write, normalise and read WARC archives.

An archive compressed as a single gzip stream is not splittable: one task must read it sequentially.
Normalising decompresses it once and recompresses each record as a separate gzip member. The result
is still a valid gzip file, and its sidecar index lets parallel tasks seek directly to any record.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    lit,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    try_element_at,
    url_decode,
    when,
)

from vicinage.llm.batches import MAX_SLICE_BYTES, utf8_bytes
from vicinage.llm.storage import (
    SHUFFLE_CLEANUP_CONF,
    create_empty_folder,
    open_file,
    atomic_write,
    materialize,
)
from vicinage.llm.warc_records import (
    GZIP_WBITS,
    extract_payload,
    read_header,
    recompress_records,
)
from vicinage.session import session_settings, task_count

INDEX_SUFFIX = ".idx"
INDEX_SCHEMA = """archive string, offset bigint, length bigint, record_type string, record_id string,
    url string"""
INDEXED_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
}
RECORD_SCHEMA = pa.schema(
    {"headers": pa.map_(pa.string(), pa.string()), "payload": pa.binary()}
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SPLIT_BYTES = 16 << 20
# On remote storage, reading this many bytes takes about as long as one extra request.
REQUEST_BYTES = 2 << 20


def write_archives(
    pages: DataFrame,
    folder: str | None = None,
    *,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    records_per_archive: int = 50_000,
) -> str:
    """Write one record per page to single-stream gzip archives and return the output folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` is
    written as a response and the rest as revisits that refer to it and have no payload. Duplicate
    rows each get a record, and a page with a null id is always a response.

    Null html is treated as empty. A null URL is written as ``about:blank``, and line breaks in a
    URL are percent-encoded. Long pages are not truncated, empty input produces no records, and
    extra columns are ignored.
    """
    spark = pages.sparkSession
    folder = create_empty_folder(spark, folder, "archives")
    pages = pages.select("page_id", "url", utf8_bytes("html").alias("payload"))
    pages = pages.withColumn("digest", sha2("payload", 256))
    large_pages = pages.filter(F.length("payload") >= min_revisit_bytes)
    id_bounds = F.min("page_id").alias("first"), F.max("page_id").alias("last")
    duplicates = large_pages.groupBy("digest").agg(*id_bounds)
    duplicates = materialize(duplicates.filter("first < last").drop("last"), "payloads")
    record = _format_record((captured_at or datetime.now(UTC)).astimezone(UTC))
    records = pages.join(duplicates, "digest", "left").select(record)
    with session_settings(spark, SHUFFLE_CLEANUP_CONF):
        options = {
            "maxRecordsPerFile": records_per_archive,
            "zlib.compress.level": "BEST_SPEED",
        }
        records.write.mode("append").options(**options).text(
            folder, "gzip", lineSep="\r\n\r\n"
        )
    return folder


def normalize_archives(
    spark: SparkSession, source: str, folder: str | None = None, *, level: int = 4
) -> str:
    """Rewrite each ``.gz`` file in ``source`` with one gzip member per record; return the new folder.

    Input files may contain any number of gzip streams. Each output archive gets a sidecar index with
    one JSON line per record. A corrupt archive is never skipped: the job fails and reports its path.
    """
    folder = create_empty_folder(spark, folder, "normalized")
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source)
    )
    processed = files.select("path").mapInArrow(
        partial(_normalize_partition, folder, level), "path string"
    )
    materialize(processed, "sources")
    return folder


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``archive, offset, length, record_type, record_id, url`` per normalised record."""
    reader = spark.read.schema(INDEX_SCHEMA).options(
        pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    index_dir = regexp_replace(col("_metadata.file_path"), "[^/]*$", "")
    index_dir = url_decode(replace(index_dir, lit("+"), lit("%2B")))
    return reader.json(folder).withColumn("archive", concat(index_dir, "archive"))


def read_records(index: DataFrame) -> DataFrame:
    """Return ``headers, payload`` per record in ``index``. Filter the index to read a subset."""
    byte_ranges = index.select("archive", "offset", "length")
    split_id = floor(col("offset") / SPLIT_BYTES)
    byte_ranges = byte_ranges.repartition(
        task_count(index.sparkSession), "archive", split_id
    )
    schema = "headers map<string, string>, payload binary"
    return byte_ranges.sortWithinPartitions("archive", "offset").mapInArrow(
        _fetch_records, schema
    )


def read_members(
    file: pa.NativeFile, byte_ranges: Iterable[dict]
) -> Iterator[memoryview]:
    """Yield the bytes at each ``offset, length``, coalescing reads of nearby ranges if sorted."""
    for _, group in groupby(byte_ranges, lambda r: r["offset"] // REQUEST_BYTES):
        starts, ends = zip(*((r["offset"], r["offset"] + r["length"]) for r in group))
        base_offset = min(starts)
        data = memoryview(file.read_at(max(ends) - base_offset, base_offset))
        yield from (
            data[start - base_offset : end - base_offset]
            for start, end in zip(starts, ends)
        )


def page_payloads(records: DataFrame) -> DataFrame:
    """Return ``page_id, payload_bytes, payload_digest, record_type, refers_to`` per page record.

    Size and digest are computed from the bytes read; a revisit inherits them from its response.
    """
    headers = col("headers")
    records = records.select(
        try_element_at(headers, lit("page-id")).try_cast("bigint").alias("page_id"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias("source"),
    )
    records = materialize(records, "records")
    responses = records.filter("record_type = 'response'")
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = records.filter("record_type = 'revisit'").select(
        "page_id", "record_type", "source"
    )
    revisits = revisits.join(materialize(originals, "originals"), "source", "left")
    return responses.unionByName(revisits, allowMissingColumns=True).drop("source")


def _format_record(captured_at: datetime) -> Column:
    is_revisit = coalesce(col("page_id") > col("first"), lit(False))
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": F.length("payload"),
        },
    )
    block = concat(
        http_header, when(is_revisit, "").otherwise(col("payload").cast("string"))
    )
    url = coalesce("url", lit("about:blank"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": lit(captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")),
        "WARC-Target-URI": regexp_replace(
            regexp_replace(url, "\r", "%0D"), "\n", "%0A"
        ),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("first")),
        "Page-ID": col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(block),
    }
    return concat(_format_header("WARC/1.1", fields), block)


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header, including the terminating blank line. Null fields are omitted."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _record_id(id_column: str) -> Column:
    """Build a deterministic UUID, so that a revisit can derive the id of its response."""
    id_hash = md5(concat_ws(":", col(id_column).cast("string"), "digest"))
    return regexp_replace(
        id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _normalize_partition(
    folder: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    for batch in batches:
        for path in batch["path"].to_pylist():
            try:
                _normalize_file(path, folder, level)
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                raise ValueError(f"{path} is damaged: {error}") from error
        yield batch


def _normalize_file(path: str, folder: str, level: int) -> None:
    # Hash the path to avoid collisions between same-named files from different folders.
    parent, _, name = path.rpartition("/")
    stem = name.removesuffix(".gz").removesuffix(".warc")
    name = (
        f"{stem}-{hashlib.sha256(f'{parent}/{name}'.encode()).hexdigest()[:12]}.warc.gz"
    )
    with (
        atomic_write(f"{folder}/{name}{INDEX_SUFFIX}") as index,
        atomic_write(f"{folder}/{name}") as target,
        open_file(path) as compressed,
        gzip.GzipFile(fileobj=compressed, mode="rb") as source,
    ):
        for offset, length, fields in recompress_records(source, target, level):
            entry = {"archive": name, "offset": offset, "length": length}
            entry |= {
                column: fields.get(field) for column, field in INDEXED_FIELDS.items()
            }
            index.write(f"{json.dumps(entry)}\n".encode())


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    byte_ranges = (row for batch in batches for row in batch.to_pylist())
    for archive, archive_ranges in groupby(byte_ranges, itemgetter("archive")):
        with open_file(archive) as file:
            for member in read_members(file, archive_ranges):
                stream = io.BytesIO(zlib.decompress(member, GZIP_WBITS))
                fields = read_header(stream)[1]
                block = stream.read(int(fields["content-length"]))
                records.append(
                    {"headers": fields, "payload": extract_payload(block, fields)}
                )
                if (
                    buffered_bytes := buffered_bytes + stream.tell()
                ) >= MAX_SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
