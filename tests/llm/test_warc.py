import gzip
import hashlib
import io
import json
from unittest.mock import Mock

import duckdb
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tests.support import assert_same_rows
from vicinage.llm import jobs, jobs_sql, warc
from vicinage.llm.warc_records import recompress_records
from vicinage.sources.small import create_local_table

PAGES_SCHEMA = "page_id bigint, url string, html string"
# Synthetic page content that looks like the start of another WARC record.
EMBEDDED_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"


def make_record(record_type, block):
    headers = (
        f"warc-type: {record_type}\r\nNote: a\r\n b\r\nContent-Length: {len(block)}"
    )
    return f"WARC/1.0\r\n{headers}\r\n\r\n".encode() + block + b"\r\n\r\n"


RECORDS = [
    make_record("warcinfo", b""),
    make_record("resource", bytes(range(256)) * 9000),
    make_record("metadata", EMBEDDED_WARC_RECORD.encode()),
]


def round_trip_pages(spark, pages):
    archive_dir = warc.normalize_archives(
        spark, warc.write_archives(pages, records_per_archive=4)
    )
    return warc.read_records(warc.read_index(spark, archive_dir))


def test_normalize_writes_one_gzip_member_per_record(spark, tmp_path):
    source = tmp_path / "in"
    target = tmp_path / "out + 100%"
    source.mkdir()
    raw = b"".join(RECORDS)
    (source / "whole one.warc.gz").write_bytes(gzip.compress(raw))
    (source / "uneven.warc.gz").write_bytes(
        gzip.compress(raw[:50]) + gzip.compress(raw[50:])
    )
    index = jobs.normalize_warc(spark, str(source), output=str(target))

    assert len(list(target.iterdir())) == 4
    for archive in target.glob("*.warc.gz"):
        data = archive.read_bytes()
        entries = map(
            json.loads, archive.with_suffix(".gz.idx").read_text().splitlines()
        )
        assert gzip.decompress(data) == raw
        assert [
            gzip.decompress(data[e["offset"] :][: e["length"]]) for e in entries
        ] == RECORDS
    rows = warc.read_records(index.filter("record_type = 'metadata'")).collect()
    assert [(row.payload, row.headers["note"]) for row in rows] == [
        (EMBEDDED_WARC_RECORD.encode(), "a b")
    ] * 2


@pytest.mark.parametrize(
    "damaged", [RECORDS[1][:20], RECORDS[1][:900], b"<html>", b"WARC/1.0\r\n\r\n"]
)
def test_corrupt_record_raises_value_error(damaged):
    with pytest.raises(ValueError):
        list(recompress_records(io.BytesIO(RECORDS[0] + damaged), io.BytesIO(), 1))


def test_coalesces_reads_of_adjacent_records():
    data = bytes(range(251)) * 40_000
    spans = [
        *((offset, 1000) for offset in range(0, 3_000_000, 1000)),
        *[(9_000_000, 77)] * 2,
    ]
    file = Mock(wraps=pa.BufferReader(data))
    members = warc.read_members(
        file, ({"offset": offset, "length": size} for offset, size in spans)
    )
    assert [bytes(member) for member in members] == [
        data[offset : offset + size] for offset, size in spans
    ]
    assert [call.args[0] for call in file.read_at.call_args_list] == [
        2_098_000,
        902_000,
        77,
    ]


def test_edge_case_pages_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        EMBEDDED_WARC_RECORD * 5,
        prose(300_000, 1, "fr"),
        "é" * 50,
        "x" * 99,
    ] * 2
    urls = [None, "", "http://a.test/é\r\nWARC-Type: revisit", "http://b.test/"]
    pages = create_local_table(
        spark, [(-n, urls[n % 4], text) for n, text in enumerate(texts)], PAGES_SCHEMA
    )
    records = round_trip_pages(
        spark, with_conflicting_columns(pages, "digest", "first", "payload")
    )
    expected = (
        duckdb.connect()
        .register("pages", pages.toArrow())
        .sql(jobs_sql.WARC_ROUND_TRIP)
    )
    assert_same_rows(warc.page_payloads(records).collect(), expected.fetchall())


def test_duplicate_rows_and_null_ids(spark):
    html = prose(50, 1)
    pages = create_local_table(
        spark, [(n, "u", html) for n in (1, 1, 2, 2, None)], PAGES_SCHEMA
    )
    records = round_trip_pages(spark, pages)
    size_and_digest = (len(html), hashlib.sha256(html.encode()).hexdigest())
    expected = [
        (1, *size_and_digest, "response", None),
        (2, *size_and_digest, "revisit", 1),
    ] * 2
    actual = warc.page_payloads(records).collect()
    assert_same_rows(actual, [*expected, (None, *size_and_digest, "response", None)])
    assert records.filter("length(payload) = 0").count() == 2


def test_empty_input(spark):
    assert (
        warc.page_payloads(
            round_trip_pages(spark, create_local_table(spark, [], PAGES_SCHEMA))
        ).collect()
        == []
    )


def test_job_matches_reference_sql(spark, samples):
    connection = duckdb.connect()
    connection.read_parquet(f"{samples}/pages.parquet").create_view("pages")
    expected = connection.sql(jobs_sql.WARC_ROUND_TRIP).fetchall()
    assert_same_rows(jobs.warc_round_trip(spark, samples).collect(), expected)
