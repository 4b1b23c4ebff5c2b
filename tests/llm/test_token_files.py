import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_parquet_rows,
    with_conflicting_columns,
)
from vicinage.llm import jobs, stream_vbyte
from vicinage.llm.token_files import read_token_files, write_token_files
from vicinage.llm.word_cache import CachedTokenizer

FRAGMENTS = [
    *"'sl a1.,!\n\té漢\u00a0\u2003\u3000\x85",
    "  ",
    "\n\n",
    "the",
    "...",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return CachedTokenizer(vocabulary)


def test_stream_vbyte_encodes_known_values_and_rejects_truncated_data():
    control, data = stream_vbyte.encode(
        np.array([7, 0x0102, 0x030405, 0x06070809, 255])
    )
    assert control.tolist() == [0b11100100, 0]
    assert data.tolist() == [7, 2, 1, 5, 4, 3, 9, 8, 7, 6, 255, 0, 0, 0]
    with pytest.raises(ValueError, match="more data"):
        stream_vbyte.decode(control, data[:5], 5)


@pytest.mark.parametrize("count", [0, 1, 4, 7, 200_001])
def test_stream_vbyte_round_trips_all_byte_widths(count):
    rng = np.random.default_rng(count)
    values = rng.integers(0, 2**32, count) >> rng.integers(0, 33, count)
    assert np.array_equal(
        stream_vbyte.decode(*stream_vbyte.encode(values), count), values
    )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=4)
)
def test_cached_tokenizer_matches_reference_tokenizer(tokenizer, library, texts):
    ids, offsets = tokenizer.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_edge_case_rows_round_trip_across_shards(spark, vocabulary, library, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(40_000, 1, "de"),
        *(prose(80, seed) for seed in range(60)),
    ]
    rows = [(-5, "twice"), (-5, "twice"), *enumerate(texts), (None, "no id")]
    docs = with_conflicting_columns(documents(spark, rows), "part", "start", "ids")
    target = tmp_path / "token files 100%"
    output_dir = write_token_files(docs, vocabulary, str(target), shard_tokens=500)

    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    expected_ids = [
        [*library.encode(text or "", add_special_tokens=False).ids, 0]
        for _, text in rows
    ]
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected_ids
    assert [row.start + row.n_tokens for row in actual] == np.cumsum(
        [*map(len, expected_ids)]
    ).tolist()

    counts = Counter(token for ids in expected_ids for token in ids)
    ids_by_rank = np.fromfile(target / "ranks.u32", "<u4").tolist()
    assert ids_by_rank == sorted(
        range(len(vocabulary.tokens)), key=lambda token: -counts[token]
    )
    shards = list(target.glob("tokens-*.svb"))
    assert (
        len(shards) > 8
        and sum(shard.stat().st_size for shard in shards) < 1.6 * counts.total()
    )
    with pytest.raises(ValueError, match="not empty"):
        write_token_files(docs, vocabulary, str(target))


def test_empty_input(spark, vocabulary):
    output_dir = write_token_files(documents(spark, []), vocabulary)
    assert read_token_files(spark, output_dir).collect() == []


def test_job_matches_reference_tokenizer(spark, samples, library):
    expected, start = [], 0
    for doc in sorted(
        read_parquet_rows(samples, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = np.array(
            [*library.encode(doc["text"], add_special_tokens=False).ids, 0], "<u4"
        )
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(map(tuple, jobs.token_files(spark, samples).collect())) == expected
