import hashlib
import os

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
from vicinage.llm import jobs
from vicinage.llm.batches import rebatch_by_key
from vicinage.llm.bwt import transforms
from vicinage.llm.minimizers import split_into_segments
from vicinage.llm.suffix_dedup import remove_duplicate_substrings

STRINGS = st.lists(st.sampled_from(b"\x00ab\xff"), max_size=20).map(bytes)


def reference_remove_repeats(texts, min_bytes):
    """Remove previously seen substrings, returning (remaining bytes, removed span count) per text."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_bytes + 1):
            if (window := data[start : start + min_bytes]) in seen:
                removed_mask[start : start + min_bytes] = True
            seen.add(window)
        n_spans = (
            np.count_nonzero(np.diff(removed_mask, prepend=False, append=False)) // 2
        )
        results.append(
            (np.frombuffer(data, np.uint8)[~removed_mask].tobytes(), n_spans)
        )
    return results


@settings(deadline=None, max_examples=60)
@given(st.lists(st.lists(STRINGS, min_size=1, max_size=6), min_size=1, max_size=3))
def test_bwt_and_lcp_match_naive_suffix_sort(tmp_path_factory, collections):
    work_dir = tmp_path_factory.mktemp("transforms")
    arrays = [pa.array(strings, pa.binary()) for strings in collections]
    for strings, actual in zip(
        collections, list(transforms(arrays, f"file:{work_dir}")), strict=True
    ):
        suffixes = [
            (s[pos:], n, pos)
            for n, s in enumerate(strings)
            for pos in range(len(s) + 1)
        ]
        suffixes.sort(key=lambda row: (row[0], -row[2]))
        lcp_lengths = [
            len(os.path.commonprefix([a[0], b[0]]))
            for a, b in zip(suffixes, suffixes[1:])
        ]
        assert actual.bwt.tolist() == [
            strings[n][pos - 1] if pos else 0 for _, n, pos in suffixes
        ]
        assert actual.lcp.tolist() == [0, *lcp_lengths]
        assert actual.whole.tolist() == [
            suffixes.index((s, n, 0)) for n, s in enumerate(strings)
        ]
    assert not list(work_dir.iterdir())


@settings(deadline=None)
@given(st.lists(STRINGS, min_size=1, max_size=8), st.integers(1, 4), st.integers(0, 4))
def test_segments_cover_each_window_once_with_consistent_minimizers(
    texts, minimizer_bytes, extra_bytes
):
    window_bytes = minimizer_bytes + extra_bytes
    positions = []
    minimizers = {}
    for segments in split_into_segments(
        pa.array(texts, pa.binary()), window_bytes, minimizer_bytes
    ):
        for text_index, start, count, minimizer, _ in zip(*segments):
            for pos in range(start, start + count):
                positions.append((text_index, pos))
                assert (
                    minimizers.setdefault(
                        texts[text_index][pos : pos + window_bytes], minimizer
                    )
                    == minimizer
                )
    assert positions == [
        (n, pos)
        for n, s in enumerate(texts)
        for pos in range(len(s) - window_bytes + 1)
    ]


@given(st.lists(st.integers(0, 9)).map(sorted), st.integers(1, 5), st.integers(1, 7))
def test_rebatching_keeps_each_key_in_one_batch(keys, batch_size, target_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    groups = [
        table["key"].to_pylist()
        for table in rebatch_by_key(batches, "key", target_size)
    ]
    assert sum(groups, []) == keys and all(groups)
    for group, next_group in zip(groups, groups[1:]):
        assert group[-1] != next_group[0] and group.index(
            group[-1]
        ) < target_size <= len(group)


@pytest.mark.parametrize(
    "min_bytes, collection_size", [(100, 1000), (100, 4), (7, 50), (300, 20)]
)
def test_substring_removal_matches_brute_force(spark, min_bytes, collection_size):
    passage = prose(60, 1, "fr")
    phrase = prose(40, 2)[:90]
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{prose(25, n)} {passage} {prose(25, -n)}" for n in range(3, 15)),
        *(f"{prose(25, n)} {phrase} {prose(25, n + 50)}" for n in range(20, 50)),
        *[passage] * 20,
        passage * 3,
        passage[:40],
        passage[40:],
        f"{prose(9000, 3)} {passage} {prose(300, 3)}",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "start", "spans", "_doc", "anchor", "kept_text"
    )
    deduped = remove_duplicate_substrings(
        docs, min_bytes, collection_size=collection_size
    )
    rows = deduped.orderBy("doc_id").collect()
    assert [
        (row.kept_bytes, len(row.spans)) for row in rows
    ] == reference_remove_repeats(texts, min_bytes)
    for row in rows:
        assert row.n_removed == row.n_bytes - len(row.kept_bytes)
        assert row.n_removed == sum(end - start for start, end in row.spans)
        assert row.start == "extra" and "\ufffd" not in row.kept_text


def test_handles_null_ids_duplicate_rows_and_split_multibyte_characters(spark):
    passage = prose(40, 1)
    rows = [
        (None, passage),
        (5, f"é{passage}é"),
        (5, f"é{passage}é"),
        (7, f"a©{passage}èz"),
    ]
    actual = (
        remove_duplicate_substrings(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert [row.kept_text for row in actual] == ["", rows[1][1], rows[1][1], "az"]
    assert actual[-1].kept_bytes == b"a\xc2\xa8z"


def test_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, samples):
    docs = sorted(
        read_parquet_rows(samples, "documents"), key=lambda doc: doc["doc_id"]
    )
    expected = reference_remove_repeats([doc["text"] for doc in docs], 100)
    rows = jobs.suffix_dedup(spark, samples).orderBy("doc_id").collect()
    assert [
        (row.kept_sha256, row.n_bytes - row.n_removed, row.n_spans) for row in rows
    ] == [
        (hashlib.sha256(kept_bytes).hexdigest(), len(kept_bytes), n_spans)
        for kept_bytes, n_spans in expected
    ]
