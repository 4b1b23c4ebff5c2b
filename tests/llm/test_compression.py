import base64
import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_parquet_rows,
    with_conflicting_columns,
)
from vicinage.llm import jobs
from vicinage.llm.compression import COUNT_COLUMNS, RatioBand, fit_bands, assess_quality
from vicinage.sources.small import create_local_table


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    starts_by_ngram = {}
    for start in range(len(words) - 4):
        starts_by_ngram.setdefault(tuple(words[start : start + 5]), []).append(start)
    repeated_positions = {
        s + i
        for starts in starts_by_ngram.values()
        if len(starts) > 1
        for s in starts
        for i in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(line in lines[:index] for index, line in enumerate(lines)),
        len(repeated_positions),
    )


def random_base64_text(n_words):
    """Generate incompressible test text from base64-encoded random bytes."""
    rng = random.Random(1)
    return " ".join(
        base64.b64encode(rng.randbytes(30)).decode() for _ in range(n_words)
    )


def run_quality_job(spark, data_dir, texts, quality_labels):
    documents(spark, texts).write.parquet(f"{data_dir}/documents.parquet")
    if quality_labels is not None:
        labels_df = create_local_table(
            spark, enumerate(quality_labels), "doc_id bigint, quality int"
        )
        labels_df.write.parquet(f"{data_dir}/labels.parquet")
    rows = jobs.compression_quality(spark, str(data_dir)).orderBy("doc_id").collect()
    return [row.reason for row in rows]


def test_counts_match_reference_for_edge_case_long_and_duplicate_rows(spark):
    texts = [*EDGE_CASE_TEXTS, prose(200_000, 1), "a b c d e x a b c d e", "a b c d e"]
    docs = documents(spark, [*enumerate(texts), (3, "x"), (None, "no id")])
    rows = assess_quality(
        with_conflicting_columns(docs, "kept", "n_words", "_measures", "note")
    ).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        assert tuple(row[name] for name in COUNT_COLUMNS) == counts(row.text)
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (row.reason is None) and not (row.kept and row.base_failed)
        assert row.note == "extra"


def test_ratio_bands_assign_expected_rejection_reasons(spark):
    repetitive_text = " ".join(f"entry number {n} follows" for n in range(400))
    mixed_text = f"{prose(900, 3)} {random_base64_text(100)} {repetitive_text}"
    docs = documents(
        spark,
        [
            prose(20, 1),
            prose(3000, 2),
            repetitive_text,
            random_base64_text(200),
            mixed_text,
        ],
    )
    reasons = [row.reason for row in assess_quality(docs).orderBy("doc_id").collect()]
    assert reasons == [None, None, "repetitive", "incompressible", "odd_chunks"]


def test_thresholds_depend_on_text_length(spark):
    bands = [RatioBand(100, 0.0, 2.0), RatioBand(10_000, 0.9, 2.0)]
    assessed = assess_quality(
        documents(spark, [prose(20, 1), prose(2000, 1)]), bands
    ).orderBy("doc_id")
    assert [row.reason for row in assessed.collect()] == [None, "repetitive"]


def test_empty_input(spark):
    assert assess_quality(documents(spark, [])).collect() == []
    assert fit_bands(documents(spark, [None, ""])) == []


def test_fitted_bands_are_stricter_than_defaults(spark):
    bands = fit_bands(
        documents(spark, [prose(20 + 3 * seed, seed) for seed in range(400)])
    )
    docs = documents(spark, [prose(500, 999), prose(500, 999).replace(" ", "### ")])
    assert assess_quality(docs).filter("kept").count() == 2
    assert [
        row.doc_id for row in assess_quality(docs, bands).filter("kept").collect()
    ] == [0]


def test_job_matches_reference_counts_and_keeps_high_quality_documents(spark, samples):
    rows = {
        row.doc_id: row for row in jobs.compression_quality(spark, samples).collect()
    }
    for doc in read_parquet_rows(samples, "documents"):
        assert tuple(rows[doc["doc_id"]][name] for name in COUNT_COLUMNS) == counts(
            doc["text"]
        )
    high_quality_rows = [
        rows[label["doc_id"]]
        for label in read_parquet_rows(samples, "labels")
        if label["quality"]
    ]
    assert all(row.kept for row in high_quality_rows if not row.base_failed)


def test_job_fits_thresholds_from_positive_labels(spark, tmp_path):
    clean = [prose(100 + 5 * seed, seed) for seed in range(300)]
    # Synthetic texts, deliberately corrupted.
    noisy_text = prose(500, 999).replace(" ", "### ")
    corrupted = [
        noisy_text,
        prose(500, 998).replace(" ", " | "),
        f"{noisy_text} {random_base64_text(20)}",
    ]
    unlabelled = [prose(500, 997), prose(12, 996), prose(100_000, 995)]
    reasons = run_quality_job(
        spark, tmp_path, [*clean, *corrupted, *unlabelled], [1] * 300 + [0] * 3
    )
    assert (
        reasons
        == [None] * 300 + ["repetitive", "repetitive", "odd_chunks"] + [None] * 3
    )


@pytest.mark.parametrize("qualities", [None, [], [None, 0]])
def test_job_uses_default_thresholds_without_positive_labels(
    spark, tmp_path, qualities
):
    reasons = run_quality_job(
        spark, tmp_path, [prose(500, 1), random_base64_text(200)], qualities
    )
    assert reasons == [None, "incompressible"]
