from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_parquet_rows,
    with_conflicting_columns,
)
from vicinage.llm import jobs
from vicinage.llm.mixing import mix_sources, solve_exponent
from vicinage.sources.small import create_local_table

SCHEMA = "doc_id bigint, source string, text string"
SIZES = np.array([100.0, 1000.0, 20_000.0])
ONE_EACH = np.ones(3)
SKEWED = [
    (
        n,
        "big" if n % 10 < 8 else "small" if n % 100 < 90 else None,
        "w " * (1 + n * 7 % 40),
    )
    for n in range(3000)
]


def weights(sizes, exponent):
    return sizes**exponent / (sizes**exponent).sum()


def normalized_entropy(probs):
    return -(probs * np.log(probs)).sum() / np.log(len(probs))


def tokens_by_source(rows):
    totals = Counter()
    for source, n_tokens in rows:
        totals[source] += n_tokens
    return totals


def test_bisection_reaches_target_entropy_unless_capped_by_max_epochs():
    total = SIZES.sum()
    uncapped = weights(SIZES, solve_exponent(SIZES, ONE_EACH, total, 0.8))
    assert normalized_entropy(uncapped) == pytest.approx(0.8)
    capped = weights(SIZES, solve_exponent(SIZES, ONE_EACH, total, 0.8, max_epochs=3))
    assert (capped * total / SIZES).max() == pytest.approx(3) and normalized_entropy(
        capped
    ) < 0.8
    assert solve_exponent(SIZES, ONE_EACH, total, 0.01) == 1
    assert solve_exponent(SIZES, ONE_EACH, total, 1.0) == pytest.approx(0, abs=1e-6)
    with pytest.raises(ValueError, match="cannot fill"):
        solve_exponent(SIZES, ONE_EACH, 3 * total, max_epochs=2)


def test_quotas_are_filled_by_permuted_epochs(spark):
    docs = create_local_table(spark, SKEWED, SCHEMA)
    options = {"target_entropy": 0.8, "max_epochs": 10}
    rows = mix_sources(docs, 50_000, **options).orderBy("position", "doc_id").collect()
    source_weights = {row.source: row.weight for row in rows}
    assert normalized_entropy(np.array([*source_weights.values()])) == pytest.approx(
        0.8
    )

    sampled_tokens = tokens_by_source((row.source, row.n_tokens) for row in rows)
    first_half_tokens = tokens_by_source(
        (row.source, row.n_tokens) for row in rows if row.position < 0.5
    )
    sample_counts = Counter(row.doc_id for row in rows)
    for source, weight in source_weights.items():
        assert 0 <= weight * 50_000 - sampled_tokens[source] < 41
        assert first_half_tokens[source] == pytest.approx(
            sampled_tokens[source] / 2, rel=0.15
        )
        assert (
            np.ptp(
                [
                    sample_counts[n]
                    for n, doc_source, _ in SKEWED
                    if doc_source == source
                ]
            )
            <= 1
        )
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)

    first_epoch, second_epoch = (
        [r.doc_id for r in rows if (r.source, r.epoch) == (None, e)] for e in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)
    repartitioned_mix = mix_sources(docs.repartition(7), 50_000, **options).orderBy(
        "position", "doc_id"
    )
    assert repartitioned_mix.collect() == rows


def test_handles_edge_case_rows_and_custom_token_counts(spark):
    rows = [(n, "s", text) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "s", "w " * 200_000)
    ] * 2
    docs = with_conflicting_columns(
        create_local_table(spark, rows, SCHEMA), "epoch", "quota", "_plan", "n_tokens"
    )
    actual = mix_sources(docs).collect()
    assert Counter(row[:3] for row in actual) == Counter(rows[3:])
    assert {(row.epoch, row.quota, row.weight) for row in actual} == {(0, "extra", 1.0)}
    assert mix_sources(docs, 24, tokens=lit(1)).count() == 24


def test_empty_input(spark):
    assert mix_sources(create_local_table(spark, [], SCHEMA)).collect() == []


def test_job_respects_token_budget_max_epochs_and_target_entropy(spark, samples):
    docs = read_parquet_rows(samples, "documents")
    input_tokens = tokens_by_source(
        (doc["source"], len(doc["text"].encode().split())) for doc in docs
    )
    rows = jobs.temperature_mix(spark, samples).collect()
    sampled_tokens = tokens_by_source((row.source, row.n_tokens) for row in rows)
    assert 0.9 * input_tokens.total() < sampled_tokens.total() <= input_tokens.total()
    assert all(
        sampled_tokens[source] <= jobs.MAX_EPOCHS * input_tokens[source]
        for source in input_tokens
    )
    source_weights = np.array([*{row.source: row.weight for row in rows}.values()])
    assert normalized_entropy(source_weights) == pytest.approx(jobs.TARGET_ENTROPY)
