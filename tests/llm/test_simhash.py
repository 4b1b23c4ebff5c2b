import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    prose,
    read_parquet_rows,
    with_conflicting_columns,
)
from vicinage.llm import jobs
from vicinage.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    simhash_clusters,
)
from vicinage.llm.storage import materialize
from vicinage.session import session_settings
from vicinage.sources.small import create_local_table


def fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_simhash_clusters(texts):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts}
    component_ids = brute_force_components(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    return {
        doc_id: (fingerprints[doc_id], component_ids[doc_id]) for doc_id in fingerprints
    }


@pytest.mark.parametrize(
    "max_distance, tile_size", [(4, 4096), (4, 8), (3, 4096), (0, 4096)]
)
def test_connected_components_match_brute_force(spark, max_distance, tile_size):
    rng = random.Random(max_distance)

    def flip_random_bits(value, count):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), count))

    bases = [rng.getrandbits(64) for _ in range(400)]
    near_threshold = [
        flip_random_bits(base, max_distance + n % 4 // 3)
        for n, base in enumerate(bases)
    ]
    dense_cluster = [flip_random_bits(bases[0], rng.randint(1, 6)) for _ in range(300)]
    fingerprints = {*bases, *near_threshold, *dense_cluster}
    df = create_local_table(
        spark, [(value - 2**63,) for value in fingerprints], "fingerprint bigint"
    )
    edges = link_similar_fingerprints(df, max_distance, tile_size).collect()
    edges = {frozenset((a + 2**63, b + 2**63)) for a, b in edges}
    assert brute_force_components(
        fingerprints, lambda a, b: frozenset((a, b)) in edges
    ) == brute_force_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= max_distance
    )


def test_clusters_match_reference_for_edge_case_and_long_texts(spark):
    long_text = prose(70_000, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} more",
        long_text.upper(),
        "TWO\nWORDS",
    ]
    rows = simhash_clusters(
        with_conflicting_columns(documents(spark, texts), "fingerprint", "leader")
    ).collect()
    actual = {row.doc_id: (row.fingerprint % 2**64, row.component_id) for row in rows}
    assert len(rows) == len(texts) and actual == reference_simhash_clusters(
        enumerate(texts)
    )


def test_keeps_one_row_per_cluster(spark):
    first, second, third = (prose(900, seed) for seed in range(3))
    rows = [
        (3, first),
        (3, first),
        (8, f"{first} end"),
        (None, first),
        (None, second),
        (3, third),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (9, None), (10, "")]), "fingerprint", "component"
    )
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    actual = [(row.doc_id, row.text) for row in deduped.collect()]
    assert len(actual) == 4 and set(actual) == {
        (3, first),
        (None, second),
        (3, third),
        (9, None),
    }


@pytest.mark.parametrize("broadcast_limit, shuffles", [("10MB", 0), ("-1", 2)])
def test_texts_are_shuffled_at_most_once(spark, capsys, broadcast_limit, shuffles):
    docs = documents(spark, [prose(50, i % 3) for i in range(6)])
    docs = materialize(
        with_conflicting_columns(docs, "_key", "_text_hash", "stays"), "documents"
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        deduped = drop_near_duplicates(docs)
        deduped.explain()
        assert sorted(deduped.collect()) == sorted(docs.collect())[:3]
    # Without a broadcast, the join shuffles both sides.
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == shuffles


def test_empty_input(spark):
    assert simhash_clusters(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, samples):
    expected = reference_simhash_clusters(
        (doc["doc_id"], doc["text"]) for doc in read_parquet_rows(samples, "documents")
    )
    assert sorted(map(tuple, jobs.simhash_dedup(spark, samples).collect())) == sorted(
        (doc_id, f"{value:016x}", component_id)
        for doc_id, (value, component_id) in expected.items()
    )
