import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    prose,
    read_parquet_rows,
    with_conflicting_columns,
)
from vicinage.llm import jobs, language
from vicinage.llm.language import (
    identify_languages,
    keep_languages,
    train_language_model,
)
from vicinage.sources.small import create_local_table

LABELLED = [(prose(50, seed, lang), lang) for lang in SYLLABLES for seed in range(30)]


def train_model(spark, rows, **options):
    return train_language_model(
        create_local_table(spark, rows, "text string, lang string"), **options
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_model(
        spark, [*LABELLED, (None, "en"), ("123", "xx"), ("text", None)], sample_size=80
    )


def test_classifies_by_family_then_language(model):
    assert model.families.names == ["germanic", "romance"]
    assert [classifier.names for classifier in model.languages.values()] == [
        ["de", "en"],
        ["es", "fr"],
    ]
    for lang in SYLLABLES:
        assert all(
            model.predict(prose(20, -seed, lang))[1] == lang for seed in range(100, 130)
        )


def test_training_ignores_row_order_and_duplicates(spark, model):
    retrained = train_model(
        spark, [*reversed(LABELLED), *LABELLED[:1] * 200], sample_size=80
    )
    assert np.array_equal(retrained.families.weights, model.families.weights)


def test_prediction_uses_full_text(model, monkeypatch):
    text = f"{prose(300, 1, 'fr')} {prose(9000, 2, 'de')}"
    assert model.predict(text)[:2] == ("germanic", "de")
    expected_profile = language.ngram_profile(text)
    monkeypatch.setattr(language, "BYTES_AT_ONCE", 997)
    assert np.array_equal(language.ngram_profile(text), expected_profile)


def test_handles_edge_case_and_duplicate_rows(spark, model):
    extra_rows = [(3, "x"), (None, "42 ?!"), (20, prose(300_000, 1))]
    docs = documents(spark, [*enumerate(EDGE_CASE_TEXTS), *extra_rows])
    rows = identify_languages(
        with_conflicting_columns(docs, "score", "lang", "_language"), model
    ).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 3
    for row in rows:
        assert (row.lang_pred in SYLLABLES) == any(map(str.isalpha, row.text or ""))
        assert 0 < row.score <= 1 or (row.lang_pred, row.score) == ("und", 0)


def test_filtering_leaves_rows_unchanged(spark, model):
    docs = documents(spark, [prose(30, 1, "es"), prose(30, 1, "en"), None, "1 2 3"])
    filtered_rows = keep_languages(
        with_conflicting_columns(docs, "score", "row"), model, wanted=["es"]
    ).collect()
    assert [tuple(row) for row in filtered_rows] == [
        (0, prose(30, 1, "es"), "extra", "extra")
    ]


def test_trains_with_unknown_labels_single_label_or_empty_input(spark):
    relabelled_model = train_model(
        spark, [(text, f"x-{lang}") for text, lang in LABELLED]
    )
    assert relabelled_model.predict(prose(30, 99, "fr"))[:2] == ("other", "x-fr")
    assert train_model(spark, LABELLED[:3]).predict("anything") == (
        "germanic",
        "en",
        1.0,
    )
    empty_model = train_model(spark, [])
    assert empty_model.predict("anything") == ("und", "und", 0.0)
    assert identify_languages(documents(spark, []), empty_model).collect() == []


def test_job_is_accurate_on_held_out_documents(spark, samples):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_parquet_rows(samples, "documents")
    }
    rows = jobs.language_id(spark, samples).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert len(rows) == len(labels)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )
