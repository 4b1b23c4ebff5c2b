import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, prose, with_conflicting_columns
from vicinage.llm.storage import materialize
from vicinage.sources.small import create_local_table

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
PASSAGE = prose(70, 1000)


def make_corpus():
    """Build 80 clean documents, dedup and language filter cases (ids from 100), and edge cases."""
    langs = enumerate(list(SYLLABLES) * 20)
    rows = [
        (n, prose(600, n, lang), lang, "big" if n % 5 else "small") for n, lang in langs
    ]
    injected_texts = [
        rows[0][1],
        f"{rows[4][1]} ending",
        f"{prose(300, 1001)} {PASSAGE}",
        f"{PASSAGE} {prose(300, 1002)}",
        "404 - 500 ... ???",
    ]
    rows += [(100 + n, text, "en", "big") for n, text in enumerate(injected_texts)]
    rows += [(200 + n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [rows[1], (None, prose(30_000, 1003), None, "big")]
    return [(*row, len(row[1] or "")) for row in rows]


def test_pipeline_applies_each_stage_and_preserves_clean_documents(spark, library):
    docs = with_conflicting_columns(
        create_local_table(spark, make_corpus(), SCHEMA),
        "score",
        "row",
        "spans",
        "epoch",
    )
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], ""), name))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    raw, filtered, simhash_deduped, suffix_deduped, mixed, encoded = (
        result.collect() for result in results
    )

    def get_injected_ids(rows):
        return {row.doc_id for row in rows} & set(range(100, 105))

    assert get_injected_ids(filtered) == {100, 101, 102, 103} and all(
        row.text for row in filtered
    )
    assert get_injected_ids(simhash_deduped) == {102, 103} and len(
        simhash_deduped
    ) == len(set(simhash_deduped))
    assert [row.doc_id for row in suffix_deduped if PASSAGE[:100] in row.text] == [102]
    assert set(raw[:80]) <= set(suffix_deduped) and all(
        row.n_chars == len(row.text) for row in suffix_deduped
    )

    def count_small_source_words(rows):
        return sum(len(row.text.split()) for row in rows if row.source == "small")

    assert set(mixed) < set(suffix_deduped) and count_small_source_words(
        mixed
    ) > count_small_source_words(suffix_deduped)
    assert sorted(row.token_ids for row in encoded) == sorted(
        library.encode(row.text, add_special_tokens=False).ids for row in mixed
    )
    assert all(row.round_trips for row in encoded)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    create_local_table(spark, [], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
