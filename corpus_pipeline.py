"""Corpus preprocessing pipeline: language filtering, deduplication, source mixing and tokenization.

Run it with ``python corpus_pipeline.py DATA_DIR OUTPUT``. Every stage except the last preserves
its input columns, regardless of their names. All stages process texts without truncation and
return an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct, when

from vicinage.llm.bpe import round_trip
from vicinage.llm.jobs import MAX_EPOCHS, TARGET_ENTROPY
from vicinage.llm.language import keep_languages, train_language_model
from vicinage.llm.mixing import mix_sources
from vicinage.llm.simhash import drop_near_duplicates
from vicinage.llm.storage import read_corpus, materialize
from vicinage.llm.suffix_dedup import remove_duplicate_substrings
from vicinage.llm.vocabulary import load_vocabulary
from vicinage.session import build_session


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language is not recognized by a model trained on the corpus labels.

    Null texts and texts with no letters are also dropped. A null label only excludes the row from
    training. Duplicate rows are either all kept or all dropped.
    """
    return keep_languages(docs, train_language_model(docs))


def drop_simhash_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates.

    Duplicate rows collapse to one, null ids sort last, and null or blank texts form one cluster.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_duplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen substrings of at least 100 bytes and drop documents left empty.

    Texts that were already null or empty pass through unchanged, null ids sort last, and duplicate
    rows have the same spans removed.
    """
    deduped = remove_duplicate_substrings(
        _with_row_struct(docs, "doc_id", "text"), min_bytes=100
    )
    is_unchanged = col("n_removed") == 0
    updated_row = col("row").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        n_chars = length("kept_text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    row = when(is_unchanged, col("row")).otherwise(updated_row).alias("row")
    return (
        deduped.filter(is_unchanged | (col("kept_text") != ""))
        .select(row)
        .select("row.*")
    )


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to balance sources within the input word count, with one row per sampled copy.

    Null is treated as a separate source, texts with no words are dropped, and duplicate rows are
    sampled identically.
    """
    wrapped = _with_row_struct(docs, "doc_id", "source", "text")
    mixed = mix_sources(wrapped, target_entropy=TARGET_ENTROPY, max_epochs=MAX_EPOCHS)
    return mixed.select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and flag whether its token ids decode back to the original text.

    Null or empty texts produce no tokens. Duplicate rows are preserved.
    """
    return round_trip(docs, load_vocabulary()).select(
        "doc_id",
        "lang",
        "source",
        size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        (col("decoded") == coalesce("text", lit(""))).alias("round_trips"),
    )


STAGES = [
    ("language_id", filter_by_language),
    ("simhash_dedup", drop_simhash_duplicates),
    ("suffix_dedup", remove_duplicate_passages),
    ("temperature_mix", balance_sources),
    ("bpe_encode", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each stage's output to shared storage."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _with_row_struct(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select the required columns plus a ``row`` struct holding the full input row.

    The struct prevents an operator's output columns from overwriting input columns.
    """
    return docs.select(struct("*").alias("row"), *required_cols)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
