"""Jobs that run each operator on its input table in a data directory, with production settings.

Run them with ``python -m vicinage.llm JOB DATA_DIR``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    regexp_substr,
    sha2,
    size,
    when,
)

from vicinage.llm import language, url_filter, warc
from vicinage.llm.bpe import round_trip
from vicinage.llm.compression import (
    PROSE_BANDS,
    extend_bands,
    fit_bands,
    assess_quality,
)
from vicinage.llm.embedding_dedup import embedding_clusters
from vicinage.llm.mixing import mix_sources
from vicinage.llm.simhash import simhash_clusters
from vicinage.llm.storage import read_corpus
from vicinage.llm.suffix_dedup import remove_duplicate_substrings
from vicinage.llm.token_files import read_token_files, write_token_files
from vicinage.llm.vocabulary import load_vocabulary
from vicinage.sources.small import create_local_table
from vicinage.sources.tables import has_table

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

# Target near-uniform source weights, capped at 1.5 epochs per source.
TARGET_ENTROPY = 0.999
MAX_EPOCHS = 1.5


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word and repetition counts, and assess document quality by compression ratio.

    Document-level and chunk-level thresholds are fitted on all documents labelled high quality.
    The looser default prose bands apply only if there are none, or outside their length range.
    """
    docs = _read_texts(spark, data_dir)
    bands = PROSE_BANDS
    if has_table(spark, data_dir, "labels"):
        high_quality_df = read_corpus(spark, data_dir, "labels").filter(
            col("quality") == 1
        )
        bands = extend_bands(fit_bands(docs, high_quality_df))
    return assess_quality(docs, bands).drop("text")


def embedding_dedup(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.9
) -> DataFrame:
    """Cluster embeddings by cosine similarity and mark the lowest id in each cluster as kept."""
    return embedding_clusters(read_corpus(spark, data_dir, "embeddings"), threshold)


def simhash_dedup(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the SimHash fingerprint and near-duplicate cluster of each document."""
    clusters_df = simhash_clusters(
        _read_texts(spark, data_dir), shingle_words, max_distance
    )
    return clusters_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_id(
    spark: SparkSession, data_dir: str, *, sample_size: int = 4000
) -> DataFrame:
    """Train on a 75% split of the documents and predict the language of all of them."""
    docs = read_corpus(spark, data_dir, "documents")
    model = language.train_language_model(
        docs.filter(~_is_holdout()), sample_size=sample_size
    )
    return language.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", _is_holdout().alias("held_out"), "lang_pred", "score", "family_pred"
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write all documents to compact token files, then read them back and checksum the ids."""
    folder = write_token_files(
        _read_texts(spark, data_dir), load_vocabulary(tokenizer), output
    )
    return (
        read_token_files(spark, folder)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, *, min_confidence: float = 0.8
) -> DataFrame:
    """Allow or block each page using the listed rules, falling back to mined rules.

    Rules are mined from labelled URLs. A URL takes its label from the matching listed rule. If none
    matches, the number in its path is looked up as the id of a reviewed document, and toxic or
    low-quality documents are labelled as blocked.
    """
    pages_df = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    listed_rules = create_local_table(spark, URL_RULES, url_filter.LISTED_RULES_SCHEMA)
    should_block = (col("toxic") == 1) | (col("quality") == 0)
    verdict = (
        when(should_block, url_filter.BLOCK)
        .when(~should_block, url_filter.ALLOW)
        .alias("verdict")
    )
    reviews_df = read_corpus(spark, data_dir, "labels").select("doc_id", verdict)
    doc_id = regexp_substr(url_filter.extract_path("url"), lit("[0-9]+")).try_cast(
        "bigint"
    )
    reviewed_df = pages_df.select("url", doc_id.alias("doc_id")).join(
        reviews_df, "doc_id"
    )
    matched_df = url_filter.apply_listed_rules(pages_df, listed_rules)
    labelled_df = matched_df.unionByName(
        reviewed_df.join(matched_df, "url", "left_anti"), allowMissingColumns=True
    )
    mined_rules = url_filter.mine_url_rules(labelled_df, min_confidence=min_confidence)
    return url_filter.classify_urls(pages_df, listed_rules, mined_rules).drop("url")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    return round_trip(
        _read_texts(spark, data_dir), load_vocabulary(tokenizer), packed=True
    ).select(
        "doc_id",
        expr("length(token_ids) div 4").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, make them seekable, and read back each page's payload."""
    archive_path = warc.write_archives(read_corpus(spark, data_dir, "pages"))
    index_df = normalize_warc(spark, archive_path, output=output)
    return warc.page_payloads(warc.read_records(index_df))


def normalize_warc(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Rewrite gzipped WARC files with one gzip member per record and return their offset index."""
    return warc.read_index(spark, warc.normalize_archives(spark, source, output))


def suffix_dedup(
    spark: SparkSession, data_dir: str, *, min_bytes: int = 100
) -> DataFrame:
    """Remove duplicate substrings, keeping the first occurrence, and return per-document stats."""
    return remove_duplicate_substrings(_read_texts(spark, data_dir), min_bytes).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def temperature_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    budget: int | None = None,
    target_entropy: float = TARGET_ENTROPY,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Rebalance sources by word count, returning one row per sampled document and epoch."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(
        docs, budget, target_entropy=target_entropy, max_epochs=max_epochs, seed=seed
    ).drop("text")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "documents").select("doc_id", "text")


def _is_holdout() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
