"""Text quality filters based on simple counts and zstandard compression ratios.

The compression ratio of prose decreases predictably with length. A much lower ratio indicates
repetitive text, and a much higher one indicates noise such as encoded binary data. Each text is
checked both in full and in fixed-size chunks, because repetitive and noisy sections can average out.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    log2,
    percentile_approx,
    try_divide,
    when,
    xxhash64,
)

from vicinage.llm.batches import elementwise_udf, utf8_bytes
from vicinage.llm.columns import working_columns


class RatioBand(NamedTuple):
    """Accepted range of compressed-to-uncompressed size ratios for a text of ``n_bytes``."""

    n_bytes: int
    low: float
    high: float


# Permissive bounds for prose at zstandard level 3. Frame overhead inflates the ratio of short texts.
PROSE_BANDS = (
    RatioBand(1, 0.70, 11.0),
    RatioBand(32, 0.70, 1.40),
    RatioBand(64, 0.60, 1.20),
    RatioBand(128, 0.46, 1.10),
    RatioBand(256, 0.38, 0.90),
    RatioBand(512, 0.33, 0.79),
    RatioBand(1024, 0.29, 0.73),
    RatioBand(4096, 0.23, 0.66),
    RatioBand(65536, 0.16, 0.57),
    RatioBand(1 << 20, 0.12, 0.55),
)

MIN_WORDS = 10
WINDOW_WORDS = 5
MAX_REPEAT_PERCENT = 20
SYMBOLS = b"#*$%&|<>"
# Removing whitespace and UTF-8 continuation bytes leaves one byte per word character.
NON_WORD_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@working_columns("_measures")
def assess_quality(
    docs: DataFrame,
    bands: Sequence[RatioBand] = PROSE_BANDS,
    *,
    chunk_bytes: int = 1024,
    max_odd_chunks: float = 0.25,
    level: int = 3,
) -> DataFrame:
    """Add text counts, compression metrics and the quality filter result to each row.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that
    duplicate an earlier line) and ``n_repeat_words`` (words covered by a repeated 5-gram).
    ``base_failed`` flags texts with fewer than ten words or more than 20% repeated words.

    Any other text is ``kept`` if its ``ratio`` is within the band for its length and the fraction
    of chunks outside the band for the chunk size is at most ``max_odd_chunks``. Bounds between
    ``bands`` are interpolated on log length. ``reason`` holds the rejection reason.

    Rows are evaluated independently, including duplicates. Null text is treated as empty: its
    counts are zero, its ratio is null and it is rejected. Band bounds are inclusive.
    Long texts are processed in full, empty input returns an empty DataFrame, and output columns
    overwrite existing columns with the same name.
    """
    if chunk_bytes < 1 or not bands:
        raise ValueError("at least one band and a positive chunk size are needed")
    fields = ", ".join(
        f"{name}: bigint" for name in (*COUNT_COLUMNS, "n_bytes", "packed")
    )
    metrics_udf = elementwise_udf(
        lambda text: _compute_text_metrics(text.as_py(), chunk_bytes, level),
        f"struct<{fields}, chunks: array<int>>",
    )
    metrics = col("_measures")
    ratio = try_divide(metrics.packed, metrics.n_bytes)
    low, high = (_ratio_bound(bands, side, metrics.n_bytes) for side in ("low", "high"))
    chunk_band = [
        _ratio_bound(bands, side, lit(chunk_bytes)) for side in ("low", "high")
    ]
    outlier_chunks = F.filter(
        metrics.chunks, lambda size: ~(size / chunk_bytes).between(*chunk_band)
    )
    too_short = metrics.n_words < MIN_WORDS
    too_many_repeats = (
        100 * metrics.n_repeat_words > MAX_REPEAT_PERCENT * metrics.n_words
    )
    reason = (
        when(too_short, "few_words")
        .when(too_many_repeats, "repeated_words")
        .when(ratio < low, "repetitive")
        .when(ratio > high, "incompressible")
        .when(
            F.size(outlier_chunks) > max_odd_chunks * F.size(metrics.chunks),
            "odd_chunks",
        )
    )
    output_columns = {name: metrics[name] for name in COUNT_COLUMNS} | {
        "base_failed": too_short | too_many_repeats,
        "kept": reason.isNull(),
        "reason": reason,
        "ratio": ratio,
        "n_chunks": F.size(metrics.chunks),
        "n_odd_chunks": F.size(outlier_chunks),
    }
    return (
        docs.withColumn("_measures", metrics_udf(utf8_bytes("text")))
        .withColumns(output_columns)
        .drop("_measures")
    )


def fit_bands(
    docs: DataFrame,
    trusted_ids: DataFrame | None = None,
    *,
    tail_fraction: float = 0.005,
    margin: float = 0.03,
    level: int = 3,
) -> list[RatioBand]:
    """Fit ratio bands to known-good documents, to suit another text domain or tighten the bounds.

    Texts are grouped into power-of-two length buckets. Each band excludes ``tail_fraction`` of the
    ratios on each side and is then widened by the relative ``margin``. Texts are deduplicated, and
    null or empty texts are ignored.
    If only some of ``docs`` are known to be good, pass their ``doc_id`` values in ``trusted_ids``.
    """
    compressed_size = elementwise_udf(
        lambda text: len(zstandard.compress(text.as_py(), level)), "bigint"
    )
    texts_df = docs.withColumn("text", utf8_bytes("text")).filter(length("text") > 0)
    metrics = {
        "hash": xxhash64("text"),
        "n_bytes": length("text"),
        "packed": compressed_size("text"),
    }
    sizes_df = texts_df.withColumns(metrics).drop("text")
    if trusted_ids is not None:
        # Compute metrics before the join to avoid shuffling the text column.
        sizes_df = sizes_df.join(trusted_ids, "doc_id", "left_semi")
    ratio = col("packed") / col("n_bytes")
    # There are at most 31 length buckets, so the result is safe to collect.
    buckets = sizes_df.select(*metrics).distinct().groupBy(floor(log2("n_bytes")))
    rows = buckets.agg(
        avg("n_bytes"), percentile_approx(ratio, [tail_fraction, 1 - tail_fraction])
    ).collect()
    bands = (
        RatioBand(round(n), low * (1 - margin), high * (1 + margin))
        for _, n, (low, high) in rows
    )
    return sorted(bands)


def extend_bands(fitted: Sequence[RatioBand]) -> list[RatioBand]:
    """Extend the result of ``fit_bands`` with ``PROSE_BANDS`` for shorter and longer texts.

    The ratio keeps decreasing with length, so the outermost fitted bands would reject good texts
    far outside the fitted range. They apply up to the edges of their power-of-two length buckets,
    and the bounds widen from there.
    """
    if not fitted:
        return list(PROSE_BANDS)
    first, last = min(fitted), max(fitted)
    start = 1 << (first.n_bytes.bit_length() - 1)
    end = 1 << last.n_bytes.bit_length()
    fallback_bands = [band for band in PROSE_BANDS if not start <= band.n_bytes <= end]
    bands = [
        *fallback_bands,
        first._replace(n_bytes=start),
        last._replace(n_bytes=end),
        *fitted,
    ]
    return sorted(set(bands))


def _ratio_bound(bands: Sequence[RatioBand], side: str, n_bytes: Column) -> Column:
    knots = sorted((float(np.log(band.n_bytes)), getattr(band, side)) for band in bands)
    bound = lit(knots[0][1])
    for (start, start_ratio), (end, end_ratio) in pairwise(knots):
        weight = least(greatest((log(n_bytes) - start) / (end - start), lit(0)), lit(1))
        bound += (end_ratio - start_ratio) * weight
    return bound


def _compute_text_metrics(text: bytes, chunk_bytes: int, level: int) -> tuple:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    compress = zstandard.ZstdCompressor(level).compress
    # The last chunk overlaps the previous one so that equal-sized chunks cover the entire text.
    last_start = len(text) - chunk_bytes
    starts = [*range(0, last_start, chunk_bytes), last_start] if last_start >= 0 else []
    return (
        len(words),
        len(text.translate(None, NON_WORD_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(text),
        len(compress(text)),
        [len(compress(text[start : start + chunk_bytes])) for start in starts],
    )


def _count_repeated_words(words: list[bytes]) -> int:
    def iter_ngrams():
        return zip(*(islice(words, offset, None) for offset in range(WINDOW_WORDS)))

    ngram_counts = Counter(iter_ngrams())
    if len(ngram_counts) > len(words) - WINDOW_WORDS:
        return 0
    is_repeated = np.fromiter(map(ngram_counts.get, iter_ngrams()), np.int64) > 1
    return np.count_nonzero(np.convolve(is_repeated, np.ones(WINDOW_WORDS, bool)))
