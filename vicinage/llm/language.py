"""Two-stage language identification: predict the family, then the language within it.

Both stages use voting among one-vs-one linear support vector machines (SVMs) over hashed byte
n-grams. An SVM for two similar languages is trained on only those two, so its weights can
concentrate on the few n-grams that distinguish them.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

from vicinage.llm.batches import elementwise_udf
from vicinage.llm.columns import working_columns
from vicinage.session import broadcast
from vicinage.sources.small import collect_small, create_local_table

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Unlisted labels are grouped into an "other" family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indo_iranian": ("bn", "fa", "hi", "mr", "ne", "pa", "ur"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "austronesian": ("id", "ms", "tl"),
}

FEATURE_BITS = 16
LONGEST_NGRAM = 4
BYTES_AT_ONCE = 1 << 20
EXCERPT_WORDS = 6
MAX_MODEL_BYTES = 256 << 20
# Slope of the sigmoid that maps a margin to a confidence: a margin of 1 gives 0.98.
CONFIDENCE_SLOPE = 4.0
LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


class OneVsOneClassifier(NamedTuple):
    """One linear SVM per pair of ``names``, in ``combinations`` order."""

    names: list[str]
    weights: np.ndarray

    def decide(self, features: np.ndarray, values: np.ndarray) -> tuple[str, float]:
        """Return the class with the most votes and the confidence of its minimum margin.

        Ties are broken by the highest minimum margin.
        """
        if len(self.names) == 1:
            return self.names[0], 1.0
        margins: dict[str, list[float]] = {name: [] for name in self.names}
        pairwise_margins = (values @ self.weights.take(features, axis=0)).tolist()
        for (positive, negative), margin in zip(
            combinations(self.names, 2), pairwise_margins
        ):
            margins[positive].append(margin)
            margins[negative].append(-margin)
        predicted = max(
            margins, key=lambda n: (sum(m > 0 for m in margins[n]), min(margins[n]))
        )
        return (
            predicted,
            (1 + math.tanh(CONFIDENCE_SLOPE * min(margins[predicted]) / 2)) / 2,
        )


class LanguageModel(NamedTuple):
    families: OneVsOneClassifier
    languages: dict[str, OneVsOneClassifier]

    def predict(self, text: str | None) -> tuple[str, str, float]:
        if text is None or not self.languages:
            return UNDETERMINED, UNDETERMINED, 0.0
        profile = ngram_profile(text)
        family, family_score = self.families.decide(*profile)
        language, score = self.languages[family].decide(*profile)
        return family, language, family_score * score


def train_language_model(
    labelled_df: DataFrame,
    *,
    sample_size: int = 4000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    cost: float = 1.0,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, fitting each SVM in a separate task.

    At most ``sample_size`` distinct texts are used, split evenly across languages and sampled by
    hash, so the model does not depend on row order or duplicate texts. Rows with no label or no
    letters are ignored. With no training data, the model predicts ``und`` for every text.
    """
    valid_df = labelled_df.filter(_has_letter("text") & (col("lang") != UNDETERMINED))
    sample_key = xxhash64("text") / 2.0**64 + 0.5
    valid_df = valid_df.select(
        "lang", make_valid_utf8("text").alias("text"), sample_key.alias("draw")
    )
    lang_stats = valid_df.groupBy("lang").agg(
        approx_count_distinct("draw"), F.min("draw")
    )
    lang_stats = collect_small(lang_stats)

    family_by_lang = {
        lang: family for family, langs in families.items() for lang in langs
    }
    langs_by_family: dict[str, list[str]] = {}
    for lang in sorted(row.lang for row in lang_stats):
        langs_by_family.setdefault(family_by_lang.get(lang, "other"), []).append(lang)
    class_sets = [
        list(langs_by_family.values()),
        *([[lang] for lang in langs] for langs in langs_by_family.values()),
    ]
    svm_counts = [math.comb(len(classes), 2) for classes in class_sets]
    if sum(svm_counts) * 4 << FEATURE_BITS > MAX_MODEL_BYTES:
        raise ValueError(
            f"{sum(svm_counts)} machines are too many; name smaller families"
        )

    class_pairs = [pair for classes in class_sets for pair in combinations(classes, 2)]
    weights = np.zeros((len(class_pairs), 1 << FEATURE_BITS), np.float32)
    if class_pairs:
        trained = _train_svms(
            _sample(valid_df, lang_stats, sample_size), class_pairs, cost
        ).toArrow()
        for svm_id, row in zip(trained["machine"].to_pylist(), trained["weights"]):
            weights[svm_id] = row.values.to_numpy()
    weight_matrices = [
        matrix.T.copy() for matrix in np.split(weights, np.cumsum(svm_counts)[:-1])
    ]
    lang_classifiers = {
        family: OneVsOneClassifier(langs, matrix)
        for (family, langs), matrix in zip(langs_by_family.items(), weight_matrices[1:])
    }
    return LanguageModel(
        OneVsOneClassifier(list(langs_by_family), weight_matrices[0]), lang_classifiers
    )


@working_columns("_language")
def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``family_pred``, ``lang_pred`` and a ``score`` in [0, 1], based only on the full text.

    Null texts and texts without letters get ``und`` with score 0. Rows are classified
    independently, so duplicates get the same result. Exact ties go to the model's earliest class.
    Long texts are not truncated, empty input gives empty output, and added columns overwrite
    existing columns of the same name.
    """
    broadcast_model = broadcast(docs.sparkSession, model)
    predict_udf = elementwise_udf(
        lambda text: broadcast_model.value.predict(text.as_py()),
        "struct<family_pred: string, lang_pred: string, score: double>",
    )
    prediction = predict_udf(when(_has_letter("text"), make_valid_utf8("text")))
    output_cols = {
        name: col("_language")[name] for name in ("family_pred", "lang_pred", "score")
    }
    return (
        docs.withColumn("_language", prediction)
        .withColumns(output_cols)
        .drop("_language")
    )


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Sequence[str] | None = None,
    min_score: float = 0.4,
) -> DataFrame:
    """Filter to rows whose language is identified, is in ``wanted`` and meets ``min_score``.

    A zero margin at both stages scores 0.25; a zero margin within a certain family scores 0.5.
    Long texts are not truncated, empty input gives empty output, and all columns are preserved.
    """
    predictions_df = identify_languages(
        docs.select(struct("*").alias("row"), "text"), model
    )
    is_accepted = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    if wanted is not None:
        is_accepted &= col("lang_pred").isin(*wanted)
    return predictions_df.filter(is_accepted).select("row.*")


def ngram_profile(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse unit vector: hashed n-gram indices and square roots of their frequencies."""
    data = np.frombuffer(f" {text} ".lower().encode().translate(LETTERS_ONLY), np.uint8)
    data = data[np.concatenate([[True], (data[1:] != 32) | (data[:-1] != 32)])]
    counts = np.zeros(1 << FEATURE_BITS, np.uint32)
    for start in range(0, len(data), BYTES_AT_ONCE):
        chunk = data[start : start + BYTES_AT_ONCE + LONGEST_NGRAM - 1].astype(
            np.uint32
        )
        ngrams = [chunk]
        for offset in range(1, LONGEST_NGRAM):
            ngrams.append(ngrams[-1][:-1] << 8 | chunk[offset:])
        packed = np.concatenate([codes[:BYTES_AT_ONCE] for codes in ngrams])
        np.add.at(
            counts, packed * np.uint32(0x9E3779B1) >> 32 - FEATURE_BITS, np.uint32(1)
        )
    features = np.flatnonzero(counts > 0)
    nonzero_counts = counts[features].astype(np.float32)
    return features, np.sqrt(nonzero_counts / nonzero_counts.sum())


def fit_linear_svm(
    profiles: Sequence[tuple], labels: Sequence[int], cost: float
) -> np.ndarray:
    """Fit a linear SVM with hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    duals = [0.0] * len(labels)
    rng = np.random.default_rng(0)
    for _ in range(30):
        max_step = 0.0
        for i in rng.permutation(len(labels)).tolist():
            features, values = profiles[i]
            margin = labels[i] * float(weights.take(features) @ values)
            step = min(max(duals[i] + 1 - margin, 0.0), cost) - duals[i]
            if step:
                duals[i] += step
                weights[features] += step * labels[i] * values
                max_step = max(max_step, abs(step))
        if max_step < 0.05:
            break
    return weights


def _has_letter(text: str) -> Column:
    return col(text).rlike(r"\p{L}")


def _sample(valid_df: DataFrame, lang_stats: Sequence, sample_size: int) -> DataFrame:
    """Sample the texts with the lowest ``draw`` values in each language.

    Prefiltering with a loose cutoff keeps most rows out of the shuffle.
    """
    quota = max(sample_size // len(lang_stats), 1)
    cutoffs = [
        (lang, min_key + 1.5 * quota / max(count, 1))
        for lang, count, min_key in lang_stats
    ]
    cutoffs = create_local_table(
        valid_df.sparkSession, cutoffs, "lang string, cutoff double"
    )
    candidates_df = (
        valid_df.join(F.broadcast(cutoffs), "lang").filter("draw <= cutoff").distinct()
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return candidates_df.withColumn("place", row_number).filter(col("place") <= quota)


def _train_svms(
    sample: DataFrame, class_pairs: Sequence[tuple], cost: float
) -> DataFrame:
    def train_svm(examples: pa.Table) -> pa.Table:
        profiles, labels = [], []
        for row in examples.sort_by(
            [("place", "ascending"), ("lang", "ascending")]
        ).to_pylist():
            # Augment with a short excerpt from the middle so the SVM generalises to short texts.
            words = row["text"].split()
            excerpt = " ".join(words[len(words) // 2 :][:EXCERPT_WORDS])
            for features, values in map(ngram_profile, (row["text"], excerpt)):
                profiles.append((features.astype(np.int32), values))
                labels.append(row["sign"])
        weights = pa.array([fit_linear_svm(profiles, labels, cost)])
        return pa.table({"machine": examples["machine"][:1], "weights": weights})

    svm_labels = [
        (lang, svm_id, label)
        for svm_id, pair in enumerate(class_pairs)
        for langs, label in zip(pair, (1, -1))
        for lang in langs
    ]
    svm_labels = create_local_table(
        sample.sparkSession, svm_labels, "lang string, machine int, sign int"
    )
    examples_df = sample.join(F.broadcast(svm_labels), "lang").repartition(
        len(class_pairs), "machine"
    )
    return examples_df.groupBy("machine").applyInArrow(
        train_svm, "machine int, weights array<float>"
    )
