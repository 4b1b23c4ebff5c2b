"""Byte-pair encoding and decoding of a column, using the streaming codecs in ``transducer``."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from vicinage.llm.batches import elementwise_udf
from vicinage.llm.columns import working_columns
from vicinage.llm.transducer import (
    EncodingRules,
    StreamDecoder,
    StreamEncoder,
    compile_rules,
)
from vicinage.llm.vocabulary import Vocabulary
from vicinage.session import broadcast

CHUNK_SIZE = 1 << 14


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids``, matching the ``tokenizers`` library with ``add_special_tokens=False``.

    No truncation or padding is applied, and special token strings map to their token ids. Rows are
    encoded independently, including duplicates. Null text is treated as empty and produces no ids.
    Invalid UTF-8 bytes are replaced with U+FFFD.
    Long texts are processed in full, empty input returns an empty DataFrame, and output columns
    overwrite existing columns with the same name.
    """
    rules_bc = broadcast(docs.sparkSession, compile_rules(vocabulary))
    encode_udf = elementwise_udf(
        lambda text: _encode(rules_bc.value, text), "array<int>"
    )
    return docs.withColumn("token_ids", encode_udf(make_valid_utf8("text")))


def decode_ids(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, including special tokens.

    A null array is treated as empty, null and unknown ids are skipped, and invalid UTF-8 bytes are
    replaced with U+FFFD.
    """
    tokens_bc = broadcast(df.sparkSession, vocabulary.tokens)

    def decode(ids: pa.ListScalar) -> str:
        return _decode(
            tokens_bc.value, ids.values.drop_null().to_numpy() if ids.is_valid else ()
        )

    return df.withColumn("decoded", elementwise_udf(decode, "string")("token_ids"))


@working_columns("_bpe")
def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, *, packed: bool = False
) -> DataFrame:
    """Fuse ``encode_texts`` and ``decode_ids``, using one Python worker per task instead of two.

    If ``packed`` is set, the ids are serialized as little-endian uint32 bytes instead of an array.
    """
    tokenizer_bc = broadcast(
        docs.sparkSession, (compile_rules(vocabulary), vocabulary.tokens)
    )

    def encode_decode(text: pa.StringScalar) -> tuple:
        rules, tokens = tokenizer_bc.value
        ids = _encode(rules, text)
        return ids.astype("<u4").tobytes() if packed else ids, _decode(tokens, ids)

    schema = (
        f"struct<token_ids: {'binary' if packed else 'array<int>'}, decoded: string>"
    )
    result_df = docs.withColumn(
        "_bpe", elementwise_udf(encode_decode, schema)(make_valid_utf8("text"))
    )
    output_columns = {name: col("_bpe")[name] for name in ("token_ids", "decoded")}
    return result_df.withColumns(output_columns).drop("_bpe")


def _encode(rules: EncodingRules, text: pa.StringScalar) -> np.ndarray:
    encoded_chunks = starmap(StreamEncoder(rules).feed, _chunks(text.as_py() or ""))
    return np.frombuffer(b"".join(encoded_chunks), np.int32)


def _decode(tokens: Sequence[bytes], ids: Sequence[int]) -> str:
    return "".join(starmap(StreamDecoder(tokens).feed, _chunks(ids)))


def _chunks(values: Sequence) -> Iterator[tuple[Sequence, bool]]:
    """Yield ``(chunk, is_last)`` for each chunk of up to ``CHUNK_SIZE`` values."""
    for start in range(0, len(values), CHUNK_SIZE):
        yield values[start : start + CHUNK_SIZE], start + CHUNK_SIZE >= len(values)
