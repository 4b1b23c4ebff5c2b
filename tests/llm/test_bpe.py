import hashlib
import json
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_parquet_rows,
    with_conflicting_columns,
)
from vicinage.llm import jobs
from vicinage.llm.bpe import decode_ids, encode_texts, round_trip
from vicinage.llm.transducer import (
    StreamDecoder,
    StreamEncoder,
    compile_rules,
    sufficient_lookahead,
)
from vicinage.llm.vocabulary import Vocabulary, load_vocabulary
from vicinage.sources.small import create_local_table

FRAGMENTS = [*"'slrev d1.!\n\té漢😀\u00a0", "  ", "the", "=" * 70, "ing" * 20]
FRAGMENTS += ["<|endoftext|>", "<|end"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text(
    max_size=40
)


@pytest.fixture(scope="module")
def rules(vocabulary):
    return compile_rules(vocabulary)


def encode_in_chunks(rules, text, chunk_size):
    encoder, output = StreamEncoder(rules), b""
    for start in range(0, len(text), chunk_size):
        output += encoder.feed(text[start : start + chunk_size])
        n_buffered = (
            len(encoder.unread) + len(encoder.open_piece) + len(encoder.undecided)
        )
        assert n_buffered <= rules.lookahead + 150
    return np.frombuffer(output + encoder.feed("", final=True), np.int32).tolist()


@settings(deadline=None, max_examples=400)
@given(TEXTS, st.integers(1, 30))
def test_chunked_encoding_matches_reference_tokenizer(rules, library, text, chunk_size):
    assert (
        encode_in_chunks(rules, text, chunk_size)
        == library.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize(
    "alphabet", ["a", " ", "\n", "0123456789", "etaoinshr", "-=_*.", "ÃÂ", "漢字の"]
)
def test_long_pretokens_use_bounded_memory(rules, library, alphabet):
    text = "".join(random.Random(1).choices(alphabet, k=8000))
    assert (
        encode_in_chunks(rules, text, 333)
        == library.encode(text, add_special_tokens=False).ids
    )


def test_character_classes_match_reference_tokenizer(rules, library):
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x34000)]))
    pretokens = library.pre_tokenizer.pre_tokenize_str(text)
    assert [*map(len, rules.split(text))] == [
        end - start for _, (start, end) in pretokens
    ]


def test_lookahead_covers_chained_merges():
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMN"
    merges = [(a.encode(), b.encode()) for a, b in zip(letters, letters[1:])][::-1]
    tokens = [*(bytes([byte]) for byte in range(256)), *(a + b for a, b in merges)]
    rules = compile_rules(Vocabulary("", tokens, merges, {}))
    assert rules.lookahead == len(letters) - 1
    # Even the first token depends on the last letter.
    assert rules.merge(letters.encode())[0] != rules.merge(letters[:-1].encode())[0]
    for text in (letters * 3, letters[:-1] * 3):
        assert encode_in_chunks(rules, text, 1) == rules.merge(text.encode())


def test_rejects_unsupported_tokenizers(vocabulary, tmp_path):
    with pytest.raises(ValueError, match="earlier"):
        sufficient_lookahead([(b"ab", b"c"), (b"a", b"b")])
    path = tmp_path / "lowercase.json"
    spec = json.loads(vocabulary.source) | {"normalizer": {"type": "Lowercase"}}
    path.write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(str(path))


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(94, 255) | st.integers(0, 50_300), max_size=20))
def test_incremental_decoding_matches_reference_tokenizer(vocabulary, library, ids):
    decoder = StreamDecoder(vocabulary.tokens)
    text = "".join(decoder.feed(np.array([token])) for token in ids)
    assert len(decoder.unfinished) <= 3
    assert text + decoder.feed(np.array([]), True) == library.decode(
        ids, skip_special_tokens=False
    )


def test_round_trips_edge_case_long_and_duplicate_rows(spark, vocabulary, library):
    docs = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (3, "x"), (None, prose(60_000, 1, "fr"))]
    )
    encoded = encode_texts(
        with_conflicting_columns(docs, "token_ids", "decoded"), vocabulary
    )
    rows = (
        decode_ids(encoded, vocabulary).collect()
        + round_trip(docs, vocabulary).collect()
    )
    assert len(rows) == 2 * (len(EDGE_CASE_TEXTS) + 2)
    for row in rows:
        assert (
            row.token_ids
            == library.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == (row.text or "")


def test_empty_input_and_null_token_ids(spark, vocabulary):
    assert encode_texts(documents(spark, []), vocabulary).collect() == []
    token_ids_df = create_local_table(
        spark, [(None,), ([64, None, -1, 65],)], "token_ids array<int>"
    )
    assert [row.decoded for row in decode_ids(token_ids_df, vocabulary).collect()] == [
        "",
        "ab",
    ]


def test_job_matches_reference_tokenizer(spark, samples, library):
    rows = {
        row.doc_id: row[1:] for row in jobs.bpe_round_trip(spark, samples).collect()
    }
    for doc in read_parquet_rows(samples, "documents"):
        ids = np.array(library.encode(doc["text"], add_special_tokens=False).ids, "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, doc["text"].encode())
        )
        assert rows[doc["doc_id"]] == (len(ids), *digests)
