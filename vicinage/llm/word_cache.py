"""Tokenize with the ``tokenizers`` library, caching the token ids of each distinct word.

Byte-level BPE never merges across certain boundaries, such as whitespace after non-whitespace.
Splitting there leaves the token ids unchanged and yields relatively few distinct words.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from vicinage.llm.batches import bytes_and_offsets
from vicinage.llm.vocabulary import Vocabulary

CACHE_BYTES = 128 << 20
BYTES_PER_ENTRY = 150
WORDS_PER_CALL = 256
PRINTING, BLANK, LETTER, MARK = 1, 2, 4, 8


def _build_byte_classes() -> bytes:
    classes = np.where(np.arange(256) > 32, PRINTING, 0)
    for characters, flag in (
        (" \n", BLANK),
        (string.ascii_letters, LETTER),
        (",.:;!?", MARK),
    ):
        classes[list(characters.encode())] |= flag
    return classes.astype(np.uint8).tobytes()


BYTE_CLASSES = _build_byte_classes()


class CachedTokenizer:
    def __init__(self, vocabulary: Vocabulary):
        self.library = Tokenizer.from_str(vocabulary.source)
        self.library.no_truncation()
        self.library.no_padding()
        self.lengths = np.array([len(token) for token in vocabulary.tokens])
        special_tokens = (
            np.frombuffer(text.encode(), np.uint8) for text in vocabulary.specials
        )
        self.may_cut = not any(word_starts(token).any() for token in special_tokens)
        self.known: dict[bytes, bytes] = {}
        self.size = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, offsets = bytes_and_offsets(texts)
        is_boundary = np.append(word_starts(data) & self.may_cut, False)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
        words = words.dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed_ids = pa.array(self._look_up(distinct_words), pa.large_binary())
        id_bytes, id_offsets = bytes_and_offsets(packed_ids.take(words.indices))
        return (
            id_bytes.view(np.uint32),
            id_offsets[word_offsets.searchsorted(offsets)] // 4,
        )

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        if self.size > CACHE_BYTES:
            self.known, self.size = {}, 0
        cache_misses = [word for word in words if word not in self.known]
        for start in range(0, len(cache_misses), WORDS_PER_CALL):
            self._learn(cache_misses[start : start + WORDS_PER_CALL])
        return list(map(self.known.__getitem__, words))

    def _learn(self, words: list[bytes]) -> None:
        sequence = [word.decode() for word in words]
        [encoding] = self.library.encode_batch_fast(
            [sequence], True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        ends = (
            self.lengths[ids]
            .cumsum()
            .searchsorted(np.cumsum([*map(len, words)]), "right")
        )
        packed_ids, ends = ids.tobytes(), (4 * ends).tolist()
        self.known.update(
            zip(words, (packed_ids[start:end] for start, end in zip([0, *ends], ends)))
        )
        self.size += (
            len(packed_ids) + sum(map(len, words)) + BYTES_PER_ENTRY * len(words)
        )


def word_starts(data: np.ndarray) -> np.ndarray:
    """Flag word boundaries: a space or newline after non-whitespace, or punctuation after a letter."""
    classes = np.frombuffer(data.tobytes().translate(BYTE_CLASSES), np.uint8)
    is_start = np.zeros(len(data), bool)
    is_start[1:] = classes[:-1] & classes[1:] >> 1 & (PRINTING | LETTER)
    # Every non-ASCII whitespace character starts with one of these UTF-8 lead bytes.
    is_start[2:] &= data[:-2] != 0xC2
    is_start[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    return is_start
