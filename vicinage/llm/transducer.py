"""Streaming byte-pair encoding and decoding, with memory use independent of text length.

Appending text can only change earlier tokens within a lookahead distance determined by the merge
list (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Tokens that end before the
lookahead window are final, so they can be emitted and dropped from the buffer.
"""

from __future__ import annotations

import codecs
import re
import sys
import unicodedata
from array import array
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import regex
from tokenizers.pre_tokenizers import ByteLevel

from vicinage.llm.vocabulary import Vocabulary

# Pre-tokenization pattern over letter, number and whitespace classes. Merges never cross pieces.
PIECE_PATTERN_TEMPLATE = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
ASTRAL = re.compile("[\U00010000-\U0010ffff]")
NO_MERGE = sys.maxsize
MAX_CACHED_PIECES = 600_000
MAX_CACHED_PIECE_LENGTH = 32
# Number of trailing characters needed to determine how a longer piece can continue.
PIECE_CONTEXT = 3


def sufficient_lookahead(merges: Sequence[tuple[bytes, bytes]]) -> int:
    """Return how many trailing bytes may be tokenized differently when more text is appended.

    A merge across the boundary of the unstable suffix extends that suffix by its left token. The
    boundary can then move again only through a later merge whose right token starts with the added
    token. The lookahead is the byte length of the longest such chain.
    """
    chain_lengths: dict[bytes, int] = {}
    known_tokens = {bytes([byte]) for byte in range(256)}
    for left, right in merges:
        if (
            left not in known_tokens
            or right not in known_tokens
            or left + right in known_tokens
        ):
            raise ValueError("each merge must make a new token from two earlier ones")
        known_tokens.add(left + right)
        previous_length = max(
            chain_lengths.get(right[:end], 0) for end in range(1, len(right) + 1)
        )
        chain_lengths[left] = max(
            chain_lengths.get(left, 0), previous_length + len(left)
        )
    return max(chain_lengths.values(), default=0)


class EncodingRules(dict):
    """A vocabulary compiled for encoding. Indexing by piece returns its packed token ids."""

    def __init__(self, vocabulary: Vocabulary, patterns: Sequence[re.Pattern]):
        token_to_id = {
            token: token_id for token_id, token in enumerate(vocabulary.tokens)
        }
        self.byte_ids = [token_to_id[bytes([byte])] for byte in range(256)]
        self.ranks = {
            (token_to_id[a], token_to_id[b]): rank
            for rank, (a, b) in enumerate(vocabulary.merges)
        }
        self.results = [token_to_id[left + right] for left, right in vocabulary.merges]
        self.lengths = [len(token) for token in vocabulary.tokens]
        self.lookahead = sufficient_lookahead(vocabulary.merges)
        self.specials = vocabulary.specials
        longest_first = sorted(self.specials, key=len, reverse=True)
        self.special_pattern = re.compile(
            "|".join(map(re.escape, longest_first)) or "(?!)"
        )
        self.special_length = max(map(len, self.specials), default=1)
        self.patterns = patterns

    def __missing__(self, piece: str) -> bytes:
        packed_ids = pack_ids(self.merge(piece.encode()))
        if len(piece) <= MAX_CACHED_PIECE_LENGTH:
            if len(self) >= MAX_CACHED_PIECES:
                self.clear()
            self[piece] = packed_ids
        return packed_ids

    def split(self, text: str) -> list[str]:
        return self.patterns[bool(ASTRAL.search(text))].findall(text)

    def merge(self, data: bytes) -> list[int]:
        """Apply the lowest-ranked merge, leftmost first, until no merge applies."""
        get_rank = self.ranks.get
        ids = [self.byte_ids[byte] for byte in data]
        ranks = [get_rank(pair, NO_MERGE) for pair in pairwise(ids)]
        while ranks and (rank := min(ranks)) != NO_MERGE:
            index = ranks.index(rank)
            ids[index] = merged_id = self.results[rank]
            del ids[index + 1], ranks[index]
            if index:
                ranks[index - 1] = get_rank((ids[index - 1], merged_id), NO_MERGE)
            if index < len(ranks):
                ranks[index] = get_rank((merged_id, ids[index + 1]), NO_MERGE)
        return ids


class StreamEncoder:
    """Incrementally encode text chunks of any size, returning packed ids as they become final."""

    def __init__(self, rules: EncodingRules):
        self.rules = rules
        self.unread = ""  # possible prefix of a special token
        self.open_piece = ""  # suffix of a piece that may continue in the next chunk
        self.undecided = (
            b""  # bytes of that piece before ``open_piece``, within the lookahead
        )

    def feed(self, chunk: str, final: bool = False) -> bytes:
        """Encode a chunk. If ``final``, flush all buffers so the encoder can start a new text."""
        text, offset, output = self.unread + chunk, 0, []
        safe_end = len(text) if final else len(text) - self.rules.special_length + 1
        for special_match in self.rules.special_pattern.finditer(text):
            if special_match.start() >= safe_end:
                break
            output.append(self._plain(text[offset : special_match.start()], True))
            output.append(pack_ids([self.rules.specials[special_match[0]]]))
            offset = special_match.end()
        safe_end = max(safe_end, offset)
        output.append(self._plain(text[offset:safe_end], final))
        self.unread = text[safe_end:]
        return b"".join(output)

    def _plain(self, text: str, final: bool) -> bytes:
        pieces = self.rules.split(self.open_piece + text)
        last_piece = "" if final or not pieces else pieces.pop()
        if len(last_piece) == 1 and pieces[-1:] == ["'"]:
            last_piece = pieces.pop() + last_piece

        if self.undecided or max(map(len, pieces), default=0) > MAX_CACHED_PIECE_LENGTH:
            output = [self._whole_piece(piece) for piece in pieces]
        else:
            output = list(map(self.rules.__getitem__, pieces))
        self.open_piece = last_piece[-PIECE_CONTEXT:]
        output.append(self._slide(last_piece[:-PIECE_CONTEXT].encode()))
        return b"".join(output)

    def _whole_piece(self, piece: str) -> bytes:
        if not self.undecided and len(piece) <= MAX_CACHED_PIECE_LENGTH:
            return self.rules[piece]
        stable_ids = self._slide(piece.encode())
        remaining_bytes, self.undecided = self.undecided, b""
        return stable_ids + pack_ids(self.rules.merge(remaining_bytes))

    def _slide(self, data: bytes) -> bytes:
        """Buffer more bytes of a piece and emit the tokens that end before the lookahead window."""
        stable_ids, lookahead = [], self.rules.lookahead
        step = max(lookahead, 16)
        for start in range(0, len(data), step):
            self.undecided += data[start : start + step]
            if len(self.undecided) > lookahead:
                ids = self.rules.merge(self.undecided)
                end_offsets = accumulate(
                    map(self.rules.lengths.__getitem__, ids), initial=0
                )
                end_offsets = [
                    end for end in end_offsets if end <= len(self.undecided) - lookahead
                ]
                stable_ids += ids[: len(end_offsets) - 1]
                self.undecided = self.undecided[end_offsets[-1] :]
        return pack_ids(stable_ids)


class StreamDecoder:
    """Incrementally decode token ids to text, buffering at most one incomplete UTF-8 character.

    Invalid bytes are replaced with U+FFFD, and unknown ids are skipped.
    """

    def __init__(self, tokens: Sequence[bytes]):
        self.tokens, self.unfinished = tokens, b""

    def feed(self, ids: np.ndarray, final: bool = False) -> str:
        valid_ids = ids[(ids >= 0) & (ids < len(self.tokens))].tolist()
        data = self.unfinished + b"".join(map(self.tokens.__getitem__, valid_ids))
        text, n_consumed = codecs.utf_8_decode(data, "replace", final)
        self.unfinished = data[n_consumed:]
        return text


def compile_rules(vocabulary: Vocabulary) -> EncodingRules:
    # Classes limited to the Basic Multilingual Plane match several times faster and cover most text.
    return EncodingRules(
        vocabulary,
        [_piece_pattern(max_code_point) for max_code_point in (0xFFFF, sys.maxunicode)],
    )


def pack_ids(ids: Iterable[int]) -> bytes:
    return array("i", ids).tobytes()


def _piece_pattern(max_code_point: int) -> re.Pattern:
    def format_ranges(codes: np.ndarray) -> str:
        runs = np.split(codes, np.flatnonzero(np.diff(codes) > 1) + 1)
        return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)

    char_classes = {
        name: format_ranges(codes[codes <= max_code_point])
        for name, codes in _unicode_classes().items()
    }
    return re.compile(PIECE_PATTERN_TEMPLATE.format(**char_classes))


@cache
def _unicode_classes() -> dict[str, np.ndarray]:
    """Return each character class's code points in the Unicode version used by ``tokenizers``."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def find_code_points(pattern: str, sample_char: str) -> np.ndarray:
        matches = regex.findall(pattern, all_chars)
        in_unicode_3_2 = (
            unicodedata.ucd_3_2_0.category(char) != "Cn" for char in matches
        )
        return np.array(
            [
                ord(c)
                for c, is_assigned in zip(matches, in_unicode_3_2)
                if is_assigned or len(pre_tokenize(sample_char + c)) == 1
            ]
        )

    return {
        "L": find_code_points(r"\p{L}", "a"),
        "N": find_code_points(r"\p{N}", "1"),
        "S": find_code_points(r"\s", "\t"),
    }
