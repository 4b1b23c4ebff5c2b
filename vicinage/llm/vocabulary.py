"""Load a byte-level BPE vocabulary from a file in the ``tokenizers`` library's JSON format."""

from __future__ import annotations

import json
import os
from pathlib import Path
from typing import NamedTuple

DEFAULT_FILE = "byte_bpe_50k.json"


class Vocabulary(NamedTuple):
    source: str  # raw JSON of the tokenizer file
    tokens: list[bytes]  # indexed by token id
    merges: list[tuple[bytes, bytes]]  # ordered by rank
    specials: dict[str, int]  # special tokens, always encoded as a single id


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a local tokenizer file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    source = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_text(
        "utf-8"
    )
    spec = json.loads(source)
    if not _is_plain_byte_level(spec):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    char_to_byte = _byte_char_mapping()

    def token_to_bytes(token: str) -> bytes:
        return token.translate(char_to_byte).encode("latin-1")

    special_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    id_to_token = {token_id: text.encode() for text, token_id in special_tokens.items()}
    id_to_token |= {
        token_id: token_to_bytes(token)
        for token, token_id in spec["model"]["vocab"].items()
        if token_id not in id_to_token
    }
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in spec["model"]["merges"]
    )
    merges = [(token_to_bytes(left), token_to_bytes(right)) for left, right in pairs]
    tokens = [
        id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)
    ]
    return Vocabulary(source, tokens, merges, special_tokens)


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (spec.get("normalizer") or pre_tokenizer["add_prefix_space"])
        and not any(model.get(name) for name in unsupported_model_options)
        and not any(
            token[name]
            for token in spec["added_tokens"]
            for name in unsupported_token_options
        )
    )


def _byte_char_mapping() -> dict[int, int]:
    """Map the format's placeholder code points back to bytes.

    Visible Latin-1 characters are stored as is; other bytes use code points starting at U+0100.
    """
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return dict(enumerate(remapped_bytes, start=0x100))
