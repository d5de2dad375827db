"""Byte-level vocabularies in ``tokenizer.json`` files."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache

import numpy as np

#: How byte-level vocabularies of this kind cut a text before they merge bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ids of all byte strings of a vocabulary, and of its special tokens."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    # Each byte is written as a character: as itself if it is printable, else as the
    # next character from 256 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    pieces = {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return pieces, special


@lru_cache(maxsize=2)
def byte_pair_encoder(path: str) -> Callable[[str], np.ndarray]:
    """Token ids of a text under a byte-level BPE vocabulary.

    The ids equal those of the ``tokenizers`` library without added special tokens;
    ``tiktoken`` gives them about four times as fast. Strings of special tokens in a
    text count as those tokens, as they do there.
    """
    import tiktoken

    pieces, special = byte_vocabulary(path)
    encoding = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=pieces, special_tokens=special)
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all")
