"""Byte-level BPE token ids of whole texts, from a public vocabulary file."""

from __future__ import annotations

import base64
import os
import re
from functools import cache

import numpy as np
import tiktoken

VOCABULARY = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space between two characters that are no spaces always begins a new pre-token, so texts
# without neighbouring spaces split there into words that are encoded on their own.
_NEIGHBOURS = re.compile(r"\s\s")
# A Python worker keeps the words it remembers for as long as it lives, also while it does other work.
_REMEMBERED = 1 << 16
# The vocabulary's only special token; its text stands for one id, wherever it occurs.
SPECIAL, SPECIAL_ID = "<|endoftext|>", np.array([50256], "<u4").tobytes()


class _Words(dict):
    """Ids of words met before, as little-endian unsigned 32-bit numbers."""

    def __init__(self, encoding: tiktoken.Encoding, before: str):
        self.encoding, self.before = encoding, before

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _REMEMBERED:
            self.clear()
        ids = np.array(self.encoding.encode_ordinary(self.before + word), "<u4").tobytes()
        if len(word) < 64:
            self[word] = ids
        return ids


class Tokenizer:
    def __init__(self, folder: str):
        with open(os.path.join(folder, VOCABULARY), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(VOCABULARY, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.leading, self.spaced = _Words(self.encoding, ""), _Words(self.encoding, " ")

    def ids(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        if SPECIAL in text:
            return SPECIAL_ID.join(map(self.ids, text.split(SPECIAL)))
        if _NEIGHBOURS.search(text):
            return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()
        first, *rest = text.split(" ")
        return self.leading[first] + b"".join(map(self.spaced.__getitem__, rest))


@cache
def tokenizer(folder: str | None = None) -> Tokenizer:
    """The tokenizer of a folder (by default ``TOKENIZER_DIR``), loaded once for each Python worker."""
    return Tokenizer(folder or os.environ["TOKENIZER_DIR"])
