"""Byte-level BPE over the texts of Arrow batches, shared by the operators that need ids.

:class:`WordCache` shows an encoder each new word once, not each text.  White space before a word belongs to it, so a text cut before each run of white
space encodes piece by piece to the same ids.  Corpora repeat their words;
each worker keeps the ids of words it has seen, in a cache of bounded size.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import tiktoken

from .arrow_text import slices, text_bytes

CACHED_WORDS = 600_000
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Unicode's White_Space characters; Python's own class has four control characters more.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
_INNER_SPACE = re.compile(f"(?:[{SPACE}]|^) (?:[{SPACE}]|$)")


class WordCache:
    """Encodes texts; remembers each piece's ids as little-endian unsigned 32-bit bytes."""

    def __init__(self, encode_new: Callable[[list[str]], Iterable[tuple[str, bytes]]], limit: int = CACHED_WORDS):
        self.encode_new, self.limit = encode_new, limit
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text."""
        cut = []
        for text in texts:
            if _INNER_SPACE.search(text):
                cut.append(_PIECE.findall(text))
            else:  # a single space starts a piece, and splitting is much faster than matching
                first, *rest = text.split(" ")
                cut.append([first, *map("".join, zip(repeat(" "), rest))])
        every = set().union(*cut)
        new = list(every.difference(self.known))
        if len(self.known) + len(new) > self.limit:
            self.known.clear()
            new = list(every)
        self.known.update(self.encode_new(new))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]


def strings(texts: pa.Array) -> Iterator[list[str]]:
    """The texts of a batch (null as empty) in lists of bounded size."""
    for _, _, data, offsets in slices(*text_bytes(texts)):
        raw, bounds = data.tobytes(), offsets.tolist()
        yield [raw[a:b].decode() for a, b in zip(bounds, bounds[1:])]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 and a number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def ranked_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a file of ranked tokens, without special tokens."""
    return tiktoken.Encoding("ranked", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
