"""Byte-level BPE from a file of ranked tokens: texts to ids with character offsets, and back.

The tokenizers library does the merging.  Its vocabularies write each byte as a
printable character, so the ranked byte strings are mapped to such characters,
and every split of a token into two known tokens becomes a merge, in rank order:
the lowest-ranked neighbours merge first, whichever way a token came about.
Decoding looks up each id's bytes and joins them; a character whose bytes lie in
several tokens comes together again, and bytes that form no character stay as
they are.

A null text encodes like an empty one, to no ids; repeated rows are encoded each
on its own; other columns are not read.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from ..sources.tables import read_table
from .tokens import SPLIT_PATTERN, WordCache, read_ranks, strings

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the others follow from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    other = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(other)) for b in range(256)]


def tokenizer_from_ranks(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Tokenizer:
    """A tokenizer that merges by rank within each match of ``pattern``."""
    name = dict(enumerate(byte_characters()))
    written = {token: "".join(map(name.__getitem__, token)) for token in ranks}
    merges = [
        (written[token[:i]], written[token[i:]])
        for token in sorted(ranks, key=ranks.__getitem__)
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    vocab = {written[token]: rank for token, rank in ranks.items()}
    encoder = Tokenizer(models.BPE(vocab=vocab, merges=merges, ignore_merges=True))
    encoder.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(pattern), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return encoder


@lru_cache(maxsize=2)
def _loaded(path: str) -> tuple[WordCache, list[bytes]]:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    ranks = read_ranks(path)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    encoder = tokenizer_from_ranks(ranks)

    def encode_new(pieces: list[str]) -> Iterator[tuple[str, bytes]]:
        found = encoder.encode_batch_fast(pieces, add_special_tokens=False)
        return ((piece, np.array(one.ids, "<u4").tobytes()) for piece, one in zip(pieces, found))

    return WordCache(encode_new), table


def decode_ids(ids: np.ndarray, table: list[bytes]) -> bytes:
    """The bytes that a sequence of ids stands for."""
    return b"".join(map(table.__getitem__, ids.tolist()))


def token_starts(ids: np.ndarray, text: bytes, table: list[bytes]) -> np.ndarray:
    """For each token, the character of the text in which its first byte lies."""
    sizes = np.fromiter((len(table[i]) for i in ids.tolist()), np.int64, len(ids))
    characters = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80) - 1
    return characters[np.cumsum(sizes) - sizes]


def encode_text(text: Column | str, ranks_path: str) -> Column:
    """``(ids, starts)``: the ids of a text and the character at which each token starts."""

    def encode(texts: pa.Array) -> pa.Array:
        cache, table = _loaded(ranks_path)
        bounds, all_ids, all_starts = [0], [], []
        for some in strings(texts):
            for one, raw in zip(some, cache.encode(some)):
                ids = np.frombuffer(raw, "<u4")
                all_ids.append(ids)
                all_starts.append(token_starts(ids, one.encode(), table) if len(ids) else np.zeros(0, np.int64))
                bounds.append(bounds[-1] + len(ids))
        lists = [
            pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate([[], *x]).astype(np.int32)))
            for x in (all_ids, all_starts)
        ]
        return pa.StructArray.from_arrays(lists, ["ids", "starts"])

    return F.arrow_udf(encode, "struct<ids: array<int>, starts: array<int>>")(text)


def decode_text(ids: Column | str, ranks_path: str) -> Column:
    """The bytes of a list of ids; null for a null list."""

    def decode(lists: pa.Array) -> pa.Array:
        table = _loaded(ranks_path)[1]
        return pa.array([None if x is None else b"".join(map(table.__getitem__, x)) for x in lists.to_pylist()], pa.binary())

    return F.arrow_udf(decode, "binary")(ids)


def round_trip(text: Column | str, ranks_path: str) -> Column:
    """Digests of a text's ids and of the bytes they decode to, without passing the ids on."""

    def digest(texts: pa.Array) -> pa.Array:
        cache, table = _loaded(ranks_path)
        counts, encoded, decoded = [], [], []
        for some in strings(texts):
            for raw in cache.encode(some):
                counts.append(len(raw) // 4)
                encoded.append(hashlib.sha256(raw).hexdigest())
                decoded.append(hashlib.sha256(decode_ids(np.frombuffer(raw, "<u4"), table)).hexdigest())
        columns = [pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "ids_sha256", "decoded_sha256"])

    return F.arrow_udf(digest, "struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")(text)


def round_trip_report(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document, encoded and decoded again."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", round_trip("text", path).alias("trip")).select("doc_id", "trip.*")
