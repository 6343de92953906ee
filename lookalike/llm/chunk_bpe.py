"""Byte-level BPE from a tokenizer file, with passages that documents share encoded once.

Texts are cut where their content says so: at places whose rolling hash is the
smallest for ``REACH`` bytes around.  A passage is thus cut alike in every document
that holds it, and a worker encodes such a chunk once and keeps its ids, in a store
of bounded size.  No row leaves its partition, so copies are never gathered.

A cut may fall into a word, whose tokens are then wrong on both sides of the join.
Tokens never reach over a place where white space follows another character, in
whatever context, so encodings agree exactly there.  Each join is encoded anew from
the last such place before it to the first one after it, over as many chunks as
it takes; the chunks' other ids stand.

A null text encodes like an empty one, to no ids.  Very long texts are worked on in
chunks, but a run without white space is encoded in one piece.  Repeated rows are
answered each on its own, an empty table gives an empty one, and other columns are
not read.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..sources.tables import read_table
from .arrow_text import BYTE_CODE, IS_SPACE, mix, powers, slices, text_bytes
from .byte_bpe import byte_characters
from .tokens import WordCache

TOKENIZER_FILE = "byte_bpe_50k.json"
ROLLING = 16  # bytes that the rolling hash covers
REACH = 256  # a cut has the smallest hash of so many bytes on either side
KEPT_BYTES = 24_000_000  # of chunks whose ids a worker keeps

WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))
MAY_END_SPACE = np.zeros(256, bool)
MAY_END_SPACE[[c.encode()[-1] for c in WHITE_SPACE]] = True


def _smallest_ahead(values: np.ndarray, reach: int) -> np.ndarray:
    """The smallest of each value and the ``reach - 1`` after it (``reach`` is a power of two)."""
    out = values.copy()
    for step in (1 << i for i in range(reach.bit_length() - 1)):
        out[:-step] = np.minimum(out[:-step], out[step:])
    return out


def content_cuts(data: np.ndarray, offsets: np.ndarray, reach: int = REACH) -> np.ndarray:
    """Positions at which the bytes before and after, of the same text, decide to cut; never within a character."""
    if len(data) <= 2 * reach:
        return np.zeros(0, np.int64)
    hashes, base = BYTE_CODE[data], powers(ROLLING)
    for size in (1 << i for i in range(ROLLING.bit_length() - 1)):
        hashes = hashes[:-size] * base[size] + hashes[size:]
    hashes = (mix(hashes) >> np.uint64(32)).astype(np.uint32)
    ahead = _smallest_ahead(hashes, reach)
    # Strictly smaller than all around, so that a text that repeats itself is not cut to shreds.
    at = np.arange(reach, len(hashes) - reach)
    at = at[(hashes[at] < ahead[at + 1]) & (hashes[at] < ahead[at - reach])] if len(at) else at
    at = at[(data[at] & 0xC0) != 0x80]
    text = np.searchsorted(offsets, at, "right")
    return at[(at - offsets[text - 1] >= reach) & (offsets[text] - at >= reach + ROLLING)]


def _safe_places(data: np.ndarray) -> np.ndarray:
    """Where white space follows another character: every encoding has a token start there."""
    return np.flatnonzero(IS_SPACE[data[1:]] & ~MAY_END_SPACE[data[:-1]]) + 1


class ChunkEncoder:
    """One tokenizer with what a worker has encoded by it so far."""

    def __init__(self, path: str, kept_bytes: int = KEPT_BYTES):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = Tokenizer.from_file(path)
        encoder.no_truncation()
        encoder.no_padding()
        of_character = {c: b for b, c in enumerate(byte_characters())}
        names = encoder.get_vocab(with_added_tokens=True)
        self.token_bytes = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            self.token_bytes[i] = bytes(map(of_character.__getitem__, name)) if all(c in of_character for c in name) else name.encode()
        self.sizes = np.array([len(b) for b in self.token_bytes])

        def encode_new(pieces: list[str]) -> Iterator[tuple[str, bytes]]:
            found = encoder.encode_batch_fast(pieces, add_special_tokens=False)
            return ((piece, pack(f"<{len(ids)}I", *ids)) for piece, ids in zip(pieces, (one.ids for one in found)))

        self.words = WordCache(encode_new)
        self.kept_bytes, self.held = kept_bytes, 0
        self.chunks: dict[bytes, tuple[bytes, int, int]] = {}
        self.n_encoded = 0

    def _learn(self, chunks: dict[bytes, tuple[int, int]]) -> dict[bytes, tuple[bytes, int, int]]:
        """Chunks (with their first and last safe place, 0 for none) to ids and where the sure ones start and end, in bytes."""
        out = {}
        for (chunk, (first, last)), ids in zip(chunks.items(), self.words.encode([c.decode() for c in chunks])):
            start = end = 0
            if first:
                ends = np.cumsum(self.sizes[np.frombuffer(ids, "<u4")])
                start, end = 4 * (np.searchsorted(ends, [first, last]) + 1)
            out[chunk] = ids, int(start), int(end)
        self.n_encoded += len(out)
        return out

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        raw, safe = data.tobytes(), _safe_places(data)
        cuts = content_cuts(data, offsets)
        bounds = np.unique(np.concatenate([cuts, offsets]))
        low, high = np.searchsorted(safe, bounds[:-1], "right"), np.searchsorted(safe, bounds[1:], "left")
        some = low < high
        first, last = np.zeros(len(low), np.int64), np.zeros(len(low), np.int64)
        first[some], last[some] = safe[low[some]], safe[high[some] - 1]
        chunks = [raw[a:b] for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
        inner = zip((first - bounds[:-1]).tolist(), (last - bounds[:-1]).tolist())
        new = {c: places if has else (0, 0) for c, places, has in zip(chunks, inner, some.tolist()) if c not in self.chunks}
        if self.held > self.kept_bytes:
            new = dict(zip(chunks, zip(*(np.where(some, x - bounds[:-1], 0).tolist() for x in (first, last)))))
            self.chunks, self.held = {}, 0
        self.chunks.update(self._learn(new))
        self.held += sum(map(len, new))
        return self._join(raw, offsets, bounds, chunks, first.tolist(), last.tolist())

    def _join(self, raw: bytes, offsets: np.ndarray, bounds: np.ndarray, chunks: list[bytes], first: list[int], last: list[int]) -> list[bytes]:
        """Each text's ids from those of its chunks, with the joins encoded anew."""
        of_text = np.searchsorted(bounds, offsets).tolist()
        parts: list[bytes | int] = []  # ids, or the number of a join
        joins: list[str] = []
        ends = []
        for a, b in zip(of_text, of_text[1:]):
            open_since = None  # where the join begins that the chunks so far have not closed
            for i in range(a, b):
                ids, start, end = self.chunks[chunks[i]]
                if i == a:
                    start = 0
                elif end:
                    parts.append(len(joins))
                    joins.append(raw[open_since : first[i]].decode())
                if i == b - 1:
                    if i == a or end:
                        parts.append(ids[start:])
                    else:
                        parts.append(len(joins))
                        joins.append(raw[open_since : int(bounds[b])].decode())
                elif end:
                    parts.append(ids[start:end])
                    open_since = last[i]
                elif i == a:
                    open_since = int(bounds[a])
            ends.append(len(parts))
        again = self.words.encode(joins)
        whole = [p if isinstance(p, bytes) else again[p] for p in parts]
        return [b"".join(whole[a:b]) for a, b in zip([0, *ends], ends)]


@lru_cache(maxsize=2)
def _encoder(path: str) -> ChunkEncoder:
    return ChunkEncoder(path)


def _encoded(texts: pa.Array, encoder: ChunkEncoder) -> Iterator[bytes]:
    for _, _, data, offsets in slices(*text_bytes(texts)):
        yield from encoder.encode(data, offsets)


def encode_text(text: Column | str, tokenizer_path: str) -> Column:
    """The ids of a text."""

    def encode(texts: pa.Array) -> pa.Array:
        ids = [np.frombuffer(one, "<u4").astype(np.int32) for one in _encoded(texts, _encoder(tokenizer_path))]
        bounds = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))

    return F.arrow_udf(encode, "array<int>")(text)


def decode_text(ids: Column | str, tokenizer_path: str) -> Column:
    """The text of a list of ids; null for a null list.  Bytes that form no character become U+FFFD."""

    def decode(lists: pa.Array) -> pa.Array:
        table = _encoder(tokenizer_path).token_bytes
        return pa.array(
            [None if x is None else b"".join(map(table.__getitem__, x)).decode("utf-8", "replace") for x in lists.to_pylist()], pa.string()
        )

    return F.arrow_udf(decode, "string")(ids)


def round_trip(text: Column | str, tokenizer_path: str) -> Column:
    """Digests of a text's ids and of the text they decode to, without passing the ids on."""

    def digest(texts: pa.Array) -> pa.Array:
        encoder = _encoder(tokenizer_path)
        decimal = [str(i).encode() for i in range(len(encoder.token_bytes))]
        rows = []
        for raw in _encoded(texts, encoder):
            ids = np.frombuffer(raw, "<u4").tolist()
            back = b"".join(map(encoder.token_bytes.__getitem__, ids)).decode("utf-8", "replace").encode()
            written = b",".join(map(decimal.__getitem__, ids))
            rows.append((len(ids), hashlib.sha256(written).hexdigest(), hashlib.sha256(back).hexdigest()))
        columns = list(zip(*rows)) or [[], [], []]
        types = [pa.int64(), pa.string(), pa.string()]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["n_tokens", "ids_sha256", "decoded_sha256"])

    return F.arrow_udf(digest, "struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")(text)


def chunked_report(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document, encoded by chunks and decoded again."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", round_trip("text", path).alias("trip")).select("doc_id", "trip.*")
