"""Packing tokenized documents into sequences of fixed length with little waste.

How pieces fit depends on their lengths alone, and there are at most as many
lengths as a sequence has tokens.  So the plan is made on counts by length.
First come combinations that fill a sequence exactly: a piece and its single
complement, then pairs and triples whose lengths add up to the gap, each taken as
often as the counts allow.  What is left goes by best fit, longest first, into
the fullest sequence with room.  The plan is a short list of runs ("pieces 10 to
90 of length 300 go to sequences 5 to 85 at offset 724"); every piece finds its
place by its number among the pieces of its length.

A null or empty text is a document of one end token.  Repeated rows are
documents of their own and are all packed; texts may be of any length.  An empty table gives an empty result.
Other columns ride along where :func:`pack_pieces` is called with them.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from ..session import materialize
from ..sources.tables import read_table
from .byte_bpe import tokenizer_from_ranks
from .tokens import SPACE, ranked_encoding, read_ranks, strings

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
RANKS_FILE = "byte_bpe_50k.tiktoken"
LONG_SPACE = 100_000
MUCH_SPACE = re.compile(f"[{SPACE}]{{{LONG_SPACE}}}")

Run = tuple[int, int, int, int, int]  # length, first piece number, pieces, first sequence, offset


def cut_lengths(n_tokens: int, size: int) -> list[int]:
    """Piece lengths of a document: full sequences, after a first piece with the rest."""
    rest = n_tokens % size
    return ([rest] if rest else []) + [size] * (n_tokens // size)


def _fill(gap: int, counts: np.ndarray) -> tuple[int, ...]:
    """Lengths that fill the gap exactly: one if there is one, else a pair, else a triple.

    Larger parts are preferred; small pieces stay for gaps that only they fit.
    """
    if counts[gap]:
        return (gap,)
    big = np.arange((gap + 1) // 2, gap)
    fits = (counts[big] > 0) & (counts[gap - big] > (big == gap - big))
    if fits.any():
        a = int(big[fits][-1])
        return (a, gap - a)
    there = np.flatnonzero(counts[:gap])
    for a in there[::-1].tolist():
        rest = gap - a
        b = np.arange((rest + 1) // 2, min(a, rest - 1) + 1)
        c = rest - b
        need_b = 1 + (b == a) + (b == c)
        need_c = 1 + (b == c)
        fits = (counts[b] >= need_b) & (counts[c] >= need_c)
        if fits.any():
            b1 = int(b[fits][-1])
            return (a, b1, rest - b1)
        if 3 * a < gap:
            break
    return ()


def plan_runs(counts_by_length: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[Run]:
    """Where the pieces of each length go; bounded by the number of lengths, not of pieces."""
    counts = np.zeros(size + 1, np.int64)
    for length, n in counts_by_length.items():
        counts[length] = n
    used = np.zeros(size + 1, np.int64)
    runs: list[Run] = []
    sequences = 0

    def place(lengths: tuple[int, ...], times: int, sequence: int, offset: int) -> None:
        for length in lengths:
            runs.append((length, int(used[length]), times, sequence, offset))
            used[length] += times
            counts[length] -= times
            offset += length

    left: dict[int, int] = {}
    for length in range(size, 0, -1):
        while counts[length]:
            if length == size:
                filled: tuple[int, ...] = (size,)
            else:
                counts[length] -= 1  # the piece itself can't be its own complement
                more = _fill(size - length, counts)
                counts[length] += 1
                if not more:
                    left[length] = int(counts[length])
                    break
                filled = (length, *more)
            each = {part: filled.count(part) for part in filled}
            times = min(int(counts[part]) // n for part, n in each.items())
            place(filled, times, sequences, 0)
            sequences += times
    # Best fit: groups of equal open sequences by the room they have.
    rooms: dict[int, list[tuple[int, int]]] = {}
    for length in range(size, 0, -1):
        while counts[length]:
            room = next((r for r in range(length, size) if rooms.get(r)), None)
            if room is None:  # new sequences, each with as many of these pieces as it holds
                fit = min(size // length, int(counts[length]))
                times = int(counts[length]) // fit
                place((length,) * fit, times, sequences, 0)
                rooms.setdefault(size - fit * length, []).append((sequences, times))
                sequences += times
                continue
            first, open_now = rooms[room].pop()
            times = min(open_now, int(counts[length]))
            place((length,), times, first, size - room)
            rooms.setdefault(room - length, []).append((first, times))
            if open_now > times:
                rooms[room].append((first + times, open_now - times))
    return runs


@lru_cache(maxsize=2)
def _patient_tokenizer(ranks_path: str) -> Tokenizer:
    return tokenizer_from_ranks(read_ranks(ranks_path))


def encode_ids(text: str, ranks_path: str) -> list[int]:
    """The ids of a text; one with very long white space goes to the tokenizers library, as tiktoken breaks off there."""
    if len(text) >= LONG_SPACE and MUCH_SPACE.search(text):
        return _patient_tokenizer(ranks_path).encode(text, add_special_tokens=False).ids
    return ranked_encoding(ranks_path).encode_ordinary(text)


def token_pieces(
    docs: DataFrame, ranks_path: str, size: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN, with_ids: bool = True
) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32`` and its ids as bytes.

    Ids are little-endian unsigned 32-bit numbers.  Leave them out when only the
    places matter; the checksum tells which ids a piece holds.
    """
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("piece", T.IntegerType()),
            *[T.StructField(name, T.LongType()) for name in ("start", "length", "ids_crc32")],
            *([T.StructField("ids", T.BinaryType())] if with_ids else []),
        ]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for some in strings(batch.column(1)):
                owner, rows = [], []
                for i, text in enumerate(some):
                    ids = np.array([*encode_ids(text, ranks_path), end_token], "<u4")
                    start = 0
                    for piece, length in enumerate(cut_lengths(len(ids), size)):
                        raw = ids[start : start + length].tobytes()
                        owner.append(done + i)
                        rows.append((piece, start, length, zlib.crc32(raw), raw))
                        start += length
                done += len(some)
                piece, start, length, crc, raw = zip(*rows)
                columns = [batch.column(0).take(pa.array(owner, pa.int64())), pa.array(piece, pa.int32())]
                columns += [pa.array(x, pa.int64()) for x in (start, length, crc)]
                columns += [pa.array(raw, pa.binary())] if with_ids else []
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``; needs a column ``length`` of 1 to ``size``."""
    columns = pieces.columns
    stored = materialize(
        pieces.select(
            F.struct(*columns).alias("row"),
            F.col("length").alias("length"),
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("place"),
        )
    )
    # At most `size` lengths in each part of the table; the totals are at most `size` rows.
    by_part = stored.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    totals = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = sorted(plan_runs(totals, size))
    first_of = np.array([r[0] * (1 << 48) + r[1] for r in runs], np.int64)
    target = np.array([(r[1], r[3], r[4]) for r in runs], np.int64).reshape(-1, 3)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    numbered = stored.withColumn(
        "nth", F.row_number().over(Window.partitionBy("part", "length").orderBy("place"))
    ).join(by_part.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n"), ["part", "length"])

    def find(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        length, number = lengths.to_numpy(zero_copy_only=False), numbers.to_numpy(zero_copy_only=False)
        run = target[np.searchsorted(first_of, length * (1 << 48) + number, "right") - 1]
        places = [pa.array(run[:, 1] + number - run[:, 0]), pa.array(run[:, 2])]
        return pa.StructArray.from_arrays(places, ["sequence_id", "offset"])

    found = F.arrow_udf(find, "struct<sequence_id: bigint, offset: bigint>")(
        F.col("length").cast("long"), F.col("before") + F.col("nth") - 1
    )
    return numbered.select("row.*", found.alias("found")).select(*columns, "found.*")


def packing_report(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document with its checksum and its place in a sequence."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return pack_pieces(token_pieces(read_table(spark, tables_dir, "documents"), path, with_ids=False))
