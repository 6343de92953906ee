"""Exact removal of long byte strings that occur more than once in a corpus.

Every byte covered by a string of ``LENGTH`` bytes that also starts elsewhere goes,
in the same document or another.  This is what a suffix array built by prefix
doubling finds: positions ranked by a prefix, ranked again by a prefix twice as
long, until a position is unique or the prefix is past the threshold.  Ranking
every byte of a corpus is what makes that costly, so here one position stands for
many.  Among ``WINDOW`` successive starts, the place of the smallest hash of the
bytes there depends on the content alone, so equal strings have the same anchor
at the same distance.  A range of starts with one anchor is ranked twice:

* by the bytes that all strings of such a range share; if no other range has
  them, none of its strings occurs again;
* by about twice as many bytes, which hold all of its strings; if another range
  has those too, each of its strings occurs again.

Few ranges are left in doubt, at the edges of repeats.  Their strings, and those
of one range for each content they may meet, are then compared one by one.
Strings are named by 64-bit hashes.

A null or empty text has no bytes and nothing to remove.  Repeated rows are copies
of each other: all they hold goes once it is ``LENGTH`` bytes long.  Only ``doc_id``
and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table
from .arrow_text import BYTE_CODE, mix, powers, slices, text_bytes

LENGTH = 400
WINDOW = 128
GRAM = 8

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
RANGE = "shared long, whole long, n int, key long, size int, first int, last int"


class Substrings:
    """Hashes of any substrings of one byte array, from sums over its prefixes."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODE[data] * powers(len(data)), out=self.sums[1:])
        self.shift = powers(len(data) + 1, _INVERSE)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.shift[starts])


def anchors(strings: Substrings, n: int, window: int = WINDOW) -> np.ndarray:
    """For each start, the first place of the smallest hash among the next ``window`` places."""
    grams = strings.hashes(np.arange(n - GRAM + 1), np.arange(GRAM, n + 1))
    least = (grams & ~np.uint64(0xFFFFFFFF)) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while width < window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _distinct(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
    """A batch (key, size, ...) with one row for each text, and how often each occurs."""
    keys = batch.column(0).to_numpy() ^ (batch.column(1).to_numpy().astype(np.int64) << 40)
    _, where, n = np.unique(keys, return_index=True, return_counts=True)
    return batch.take(pa.array(where)), n


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ranges of starts with one anchor; sure repeats within a batch are marked by n = 0."""
    for batch in batches:
        batch, copies = _distinct(batch)
        keys, sizes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        parts = []
        for begin, _, data, offsets in slices(*text_bytes(batch.column(2))):
            if len(data) < LENGTH:
                continue
            strings = Substrings(data)
            anchor = anchors(strings, len(data))
            text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
            starts = np.flatnonzero(np.arange(len(anchor)) + LENGTH <= offsets[text + 1])
            if not len(starts):
                continue
            at, of = anchor[starts], text[starts]
            new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (of[1:] != of[:-1])]))
            first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
            at, of = at[new], of[new]
            shared = strings.hashes(at, at + LENGTH - WINDOW + 1)
            low, high = at - WINDOW + 1, at + LENGTH
            inside = (low >= offsets[of]) & (high <= offsets[of + 1])
            own = mix(keys[begin + of].view(np.uint64) + (first - offsets[of]).astype(np.uint64) * _BASE)
            whole = np.where(inside, strings.hashes(np.maximum(low, 0), np.minimum(high, len(data))), own)
            parts.append((shared, whole, begin + of, first - offsets[of], last - offsets[of], own))
        if not parts:
            continue
        shared, whole, of, first, last, own = map(np.concatenate, zip(*parts))
        order = np.argsort(whole, kind="stable")
        heads = np.flatnonzero(np.concatenate([[True], whole[order][1:] != whole[order][:-1]]))
        n = np.zeros(len(whole), np.int64)  # one row speaks for all in the batch with the same content
        n[order[heads]] = np.add.reduceat(copies[of][order], heads)
        columns = [np.where(n > 0, shared, mix(own)).view(np.int64), whole.view(np.int64), n.astype(np.int32)]
        columns += [keys[of], sizes[of], first.astype(np.int32), last.astype(np.int32)]
        names = ["shared", "whole", "n", "key", "size", "first", "last"]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every string of the ranges in doubt, by its hash."""
    for batch in batches:
        batch, _ = _distinct(batch)
        keys, sizes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        doubts = batch.column(4)
        for begin, end, data, offsets in slices(*text_bytes(batch.column(3))):
            some = doubts.slice(begin, end - begin)
            spans = some.flatten().to_numpy()
            of = np.repeat(np.arange(end - begin), some.value_lengths().to_numpy())
            first, last = spans >> 32, spans & 0xFFFFFFFF
            n = last - first + 1
            start = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n - first, n)
            of = np.repeat(of, n)
            found = Substrings(data).hashes(offsets[of] + start, offsets[of] + start + LENGTH)
            columns = [found.view(np.int64), keys[begin + of], sizes[begin + of], start.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["string", "key", "size", "start"])


def merge_starts(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the maximal runs of bytes covered by strings at the packed start ranges."""
    spans = np.sort(spans)
    begin, end = spans >> 32, np.maximum.accumulate((spans & 0xFFFFFFFF) + LENGTH) if len(spans) else spans
    new = np.flatnonzero(np.concatenate([[True], begin[1:] > end[:-1]])) if len(spans) else spans
    return begin[new], end[np.append(new[1:], len(spans)) - 1] if len(spans) else end


def _cut(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    kept, removed, runs = [], [], []
    data, offsets = text_bytes(texts)
    held = repeats.fill_null([]) if repeats.null_count else repeats
    spans, bounds = held.flatten().to_numpy(), np.concatenate([[0], np.cumsum(held.value_lengths().to_numpy())])
    for i in range(len(texts)):
        raw = data[offsets[i] : offsets[i + 1]]
        begin, end = merge_starts(spans[bounds[i] : bounds[i + 1]])
        edges = [0, *np.column_stack([begin, end]).ravel().tolist(), len(raw)]
        kept.append(b"".join(raw[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])))
        removed.append(int((end - begin).sum()))
        runs.append(len(begin))
    columns = [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())]
    return pa.StructArray.from_arrays(columns, ["kept", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: each document without its repeated strings."""
    texts = docs.select(
        F.xxhash64("text").alias("key"), F.coalesce(F.octet_length("text"), F.lit(0)).alias("size"), "doc_id", "text"
    )
    by_shared = Window.partitionBy("shared")
    by_whole = Window.partitionBy("shared", "whole")
    ranked = (
        texts.where(F.col("size") >= LENGTH)
        .select("key", "size", "text")
        .mapInArrow(_ranges, RANGE)
        .withColumn("same", F.sum("n").over(by_whole))
        .withColumn("nth", F.row_number().over(by_whole.orderBy("key", "first")))
        .withColumn("alike", F.sum("n").over(by_shared))
        .withColumn("fewest", F.min("same").over(by_shared))
    )
    sure = (F.col("n") == 0) | (F.col("same") > 1)
    doubt = (F.col("n") > 0) & (F.col("alike") > 1) & (F.col("fewest") == 1) & (F.col("nth") == 1)
    starts = F.shiftleft(F.col("first").cast("long"), 32) + F.col("last")
    found = materialize(
        ranked.where(sure | doubt).select("key", "size", starts.alias("starts"), sure.alias("sure"), doubt.alias("doubt"))
    )
    lists = found.where("doubt").groupBy("key", "size").agg(F.collect_set("starts").alias("starts"))
    same_string = Window.partitionBy("string")
    place = F.xxhash64("key", "size", "start")  # copies of a text are one place
    again = (
        texts.join(lists, ["key", "size"])
        .mapInArrow(_strings, "string long, key long, size int, start int")
        .withColumn("place", place)
        .withColumn("low", F.min("place").over(same_string))
        .withColumn("high", F.max("place").over(same_string))
        .where(F.col("low") != F.col("high"))
        .select("key", "size", (F.shiftleft(F.col("start").cast("long"), 32) + F.col("start")).alias("starts"))
    )
    repeats = (
        found.where("sure").select("key", "size", "starts").unionByName(again)
        .groupBy("key", "size")
        .agg(F.collect_set("starts").alias("starts"))
    )
    cut = F.arrow_udf(_cut, "struct<kept: binary, n_removed: bigint, n_spans: bigint>")("text", "starts")
    return (
        texts.join(repeats, ["key", "size"], "left")
        .select("doc_id", F.col("size").cast("long").alias("n_bytes"), cut.alias("cut"))
        .select("doc_id", "n_bytes", "cut.n_removed", "cut.n_spans", "cut.kept")
    )


def repeat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats, and a digest of what is left."""
    cut = remove_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
