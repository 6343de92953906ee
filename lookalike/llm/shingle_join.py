"""Near-duplicate documents: an exact Jaccard join on word shingles, kept as components.

Two documents link when their sets of shingles are alike enough; what is returned
is the component each one belongs to.  A prefix index finds the pairs to compare.
Shingles are put in one order for all documents, those of frequent classes last.
With at most ``d`` shingles outside their intersection, two linked documents share

* a rare shingle within the first ``d + 1`` of each, which is indexed alone, or
* only frequent ones, and then two successive shingles within the first ``2d + 2``;
  frequent shingles are therefore indexed in such pairs.

Copies are collapsed first.  Members of an index entry are then compared with one
of them, the same for most entries of a group, which connects a group of any size
with one comparison each.  Only pairs of an entry that are still in different
components are compared after that, so no group is expanded into all its pairs.
Two sets differ at least by what the numbers of their shingles in each bucket differ.
A few buckets rule out most pairs inside the join, many buckets most of the others
before any text is fetched.

A null or blank text has no shingles and no links.  Rows with equal texts link;
rows without an id keep their row and take their component's smallest id.  Only
``doc_id`` and ``text`` are read; other columns pass through :func:`keep_one_of_each`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import materialize
from ..sources.tables import read_table
from .arrow_text import counts_between, mix, slices, span_hashes, text_bytes, window_hashes, word_bounds

WORDS = 5
PERCENT = 80
CLASS_BITS = 20
FREQUENT_SHARE = 2000  # a shingle is frequent when more than one in so many documents has it
FEWEST_FREQUENT = 20
BUCKETS = 512  # a multiple of FEW_BUCKETS
FEW_BUCKETS = 32
COUNTED_TOGETHER = 2_000_000
ROUNDS = 2

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(shingles, counts)``: the sorted distinct shingles of each text, end to end.

    A text of fewer than ``size`` words, but at least one, has one shingle: all of them.
    """
    data = LOWER[data]
    starts, ends = word_bounds(data, offsets)
    words, n_words = span_hashes(data, starts, ends), counts_between(starts, offsets)
    text = np.repeat(np.arange(len(n_words)), n_words)
    windows = window_hashes(words, size)
    inside = np.flatnonzero(text[: len(windows)] == text[size - 1 :][: len(windows)])
    owner, values = text[inside], windows[inside]
    short = np.flatnonzero((n_words > 0) & (n_words < size))
    if len(short):
        first = np.searchsorted(starts, offsets[short])
        whole = np.zeros(len(short), np.uint64)
        for i in range(size - 1):
            more = i < n_words[short]
            whole[more] = mix(whole[more] + words[np.minimum(first + i, len(words) - 1)][more])
        owner, values = np.concatenate([owner, short]), np.concatenate([values, whole])
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.bincount(owner[new], minlength=len(n_words))


def _sets(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (shingle_sets(data, offsets, size) for _, _, data, offsets in slices(*text_bytes(texts)))


def _sum_by_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    out = np.zeros(len(counts), np.uint64)
    full = counts > 0
    if full.any():
        out[full] = np.add.reduceat(values, (np.cumsum(counts) - counts)[full])
    return out


def most_different(n: np.ndarray, percent: int) -> np.ndarray:
    """How many elements two linked sets can differ in, if one has ``n``."""
    return ((100 - percent) * n) // percent


def _set_ids(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A hash that equal sets share."""
    return mix(_sum_by_text(mix(shingles), counts) + counts.astype(np.uint64)).view(np.int64)


def describe_sets(text: Column | str, size: int) -> Column:
    """``(set_id, n, few, coarse)``: a hash that equal sets share, the size of the set, and how many of
    its shingles fall into each of a few and of many buckets, modulo 256."""

    def describe(texts: pa.Array) -> pa.Array:
        ids, sizes, few, coarse = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [], []
        for shingles, counts in _sets(texts, size):
            ids.append(_set_ids(shingles, counts))
            sizes.append(counts)
            cell = np.repeat(np.arange(len(counts)), counts) * BUCKETS + (shingles % np.uint64(BUCKETS)).astype(np.int64)
            table = np.bincount(cell, minlength=len(counts) * BUCKETS).reshape(-1, BUCKETS)
            coarse += [r.tobytes() for r in table.astype(np.uint8)]
            few += [r.tobytes() for r in table.reshape(len(counts), -1, FEW_BUCKETS).sum(1).astype(np.uint8)]
        columns = [pa.array(np.concatenate(ids)), pa.array(np.concatenate(sizes)), pa.array(few, pa.binary()), pa.array(coarse, pa.binary())]
        return pa.StructArray.from_arrays(columns, ["set_id", "n", "few", "coarse"])

    return F.arrow_udf(describe, "struct<set_id: bigint, n: bigint, few: binary, coarse: binary>")(text)


def _one_of_each(batch: pa.RecordBatch) -> pa.RecordBatch:
    """One row for each value of the first column."""
    return batch.take(pa.array(np.unique(batch.column(0).to_numpy(), return_index=True)[1]))


def frequent_classes(docs: DataFrame, n_docs: int, size: int) -> np.ndarray:
    """Which of ``2 ** CLASS_BITS`` classes of shingles hold a frequent one."""

    def repeated(values: list[np.ndarray]) -> pa.RecordBatch:
        shingles, n = np.unique(np.concatenate(values), return_counts=True)
        shingles, n = shingles[n > 1], n[n > 1]  # what is rare everywhere matters little to the order
        return pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), pa.array(n)], ["s", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, held = [], 0
            for shingles, _ in _sets(batch.column(0), size):
                values.append(shingles)
                held += len(shingles)
                if held >= COUNTED_TOGETHER:
                    yield repeated(values)
                    values, held = [], 0
            if values:
                yield repeated(values)

    held = docs.select("text").mapInArrow(count, "s long, n long").groupBy("s").agg(F.sum("n").alias("n"))
    least = max(FEWEST_FREQUENT, n_docs // FREQUENT_SHARE)
    kinds = held.where(F.col("n") >= least).select(F.shiftrightunsigned("s", 64 - CLASS_BITS).alias("kind")).distinct()
    frequent = np.zeros(1 << CLASS_BITS, bool)
    frequent[[r["kind"] for r in kinds.collect()]] = True  # at most one row for each class
    return frequent


def index_entries(docs: DataFrame, frequent: np.ndarray, size: int, percent: int) -> DataFrame:
    """``entry, set_id, n``: what each set is found by."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_one_of_each, batches):
            for shingles, counts in _sets(batch.column(1), size):
                ids, owner = _set_ids(shingles, counts), np.repeat(np.arange(len(counts)), counts)
                often = frequent[(shingles >> np.uint64(64 - CLASS_BITS)).astype(np.int64)]
                order = np.lexsort((shingles, often, owner))
                shingles, often = shingles[order], often[order]
                place = np.arange(len(shingles)) - np.repeat(np.cumsum(counts) - counts, counts)
                differ = most_different(counts, percent)[owner]
                alone = ~often & (place <= (100 - percent) * counts[owner] // 100)
                paired = np.zeros(len(shingles), bool)
                paired[:-1] = often[:-1] & (owner[1:] == owner[:-1]) & (place[1:] < 2 * differ[1:] + 2)
                paired[differ == 0] = False  # such a set links with its equals only, and they are one set here
                first = np.flatnonzero(paired)
                entry = np.concatenate([shingles[alone], mix(mix(shingles[first]) + shingles[first + 1])])
                of = np.concatenate([owner[alone], owner[first]])
                columns = [entry.view(np.int64), ids[of], counts[of].astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["entry", "set_id", "n"])

    return docs.select(F.xxhash64("text"), "text").mapInArrow(entries, "entry long, set_id long, n int")


def may_link(x: np.ndarray, y: np.ndarray, both: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets can link, by their counts modulo 256 (one row each) and the sum of their sizes."""
    apart = np.abs((x - y).view(np.int8).astype(np.int16)).sum(1, dtype=np.int64)
    return (100 + percent) * apart <= (100 - percent) * both


def _possible(percent: int):
    def possible(a: pa.Array, b: pa.Array, both: pa.Array) -> pa.Array:
        out, sizes = [np.zeros(0, bool)], both.to_numpy(zero_copy_only=False)
        for i in range(0, len(a), 2048):
            x, y = (np.frombuffer(b"".join(c.slice(i, 2048).to_pylist()), np.uint8) for c in (a, b))
            rows = len(sizes[i : i + 2048])
            out.append(may_link(x.reshape(rows, -1), y.reshape(rows, -1), sizes[i : i + 2048], percent))
        return pa.array(np.concatenate(out))

    return F.arrow_udf(possible, "boolean")


def _linked(size: int, percent: int):
    def linked(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for i in range(0, len(a), 256):
            x, y = ([s for s in _sets(c.slice(i, 256), size)] for c in (a, b))
            (xs, xn), (ys, yn) = ((np.concatenate(p) for p in zip(*s)) for s in (x, y))
            owner = np.concatenate([np.repeat(np.arange(len(n)), n) for n in (xn, yn)])
            both = np.concatenate([xs, ys])
            order = np.lexsort((both, owner))
            both, owner = both[order], owner[order]
            same = owner[1:][(both[1:] == both[:-1]) & (owner[1:] == owner[:-1])]
            shared = np.bincount(same, minlength=len(xn))
            out.append(100 * shared >= percent * (xn + yn - shared))
        return pa.array(np.concatenate(out) if out else [], pa.bool_())

    return F.arrow_udf(linked, "boolean")


def _promising(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` of set ids whose sets may link by their counts in all buckets."""
    for side in ("a", "b"):
        counts = sets.select(F.col("set_id").alias(side), F.col("n").alias(f"n_{side}"), F.col("coarse").alias(f"coarse_{side}"))
        pairs = pairs.join(counts, side)
    return materialize(pairs.where(_possible(percent)("coarse_a", "coarse_b", F.col("n_a") + F.col("n_b"))).select("a", "b"))


def _texts(pairs: DataFrame, docs: DataFrame, sets: DataFrame) -> DataFrame:
    """``set_id, text`` of the sets in ``pairs``."""
    ends = pairs.select(F.col("a").alias("set_id")).unionByName(pairs.select(F.col("b").alias("set_id"))).distinct()
    ends = sets.select("set_id", "key").join(ends, "set_id", "left_semi")
    # A bitmap of fixed size keeps most texts that nobody asks for out of the shuffle.
    bits = ends.select((F.pmod("key", F.lit(1 << 22)) + 1).alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
    maps = {r["bucket"]: r["bits"] for r in bits.agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect()}
    wanted = np.zeros(1 << 22, bool)
    for bucket, found in maps.items():
        held = np.flatnonzero(np.unpackbits(np.frombuffer(bytes(found), np.uint8), bitorder="little"))
        wanted[(bucket - 1) * (1 << 15) + held] = True

    def asked(ids: pa.Array) -> pa.Array:
        return pa.array(wanted[ids.to_numpy(zero_copy_only=False) % (1 << 22)])

    needed = (
        docs.select(F.xxhash64("text").alias("key"), "text")
        .where(F.arrow_udf(asked, "boolean")("key"))
        .join(ends, "key")
        .groupBy("set_id")
        .agg(F.min("text").alias("text"))
    )
    return materialize(needed)


def _linking(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose sets link, compared shingle by shingle."""
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("set_id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return materialize(pairs.where(_linked(size, percent)("text_a", "text_b")).select("a", "b"))


def _join_groups(pairs: DataFrame, texts: DataFrame, links: DataFrame, size: int, percent: int) -> DataFrame:
    """``links`` and enough links among ``pairs`` to connect all sets that they connect.

    In large groups of near-copies most pairs link.  Each set is therefore compared with
    its first partner only, and pairs which that has brought into one component are dropped,
    before the rest is compared in full.
    """
    for _ in range(ROUNDS):
        first = materialize(pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b"))
        links = links.unionByName(_linking(first, texts, size, percent))
        joined = connected_components(links, "a", "b")
        left = pairs.join(first, ["a", "b"], "left_anti")
        for side in ("a", "b"):
            left = left.join(joined.select(F.col("node").alias(side), F.col("component").alias(f"of_{side}")), side, "left")
        together = F.coalesce(F.col("of_a") == F.col("of_b"), F.lit(False))
        pairs = materialize(left.where(~together).select("a", "b"))
    return links.unionByName(_linking(pairs, texts, size, percent))


def group_sets(docs: DataFrame, size: int = WORDS, percent: int = PERCENT) -> tuple[DataFrame, DataFrame]:
    """``(doc_id, set_id, n_shingles)`` of every row, and each set's ``(set_id, group_id, component_id)``."""
    described = docs.select("doc_id", F.xxhash64("text").alias("key"), describe_sets("text", size).alias("d"))
    members = materialize(described.select("doc_id", "key", "d.set_id", F.col("d.n").alias("n_shingles"), "d.few", "d.coarse"))
    frequent = frequent_classes(docs, members.count(), size)
    by_entry = Window.partitionBy("entry")
    entries = materialize(
        index_entries(docs, frequent, size, percent)
        .withColumn("head", F.min("set_id").over(by_entry))
        .withColumn("tail", F.max("set_id").over(by_entry))
        .where(F.col("head") != F.col("tail"))
        .drop("tail")
    )
    found = entries.select("set_id").distinct()
    sets = materialize(  # a set's text is that of one of its members
        members.join(found, "set_id", "left_semi")
        .groupBy("set_id")
        .agg(F.min("key").alias("key"), F.first("n_shingles").alias("n"), F.first("few").alias("few"), F.first("coarse").alias("coarse"))
    )
    heads = (
        entries.where(F.col("set_id") != F.col("head"))
        .groupBy("set_id", "head")
        .agg(F.count(F.lit(1)).alias("shared"))
        .groupBy("set_id")
        .agg(F.max_by("head", F.struct("shared", "head")).alias("b"))
    )
    heads = _promising(heads.withColumnRenamed("set_id", "a"), sets, percent)
    links = _linking(heads, _texts(heads, docs, sets), size, percent)
    joined = connected_components(links, "a", "b").select(F.col("node").alias("set_id"), "component")
    placed = materialize(
        entries.join(sets.select("set_id", "few").join(joined, "set_id", "left"), "set_id")
        .withColumn("component", F.coalesce("component", "set_id"))
        .withColumn("main", F.min_by("component", "set_id").over(by_entry))
    )
    x, y = placed.where(F.col("component") != F.col("main")).alias("x"), placed.alias("y")
    apart = (
        x.join(y, F.col("x.entry") == F.col("y.entry"))
        .where(F.col("x.component") != F.col("y.component"))
        .where((F.col("y.component") == F.col("y.main")) | (F.col("x.set_id") < F.col("y.set_id")))
        .where(100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n"))
        .where(_possible(percent)("x.few", "y.few", (F.col("x.n") + F.col("y.n")).cast("long")))
        .select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b"))
        .distinct()
    )
    apart = _promising(apart, sets, percent)
    links = _join_groups(apart, _texts(apart, docs, sets), links, size, percent)
    groups = connected_components(links, "a", "b").select(F.col("node").alias("set_id"), "component")
    # Sets first and documents last, so that a group's many copies never meet in one task.
    smallest = members.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("least"))
    group = F.coalesce("component", "set_id")
    classes = smallest.join(groups, "set_id", "left").select("set_id", "least", group.alias("component"))
    lowest = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    return members, classes.join(lowest, "component").select("set_id", F.col("component").alias("group_id"), "component_id")


def near_duplicates(docs: DataFrame, size: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``."""
    members, classes = group_sets(docs, size, percent)
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return members.join(classes, "set_id", "left").select("doc_id", "n_shingles", own.alias("component_id"))


def component_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of every document by four-word shingles that are 85 % the same."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), size=4, percent=85)


def keep_one_of_each(docs: DataFrame, size: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The documents without near-duplicates: of each component one row with its smallest id stays.

    Texts without words have no duplicates and all stay.
    """
    _, classes = group_sets(docs, size, percent)
    classes = materialize(classes)
    row = docs.select(F.struct("*").alias("row"), describe_sets("text", size).alias("d"))
    placed = row.select("row", "d.*").join(classes, "set_id", "left")
    blank = placed.where(F.col("n") == 0)
    first = placed.where((F.col("n") > 0) & F.col("row.doc_id").eqNullSafe(F.col("component_id")))
    return blank.unionByName(first.dropDuplicates(["group_id"])).select("row.*")
