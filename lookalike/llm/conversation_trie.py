"""A trie of conversations: every distinct beginning once, with what it would save to store it once.

Conversations become sequences of turn ids, which Spark sorts into range shards.
A shard lays its sequences out as a matrix, padded to one width, and sorts it with
numpy.  Comparing each row with the one before it and accumulating the changes from
left to right marks at every depth the rows that start a new node, and reductions
between these starts aggregate a whole depth at once.

Nodes that hold a shard's first or last row may go on in the next shard.  They are
summed up by the hash of their turns, after a correction for what the two rows at
the border share.  Everything else is final within its shard, so conversations with
a common beginning, or copies of one, are never gathered in one task.

Long conversations are sorted ``WIDTH`` turns at a time, so one of them doesn't widen
the matrix for all; a conversation's ids (12 bytes a turn) must fit one row.  Turns
with equal numbers are put in the order of role and text.  Null roles and texts count
as empty, null turn numbers come first, and rows without a conversation id are left
out.  Turns are told apart by a 64-bit hash.  An empty table gives an empty trie, and
other columns are not read.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table

SHARD_TURNS = 500_000
WIDTH = 16
FLUSHED_ROWS = 20_000
FAMILY = 5  # so many successive conversation ids share a beginning
MOST_SHARED = 9  # and it is shorter than this

PADDING = np.iinfo(np.int64).min
NO_MEMBERS = hashlib.sha256(b"").hexdigest()
COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256")

NODES = pa.schema(
    [
        ("shard", pa.int32()),
        ("side", pa.int32()),  # 0: on the first row's path, 1: on the last one's; null: final
        ("key", pa.binary()),
        ("parent_side", pa.int32()),
        ("parent_key", pa.binary()),
        ("depth", pa.int32()),
        ("conv_id", pa.int64()),
        ("parent_conv_id", pa.int64()),
        *[(c, pa.int64()) for c in COUNTS],
        ("ends", pa.string()),  # hash of the members that end here, or their ids while the node is open
        ("first_ids", pa.list_(pa.int64())),
        ("first_sizes", pa.list_(pa.int32())),
        ("last_ids", pa.list_(pa.int64())),
    ]
)
SPARK_NODES = (
    "shard int, side int, key binary, parent_side int, parent_key binary, depth int, conv_id long, parent_conv_id long, "
    + "".join(f"{c} long, " for c in COUNTS)
    + "ends string, first_ids array<long>, first_sizes array<int>, last_ids array<long>"
)


def turn_sequences(turns: DataFrame) -> DataFrame:
    """``conv_id, ids, sizes``: each conversation's turns in order, as ids and UTF-8 lengths."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where(F.col("conv_id").isNotNull()).select("conv_id", "turn", role.alias("role"), text.alias("text"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text"))
    code = F.xxhash64("role", "text")
    kept = F.when(code == PADDING, F.lit(0).cast("long")).otherwise(code)
    one = F.struct(place.alias("at"), kept.alias("id"), F.octet_length("text").alias("size"))
    ordered = rows.select("conv_id", one.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("t"))
    return ordered.select("conv_id", F.col("t.id").alias("ids"), F.col("t.size").alias("sizes"))


def share_beginnings(sequences: DataFrame) -> DataFrame:
    """Conversations rebuilt on the beginning of their family's first one.

    Each takes its first turns (fewer than nine, a number drawn from the id) from there.
    """
    text_id = F.col("conv_id").cast("string")
    first = F.col("conv_id") - F.col("conv_id") % FAMILY
    own = sequences.withColumn("family", first).withColumn("taken", (F.crc32(text_id.cast("binary")) % MOST_SHARED).cast("int"))
    parts = ("ids", "sizes")
    heads = sequences.where(F.col("conv_id") % FAMILY == 0).select(
        F.col("conv_id").alias("family"), *[F.slice(c, 1, MOST_SHARED).alias(f"head_{c}") for c in parts]
    )

    def rebuilt(c: str) -> Column:
        head = F.coalesce(F.slice(f"head_{c}", F.lit(1), F.col("taken")), F.slice(c, 1, 0))
        return F.concat(head, F.slice(c, F.col("taken") + 1, F.size(c))).alias(c)

    return own.join(heads, "family", "left").select("conv_id", *map(rebuilt, parts))


def sort_sequences(ids: np.ndarray, offsets: np.ndarray, conv: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the sequences (shorter first, then by conversation) and how many
    turns each shares with the one before it; -1 for the first."""
    lengths = np.diff(offsets)
    order = np.lexsort((conv, lengths > 0))
    shared = np.zeros(len(order), np.int64)
    for done in range(0, int(lengths.max(initial=0)), WIDTH):
        at = np.flatnonzero(lengths[order] > done)  # at the end of each group of equal beginnings
        rows = order[at]
        apart = np.ones(len(at), bool)
        apart[1:] = (np.diff(at) > 1) | ((shared[at[1:]] < done) if done else False)
        width = min(WIDTH, int(lengths[rows].max()) - done)
        column = np.arange(done, done + width)
        inside = column < lengths[rows, None]
        matrix = np.full(inside.shape, PADDING)
        matrix[inside] = ids[(offsets[rows, None] + column)[inside]]
        group = np.cumsum(apart)
        goes_on = lengths[rows] > done + width
        place = np.lexsort((goes_on, *matrix.T[::-1], group))
        order[at], matrix = rows[place], matrix[place]
        changed = np.logical_or.accumulate(matrix[1:] != matrix[:-1], axis=1)
        equal = done + width - changed.sum(axis=1)
        equal = np.minimum(equal, np.minimum(lengths[order[at[1:]]], lengths[order[at[:-1]]]))
        same = ~apart[1:]
        shared[at[1:][same]] = equal[same]
    shared[:1] = -1
    return order, shared


def path_keys(ids: np.ndarray) -> Iterator[bytes]:
    """The keys of the nodes from the root to a sequence's end."""
    path = hashlib.sha256()
    yield path.digest()
    for one in ids:
        path.update(int(one).to_bytes(8, "little", signed=True))
        yield path.digest()


def shard_nodes(shard: int, conv: np.ndarray, ids: np.ndarray, sizes: np.ndarray, offsets: np.ndarray) -> Iterator[dict[str, np.ndarray | list]]:
    """The nodes of one shard's sequences, one depth after the other."""
    order, shared = sort_sequences(ids, offsets, conv)
    conv, start = conv[order], offsets[:-1][order]
    lengths = np.diff(offsets)[order]
    following = np.append(shared[1:], -1)
    so_far = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    first, last = (ids[start[i] : start[i] + lengths[i]] for i in (0, -1))
    keys = list(path_keys(first)), list(path_keys(last))
    written = np.array([str(c) for c in conv.tolist()], object)
    rows = np.arange(len(conv))
    above = np.full(len(conv), -1), np.zeros(len(conv), np.int64)  # the parent's side (2: final) and conversation
    for depth in range(int(lengths.max()) + 1):
        rows = rows[lengths[rows] >= depth]
        begins = np.flatnonzero(shared[rows] < depth)
        n = np.diff(np.append(begins, len(rows)))
        ending = lengths[rows] == depth
        saved = np.where(shared[rows] >= max(depth, 1), so_far[start[rows] + np.maximum(shared[rows], 0)] - so_far[start[rows] + max(depth, 1) - 1], 0) if len(so_far) > 1 else np.zeros(len(rows), np.int64)
        least = np.minimum.reduceat(conv[rows], begins)
        side = np.full(len(begins), 2)
        if rows[-1] == len(conv) - 1:
            side[-1] = 1
        if rows[0] == 0:
            side[0] = 0
        open_nodes = np.flatnonzero(side < 2)
        ends = np.full(len(begins), NO_MEMBERS, object)
        ends[open_nodes] = ""
        n_ending = np.add.reduceat(ending, begins, dtype=np.int64)
        for i in np.flatnonzero(n_ending).tolist():
            own = ",".join(written[rows[begins[i]] : rows[begins[i]] + n_ending[i]])
            ends[i] = own if side[i] < 2 else hashlib.sha256(own.encode()).hexdigest()
        own_key, parent_key, none = np.full(len(begins), None), np.full(len(begins), None), np.full(len(begins), None)
        for i in open_nodes.tolist():
            path = keys[side[i]]
            own_key[i], parent_key[i] = path[depth], path[depth - 1] if depth else None
        parent_side, parent = (a[rows[begins]] for a in above)
        root = depth == 0
        yield {
            "shard": np.full(len(begins), shard),
            "side": np.where(side < 2, side, None),
            "key": own_key,
            "parent_side": np.where((side == 2) & (parent_side < 2) & (not root), parent_side, None),
            "parent_key": parent_key,
            "depth": np.full(len(begins), depth),
            "conv_id": least,
            "parent_conv_id": np.where((parent_side == 2) & (not root), parent, None),
            "n_convs": n,
            "n_children": np.add.reduceat((lengths[rows] > depth) & (shared[rows] <= depth), begins, dtype=np.int64),
            "n_leaves": np.add.reduceat(following[rows] < lengths[rows], begins, dtype=np.int64),
            "saved_tokens": np.add.reduceat(saved, begins),
            "ends": ends,
            "first_ids": [first] if root else none,
            "first_sizes": [sizes[start[0] : start[0] + lengths[0]]] if root else none,
            "last_ids": [last] if root else none,
        }
        above[0][rows], above[1][rows] = np.repeat(side, n), np.repeat(least, n)


def _flat(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    array = lists.combine_chunks()
    lengths = array.value_lengths().to_numpy(zero_copy_only=False)
    return array.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held)
    (ids, offsets), (sizes, _) = _flat(table["ids"]), _flat(table["sizes"])
    waiting, n = [], 0
    for level in shard_nodes(TaskContext.get().partitionId(), table["conv_id"].to_numpy(), ids, sizes, offsets):
        waiting.append(pa.RecordBatch.from_arrays([pa.array(level[f.name], f.type, from_pandas=False) for f in NODES], schema=NODES))
        n += waiting[-1].num_rows
        if n >= FLUSHED_ROWS:
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
            waiting, n = [], 0
    if waiting:
        yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()


def border_corrections(first_ids: np.ndarray, sizes: np.ndarray, last_ids: np.ndarray) -> dict[str, list]:
    """What nodes counted twice or not at all, as a shard begins with ``first_ids`` and the one before it ended with ``last_ids``."""
    n = min(len(first_ids), len(last_ids))
    common = int(np.append(first_ids[:n] != last_ids[:n], True).argmax())
    saved = np.cumsum(sizes[:common][::-1], dtype=np.int64)[::-1].tolist()  # from each depth down to the last common turn
    return {
        "key": [k for k, _ in zip(path_keys(first_ids), range(common + 1))],
        "n_children": [-1] * common + [0],
        "n_leaves": [-int(common == len(last_ids))] * (common + 1),
        "saved_tokens": [saved[0] if saved else 0, *saved],
    }


def _corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in zip(*(batch.column(c) for c in ("next_ids", "next_sizes", "last_ids"))):
            yield pa.RecordBatch.from_pydict(border_corrections(*(np.array(x.as_py(), np.int64) for x in row)))


def _hash_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash for each key, over its rows in the order they come."""
    key, path = None, None
    for batch in batches:
        keys, hashes = [], []
        for k, ends in zip(batch.column(0), batch.column(1)):
            if k.as_py() != key:
                if path:
                    keys.append(key)
                    hashes.append(path.hexdigest())
                key, path = k.as_py(), hashlib.sha256()
            else:
                path.update(b",")
            path.update(ends.as_buffer())
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(hashes, pa.string())], ["key", "ends_sha256"])
    if path:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([path.hexdigest()])], ["key", "ends_sha256"])


def build_trie(sequences: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each node of the trie of ``conv_id, ids, sizes``."""
    sequences = materialize(sequences)
    size = sequences.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(F.size("ids")), F.lit(0)).alias("turns")).first()
    n_shards = max(1, math.ceil((size["turns"] + size["rows"]) / shard_turns))
    sharded = sequences.repartitionByRange(n_shards, "ids", "conv_id")
    nodes = materialize(sharded.select("conv_id", "ids", "sizes").mapInArrow(_shards, SPARK_NODES))

    shards = nodes.where("depth = 0").select("shard", "first_ids", "first_sizes", "last_ids")
    following = Window.orderBy("shard")  # one row for each shard
    borders = shards.withColumn("next_ids", F.lead("first_ids").over(following)).withColumn("next_sizes", F.lead("first_sizes").over(following))
    corrections = borders.where(F.col("next_ids").isNotNull()).mapInArrow(
        _corrections, "key binary, n_children long, n_leaves long, saved_tokens long"
    )
    parts = nodes.where(F.col("key").isNotNull())
    totals = materialize(
        parts.select("key", "parent_key", "depth", "conv_id", *COUNTS)
        .unionByName(corrections, allowMissingColumns=True)
        .groupBy("key")
        .agg(F.max("parent_key").alias("parent_key"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in COUNTS])
    )
    members = parts.where(F.col("ends") != "").select("key", "ends", "shard")
    members = members.repartition("key").sortWithinPartitions("key", "shard").select("key", "ends")
    members = members.mapInArrow(_hash_members, "key binary, ends_sha256 string")
    parents = totals.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    open_nodes = totals.join(parents, "parent_key", "left").join(members, "key", "left").fillna({"ends_sha256": NO_MEMBERS})

    # Below an open node the parent's id is looked up by shard, so that a common parent is no hot key.
    final = nodes.where(F.col("key").isNull()).withColumnRenamed("ends", "ends_sha256")
    by_shard = parts.select("shard", F.col("side").alias("parent_side"), (F.col("depth") + 1).alias("depth"), F.col("key").alias("parent_key"))
    by_shard = by_shard.join(parents, "parent_key").drop("parent_key")
    below = final.where(F.col("parent_side").isNotNull()).drop("parent_conv_id").join(by_shard, ["shard", "parent_side", "depth"])
    inner = final.where(F.col("parent_side").isNull())
    every = [part.select(*NODE_COLUMNS) for part in (inner, below, open_nodes)]
    return every[0].unionByName(every[1]).unionByName(every[2])


def trie_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trie of all conversations, each rebuilt on its family's beginning."""
    return build_trie(share_beginnings(turn_sequences(read_table(spark, tables_dir, "conversations"))))
