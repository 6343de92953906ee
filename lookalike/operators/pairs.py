"""Pairs of actors that share an item, and their binary cosine similarity.

Scoring is a self-join of the kept edges on the item.  Its output has
``sum(popularity^2)`` rows, so one hot item can hand a single task far more
rows than the input suggests.  The join is therefore *blocked*: an item with
``k`` members is cut into ``s = ceil(k / block_size)`` blocks on each side (by a
hash of the member), and the join key becomes ``(item, left block, right
block)``.  Each member row is replicated ``s`` times on each side, so every
ordered pair still meets exactly once, and no join key carries more than about
``block_size^2`` output rows.  Items with at most ``block_size`` members are not
replicated at all.

Scoring goes further, since its pair rows are only needed to be counted
(:func:`shared_counts`).  Members are cut into blocks by a hash, the same for every
item, and each pair of blocks is a *cell*: one task that gets the edges of both
blocks, meets their pairs and counts them on the spot.  So edges are shuffled, once
for each block, and pair rows never are.  The number of blocks grows with the square
root of the pair rows, which keeps cells equally large.  Both orders of a pair score
the same, so only cells with ``left <= right`` are made and the counts are mirrored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

# Members per block of one item in the self-join; bounds a join key to ~1e6 pair rows.
DEFAULT_BLOCK_SIZE = 1000
# The same for scoring, where a cell holds about the square of it in pair rows.
SCORING_BLOCK_SIZE = 2000
# Few pair rows are still spread over some tasks: blocks as small as this, up to so many.
SMALL_BLOCK_SIZE = 250
SPREAD_BLOCKS = 4
# Bits of the hash that orders members.
PLACE_BITS = 31


def block_count(size_col: str, block_size: int) -> Column:
    """Blocks on each side of the join for a group of this size."""
    return F.greatest(F.lit(1), F.ceil(F.col(size_col) / F.lit(block_size))).cast("int")


def blocked_pairs(
    members: DataFrame,
    group: str,
    member: str,
    carry: tuple[str, ...] = (),
    size_col: str | None = None,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """All ordered pairs of members (self pairs included) within each group.

    ``members`` holds one row per distinct (group, member).  Output columns are
    ``group, <member>_1, <member>_2`` plus ``<c>_1, <c>_2`` for each carried
    column.  ``size_col``, when given, must be an upper bound of the group's
    member count; otherwise it is computed with a pre-aggregated count.
    """
    if size_col is None:
        sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("_group_size"))
        members = members.join(sizes, group)
        size_col = "_group_size"
    blocked = members.withColumn("_s", block_count(size_col, block_size)).withColumn(
        "_b", F.pmod(F.xxhash64(F.col(member)), F.col("_s")).cast("int")
    )
    cols = (member,) + tuple(carry)
    left = blocked.select(
        F.col(group),
        *[F.col(c).alias(f"{c}_1") for c in cols],
        F.col("_b").alias("_b1"),
        F.explode(F.sequence(F.lit(0), F.col("_s") - 1)).alias("_b2"),
    )
    right = blocked.select(
        F.col(group),
        *[F.col(c).alias(f"{c}_2") for c in cols],
        F.col("_b").alias("_b2"),
        F.explode(F.sequence(F.lit(0), F.col("_s") - 1)).alias("_b1"),
    )
    return left.join(right, [group, "_b1", "_b2"]).drop("_b1", "_b2")


def unordered_pairs(
    members: DataFrame,
    group: str,
    member: str,
    carry: tuple[str, ...] = (),
    size_col: str | None = None,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Each pair of members (self pairs included) once within each group.

    Takes and returns the same columns as :func:`blocked_pairs`.  Which member comes
    first is the same in every group, and follows a hash rather than the names.  A
    group of ``s`` blocks has ``s * (s + 1) / 2`` join keys.
    """
    if size_col is None:
        sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("_group_size"))
        members = members.join(sizes, group)
        size_col = "_group_size"
    place = F.shiftrightunsigned(F.xxhash64(F.col(member)), 64 - PLACE_BITS)
    blocked = members.withColumn("_s", block_count(size_col, block_size)).withColumn("_h", place)
    blocked = blocked.withColumn("_b", F.shiftright(F.col("_h") * F.col("_s"), PLACE_BITS).cast("int"))

    def side(number: int, own: str, other: str, others: Column) -> DataFrame:
        columns = [F.col(c).alias(f"{c}_{number}") for c in (member, *carry)]
        return blocked.select(group, *columns, F.col("_h").alias(f"_h{number}"), F.col("_b").alias(own), F.explode(others).alias(other))

    left = side(1, "_b1", "_b2", F.sequence(F.col("_b"), F.col("_s") - 1))
    right = side(2, "_b2", "_b1", F.sequence(F.lit(0), F.col("_b")))
    in_order = (F.col("_h1") < F.col("_h2")) | ((F.col("_h1") == F.col("_h2")) & (F.col(f"{member}_1") <= F.col(f"{member}_2")))
    return left.join(right, [group, "_b1", "_b2"]).where(in_order).drop("_b1", "_b2", "_h1", "_h2")


def blocked_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_member: str,
    right_member: str,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Inner equi-join on ``key`` that stays balanced when a key is large on both sides.

    A key with ``m`` left rows and ``n`` right rows is split into
    ``ceil(m / block_size)`` left blocks and ``ceil(n / block_size)`` right blocks
    (by a hash of each side's member column); each left row is replicated once
    per right block and vice versa, so every matching row pair meets exactly
    once and no join key produces more than ``block_size^2`` rows.
    """
    lsize = left.groupBy(key).agg(F.count(F.lit(1)).alias("_ln"))
    rsize = right.groupBy(key).agg(F.count(F.lit(1)).alias("_rn"))
    sizes = lsize.join(rsize, key).select(
        key, block_count("_ln", block_size).alias("_ls"), block_count("_rn", block_size).alias("_rs")
    )
    lb = left.join(sizes, key).select(
        *[F.col(c) for c in left.columns],
        F.pmod(F.xxhash64(F.col(left_member)), F.col("_ls")).cast("int").alias("_b1"),
        F.explode(F.sequence(F.lit(0), F.col("_rs") - 1)).alias("_b2"),
    )
    rb = right.join(sizes, key).select(
        *[F.col(c) for c in right.columns],
        F.pmod(F.xxhash64(F.col(right_member)), F.col("_rs")).cast("int").alias("_b2"),
        F.explode(F.sequence(F.lit(0), F.col("_ls") - 1)).alias("_b1"),
    )
    return lb.join(rb, [key, "_b1", "_b2"]).drop("_b1", "_b2")


def mirrored(pairs: DataFrame, key: str) -> DataFrame:
    """Both orders of pairs given once; a key paired with itself stays one row."""
    first, second = F.col(f"{key}_1"), F.col(f"{key}_2")
    given = F.struct(first.alias("a"), second.alias("b"))
    swapped = F.struct(second.alias("a"), first.alias("b"))
    orders = F.explode(F.when(first == second, F.array(given)).otherwise(F.array(given, swapped)))
    rest = [c for c in pairs.columns if c not in (f"{key}_1", f"{key}_2")]
    return pairs.select(orders.alias("_pair"), *rest).select(
        F.col("_pair.a").alias(f"{key}_1"), F.col("_pair.b").alias(f"{key}_2"), *rest
    )


def degrees(kept: DataFrame, key: str = "actor") -> DataFrame:
    """``<key>, degree``: kept edges per key."""
    return kept.groupBy(key).agg(F.count(F.lit(1)).alias("degree"))


def actor_norms(kept: DataFrame) -> DataFrame:
    """``actor, degree, norm``: the denominators of an actor's scores."""
    return degrees(kept).withColumn("norm", F.sqrt(F.col("degree")))


def shared_counts(edges: DataFrame, key: str, via: str, block_size: int = SCORING_BLOCK_SIZE) -> DataFrame:
    """Each pair of keys with a common ``via`` value once: how many they share.

    ``edges`` holds distinct (key, via) rows.  Output columns are ``<key>_1, <key>_2,
    degree_1, degree_2, shared``, where a degree is the key's number of edges.
    """
    edges = materialize(edges.select(key, via))
    keys = materialize(degrees(edges, key).withColumn("_k", F.monotonically_increasing_id()))
    groups = materialize(degrees(edges, via).withColumnRenamed("degree", "_size").withColumn("_v", F.monotonically_increasing_id()))
    coded = materialize(edges.join(keys, key).join(groups, via).select("_k", "_v"))
    meetings = groups.agg(F.coalesce(F.sum(F.col("_size").cast("double") ** 2), F.lit(0.0))).first()[0]
    side = meetings**0.5
    blocks = max(1, math.ceil(side / block_size), min(SPREAD_BLOCKS, math.ceil(side / SMALL_BLOCK_SIZE)))

    own = F.shiftright(F.shiftrightunsigned(F.xxhash64("_k"), 64 - PLACE_BITS) * F.lit(blocks), PLACE_BITS).cast("int")

    def to_cells(rows: DataFrame, number: int, *columns: str) -> DataFrame:
        """Rows in every cell that their key's block is on side ``number`` of."""
        others = F.sequence(F.col("_own"), F.lit(blocks - 1)) if number == 1 else F.sequence(F.lit(0), F.col("_own"))
        sides = rows.withColumn("_own", own).select(F.col("_k").alias(f"_k{number}"), *columns, "_own", F.explode(others).alias("_other"))
        low, high = F.least("_own", "_other"), F.greatest("_own", "_other")
        cell = (F.floor(high * (high + 1) / 2) + low).cast("int")
        return sides.select(cell.alias("_cell"), (low == high).alias(f"_same{number}"), f"_k{number}", *columns).repartitionById(
            blocks * (blocks + 1) // 2, "_cell"
        )

    def names(number: int) -> DataFrame:
        named = keys.withColumnsRenamed({key: f"{key}_{number}", "degree": f"degree_{number}"})
        return to_cells(named, number, f"{key}_{number}", f"degree_{number}").drop(f"_same{number}").hint("shuffle_hash")

    met = to_cells(coded, 1, "_v").join(to_cells(coded, 2, "_v").hint("merge"), ["_cell", "_v"]).where(~F.col("_same1") | (F.col("_k1") <= F.col("_k2")))
    counted = met.groupBy("_cell", "_k1", "_k2").agg(F.count(F.lit(1)).alias("shared"))
    named = counted.join(names(1), ["_cell", "_k1"]).join(names(2), ["_cell", "_k2"])
    return named.select(f"{key}_1", f"{key}_2", "degree_1", "degree_2", "shared")


def cosine_scores(
    kept: DataFrame,
    key: str = "actor",
    via: str = "item",
    block_size: int = SCORING_BLOCK_SIZE,
    with_shared: bool = False,
) -> DataFrame:
    """Binary cosine over sets: ``shared / (sqrt(deg_1) * sqrt(deg_2))``.

    ``kept`` holds distinct (key, via) edges; one row per ordered key pair that
    shares at least one ``via`` value, the diagonal included.  Output columns
    are ``<key>_1, <key>_2, similarity`` (and ``shared`` on request).
    """
    score = F.col("shared") / (F.sqrt(F.col("degree_1")) * F.sqrt(F.col("degree_2")))
    out = [F.col(f"{key}_1"), F.col(f"{key}_2"), score.alias("similarity")]
    if with_shared:
        out.append(F.col("shared"))
    return mirrored(shared_counts(kept, key, via, block_size).select(*out), key)


def cooccurrence(kept: DataFrame, key: str = "actor", via: str = "item", block_size: int = SCORING_BLOCK_SIZE) -> DataFrame:
    """``<key>_1, <key>_2, shared``: shared ``via`` values per ordered pair."""
    return mirrored(shared_counts(kept, key, via, block_size).select(f"{key}_1", f"{key}_2", "shared"), key)
