"""Graph algorithms as iterated DataFrame joins and aggregations.

Each round is written as a table (in the shared checkpoint folder), which both cuts
the lineage that iteration would otherwise grow without bound and lets a lost
executor cost at most one round.  Per-node work is always an aggregation with
map-side combining or a join that AQE can split when one node is a hub; no
node's neighbourhood is ever collected into one row.

* :func:`connected_components` alternates the large-star and small-star
  operations of Kiveris et al., "Connected Components in MapReduce and Beyond"
  (SoCC 2014), which converge in O(log^2 n) rounds, to a forest of stars whose
  centres are the smallest node of each component.
The rounds of PageRank and label propagation join by sorting: a broadcast would send
the state through the driver again in every round.

* :func:`pagerank` is the power iteration with dangling mass spread evenly.
* :func:`label_propagation` finds communities by weighted label propagation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root, materialize


def _undirected(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Distinct undirected edges as (hi, lo) with hi > lo; self loops and nulls dropped."""
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b"))
    )
    return e.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    mins = both.groupBy("u").agg(F.min("v").alias("mv")).select("u", F.least("u", "mv").alias("m"))
    out = both.join(mins, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("hi"), F.col("m").alias("lo"))
    return out.distinct()


def _small_star(e: DataFrame) -> DataFrame:
    directed = e.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
    mins = directed.groupBy("u").agg(F.min("v").alias("m"))
    linked = directed.join(mins, "u")
    leaves = linked.where(F.col("v") != F.col("m")).select(F.col("v").alias("hi"), F.col("m").alias("lo"))
    centre = mins.select(F.col("u").alias("hi"), F.col("m").alias("lo"))
    return leaves.unionByName(centre).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """Every node points to exactly one centre, and no centre points anywhere."""
    multi = e.groupBy("hi").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    if multi.take(1):
        return False
    centres = e.select(F.col("lo").alias("node")).distinct()
    leaves = e.select(F.col("hi").alias("node")).distinct()
    return not centres.join(leaves, "node", "left_semi").take(1)


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 200) -> DataFrame:
    """``node, component, size``: the component is its smallest node (in the key's order)."""
    checkpoint_root(edges.sparkSession)
    e = materialize(_undirected(edges, src, dst))
    for _ in range(max_rounds):
        e = materialize(_small_star(_large_star(e)))
        if _is_star_forest(e):
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    labels = e.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
        e.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("node", "component", "size")


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_iterations: int = 500,
) -> DataFrame:
    """``node, rank`` for the directed graph of distinct edges (self loops dropped).

    Solves rank(v) = (1-d)/N + d * (sum over u->v of rank(u)/out(u) + dangling/N),
    where dangling is the rank held by nodes without out-edges; ranks sum to 1.
    Iterates until no rank moves by more than ``tolerance`` relative to itself.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = (
        edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
        .where(F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v")))
        .distinct()
    )
    out_deg = e.groupBy("u").agg(F.count(F.lit(1)).alias("out"))
    weighted = materialize(e.join(out_deg, "u").select("u", "v", (F.lit(1.0) / F.col("out")).alias("w")))
    nodes = materialize(
        e.select(F.col("u").alias("node"))
        .unionByName(e.select(F.col("v").alias("node")))
        .distinct()
        .join(out_deg.select(F.col("u").alias("node"), F.lit(True).alias("has_out")), "node", "left")
        .select("node", F.col("has_out").isNull().alias("dangling"))
    )
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, rank double")
    base = (1.0 - damping) / n
    ranks = nodes.select("node", "dangling", F.lit(1.0 / n).alias("rank"))
    for _ in range(max_iterations):
        contrib = (
            weighted.join(ranks.select(F.col("node").alias("u"), "rank").hint("merge"), "u")
            .groupBy(F.col("v").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("w")).alias("c"))
        )
        dangling = ranks.agg(F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0))).scalar()
        new_rank = F.lit(base) + F.lit(damping) * (F.coalesce(F.col("c"), F.lit(0.0)) + dangling / F.lit(n))
        ranks = materialize(
            ranks.join(contrib.hint("merge"), "node", "left").select(
                "node", "dangling", new_rank.alias("rank"), F.col("rank").alias("previous")
            )
        )
        moved = ranks.agg(F.max(F.abs(F.col("rank") - F.col("previous")) / F.col("rank"))).first()[0]
        ranks = ranks.drop("previous")
        if moved is None or moved <= tolerance:
            return ranks.select("node", "rank")
    raise RuntimeError(f"ranks still move after {max_iterations} iterations")


def label_propagation(
    edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight", max_rounds: int = 500
) -> DataFrame:
    """``node, community, size`` by weighted label propagation, until no label changes.

    Every node starts with its own id as label and takes the label with the
    largest total edge weight among its neighbours; in a tie it keeps its own,
    else takes the smallest.  Only one half of the nodes, drawn anew by hash,
    moves in a round, so neighbours don't swap labels for ever.  Labels never
    cross components, so communities refine connected components.
    """
    checkpoint_root(edges.sparkSession)
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v"), F.col(weight).cast("double").alias("w")).where(
        F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v"))
    )
    both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"), "w"))
    nodes = both.select(F.col("u").alias("node")).distinct()
    links = materialize(both.groupBy("u", "v").agg(F.max("w").alias("w")))
    labels = nodes.select("node", F.col("node").alias("label"))
    for turn in range(max_rounds):
        votes = (
            links.join(labels.select(F.col("node").alias("v"), "label").hint("merge"), "v")
            .groupBy(F.col("u").alias("node"), "label")
            .agg(F.sum("w").alias("score"))
        )
        # Sums in another order differ in their last digits; rounding keeps ties what they are.
        rank = F.struct(F.round(-F.col("score"), 9), F.col("label") != F.col("own"), "label")
        own = labels.withColumnRenamed("label", "own")
        best = votes.join(own.hint("merge"), "node").groupBy("node").agg(F.min_by("label", rank).alias("best"))
        moves = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0
        state = materialize(
            labels.join(best.hint("merge"), "node").select(
                "node",
                F.when(moves, F.col("best")).otherwise(F.col("label")).alias("label"),
                (F.col("best") != F.col("label")).alias("unsettled"),
            )
        )
        labels = state.select("node", "label")
        if not state.where("unsettled").take(1):
            break
    else:
        raise RuntimeError(f"labels still change after {max_rounds} rounds")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("node", F.col("label").alias("community"), "size")
