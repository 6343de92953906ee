"""A hot item (most actors use it) and a hot actor (uses most items): the
blocked joins keep every join key bounded and the results unchanged."""

import re

from pyspark.sql import functions as F
from lookalike.operators.pairs import block_count, blocked_join, blocked_pairs, cosine_scores, unordered_pairs


def _edges(spark):
    hot_item = [(f"a{i:04d}", "router") for i in range(1200)]
    hot_actor = [("relayer", f"c{j:03d}") for j in range(300)]
    spread = [(f"a{i:04d}", f"c{i % 300:03d}") for i in range(0, 1200, 7)]
    return spark.createDataFrame(hot_item + hot_actor + spread + [("relayer", "router")], "actor string, item string")


def test_blocks_bound_each_join_key(spark):
    kept = _edges(spark)
    sizes = kept.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    blocks = sizes.select("item", "n", block_count("n", 50).alias("s")).where(F.col("item") == "router").first()
    assert blocks["s"] == 25
    pairs = blocked_pairs(kept, "item", "actor", block_size=50)
    assert pairs.where(F.col("item") == "router").count() == blocks["n"] ** 2


def test_each_pair_meets_once_in_half_of_the_blocks(spark):
    kept = _edges(spark)
    pairs = unordered_pairs(kept, "item", "actor", block_size=50)
    router = pairs.where(F.col("item") == "router")
    n = kept.where(F.col("item") == "router").count()
    assert router.count() == n * (n + 1) // 2 == router.distinct().count()
    # Which of two actors comes first is the same for every item.
    assert pairs.select(F.least("actor_1", "actor_2"), F.greatest("actor_1", "actor_2")).distinct().count() == (
        pairs.select("actor_1", "actor_2").distinct().count()
    )


def test_blocked_scores_equal_unblocked(spark):
    kept = _edges(spark)
    small = {(r["actor_1"], r["actor_2"]): r["similarity"] for r in cosine_scores(kept, block_size=50).collect()}
    large = {(r["actor_1"], r["actor_2"]): r["similarity"] for r in cosine_scores(kept, block_size=100000).collect()}
    assert small == large


def test_blocked_join_matches_plain_join(spark):
    left = spark.createDataFrame([("k", f"l{i}") for i in range(300)] + [("j", "l0")], "key string, a string")
    right = spark.createDataFrame([("k", f"r{i}") for i in range(120)] + [("m", "r0")], "key string, b string")
    got = sorted(map(tuple, blocked_join(left, right, "key", "a", "b", block_size=16).select("key", "a", "b").collect()))
    want = sorted(map(tuple, left.join(right, "key").select("key", "a", "b").collect()))
    assert got == want


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_shuffles_edges_but_no_pairs(spark):
    assert "hashpartitioning" not in _plan(cosine_scores(_edges(spark)))
