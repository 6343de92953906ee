"""Graph and approximate operators against brute force on small built inputs."""

import random

import numpy as np
from pyspark.sql import functions as F

from lookalike.operators import graph
from lookalike.operators.graph import connected_components, label_propagation, pagerank
from lookalike.operators.pairs import cosine_scores
from lookalike.operators.sketches import exact_cosine, heavy_hitters, minhash_candidates


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a is None or b is None or a == b:
            continue
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    # A long chain, a self loop, a repeated edge and a null end.
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)] + [("n001", "n001"), ("n002", "n003"), ("n002", "n003"), (None, "n004")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: (r["component"], r["size"]) for r in connected_components(df).collect()}
    assert got == _union_find(edges)


def test_pagerank_matches_power_iteration(spark):
    rng = random.Random(5)
    nodes = [f"a{i}" for i in range(30)]
    edges = {(rng.choice(nodes), rng.choice(nodes)) for _ in range(80)}
    edges = sorted((a, b) for a, b in edges if a != b)
    got = {r["node"]: r["rank"] for r in pagerank(spark.createDataFrame(edges, "src string, dst string")).collect()}
    names = sorted({x for e in edges for x in e})
    idx = {x: i for i, x in enumerate(names)}
    n = len(names)
    out = np.zeros(n)
    for a, _ in edges:
        out[idx[a]] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        c = np.zeros(n)
        for a, b in edges:
            c[idx[b]] += r[idx[a]] / out[idx[a]]
        r = 0.15 / n + 0.85 * (c + r[out == 0].sum() / n)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[x] - r[idx[x]]) / r[idx[x]] for x in names) < 1e-6


def test_label_propagation_splits_weakly_bridged_cliques(spark):
    left = [(f"l{i}", f"l{j}", 1.0) for i in range(5) for j in range(i + 1, 5)]
    right = [(f"r{i}", f"r{j}", 1.0) for i in range(5) for j in range(i + 1, 5)]
    df = spark.createDataFrame(left + right + [("l0", "r0", 0.1)], "src string, dst string, weight double")
    comm = {r["node"]: r["community"] for r in label_propagation(df).collect()}
    assert len({comm[f"l{i}"] for i in range(5)}) == 1
    assert len({comm[f"r{i}"] for i in range(5)}) == 1
    assert comm["l1"] != comm["r1"]


def test_minhash_finds_near_duplicates_and_scores_them_exactly(spark):
    rng = random.Random(11)
    rows = []
    for a in range(60):
        base = rng.sample(range(200), 8)
        rows += [(f"w{a:02d}", f"i{x}") for x in base]
        if a % 3 == 0:
            rows += [(f"w{a:02d}x", f"i{x}") for x in base[:7]]
    kept = spark.createDataFrame(rows, "actor string, item string")
    truth = {
        (r["actor_1"], r["actor_2"]): r["similarity"]
        for r in cosine_scores(kept).where((F.col("actor_1") < F.col("actor_2")) & (F.col("similarity") >= 0.8)).collect()
    }
    found = {
        (r["actor_1"], r["actor_2"]): r["similarity"]
        for r in exact_cosine(minhash_candidates(kept), kept).where(F.col("similarity") >= 0.8).collect()
    }
    assert truth and set(found) <= set(truth)
    assert len(found) >= 0.9 * len(truth)
    assert all(abs(found[k] - truth[k]) < 1e-12 for k in found)


def test_heavy_hitters_bounds(spark):
    rows = [("hot", f"h{i}") for i in range(300)] + [("warm", f"w{i}") for i in range(30)]
    rows += [(f"r{i}", f"x{i}") for i in range(2000)] + [("hot", "h1")] * 5
    df = spark.createDataFrame(rows, "receiver string, hash string")
    got = {r["receiver"]: r["share_estimate"] for r in heavy_hitters(df, "receiver", "hash", 0.01).collect()}
    total = 300 + 30 + 2000
    assert set(got) == {"hot", "warm"}
    assert abs(got["hot"] - 300 / total) < 1e-3 and abs(got["warm"] - 30 / total) < 1e-3


def _round_plans(monkeypatch, column):
    """Plans of the tables with this column that graph algorithms write from now on."""
    plans, write = [], graph.materialize

    def noted(df):
        if column in df.columns:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df)

    monkeypatch.setattr(graph, "materialize", noted)
    return plans


def test_rounds_of_pagerank_broadcast_nothing(spark, monkeypatch):
    plans = _round_plans(monkeypatch, "previous")
    graph.pagerank(spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("a", "d")], "src string, dst string"), tolerance=0.1)
    assert plans and not any("BroadcastExchange" in p for p in plans)


def test_rounds_of_label_propagation_broadcast_nothing(spark, monkeypatch):
    plans = _round_plans(monkeypatch, "unsettled")
    graph.label_propagation(spark.createDataFrame([("a", "b", 1.0), ("b", "c", 1.0)], "src string, dst string, weight double"))
    assert plans and not any("BroadcastExchange" in p for p in plans)
