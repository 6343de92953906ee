"""Queries whose result has no plain-SQL statement, checked on the real small
tables against brute force, their stated error bounds, or their laws."""

import math
import os

import duckdb
import numpy as np
import pytest

from lookalike.plans import approx, graphs

TX = "mainnet/daily_data/transactions/"


def _con(folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW tx AS SELECT * FROM read_parquet('{folder}/signed_transactions.parquet') WHERE starts_with(blob_name, '{TX}')")
    con.execute(f"CREATE VIEW contracts AS SELECT * FROM read_parquet('{folder}/contracts.parquet')")
    return con


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_transfer_components_match_union_find(spark, folder):
    links = _con(folder).execute(
        "SELECT DISTINCT signer_account_id, receiver_account_id FROM tx WHERE signer_account_id IS NOT NULL "
        "AND receiver_account_id IS NOT NULL AND signer_account_id <> receiver_account_id "
        "AND receiver_account_id NOT IN (SELECT contract_account_id FROM contracts)"
    ).fetchall()
    got = {r["account"]: (r["component"], r["size"]) for r in graphs.transfer_graph_components(spark, folder).collect()}
    assert got == _components(links)


def test_pagerank_matches_power_iteration(spark, folder):
    edges = _con(folder).execute(
        "SELECT DISTINCT signer_account_id, receiver_account_id FROM tx WHERE signer_account_id IS NOT NULL "
        "AND receiver_account_id IS NOT NULL AND signer_account_id <> receiver_account_id"
    ).fetchall()
    names = sorted({x for e in edges for x in e})
    idx = {x: i for i, x in enumerate(names)}
    n = len(names)
    src = np.array([idx[a] for a, _ in edges])
    dst = np.array([idx[b] for _, b in edges])
    out = np.bincount(src, minlength=n).astype(float)
    r = np.full(n, 1.0 / n)
    for _ in range(3000):
        c = np.zeros(n)
        np.add.at(c, dst, r[src] / out[src])
        new = 0.15 / n + 0.85 * (c + r[out == 0].sum() / n)
        if np.max(np.abs(new - r) / new) < 1e-14:
            r = new
            break
        r = new
    got = {row["account"]: row["rank"] for row in graphs.account_pagerank(spark, folder).collect()}
    assert set(got) == set(names)
    assert max(abs(got[x] - r[idx[x]]) / r[idx[x]] for x in names) < 1e-4


def test_communities_refine_components(spark, folder):
    comps = {r["wallet"]: r["component"] for r in graphs.similarity_graph_components(spark, folder).collect()}
    comms = graphs.wallet_communities(spark, folder).collect()
    assert {r["wallet"] for r in comms} == set(comps)
    by_comm = {}
    for r in comms:
        by_comm.setdefault(r["community"], set()).add(comps[r["wallet"]])
        assert r["size"] >= 1
    assert all(len(v) == 1 for v in by_comm.values())


def test_approximate_counts_meet_their_bounds(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    con = _con(folder)
    exact = dict(con.execute(
        "SELECT CAST(block_timestamp AS DATE), count(DISTINCT signer_account_id) FROM tx "
        "WHERE signer_account_id IS NOT NULL GROUP BY 1").fetchall())
    est = {r["day"]: r["active_wallets_estimate"] for r in approx.approx_daily_active_wallets(spark, folder).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.1 * exact[d] for d in exact)
    assert all(est[d] == exact[d] for d in exact if exact[d] <= 100)
    exact = dict(con.execute(
        "SELECT receiver_account_id, count(DISTINCT signer_account_id) FROM tx WHERE signer_account_id IS NOT NULL "
        "AND receiver_account_id IS NOT NULL GROUP BY 1").fetchall())
    est = {r["receiver"]: r["users_estimate"] for r in approx.approx_receiver_users(spark, folder).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - v) <= 0.15 * v for k, v in exact.items())
    assert all(est[k] == v for k, v in exact.items() if v <= 100)


def test_heavy_receivers_and_cutoffs(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    con = _con(folder)
    total = con.execute("SELECT count(DISTINCT transaction_hash) FROM tx WHERE receiver_account_id IS NOT NULL").fetchall()[0][0]
    share = {k: v / total for k, v in con.execute(
        "SELECT receiver_account_id, count(DISTINCT transaction_hash) FROM tx WHERE receiver_account_id IS NOT NULL GROUP BY 1"
    ).fetchall()}
    got = {r["receiver"]: r["share_estimate"] for r in approx.approx_heavy_receivers(spark, folder).collect()}
    assert all(k in got for k, v in share.items() if v >= 0.01)
    assert all(share[k] >= 0.009 and abs(v - share[k]) <= 0.001 for k, v in got.items())
    row = approx.approx_edge_cutoffs(spark, folder).first()
    from lookalike.plans.ingest import window_edges

    values = sorted(r["interactions"] for r in window_edges(spark, folder, "2022-12-31", 92).collect())
    n = len(values)
    assert row["edges"] == n
    at_most = sum(v <= row["edge_cutoff"] for v in values)
    below = sum(v < row["edge_cutoff"] for v in values)
    assert at_most >= 0.99 * n - 0.001 * n and below <= 0.99 * n + 0.001 * n


def test_similar_pairs_recall_and_exactness(spark, tiny):
    from pyspark.sql import functions as F

    from lookalike.plans.similarity import similarity_from_edges

    truth = {
        (r["actor_1"], r["actor_2"]): r["similarity"]
        for r in similarity_from_edges(spark, tiny).where((F.col("actor_1") < F.col("actor_2")) & (F.col("similarity") >= 0.8)).collect()
    }
    got = {(r["actor_1"], r["actor_2"]): r["similarity"] for r in approx.approx_similar_pairs(spark, tiny).collect()}
    assert set(got) <= set(truth)
    assert len(got) >= 0.9 * len(truth)
    assert all(got[k] == truth[k] for k in got)
