"""Hand-built cases for ingestion, cleaning and scoring, including odd rows.

All account names, receipts and file names below are made up for the tests.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lookalike.functions.dates import trailing_window
from lookalike.operators import cleaning
from lookalike.operators.pairs import cosine_scores
from lookalike.plans import ingest
from lookalike.plans.similarity import score_edges
from lookalike.sources.logs import MissingInputError

TX = "mainnet/daily_data/transactions/"
ACT = "mainnet/daily_data/action_receipt_actions/"

INGEST_TX = [
    (TX + "2022-12-10/part.csv", "old", "dex", "r1"),
    (TX + "2022-12-11/part.csv", "alice", "dex", "r1"),
    (TX + "2022-12-11/part.csv", "alice", "dex", "r1"),
    (TX + "2022-12-11/part.csv", "alice", "dex", "r2"),
    (TX + "2022-12-11/part.csv", "bob", "dex", "r3"),
    (TX + "2022-12-11/part.csv", "bob", "nft", "r4"),
    (TX + "2022-12-12_tx.csv", "alice", "dex", "r2"),
    (TX + "2022-12-12_tx.csv", "carol", "nft", "r5"),
    (TX + "2022-12-12_tx.csv", "carol", "carol", "r6"),
    (TX + "2022-12-12_tx.csv", None, "dex", "r7"),
    (TX + "2022-12-12_tx.csv", "dave", "dex", "r8"),
    (TX + "2022-12-12_tx.csv", "erin", "dex", None),
    (TX + "2022-12-12.csv", "zed", "dex", "r1"),
    ("testnet/daily_data/transactions/2022-12-12/part.csv", "tess", "dex", "r1"),
]
INGEST_ACT = [
    (ACT + "2022-12-11/part.csv", "r1"),
    (ACT + "2022-12-11/part.csv", "r1"),
    (ACT + "2022-12-11/part.csv", "r2"),
    (ACT + "2022-12-12/part.csv", "r3"),
    (ACT + "2022-12-12/part.csv", "r5"),
    (ACT + "2022-12-12/part.csv", "r6"),
    (ACT + "2022-12-12/part.csv", "r7"),
    (ACT + "2022-12-12/part.csv", "r9"),
    (ACT + "2022-12-13/part.csv", "r8"),
]


@pytest.fixture
def ingest_tables(spark, scratch):
    tx = spark.createDataFrame(
        [(f"h{i}", *row[1:], row[0]) for i, row in enumerate(INGEST_TX)],
        "transaction_hash string, signer_account_id string, receiver_account_id string, "
        "converted_into_receipt_id string, blob_name string",
    )
    act = spark.createDataFrame([(r[1], r[0]) for r in INGEST_ACT], "receipt_id string, blob_name string")
    tx.write.parquet(os.path.join(scratch, "signed_transactions.parquet"))
    act.write.parquet(os.path.join(scratch, "action_receipt_actions.parquet"))
    return scratch


def test_ingest_window_dedup_and_match(spark, ingest_tables):
    edges = ingest.daily_edges_ingest(spark, ingest_tables, "2022-12-12", 2).collect()
    assert sorted(map(tuple, edges)) == [("alice", "dex", 2), ("bob", "dex", 1), ("carol", "carol", 1), ("carol", "nft", 1)]
    matched = ingest.matched_window_transactions(spark, ingest_tables, "2022-12-12", 2).collect()
    assert len(matched) == 6
    assert all(r["converted_into_receipt_id"] is not None for r in matched)


def test_ingest_rejects_bad_windows(spark, ingest_tables):
    with pytest.raises(ValueError):
        ingest.daily_edges_ingest(spark, ingest_tables, "2022-12-12", 0)
    with pytest.raises(MissingInputError):
        ingest.daily_edges_ingest(spark, ingest_tables, "2021-01-01", 5)


def test_trailing_window_ends_on_the_given_day():
    assert trailing_window("12122022", 30) == (dt.date(2022, 11, 13), dt.date(2022, 12, 12))


# Cleaning case: actor -> {item: interactions}; "bot" is heavy on one edge only.
CLEAN_CASE = {
    "alice": {"hub": 1, "dex": 2, "nft": 1},
    "bob": {"hub": 1, "dex": 1, "game": 3},
    "carol": {"hub": 2, "nft": 1, "spam": 1},
    "bot": {"hub": 1, "dex": 1, "game": 50, "spam": 1},
    "dave": {"hub": 1, "dave": 4},
    "erin": {"solo": 1},
}


@pytest.fixture
def clean_edges(spark):
    rows = [(a, i, n) for a, items in CLEAN_CASE.items() for i, n in items.items()]
    return spark.createDataFrame(rows, "actor string, item string, interactions bigint")


def test_thresholds(clean_edges):
    ce = clean_edges.select(cleaning.percentile_of(clean_edges, "interactions", 99)).first()[0]
    pop = cleaning.popularity(clean_edges)
    ci = pop.select(cleaning.percentile_of(pop, "popularity", 99.9)).first()[0]
    assert abs(ce - 43.1) < 1e-9
    assert abs(ci - 4.988) < 1e-9


@pytest.mark.parametrize(
    "edge_p, item_p, deny, kept, pairs",
    [
        (None, None, None, 15, 26),
        (None, None, ["spam"], 13, 26),
        (None, 99.9, None, 10, 15),
        (None, 99.9, ["spam"], 8, 13),
        (99, None, None, 14, 26),
        (99, None, ["spam"], 12, 26),
        (99, 99.9, None, 9, 15),
        (99, 99.9, ["spam"], 7, 13),
        (0, 0, [], 15, 26),
    ],
)
def test_every_filter_combination(clean_edges, edge_p, item_p, deny, kept, pairs):
    assert cleaning.clean_edges(clean_edges, edge_p, item_p, deny).count() == kept
    assert score_edges(clean_edges, edge_p, item_p, deny).count() == pairs


def test_thresholds_come_from_uncleaned_edges(clean_edges):
    assert cleaning.clean_edges(clean_edges, None, 99.9, ["hub"]).count() == 10
    assert cleaning.clean_edges(clean_edges, None, 50, None).count() == 7


def test_heavy_edge_cut_keeps_light_edges_of_the_same_actor(clean_edges):
    kept = cleaning.clean_edges(clean_edges, 99, 99.9, ["spam"]).where(F.col("actor") == "bot").collect()
    assert [r["item"] for r in kept] == ["dex"]


def test_scores_match_hand_computed_values(clean_edges):
    scores = {
        (r["actor_1"], r["actor_2"]): r["similarity"]
        for r in score_edges(clean_edges, 99, 99.9, ["spam"]).collect()
    }
    assert len(scores) == 13
    assert scores[("alice", "alice")] == 0.9999999999999998
    assert scores[("bot", "bot")] == 1.0
    assert scores[("alice", "bob")] == scores[("bob", "alice")] == 0.4999999999999999
    assert scores[("alice", "bot")] == 0.7071067811865475
    assert ("alice", "erin") not in scores


def test_three_item_diagonal_is_the_product_of_roots(spark):
    kept = spark.createDataFrame([("a", "x"), ("a", "y"), ("a", "z")], "actor string, item string")
    rows = cosine_scores(kept).collect()
    assert [(r["actor_1"], r["actor_2"], r["similarity"]) for r in rows] == [("a", "a", 1.0000000000000002)]


def test_empty_edges_give_an_empty_result(spark):
    empty = spark.createDataFrame([], "actor string, item string, interactions bigint")
    out = score_edges(empty, 99, 99.9, ["x"])
    assert out.count() == 0
    assert out.columns == ["actor_1", "actor_2", "similarity"]


def test_equal_popularity_cuts_nothing(spark):
    edges = spark.createDataFrame(
        [(a, i, 1) for a in ("a", "b", "c") for i in ("x", "y")], "actor string, item string, interactions bigint"
    )
    assert cleaning.clean_edges(edges, None, 99.9, None).count() == 6


def test_blocking_does_not_change_scores(clean_edges):
    plain = sorted(map(tuple, score_edges(clean_edges, None, None, None).collect()))
    blocked = sorted(map(tuple, score_edges(clean_edges, None, None, None, block_size=1).collect()))
    assert plain == blocked
