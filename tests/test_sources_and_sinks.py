"""CSV store reading, versioned replacement, document merge and purge, settings.

Account names, receipts and settings below are made up for the tests.
"""

import os

import pytest


def _write(root, name, text):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


SETTINGS = [
    ("good", 1, "START_DATE", "12122022"),
    ("good", 2, "DATES_RANGE", " 30 "),
    ("good", 3, "REMOVE_CONTRACTS", "a.near,, b.near"),
    ("good", 4, "REMOVE_WALLETS_PERCENTILE", "99"),
    ("good", 5, "REMOVE_CONTRACTS_PERCENTILE", "99.9"),
    ("good", 6, "DATA_NETWORK", "mainnet"),
    ("good", 7, "DATA_GRANULARITY", "daily"),
    ("good", 8, "OUTPUT_COLLECTION", " out "),
    ("good", 9, "DATES_RANGE", "7"),
    ("good", 10, "# note", None),
    ("bad", 1, "START_DATE", "31022022"),
    ("bad", 2, "DATES_RANGE", "0"),
    ("bad", 3, "REMOVE_WALLETS_PERCENTILE", "99,5"),
    ("bad", 4, "REMOVE_CONTRACTS_PERCENTILE", "101"),
    ("bad", 5, "DATA_NETWORK", "testnet"),
    ("bad", 6, "DATA_GRANULARITY", "daily"),
    ("bad", 7, "OUTPUT_COLLECTION", ""),
]


def _csv_log(root, entity, day, header, rows):
    text = "\n".join([header, *rows]) + "\n"
    _write(root, f"mainnet/daily_data/{entity}/{day}/part.csv", text)


def test_ingest_reads_whole_files_by_header_once(spark, scratch):
    from lookalike.functions.paths import ACTIONS
    from lookalike.streaming.jobs import ACTION_SCHEMA, ingest_files

    columns = [c.split()[0] for c in ACTION_SCHEMA.split(", ")][:-1]

    def land(day, names):
        values = {"receipt_id": "r" + day[-1], "action_kind": "TRANSFER"}
        _csv_log(f"{scratch}/landing", ACTIONS, day, ",".join(names), [",".join(values.get(c, "") for c in names)] * 3)

    for day, names in (("2022-12-01", columns), ("2022-12-02", columns[::-1])):
        land(day, names)
        ingest_files(spark, f"{scratch}/landing", f"{scratch}/raw", ACTIONS)
    rows = spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/raw/{ACTIONS}")
    got = {(r["receipt_id"], r["action_kind"]): r["count"] for r in rows.groupBy("receipt_id", "action_kind").count().collect()}
    assert got == {("r1", "TRANSFER"): 3, ("r2", "TRANSFER"): 3}
