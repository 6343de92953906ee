"""Streams that forget: what they remember stays flat, what they drop is counted.  All transactions are made up."""

import datetime as dt
import os

from lookalike.functions.paths import ACTIONS, TRANSACTIONS
from lookalike.streaming.jobs import ACTION_SCHEMA, TRANSACTION_SCHEMA, BoundedReceiptMatch, CleanTransactions

FIRST = dt.datetime(2022, 10, 1, 23, 30)


def _transaction(name, happened, file_day, **changed):
    fields = {
        "transaction_hash": name, "block_height": 1, "block_timestamp": happened, "signer_account_id": "a", "nonce": 1,
        "receiver_account_id": "b", "converted_into_receipt_id": f"r-{name}", "status": "SUCCESS_VALUE",
        "receipt_conversion_gas_burnt": 1, "receipt_conversion_tokens_burnt": "1",
        "blob_name": f"mainnet/daily_data/transactions/{file_day:%Y-%m-%d}/part.csv",
    }
    return tuple((fields | changed).values())


def test_memory_stays_flat_and_no_row_on_time_is_lost(spark, scratch):
    landing = os.path.join(scratch, "tx")
    remembered, expected, n_late = [], [], 0
    for i in range(12):
        day = FIRST + dt.timedelta(days=i)
        rows = [_transaction(f"{i}-{k}", day, day, signer_account_id=None if k == 0 else "a") for k in range(20)]
        expected += [r[:-1] for r in rows]
        before, older = day - dt.timedelta(days=1), day - dt.timedelta(days=2)
        if i:
            rows += [_transaction(f"{i - 1}-{k}", before, day, signer_account_id=None if k == 0 else "a") for k in range(20)]  # exported again
            late = _transaction(f"next-day-{i}", before, day)
            rows.append(late)
            expected.append(late[:-1])
        rows += [_transaction(f"too-late-{i}", older, day)] * 2
        n_late += 2
        spark.createDataFrame(rows, TRANSACTION_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        if i not in (3, 6):  # two days in one run
            query = CleanTransactions(spark, scratch).run(landing)  # a restart each time
            remembered.append(max(o.numRowsTotal for p in query.recentProgress[-1:] for o in p.stateOperators))
    job = CleanTransactions(spark, scratch)
    got = [tuple(r) for r in job.transactions().collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert job.late_rows().first()["late_rows"] == n_late
    assert max(remembered) <= 4 * 21 and remembered[-1] <= remembered[3]


def test_rows_behind_the_watermark_are_counted(spark, scratch):
    tx, actions = os.path.join(scratch, TRANSACTIONS), os.path.join(scratch, ACTIONS)
    job = BoundedReceiptMatch(spark, os.path.join(scratch, "job"))

    def land(name, happened, file_day):
        spark.createDataFrame([_transaction(name, happened, file_day)], TRANSACTION_SCHEMA).write.mode("append").parquet(tx)
        blob = f"mainnet/daily_data/{ACTIONS}/{file_day:%Y-%m-%d}/part.csv"
        action = (f"r-{name}", 0, "TRANSFER", None, "a", "b", 1, happened, blob)
        spark.createDataFrame([action], ACTION_SCHEMA).write.mode("append").parquet(actions)
        job.run(tx, actions)

    land("early", FIRST, FIRST)
    land("later", FIRST + dt.timedelta(days=9), FIRST + dt.timedelta(days=9))
    assert job.late_rows().first()["late_rows"] == 0
    land("late", FIRST + dt.timedelta(days=4), FIRST + dt.timedelta(days=9))  # five days behind
    assert job.late_rows().first()["late_rows"] == 2  # the transaction and its action
    assert sum(r["interactions"] for r in job.edges().collect()) == 2
