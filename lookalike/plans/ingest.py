"""Edge building jobs: from the daily logs of a window to the edge table.

Every function takes the folder holding the tables (``signed_transactions``,
``action_receipt_actions``, ...) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.paths import ACTIONS, MAINNET, TRANSACTIONS
from ..operators.interactions import RECEIPT, RECEIVER, SIGNER, count_edges, matched_records
from ..session import materialize
from ..sources.csv_logs import read_window
from ..sources.logs import log_table, require_files, window_rows, with_file_day

# The daily profile's window: 30 days ending 2022-12-12.
DEFAULT_END = "2022-12-12"
DEFAULT_DAYS = 30
# The whole quarter the logs cover: 92 days ending 2022-12-31.
QUARTER_END = "2022-12-31"
QUARTER_DAYS = 92


def window_logs(spark: SparkSession, tables_dir: str, end_date, days: int, network: str = MAINNET):
    """Transaction and action rows of the window's files; fails without transaction files."""
    tx = window_rows(log_table(spark, tables_dir, TRANSACTIONS), TRANSACTIONS, end_date, days, network)
    require_files(tx, f"{network} transaction")
    actions = window_rows(log_table(spark, tables_dir, ACTIONS), ACTIONS, end_date, days, network)
    return tx, actions


def window_edges(spark: SparkSession, tables_dir: str, end_date, days: int, network: str = MAINNET) -> DataFrame:
    """``actor, item, interactions`` of one window, materialized once for its several consumers."""
    tx, actions = window_logs(spark, tables_dir, end_date, days, network)
    return materialize(count_edges(matched_records(tx, actions)))


def csv_window_edges(spark: SparkSession, root: str, end_date, days: int, network: str = MAINNET) -> DataFrame:
    """The same edges from a store of headered CSV files; only files of the window are read."""
    tx = read_window(spark, root, TRANSACTIONS, [SIGNER, RECEIVER, RECEIPT], end_date, days, network, require=True)
    actions = read_window(spark, root, ACTIONS, ["receipt_id"], end_date, days, network)
    return materialize(count_edges(matched_records(tx, actions)))


def daily_edges_ingest(spark: SparkSession, tables_dir: str, end_date=DEFAULT_END, days: int = DEFAULT_DAYS) -> DataFrame:
    """Edges of a trailing window of mainnet daily files.

    Files are picked by network, log folder and the day in their name; both logs
    are deduplicated across files; a transaction counts when its receipt has an
    action in the same window; interactions are matched distinct records.
    """
    return window_edges(spark, tables_dir, end_date, days)


def matched_window_transactions(
    spark: SparkSession, tables_dir: str, end_date=DEFAULT_END, days: int = DEFAULT_DAYS
) -> DataFrame:
    """The distinct transaction records of a window whose receipt has an action.

    Records with a null signer or receiver are kept; edge counting drops them.
    """
    tx, actions = window_logs(spark, tables_dir, end_date, days)
    return matched_records(tx, actions)


def testnet_daily_edges(spark: SparkSession, tables_dir: str, end_date=QUARTER_END, days: int = QUARTER_DAYS) -> DataFrame:
    """The edge ingest against the test network; mainnet rows are never read."""
    return window_edges(spark, tables_dir, end_date, days, network="testnet")


def edges_by_day(spark: SparkSession, tables_dir: str, first_day="2022-10-01", last_day=QUARTER_END) -> DataFrame:
    """Edges of each single file day (a one-day window per day), in one distributed pass.

    A transaction re-exported in a later file counts on both days.
    """
    tx = with_file_day(log_table(spark, tables_dir, TRANSACTIONS), TRANSACTIONS)
    actions = with_file_day(log_table(spark, tables_dir, ACTIONS), ACTIONS)
    in_range = F.col("file_day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    records = matched_records(tx.where(in_range), actions.where(in_range), "file_day")
    return count_edges(records, "file_day").withColumnRenamed("file_day", "day")


def unmatched_receipts_report(
    spark: SparkSession, tables_dir: str, end_date=DEFAULT_END, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Per file day of a window: distinct records, and how many found an action of the window."""
    tx, actions = window_logs(spark, tables_dir, end_date, days)
    receipts = actions.select(F.col("receipt_id")).where(F.col("receipt_id").isNotNull()).distinct()
    records = tx.select("file_day", SIGNER, RECEIVER, RECEIPT).distinct()
    flagged = records.join(receipts, records[RECEIPT] == receipts["receipt_id"], "left").select(
        "file_day", F.col("receipt_id").isNotNull().alias("matched")
    )
    return flagged.groupBy("file_day").agg(
        F.count(F.lit(1)).alias("triples"),
        F.count_if(F.col("matched")).alias("matched"),
        F.count_if(~F.col("matched")).alias("unmatched"),
    )
