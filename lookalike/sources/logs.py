"""Access to the two daily logs (signed transactions and receipt actions).

Each log row keeps the name of the object it was exported to (``blob_name``).
A run selects files, never rows, by their place in the store: the network,
granularity and entity folders, and the day written in the object name.  The
day-range test is also stated as a range on ``blob_name`` itself, which Parquet
can use to skip row groups, because a file's day is the text that follows the
folder prefix.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import trailing_window
from ..functions.paths import ACTIONS, DAILY, MAINNET, TRANSACTIONS, entity_prefix, file_day
from .tables import read_table

# Table that holds the rows of each log.
LOG_TABLES = {TRANSACTIONS: "signed_transactions", ACTIONS: "action_receipt_actions"}


class MissingInputError(FileNotFoundError):
    """A run found no input file where it needs at least one."""


def log_table(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    return read_table(spark, tables_dir, LOG_TABLES[entity])


def network_rows(rows: DataFrame, entity: str, network: str = MAINNET, granularity: str = DAILY) -> DataFrame:
    """Rows exported to files of one network, granularity and log, all days."""
    return rows.where(F.col("blob_name").startswith(entity_prefix(network, entity, granularity)))


def with_file_day(rows: DataFrame, entity: str, network: str = MAINNET, granularity: str = DAILY) -> DataFrame:
    """Rows of one log and network that carry a file day, with that day as ``file_day``."""
    prefix = entity_prefix(network, entity, granularity)
    return (
        network_rows(rows, entity, network, granularity)
        .withColumn("file_day", file_day("blob_name", prefix))
        .where(F.col("file_day").isNotNull())
    )


def window_rows(
    rows: DataFrame,
    entity: str,
    end_date,
    days: int,
    network: str = MAINNET,
    granularity: str = DAILY,
) -> DataFrame:
    """Rows from the files of the window's days; names without a day are skipped."""
    start, end = trailing_window(end_date, days)
    prefix = entity_prefix(network, entity, granularity)
    name = F.col("blob_name")
    # Range on the name first (pushed to the scan), then the exact day test.
    lower = prefix + start.isoformat()
    upper = prefix + (end + dt.timedelta(days=1)).isoformat()
    return (
        rows.where(name.startswith(prefix) & (name >= F.lit(lower)) & (name < F.lit(upper)))
        .withColumn("file_day", file_day(name, prefix))
        .where(F.col("file_day").between(F.lit(start), F.lit(end)))
    )


def require_files(rows: DataFrame, what: str) -> None:
    """Fail when the selected rows come from no file at all."""
    if not rows.select("blob_name").take(1):
        raise MissingInputError(f"no {what} file falls in the requested window")
