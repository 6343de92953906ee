"""Log health and activity reports over the raw daily logs.

Counts of "transactions" always mean distinct ``transaction_hash`` values, so
exact copies inside a file and re-exports in a later file count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.paths import ACTIONS, ENTITIES, MAINNET, TRANSACTIONS, entity_prefix, file_day
from ..operators.interactions import RECEIPT, RECEIVER, SIGNER, count_edges, matched_records
from ..session import materialize
from ..sources.logs import log_table, network_rows, with_file_day
from ..sources.tables import read_table
from .similarity import quarter_edges


def _mainnet_tx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network_rows(log_table(spark, tables_dir, TRANSACTIONS), TRANSACTIONS)


def late_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log and file day: rows, rows that happened before the file's day, and the largest lag."""
    parts = []
    for entity in ENTITIES:
        rows = with_file_day(log_table(spark, tables_dir, entity), entity)
        lag = F.datediff(F.col("file_day"), F.to_date("block_timestamp"))
        parts.append(
            rows.groupBy("file_day").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(lag > 0).alias("late_rows"),
                F.coalesce(F.max(F.when(lag > 0, lag)), F.lit(0)).cast("int").alias("max_lag_days"),
            ).select(F.lit(entity).alias("entity"), "*")
        )
    return parts[0].unionByName(parts[1])


def duplicate_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per network: rows, distinct rows, distinct hashes, and hashes exported in several files."""
    tx = log_table(spark, tables_dir, TRANSACTIONS)
    net = F.split_part(F.col("blob_name"), F.lit("/"), F.lit(1))
    rows = tx.groupBy(net.alias("network")).agg(F.count(F.lit(1)).alias("rows"))
    distinct_rows = (
        tx.distinct().groupBy(net.alias("network")).agg(F.count(F.lit(1)).alias("distinct_rows"))
    )
    per_hash = tx.groupBy(net.alias("network"), "transaction_hash").agg(
        F.count_distinct("blob_name").alias("files")
    )
    hashes = per_hash.groupBy("network").agg(
        F.count(F.lit(1)).alias("hashes"), F.count_if(F.col("files") > 1).alias("multi_file_hashes")
    )
    return rows.join(distinct_rows, "network").join(hashes, "network").select(
        "network", "rows", "distinct_rows", "hashes", "multi_file_hashes"
    )


def quarantine(tx: DataFrame, prefix_day: str = "file_day") -> tuple[DataFrame, DataFrame]:
    """Split transaction rows into (quarantined reasons, valid rows).

    A row cannot contribute an edge when its signer, receiver or receipt is
    null or empty, or when its file carries no day.  Quarantined output has one
    row per distinct (transaction_hash, blob_name, reason).
    """

    def missing(c):
        return F.col(c).isNull() | (F.col(c) == "")

    checks = [
        (missing(SIGNER), "null_signer"),
        (missing(RECEIVER), "null_receiver"),
        (missing(RECEIPT), "null_receipt"),
        (F.col(prefix_day).isNull(), "undated_file"),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(r)) for c, r in checks]), lambda x: x.isNotNull())
    flagged = tx.withColumn("_reasons", reasons)
    bad = (
        flagged.where(F.size("_reasons") > 0)
        .select("transaction_hash", "blob_name", F.explode("_reasons").alias("reason"))
        .distinct()
    )
    good = flagged.where(F.size("_reasons") == 0).drop("_reasons")
    return bad, good


def quarantined_and_edges(tx: DataFrame, actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The quarantined rows, written to their own table, and the edges of the valid rows."""
    bad, good = quarantine(tx)
    return materialize(bad), materialize(count_edges(matched_records(good, actions)))


def transactions_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mainnet daily transaction rows that cannot contribute an edge, with the reason."""
    tx = _mainnet_tx(spark, tables_dir).withColumn(
        "file_day", file_day("blob_name", entity_prefix(MAINNET, TRANSACTIONS))
    )
    bad, _ = quarantined_and_edges(tx, network_rows(log_table(spark, tables_dir, ACTIONS), ACTIONS))
    return bad


def wallet_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per signing wallet: transactions, receivers, active days, first and last seen, self calls, failures."""
    tx = _mainnet_tx(spark, tables_dir).where(F.col(SIGNER).isNotNull())
    per_hash = tx.groupBy(F.col(SIGNER).alias("signer"), "transaction_hash").agg(
        F.max((F.col(RECEIVER) == F.col(SIGNER)).cast("int")).alias("self_call"),
        F.max((F.col("status") == "FAILURE").cast("int")).alias("failed"),
        F.min("block_timestamp").alias("first_seen"),
        F.max("block_timestamp").alias("last_seen"),
    )
    totals = per_hash.groupBy("signer").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.coalesce(F.sum("self_call"), F.lit(0)).cast("bigint").alias("self_calls"),
        F.coalesce(F.sum("failed"), F.lit(0)).cast("bigint").alias("failed"),
    )
    receivers = (
        tx.where(F.col(RECEIVER).isNotNull())
        .select(F.col(SIGNER).alias("signer"), RECEIVER)
        .distinct()
        .groupBy("signer")
        .agg(F.count(F.lit(1)).alias("receivers"))
    )
    days = (
        tx.select(F.col(SIGNER).alias("signer"), F.to_date("block_timestamp").alias("d"))
        .distinct()
        .groupBy("signer")
        .agg(F.count("d").alias("active_days"))
    )
    return (
        totals.join(receivers, "signer", "left")
        .join(days, "signer", "left")
        .select(
            "signer",
            "transactions",
            F.coalesce(F.col("receivers"), F.lit(0)).alias("receivers"),
            F.coalesce(F.col("active_days"), F.lit(0)).alias("active_days"),
            F.col("first_seen").cast("timestamp_ntz").alias("first_seen"),
            F.col("last_seen").cast("timestamp_ntz").alias("last_seen"),
            "self_calls",
            "failed",
        )
    )


def contract_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per receiver and block day: distinct transactions and distinct signers."""
    tx = _mainnet_tx(spark, tables_dir).where(F.col(RECEIVER).isNotNull())
    return tx.groupBy(F.col(RECEIVER).alias("receiver"), F.to_date("block_timestamp").alias("day")).agg(
        F.count_distinct("transaction_hash").alias("transactions"),
        F.count_distinct(SIGNER).alias("users"),
    )


def wallet_category_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each wallet's interactions split over contract categories (uncleaned quarter edges)."""
    edges = quarter_edges(spark, tables_dir)
    cats = read_table(spark, tables_dir, "contracts").select(
        F.col("contract_account_id").alias("item"), F.lit(True).alias("_contract"), "category"
    )
    category = (
        F.when(F.col("_contract").isNull(), F.lit("not_contract"))
        .when(F.col("category").isNull(), F.lit("unknown"))
        .otherwise(F.col("category"))
    )
    mix = (
        edges.join(cats, "item", "left")
        .groupBy("actor", category.alias("category"))
        .agg(F.sum("interactions").cast("bigint").alias("interactions"))
    )
    total = F.sum("interactions").over(Window.partitionBy("actor"))
    return mix.withColumn("share", F.col("interactions") / total)
