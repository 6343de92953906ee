"""From raw log rows to edges: who called what, and how often.

A transaction record is the triple (signer, receiver, receipt).  Records are
deduplicated across files, kept only when their receipt has at least one logged
action, and counted per (signer, receiver) pair.  The semi-join runs before the
deduplication: both are keyed by the receipt, so the distinct step reuses the
join's hash partitioning instead of shuffling again, and receipts are close to
unique, so no task gets a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIGNER = "signer_account_id"
RECEIVER = "receiver_account_id"
RECEIPT = "converted_into_receipt_id"
RECORD_FIELDS = (SIGNER, RECEIVER, RECEIPT)


def matched_records(transactions: DataFrame, actions: DataFrame, *extra_keys: str) -> DataFrame:
    """Distinct transaction records whose receipt has an action.

    ``extra_keys`` (such as a file day) must be present on both sides and are
    matched and kept as well.  Null receipts never match.
    """
    receipts = actions.select("receipt_id", *extra_keys).where(F.col("receipt_id").isNotNull()).distinct()
    records = transactions.select(*extra_keys, *RECORD_FIELDS)
    cond = [records[RECEIPT] == receipts["receipt_id"]] + [records[k] == receipts[k] for k in extra_keys]
    return records.join(receipts, cond, "left_semi").distinct()


def count_edges(records: DataFrame, *extra_keys: str) -> DataFrame:
    """Edges ``actor, item, interactions`` from matched records; null ids are dropped."""
    return (
        records.where(F.col(SIGNER).isNotNull() & F.col(RECEIVER).isNotNull())
        .groupBy(*extra_keys, F.col(SIGNER).alias("actor"), F.col(RECEIVER).alias("item"))
        .agg(F.count(F.lit(1)).alias("interactions"))
    )


def source_edges(interactions: DataFrame, actor: str, item: str, event: str) -> DataFrame:
    """Edges from any interaction table: distinct events per (actor, item).

    This is the entry point for a custom source: map its columns to an actor,
    an item and an event id, and the rest of the engine works unchanged.
    """
    return (
        interactions.where(F.col(event).isNotNull() & F.col(actor).isNotNull() & F.col(item).isNotNull())
        .groupBy(F.col(actor).alias("actor"), F.col(item).alias("item"))
        .agg(F.count_distinct(event).alias("interactions"))
    )
