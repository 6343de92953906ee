"""The same engine on another interaction log: customers who buy alike.

Order lines are the interactions (customer -> part, receipt = order key) and
shipped lines are the actions that confirm them, so an order line counts when
its order has a line shipped inside the window.  Everything after the mapping
is the wallet pipeline unchanged: edges, cleaning, blocked cosine scoring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import trailing_window
from ..operators.interactions import RECEIPT, RECEIVER, SIGNER, count_edges, matched_records
from ..session import materialize
from ..sources.tables import read_table
from .similarity import score_edges

# Parts left out of scoring in this setting, as a denylist.
PURCHASE_DENYLIST = ["p1", "p2", "p3"]


def purchase_edges(spark: SparkSession, tables_dir: str, end_date="1998-12-31", days: int | None = 365) -> DataFrame:
    """``actor, item, interactions`` of customers and parts; ``days=None`` takes every date."""
    orders = read_table(spark, tables_dir, "orders").select("o_orderkey", "o_custkey", "o_orderdate")
    lines = read_table(spark, tables_dir, "lineitem").select("l_orderkey", "l_partkey", "l_shipdate")
    if days is not None:
        start, end = trailing_window(end_date, days)
        orders = orders.where(F.to_date("o_orderdate").between(F.lit(start), F.lit(end)))
        lines_in_window = lines.where(F.to_date("l_shipdate").between(F.lit(start), F.lit(end)))
    else:
        lines_in_window = lines
    records = orders.join(lines, F.col("l_orderkey") == F.col("o_orderkey")).select(
        F.concat(F.lit("c"), F.col("o_custkey").cast("string")).alias(SIGNER),
        F.concat(F.lit("p"), F.col("l_partkey").cast("string")).alias(RECEIVER),
        F.col("o_orderkey").alias(RECEIPT),
    )
    shipped = lines_in_window.select(F.col("l_orderkey").alias("receipt_id"))
    return materialize(count_edges(matched_records(records, shipped)))


def purchase_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers scored by the parts they bought in the year ending 1998-12-31."""
    return score_edges(purchase_edges(spark, tables_dir), 99.0, 99.9, PURCHASE_DENYLIST)
