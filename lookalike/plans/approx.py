"""Approximate jobs for tables too large to count exactly in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.paths import TRANSACTIONS
from ..operators import cleaning
from ..operators.interactions import RECEIVER, SIGNER
from ..operators.sketches import approx_distinct, approx_percentile, exact_cosine, heavy_hitters, minhash_candidates
from ..sources.logs import log_table, network_rows
from .similarity import EDGE_PERCENTILE, ITEM_PERCENTILE, kept_edges, quarter_edges


def _mainnet_tx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network_rows(log_table(spark, tables_dir, TRANSACTIONS), TRANSACTIONS)


def approx_daily_active_wallets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct signing wallets per block day (late rows count on their block day)."""
    tx = _mainnet_tx(spark, tables_dir).where(F.col(SIGNER).isNotNull())
    return tx.groupBy(F.to_date("block_timestamp").alias("day")).agg(
        approx_distinct(SIGNER).alias("active_wallets_estimate")
    )


def approx_receiver_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct signers per receiver over all data."""
    tx = _mainnet_tx(spark, tables_dir).where(F.col(SIGNER).isNotNull() & F.col(RECEIVER).isNotNull())
    return tx.groupBy(F.col(RECEIVER).alias("receiver")).agg(approx_distinct(SIGNER).alias("users_estimate"))


def approx_heavy_receivers(spark: SparkSession, tables_dir: str, phi: float = 0.01) -> DataFrame:
    """Receivers taking at least ``phi`` of all distinct transactions, with estimated shares."""
    tx = _mainnet_tx(spark, tables_dir)
    hits = heavy_hitters(tx, RECEIVER, "transaction_hash", phi)
    return hits.select(F.col(RECEIVER).alias("receiver"), "share_estimate")


def approx_edge_cutoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both cleaning thresholds within a rank error of 0.1 percent, plus exact sizes."""
    edges = quarter_edges(spark, tables_dir)
    pop = cleaning.popularity(edges)
    sizes = edges.agg(F.count(F.lit(1)).alias("edges"), approx_percentile("interactions", EDGE_PERCENTILE).alias("ec"))
    items = pop.agg(F.count(F.lit(1)).alias("items"), approx_percentile("popularity", ITEM_PERCENTILE).alias("ic"))
    return sizes.select(
        "edges",
        F.col("ec").cast("double").alias("edge_cutoff"),
        items.select("items").scalar().alias("items"),
        items.select(F.col("ic").cast("double")).scalar().alias("item_cutoff"),
    )


def approx_similar_pairs(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """Wallet pairs of similarity at least ``threshold``, found by MinHash LSH and scored exactly."""
    kept = kept_edges(spark, tables_dir).select("actor", "item")
    scored = exact_cosine(minhash_candidates(kept), kept)
    return scored.where(F.col("similarity") >= threshold)
