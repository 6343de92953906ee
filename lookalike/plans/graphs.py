"""Graph jobs: clusters of similar wallets, owner clusters from wallet-to-wallet
calls, account importance in the call graph, and wallet communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.paths import TRANSACTIONS
from ..operators.graph import connected_components, label_propagation, pagerank
from ..operators.interactions import RECEIVER, SIGNER
from ..sources.logs import log_table, network_rows
from ..sources.tables import read_table
from .similarity import similarity_from_edges


def strong_links(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.where((F.col("actor_1") != F.col("actor_2")) & (F.col("similarity") >= threshold))


def similarity_graph_components(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Connected components of the graph of wallet pairs scoring at least ``threshold``."""
    links = strong_links(similarity_from_edges(spark, tables_dir), threshold)
    comps = connected_components(links, "actor_1", "actor_2")
    return comps.select(F.col("node").alias("wallet"), "component", "size")


def _mainnet_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = network_rows(log_table(spark, tables_dir, TRANSACTIONS), TRANSACTIONS)
    return tx.select(F.col(SIGNER).alias("src"), F.col(RECEIVER).alias("dst")).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))
    )


def transfer_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of accounts linked by calls to receivers that are not contracts."""
    contracts = read_table(spark, tables_dir, "contracts").select(F.col("contract_account_id").alias("dst"))
    links = _mainnet_calls(spark, tables_dir).join(contracts, "dst", "left_anti")
    comps = connected_components(links, "src", "dst")
    return comps.select(F.col("node").alias("account"), "component", "size")


def account_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of accounts in the directed call graph (distinct signer -> receiver pairs)."""
    ranks = pagerank(_mainnet_calls(spark, tables_dir), "src", "dst")
    return ranks.select(F.col("node").alias("account"), "rank")


def wallet_communities(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Communities of densely linked wallets in the strong-similarity graph (label propagation)."""
    links = strong_links(similarity_from_edges(spark, tables_dir), threshold)
    comms = label_propagation(links, "actor_1", "actor_2", "similarity")
    return comms.select(F.col("node").alias("wallet"), "community", "size")
