"""Jobs built on the standard scores and kept edges: ids for matrix export,
per-wallet lookups, recommendations and screens against labelled wallets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.paths import ACTIONS
from ..operators import cleaning
from ..operators.indexing import encode_edges, side_ids
from ..operators.interactions import source_edges
from ..operators.pairs import blocked_pairs, cosine_scores
from ..operators.ranking import recommend_items, top_k_per_group
from ..session import materialize
from ..sources.logs import log_table, network_rows
from ..sources.tables import read_table
from .similarity import (
    EDGE_PERCENTILE,
    ITEM_PERCENTILE,
    denylist_table,
    kept_edges,
    quarter_edges,
    score_edges,
    similarity_from_edges,
)


def dense_wallet_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``side, key, id``: gap-free ids of kept actors and kept items, each side on its own."""
    actors, items = side_ids(kept_edges(spark, tables_dir))
    return actors.select(F.lit("actor").alias("side"), "key", "id").unionByName(
        items.select(F.lit("item").alias("side"), "key", "id")
    )


def encoded_incidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The kept incidence matrix as integer coordinates ``actor_id, item_id``."""
    kept = kept_edges(spark, tables_dir)
    actors, items = side_ids(kept)
    return encode_edges(kept, actors, items)


def decoded_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared items per ordered pair of actor ids, with the names behind the ids."""
    kept = kept_edges(spark, tables_dir)
    actors, items = side_ids(kept)
    coded = kept.select("actor", "item").join(
        actors.select(F.col("key").alias("actor"), F.col("id").alias("actor_id")), "actor"
    )
    pairs = blocked_pairs(coded, "item", "actor", carry=("actor_id",))
    return pairs.groupBy("actor_id_1", "actor_id_2", "actor_1", "actor_2").agg(
        F.count(F.lit(1)).alias("shared")
    )


def topk_similar(scores: DataFrame, k: int = 10) -> DataFrame:
    off = scores.where(F.col("actor_1") != F.col("actor_2"))
    ranked = top_k_per_group(off, "actor_1", [F.col("similarity").desc(), F.col("actor_2").asc()], k)
    return ranked.select("actor_1", "actor_2", "similarity", F.col("rank").cast("int"))


def similarity_topk_per_wallet(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each wallet's k most similar other wallets: the lookup a similarity service answers."""
    return topk_similar(similarity_from_edges(spark, tables_dir), k)


def shared_contracts_explain(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each top match, the sorted kept items both wallets use."""
    kept = materialize(kept_edges(spark, tables_dir).select("actor", "item"))
    top = topk_similar(cosine_scores(kept), k)
    first = top.select("actor_1", "actor_2").join(kept.withColumnRenamed("actor", "actor_1"), "actor_1")
    both = first.join(kept.withColumnRenamed("actor", "actor_2"), ["actor_2", "item"], "left_semi")
    return both.groupBy("actor_1", "actor_2").agg(F.array_sort(F.collect_set("item")).alias("shared_items"))


def contract_recommendations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Items that similar wallets use and the wallet does not, top k per wallet."""
    kept = materialize(kept_edges(spark, tables_dir))
    # The votes read the scores twice: for the size of each neighbour's list and for the join.
    return recommend_items(materialize(cosine_scores(kept)), kept, k)


def bot_lookalike_wallets(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Wallets scoring at least ``threshold`` against a wallet labelled as a bot."""
    labels = read_table(spark, tables_dir, "wallet_labels")
    seeds = labels.where(F.col("is_bot") == 1).select(F.col("account_id").alias("actor_1"))
    scores = similarity_from_edges(spark, tables_dir)
    hits = scores.join(seeds, "actor_1", "left_semi").where(
        (F.col("actor_1") != F.col("actor_2")) & (F.col("similarity") >= F.lit(threshold) - F.lit(1e-12))
    )
    known = labels.select(F.col("account_id").alias("actor_2"), F.col("is_bot").alias("labelled"))
    return hits.join(known, "actor_2", "left").select(
        F.col("actor_1").alias("seed"), F.col("actor_2").alias("wallet"), "similarity", "labelled"
    )


def new_wallet_lookalikes(
    spark: SparkSession, tables_dir: str, first_day="2022-10-01", last_day="2022-12-31", k: int = 5
) -> DataFrame:
    """For wallets created in the window, their k most similar older wallets."""
    accounts = read_table(spark, tables_dir, "accounts")
    created = F.to_date("created_at")
    new = accounts.where(created.between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))).select(
        F.col("account_id").alias("actor_1")
    )
    older = accounts.where(F.col("created_at").isNull() | (created < F.lit(first_day).cast("date"))).select(
        F.col("account_id").alias("actor_2")
    )
    scores = similarity_from_edges(spark, tables_dir)
    cand = scores.join(new, "actor_1", "left_semi").join(older, "actor_2", "left_semi")
    ranked = top_k_per_group(cand, "actor_1", [F.col("similarity").desc(), F.col("actor_2").asc()], k)
    return ranked.select(
        F.col("actor_1").alias("new_wallet"),
        F.col("actor_2").alias("older_wallet"),
        "similarity",
        F.col("rank").cast("int"),
    )


def code_hash_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores where all contracts running the same code count as one item.

    Self edges and denylisted items are dropped on the original ids; items are
    then mapped to their code hash (or kept when not a contract), interactions
    summed, and the mapped edges cleaned and scored like the standard run.
    """
    edges = quarter_edges(spark, tables_dir)
    denylist = denylist_table(spark, tables_dir)
    base = cleaning.not_denied(edges.where(F.col("actor") != F.col("item")), denylist)
    code = read_table(spark, tables_dir, "contracts").select(
        F.col("contract_account_id").alias("item"), "code_hash"
    )
    mapped = (
        base.join(code, "item", "left")
        .groupBy("actor", F.coalesce(F.col("code_hash"), F.col("item")).alias("item"))
        .agg(F.sum("interactions").cast("bigint").alias("interactions"))
    )
    return score_edges(materialize(mapped), EDGE_PERCENTILE, ITEM_PERCENTILE, None)


def action_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges from the action log: predecessor account to executing receiver, distinct receipts."""
    actions = network_rows(log_table(spark, tables_dir, ACTIONS), ACTIONS)
    return materialize(
        source_edges(actions, "receipt_predecessor_account_id", "receipt_receiver_account_id", "receipt_id")
    )


def action_graph_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similarity of predecessor accounts by the receivers their receipts executed on."""
    return score_edges(action_edges(spark, tables_dir), denylist=denylist_table(spark, tables_dir))
