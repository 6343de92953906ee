"""How well recommendations made on earlier days predict what wallets do later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import clean_edges
from ..operators.pairs import cosine_scores
from ..operators.ranking import items_by_popularity, popular_unknown_ranks, recommend_items
from ..session import materialize
from .ingest import window_edges
from .similarity import EDGE_PERCENTILE, ITEM_PERCENTILE, denylist_table


def _outcome(method: str, recommended: DataFrame, hits: DataFrame, new_edges: DataFrame) -> DataFrame:
    """One row of counts and ratios; the inputs hold one row per pair."""
    counts = recommended.agg(F.count_distinct("actor").alias("wallets"), F.count(F.lit(1)).alias("recommended"))
    n_hits, n_new = (df.agg(F.count(F.lit(1))).scalar() for df in (hits, new_edges))
    row = counts.select(F.lit(method).alias("method"), "wallets", "recommended", n_hits.alias("hits"), n_new.alias("new_edges"))
    ratios = [F.try_divide("hits", F.col(n).cast("double")).alias(name) for name, n in (("precision", "recommended"), ("recall", "new_edges"))]
    return row.select("*", *ratios)


def backtest_recommendations(past: DataFrame, kept: DataFrame, future: DataFrame, k: int = 10) -> DataFrame:
    """Compare items of similar wallets with popular ones as predictions of ``future`` edges.

    ``kept`` are the cleaned edges of ``past``.  An item is new to a wallet if it is
    another account and has no past edge from it, cleaned away or not.
    """
    wallets = kept.select("actor").distinct()
    known = materialize(past.select("actor", "item").unionByName(wallets.select("actor", F.col("actor").alias("item"))).distinct())
    new_edges = future.select("actor", "item").join(wallets, "actor", "left_semi").join(known, ["actor", "item"], "left_anti")
    new_edges = materialize(new_edges)

    similar = materialize(recommend_items(materialize(cosine_scores(kept)), kept, k, known=known, digits=9))
    ranks = materialize(items_by_popularity(kept))
    popular = materialize(popular_unknown_ranks(kept, ranks, known, k))
    by_rank = new_edges.join(ranks, "item").select("actor", "rank")
    return _outcome("similar_wallets", similar, similar.join(new_edges, ["actor", "item"], "left_semi"), new_edges).unionByName(
        _outcome("most_popular", popular, popular.join(by_rank, ["actor", "rank"], "left_semi"), new_edges)
    )


def recommendation_backtest(
    spark: SparkSession, tables_dir: str, past_end="2022-11-30", past_days: int = 61, future_end="2022-12-31", future_days: int = 31
) -> DataFrame:
    """Recommend from October and November, and see which receivers wallets took up in December."""
    past = window_edges(spark, tables_dir, past_end, past_days)
    kept = materialize(clean_edges(past, EDGE_PERCENTILE, ITEM_PERCENTILE, denylist_table(spark, tables_dir)))
    return backtest_recommendations(past, kept, window_edges(spark, tables_dir, future_end, future_days))
