"""Scoring jobs: clean the quarter's edges and score wallet pairs.

The standard setting: edges of the 92 days ending 2022-12-31, edge percentile
99, popularity percentile 99.9, the ``contract_denylist`` table as written, and
the self filter.  Query functions here take the tables folder and return lazy
DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning
from ..operators.pairs import SCORING_BLOCK_SIZE, actor_norms as _actor_norms, cosine_scores
from ..sources.tables import read_table
from .ingest import QUARTER_DAYS, QUARTER_END, window_edges

EDGE_PERCENTILE = 99.0
ITEM_PERCENTILE = 99.9


def denylist_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "contract_denylist")


def quarter_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_edges(spark, tables_dir, QUARTER_END, QUARTER_DAYS)


def score_edges(
    edges: DataFrame,
    edge_percentile=EDGE_PERCENTILE,
    item_percentile=ITEM_PERCENTILE,
    denylist=None,
    block_size: int = SCORING_BLOCK_SIZE,
) -> DataFrame:
    """Clean edges and score every pair of actors sharing a kept item.

    Output ``actor_1, actor_2, similarity``: both orders of each pair and the
    diagonal; actors with no kept edge are absent; empty edges give an empty
    result.
    """
    kept = cleaning.clean_edges(edges, edge_percentile, item_percentile, denylist)
    return cosine_scores(kept, block_size=block_size)


def kept_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept edges of the standard setting (all filters on)."""
    edges = quarter_edges(spark, tables_dir)
    return cleaning.clean_edges(edges, EDGE_PERCENTILE, ITEM_PERCENTILE, denylist_table(spark, tables_dir))


def similarity_from_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary cosine similarity of wallets over the quarter's cleaned edges."""
    edges = quarter_edges(spark, tables_dir)
    return score_edges(edges, denylist=denylist_table(spark, tables_dir))


def cleaned_edges(
    spark: SparkSession,
    tables_dir: str,
    edge_filter: bool = True,
    item_filter: bool = True,
    denylist_filter: bool = True,
) -> DataFrame:
    """Kept edges with each optional filter switchable; thresholds from all edges."""
    edges = quarter_edges(spark, tables_dir)
    return cleaning.clean_edges(
        edges,
        EDGE_PERCENTILE if edge_filter else None,
        ITEM_PERCENTILE if item_filter else None,
        denylist_table(spark, tables_dir) if denylist_filter else None,
    )


def actor_norms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``actor, degree, norm`` after cleaning: the denominators of the scores."""
    return _actor_norms(kept_edges(spark, tables_dir))


def allowed_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items a run may score on: under the popularity cutoff and not denylisted."""
    edges = quarter_edges(spark, tables_dir)
    return cleaning.allowed_items(edges, ITEM_PERCENTILE, denylist_table(spark, tables_dir))


def heavy_actor_filter(spark: SparkSession, tables_dir: str, percent=EDGE_PERCENTILE) -> DataFrame:
    """Edges left after removing whole wallets whose total interactions exceed the percentile."""
    return cleaning.heavy_actor_filter(quarter_edges(spark, tables_dir), percent)


def heavy_item_filter(spark: SparkSession, tables_dir: str, percent=ITEM_PERCENTILE) -> DataFrame:
    """Edges left after removing items whose total interactions exceed the percentile."""
    return cleaning.heavy_item_filter(quarter_edges(spark, tables_dir), percent)


def contract_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receiver pairs scored by the wallets they share (the transposed similarity)."""
    scores = cosine_scores(kept_edges(spark, tables_dir), key="item", via="actor")
    return scores.select("item_1", "item_2", "similarity")


def multi_window_similarity(spark: SparkSession, tables_dir: str, windows=(7, 30, 92), end_date=QUARTER_END) -> DataFrame:
    """Scores over several trailing windows, each with its own thresholds."""
    denylist = denylist_table(spark, tables_dir)
    parts = []
    for days in windows:
        scores = score_edges(window_edges(spark, tables_dir, end_date, days), denylist=denylist)
        parts.append(scores.select(F.lit(int(days)).alias("window_days"), "*"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
