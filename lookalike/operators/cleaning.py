"""Edge cleaning before scoring.

Four filters, each optional except the last:

* edge filter: keep edges whose ``interactions`` is at or below the p-th
  percentile of all edges' interactions (drops single heavy edges);
* item filter: keep items whose popularity (number of edges) is at or below the
  p-th percentile of popularity over items (drops the few items that would
  dominate the pair count);
* denylist: drop named items, matched exactly (case and white space count);
* self filter: drop edges whose actor equals the item.

Both thresholds always come from the uncleaned edges, whatever else is on.  A
percentile of ``None`` or ``0`` or an empty denylist switches that filter off.
Percentiles are exact and interpolate linearly at position ``(n - 1) p / 100``;
Spark's ``percentile`` keeps one counter per distinct value, which stays small
for integer counts, and the thresholds enter the plan as scalar subqueries, so
no value makes a round trip through the driver.
"""

from __future__ import annotations

from decimal import Decimal
from typing import Iterable, Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DenyList = Union[None, Iterable[str], DataFrame]


def fraction(percent) -> float:
    """Percent to a fraction without binary noise: 99.9 -> 0.999."""
    return float(Decimal(str(percent)) / Decimal(100))


def is_on(percent) -> bool:
    return percent is not None and float(percent) != 0.0


def percentile_of(df: DataFrame, column: str, percent) -> Column:
    """Exact interpolated percentile of a column, as a scalar-subquery column."""
    return df.agg(F.percentile(F.col(column), F.lit(fraction(percent)))).scalar()


def popularity(edges: DataFrame) -> DataFrame:
    """``item, popularity``: edges per item, i.e. distinct actors since edges are unique."""
    return edges.groupBy("item").agg(F.count(F.lit(1)).alias("popularity"))


def denylist_values(denylist: DenyList, column: str = "contract_account_id"):
    """A denylist given as names (a setting) as a sorted list; a table as its distinct names, to join with."""
    if denylist is None:
        return []
    if isinstance(denylist, DataFrame):
        return denylist.select(F.col(column).alias("item")).where(F.col("item").isNotNull()).distinct()
    return sorted({str(v) for v in denylist})


def not_denied(edges: DataFrame, denylist) -> DataFrame:
    """Drop edges to denylisted items (exact match)."""
    values = denylist_values(denylist)
    if isinstance(values, DataFrame):
        return edges.join(values, "item", "left_anti")
    if not values:
        return edges
    return edges.where(~F.col("item").isin(values))


def with_popularity(edges: DataFrame) -> DataFrame:
    """Attach each edge's item popularity (edges per item over ``edges``)."""
    return edges.join(popularity(edges), "item")


def clean_edges(
    edges: DataFrame,
    edge_percentile=99.0,
    item_percentile=99.9,
    denylist: DenyList = None,
    keep_popularity: bool = False,
) -> DataFrame:
    """Apply the enabled filters in one pass; thresholds come from ``edges`` as given.

    With ``keep_popularity`` the result keeps the item's uncleaned popularity,
    which later stages use as an upper bound of the item's kept size.
    """
    kept = with_popularity(edges) if (is_on(item_percentile) or keep_popularity) else edges
    cond = F.col("actor") != F.col("item")
    if is_on(edge_percentile):
        cond = cond & (F.col("interactions") <= percentile_of(edges, "interactions", edge_percentile))
    if is_on(item_percentile):
        cond = cond & (F.col("popularity") <= percentile_of(popularity(edges), "popularity", item_percentile))
    kept = not_denied(kept.where(cond), denylist)
    cols = ["actor", "item", "interactions"] + (["popularity"] if keep_popularity else [])
    return kept.select(*cols)


def edge_flags(edges: DataFrame, edge_percentile=99.0, item_percentile=99.9, denylist: DenyList = None) -> DataFrame:
    """Each edge with its popularity and what each filter, taken alone, says about it.

    Adds ``popularity`` and booleans ``cut_edge``, ``cut_item``, ``cut_denylist``,
    ``cut_self`` (a switched-off filter never cuts) and ``kept``.
    """
    flagged = with_popularity(edges)
    if is_on(edge_percentile):
        cut_edge = F.col("interactions") > percentile_of(edges, "interactions", edge_percentile)
    else:
        cut_edge = F.lit(False)
    if is_on(item_percentile):
        cut_item = F.col("popularity") > percentile_of(popularity(edges), "popularity", item_percentile)
    else:
        cut_item = F.lit(False)
    values = denylist_values(denylist)
    if isinstance(values, DataFrame):
        marks = values.select("item", F.lit(True).alias("_denied"))
        flagged = flagged.join(marks, "item", "left")
        cut_deny = F.coalesce(F.col("_denied"), F.lit(False))
    else:
        cut_deny = F.col("item").isin(values) if values else F.lit(False)
    flagged = flagged.select(
        "actor",
        "item",
        "interactions",
        "popularity",
        cut_edge.alias("cut_edge"),
        cut_item.alias("cut_item"),
        cut_deny.alias("cut_denylist"),
        (F.col("actor") == F.col("item")).alias("cut_self"),
    )
    any_cut = F.col("cut_edge") | F.col("cut_item") | F.col("cut_denylist") | F.col("cut_self")
    return flagged.withColumn("kept", ~any_cut)


def allowed_items(edges: DataFrame, item_percentile=99.9, denylist: DenyList = None) -> DataFrame:
    """Items at or under the popularity cutoff, minus the denylist: ``item, popularity``."""
    pop = popularity(edges)
    if is_on(item_percentile):
        pop = pop.where(F.col("popularity") <= percentile_of(pop, "popularity", item_percentile))
    return not_denied(pop, denylist)


def heavy_actor_filter(edges: DataFrame, percent=99.0) -> DataFrame:
    """Drop every edge of actors whose total interactions exceed the percentile over actors."""
    if not is_on(percent):
        return edges
    totals = edges.groupBy("actor").agg(F.sum("interactions").alias("total"))
    light = totals.where(F.col("total") <= percentile_of(totals, "total", percent)).select("actor")
    return edges.join(light, "actor", "left_semi").select(*edges.columns)


def heavy_item_filter(edges: DataFrame, percent=99.9) -> DataFrame:
    """Drop every edge of items whose total interactions exceed the percentile over items."""
    if not is_on(percent):
        return edges
    totals = edges.groupBy("item").agg(F.sum("interactions").alias("total"))
    light = totals.where(F.col("total") <= percentile_of(totals, "total", percent)).select("item")
    return edges.join(light, "item", "left_semi").select(*edges.columns)
