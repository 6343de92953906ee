"""Approximate operators: bounded memory per group, one pass, mergeable.

* Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``), which
  are exact while a group is small (they keep the hashes themselves) and have
  a relative standard error of about ``1.04 / sqrt(2^lg_k)`` beyond that.
  Unlike the older ``approx_count_distinct`` they never miscount tiny groups.
* Percentiles use ``percentile_approx`` (Greenwald-Khanna), whose rank error
  is at most ``n / accuracy`` on every run and whose answer is a value
  present in the data.
* Similar pairs use MinHash locality-sensitive hashing: actors whose item sets
  agree on all ``rows`` minimum hashes of some band become candidates, and
  candidates are then scored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .pairs import DEFAULT_BLOCK_SIZE, blocked_join, blocked_pairs, degrees

# lg of the register count: relative error ~0.8% (14) and ~0.1% (20).
DEFAULT_LG_K = 14
PRECISE_LG_K = 20


def approx_distinct(col: str | Column, lg_k: int = DEFAULT_LG_K) -> Column:
    """Estimated distinct non-null values of a column, as a BIGINT."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_percentile(col: str, percent: float, accuracy: int = 10_000) -> Column:
    """A value of ``col`` whose rank is within ``n / accuracy`` of ``percent`` of n."""
    return F.percentile_approx(col, F.lit(percent / 100.0), F.lit(accuracy))


def heavy_hitters(rows: DataFrame, key: str, event: str, phi: float, lg_k: int = PRECISE_LG_K) -> DataFrame:
    """Keys holding at least a ``phi`` share of distinct events, in one pass.

    One rollup computes a sketch per key and one for the whole table over the
    same scan; a key is reported when its estimated share reaches 0.95 phi, so
    keys at phi are kept and keys under 0.9 phi are dropped unless the
    estimate is off by more than five percent of phi.
    """
    sketches = rows.where(F.col(key).isNotNull() & F.col(event).isNotNull()).rollup(key).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(event, lg_k)).alias("est"), F.grouping_id().alias("_g")
    )
    total = sketches.where(F.col("_g") == 1).agg(F.max("est")).scalar()
    return (
        sketches.where(F.col("_g") == 0)
        .select(key, (F.col("est") / total).alias("share_estimate"))
        .where(F.col("share_estimate") >= F.lit(0.95 * phi))
    )


def minhash_candidates(
    kept: DataFrame, bands: int = 25, rows: int = 4, block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Unordered actor pairs (``actor_1 < actor_2``) that collide in at least one LSH band.

    A pair with Jaccard similarity J is a candidate with probability
    ``1 - (1 - J^rows)^bands``; binary cosine >= 0.8 implies J >= 0.64, which
    the defaults catch with probability above 0.99.
    """
    edges = kept.select("actor", "item").distinct()
    # Hash function j = band * rows + r; one row per (edge, band), the band's
    # minimums taken as separate aggregates.
    per_band = edges.select("actor", "item", F.explode(F.sequence(F.lit(0), F.lit(bands - 1))).alias("band"))
    buckets = (
        per_band.groupBy("actor", "band")
        .agg(*[F.min(F.xxhash64(F.col("item"), F.col("band") * rows + r)).alias(f"h{r}") for r in range(rows)])
        .select("actor", F.xxhash64("band", *[f"h{r}" for r in range(rows)]).alias("bucket"))
    )
    pairs = blocked_pairs(buckets, "bucket", "actor", block_size=block_size)
    return pairs.where(F.col("actor_1") < F.col("actor_2")).select("actor_1", "actor_2").distinct()


def exact_cosine(pairs: DataFrame, kept: DataFrame) -> DataFrame:
    """Exact binary cosine of the given actor pairs over the kept edges."""
    edges = kept.select("actor", "item").distinct()
    # A wallet with many candidates and many items fans out on both sides: block it.
    first = blocked_join(
        pairs.select("actor_1", "actor_2"), edges.withColumnRenamed("actor", "actor_1"), "actor_1", "actor_2", "item"
    )
    shared = (
        first.join(edges.withColumnRenamed("actor", "actor_2"), ["actor_2", "item"], "left_semi")
        .groupBy("actor_1", "actor_2")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    deg = degrees(edges)
    return (
        shared.join(deg.select(F.col("actor").alias("actor_1"), F.col("degree").alias("d1")), "actor_1")
        .join(deg.select(F.col("actor").alias("actor_2"), F.col("degree").alias("d2")), "actor_2")
        .select(
            "actor_1",
            "actor_2",
            (F.col("shared") / (F.sqrt(F.col("d1")) * F.sqrt(F.col("d2")))).alias("similarity"),
        )
    )
