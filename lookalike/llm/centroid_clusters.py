"""Clusters of vectors around integer centroids, found by a progressive search.

Vectors become integers, and a Walsh-Hadamard transform turns them and the centroids
into coefficients without rounding.  A squared distance is the sum of the squared
differences of all coefficients, divided by their number, and the first ones, with
the fewest changes of sign, hold the coarse shape.  The search sums them up from
coarse to fine.  Whatever exceeds the full distance of the most promising centroid
is strictly worse and goes; those left finish all 64, so the nearest is exact.

The transform is linear: a centroid's new place comes from the summed coefficients
of its vectors.  Each task sends one sum for each cluster, so no vector moves and no
cluster is gathered, however many vectors are alike.

Only vectors with exactly 64 components take part, none null, non-finite or of 2**17
and more in size, whose distances would leave 64-bit integers.  Each row is a vector
of its own, repeated rows and null ids included.  With fewer vectors than clusters,
each starts one; an empty table gives an empty result.  Other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table

COMPONENTS = 64
CLUSTERS = 8
ROUNDS = 10
SCALE = 1024  # steps to the unit
LARGEST = 2.0**17
STEPS = (4, 12, 48)  # coefficients that the search adds at a time
EXACT_IN_64_BITS = 2**27  # coefficients up to this size have 64-bit sums of squares
BATCH_ROWS = 8192

CLUSTERED = "vec_id long, cluster int, distance long"


def _coarse_order() -> np.ndarray:
    """The places of coefficients in the order of how often their pattern changes sign."""
    parity = np.array([[bin(i & j).count("1") % 2 for j in range(COMPONENTS)] for i in range(COMPONENTS)])
    return np.argsort((np.diff(parity, axis=1) != 0).sum(axis=1))


COARSE_FIRST = _coarse_order()


def transform(rows: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard coefficients of each row of 64 integers, by 6 rounds of sums and differences.

    Applied twice it gives 64 times the rows.
    """
    out = rows
    for step in (1 << i for i in range(COMPONENTS.bit_length() - 1)):
        pairs = out.reshape(len(rows), COMPONENTS // (2 * step), 2, step)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), COMPONENTS)
    return out


def nearest_centroids(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centroid (the smaller number of equals) and the squared distance, all given by coefficients."""
    if max(np.abs(rows).max(initial=0), np.abs(centroids).max(initial=0)) > EXACT_IN_64_BITS:
        rows, centroids = rows.astype(object), centroids.astype(object)  # Python's integers have no limit
    rows, centroids = rows[:, COARSE_FIRST], centroids[:, COARSE_FIRST]

    def squares(some: np.ndarray, of: np.ndarray, first: int, last: int) -> np.ndarray:
        return ((rows[some, first:last] - centroids[of, first:last]) ** 2).sum(axis=1)

    row, centroid = (x.ravel() for x in np.indices((len(rows), len(centroids))))
    so_far, done = squares(row, centroid, 0, STEPS[0]), STEPS[0]
    promising = so_far.reshape(len(rows), -1).argmin(axis=1)
    every = np.arange(len(rows))
    limit = squares(every, promising, 0, COMPONENTS)
    for step in STEPS[1:]:
        left = so_far <= limit[row]
        row, centroid, so_far = row[left], centroid[left], so_far[left]
        so_far = so_far + squares(row, centroid, done, done + step)
        done += step
    order = np.lexsort((centroid, so_far, row)) if so_far.dtype != object else np.array(
        sorted(range(len(row)), key=lambda i: (row[i], so_far[i], centroid[i])), np.int64
    )
    first = order[np.searchsorted(row[order], every)]
    return centroid[first], (so_far[first] // COMPONENTS).astype(np.int64)


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, coefficients`` of the vectors that take part."""
    held = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("x"))
    usable = held.where((F.size("x") == COMPONENTS) & F.forall("x", lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False))))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, COMPONENTS)
            found = transform(np.floor(SCALE * x).astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists(found)], ["vec_id", "coefficients"])

    return usable.mapInArrow(code, "vec_id long, coefficients array<long>")


def _lists(rows: np.ndarray) -> pa.Array:
    bounds = np.arange(0, rows.size + 1, COMPONENTS, dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(rows.ravel()))


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_ROWS):
            part = batch.slice(at, BATCH_ROWS)
            rows = part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, COMPONENTS)
            yield part.column(0), rows, *nearest_centroids(rows, centroids)


def moved_centroids(coded: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids' components after one round; empty clusters keep theirs."""
    coefficients = transform(centroids)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((len(centroids), COMPONENTS), np.int64), np.zeros(len(centroids), np.int64)
        for _, rows, cluster, _ in _assigned(batches, coefficients):
            for i in np.unique(cluster).tolist():
                own = rows[cluster == i]
                total[i] += own.sum(axis=0)
                n[i] += len(own)
        full = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(n[full]), _lists(total[full])], ["cluster", "n", "total"])

    parts = coded.mapInArrow(sums, "cluster long, n long, total array<long>")
    wide = [F.sum(F.col("total")[i].cast("decimal(38,0)")).alias(f"c{i}") for i in range(COMPONENTS)]
    out = centroids.copy()
    for cluster, n, *total in parts.groupBy("cluster").agg(F.sum("n").alias("n"), *wide).collect():  # one row for each cluster
        back = transform(np.array([[int(t) for t in total]], object))[0]
        out[cluster] = [t // COMPONENTS // n for t in back]
    return out


def first_centroids(coded: DataFrame, clusters: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in their order."""
    draw = F.sha2(F.concat(F.lit("3:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = coded.select(draw.alias("draw"), "coefficients").orderBy("draw", "coefficients").limit(clusters).collect()
    return transform(np.array([r["coefficients"] for r in rows], np.int64).reshape(-1, COMPONENTS)) // COMPONENTS


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, cluster, distance`` (squared, in steps) of every vector that takes part, and the centroids."""
    coded = materialize(integer_vectors(vectors))
    centroids = first_centroids(coded, clusters)
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], CLUSTERED), centroids
    for _ in range(rounds):
        before, centroids = centroids, moved_centroids(coded, centroids)
        if (before == centroids).all():  # further rounds would change nothing
            break
    coefficients = transform(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in _assigned(batches, coefficients):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return coded.mapInArrow(assign, CLUSTERED), centroids


def cluster_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's cluster and distance, with the clusters' summed distances and a digest of each centroid."""
    assigned, centroids = cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    assigned = materialize(assigned)
    sums = {r["cluster"]: r["s"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    rows = [(i, s, sum(sums.values()), hashlib.sha256(",".join(map(str, centroids[i].tolist())).encode()).hexdigest()) for i, s in sums.items()]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
