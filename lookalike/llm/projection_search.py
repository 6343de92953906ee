"""Nearest neighbours by inner product: a few random projections, kd-trees and a stopping test.

Largest inner product becomes smallest distance when every vector gets one more
component that lifts it to the longest vector's length.  Gaussian projections to
a few dimensions are stable: a pair's squared projected distance, divided by
its true one, follows a chi-square distribution.  Vectors are visited in the
order of projected distance and verified exactly.  The search stops once a vector
nearer than the worst of the k found would have been met already with probability
``confidence``.

The projected space is cut into cells of bounded size by a kd-tree fitted to a
bounded sample; every vector is indexed in its cell.  A query first searches its
own cell and then only those cells which its stopping test can't exclude.  Within
a cell a finer kd-tree does the same by leaf.

Null and zero vectors and those with null or non-finite components take no part;
nor do vectors of another dimension than the most common one.  Of equal vectors
only the ``k + 1`` smallest ids can be answers, so others are not searched.  Equal
scores rank by the smaller id.  A query id that occurs twice is answered once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table

NEIGHBOURS = 20
PROJECTIONS = 8  # even, for the closed form of the chi-square distribution
CONFIDENCE = 0.98
CELL_VECTORS = 16_000
CELL_QUERIES = 8_000
LEAF_VECTORS = 128
SAMPLE_VECTORS = 20_000

FOUND = "query_id long, vec_id long, score double"


def chi_square_quantile(share: float, freedom: int) -> float:
    """The value that a chi-square variable of an even number of degrees stays under with ``share``."""
    low, high = 0.0, 200.0 + 4 * freedom
    for _ in range(80):
        x = (low + high) / 2
        tail = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(freedom // 2))
        low, high = (x, high) if 1 - tail < share else (low, x)
    return high


def split_space(points: np.ndarray, depth: int) -> list[tuple[int, float]]:
    """``2 ** depth - 1`` median cuts (axis, value), a node's children at 2i + 1 and 2i + 2."""
    cuts: list[tuple[int, float]] = []
    level = [points]
    for _ in range(depth):
        below = []
        for some in level:
            axis = int(np.argmax(np.ptp(some, axis=0))) if len(some) else 0
            value = float(np.median(some[:, axis])) if len(some) else 0.0
            cuts.append((axis, value))
            side = some[:, axis] > value
            below += [some[~side], some[side]]
        level = below
    return cuts


def find_cells(points: np.ndarray, cuts: list[tuple[int, float]]) -> np.ndarray:
    """The cell of each point."""
    node = np.zeros(len(points), np.int64)
    axes, values = np.array([c[0] for c in cuts], int), np.array([c[1] for c in cuts])
    for _ in range(int(math.log2(len(cuts) + 1))):
        node = 2 * node + 1 + (points[np.arange(len(points)), axes[node]] > values[node])
    return node - len(cuts)


def box_distances(point: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from a point to each box."""
    return (np.maximum(np.maximum(low - point, point - high), 0) ** 2).sum(-1)


def search_cell(
    ids: np.ndarray, vectors: np.ndarray, points: np.ndarray, queries: tuple, k: int, reach: float, longest: float
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query its best ids and scores in one cell, verified in projected order."""
    depth = max(0, math.ceil(math.log2(len(ids) / LEAF_VECTORS))) if len(ids) > LEAF_VECTORS else 0
    cuts = split_space(points, depth)
    leaf = find_cells(points, cuts) if cuts else np.zeros(len(ids), np.int64)
    order = np.argsort(leaf, kind="stable")
    ids, vectors, points = ids[order], vectors[order], points[order]
    starts = np.searchsorted(leaf[order], np.unique(leaf))
    ends = np.append(starts[1:], len(ids))
    low, high = np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts)
    out = []
    for query_id, vector, point in zip(*queries):
        near = box_distances(point, low, high)
        visit = np.argsort(near)
        best_ids, best = np.zeros(0, np.int64), np.zeros(0)
        at, step = 0, 4
        while at < len(visit):
            if len(best) == k and near[visit[at]] >= reach * max(longest**2 + vector @ vector - 2 * best[-1], 0.0):
                break
            rows = np.concatenate([np.arange(starts[i], ends[i]) for i in visit[at : at + step]])
            rows = rows[ids[rows] != query_id]
            all_ids = np.concatenate([best_ids, ids[rows]])
            scores = np.concatenate([best, vectors[rows] @ vector])
            top = np.lexsort((all_ids, -scores))[:k]
            best_ids, best = all_ids[top], scores[top]
            at, step = at + step, 2 * step
        out.append((best_ids, best))
    return out


def _usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of the vectors that take part."""
    held = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>")).where(
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    common = held.groupBy(F.size("embedding").alias("n")).agg(F.count(F.lit(1)).alias("rows"))
    dimension = common.orderBy(F.desc("rows"), "n").limit(1).select("n").scalar()
    return held.where(F.size("embedding") == dimension)


def nearest_neighbours(
    vectors: DataFrame, query_every: int = 20, k: int = NEIGHBOURS, confidence: float = CONFIDENCE
) -> DataFrame:
    """``query_id, rank, vec_id, score`` for the vectors whose id ``query_every`` divides."""
    spark = vectors.sparkSession
    usable = _usable(vectors)
    sizes = usable.agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x)).alias("square"),
        F.max(F.size("embedding")).alias("dimension"),
    ).first()
    if not sizes["n"]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    longest, dimension = math.sqrt(sizes["square"]), sizes["dimension"]
    normal = np.random.default_rng(11).normal(size=(dimension + 1, PROJECTIONS))

    def project(batch: np.ndarray, lift: bool) -> np.ndarray:
        rest = np.sqrt(np.maximum(longest**2 - (batch**2).sum(1), 0)) if lift else np.zeros(len(batch))
        return np.column_stack([batch, rest]) @ normal

    def matrix(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)

    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).toPandas()
    depth = max(0, math.ceil(math.log2(sizes["n"] / CELL_VECTORS)))
    cuts = split_space(project(np.stack(sample["embedding"].to_numpy()), True), depth)

    def index(batches: Iterator[pa.RecordBatch], lift: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = matrix(batch.column(1))
                points = project(rows, lift)
                cells = find_cells(points, cuts) if cuts else np.zeros(len(rows), np.int64)
                columns = [pa.array(cells), batch.column(0)]
                columns += [pa.array([r.tobytes() for r in x], pa.binary()) for x in (rows, points)]
                yield pa.RecordBatch.from_arrays(columns, ["cell", "vec_id", "vector", "point"])

    schema = "cell long, vec_id long, vector binary, point binary"
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = usable.dropDuplicates(["vec_id", "embedding"])
    kept = distinct.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    data = materialize(kept.mapInArrow(lambda b: index(b, True), schema))
    asked = usable.where(F.col("vec_id") % query_every == 0).dropDuplicates(["vec_id"])
    asked = materialize(asked.mapInArrow(lambda b: index(b, False), schema))
    blocks = max(1, math.ceil(asked.count() / CELL_QUERIES))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    reach = chi_square_quantile(confidence, PROJECTIONS)

    def bounds(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups:
            points = np.frombuffer(b"".join(batch.column(1).to_pylist()), float).reshape(-1, PROJECTIONS)
            cells, where = np.unique(batch.column(0).to_numpy(), return_inverse=True)
            for i, cell in enumerate(cells.tolist()):
                own = points[where == i]
                row = [[cell], [own.min(0).tolist()], [own.max(0).tolist()]]
                yield pa.RecordBatch.from_pydict(dict(zip(("cell", "low", "high"), row)))

    sides = data.select("cell", "point").mapInArrow(bounds, "cell long, low array<double>, high array<double>")
    ends = [F.min(F.col("low")[i]).alias(f"l{i}") for i in range(PROJECTIONS)]
    ends += [F.max(F.col("high")[i]).alias(f"h{i}") for i in range(PROJECTIONS)]
    boxes = np.array([list(r) for r in sides.groupBy("cell").agg(*ends).collect()])  # one row for 16,000 vectors
    box_cells, low, high = boxes[:, 0].astype(int), boxes[:, 1 : 1 + PROJECTIONS], boxes[:, 1 + PROJECTIONS :]

    def search(own: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        a, b, c, d = (
            np.frombuffer(b"".join(x), float).reshape(len(x), -1)
            for x in (own["vector"], own["point"], queries["vector"], queries["point"])
        )
        found = search_cell(own["vec_id"].to_numpy(), a, b, (queries["vec_id"].tolist(), c, d), k, reach, longest)
        return pd.DataFrame(
            {
                "query_id": np.repeat(queries["vec_id"].to_numpy(), [len(i) for i, _ in found]),
                "vec_id": np.concatenate([i for i, _ in found]),
                "score": np.concatenate([s for _, s in found]),
            }
        )

    def in_cells(queries: DataFrame) -> DataFrame:
        spread = data.withColumn("block", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")))
        left, right = spread.groupBy("cell", "block"), queries.withColumn("block", block).groupBy("cell", "block")
        return left.cogroup(right).applyInPandas(search, FOUND)

    first = materialize(in_cells(asked))
    worst = first.groupBy("query_id").agg(F.min("score").alias("worst"), F.count(F.lit(1)).alias("n"))

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A query once more for each cell that may hold something better."""
        for batch in batches:
            rows, cells = [], []
            for i, (home, vector, point, score, n) in enumerate(
                zip(*(batch.column(c).to_pylist() for c in ("cell", "vector", "point", "worst", "n")))
            ):
                v = np.frombuffer(vector, float)
                far = reach * max(longest**2 + v @ v - 2 * score, 0.0) if n == k else math.inf
                more = box_cells[(box_distances(np.frombuffer(point, float), low, high) < far) & (box_cells != home)]
                rows += [i] * len(more)
                cells += more.tolist()
            took = batch.select(["vec_id", "vector", "point"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int64()), *took.columns], ["cell", *took.schema.names])

    again = asked.join(worst.withColumnRenamed("query_id", "vec_id"), "vec_id", "left").fillna({"n": 0, "worst": 0.0})
    found = first.unionByName(in_cells(again.mapInArrow(others, schema)))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def neighbour_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"))
