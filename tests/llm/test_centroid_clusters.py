"""Clusters against a plain integer version that measures every distance."""

import hashlib

import numpy as np
import pytest

from lookalike.llm import centroid_clusters as clusters


def plain_clusters(rows, k=8, rounds=10):
    """``{vec_id: (cluster, distance)}`` and the centroids, with Python's integers."""
    whole = [(i, [int(np.floor(1024.0 * float(c))) for c in x]) for i, x in rows]
    order = sorted(whole, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())
    centroids = [x for _, x in order[:k]]

    def nearest(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        own = [[] for _ in centroids]
        for _, x in whole:
            own[nearest(x)[1]].append(x)
        centroids = [[sum(c) // len(xs) for c in zip(*xs)] if xs else old for xs, old in zip(own, centroids)]
    return {i: nearest(x)[::-1] for i, x in whole}, centroids


def made_up_vectors(n, scale=1.0):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(5, 64))
    rows = (centres[rng.integers(0, 5, n)] + rng.normal(size=(n, 64)) * 0.6) * scale
    rows[10:40] = rows[10]  # copies
    return [(i, x) for i, x in enumerate(rows.astype(np.float32).tolist())]


@pytest.mark.parametrize("scale", [0.2, 20_000.0])
def test_clusters_match_plain_integers(spark, scale):
    rows = made_up_vectors(300, scale)
    odd = [(900, None), (901, [0.5] * 63), (902, [float("nan")] * 64), (903, [None] * 64), (904, [float("inf")] * 64), (905, [])]
    frame = spark.createDataFrame([(*r, 7) for r in rows + odd], "vec_id long, embedding array<float>, cluster int").repartition(5)
    found, centroids = clusters.cluster_vectors(frame)
    expected, places = plain_clusters(rows)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found.collect()} == expected
    assert centroids.tolist() == places


def test_transform_keeps_distances_and_turns_back():
    rows = np.random.default_rng(1).integers(-500, 500, (20, 64))
    found = clusters.transform(rows)
    assert (clusters.transform(found) == 64 * rows).all()
    assert (((found[0] - found[1:]) ** 2).sum(1) == 64 * ((rows[0] - rows[1:]) ** 2).sum(1)).all()
    assert len(set(clusters.COARSE_FIRST.tolist())) == 64


def test_equal_distances_go_to_the_smaller_number():
    rows = np.zeros((3, 64), np.int64)
    centroids = np.vstack([np.full(64, 9), np.full(64, -2), np.full(64, 2), np.full(64, 2)])
    cluster, distance = clusters.nearest_centroids(clusters.transform(rows), clusters.transform(centroids))
    assert cluster.tolist() == [1] * 3 and distance.tolist() == [256] * 3


def test_few_and_no_vectors(spark):
    frame = spark.createDataFrame(made_up_vectors(60)[:3], "vec_id long, embedding array<float>")
    found, centroids = clusters.cluster_vectors(frame)
    assert len(centroids) == 3 and sorted(r["distance"] for r in found.collect()) == [0, 0, 0]
    assert clusters.cluster_vectors(frame.limit(0))[0].count() == 0


def test_report_sums_distances(spark, tiny):
    rows = clusters.cluster_report(spark, tiny).collect()
    per_cluster = {}
    for r in rows:
        per_cluster[r["cluster"]] = per_cluster.get(r["cluster"], 0) + r["distance"]
    assert rows and all(r["cluster_inertia"] == per_cluster[r["cluster"]] and r["inertia"] == sum(per_cluster.values()) for r in rows)
    assert len({r["centroid_sha256"] for r in rows}) == len(per_cluster)
