"""Centroid clustering against a plain loop over all centroids."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from matterlens.llm.centroids import CentroidLists, cluster_vectors


def _plain(vectors: dict[int, list[int]], k: int, rounds: int) -> dict[int, tuple]:
    ids = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in ids[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), number) for number, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for v in vectors.values():
            members.setdefault(nearest(v)[1], []).append(v)
        for number, own in members.items():
            centroids[number] = [sum(column) // len(own) for column in zip(*own)]
    found = {i: nearest(v) for i, v in vectors.items()}
    inertia = {n: sum(d for d, m in found.values() if m == n) for n in range(k)}
    shas = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {i: (n, d, inertia[n], sum(inertia.values()), shas[n]) for i, (d, n) in found.items()}


def test_clusters_equal_a_plain_loop(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 0.4, (6, 8))
    vectors = (centres[rng.integers(0, 6, 400)] + rng.normal(0, 0.1, (400, 8))).astype(np.float32)
    vectors[100:160] = vectors[100]  # a large group of copies
    vectors[7] = 1000.5
    odd = [(900, None, 0), (901, [], 0), (902, [0.1, None] * 4, 0), (903, [float("nan")] * 8, 0), (904, [float("inf")] * 8, 0), (905, [0.5] * 7, 0)]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + odd
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster int")
    whole = np.floor(vectors.astype(np.float64) * 64).astype(int).tolist()
    for k, rounds in ((5, 3), (1, 0)):
        got = {r.vec_id: tuple(r)[1:] for r in cluster_vectors(df.repartition(7), k=k, rounds=rounds, size=8).collect()}
        assert got == _plain(dict(enumerate(whole)), k, rounds)


def test_few_rows_empty_tables_and_huge_components(spark):
    df = spark.createDataFrame([(1, [0.5, 0.5]), (1, [0.5, 0.5]), (None, [0.0, 1.0])], "vec_id long, embedding array<double>")
    got = cluster_vectors(df, k=16, size=2).collect()
    assert len(got) == 3 and {r.distance for r in got} == {0} and {r.inertia for r in got} == {0}
    assert cluster_vectors(df.limit(0), size=2).count() == 0
    with pytest.raises(Exception, match="would not fit a long"):
        cluster_vectors(spark.createDataFrame([(1, [1e30, 0.0])], df.schema), size=2).collect()


def test_walk_settles_ties_by_number():
    lists = CentroidLists(np.array([[4, 0], [0, 4], [0, -4], [0, -4]]))
    assert lists.nearest(np.array([[0, 0], [0, -5], [3, 3]]))[0].tolist() == [0, 2, 0]
