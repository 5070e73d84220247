"""Clustering of vectors around centroids, with the nearest centroid found by a threshold algorithm.

For every dimension the centroids lie sorted by their value there.  From a
vector's own value each list is walked outward, so every step shows, per
dimension, the next nearest centroid and how far it is.  Centroids that come up
get their exact distance.  Any other centroid is at least as far in each
dimension as the frontier of its list; once the squares of the frontier
distances sum to more than the best exact distance, no other can be nearer or tie.

Components are quantised to whole numbers, so sums and distances are exact and a
rerun, or a task repeated after a lost executor, gives the same clusters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matterlens.llm.storage import read_table, stored

_ROWS = 2048  # rows walked at once
_LARGEST = 2.0 ** 26  # beyond it, squared distances could leave a long
_FAR = np.iinfo(np.int64).max


def usable_rows(embeddings: pa.Array, size: int, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows have ``size`` finite components, and floor(levels * x) of their components."""
    lengths = np.array(embeddings.value_lengths().fill_null(-1))
    rows = np.flatnonzero(lengths == size)
    values = embeddings.take(pa.array(rows)).flatten().cast(pa.float64()).fill_null(np.nan)
    matrix = np.floor(values.to_numpy(zero_copy_only=False).reshape(-1, size) * levels)
    finite = np.isfinite(matrix).all(axis=1)
    rows, matrix = rows[finite], matrix[finite]
    if np.abs(matrix).max(initial=0) >= _LARGEST:
        raise ValueError(f"a component of {_LARGEST / levels:.0f} or more in size: distances would not fit a long")
    return rows, matrix.astype(np.int64)


class CentroidLists:
    """The centroids of one round, sorted by every dimension."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable").T
        self.values = np.take_along_axis(centroids.T, self.order, axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of and squared distance to the nearest centroid of each vector; ties go to the smaller number."""
        k, size = self.centroids.shape
        dims = np.arange(size)
        after = np.stack([np.searchsorted(self.values[d], vectors[:, d]) for d in dims], axis=1)
        before = after - 1
        exact = np.full((len(vectors), k), _FAR)
        walking = np.arange(len(vectors))
        for _ in range(k):
            own, low, high = vectors[walking], before[walking], after[walking]
            below = np.where(low >= 0, own - self.values[dims, np.maximum(low, 0)], _FAR)
            above = np.where(high < k, self.values[dims, np.minimum(high, k - 1)] - own, _FAR)
            down = below <= above
            before[walking], after[walking] = low - down, high + ~down
            met = np.zeros((len(walking), k), bool)
            met[np.arange(len(walking))[:, None], self.order[dims, np.where(down, low, high)]] = True
            row, centroid = np.nonzero(met & (exact[walking] == _FAR))
            exact[walking[row], centroid] = ((own[row] - self.centroids[centroid]) ** 2).sum(axis=1)
            frontier = (np.minimum(below, above) ** 2).sum(axis=1)
            known = exact[walking]
            walking = walking[(frontier <= known.min(axis=1)) & (known == _FAR).any(axis=1)]
            if not len(walking):
                break
        best = exact.argmin(axis=1)
        return best, exact[np.arange(len(vectors)), best]


def _assigned(batches: Iterator[pa.RecordBatch], lists: CentroidLists, levels: int):
    """Ids, vectors, clusters and distances of the usable rows, a block at a time."""
    for batch in batches:
        rows, vectors = usable_rows(batch.column("embedding"), lists.centroids.shape[1], levels)
        for at in range(0, len(rows), _ROWS):
            block = slice(at, at + _ROWS)
            yield batch.column("vec_id").take(pa.array(rows[block])), vectors[block], *lists.nearest(vectors[block])


def first_centroids(rows: DataFrame, k: int, size: int, levels: int, seed: int) -> np.ndarray:
    """The k usable vectors whose id has the smallest SHA-256 after the seed; all of them if there are fewer."""

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, vectors = usable_rows(batch.column("embedding"), size, levels)
            flat = pa.ListArray.from_arrays(pa.array(np.arange(0, vectors.size + 1, size), pa.int32()), pa.array(vectors.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(kept)), flat], ["vec_id", "components"])

    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = rows.mapInArrow(usable, "vec_id long, components array<long>").orderBy(drawn.asc_nulls_last(), "components").limit(k)
    return np.array([row.components for row in first.select("components").collect()], np.int64).reshape(-1, size)


def moved_centroids(rows: DataFrame, centroids: np.ndarray, levels: int) -> np.ndarray:
    """Each centroid replaced by the floor of the mean of its vectors; one without vectors stays.

    Tasks add up their own vectors, so a cluster that holds most rows costs no more than others.
    """
    k, size = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists, total, count = CentroidLists(centroids), np.zeros((k, size), np.int64), np.zeros(k, np.int64)
        for _, vectors, cluster, _ in _assigned(batches, lists, levels):
            np.add.at(total, cluster, vectors)
            count += np.bincount(cluster, minlength=k)
        names = ["cluster", "count", *(f"d{d}" for d in range(size))]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k)), pa.array(count), *map(pa.array, total.T)], names)

    columns = ["count", *(f"d{d}" for d in range(size))]
    schema = ", ".join(f"{c} long" for c in ["cluster", *columns])
    added = rows.mapInArrow(sums, schema).groupBy("cluster").agg(*(F.sum(c).alias(c) for c in columns)).where("count > 0")
    moved = centroids.copy()
    for cluster, count, *total in added.collect():  # one row per centroid
        moved[cluster] = [s // count for s in total]
    return moved


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, levels: int = 64, seed: int = 1) -> DataFrame:
    """Assign every vector to one of ``k`` centroids after ``rounds`` rounds of moving them.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.  Vectors
    that are null, not of ``size`` components, or hold a null or non-finite one take
    no part.  Repeated rows each count.  Fewer than ``k`` vectors make as many
    centroids; an empty table gives an empty result.  A component too large for
    exact distances is an error.

    Result: ``vec_id, cluster, distance`` (squared)``, cluster_inertia, inertia``
    (distances summed over the cluster and over all) and ``centroid_sha256``, the
    hash of the centroid's components as decimals joined by commas.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    centroids = first_centroids(rows, k, size, levels, seed)
    if not len(centroids):
        return rows.sparkSession.createDataFrame([], _CLUSTERED)
    for _ in range(rounds):
        centroids = moved_centroids(rows, centroids, levels)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in _assigned(batches, CentroidLists(centroids), levels):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = stored(rows.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {row.cluster: row.inertia for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode("ascii")).hexdigest() for c in centroids.tolist()]
    return assigned.select(
        "vec_id", "cluster", "distance",
        F.array(*(F.lit(inertia.get(c, 0)).cast("long") for c in range(len(centroids))))[F.col("cluster")].alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        F.array(*map(F.lit, digests))[F.col("cluster")].alias("centroid_sha256"),
    )


_CLUSTERED = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings of 64 components around 16 centroids."""
    return cluster_vectors(read_table(spark, source_dir, "embeddings"))
