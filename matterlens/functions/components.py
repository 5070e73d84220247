"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Keep = Callable[[DataFrame, str], DataFrame]


def _checkpoint(df: DataFrame, label: str) -> DataFrame:
    return df.checkpoint()


def connected_components(links: DataFrame, keep: Keep = _checkpoint) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a``, ``b``, of one type): root is the smallest node reachable.

    Each round hangs the larger neighbours of every node on its smallest
    neighbour, then the smaller ones, until nothing changes; the number of
    rounds grows with the logarithm of the longest chain.  A node with very many
    links is only ever aggregated to its minimum and joined back, and its rows
    may be split over tasks.  Null and self links are ignored.  ``keep`` cuts the
    lineage of a table, named by its second argument; by default a checkpoint does.
    """
    edges = _tidy(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a is not null"), keep)
    before = None
    while (now := _signature(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _tidy(_hang(both, both.where("b > a"), keep)[0], keep)
        hung, least = _hang(edges, edges, keep)
        edges = _tidy(hung.unionByName(least), keep)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def _hang(neighbours: DataFrame, moved: DataFrame, keep: Keep) -> tuple[DataFrame, DataFrame]:
    """Links from the moved neighbours of every node, and from the node itself, to the smallest node around it."""
    least = keep(neighbours.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "least-neighbour")
    hung = moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return hung, least.withColumnRenamed("least", "b")


def _tidy(edges: DataFrame, keep: Keep) -> DataFrame:
    return keep(edges.where("a <> b").distinct(), "links")


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
