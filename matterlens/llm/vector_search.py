"""Exact top-k inner-product search over bit-sliced vectors.

Components are quantised to whole numbers.  An index block holds, for every
component, one bitmap over the block's rows per binary digit.  A query adds the
slices its own components call for with bitmap arithmetic, three bitmaps into
two at a time, until one bitmap is left per digit of the score.  The best rows
are then read from the most significant digit downward; the rows that tie at
the boundary are settled by the smaller id.  No score of a single row is ever
computed except for the rows that are returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matterlens.llm.storage import read_table, stored

_BLOCK_ROWS = 16_384
_BLOCK_QUERIES = 2048  # every block of queries is sent to every index block
_LARGEST = 2.0 ** 31  # products of larger whole numbers leave a long


def quantise(vectors: DataFrame, levels: int = 64) -> DataFrame:
    """``vec_id, size, components``: floor(levels * x) of each component as a double.

    Vectors that are null or empty, or hold a null or non-finite component, are
    left out.  A component of 2^31 or more after scaling is an error, as its scores
    would leave a long.
    """
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    too_large = F.raise_error(F.lit(f"a vector has a component of {_LARGEST / levels:.0f} or more in size: scores would not fit a long"))

    def scaled(x: Column) -> Column:
        whole = F.floor(x.cast("double") * levels)
        return F.when(F.abs(whole) < _LARGEST, whole).otherwise(too_large.cast("long"))

    return vectors.where(usable & (F.size("embedding") > 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.size("embedding").alias("size"), F.transform("embedding", scaled).alias("components")
    )


def _matrix(table: pa.Table) -> np.ndarray:
    values = table.column("components").combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1).astype(np.int64)


def _slice_block(key: tuple, table: pa.Table) -> pa.Table:
    """One index block: ids in order, the least value per component, and the bitmaps of what is above it."""
    table = table.sort_by("vec_id")
    values = _matrix(table)
    base = values.min(axis=0)
    above = values - base
    digits = max(1, int(above.max()).bit_length())
    padded = np.zeros((-(-len(values) // 64) * 64, values.shape[1]), np.int64)
    padded[:len(values)] = above
    slices = np.stack([np.packbits((padded >> d & 1).astype(np.uint8), axis=0, bitorder="little").T for d in range(digits)], axis=1)
    return pa.table({
        "size": [key[0].as_py()], "block": [key[1].as_py()], "digits": [digits],
        "ids": [table.column("vec_id").to_numpy().tobytes()], "base": [base.tobytes()], "slices": [np.ascontiguousarray(slices).tobytes()],
    }, schema=_INDEX_ARROW)


def _query_block(key: tuple, table: pa.Table) -> pa.Table:
    return pa.table({
        "size": [key[0].as_py()], "part": [key[1].as_py()],
        "query_ids": [table.column("vec_id").to_numpy().tobytes()], "queries": [_matrix(table).tobytes()],
    }, schema=_QUERY_ARROW)


_INDEX_ARROW = pa.schema([("size", pa.int32()), ("block", pa.int64()), ("digits", pa.int32()), ("ids", pa.binary()), ("base", pa.binary()), ("slices", pa.binary())])
_QUERY_ARROW = pa.schema([("size", pa.int32()), ("part", pa.int64()), ("query_ids", pa.binary()), ("queries", pa.binary())])
_INDEX = "size int, block long, digits int, ids binary, base binary, slices binary"
_QUERIES = "size int, part long, query_ids binary, queries binary"
_FOUND = "query_id long, vec_id long, score long"


def add_slices(query: np.ndarray, slices: np.ndarray, flipped: np.ndarray) -> list[np.ndarray]:
    """Bitmaps of the digits of sum(|q| * slice value) over all rows, least significant first.

    ``slices`` (components, digits, words) hold the values, ``flipped`` their
    complements, which a negative query component takes instead.
    """
    digits = slices.shape[1]
    waiting: list[list[np.ndarray]] = []
    for sign, source in ((1, slices), (-1, flipped)):
        size = np.where(query * sign > 0, np.abs(query), 0)
        for bit in range(int(size.max(initial=0)).bit_length()):
            chosen = source[(size >> bit & 1).astype(bool)]
            for d in range(digits if len(chosen) else 0):
                while len(waiting) <= bit + d:
                    waiting.append([])
                waiting[bit + d].append(chosen[:, d])
    result, at = [], 0
    while at < len(waiting):
        if at + 1 == len(waiting) and sum(map(len, waiting[at])) > 1:
            waiting.append([])
        rows = np.concatenate(waiting[at]) if waiting[at] else np.zeros((1, slices.shape[2]), np.uint64)
        while len(rows) > 2:
            n = len(rows) // 3
            a, b, c, rest = rows[:n], rows[n:2 * n], rows[2 * n:3 * n], rows[3 * n:]
            either = a ^ b
            waiting[at + 1].append((a & b) | (either & c))
            rows = np.concatenate([either ^ c, rest])
        if len(rows) == 2:
            waiting[at + 1].append((rows[0] & rows[1])[None])
            rows = (rows[0] ^ rows[1])[None]
        result.append(rows[0])
        at += 1
    return result


def top_rows(score: list[np.ndarray], allowed: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores among the allowed rows, ties to the earlier position."""
    sure, tied = np.zeros_like(allowed), allowed
    for digit in reversed(score):
        better = sure | (tied & digit)
        found = int(np.bitwise_count(better).sum())
        if found > k:
            tied = tied & digit
        else:
            sure, tied = better, tied & ~digit
            if found == k:
                return _positions(sure)
    return np.concatenate([_positions(sure), _positions(tied)[:k - int(np.bitwise_count(sure).sum())]])


def _positions(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The k best rows of an index block for each query of a query block."""
    for batch in batches:
        for at in range(len(batch)):
            row = batch.slice(at, 1).to_pylist()[0]
            ids, base = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["base"], np.int64)
            slices = np.frombuffer(row["slices"], np.uint64).reshape(row["size"], row["digits"], -1)
            flipped, largest = ~slices, (1 << row["digits"]) - 1
            rows = np.zeros(slices.shape[2] * 64, np.uint8)
            rows[:len(ids)] = 1
            found = []
            query_ids = np.frombuffer(row["query_ids"], np.int64)
            for query_id, query in zip(query_ids, np.frombuffer(row["queries"], np.int64).reshape(len(query_ids), -1)):
                own = slice(np.searchsorted(ids, query_id), np.searchsorted(ids, query_id, "right"))
                rows[own] = 0
                allowed = np.packbits(rows, bitorder="little").view(np.uint64)
                rows[own] = 1
                score = add_slices(query, slices, flipped)
                best = top_rows(score, allowed, k)
                whole = np.int64 if len(score) < 63 else object  # the sum may be longer than the score
                shift = int(query.astype(whole) @ base.astype(whole)) + largest * int(query[query < 0].sum())
                value = sum(((digit[best // 64] >> (best % 64).astype(np.uint64)) & np.uint64(1)).astype(whole) << d for d, digit in enumerate(score))
                found.append((np.full(len(best), query_id), ids[best], value + np.full(len(best), shift, whole)))
            columns = [np.concatenate(c) for c in zip(*found)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, levels: int = 64) -> DataFrame:
    """The k highest integer inner products of every query vector with all other vectors.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries
    among them.  Result: ``query_id, rank`` (from 1)``, vec_id, score``; ties go to
    the smaller id, and a query with fewer partners returns them all.  Only
    vectors of equal length are compared.  Rows that share an id are left out
    of each other's results.  Rows with equal id and components count once, as a
    query and as a partner; different vectors under one id are searched and found
    each, and their results are ranked together.  See :func:`quantise` for vectors
    that take no part.
    """
    rows = quantise(vectors, levels).where("vec_id is not null").distinct()
    counted = {r["size"]: r for r in rows.groupBy("size").agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_query).alias("queries")).collect()}
    if not counted:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    def cut(counts: str, most: int) -> Column:
        return F.create_map(*(F.lit(x) for size, n in counted.items() for x in (size, max(1, -(-n[counts] // most)))))

    blocks = cut("rows", _BLOCK_ROWS)
    placed = rows.withColumn("blocks", blocks[F.col("size")])
    numbered = placed.withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
    index = stored(numbered.drop("blocks").groupBy("size", "block").applyInArrow(_slice_block, _INDEX), "bit-slices")
    asked = placed.where(is_query).withColumn("part", F.pmod(F.xxhash64("vec_id"), cut("queries", _BLOCK_QUERIES)[F.col("size")]))
    queries = stored(
        asked.drop("blocks").groupBy("size", "part").applyInArrow(_query_block, _QUERIES), "query-blocks"
    )
    everywhere = queries.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks[F.col("size")] - 1)))
    # The queries come once per index block, which estimates of their size leave out: a broadcast would not fit.
    tasks = everywhere.join(index.hint("merge"), ["size", "block"]).repartition(F.col("size"), F.col("block"), F.col("part"))
    best = tasks.mapInArrow(lambda batches: _search(batches, k), _FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 best partners of every embedding whose id is divisible by 20."""
    return top_k(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0)
