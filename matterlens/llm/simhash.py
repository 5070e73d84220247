"""Near-duplicate documents by SimHash fingerprints and covering bit masks.

A fingerprint has 64 bits, each the majority of that bit over the hashes of all
word shingles of a text.  Documents are linked if their fingerprints differ in
at most ``max_distance`` bits.  For radius r the bits are given non-zero codes of
r + 1 bits; every non-zero code v makes one table, keyed by the bits whose code
has an odd overlap with v.  Any r differing bits leave some v with even overlap
to all their codes, so every pair within the radius meets in some table, and
unrelated fingerprints still have to agree on about half of the bits.

Inside a table no pairs are formed.  Two fingerprints within distance r have a
common point at most r / 2 bits from each, so every fingerprint is put beside the
points around it (only bits outside the table's mask can differ) and linked to
the smallest fingerprint at each point.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matterlens.functions.components import connected_components
from matterlens.llm.storage import read_table, stored

BITS = 64
_BLOCK = 1 << 16


def fingerprint(text: str, shingle_words: int = 3, seed: int = 42) -> int:
    """The unsigned 64-bit SimHash of a text; 0 if it has no word."""
    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    size = min(shingle_words, len(words))
    spans = list(zip(starts, ends[size - 1:].tolist()))
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(spans), _BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], seed) for a, b in spans[k:k + _BLOCK]], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (as a signed long) of every whole text; a null text has no words."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(text.as_py(), shingle_words) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"]
            )

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(hashed, "doc_id long, fingerprint long")


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which, for any ``radius`` bits, at least one holds none of them."""
    codes = [i % (2 ** (radius + 1) - 1) + 1 for i in range(BITS)]
    return [
        sum(1 << i for i, code in enumerate(codes) if (code & v).bit_count() % 2)
        for v in range(1, 2 ** (radius + 1))
    ]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def link_fingerprints(distinct: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``a, b`` that join all distinct ``fingerprint`` values within an even ``max_distance``."""
    if max_distance < 0 or max_distance % 2:
        raise ValueError("max_distance must be an even number of bits")
    masks = covering_masks(max_distance)
    keys = F.array(*(F.struct(F.lit(t).alias("table"), F.col("fingerprint").bitwiseAND(_signed(m)).alias("key"))
                     for t, m in enumerate(masks)))
    placed = distinct.select("fingerprint", F.explode(keys).alias("at")).select("fingerprint", "at.table", "at.key")
    shared = stored(
        placed.groupBy("table", "key").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
        .where("low <> high").select("table", "key"),
        "shared-keys",
    )
    flips = F.array(*(
        F.array(*(F.lit(_signed(sum(1 << b for b in some)))
                  for n in range(max_distance // 2 + 1)
                  for some in combinations([b for b in range(BITS) if not mask >> b & 1], n)))
        for mask in masks
    ))
    around = stored(
        placed.join(shared, ["table", "key"])
        .select("fingerprint", F.explode(flips[F.col("table")]).alias("flip"))
        .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point"))
        .distinct(),
        "points",
    )
    hubs = stored(
        around.groupBy("point").agg(F.min("fingerprint").alias("hub"), F.max("fingerprint").alias("high"))
        .where("hub <> high").select("point", "hub"),
        "hubs",
    )
    return around.join(hubs, "point").where("fingerprint <> hub").select(F.col("fingerprint").alias("a"), F.col("hub").alias("b"))


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    ``fingerprint`` is 16 hexadecimal digits and ``component_id`` the smallest
    ``doc_id`` that a chain of links reaches, the document's own included.
    Texts without words (null ones too) share the fingerprint zero and are linked
    like others.  Repeated rows stay; a null id takes part in the links, but is
    the component only where no other id is in it.
    """
    marked = stored(fingerprints(documents, shingle_words), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    parts = connected_components(link_fingerprints(distinct, max_distance), stored)
    grouped = distinct.join(parts, distinct.fingerprint == parts.node, "left").select(
        "fingerprint", "first_doc", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = stored(grouped.groupBy("root").agg(F.min("first_doc").alias("component_id")), "components")
    named = stored(grouped.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint-components")
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most two differing bits."""
    return near_duplicates(read_table(spark, source_dir, "documents"))
