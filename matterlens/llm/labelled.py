"""Bounded samples of labelled documents, and the split that keeps some labels for testing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: every fifth by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_sample(documents: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``text, label`` of at most ``most`` labelled documents that are not held out.

    The sample is the documents with the smallest seeded hash of their id, so
    reruns agree.  As it has ``most`` rows at the utmost, it is sent to the documents,
    which are not shuffled.  Null labels are left out; a null text counts as empty.
    """
    chosen = (
        labels.where(~held_out(F.col("doc_id")) & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .select(F.col("doc_id").cast("long").alias("labelled"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64(F.lit(label), "labelled"), "labelled", "label").limit(most)
    )
    return documents.join(F.broadcast(chosen), documents.doc_id.cast("long") == F.col("labelled")).select(
        F.coalesce("text", F.lit("")).alias("text"), "label"
    )
