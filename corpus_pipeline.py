"""The corpus pipeline: from raw documents to encoded training text.

Each stage takes ``(spark, docs, source_dir)`` and returns what it keeps; the
result is stored and read back as the next stage's documents.  Classifiers learn
from the labels of the source folder, every other decision follows from all
documents that reach the stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matterlens.llm.mixing import mix_documents
from matterlens.llm.piece_codec import encode_documents
from matterlens.llm.pieces import default_model
from matterlens.llm.quality import keep_good, train_quality
from matterlens.llm.simhash import near_duplicates
from matterlens.llm.storage import passing_tables, read_table, stored
from matterlens.llm.toxicity import drop_toxic, train_toxicity


def keep_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that the quality ranking rejects."""
    model = train_quality(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
    return keep_good(docs, model)


def remove_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier marks."""
    model = train_toxicity(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
    return drop_toxic(docs, model)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates: the one with the smallest id, a null id only if no other is there.

    Every row is told apart by a key of its own, as ids can be null or repeated.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("document")), "keyed-documents")
    groups = near_duplicates(rows.select(F.col("key").alias("doc_id"), "document.text"))
    members = groups.select(F.col("doc_id").alias("key"), "component_id").join(rows.select("key", "document.doc_id"), "key")
    order = F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "key")
    kept = members.groupBy("component_id").agg(F.min(order).alias("first")).select("first.key")
    return rows.join(kept, "key", "left_semi").select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat documents so that the sources come near their target weights."""
    return mix_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Add the token ids of every text."""
    return encode_documents(docs, default_model())


STAGES = [
    ("quality", keep_quality),
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of a source folder; only the result stays in the shared folder."""
    with passing_tables(spark):
        docs = read_table(spark, source_dir, "documents")
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, source_dir), f"corpus-{name}", keep=name == STAGES[-1][0])
    return docs
