"""Mixing document sources to target weights by capped water-filling.

Every source gets a share of the wanted words in proportion to its weight.  A
source that would be repeated more than ``max_epochs`` times is held at that
many, and what it leaves over is shared among the others by weight, until none
is above its cap.  The common level of this filling follows in one pass from
running sums over the sources in the order in which they reach their caps.

Documents are then repeated a whole number of times, and those whose seeded
hash is below a cut of their source once more.  The cut is set from the words
per hash bin, so the extra words come near what the fraction asks for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matterlens.llm.storage import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
_BINS = 4096


def word_count(text: Column) -> Column:
    """Words of a text, separated by blanks, tabs and line ends; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_epochs: int = 3, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add ``target`` to ``source, source_size`` (one row per source).

    The sources, by code point and null last, take the weights in turn.  The
    windows here hold one row per source, not per document.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    cap = F.col("source_size") * max_epochs
    weighted = sizes.withColumn("weight", F.array(*map(F.lit, weights))[turn]).withColumn("full_at", cap / F.col("weight"))
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = left / F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = weighted.withColumn("level", level)
    reached = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"]
    return levels.select("source", "source_size", F.least(cap.cast("double"), F.col("weight") * reached).alias("target"))


def mix_copies(sized: DataFrame, max_epochs: int = 3, weights: tuple[int, ...] = WEIGHTS, seed: int = 42) -> DataFrame:
    """Add ``source_size, target, copies`` to rows with ``doc_id, source, size``, which may hold other columns too.

    Reruns give the same copies, as the choice hangs on ``seed``, ``doc_id`` and
    the sizes alone.  Rows with equal ids are chosen together; sources without
    words have a target of 0.
    """
    binned = sized.withColumn("bin", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(_BINS)).cast("int"))
    bins = stored(binned.groupBy("source", "bin").agg(F.sum("size").alias("size")), "mix-bins")
    targets = source_targets(bins.groupBy("source").agg(F.sum("size").alias("source_size")), max_epochs, weights)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = targets.withColumn("whole", F.floor(epochs)).withColumn("extra", F.col("target") - F.col("whole") * F.col("source_size"))
    before = F.sum("size").over(Window.partitionBy("source").orderBy("bin")) - F.col("size") / 2
    cuts = (
        bins.withColumn("middle", before).withColumnRenamed("source", "of")
        .join(plan, F.col("of").eqNullSafe(F.col("source")))
        .groupBy("source", "source_size", "target", "whole")
        .agg(F.max(F.when(F.col("middle") < F.col("extra"), F.col("bin"))).alias("cut"))
    )
    cuts = stored(cuts.withColumnRenamed("source", "of"), "mix-plan")
    copies = F.col("whole") + F.coalesce((F.col("bin") <= F.col("cut")).cast("long"), F.lit(0))
    return binned.join(cuts, F.col("source").eqNullSafe(F.col("of"))).withColumn("copies", copies).drop("of", "bin", "whole", "cut")


def mix_report(documents: DataFrame, max_epochs: int = 3, weights: tuple[int, ...] = WEIGHTS, seed: int = 42) -> DataFrame:
    """Per document its size, its source's size and target, and the words that the mix takes of it.

    Columns ``doc_id, size, source_size, target, taken, copies``; one row per
    row of ``documents``, of which only ``doc_id``, ``source`` and ``text`` are read.
    """
    sized = stored(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "source", word_count(F.col("text")).alias("size")), "sizes")
    return mix_copies(sized, max_epochs, weights, seed).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def mix_documents(documents: DataFrame, max_epochs: int = 3, weights: tuple[int, ...] = WEIGHTS, seed: int = 42) -> DataFrame:
    """The mixed corpus: ``documents`` with each row repeated as often as the mix takes it."""
    rows = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("row"))
    mixed = mix_copies(rows, max_epochs, weights, seed).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mix of all documents: sources weigh 1, 2, 3 in turn and are repeated three times at most."""
    return mix_report(read_table(spark, source_dir, "documents"))
