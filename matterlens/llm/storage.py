"""Reading the corpus tables and cutting lineage with tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from matterlens.plans.output import checkpoint_dir


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One corpus table (``documents``, ``labels``, ``embeddings``, ...) of a source folder."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def stored(df: DataFrame, label: str, keep: bool = False) -> DataFrame:
    """Write a DataFrame once under ``spark.checkpoint.dir`` and read it back.

    Later steps then start from a table that every executor reaches, so a lost
    executor costs its own tasks and not the work behind the table.  With ``keep``
    the table outlives a surrounding :func:`passing_tables`.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/matterlens-tables/{label}-{uuid.uuid4().hex}"
    passing = _passing.get()
    if passing is not None and not keep:
        passing.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that :func:`stored` writes inside the block when it ends, after an error too.

    Results that are read after the block have to be stored with ``keep``.
    """
    made: list[str] = []
    before = _passing.set(made)
    try:
        yield
    finally:
        _passing.reset(before)
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
