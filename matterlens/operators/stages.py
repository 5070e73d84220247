"""The history of every matter's stage, kept as the changes that each dated extract brings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

_CHANGES = "case_id string, current_stage string, valid_from date"


def _changes(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(_CHANGES).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _CHANGES)


def load_stages(matters: DataFrame, path: str, extract_date: dt.date) -> None:
    """Add a dated extract (``case_id``, ``current_stage``) to the history at ``path``.

    Each extract is a folder that holds only matters that are new or have
    changed their stage since the extracts before it.  Loading an extract again
    replaces its own folder; extracts are loaded in date order.
    """
    earlier = _changes(matters.sparkSession, path).where(F.col("valid_from") < F.lit(extract_date))
    last = earlier.groupBy("case_id").agg(F.max(F.struct("valid_from", "current_stage")).alias("last"))
    now = matters.select("case_id", "current_stage").join(last, "case_id", "left")
    changed = now.where(F.col("last").isNull() | ~F.col("current_stage").eqNullSafe(F.col("last.current_stage")))
    changed.select("case_id", "current_stage").write.mode("overwrite").parquet(f"{path.rstrip('/')}/valid_from={extract_date}")


def stage_history(spark: SparkSession, path: str) -> DataFrame:
    """Every stage of every matter with the extract dates between which it held; ``valid_to`` is NULL for the present one."""
    until = F.lead("valid_from").over(Window.partitionBy("case_id").orderBy("valid_from"))
    return _changes(spark, path).select("case_id", "current_stage", "valid_from", until.alias("valid_to"))
