"""Touchpoints, logged time and latest activity per matter, from a stream of activities.

The stream drops activities it has seen before, by id, however long ago.  What is
new in a batch is summed per matter and stored in a folder of that batch.  All
three figures add up, so the folders up to a batch hold the result as it stood
after it.  A batch that is repeated after a stop replaces its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matterlens.schema import ACTIVITIES
from matterlens.streaming.state import state_on_disk

_SUMS = "case_id string, touchpoints long, logged_minutes long, last_activity_date date"


def _figures(count, minutes: str) -> list:
    return [count.alias("touchpoints"), F.coalesce(F.sum(minutes), F.lit(0)).cast("long").alias("logged_minutes"),
            F.max("last_activity_date").alias("last_activity_date")]


def follow_activities(spark: SparkSession, files: str, out_dir: str, files_per_batch: int = 1000) -> None:
    """Take in all activity files that match ``files`` and were not taken in before under ``out_dir``.

    New activities arrive as new files.  The ids seen so far are kept in the
    stream's state, which grows with the activities and lies on disk.
    """

    def store(batch: DataFrame, number: int) -> None:
        sums = batch.withColumnRenamed("activity_date", "last_activity_date").groupBy("case_id").agg(*_figures(F.count(F.lit(1)), "duration_minutes"))
        sums.write.mode("overwrite").parquet(f"{out_dir}/sums/batch={number}")

    arriving = spark.readStream.schema(ACTIVITIES).option("maxFilesPerTrigger", files_per_batch).parquet(files)
    fresh = arriving.select("activity_id", "case_id", "activity_date", "duration_minutes").dropDuplicates(["activity_id"])
    with state_on_disk(spark):
        query = fresh.writeStream.foreachBatch(store).option("checkpointLocation", f"{out_dir}/progress").trigger(availableNow=True).start()
        query.awaitTermination()


def case_activity(spark: SparkSession, out_dir: str) -> DataFrame:
    """The figures of every matter, from all batches stored so far."""
    sums = spark.read.schema(_SUMS).parquet(f"{out_dir}/sums")
    return sums.groupBy("case_id").agg(*_figures(F.sum("touchpoints"), "logged_minutes"))


LIVE_CASE_ACTIVITY_SQL = """SELECT case_id, count(*) AS touchpoints, CAST(coalesce(sum(duration_minutes), 0) AS BIGINT) AS logged_minutes,
       max(activity_date) AS last_activity_date
FROM (SELECT DISTINCT * FROM activities) GROUP BY case_id"""
