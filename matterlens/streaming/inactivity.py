"""Alerts for matters that lie idle, kept right while activities keep arriving.

The days on which each matter was touched are stored batch by batch, so a late
activity falls into its place and can end, split or disprove a spell that was
already reported.  Every change of a spell is logged once: it is raised, resumed
or withdrawn.  The log knows nothing of the calendar; when a matter closes or time
moves on, the report read from the log follows without another run of the stream.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matterlens.config import AS_OF
from matterlens.operators.cleaning import CLEAN_TABLES_SQL
from matterlens.schema import ACTIVITIES, MATTERS

IDLE_DAYS = 30
_TOUCHES = "case_id string, day int, batch int"


def spell_changes(touches: DataFrame, idle_days: int) -> DataFrame:
    """``case_id, idle_since, resumed_on, change``: how new touches change the spells of more than ``idle_days`` days.

    ``touches`` has each ``case_id`` and ``day`` (since 1970) once, and whether it is ``new``.
    """
    latest_first = Window.partitionBy("case_id").orderBy(F.desc("day"))
    earlier_touch = F.when(~F.col("new"), F.col("day"))
    ends = touches.select(
        "case_id", "day", "new", F.lag("day").over(latest_first).alias("end"),
        F.last(earlier_touch, ignorenulls=True).over(latest_first.rowsBetween(Window.unboundedPreceding, -1)).alias("end_before"))

    def long_enough(end: str) -> Column:
        return F.col(end).isNull() | (F.col(end) - F.col("day") > idle_days)

    now, before = long_enough("end"), long_enough("end_before") & ~F.col("new")
    change = F.when(now & ~(before & F.col("end").eqNullSafe(F.col("end_before"))), F.when(F.col("end").isNull(), "raised").otherwise("resumed")).when(
        before & ~now, "withdrawn")
    resumed_on = F.when(now, F.date_from_unix_date("end"))
    return ends.select("case_id", F.date_from_unix_date("day").alias("idle_since"), resumed_on.alias("resumed_on"), change.alias("change")).where("change IS NOT NULL")


def follow_spells(spark: SparkSession, activity_files: str, matter_files: str, out_dir: str, idle_days: int = IDLE_DAYS, files_per_batch: int = 1000) -> None:
    """Take in all files of activities and matters that were not taken in before under ``out_dir``, and log what changes.

    A matter's opening counts as its first touch.  A batch that is repeated after a
    stop replaces its own touches and its own part of the log.
    """

    def store(batch: DataFrame, number: int) -> None:
        batch.distinct().write.mode("overwrite").parquet(f"{out_dir}/touches/batch={number}")
        touches = spark.read.schema(_TOUCHES).parquet(f"{out_dir}/touches")
        arrived = touches.where(F.col("batch") == number)
        earlier = touches.where(F.col("batch") < number).join(arrived.select("case_id").distinct(), "case_id", "left_semi")
        days = earlier.unionByName(arrived).repartition("case_id").groupBy("case_id", "day").agg((F.min("batch") == number).alias("new"))
        changes = spell_changes(days, idle_days).withColumn("version", F.lit(number + 1))
        changes.write.mode("overwrite").parquet(f"{out_dir}/log/batch={number}")

    def touched(schema, files: str, date: str) -> DataFrame:
        arriving = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(files)
        return arriving.where(F.col("case_id").isNotNull() & F.col(date).isNotNull()).select("case_id", F.unix_date(date).alias("day"))

    days = touched(ACTIVITIES, activity_files, "activity_date").union(touched(MATTERS, matter_files, "date_opened"))
    query = days.writeStream.foreachBatch(store).option("checkpointLocation", f"{out_dir}/progress").trigger(availableNow=True).start()
    query.awaitTermination()


def inactivity_alerts(log: DataFrame, matters: DataFrame, as_of: dt.date = AS_OF, idle_days: int = IDLE_DAYS) -> DataFrame:
    """One row per spell of more than ``idle_days`` days while a cleaned matter was open, up to ``as_of``."""
    latest = log.groupBy("case_id", "idle_since").agg(F.max_by(F.struct("resumed_on", "change"), "version").alias("spell")).where("spell.change <> 'withdrawn'")
    watched = matters.where(F.col("date_opened") <= F.lit(as_of)).select(
        "case_id", "date_opened", F.least("date_closed", F.lit(as_of)).alias("end"), "assigned_case_manager")
    joined = latest.join(watched, "case_id").where("idle_since BETWEEN date_opened AND end")
    resumed = F.when(F.col("spell.resumed_on") <= F.col("end"), F.col("spell.resumed_on"))
    return joined.withColumn("resumed_on", resumed).withColumn("days_idle", F.datediff(F.coalesce("resumed_on", "end"), "idle_since")).where(
        F.col("days_idle") > idle_days).select("case_id", "idle_since", F.date_add("idle_since", idle_days + 1).alias("alert_date"), "resumed_on", "days_idle", "assigned_case_manager")


INACTIVITY_ALERTS_SQL = f"""WITH {CLEAN_TABLES_SQL},
watched AS (SELECT case_id, date_opened, least(coalesce(date_closed, DATE '{AS_OF.isoformat()}'), DATE '{AS_OF.isoformat()}') AS watch_end, assigned_case_manager
            FROM matters_clean WHERE date_opened <= DATE '{AS_OF.isoformat()}'),
touches AS (SELECT case_id, date_opened AS day FROM watched
            UNION SELECT w.case_id, a.activity_date FROM watched w JOIN activities a ON a.case_id = w.case_id AND a.activity_date BETWEEN w.date_opened AND w.watch_end),
spells AS (SELECT case_id, day AS idle_since, lead(day) OVER (PARTITION BY case_id ORDER BY day) AS resumed_on FROM touches)
SELECT case_id, idle_since, CAST(idle_since + {IDLE_DAYS + 1} AS DATE) AS alert_date, resumed_on,
       CAST(coalesce(resumed_on, watch_end) - idle_since AS INTEGER) AS days_idle, assigned_case_manager
FROM spells JOIN watched USING (case_id) WHERE coalesce(resumed_on, watch_end) - idle_since > {IDLE_DAYS}"""
