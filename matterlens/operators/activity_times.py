"""Activities that took far longer than activities of their type usually do.

A quantile sketch per activity type and month stands for all times logged in it.
Sketches can be merged, so the usual times of any span of months come from the kept
sketches, without reading old activities again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_SIZE = 2048  # exact up to this many times; beyond, a quantile's rank is off by about 0.3 percent at most
MONTHS = 3
FAR_OUT = 3


def monthly_time_sketches(activities: DataFrame) -> DataFrame:
    """``activity_type, month, times``: a sketch of the minutes logged, copies of an activity counted once.

    Activities without a date or a duration say nothing and are left out.
    """
    logged = activities.where("activity_date IS NOT NULL AND duration_minutes IS NOT NULL")
    single = logged.select("activity_id", "activity_type", F.trunc("activity_date", "month").alias("month"), F.col("duration_minutes").cast("long").alias("minutes")).distinct()
    return single.groupBy("activity_type", "month").agg(F.kll_sketch_agg_bigint("minutes", SKETCH_SIZE).alias("times"))


def usual_times(sketches: DataFrame, months: int = MONTHS) -> DataFrame:
    """Number, median and upper limit of the minutes per type, over each month and the ``months - 1`` before it.

    The limit lies three times the middle half's width above the upper quartile.
    """
    span = F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda k: F.add_months("month", k)))
    merged = sketches.select("activity_type", span.alias("month"), "times").groupBy("activity_type", "month").agg(F.kll_merge_agg_bigint("times", SKETCH_SIZE).alias("times"))
    low, middle, high = (F.kll_sketch_get_quantile_bigint("times", F.lit(share)) for share in (0.25, 0.5, 0.75))
    return merged.select(
        "activity_type", "month", F.kll_sketch_get_n_bigint("times").alias("times_logged"),
        middle.alias("median_minutes"), (high + FAR_OUT * (high - low)).alias("limit_minutes"),
    )


def activity_time_outliers(activities: DataFrame, usual: DataFrame) -> DataFrame:
    """Activities whose minutes exceed the limit of their type and month, each once, with what is usual."""
    limits = usual.withColumnRenamed("activity_type", "of_type")
    here = F.col("activity_type").eqNullSafe(F.col("of_type")) & (F.trunc("activity_date", "month") == F.col("month"))
    return activities.join(limits, here).where("duration_minutes > limit_minutes").select(
        "activity_id", "case_id", "case_manager_id", "activity_type", "activity_date", "duration_minutes",
        "times_logged", "median_minutes", "limit_minutes",
    ).distinct()


# Equal as long as no type has more than SKETCH_SIZE times in a span of months.
ACTIVITY_TIME_OUTLIERS_SQL = f"""WITH single AS (
  SELECT DISTINCT *, CAST(date_trunc('month', activity_date) AS DATE) AS month FROM activities
  WHERE activity_date IS NOT NULL AND duration_minutes IS NOT NULL),
usual AS (
  SELECT m.activity_type, m.month, count(*) AS times_logged,
         quantile_disc(s.duration_minutes, [0.25, 0.5, 0.75]) AS q
  FROM (SELECT DISTINCT activity_type, month FROM single) m
  JOIN single s ON s.activity_type IS NOT DISTINCT FROM m.activity_type
               AND s.month BETWEEN m.month - INTERVAL {MONTHS - 1} MONTH AND m.month
  GROUP BY ALL)
SELECT activity_id, case_id, case_manager_id, s.activity_type, activity_date, duration_minutes,
       times_logged, CAST(q[2] AS BIGINT) AS median_minutes, CAST(q[3] + {FAR_OUT} * (q[3] - q[1]) AS BIGINT) AS limit_minutes
FROM single s JOIN usual u ON s.activity_type IS NOT DISTINCT FROM u.activity_type AND s.month = u.month
WHERE duration_minutes > q[3] + {FAR_OUT} * (q[3] - q[1])"""
