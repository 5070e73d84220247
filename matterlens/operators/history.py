"""What was known about every unfinished matter at each month end.

A snapshot shows a matter as it is today.  A model that is to judge matters half
way through has to learn from what was known half way through, so the counts are
rebuilt from dated child rows.  Children are first counted per matter and month,
which turns even a matter with very many activities into a few rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matterlens.config import AS_OF
from matterlens.operators.cleaning import CLEAN_TABLES_SQL

_COUNTS = ("communications", "records", "missing")


def _monthly(rows: DataFrame, date: Column, counted: str, value: Column) -> DataFrame:
    """Changes of one count per matter and month, 0 for the others."""
    sums = rows.where(date.isNotNull()).groupBy("case_id", F.trunc(date, "month").alias("month")).agg(value.cast("long").alias(counted))
    return sums.select("case_id", "month", *(F.col(c) if c == counted else F.lit(0).cast("long").alias(c) for c in _COUNTS))


def point_in_time_features(matters: DataFrame, activities: DataFrame, case_documents: DataFrame, medical_records: DataFrame,
                           as_of: dt.date = AS_OF) -> DataFrame:
    """One row per cleaned matter and month end on which it was neither closed nor complete.

    Nothing dated after the month end enters a row but its label,
    ``completed_next_month``, which is NULL while that month is not over.
    """
    known = matters.where(F.col("date_opened").isNotNull() & ~F.coalesce((F.col("workup_completed") == 1) & F.col("workup_completed_date").isNull(), F.lit(False)))
    # The last day on which the matter was unfinished, and the month after whose end it may not be seen any more.
    last = F.least(F.lit(as_of), F.date_sub("date_closed", 1), F.date_sub("workup_completed_date", 1))
    until = F.trunc(F.date_add(last, 1), "month")
    first = F.trunc("date_opened", "month")
    months = known.where(first < until).select(
        "case_id", "date_opened", "workup_completed_date", F.explode(F.sequence(first, F.add_months(until, -1), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    received = F.greatest("requested_date", "received_date")
    changes = [
        _monthly(activities.select("case_id", "activity_id", "activity_date").distinct(), F.col("activity_date"), "communications", F.count(F.lit(1))),
        _monthly(medical_records, F.col("received_date"), "records", F.count(F.lit(1))),
        _monthly(case_documents, F.col("requested_date"), "missing", F.count(F.lit(1))),
        _monthly(case_documents.where("requested_date IS NOT NULL AND received_date IS NOT NULL"), received, "missing", -F.count(F.lit(1))),
    ]
    rows = months.select("*", *(F.lit(0).cast("long").alias(c) for c in _COUNTS))
    for change in changes:
        rows = rows.unionByName(change, allowMissingColumns=True)
    so_far = Window.partitionBy("case_id").orderBy("month").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = rows.select("case_id", "month", "date_opened", "workup_completed_date", *(F.sum(c).over(so_far).alias(c) for c in _COUNTS))
    end, following = F.last_day("month"), F.add_months("month", 1)
    completed = F.coalesce(F.trunc("workup_completed_date", "month") == following, F.lit(False)).cast("int")
    return counted.where(F.col("date_opened").isNotNull()).select(
        "case_id", end.alias("month_end"), F.datediff(end, "date_opened").alias("age_days"), F.col("communications").alias("communication_count"),
        (F.col("records") > 0).cast("int").alias("medical_records_received"), F.col("missing").alias("missing_documents"),
        F.when(F.last_day(following) <= F.lit(as_of), completed).alias("completed_next_month"))


POINT_IN_TIME_FEATURES_SQL = f"""WITH {CLEAN_TABLES_SQL},
ends AS (SELECT CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS month_end
         FROM (SELECT unnest(generate_series((SELECT date_trunc('month', min(date_opened)) FROM matters), TIMESTAMP '{AS_OF.isoformat()}', INTERVAL 1 MONTH)) AS m)),
seen AS (
  SELECT m.case_id, e.month_end, m.date_opened, m.workup_completed_date AS done FROM matters_clean m JOIN ends e
  ON e.month_end >= m.date_opened AND e.month_end <= DATE '{AS_OF.isoformat()}'
  WHERE (m.date_closed IS NULL OR m.date_closed > e.month_end) AND (m.workup_completed_date IS NULL OR m.workup_completed_date > e.month_end)
    AND NOT (coalesce(m.workup_completed, 0) = 1 AND m.workup_completed_date IS NULL)),
acts AS (SELECT s.case_id, s.month_end, count(DISTINCT a.activity_id) AS n FROM seen s JOIN activities a ON a.case_id = s.case_id AND a.activity_date <= s.month_end GROUP BY ALL),
recs AS (SELECT DISTINCT s.case_id, s.month_end, 1 AS n FROM seen s JOIN medical_records r ON r.case_id = s.case_id AND r.received_date <= s.month_end),
docs AS (SELECT s.case_id, s.month_end, count(*) AS n FROM seen s JOIN case_documents d ON d.case_id = s.case_id AND d.requested_date <= s.month_end
         AND (d.received_date IS NULL OR d.received_date > s.month_end) GROUP BY ALL)
SELECT case_id, month_end, CAST(month_end - date_opened AS INTEGER) AS age_days, coalesce(acts.n, 0) AS communication_count,
       coalesce(recs.n, 0) AS medical_records_received, coalesce(docs.n, 0) AS missing_documents,
       CASE WHEN last_day(month_end + 1) <= DATE '{AS_OF.isoformat()}' THEN CASE WHEN date_trunc('month', done) = month_end + 1 THEN 1 ELSE 0 END END AS completed_next_month
FROM seen LEFT JOIN acts USING (case_id, month_end) LEFT JOIN recs USING (case_id, month_end) LEFT JOIN docs USING (case_id, month_end)"""
