"""Outreach reports: phone work of case managers and provider turnaround on records requests.

Both reports aggregate per (owner, month) so that a manager or a provider
holding a large share of all rows is collapsed by partial aggregation inside
each task before any shuffle.  The exact median keeps one count per distinct
whole number of days, so a large group costs its distinct values, not its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matterlens.functions.rounding import ratio, sql_ratio

# Call outcome that counts as reaching the other party.
CONNECTED = "Connected"


def call_activity_summary(call_logs: DataFrame, case_managers: DataFrame) -> DataFrame:
    """Calls, connect rate and talk time per case manager and calendar month of the call.

    Repeated copies of a call (same call_id) count once.  Calls without a
    manager form their own group (NULL id); ids that name no manager keep a
    NULL name and team.  talk_minutes sums the durations of connected calls.
    """
    # Copies of a call are identical rows, so a distinct over the columns read removes them with a keys-only
    # hash aggregate (deduplicating on call_id alone keeps first() of string columns, which forces a sort).
    calls = call_logs.select("call_id", "case_manager_id", "call_date", "direction", "outcome",
                             "duration_seconds").distinct()
    connected = F.col("outcome") == CONNECTED
    g = calls.groupBy("case_manager_id", F.trunc("call_date", "month").alias("call_month")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("direction") == "Inbound").alias("inbound"),
        F.count_if(F.col("direction") == "Outbound").alias("outbound"),
        F.count_if(connected).alias("connected"),
        F.coalesce(F.sum(F.when(connected, F.col("duration_seconds"))), F.lit(0)).alias("_talk"),
    )
    staff = case_managers.select("case_manager_id", "manager_name", "team")
    return g.join(staff, "case_manager_id", "left").select(
        "case_manager_id", "manager_name", "team", "call_month", "calls", "inbound", "outbound", "connected",
        ratio("connected", "calls", 1, 100).alias("connect_rate_pct"),
        ratio("_talk", 60, 1).alias("talk_minutes"),
    )


def provider_key(name: Column | str) -> Column:
    """A provider name with case and runs of whitespace ignored."""
    c = F.col(name) if isinstance(name, str) else name
    return F.lower(F.trim(F.regexp_replace(c, r"\s+", " ")))


def provider_turnaround_trend(medical_records: DataFrame) -> DataFrame:
    """Records turnaround per provider and month of request: count, mean and median days, and the trend.

    Rows need both dates.  Spellings of one provider that differ only in case
    or spacing are one provider, shown under its most frequent spelling (the
    smallest on ties).  The median is exact and interpolated.
    median_change_days compares the median with the provider's previous month
    that has received records.
    """
    r = medical_records.where(F.col("received_date").isNotNull() & F.col("requested_date").isNotNull()).select(
        provider_key("provider_name").alias("_p"), "provider_name",
        F.trunc("requested_date", "month").alias("request_month"),
        F.datediff("received_date", "requested_date").alias("_d"))
    g = r.groupBy("_p", "request_month").agg(
        F.count(F.lit(1)).alias("received"), F.sum("_d").alias("_s"), F.percentile("_d", 0.5).alias("_median"))
    spellings = r.groupBy("_p", "provider_name").agg(F.count(F.lit(1)).alias("_n")).groupBy(
        F.col("_p").alias("_sp")).agg(
        F.min_by("provider_name", F.struct(-F.col("_n"), F.col("provider_name"))).alias("provider_name"))
    by_provider = Window.partitionBy("_p").orderBy("request_month")
    return g.join(spellings, F.col("_p").eqNullSafe(F.col("_sp")), "left").select(
        "provider_name", "request_month", "received",
        ratio("_s", "received", 1).alias("avg_response_days"),
        F.col("_median").alias("median_response_days"),
        (F.col("_median") - F.lag("_median").over(by_provider)).alias("median_change_days"),
    )


# ---------------------------------------------------------------- reference SQL

CALL_ACTIVITY_SUMMARY_SQL = f"""WITH c AS (SELECT DISTINCT * FROM call_logs),
g AS (
  SELECT case_manager_id, CAST(date_trunc('month', call_date) AS DATE) AS call_month,
         count(*) AS calls,
         count(*) FILTER (WHERE direction = 'Inbound') AS inbound,
         count(*) FILTER (WHERE direction = 'Outbound') AS outbound,
         count(*) FILTER (WHERE outcome = '{CONNECTED}') AS connected,
         coalesce(sum(duration_seconds) FILTER (WHERE outcome = '{CONNECTED}'), 0) AS talk
  FROM c GROUP BY 1, 2)
SELECT g.case_manager_id, m.manager_name, m.team, g.call_month, g.calls, g.inbound, g.outbound, g.connected,
       {sql_ratio('g.connected', 'g.calls', 1, 100)} AS connect_rate_pct,
       {sql_ratio('g.talk', '60', 1)} AS talk_minutes
FROM g LEFT JOIN case_managers m ON m.case_manager_id = g.case_manager_id"""

PROVIDER_TURNAROUND_TREND_SQL = f"""WITH r AS (
  SELECT lower(trim(regexp_replace(provider_name, '\\s+', ' ', 'g'))) AS p, provider_name,
         CAST(date_trunc('month', requested_date) AS DATE) AS request_month,
         CAST(received_date - requested_date AS BIGINT) AS d
  FROM medical_records WHERE received_date IS NOT NULL AND requested_date IS NOT NULL),
spelling AS (
  SELECT p, provider_name FROM (
    SELECT p, provider_name, row_number() OVER (PARTITION BY p ORDER BY count(*) DESC, provider_name) AS k
    FROM r GROUP BY p, provider_name) WHERE k = 1),
g AS (
  SELECT p, request_month, count(*) AS received, sum(d) AS s, median(d) AS med
  FROM r GROUP BY p, request_month)
SELECT s.provider_name, g.request_month, g.received,
       {sql_ratio('g.s', 'g.received', 1)} AS avg_response_days,
       CAST(g.med AS DOUBLE) AS median_response_days,
       CAST(g.med - lag(g.med) OVER (PARTITION BY g.p ORDER BY g.request_month) AS DOUBLE) AS median_change_days
FROM g LEFT JOIN spelling s ON s.p IS NOT DISTINCT FROM g.p"""
