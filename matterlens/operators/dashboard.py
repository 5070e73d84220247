"""Dashboard datasets over cleaned matters: scorecard tiles, case mix,
expected pipeline value, referral conversion, manager scorecard, activity
trend, case-file quality, settlements against quality, monthly volumes and
stage bottlenecks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matterlens.config import AS_OF, RESOLVED_STATUSES, SETTLED, STALLED_DAYS
from matterlens.functions.rounding import (
    cents, money_units, ratio, rounded_quotient, sql_cents, sql_money_units, sql_ratio, sql_rounded_quotient,
)
from matterlens.operators.cleaning import CLEAN_TABLES_SQL
from matterlens.operators.kpis import completion_counts, manager_activity, manager_load



def _open():
    return F.col("date_closed").isNull()


def _stalled(as_of: dt.date, days: int = STALLED_DAYS):
    return _open() & (F.datediff(F.lit(as_of), F.col("last_activity_date")) > days)


def high_quality():
    """Records received, no missing documents and at least five communications; NULL counts as not."""
    return (
        (F.col("medical_records_received") == 1) & (F.col("missing_documents") == 0) & (F.col("communication_count") >= 5)
    )


def executive_scorecard(matters: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """One-row executive summary: totals, completion, settlement rate, value and stalled matters."""
    a = matters.agg(
        F.count(F.lit(1)).alias("total_cases"),
        F.count_if(_open()).alias("open_cases"),
        F.count_if(F.col("workup_completed") == 1).alias("_done"),
        F.count_if(F.col("case_status") == SETTLED).alias("_settled"),
        F.count_if(F.col("case_status").isin(*RESOLVED_STATUSES)).alias("_resolved"),
        F.sum(F.when(F.col("settlement_amount") > 0, cents("settlement_amount"))).alias("_cents"),
        F.count_if(_stalled(as_of)).alias("stalled_cases"),
    )
    return a.select(
        "total_cases", "open_cases",
        ratio("_done", "total_cases", 1, 100).alias("workup_completion_pct"),
        ratio("_settled", "_resolved", 1, 100).alias("settlement_rate_pct"),
        money_units("_cents", 1, precision=20).alias("total_settlement_value"),
        "stalled_cases",
    )


def case_mix(matters: DataFrame) -> DataFrame:
    """Matter count and share of the book per case type."""
    return completion_counts(matters).select(
        "case_type", "cases", ratio("cases", F.sum("cases").over(Window.partitionBy()), 1, 100).alias("pct_of_book"),
    ).orderBy(F.desc("cases"), F.asc_nulls_last("case_type"))


def expected_case_value_parts(matters: DataFrame) -> DataFrame:
    """Per non-NULL case type: open count, positive settled cents and count, settled and resolved counts."""
    settled = F.col("case_status") == SETTLED
    pos = settled & (F.col("settlement_amount") > 0)
    return matters.where(F.col("case_type").isNotNull()).groupBy("case_type").agg(
        F.count_if(_open()).alias("open_cases"),
        F.sum(F.when(pos, cents("settlement_amount"))).alias("_cents"),
        F.count_if(pos).alias("_n"),
        F.count_if(settled).alias("_settled"),
        F.count_if(F.col("case_status").isin(*RESOLVED_STATUSES)).alias("_resolved"),
    )


def _expected_value_cents_num_den():
    """Expected value = open * (cents / (100 * n)) * (settled / resolved), as an exact fraction of cents."""
    w = "decimal(38,0)"
    num = F.col("open_cases").cast(w) * F.col("_cents").cast(w) * F.col("_settled").cast(w)
    den = F.col("_n").cast(w) * F.col("_resolved").cast(w)
    return num, den


def expected_case_value(matters: DataFrame) -> DataFrame:
    """Expected settlement value of open matters per case type.

    open matters x mean positive settled amount x settled / resolved; a type
    with nothing resolved has rate 0; a type with no positive settled amount
    has no mean and no value.
    """
    parts = expected_case_value_parts(matters)
    num, den = _expected_value_cents_num_den()
    value = (
        F.when(F.col("_n") == 0, F.lit(None))
        .when(F.col("_resolved") == 0, F.lit(0))
        .otherwise(rounded_quotient(num, den * F.lit(100)))
    )
    return parts.select(
        "case_type", "open_cases",
        money_units("_cents", "_n", precision=16).alias("avg_settlement"),
        value.cast("decimal(20,0)").alias("expected_pipeline_value"),
    ).orderBy(F.desc_nulls_last("expected_pipeline_value"), "case_type")


def referral_conversion(matters: DataFrame, clients: DataFrame) -> DataFrame:
    """Workup completion by the client's referral source ('Unknown' when NULL).

    Matters are first reduced to one row per client, so the join to clients
    never sees a client's matters more than once.
    """
    per_client = matters.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("_cases"), F.count_if(F.col("workup_completed") == 1).alias("_done"),
    )
    joined = per_client.join(clients.select("client_id", "referral_source"), "client_id")
    agg = joined.groupBy(F.coalesce("referral_source", F.lit("Unknown")).alias("referral_source")).agg(
        F.sum("_cases").cast("bigint").alias("cases"), F.sum("_done").cast("bigint").alias("completed"),
    )
    return agg.select("referral_source", "cases", "completed",
                      ratio("completed", "cases", 1, 100).alias("completion_pct")).orderBy(F.desc("completion_pct"))


def manager_scorecard(case_managers: DataFrame, matters: DataFrame) -> DataFrame:
    """Manager scorecard grouped by name, team and capacity (namesakes on one team merge)."""
    joined = case_managers.select("case_manager_id", "manager_name", "team", "monthly_capacity").join(
        manager_load(matters), "case_manager_id", "left")
    g = joined.groupBy("manager_name", "team", "monthly_capacity").agg(
        F.coalesce(F.sum("caseload"), F.lit(0)).cast("bigint").alias("caseload"),
        F.coalesce(F.sum("open_cases"), F.lit(0)).cast("bigint").alias("open_cases"),
        F.sum("completed").alias("_done"), F.sum("communications").alias("_comm_s"), F.sum("with_communications").alias("_comm_n"),
        F.sum("stage_days").alias("_days_s"), F.sum("with_stage_days").alias("_days_n"),
    )
    return g.select(
        "manager_name", "team", "monthly_capacity", "caseload", "open_cases",
        ratio("_done", "caseload", 1, 100).alias("completion_pct"),
        ratio("_comm_s", "_comm_n", 1).alias("avg_touchpoints"),
        ratio("_days_s", "_days_n", 1).alias("avg_days_in_stage"),
    ).orderBy(F.desc_nulls_last("completion_pct"), "manager_name")


def team_activity_trend(activities: DataFrame, case_managers: DataFrame) -> DataFrame:
    """Activity count and logged hours per team and month (known managers only).

    Activities are aggregated per manager and month before the lookup join.
    """
    per = manager_activity(activities).where(F.col("case_manager_id").isNotNull())
    joined = per.join(case_managers.select("case_manager_id", "team"), "case_manager_id")
    g = joined.groupBy("team", "activity_month").agg(F.sum("activities").cast("bigint").alias("activities"),
                                                     F.sum("minutes").alias("_min"))
    return g.select("team", "activity_month", "activities", ratio("_min", 60, 1).alias("logged_hours")).orderBy(
        F.asc_nulls_first("activity_month"), "team")


def case_quality_by_type(matters: DataFrame) -> DataFrame:
    """Case-file quality components per case type."""
    g = matters.groupBy("case_type").agg(
        F.count(F.lit(1)).alias("cases"),
        F.sum("medical_records_received").alias("_rec_s"), F.count("medical_records_received").alias("_rec_n"),
        F.sum("missing_documents").alias("_miss_s"), F.count("missing_documents").alias("_miss_n"),
        F.sum("communication_count").alias("_comm_s"), F.count("communication_count").alias("_comm_n"),
        F.count_if(high_quality()).alias("_hq"),
    )
    return g.select(
        "case_type", "cases",
        ratio("_rec_s", "_rec_n", 1, 100).alias("pct_records_received"),
        ratio("_miss_s", "_miss_n", 2).alias("avg_missing_docs"),
        ratio("_comm_s", "_comm_n", 1).alias("avg_communication"),
        ratio("_hq", "cases", 1, 100).alias("pct_high_quality"),
    ).orderBy(F.desc_nulls_last("pct_high_quality"), F.asc_nulls_last("case_type"))


def settlement_vs_quality(matters: DataFrame, settlements: DataFrame) -> DataFrame:
    """Positive settlement payments beside the quality attributes of their matter."""
    pays = settlements.where(F.col("settlement_amount") > 0).select("settlement_id", "case_id", "settlement_amount")
    attrs = matters.select("case_id", "case_type", "communication_count", "missing_documents", "medical_records_received")
    return pays.join(attrs, "case_id").select(
        "settlement_id", "case_id", "case_type", "communication_count", "missing_documents",
        "medical_records_received", "settlement_amount",
    )


def monthly_workup_volume(matters: DataFrame) -> DataFrame:
    """Matters opened each month and how many of them completed workup (dated by opening)."""
    return matters.groupBy(F.trunc("date_opened", "month").alias("month")).agg(
        F.count_if(F.col("workup_completed") == 1).alias("workups_completed"),
        F.count(F.lit(1)).alias("cases_opened"),
    ).orderBy(F.asc_nulls_first("month"))


def capacity_gap(clients: DataFrame, matters: DataFrame) -> DataFrame:
    """New clients per intake month against workups completed from that month's openings."""
    intake = clients.where(F.col("intake_date").isNotNull()).groupBy(
        F.trunc("intake_date", "month").alias("month")).agg(F.count(F.lit(1)).alias("new_clients"))
    done = monthly_workup_volume(matters).where(F.col("month").isNotNull()).select("month", "workups_completed")
    j = intake.join(done, "month", "left")
    w = F.coalesce("workups_completed", F.lit(0)).cast("bigint")
    return j.select("month", "new_clients", w.alias("workups_completed"),
                    (F.col("new_clients") - w).alias("capacity_gap")).orderBy("month")


def stage_bottleneck(matters: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Open matters, mean valid days in stage and stalled count for every stage value present."""
    valid_open = F.when(_open() & (F.col("days_in_stage") >= 0), F.col("days_in_stage"))
    g = matters.groupBy("current_stage").agg(
        F.count_if(_open()).alias("open_cases"),
        F.sum(valid_open).alias("_s"), F.count(valid_open).alias("_n"),
        F.count_if(_stalled(as_of)).alias("stalled_30d"),
    )
    return g.select("current_stage", "open_cases", ratio("_s", "_n", 1).alias("avg_days_in_stage"),
                    "stalled_30d").orderBy(F.desc("open_cases"), F.asc_nulls_last("current_stage"))


def records_aging(medical_records: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Unanswered medical-record requests per status and their mean wait in whole days."""
    wait = F.datediff(F.lit(as_of), F.col("requested_date"))
    g = medical_records.where(F.col("received_date").isNull()).groupBy("status").agg(
        F.count(F.lit(1)).alias("records"), F.sum(wait).alias("_s"), F.count(wait).alias("_n"))
    return g.select("status", "records", ratio("_s", "_n", 0).alias("avg_days_outstanding"))


# ---------------------------------------------------------------- reference SQL

_RESOLVED_SQL = ", ".join(f"'{s}'" for s in RESOLVED_STATUSES)
_STALLED_SQL = f"date_closed IS NULL AND DATE '{AS_OF}' - last_activity_date > {STALLED_DAYS}"
_HQ_SQL = "medical_records_received = 1 AND missing_documents = 0 AND communication_count >= 5"

EXECUTIVE_SCORECARD_SQL = f"""WITH {CLEAN_TABLES_SQL},
a AS (SELECT count(*) AS total_cases, count(*) FILTER (WHERE date_closed IS NULL) AS open_cases,
             count(*) FILTER (WHERE workup_completed = 1) AS done,
             count(*) FILTER (WHERE case_status = 'Settled') AS settled,
             count(*) FILTER (WHERE case_status IN ({_RESOLVED_SQL})) AS resolved,
             sum({sql_cents('settlement_amount')}) FILTER (WHERE settlement_amount > 0) AS c,
             count(*) FILTER (WHERE {_STALLED_SQL}) AS stalled_cases
      FROM matters_clean)
SELECT total_cases, open_cases, {sql_ratio('done', 'total_cases', 1, 100)} AS workup_completion_pct,
       {sql_ratio('settled', 'resolved', 1, 100)} AS settlement_rate_pct,
       {sql_money_units('c', '1', precision=20)} AS total_settlement_value, stalled_cases
FROM a"""

CASE_MIX_SQL = f"""WITH {CLEAN_TABLES_SQL},
t AS (SELECT case_type, count(*) AS cases FROM matters_clean GROUP BY case_type)
SELECT case_type, cases, {sql_ratio('cases', 'sum(cases) OVER ()', 1, 100)} AS pct_of_book FROM t"""

EXPECTED_CASE_VALUE_SQL = f"""WITH {CLEAN_TABLES_SQL},
p AS (SELECT case_type, count(*) FILTER (WHERE date_closed IS NULL) AS open_cases,
             sum({sql_cents('settlement_amount')}) FILTER (WHERE case_status = 'Settled' AND settlement_amount > 0) AS c,
             count(*) FILTER (WHERE case_status = 'Settled' AND settlement_amount > 0) AS n,
             count(*) FILTER (WHERE case_status = 'Settled') AS settled,
             count(*) FILTER (WHERE case_status IN ({_RESOLVED_SQL})) AS resolved
      FROM matters_clean WHERE case_type IS NOT NULL GROUP BY case_type)
SELECT case_type, open_cases, {sql_money_units('c', 'n', precision=16)} AS avg_settlement,
       CAST(CASE WHEN n = 0 THEN NULL WHEN resolved = 0 THEN 0
            ELSE {sql_rounded_quotient('CAST(open_cases AS HUGEINT) * c * settled', 'CAST(n AS HUGEINT) * resolved * 100')}
            END AS DECIMAL(20,0)) AS expected_pipeline_value
FROM p"""

REFERRAL_CONVERSION_SQL = f"""WITH {CLEAN_TABLES_SQL},
g AS (SELECT coalesce(c.referral_source, 'Unknown') AS referral_source, count(*) AS cases,
             count(*) FILTER (WHERE m.workup_completed = 1) AS completed
      FROM matters_clean m JOIN clients_clean c ON c.client_id = m.client_id GROUP BY 1)
SELECT referral_source, cases, completed, {sql_ratio('completed', 'cases', 1, 100)} AS completion_pct FROM g"""

MANAGER_SCORECARD_SQL = f"""WITH {CLEAN_TABLES_SQL},
per AS (SELECT assigned_case_manager AS id, count(*) AS l, count(*) FILTER (WHERE date_closed IS NULL) AS o,
               count(*) FILTER (WHERE workup_completed = 1) AS d,
               sum(communication_count) AS cs, count(communication_count) AS cn,
               sum(days_in_stage) FILTER (WHERE days_in_stage >= 0) AS ds,
               count(days_in_stage) FILTER (WHERE days_in_stage >= 0) AS dn
        FROM matters_clean GROUP BY 1),
g AS (SELECT m.manager_name, m.team, m.monthly_capacity, CAST(coalesce(sum(p.l), 0) AS BIGINT) AS caseload,
             CAST(coalesce(sum(p.o), 0) AS BIGINT) AS open_cases, sum(p.d) AS d, sum(p.cs) AS cs, sum(p.cn) AS cn,
             sum(p.ds) AS ds, sum(p.dn) AS dn
      FROM case_managers m LEFT JOIN per p ON p.id = m.case_manager_id
      GROUP BY m.manager_name, m.team, m.monthly_capacity)
SELECT manager_name, team, monthly_capacity, caseload, open_cases, {sql_ratio('d', 'caseload', 1, 100)} AS completion_pct,
       {sql_ratio('cs', 'cn', 1)} AS avg_touchpoints, {sql_ratio('ds', 'dn', 1)} AS avg_days_in_stage
FROM g"""

TEAM_ACTIVITY_TREND_SQL = f"""
SELECT m.team, date_trunc('month', a.activity_date)::DATE AS activity_month, count(*) AS activities,
       {sql_ratio('sum(a.duration_minutes)', '60', 1)} AS logged_hours
FROM activities a JOIN case_managers m ON m.case_manager_id = a.case_manager_id
GROUP BY 1, 2"""

CASE_QUALITY_BY_TYPE_SQL = f"""WITH {CLEAN_TABLES_SQL}
SELECT case_type, count(*) AS cases,
       {sql_ratio('sum(medical_records_received)', 'count(medical_records_received)', 1, 100)} AS pct_records_received,
       {sql_ratio('sum(missing_documents)', 'count(missing_documents)', 2)} AS avg_missing_docs,
       {sql_ratio('sum(communication_count)', 'count(communication_count)', 1)} AS avg_communication,
       {sql_ratio(f'count(*) FILTER (WHERE {_HQ_SQL})', 'count(*)', 1, 100)} AS pct_high_quality
FROM matters_clean GROUP BY case_type"""

SETTLEMENT_VS_QUALITY_SQL = f"""WITH {CLEAN_TABLES_SQL}
SELECT s.settlement_id, s.case_id, m.case_type, m.communication_count, m.missing_documents,
       m.medical_records_received, s.settlement_amount
FROM settlements s JOIN matters_clean m ON m.case_id = s.case_id WHERE s.settlement_amount > 0"""

MONTHLY_WORKUP_VOLUME_SQL = f"""WITH {CLEAN_TABLES_SQL}
SELECT date_trunc('month', date_opened)::DATE AS month, count(*) FILTER (WHERE workup_completed = 1) AS workups_completed,
       count(*) AS cases_opened
FROM matters_clean GROUP BY 1"""

CAPACITY_GAP_SQL = f"""WITH {CLEAN_TABLES_SQL},
i AS (SELECT date_trunc('month', intake_date)::DATE AS month, count(*) AS new_clients FROM clients_clean
      WHERE intake_date IS NOT NULL GROUP BY 1),
d AS (SELECT date_trunc('month', date_opened)::DATE AS month, count(*) FILTER (WHERE workup_completed = 1) AS w
      FROM matters_clean WHERE date_opened IS NOT NULL GROUP BY 1)
SELECT i.month, i.new_clients, CAST(coalesce(d.w, 0) AS BIGINT) AS workups_completed,
       CAST(i.new_clients - coalesce(d.w, 0) AS BIGINT) AS capacity_gap
FROM i LEFT JOIN d ON d.month = i.month"""

STAGE_BOTTLENECK_SQL = f"""WITH {CLEAN_TABLES_SQL}
SELECT current_stage, count(*) FILTER (WHERE date_closed IS NULL) AS open_cases,
       {sql_ratio('sum(days_in_stage) FILTER (WHERE date_closed IS NULL AND days_in_stage >= 0)',
                  'count(days_in_stage) FILTER (WHERE date_closed IS NULL AND days_in_stage >= 0)', 1)} AS avg_days_in_stage,
       count(*) FILTER (WHERE {_STALLED_SQL}) AS stalled_30d
FROM matters_clean GROUP BY current_stage"""

RECORDS_AGING_SQL = f"""
SELECT status, count(*) AS records,
       {sql_ratio(f"sum(DATE '{AS_OF}' - requested_date)", f"count(DATE '{AS_OF}' - requested_date)", 0)} AS avg_days_outstanding
FROM medical_records WHERE received_date IS NULL GROUP BY status"""
