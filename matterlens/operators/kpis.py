"""Pipeline KPIs over cleaned matters: funnel, completion, settlement, cycle
time, manager productivity and backlog, service levels, inactivity, intake.

Every report aggregates the fact tables first (partial aggregation runs before
any shuffle) and only then joins the small results to each other or to the
staff tables, so no join ever fans out over raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matterlens.config import AS_OF, RECORDS_STAGES, RESOLVED_STATUSES, SETTLED, SLA_DAYS, STAGES, STALLED_DAYS
from matterlens.functions.frames import bucketed_row_number
from matterlens.functions.keys import sql_stage_number, sql_stage_values, stage_number
from matterlens.functions.rounding import cents, money_units, ratio, sql_cents, sql_money_units, sql_ratio
from matterlens.operators.cleaning import CLEAN_TABLES_SQL



def _stage_frame(spark, stages=STAGES) -> DataFrame:
    return spark.createDataFrame([(s, i) for i, s in enumerate(stages, start=1)], "stage string, ord int")


def stage_counts(matters: DataFrame, stages: tuple[str, ...] = STAGES) -> DataFrame:
    """Matters per stage number."""
    return (
        matters.select(stage_number("current_stage", stages).alias("ord"))
        .where(F.col("ord").isNotNull())
        .groupBy("ord").agg(F.count(F.lit(1)).alias("n"))
    )


def completion_counts(matters: DataFrame) -> DataFrame:
    """Matters and completed workups per case type."""
    return matters.groupBy("case_type").agg(
        F.count(F.lit(1)).alias("cases"), F.count_if(F.col("workup_completed") == 1).alias("completed"))


def manager_load(matters: DataFrame, stuck_stages: tuple[str, ...] = RECORDS_STAGES) -> DataFrame:
    """Counts and sums over the matters of each assigned case manager."""
    open_ = F.col("date_closed").isNull()
    valid_days = F.when(F.col("days_in_stage") >= 0, F.col("days_in_stage"))
    return matters.groupBy(F.col("assigned_case_manager").alias("case_manager_id")).agg(
        F.count(F.lit(1)).alias("caseload"), F.count_if(F.col("workup_completed") == 1).alias("completed"),
        F.count_if(open_).alias("open_cases"), F.count_if(open_ & F.col("current_stage").isin(*stuck_stages)).alias("stuck"),
        F.sum("communication_count").alias("communications"), F.count("communication_count").alias("with_communications"),
        F.sum(valid_days).alias("stage_days"), F.count(valid_days).alias("with_stage_days"),
    )


def manager_activity(activities: DataFrame) -> DataFrame:
    """Activity rows and logged minutes per case manager and month."""
    return activities.groupBy("case_manager_id", F.trunc("activity_date", "month").alias("activity_month")).agg(
        F.count(F.lit(1)).alias("activities"), F.sum("duration_minutes").alias("minutes"))


def stage_reach(matters: DataFrame, stages: tuple[str, ...] = STAGES) -> DataFrame:
    """(stage, ord, reached): matters whose stage number is at least ``ord``, for every stage.

    Matters are counted per stage once (a partial aggregate), then a reverse
    running sum over the eight stage rows gives the at-or-beyond counts.
    """
    counts = stage_counts(matters, stages)
    beyond = Window.orderBy(F.desc("ord")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        _stage_frame(matters.sparkSession, stages)
        .join(counts, "ord", "left")
        .select("stage", "ord", F.sum(F.coalesce("n", F.lit(0))).over(beyond).cast("bigint").alias("reached"))
    )


def workup_funnel(matters: DataFrame, stages: tuple[str, ...] = STAGES) -> DataFrame:
    """Matters at or beyond each stage, as a share of intake and of the previous stage.

    Stages nobody reached are omitted.
    """
    reached = stage_reach(matters, stages).where(F.col("reached") > 0)
    w = Window.orderBy("ord")
    first = F.first("reached").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    prev = F.lag("reached").over(w)
    return (
        reached.select("stage", "ord", "reached", first.alias("first"), prev.alias("prev"))
        .select(
            "stage",
            F.col("reached").alias("cases_reached"),
            ratio("reached", "first", 1, 100).alias("pct_of_intake"),
            F.col("prev").alias("prev_stage_count"),
            ratio("reached", "prev", 1, 100).alias("stage_conversion_pct"),
            "ord",
        )
        .orderBy("ord").drop("ord")
    )


def funnel_counts(matters: DataFrame, keep_empty: bool = False, stages: tuple[str, ...] = STAGES) -> DataFrame:
    """Funnel counts with stage numbers; ``keep_empty`` keeps stages with no matters."""
    reached = stage_reach(matters, stages)
    if not keep_empty:
        reached = reached.where(F.col("reached") > 0)
    return reached.select("stage", "ord", F.col("reached").alias("cases_at_or_beyond")).orderBy("ord")


def completion_by_type(matters: DataFrame) -> DataFrame:
    """Completion rate per case type beside the unweighted mean of the type rates."""
    per_type = completion_counts(matters).select(
        "case_type", F.col("cases").alias("total_cases"), F.col("completed").alias("completed_cases"))
    rate = F.lit(100.0) * F.col("completed_cases") / F.col("total_cases")
    return (
        per_type.withColumn("_rate", rate)
        .select(
            "case_type", "total_cases", "completed_cases",
            ratio("completed_cases", "total_cases", 1, 100).alias("completion_rate_pct"),
            F.round(F.avg("_rate").over(Window.partitionBy()), 1).alias("firmwide_avg_pct"),
            "_rate",
        )
        .orderBy(F.desc("_rate"), F.asc_nulls_last("case_type")).drop("_rate")
    )


def settlement_rate(matters: DataFrame, resolved: tuple[str, ...] = RESOLVED_STATUSES) -> DataFrame:
    """Settlement rate among resolved matters, with mean and total of positive amounts."""
    positive = F.col("settlement_amount") > 0
    agg = matters.where(F.col("case_status").isin(*resolved)).agg(
        F.count(F.lit(1)).alias("resolved_cases"),
        F.count_if(F.col("case_status") == SETTLED).alias("settled_cases"),
        F.sum(F.when(positive, cents("settlement_amount"))).alias("_cents"),
        F.count_if(positive).alias("_n"),
    )
    return agg.select(
        "resolved_cases", "settled_cases",
        ratio("settled_cases", "resolved_cases", 1, 100).alias("settlement_rate_pct"),
        money_units("_cents", "_n", precision=16).alias("avg_settlement"),
        money_units("_cents", 1, precision=20).alias("total_settlement_value"),
    )


def cycle_time(matters: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Days to close (mean and interpolated median) and open-matter age per case type."""
    span = F.when(F.col("date_closed").isNotNull(), F.datediff("date_closed", "date_opened"))
    age = F.when(F.col("date_closed").isNull(), F.datediff(F.lit(as_of), F.col("date_opened")))
    agg = matters.groupBy("case_type").agg(
        F.count_if(F.col("date_closed").isNotNull()).alias("closed_cases"),
        F.sum(span).alias("_span_sum"), F.count(span).alias("_span_n"),
        F.percentile(span, 0.5).alias("_median"),
        F.sum(age).alias("_age_sum"), F.count(age).alias("_age_n"),
    )
    return agg.select(
        "case_type", "closed_cases",
        ratio("_span_sum", "_span_n", 1).alias("avg_days_to_close"),
        F.round("_median", 1).alias("median_days_to_close"),
        ratio("_age_sum", "_age_n", 1).alias("avg_age_open_cases"),
    ).orderBy(F.desc_nulls_last("avg_days_to_close"), F.asc_nulls_last("case_type"))


def manager_productivity(case_managers: DataFrame, matters: DataFrame, activities: DataFrame) -> DataFrame:
    """Caseload, completion, activity volume and completion rank of every case manager.

    Managers without matters rank first (their rate is NULL), as in a
    descending rank that puts NULLs first.
    """
    load = manager_load(matters).select("case_manager_id", "caseload", "completed")
    work = manager_activity(activities).groupBy("case_manager_id").agg(
        F.sum("activities").alias("_acts"), F.sum("minutes").alias("_minutes"),
    )
    rate = F.col("completed") / F.col("caseload")
    joined = (
        case_managers.select("case_manager_id", "manager_name", "team")
        .join(load, "case_manager_id", "left")
        .join(work, "case_manager_id", "left")
        .withColumn("_rate", rate)
    )
    return joined.select(
        "case_manager_id", "manager_name", "team", "caseload", "completed",
        ratio("completed", "caseload", 1, 100).alias("completion_rate_pct"),
        F.coalesce("_acts", F.lit(0)).cast("bigint").alias("activities"),
        ratio(F.coalesce("_minutes", F.lit(0)), 60, 1).alias("logged_hours"),
        F.rank().over(Window.orderBy(F.desc_nulls_first("_rate"))).alias("completion_rank"),
    ).orderBy("completion_rank", "case_manager_id")


def manager_backlog(case_managers: DataFrame, matters: DataFrame, stuck_stages: tuple[str, ...] = RECORDS_STAGES) -> DataFrame:
    """Open backlog per case manager against monthly capacity."""
    load = manager_load(matters, stuck_stages).select("case_manager_id", F.col("open_cases").alias("_open"), F.col("stuck").alias("_stuck"))
    joined = case_managers.select("case_manager_id", "manager_name", "monthly_capacity").join(load, "case_manager_id", "left")
    backlog = F.coalesce("_open", F.lit(0)).cast("bigint")
    return joined.select(
        "case_manager_id", "manager_name", "monthly_capacity",
        backlog.alias("open_backlog"),
        F.coalesce("_stuck", F.lit(0)).cast("bigint").alias("stuck_in_records"),
        ratio(backlog, "monthly_capacity", 2).alias("backlog_to_capacity_ratio"),
    ).orderBy(F.desc("open_backlog"), "case_manager_id")


def _sla_frame(spark, sla=SLA_DAYS) -> DataFrame:
    return spark.createDataFrame([(s, d, i) for i, (s, d) in enumerate(sla, start=1)], "stage string, target_days int, ord int")


def sla_target(stage: str = "current_stage", sla=SLA_DAYS):
    """Target days of an exactly named working stage; NULL otherwise."""
    c = F.col(stage)
    expr = None
    for s, d in sla:
        expr = F.when(c == s, F.lit(d)) if expr is None else expr.when(c == s, F.lit(d))
    return expr


def sla_compliance(matters: DataFrame, sla=SLA_DAYS) -> DataFrame:
    """Share of open matters within the time target of their stage; always one row per working stage."""
    valid = matters.where(F.col("date_closed").isNull() & (F.col("days_in_stage") >= 0))
    per_stage = valid.groupBy(F.col("current_stage").alias("stage")).agg(
        F.count(F.lit(1)).alias("_open"),
        F.count_if(F.col("days_in_stage") <= sla_target("current_stage", sla)).alias("_within"),
    )
    out = _sla_frame(matters.sparkSession, sla).join(per_stage, "stage", "left")
    return out.select(
        "stage", "target_days",
        F.coalesce("_open", F.lit(0)).cast("bigint").alias("open_in_stage"),
        F.coalesce("_within", F.lit(0)).cast("bigint").alias("within_sla"),
        ratio("_within", "_open", 1, 100).alias("sla_compliance_pct"),
        "ord",
    ).orderBy("ord").drop("ord")


def inactivity_bucket(days: str = "days_inactive"):
    d = F.col(days)
    return F.when(d > 90, "90+ days").when(d > 60, "61-90 days").otherwise("31-60 days")


def inactive_cases(matters: DataFrame, case_managers: DataFrame, as_of: dt.date = AS_OF,
                   stalled_days: int = STALLED_DAYS) -> DataFrame:
    """Stalled open matters of known managers, oldest first within each manager.

    The per-manager numbering is bucketed by month of the last activity, so a
    manager with a very large backlog is numbered by many tasks.
    """
    idle = F.datediff(F.lit(as_of), F.col("last_activity_date"))
    stalled = (
        matters.where(F.col("date_closed").isNull())
        .withColumn("days_inactive", idle)
        .where(F.col("days_inactive") > stalled_days)
        .join(case_managers.select(F.col("case_manager_id").alias("assigned_case_manager"), "manager_name"),
              "assigned_case_manager")
    )
    numbered = bucketed_row_number(
        stalled, ["assigned_case_manager"], [F.col("last_activity_date"), F.col("case_id")],
        F.trunc("last_activity_date", "month"), out="staleness_rank_in_cm",
    )
    return numbered.select(
        "case_id", "case_type", "current_stage", "manager_name", "last_activity_date",
        F.col("days_inactive").cast("int").alias("days_inactive"),
        inactivity_bucket().alias("inactivity_bucket"),
        "staleness_rank_in_cm",
    ).orderBy(F.desc("days_inactive"), "case_id")


def monthly_intake_trend(clients: DataFrame) -> DataFrame:
    """New clients per intake month with growth over the previous row and a three-row mean."""
    monthly = clients.groupBy(F.trunc("intake_date", "month").alias("intake_month")).agg(
        F.count(F.lit(1)).alias("new_clients")
    ).where(F.col("intake_month").isNotNull())
    w = Window.orderBy("intake_month")
    trail = w.rowsBetween(-2, Window.currentRow)
    return monthly.select(
        "intake_month", "new_clients", F.lag("new_clients").over(w).alias("prev_month"),
        F.sum("new_clients").over(trail).alias("_s"), F.count("new_clients").over(trail).alias("_n"),
    ).select(
        "intake_month", "new_clients", "prev_month",
        ratio(F.col("new_clients") - F.col("prev_month"), "prev_month", 1, 100).alias("mom_growth_pct"),
        ratio("_s", "_n", 1).alias("rolling_3mo_avg"),
    ).orderBy("intake_month")


# ---------------------------------------------------------------- reference SQL

_RESOLVED_SQL = ", ".join(f"'{s}'" for s in RESOLVED_STATUSES)
_SLA_VALUES = ", ".join(f"('{s}', {d}, {i})" for i, (s, d) in enumerate(SLA_DAYS, start=1))

_REACH_SQL = f"""
stages(stage, ord) AS (VALUES {sql_stage_values()}),
stage_counts AS (SELECT {sql_stage_number()} AS ord, count(*) AS n FROM matters_clean GROUP BY 1),
reach AS (
  SELECT s.stage, s.ord,
         sum(coalesce(c.n, 0)) OVER (ORDER BY s.ord DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS reached
  FROM stages s LEFT JOIN stage_counts c ON c.ord = s.ord
)"""

WORKUP_FUNNEL_SQL = f"""WITH {CLEAN_TABLES_SQL}, {_REACH_SQL},
kept AS (
  SELECT stage, ord, reached, first_value(reached) OVER (ORDER BY ord) AS first_r,
         lag(reached) OVER (ORDER BY ord) AS prev
  FROM reach WHERE reached > 0
)
SELECT stage, CAST(reached AS BIGINT) AS cases_reached, {sql_ratio('reached', 'first_r', 1, 100)} AS pct_of_intake,
       CAST(prev AS BIGINT) AS prev_stage_count, {sql_ratio('reached', 'prev', 1, 100)} AS stage_conversion_pct
FROM kept ORDER BY ord"""

FUNNEL_COUNTS_SQL = f"""WITH {CLEAN_TABLES_SQL}, {_REACH_SQL}
SELECT stage, CAST(ord AS INTEGER) AS ord, CAST(reached AS BIGINT) AS cases_at_or_beyond
FROM reach WHERE reached > 0 ORDER BY ord"""

COMPLETION_BY_TYPE_SQL = f"""WITH {CLEAN_TABLES_SQL},
t AS (SELECT case_type, count(*) AS total_cases, count(*) FILTER (WHERE workup_completed = 1) AS completed_cases
      FROM matters_clean GROUP BY case_type)
SELECT case_type, total_cases, completed_cases,
       {sql_ratio('completed_cases', 'total_cases', 1, 100)} AS completion_rate_pct,
       round(avg(100.0::DOUBLE * completed_cases / total_cases) OVER (), 1) AS firmwide_avg_pct
FROM t"""

SETTLEMENT_RATE_SQL = f"""WITH {CLEAN_TABLES_SQL},
a AS (SELECT count(*) AS resolved_cases, count(*) FILTER (WHERE case_status = 'Settled') AS settled_cases,
             sum({sql_cents('settlement_amount')}) FILTER (WHERE settlement_amount > 0) AS c,
             count(*) FILTER (WHERE settlement_amount > 0) AS n
      FROM matters_clean WHERE case_status IN ({_RESOLVED_SQL}))
SELECT resolved_cases, settled_cases, {sql_ratio('settled_cases', 'resolved_cases', 1, 100)} AS settlement_rate_pct,
       {sql_money_units('c', 'n', precision=16)} AS avg_settlement,
       {sql_money_units('c', '1', precision=20)} AS total_settlement_value
FROM a"""

CYCLE_TIME_SQL = f"""WITH {CLEAN_TABLES_SQL},
a AS (
  SELECT case_type, count(*) FILTER (WHERE date_closed IS NOT NULL) AS closed_cases,
         sum(date_closed - date_opened) FILTER (WHERE date_closed IS NOT NULL) AS ss,
         count(date_closed - date_opened) FILTER (WHERE date_closed IS NOT NULL) AS sn,
         quantile_cont(date_closed - date_opened, 0.5) FILTER (WHERE date_closed IS NOT NULL) AS med,
         sum(DATE '{AS_OF}' - date_opened) FILTER (WHERE date_closed IS NULL) AS asum,
         count(DATE '{AS_OF}' - date_opened) FILTER (WHERE date_closed IS NULL) AS an
  FROM matters_clean GROUP BY case_type)
SELECT case_type, closed_cases, {sql_ratio('ss', 'sn', 1)} AS avg_days_to_close, round(med, 1) AS median_days_to_close,
       {sql_ratio('asum', 'an', 1)} AS avg_age_open_cases
FROM a"""

MANAGER_PRODUCTIVITY_SQL = f"""WITH {CLEAN_TABLES_SQL},
load AS (SELECT assigned_case_manager AS case_manager_id, count(*) AS caseload,
                count(*) FILTER (WHERE workup_completed = 1) AS completed
         FROM matters_clean GROUP BY 1),
work AS (SELECT case_manager_id, count(*) AS acts, sum(duration_minutes) AS minutes FROM activities GROUP BY 1)
SELECT m.case_manager_id, m.manager_name, m.team, l.caseload, l.completed,
       {sql_ratio('l.completed', 'l.caseload', 1, 100)} AS completion_rate_pct,
       CAST(coalesce(w.acts, 0) AS BIGINT) AS activities,
       {sql_ratio('coalesce(w.minutes, 0)', '60', 1)} AS logged_hours,
       CAST(rank() OVER (ORDER BY l.completed::DOUBLE / l.caseload DESC NULLS FIRST) AS INTEGER) AS completion_rank
FROM case_managers m LEFT JOIN load l ON l.case_manager_id = m.case_manager_id
LEFT JOIN work w ON w.case_manager_id = m.case_manager_id"""

MANAGER_BACKLOG_SQL = f"""WITH {CLEAN_TABLES_SQL},
load AS (SELECT assigned_case_manager AS case_manager_id, count(*) AS o,
                count(*) FILTER (WHERE current_stage IN ('Records Requested', 'Records Received')) AS s
         FROM matters_clean WHERE date_closed IS NULL GROUP BY 1)
SELECT m.case_manager_id, m.manager_name, m.monthly_capacity, CAST(coalesce(l.o, 0) AS BIGINT) AS open_backlog,
       CAST(coalesce(l.s, 0) AS BIGINT) AS stuck_in_records,
       {sql_ratio('coalesce(l.o, 0)', 'm.monthly_capacity', 2)} AS backlog_to_capacity_ratio
FROM case_managers m LEFT JOIN load l ON l.case_manager_id = m.case_manager_id"""

SLA_COMPLIANCE_SQL = f"""WITH {CLEAN_TABLES_SQL},
sla(stage, target_days, ord) AS (VALUES {_SLA_VALUES}),
per AS (SELECT s.stage, count(m.case_id) AS o, count(m.case_id) FILTER (WHERE m.days_in_stage <= s.target_days) AS w
        FROM sla s JOIN matters_clean m ON m.current_stage = s.stage
        WHERE m.date_closed IS NULL AND m.days_in_stage >= 0 GROUP BY s.stage)
SELECT s.stage, CAST(s.target_days AS INTEGER) AS target_days, CAST(coalesce(p.o, 0) AS BIGINT) AS open_in_stage,
       CAST(coalesce(p.w, 0) AS BIGINT) AS within_sla, {sql_ratio('p.w', 'p.o', 1, 100)} AS sla_compliance_pct
FROM sla s LEFT JOIN per p ON p.stage = s.stage ORDER BY s.ord"""

INACTIVE_CASES_SQL = f"""WITH {CLEAN_TABLES_SQL},
s AS (SELECT m.*, CAST(DATE '{AS_OF}' - m.last_activity_date AS INTEGER) AS di, cm.manager_name
      FROM matters_clean m JOIN case_managers cm ON cm.case_manager_id = m.assigned_case_manager
      WHERE m.date_closed IS NULL AND DATE '{AS_OF}' - m.last_activity_date > 30)
SELECT case_id, case_type, current_stage, manager_name, last_activity_date, di AS days_inactive,
       CASE WHEN di > 90 THEN '90+ days' WHEN di > 60 THEN '61-90 days' ELSE '31-60 days' END AS inactivity_bucket,
       CAST(row_number() OVER (PARTITION BY assigned_case_manager ORDER BY last_activity_date, case_id) AS INTEGER)
         AS staleness_rank_in_cm
FROM s"""

MONTHLY_INTAKE_TREND_SQL = f"""WITH {CLEAN_TABLES_SQL},
m AS (SELECT date_trunc('month', intake_date)::DATE AS intake_month, count(*) AS new_clients
      FROM clients_clean WHERE intake_date IS NOT NULL GROUP BY 1),
w AS (SELECT intake_month, new_clients, lag(new_clients) OVER (ORDER BY intake_month) AS prev_month,
             sum(new_clients) OVER (ORDER BY intake_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s,
             count(new_clients) OVER (ORDER BY intake_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS n
      FROM m)
SELECT intake_month, new_clients, prev_month, {sql_ratio('new_clients - prev_month', 'prev_month', 1, 100)} AS mom_growth_pct,
       {sql_ratio('s', 'n', 1)} AS rolling_3mo_avg
FROM w ORDER BY intake_month"""
