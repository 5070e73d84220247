"""Pipeline metrics that the firm's KPI dictionary and dashboard specification
define: slicers, inactivity rates, document backlog, expected-value totals,
funnel and SLA headlines, capacity, a case-manager worklist, quality lift,
settlement trend line and economics, records follow-up and provider speed,
and mix-adjusted completion.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matterlens.config import ACTIVE_WORKUP_STAGES, AS_OF, SLA_DAYS, STAGES, STALLED_DAYS
from matterlens.functions.frames import with_scalars
from matterlens.functions.keys import sql_stage_number
from matterlens.functions.rounding import (
    cents, money_mean_cents, money_units, ratio, rounded_quotient, sql_cents, sql_money_units, sql_ratio,
    sql_rounded_quotient,
)
from matterlens.operators import dashboard, kpis
from matterlens.operators.cleaning import CLEAN_TABLES_SQL

_W38 = "decimal(38,0)"


def _idle(as_of: dt.date):
    return F.datediff(F.lit(as_of), F.col("last_activity_date"))


def slice_cases(matters: DataFrame, intake_from: dt.date | None = None, intake_to: dt.date | None = None,
                case_type=None, case_status=None, state=None, attorney_id=None, assigned_case_manager=None,
                current_stage=None) -> DataFrame:
    """Cleaned matters passing every given dashboard slicer (one value or several); a NULL value fails any filter on its column."""
    out = matters
    if intake_from is not None:
        out = out.where(F.col("intake_date") >= F.lit(intake_from))
    if intake_to is not None:
        out = out.where(F.col("intake_date") <= F.lit(intake_to))
    for column, values in (("case_type", case_type), ("case_status", case_status), ("state", state),
                           ("attorney_id", attorney_id), ("assigned_case_manager", assigned_case_manager),
                           ("current_stage", current_stage)):
        if values is not None:
            out = out.where(F.col(column).isin([values] if isinstance(values, str) else list(values)))
    return out


def inactive_case_rate(matters: DataFrame, as_of: dt.date = AS_OF, thresholds: tuple[int, ...] = (30, 60, 90)) -> DataFrame:
    """Open matters idle beyond each threshold, as a count and a share of all open matters."""
    open_ = matters.where(F.col("date_closed").isNull())
    a = open_.agg(F.count(F.lit(1)).alias("open_cases"),
                  *[F.count_if(_idle(as_of) > t).alias(f"_s{t}") for t in thresholds])
    stack = ", ".join(f"{t}, _s{t}" for t in thresholds)
    long = a.selectExpr(f"stack({len(thresholds)}, {stack}) AS (threshold_days, stalled)", "open_cases")
    return long.select(F.col("threshold_days").cast("int"), F.col("stalled").cast("bigint"), "open_cases",
                       ratio("stalled", "open_cases", 1, 100).alias("pct"))


def activity_bucket(days) -> F.Column:
    """'Active' up to 30 idle days (or unknown), then 31-60, 61-90 and 90+ day buckets."""
    return (F.when(days.isNull() | (days <= 30), "Active").when(days <= 60, "31-60 days")
            .when(days <= 90, "61-90 days").otherwise("90+ days"))


def inactivity_by_stage(matters: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Open matters per stage and inactivity bucket, marking the stage(s) with most stalled matters."""
    g = matters.where(F.col("date_closed").isNull()).groupBy(
        "current_stage", activity_bucket(_idle(as_of)).alias("inactivity_bucket")).agg(
        F.count(F.lit(1)).alias("open_cases"))
    stalled = F.sum(F.when(F.col("inactivity_bucket") != "Active", F.col("open_cases")).otherwise(0))
    per_stage = stalled.over(Window.partitionBy("current_stage"))
    with_stage = g.withColumn("_stalled", per_stage)
    worst = F.max("_stalled").over(Window.partitionBy())
    return with_stage.select("current_stage", "inactivity_bucket", "open_cases",
                             ((F.col("_stalled") == worst) & (worst > 0)).alias("is_worst_stage"))


def missing_document_rate(matters: DataFrame, case_documents: DataFrame, as_of: dt.date = AS_OF,
                          min_age_days: int = 30) -> DataFrame:
    """Mean missing documents per open matter and the share of unresolved document requests."""
    open_missing = F.when(F.col("date_closed").isNull(), F.col("missing_documents"))
    m = matters.agg(F.sum(open_missing).alias("_ms"), F.count(open_missing).alias("_mn"))
    unresolved = F.col("status").isin("Missing", "Pending")
    d = case_documents.agg(
        F.count(F.lit(1)).alias("_docs"), F.count_if(unresolved).alias("_u"),
        F.count_if(unresolved & (F.datediff(F.lit(as_of), F.col("requested_date")) >= min_age_days)).alias("_u30"))
    return with_scalars(m, d).select(
        ratio("_ms", "_mn", 2).alias("avg_missing_per_open_case"),
        ratio("_u", "_docs", 1, 100).alias("unresolved_pct"),
        ratio("_u30", "_docs", 1, 100).alias("unresolved_30d_pct"),
    )


def _expected_value_double():
    return (F.col("open_cases") * (F.col("_cents") / (F.lit(100.0) * F.col("_n")))
            * (F.col("_settled") / F.nullif(F.col("_resolved"), F.lit(0))))


def expected_case_value_total(matters: DataFrame) -> DataFrame:
    """Firm-wide expected pipeline value: sum and mean over types that have an expected value."""
    parts = dashboard.expected_case_value_parts(matters).where(F.col("_n") > 0)
    value = F.when(F.col("_resolved") == 0, F.lit(0.0)).otherwise(_expected_value_double())
    a = parts.select(value.alias("v")).agg(F.sum("v").alias("_t"), F.avg("v").alias("_a"))
    return a.select(F.round("_t", 0).cast("decimal(20,0)").alias("total_value"),
                    F.round("_a", 0).cast("decimal(20,0)").alias("avg_value_per_type"))


def funnel_summary(matters: DataFrame, stages: tuple[str, ...] = STAGES) -> DataFrame:
    """Active workup count, end-to-end conversion, and the stage with the largest drop."""
    reached = kpis.stage_reach(matters, stages).where(F.col("reached") > 0)
    w = Window.orderBy("ord")
    steps = reached.select("stage", "ord", "reached", (F.lag("reached").over(w) - F.col("reached")).alias("_drop"))
    f = steps.agg(
        F.min_by("reached", "ord").alias("_first"), F.max_by("reached", "ord").alias("_last"),
        F.max_by("stage", F.struct(F.col("_drop"), -F.col("ord"))).alias("_stage"),
        F.max("_drop").alias("cases_lost"), F.count(F.lit(1)).alias("_rows"),
    )
    active = matters.agg(F.count_if(F.col("date_closed").isNull()
                                    & F.col("current_stage").isin(*ACTIVE_WORKUP_STAGES)).alias("active_workup"))
    return with_scalars(active, f).select(
        "active_workup", ratio("_last", "_first", 1, 100).alias("end_to_end_pct"),
        F.when(F.col("_rows") >= 2, F.col("_stage")).alias("largest_drop_stage"),
        F.when(F.col("_rows") >= 2, F.col("cases_lost")).cast("bigint").alias("cases_lost"),
    )


def stage_sla_status(matters: DataFrame, sla=SLA_DAYS, min_compliance_pct: int = 80) -> DataFrame:
    """Per working stage: mean days in stage against target, and compliance below the minimum."""
    open_ = matters.where(F.col("date_closed").isNull())
    valid = F.when(F.col("days_in_stage") >= 0, F.col("days_in_stage"))
    g = open_.groupBy(F.col("current_stage").alias("stage")).agg(
        F.sum(valid).alias("_s"), F.count(valid).alias("_n"),
        F.count_if(F.col("days_in_stage") <= kpis.sla_target("current_stage", sla)).alias("_within"))
    out = kpis._sla_frame(matters.sparkSession, sla).join(g, "stage", "left")
    return out.select(
        "stage", "target_days", ratio("_s", "_n", 1).alias("avg_days_in_stage"),
        F.coalesce((F.col("_n") > 0) & (F.col("_s") > F.col("target_days") * F.col("_n")), F.lit(False)).alias("over_target"),
        F.coalesce((F.col("_n") > 0) & (F.col("_within") * 100 < F.lit(min_compliance_pct) * F.col("_n")),
                   F.lit(False)).alias("below_compliance"),
        "ord",
    ).orderBy("ord").drop("ord")


def capacity_summary(case_managers: DataFrame, matters: DataFrame) -> DataFrame:
    """Managers, mean open caseload, and managers above capacity (ratio > 1.0) or to escalate (> 1.5)."""
    b = kpis.manager_backlog(case_managers, matters)
    cap, load = F.col("monthly_capacity"), F.col("open_backlog")
    a = b.agg(
        F.count(F.lit(1)).alias("managers"), F.sum("open_backlog").alias("_s"),
        F.count_if((cap > 0) & (load > cap)).alias("above_capacity"),
        F.count_if((cap > 0) & (load * 2 > cap * 3)).alias("to_escalate"),
    )
    return a.select("managers", ratio("_s", "managers", 1).alias("avg_open_caseload"), "above_capacity", "to_escalate")


def open_case_worklist(matters: DataFrame, clients: DataFrame, case_managers: DataFrame, as_of: dt.date = AS_OF,
                       stalled_only: bool = False, sla=SLA_DAYS) -> DataFrame:
    """One row per open matter with its client, manager, SLA state and inactivity."""
    open_ = matters.where(F.col("date_closed").isNull()).withColumn("days_inactive", _idle(as_of).cast("int"))
    if stalled_only:
        open_ = open_.where(F.col("days_inactive") > STALLED_DAYS)
    names = clients.select("client_id", F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("client_name"))
    staff = case_managers.select(F.col("case_manager_id").alias("assigned_case_manager"), "manager_name")
    j = open_.join(names, "client_id", "left").join(staff, "assigned_case_manager", "left")
    target = kpis.sla_target("current_stage", sla)
    sla_status = F.when(target.isNotNull() & F.col("days_in_stage").isNotNull(),
                        F.when(F.col("days_in_stage") > target, "Breached").otherwise("Within"))
    return j.select("case_id", "client_name", "manager_name", "current_stage", "days_in_stage",
                    sla_status.alias("sla_status"), "days_inactive",
                    activity_bucket(F.col("days_inactive")).alias("inactivity_bucket"),
                    "missing_documents", "medical_records_received")


def quality_settlement_lift(matters: DataFrame, settlements: DataFrame) -> DataFrame:
    """Firm quality shares and how much more high-quality case files settle for."""
    q = matters.agg(
        F.sum("medical_records_received").alias("_rs"), F.count("medical_records_received").alias("_rn"),
        F.count_if(dashboard.high_quality()).alias("_hq"), F.count(F.lit(1)).alias("_all"))
    pays = dashboard.settlement_vs_quality(matters, settlements)
    hq = dashboard.high_quality()
    s = pays.agg(
        F.sum(F.when(hq, cents("settlement_amount"))).alias("_c1"), F.count_if(hq).alias("_n1"),
        F.sum(F.when(~F.coalesce(hq, F.lit(False)), cents("settlement_amount"))).alias("_c2"),
        F.count_if(~F.coalesce(hq, F.lit(False))).alias("_n2"))
    num = F.col("_c1").cast(_W38) * F.col("_n2").cast(_W38) - F.col("_c2").cast(_W38) * F.col("_n1").cast(_W38)
    den = F.col("_n1").cast(_W38) * F.col("_n2").cast(_W38) * F.lit(100)
    return with_scalars(q, s).select(
        ratio("_rs", "_rn", 1, 100).alias("pct_records_received"),
        ratio("_hq", "_all", 1, 100).alias("pct_high_quality"),
        money_units("_c1", "_n1", precision=16).alias("avg_high_quality"),
        money_units("_c2", "_n2", precision=16).alias("avg_other"),
        rounded_quotient(num, den).cast("decimal(16,0)").alias("delta"),
    )


def settlement_trend_line(points: DataFrame, z: float = 1.96) -> DataFrame:
    """Least-squares line of settlement amount on communication count with a confidence band.

    Sums are exact (amounts in cents, decimal(38,0)); only the final ratios are doubles.
    """
    pts = points.where(F.col("communication_count").isNotNull() & F.col("settlement_amount").isNotNull())
    x, y = F.col("communication_count").cast(_W38), cents("settlement_amount").cast(_W38)
    a = pts.agg(F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"), F.sum(x * x).alias("sxx"),
                F.sum(x * y).alias("sxy"), F.sum(y * y).alias("syy"))
    n = F.col("n").cast(_W38)
    d = a.select(
        "n", "sx", "sy",
        (n * F.col("sxx") - F.col("sx") * F.col("sx")).cast("double").alias("cxx"),
        (n * F.col("sxy") - F.col("sx") * F.col("sy")).cast("double").alias("cxy"),
        (n * F.col("syy") - F.col("sy") * F.col("sy")).cast("double").alias("cyy"),
    ).where((F.col("n") >= 3) & (F.col("cxx") > 0))
    fit = d.select(
        "n", "cxx",
        (F.col("cxy") / F.col("cxx") / F.lit(100.0)).alias("slope"),
        (F.col("sx").cast("double") / F.col("n")).alias("xbar"),
        F.sqrt(F.greatest((F.col("cyy") - F.col("cxy") * F.col("cxy") / F.col("cxx")) / F.col("n") / F.lit(10000.0)
                          / (F.col("n") - 2), F.lit(0.0))).alias("s"),
        "sy", "sx",
    ).withColumn("intercept", (F.col("sy").cast("double") / F.lit(100.0) - F.col("slope") * F.col("sx").cast("double")) / F.col("n"))
    xs = pts.select("communication_count").distinct()
    j = xs.join(F.broadcast(fit), how="cross")
    fitted = F.col("intercept") + F.col("slope") * F.col("communication_count")
    half = F.lit(z) * F.col("s") * F.sqrt(F.lit(1.0) / F.col("n") + (F.col("communication_count") - F.col("xbar")) ** 2
                                          / (F.col("cxx") / F.col("n")))
    return j.select("communication_count", "slope", "intercept", fitted.alias("fitted"),
                    (fitted - half).alias("lower_95"), (fitted + half).alias("upper_95")).orderBy("communication_count")


def collapse_small_segments(df: DataFrame, column: str = "case_type", max_segments: int = 5,
                            min_share: float = 3.0) -> DataFrame:
    """Fold small or low-ranked values of ``column`` into 'Other' (NULL shown as 'Unknown')."""
    g = df.groupBy(F.coalesce(F.col(column).cast("string"), F.lit("Unknown")).alias("_v")).agg(
        F.count(F.lit(1)).alias("_n"))
    all_ = Window.partitionBy()
    ranked = g.select("_v", "_n", F.sum("_n").over(all_).alias("_t"), F.count(F.lit(1)).over(all_).alias("_k"),
                      F.row_number().over(Window.orderBy(F.desc("_n"), F.asc("_v"))).alias("_r"))
    keep = (F.col("_k") <= max_segments) | (
        (F.col("_n") * F.lit(100.0) >= F.lit(float(min_share)) * F.col("_t")) & (F.col("_r") <= max_segments - 1))
    seg = ranked.select(F.when(keep, F.col("_v")).otherwise(F.lit("Other")).alias("segment"), "_n", "_t")
    out = seg.groupBy("segment").agg(F.sum("_n").cast("bigint").alias("n"), F.first("_t").alias("_t"))
    return out.select("segment", "n", ratio("n", "_t", 1, 100).alias("pct")).orderBy(F.desc("n"), "segment")


def settlement_economics(matters: DataFrame, settlements: DataFrame) -> DataFrame:
    """Settlement money by case type and firm-wide: gross, fee, lien, costs and net, totals and means."""
    j = settlements.join(matters.select("case_id", "case_type"), "case_id")
    money = [("gross", "settlement_amount"), ("fee", "attorney_fee"), ("lien", "lien_amount"),
             ("costs", "case_costs"), ("net", "net_to_client")]
    aggs = [F.count(F.lit(1)).alias("settlements")]
    for short, col in money:
        aggs += [F.sum(cents(col)).alias(f"_{short}_c"), F.count(col).alias(f"_{short}_n")]
    g = j.rollup("case_type").agg(*aggs, F.grouping("case_type").alias("_g"))
    cols = [F.col("case_type"), (F.col("_g") == 1).alias("is_total"), F.col("settlements")]
    for short, _ in money:
        cols += [money_units(f"_{short}_c", 1, digits=2).alias(f"{short}_total"),
                 money_mean_cents(f"_{short}_c", f"_{short}_n").alias(f"{short}_mean")]
    return g.select(*cols).orderBy("is_total", F.asc_nulls_last("case_type"))


def monthly_settlement_trend(settlements: DataFrame) -> DataFrame:
    """Settled count and value per month with growth over the previous month present."""
    g = settlements.where(F.col("settlement_date").isNotNull()).groupBy(
        F.trunc("settlement_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("settlements"), F.sum(cents("settlement_amount")).alias("_c"))
    w = Window.orderBy("month")
    prev_n, prev_c = F.lag("settlements").over(w), F.lag("_c").over(w)
    return g.select("month", "settlements", "_c", prev_n.alias("_pn"), prev_c.alias("_pc")).select(
        "month", "settlements", money_units("_c", 1, digits=2).alias("value"),
        ratio(F.col("settlements") - F.col("_pn"), "_pn", 1, 100).alias("count_growth_pct"),
        ratio(F.col("_c") - F.col("_pc"), "_pc", 1, 100).alias("value_growth_pct"),
    ).orderBy("month")


def workup_cycle_time(matters: DataFrame) -> DataFrame:
    """Days from opening to workup completion per case type; undated completions are censored."""
    span = F.datediff("workup_completed_date", "date_opened")
    g = matters.where(F.col("workup_completed") == 1).groupBy("case_type").agg(
        F.count(span).alias("observed"), F.count(F.lit(1)).alias("_all"), F.sum(span).alias("_s"))
    return g.select("case_type", "observed", (F.col("_all") - F.col("observed")).alias("censored"),
                    ratio("_s", "observed", 1).alias("avg_days"))


def records_followup_queue(medical_records: DataFrame, matters: DataFrame, as_of: dt.date = AS_OF,
                           min_days: int = 21) -> DataFrame:
    """Outstanding record requests older than ``min_days``, with the matter's case manager."""
    wait = F.datediff(F.lit(as_of), F.col("requested_date"))
    due = medical_records.where((F.col("status") == "Outstanding") & F.col("received_date").isNull() & (wait > min_days))
    owners = matters.select("case_id", "assigned_case_manager")
    return due.withColumn("days_outstanding", wait.cast("int")).join(owners, "case_id", "left").select(
        "record_id", "case_id", "provider_name", "assigned_case_manager", "days_outstanding",
    ).orderBy(F.desc("days_outstanding"), "record_id")


def slowest_providers(medical_records: DataFrame, top: int = 10) -> DataFrame:
    """The providers with the highest mean response time (top ``top``, ties by name)."""
    span = F.datediff("received_date", "requested_date")
    g = medical_records.where(F.col("received_date").isNotNull() & F.col("requested_date").isNotNull()).groupBy(
        "provider_name").agg(F.count(F.lit(1)).alias("received"), F.sum(span).alias("_s"))
    return g.orderBy(F.desc(F.col("_s") / F.col("received")), F.asc_nulls_last("provider_name")).limit(top).select(
        "provider_name", "received", ratio("_s", "received", 1).alias("avg_response_days"))


def mix_adjusted_completion(matters: DataFrame) -> DataFrame:
    """Each manager's completion rate against the rate expected from their case-type mix."""
    assigned = matters.where(F.col("assigned_case_manager").isNotNull())
    cell = assigned.groupBy("assigned_case_manager", "case_type").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("workup_completed") == 1).alias("_c"))
    by_type = Window.partitionBy("case_type")
    rated = cell.withColumn("_rate", F.sum("_c").over(by_type) / F.sum("_n").over(by_type))
    g = rated.groupBy("assigned_case_manager").agg(
        F.sum("_n").alias("_n"), F.sum("_c").alias("_c"), F.sum(F.col("_n") * F.col("_rate")).alias("_e"))
    actual = F.lit(100.0) * F.col("_c") / F.col("_n")
    expected = F.lit(100.0) * F.col("_e") / F.col("_n")
    return g.select("assigned_case_manager", ratio("_c", "_n", 1, 100).alias("actual_pct"),
                    F.round(expected, 1).alias("expected_pct"), F.round(actual - expected, 1).alias("difference"))


# ---------------------------------------------------------------- reference SQL

_IDLE_SQL = f"(DATE '{AS_OF}' - last_activity_date)"
_BUCKET_SQL = (f"CASE WHEN {_IDLE_SQL} IS NULL OR {_IDLE_SQL} <= 30 THEN 'Active' WHEN {_IDLE_SQL} <= 60 THEN '31-60 days' "
               f"WHEN {_IDLE_SQL} <= 90 THEN '61-90 days' ELSE '90+ days' END")
_SLA_VALUES = ", ".join(f"('{s}', {d}, {i})" for i, (s, d) in enumerate(SLA_DAYS, start=1))
_HQ_SQL = "m.medical_records_received = 1 AND m.missing_documents = 0 AND m.communication_count >= 5"
_TARGET_SQL = "CASE " + " ".join(f"WHEN current_stage = '{s}' THEN {d}" for s, d in SLA_DAYS) + " END"

INACTIVE_CASE_RATE_SQL = f"""WITH {CLEAN_TABLES_SQL},
o AS (SELECT * FROM matters_clean WHERE date_closed IS NULL), t(threshold_days) AS (VALUES (30), (60), (90))
SELECT CAST(t.threshold_days AS INTEGER) AS threshold_days,
       (SELECT count(*) FROM o WHERE {_IDLE_SQL} > t.threshold_days) AS stalled,
       (SELECT count(*) FROM o) AS open_cases,
       {sql_ratio(f'(SELECT count(*) FROM o WHERE {_IDLE_SQL} > t.threshold_days)', '(SELECT count(*) FROM o)', 1, 100)} AS pct
FROM t"""

INACTIVITY_BY_STAGE_SQL = f"""WITH {CLEAN_TABLES_SQL},
g AS (SELECT current_stage, {_BUCKET_SQL} AS inactivity_bucket, count(*) AS open_cases
      FROM matters_clean WHERE date_closed IS NULL GROUP BY 1, 2),
s AS (SELECT *, sum(CASE WHEN inactivity_bucket <> 'Active' THEN open_cases ELSE 0 END)
                  OVER (PARTITION BY current_stage) AS st FROM g)
SELECT current_stage, inactivity_bucket, open_cases, st = max(st) OVER () AND max(st) OVER () > 0 AS is_worst_stage FROM s"""

MISSING_DOCUMENT_RATE_SQL = f"""WITH {CLEAN_TABLES_SQL},
m AS (SELECT sum(missing_documents) AS ms, count(missing_documents) AS mn FROM matters_clean WHERE date_closed IS NULL),
d AS (SELECT count(*) AS docs, count(*) FILTER (WHERE status IN ('Missing', 'Pending')) AS u,
             count(*) FILTER (WHERE status IN ('Missing', 'Pending') AND DATE '{AS_OF}' - requested_date >= 30) AS u30
      FROM case_documents)
SELECT {sql_ratio('ms', 'mn', 2)} AS avg_missing_per_open_case, {sql_ratio('u', 'docs', 1, 100)} AS unresolved_pct,
       {sql_ratio('u30', 'docs', 1, 100)} AS unresolved_30d_pct
FROM m, d"""

EXPECTED_CASE_VALUE_TOTAL_SQL = f"""WITH {CLEAN_TABLES_SQL},
p AS (SELECT case_type, count(*) FILTER (WHERE date_closed IS NULL) AS open_cases,
             sum({sql_cents('settlement_amount')}) FILTER (WHERE case_status = 'Settled' AND settlement_amount > 0) AS c,
             count(*) FILTER (WHERE case_status = 'Settled' AND settlement_amount > 0) AS n,
             count(*) FILTER (WHERE case_status = 'Settled') AS settled,
             count(*) FILTER (WHERE case_status IN ('Settled', 'Closed-Lost', 'Dropped')) AS resolved
      FROM matters_clean WHERE case_type IS NOT NULL GROUP BY case_type),
v AS (SELECT CASE WHEN resolved = 0 THEN 0.0
                  ELSE open_cases * (c::DOUBLE / (100.0::DOUBLE * n)) * (settled::DOUBLE / resolved) END AS v
      FROM p WHERE n > 0)
SELECT CAST(round(sum(v), 0) AS DECIMAL(20,0)) AS total_value, CAST(round(avg(v), 0) AS DECIMAL(20,0)) AS avg_value_per_type
FROM v"""

FUNNEL_SUMMARY_SQL = f"""WITH {CLEAN_TABLES_SQL},
stage_counts AS (SELECT {sql_stage_number()} AS ord, count(*) AS n FROM matters_clean GROUP BY 1),
stages(stage, ord) AS (VALUES {", ".join(f"('{s}', {i})" for i, s in enumerate(STAGES, start=1))}),
reach AS (SELECT s.stage, s.ord, sum(coalesce(c.n, 0)) OVER (ORDER BY s.ord DESC) AS reached
          FROM stages s LEFT JOIN stage_counts c ON c.ord = s.ord),
k AS (SELECT stage, ord, reached, lag(reached) OVER (ORDER BY ord) - reached AS dr FROM reach WHERE reached > 0),
f AS (SELECT (SELECT reached FROM k ORDER BY ord LIMIT 1) AS first_r, (SELECT reached FROM k ORDER BY ord DESC LIMIT 1) AS last_r,
             (SELECT stage FROM k WHERE dr IS NOT NULL ORDER BY dr DESC, ord LIMIT 1) AS st,
             (SELECT max(dr) FROM k) AS lost, (SELECT count(*) FROM k) AS nrows),
a AS (SELECT count(*) FILTER (WHERE date_closed IS NULL AND current_stage IN
             ({", ".join(f"'{s}'" for s in ACTIVE_WORKUP_STAGES)})) AS active_workup FROM matters_clean)
SELECT active_workup, {sql_ratio('last_r', 'first_r', 1, 100)} AS end_to_end_pct,
       CASE WHEN nrows >= 2 THEN st END AS largest_drop_stage, CAST(CASE WHEN nrows >= 2 THEN lost END AS BIGINT) AS cases_lost
FROM a, f"""

STAGE_SLA_STATUS_SQL = f"""WITH {CLEAN_TABLES_SQL},
sla(stage, target_days, ord) AS (VALUES {_SLA_VALUES}),
g AS (SELECT current_stage AS stage, sum(days_in_stage) FILTER (WHERE days_in_stage >= 0) AS s,
             count(days_in_stage) FILTER (WHERE days_in_stage >= 0) AS n,
             count(*) FILTER (WHERE days_in_stage >= 0 AND days_in_stage <= {_TARGET_SQL}) AS w
      FROM matters_clean WHERE date_closed IS NULL GROUP BY 1)
SELECT sla.stage, CAST(sla.target_days AS INTEGER) AS target_days, {sql_ratio('g.s', 'g.n', 1)} AS avg_days_in_stage,
       coalesce(g.n > 0 AND g.s > sla.target_days * g.n, false) AS over_target,
       coalesce(g.n > 0 AND g.w * 100 < 80 * g.n, false) AS below_compliance
FROM sla LEFT JOIN g ON g.stage = sla.stage"""

CAPACITY_SUMMARY_SQL = f"""WITH {CLEAN_TABLES_SQL},
l AS (SELECT assigned_case_manager AS id, count(*) AS o FROM matters_clean WHERE date_closed IS NULL GROUP BY 1),
b AS (SELECT m.monthly_capacity AS cap, coalesce(l.o, 0) AS o FROM case_managers m LEFT JOIN l ON l.id = m.case_manager_id)
SELECT count(*) AS managers, {sql_ratio('sum(o)', 'count(*)', 1)} AS avg_open_caseload,
       count(*) FILTER (WHERE cap > 0 AND o > cap) AS above_capacity,
       count(*) FILTER (WHERE cap > 0 AND o * 2 > cap * 3) AS to_escalate
FROM b"""

OPEN_CASE_WORKLIST_SQL = f"""WITH {CLEAN_TABLES_SQL}
SELECT m.case_id, c.first_name || ' ' || c.last_name AS client_name, cm.manager_name, m.current_stage, m.days_in_stage,
       CASE WHEN ({_TARGET_SQL.replace('current_stage', 'm.current_stage')}) IS NULL OR m.days_in_stage IS NULL THEN NULL
            WHEN m.days_in_stage > ({_TARGET_SQL.replace('current_stage', 'm.current_stage')}) THEN 'Breached'
            ELSE 'Within' END AS sla_status,
       CAST({_IDLE_SQL} AS INTEGER) AS days_inactive, {_BUCKET_SQL} AS inactivity_bucket,
       m.missing_documents, m.medical_records_received
FROM matters_clean m LEFT JOIN clients_clean c ON c.client_id = m.client_id
LEFT JOIN case_managers cm ON cm.case_manager_id = m.assigned_case_manager
WHERE m.date_closed IS NULL"""

QUALITY_SETTLEMENT_LIFT_SQL = f"""WITH {CLEAN_TABLES_SQL},
q AS (SELECT sum(medical_records_received) AS rs, count(medical_records_received) AS rn,
             count(*) FILTER (WHERE {_HQ_SQL.replace('m.', '')}) AS hq, count(*) AS total FROM matters_clean),
p AS (SELECT coalesce({_HQ_SQL}, false) AS hq, {sql_cents('s.settlement_amount')} AS c
      FROM settlements s JOIN matters_clean m ON m.case_id = s.case_id WHERE s.settlement_amount > 0),
a AS (SELECT sum(c) FILTER (WHERE hq) AS c1, count(*) FILTER (WHERE hq) AS n1,
             sum(c) FILTER (WHERE NOT hq) AS c2, count(*) FILTER (WHERE NOT hq) AS n2 FROM p)
SELECT {sql_ratio('rs', 'rn', 1, 100)} AS pct_records_received, {sql_ratio('hq', 'total', 1, 100)} AS pct_high_quality,
       {sql_money_units('c1', 'n1', precision=16)} AS avg_high_quality, {sql_money_units('c2', 'n2', precision=16)} AS avg_other,
       CAST({sql_rounded_quotient('CAST(c1 AS HUGEINT) * n2 - CAST(c2 AS HUGEINT) * n1', 'CAST(n1 AS HUGEINT) * n2 * 100')}
            AS DECIMAL(16,0)) AS delta
FROM q, a"""

SETTLEMENT_TREND_LINE_SQL = f"""WITH {CLEAN_TABLES_SQL},
pts AS (SELECT CAST(m.communication_count AS HUGEINT) AS x, CAST({sql_cents('s.settlement_amount')} AS HUGEINT) AS y,
               m.communication_count
        FROM settlements s JOIN matters_clean m ON m.case_id = s.case_id
        WHERE s.settlement_amount > 0 AND m.communication_count IS NOT NULL),
a AS (SELECT count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x * x) AS sxx, sum(x * y) AS sxy, sum(y * y) AS syy FROM pts),
d AS (SELECT n, sx, sy, CAST(n * sxx - sx * sx AS DOUBLE) AS cxx, CAST(n * sxy - sx * sy AS DOUBLE) AS cxy,
             CAST(n * syy - sy * sy AS DOUBLE) AS cyy FROM a),
f AS (SELECT n, cxx, cxy / cxx / 100.0::DOUBLE AS slope, CAST(sx AS DOUBLE) / n AS xbar,
             sqrt(greatest((cyy - cxy * cxy / cxx) / n / 10000.0::DOUBLE / (n - 2), 0.0::DOUBLE)) AS s, sx, sy
      FROM d WHERE n >= 3 AND cxx > 0),
g AS (SELECT *, (CAST(sy AS DOUBLE) / 100.0::DOUBLE - slope * CAST(sx AS DOUBLE)) / n AS intercept FROM f),
xs AS (SELECT DISTINCT communication_count FROM pts)
SELECT xs.communication_count, g.slope, g.intercept, g.intercept + g.slope * xs.communication_count AS fitted,
       g.intercept + g.slope * xs.communication_count
         - 1.96::DOUBLE * g.s * sqrt(1.0::DOUBLE / g.n + pow(xs.communication_count - g.xbar, 2) / (g.cxx / g.n)) AS lower_95,
       g.intercept + g.slope * xs.communication_count
         + 1.96::DOUBLE * g.s * sqrt(1.0::DOUBLE / g.n + pow(xs.communication_count - g.xbar, 2) / (g.cxx / g.n)) AS upper_95
FROM xs, g"""

COLLAPSE_SMALL_SEGMENTS_SQL = f"""WITH {CLEAN_TABLES_SQL},
g AS (SELECT coalesce(case_type, 'Unknown') AS v, count(*) AS n FROM matters_clean GROUP BY 1),
r AS (SELECT v, n, sum(n) OVER () AS t, count(*) OVER () AS k, row_number() OVER (ORDER BY n DESC, v) AS rn FROM g),
s AS (SELECT CASE WHEN k <= 5 OR (n * 100.0::DOUBLE >= 3.0::DOUBLE * t AND rn <= 4) THEN v ELSE 'Other' END AS segment, n, t
      FROM r)
SELECT segment, CAST(sum(n) AS BIGINT) AS n, {sql_ratio('sum(n)', 'any_value(t)', 1, 100)} AS pct FROM s GROUP BY segment"""

_ECON_COLS = [("gross", "settlement_amount"), ("fee", "attorney_fee"), ("lien", "lien_amount"),
              ("costs", "case_costs"), ("net", "net_to_client")]

SETTLEMENT_ECONOMICS_SQL = f"""WITH {CLEAN_TABLES_SQL},
j AS (SELECT s.*, m.case_type FROM settlements s JOIN matters_clean m ON m.case_id = s.case_id)
SELECT case_type, grouping(case_type) = 1 AS is_total, count(*) AS settlements,
       {", ".join(f"{sql_money_units(f'sum({sql_cents(c)})', '1', digits=2)} AS {k}_total, "
                  f"{sql_money_units(f'sum({sql_cents(c)})', f'count({c})', digits=2)} AS {k}_mean" for k, c in _ECON_COLS)}
FROM j GROUP BY ROLLUP (case_type)"""

MONTHLY_SETTLEMENT_TREND_SQL = f"""
WITH g AS (SELECT date_trunc('month', settlement_date)::DATE AS month, count(*) AS settlements,
                  sum({sql_cents('settlement_amount')}) AS c
           FROM settlements WHERE settlement_date IS NOT NULL GROUP BY 1),
w AS (SELECT *, lag(settlements) OVER (ORDER BY month) AS pn, lag(c) OVER (ORDER BY month) AS pc FROM g)
SELECT month, settlements, {sql_money_units('c', '1', digits=2)} AS value,
       {sql_ratio('settlements - pn', 'pn', 1, 100)} AS count_growth_pct, {sql_ratio('c - pc', 'pc', 1, 100)} AS value_growth_pct
FROM w"""

WORKUP_CYCLE_TIME_SQL = f"""WITH {CLEAN_TABLES_SQL}
SELECT case_type, count(workup_completed_date - date_opened) AS observed,
       count(*) - count(workup_completed_date - date_opened) AS censored,
       {sql_ratio('sum(workup_completed_date - date_opened)', 'count(workup_completed_date - date_opened)', 1)} AS avg_days
FROM matters_clean WHERE workup_completed = 1 GROUP BY case_type"""

RECORDS_FOLLOWUP_QUEUE_SQL = f"""WITH {CLEAN_TABLES_SQL}
SELECT r.record_id, r.case_id, r.provider_name, m.assigned_case_manager,
       CAST(DATE '{AS_OF}' - r.requested_date AS INTEGER) AS days_outstanding
FROM medical_records r LEFT JOIN matters_clean m ON m.case_id = r.case_id
WHERE r.status = 'Outstanding' AND r.received_date IS NULL AND DATE '{AS_OF}' - r.requested_date > 21"""

SLOWEST_PROVIDERS_SQL = f"""
SELECT provider_name, received, {sql_ratio('s', 'received', 1)} AS avg_response_days FROM (
  SELECT provider_name, count(*) AS received, sum(received_date - requested_date) AS s FROM medical_records
  WHERE received_date IS NOT NULL AND requested_date IS NOT NULL GROUP BY provider_name)
ORDER BY s::DOUBLE / received DESC, provider_name LIMIT 10"""

MIX_ADJUSTED_COMPLETION_SQL = f"""WITH {CLEAN_TABLES_SQL},
c AS (SELECT assigned_case_manager AS mgr, case_type, count(*) AS n, count(*) FILTER (WHERE workup_completed = 1) AS d
      FROM matters_clean WHERE assigned_case_manager IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, sum(d) OVER (PARTITION BY case_type)::DOUBLE / sum(n) OVER (PARTITION BY case_type) AS rate FROM c),
g AS (SELECT mgr, sum(n) AS n, sum(d) AS d, sum(n * rate) AS e FROM r GROUP BY mgr)
SELECT mgr AS assigned_case_manager, {sql_ratio('d', 'n', 1, 100)} AS actual_pct, round(100.0::DOUBLE * e / n, 1) AS expected_pct,
       round(100.0::DOUBLE * d / n - 100.0::DOUBLE * e / n, 1) AS difference
FROM g"""
