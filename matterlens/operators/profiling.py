"""Portfolio profiles and chart datasets over the cleaned tables.

Unlike the SQL-style reports, these keep unrounded values, use the pooled firm
rate, drop NULL groups and fill empty months with zero, as chart inputs need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matterlens.config import RESOLVED_STATUSES, SETTLED, STAGES
from matterlens.functions.frames import null_safe_join, share, with_scalars
from matterlens.functions.rounding import cents, sql_cents
from matterlens.operators.cleaning import CLEAN_TABLES_SQL
from matterlens.operators.kpis import _stage_frame, completion_counts, manager_load


def portfolio_profile(matters: DataFrame, clients: DataFrame) -> DataFrame:
    """One-row profile: sizes, intake range, completion, open share and settlement figures (unrounded)."""
    settled = F.col("case_status") == SETTLED
    m = matters.agg(
        F.count(F.lit(1)).alias("cases"),
        F.count_if(F.col("workup_completed") == 1).alias("_done"),
        F.count_if(F.col("date_closed").isNull()).alias("open_cases"),
        F.count_if(settled).alias("_settled"),
        F.count_if(F.col("case_status").isin(*RESOLVED_STATUSES)).alias("_resolved"),
        F.sum(F.when(settled, cents("settlement_amount"))).alias("_cents"),
        F.count(F.when(settled, F.col("settlement_amount"))).alias("_n"),
    )
    c = clients.agg(F.count(F.lit(1)).alias("clients"), F.min("intake_date").alias("first_intake"),
                    F.max("intake_date").alias("last_intake"))
    return with_scalars(m, c).select(
        "cases", "clients", "first_intake", "last_intake",
        share("_done", "cases").alias("completion_pct"),
        "open_cases",
        share("open_cases", "cases").alias("open_pct"),
        share("_settled", F.greatest(F.col("_resolved"), F.lit(1))).alias("settlement_rate_pct"),
        (F.col("_cents") / F.nullif(F.col("_n"), F.lit(0)) / F.lit(100.0)).alias("avg_settlement"),
        (F.col("_cents") / F.lit(100.0)).alias("total_settlement"),
    )


def monthly_counts(df: DataFrame, date_col: str = "date_opened", keys: tuple[str, ...] = ("case_type",)) -> DataFrame:
    """Rows per key and calendar month from the key's first to last month, empty months as 0.

    Only the per-key month range is expanded; the data itself is counted once
    per (key, month) before the dense spine is joined.
    """
    keys = list(keys)
    dated = df.where(F.col(date_col).isNotNull()).select(*keys, F.trunc(date_col, "month").alias("month"))
    counts = dated.groupBy(*keys, "month").agg(F.count(F.lit(1)).alias("n"))
    ranges = counts.groupBy(*keys).agg(F.min("month").alias("_lo"), F.max("month").alias("_hi"))
    spine = ranges.select(*keys, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    dense = null_safe_join(spine, counts, [*keys, "month"], "left")
    return dense.select(*keys, "month", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")).orderBy(
        *[F.asc_nulls_first(k) for k in keys], "month")


def completion_vs_firm_average(matters: DataFrame) -> DataFrame:
    """Completion rate per case type against the pooled firm rate (unrounded)."""
    per = completion_counts(matters).where(F.col("case_type").isNotNull()).withColumnRenamed("completed", "_done")
    all_ = Window.partitionBy()
    tot_done, tot_cases = F.sum("_done").over(all_), F.sum("cases").over(all_)
    with_tot = per.select("*", tot_done.alias("_td"), tot_cases.alias("_tc"))
    return with_tot.select(
        "case_type", "cases", share("_done", "cases").alias("completion_pct"),
        share("_td", "_tc").alias("firm_avg_pct"),
        (F.col("_done") * F.col("_tc") >= F.col("_td") * F.col("cases")).alias("at_or_above"),
    ).orderBy(F.desc("completion_pct"), "case_type")


def cycle_time_histogram(matters: DataFrame, bins: int = 40, trim_quantile: float = 0.99) -> DataFrame:
    """Equal-width histogram of days to close, trimmed to 0..p99, with the trimmed median.

    Matters are counted per number of days first; the trim, the bounds and the
    bins follow from that table, which has a row per distinct number of days.
    """
    days = F.datediff("date_closed", "date_opened")
    counts = matters.select(days.alias("x")).where(F.col("x").isNotNull()).groupBy("x").agg(F.count(F.lit(1)).alias("_n"))
    every = Window.partitionBy()
    trim = F.percentile("x", trim_quantile, F.col("_n")).over(every)
    kept = counts.withColumn("_p", trim).where((F.col("x") >= 0) & (F.col("x") <= F.col("_p"))).select(
        "x", "_n", F.min("x").over(every).alias("_lo"), F.max("x").over(every).alias("_hi"))
    width = F.col("_hi") - F.col("_lo")
    idx = F.when(width == 0, F.lit(0)).otherwise(
        F.least(F.call_function("div", (F.col("x") - F.col("_lo")) * F.lit(bins), width), F.lit(bins - 1)))
    whole = kept.withColumn("_bin", idx).agg(
        F.min("x").alias("_lo"), F.max("x").alias("_hi"), F.percentile("x", 0.5, F.col("_n")).alias("trimmed_median"),
        F.array(*[F.coalesce(F.sum(F.when(F.col("_bin") == b, F.col("_n"))), F.lit(0)) for b in range(bins)]).alias("_cases"))
    lo = F.col("_lo").cast("double")
    return whole.select("*", F.posexplode("_cases").alias("bin", "cases")).select(
        "bin",
        (lo + (F.col("bin") * width) / F.lit(float(bins))).alias("bin_lo"),
        (lo + ((F.col("bin") + 1) * width) / F.lit(float(bins))).alias("bin_hi"),
        "cases",
        "trimmed_median",
    ).orderBy("bin")


def manager_completion(matters: DataFrame, case_managers: DataFrame) -> DataFrame:
    """Completion per manager id as seen from the matters (unknown ids keep a NULL name)."""
    g = manager_load(matters).where(F.col("case_manager_id").isNotNull()).select(
        F.col("case_manager_id").alias("assigned_case_manager"), "caseload", F.col("completed").alias("_done"))
    names = case_managers.select(F.col("case_manager_id").alias("assigned_case_manager"), "manager_name")
    return g.join(names, "assigned_case_manager", "left").select(
        "assigned_case_manager", "manager_name", "caseload", share("_done", "caseload").alias("completion"),
    ).orderBy("completion", "assigned_case_manager")


def open_stage_profile(matters: DataFrame, stages: tuple[str, ...] = STAGES[:7]) -> DataFrame:
    """Open matters and mean valid days in stage for each working stage, empty stages included."""
    valid = F.when(F.col("days_in_stage") >= 0, F.col("days_in_stage"))
    g = matters.where(F.col("date_closed").isNull()).groupBy(F.col("current_stage").alias("stage")).agg(
        F.count(F.lit(1)).alias("_open"), F.sum(valid).alias("_s"), F.count(valid).alias("_n"))
    out = _stage_frame(matters.sparkSession, stages).join(g, "stage", "left")
    return out.select(
        "stage", "ord", F.coalesce("_open", F.lit(0)).cast("bigint").alias("open_cases"),
        (F.col("_s") / F.nullif(F.col("_n"), F.lit(0))).alias("avg_days_in_stage"),
    ).orderBy("ord")


def status_distribution(matters: DataFrame) -> DataFrame:
    """Count and share of matters per non-NULL case status."""
    g = matters.where(F.col("case_status").isNotNull()).groupBy("case_status").agg(F.count(F.lit(1)).alias("cases"))
    return g.select("case_status", "cases", share("cases", F.sum("cases").over(Window.partitionBy())).alias("pct")).orderBy(
        F.desc("cases"), "case_status")


# ---------------------------------------------------------------- reference SQL

_RESOLVED_SQL = ", ".join(f"'{s}'" for s in RESOLVED_STATUSES)

PORTFOLIO_PROFILE_SQL = f"""WITH {CLEAN_TABLES_SQL},
m AS (SELECT count(*) AS cases, count(*) FILTER (WHERE workup_completed = 1) AS done,
             count(*) FILTER (WHERE date_closed IS NULL) AS open_cases,
             count(*) FILTER (WHERE case_status = 'Settled') AS settled,
             count(*) FILTER (WHERE case_status IN ({_RESOLVED_SQL})) AS resolved,
             sum({sql_cents('settlement_amount')}) FILTER (WHERE case_status = 'Settled') AS c,
             count(settlement_amount) FILTER (WHERE case_status = 'Settled') AS n
      FROM matters_clean),
c AS (SELECT count(*) AS clients, min(intake_date) AS first_intake, max(intake_date) AS last_intake FROM clients_clean)
SELECT cases, clients, first_intake, last_intake, 100.0::DOUBLE * done / nullif(cases, 0) AS completion_pct,
       open_cases, 100.0::DOUBLE * open_cases / nullif(cases, 0) AS open_pct,
       100.0::DOUBLE * settled / greatest(resolved, 1) AS settlement_rate_pct,
       c::DOUBLE / nullif(n, 0) / 100.0::DOUBLE AS avg_settlement, c::DOUBLE / 100.0::DOUBLE AS total_settlement
FROM m, c"""

MONTHLY_COUNTS_SQL = f"""WITH {CLEAN_TABLES_SQL},
c AS (SELECT case_type, date_trunc('month', date_opened)::DATE AS month, count(*) AS n FROM matters_clean
      WHERE date_opened IS NOT NULL GROUP BY 1, 2),
r AS (SELECT case_type, min(month) AS lo, max(month) AS hi FROM c GROUP BY 1),
s AS (SELECT case_type, unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS month FROM r)
SELECT s.case_type, s.month, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM s LEFT JOIN c ON c.case_type IS NOT DISTINCT FROM s.case_type AND c.month = s.month"""

COMPLETION_VS_FIRM_AVERAGE_SQL = f"""WITH {CLEAN_TABLES_SQL},
t AS (SELECT case_type, count(*) AS cases, count(*) FILTER (WHERE workup_completed = 1) AS done
      FROM matters_clean WHERE case_type IS NOT NULL GROUP BY 1),
w AS (SELECT *, sum(done) OVER () AS td, sum(cases) OVER () AS tc FROM t)
SELECT case_type, cases, 100.0::DOUBLE * done / cases AS completion_pct, 100.0::DOUBLE * td / tc AS firm_avg_pct,
       done * tc >= td * cases AS at_or_above
FROM w"""

CYCLE_TIME_HISTOGRAM_SQL = f"""WITH {CLEAN_TABLES_SQL},
x AS (SELECT CAST(date_closed - date_opened AS BIGINT) AS x FROM matters_clean WHERE date_closed - date_opened IS NOT NULL),
p AS (SELECT quantile_cont(x, 0.99) AS p FROM x),
k AS (SELECT x FROM x, p WHERE x >= 0 AND x <= p.p),
b AS (SELECT min(x) AS lo, max(x) AS hi, quantile_cont(x, 0.5) AS med FROM k),
c AS (SELECT CASE WHEN b.hi = b.lo THEN 0 ELSE least((k.x - b.lo) * 40 // (b.hi - b.lo), 39) END AS bin, count(*) AS n
      FROM k, b GROUP BY 1),
s AS (SELECT CAST(range AS INTEGER) AS bin FROM range(40))
SELECT s.bin, b.lo + (s.bin * (b.hi - b.lo)) / 40.0::DOUBLE AS bin_lo,
       b.lo + ((s.bin + 1) * (b.hi - b.lo)) / 40.0::DOUBLE AS bin_hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS cases, b.med AS trimmed_median
FROM s CROSS JOIN b LEFT JOIN c ON c.bin = s.bin"""

MANAGER_COMPLETION_SQL = f"""WITH {CLEAN_TABLES_SQL},
g AS (SELECT assigned_case_manager, count(*) AS caseload, count(*) FILTER (WHERE workup_completed = 1) AS done
      FROM matters_clean WHERE assigned_case_manager IS NOT NULL GROUP BY 1)
SELECT g.assigned_case_manager, m.manager_name, g.caseload, 100.0::DOUBLE * g.done / g.caseload AS completion
FROM g LEFT JOIN case_managers m ON m.case_manager_id = g.assigned_case_manager"""

OPEN_STAGE_PROFILE_SQL = f"""WITH {CLEAN_TABLES_SQL},
st(stage, ord) AS (VALUES {", ".join(f"('{s}', {i})" for i, s in enumerate(STAGES[:7], start=1))}),
g AS (SELECT current_stage AS stage, count(*) AS o, sum(days_in_stage) FILTER (WHERE days_in_stage >= 0) AS s,
             count(days_in_stage) FILTER (WHERE days_in_stage >= 0) AS n
      FROM matters_clean WHERE date_closed IS NULL GROUP BY 1)
SELECT st.stage, CAST(st.ord AS INTEGER) AS ord, CAST(coalesce(g.o, 0) AS BIGINT) AS open_cases,
       g.s::DOUBLE / nullif(g.n, 0) AS avg_days_in_stage
FROM st LEFT JOIN g ON g.stage = st.stage"""

STATUS_DISTRIBUTION_SQL = f"""WITH {CLEAN_TABLES_SQL},
g AS (SELECT case_status, count(*) AS cases FROM matters_clean WHERE case_status IS NOT NULL GROUP BY 1)
SELECT case_status, cases, 100.0::DOUBLE * cases / sum(cases) OVER () AS pct FROM g"""
