"""Work that open matters ask of the staff: follow-ups due, hours needed, and a fair share of the caseload."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matterlens.config import AS_OF
from matterlens.functions.frames import bucketed_row_number, with_scalars
from matterlens.operators.cleaning import CLEAN_TABLES_SQL

OVERDUE_DAYS = 21
FOLLOWUP_TYPE = "Records Follow-up"
OVERLOAD = 1.5  # open matters per unit of monthly capacity


def records_followup_compliance(medical_records: DataFrame, matters: DataFrame, activities: DataFrame,
                                as_of: dt.date = AS_OF) -> DataFrame:
    """Whether each overdue records request got a follow-up within five business days.

    A request is overdue once it has waited more than ``OVERDUE_DAYS`` days, and is
    listed if it was still unanswered when its follow-up fell due, before ``as_of``.
    Follow-ups are reduced to one set of dates per matter (bounded by the calendar)
    before the join, so a matter with very many activities costs one row.
    """
    since = F.date_add("requested_date", OVERDUE_DAYS + 1)
    # Five business days on is the same weekday of the next week, or the next Friday from a weekend.
    due = F.date_add("overdue_since", F.lit(7) - F.greatest(F.weekday("overdue_since") - 4, F.lit(0)))
    unanswered = (F.col("received_date") > F.col("followup_due")) | (F.col("received_date").isNull() & (F.col("status") == "Outstanding"))
    requests = medical_records.withColumn("overdue_since", since).withColumn("followup_due", due).where(
        (F.col("followup_due") < F.lit(as_of)) & unanswered).select("record_id", "case_id", "overdue_since", "followup_due")
    followups = activities.where((F.col("activity_type") == FOLLOWUP_TYPE) & (F.col("activity_date") <= F.lit(as_of))).groupBy("case_id").agg(
        F.collect_set("activity_date").alias("dates"))
    managers = matters.select("case_id", "assigned_case_manager")
    first = F.array_min(F.filter("dates", lambda d: d >= F.col("overdue_since")))
    return requests.join(managers, "case_id", "left").join(followups, "case_id", "left").withColumn("first_followup", first).select(
        "record_id", "case_id", "assigned_case_manager", "overdue_since", "followup_due", "first_followup",
        F.coalesce(F.col("first_followup") <= F.col("followup_due"), F.lit(False)).alias("on_time"))


RECORDS_FOLLOWUP_COMPLIANCE_SQL = f"""WITH requests AS (
  SELECT *, CAST(requested_date + {OVERDUE_DAYS + 1} AS DATE) AS overdue_since FROM medical_records),
due AS (
  SELECT *, overdue_since + CAST(list_filter(range(1, 10), lambda k: isodow(overdue_since + CAST(k AS INTEGER)) <= 5)[5] AS INTEGER) AS followup_due
  FROM requests)
SELECT d.record_id, d.case_id, m.assigned_case_manager, d.overdue_since, d.followup_due, min(a.activity_date) AS first_followup,
       coalesce(min(a.activity_date) <= d.followup_due, false) AS on_time
FROM due d LEFT JOIN matters m USING (case_id)
LEFT JOIN activities a ON a.case_id = d.case_id AND a.activity_type = '{FOLLOWUP_TYPE}'
                      AND a.activity_date BETWEEN d.overdue_since AND DATE '{AS_OF.isoformat()}'
WHERE d.followup_due < DATE '{AS_OF.isoformat()}'
  AND (d.received_date > d.followup_due OR (d.received_date IS NULL AND d.status = 'Outstanding'))
GROUP BY d.record_id, d.case_id, m.assigned_case_manager, d.overdue_since, d.followup_due"""


def hours_per_matter(matters: DataFrame, activities: DataFrame) -> DataFrame:
    """Logged hours per completed matter of each case type; a repeated activity counts once."""
    completed = matters.where("workup_completed = 1 AND case_type IS NOT NULL").select("case_id", "case_type")
    logged = activities.select("activity_id", "case_id", "duration_minutes").distinct().groupBy("case_id").agg(
        F.sum("duration_minutes").alias("minutes"))
    return completed.join(logged, "case_id", "left").groupBy("case_type").agg(
        (F.coalesce(F.sum("minutes"), F.lit(0)) / F.lit(60.0) / F.count(F.lit(1))).alias("hours_per_matter"))


def staffing_forecast(forecast: DataFrame, matters: DataFrame, activities: DataFrame) -> DataFrame:
    """Staff hours that the forecast new matters of each case type will need (``forecast``: series, month, new_matters)."""
    hours = hours_per_matter(matters, activities)
    demand = forecast.select(F.col("series").alias("case_type"), "month", "new_matters")
    return demand.join(hours, "case_type", "left").select(
        "case_type", "month", "new_matters", "hours_per_matter", (F.col("new_matters") * F.col("hours_per_matter")).alias("staff_hours"))


def rebalance_caseloads(case_managers: DataFrame, matters: DataFrame, overload: float = OVERLOAD) -> DataFrame:
    """Open and target backlog of every manager with capacity, and how many matters move.

    Nothing moves unless a manager holds more than ``overload`` open matters per
    unit of capacity; then all open matters are shared by capacity, what rounding
    leaves over going to the largest fractions.  The window ranks managers.
    """
    backlog = matters.where(F.col("date_closed").isNull()).groupBy(F.col("assigned_case_manager").alias("case_manager_id")).agg(
        F.count(F.lit(1)).alias("open_backlog"))
    staff = case_managers.where("monthly_capacity > 0").select("case_manager_id", "monthly_capacity").join(
        backlog, "case_manager_id", "left").na.fill(0, ["open_backlog"])
    totals = staff.agg(
        F.sum("open_backlog").alias("matters"), F.sum("monthly_capacity").alias("capacity"),
        F.max(F.col("open_backlog") / F.col("monthly_capacity")).alias("fullest"))
    wanted = F.col("matters").cast("decimal(28,0)") * F.col("monthly_capacity")
    shared = with_scalars(staff, totals).withColumn("share", F.call_function("div", wanted, F.col("capacity"))).withColumn(
        "rest", wanted % F.col("capacity"))
    left = F.col("matters") - F.sum("share").over(Window.partitionBy())
    place = F.row_number().over(Window.orderBy(F.col("rest").desc(), "case_manager_id"))
    target = F.when(F.col("fullest") > overload, F.col("share") + (place <= left).cast("long")).otherwise(F.col("open_backlog"))
    moved = F.col("open_backlog") - F.col("target_backlog")
    return shared.withColumn("target_backlog", target.cast("long")).select(
        "case_manager_id", "monthly_capacity", "open_backlog", "target_backlog",
        F.greatest(moved, F.lit(0)).cast("long").alias("moved_out"), F.greatest(-moved, F.lit(0)).cast("long").alias("moved_in"))


REBALANCE_CASELOADS_SQL = f"""WITH {CLEAN_TABLES_SQL},
staff AS (
  SELECT s.case_manager_id, s.monthly_capacity, count(m.case_id) AS open_backlog
  FROM case_managers s LEFT JOIN matters_clean m ON m.assigned_case_manager = s.case_manager_id AND m.date_closed IS NULL
  WHERE s.monthly_capacity > 0 GROUP BY ALL),
shares AS (
  SELECT *, sum(open_backlog) OVER () AS n, sum(monthly_capacity) OVER () AS c, max(open_backlog / monthly_capacity) OVER () AS fullest
  FROM staff),
ranked AS (
  SELECT *, n * monthly_capacity // c AS share,
         row_number() OVER (ORDER BY n * monthly_capacity % c DESC, case_manager_id) AS place FROM shares),
targets AS (
  SELECT *, CAST(CASE WHEN fullest <= {OVERLOAD} THEN open_backlog
                      WHEN place <= n - sum(share) OVER () THEN share + 1 ELSE share END AS BIGINT) AS target_backlog FROM ranked)
SELECT case_manager_id, monthly_capacity, open_backlog, target_backlog,
       greatest(open_backlog - target_backlog, 0) AS moved_out, greatest(target_backlog - open_backlog, 0) AS moved_in
FROM targets"""


def hand_over(caseloads: DataFrame, matters: DataFrame) -> DataFrame:
    """One row per matter that moves: ``case_id, from_manager, to_manager``.

    The matters that leave and the places that take them are laid along one line,
    manager by manager.  The line is cut wherever a manager's stretch ends, so each
    piece has one giver and one taker, and a matter finds its piece by its giver
    and its number.  There are at most two pieces per manager.
    """
    order = Window.orderBy("case_manager_id")
    line = caseloads.select("case_manager_id", "moved_out", "moved_in", F.sum("moved_out").over(order).alias("out_end"), F.sum("moved_in").over(order).alias("in_end"))
    giver = line.where("moved_out > 0").select(F.col("out_end").alias("end"), F.struct("case_manager_id", (F.col("out_end") - F.col("moved_out")).alias("start")).alias("giver"))
    taker = line.where("moved_in > 0").select(F.col("in_end").alias("end"), F.col("case_manager_id").alias("taker"))
    along = Window.orderBy("end")
    onward = along.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    pieces = giver.join(taker, "end", "full").select(
        F.coalesce(F.lag("end").over(along), F.lit(0)).alias("start"), "end",
        F.first("giver", ignorenulls=True).over(onward).alias("giver"), F.first("taker", ignorenulls=True).over(onward).alias("to_manager"))
    pieces = pieces.select(
        F.col("giver.case_manager_id").alias("from_manager"), "to_manager",
        (F.col("start") - F.col("giver.start")).alias("above"), (F.col("end") - F.col("giver.start")).alias("up_to"))
    leaving = caseloads.where("moved_out > 0").select(F.col("case_manager_id").alias("from_manager"))
    candidates = matters.where(F.col("date_closed").isNull()).select("case_id", F.col("assigned_case_manager").alias("from_manager")).join(
        leaving, "from_manager", "left_semi").withColumn("shuffle", F.pmod(F.xxhash64("case_id"), F.lit(1 << 20)))
    numbered = bucketed_row_number(candidates, ["from_manager"], [F.col("shuffle"), F.col("case_id")], F.shiftright("shuffle", 10), "number")
    return numbered.join(pieces, "from_manager").where("number > above AND number <= up_to").select("case_id", "from_manager", "to_manager")


def capacity_review(case_managers: DataFrame, matters: DataFrame, as_of: dt.date = AS_OF, months: int = 6) -> DataFrame:
    """Stated monthly capacity of every case manager beside the workups completed in the last full months.

    Matters are summed per manager before the join, with one counter per month.
    """
    end = F.trunc(F.date_add(F.lit(as_of), 1), "month")
    starts = [F.add_months(end, -k) for k in range(months, 0, -1)]
    done = matters.where((F.col("workup_completed") == 1) & (F.col("workup_completed_date") >= starts[0]) & (F.col("workup_completed_date") < end))
    month = F.trunc("workup_completed_date", "month")
    counts = done.groupBy(F.col("assigned_case_manager").alias("case_manager_id")).agg(*(F.count_if(month == start).alias(f"_{k}") for k, start in enumerate(starts)))
    completed = [F.coalesce(f"_{k}", F.lit(0)) for k in range(months)]
    mean, capacity = sum(completed) / F.lit(float(months)), F.col("monthly_capacity")
    return case_managers.select("case_manager_id", "monthly_capacity").join(counts, "case_manager_id", "left").select(
        "case_manager_id", "monthly_capacity", mean.alias("avg_monthly_completions"), (mean / F.nullif(capacity, F.lit(0))).alias("throughput_to_capacity"),
        sum((n > capacity).cast("int") for n in completed).alias("months_above"), sum((n < capacity).cast("int") for n in completed).alias("months_below"))


_REVIEWED = f"date_trunc('month', DATE '{AS_OF.isoformat()}' + 1)"

CAPACITY_REVIEW_SQL = f"""WITH {CLEAN_TABLES_SQL},
months AS (SELECT unnest(generate_series({_REVIEWED} - INTERVAL 6 MONTH, {_REVIEWED} - INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS month),
done AS (
  SELECT c.case_manager_id, c.monthly_capacity, m.month, count(x.case_id) AS n FROM case_managers c CROSS JOIN months m
  LEFT JOIN matters_clean x ON x.assigned_case_manager = c.case_manager_id AND x.workup_completed = 1 AND date_trunc('month', x.workup_completed_date) = m.month
  GROUP BY ALL)
SELECT case_manager_id, monthly_capacity, sum(n) / 6 AS avg_monthly_completions, sum(n) / 6 / nullif(monthly_capacity, 0) AS throughput_to_capacity,
       CAST(sum(CASE WHEN n > monthly_capacity THEN 1 WHEN n <= monthly_capacity THEN 0 END) AS INTEGER) AS months_above,
       CAST(sum(CASE WHEN n < monthly_capacity THEN 1 WHEN n >= monthly_capacity THEN 0 END) AS INTEGER) AS months_below
FROM done GROUP BY case_manager_id, monthly_capacity"""
