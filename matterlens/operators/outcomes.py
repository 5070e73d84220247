"""How matters end over time, when they can end in several ways and many are still open.

Counting how many matters have settled so far would call every open matter a
failure.  The shares below (Aalen and Johansen) follow each matter for as long as
it was watched, and let each kind of ending take away from the others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matterlens.config import AS_OF
from matterlens.operators.cleaning import CLEAN_TABLES_SQL

ENDINGS = {"settled": "Settled", "lost": "Closed-Lost", "dropped": "Dropped"}


def outcome_shares(matters: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Share of matters per case type that have settled, been lost, been dropped or are still open, by days since opening.

    Matters whose status and close date contradict each other say nothing and are
    left out.  The windows run over one row per case type and day, not over matters.
    """
    ended = F.coalesce(F.col("case_status").isin(*ENDINGS.values()), F.lit(False))
    last = F.when(ended, F.col("date_closed")).when(F.col("date_closed").isNull(), F.lit(as_of))
    days = matters.select("case_type", "case_status", F.datediff(last, F.col("date_opened")).alias("day")).where("day >= 0")
    counts = days.groupBy("case_type", "day").agg(
        F.count(F.lit(1)).alias("n"), *(F.count_if(F.col("case_status") == status).alias(kind) for kind, status in ENDINGS.items()))
    of_type = Window.partitionBy("case_type").orderBy("day")
    so_far = of_type.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = F.sum("n").over(of_type.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    endings = sum(F.col(kind) for kind in ENDINGS)
    left = counts.withColumn("at_risk", at_risk).withColumn("open_share", F.product(F.lit(1.0) - endings / F.col("at_risk")).over(so_far))
    before = left.withColumn("before", F.lag("open_share", 1, 1.0).over(of_type))
    shares = [F.sum(F.col("before") * F.col(kind) / F.col("at_risk")).over(so_far).alias(f"{kind}_share") for kind in ENDINGS]
    return before.select("case_type", "day", "at_risk", *shares, "open_share", endings.alias("endings")).where("endings > 0").drop("endings")


_SQL_ENDINGS = ", ".join(f"'{status}'" for status in ENDINGS.values())

OUTCOME_SHARES_SQL = f"""WITH {CLEAN_TABLES_SQL},
seen AS (
  SELECT case_type, CASE WHEN case_status IN ({_SQL_ENDINGS}) THEN case_status END AS ending,
         CAST((CASE WHEN case_status IN ({_SQL_ENDINGS}) THEN date_closed
                    WHEN date_closed IS NULL THEN DATE '{AS_OF.isoformat()}' END) - date_opened AS INTEGER) AS day
  FROM matters_clean),
days AS (SELECT DISTINCT case_type, day FROM seen WHERE ending IS NOT NULL AND day >= 0),
steps AS (
  SELECT d.case_type, d.day, count(*) AS at_risk,
         count(*) FILTER (WHERE s.day = d.day AND s.ending = 'Settled') AS settled,
         count(*) FILTER (WHERE s.day = d.day AND s.ending = 'Closed-Lost') AS lost,
         count(*) FILTER (WHERE s.day = d.day AND s.ending = 'Dropped') AS dropped
  FROM days d JOIN seen s ON s.case_type IS NOT DISTINCT FROM d.case_type AND s.day >= d.day
  GROUP BY ALL),
left_open AS (
  SELECT *, product(1 - (settled + lost + dropped) / at_risk) OVER (PARTITION BY case_type ORDER BY day) AS open_share FROM steps),
before AS (SELECT *, lag(open_share, 1, 1.0) OVER (PARTITION BY case_type ORDER BY day) AS open_before FROM left_open)
SELECT case_type, day, at_risk,
       sum(open_before * settled / at_risk) OVER w AS settled_share,
       sum(open_before * lost / at_risk) OVER w AS lost_share,
       sum(open_before * dropped / at_risk) OVER w AS dropped_share, open_share
FROM before WINDOW w AS (PARTITION BY case_type ORDER BY day)"""
