"""Changes in the mix of new matters against the earlier book."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matterlens.config import AS_OF
from matterlens.operators.cleaning import CLEAN_TABLES_SQL

FEATURES = ("case_type", "marketing_channel", "assigned_case_manager")
RECENT_MONTHS = 3


def intake_drift(matters: DataFrame, clients: DataFrame, as_of: dt.date = AS_OF, recent_months: int = RECENT_MONTHS) -> DataFrame:
    """Share of every value of ``FEATURES`` among recent and earlier matters, and how far the two mixes are apart.

    Recent are the ``recent_months`` calendar months that end with ``as_of``'s
    month.  ``drift`` is half the summed difference of the shares: 0 for equal
    mixes, 1 for mixes without a common value.  NULL counts as a value.
    """
    start, end = F.add_months(F.trunc(F.lit(as_of), "month"), 1 - recent_months), F.last_day(F.lit(as_of))
    opened = matters.where(F.col("date_opened") <= end).withColumn("recent", F.col("date_opened") >= start)
    joined = opened.join(clients.select("client_id", "marketing_channel"), "client_id", "left")
    values = joined.select("recent", F.explode(F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in FEATURES))).alias("v"))
    counts = values.groupBy("v.feature", "v.value").agg(F.count_if(~F.col("recent")).alias("baseline"), F.count_if("recent").alias("recent"))
    of_feature = Window.partitionBy("feature")
    shares = counts.select("feature", "value", *(
        (F.col(c) / F.nullif(F.sum(c).over(of_feature), F.lit(0))).alias(f"{c}_share") for c in ("baseline", "recent")))
    return shares.withColumn("drift", F.sum(F.abs(F.col("recent_share") - F.col("baseline_share"))).over(of_feature) / 2)


INTAKE_DRIFT_SQL = f"""WITH {CLEAN_TABLES_SQL},
opened AS (
  SELECT m.case_type, c.marketing_channel, m.assigned_case_manager,
         m.date_opened >= date_trunc('month', DATE '{AS_OF.isoformat()}') - INTERVAL {RECENT_MONTHS - 1} MONTH AS recent
  FROM matters_clean m LEFT JOIN clients_clean c USING (client_id)
  WHERE m.date_opened <= last_day(DATE '{AS_OF.isoformat()}')),
counts AS ({" UNION ALL ".join(
    f"SELECT '{f}' AS feature, {f} AS value, count(*) FILTER (WHERE NOT recent) AS b, count(*) FILTER (WHERE recent) AS r FROM opened GROUP BY {f}"
    for f in FEATURES)}),
shares AS (
  SELECT feature, value, b / nullif(sum(b) OVER (PARTITION BY feature), 0) AS baseline_share,
         r / nullif(sum(r) OVER (PARTITION BY feature), 0) AS recent_share FROM counts)
SELECT *, sum(abs(recent_share - baseline_share)) OVER (PARTITION BY feature) / 2 AS drift FROM shares"""
