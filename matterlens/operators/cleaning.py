"""Cleaning of the raw extract: client deduplication, key remapping and repairs.

The cleaned matters keep every raw matter exactly once.  Clients are
deduplicated on an identity key (stripped, lower-cased names and birth date);
the smallest ``client_id`` of a key survives and matters are repointed at it.
Negative amounts and day counts are made absolute, impossible close dates are
blanked, and case ages are derived from an explicit ``as_of`` date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matterlens.config import AS_OF
from matterlens.functions.keys import identity_key, sql_identity_key
from matterlens.functions.frames import with_scalars
from matterlens.functions.rounding import ratio, sql_ratio
from matterlens.schema import CLAIMANTS, MATTERS

_KEY = "_identity_key"


def _keyed(claimants: DataFrame) -> DataFrame:
    return claimants.withColumn(_KEY, identity_key())


def _survivors(keyed: DataFrame) -> DataFrame:
    """Smallest client_id per non-NULL identity key (partial aggregation before the shuffle)."""
    return keyed.where(F.col(_KEY).isNotNull()).groupBy(_KEY).agg(F.min("client_id").alias("surviving_client_id"))


def client_crosswalk(claimants: DataFrame) -> DataFrame:
    """Map every client record to the surviving record of the same person.

    A record whose key has a NULL part survives as itself.  NULL-key rows bypass
    the join so that they never pile into one shuffle partition.
    """
    keyed = _keyed(claimants.select("client_id", "first_name", "last_name", "date_of_birth"))
    named = keyed.where(F.col(_KEY).isNotNull())
    matched = named.join(_survivors(keyed), _KEY).select("client_id", "surviving_client_id")
    unkeyed = keyed.where(F.col(_KEY).isNull()).select("client_id", F.col("client_id").alias("surviving_client_id"))
    return matched.unionByName(unkeyed)


def surviving_clients(claimants: DataFrame) -> DataFrame:
    """The claimants rows that survive deduplication, unchanged."""
    keyed = _keyed(claimants)
    winners = _survivors(keyed).withColumnRenamed("surviving_client_id", "client_id")
    kept = keyed.join(winners, [_KEY, "client_id"], "left_semi")
    unkeyed = keyed.where(F.col(_KEY).isNull())
    return kept.unionByName(unkeyed).select(*CLAIMANTS.fieldNames())


def fill_missing_referral(clients: DataFrame, label: str = "Unknown") -> DataFrame:
    return clients.withColumn("referral_source", F.coalesce(F.col("referral_source"), F.lit(label)))


def dedup_clients(claimants: DataFrame) -> DataFrame:
    """Cleaned client table: one row per person, missing referral source filled with 'Unknown'."""
    return fill_missing_referral(surviving_clients(claimants))


def remap_client_keys(child: DataFrame, crosswalk: DataFrame, column: str = "client_id") -> DataFrame:
    """Point ``column`` of any child table at the surviving client; unknown ids pass through.

    Grouping by the old id tells Spark that the join cannot add rows, so a
    report that does not read ``column`` drops it altogether.
    """
    changed = (
        crosswalk.where(F.col("client_id") != F.col("surviving_client_id"))
        .groupBy(F.col("client_id").alias("_old")).agg(F.min("surviving_client_id").alias("_new"))
    )
    cols = child.columns
    joined = child.join(changed, F.col(column) == F.col("_old"), "left")
    return joined.select(*[F.coalesce(F.col("_new"), F.col(c)).alias(c) if c == column else F.col(c) for c in cols])


def repair_negative_values(matters: DataFrame) -> DataFrame:
    """Absolute settlement amount and days in stage; NULL stays NULL."""
    return matters.withColumns({
        "settlement_amount": F.abs("settlement_amount"),
        "days_in_stage": F.abs("days_in_stage"),
    })


def repair_date_order(matters: DataFrame) -> DataFrame:
    """Blank a close date that precedes the opening date; status is left alone."""
    return matters.withColumn(
        "date_closed",
        F.when(F.col("date_closed") < F.col("date_opened"), F.lit(None).cast("date")).otherwise(F.col("date_closed")),
    )


def derive_case_fields(matters: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Add is_open, days_to_close, case_age_days, days_inactive and intake_month."""
    asof = F.lit(as_of)
    return matters.withColumns({
        "is_open": F.when(F.col("date_closed").isNull(), 1).otherwise(0),
        "days_to_close": F.datediff("date_closed", "date_opened"),
        "case_age_days": F.datediff(F.coalesce(F.col("date_closed"), asof), F.col("date_opened")),
        "days_inactive": F.datediff(asof, F.col("last_activity_date")),
        "intake_month": F.date_format("intake_date", "yyyy-MM"),
    })


def clean_matters(claimants: DataFrame, matters: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Every raw matter once, repointed, repaired and with derived fields.  Idempotent."""
    base = matters.select(*MATTERS.fieldNames())
    remapped = remap_client_keys(base, client_crosswalk(claimants))
    return derive_case_fields(repair_date_order(repair_negative_values(remapped)), as_of)


def cleaning_report(claimants: DataFrame, matters: DataFrame) -> DataFrame:
    """Counts of what cleaning found and changed, as (metric, value) rows."""
    raw = claimants.agg(F.count(F.lit(1)).alias("clients_in"))
    kept = surviving_clients(claimants).agg(
        F.count(F.lit(1)).alias("clients_out"),
        F.count_if(F.col("email").isNull()).alias("missing_email"),
        F.count_if(F.col("referral_source").isNull()).alias("missing_referral"),
    )
    cases = matters.agg(
        F.count(F.lit(1)).alias("cases_in"),
        F.count_if(F.col("settlement_amount") < 0).alias("negative_settlement_amounts"),
        F.count_if(F.col("days_in_stage") < 0).alias("negative_days_in_stage"),
        F.count_if(F.col("date_closed") < F.col("date_opened")).alias("closed_before_opened"),
    )
    one = with_scalars(with_scalars(raw, kept), cases).select(
        "*",
        (F.col("clients_in") - F.col("clients_out")).alias("duplicates_removed"),
        ratio("missing_email", "clients_out", 1, 100).alias("missing_email_pct"),
    )
    metrics = [
        "clients_in", "clients_out", "duplicates_removed", "cases_in", "negative_settlement_amounts",
        "negative_days_in_stage", "closed_before_opened", "missing_email", "missing_email_pct", "missing_referral",
    ]
    stack = ", ".join(f"'{m}', CAST({m} AS DOUBLE)" for m in metrics)
    return one.selectExpr(f"stack({len(metrics)}, {stack}) AS (metric, value)")


# ---------------------------------------------------------------- reference SQL
# Common table expressions that state the cleaning rules over the raw views
# ``claimants`` and ``matters``; report SQL builds on ``clients_clean`` and
# ``matters_clean``.

_MATTER_COLS = ", ".join(c for c in MATTERS.fieldNames() if c not in ("client_id", "settlement_amount", "days_in_stage", "date_closed"))

CLEAN_TABLES_SQL = f"""
claimants_keyed AS (
  SELECT *, {sql_identity_key()} AS identity_key FROM claimants
),
survivors AS (
  SELECT identity_key, min(client_id) AS surviving_client_id
  FROM claimants_keyed WHERE identity_key IS NOT NULL GROUP BY identity_key
),
crosswalk AS (
  SELECT k.client_id, coalesce(s.surviving_client_id, k.client_id) AS surviving_client_id
  FROM claimants_keyed k LEFT JOIN survivors s ON k.identity_key = s.identity_key
),
clients_kept AS (
  SELECT c.* FROM claimants c JOIN crosswalk x ON c.client_id = x.client_id
  WHERE x.client_id = x.surviving_client_id
),
clients_clean AS (
  SELECT client_id, first_name, last_name, date_of_birth, gender, state, phone, email, intake_date,
         coalesce(referral_source, 'Unknown') AS referral_source, marketing_channel
  FROM clients_kept
),
matters_fixed AS (
  SELECT m.case_id,
         coalesce(x.surviving_client_id, m.client_id) AS client_id,
         m.case_type, m.state, m.intake_date, m.date_opened,
         CASE WHEN m.date_closed < m.date_opened THEN NULL ELSE m.date_closed END AS date_closed,
         m.case_status, m.current_stage, m.assigned_case_manager, m.attorney_id,
         abs(m.days_in_stage) AS days_in_stage,
         m.medical_records_received, m.missing_documents, m.communication_count, m.workup_completed,
         m.case_outcome, abs(m.settlement_amount) AS settlement_amount,
         m.workup_completed_date, m.last_activity_date
  FROM matters m LEFT JOIN crosswalk x ON m.client_id = x.client_id
),
matters_clean AS (
  SELECT *,
         CASE WHEN date_closed IS NULL THEN 1 ELSE 0 END AS is_open,
         CAST(date_closed - date_opened AS INTEGER) AS days_to_close,
         CAST(coalesce(date_closed, DATE '{AS_OF}') - date_opened AS INTEGER) AS case_age_days,
         CAST(DATE '{AS_OF}' - last_activity_date AS INTEGER) AS days_inactive,
         strftime(intake_date, '%Y-%m') AS intake_month
  FROM matters_fixed
)"""

CLIENT_CROSSWALK_SQL = f"WITH {CLEAN_TABLES_SQL} SELECT client_id, surviving_client_id FROM crosswalk"

DEDUP_CLIENTS_SQL = f"WITH {CLEAN_TABLES_SQL} SELECT * FROM clients_clean"

CLEAN_MATTERS_SQL = f"WITH {CLEAN_TABLES_SQL} SELECT * FROM matters_clean"

CLEANING_REPORT_SQL = f"""WITH {CLEAN_TABLES_SQL},
kept AS (SELECT count(*) AS clients_out, count(*) FILTER (WHERE email IS NULL) AS missing_email,
                count(*) FILTER (WHERE referral_source IS NULL) AS missing_referral FROM clients_kept),
raw AS (SELECT count(*) AS clients_in FROM claimants),
cases AS (SELECT count(*) AS cases_in,
                 count(*) FILTER (WHERE settlement_amount < 0) AS negative_settlement_amounts,
                 count(*) FILTER (WHERE days_in_stage < 0) AS negative_days_in_stage,
                 count(*) FILTER (WHERE date_closed < date_opened) AS closed_before_opened FROM matters),
one AS (SELECT * FROM raw, kept, cases)
SELECT metric, value FROM (
  SELECT 'clients_in' AS metric, CAST(clients_in AS DOUBLE) AS value FROM one
  UNION ALL SELECT 'clients_out', clients_out FROM one
  UNION ALL SELECT 'duplicates_removed', clients_in - clients_out FROM one
  UNION ALL SELECT 'cases_in', cases_in FROM one
  UNION ALL SELECT 'negative_settlement_amounts', negative_settlement_amounts FROM one
  UNION ALL SELECT 'negative_days_in_stage', negative_days_in_stage FROM one
  UNION ALL SELECT 'closed_before_opened', closed_before_opened FROM one
  UNION ALL SELECT 'missing_email', missing_email FROM one
  UNION ALL SELECT 'missing_email_pct', {sql_ratio('missing_email', 'clients_out', 1, 100)} FROM one
  UNION ALL SELECT 'missing_referral', missing_referral FROM one
)"""
