"""Data-quality audits over the raw extract.

Audits read raw tables, because cleaning removes most of what they look for.
Child tables are reduced to one row per key (a partial aggregate that also
collapses hot keys) before any anti join against their parent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matterlens.config import MATTERS_REQUIRED_COLUMNS, SETTLED
from matterlens.functions.frames import with_scalars
from matterlens.functions.keys import audit_identity_key, sql_audit_identity_key
from matterlens.functions.rounding import ratio, sql_ratio
from matterlens.operators.cleaning import CLEAN_TABLES_SQL, client_crosswalk
from matterlens.schema import TABLES

# The six dashboard issues, their severity and what each counts.
ISSUES = (
    ("duplicate_clients", "High"),
    ("negative_settlements", "High"),
    ("negative_days_in_stage", "High"),
    ("close_before_open", "High"),
    ("missing_emails", "Medium"),
    ("missing_referral", "Medium"),
)

# Foreign keys checked by validate_constraints: (child table, column, parent table, parent key).
FOREIGN_KEYS = (
    ("matters", "client_id", "claimants", "client_id"),
    ("call_logs", "client_id", "claimants", "client_id"),
    ("matters", "assigned_case_manager", "case_managers", "case_manager_id"),
    ("activities", "case_manager_id", "case_managers", "case_manager_id"),
    ("call_logs", "case_manager_id", "case_managers", "case_manager_id"),
    ("matters", "attorney_id", "attorneys", "attorney_id"),
    ("activities", "case_id", "matters", "case_id"),
    ("case_documents", "case_id", "matters", "case_id"),
    ("medical_records", "case_id", "matters", "case_id"),
    ("settlements", "case_id", "matters", "case_id"),
    ("call_logs", "case_id", "matters", "case_id"),
)

# Columns that must never be NULL besides each table's primary key.
NOT_NULL = (
    ("claimants", "intake_date"),
    ("matters", "client_id"),
    ("activities", "case_id"),
    ("case_documents", "case_id"),
    ("medical_records", "case_id"),
    ("settlements", "case_id"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, key: str, skip_null: bool = False,
                rows: str | None = None) -> DataFrame:
    """One-row count of child rows whose ``column`` matches no parent ``key``.

    The child is first counted per key value, so a key held by many rows is
    one row in the anti join.  A child that is counted already names the column
    with its numbers of ``rows``.
    """
    per_key = child.groupBy(F.col(column).alias("_k")).agg((F.sum(rows) if rows else F.count(F.lit(1))).alias("_n"))
    if skip_null:
        per_key = per_key.where(F.col("_k").isNotNull())
    parents = parent.select(F.col(key).alias("_k")).distinct()
    missing = per_key.join(parents, "_k", "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations"))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of every table, repeated rows included."""
    return _union([df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("tbl"), "row_count")
                   for name, df in tables.items()])


def validate_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary-key, not-null and foreign-key rules as one row per rule with its violation count.

    Every table is read once for its keys and NULL counts.  All foreign keys are
    then checked in one join: child rows are counted per rule and key value, so a
    key held by many rows is one row there.
    """
    found = []
    for name, schema in TABLES.items():
        pk = schema.fieldNames()[0]
        required = [pk, *(c for t, c in NOT_NULL if t == name)]
        stats = tables[name].agg(F.count(F.lit(1)).alias("_rows"), F.count_distinct(pk).alias("_distinct"),
                                 *[F.count_if(F.col(c).isNull()).alias(f"_nulls_{c}") for c in required])
        repeated = F.col("_rows") - F.col("_distinct") + F.col(f"_nulls_{pk}")
        # A foreign key starts at 0, so that it is reported when nothing is wrong.
        rules = [(pk, "primary_key", repeated), *((c, "not_null", F.col(f"_nulls_{c}")) for c in required),
                 *((c, "foreign_key", F.lit(0)) for t, c, _, _ in FOREIGN_KEYS if t == name)]
        found.append(stats.select(F.inline(F.array(*[_violations(name, c, rule, n) for c, rule, n in rules]))))
    found.append(_missing_parents(tables))
    return _union(found).groupBy("table_name", "column_name", "rule").agg(F.sum("violations").alias("violations"))


def _violations(table: str, column: str, rule: str, count: Column) -> Column:
    return F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(rule).alias("rule"),
                    count.cast("bigint").alias("violations"))


def _missing_parents(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows per foreign key and non-NULL key value without a parent, laid out like the rules."""
    children = [
        tables[child].select(F.inline(F.array(*[
            F.struct(F.lit(child).alias("table_name"), F.lit(column).alias("column_name"), F.lit(parent).alias("parent"),
                     F.col(column).alias("key"))
            for table, column, parent, _ in FOREIGN_KEYS if table == child])))
        for child in dict.fromkeys(table for table, *_ in FOREIGN_KEYS)
    ]
    parents = [tables[parent].select(F.lit(parent).alias("parent"), F.col(key).alias("key"))
               for parent, key in dict.fromkeys((parent, key) for _, _, parent, key in FOREIGN_KEYS)]
    per_key = _union(children).where(F.col("key").isNotNull()).groupBy("table_name", "column_name", "parent", "key").count()
    return per_key.join(_union(parents), ["parent", "key"], "left_anti").select(
        "table_name", "column_name", F.lit("foreign_key").alias("rule"), F.col("count").alias("violations"))


def duplicate_clients(claimants: DataFrame) -> DataFrame:
    """Audit identity keys held by more than one raw client row, with the record to keep.

    All rows whose key is NULL form one group, as a SQL GROUP BY does.
    """
    g = claimants.groupBy(audit_identity_key().alias("identity_key")).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.min("client_id").alias("keep_client_id"),
        F.array_join(F.array_sort(F.collect_list("client_id")), ", ").alias("all_client_ids"),
    )
    return g.where(F.col("occurrences") > 1).orderBy(F.desc("occurrences"), F.asc_nulls_last("identity_key"))


def duplicate_summary(claimants: DataFrame) -> DataFrame:
    """Raw client rows, distinct non-NULL identities and the difference."""
    a = claimants.agg(F.count(F.lit(1)).alias("total_client_rows"),
                      F.count_distinct(audit_identity_key()).alias("distinct_identities"))
    return a.select("total_client_rows", "distinct_identities",
                    (F.col("total_client_rows") - F.col("distinct_identities")).alias("duplicate_rows"))


def documents_per_case(case_documents: DataFrame) -> DataFrame:
    """Missing, pending and all document requests per matter, with the distinct missing types."""
    status = F.col("status")
    return case_documents.groupBy("case_id").agg(
        F.count_if(status == "Missing").alias("missing_docs"),
        F.count_if(status == "Pending").alias("pending_docs"),
        F.count(F.lit(1)).alias("total_docs"),
        F.nullif(F.array_join(F.array_sort(F.collect_set(F.when(status == "Missing", F.col("document_type")))), ", "),
                 F.lit("")).alias("missing_types"),
    )


def activities_per_case(activities: DataFrame) -> DataFrame:
    """Number of activity rows and the latest activity date per matter."""
    return activities.groupBy("case_id").agg(F.count(F.lit(1)).alias("activities"), F.max("activity_date").alias("latest"))


def missing_documents_worklist(matters: DataFrame, case_documents: DataFrame) -> DataFrame:
    """Open matters with Missing or Pending documents, with the distinct Missing types."""
    per_case = documents_per_case(case_documents).where(F.col("missing_docs") + F.col("pending_docs") > 0)
    open_ = matters.where(F.col("date_closed").isNull()).select("case_id", "case_type", "current_stage")
    return open_.join(per_case, "case_id").select(
        "case_id", "case_type", "current_stage", "missing_docs", "pending_docs", "total_docs", "missing_types",
    ).orderBy(F.desc("missing_docs"), "case_id")


def document_completeness(case_documents: DataFrame) -> DataFrame:
    """Share of requested documents received per document type."""
    g = case_documents.groupBy("document_type").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("status") == "Received").alias("received"))
    return g.select("document_type", "total", "received",
                    ratio("received", "total", 1, 100).alias("completeness_pct")).orderBy("completeness_pct")


def negative_settlements(matters: DataFrame) -> DataFrame:
    return matters.where(F.col("settlement_amount") < 0).select("case_id", "case_type", "settlement_amount").orderBy(
        "settlement_amount")


def negative_stage_days(matters: DataFrame) -> DataFrame:
    return matters.where(F.col("days_in_stage") < 0).select("case_id", "current_stage", "days_in_stage").orderBy(
        "days_in_stage")


def closed_before_opened(matters: DataFrame) -> DataFrame:
    return matters.where(F.col("date_closed") < F.col("date_opened")).select("case_id", "date_opened", "date_closed")


def status_amount_mismatch(matters: DataFrame) -> DataFrame:
    """Settled matters without an amount, and positive amounts on matters not settled."""
    a = matters.agg(
        F.count_if((F.col("case_status") == SETTLED) & F.col("settlement_amount").isNull()).alias("s"),
        F.count_if((F.col("settlement_amount") > 0) & (F.col("case_status") != SETTLED)).alias("a"),
    )
    return a.selectExpr("stack(2, 'settled_without_amount', s, 'amount_without_settled', a) AS (issue, rows)")


def client_null_audit(claimants: DataFrame) -> DataFrame:
    """NULL counts on client email, referral source and state."""
    a = claimants.agg(
        F.count(F.lit(1)).alias("total_clients"),
        F.count_if(F.col("email").isNull()).alias("missing_email"),
        F.count_if(F.col("referral_source").isNull()).alias("missing_referral"),
        F.count_if(F.col("state").isNull()).alias("missing_state"),
    )
    return a.select("*", ratio("missing_email", "total_clients", 2, 100).alias("pct_missing_email"))


def orphan_check(claimants: DataFrame, matters: DataFrame, activities: DataFrame, settlements: DataFrame) -> DataFrame:
    """Matters without a client and activity or settlement rows without a matter (NULL keys count)."""
    checks = [
        ("cases_orphan_client", orphan_rows(matters, "client_id", claimants, "client_id")),
        ("activities_orphan_case", orphan_rows(activities_per_case(activities), "case_id", matters, "case_id", rows="activities")),
        ("settlements_orphan_case", orphan_rows(settlements, "case_id", matters, "case_id")),
    ]
    return _union([df.select(F.lit(name).alias("check_name"), "violations") for name, df in checks])


def issue_counts(claimants: DataFrame, matters: DataFrame) -> DataFrame:
    """One row with the six issue counts."""
    clients = claimants.agg(
        F.count(F.lit(1)).alias("_clients"),
        F.count_distinct(audit_identity_key()).alias("_identities"),
        F.count_if(F.col("email").isNull()).alias("missing_emails"),
        F.count_if(F.col("referral_source").isNull()).alias("missing_referral"),
    )
    cases = matters.agg(
        F.count(F.lit(1)).alias("_cases"),
        F.count_if(F.col("settlement_amount") < 0).alias("negative_settlements"),
        F.count_if(F.col("days_in_stage") < 0).alias("negative_days_in_stage"),
        F.count_if(F.col("date_closed") < F.col("date_opened")).alias("close_before_open"),
        F.count_if((F.col("case_status") == SETTLED) & F.col("settlement_amount").isNull()).alias("settled_without_amount"),
    )
    return with_scalars(clients, cases).withColumn("duplicate_clients", F.col("_clients") - F.col("_identities"))


def quality_scorecard(claimants: DataFrame, matters: DataFrame) -> DataFrame:
    """One-row summary of the main raw data-quality counts."""
    counts = issue_counts(claimants, matters)
    orphans = orphan_rows(matters, "client_id", claimants, "client_id").withColumnRenamed("violations", "orphan_cases")
    return with_scalars(counts, orphans).select(
        "duplicate_clients", "negative_settlements", F.col("negative_days_in_stage").alias("negative_days"),
        "missing_emails", "orphan_cases",
    )


def integrity_scorecard(claimants: DataFrame, matters: DataFrame) -> DataFrame:
    """Dashboard integrity tiles: contact-field NULL shares and three amount or day defects."""
    c = issue_counts(claimants, matters)
    return c.select(
        ratio("missing_emails", "_clients", 2, 100).alias("pct_clients_missing_email"),
        ratio("missing_referral", "_clients", 2, 100).alias("pct_clients_missing_referral"),
        "negative_settlements", "negative_days_in_stage", "settled_without_amount",
    )


def issue_rows(claimants: DataFrame, matters: DataFrame) -> DataFrame:
    """The six dashboard issues as (issue, severity, n) rows, with the row total R of both tables."""
    c = issue_counts(claimants, matters).withColumn("_rows", F.col("_clients") + F.col("_cases"))
    stack = ", ".join(f"'{issue}', '{sev}', CAST({issue} AS BIGINT)" for issue, sev in ISSUES)
    return c.selectExpr(f"stack({len(ISSUES)}, {stack}) AS (issue, severity, n)", "_rows")


def issue_summary(claimants: DataFrame, matters: DataFrame) -> DataFrame:
    """Six issue counts with severity and the overall quality score (R - I) / R x 100."""
    rows = issue_rows(claimants, matters)
    total = F.sum("n").over(Window.partitionBy())
    return rows.select("issue", "severity", "n", ratio(F.col("_rows") - total, "_rows", 1, 100).alias("quality_score"))


def null_rate_alerts(table: DataFrame, columns: tuple[str, ...] = MATTERS_REQUIRED_COLUMNS, threshold: int = 5) -> DataFrame:
    """NULL share of each required column, flagged when above ``threshold`` percent."""
    a = table.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    stack = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(columns))
    long = a.selectExpr(f"stack({len(columns)}, {stack}) AS (column_name, nulls)", "_rows")
    over = F.when(F.col("_rows") > 0, F.col("nulls") * F.lit(100) > F.lit(threshold) * F.col("_rows"))
    return long.select("column_name", ratio("nulls", "_rows", 2, 100).alias("null_pct"), over.alias("over_threshold"))


def reconcile_case_rollups(matters: DataFrame, case_documents: DataFrame, activities: DataFrame,
                           tolerance_days: int = 7) -> DataFrame:
    """Matters whose stored open-document count or last-activity date disagrees with the child tables."""
    docs = documents_per_case(case_documents).select("case_id", (F.col("missing_docs") + F.col("pending_docs")).alias("_open_docs"))
    last = activities_per_case(activities).select("case_id", F.col("latest").alias("_latest"))
    j = matters.select("case_id", "missing_documents", "last_activity_date").join(docs, "case_id", "left").join(
        last, "case_id", "left")
    epoch = F.lit("1970-01-01").cast("date")
    stored_docs = F.col("missing_documents").cast("bigint")
    derived_docs = F.coalesce("_open_docs", F.lit(0)).cast("bigint")
    stored_day = F.datediff("last_activity_date", epoch).cast("bigint")
    derived_day = F.datediff("_latest", epoch).cast("bigint")
    one_null = stored_day.isNull() != derived_day.isNull()

    def finding(wrong: Column, check: str, stored: Column, derived: Column) -> Column:
        return F.when(wrong, F.struct(F.lit(check).alias("check_name"), stored.alias("stored"), derived.alias("derived")))

    return j.select("case_id", F.inline(F.array_compact(F.array(
        finding(stored_docs.isNull() | (stored_docs != derived_docs), "missing_documents", stored_docs, derived_docs),
        finding(one_null | (F.abs(stored_day - derived_day) > tolerance_days), "last_activity_date", stored_day, derived_day),
    ))))


def reconcile_settlements(matters: DataFrame, settlements: DataFrame) -> DataFrame:
    """Settled matters and settlement rows whose gross or net money does not add up."""
    parts = (F.col("settlement_amount") - F.col("attorney_fee") - F.coalesce("lien_amount", F.lit(0))
             - F.col("case_costs") - F.col("net_to_client"))
    per_case = settlements.groupBy("case_id").agg(
        F.sum("settlement_amount").alias("_gross"), F.sum(parts).alias("_net_diff"), F.lit(True).alias("_paid"))
    cases = matters.select("case_id", F.col("settlement_amount").alias("_amount"), "case_status")
    pairs = per_case.join(cases, "case_id", "full").where(
        F.col("_paid").isNotNull() | (F.col("case_status") == SETTLED))
    gross_diff = (F.col("_gross") - F.col("_amount")).cast("decimal(16,2)")
    net_diff = F.col("_net_diff").cast("decimal(16,2)")

    def finding(wrong: Column, check: str, difference: Column) -> Column:
        return F.when(wrong, F.struct(F.lit(check).alias("check_name"), difference.alias("difference")))

    return pairs.select("case_id", F.inline(F.array_compact(F.array(
        finding(gross_diff.isNull() | (gross_diff != 0), "gross_matches_case", gross_diff),
        finding(F.col("_net_diff") != 0, "net_matches_parts", net_diff),
    ))))


def duplicate_client_rate(claimants: DataFrame) -> DataFrame:
    """Share of raw client rows that are duplicates, per intake month and in total (month NULL)."""
    xw = client_crosswalk(claimants)
    rows = claimants.select("client_id", F.trunc("intake_date", "month").alias("intake_month")).join(xw, "client_id")
    dup = F.col("client_id") != F.col("surviving_client_id")
    g = rows.rollup("intake_month").agg(F.count(F.lit(1)).alias("rows"), F.count_if(dup).alias("duplicates"))
    return g.select("intake_month", "rows", "duplicates", ratio("duplicates", "rows", 2, 100).alias("pct")).orderBy(
        F.asc_nulls_last("intake_month"))


# ---------------------------------------------------------------- reference SQL

_AKEY = sql_audit_identity_key()

DUPLICATE_CLIENTS_SQL = f"""
SELECT identity_key, occurrences, keep_client_id, all_client_ids FROM (
  SELECT {_AKEY} AS identity_key, count(*) AS occurrences, min(client_id) AS keep_client_id,
         string_agg(client_id, ', ' ORDER BY client_id) AS all_client_ids
  FROM claimants GROUP BY 1) WHERE occurrences > 1"""

DUPLICATE_SUMMARY_SQL = f"""
SELECT count(*) AS total_client_rows, count(DISTINCT {_AKEY}) AS distinct_identities,
       count(*) - count(DISTINCT {_AKEY}) AS duplicate_rows FROM claimants"""

MISSING_DOCUMENTS_WORKLIST_SQL = """
WITH d AS (SELECT case_id, count(*) FILTER (WHERE status = 'Missing') AS missing_docs,
                  count(*) FILTER (WHERE status = 'Pending') AS pending_docs, count(*) AS total_docs,
                  string_agg(DISTINCT document_type, ', ' ORDER BY document_type) FILTER (WHERE status = 'Missing')
                    AS missing_types
           FROM case_documents GROUP BY case_id)
SELECT m.case_id, m.case_type, m.current_stage, d.missing_docs, d.pending_docs, d.total_docs, d.missing_types
FROM matters m JOIN d ON d.case_id = m.case_id
WHERE m.date_closed IS NULL AND d.missing_docs + d.pending_docs > 0"""

DOCUMENT_COMPLETENESS_SQL = f"""
SELECT document_type, count(*) AS total, count(*) FILTER (WHERE status = 'Received') AS received,
       {sql_ratio("count(*) FILTER (WHERE status = 'Received')", 'count(*)', 1, 100)} AS completeness_pct
FROM case_documents GROUP BY document_type"""

NEGATIVE_SETTLEMENTS_SQL = "SELECT case_id, case_type, settlement_amount FROM matters WHERE settlement_amount < 0"

NEGATIVE_STAGE_DAYS_SQL = "SELECT case_id, current_stage, days_in_stage FROM matters WHERE days_in_stage < 0"

CLOSED_BEFORE_OPENED_SQL = "SELECT case_id, date_opened, date_closed FROM matters WHERE date_closed < date_opened"

STATUS_AMOUNT_MISMATCH_SQL = """
SELECT 'settled_without_amount' AS issue, count(*) AS "rows" FROM matters
WHERE case_status = 'Settled' AND settlement_amount IS NULL
UNION ALL
SELECT 'amount_without_settled', count(*) FROM matters WHERE settlement_amount > 0 AND case_status <> 'Settled'"""

CLIENT_NULL_AUDIT_SQL = f"""
SELECT count(*) AS total_clients, count(*) FILTER (WHERE email IS NULL) AS missing_email,
       count(*) FILTER (WHERE referral_source IS NULL) AS missing_referral,
       count(*) FILTER (WHERE state IS NULL) AS missing_state,
       {sql_ratio('count(*) FILTER (WHERE email IS NULL)', 'count(*)', 2, 100)} AS pct_missing_email
FROM claimants"""

_ORPHANS_SQL = """
orphans AS (
  SELECT 'cases_orphan_client' AS check_name,
         (SELECT count(*) FROM matters m WHERE NOT EXISTS (SELECT 1 FROM claimants c WHERE c.client_id = m.client_id))
           AS violations
  UNION ALL
  SELECT 'activities_orphan_case',
         (SELECT count(*) FROM activities a WHERE NOT EXISTS (SELECT 1 FROM matters m WHERE m.case_id = a.case_id))
  UNION ALL
  SELECT 'settlements_orphan_case',
         (SELECT count(*) FROM settlements s WHERE NOT EXISTS (SELECT 1 FROM matters m WHERE m.case_id = s.case_id))
)"""

ORPHAN_CHECK_SQL = f"WITH {_ORPHANS_SQL} SELECT check_name, CAST(violations AS BIGINT) AS violations FROM orphans"

ISSUE_COUNTS_SQL = f"""
ic AS (
  SELECT c.*, m.*, c.clients - c.identities AS duplicate_clients FROM
    (SELECT count(*) AS clients, count(DISTINCT {_AKEY}) AS identities,
            count(*) FILTER (WHERE email IS NULL) AS missing_emails,
            count(*) FILTER (WHERE referral_source IS NULL) AS missing_referral FROM claimants) c,
    (SELECT count(*) AS cases, count(*) FILTER (WHERE settlement_amount < 0) AS negative_settlements,
            count(*) FILTER (WHERE days_in_stage < 0) AS negative_days_in_stage,
            count(*) FILTER (WHERE date_closed < date_opened) AS close_before_open,
            count(*) FILTER (WHERE case_status = 'Settled' AND settlement_amount IS NULL) AS settled_without_amount
     FROM matters) m
)"""

QUALITY_SCORECARD_SQL = f"""WITH {ISSUE_COUNTS_SQL}, {_ORPHANS_SQL}
SELECT duplicate_clients, negative_settlements, negative_days_in_stage AS negative_days, missing_emails,
       (SELECT CAST(violations AS BIGINT) FROM orphans WHERE check_name = 'cases_orphan_client') AS orphan_cases
FROM ic"""

INTEGRITY_SCORECARD_SQL = f"""WITH {ISSUE_COUNTS_SQL}
SELECT {sql_ratio('missing_emails', 'clients', 2, 100)} AS pct_clients_missing_email,
       {sql_ratio('missing_referral', 'clients', 2, 100)} AS pct_clients_missing_referral,
       negative_settlements, negative_days_in_stage, settled_without_amount
FROM ic"""

_ISSUE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{issue}' AS issue, '{sev}' AS severity, CAST({issue} AS BIGINT) AS n, clients + cases AS r FROM ic"
    for issue, sev in ISSUES)

ISSUE_SUMMARY_SQL = f"""WITH {ISSUE_COUNTS_SQL}, rows_ AS ({_ISSUE_ROWS_SQL})
SELECT issue, severity, n, {sql_ratio('r - sum(n) OVER ()', 'r', 1, 100)} AS quality_score FROM rows_"""

NULL_RATE_ALERTS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, {sql_ratio(f'count(*) FILTER (WHERE {c} IS NULL)', 'count(*)', 2, 100)} AS null_pct,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE {c} IS NULL) * 100 > 5 * count(*) END AS over_threshold
FROM matters""" for c in MATTERS_REQUIRED_COLUMNS)

RECONCILE_CASE_ROLLUPS_SQL = """
WITH d AS (SELECT case_id, count(*) FILTER (WHERE status IN ('Missing', 'Pending')) AS n FROM case_documents GROUP BY 1),
a AS (SELECT case_id, max(activity_date) AS latest FROM activities GROUP BY 1),
j AS (SELECT m.case_id, CAST(m.missing_documents AS BIGINT) AS sd, CAST(coalesce(d.n, 0) AS BIGINT) AS dd,
             CAST(m.last_activity_date - DATE '1970-01-01' AS BIGINT) AS sa,
             CAST(a.latest - DATE '1970-01-01' AS BIGINT) AS da
      FROM matters m LEFT JOIN d ON d.case_id = m.case_id LEFT JOIN a ON a.case_id = m.case_id)
SELECT case_id, 'missing_documents' AS check_name, sd AS stored, dd AS derived FROM j WHERE sd IS NULL OR sd <> dd
UNION ALL
SELECT case_id, 'last_activity_date', sa, da FROM j
WHERE (sa IS NULL) <> (da IS NULL) OR abs(sa - da) > 7"""

RECONCILE_SETTLEMENTS_SQL = """
WITH s AS (SELECT case_id, sum(settlement_amount) AS gross,
                  sum(settlement_amount - attorney_fee - coalesce(lien_amount, 0) - case_costs - net_to_client) AS nd
           FROM settlements GROUP BY case_id),
p AS (SELECT coalesce(s.case_id, m.case_id) AS case_id, s.case_id IS NOT NULL AS paid, s.gross, s.nd,
             m.settlement_amount AS amount, m.case_status
      FROM s FULL OUTER JOIN matters m ON m.case_id = s.case_id)
SELECT case_id, 'gross_matches_case' AS check_name, CAST(gross - amount AS DECIMAL(16,2)) AS difference FROM p
WHERE (paid OR case_status = 'Settled') AND (gross - amount IS NULL OR gross - amount <> 0)
UNION ALL
SELECT case_id, 'net_matches_parts', CAST(nd AS DECIMAL(16,2)) FROM p WHERE paid AND nd <> 0"""

DUPLICATE_CLIENT_RATE_SQL = f"""WITH {CLEAN_TABLES_SQL},
r AS (SELECT date_trunc('month', c.intake_date)::DATE AS intake_month, c.client_id <> x.surviving_client_id AS dup
      FROM claimants c JOIN crosswalk x ON x.client_id = c.client_id)
SELECT intake_month, count(*) AS "rows", count(*) FILTER (WHERE dup) AS duplicates,
       {sql_ratio('count(*) FILTER (WHERE dup)', 'count(*)', 2, 100)} AS pct
FROM r GROUP BY ROLLUP (intake_month)"""

_PK = [(t, s.fieldNames()[0]) for t, s in TABLES.items()]

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(f"SELECT '{t}' AS tbl, count(*) AS row_count FROM {t}" for t in TABLES)

VALIDATE_CONSTRAINTS_SQL = " UNION ALL ".join(
    [f"""SELECT '{t}' AS table_name, '{k}' AS column_name, 'primary_key' AS rule,
         CAST(count(*) - count(DISTINCT {k}) + count(*) FILTER (WHERE {k} IS NULL) AS BIGINT) AS violations FROM {t}"""
     for t, k in _PK]
    + [f"SELECT '{t}', '{k}', 'not_null', CAST(count(*) FILTER (WHERE {k} IS NULL) AS BIGINT) FROM {t}" for t, k in _PK]
    + [f"SELECT '{t}', '{c}', 'not_null', CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) FROM {t}" for t, c in NOT_NULL]
    + [f"""SELECT '{ch}', '{c}', 'foreign_key', CAST(count(*) AS BIGINT) FROM {ch} x
         WHERE x.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{k} = x.{c})"""
       for ch, c, p, k in FOREIGN_KEYS]
)
