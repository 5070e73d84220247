"""Bad rows of the raw extract, set aside with their reasons instead of being repaired."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matterlens.operators.quality import FOREIGN_KEYS, NOT_NULL

# Tables in which a row may be repeated; its copies are one row.
REPEATED = ("activities", "call_logs")

# What must not be true of a matter.
MATTER_RULES = (
    ("negative_settlement_amount", "settlement_amount < 0"),
    ("negative_days_in_stage", "days_in_stage < 0"),
    ("closed_before_opened", "date_closed < date_opened"),
)


def with_reasons(tables: dict[str, DataFrame], table: str, keep: Callable[[DataFrame, str], DataFrame] = lambda df, _: df) -> DataFrame:
    """The rows of a table, copies once, with ``reasons array<string>``: the rules that each breaks.

    Only keys without a parent are joined to the rows, so a key held by very
    many rows costs nothing if its parent exists.  Parents are looked up in the
    raw tables.  ``keep`` may store the keys without a parent, named by its second
    argument: Spark then knows how few they are and does not move the rows to join them.
    """
    rows = tables[table].distinct() if table in REPEATED else tables[table]
    columns = rows.columns
    reasons = [F.when(F.col(c).isNull(), f"not_null:{c}") for c in (columns[0], *(c for t, c in NOT_NULL if t == table))]
    for child, column, parent, key in FOREIGN_KEYS:
        if child == table:
            parents = tables[parent].select(F.col(key).alias(f"_no_{column}"))
            keys = tables[table].select(F.col(column).alias(f"_no_{column}")).where(F.col(f"_no_{column}").isNotNull()).distinct()
            missing = keep(keys.join(parents, f"_no_{column}", "left_anti"), column)
            rows = rows.join(missing, F.col(column) == F.col(f"_no_{column}"), "left")
            reasons.append(F.when(F.col(f"_no_{column}").isNotNull(), f"foreign_key:{column}"))
    if table == "matters":
        reasons += [F.when(F.expr(rule), name) for name, rule in MATTER_RULES]
    return rows.select(*columns, F.array_compact(F.array(*reasons)).alias("reasons"))


def _quarantine_sql() -> str:
    found = []
    names = {"claimants": "client_id", "matters": "case_id", "activities": "activity_id", "case_documents": "document_id", "medical_records": "record_id",
             "settlements": "settlement_id", "call_logs": "call_id", "attorneys": "attorney_id", "case_managers": "case_manager_id"}
    for table, column in (*names.items(), *NOT_NULL):
        found.append((table, f"not_null:{column}", f"{column} IS NULL"))
    for table, column, parent, key in FOREIGN_KEYS:
        found.append((table, f"foreign_key:{column}", f"{column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = t.{column})"))
    found += [("matters", name, rule) for name, rule in MATTER_RULES]
    return " UNION ALL ".join(
        f"SELECT DISTINCT '{table}' AS table_name, {names[table]} AS row_id, '{reason}' AS reason FROM {table} t WHERE {rule}" for table, reason, rule in found)


QUARANTINE_EXTRACT_SQL = _quarantine_sql()
