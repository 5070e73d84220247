"""Identity keys of client records and stage numbers of matters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matterlens.config import STAGES

# Leading or trailing white space: spaces, tabs, newlines, carriage returns, form feeds, vertical tabs.
OUTER_WHITESPACE = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, OUTER_WHITESPACE, "")


def identity_key(first: str = "first_name", last: str = "last_name", born: str = "date_of_birth") -> Column:
    """Cleaning key of a person: stripped, lower-cased names and ISO birth date joined by '|'.

    Any NULL part makes the key NULL.  Composed and decomposed Unicode spellings stay distinct.
    """
    return F.concat(
        F.lower(_strip(F.col(first))), F.lit("|"), F.lower(_strip(F.col(last))), F.lit("|"),
        F.col(born).cast("string"),
    )


def audit_identity_key(first: str = "first_name", last: str = "last_name", born: str = "date_of_birth") -> Column:
    """Audit key of a person: names trimmed of spaces only, lower-cased, with the ISO birth date."""
    return F.concat(
        F.lower(F.trim(F.col(first))), F.lit("|"), F.lower(F.trim(F.col(last))), F.lit("|"),
        F.col(born).cast("string"),
    )


def stage_number(stage: Column | str = "current_stage", stages: tuple[str, ...] = STAGES) -> Column:
    """1-based position of an exactly matching stage name; NULL for NULL or unknown stages."""
    c = F.col(stage) if isinstance(stage, str) else stage
    expr = None
    for i, name in enumerate(stages, start=1):
        expr = F.when(c == name, F.lit(i)) if expr is None else expr.when(c == name, F.lit(i))
    return expr


# SQL twins for reference SQL.
SQL_OUTER_WHITESPACE = OUTER_WHITESPACE


def sql_identity_key(first: str = "first_name", last: str = "last_name", born: str = "date_of_birth") -> str:
    def strip(c: str) -> str:
        return f"lower(regexp_replace({c}, '{SQL_OUTER_WHITESPACE}', '', 'g'))"

    return f"({strip(first)} || '|' || {strip(last)} || '|' || CAST({born} AS VARCHAR))"


def sql_audit_identity_key(first: str = "first_name", last: str = "last_name", born: str = "date_of_birth") -> str:
    return f"(lower(trim({first})) || '|' || lower(trim({last})) || '|' || CAST({born} AS VARCHAR))"


def sql_stage_number(stage: str = "current_stage", stages: tuple[str, ...] = STAGES) -> str:
    whens = " ".join(f"WHEN {stage} = '{s}' THEN {i}" for i, s in enumerate(stages, start=1))
    return f"(CASE {whens} END)"


def sql_stage_values(stages: tuple[str, ...] = STAGES) -> str:
    return ", ".join(f"('{s}', {i})" for i, s in enumerate(stages, start=1))
