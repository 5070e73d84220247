"""Exact half-away-from-zero rounding of integer ratios.

Reports publish percentages and means rounded to a few decimals.  Rounding a
binary double is not reproducible across engines (1.005 may be stored as
1.00499...), so every rounded figure is computed from its exact integer
numerator and denominator:

    round(k * p / q) = sign(p) * sign(q) * ((2 * k * |p| + |q|) div (2 * |q|))

evaluated in decimal(38,0) arithmetic, then divided by 10^digits.  A zero or
NULL denominator gives NULL.  The ``sql_*`` twins emit the same arithmetic as
SQL text so that reference SQL for a report can state it identically.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _col(c: Column | str | int) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(c)


def rounded_quotient(num: Column | str, den: Column | str | int, factor: int = 1) -> Column:
    """round_half_away(factor * num / den) as a bigint; NULL when den is 0 or NULL."""
    n = _col(num).cast(_WIDE)
    d = _col(den).cast(_WIDE)
    q = F.call_function("div", F.abs(n) * F.lit(2 * factor) + F.abs(d), F.abs(d) * F.lit(2))
    negative = (n < 0) != (d < 0)
    return F.when(d != 0, F.when(negative & (n != 0), -q).otherwise(q))


def ratio(num: Column | str, den: Column | str | int, digits: int, scale: int = 1) -> Column:
    """scale * num / den rounded half away from zero to ``digits`` decimals, as a double."""
    return rounded_quotient(num, den, scale * 10**digits) / F.lit(10**digits)


def money_units(total_cents: Column | str, den: Column | str | int = 1, digits: int = 0, precision: int = 20) -> Column:
    """A cents total divided by ``den`` and rounded to ``digits`` decimals of currency, as a decimal."""
    q = rounded_quotient(total_cents, _col(den).cast(_WIDE) * F.lit(100 // 10**digits))
    out = q.cast(f"decimal({precision},0)")
    if digits:
        out = out * F.lit(Decimal(1).scaleb(-digits))
    return out.cast(f"decimal({precision},{digits})")


def money_mean_cents(total_cents: Column | str, count: Column | str, precision: int = 20) -> Column:
    """Mean of an amount given its cents total and count, rounded to cents."""
    return money_units(total_cents, count, digits=2, precision=precision)


def cents(amount: Column | str) -> Column:
    """A decimal(14,2) amount as an exact number of cents."""
    return (_col(amount) * F.lit(100)).cast("bigint")


# ---------------------------------------------------------------- SQL twins

def sql_rounded_quotient(num: str, den: str, factor: int = 1) -> str:
    n, d = f"CAST(({num}) AS HUGEINT)", f"CAST(({den}) AS HUGEINT)"
    q = f"((abs({n}) * {2 * factor} + abs({d})) // nullif(abs({d}) * 2, 0))"
    return f"(CASE WHEN ({n} < 0) <> ({d} < 0) AND {n} <> 0 THEN -{q} ELSE {q} END)"


def sql_ratio(num: str, den: str, digits: int, scale: int = 1) -> str:
    return f"({sql_rounded_quotient(num, den, scale * 10**digits)} / {10**digits}::DOUBLE)"


def sql_money_units(total_cents: str, den: str = "1", digits: int = 0, precision: int = 20) -> str:
    q = sql_rounded_quotient(total_cents, f"({den}) * {100 // 10**digits}")
    out = f"CAST({q} AS DECIMAL({precision},0))"
    if digits:
        out = f"({out} * {Decimal(1).scaleb(-digits)})"
    return f"CAST({out} AS DECIMAL({precision},{digits}))"


def sql_cents(amount: str) -> str:
    return f"CAST(({amount}) * 100 AS BIGINT)"
