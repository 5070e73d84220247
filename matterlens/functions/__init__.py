"""Column expressions shared by the reports (exact rounding, keys, stages)."""

from matterlens.functions.rounding import money_mean_cents, money_units, ratio, rounded_quotient
from matterlens.functions.keys import audit_identity_key, identity_key, stage_number

__all__ = [
    "ratio",
    "rounded_quotient",
    "money_units",
    "money_mean_cents",
    "identity_key",
    "audit_identity_key",
    "stage_number",
]
