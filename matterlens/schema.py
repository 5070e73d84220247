"""Fixed schemas of the nine raw extract tables and of the cleaned matters.

Schemas are never inferred: a load binds columns by name against these types
and fails on any mismatch.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _I, _H = T.StringType(), T.DateType(), T.IntegerType(), T.ShortType()
_M = T.DecimalType(14, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CLAIMANTS = _struct(
    ("client_id", _S), ("first_name", _S), ("last_name", _S), ("date_of_birth", _D), ("gender", _S),
    ("state", _S), ("phone", _S), ("email", _S), ("intake_date", _D), ("referral_source", _S),
    ("marketing_channel", _S),
)
MATTERS = _struct(
    ("case_id", _S), ("client_id", _S), ("case_type", _S), ("state", _S), ("intake_date", _D),
    ("date_opened", _D), ("date_closed", _D), ("case_status", _S), ("current_stage", _S),
    ("assigned_case_manager", _S), ("attorney_id", _S), ("days_in_stage", _I),
    ("medical_records_received", _H), ("missing_documents", _H), ("communication_count", _I),
    ("workup_completed", _H), ("case_outcome", _S), ("settlement_amount", _M),
    ("workup_completed_date", _D), ("last_activity_date", _D),
)
ACTIVITIES = _struct(
    ("activity_id", _S), ("case_id", _S), ("case_manager_id", _S), ("activity_type", _S),
    ("activity_date", _D), ("duration_minutes", _I),
)
CASE_DOCUMENTS = _struct(
    ("document_id", _S), ("case_id", _S), ("document_type", _S), ("status", _S),
    ("requested_date", _D), ("received_date", _D),
)
MEDICAL_RECORDS = _struct(
    ("record_id", _S), ("case_id", _S), ("provider_name", _S), ("requested_date", _D),
    ("received_date", _D), ("status", _S), ("num_pages", _I),
)
SETTLEMENTS = _struct(
    ("settlement_id", _S), ("case_id", _S), ("settlement_amount", _M), ("settlement_date", _D),
    ("attorney_fee", _M), ("lien_amount", _M), ("case_costs", _M), ("net_to_client", _M),
)
CALL_LOGS = _struct(
    ("call_id", _S), ("case_id", _S), ("client_id", _S), ("case_manager_id", _S), ("call_date", _D),
    ("direction", _S), ("duration_seconds", _I), ("outcome", _S),
)
ATTORNEYS = _struct(
    ("attorney_id", _S), ("attorney_name", _S), ("bar_state", _S), ("specialty", _S),
    ("years_experience", _I), ("hire_date", _D),
)
CASE_MANAGERS = _struct(
    ("case_manager_id", _S), ("manager_name", _S), ("team", _S), ("hire_date", _D),
    ("monthly_capacity", _I),
)

# Table name -> schema, parents before children (the order a load runs in).
TABLES: dict[str, T.StructType] = {
    "claimants": CLAIMANTS,
    "attorneys": ATTORNEYS,
    "case_managers": CASE_MANAGERS,
    "matters": MATTERS,
    "activities": ACTIVITIES,
    "case_documents": CASE_DOCUMENTS,
    "medical_records": MEDICAL_RECORDS,
    "settlements": SETTLEMENTS,
    "call_logs": CALL_LOGS,
}

# Columns that cleaning adds to matters.
DERIVED_MATTER_COLUMNS = _struct(
    ("is_open", _I), ("days_to_close", _I), ("case_age_days", _I), ("days_inactive", _I),
    ("intake_month", _S),
)
CLEAN_MATTERS = T.StructType(MATTERS.fields + DERIVED_MATTER_COLUMNS.fields)
