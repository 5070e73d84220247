"""Business configuration shared by every report.

The stage list, service-level targets and status groups below are the firm's
definitions of its pipeline; reports take them as defaults so that a caller can
override them without touching report code.
"""

from __future__ import annotations

import datetime as _dt

# Snapshot date of the extract: every age and idle time is measured from it.
AS_OF = _dt.date(2025, 6, 30)

# Pipeline stages in order; the stage number is the 1-based position.
STAGES = (
    "Intake",
    "Retainer Signed",
    "Records Requested",
    "Records Received",
    "Workup Complete",
    "Demand Sent",
    "Negotiation",
    "Resolved",
)

# Service-level target in days for each working stage (Resolved has none).
SLA_DAYS = (
    ("Intake", 3),
    ("Retainer Signed", 5),
    ("Records Requested", 30),
    ("Records Received", 21),
    ("Workup Complete", 14),
    ("Demand Sent", 21),
    ("Negotiation", 45),
)

# Statuses that end a matter; 'Settled' is the successful one.
RESOLVED_STATUSES = ("Settled", "Closed-Lost", "Dropped")
SETTLED = "Settled"

# Stages in which an open matter waits on medical records.
RECORDS_STAGES = ("Records Requested", "Records Received")

# Stages that make up active workup (for the funnel headline).
ACTIVE_WORKUP_STAGES = ("Retainer Signed", "Records Requested", "Records Received", "Workup Complete")

# An open matter idle for more than this many days is stalled.
STALLED_DAYS = 30

# Required columns of the matters table for the NULL-rate alert.
MATTERS_REQUIRED_COLUMNS = (
    "case_type",
    "state",
    "intake_date",
    "date_opened",
    "current_stage",
    "case_status",
    "assigned_case_manager",
    "last_activity_date",
)
