"""Reports on small made-up tables whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from matterlens.operators import dashboard, kpis, pipeline, profiling, quality
from matterlens.schema import TABLES


def table(spark, name: str, rows: list[dict]):
    """A raw table from rows that name only the columns that matter; all others are NULL."""
    schema = TABLES[name]
    return spark.createDataFrame([tuple(row.get(c) for c in schema.fieldNames()) for row in rows], schema)


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_funnel_counts_matters_at_or_beyond_each_stage(spark):
    stages = ["Intake", "Intake", "Records Requested", "Resolved", None, "Pre-Litigation"]
    got = rows(kpis.workup_funnel(table(spark, "matters", [{"current_stage": s} for s in stages])))
    assert got == [
        ("Intake", 4, 100.0, None, None),
        ("Retainer Signed", 2, 50.0, 4, 50.0),
        ("Records Requested", 2, 50.0, 2, 100.0),
        ("Records Received", 1, 25.0, 2, 50.0),
        ("Workup Complete", 1, 25.0, 1, 100.0),
        ("Demand Sent", 1, 25.0, 1, 100.0),
        ("Negotiation", 1, 25.0, 1, 100.0),
        ("Resolved", 1, 25.0, 1, 100.0),
    ]


def test_funnel_can_keep_stages_nobody_reached(spark):
    one = table(spark, "matters", [{"current_stage": "Retainer Signed"}])
    assert [r[2] for r in rows(kpis.funnel_counts(one))] == [1, 1]
    assert [r[2] for r in rows(kpis.funnel_counts(one, keep_empty=True))] == [1, 1, 0, 0, 0, 0, 0, 0]


def test_completion_by_type_averages_the_type_rates(spark):
    done = [("Dog Bite", 1), ("Dog Bite", 0), ("Dog Bite", None), (None, 1), ("Premises", 0)]
    got = rows(kpis.completion_by_type(table(spark, "matters", [{"case_type": t, "workup_completed": d} for t, d in done])))
    assert got == [(None, 1, 1, 100.0, 44.4), ("Dog Bite", 3, 1, 33.3, 44.4), ("Premises", 1, 0, 0.0, 44.4)]


def test_settlement_rate_means_positive_amounts_of_resolved_matters(spark):
    book = [("Settled", 100), ("Settled", None), ("Settled", 201), ("Closed-Lost", 50), ("Dropped", 0), ("In Workup", 900)]
    matters = table(spark, "matters", [{"case_status": s, "settlement_amount": None if a is None else Decimal(a)} for s, a in book])
    assert rows(kpis.settlement_rate(matters)) == [(5, 3, 60.0, Decimal(117), Decimal(351))]
    assert rows(kpis.settlement_rate(matters.limit(0))) == [(0, 0, None, None, None)]


def test_sla_is_met_on_the_last_day_of_the_target(spark):
    targets = {"Intake": 3, "Retainer Signed": 5, "Records Requested": 30, "Records Received": 21,
               "Workup Complete": 14, "Demand Sent": 21, "Negotiation": 45}
    book = [{"current_stage": s, "days_in_stage": d + late} for s, d in targets.items() for late in (0, 1)]
    book.append({"current_stage": "Intake", "days_in_stage": 1, "date_closed": dt.date(2025, 6, 1)})
    assert rows(kpis.sla_compliance(table(spark, "matters", book))) == [(s, d, 2, 1, 50.0) for s, d in targets.items()]


def test_inactive_cases_at_the_bounds_of_the_buckets(spark):
    last = {"a": dt.date(2025, 5, 31), "b": dt.date(2025, 5, 30), "c": dt.date(2025, 5, 1), "d": dt.date(2025, 4, 30),
            "e": dt.date(2025, 4, 1), "f": dt.date(2025, 3, 31), "g": dt.date(2025, 3, 31), "h": None}
    book = [{"case_id": c, "last_activity_date": d, "assigned_case_manager": "CM-1"} for c, d in last.items()]
    book.append({"case_id": "x", "last_activity_date": dt.date(2024, 1, 1), "assigned_case_manager": "nobody"})
    book.append({"case_id": "y", "last_activity_date": dt.date(2024, 1, 1), "date_closed": dt.date(2024, 2, 1), "assigned_case_manager": "CM-1"})
    managers = table(spark, "case_managers", [{"case_manager_id": "CM-1", "manager_name": "Ash"}])
    got = kpis.inactive_cases(table(spark, "matters", book), managers)
    assert rows(got.select("case_id", "days_inactive", "inactivity_bucket", "staleness_rank_in_cm")) == [
        ("f", 91, "90+ days", 1), ("g", 91, "90+ days", 2), ("e", 90, "61-90 days", 3), ("d", 61, "61-90 days", 4),
        ("c", 60, "31-60 days", 5), ("b", 31, "31-60 days", 6),
    ]
    later = kpis.inactive_cases(table(spark, "matters", book), managers, as_of=dt.date(2025, 7, 1), stalled_days=60)
    assert {r["case_id"] for r in later.collect()} == {"c", "d", "e", "f", "g"}


def test_backlog_against_missing_and_zero_capacity(spark):
    managers = table(spark, "case_managers", [{"case_manager_id": m, "manager_name": "Ash", "monthly_capacity": c}
                                             for m, c in (("CM-1", 2), ("CM-2", 0), ("CM-3", None))])
    held = [("CM-1", "Records Requested"), ("CM-1", "Records Received"), ("CM-1", "Intake"), ("CM-2", "Intake"), (None, "Intake")]
    matters = table(spark, "matters", [{"assigned_case_manager": m, "current_stage": s} for m, s in held])
    assert rows(kpis.manager_backlog(managers, matters)) == [
        ("CM-1", "Ash", 2, 3, 2, 1.5), ("CM-2", "Ash", 0, 1, 0, None), ("CM-3", "Ash", None, 0, 0, None)]


def test_cycle_time_and_its_histogram(spark):
    opened = dt.date(2025, 1, 1)
    closed = [{"case_type": "Dog Bite", "date_opened": opened, "date_closed": opened + dt.timedelta(d)} for d in (10, 15, 30, 90)]
    still = {"case_type": "Dog Bite", "date_opened": dt.date(2025, 6, 20)}
    matters = table(spark, "matters", [*closed, still])
    assert rows(kpis.cycle_time(matters)) == [("Dog Bite", 4, 36.3, 22.5, 10.0)]
    # The 99th percentile is 88.2 days, so 90 is trimmed; 40 bins of half a day cover 10 to 30.
    got = rows(profiling.cycle_time_histogram(matters))
    assert [(b, n) for b, _, _, n, _ in got if n] == [(0, 1), (10, 1), (39, 1)]
    assert (got[0][1], got[0][2], got[39][2], got[0][4]) == (10.0, 10.5, 30.0, 15.0)
    assert rows(profiling.cycle_time_histogram(matters.limit(0))) == [(b, None, None, 0, None) for b in range(40)]


def test_constraints_count_each_kind_of_violation(spark):
    tables = {name: table(spark, name, []) for name in TABLES}
    clean = {tuple(r[:3]): r[3] for r in rows(quality.validate_constraints(tables))}
    assert len(clean) == 35 and set(clean.values()) == {0}
    tables |= {
        "claimants": table(spark, "claimants", [{"client_id": c} for c in ("CL-1", "CL-1", None)]),
        "matters": table(spark, "matters", [{"case_id": "A", "client_id": "CL-1", "attorney_id": "ATT-1"}, {"case_id": "B", "client_id": "cl-1"}]),
        "call_logs": table(spark, "call_logs", [{"call_id": str(k), "case_id": c} for k, c in enumerate(["A", "C", "C", "A ", None])]),
    }
    found = {tuple(r[:3]): r[3] for r in rows(quality.validate_constraints(tables)) if r[3]}
    assert found == {
        ("claimants", "client_id", "primary_key"): 3,
        ("claimants", "client_id", "not_null"): 1,
        ("claimants", "intake_date", "not_null"): 3,
        ("matters", "client_id", "foreign_key"): 1,
        ("matters", "attorney_id", "foreign_key"): 1,
        ("call_logs", "case_id", "foreign_key"): 3,
    }


def test_reconciliation_allows_seven_days(spark):
    day = dt.date(1970, 1, 11)
    matters = table(spark, "matters", [{"case_id": c, "missing_documents": m, "last_activity_date": day}
                                       for c, m in (("A", 1), ("B", 0), ("C", None))])
    documents = table(spark, "case_documents", [{"case_id": "A", "status": s} for s in ("Missing", "Pending", "Received", "missing")])
    activities = table(spark, "activities", [{"case_id": c, "activity_date": day + dt.timedelta(d)} for c, d in (("A", 7), ("A", -9), ("B", 8))])
    assert sorted(rows(quality.reconcile_case_rollups(matters, documents, activities)), key=str) == [
        ("A", "missing_documents", 1, 2), ("B", "last_activity_date", 10, 18),
        ("C", "last_activity_date", 10, None), ("C", "missing_documents", None, 0)]


def test_namesakes_are_not_duplicates(spark):
    people = [("CL-1", "Jo", "Roe", dt.date(1990, 1, 1)), ("CL-2", " JO", "roe ", dt.date(1990, 1, 1)),
              ("CL-3", "Jo", "Roe", dt.date(1991, 1, 1)), ("CL-4", "Jo", "Roe", None), ("CL-5", "Al", "Poe", None)]
    names = ("client_id", "first_name", "last_name", "date_of_birth")
    got = rows(quality.duplicate_clients(table(spark, "claimants", [dict(zip(names, p)) for p in people])))
    assert sorted(got, key=str) == [("jo|roe|1990-01-01", 2, "CL-1", "CL-1, CL-2"), (None, 2, "CL-4", "CL-4, CL-5")]


@pytest.mark.parametrize("wanted", ["Dog Bite", ["Dog Bite"]])
def test_slicers_take_one_value_or_several(spark, wanted):
    matters = table(spark, "matters", [{"case_id": "A", "case_type": "Dog Bite"}, {"case_id": "B", "case_type": "Premises"}])
    assert [r["case_id"] for r in pipeline.slice_cases(matters, case_type=wanted).collect()] == ["A"]


def test_activities_without_a_matter_or_a_manager_still_count(spark):
    day = dt.date(2025, 1, 31)
    done = [("C1", "M1", day, 30), ("C1", "M1", dt.date(2025, 2, 1), None), (None, "M1", None, 60), ("C9", None, day, 5), ("C9", "M9", day, 5)]
    activities = table(spark, "activities", [
        {"case_id": case, "case_manager_id": manager, "activity_date": on, "duration_minutes": minutes} for case, manager, on, minutes in done])
    managers = table(spark, "case_managers", [{"case_manager_id": "M1", "manager_name": "Ada", "team": "A"}])
    matters = table(spark, "matters", [{"case_id": "C1", "assigned_case_manager": None}])
    orphans = dict(rows(quality.orphan_check(table(spark, "claimants", []), matters, activities, table(spark, "settlements", []))))
    assert orphans == {"cases_orphan_client": 1, "activities_orphan_case": 3, "settlements_orphan_case": 0}
    assert rows(kpis.manager_productivity(managers, matters, activities)) == [("M1", "Ada", "A", None, None, None, 3, 1.5, 1)]
    assert [r[1:3] for r in rows(dashboard.team_activity_trend(activities, managers))] == [(None, 1), (dt.date(2025, 1, 1), 1), (dt.date(2025, 2, 1), 1)]
