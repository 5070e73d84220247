"""Outreach reports on small tables built here, with the awkward rows spelled out and the answers worked by hand."""

from __future__ import annotations

import datetime as dt

from matterlens.operators import outreach
from matterlens.schema import CALL_LOGS, CASE_MANAGERS, MEDICAL_RECORDS

D = dt.date


def _managers(spark):
    # Staff names, ids and provider names in this file are made up for the test.
    return spark.createDataFrame([
        ("CM-1", "Ana Reyes", "Intake", D(2020, 1, 1), 40),
        ("CM-2", "Bo Chen", "Workup Team A", D(2021, 1, 1), 30),
    ], CASE_MANAGERS)


def test_call_activity_counts_copies_once_and_keeps_unknown_and_missing_managers(spark):
    calls = spark.createDataFrame([
        ("C1", "K1", "L1", "CM-1", D(2025, 1, 3), "Outbound", 300, "Connected"),
        ("C1", "K1", "L1", "CM-1", D(2025, 1, 3), "Outbound", 300, "Connected"),   # exact copy
        ("C2", "K1", "L1", "CM-1", D(2025, 1, 20), "Inbound", 15, "No Answer"),
        ("C3", "K2", "L2", "CM-1", D(2025, 1, 31), "Inbound", 95, "Connected"),
        ("C4", "K2", "L2", "CM-1", D(2025, 2, 1), "Outbound", 400, "Voicemail"),
        ("C5", "K3", None, None, D(2025, 1, 5), "Inbound", 60, "Connected"),
        ("C6", "K3", None, "CM-0099", D(2025, 1, 6), None, None, "Connected"),
        ("C7", None, None, "CM-2", None, "Outbound", 10, "No Answer"),
    ], CALL_LOGS)
    got = {(r["case_manager_id"], r["call_month"]): r.asDict()
           for r in outreach.call_activity_summary(calls, _managers(spark)).collect()}
    assert set(got) == {("CM-1", D(2025, 1, 1)), ("CM-1", D(2025, 2, 1)), (None, D(2025, 1, 1)),
                        ("CM-0099", D(2025, 1, 1)), ("CM-2", None)}
    jan = got[("CM-1", D(2025, 1, 1))]
    assert (jan["manager_name"], jan["team"]) == ("Ana Reyes", "Intake")
    assert (jan["calls"], jan["inbound"], jan["outbound"], jan["connected"]) == (3, 2, 1, 2)
    assert jan["connect_rate_pct"] == 66.7
    assert jan["talk_minutes"] == 6.6          # (300 + 95) / 60 = 6.583…
    feb = got[("CM-1", D(2025, 2, 1))]
    assert (feb["connected"], feb["connect_rate_pct"], feb["talk_minutes"]) == (0, 0.0, 0.0)
    assert got[(None, D(2025, 1, 1))]["manager_name"] is None
    unknown = got[("CM-0099", D(2025, 1, 1))]
    assert (unknown["manager_name"], unknown["inbound"], unknown["outbound"], unknown["talk_minutes"]) == (None, 0, 0, 0.0)
    assert got[("CM-2", None)]["calls"] == 1


def test_provider_turnaround_merges_spellings_and_takes_exact_medians(spark):
    def rec(i, name, req, got_days):
        received = None if got_days is None else req + dt.timedelta(days=got_days)
        return (f"MR-{i}", "K1", name, req, received, "Received", 3)

    jan, feb, apr = D(2025, 1, 10), D(2025, 2, 10), D(2025, 4, 10)
    rows = [
        rec(1, "Northgate Imaging", jan, 10),
        rec(2, " northgate  imaging ", jan, 20),      # same provider, other case and spacing
        rec(3, "Northgate\tImaging", jan, 30),        # tab inside the name
        rec(4, "Northgate Imaging", jan, 90),
        rec(5, "Northgate Imaging", feb, 5),
        rec(6, "Northgate Imaging", feb, 7),
        rec(7, "Northgate Imaging", feb, 100),
        rec(8, "Northgate Imaging", apr, None),       # not received: left out
        rec(9, "Pinecrest", apr, 12),
        rec(10, None, apr, 4),
        rec(11, None, apr, 6),
    ]
    got = {(r["provider_name"], r["request_month"]): r.asDict()
           for r in outreach.provider_turnaround_trend(spark.createDataFrame(rows, MEDICAL_RECORDS)).collect()}
    assert set(got) == {("Northgate Imaging", D(2025, 1, 1)), ("Northgate Imaging", D(2025, 2, 1)),
                        ("Pinecrest", D(2025, 4, 1)), (None, D(2025, 4, 1))}
    a = got[("Northgate Imaging", D(2025, 1, 1))]
    assert (a["received"], a["avg_response_days"], a["median_response_days"], a["median_change_days"]) == (4, 37.5, 25.0, None)
    b = got[("Northgate Imaging", D(2025, 2, 1))]
    assert (b["received"], b["avg_response_days"], b["median_response_days"], b["median_change_days"]) == (3, 37.3, 7.0, -18.0)
    assert got[(None, D(2025, 4, 1))]["median_response_days"] == 5.0
