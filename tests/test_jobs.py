"""Storing jobs: typed load (Parquet and CSV), cleaning, the audit history and the report refresh."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os
import shutil

import pytest

from matterlens.operators import cleaning
from matterlens.plans import refresh, reports
from matterlens.schema import TABLES
from matterlens.sources.extract import ExtractSchemaError, read_table, write_table
from tests.conftest import ODD, SMALL, assert_same_rows, duck_rows, plan_of


@pytest.mark.parametrize("source", [SMALL, ODD], ids=["small", "odd"])
def test_load_counts_every_row(spark, scratch, source):
    got = refresh.load_extract(spark, source, out_dir=scratch)
    names, expected = duck_rows(refresh.LOAD_EXTRACT_SQL, source)
    assert_same_rows(got, names, expected)
    for table in TABLES:
        assert spark.read.parquet(f"{scratch}/{table}").schema == read_table(spark, source, table).schema


def _csv_copy(spark, source: str, target: str) -> None:
    for table in TABLES:
        write_table(read_table(spark, source, table).coalesce(1), f"{target}/{table}.csv", fmt="csv")


def test_csv_round_trip_binds_by_header(spark, scratch):
    _csv_copy(spark, ODD, scratch)
    # Reorder the columns of one table's file: binding is by header name, not position.
    cm = read_table(spark, ODD, "case_managers")
    write_table(cm.select(*reversed(cm.columns)).coalesce(1), f"{scratch}/case_managers.csv", fmt="csv")
    for table in TABLES:
        a = sorted(map(tuple, read_table(spark, scratch, table, "csv").collect()), key=repr)
        b = sorted(map(tuple, read_table(spark, ODD, table).collect()), key=repr)
        assert a == b, table


def test_csv_rejects_bad_columns_and_values(spark, scratch):
    _csv_copy(spark, SMALL, scratch)
    att = read_table(spark, SMALL, "attorneys")
    bad_cols = os.path.join(scratch, "missing")
    os.makedirs(bad_cols)
    att.drop("bar_state").coalesce(1).write.option("header", True).csv(f"{bad_cols}/attorneys.csv")
    with pytest.raises(ExtractSchemaError, match="attorneys"):
        read_table(spark, bad_cols, "attorneys", "csv")
    bad_vals = os.path.join(scratch, "values")
    os.makedirs(bad_vals)
    # A made-up row whose hire date does not parse.
    with open(f"{bad_vals}/attorneys.csv", "w") as fh:
        fh.write("attorney_id,attorney_name,bar_state,specialty,years_experience,hire_date\n")
        fh.write('ATT-900,"Doe, Jane",CA,Premises,4,not-a-date\n')
    with pytest.raises(Exception):
        read_table(spark, bad_vals, "attorneys", "csv").collect()


def test_clean_extract_stores_tables_and_is_idempotent(spark, scratch):
    stored = refresh.clean_extract(spark, ODD, out_dir=scratch)
    names, expected = duck_rows(reports.REFERENCE_SQL["clean_matters"], ODD)
    assert_same_rows(stored, names, expected)
    clients = spark.read.parquet(f"{scratch}/clients")
    assert clients.count() == reports.dedup_clients(spark, ODD).count()
    assert spark.read.parquet(f"{scratch}/cleaning_report").count() > 0
    base = stored.select(*TABLES["matters"].fieldNames())
    again = cleaning.clean_matters(clients.select(*TABLES["claimants"].fieldNames()), base)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, stored.collect()), key=repr)
    rerun = refresh.clean_extract(spark, ODD, out_dir=scratch)
    assert rerun.count() == len(expected)


def test_audit_snapshot_keeps_other_dates(spark, scratch):
    first = refresh.quality_audit_snapshot(spark, SMALL, out_dir=scratch)
    names, expected = duck_rows(refresh.QUALITY_AUDIT_SNAPSHOT_SQL, SMALL)
    assert_same_rows(first, names, expected)
    earlier = dt.date(2025, 5, 31)
    refresh.quality_audit_snapshot(spark, ODD, out_dir=scratch, snapshot_date=earlier)
    refresh.quality_audit_snapshot(spark, SMALL, out_dir=scratch)
    history = spark.read.parquet(scratch)
    assert history.count() == 12
    dates = {r["snapshot_date"] for r in history.select("snapshot_date").distinct().collect()}
    assert dates == {earlier, dt.date(2025, 6, 30)}
    odd_rows = refresh.quality_audit_snapshot(spark, ODD, out_dir=scratch, snapshot_date=earlier).collect()
    assert len(odd_rows) == 6


def test_refresh_stores_and_exposes_every_report(spark, scratch):
    counts = {r["report_name"]: r["row_count"] for r in refresh.refresh_reports(spark, SMALL, out_dir=scratch).collect()}
    assert len(counts) == 64
    for name in ("workup_funnel", "issue_summary", "open_case_worklist"):
        direct = getattr(reports, name)(spark, SMALL)
        view = spark.table(name)
        assert counts[name] == direct.count() == view.count()
        assert sorted(map(tuple, view.collect()), key=repr) == sorted(map(tuple, direct.collect()), key=repr)
    # A stop after the first reports and a rerun leave the same tables.
    shutil.rmtree(os.path.join(scratch, "workup_funnel"))
    rerun = {r["report_name"]: r["row_count"] for r in refresh.refresh_reports(spark, SMALL, out_dir=scratch).collect()}
    assert rerun == counts


def test_refresh_takes_common_steps_once_and_counts_while_writing(spark, scratch, monkeypatch):
    plans = {}

    def write_and_note(df, path, **options):
        plans[os.path.basename(path)] = plan_of(df)
        write_table(df, path, **options)

    monkeypatch.setattr(refresh, "write_table", write_and_note)
    counted = refresh.refresh_reports(spark, ODD, out_dir=scratch)
    for name in ("clients", "cleaning_report", "integrity_scorecard", "issue_summary", "quality_scorecard", "orphan_check",
                 "reconcile_case_rollups", "missing_documents_worklist", "manager_productivity", "manager_scorecard",
                 "team_activity_trend", "funnel_summary", "case_mix", "expected_case_value_total", "capacity_gap", "settlement_trend_line"):
        assert "InMemoryTableScan" in plans[name], name
    assert "FileScan" not in plan_of(counted)
    assert {r["report_name"]: r["row_count"] for r in counted.collect()} == {name: spark.table(name).count() for name in refresh._refreshed_reports()}
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_refresh_of_an_extract_without_rows_counts_none(spark, scratch):
    for name, schema in TABLES.items():
        write_table(spark.createDataFrame([], schema), f"{scratch}/empty/{name}.parquet")
    counts = {r["report_name"]: r["row_count"] for r in refresh.refresh_reports(spark, f"{scratch}/empty", out_dir=f"{scratch}/out").collect()}
    assert counts == {name: spark.table(name).count() for name in refresh._refreshed_reports()}
    assert counts["slice_cases"] == counts["case_mix"] == 0 and counts["issue_summary"] == 6


def test_issue_trend_reads_the_whole_history(spark, scratch):
    earlier = dt.date(2025, 5, 31)
    refresh.quality_audit_snapshot(spark, ODD, out_dir=scratch, snapshot_date=earlier)
    trend = refresh.issue_trend(spark, SMALL, out_dir=scratch).collect()
    assert len(trend) == 12
    by = {(r["snapshot_date"], r["issue"]): r for r in trend}
    for issue, _ in refresh.quality.ISSUES:
        old, new = by[(earlier, issue)], by[(dt.date(2025, 6, 30), issue)]
        assert old["previous_n"] is None and new["previous_n"] == old["n"]
        assert new["change"] == new["n"] - old["n"]


def test_two_extracts_keep_their_own_results(spark):
    first = refresh.clean_extract(spark, SMALL)
    n = first.count()
    refresh.clean_extract(spark, ODD)
    assert first.count() == n


def test_standard_csv_quoting_round_trip(spark, scratch):
    # Invented names with quotes, commas and a backslash.
    names = ['Roe "Jo" Jane', 'Roe "Jo", Jane', "back\\slash", "plain"]
    columns = TABLES["attorneys"].fieldNames()
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/attorneys.csv", "w", newline="") as f:
        out = csv.writer(f)
        out.writerow(columns)
        for k, name in enumerate(names):
            out.writerow([{"attorney_id": f"ATT-{k}", "attorney_name": name}.get(c, "") for c in columns])
    df = read_table(spark, f"{scratch}/in", "attorneys", "csv")
    assert [r.attorney_name for r in df.orderBy("attorney_id").collect()] == names
    write_table(df.coalesce(1), f"{scratch}/out", "csv")
    with open(glob.glob(f"{scratch}/out/part-*")[0], newline="") as f:
        assert sorted(r["attorney_name"] for r in csv.DictReader(f)) == sorted(names)


def test_reports_without_client_id_do_not_read_claimants(spark):
    plan = reports.workup_funnel(spark, SMALL)._jdf.queryExecution().optimizedPlan().toString()
    assert "last_name" not in plan and "date_of_birth" not in plan
