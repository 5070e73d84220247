"""Jobs around the caseload, against reference SQL, brute force and round trips."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import itertools
import random
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from matterlens.operators import matching, quarantine, survival, workload
from matterlens.operators.stages import load_stages, stage_history
from matterlens.plans import casework, refresh, reports
from matterlens.schema import CLAIMANTS, TABLES
from matterlens.sources.extract import Extract, read_table
from matterlens.streaming import activity
from tests.conftest import ODD, SMALL, assert_same_rows, duck_rows, plan_of

D = dt.date


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_similar_names_are_all_found(spark):
    # Names made up for the test: short ones over three letters, so that many are a few edits apart.
    rng = random.Random(5)
    name = lambda: "".join(rng.choice("abc") for _ in range(rng.randint(0, 6)))
    people = [(f"L{i:03}", name(), name(), rng.choice([D(1980, 1, 1), D(1981, 1, 1), None]), rng.choice(["(555) 010-2030", "15550102030", "0102030", None])) for i in range(150)]
    people += [("L900", " Zoé ", "QUIST", D(1990, 1, 1), None), ("L901", "zoé", "quist", D(1990, 1, 1), None), ("L902", None, "quist", D(1990, 1, 1), None)]
    rows = [(i, a, b, born, None, None, phone, None, None, None, None) for i, a, b, born, phone in people]
    got = {(r[0], r[1]): tuple(r[2:]) for r in matching.client_match_review(spark.createDataFrame(rows, CLAIMANTS)).collect()}
    last = lambda phone: phone and (d if len(d := "".join(filter(str.isdigit, phone))[-10:]) == 10 else None)
    want = {}
    for (i, a, b, born, phone), (j, c, d, born2, phone2) in itertools.combinations(people[:-3], 2):
        far, same, call = _edits(f"{a} {b}", f"{c} {d}"), born and born2 and born == born2, last(phone) and last(phone2) and last(phone) == last(phone2)
        if far <= 2 and (same or call):
            want[i, j] = (far, None if same is None else same, None if call is None else call)
    assert got.pop(("L900", "L901")) == (0, True, None)
    assert got == want and len(want) > 100


def test_names_to_compare_are_not_broadcast(spark, scratch):
    people = [(f"L{i}", "Ann", f"Lee{i}", D(1980, 1, 1), *[None] * 7) for i in range(9)]
    spark.createDataFrame(people, CLAIMANTS).write.parquet(f"{scratch}/clients")
    found = matching.client_match_review(spark.read.parquet(f"{scratch}/clients"))
    assert found.count() == 36 and "BroadcastExchange" not in plan_of(found)


def test_a_date_or_phone_of_one_client_is_not_compared(spark):
    # Made up for the test: equal ids twice, phones with leading zeros, and clients who share a date, a phone or nothing.
    people = [("L1", "Ann", "Lee", D(1980, 1, 1), "001-010-2030"), ("L1", "Ann", "Lee", D(1980, 1, 1), "001-010-2030"),
              ("L2", "Anne", "Lee", D(1980, 1, 1), "+1 001 010 2031"), ("L3", "An", "Lee", D(1981, 1, 1), "0010102031"),
              ("L4", "Ann", "Lee", D(1982, 1, 1), "10102031"), ("L5", "Ann", "Lee", None, None), ("L6", None, "Lee", D(1980, 1, 1), None)]
    clients = spark.createDataFrame([(i, a, b, born, None, None, phone, None, None, None, None) for i, a, b, born, phone in people], CLAIMANTS)
    found = matching.client_match_review(clients)
    assert sorted(map(tuple, found.collect())) == [("L1", "L2", 1, True, False), ("L2", "L3", 2, False, True)]
    assert "LeftAnti" in plan_of(found)
    assert matching.client_match_review(clients.limit(0)).isEmpty()


@pytest.mark.parametrize("source", [SMALL, ODD], ids=["small", "odd"])
def test_quarantine_stores_every_row_once(spark, scratch, source):
    names, expected = duck_rows(quarantine.QUARANTINE_EXTRACT_SQL, source)
    assert_same_rows(casework.quarantine_extract(spark, source, out_dir=scratch), names, expected)
    for table in TABLES:
        raw, stored = read_table(spark, source, table), spark.read.parquet(f"{scratch}/{table}").select(*TABLES[table].fieldNames())
        raw = raw.distinct() if table in quarantine.REPEATED else raw
        assert raw.exceptAll(stored).isEmpty() and stored.exceptAll(raw).isEmpty(), table


def test_keys_without_a_parent_are_stored_before_the_join(spark, scratch):
    casework.quarantine_extract(spark, ODD, out_dir=scratch)
    clients = {r[0] for r in read_table(spark, ODD, "claimants").select("client_id").collect()}
    want = {r[0] for r in read_table(spark, ODD, "matters").select("client_id").collect()} - clients - {None}
    assert {r[0] for r in spark.read.parquet(f"{scratch}/_missing/matters/client_id").collect()} == want


@pytest.mark.parametrize("source", [SMALL, ODD], ids=["small", "odd"])
def test_rebalanced_matters_match_the_caseloads(spark, scratch, source):
    got = casework.rebalance_caseloads(spark, source, out_dir=scratch)
    names, expected = duck_rows(workload.REBALANCE_CASELOADS_SQL, source)
    assert_same_rows(got, names, expected)
    moves = [tuple(r) for r in spark.read.parquet(f"{scratch}/hand_over").collect()]
    open_now = {r[0]: r[1] for r in Extract(spark, source).clean_matters.where("date_closed IS NULL").select("case_id", "assigned_case_manager").collect()}
    assert len({m[0] for m in moves}) == len(moves) and all(open_now[case] == giver for case, giver, _ in moves)
    for r in got.collect():
        assert sum(m[1] == r.case_manager_id for m in moves) == r.moved_out
        assert sum(m[2] == r.case_manager_id for m in moves) == r.moved_in


def test_stream_equals_the_table_at_rest(spark, scratch):
    names, expected = duck_rows(activity.LIVE_CASE_ACTIVITY_SQL, ODD)
    read_table(spark, ODD, "activities").repartition(5).write.parquet(f"{scratch}/all")
    first, *rest = sorted(glob.glob(f"{scratch}/all/*.parquet"))
    read_table(spark, ODD, "activities").limit(0).write.parquet(f"{scratch}/in")
    shutil.copy(first, f"{scratch}/in")
    activity.follow_activities(spark, f"{scratch}/in", f"{scratch}/out", files_per_batch=1)
    for file in rest:
        shutil.copy(file, f"{scratch}/in")
    activity.follow_activities(spark, f"{scratch}/in", f"{scratch}/out", files_per_batch=2)
    activity.follow_activities(spark, f"{scratch}/in", f"{scratch}/out")
    assert_same_rows(activity.case_activity(spark, f"{scratch}/out"), names, expected)
    assert_same_rows(casework.live_case_activity(spark, ODD), names, expected)


def test_stage_history_keeps_changes_only(spark, scratch):
    def load(day, rows):
        load_stages(spark.createDataFrame(rows, "case_id string, current_stage string"), scratch + "/h", day)
        return sorted(map(tuple, stage_history(spark, scratch + "/h").collect()), key=str)

    may, june, july = D(2025, 5, 31), D(2025, 6, 30), D(2025, 7, 31)
    load(may, [("A", "Intake"), ("B", None), ("C", "Intake")])
    second = [("A", "Resolved"), ("B", None), ("D", "Intake")]
    want = [("A", "Intake", may, june), ("A", "Resolved", june, None), ("B", None, may, None), ("C", "Intake", may, None), ("D", "Intake", june, None)]
    assert load(june, second) == want == load(june, second)
    assert ("B", None, may, july) in load(july, [("B", "Intake")])


def test_numbers_of_any_size_and_single_nulls_are_exported(spark, scratch):
    numbers = [1.5e21, -3e20, 5e-5, -1.25e-7, 12345678.9, 0.0, 123.456, 1.7976931348623157e308, 4.9e-324, None]
    both = spark.createDataFrame([(x, "x") for x in numbers], "x double, t string").coalesce(1)
    assert casework.write_csv(both, f"{scratch}/both") == len(numbers)
    with open(glob.glob(f"{scratch}/both/*.csv")[0], newline="") as lines:
        text = [x for x, _ in csv.reader(lines)][1:]
    assert [float(x) if x else None for x in text] == numbers and not any("E" in x for x in text)
    # Awkward text made up for the test.
    one = spark.createDataFrame([("a",), (None,), ("",), ('b\r\n"',), (None,)], "`t,x` string").coalesce(1)
    assert casework.write_csv(one, f"{scratch}/one") == 5
    with open(glob.glob(f"{scratch}/one/*.txt")[0], newline="") as lines:
        assert lines.read() == '"t,x"\na\n\n""\n"b\r\n"""\n\n'


def test_exported_line_breaks_load_again(spark, scratch):
    raw = read_table(spark, SMALL, "claimants")
    # Awkward text made up for the test.
    awkward = raw.withColumn("last_name", F.concat("last_name", F.lit('\n"x",\r\n'))).withColumn("email", F.when(F.col("email").isNotNull(), F.lit("")))
    assert casework.write_csv(awkward, f"{scratch}/claimants.csv") == raw.count()
    loaded = read_table(spark, scratch, "claimants", "csv")
    assert loaded.exceptAll(awkward).isEmpty() and awkward.exceptAll(loaded).isEmpty()
    casework.write_csv(awkward.withColumn("date_of_birth", F.lit("then")), f"{scratch}/claimants.csv")
    with pytest.raises(Exception, match="then"):
        read_table(spark, scratch, "claimants", "csv").collect()


def test_csv_export_keeps_every_value(spark, scratch, monkeypatch):
    # Awkward text made up for the test.
    values = [' a, "b"\\', "two\nlines", "cr\rhere", "\ttab ", "", None, '"', "\\"]
    rows = [(i, v, 1.5e9 * (i + 1), D(2025, 1, 1)) for i, v in enumerate(values)]
    monkeypatch.setattr(reports, "awkward", lambda spark, source, extract: spark.createDataFrame(rows, "i int, v string, x double, d date"), raising=False)
    assert [tuple(r) for r in casework.export_csv(spark, SMALL, out_dir=scratch, queries=("awkward",)).collect()] == [("awkward", len(rows))]
    got = []
    for file in glob.glob(f"{scratch}/awkward/*.csv"):
        with open(file, newline="", encoding="utf-8") as lines:
            header, *found = csv.reader(lines)
            assert header == ["i", "v", "x", "d"]
            got += found
    assert sorted(got) == [[str(i), v or "", str(int(x)), "2025-01-01"] for i, v, x, _ in rows]


def test_hazard_model_recovers_speeds(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 2))
    days = np.ceil(rng.exponential(60 / np.exp(x @ [0.8, -0.4]))).astype(int)
    done = (days <= 90).astype(int)
    rows = spark.createDataFrame([(int(min(d, 90)), int(k), v.tolist()) for d, k, v in zip(days, done, x)], "day int, completed int, features array<double>")
    model = survival.fit_hazards(rows.repartition(4), 2)
    assert np.allclose(model.coefficients, [0.8, -0.4], atol=0.08)
    # The gradient of the penalised likelihood, summed row by row, is zero at the solution.
    hazard, slope, seen = np.exp(x @ model.coefficients), -model.coefficients, np.minimum(days, 90)
    for i in np.flatnonzero(done):
        at_risk = seen >= seen[i]
        slope = slope + x[i] - hazard[at_risk] @ x[at_risk] / hazard[at_risk].sum()
    assert np.abs(slope).max() < 1e-5
    due = model.median_day(np.array([0.5, 1.0, 2.0, 1e-9]), np.array([0, 0, 0, 0]))
    assert due[0] > due[1] > due[2] > 0 and due[3] == -1
