"""Idle alerts from a stream of activities: against reference SQL, in any order and after a stop."""

from __future__ import annotations

import datetime as dt
import random

from matterlens.plans import casework
from matterlens.sources.extract import Extract
from matterlens.streaming.inactivity import INACTIVITY_ALERTS_SQL, follow_spells, inactivity_alerts, spell_changes
from tests.conftest import ODD, SMALL, assert_same_rows, duck_rows


def test_alerts_match_reference_sql(spark):
    for source in (SMALL, ODD):
        assert_same_rows(casework.inactivity_alerts(spark, source), *duck_rows(INACTIVITY_ALERTS_SQL, source))


def test_changes_follow_from_the_touches_before_and_after(spark):
    rng = random.Random(8)
    days = {f"C{i}": {day: rng.random() < 0.4 for day in rng.sample(range(300), rng.randint(1, 12))} for i in range(60)}

    def spells(touches):
        return {a: b for a, b in zip(touches, [*touches[1:], None]) if b is None or b - a > 30}

    want = set()
    for case, touched in days.items():
        now, before = spells(sorted(touched)), spells(sorted(day for day, new in touched.items() if not new))
        want |= {(case, a, b, "raised" if b is None else "resumed") for a, b in now.items() if a not in before or before[a] != b}
        want |= {(case, a, None, "withdrawn") for a in before if a not in now}
    rows = [(case, day, new) for case, touched in days.items() for day, new in touched.items()]
    found = spell_changes(spark.createDataFrame(rows, "case_id string, day int, new boolean"), 30).collect()
    since_1970 = lambda date: date and (date - dt.date(1970, 1, 1)).days
    assert {(r.case_id, since_1970(r.idle_since), since_1970(r.resumed_on), r.change) for r in found} == want
    assert len(found) == len(want) and {change for *_, change in want} == {"raised", "resumed", "withdrawn"}


def test_order_batches_and_stops_do_not_matter(spark, scratch):
    activities = spark.read.parquet(f"{SMALL}/activities.parquet")
    activities.orderBy("activity_id", ascending=False).repartitionByRange(5, "activity_date").write.parquet(f"{scratch}/in")
    for _ in range(2):
        follow_spells(spark, f"{scratch}/in", f"{SMALL}/matters.parque[t]", f"{scratch}/out", files_per_batch=2)
        activities.where("activity_date > '2025-01-01'").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    log = spark.read.parquet(f"{scratch}/out/log")
    assert log.select("batch").distinct().count() > 2
    assert log.groupBy("case_id", "idle_since", "version").count().where("count > 1").count() == 0
    assert_same_rows(inactivity_alerts(log, Extract(spark, SMALL).clean_matters), *duck_rows(INACTIVITY_ALERTS_SQL, SMALL))


def test_a_late_activity_withdraws_an_alert(spark, scratch):
    matter = spark.read.parquet(f"{SMALL}/matters.parquet").where("date_closed IS NULL").limit(1)
    opened = dt.date(2025, 1, 1)
    clean = matter.selectExpr("'A' AS case_id", "DATE '2025-01-01' AS date_opened", "CAST(NULL AS DATE) AS date_closed", "'CM' AS assigned_case_manager")
    matter.drop("case_id", "date_opened").selectExpr("'A' AS case_id", "*", "DATE '2025-01-01' AS date_opened").select(*matter.columns).write.parquet(f"{scratch}/matters")

    def arrive(*days):
        rows = [(f"ACT-{day}", "A", "CM", "Call", opened + dt.timedelta(days=day), 5) for day in days]
        spark.createDataFrame(rows, spark.read.parquet(f"{SMALL}/activities.parquet").schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        follow_spells(spark, f"{scratch}/in", f"{scratch}/matters", f"{scratch}/out")
        found = inactivity_alerts(spark.read.parquet(f"{scratch}/out/log"), clean, dt.date(2025, 4, 11)).orderBy("idle_since").collect()
        return [((r.idle_since - opened).days, r.days_idle, r.resumed_on is not None) for r in found]

    assert arrive(60) == [(0, 60, True), (60, 40, False)]
    assert arrive(35) == [(0, 35, True), (60, 40, False)]
    assert arrive(20, 20, 75) == []
    changes = {(r.idle_since - opened).days: r.change for r in spark.read.parquet(f"{scratch}/out/log").orderBy("version").collect()}
    assert changes[0] == changes[60] == "withdrawn" and changes[75] == "raised"
