"""Unusually long activities, from quantile sketches kept per month."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from matterlens.operators import activity_times
from matterlens.plans import casework
from matterlens.schema import ACTIVITIES
from tests.conftest import MEDIUM, ODD, SMALL, assert_same_rows, duck_rows


@pytest.mark.parametrize("source", [SMALL, ODD, MEDIUM], ids=["small", "odd", "medium"])
def test_outliers_match_reference_sql(spark, source, scratch):
    names, expected = duck_rows(activity_times.ACTIVITY_TIME_OUTLIERS_SQL, source)
    assert_same_rows(casework.activity_time_outliers(spark, source, out_dir=scratch), names, expected)


def test_a_later_run_reads_new_months_only_and_agrees(spark, scratch):
    since = dt.date(2025, 5, 1)
    whole = sorted(casework.activity_time_outliers(spark, MEDIUM, out_dir=scratch).where(F.col("activity_date") >= since).collect())
    later = casework.activity_time_outliers(spark, MEDIUM, out_dir=scratch, since=since)
    assert sorted(later.collect()) == whole != []


def test_merged_sketches_stay_near_exact_quantiles(spark):
    rng = np.random.default_rng(5)
    minutes = rng.exponential(10_000, 60_000).astype(int)
    rows = spark.createDataFrame([(i, int(m)) for i, m in enumerate(minutes)], "n long, minutes int").selectExpr(
        "cast(n as string) AS activity_id", "'Email' AS activity_type", "add_months(DATE '2025-01-01', cast(n % 3 as int)) AS activity_date", "minutes AS duration_minutes")
    march = activity_times.usual_times(activity_times.monthly_time_sketches(rows)).where("month = '2025-03-01'").first()
    assert march.times_logged == len(minutes)
    assert abs(np.mean(minutes <= march.median_minutes) - 0.5) < 0.006


def test_copies_missing_values_and_an_empty_table(spark):
    day = dt.date(2025, 1, 7)
    # Made-up activities: nineteen of 10 minutes, one of 500 that was entered twice, and two that lack a value.
    rows = [(f"A{k}", "K", None, None, day, 10) for k in range(19)] + [("B", "K", None, None, day, 500)] * 2
    rows += [("C", "K", None, None, None, 900), ("D", "K", None, None, day, None)]
    activities = spark.createDataFrame(rows, ACTIVITIES)
    usual = activity_times.usual_times(activity_times.monthly_time_sketches(activities))
    found = activity_times.activity_time_outliers(activities, usual).collect()
    assert [(r.activity_id, r.times_logged, r.median_minutes, r.limit_minutes) for r in found] == [("B", 20, 10, 10)]
    none = activities.limit(0)
    assert activity_times.activity_time_outliers(none, activity_times.usual_times(activity_times.monthly_time_sketches(none))).count() == 0
