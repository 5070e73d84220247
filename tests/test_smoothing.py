"""Surges, smoothing and the replayed forecast against plain loops."""

from __future__ import annotations

import datetime as dt

import numpy as np

from matterlens.operators import forecast, smoothing
from matterlens.plans import reports
from tests.conftest import ODD, SMALL
from tests.test_forecast import _months, _ridge, _series_df

FLAT = [100 + (k * 7) % 5 for k in range(30)]


def test_a_planted_surge_is_found_and_forgotten(spark):
    season = [100 + 20 * np.sin(k / 12 * 2 * np.pi) + (k * 7) % 5 for k in range(36)]
    surged = [v + (150 if k == 20 else 0) for k, v in enumerate(season)]
    data = {"flat": FLAT, "season": season, "surged": surged, "short": FLAT[:10]}
    rows = smoothing.surge_aware_forecast(_series_df(spark, data)).orderBy("series", "month").collect()
    surges = [(r.series, r.month) for r in rows if r.surge]
    assert surges == [("surged", _months(dt.date(2023, 7, 1), 36)[20])]
    later = {s: [r.new_matters for r in rows if r.series == s and r.type == "forecast"] for s in data}
    assert not later["short"] and len(later["flat"]) == 6
    np.testing.assert_allclose(later["surged"], later["season"], rtol=0.05)
    np.testing.assert_allclose(later["flat"], 102, rtol=0.05)


def test_smoothing_of_a_straight_line_goes_on():
    y = np.arange(24.0) * 3 + 50
    for months in (24, 11):
        error, later = smoothing.smooth(y[:months], np.arange(months) % 12, 4, 0.5, 0.5, 0.1, 1.0)
        np.testing.assert_allclose(later, y[months - 1] + 3 * np.arange(1, 5))
        assert error < 1e-12


def test_monitor_equals_a_loop_over_past_months(spark):
    for source in (SMALL, ODD):
        series = {}
        for r in reports.demand_history(spark, source).orderBy("series", "month").collect():
            series.setdefault(r.series, []).append((r.month, r.y))
        want = {}
        for name, rows in series.items():
            months, y = [m for m, _ in rows], np.array([v for _, v in rows])
            made = {}
            for n in range(11, len(rows) + 1):
                later = _months(months[n - 1], 7)[1:]
                intercept, beta = _ridge(np.arange(n), np.array([m.month for m in months[:n]]), y[:n])
                for h, month in enumerate(later, 1):
                    made[n, h] = month, max(0.0, intercept + beta[0] * (n - 1 + h) + (beta[month.month] if month.month < 12 else 0.0))
            for (n, h), (month, value) in made.items():
                actual = y[n - 1 + h] if n - 1 + h < len(y) else None
                half = None
                for near in range(1, h + 1):
                    errors = sorted(abs(y[k - 1 + near] - made[k, near][1]) for k in range(11, n + 1) if k + near <= n)
                    width = next(e for e in errors if 5 * sum(x <= e for x in errors) >= 4 * len(errors)) if len(errors) >= 5 else None
                    half = None if width is None else max(width, half or 0)
                want[name, months[n - 1], month] = value, actual, half
        got = {(r.series, r.made_after, r.month): r for r in reports.forecast_monitor(spark, source).collect()}
        assert set(got) == set(want)
        for key, (value, actual, half) in want.items():
            r = got[key]
            np.testing.assert_allclose(r.forecast, value, atol=1e-6)
            assert r.actual == actual and (r.upper_80 is None) == (half is None)
            if half is not None:
                np.testing.assert_allclose([r.lower_80, r.upper_80], [max(value - half, 0), value + half], atol=1e-6)
            if actual is not None and value > 1e-9:
                np.testing.assert_allclose(r.pct_off, 100 * (actual - value) / value, rtol=1e-6, atol=1e-6)
                assert r.diverged == (abs(r.pct_off) > 20)


def test_last_replay_is_the_demand_forecast(spark, scratch):
    history = reports.demand_history(spark, SMALL)
    last = {(r.series, r.month): r.forecast for r in forecast.forecast_monitor(history).where("actual IS NULL").orderBy("made_after").collect()}
    for r in forecast.forecast_demand(history, forecast.forecast_backtest(history), digits=None).where("type = 'forecast'").collect():
        np.testing.assert_allclose(last[r.series, r.month], r.new_matters, atol=1e-9)
    assert reports.surge_aware_forecast(spark, SMALL, out_dir=scratch).where("type = 'forecast'").count() % 6 == 0
    assert {"smoothing_mae", "ridge_mae"} <= set(spark.read.parquet(f"{scratch}/backtest").columns)
