"""Seasonal ridge forecast: published figures, a direct solve, the trim rule and keyed runs."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from matterlens.operators import forecast
from matterlens.plans import reports
from tests.conftest import ODD, SMALL

# A 24-month series (July 2023 – June 2025) with its published six-month
# forecast and back-test errors.
KNOWN = [84, 123, 111, 128, 100, 89, 84, 81, 78, 96, 117, 162, 192, 143, 134, 130, 93, 103, 113, 76, 110, 108, 137, 136]
KNOWN_FORECAST = [162.3, 157.5, 147.4, 153.8, 122.5, 127.2]
KNOWN_MAE, KNOWN_MAPE = 15.8477, 12.5272


def _months(start: dt.date, n: int) -> list[dt.date]:
    out, y, m = [], start.year, start.month
    for _ in range(n):
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def _series_df(spark, data: dict[str, list[float]], start=dt.date(2023, 7, 1)):
    rows = [(name, month, float(v)) for name, ys in data.items() for month, v in zip(_months(start, len(ys)), ys)]
    return spark.createDataFrame(rows, "series string, month date, y double")


def _ridge(t: np.ndarray, months: np.ndarray, y: np.ndarray, alpha: float = 1.0):
    """Direct solve: standardised inputs (population deviation), penalty on all but the intercept."""
    cols = [t.astype(float)] + [(months == m).astype(float) for m in range(1, 12)]
    X = np.column_stack(cols)
    mu, sd = X.mean(axis=0), X.std(axis=0)
    sd[sd == 0] = 1.0
    Z = (X - mu) / sd
    yc = y - y.mean()
    beta_z = np.linalg.solve(Z.T @ Z + alpha * np.eye(Z.shape[1]), Z.T @ yc)
    beta = beta_z / sd
    intercept = y.mean() - mu @ beta
    return intercept, beta


def test_published_series_forecast_and_backtest(spark):
    history = forecast.trim_partial_months(_series_df(spark, {"All": KNOWN}))
    backtest = forecast.forecast_backtest(history).collect()[0]
    assert backtest["mae"] == pytest.approx(KNOWN_MAE, abs=5e-5)
    assert backtest["mape"] == pytest.approx(KNOWN_MAPE, abs=5e-5)
    fc = forecast.forecast_demand(history, forecast.forecast_backtest(history)).where("type = 'forecast'")
    rows = fc.orderBy("month").collect()
    assert [r["new_matters"] for r in rows] == KNOWN_FORECAST
    assert [r["month"] for r in rows] == _months(dt.date(2025, 7, 1), 6)
    for h, r in enumerate(rows, start=1):
        half = 1.6 * backtest["mae"] * np.sqrt(h)
        assert r["upper_80"] == pytest.approx(round(r["new_matters"] + half, 1), abs=0.11)
        assert r["lower_80"] == pytest.approx(max(round(r["new_matters"] - half, 1), 0.0), abs=0.11)
    actual = forecast.forecast_demand(history, forecast.forecast_backtest(history)).where("type = 'actual'")
    assert sum(r["new_matters"] for r in actual.collect()) == sum(KNOWN)


@pytest.mark.parametrize("source", [SMALL, ODD], ids=["small", "odd"])
def test_closed_form_equals_direct_solve(spark, source):
    history = reports.demand_history(spark, source).toPandas()
    coef = reports.fit_seasonal_ridge(spark, source).toPandas()
    fitted = set(coef["series"])
    for name, g in history.groupby("series"):
        if len(g) <= forecast.MIN_MONTHS:
            assert name not in fitted
            continue
        g = g.sort_values("t")
        months = np.array([m.month for m in g["month"]])
        intercept, beta = _ridge(g["t"].to_numpy(), months, g["y"].to_numpy())
        c = coef[coef["series"] == name].sort_values("month_of_year")
        assert len(c) == 12
        assert c["intercept"].iloc[0] == pytest.approx(intercept, rel=1e-7, abs=1e-7)
        assert c["slope"].iloc[0] == pytest.approx(beta[0], rel=1e-7, abs=1e-7)
        present = set(months)
        for m in range(1, 12):
            want = beta[m] if m in present else 0.0
            assert c["seasonal_effect"].iloc[m - 1] == pytest.approx(want, rel=1e-7, abs=1e-7)
        assert c["seasonal_effect"].iloc[11] == 0.0


def _trim_loop(ys: list[float], ratio=0.55, keep=6) -> int:
    n = len(ys)
    while n > keep and ys[n - 1] < ratio * np.mean(ys[n - 4:n - 1]):
        n -= 1
    return n


@pytest.mark.parametrize("ys", [
    KNOWN + [15.0],
    KNOWN + [15.0, 2.0],
    KNOWN + [60.0, 10.0],
    [10.0, 10.0, 10.0, 10.0, 10.0, 10.0, 1.0, 0.0],
    [5.0, 5.0, 5.0, 0.0, 0.0, 0.0, 0.0],
    [3.0, 4.0, 5.0],
])
def test_trim_matches_the_repeated_rule(spark, ys):
    kept = forecast.trim_partial_months(_series_df(spark, {"s": ys})).collect()
    assert len(kept) == _trim_loop(ys)
    assert sorted(r["t"] for r in kept) == list(range(len(kept)))


def test_keyed_run_equals_separate_runs(spark):
    a = KNOWN
    b = [v * 0.5 + (i % 5) for i, v in enumerate(KNOWN)][:20]
    both = forecast.trim_partial_months(_series_df(spark, {"a": a, "b": b}))
    together = {(r["series"], r["month"]): r["new_matters"]
                for r in forecast.forecast_demand(both, forecast.forecast_backtest(both)).collect()}
    for name, ys in (("a", a), ("b", b)):
        alone = forecast.trim_partial_months(_series_df(spark, {name: ys}))
        for r in forecast.forecast_demand(alone, forecast.forecast_backtest(alone)).collect():
            assert together[(name, r["month"])] == r["new_matters"]


def test_short_series_get_null_metrics_and_no_forecast(spark):
    history = forecast.trim_partial_months(_series_df(spark, {"short": [5.0] * 10, "long": KNOWN}))
    bt = {r["series"]: r for r in forecast.forecast_backtest(history).collect()}
    assert bt["short"]["mae"] is None and bt["short"]["mape"] is None
    fc = forecast.forecast_demand(history, forecast.forecast_backtest(history))
    assert fc.where("series = 'short'").count() == 0


def test_mape_skips_zero_actuals(spark):
    ys = KNOWN[:20] + [0.0, 0.0, 0.0, 0.0]
    history = forecast.trim_partial_months(_series_df(spark, {"z": ys}), keep=24)
    row = forecast.forecast_backtest(history).collect()[0]
    assert row["mape"] is None
    assert row["mean_actual"] == 0.0


def test_demand_forecast_writes_tables(spark, scratch):
    out = reports.demand_forecast(spark, SMALL, out_dir=scratch)
    assert set(out.columns) == {"series", "month", "new_matters", "type", "lower_80", "upper_80"}
    first = sorted(map(tuple, out.collect()))
    assert spark.read.parquet(f"{scratch}/forecast_backtest").where("series = 'All'").count() == 1
    again = reports.demand_forecast(spark, SMALL, out_dir=scratch)
    assert sorted(map(tuple, again.collect())) == first
    summary = reports.forecast_summary(spark, SMALL).collect()
    assert len(summary) == 1
    total = sum(r[2] for r in first if r[0] == "All" and r[3] == "forecast")
    assert summary[0]["demand_next_6m"] == pytest.approx(total, abs=0.31)
