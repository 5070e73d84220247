"""Exponential smoothing of monthly demand that sets one-off surges aside.

A marketing campaign can double a month's new matters once.  Taken at face value
it lifts the level, bends the trend and returns as a season a year later.  Months
far above what trend and season explain are therefore found first, the worst one
at a time, and smoothing sees what could have been expected in their place.

Each series is smoothed by itself, in one task; it holds one number per month.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matterlens.operators.forecast import HOLDOUT, HORIZON, MIN_MONTHS

YEAR = 12


@dataclass(frozen=True)
class SmoothingSettings:
    """How a surge is told from noise, and the smoothing weights that are tried."""

    surge_scale: float = 5.0  # a surge exceeds what was expected by this many typical deviations
    surge_share: float = 0.2  # and by this share of it
    ridge: float = 1.0
    damping: float = 0.95
    weights: tuple[float, ...] = (0.05, 0.1, 0.2, 0.4, 0.6, 0.8)


def expected_demand(y: np.ndarray, month: np.ndarray, used: np.ndarray, ridge: float) -> np.ndarray:
    """Trend and season fitted by ridge regression to the used months, for all months; season only after two years."""
    t = np.arange(len(y)) / YEAR
    season = (month[:, None] == np.arange(YEAR)) * 1.0 if len(y) >= 2 * YEAR else np.zeros((len(y), 0))
    inputs = np.column_stack([np.ones(len(y)), t, season])
    penalty = np.diag([0.0, 0.0, *[ridge / 4] * season.shape[1]])
    return inputs @ np.linalg.lstsq(inputs[used].T @ inputs[used] + penalty, inputs[used].T @ y[used], rcond=None)[0]


def find_surges(y: np.ndarray, month: np.ndarray, settings: SmoothingSettings) -> tuple[np.ndarray, np.ndarray]:
    """Which months are surges, and what each month was expected to bring without them.

    At most a quarter of all months can be surges: more of them are no exception.
    """
    surge = np.zeros(len(y), bool)
    while True:
        expected = np.maximum(expected_demand(y, month, ~surge, settings.ridge), 0.0)
        above = np.where(surge, -np.inf, y - expected)
        typical = 1.4826 * np.median(np.abs(y - expected)[~surge])
        worst = int(np.argmax(above))
        limit = max(settings.surge_scale * typical, settings.surge_share * expected[worst], 1.0)
        if above[worst] <= limit or surge.sum() + 1 > len(y) // 4:
            return surge, expected
        surge[worst] = True


def smooth(y: np.ndarray, month: np.ndarray, horizon: int, alpha: float, beta: float, gamma: float, damping: float) -> tuple[float, np.ndarray]:
    """Mean squared one-step error and the next ``horizon`` months of smoothing with a damped trend and additive season."""
    season, first = np.zeros(YEAR), y[:YEAR]
    if len(y) >= 2 * YEAR:
        years = len(y) // YEAR
        whole = y[:years * YEAR].reshape(years, YEAR)
        trend = (whole[-1].mean() - whole[0].mean()) / (years - 1) / YEAR
        level_years = whole - trend * np.arange(YEAR)
        season[month[:YEAR]] = (level_years - level_years.mean(axis=1, keepdims=True)).mean(axis=0)
    else:
        trend = np.polyfit(np.arange(len(first)), first, 1)[0]
    level, errors = (first - season[month[:len(first)]] - trend * np.arange(len(first))).mean() - trend, []
    for value, m in zip(y, month):
        ahead = level + damping * trend
        errors.append(value - ahead - season[m])
        before, level = level, alpha * (value - season[m]) + (1 - alpha) * ahead
        trend = beta * (level - before) + (1 - beta) * damping * trend
        season[m] = gamma * (value - level) + (1 - gamma) * season[m]
    steps = np.arange(1, horizon + 1)
    later = level + trend * np.cumsum(damping ** steps) + season[(month[-1] + steps) % YEAR]
    return float(np.mean(np.square(errors))), np.maximum(later, 0.0)


def forecast_series(y: np.ndarray, month: np.ndarray, horizon: int, settings: SmoothingSettings) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Surges, expected demand and forecast of one series (``month`` counts from 0), with the weights of the least error."""
    surge, expected = find_surges(y, month, settings)
    usual = np.where(surge, expected, y)
    tried = [smooth(usual, month, horizon, a, b, g, settings.damping) for a, b, g in itertools.product(settings.weights, settings.weights[:3], settings.weights[:3])]
    return surge, expected, min(tried, key=lambda one: one[0])[1]


def surge_aware_forecast(history: DataFrame, horizon: int = HORIZON, min_months: int = MIN_MONTHS, settings: SmoothingSettings = SmoothingSettings()) -> DataFrame:
    """Past months with their surges, followed by the next ``horizon`` months, per series (``series, month, y``).

    ``expected`` is what trend and season explain of a past month.  Series with
    ``min_months`` or fewer months give no rows.
    """

    def of_series(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("month")
        dates = pd.to_datetime(frame["month"])
        y = frame["y"].to_numpy(float)
        if len(y) <= min_months:
            return pd.DataFrame(columns=["series", "month", "new_matters", "type", "expected", "surge"])
        surge, expected, later = forecast_series(y, dates.dt.month.to_numpy() - 1, horizon, settings)
        future = [dates.iloc[-1] + pd.DateOffset(months=k) for k in range(1, horizon + 1)]
        return pd.DataFrame({
            "series": frame["series"].iloc[0], "month": [d.date() for d in [*dates, *future]], "new_matters": [*y, *later],
            "type": ["actual"] * len(y) + ["forecast"] * horizon, "expected": [*expected, *[None] * horizon], "surge": [*surge.tolist(), *[None] * horizon]})

    return history.select("series", "month", "y").groupBy("series").applyInPandas(
        of_series, "series string, month date, new_matters double, type string, expected double, surge boolean")


def smoothing_backtest(history: DataFrame, holdout: int = HOLDOUT, min_months: int = MIN_MONTHS, settings: SmoothingSettings = SmoothingSettings()) -> DataFrame:
    """``series, smoothing_mae``: mean absolute error over the last ``holdout`` months, forecast without them."""
    last = history.groupBy("series").agg(F.max("month").alias("last"), F.count(F.lit(1)).alias("months")).where(F.col("months") > min_months)
    placed = history.join(last, "series").withColumn("held", F.col("month") > F.add_months("last", -holdout))
    made = surge_aware_forecast(placed.where("NOT held"), holdout, 0, settings).where("type = 'forecast'").select("series", "month", "new_matters")
    return placed.where("held").join(made, ["series", "month"]).groupBy("series").agg(F.avg(F.abs(F.col("y") - F.col("new_matters"))).alias("smoothing_mae"))
