"""Monthly demand forecasting for many series at once.

A *series* DataFrame has columns ``series`` (label), ``month`` (first day of a
calendar month) and ``y`` (a count).  Every operator here is keyed by
``series``, so the firm total and each case type (or any other breakdown) are
fitted in one Spark job.

The model is a ridge regression of ``y`` on a trend ``t = 0 … n-1`` and eleven
month-of-year indicators (December is the base), each input standardised by its
population deviation, with penalty ``alpha`` on the standardised coefficients
and an unpenalised intercept.  Penalising a standardised coefficient equals
penalising the raw one by ``alpha`` times its column's variance, and the month
indicators never overlap, so the month effects can be solved in closed form and
eliminated.  What remains is a 2×2 system for intercept and slope:

    p_m = n_m / n,   w_m = 1 / (n_m + alpha · p_m · (1 − p_m))   (0 for December or an absent month)
    A11 = n   − Σ w_m n_m²            r1 = Sy  − Σ w_m n_m Sy_m
    A12 = St  − Σ w_m n_m St_m        r2 = Sty − Σ w_m St_m Sy_m
    A22 = Stt + alpha · var(t) − Σ w_m St_m²
    [A11 A12; A12 A22] · [a; b] = [r1; r2]
    g_m = w_m · (Sy_m − a n_m − b St_m)
    prediction(t, m) = a + b t + g_m

Only sums per series and per (series, month of year) are needed, so the fit is
two levels of ``groupBy`` whatever the number of series or months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matterlens.config import AS_OF
from matterlens.functions.frames import with_scalars

ALL_SERIES = "All"

# Defaults of the firm's forecast: ridge penalty, months held out for the
# back-test, forecast horizon, band width factor, minimum history, and the
# trailing partial-month rule (drop while below 0.55 × mean of the 3 before).
ALPHA = 1.0
HOLDOUT = 4
HORIZON = 6
BAND_FACTOR = 1.6
MIN_MONTHS = 10
TRIM_RATIO = 0.55
TRIM_KEEP = 6


def demand_series(matters: DataFrame, key: str = "case_type", date_col: str = "date_opened") -> DataFrame:
    """Matters per month of ``date_col``: series 'All' plus one per non-NULL ``key``, empty months as 0.

    Each series runs from its own first to its last month.  Counting happens
    once per (key, month); the firm total is summed from those counts.
    """
    dated = matters.where(F.col(date_col).isNotNull()).select(
        F.col(key).alias("series"), F.trunc(date_col, "month").alias("month"))
    per_key = dated.groupBy("series", "month").agg(F.count(F.lit(1)).alias("y"))
    total = per_key.groupBy("month").agg(F.sum("y").alias("y")).select(F.lit(ALL_SERIES).alias("series"), "month", "y")
    counts = total.unionByName(per_key.where(F.col("series").isNotNull()))
    ranges = counts.groupBy("series").agg(F.min("month").alias("_lo"), F.max("month").alias("_hi"))
    spine = ranges.select("series", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return spine.join(counts, ["series", "month"], "left").select(
        "series", "month", F.coalesce("y", F.lit(0)).cast("double").alias("y"))


def trim_partial_months(series: DataFrame, ratio: float = TRIM_RATIO, keep: int = TRIM_KEEP) -> DataFrame:
    """Drop trailing months that look partial, and add the trend index ``t``.

    The rule, applied repeatedly from the end while more than ``keep`` months
    remain, drops the last month if it is below ``ratio`` × the mean of the
    three before it.  Equivalently, a series keeps every month up to the last
    one that is not flagged, where months ``1 … keep`` are never flagged.
    """
    order = Window.partitionBy("series").orderBy("month")
    prev3 = order.rowsBetween(-3, -1)
    pos = F.row_number().over(order)
    flagged = (F.col("_pos") > keep) & (F.col("y") < F.lit(ratio) * F.col("_prev"))
    numbered = series.select("*", pos.alias("_pos"), F.avg("y").over(prev3).alias("_prev"))
    last_kept = numbered.where(~flagged).groupBy("series").agg(F.max("_pos").alias("_keep"))
    kept = numbered.join(last_kept, "series").where(F.col("_pos") <= F.col("_keep"))
    return kept.select("series", "month", "y", (F.col("_pos") - 1).cast("int").alias("t"))


def fit_seasonal_ridge(history: DataFrame, alpha: float = ALPHA, min_months: int = MIN_MONTHS) -> DataFrame:
    """Ridge coefficients per series with more than ``min_months`` months of (t, month, y).

    Returns series, month_of_year 1–12, intercept, slope and seasonal_effect
    (0 for December and for a month absent from the fitted months).
    """
    h = history.select("series", "t", F.month("month").alias("moy"), F.col("y").cast("double").alias("y"))
    tot = h.groupBy("series").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum("t").cast("double").alias("St"),
        F.sum("y").alias("Sy"), F.sum(F.col("t").cast("double") * F.col("t")).alias("Stt"),
        F.sum(F.col("t") * F.col("y")).alias("Sty"), F.var_pop("t").alias("vt"),
    ).where(F.col("n") > min_months)
    per_month = h.where(F.col("moy") != 12).groupBy("series", "moy").agg(
        F.count(F.lit(1)).cast("double").alias("nm"), F.sum("t").cast("double").alias("Stm"), F.sum("y").alias("Sym"))
    pm = F.col("nm") / F.col("n")
    w = F.lit(1.0) / (F.col("nm") + F.lit(alpha) * pm * (F.lit(1.0) - pm))
    weighted = per_month.join(tot.select("series", "n"), "series").select(
        "series", "moy", "nm", "Stm", "Sym", w.alias("w"))
    corr = weighted.groupBy("series").agg(
        F.sum(F.col("w") * F.col("nm") * F.col("nm")).alias("c11"),
        F.sum(F.col("w") * F.col("nm") * F.col("Stm")).alias("c12"),
        F.sum(F.col("w") * F.col("Stm") * F.col("Stm")).alias("c22"),
        F.sum(F.col("w") * F.col("nm") * F.col("Sym")).alias("d1"),
        F.sum(F.col("w") * F.col("Stm") * F.col("Sym")).alias("d2"),
    )
    s = tot.join(corr, "series", "left").na.fill(0.0, ["c11", "c12", "c22", "d1", "d2"])
    a11 = F.col("n") - F.col("c11")
    a12 = F.col("St") - F.col("c12")
    a22 = F.col("Stt") + F.lit(alpha) * F.col("vt") - F.col("c22")
    r1 = F.col("Sy") - F.col("d1")
    r2 = F.col("Sty") - F.col("d2")
    det = a11 * a22 - a12 * a12
    coef = s.select(
        "series",
        ((r1 * a22 - a12 * r2) / det).alias("intercept"),
        ((a11 * r2 - a12 * r1) / det).alias("slope"),
    )
    months = coef.select("series", "intercept", "slope", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month_of_year"))
    effects = weighted.select("series", F.col("moy").alias("month_of_year"), "w", "nm", "Stm", "Sym")
    out = months.join(effects, ["series", "month_of_year"], "left")
    g = F.coalesce(F.col("w") * (F.col("Sym") - F.col("intercept") * F.col("nm") - F.col("slope") * F.col("Stm")), F.lit(0.0))
    return out.select("series", F.col("month_of_year").cast("int"), "intercept", "slope",
                      g.alias("seasonal_effect"))


def predict(points: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Add ``prediction`` (clipped at 0) to rows of (series, t, month) from fitted coefficients."""
    j = points.join(coefficients, (points["series"] == coefficients["series"])
                    & (F.month(points["month"]) == coefficients["month_of_year"]))
    raw = F.col("intercept") + F.col("slope") * F.col("t") + F.col("seasonal_effect")
    return j.select(points["*"], F.greatest(raw, F.lit(0.0)).alias("prediction"))


def forecast_backtest(history: DataFrame, holdout: int = HOLDOUT, alpha: float = ALPHA,
                      min_months: int = MIN_MONTHS) -> DataFrame:
    """Hold-out error per series: fit on all but the last ``holdout`` months, score those.

    mae is the mean absolute error of the clipped predictions; mape is
    100 × mean(|error| / actual) over held-out months with a non-zero actual
    (NULL if there is none); mean_actual is the mean held-out actual.  A
    series with ``min_months`` or fewer months gets one row of NULL metrics.
    """
    n = history.groupBy("series").agg(F.count(F.lit(1)).alias("_n"))
    h = history.join(n, "series")
    long_enough = h.where(F.col("_n") > min_months)
    train = long_enough.where(F.col("t") < F.col("_n") - holdout).drop("_n")
    test = long_enough.where(F.col("t") >= F.col("_n") - holdout).drop("_n")
    coef = fit_seasonal_ridge(train, alpha, min_months=0)
    err = predict(test, coef).select("series", "y", F.abs(F.col("prediction") - F.col("y")).alias("e"))
    metrics = err.groupBy("series").agg(
        F.avg("e").alias("mae"),
        (F.lit(100.0) * F.avg(F.when(F.col("y") != 0, F.col("e") / F.col("y")))).alias("mape"),
        F.avg("y").alias("mean_actual"),
    )
    return n.select("series").join(metrics, "series", "left").select(
        "series", "mae", "mape", "mean_actual").orderBy("series")


def forecast_demand(history: DataFrame, backtest: DataFrame, horizon: int = HORIZON, alpha: float = ALPHA,
                    band: float = BAND_FACTOR, min_months: int = MIN_MONTHS, digits: int | None = 1) -> DataFrame:
    """Actual months followed by a ``horizon``-month forecast with a band, per series.

    The model is refitted on all months.  For step h the band is
    ± ``band`` × back-test mae × √h around the clipped prediction, its lower
    end clipped at 0.  Series with ``min_months`` or fewer months give no rows.
    Values are rounded to ``digits`` decimals (``None`` keeps them unrounded).
    """
    coef = fit_seasonal_ridge(history, alpha, min_months)
    fitted = coef.select("series").distinct()
    last = history.groupBy("series").agg(F.max("month").alias("_last"), F.max("t").alias("_tlast")).join(fitted, "series")
    steps = last.select("series", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"), "_last", "_tlast")
    future = steps.select("series", "h", F.add_months("_last", F.col("h")).alias("month"),
                          (F.col("_tlast") + F.col("h")).alias("t"))
    pred = predict(future, coef).join(backtest.select("series", "mae"), "series", "left")
    half = F.lit(band) * F.col("mae") * F.sqrt(F.col("h").cast("double"))

    def r(c):
        return F.round(c, digits) if digits is not None else c

    fc = pred.select(
        "series", "month", r(F.col("prediction")).alias("new_matters"), F.lit("forecast").alias("type"),
        r(F.greatest(F.col("prediction") - half, F.lit(0.0))).alias("lower_80"),
        r(F.col("prediction") + half).alias("upper_80"),
    )
    actual = history.join(fitted, "series").select(
        "series", "month", r(F.col("y").cast("double")).alias("new_matters"), F.lit("actual").alias("type"),
        F.lit(None).cast("double").alias("lower_80"), F.lit(None).cast("double").alias("upper_80"),
    )
    return actual.unionByName(fc).orderBy("series", "month")


def forecast_monitor(history: DataFrame, horizon: int = HORIZON, alpha: float = ALPHA, min_months: int = MIN_MONTHS,
                     tolerance: float = 20.0, min_errors: int = 5) -> DataFrame:
    """The forecast as it would have been made after every past month, what came of it, and bands from past errors.

    A month diverged if it is more than ``tolerance`` percent off.  The band of a
    forecast made after some month covers 80% of the errors known by then at the
    same distance, once there are ``min_errors`` of them, and never narrows with
    distance.  All months of all series are replayed in one fit; a series of n
    months makes n (n + 1) / 2 rows, whatever the number of matters behind them.
    """
    cuts = history.where(F.col("t") >= min_months).select("series", F.col("month").alias("made_after"), F.col("t").alias("last"))
    replayed = history.join(cuts, "series").where("t <= last").select(F.struct("series", "made_after").alias("series"), "t", "month", "y")
    ahead = cuts.select("series", "made_after", "last", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead"))
    points = ahead.select(F.struct("series", "made_after").alias("series"), "ahead", (F.col("last") + F.col("ahead")).alias("t"),
                          F.add_months("made_after", F.col("ahead")).alias("month"))
    made = predict(points, fit_seasonal_ridge(replayed, alpha, min_months)).select("series.*", "ahead", "month", F.col("prediction").alias("forecast"))
    made = made.join(history.select("series", "month", F.col("y").cast("long").alias("actual")), ["series", "month"], "left")
    known_by = Window.partitionBy("series", "ahead").orderBy("month")
    errors = made.where("actual IS NOT NULL").select(
        "series", "ahead", F.col("month").alias("made_after"), F.sort_array(F.collect_list(F.abs(F.col("actual") - F.col("forecast"))).over(known_by)).alias("errors"))
    covering = F.when(F.size("errors") >= min_errors, F.expr("element_at(errors, cast((4 * size(errors) + 4) div 5 as int))"))  # the 80% mark
    nearer = Window.partitionBy("series", "made_after").orderBy("ahead").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    half = F.when(covering.isNotNull(), F.max(covering).over(nearer))
    off = F.lit(100.0) * (F.col("actual") - F.col("forecast")) / F.nullif("forecast", F.lit(0.0))
    banded = made.join(errors, ["series", "ahead", "made_after"], "left").withColumn("half", half).withColumn("pct_off", off)
    return banded.select(
        "series", "made_after", "month", "forecast", "actual", "pct_off", (F.abs("pct_off") > tolerance).alias("diverged"),
        F.greatest(F.col("forecast") - F.col("half"), F.when(F.col("half").isNotNull(), 0.0)).alias("lower_80"), (F.col("forecast") + F.col("half")).alias("upper_80"))


def demand_history(matters: DataFrame, key: str = "case_type") -> DataFrame:
    """The trimmed monthly series (series, month, y, t) that every forecast operator fits."""
    return trim_partial_months(demand_series(matters, key))


def forecast_summary(forecast_unrounded: DataFrame, backtest: DataFrame, clients: DataFrame, matters: DataFrame,
                     as_of: dt.date = AS_OF, series: str = ALL_SERIES, months: int = 12) -> DataFrame:
    """One row of headline demand figures for one series.

    demand_next_6m sums the unrounded forecast; mae and mape come from the
    back-test; avg_intake_l12m is the mean of new clients per month over the
    ``months`` calendar months ending with ``as_of``'s month (absent months
    count 0); monthly_gap subtracts the mean monthly workups completed (by
    opening month) over the same months.
    """
    end = F.last_day(F.lit(as_of))
    start = F.add_months(F.trunc(F.lit(as_of), "month"), -(months - 1))

    def in_window(c: str):
        return (F.col(c) >= start) & (F.col(c) <= end)

    demand = forecast_unrounded.where((F.col("series") == series) & (F.col("type") == "forecast")).agg(
        F.sum("new_matters").alias("demand_next_6m"))
    err = backtest.where(F.col("series") == series).agg(F.first("mae").alias("mae"), F.first("mape").alias("mape"))
    intake = clients.where(in_window("intake_date")).agg((F.count(F.lit(1)) / F.lit(float(months))).alias("avg_intake_l12m"))
    done = matters.where(in_window("date_opened")).agg(
        (F.count_if(F.col("workup_completed") == 1) / F.lit(float(months))).alias("_done"))
    row = with_scalars(with_scalars(with_scalars(demand, err), intake), done)
    return row.select("demand_next_6m", "mae", "mape", "avg_intake_l12m",
                      (F.col("avg_intake_l12m") - F.col("_done")).alias("monthly_gap"))
