"""How long matters take to complete workup, when many are still under way.

A matter that has not completed only says that it took at least this long, so
plain means over completed matters are too short.  The curve below (Kaplan and
Meier) and the proportional hazards model (Cox, tied days by Breslow's form,
ridge penalty) count such matters for as long as they were watched.

The model needs only sums per day and one sum of outer products per step, which
Spark adds up over all rows; the driver solves for the coefficients.  Days are
bounded by the age of the firm, features by the encoded categories.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matterlens.config import AS_OF
from matterlens.operators.cleaning import CLEAN_TABLES_SQL


def watched_days(as_of: dt.date = AS_OF) -> Column:
    """Days from opening to completion, or to the last day on which the matter was seen incomplete."""
    seen = F.coalesce(F.col("date_closed"), F.lit(as_of))
    end = F.when(F.col("workup_completed") == 1, F.col("workup_completed_date")).when(F.col("workup_completed") == 0, seen)
    return F.datediff(end, F.col("date_opened"))


def completion_curve(matters: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Share of matters per case type that complete workup within any number of days.

    Matters without a usable day (NULL or negative) are left out.  The windows
    run over one row per case type and day, not over matters.
    """
    days = matters.select("case_type", "workup_completed", watched_days(as_of).alias("day")).where("day >= 0")
    counts = days.groupBy("case_type", "day").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("workup_completed") == 1).alias("completed"))
    of_type = Window.partitionBy("case_type").orderBy("day")
    at_risk = F.sum("n").over(of_type.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    left = F.product(F.lit(1.0) - F.col("completed") / F.col("at_risk")).over(of_type.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counts.withColumn("at_risk", at_risk).withColumn("completed_share", F.lit(1.0) - left).where("completed > 0").select(
        "case_type", "day", "at_risk", "completed", "completed_share")


COMPLETION_CURVE_SQL = f"""WITH {CLEAN_TABLES_SQL},
seen AS (
  SELECT case_type, workup_completed,
         CAST((CASE workup_completed WHEN 1 THEN workup_completed_date
                                     WHEN 0 THEN coalesce(date_closed, DATE '{AS_OF.isoformat()}') END) - date_opened AS INTEGER) AS day
  FROM matters_clean),
events AS (SELECT DISTINCT case_type, day FROM seen WHERE workup_completed = 1 AND day >= 0),
steps AS (
  SELECT e.case_type, e.day, count(*) AS at_risk,
         count(*) FILTER (WHERE s.day = e.day AND s.workup_completed = 1) AS completed
  FROM events e JOIN seen s ON s.case_type IS NOT DISTINCT FROM e.case_type AND s.day >= e.day
  GROUP BY ALL)
SELECT case_type, day, at_risk, completed,
       1 - product(1 - completed / at_risk) OVER (PARTITION BY case_type ORDER BY day) AS completed_share
FROM steps"""


@dataclass(frozen=True)
class HazardModel:
    """Coefficients, the mean features they are measured from, and the cumulative baseline hazard by day."""

    coefficients: np.ndarray
    mean: np.ndarray
    days: np.ndarray
    hazard: np.ndarray

    def relative_hazard(self, features: np.ndarray) -> np.ndarray:
        """How much faster than a mean matter each row of features completes."""
        return np.exp((features - self.mean) @ self.coefficients)

    def median_day(self, relative_hazard: np.ndarray, age: np.ndarray) -> np.ndarray:
        """First day after ``age`` by which half of such matters, incomplete at ``age``, complete; -1 if there is none."""
        if not len(self.days):
            return np.full(len(age), -1)
        so_far = np.concatenate([[0.0], self.hazard])[np.searchsorted(self.days, age, "right")]
        found = np.searchsorted(self.hazard, so_far + np.log(2) / relative_hazard)
        return np.where(found < len(self.days), self.days[np.minimum(found, len(self.days) - 1)], -1)


def _added(rows: DataFrame, shape: tuple[int, int], cells: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of a matrix per block of (step, completed, features); each task sends its own sum once."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(shape)
        for batch in batches:
            if len(batch):
                total += cells(batch["step"].to_numpy(), batch["completed"].to_numpy(), np.stack(batch["features"].to_numpy()))
        i, j = np.nonzero(total)
        yield pd.DataFrame({"i": i, "j": j, "value": total[i, j]})

    sums = rows.mapInPandas(partial, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros(shape)
    total[sums["i"].to_numpy(), sums["j"].to_numpy()] = sums["value"].to_numpy()
    return total


def fit_hazards(rows: DataFrame, width: int, ridge: float = 1.0, most_steps: int = 30) -> HazardModel:
    """Fit coefficients by Newton's method on ``day int, completed int, features array<double>`` (``width`` long).

    Minimises ridge/2 times the squared length of the coefficients minus the log
    partial likelihood.  Each step passes over the rows twice.  Store or
    persist them first.  Without a completed row all coefficients are 0.
    """
    per_day = rows.groupBy("day").agg(F.sum("completed").alias("completed")).orderBy("day").toPandas()
    ends = per_day[per_day["completed"] > 0]
    days, completed = ends["day"].to_numpy(np.int64), ends["completed"].to_numpy(float)
    n, size = len(days), rows.count()
    if not n:
        return HazardModel(np.zeros(width), np.zeros(width), days, completed)

    @F.pandas_udf("int")
    def last_step(day: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(days, day.to_numpy(), "right"))

    # step k: still at risk on the first k days on which a matter completes
    placed = rows.select(last_step("day").alias("step"), "completed", "features")
    sums = _added(placed, (2, width), lambda step, done, x: np.stack([x.sum(axis=0), x[done == 1].sum(axis=0)]))
    mean, events = sums[0] / size, sums[1] - completed.sum() * sums[0] / size

    def at_risk(beta: np.ndarray) -> np.ndarray:
        """Per day of completion: the summed hazard of the matters at risk, and their features weighted by it."""

        def cells(step, done, x):
            x = x - mean
            hazard = np.exp(x @ beta)
            total = np.zeros((n + 1, width + 1))
            np.add.at(total, step, np.column_stack([hazard, x * hazard[:, None]]))
            return total

        return np.cumsum(_added(placed, (n + 1, width + 1), cells)[:0:-1], axis=0)[::-1]

    beta, step, best, sums = np.zeros(width), np.zeros(width), np.inf, None
    for _ in range(most_steps):
        tried = at_risk(beta + step)
        loss = ridge / 2 * ((beta + step) ** 2).sum() - events @ (beta + step) + completed @ np.log(tried[:, 0])
        if loss > best + 1e-9 * abs(best):
            step = step / 2
            continue
        beta, best, sums = beta + step, loss, tried
        means = sums[:, 1:] / sums[:, :1]
        reached = np.concatenate([[0.0], np.cumsum(completed / sums[:, 0])])

        def outer(at, done, x, beta=beta, reached=reached):
            x = x - mean
            return (x * (np.exp(x @ beta) * reached[at])[:, None]).T @ x

        curve = ridge * np.eye(width) + _added(placed, (width, width), outer) - (means * completed[:, None]).T @ means
        step = np.linalg.solve(curve, events - ridge * beta - completed @ means)
        if np.abs(step).max() < 1e-8:
            break
    return HazardModel(beta, mean, days, np.cumsum(completed / sums[:, 0]))


def predict_completion(open_matters: DataFrame, model: HazardModel, as_of: dt.date = AS_OF) -> DataFrame:
    """``case_id, relative_hazard, predicted_completion_date`` of rows with ``date_opened`` and ``features``.

    The date is the first after ``as_of`` by which the matter has completed with a
    chance of at least one half, given that it had not by ``as_of``; NULL if none is.
    """

    @F.pandas_udf("relative_hazard double, day int")
    def predicted(features: pd.Series, age: pd.Series) -> pd.DataFrame:
        if not len(age):
            return pd.DataFrame({"relative_hazard": np.zeros(0), "day": np.zeros(0, int)})
        relative = model.relative_hazard(np.stack(features.to_numpy()))
        return pd.DataFrame({"relative_hazard": relative, "day": model.median_day(relative, age.to_numpy())})

    scored = open_matters.select("case_id", "date_opened", predicted("features", F.datediff(F.lit(as_of), "date_opened")).alias("p"))
    due = F.when(F.col("p.day") >= 0, F.date_add("date_opened", F.col("p.day")))
    return scored.select("case_id", "p.relative_hazard", due.alias("predicted_completion_date"))
