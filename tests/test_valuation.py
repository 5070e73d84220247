"""Values of open matters, monthly scores and the effect of file quality."""

from __future__ import annotations

import datetime as dt

import numpy as np

from matterlens.operators import valuation


def test_weighting_recovers_a_planted_effect(spark):
    # Made-up cases: large ones are better prepared, and preparation adds 10.
    rows = [(high, size + 10.0 * high, 0.8 if size else 0.2) for size, counts in ((0, (80, 20)), (1000, (20, 80))) for high in (0, 1) for _ in range(counts[high])]
    got = valuation.settlement_effect(spark.createDataFrame(rows, "label int, paid double, proba double")).first()
    assert got.plain_difference > 500 and abs(got.adjusted_difference - 10) < 1e-6
    alone = valuation.settlement_effect(spark.createDataFrame(rows, "label int, paid double, proba double").where("label = 1")).first()
    assert alone.other_cases == 0 and alone.plain_difference is None and alone.adjusted_difference is None
