"""What open matters may settle for, and what good preparation of a file adds.

A mean per case type values a matter with every record on file like one that has
barely begun, and a plain comparison of well and badly prepared files credits
preparation with whatever else sets those matters apart.  Both are answered here
by comparing like with like.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matterlens.config import SETTLED
from matterlens.operators import dashboard, risk

# What was settled before the file was worked on; the quality of the file is not among it.
BACKGROUND = risk.FeatureSpec(numeric=("attorney_years_experience",))


@dataclass(frozen=True)
class ValueModel:
    """A forest for the logarithm of an amount, what it lacks on average, and how far amounts lie around it."""

    forest: PipelineModel
    mean_factor: float
    low_factor: float
    high_factor: float


def known_amounts(matters: DataFrame) -> DataFrame:
    """Cleaned matters that closed with a settlement above zero."""
    return matters.where((F.col("case_status") == SETTLED) & F.col("date_closed").isNotNull() & (F.col("settlement_amount") > 0))


def fit_values(rows: DataFrame, spec: risk.FeatureSpec = risk.FeatureSpec(), trees: int = 100, depth: int = 8, min_leaf: int = 10,
               seed: int = risk.SEED) -> ValueModel:
    """Fit on rows with ``case_id, amount, fold`` and features; the last fold only measures how far amounts lie off.

    The range is that of 80% of the matters in that fold, relative to their
    estimate, so it holds for matters that the forest has not seen.
    """
    last = F.col("fold") == rows.agg(F.max("fold")).first()[0]
    fitted_on = rows.where(~last)
    pre = risk.fit_preprocessing(fitted_on, spec)
    encoded = PipelineModel(stages=pre.stages).transform(fitted_on.repartition(risk.FIT_PARTITIONS, "case_id").sortWithinPartitions("case_id"))
    data = encoded.select(F.log("amount").alias("label"), "features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        forest = RandomForestRegressor(numTrees=trees, maxDepth=depth, minInstancesPerNode=min_leaf, seed=seed, maxMemoryInMB=risk.FOREST_NODE_MEMORY_MB).fit(data)
    finally:
        data.unpersist()
    model = PipelineModel(stages=[*pre.stages, forest])
    estimate = F.exp("prediction")
    off = model.transform(rows.where(last)).agg(
        (F.sum("amount") / F.sum(estimate)).alias("mean"), F.percentile(F.col("amount") / estimate, F.array(F.lit(0.1), F.lit(0.9))).alias("range")).first()
    return ValueModel(model, off["mean"], *off["range"])


def value_matters(rows: DataFrame, model: ValueModel, matters: DataFrame) -> DataFrame:
    """``case_id, held_out, actual_amount, predicted_amount, low_80, high_80, expected_value`` of rows with features.

    The expected value counts in how often matters of the type settle at all
    (``matters``: all cleaned ones).
    """
    rate = F.when(F.col("_resolved") == 0, 0.0).otherwise(F.col("_settled") / F.nullif("_resolved", F.lit(0)))
    rates = dashboard.expected_case_value_parts(matters).select(F.col("case_type").alias("of_type"), rate.alias("rate"))
    estimate, predicted = F.exp("prediction"), F.col("predicted_amount")
    valued = model.forest.transform(rows).select(
        "case_id", "held_out", "actual_amount", "case_type", (estimate * model.mean_factor).alias("predicted_amount"),
        (estimate * model.low_factor).alias("low_80"), (estimate * model.high_factor).alias("high_80"))
    return valued.join(rates, F.col("case_type") == F.col("of_type"), "left").select(
        "case_id", "held_out", "actual_amount", "predicted_amount", "low_80", "high_80", (predicted * F.col("rate")).alias("expected_value"))


def quality_cases(matters: DataFrame, settlements: DataFrame) -> DataFrame:
    """Matters as often as they were paid, with the amount (``paid``) and whether the file is of high quality, as the label."""
    paid = dashboard.settlement_vs_quality(matters, settlements).select("case_id", F.col("settlement_amount").cast("double").alias("paid"))
    high = F.coalesce(dashboard.high_quality(), F.lit(False)).cast("int")
    return matters.withColumn(risk.LABEL, high).join(paid, "case_id")


def settlement_effect(cases: DataFrame) -> DataFrame:
    """Mean difference between high-quality and other cases, plain and weighted so that both groups stand for all cases.

    ``cases`` has ``label, paid`` and ``proba``, the chance of high quality given
    everything else; a rare kind of case counts for the more alike ones it stands for.
    """
    high = F.col("label") == 1
    weight = F.when(high, F.try_divide(F.lit(1.0), F.col("proba"))).otherwise(F.try_divide(F.lit(1.0), 1 - F.col("proba")))

    def mean(group, weights):
        return F.try_divide(F.sum(F.when(group, weights * F.col("paid"))), F.sum(F.when(group, weights)))

    return cases.agg(
        F.count_if(high).alias("high_quality_cases"), F.count_if(~high).alias("other_cases"),
        (mean(high, F.lit(1.0)) - mean(~high, F.lit(1.0))).alias("plain_difference"), (mean(high, weight) - mean(~high, weight)).alias("adjusted_difference"))
