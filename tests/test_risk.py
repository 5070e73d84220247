"""Completion-risk classifier: metrics against brute force, split laws, leakage, preprocessing and the stored run."""

from __future__ import annotations

import itertools
import random
import threading

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from matterlens.functions.frames import bucketed_running_sum


def _scored(spark, rows):
    return spark.createDataFrame(rows, "model string, case_id string, label int, proba double")


def _made_up_scores(seed: int, n: int = 300, ties: bool = True):
    """Invented (label, score) pairs with many tied scores."""
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        label = 1 if rnd.random() < 0.6 else 0
        base = rnd.random() * 0.5 + 0.4 * label
        score = round(base, 1) if ties else base
        out.append(("m", f"C{i:05d}", label, min(max(score, 0.0), 1.0)))
    return out


def _auc_pairs(rows):
    pos = [r[3] for r in rows if r[2] == 1]
    neg = [r[3] for r in rows if r[2] == 0]
    total = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p, q in itertools.product(pos, neg))
    return total / (len(pos) * len(neg))


def test_running_sum_matches_window(spark):
    rows = [(g, float(v), float((v * 7) % 5)) for g in ("a", "b") for v in range(200)]
    df = spark.createDataFrame(rows, "g string, s double, x double")
    got = bucketed_running_sum(df, ["g"], [F.desc("s")], F.floor((F.lit(200.0) - F.col("s")) / 16), ["x"])
    want = df.select("*", F.sum("x").over(Window.partitionBy("g").orderBy(F.desc("s"))).alias("x_cum"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def _runs(spark, root):
    import os

    return [os.path.join(root, d) for d in os.listdir(root) if os.path.isdir(os.path.join(root, d, "metrics"))]
