"""Document quality by Bradley-Terry ranking.

A document's strength is a weighted sum of features of its text.  The weights
are learnt from preference pairs, each a good and a bad labelled document, by
logistic loss on the difference of their features.  The documents are then cut
at the score quantile that equals the share of bad documents among the labels:
strengths are turned into scores between 0 and 1 such that the cut has the
score ``THRESHOLD``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matterlens.llm.labelled import held_out, training_sample
from matterlens.llm.storage import read_table

THRESHOLD = 0.3
_ORDINARY = b".,;:'\"()-?"
_PAIRS_PER_DOCUMENT = 20


def _byte_groups() -> np.ndarray:
    """Rows that sum a byte histogram into letters, capitals, digits, blanks, ordinary marks, other marks and the rest."""
    groups = np.zeros((7, 256))
    for b in range(256):
        c = chr(b)
        kind = (6 if b > 127 else 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit()
                else 3 if c.isspace() else 4 if b in _ORDINARY else 5)
        groups[kind, b] = 1
    return groups


_GROUPS = _byte_groups()


def text_features(text: str) -> np.ndarray:
    """Features of a whole text: length, kinds of characters, and how varied its words and lines are."""
    data = text.encode("utf-8")
    words, lines = data.split(), data.split(b"\n")
    counts = _GROUPS @ np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = counts / max(1, len(data))
    n = max(1, len(words))
    return np.array([
        math.log1p(len(words)), *shares, *np.sqrt(shares),
        len(set(words)) / n, math.log(n) * len(set(words)) / n, len(data) / n / 10 if n < len(data) else 1.0,
        len(set(lines)) / len(lines), float(not words),
    ])


@dataclass(frozen=True)
class QualityModel:
    """Weights of the standardised features, and how strengths become scores."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float
    slope: float

    def strength(self, features: np.ndarray) -> np.ndarray:
        """Bradley-Terry strengths of rows of features."""
        return np.clip((features - self.mean) / self.scale, -8, 8) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """Scores between 0 and 1; the cut has the score ``THRESHOLD``."""
        above = self.slope * (self.strength(features) - self.cut) + math.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(above, -30, 30)))


def fit_pairs(features: np.ndarray, good: np.ndarray, seed: int = 42, ridge: float = 1e-2) -> QualityModel:
    """Learn strengths from seeded preference pairs of good over bad rows.

    With labels of one kind only there are no pairs: all strengths are then 0
    and every document gets the same score, 1/2 if the labels are good and 0.1
    if they are bad or there are none.
    """
    if not good.any() or good.all():
        width = features.shape[1] if features.ndim == 2 else len(text_features(""))
        cut = -math.log(7 / 3) if good.any() else math.log(27 / 7)
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), cut, 1.0)
    mean, scale = features.mean(axis=0), features.std(axis=0)
    scale[scale < 1e-9] = 1
    rows = np.clip((features - mean) / scale, -8, 8)
    random, ups, downs = np.random.default_rng(seed), np.flatnonzero(good), np.flatnonzero(~good)
    ups = np.concatenate([np.repeat(ups, _PAIRS_PER_DOCUMENT), random.choice(ups, len(downs) * _PAIRS_PER_DOCUMENT)])
    downs = np.concatenate([random.choice(downs, len(ups) - len(downs) * _PAIRS_PER_DOCUMENT), np.repeat(downs, _PAIRS_PER_DOCUMENT)])
    total, gradient_of = len(ups), np.zeros(rows.shape[1])
    weights = gradient_of.copy()
    for _ in range(30):
        gradient, curve = ridge * weights, ridge * np.eye(len(weights))
        for k in range(0, total, 50_000):
            pairs = rows[ups[k:k + 50_000]] - rows[downs[k:k + 50_000]]
            miss = 1 / (1 + np.exp(np.clip(pairs @ weights, -30, 30)))
            gradient = gradient - pairs.T @ miss / total
            curve = curve + (pairs * (miss * (1 - miss))[:, None]).T @ pairs / total
        step = np.linalg.solve(curve, gradient)
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    strengths = rows @ weights
    return QualityModel(mean, scale, weights, float(np.quantile(strengths, 1 - good.mean(), method="midpoint")), 1.0)


def train_quality(documents: DataFrame, labels: DataFrame, most: int = 20_000) -> QualityModel:
    """Fit on at most ``most`` labelled documents that are not held out (label column ``quality``)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(text.as_py()).tolist() for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column(1)], ["features", "label"])

    sample = training_sample(documents, labels, "quality", most)
    rows = sample.mapInArrow(measure, "features array<double>, label int").collect()
    rows.sort()
    return fit_pairs(np.array([r.features for r in rows]), np.array([r.label == 1 for r in rows], bool))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_score`` to ``documents`` (which must not have one); a null text scores as an empty one."""

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        return pd.Series([float(model.score(text_features(text or ""))) for text in texts])

    return documents.withColumn("quality_score", score("text"))


def keep_good(documents: DataFrame, model: QualityModel) -> DataFrame:
    """The documents that score at least ``THRESHOLD``, with their own columns."""
    row = documents.select("text", F.struct("*").alias("row"))
    return score_quality(row, model).where(F.col("quality_score") >= THRESHOLD).select("row.*")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of all documents; labels of held-out documents are never learnt from."""
    documents = read_table(spark, source_dir, "documents")
    model = train_quality(documents, read_table(spark, source_dir, "labels"))
    return score_quality(documents.select("doc_id", "text"), model).select(
        F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"),
        F.col("quality_score").alias("score"), (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"),
    )
