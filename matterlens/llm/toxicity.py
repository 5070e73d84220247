"""Toxic passages by a subsequence string kernel and a support vector machine.

The kernel of two strings counts the four-letter subsequences they share, a
subsequence weighing less the wider it is spread, so an insult with inserted or
changed letters still resembles the plain one.  Marks inside words and blanks
between single letters do not count as letters at all, and long words are also read
by every second and every third letter.  A text is compared stretch by
stretch (``STRETCH`` characters, at every position) with a few landmark strings;
the Nystroem method turns these kernel values into coordinates in which a linear
support vector machine is trained.

Labels mark documents, so the sentence that earns a label has to be found: in
every labelled text the most toxic stretch under the present machine stands for
the text, and the machine is trained again on all stretches found so far.

As the machine is linear in the kernel, its landmarks fold into one table with a
weight per subsequence.  Scoring a text is then a running sum over its whole
length, whatever the number of landmarks.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matterlens.llm.labelled import held_out, training_sample
from matterlens.llm.storage import read_table, stored

STRETCH = 20
_DECAY = 0.7
_STEPS = (1, 2, 3)  # how far on a subsequence's next letter may be, so up to two letters between are bridged
_SPREAD = (2, 3)  # words are also read by every second and every third letter
_CLASSES = 32
_BLANK = 26
_TABLE = _CLASSES ** 4
_GRAM = 5
_PART = 1 << 20
_SPELLED = re.compile(r"(?<![^\W_])([^\W_])[ \t]+(?=[^\W_](?![^\W_]))")


def _letter_classes() -> np.ndarray:
    """Letters a-z have a class each, blanks and digits one, other letters share four; marks have none (-1)."""
    classes = np.array([28 + k % 4 if chr(k).isalpha() else -1 for k in range(0x250)], np.int32)
    classes[97:123] = np.arange(26)
    classes[48:58] = 27
    classes[[9, 10, 11, 12, 13, 32]] = _BLANK
    return classes


_LETTERS = _letter_classes()


def plain(text: str) -> str:
    """The text in lower case between blanks, with letters that blanks set apart put together."""
    return f" {_SPELLED.sub(r'\1', text.lower())} "


def letter_classes(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The classes of the letters of a plain text, and their places in it."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    classes = np.where(points < len(_LETTERS), _LETTERS[np.minimum(points, len(_LETTERS) - 1)], 28 + (points % 4).astype(np.int32))
    places = np.flatnonzero(classes >= 0)
    return classes[places], places


def thinned_words(letters: np.ndarray) -> np.ndarray:
    """Every second and every third letter of each word of a plain text, from each possible first letter on.

    Only words that keep four letters, as many as a subsequence has, are of use.
    """
    blanks = np.flatnonzero(letters == _BLANK)
    sizes = np.diff(blanks, append=len(letters))
    size, place = np.repeat(sizes, sizes) - 1, np.arange(len(letters)) - np.repeat(blanks, sizes) - 1
    long = size > 3 * min(_SPREAD)
    letters, size, place = letters[long], size[long], place[long]
    read = [letters[((place < 0) | (place % step == first)) & (size > first + 3 * step)] for step in _SPREAD for first in range(step)]
    return np.concatenate([*read, [_BLANK]])


def _subsequences(letters: np.ndarray, steps: tuple[int, ...] = _STEPS) -> Iterator[tuple[np.ndarray, float]]:
    """Numbers of the subsequences that start at each position, and their weight, by step sizes."""
    letters, n = letters.astype(np.int64), len(letters)
    pairs = {step: letters[:-step] * _CLASSES + letters[step:] for step in steps}
    heads = {step: pair * _CLASSES ** 2 for step, pair in pairs.items()}
    for a, b, c in product(steps, repeat=3):
        end = n - a - b - c
        if end > 0:
            yield heads[a][:end] + pairs[c][a + b:], _DECAY ** (a + b + c - 3)


def features(text: str) -> dict[int, float]:
    """The weighted subsequences of a short plain string."""
    found: dict[int, float] = {}
    for numbers, weight in _subsequences(letter_classes(text)[0]):
        for number in numbers.tolist():
            found[number] = found.get(number, 0.0) + weight
    return found


def kernel(a: dict[int, float], b: dict[int, float]) -> float:
    """The kernel of two strings given by their features."""
    return sum(weight * b[number] for number, weight in a.items() if number in b)


@dataclass(frozen=True)
class ToxicityModel:
    """The folded machine: a weight per subsequence, its offset, and the logistic curve of its margins."""

    table: np.ndarray
    offset: float = 0.0
    slope: float = 1.0
    shift: float = 0.0

    def _worst(self, letters: np.ndarray, most: int = 1, steps: tuple[int, ...] = _STEPS) -> list[tuple[float, int]]:
        """The highest margins of stretches of letters that do not overlap, and the number of their first letter."""
        found = []
        for start in range(0, max(1, len(letters)), _PART):
            part = letters[start:start + _PART + STRETCH + 3 * max(steps)]
            gained = np.zeros(len(part) + 1)
            for numbers, weight in _subsequences(part, steps):
                gained[1:len(numbers) + 1] += weight * self.table[numbers]
            total = np.cumsum(gained)[:_PART + STRETCH + 1]
            reach = total[STRETCH:] - total[:-STRETCH] if len(total) > STRETCH else total[-1:]
            for _ in range(most):
                k = int(np.argmax(reach))
                if reach[k] == -np.inf:
                    break
                found.append((float(reach[k]) + self.offset, start + k))
                reach[max(0, k - STRETCH):k + STRETCH] = -np.inf
        return sorted(found, reverse=True)[:most]

    def worst_stretches(self, text: str, most: int = 1) -> list[tuple[float, int]]:
        """The highest margins of stretches of a plain text that do not overlap, and where each begins."""
        letters, places = letter_classes(text)
        return [(margin, int(places[k]) if len(places) else 0) for margin, k in self._worst(letters, most)]

    def score(self, text: str) -> float:
        """Between 0 and 1, higher if the text is likelier to be toxic.

        A word with a letter or two put between all its letters shows whole when only
        every second or third one is read, so these readings count as well.
        """
        letters = letter_classes(plain(text))[0]
        margin = max(self._worst(letters)[0][0], self._worst(thinned_words(letters), steps=_STEPS[:2])[0][0])
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * margin + self.shift))))


def choose_landmarks(sample: DataFrame, most: int) -> list[str]:
    """Short strings that toxic texts hold oftener than others, none too like another."""

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, 256):
                rows = batch.slice(part, 256)
                found = {1: Counter(), 0: Counter()}
                for text, label in zip(rows.column(0), rows.column(1).to_pylist()):
                    text = plain(text.as_py())
                    found[int(label == 1)].update({text[k:k + _GRAM] for k in range(len(text) - _GRAM + 1)})
                every = found[0] + found[1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(every, pa.string()), pa.array([found[1][g] for g in every], pa.int64()), pa.array(every.values(), pa.int64())],
                    ["gram", "toxic", "texts"],
                )

    totals = sample.agg(F.count("*"), F.sum(F.col("label").eqNullSafe(1).cast("int"))).first()
    texts, toxic = totals[0], totals[1] or 0
    counts = sample.mapInArrow(grams, "gram string, toxic long, texts long").groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
    expected = F.col("texts") * (toxic / max(1, texts))
    surplus = (F.col("toxic") - expected) / F.sqrt(expected + 1)
    ranked = counts.where(F.col("gram").rlike(r"^ ?\S+ ?$")).withColumn("surplus", surplus).orderBy(F.col("surplus").desc(), "gram").limit(40 * most).collect()
    chosen: list[tuple[str, dict[int, float]]] = []
    for row in ranked:
        own = features(row["gram"])
        norm = kernel(own, own)
        if norm and all(kernel(own, other) < 0.5 * math.sqrt(norm * kernel(other, other)) for _, other in chosen):
            chosen.append((row["gram"], own))
        if len(chosen) == most:
            break
    return [gram for gram, _ in chosen]


def fit_margin(rows: np.ndarray, signs: np.ndarray, cost: float = 10.0) -> np.ndarray:
    """Linear support vector machine with squared hinge loss and an offset (last weight), both classes weighing alike."""
    rows = np.hstack([rows, np.ones((len(rows), 1))])
    share = np.where(signs > 0, 0.5 / max(1, (signs > 0).sum()), 0.5 / max(1, (signs < 0).sum())) * cost * 100
    weights = np.zeros(rows.shape[1])
    keep = np.eye(len(weights))
    keep[-1, -1] = 1e-6
    for _ in range(50):
        inside = signs * (rows @ weights) < 1
        active = rows[inside] * share[inside][:, None]
        new = np.linalg.solve(keep + active.T @ rows[inside], active.T @ signs[inside])
        weights, moved = 0.5 * (weights + new), np.abs(new - weights).max()
        if moved < 1e-6:
            break
    return weights


def _fit_curve(margins: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from margins to probabilities; the slope stays positive."""
    rows, at = np.stack([margins, np.ones_like(margins)], axis=1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ at, -30, 30)))
        gradient = rows.T @ (p - toxic) + 1e-2 * at
        at = at - 0.7 * np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 1e-2 * np.eye(2), gradient)
    return max(float(at[0]), 1e-3), float(at[1])


def train_toxicity(documents: DataFrame, labels: DataFrame, most: int = 6_000, landmarks: int = 96, rounds: int = 5) -> ToxicityModel:
    """Fit on at most ``most`` labelled documents that are not held out (label column ``toxic``).

    Only the worst few stretches of each text reach the driver.  Without labels of
    both kinds every text gets the score 0.5 (no clean ones) or close to 0.
    """
    sample = stored(training_sample(documents, labels, "toxic", most).repartition(16), "toxicity-sample")
    strings = choose_landmarks(sample, landmarks)
    model = ToxicityModel(np.zeros(_TABLE, np.float32))
    own = [features(s) for s in strings]
    if not strings:
        return replace(model, shift=-5.0)
    norms = np.sqrt([kernel(f, f) for f in own])
    among = np.array([[kernel(a, b) for b in own] for a in own]) / np.outer(norms, norms)
    values, vectors = np.linalg.eigh(among)
    project = vectors / np.sqrt(np.maximum(values, 1e-3))

    holders: dict[int, list[tuple[int, float]]] = {}
    for k, f in enumerate(own):
        for number, value in f.items():
            holders.setdefault(number, []).append((k, value / norms[k]))

    def against(f: dict[int, float]) -> np.ndarray:
        row = np.zeros(len(own))
        for number in f.keys() & holders.keys():
            for k, value in holders[number]:
                row[k] += f[number] * value
        return row

    def fold(weights: np.ndarray) -> np.ndarray:
        table = np.zeros(_TABLE, np.float32)
        for f, weight in zip(own, weights / norms):
            for number, value in f.items():
                table[number] += weight * value
        return table

    model = replace(model, table=fold(np.ones(len(own))))
    clean: set[str] = set()
    for turn in range(rounds + 1):
        found = _worst_stretches(sample, model)
        worst = np.array([margins[0] for _, margins, _ in found])
        toxic = np.array([label == 1 for label, _, _ in found], bool)
        if toxic.all() or not toxic.any():
            return ToxicityModel(np.zeros(_TABLE, np.float32), shift=0.0 if toxic.any() else -5.0)
        if turn == rounds:
            break
        usual = np.quantile(worst[~toxic], 0.99)
        clean |= {s for label, _, stretches in found if label != 1 for s in stretches}
        marked = {s for label, margins, stretches in found if label == 1 for k, s in enumerate(stretches) if k == 0 or margins[k] > usual}
        examples = [*sorted(clean), *sorted(marked)]
        rows = np.array([against(features(s)) for s in examples]) @ project
        weights = fit_margin(rows, np.repeat([-1.0, 1.0], [len(clean), len(marked)]))
        model = ToxicityModel(fold(project @ weights[:-1]), float(weights[-1]))
    slope, shift = _fit_curve(worst, toxic.astype(float))
    return replace(model, slope=slope, shift=shift)


def _worst_stretches(sample: DataFrame, model: ToxicityModel, most: int = 5) -> list[tuple[int, list[float], list[str]]]:
    """Label, margins and wordings of the worst stretches of every sampled text."""
    shared = sample.sparkSession.sparkContext.broadcast(model)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [plain(t.as_py()) for t in batch.column(0)]
            worst = [shared.value.worst_stretches(t, most if label == 1 else 1) for t, label in zip(texts, batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([[m for m, _ in w] for w in worst], pa.list_(pa.float64())),
                 pa.array([[t[at:at + STRETCH + 3 * max(_STEPS)] for _, at in w] for t, w in zip(texts, worst)], pa.list_(pa.string()))],
                ["label", "margins", "stretches"],
            )

    return sorted(tuple(r) for r in sample.mapInArrow(find, "label int, margins array<double>, stretches array<string>").collect())


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` to ``documents`` (which must not have one); a null text scores as an empty one."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        return pd.Series([shared.value.score(text or "") for text in texts], dtype="float64")

    return documents.withColumn("toxicity", score("text"))


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with their own columns."""
    row = documents.select("text", F.struct("*").alias("row"))
    return score_toxicity(row, model).where(F.col("toxicity") < threshold).select("row.*")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of all documents; labels of held-out documents are never learnt from."""
    documents = read_table(spark, source_dir, "documents")
    model = train_toxicity(documents, read_table(spark, source_dir, "labels"))
    return score_toxicity(documents.select("doc_id", "text"), model).select(
        F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
