"""Periodic runs against a comparison of every word with the words after it."""

from __future__ import annotations

import random
import time

from matterlens.llm import periodic_runs
from matterlens.llm.periodic_runs import find_runs, run_report, word_runs, without_repeats


def _plain(words, shortest):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for at in range(len(words) - period + 1):
            if at == len(words) - period or words[at] != words[at + period]:
                if at + period - start >= max(shortest, 3 * period):
                    found.setdefault((start, at + period), period)
                start = at + 1
    return sorted(((s, e, p) for (s, e), p in found.items()), key=lambda run: (run[0], run[2]))


def _texts():
    rng = random.Random(11)
    for n in range(600):
        letters = "abcdefgh"[:rng.choice([1, 2, 3, 8])]
        words = [rng.choice(letters) for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(4)):
            part = [rng.choice(letters) for _ in range(rng.randrange(1, 14))]
            words += (part * 9)[:rng.randrange(1, 9 * len(part))] + [rng.choice(letters) for _ in range(rng.randrange(6))]
        yield words * rng.choice([1, 1, 2, 4])


def test_runs_equal_a_comparison_of_all_words():
    for words in _texts():
        for shortest in (6, 24, 25):
            assert word_runs(words, shortest) == _plain(words, shortest), words


def test_collapsing_drops_what_repeats():
    for words in _texts():
        runs = word_runs(words)
        dropped = {i for s, e, p in runs for i in range(s + p, e)}
        assert without_repeats(words, runs) == [w for i, w in enumerate(words) if i not in dropped]


def test_re_pair_derives_its_text():
    for words in _texts():
        text = [ord(w) for w in words]
        sequence, rules = periodic_runs.re_pair(text)
        expand = lambda s: expand(rules[s][0]) + expand(rules[s][1]) if s in rules else [s]
        assert [w for s in sequence for w in expand(s)] == text
        pairs = list(zip(sequence, sequence[1:]))
        assert all(a == b for a, b in pairs if pairs.count((a, b)) > 1)  # none occurs twice without overlap


def test_long_texts_take_time_by_their_length():
    rng = random.Random(2)
    began = time.monotonic()
    assert word_runs(["a"] * 100_000) == [(0, 100_000, 1)]
    half = [rng.choice("ab") for _ in range(20_000)]
    assert (0, 60_000, 20_000) in word_runs(half * 3)
    assert time.monotonic() - began < 60


def test_report_of_odd_rows(spark):
    # Made-up texts.
    rows = [(1, "x " * 30 + "end", 0), (1, "x " * 30 + "end", 0), (2, None, 0), (3, "", 0), (None, " \n", 0), (4, "a b c\t" * 8 + "y " * 40, 0), (5, "one word " * 5, 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = run_report(df).collect()
    assert [tuple(r)[:6] for r in got if r.doc_id == 1] == [(1, 1, 0, 30, 1, 30_000)] * 2
    assert {tuple(r)[1:6] for r in got if r.doc_id in (2, 3, 5, None)} == {(0, None, None, None, None)}
    assert [tuple(r)[1:6] for r in got if r.doc_id == 4] == [(2, 24, 40, 1, 40_000)]
    assert {r.doc_id: r.collapsed for r in find_runs(df).collect()}[4] == "a b c y"
    assert find_runs(df.limit(0)).count() == 0
