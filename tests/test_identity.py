"""Learned client matching against all pairs of a small table."""

from __future__ import annotations

import itertools
import unicodedata
from collections import Counter

import numpy as np

from matterlens.operators import identity
from matterlens.plans import casework
from tests.conftest import ODD, SMALL, plan_of


def _plain(rows):
    """All pairs by pattern, and the weights and pairs that follow, with numpy over single pairs."""
    def norm(r):
        clean = lambda t: None if t is None else unicodedata.normalize("NFC", t.strip(" \t\n\r\f\v").lower())
        digits = "".join(ch for ch in r.phone or "" if ch.isdigit() and ch.isascii())
        return clean(r.first_name), clean(r.last_name), digits[-10:] if len(digits) >= 10 else None, r.date_of_birth, r.state

    people = [(r.client_id, norm(r)) for r in rows]
    pairs, patterns = [], []
    for (a, x), (b, y) in itertools.combinations(people, 2):
        pairs.append((min(a, b), max(a, b)))
        patterns.append([0.5 if p is None or q is None else float(p == q) for p, q in zip(x, y)])
    g, place, n = np.unique(np.array(patterns), axis=0, return_inverse=True, return_counts=True)
    agree, known = g == 1, g != 0.5
    p, m, u = 1 / len(people), np.full(5, 0.9), n @ agree / (n @ known)
    for _ in range(20_000):
        same = p * np.prod(np.where(known, np.where(agree, m, 1 - m), 1), axis=1)
        other = (1 - p) * np.prod(np.where(known, np.where(agree, u, 1 - u), 1), axis=1)
        w = same / (same + other)
        same, other = n * w, n * (1 - w)
        p, m, u = same.sum() / n.sum(), np.minimum(0.99, same @ agree / (same @ known)), other @ agree / (other @ known)
    return patterns, (p, m, u), {pair: w[k] for pair, k in zip(pairs, place.ravel()) if w[k] >= 0.1 and agree[k].any()}


def test_counts_weights_and_pairs_equal_all_pairs(spark, scratch):
    for source in (SMALL, ODD):
        claimants = spark.read.parquet(f"{source}/claimants.parquet").orderBy("client_id").limit(450).cache()
        patterns, (p, m, u), want = _plain(claimants.collect())
        people = identity.comparable_fields(claimants).cache()
        counts = identity.pattern_counts(people)
        plain = Counter((sum((v == 1) << i for i, v in enumerate(g)), sum((v != 0.5) << i for i, v in enumerate(g))) for g in patterns)
        assert {k: n for k, n in counts.items() if n} == dict(plain)
        weights = identity.learn_weights(counts, people.count())
        np.testing.assert_allclose([weights.p, *weights.m, *weights.u], [p, *m, *u], rtol=1e-5, atol=1e-9)
        got = {(r.client_id_1, r.client_id_2): r.match_probability for r in identity.likely_pairs(people, weights).collect()}
        assert set(got) == set(want) and all(abs(got[k] - want[k]) < 1e-5 for k in got)


def test_persons_are_chains_of_merged_pairs(spark, scratch):
    got = {r.client_id: r for r in casework.resolve_clients(spark, SMALL, out_dir=scratch).collect()}
    pairs = spark.read.parquet(f"{scratch}/match/pairs").collect()
    claimants = spark.read.parquet(f"{SMALL}/claimants.parquet")
    root = {r.client_id: r.client_id for r in claimants.collect()}
    merged = [(r.client_id_1, r.client_id_2) for r in pairs if r.decision == "merge"]
    assert merged and all(r.match_probability >= 0.95 for r in pairs if r.decision == "merge")
    for _ in root:
        before = dict(root)
        for a, b in merged:
            root[a] = root[b] = min(root[a], root[b])
        if before == root:
            break
    sizes = Counter(root.values())
    assert {k: (r.person_id, r.person_records) for k, r in got.items()} == {k: (v, sizes[v]) for k, v in root.items()}
    raw = {r.case_id: r for r in spark.read.parquet(f"{SMALL}/matters.parquet").collect()}
    for r in spark.read.parquet(f"{scratch}/matters").collect():
        assert r.client_id == root.get(raw[r.case_id].client_id, raw[r.case_id].client_id)
    assert spark.read.parquet(f"{scratch}/match/weights").count() == len(identity.FIELDS)


def test_without_clients_nothing_is_learned(spark):
    empty = identity.comparable_fields(spark.read.parquet(f"{SMALL}/claimants.parquet").limit(0))
    weights = identity.learn_weights(identity.pattern_counts(empty), 0)
    assert identity.likely_pairs(empty, weights).count() == 0


def test_single_rows_are_left_out_before_groups_are_summed(spark):
    # Made-up people: two agree on both names, the third shares nothing.
    people = spark.createDataFrame([("a", "ann", "lee", None, "1990-01-01", "CA"), ("b", "ann", "lee", "5550100200", None, "CA"), ("c", "bo", "ray", None, None, "NY")],
                                   ", ".join(f"{c} string" for c in ("client_id", *identity.FIELDS)))
    groups = identity.group_sizes(people)
    assert {r.shared: (r.n0, r.n4, r.n8) for r in groups.collect()} == {0: (3, 1, 1)} | {k: (2, 1, 1) for k in (1, 2, 3, 16, 17, 18, 19)}
    steps = plan_of(groups)
    assert steps.index("partial_sum") < steps.index("(rows#") < steps.index("Window")
