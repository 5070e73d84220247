"""Which client records belong to one person, with weights learned from the records themselves.

Equal names say more than equal states, and how much more can be learned without
labelled examples: pairs of records are a mixture of the same person and of
different people, and each field agrees more often in one kind than in the other
(Fellegi and Sunter's model, fitted by expectation maximisation).

The fit counts all pairs without forming them.  The number of pairs that agree on
a set of fields follows from the sizes of the groups that share those values, and
the number with exactly one pattern of agreement from adding and subtracting such
counts.  Pairs are only formed where agreement alone makes a match likely.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matterlens.functions.components import connected_components
from matterlens.functions.keys import OUTER_WHITESPACE
from matterlens.operators.matching import PHONE_DIGITS, composed

FIELDS = ("first_name", "last_name", "phone", "date_of_birth", "state")
MERGE_FROM = 0.95
REVIEW_FROM = 0.1
LARGEST_M = 0.99
_ALL = (1 << len(FIELDS)) - 1

Pattern = tuple[int, int]  # the fields that agree and those that both records have, as bits


def comparable_fields(claimants: DataFrame) -> DataFrame:
    """``client_id`` and the compared fields without case, outer white space, Unicode form and phone format."""
    digits = F.regexp_replace("phone", "[^0-9]", "")
    names = [composed(F.lower(F.regexp_replace(c, OUTER_WHITESPACE, ""))).alias(c) for c in FIELDS[:2]]
    phone = F.when(F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS)))
    return claimants.select("client_id", *names, phone.alias("phone"), F.col("date_of_birth").cast("string").alias("date_of_birth"), "state")


def _supersets(bits: int, of: int = _ALL) -> list[int]:
    return [k for k in range(_ALL + 1) if k & bits == bits and k | of == of]


def _signed(bits: int) -> int:
    return -1 if bits.bit_count() % 2 else 1


def group_sizes(people: DataFrame) -> DataFrame:
    """Groups of several rows with the same values in a set of fields (``shared``), for all 32 sets.

    ``n<k>`` counts the rows of a group that have at least the fields ``k``.
    """
    known = reduce(lambda a, b: a.bitwiseOR(b), [F.when(F.col(c).isNotNull(), 1 << i).otherwise(0) for i, c in enumerate(FIELDS)])
    keyed = people.select(*FIELDS, known.alias("known")).withColumn("shared", F.explode(F.array(*map(F.lit, range(_ALL + 1)))))
    keyed = keyed.where(F.col("known").bitwiseAND(F.col("shared")) == F.col("shared"))
    values = [F.when(F.col("shared").bitwiseAND(1 << i) != 0, F.col(c)).alias(c) for i, c in enumerate(FIELDS)]
    counted = keyed.groupBy("shared", *values, "known").agg(F.count(F.lit(1)).alias("n"))
    # Most groups are a single row and hold no pair: they go before the sums, which are many times as wide as a count.
    rows = F.sum("n").over(Window.partitionBy("shared", *FIELDS))
    return counted.withColumn("rows", rows).where("rows > 1").groupBy("shared", *FIELDS).agg(
        *(F.sum(F.when(F.col("known").bitwiseAND(k) == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in range(_ALL + 1)))


def pattern_counts(people: DataFrame) -> dict[Pattern, int]:
    """How many of all pairs of rows show each pattern of agreement; one number per set of fields and known fields comes back."""
    exact = [F.col(f"n{k}").cast("decimal(20,0)") for k in range(_ALL + 1)]
    pairs = group_sizes(people).groupBy("shared").agg(*(F.sum(n * (n - 1)).alias(f"n{k}") for k, n in enumerate(exact))).collect()
    agreeing = {(row["shared"], k): int(row[f"n{k}"]) // 2 for row in pairs for k in range(_ALL + 1)}
    exactly_known = {
        (a, k): sum(_signed(more ^ k) * agreeing.get((a, more), 0) for more in _supersets(k)) for k in range(_ALL + 1) for a in range(_ALL + 1) if a | k == k}
    return {(a, k): sum(_signed(more ^ a) * exactly_known[more, k] for more in _supersets(a, k)) for a, k in exactly_known}


@dataclass
class MatchWeights:
    """Share of pairs that are one person, and how often each field agrees in such pairs (m) and in others (u)."""

    p: float
    m: list[float]
    u: list[float]

    def probability(self, pattern: Pattern) -> float:
        """The chance that a pair with this pattern is one person."""
        agree, known = pattern
        same, other = self.p, 1 - self.p
        for i in range(len(FIELDS)):
            if known >> i & 1:
                same *= self.m[i] if agree >> i & 1 else 1 - self.m[i]
                other *= self.u[i] if agree >> i & 1 else 1 - self.u[i]
        return same / (same + other) if same + other else 0.0


def learn_weights(counts: dict[Pattern, int], rows: int, most_steps: int = 20_000) -> MatchWeights:
    """Weights under which the counted pairs are most likely, as far as expectation maximisation climbs from its usual start."""
    seen = [(pattern, n) for pattern, n in counts.items() if n > 0]
    total = sum(n for _, n in seen)

    def share(i: int, weight: list[float]) -> float | None:
        known = math.fsum(w for (pattern, _), w in zip(seen, weight) if pattern[1] >> i & 1)
        return math.fsum(w for (pattern, _), w in zip(seen, weight) if pattern[0] >> i & 1) / known if known else None

    fields = range(len(FIELDS))
    weights = MatchWeights(1 / max(rows, 2), [0.9] * len(FIELDS), [share(i, [n for _, n in seen]) or 0.0 for i in fields])
    for _ in range(most_steps if seen else 0):
        same = [n * weights.probability(pattern) for pattern, n in seen]
        other = [n - s for (_, n), s in zip(seen, same)]
        m, u = [share(i, same) for i in fields], [share(i, other) for i in fields]
        found = MatchWeights(math.fsum(same) / total, [min(LARGEST_M, old if new is None else new) for new, old in zip(m, weights.m)],
                             [old if new is None else new for new, old in zip(u, weights.u)])
        before, after = [weights.p, *weights.m, *weights.u], [found.p, *found.m, *found.u]
        weights = found
        if all(math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-300) for a, b in zip(before, after)):
            break
    return weights


def likely_pairs(people: DataFrame, weights: MatchWeights, least: float = REVIEW_FROM) -> DataFrame:
    """``client_id_1, client_id_2, match_probability`` of all pairs that agree on something and reach ``least``.

    Pairs are joined on each smallest set of fields whose agreement can be enough,
    and left to the first such set that they agree on.
    """
    patterns = [(a, k) for k in range(_ALL + 1) for a in range(1, _ALL + 1) if a | k == k]
    enough = {a for a, k in patterns if weights.probability((a, k)) >= least}
    smallest = sorted(a for a in enough if not any(b != a and a | b == a for b in enough))
    chance = F.array(*(F.lit(weights.probability((code & code >> len(FIELDS), code >> len(FIELDS)))) for code in range((_ALL + 1) ** 2)))
    one, two = (people.select(*(F.col(c).alias(f"{side}_{c}") for c in people.columns)) for side in "ab")

    def agree(bits: int) -> Column:
        return reduce(lambda x, y: x & y, [F.col(f"a_{c}") == F.col(f"b_{c}") for i, c in enumerate(FIELDS) if bits >> i & 1])

    same = [F.col(f"a_{c}") == F.col(f"b_{c}") for c in FIELDS]
    code = sum(F.when(s, (1 << i) + (1 << i + len(FIELDS))).when(~s, 1 << i + len(FIELDS)).otherwise(0) for i, s in enumerate(same))
    found = people.sparkSession.createDataFrame([], "client_id_1 string, client_id_2 string, match_probability double")
    for at, bits in enumerate(smallest):
        pairs = one.join(two, agree(bits) & (F.col("a_client_id") < F.col("b_client_id")))
        for earlier in smallest[:at]:
            pairs = pairs.where(~F.coalesce(agree(earlier), F.lit(False)))
        found = found.unionByName(pairs.select(F.col("a_client_id").alias("client_id_1"), F.col("b_client_id").alias("client_id_2"), chance[code].alias("match_probability")))
    return found.where(F.col("match_probability") >= least).withColumn("decision", F.when(F.col("match_probability") >= MERGE_FROM, "merge").otherwise("review"))


def resolve_clients(claimants: DataFrame, pairs: DataFrame) -> DataFrame:
    """``client_id, person_id, person_records``: the person behind every record, by chains of pairs to merge."""
    merged = pairs.where("decision = 'merge'").select(F.col("client_id_1").alias("a"), F.col("client_id_2").alias("b"))
    persons = connected_components(merged).select(F.col("node").alias("client_id"), F.col("root").alias("person_id"))
    records = persons.groupBy("person_id").agg(F.count(F.lit(1)).alias("person_records"))
    return claimants.select("client_id").join(persons.join(records, "person_id"), "client_id", "left").select(
        "client_id", F.coalesce("person_id", "client_id").alias("person_id"), F.coalesce("person_records", F.lit(1)).alias("person_records"))
