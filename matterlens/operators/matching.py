"""Clients who are probably the same person although their identity keys differ.

Two names within two edits share one of three segments: two edits cannot touch
all three.  Every name is therefore filed under its segments, and looked up under
the few substrings of itself that can be such a segment of a name up to two
characters shorter.  Together with the birth date or phone the pair has to share,
this leaves few candidates, whose edit distance is then computed.  Most phones have
one holder only; nothing is filed or looked up under these.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matterlens.functions.keys import OUTER_WHITESPACE

EDITS = 2
PHONE_DIGITS = 10

# (how much shorter the filed name is, segment, shift of the segment in the longer name).  With at most i edits
# before segment i and the others after it, no other shift is needed.  Names of equal length are looked up from both
# sides, and one of them has the moved segment further right.
_LOOKUPS = [
    (shorter, i, shift)
    for shorter in range(EDITS + 1)
    for i in range(EDITS + 1)
    for shift in range(max(-i, shorter - (EDITS - i)), min(i, shorter + (EDITS - i)) + 1)
    if shorter or shift >= 0
]


def composed(text: Column) -> Column:
    """Composed Unicode form, which Spark has no function for."""

    @F.pandas_udf("string")
    def compose(values: pd.Series) -> pd.Series:
        return values.map(lambda value: None if value is None else unicodedata.normalize("NFC", value))

    return compose(text)


def _segment_key(name: Column, length: Column, i: int, shift: int = 0) -> Column:
    """Key of the ``shared`` value and segment ``i`` of names of ``length``, read from ``name`` at its place moved by ``shift``."""
    parts = EDITS + 1
    start, end = F.floor(length * i / parts), F.floor(length * (i + 1) / parts)
    return F.when((length >= 0) & (start + shift >= 0) & (end + shift <= F.length(name)),
                  F.xxhash64("shared", length.cast("int"), F.lit(i),
                             F.substring(name, (start + shift + 1).cast("int"), (end - start).cast("int"))))


def client_match_review(clients: DataFrame) -> DataFrame:
    """Pairs of clients that share a birth date or phone and whose names are at most ``EDITS`` edits apart."""
    stripped = [F.lower(F.regexp_replace(c, OUTER_WHITESPACE, "")) for c in ("first_name", "last_name")]
    digits = F.regexp_replace("phone", "[^0-9]", "")
    people = clients.select(
        "client_id", composed(F.concat(stripped[0], F.lit(" "), stripped[1])).alias("name"), F.col("date_of_birth").alias("born"),
        F.when(F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS))).cast("bigint").alias("phone"),
    ).where(F.col("name").isNotNull())
    shared = F.array_compact(F.array(*(F.when(F.col(c).isNotNull(), F.xxhash64(F.lit(c), c)) for c in ("born", "phone"))))
    held = people.select("*", F.explode(shared).alias("shared"), F.xxhash64("client_id").alias("holder"))
    lone = held.groupBy("shared").agg(F.count(F.lit(1)).alias("holders"), F.min("holder").alias("holder")).where("holders = 1")
    # Joined by holder as well, so that a date or phone of very many clients is not one task's work.
    known = held.join(lone.hint("merge"), ["shared", "holder"], "left_anti")
    length = F.length("name")

    def under(keys: list[Column], prefix: str) -> DataFrame:
        filed = known.select("*", F.explode(F.array_distinct(F.array_compact(F.array(*keys)))).alias("key"))
        return filed.select("key", *(F.col(c).alias(prefix + c) for c in people.columns))

    filed = under([_segment_key(F.col("name"), length, i) for i in range(EDITS + 1)], "a_")
    looked_up = under([_segment_key(F.col("name"), length - shorter, i, shift) for shorter, i, shift in _LOOKUPS], "b_")
    same_born, same_phone = F.col("a_born") == F.col("b_born"), F.col("a_phone") == F.col("b_phone")
    distance = F.levenshtein("a_name", "b_name", EDITS)
    # Both sides hold many rows per client, which estimates of their size leave out: a broadcast would not fit.
    # Keys are hashes: different values with one key give a pair to look at, never a wrong result.
    candidates = filed.join(looked_up.hint("merge"), "key").where((F.col("a_client_id") != F.col("b_client_id")) & (same_born | same_phone))
    pairs = candidates.withColumn("name_distance", distance)
    return pairs.where("name_distance >= 0").select(
        F.least("a_client_id", "b_client_id").alias("client_id_1"), F.greatest("a_client_id", "b_client_id").alias("client_id_2"),
        "name_distance", same_born.alias("same_birth_date"), same_phone.alias("same_phone"),
    ).distinct()
