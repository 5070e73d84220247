"""Document fingerprints as Merkle trees over blocks, clauses, paragraphs and sections.

A text is cut into sections (at an empty line), paragraphs (lines), clauses
(after a mark and a blank) and, where a clause is long, blocks of a few words.
Blocks are hashed, every level above hashes the digests below it, and the root
is the document's fingerprint: equal texts have
equal roots, and where two roots differ, following the differing branches leads
to the edited paragraphs.  Everything here is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_CLAUSE_END = r"(?<=[.!?;:,|]) "
_LONGEST = 32  # characters of a leaf
_SHORT = 512  # characters of a text that is also compared by pieces of words
_PIECE = r"(?s)\s*\S{1,4}|\s+"
_BLOCK = rf"(?s).{{8,{_LONGEST}}}?\n|.{{1,{_LONGEST}}}"


def _blocks(clause: Column) -> Column:
    """The leaves of a clause: itself, or its blocks if it is long.

    A block ends after a word whose hash says so, or when it is full.  The words
    decide, not their places, so the blocks behind an inserted word stay as they
    were.  A line end, which no clause has, marks these words.
    """
    marked = F.transform(F.split(clause, "(?<= )"), lambda word: F.when(F.xxhash64(word) % 4 == 0, F.concat(word, F.lit("\n"))).otherwise(word))
    return F.when(F.length(clause) <= _LONGEST, F.array(clause)).otherwise(F.regexp_extract_all(F.array_join(marked, ""), F.lit(_BLOCK), F.lit(0)))


def block_digests(text: Column) -> Column:
    """The leaves of the tree, ``array<array<array<array<bigint>>>>``: sections, paragraphs, clauses, blocks.

    A null text counts as empty, which has one empty block.  Cutting loses
    nothing, so different texts have different leaves.
    """
    return F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n\n"),
        lambda section: F.transform(
            F.split(section, "\n"),
            lambda paragraph: F.transform(
                F.split(paragraph, _CLAUSE_END), lambda clause: F.transform(_blocks(clause), lambda block: F.xxhash64(block))
            ),
        ),
    )


def word_pieces(text: Column) -> Column:
    """Hashes of a short text's words, in pieces of a few letters; null for longer texts.

    A short text has few blocks, and one edit can touch them all.
    """
    pieces = F.transform(F.regexp_extract_all(text, F.lit(_PIECE), F.lit(0)), lambda piece: F.xxhash64(piece))
    return F.when(F.length(text) <= _SHORT, pieces)


def _digest(children: Column) -> Column:
    return F.sha2(F.array_join(children.cast("array<string>"), " "), 256)


def paragraph_digests(leaves: Column) -> Column:
    """Digest of every paragraph, by section."""
    return F.transform(leaves, lambda section: F.transform(section, lambda paragraph: _digest(F.transform(paragraph, _digest))))


def root(leaves: Column) -> Column:
    """The fingerprint: 64 hexadecimal digits over the digests of all sections."""
    return _digest(F.transform(paragraph_digests(leaves), _digest))


def _unmatched(a: Column, b: Column) -> Column:
    """How many values of two arrays have no equal partner in the other one, repeated values counted each."""

    def marked(values: Column, side: int) -> Column:
        return F.transform(values, lambda value: F.struct(value.alias("value"), F.lit(side).alias("side")))

    start = F.struct(F.lit(0).cast("long").alias("value"), F.lit(0).alias("surplus"), F.lit(0).alias("unmatched"))

    def count(so_far: Column, leaf: Column) -> Column:
        same = so_far["value"] == leaf["value"]
        return F.struct(
            leaf["value"].alias("value"),
            (F.when(same, so_far["surplus"]).otherwise(0) + leaf["side"]).alias("surplus"),
            (so_far["unmatched"] + F.when(same, 0).otherwise(F.abs(so_far["surplus"]))).alias("unmatched"),
        )

    return F.aggregate(F.sort_array(F.concat(marked(a, 1), marked(b, -1))), start, count, lambda end: end["unmatched"] + F.abs(end["surplus"]))


def _shared(a: Column, b: Column) -> Column:
    both, unmatched = F.size(a) + F.size(b), _unmatched(a, b)
    share = (both - unmatched) / (both + unmatched)  # shared pairs among all values, a pair counted once
    return F.least(share, both / (both + 1.0))


def likeness(leaves: Column, other: Column, pieces: Column | None = None, other_pieces: Column | None = None) -> Column:
    """Share of the blocks of two texts that both have; 1 for equal texts only, 0 if none is shared.

    A block counts as often as it occurs.  Given the :func:`word_pieces` of both,
    two short texts are as like as their blocks or their pieces, whichever is more.
    """
    share = _shared(*(F.flatten(F.flatten(F.flatten(x))) for x in (leaves, other)))
    if pieces is not None:
        share = F.greatest(share, F.when(pieces.isNotNull() & other_pieces.isNotNull() & (F.size(pieces) + F.size(other_pieces) > 0), _shared(pieces, other_pieces)))
    return F.when(leaves == other, 1.0).otherwise(share)


def changed_paragraphs(leaves: Column, other: Column) -> Column:
    """Where two texts differ: ``array<struct<section, paragraph>>`` (from 0), in order.

    Branches with equal digests are not entered.  A paragraph that only one of
    the texts has counts as changed.
    """
    mine, theirs = paragraph_digests(leaves), paragraph_digests(other)

    def places(section: Column) -> Column:
        a = F.coalesce(F.get(mine, section), F.array().cast("array<string>"))
        b = F.coalesce(F.get(theirs, section), F.array().cast("array<string>"))
        rows = F.sequence(F.lit(0), F.greatest(F.size(a), F.size(b)) - 1)
        differing = F.filter(rows, lambda k: ~F.get(a, k).eqNullSafe(F.get(b, k)))
        found = F.transform(differing, lambda k: F.struct(section.alias("section"), k.alias("paragraph")))
        return F.when(a == b, F.array().cast("array<struct<section:int,paragraph:int>>")).otherwise(found)

    return F.flatten(F.transform(F.sequence(F.lit(0), F.greatest(F.size(mine), F.size(theirs)) - 1), places))
