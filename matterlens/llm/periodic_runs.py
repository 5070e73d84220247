"""Runs of periodically repeated words, found in a grammar that compresses the text.

A run is a stretch of at least three equal periods, as long as it can be.  Re-Pair
replaces the most frequent pair of neighbouring symbols by a new one until no
pair occurs twice; what is left is paired up to a balanced tree.  Every run
crosses the boundary between the two halves of the smallest symbol around it,
so each symbol's boundary is examined once, however often the symbol occurs, and
the runs found there are carried over to all places that the symbol derives.
Parts of a run that smaller symbols showed merge with the whole.

All sequences of ``window`` neighbouring words inside a run occur again, so texts
are first cut to the stretches where that holds; most texts have none.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
REPEATS = 3
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

Run = tuple[int, int, int]  # start, end, period


def recurring_stretches(words: list[str], window: int, shortest: int) -> list[tuple[int, int]]:
    """Where every ``window`` neighbouring words occur again in the text, for ``shortest`` words or more.

    Sequences are compared by hash; a chance collision only keeps words that the grammar then examines.
    """
    places = len(words) - window + 1
    if len(words) < shortest:
        return []
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    hashes = np.zeros(places, np.uint64)
    for k in range(window):
        hashes = hashes * _FACTOR + codes[k:k + places]
    ordered = np.sort(hashes)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return []
    found = repeated[np.minimum(np.searchsorted(repeated, hashes), len(repeated) - 1)] == hashes
    edges = np.flatnonzero(np.diff(np.concatenate([[False], found, [False]])))
    return [(a, b + window - 1) for a, b in edges.reshape(-1, 2).tolist() if b + window - 1 - a >= shortest]


def re_pair(symbols: list[int]) -> tuple[list[int], dict[int, tuple[int, int]]]:
    """The shortened sequence, and the pair behind each new symbol.

    Negative symbols stay as they are: they separate texts that share a grammar.
    """
    symbols, size = list(symbols), len(symbols)
    before, after = list(range(-1, size - 1)), list(range(1, size + 1))
    places: dict[tuple[int, int], set[int]] = defaultdict(set)
    for at in range(size - 1):
        if symbols[at] >= 0 and symbols[at + 1] >= 0:
            places[symbols[at], symbols[at + 1]].add(at)
    waiting = [(-len(found), pair) for pair, found in places.items() if len(found) > 1]
    heapify(waiting)
    rules: dict[int, tuple[int, int]] = {}
    new = max(symbols, default=0) + 1
    while waiting:
        count, pair = heappop(waiting)
        if (now := len(places[pair])) < 2:
            continue
        if now != -count:
            heappush(waiting, (-now, pair))
            continue
        changed = set()
        for at in sorted(places.pop(pair)):
            second = after[at]
            if symbols[at] != pair[0] or second >= size or symbols[second] != pair[1]:
                continue  # its words went into the pair just before, as in a a a
            left, right = before[at], after[second]
            if left >= 0 and symbols[left] >= 0:
                places[symbols[left], symbols[at]].discard(left)
                places[symbols[left], new].add(left)
                changed.add((symbols[left], new))
            if right < size:
                before[right] = at
                if symbols[right] >= 0:
                    places[symbols[second], symbols[right]].discard(second)
                    places[new, symbols[right]].add(at)
                    changed.add((new, symbols[right]))
            symbols[at], symbols[second], after[at] = new, None, right
        rules[new] = pair
        new += 1
        for touched in changed:
            if len(places[touched]) > 1:
                heappush(waiting, (-len(places[touched]), touched))
    return [s for s in symbols if s is not None], rules


def _common_prefixes(words: list) -> list[int]:
    """For every place, how many words from there on equal the first words."""
    size = len(words)
    same = [0] * (size + 1)
    same[0] = size
    left = right = 0
    for at in range(1, size):
        k = min(right - at, same[at - left]) if at < right else 0
        while at + k < size and words[k] == words[at + k]:
            k += 1
        same[at] = k
        if at + k > right:
            left, right = at, at + k
    return same


def runs_across(words: list[int], boundary: int, shortest: int) -> list[Run]:
    """Runs that hold the words on both sides of a boundary, as far as they reach within ``words``."""
    size, found = len(words), {}
    for mirrored in (False, True):
        at = size - boundary if mirrored else boundary
        turned = words[::-1]
        if mirrored:
            words, turned = turned, words
        ahead = _common_prefixes(words[at:])
        behind = _common_prefixes([*turned[size - at:], None, *turned])[at + 1:]
        for period in range(1, min(size - at, size // REPEATS) + 1):
            start, end = at - behind[size - at - period], at + period + ahead[period]
            if start < at and end - start >= max(shortest, REPEATS * period):
                span = (size - end, size - start) if mirrored else (start, end)
                found[span] = min(period, found.get(span, period))
    return [(start, end, period) for (start, end), period in found.items()]


def merged(runs: set[Run]) -> list[Run]:
    """Join runs of one period that share a period or more, and order all by start and period."""
    whole: list[Run] = []
    for start, end, period in sorted(runs, key=lambda run: (run[2], run[0], -run[1])):
        if whole and whole[-1][2] == period and start + period <= whole[-1][1]:
            whole[-1] = (whole[-1][0], max(end, whole[-1][1]), period)
        else:
            whole.append((start, end, period))
    return sorted(whole, key=lambda run: (run[0], run[2]))


def word_runs(words: list[str], shortest: int = 24) -> list[Run]:
    """All runs of a text's words, each with its smallest period."""
    numbers: dict[str, int] = {}
    text: list[int] = []
    origin: list[int] = []
    for start, end in recurring_stretches(words, -(-shortest // REPEATS) + 1, shortest):
        text += [numbers.setdefault(word, len(numbers)) for word in words[start:end]] + [-1]
        origin += range(start, end + 1)
    if not text:
        return []
    sequence, rules = re_pair(text)
    sizes: dict[int, int] = {}
    for symbol, (left, right) in rules.items():
        sizes[symbol] = sizes.get(left, 1) + sizes.get(right, 1)
    places: dict[int, list[int]] = defaultdict(list)
    known, at, row = {pair: symbol for symbol, pair in rules.items()}, 0, []
    for symbol in sequence:
        if symbol >= 0:
            row.append(symbol)
            continue
        while len(row) > 1:
            paired = []
            for left, right in zip(row[::2], row[1::2]):
                if (left, right) not in known:
                    new = known[left, right] = len(numbers) + len(known)
                    rules[new], sizes[new] = (left, right), sizes.get(left, 1) + sizes.get(right, 1)
                paired.append(known[left, right])
            row = paired + row[len(paired) * 2:]
        places[row[0]].append(at)
        at += sizes.get(row[0], 1) + 1
        row = []
    runs: set[Run] = set()
    for symbol in reversed(rules):  # a symbol is newer than its parts
        if sizes[symbol] < shortest or not places[symbol]:
            continue
        (left, right), first = rules[symbol], places[symbol][0]
        boundary = sizes.get(left, 1)
        places[left] += places[symbol]
        places[right] += [place + boundary for place in places[symbol]]
        for start, end, period in runs_across(text[first:first + sizes[symbol]], boundary, shortest):
            runs.update((place + start, place + end, period) for place in places[symbol])
    return merged({(origin[start], origin[start] + end - start, period) for start, end, period in runs})


def without_repeats(words: list[str], runs: list[Run]) -> list[str]:
    """The words that no run contains after its first period."""
    kept, at = [], 0
    for start, end in sorted((start + period, end) for start, end, period in runs):
        kept += words[at:start]
        at = max(at, end)
    return kept + words[at:]


FOUND = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def find_runs(documents: DataFrame, shortest: int = 24) -> DataFrame:
    """The runs of ``shortest`` words or more of every whole text, and the text with each run cut to one period.

    One row per row of ``documents`` (``doc_id``, ``text``; other columns are
    ignored, repeated rows stay).  ``runs`` is ordered by start (a word number from
    0) and period; ``collapsed`` has single blanks between words.  A null text counts
    as empty, a null id stays null, an empty table gives an empty result.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, collapsed = [], []
            for text in batch.column(1):
                words = WORD.findall(text.as_py())
                runs = word_runs(words, shortest)
                found.append([{"start": start, "length": end - start, "period": period} for start, end, period in runs])
                collapsed.append(" ".join(without_repeats(words, runs) if runs else words))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, _RUNS), pa.array(collapsed, pa.string())], ["doc_id", "runs", "collapsed"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(find, FOUND)


def run_report(documents: DataFrame, shortest: int = 24) -> DataFrame:
    """Per document the number of runs, the one repeated most often, and digests of all runs and of the collapsed text.

    The run shown has the greatest length in periods, ties to the earlier start and
    then the shorter period; its columns are null where there is none.
    ``exponent_milli`` is that length in thousandths of a period.
    """
    found = find_runs(documents, shortest)
    more = lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    best = found.withColumn("best", F.reduce("runs", F.get("runs", F.lit(0)), more))
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.expr("(1000 * best.length) div best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
