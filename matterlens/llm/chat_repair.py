"""Repairing the order of roles in chats at least cost, and rendering the result.

A chat may open with a system turn, then user and assistant turns alternate, and
it ends with an assistant turn.  A message out of order can be merged into the
turn before it, given another role, or preceded by an empty turn.  Dynamic
programming over the automaton of legal turns finds the cheapest set of repairs.

The messages of a chat are numbered in order, and long chats are cut into
segments of ``SEGMENT`` messages, of which only the roles are gathered.  A segment
is summed up by the least cost from each state at its start to each state at its
end; those small tables decide the states at all cuts, and every segment is then
repaired on its own.  The rendered chat is returned as one fragment per message,
to be put together in order, so no row holds more than one message's text.

Turns are set apart by markers such as ``<|user|>``.  Where a text holds the
beginning of a marker, a backslash is put into it, so no message can pass for
other turns; ``read_turns`` takes it out again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from matterlens.llm.storage import read_table, stored

SEGMENT = 4096
_OPENING = 200  # characters of a text that decide its order within a turn
ROLES = ("system", "user", "assistant")
_START, _SYSTEM, _USER, _ASSISTANT = range(4)  # states: the role of the turn so far last
_FOLLOWS = {_START: (_SYSTEM, _USER), _SYSTEM: (_USER,), _USER: (_ASSISTANT,), _ASSISTANT: (_USER,)}
_NEVER = 1 << 40


@dataclass(frozen=True)
class RepairCosts:
    """What a repair costs; keeping a message as it is costs nothing."""

    merge: int = 1
    relabel: int = 2
    insert: int = 3


def _between(state: int, role: int) -> list[int] | None:
    """The empty turns needed before a turn of a role, None if nothing helps."""
    if role in _FOLLOWS[state]:
        return []
    for middle in _FOLLOWS[state]:
        if middle != _SYSTEM and role in _FOLLOWS[middle]:
            return [middle]
    return None


def _options(costs: RepairCosts) -> dict[tuple[int, str], list[tuple[int, int, bool, list[int]]]]:
    """Per state and role of a message: next state, cost, whether it is merged, and empty turns before it."""
    options = {}
    for state in range(4):
        for name in (*ROLES, ""):
            found = options[state, name] = []
            for role in (_SYSTEM, _USER, _ASSISTANT):
                own = 0 if name == ROLES[role - 1] else costs.relabel
                if role == state:
                    found.append((role, own + costs.merge, True, []))
                empty = _between(state, role)
                if empty is not None:
                    found.append((role, own + costs.insert * len(empty), False, empty))
    return options


def _ending(state: int) -> list[int]:
    """The empty turns that close a chat."""
    return {_START: [], _SYSTEM: [_USER, _ASSISTANT], _USER: [_ASSISTANT], _ASSISTANT: []}[state]


def _best(roles: list[str], entry: int, options: dict) -> tuple[list[int], list[list[tuple | None]]]:
    """Least cost of every state after the messages, and per message the option that led to each state."""
    cost = [_NEVER] * 4
    cost[entry] = 0
    steps = []
    for name in roles:
        new, how = [_NEVER] * 4, [None] * 4
        for state in range(4):
            if cost[state] < _NEVER:
                for option in options[state, name]:
                    if cost[state] + option[1] < new[option[0]]:
                        new[option[0]], how[option[0]] = cost[state] + option[1], (state, *option)
        cost = new
        steps.append(how)
    return cost, steps


def _turn(role: int, text: str = "") -> str:
    return f"<|{ROLES[role - 1]}|>\n{text}"


_END = "<|end|>\n"
_RENDERED = re.compile(r"<\|(\w+)\|>\n(.*?)<\|end\|>\n", re.S)


def escaped(text: Column) -> Column:
    """A text in which no marker can begin."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def read_turns(rendered: str) -> list[tuple[str, str]]:
    """The roles and texts of a rendered chat."""
    return [(role, re.sub(r"<\\(\\*)\|", r"<\1|", text)) for role, text in _RENDERED.findall(rendered)]


@F.pandas_udf(LongType())
def _places(chats: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Numbers from 0 within each run of equal values of a partition."""
    last, place = None, -1
    for batch in chats:
        places = []
        for chat in batch:
            place = place + 1 if chat == last else 0
            last = chat
            places.append(place)
        yield pd.Series(places, dtype="int64")


def number_messages(messages: DataFrame) -> DataFrame:
    """``conv_id, place, message``: the messages in order, numbered from 0 within their chat.

    They are sorted over all partitions, so a chat of any length is spread over
    several tasks; only the first chat of a partition can have begun before it.
    """
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(1 << 62)).alias("turn")
    known = F.when(F.col("role").isin(*ROLES), F.col("role")).otherwise("").alias("known")
    text = F.coalesce("text", F.lit("")).alias("text")
    keyed = messages.select("conv_id", turn, known, text, "role").select(
        "*", F.substring("text", 1, _OPENING).alias("opening"), F.xxhash64("text").alias("hash"), F.monotonically_increasing_id().alias("row")
    )
    order = ["conv_id", "turn", "known", "opening", "hash", "role", "row"]
    ordered = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = stored(
        ordered.select(
            "conv_id", F.struct("turn", "known", "text", "role").alias("message"),
            F.spark_partition_id().alias("part"), _places(F.col("conv_id").cast("string")).alias("place"),
        ),
        "chat-messages",
    )
    earlier = F.sum("count").over(Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    begun = numbered.groupBy("conv_id", "part").count().select(F.col("conv_id").alias("of"), F.col("part").alias("at"), earlier.alias("earlier"))
    offsets = F.broadcast(begun.where("earlier > 0"))  # one row per partition at most
    placed = numbered.join(offsets, (F.col("part") == F.col("at")) & F.col("conv_id").eqNullSafe(F.col("of")), "left")
    return placed.select("conv_id", (F.col("place") + F.coalesce("earlier", F.lit(0))).alias("place"), "message")


def chat_segments(numbered: DataFrame) -> DataFrame:
    """``conv_id, segment, roles``: the roles of numbered messages in pieces of ``SEGMENT``, the last one may be shorter."""
    segment = F.floor(F.col("place") / SEGMENT).alias("segment")
    ordered = F.sort_array(F.collect_list(F.struct("place", "message.known")))
    return numbered.groupBy("conv_id", segment).agg(ordered["known"].alias("roles"))


def repair_chats(messages: DataFrame, costs: RepairCosts = RepairCosts()) -> DataFrame:
    """One row per message of ``messages`` (``conv_id, turn, role, text``), repaired.

    Result: ``conv_id, turn, place`` (number within the chat, from 0)``, role,
    repaired_role, action`` (keep, merge, relabel, or relabel+merge)``,
    empty_turns`` (inserted before the message) and ``rendered``; the fragments of
    a chat joined by place are its rendered text.  Messages of one turn are
    ordered by role and the opening of their text, null turns come last, an
    unknown or null role costs a relabelling whatever it becomes, and a null text
    is an empty one.  Repeated rows are messages like others, and messages without
    a ``conv_id`` are one chat.
    """
    options = _options(costs)
    numbered = number_messages(messages)
    segments = stored(chat_segments(numbered), "chat-segments")

    @F.pandas_udf("array<long>")
    def crossing(roles: pd.Series) -> pd.Series:
        return roles.map(lambda names: [c for entry in range(4) for c in _best(list(names), entry, options)[0]])

    @F.pandas_udf("array<struct<segment:long,entry:int,exit:int,last:boolean>>")
    def cuts(tables: pd.Series) -> pd.Series:
        def choose(table) -> list[dict]:
            cost, steps = [0, _NEVER, _NEVER, _NEVER], []
            for row in table:
                ways = [min((cost[a] + row["costs"][4 * a + b], a) for a in range(4)) for b in range(4)]
                cost = [w[0] for w in ways]
                steps.append([w[1] for w in ways])
            at = min(range(4), key=lambda s: cost[s] + costs.insert * len(_ending(s)))
            found = []
            for row, step in zip(reversed(table), reversed(steps)):
                found.append({"segment": row["segment"], "entry": step[at], "exit": at, "last": not found})
                at = step[at]
            return found

        return tables.map(choose)

    @F.pandas_udf("array<struct<number:int,repaired_role:string,action:string,empty_turns:int,before:string,after:string>>")
    def repaired(roles: pd.Series, entry: pd.Series, end: pd.Series, last: pd.Series) -> pd.Series:
        def repair(names, start, at, closes) -> list[dict]:
            names = list(names)
            _, steps = _best(names, start, options)
            rows = []
            for number in range(len(names) - 1, -1, -1):
                state, now, _, merged, empty = steps[number][at]
                before = "\n\n" if merged else "".join([*([_END] if state else []), *(_turn(r) + _END for r in empty), _turn(now)])
                after = _END + "".join(_turn(r) + _END for r in _ending(now)) if closes and number == len(names) - 1 else ""
                done = [w for w, is_so in (("relabel", names[number] != ROLES[now - 1]), ("merge", merged)) if is_so]
                rows.append({"number": number, "repaired_role": ROLES[now - 1], "action": "+".join(done) or "keep", "empty_turns": len(empty), "before": before, "after": after})
                at = state
            return rows[::-1]

        return pd.Series([repair(*row) for row in zip(roles, entry, end, last)])

    crossed = segments.select("conv_id", "segment", crossing("roles").alias("costs"))
    chosen = crossed.groupBy("conv_id").agg(cuts_input().alias("tables")).select(
        F.col("conv_id").alias("of"), F.explode(cuts("tables")).alias("cut")
    )
    plan = chosen.select("of", F.col("cut.segment").alias("part"), "cut.entry", "cut.exit", "cut.last")
    joined = segments.join(plan, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("segment") == F.col("part")))
    repairs = joined.select("of", "segment", F.explode(repaired("roles", "entry", "exit", "last")).alias("now")).select(
        "of", (F.col("segment") * SEGMENT + F.col("now.number")).alias("at"), "now")
    rows = numbered.join(repairs, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("place") == F.col("at")))
    turn = F.when(F.col("message.turn") < (1 << 62), F.col("message.turn"))
    rendered = F.concat("now.before", escaped(F.col("message.text")), "now.after")
    return rows.select("conv_id", turn.alias("turn"), "place", "message.role", "now.repaired_role", "now.action", "now.empty_turns", rendered.alias("rendered"))


def cuts_input():
    """The cost tables of a chat's segments in order."""
    return F.sort_array(F.collect_list(F.struct("segment", "costs")))


def repaired_conversations(spark: SparkSession, source_dir: str) -> DataFrame:
    """All conversations with their roles repaired, one row per message."""
    return repair_chats(read_table(spark, source_dir, "conversations"))
