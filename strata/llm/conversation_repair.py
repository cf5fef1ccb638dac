"""Repair of chat transcripts whose turns were lost, doubled, cut off or mislabelled.

A sound conversation is an optional system turn, then user and assistant in
turns.  The cheapest edits that give one are found with one whole number for
each state: its high digits hold the cost, its low digits spell the edits.  The
smallest number is the cheapest repair, and among equal costs the one whose
letters come first in the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What each edit costs: delete, insert, keep and re-role; a cut-off turn that stays costs more.
DELETE, INSERT, KEEP, REROLE, CUT_OFF = 2, 5, 0, 1, 5
#: Octal digits of the edits, in alphabetical order; 0 is the end.
_LETTERS = {"D": 1, "I": 2, "K": 3, "R": 4}

#: From the last role (none at first) to the roles that may follow.
_NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
_ROLES = {"u": "user", "a": "assistant"}
_BLANKS = " \t\n\x0b\x0c\r"


@lru_cache(maxsize=10_000)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """The cost of the cheapest repair, and its edits as letters.

    ``turns`` has one character for each turn: the role's initial, as a
    capital if the text is cut off, or ``-`` if the turn has to go.

    States are worked out from the last turn to the first.  Putting an edit in
    front moves the later letters on by one digit.  Inserts cost so much that
    two turns in five have one at most, which bounds the number of digits.
    Time grows with the square of a conversation's length.
    """
    digits = len(turns) + len(turns) * DELETE // INSERT + 3
    cost_at, mask = 3 * digits, (1 << 3 * digits) - 1

    def before(edit: str, cost: int, rest: int) -> int:
        return ((rest >> cost_at) + cost << cost_at) + (_LETTERS[edit] << cost_at - 3) + ((rest & mask) >> 3)

    def with_inserts(best: dict[str, int]) -> dict[str, int]:
        """Up to two turns may be put in here; more would come back to the same role."""
        for _ in range(2):
            filled = dict(best)
            for last, follow in _NEXT.items():
                if follow[-1] in best:
                    way = before("I", INSERT, best[follow[-1]])
                    filled[last] = min(way, best.get(last, way))
            best = filled
        return best

    best = with_inserts({"": 0, "a": 0})
    for turn in reversed(turns):
        role, extra = turn.lower(), CUT_OFF if turn.isupper() else 0
        new = {}
        for last, follow in _NEXT.items():
            ways = [before("D", DELETE, best[last])]
            if turn != "-":
                ways.append(before("R", REROLE + extra, best[follow[-1]]))
                if role in follow:
                    ways.append(before("K", KEEP + extra, best[role]))
            new[last] = min(ways)
        best = with_inserts(new)
    letters = f"{best[''] & mask:o}".zfill(digits).rstrip("0")
    return best[""] >> cost_at, letters.translate({48 + digit: letter for letter, digit in _LETTERS.items()})


def _left_turns(turns: str, edits: str) -> list[tuple[int | None, str | None]]:
    """For each turn of the repaired conversation the turn it was, if any, and its new role, if any."""
    left, at, last = [], 0, ""
    for edit in edits:
        if edit in "RI":
            last = _NEXT[last][-1]
            left.append((at if edit == "R" else None, _ROLES[last]))
        elif edit == "K":
            last = turns[at].lower()
            left.append((at, None))
        at += edit != "I"
    return left


_REPAIR = "cost long, audit string, left array<struct<turn: int, role: string>>"


def _repair(turns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in turns:
        found = [cheapest_edits(t) for t in batch]
        yield pd.DataFrame({
            "cost": [cost for cost, _ in found], "audit": [edits for _, edits in found],
            "left": [[{"turn": at, "role": role} for at, role in _left_turns(t, edits)] for t, (_, edits) in zip(batch, found, strict=True)]})


def repair_conversations(messages: DataFrame) -> DataFrame:
    """Find the faults of each conversation and repair it at the least cost.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Turns are taken in order, NULL first; equal ones by role, then
    text.  A NULL role or text is empty.  Returns for each ``conv_id``:

    * ``gaps``: numbers missing between the first and the last turn;
    * ``blank``, ``duplicate`` (role and text came before) and ``truncated``
      (does not end with ``.``, ``!`` or ``?``): turns by their first fault;
    * ``illegal``: neighbours whose roles may not follow each other;
    * ``cost`` and ``audit``: the repair's cost, and its edits in order: **D**\\ elete,
      **I**\\ nsert, **K**\\ eep, **R**\\ erole; blank and duplicate turns are deleted;
    * ``repaired``: the turns left, with ``role`` and ``text``.

    Faults are found in tasks that share out the turns, also of one
    conversation.  A repaired conversation is one row, so it must fit in a
    task, as its texts do together; Python sees one letter for each turn.
    """
    turns = messages.select("conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    nth = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first()))
    ends = F.substring(F.rtrim("text", F.lit(_BLANKS)), -1, 1)
    fault = F.when(ends == "", "blank").when(nth > 1, "duplicate").when(~ends.isin(".", "!", "?"), "truncated").otherwise("")
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    # Structs sort by their first columns, NULL first.
    turn = F.struct("turn", "role", "text", "fault", code.alias("code"), initial.alias("initial"))
    talks = turns.withColumn("fault", fault).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(turn)).alias("turns"), F.min("turn").alias("first"), F.max("turn").alias("last"))

    each = lambda name: F.transform("turns", lambda t: t[name])
    count = lambda name: F.size(F.filter("turns", lambda t: t.fault == name)).cast("long").alias(name)
    numbers = F.size(F.array_distinct(F.filter(each("turn"), lambda n: n.isNotNull())))
    gaps = F.coalesce(F.col("last") - F.col("first") + 1 - numbers, F.lit(0)).cast("long")
    others = F.greatest(F.size("turns") - 1, F.lit(0))
    pairs = F.zip_with(F.slice(each("initial"), F.lit(1), others), F.slice(each("initial"), F.lit(2), others), lambda a, b: F.concat(a, b))
    illegal = F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).cast("long")
    found = talks.withColumn("repair", F.pandas_udf(_repair, _REPAIR)(F.array_join(each("code"), "")))
    old = lambda e: F.get("turns", e.turn)
    repaired = F.transform("repair.left", lambda e: F.struct(
        F.coalesce(e.role, old(e).role).alias("role"), F.coalesce(old(e).text, F.lit("")).alias("text")))
    return found.select("conv_id", gaps.alias("gaps"), count("blank"), count("duplicate"), count("truncated"), illegal.alias("illegal"),
                        "repair.cost", "repair.audit", repaired.alias("repaired"))


def repair_report(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, repair and a digest of the repaired text for each ``conv_id`` of ``conversations``.

    A conversation without messages has no faults and needs no repair.
    """
    text = F.array_join(F.transform("repaired", lambda t: F.concat(t.role, F.lit(":"), t.text)), "\n")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    found = repair_conversations(messages).select(F.col("conv_id").alias("id"), *counts, "audit", text.alias("text"))
    return conversations.select("conv_id").distinct().join(found, F.col("conv_id").eqNullSafe(F.col("id")), "left").select(
        "conv_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts), F.coalesce("audit", F.lit("")).alias("audit"),
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("repaired_sha256"))
