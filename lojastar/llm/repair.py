"""Repairs the turns of damaged conversations at the lowest cost.

A sound conversation is empty, or alternates user and assistant turns, ends with the
assistant and may start with a system turn. Rows can be kept, given another role or
deleted, and empty turns can be put in. The cheapest edits are found by Knuth's
generalisation of shortest paths: an item says how the rows from some place to the end
can be repaired, deductions put one more edit before it, and the lightest item leaves the agenda first.
"""

from __future__ import annotations

from collections.abc import Sequence
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}
# what a repaired rest may start with, so that a turn of this role can stand before it
BEFORE = {"u": ("a",), "a": ("", "u"), "s": ("u",)}
WHOLE = ("", "u", "s")
WHITE = " \t\n\x0b\x0c\r"

COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")
FOUND = T.StructType([
    *(T.StructField(name, T.LongType()) for name in COUNTS),
    T.StructField("audit", T.StringType()),
    T.StructField("sources", T.ArrayType(T.IntegerType())),
    T.StructField("roles", T.ArrayType(T.StringType())),
])


def lightest_repair(initials: Sequence[str], faults: Sequence[str]) -> tuple[int, str, list[tuple[int, str]]]:
    """``(cost, audit, turns)`` of the cheapest repair.

    ``initials`` are the first letters of the rows' roles; a fault is ``blank``, ``duplicate``,
    ``truncated`` or empty. The audit has one letter per edit, in order: Keep, Rerole,
    Delete or Insert. Of repairs with equal costs the one with the smallest audit wins. A turn
    is the position of its row, -1 if put in, and the first letter of its new role, empty if kept.

    Items are weighed by cost, then by the number of rows they cover, then by audit. Each
    deduction raises one of the first two and keeps the order of audits, so an item that leaves
    the agenda is final. Audits of equal weight start with their edit's letter and go on with the audit of
    an item that left the agenda before, so the order of leaving compares them without storing any.
    """
    n = len(initials)
    agenda = [(0, 0, "", -1, "", -1, "")]
    final: list[tuple] = []
    seen = set()
    while True:
        cost, covered, letter, rest, first, row, role = heappop(agenda)
        if (covered, first) in seen:
            continue
        seen.add((covered, first))
        here = len(final)
        final.append((letter, rest, row, role))
        if covered == n and first in WHOLE:
            break
        for role in ROLES:
            if first in BEFORE[role]:
                heappush(agenda, (cost + INSERT, covered, "I", here, role, -1, role))
        if covered == n:
            continue
        row = n - covered - 1
        heappush(agenda, (cost + DELETE, covered + 1, "D", here, first, -1, ""))
        if faults[row] in ("blank", "duplicate"):
            continue
        now = cost + (TRUNCATED if faults[row] == "truncated" else 0)
        if first in BEFORE.get(initials[row], ()):
            heappush(agenda, (now, covered + 1, "K", here, initials[row], row, ""))
        for role in ROLES:
            if role != initials[row] and first in BEFORE[role]:
                heappush(agenda, (now + REROLE, covered + 1, "R", here, role, row, role))
    letters, turns = [], []
    while here >= 0:
        letter, here, row, role = final[here]
        letters.append(letter)
        if row >= 0 or letter == "I":
            turns.append((row, role))
    return cost, "".join(letters), turns


@F.arrow_udf(FOUND)
def _repairs(initials: pa.Array, endings: pa.Array, contents: pa.Array) -> pa.Array:
    found = []
    for roles, ends, texts in zip(initials, endings, contents):
        roles, faults, earlier = roles.as_py(), ends.as_py(), set()
        for k, text in enumerate(texts.as_py()):
            if faults[k] != "blank" and text in earlier:
                faults[k] = "duplicate"
            earlier.add(text)
        cost, audit, turns = lightest_repair(roles, faults)
        found.append({
            **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
            "cost": cost, "audit": audit,
            "sources": [row for row, _ in turns], "roles": [ROLES.get(role, "") for _, role in turns],
        })
    counts = [(name, pa.int64()) for name in COUNTS]
    rest = [("audit", pa.string()), ("sources", pa.list_(pa.int32())), ("roles", pa.list_(pa.string()))]
    return pa.array(found, pa.struct(counts + rest))


def _ending(text: Column) -> Column:
    """``blank``, ``truncated`` if the text doesn't end a sentence, or empty."""
    visible = F.rtrim(text, F.lit(WHITE))
    return F.when(visible == "", "blank").when(F.right(visible, F.lit(1)).isin(".", "!", "?"), "").otherwise("truncated")


def repair_conversations(rows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation of ``rows(<id_col>, turn, role, text)``, with its repaired ``turns(role, text)``.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles can't follow each other. ``blank``,
    ``duplicate`` (role and text seen earlier) and ``truncated`` (no end of a sentence) count rows by their first
    fault; ``cost`` and ``audit`` are those of :func:`lightest_repair`.

    Rows follow each other by turn, null turns first; rows of the same turn by role and text. Null roles and
    texts count as one space. Rows without an id form one conversation. Other columns are ignored. Texts stay
    in Spark; only roles, faults and digests of texts reach the search, whose memory grows
    with the number of turns of one conversation.
    """
    space = F.lit(" ")
    row = F.struct("turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    ordered = rows.groupBy(id_col).agg(F.array_sort(F.collect_list(row)).alias("rows"))
    content = F.transform("rows", lambda r: F.sha2(F.concat_ws(":", F.char_length(r["role"]), r["role"], r["text"]), 256))
    numbers = F.array_compact(F.col("rows")["turn"])
    span = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers))
    found = ordered.withColumn(
        "found",
        _repairs(F.transform("rows", lambda r: F.left(r["role"], F.lit(1))), F.transform("rows", lambda r: _ending(r["text"])), content),
    )
    turns = F.zip_with(
        "found.sources",
        "found.roles",
        lambda source, role: F.struct(
            F.when(role == "", F.get("rows", source)["role"]).otherwise(role).alias("role"),
            F.coalesce(F.get("rows", source)["text"], F.lit("")).alias("text"),
        ),
    )
    counts = [f"found.{name}" for name in (*COUNTS, "audit")]
    return found.select(id_col, F.coalesce(span, F.lit(0)).cast("long").alias("gaps"), *counts, turns.alias("turns"))
