"""Renders conversations as training texts and marks what a model learns from them.

A turn becomes ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a line
break. A rendered conversation is parsed again at once. If the turns that come back differ
from the source, because a text holds a control string itself, its texts are escaped and
the result is parsed and compared once more, so nothing leaves that can't be read back.

An escaped control string has a backslash behind its ``<``; one that had some already gets
one more. The parser takes one away from each, so every text comes back as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLES = ("assistant",)


def escape(text: Column) -> Column:
    """``text`` with one more backslash in each control string."""
    return F.regexp_replace(text, r"<(\\*)\|(im_start|im_end)\|>", r"<\\$1|$2|>")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|(im_start|im_end)\|>", r"<$1|$2|>")


def _header(role: Column) -> Column:
    # a role ends with its line, so a line break inside it is written as %0A
    return F.concat(F.lit(START), F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")), F.lit("\n"))


def _role(line: Column) -> Column:
    return unescape(F.replace(F.replace(line, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def parse(formatted: Column) -> Column:
    """The turns of a rendered conversation as an array of ``(role, text)``.

    A turn runs from one start mark to the next and its text up to the first end mark. A
    turn with anything behind its end mark but a line break is no turn; both fields are null then.
    """

    def turn(piece: Column) -> Column:
        closed = F.split(piece, r"<\|im_end\|>", 2)
        line = F.substring_index(closed[0], "\n", 1)
        found = F.struct(
            _role(line).alias("role"), unescape(F.substr(closed[0], F.char_length(line) + 2)).alias("text")
        )
        return F.when(F.get(closed, F.lit(1)) == "\n", found).otherwise(
            F.struct(F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"))
        )

    pieces = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(pieces, 2, F.size(pieces) - 1), turn)


def joined(segments: Column) -> Column:
    """The whole text of a rendered conversation."""
    return F.array_join(segments["text"], "")


def learned_text(segments: Column) -> Column:
    """What the model learns, as it was before rendering."""
    learned = F.filter(segments, lambda s: s["learned"])
    return F.array_join(F.transform(learned, lambda s: unescape(s["text"])), "")


def _segments(turns: Column, learned_roles: Sequence[str], text_of) -> Column:
    def pieces(turn: Column) -> Column:
        parts = [
            (_header(turn["role"]), F.lit(False)),
            (text_of(turn["text"]), turn["role"].isin(*learned_roles)),
            (F.lit(f"{END}\n"), F.lit(False)),
        ]
        return F.array(*(F.struct(text.alias("text"), learned.alias("learned")) for text, learned in parts))

    return F.flatten(F.transform(turns, pieces))


def format_conversations(
    rows: DataFrame, id_col: str = "conv_id", learned_roles: Sequence[str] = LEARNED_ROLES
) -> DataFrame:
    """``(<id_col>, segments)`` per conversation of ``rows(<id_col>, turn, role, text)``.

    Segments are pieces ``(text, learned)``: together they are the rendered text (:func:`joined`), and
    ``learned`` marks the texts of ``learned_roles``, without the marks around them.

    Rows follow each other by turn, null turns first; rows of the same turn by role and text. Repeated rows
    stay repeated. Null roles and texts count as empty. Rows without an id form one conversation.
    Other columns are ignored. A conversation becomes one value, so it has to fit in
    the memory of a task; all others are independent of it.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.groupBy(id_col).agg(F.array_sort(F.collect_list(turn)).alias("rows"))
    source = F.transform("rows", lambda r: F.struct(r["role"].alias("role"), r["text"].alias("text")))
    plain = ordered.select(id_col, source.alias("source")).withColumn(
        "segments", _segments(F.col("source"), learned_roles, lambda text: text)
    )
    same = parse(joined(F.col("segments"))) == F.col("source")
    escaped = plain.withColumn(
        "segments", F.when(same, F.col("segments")).otherwise(_segments(F.col("source"), learned_roles, escape))
    )
    lost = F.raise_error(F.lit("a rendered conversation does not come back as it was"))
    return escaped.select(id_col, F.when(same, F.col("segments")).otherwise(lost).alias("segments"))
