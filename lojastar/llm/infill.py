"""Rearranges documents so that a model learns to fill in their middle.

A text is cut at two drawn places into prefix, middle and suffix, and the middle moves to
the end. Places are drawn in units (characters, words or lines). To find a place in a long text, the
units and code points of its fixed blocks are summed up in a Fenwick tree: a descent
through the tree finds the block, and only that block is searched.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 4096
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CUT = "units long, prefix_chars long, middle_chars long, output string"


def unit_starts(text: np.ndarray, unit: str) -> np.ndarray:
    """Where units start in UTF-8 bytes. A word takes the white space before it, a
    line the line break behind it, so that every byte belongs to a unit."""
    if unit == "character":
        return (text & 0xC0) != 0x80
    if unit == "word":
        white = (text == 0x20) | ((text >= 0x09) & (text <= 0x0D))
        starts = white & ~np.roll(white, 1)
    elif unit == "line":
        starts = np.roll(text, 1) == 0x0A
    else:
        raise ValueError(f"unknown unit {unit!r}")
    starts[:1] = True
    return starts


class BlockTree:
    """Units and code points of the blocks of a text, summed up in a Fenwick tree."""

    def __init__(self, text: np.ndarray, unit: str = "character", block: int = BLOCK):
        self.text, self.block = text, block
        self.starts = unit_starts(text, unit)
        edges = np.arange(0, len(text), block)
        characters = self.starts if unit == "character" else unit_starts(text, "character")
        counts = [np.add.reduceat(m, edges, dtype=np.int64) if len(edges) else np.zeros(0, np.int64) for m in (self.starts, characters)]
        sums = np.vstack([np.zeros((1, 2), np.int64), np.cumsum(np.column_stack(counts), axis=0)])
        node = np.arange(len(sums))
        # node k holds the sums of the last k & -k blocks up to block k
        self.tree = sums - sums[node - (node & -node)]
        self.units, self.characters = map(int, sums[-1])

    def place(self, units: int) -> tuple[int, int]:
        """``(byte, code point)`` behind the first ``units`` units."""
        node, left, characters = 0, units, 0
        step = 1 << (len(self.tree) - 1).bit_length()
        while step:
            if node + step < len(self.tree) and self.tree[node + step, 0] <= left:
                node += step
                left -= int(self.tree[node, 0])
                characters += int(self.tree[node, 1])
            step >>= 1
        start = node * self.block
        if start >= len(self.text):
            return len(self.text), self.characters
        inside = int(np.flatnonzero(self.starts[start : start + self.block])[left])
        passed = self.text[start : start + inside]
        return start + inside, characters + int(np.count_nonzero((passed & 0xC0) != 0x80))


def _cut(unit: str, block: int):
    @F.arrow_udf(CUT)
    def cut(texts: pa.Array, forms: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        p, s, m = (mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))
        units, prefixes, middles, outputs = [], [], [], []
        for text, form, *draws in zip(texts.cast(pa.large_binary()), forms.to_pylist(), first.to_pylist(), second.to_pylist()):
            whole = memoryview(text.as_buffer())
            tree = BlockTree(np.frombuffer(whole, np.uint8), unit, block)
            units.append(tree.units)
            if form == "plain":
                prefixes.append(None)
                middles.append(None)
                outputs.append(bytes(whole))
                continue
            (a, before), (b, until) = map(tree.place, sorted(draw % (tree.units + 1) for draw in draws))
            prefixes.append(before)
            middles.append(until - before)
            parts = (p, whole[:a], s, whole[b:]) if form == "psm" else (s, whole[b:], p, whole[:a])
            outputs.append(b"".join((*parts, m, whole[a:b])))
        columns = [*(pa.array(c, pa.int64()) for c in (units, prefixes, middles)), pa.array(outputs, pa.binary()).cast(pa.string())]
        return pa.StructArray.from_arrays(columns, ["units", "prefix_chars", "middle_chars", "output"])

    return cut


def fill_in_middle(
    text: Column, key: Column, seed: int = 1, plain: int = 10, suffix_first: int = 20, unit: str = "character", block: int = BLOCK
) -> Column:
    """``(form, units, prefix_chars, middle_chars, output)`` of a text.

    Forms are ``psm`` (prefix, suffix, middle), ``spm`` for ``suffix_first`` percent of the others, and ``plain``:
    the text as it is, for ``plain`` percent, empty texts, and texts that hold one of the marks. Lengths
    are in code points, null if plain. Draws depend on ``seed`` and ``key`` alone, so reruns agree, and
    repeated rows get the same cuts. Null texts and keys count as empty. Texts are never shortened.
    """
    text = F.coalesce(text, F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = F.when((text == "") | marked | (draws[2] % 100 >= 100 - plain), "plain").otherwise(
        F.when(draws[3] % 100 < suffix_first, "spm").otherwise("psm")
    )
    cut = _cut(unit, block)(text, form, draws[0], draws[1])
    return F.struct(form.alias("form"), *(cut[name].alias(name) for name in ("units", "prefix_chars", "middle_chars", "output")))


def restore(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` was given."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
