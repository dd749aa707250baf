"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint holds one bit per bit position of the shingles' hashes: 1 where over
half of the hashes have a 1. Documents with similar wording differ in few bits.

All pairs of fingerprints within a few bits are found exactly. Fingerprints
are dealt to shards by the balls they fall into: the 64 bits are cut into more
blocks than bits may differ, so two near fingerprints agree in some
blocks (distance 0 there) and share a shard for these. A shard is searched with
a vantage-point tree: distances to one fingerprint split the others
into an inner and an outer half, the triangle inequality rules out pairs across the
border except in a thin overlap, and the halves are split again.
Whole-space vantage points would not do for the shards themselves: distances between
unrelated fingerprints crowd around 32 bits, so nearly every shard would overlap.

Only links that connect classes are emitted, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lojastar.llm.components import merge_classes
from lojastar.llm.pairing import comparison_tasks
from lojastar.llm.text import document_key
from lojastar.operators.components import connected_components, durable

HASH_SEED = 42
HASHES = 1 << 16
LEAF = 256
SHARD_ROWS = 2000
ROWS_PER_GROUP = 40_000


def shingle_hashes(text: str | None, shingle_words: int) -> Iterator[np.ndarray]:
    """Hashes of all shingles of a text in order, some thousands at a time.

    A-Z are lower-cased; words lie between ASCII white space. A text with fewer
    words than a shingle is one shingle, one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return
    joined, width = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts, ends = np.append(0, ends[:-1] + 1)[: len(words) - width + 1], ends[width - 1 :]
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), HASHES):
        spans = zip(starts[at : at + HASHES].tolist(), ends[at : at + HASHES].tolist(), strict=True)
        yield np.array([digest(joined[s:e], HASH_SEED) for s, e in spans], np.uint64)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of one text as an unsigned number; 0 for a text without words."""
    ones, total = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes(text, shingle_words):
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
        total += len(hashes)
    return int(np.packbits(ones * 2 > total).view(np.uint64)[0])


def simhash(text: Column, shingle_words: int) -> Column:
    """The fingerprint of a text column as a signed long with the same bits."""

    @F.pandas_udf("long")
    def fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            codes = np.array([fingerprint(t, shingle_words) for t in batch], np.uint64)
            yield pd.Series(codes.view(np.int64))

    return fingerprints(text)


def _distance(codes: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes ^ other)


class VantageTree:
    """Finds the classes of fingerprints linked within ``radius`` bits.

    ``root[i]`` is the smallest position linked with ``i`` so far. A branch whose
    fingerprints are already one class has nothing left to find.
    """

    def __init__(self, codes: np.ndarray, radius: int) -> None:
        self.codes, self.radius = codes, radius
        self.root = np.arange(len(codes))

    def within(self, members: np.ndarray) -> None:
        """Link near members with each other."""
        if len(members) <= LEAF:
            self._compare(members, members)
            return
        near = self._vantage(members[len(members) // 2], members)
        if self._settled(members):
            return
        middle = np.median(near)
        inner = near <= middle
        if inner.all():
            self._compare(members, members)
            return
        self.within(members[inner])
        self.within(members[~inner])
        self.between(members[inner & (near > middle - self.radius)], members[~inner & (near <= middle + self.radius)])

    def between(self, left: np.ndarray, right: np.ndarray) -> None:
        """Link near fingerprints across two groups."""
        if not len(left) or not len(right):
            return
        if len(left) * len(right) <= LEAF * LEAF:
            self._compare(left, right)
            return
        vantage = left[len(left) // 2]
        a, b = self._vantage(vantage, left), self._vantage(vantage, right)
        if self._settled(np.concatenate([left, right])):
            return
        middle = np.median(np.concatenate([a, b]))
        a_in, b_in = a <= middle, b <= middle
        if a_in.all() and b_in.all():
            self._compare(left, right)
            return
        a_edge, b_edge = np.abs(a - middle) <= self.radius, np.abs(b - middle) <= self.radius
        for some, others in ((a_in, b_in), (~a_in, ~b_in), (a_in & a_edge, ~b_in & b_edge), (~a_in & a_edge, b_in & b_edge)):
            some, others = left[some], right[others]
            # two dense groups about as far apart as the radius can't be split up
            split = len(some) * len(others) < 0.75 * len(left) * len(right)
            (self.between if split else self._compare)(some, others)

    def _vantage(self, vantage: int, members: np.ndarray) -> np.ndarray:
        away = _distance(self.codes[members], self.codes[vantage]).astype(np.int16)
        close = members[away <= self.radius]
        merge_classes(self.root, close, np.full(len(close), vantage))
        return away

    def _settled(self, members: np.ndarray) -> bool:
        return bool((self.root[members] == self.root[members[0]]).all())

    def _compare(self, left: np.ndarray, right: np.ndarray) -> None:
        step = max(1, (1 << 22) // len(right))
        for at in range(0, len(left), step):
            some = left[at : at + step]
            i, j = np.nonzero(_distance(self.codes[some][:, None], self.codes[right]) <= self.radius)
            merge_classes(self.root, some[i], right[j])


def shard_blocks(n_codes: int, radius: int) -> list[int]:
    """Bit masks of the shards: each keeps all but ``radius`` of the blocks that
    the 64 bits are cut into. More fingerprints need more blocks, so that a
    shard of unrelated fingerprints keeps about the same size."""
    for blocks in range(radius + 1, 65):
        bits = 64 * (blocks - radius) // blocks
        if n_codes / 2**bits <= SHARD_ROWS or comb(blocks + 1, radius) > 500:
            break
    edges = [64 * k // blocks for k in range(blocks + 1)]
    parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return [sum(chosen) for chosen in combinations(parts, blocks - radius)]


def near_links(codes: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``codes(code)``
    which a chain of steps of at most ``radius`` bits joins."""
    count = codes.count()
    masks = [m - (1 << 64) if m >= 1 << 63 else m for m in shard_blocks(count, radius)]
    shards = codes.select("code", F.posexplode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("block", "mask"))
    shards = shards.select("code", "block", F.col("mask").bitwiseAND(F.col("code")).alias("ball"))
    groups = max(1, count * len(masks) // ROWS_PER_GROUP)
    tasks = comparison_tasks(shards, ["block", "ball"], F.col("code")).withColumn(
        "task", F.pmod(F.xxhash64("block", "ball", "first", "second"), F.lit(groups))
    )

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        order = ["block", "ball", "first", "second"]
        rows = rows.sort_values([*order, "code"], ignore_index=True)
        bits = rows["code"].to_numpy().view(np.uint64)
        part, first, second = (rows[c].to_numpy() for c in ("part", "first", "second"))
        keys = rows[order].to_numpy()
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        found = []
        for lo, hi in zip([0, *cuts], [*cuts, len(rows)], strict=True):
            if hi - lo < 2:
                continue
            tree = VantageTree(bits[lo:hi], radius)
            everyone = np.arange(hi - lo)
            if first[lo] == second[lo]:
                tree.within(everyone)
            else:
                here = part[lo:hi] == first[lo]
                tree.between(everyone[here], everyone[~here])
            linked = tree.root != everyone
            found.append(np.stack([bits[lo:hi][linked], bits[lo:hi][tree.root[linked]]], axis=1))
        links = np.concatenate(found) if found else np.zeros((0, 2), np.uint64)
        return pd.DataFrame(links.view(np.int64), columns=["a", "b"])

    return tasks.groupBy("task").applyInPandas(search, "a long, b long")


def near_duplicate_classes(
    docs: DataFrame, shingle_words: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id, fingerprint, component_id, doc_key, class_code)`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest id that links reach. Null, empty and blank
    texts have the fingerprint 0. Rows without an id take part and get the id of
    their class (null if no row of it has one); repeated rows stay repeated.
    ``doc_key`` tells apart rows that share an id but not their text, and
    ``class_code`` names the class by its smallest fingerprint. Other columns are ignored.
    """
    prints = durable(
        docs.select(
            F.col(id_col).alias("doc_id"),
            document_key(F.col(id_col), F.col(text_col)).alias("doc_key"),
            simhash(F.col(text_col), shingle_words).alias("code"),
        )
    )
    codes = durable(prints.groupBy("code").agg(F.min("doc_id").alias("least_id")))
    classes = connected_components(near_links(codes.select("code"), max_bits)).withColumnRenamed("node", "code")
    placed = codes.join(classes, "code", "left").withColumn("component", F.coalesce("component", "code"))
    least = placed.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = placed.join(least, "component").select("code", "component_id", F.col("component").alias("class_code"))
    return prints.join(named, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id", "doc_key", "class_code"
    )


def one_per_class(docs: DataFrame, classes: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The row of ``docs`` with the smallest id of each near-duplicate class.

    ``classes`` comes from :func:`near_duplicate_classes` over the same rows. A
    row without an id stays only if its class has no row with one. Of repeated
    rows one stays.
    """
    rows = classes.groupBy("class_code", "doc_id", "doc_key").agg(F.count("*").alias("rows"))
    first = rows.groupBy("class_code").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "doc_key", "rows")).alias("kept"))
    kept = first.select(F.col("kept.doc_key").alias("kept_key"), F.col("kept.rows").alias("kept_rows"))
    found = docs.withColumn("row_key", document_key(docs[id_col], docs[text_col])).join(kept, F.col("row_key") == F.col("kept_key"))
    once = found.where("kept_rows = 1").select(*docs.columns)
    return once.union(found.where("kept_rows > 1").dropDuplicates(["row_key"]).select(*docs.columns))
