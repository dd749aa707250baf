"""Near-duplicate embeddings by cosine similarity, using binary codes.

Vectors are made unit length, padded and turned by one random rotation. The signs of the
turned coordinates are a vector's code; how well the code points along
its vector is kept as a correction factor. A code and a turned vector give an unbiased
estimate of the cosine with a known spread. Pairs whose upper bound stays below the
threshold are dismissed; the others are computed exactly in double precision.

Pairs are looked for where some bits of the codes agree: each of several tables
takes other bits, from further rotations where one has too few, and their number follows from the number of vectors, so that a pair
at the threshold shares a bucket in some table with 99.5 % chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, log2, pi, acos

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lojastar.llm.components import merge_classes
from lojastar.llm.pairing import comparison_tasks
from lojastar.operators.components import connected_components, durable

CODE_BITS = 256
BUCKET_ROWS = 256
MISS = 0.005
SPREADS = 4.0
SEED = 11
ROWS_PER_GROUP = 20_000
BLOCK = 1024


def rotation(size: int, number: int = 0) -> np.ndarray:
    """Turns vectors of ``size`` components into at least :data:`CODE_BITS` coordinates."""
    width = max(CODE_BITS, size)
    turn, _ = np.linalg.qr(np.random.default_rng(SEED + number).standard_normal((width, width)))
    return turn[:, :size].T.copy()


def bucket_turns(size: int, bits: int, tables: int) -> np.ndarray:
    """As many rotations side by side as the bits of all tables need; the first is :func:`rotation`."""
    width = max(CODE_BITS, size)
    return np.hstack([rotation(size, number) for number in range(ceil(bits * tables / width))])


def table_plan(vectors: int, threshold: float) -> tuple[int, int]:
    """Bits per bucket and number of tables for so many vectors."""
    bits = min(24, max(2, ceil(log2(max(1, vectors) / BUCKET_ROWS))))
    agree = (1 - acos(threshold) / pi) ** bits
    return bits, ceil(log(MISS) / log(1 - agree))


def buckets(turned: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """The bucket of each turned vector in each table."""
    signs = turned[:, : bits * tables].reshape(len(turned), tables, bits) > 0
    return signs @ (1 << np.arange(bits))


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Bucket:
    """Compares the vectors of one bucket and adds up what it finds."""

    def __init__(self, vectors: np.ndarray, turn: np.ndarray, keys: np.ndarray, table: int, copies: np.ndarray, threshold: float) -> None:
        self.exact, self.turned = vectors, (vectors @ turn).astype(np.float32)
        self.code = np.where(self.turned > 0, 1, -1).astype(np.float32) / np.sqrt(turn.shape[1])
        self.fit = (self.code * self.turned).sum(axis=1)
        self.slack = SPREADS * np.sqrt((1 - np.minimum(1, self.fit) ** 2) / (turn.shape[1] - 1)) / self.fit
        self.earlier, self.copies, self.threshold = keys[:, :table], copies, threshold
        self.root, self.links = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)

    def compare(self, left: np.ndarray, right: np.ndarray) -> None:
        """Link all pairs of a row of ``left`` and a row of ``right``; if both are
        the same rows, each pair counts once."""
        inside = left is right
        for at in range(0, len(left), BLOCK):
            some = left[at : at + BLOCK]
            for to in range(at if inside else 0, len(right), BLOCK):
                others = right[to : to + BLOCK]
                estimate = self.code[some] @ self.turned[others].T / self.fit[some, None]
                open_ = estimate + self.slack[some, None] >= self.threshold
                if inside and at == to:
                    open_ = np.triu(open_, 1)
                i, j = np.nonzero(open_)
                if len(i) * 8 > open_.size:
                    cosine = (self.exact[some] @ self.exact[others].T)[i, j]
                else:
                    cosine = np.einsum("ij,ij->i", self.exact[some[i]], self.exact[others[j]])
                near = cosine >= self.threshold
                self._link(some[i[near]], others[j[near]])

    def _link(self, i: np.ndarray, j: np.ndarray) -> None:
        merge_classes(self.root, i, j)
        new = np.ones(len(i), bool)  # a pair counts in the first table that brings it together
        for table in range(self.earlier.shape[1]):
            new &= self.earlier[i, table] != self.earlier[j, table]
        np.add.at(self.links, i[new], self.copies[j[new]])
        np.add.at(self.links, j[new], self.copies[i[new]])


def vector_links(vectors: DataFrame, threshold: float) -> DataFrame:
    """From distinct ``vectors(node, vector, copies)``: rows ``(a, b, links)``.

    Rows with ``b`` connect the classes; the ``links`` of a node ``a`` add up to the
    number of vectors, copies included, at ``threshold`` or above.
    """
    count = vectors.count()
    bits, tables = table_plan(count, threshold)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turns: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, rows in batch.groupby(batch["vector"].map(len)):
                if size not in turns:
                    turns[size] = bucket_turns(size, bits, tables)
                turn = turns[size]
                keys = buckets(unit(np.stack(rows["vector"]).astype(float)) @ turn, bits, tables)
                yield rows.assign(size=size, buckets=list(keys))

    placed = vectors.mapInPandas(place, "node long, vector array<double>, copies long, size int, buckets array<long>")
    placed = placed.select("node", "vector", "copies", "size", F.posexplode("buckets").alias("table", "bucket"))
    keys = ["size", "table", "bucket"]
    groups = max(1, count * tables // ROWS_PER_GROUP)
    tasks = comparison_tasks(durable(placed), keys, F.col("node")).withColumn(
        "task", F.pmod(F.xxhash64(*keys, "first", "second"), F.lit(groups))
    )

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        found, turns = [], {}
        for (size, table, _, first, second), group in rows.groupby([*keys, "first", "second"]):
            if len(group) < 2:
                continue
            if size not in turns:
                turns[size] = bucket_turns(size, bits, tables)
            turn = turns[size]
            exact = unit(np.stack(group["vector"]))
            node = group["node"].to_numpy()
            bucket = Bucket(exact, turn[:, : max(CODE_BITS, size)], buckets(exact @ turn, bits, tables), table, group["copies"].to_numpy(), threshold)
            everyone = np.arange(len(group))
            here = (group["part"] == first).to_numpy()
            bucket.compare(everyone[here], everyone[~here]) if first != second else bucket.compare(everyone, everyone)
            linked, counted = bucket.root != everyone, bucket.links > 0
            found.append(pd.DataFrame({"a": node[linked], "b": pd.array(node[bucket.root[linked]], "Int64"), "links": 0}))
            found.append(pd.DataFrame({"a": node[counted], "b": pd.array([None] * int(counted.sum()), "Int64"), "links": bucket.links[counted]}))
        return pd.concat(found) if found else pd.DataFrame({"a": [], "b": [], "links": []})

    return tasks.groupBy("task").applyInPandas(search, "a long, b long, links long")


def embedding_classes(vectors: DataFrame, threshold: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors``.

    ``n_links`` counts the other rows at ``threshold`` or above; ``component_id`` is
    the smallest id that links reach. Vectors that are null, empty, zero or
    hold null or non-finite components link with nothing, nor do vectors of
    different sizes. Repeated rows link with each other. Other columns are ignored.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.when(usable, F.xxhash64(vector)).alias("node"), vector.alias("vector"))
    known = rows.where("node is not null")
    distinct = durable(known.groupBy("node").agg(F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("least_id")))
    found = durable(vector_links(distinct.select("node", "vector", "copies"), threshold))
    classes = connected_components(found.where("b is not null"))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    placed = distinct.drop("vector").join(classes, "node", "left").join(links, "node", "left")
    placed = placed.withColumn("component", F.coalesce("component", "node"))
    least = placed.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = placed.join(least, "component").select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return rows.select("vec_id", "node").join(named, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept")
    )
