"""Keep one row per key.

The survivor of a key is the row from the latest landed file; among rows of
that file, the one with the smallest values in column order, nulls last. The
source file name breaks any remaining tie, so the result never depends on
partitioning. All null keys form one group.

``row_number() == 1`` over a key window lets Spark plan a partial group limit
before the shuffle: each map task keeps one candidate per key, so a key that
repeats millions of times does not ship all its copies to one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def survivor_order(value_columns: Sequence[str]) -> list[Column]:
    """Ordering that puts the surviving row of a key first."""
    return [
        F.col("landed_at").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in value_columns],
        F.col("source_file").asc_nulls_last(),
    ]


def keep_latest_per_key(df: DataFrame, key: str | Sequence[str], value_columns: Sequence[str]) -> DataFrame:
    """One row per ``key``: the latest landed, then smallest values, nulls last.

    ``df`` must carry ``landed_at`` and ``source_file``.
    """
    w = Window.partitionBy(key).orderBy(*survivor_order(value_columns))
    return df.withColumn("_survivor", F.row_number().over(w)).filter("_survivor = 1").drop("_survivor")


def keep_earliest_per_key(df: DataFrame, key: str, value_columns: Sequence[str]) -> DataFrame:
    """One row per ``key``: the earliest landed, then smallest values, nulls last."""
    order = [
        F.col("landed_at").asc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in value_columns],
        F.col("source_file").asc_nulls_last(),
    ]
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_first", F.row_number().over(w)).filter("_first = 1").drop("_first")
