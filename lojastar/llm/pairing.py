"""Deals rows to tasks so that rows with an equal key meet, whatever their number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 4096


def comparison_tasks(rows: DataFrame, keys: list[str], spread_by: Column, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``rows`` with the columns ``part``, ``first`` and ``second``.

    Two rows with equal ``keys`` share exactly one task (keys, first, second)
    in which they are to be compared. A key with more than ``rows_per_task`` rows
    is cut into parts by ``spread_by``: the task (p, p) compares part p with
    itself and the task (p, q) compares part p with part q. So no task holds
    more than about two parts, and no pair is left out.
    """
    crowded = (
        rows.groupBy(*keys).count().where(F.col("count") > rows_per_task)
        .select(*keys, F.ceil(F.col("count") / rows_per_task).cast("int").alias("parts"))
    )
    parts = F.coalesce("parts", F.lit(1))
    return (
        rows.join(crowded, keys, "left")
        .withColumn("part", F.pmod(F.xxhash64(spread_by), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumn("first", F.least("part", "other"))
        .withColumn("second", F.greatest("part", "other"))
        .drop("parts", "other")
    )
