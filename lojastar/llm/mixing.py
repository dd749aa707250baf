"""Mixes sources to target weights by systematic sampling.

Every document of a source expects the same number of copies, its source's
target divided by its size. Summed up in a fixed order, plus one random offset, the
expected copies cross whole numbers; a document is taken once for each that it crosses.
The order runs from long to short documents, so that the taken words stay near the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_REPEAT = 2.0
SEED = 7
# documents of a source are ranked in size classes of about 9 %, each dealt to this many buckets
BUCKETS = 256


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, max_repeat: float = MAX_REPEAT
) -> DataFrame:
    """``(source, source_size, target)`` from ``sizes(source, source_size)``, one row per source.

    Sources in code-point order, null last, take the weights in turn and share ``share``
    of all words. No target exceeds ``max_repeat`` times its source; what is cut off goes to the
    others by weight. With L words per unit of weight, a target is
    ``min(limit, L * weight)``: sources reach their limit in the order of limit / weight, and L follows
    from what the sources before have used up.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    by_limit = Window.orderBy("level", F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    turn = F.array(*map(F.lit, weights))
    ranked = (
        sizes.withColumn("weight", F.element_at(turn, F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1))
        .withColumn("limit", F.col("source_size") * max_repeat)
        .withColumn("level", F.col("limit") / F.col("weight"))
    )
    used = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    per_weight = (F.sum("source_size").over(everything) * share - used) / left
    filled = ranked.withColumn("per_weight", per_weight)
    # the first source that stays below its limit sets the words per weight for
    # all after it; for these the quotient only falls, so it is the largest
    common = F.max(F.when(F.col("per_weight") < F.col("level"), F.col("per_weight"))).over(everything)
    target = F.coalesce(F.least("limit", common * F.col("weight")), F.col("limit"))
    return filled.select("source", "source_size", target.cast("double").alias("target"))


def mix_sources(docs: DataFrame, tie: Column, seed: int = SEED, **shares) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``.

    ``docs`` needs the columns ``source`` and ``size``; ``tie`` orders documents of equal size. Each
    source is its own group, null included; empty documents take part with
    size 0. Identical rows may get different copies, but always the same ones
    together. Ranks come from counts per size class and bucket, so that a source
    with most of the rows is spread over many tasks.
    """
    docs = (
        docs.withColumn("tie", F.xxhash64(tie))
        .withColumn("bucket", F.pmod("tie", F.lit(BUCKETS)))
        .withColumn("class", F.floor(F.log2(F.col("size") + 1.0) * 8))
    )
    groups = docs.groupBy("source", "class", "bucket").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    targets = source_targets(groups.groupBy("source").agg(F.sum("words").alias("source_size")), **shares)
    earlier = Window.partitionBy("source").orderBy(F.desc("class"), "bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = groups.select(
        F.col("source").alias("of"), F.col("class").alias("of_class"), F.col("bucket").alias("of_bucket"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"),
    ).join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("source")
    inside = Window.partitionBy("source", "class", "bucket").orderBy(F.desc("size"), "tie")
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rank = F.col("start") + F.col("row_in_group")
    crossed = F.floor(offset + rate * rank) - F.floor(offset + rate * (rank - 1))
    return (
        docs.withColumn("row_in_group", F.row_number().over(inside))
        .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("class") == F.col("of_class")) & (F.col("bucket") == F.col("of_bucket")))
        .withColumn("copies", F.least(crossed, F.ceil(rate)).cast("int"))
        .drop("tie", "bucket", "class", "row_in_group", "of", "of_class", "of_bucket", "start")
    )
