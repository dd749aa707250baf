"""Finds and removes training documents that hold passages of benchmark items.

Benchmark texts are cut into windows of consecutive normalised words. The set of
their hashes is broadcast while it is provably small; every window of every
document is looked up in it, and a hit counts only if the words agree too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lojastar.llm.text import ascii_lower, document_key, split_words

WINDOW_WORDS = 10
BROADCAST_BYTES = 64 << 20
# what lies between words: all ASCII characters but digits and letters
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# a word before A-Z are lower-cased
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def benchmark_windows(benchmark: DataFrame, id_col: str, text_col: str, window_words: int) -> DataFrame:
    """``(size, code, windows)``: per hash, the windows with their items.

    An item with fewer words than a window is one window of its own size.
    """
    words = split_words(ascii_lower(F.col(text_col)), SEPARATORS)
    return (
        benchmark.select(F.col(id_col).cast("string").alias("item"), words.alias("words"))
        .where(F.size("words") > 0)
        .withColumn("size", F.least(F.size("words"), F.lit(window_words)))
        .withColumn("at", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)))
        .select("item", "size", F.slice("words", F.col("at"), F.col("size")).alias("window"))
        .groupBy("size", "window").agg(F.collect_set("item").alias("items"))
        .groupBy("size", F.xxhash64("window").alias("code"))
        .agg(F.collect_list(F.struct("window", "items")).alias("windows"))
    )


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
) -> DataFrame:
    """Per row of ``docs`` that holds a window: ``doc_id``, ``doc_key`` (see
    :func:`~lojastar.llm.text.document_key`), ``n_hit`` words inside windows and
    the sorted ids of the ``items`` they come from.

    Repeated rows appear once. Null texts and texts without words hold no
    window. Items that share an id count as one; an item without an id marks
    words but is not listed. Windows beyond ``broadcast_bytes`` are joined by a shuffle instead.
    """
    windows = benchmark_windows(benchmark, item_col, text_col, window_words)
    text_bytes = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    # a window repeats each word at most window_words times, with some overhead
    small = (benchmark.agg(F.sum(text_bytes)).first()[0] or 0) * window_words * 4 <= broadcast_bytes
    sizes = [r.size for r in windows.select("size").distinct().collect()]  # at most window_words numbers
    words = docs.select(
        F.col(id_col).alias("doc_id"),
        document_key(F.col(id_col), F.col(text_col)).alias("doc_key"),
        split_words(ascii_lower(F.col(text_col)), SEPARATORS).alias("words"),
    )
    spots = words.withColumn("size", F.explode(F.array(*map(F.lit, sizes)).cast("array<int>"))).where(F.size("words") >= F.col("size"))
    spots = (
        spots.withColumn("at", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)))
        .select("doc_id", "doc_key", "size", "at", F.slice("words", F.col("at"), F.col("size")).alias("found"))
        .withColumn("code", F.xxhash64("found"))
    )
    same = F.filter("windows", lambda w: w["window"] == F.col("found"))
    hits = (
        spots.join(F.broadcast(windows) if small else windows, ["code", "size"])
        .select("doc_id", "doc_key", "at", "size", same.alias("windows"))
        .where(F.size("windows") > 0)
    )
    spans = F.array_sort(F.collect_set(F.struct("at", "size")))
    items = F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.col("windows")[0]["items"]))))
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda done, s: F.struct(
            F.greatest(done["end"], s["at"] + s["size"]).alias("end"),
            (done["n"] + F.greatest(F.lit(0), s["at"] + s["size"] - F.greatest(done["end"], s["at"]))).alias("n"),
        ),
        lambda done: done["n"],
    )
    return (
        hits.groupBy("doc_id", "doc_key").agg(spans.alias("spans"), items.alias("items"))
        .select("doc_id", "doc_key", covered.alias("n_hit"), "items")
    )


def word_total(text_col: str = "text") -> Column:
    """Number of words as this operator counts them."""
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")


def without_contaminated(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`contamination` did not report."""
    key = document_key(docs[id_col], docs[text_col])
    return docs.join(found, (found["doc_key"] == key) & found["doc_id"].eqNullSafe(docs[id_col]), "left_anti")
