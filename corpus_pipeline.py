"""Cleans a document corpus for training, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns documents; its result is
written as Parquet and read again as the next one's ``docs``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lojastar.llm import credentials, decontaminate, mixing, quality, simhash
from lojastar.llm.jobs import MAX_BITS, SHINGLE_WORDS, table
from lojastar.llm.text import document_key, word_count
from lojastar.session import fresh_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model accepts."""
    model = quality.fit_quality_model(docs, table(spark, folder, "labels"))
    return docs.where(quality.quality_of(F.col("text"), model) >= quality.ACCEPT)


def keep_one_per_near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return simhash.one_per_class(docs, simhash.near_duplicate_classes(docs, SHINGLE_WORDS, MAX_BITS))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    return decontaminate.without_contaminated(docs, decontaminate.contamination(docs, table(spark, folder, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials masked and ``n_chars`` brought in line."""
    return credentials.redact_secrets(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: each document once per copy taken, numbered from 1 in ``copy``,
    or in ``mix_copy`` if the documents have such a column themselves."""
    # the document travels as one value, so its columns can't clash with those of the mix
    rows = docs.select(
        F.struct(*docs.columns).alias("document"),
        "source",
        word_count(F.col("text")).alias("size"),
        document_key(F.col("doc_id"), F.col("text")).alias("key"),
    )
    mixed = mixing.mix_sources(rows, F.col("key")).where("copies > 0")
    number = "mix_copy" if "copy" in docs.columns else "copy"
    return mixed.select("document.*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias(number))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_per_near_duplicate),
    ("benchmark leaks", remove_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``. Results between stages go to
    new folders below the shared checkpoint folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
