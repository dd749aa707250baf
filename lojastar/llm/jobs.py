"""Ready-made jobs over the text tables of a folder.

Each job takes ``(spark, folder)``, reads whole tables such as
``documents.parquet`` there and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lojastar.llm import (
    credentials,
    decontaminate,
    embeddings,
    infill,
    language,
    mixing,
    passages,
    quality,
    simhash,
    toxicity,
    webpage,
)
from lojastar.llm.text import document_key, word_count
from lojastar.operators.components import durable

SHINGLE_WORDS = 4
MAX_BITS = 4


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the near-duplicate class it
    belongs to, named by the class's smallest document id."""
    docs = table(spark, folder, "documents")
    return simhash.near_duplicate_classes(docs, SHINGLE_WORDS, MAX_BITS)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a training mix takes from each document, so that the
    sources meet their weights 3, 1, 2, repeating, with 1.5 times all words."""
    docs = table(spark, folder, "documents")
    sized = durable(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    mixed = mixing.mix_sources(sized, F.col("doc_id"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat ten-word windows of benchmark items,
    and a digest of the items they come from."""
    docs = table(spark, folder, "documents")
    found = decontaminate.contamination(docs, table(spark, folder, "benchmark"))
    rows = docs.select(
        F.col("doc_id").alias("id"),
        document_key(F.col("doc_id"), F.col("text")).alias("key"),
        decontaminate.word_total().alias("n_words"),
    )
    n_hit, items = F.coalesce("n_hit", F.lit(0)).cast("long"), F.coalesce("items", F.array().cast("array<string>"))
    return rows.join(found, (rows["key"] == found["doc_key"]) & rows["id"].eqNullSafe(found["doc_id"]), "left").select(
        F.col("id").alias("doc_id"),
        "n_words",
        n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, written plainly or inside encodings."""
    return credentials.secret_spans(table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a model fitted on the labelled ones."""
    return quality.quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of embeddings with a cosine similarity of 0.95 or more."""
    return embeddings.embedding_classes(table(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document, by labelling each of its words."""
    return language.document_languages(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model fitted on the labelled ones."""
    return toxicity.toxicity_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    return webpage.main_texts(table(spark, folder, "pages"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share passages of 50 words or more, with the first one."""
    return passages.repeated_passages(table(spark, folder, "documents"))


def infill_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut for fill-in-middle training, with digests of
    the rearranged text and of the text rebuilt from it."""
    docs = table(spark, folder, "documents").select("doc_id", infill.fill_in_middle(F.col("text"), F.col("doc_id")).alias("cut"))
    return docs.select(
        "doc_id",
        F.col("cut.units").alias("n"),
        "cut.form",
        "cut.prefix_chars",
        "cut.middle_chars",
        F.sha2("cut.output", 256).alias("output_sha256"),
        F.sha2(infill.restore(F.col("cut.output"), F.col("cut.form")), 256).alias("restored_sha256"),
    )
