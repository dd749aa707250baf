"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: a checksum of its id, so it is the same in every run."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(folds))


def held_out(doc_id: Column, folds: int, left_out: int) -> Column:
    """Whether a document is kept out of fitting. One without an id is, too."""
    return F.coalesce(fold(doc_id, folds) == left_out, F.lit(True))


def labelled_documents(
    docs: DataFrame, labels: DataFrame, label: str, folds: int, left_out: int, rows: int = SAMPLE_ROWS
) -> DataFrame:
    """``(text, label)`` of at most ``rows`` labelled documents outside the fold
    ``left_out``, drawn by a hash of their ids. Rows without a label are no examples."""
    drawn = (
        labels.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id"), folds, left_out))
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "label")
