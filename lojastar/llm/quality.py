"""Scores how much a text reads like clean prose, with an additive model."""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lojastar.llm.additive import AdditiveModel
from lojastar.llm.samples import SAMPLE_ROWS, held_out, labelled_documents

FEATURES = (
    "words", "distinct words", "repeated neighbours", "word length", "upper case", "symbols", "digits", "sentence marks",
    "words ending in symbols", "lone symbols", "lines", "repeated lines", "worst stretch",
)
FOLDS, LEFT_OUT = 5, 0
ACCEPT = 0.3
STRETCH = 64

OTHER, SPACE, UPPER, LOWER, DIGIT, MARK, SYMBOL = range(7)


def _classes() -> np.ndarray:
    """The class of each character below U+0250; all others are letters or signs of other scripts."""
    kinds = np.full(0x251, OTHER, np.uint8)
    for code in range(0x250):
        c = chr(code)
        kinds[code] = (
            SPACE if c.isspace() else UPPER if c.isupper() else LOWER if c.isalpha() else DIGIT if c.isdigit()
            else MARK if c in ".,;:?'\"()-" else SYMBOL
        )
    return kinds


CLASSES = _classes()


def features(text: str | None) -> list[float]:
    """The values of :data:`FEATURES` over the whole text; zeros if it has no words."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(FEATURES)
    n = len(words)
    codes = np.frombuffer(" ".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = CLASSES[np.minimum(codes, 0x250)]
    counts = np.bincount(kinds, minlength=7)
    shown = max(1, len(kinds) - counts[SPACE])
    spaces = np.flatnonzero(kinds == SPACE)
    last = kinds[np.append(spaces - 1, len(kinds) - 1)] if len(spaces) == n - 1 else np.zeros(n, np.uint8)
    odd_end = last == SYMBOL
    lengths = np.fromiter(map(len, words), np.int32, n)
    stretches = np.add.reduceat(odd_end, np.arange(0, n, STRETCH)) / np.minimum(STRETCH, n)
    lines = [line for line in text.split("\n") if line]
    return [
        np.log1p(n), len(set(words)) / n, sum(map(eq, words, words[1:])) / n, lengths.mean(),
        counts[UPPER] / shown, counts[SYMBOL] / shown, counts[DIGIT] / shown, counts[MARK] / n,
        odd_end.mean(), (odd_end & (lengths == 1)).mean(), len(lines) / n, 1 - len(set(lines)) / max(1, len(lines)), stretches.max(),
    ]


def fit_quality_model(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """An additive model fitted on at most ``rows`` labelled documents."""
    names = ", ".join(f"f{k} double" for k in range(len(FEATURES)))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([features(t) for t in batch["text"]], float).reshape(-1, len(FEATURES))
            yield pd.DataFrame(values, columns=[f"f{k}" for k in range(len(FEATURES))]).assign(label=batch["label"].to_numpy())

    sample = labelled_documents(docs, labels, "quality", FOLDS, LEFT_OUT, rows)
    seen = sample.mapInPandas(measure, f"{names}, label int").toPandas()
    seen = seen.sort_values(list(seen.columns)).to_numpy()
    return AdditiveModel().fit(seen[:, :-1], seen[:, -1])


def quality_of(text: Column, model: AdditiveModel) -> Column:
    """The chance that a text is good. Null texts count as empty; every text gets a score."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(model.score(np.array([features(t) for t in batch], float).reshape(-1, len(FEATURES))))

    return score(text)


def with_quality(docs: DataFrame, model: AdditiveModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``quality_score``, see :func:`quality_of`."""
    return docs.withColumn("quality_score", quality_of(F.col(text_col), model))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs``."""
    scored = with_quality(docs.select("doc_id", "text"), fit_quality_model(docs, labels))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id"), FOLDS, LEFT_OUT).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= ACCEPT).cast("int").alias("predicted"),
    )
