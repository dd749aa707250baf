"""Scores texts for insults, with a support vector machine on a string kernel.

The kernel compares two strings by the runs of four letters they share in order, gaps
allowed: each skipped or inserted character lowers a run's weight. So "st.u.pid"
still resembles "stupid". Its Nystroem landmarks are word parts that mark toxic
documents of the labelled sample. A sentence is described by its closest word for
each landmark, and a text scores like its worst sentence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lojastar.llm.characters import character_batches, letter_tables, runs
from lojastar.llm.samples import SAMPLE_ROWS, held_out, labelled_documents
from lojastar.operators.components import durable

FOLDS, LEFT_OUT = 4, 2
FLAG = 0.3
ORDER, DECAY = 4, 0.7
LANDMARKS, LONGEST = 64, 8
MARKING_WORDS, COMMON_WORDS = 10_000, 30_000
LEAST_COVER = 0.05  # of what the first landmark covers
MIXED = 0.05  # a landmark is at most so frequent in clean documents, compared with toxic ones
REACH = 3  # letters of a pair lie at most so far apart in a word
EDGE = 1  # stands before and after words that are compared with a landmark of under four letters
PIECE = 32  # longer words are read in overlapping pieces of this length
POWER = 2  # of the kernel; keeps resemblances far from 1 small
PENALTY = 1.0


def subsequence_kernel(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The kernel of each row of ``words`` with the same row of ``others``. Rows
    are character codes, filled up with 0, which matches nothing."""
    long, short = words.shape[1], others.shape[1]
    same = (words.T[:, None] == others.T[None]) & (words.T[:, None] != 0)
    match = same.astype(np.float32) * np.float32(DECAY * DECAY)
    # partial[i, j]: weight of the shared beginnings within i and j characters
    partial = np.ones((long, short, len(words)), np.float32)
    for _ in range(ORDER - 1):
        grown = np.zeros_like(partial)
        for i in range(1, long):
            row = match[i - 1] * partial[i - 1]
            for j in range(1, short):
                grown[i, j] = row[j - 1] if j == 1 else row[j - 1] + DECAY * across
                across = grown[i, j].copy()
            grown[i] += DECAY * grown[i - 1]
        partial = grown
    return (match * partial).sum(axis=(0, 1), dtype=np.float64)


def framed(words: np.ndarray) -> np.ndarray:
    """``words`` with an edge before and after their letters, so that short ones have runs, too."""
    wider = np.pad(words, ((0, 0), (1, 1)))
    wider[:, 0] = EDGE
    wider[np.arange(len(words)), 1 + (words != 0).sum(axis=1)] = EDGE
    return wider


def _bit(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One of 128 bits for a pair of characters."""
    return ((first.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + second) * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(57)


class Landmarks:
    """Word parts, and how closely the sentences of texts resemble them."""

    def __init__(self, parts: list[str]) -> None:
        self.parts = parts
        self.codes = np.zeros((len(parts), LONGEST), np.uint32)
        for row, part in enumerate(parts):
            self.codes[row, : len(part)] = [ord(c) for c in part]
        letters = self.codes.copy()
        self.short = np.array([len(part) < ORDER for part in parts], bool)
        self.codes[self.short] = framed(letters[self.short])[:, :LONGEST]
        self.own = subsequence_kernel(self.codes, self.codes) if parts else np.zeros(0)
        self.bits = np.zeros((len(parts), 2), np.uint64)
        for row, part in enumerate(parts):
            for bit in _bit(letters[row, : len(part) - 1], letters[row, 1 : len(part)]).tolist():
                self.bits[row, bit >> 6] |= np.uint64(1 << (bit & 63))
        self.needed = np.ceil(np.bitwise_count(self.bits).sum(axis=1) * 0.75)
        if parts:
            i, j = np.indices((len(parts), len(parts))).reshape(2, -1)
            alike = subsequence_kernel(self.codes[i], self.codes[j]).reshape(len(parts), -1) / np.sqrt(np.outer(self.own, self.own))
            values, vectors = np.linalg.eigh(alike + 1e-3 * np.eye(len(parts)))
            self.map = (vectors / np.sqrt(values)) @ vectors.T
        else:
            self.map = np.zeros((0, 0))

    def sentences(self, texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per batch of texts: how many they are, the text of each sentence that
        resembles a landmark, and the resemblances, 1 for a whole landmark.

        Words that lack over a quarter of a landmark's pairs of neighbouring letters, even when these
        may be pulled apart by :data:`REACH`, resemble it too little to matter and count as 0.
        """
        letters, lower = letter_tables()
        for codes, starts in character_batches(texts):
            small = lower[codes]
            solid = codes > 32
            single = solid.copy()
            single[1:] &= ~solid[:-1]
            single[:-1] &= ~solid[1:]
            solid[1:-1] |= single[:-2] & single[2:] & (codes[1:-1] == 32)  # letters spaced out belong together
            first, last = runs(solid)
            ends = np.isin(codes, (10, 33, 46, 63)) & np.append(~solid[1:], True)
            sentence = np.cumsum(ends) - ends
            masks = np.zeros((2, len(first)), np.uint64)
            shown = np.where(letters[codes], small, 0)
            inside = np.cumsum(~solid)
            for apart in range(1, REACH + 1):
                a, b = shown[:-apart], shown[apart:]
                fits = np.flatnonzero((a > 0) & (b > 0) & (inside[:-apart] == inside[apart:]))
                bit = _bit(a[fits], b[fits])
                word = np.searchsorted(first, fits, side="right") - 1
                value = np.uint64(1) << (bit & np.uint64(63))
                edge = np.flatnonzero(np.diff(word, prepend=-1))
                for half in (0, 1):
                    if len(edge):
                        masks[half, word[edge]] |= np.bitwise_or.reduceat(np.where(bit >> np.uint64(6) == half, value, np.uint64(0)), edge)
            pairs = [
                np.flatnonzero(np.bitwise_count(masks[0] & a) + np.bitwise_count(masks[1] & b) >= need)
                for (a, b), need in zip(self.bits, self.needed, strict=True)
            ]
            word = np.concatenate([*pairs, np.zeros(0, np.int64)]).astype(np.int64)
            mark = np.repeat(np.arange(len(pairs)), [len(p) for p in pairs])
            pieces = np.maximum(1, -(-(last[word] - first[word] - PIECE // 2) // (PIECE // 2)))
            at = np.repeat(first[word], pieces) + (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * (PIECE // 2)
            word, mark = np.repeat(word, pieces), np.repeat(mark, pieces)
            by_length = np.argsort(last[word] - at, kind="stable")
            word, mark, at = word[by_length], mark[by_length], at[by_length]
            kernel = np.zeros(len(word))
            for lo in range(0, len(word), 4096):
                some = slice(lo, lo + 4096)
                reach = at[some, None] + np.arange(min(PIECE, int((last[word[some]] - at[some]).max())))
                text = np.where(reach < last[word[some], None], shown[np.minimum(reach, len(shown) - 1)], 0)
                text = np.take_along_axis(text, np.argsort(text == 0, axis=1, kind="stable"), axis=1)  # letters only
                if (short := self.short[mark[some]]).any():
                    text = np.where(short[:, None], framed(text), np.pad(text, ((0, 0), (0, 2))))
                kernel[some] = subsequence_kernel(text, self.codes[mark[some]]) / self.own[mark[some]]
            where, row = np.unique(sentence[first[word]], return_inverse=True)
            found = np.zeros((len(where), len(self.parts)))
            np.maximum.at(found, (row, mark), np.minimum(kernel, 1) ** POWER)
            place = np.zeros(len(where), np.int64)
            place[row] = np.searchsorted(starts, first[word], side="right") - 1
            yield len(starts), place, found


def word_parts(word: str) -> set[str]:
    """The parts of a word that can be landmarks; a shorter word is one as a whole."""
    sizes = range(min(ORDER, len(word)), min(LONGEST, len(word)) + 1)
    return {word[a : a + size] for size in sizes for a in range(len(word) - size + 1)}


def marking_parts(toxic: dict[str, int], clean: dict[str, int], share: float, refused: set[str]) -> list[str]:
    """Word parts of four letters or more, and whole shorter words, that mark toxic documents.

    ``toxic`` has the words that do, with their numbers of toxic documents, ``clean`` the
    words of clean documents likewise; ``share`` is the ratio of toxic to clean
    documents. The part that covers most comes first, then the one that covers most of
    the words left, and so on. Parts in ``refused`` are not chosen.
    """
    usual: dict[str, int] = defaultdict(int)
    for word, n in clean.items():
        for part in word_parts(word):
            usual[part] += n
    left, chosen, least = dict(toxic), [], 4.0
    while left and len(chosen) < LANDMARKS:
        cover: dict[str, int] = defaultdict(int)
        for word, n in left.items():
            for part in word_parts(word):
                cover[part] += n
        rated = {p: n * len(p) for p, n in cover.items() if usual[p] * share < MIXED * n and n >= least and p not in refused}
        if not rated:
            break
        best = max(rated, key=lambda p: (rated[p], p))
        chosen.append(best)
        least = max(least, LEAST_COVER * cover[chosen[0]]) if len(chosen) == 1 else least
        left = {w: n for w, n in left.items() if best not in word_parts(w)}
    return chosen


class VectorMachine:
    """A linear machine with squared hinge loss, with its margins turned into chances."""

    def fit(self, x: np.ndarray, y: np.ndarray) -> VectorMachine:
        x, sign = np.column_stack((x, np.ones(len(x)))), np.where(y > 0, 1.0, -1.0)
        self.weights, active = np.zeros(x.shape[1]), np.ones(len(x), bool)
        for _ in range(30):
            some = x[active]
            self.weights = np.linalg.solve(some.T @ some + PENALTY * np.eye(x.shape[1]), some.T @ sign[active])
            now = sign * (x @ self.weights) < 1
            if (now == active).all():
                break
            active = now
        margin = np.column_stack((x @ self.weights, np.ones(len(x))))
        hits = (y > 0).sum()
        aim = np.where(y > 0, (hits + 1) / (hits + 2), 1 / (len(y) - hits + 2))
        self.scale = np.array([1.0, 0.0])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(margin @ self.scale, -30, 30)))
            curve = (margin * (p * (1 - p))[:, None]).T @ margin + 1e-3 * np.eye(2)
            self.scale += np.clip(np.linalg.solve(curve, margin.T @ (aim - p) - 1e-3 * self.scale), -2, 2)
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        margin = x @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(self.scale[0] * margin + self.scale[1], -30, 30)))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> tuple[Landmarks, VectorMachine]:
    """Landmarks and machine from at most ``rows`` labelled documents. Each gives
    one labelled sentence, the one that resembles the landmarks most."""
    sample = durable(
        labelled_documents(docs, labels, "toxic", FOLDS, LEFT_OUT, rows).withColumn("lowered", F.lower("text"))
    )
    words = F.explode(F.array_distinct(F.split("lowered", r"[^\p{L}]+"))).alias("word")
    counts = (
        sample.select("label", words).where(F.char_length("word").between(3, PIECE)).groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    )
    n = sample.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).first()
    share = (n.toxic or 0) / max(1, n.clean or 0)
    marking = counts.where((F.col("toxic") > 0) & (F.col("clean") * share < MIXED * F.col("toxic")))
    marking = {r.word: r.toxic for r in marking.orderBy(F.desc("toxic"), "word").limit(MARKING_WORDS).collect()}
    usual = {r.word: r.clean for r in counts.where("clean > 0").orderBy(F.desc("clean"), "word").limit(COMMON_WORDS).collect()}
    refused: set[str] = set()
    for _ in range(3):  # rare words of clean documents may hold a part, too
        parts = marking_parts(marking, usual, share, refused)
        if not parts:
            break
        holds = [
            (F.contains("lowered", F.lit(part)) if len(part) >= ORDER else F.rlike("lowered", F.lit(rf"(?<!\p{{L}}){part}(?!\p{{L}})"))).cast("int")
            for part in parts
        ]
        sums = [F.sum(h * F.col("label")) for h in holds] + [F.sum(h * (1 - F.col("label"))) for h in holds]
        seen = sample.agg(*[s.alias(str(k)) for k, s in enumerate(sums)]).first()
        mixed = {p for k, p in enumerate(parts) if seen[len(parts) + k] * share >= MIXED * seen[k]}
        if not mixed:
            break
        refused |= mixed
    landmarks = Landmarks([p for p in parts if p not in refused])

    def closest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = 0
            for n_texts, place, found in landmarks.sentences(list(batch["text"])):
                best = np.zeros((n_texts, len(landmarks.parts)))
                order = np.argsort(found.sum(axis=1), kind="stable")
                best[place[order]] = found[order]
                yield pd.DataFrame({"values": list(best), "label": batch["label"].to_numpy()[done : done + n_texts]})
                done += n_texts

    seen = sample.mapInPandas(closest, "values array<double>, label int").collect()
    x = np.array([r["values"] for r in seen], float).reshape(len(seen), len(landmarks.parts))
    y = np.array([r["label"] for r in seen], float)
    order = np.lexsort((*x.T, y))
    return landmarks, VectorMachine().fit(x[order] @ landmarks.map, y[order])


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs``. Null and
    empty texts score like a text without any insult."""
    landmarks, machine = fit_toxicity_model(docs, labels)
    harmless = float(machine.score(np.zeros((1, len(landmarks.parts))))[0])

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            scores = []
            for n_texts, place, found in landmarks.sentences(list(batch)):
                worst = np.full(n_texts, harmless)
                np.maximum.at(worst, place, machine.score(found @ landmarks.map))
                scores.append(worst)
            yield pd.Series(np.concatenate([*scores, np.zeros(0)]))

    scored = docs.select("doc_id", held_out(F.col("doc_id"), FOLDS, LEFT_OUT).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= FLAG).cast("int"))
