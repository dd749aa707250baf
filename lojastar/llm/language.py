"""Labels each word of a text with its language, by a linear-chain conditional random field.

A word's evidence for a language is the sum of weights of its letter pairs and
triples (with the word's edges, so that prefixes and suffixes count) and of the
word itself. Learned transitions tie neighbouring words together. Forward and backward
passes give each word's chance of each language; a text's language is the one with the largest sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lojastar.llm.characters import character_batches, letter_tables, runs
from lojastar.llm.samples import fold, held_out

FOLDS, LEFT_OUT = 3, 1
SAMPLE_ROWS, SAMPLE_CHARACTERS = 4000, 1500
SLOTS = 1 << 15
CHAIN = 64
STEPS, RATE, SHRINK = 40, 0.3, 1e-6
SEED = 5


def _slot(*parts: np.ndarray) -> np.ndarray:
    mixed = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        mixed = (mixed ^ part) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(49)).astype(np.int32)


class Words:
    """The words of a batch of texts and the weight slots of their features."""

    def __init__(self, codes: np.ndarray, text_starts: np.ndarray) -> None:
        letters, lower = letter_tables()
        inside = letters[codes]
        self.starts, ends = runs(inside)
        self.text = np.searchsorted(text_starts, self.starts, side="right") - 1
        small = np.where(inside, lower[codes], 0).astype(np.uint64)
        after, before = np.append(small[1:], np.uint64(0)), np.concatenate((np.zeros(1, np.uint64), small[:-1]))
        self.pairs, self.triples = _slot(small, after), _slot(before, small, after) + SLOTS
        whole = np.zeros(0, np.uint64)
        if len(self.starts):
            place = np.arange(len(codes)) - np.repeat(np.append(0, self.starts), np.diff(np.concatenate(([0], self.starts, [len(codes)]))))
            powers = np.cumprod(np.full(256, 0xD6E8FEB86659FD93, np.uint64))
            whole = np.add.reduceat((small + np.uint64(1)) * powers[place % 256] * inside, self.starts)
        self.whole = _slot(whole) + 2 * SLOTS
        # a word's last pair runs into its edge, its first triple starts from it
        self.span = np.stack([self.starts, ends], axis=1).ravel()

    def __len__(self) -> int:
        return len(self.starts)

    def evidence(self, weights: np.ndarray) -> np.ndarray:
        """Per word, the summed weights for each language."""
        if not len(self):
            return np.zeros((0, weights.shape[1]), weights.dtype)
        each = weights[self.pairs] + weights[self.triples]
        return np.add.reduceat(each, self.span[:-1] if self.span[-1] == len(each) else self.span, axis=0)[::2] + weights[self.whole]

    def credit(self, error: np.ndarray) -> np.ndarray:
        """The sum of ``error`` over the words in which each weight occurs."""
        word = np.repeat(np.arange(len(self)), self.span[1::2] - self.span[::2])
        at = np.arange(len(word)) + np.repeat(self.span[::2] - np.concatenate(([0], np.cumsum(self.span[1::2] - self.span[::2])[:-1])), self.span[1::2] - self.span[::2])
        slots = np.concatenate((self.pairs[at], self.triples[at], self.whole))
        rows = np.concatenate((word, word, np.arange(len(self))))
        return np.stack([np.bincount(slots, column[rows], 3 * SLOTS) for column in error.T], axis=1)


def chains(sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Deals words to chains of at most :data:`CHAIN` words that stay within a
    sequence: the chain and the place of each word, and the number of chains."""
    first = np.flatnonzero(np.diff(sequence, prepend=-1))
    place = np.arange(len(sequence)) - np.repeat(first, np.diff(np.append(first, len(sequence))))
    chain = np.cumsum(place % CHAIN == 0) - 1
    return chain, place % CHAIN, int(chain[-1]) + 1 if len(chain) else 0


def marginals(evidence: np.ndarray, moves: np.ndarray, sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's chance of each language, and the expected count of each
    transition, by forward-backward passes over all chains at once."""
    chain, place, n = chains(sequence)
    k = len(moves)
    local = np.ones((CHAIN, n, k))
    real = np.zeros((CHAIN, n, 1))
    local[place, chain] = np.exp(evidence - evidence.max(axis=1, keepdims=True))
    real[place, chain] = 1
    step = np.exp(moves)
    ahead, behind = np.empty_like(local), np.ones_like(local)
    ahead[0] = local[0]
    for t in range(1, CHAIN):
        ahead[t - 1] /= ahead[t - 1].sum(axis=1, keepdims=True)
        ahead[t] = (ahead[t - 1] @ step) * local[t]
    expected = np.zeros((k, k))
    for t in range(CHAIN - 2, -1, -1):
        onward = local[t + 1] * behind[t + 1]
        back = onward @ step.T
        both = ahead[t] * back
        scale = real[t + 1] / both.sum(axis=1, keepdims=True)
        expected += step * ((ahead[t] * scale).T @ onward)
        back = np.where(real[t + 1] > 0, back, 1.0)
        behind[t] = back / back.sum(axis=1, keepdims=True)
    chance = (ahead * behind)[place, chain]
    return chance / chance.sum(axis=1, keepdims=True), expected


class LanguageModel:
    """Weights of the field for the languages ``names``."""

    def __init__(self, names: list[str]) -> None:
        self.names = names
        self.weights = np.zeros((3 * SLOTS, len(names)), np.float32)
        self.moves = np.zeros((len(names), len(names)))

    def fit(self, texts: list[str], langs: list[str]) -> LanguageModel:
        """Learn from texts of one language each. They are cut into stretches and
        put together in random order, so that the sequences switch languages."""
        if not texts:
            return self
        random = np.random.default_rng(SEED)
        (codes, starts), = [_all(texts)]
        words = Words(codes, starts)
        if not len(words):
            return self
        label = np.searchsorted(self.names, langs)[words.text]
        stretch = np.cumsum((np.diff(words.text, prepend=-1) != 0) | (random.random(len(words)) < 1 / 24)) - 1
        mixed = np.argsort(random.permutation(stretch[-1] + 1)[stretch], kind="stable")
        truth = np.eye(len(self.names))[label]
        chain, place, _ = chains(np.zeros(len(words), np.int64))
        moved = np.zeros_like(self.moves)
        np.add.at(moved, (label[mixed][:-1], label[mixed][1:]), place[1:] > 0)
        size, move_size = np.full(self.weights.shape, 1e-8), np.full(self.moves.shape, 1e-8)
        for _ in range(STEPS):
            chance, expected = marginals(words.evidence(self.weights)[mixed], self.moves, np.zeros(len(words), np.int64))
            error = np.empty_like(truth)
            error[mixed] = truth[mixed] - chance
            slope = words.credit(error) / len(words) - SHRINK * self.weights
            size += slope**2
            self.weights += (RATE * slope / np.sqrt(size)).astype(np.float32)
            slope = (moved - expected) / len(words)
            move_size += slope**2
            self.moves += RATE * slope / np.sqrt(move_size)
        return self

    def label(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and its share of each text; ``und`` and 0 without letters."""
        found, shares = [], []
        for codes, starts in character_batches(texts):
            sums = np.zeros((len(starts), len(self.names)))
            words = Words(codes, starts)
            if len(words) and self.names:
                chance, _ = marginals(words.evidence(self.weights), self.moves, words.text)
                sums = np.stack([np.bincount(words.text, c, len(starts)) for c in chance.T], axis=1)
            total = sums.sum(axis=1)
            best = sums.argmax(axis=1) if self.names else np.zeros(len(starts), int)
            for row, at in enumerate(best):
                found.append(self.names[at] if total[row] else "und")
                shares.append(float(min(1.0, sums[row, at] / total[row])) if total[row] else 0.0)
        return found, shares


def _all(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    parts = list(character_batches(texts))
    offsets = np.cumsum([0, *(len(codes) for codes, _ in parts[:-1])])
    return np.concatenate([c for c, _ in parts]), np.concatenate([s + o for (_, s), o in zip(parts, offsets, strict=True)])


def fit_language_model(docs: DataFrame, rows: int = SAMPLE_ROWS, characters: int = SAMPLE_CHARACTERS) -> LanguageModel:
    """Learn from passages of at most ``characters`` of at most ``rows`` documents
    per language with a known language outside the fold that is left out."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id"), FOLDS, LEFT_OUT))
    names = sorted(r.lang for r in known.select("lang").distinct().collect())
    drawn = known.select("lang", F.xxhash64("doc_id").alias("draw"), F.substring("text", 1, characters).alias("text"))
    each = max(1, rows // max(1, len(names)))
    sample = [r for name in names for r in drawn.where(F.col("lang") == name).orderBy("draw", "text").limit(each).collect()]
    return LanguageModel(names).fit([r.text for r in sample], [r.lang for r in sample])


def document_languages(docs: DataFrame) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score)`` for every row of ``docs``; ``score`` is
    the predicted language's share of the words. Null texts and texts without a letter are ``und``."""
    model = fit_language_model(docs)

    @F.pandas_udf("lang_pred string, score double")
    def label(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            found, shares = model.label(list(batch))
            yield pd.DataFrame({"lang_pred": found, "score": shares})

    return docs.select("doc_id", held_out(F.col("doc_id"), FOLDS, LEFT_OUT).alias("held_out"), label("text").alias("found")).select(
        "doc_id", "held_out", "found.*"
    )
