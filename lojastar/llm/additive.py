"""A generalised additive model with pairwise interactions.

The log odds are a sum of one lookup table per feature and one per chosen pair
of features. Tables grow by boosting: shallow trees are fitted to the remaining error of one
feature after the other, in cycles, and added to its table. Scoring cuts features
into bins and adds up table entries.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

BINS, PAIR_BINS, PAIRS = 32, 8, 6
CYCLES, RATE, SMOOTHING = 200, 0.1, 2.0


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + SMOOTHING)


class AdditiveModel:
    """``fit`` on numeric features and 0/1 labels; ``score`` gives probabilities."""

    def fit(self, x: np.ndarray, y: np.ndarray) -> AdditiveModel:
        marks = np.linspace(0, 1, BINS + 1)[1:-1]
        self.edges = [np.unique(np.quantile(column, marks)) for column in x.T] if len(x) else [np.zeros(0)] * x.shape[1]
        self.coarse = [e[:: max(1, -(-len(e) // (PAIR_BINS - 1)))] for e in self.edges]
        self.base = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        self.pairs: dict[tuple[int, int], np.ndarray] = {}
        bins, logit = self._bins(x, self.edges), np.full(len(x), self.base)
        for _ in range(CYCLES):
            for k, table in enumerate(self.tables):
                p = 1 / (1 + np.exp(-logit))
                g = np.bincount(bins[k], y - p, len(table))
                h = np.bincount(bins[k], p * (1 - p), len(table))
                step = self._tree(g, h)
                table += step
                logit += step[bins[k]]
        wide = self._bins(x, self.coarse)
        p = 1 / (1 + np.exp(-logit))
        chances = {pair: self._pair_sums(wide, pair, y, p) for pair in combinations(range(x.shape[1]), 2)}
        best = sorted(chances, key=lambda pair: -_gain(*chances[pair]).sum())[:PAIRS]
        self.pairs = {pair: np.zeros_like(chances[pair][0]) for pair in best}
        for _ in range(CYCLES // 4):
            for pair, table in self.pairs.items():
                p = 1 / (1 + np.exp(-logit))
                step = self._pair_tree(*self._pair_sums(wide, pair, y, p))
                table += step
                logit += step[wide[pair[0]], wide[pair[1]]]
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        bins, wide = self._bins(x, self.edges), self._bins(x, self.coarse)
        logit = self.base + sum(t[b] for t, b in zip(self.tables, bins, strict=True))
        logit = logit + sum(t[wide[a], wide[b]] for (a, b), t in self.pairs.items())
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))

    @staticmethod
    def _bins(x: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
        return [np.searchsorted(e, column, side="right") for e, column in zip(edges, x.T, strict=True)]

    def _pair_sums(self, wide: list, pair: tuple[int, int], y: np.ndarray, p: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shape = tuple(len(self.coarse[k]) + 1 for k in pair)
        cell = wide[pair[0]] * shape[1] + wide[pair[1]]
        size = shape[0] * shape[1]
        sums = np.bincount(cell, y - p, size), np.bincount(cell, p * (1 - p), size)
        return sums[0].reshape(shape), sums[1].reshape(shape)

    @staticmethod
    def _split(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
        """The best cut of a row of bins, and what it gains."""
        if len(g) < 2:
            return 0.0, 0
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gain = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h) - _gain(g.sum(), h.sum())
        at = int(gain.argmax())
        return float(gain[at]), at + 1

    def _tree(self, g: np.ndarray, h: np.ndarray) -> np.ndarray:
        """A tree of up to three leaves over ordered bins."""
        leaves = [(0, len(g))]
        for _ in range(2):
            gain, cut, leaf = max(((*self._split(g[a:b], h[a:b]), (a, b)) for a, b in leaves), key=lambda s: s[0])
            if gain <= 0:
                break
            leaves.remove(leaf)
            leaves += [(leaf[0], leaf[0] + cut), (leaf[0] + cut, leaf[1])]
        step = np.zeros(len(g))
        for a, b in leaves:
            step[a:b] = RATE * g[a:b].sum() / (h[a:b].sum() + SMOOTHING)
        return step

    def _pair_tree(self, g: np.ndarray, h: np.ndarray) -> np.ndarray:
        """The cut along the first feature that gains most with one along the second in each half."""

        def gain(rows: slice) -> float:
            across = g[rows].sum(axis=0), h[rows].sum(axis=0)
            return self._split(*across)[0] + _gain(*(a.sum() for a in across))

        cut = max(range(len(g)), key=lambda at: gain(slice(0, at)) + gain(slice(at, None)))
        step = np.zeros_like(g)
        for rows in (slice(0, cut), slice(cut, None)):
            if not g[rows].size:
                continue
            _, across = self._split(g[rows].sum(axis=0), h[rows].sum(axis=0))
            for columns in (slice(0, across), slice(across, None)):
                step[rows, columns] = RATE * g[rows, columns].sum() / (h[rows, columns].sum() + SMOOTHING)
        return step
