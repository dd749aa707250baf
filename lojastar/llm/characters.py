"""Whole batches of texts as arrays of characters, for models that read letters."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np

BATCH_CHARACTERS = 1 << 20


@cache
def letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: whether it is a letter, and its lower case."""
    letters, lower = np.zeros(0x110000, bool), np.arange(0x110000, dtype=np.uint32)
    for code in range(0x32000):
        c = chr(code)
        if c.isalpha():
            letters[code] = True
            if len(small := c.lower()) == 1:
                lower[code] = ord(small)
    return letters, lower


def character_batches(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(codes, starts)``: the code points of consecutive texts, each followed by
    two line breaks, and where each text starts. A batch ends with the text that brings
    it over :data:`BATCH_CHARACTERS`; a null text counts as empty."""
    pieces: list[str] = []
    total = 0
    for text in texts:
        pieces.append((text or "") + "\n\n")
        total += len(pieces[-1])
        if total > BATCH_CHARACTERS:
            yield _joined(pieces)
            pieces, total = [], 0
    if pieces:
        yield _joined(pieces)


def _joined(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    return codes, np.cumsum(lengths) - lengths


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches where ``inside`` holds."""
    edge = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).view(np.int8)))
    return edge[::2], edge[1::2]
