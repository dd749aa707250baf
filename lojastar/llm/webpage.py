"""Extracts the main text of web pages with a recurrent block labeller.

A page is read as the sequence of its text blocks. Each block is described by the
hashed tags, classes and ids on its path, by its hashed words and by its length. A
bidirectional LSTM in numpy reads the sequence both ways and says for every block
whether it belongs to the article, so that all other blocks of the page count.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATH_SLOTS, WORD_SLOTS = 96, 24
WIDTH = PATH_SLOTS + WORD_SLOTS + 3
HIDDEN = 16
SAMPLE_PAGES = 200
TRAINING_PAGES, EPOCHS, BATCH, RATE = 1500, 8, 50, 0.01
SEED = 3

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code em font i kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
UNREAD = frozenset("script style title template noscript svg".split())
WORD_PARTS = re.compile(r"[a-z]+")

Block = tuple[tuple[str, ...], str]


class BlockParser(HTMLParser):
    """Collects ``(path, text)`` for each block of a page, however badly closed."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.pieces: list[str] = []
        self.path: tuple[str, ...] = ()

    def _end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append((self.path, text))
        self.pieces = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._end_block()
            outer = next((at for at in range(len(self.open) - 1, -1, -1) if self.open[at][0] not in INLINE), None)
            if outer is not None and self.open[outer][0] in ("p", tag if tag in ("li", "option", "td", "tr", "dd", "dt") else "p"):
                del self.open[outer:]  # a new block ends an unclosed paragraph or item
        elif tag == "br":
            self.pieces.append(" ")
        if tag not in VOID:
            names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower()
            self.open.append((tag, (f"<{tag}>", *WORD_PARTS.findall(names))))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break

    def handle_data(self, data: str) -> None:
        if any(tag in UNREAD for tag, _ in self.open[-2:]):
            return
        if not self.pieces or not data.isspace():
            self.path = tuple(name for _, names in self.open for name in names)
        self.pieces.append(data)


def page_blocks(html: str | None) -> list[Block]:
    """The text blocks of a page in order. Character references are decoded, white
    space becomes one space; scripts, styles and comments in the markup are no text."""
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    parser._end_block()
    return parser.blocks


@lru_cache(1 << 16)
def _slot(name: str, slots: int) -> int:
    return zlib.crc32(name.encode("utf-8", "surrogatepass")) % slots


def describe(blocks: list[Block]) -> np.ndarray:
    """One row of numbers per block."""
    rows = np.zeros((len(blocks), WIDTH), np.float32)
    for row, (path, text) in zip(rows, blocks, strict=True):
        for name in path:
            row[_slot(name, PATH_SLOTS)] = 1
        words = text.lower().split(" ")
        counts = np.bincount([_slot(word, WORD_SLOTS) for word in words], minlength=WORD_SLOTS)
        row[PATH_SLOTS : PATH_SLOTS + WORD_SLOTS] = counts / len(words)
        row[-3:] = np.log1p(len(words)) / 4, text[-1] in ".!?", 1
    return rows


class BlockLabeller:
    """A bidirectional LSTM with one output per block."""

    def __init__(self) -> None:
        random = np.random.default_rng(SEED)
        draw = lambda *shape: (random.standard_normal(shape) * 0.15).astype(np.float32)
        self.weights = [draw(WIDTH + HIDDEN, 4 * HIDDEN), draw(WIDTH + HIDDEN, 4 * HIDDEN), draw(2 * HIDDEN + 1)]

    def _read(self, x: np.ndarray, real: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states of one direction; ``x`` is (time, page, number)."""
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        states, steps = np.zeros((*x.shape[:2], HIDDEN), np.float32), []
        for t in range(len(x)):
            given = np.concatenate((x[t], h), axis=1)
            z = given @ w
            gates = 1 / (1 + np.exp(-z[:, : 3 * HIDDEN]))
            new, keep, out = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
            value = np.tanh(z[:, 3 * HIDDEN :])
            before, c = c, (keep * c + new * value) * real[t]
            h = out * np.tanh(c)
            states[t] = h
            steps.append((given, new, keep, out, value, before, c))
        return states, steps

    def _learn(self, steps: list, error: np.ndarray, real: np.ndarray, w: np.ndarray) -> np.ndarray:
        """The slope of one direction's weights, back through time."""
        slope = np.zeros_like(w)
        dh = dc = np.zeros((error.shape[1], HIDDEN), np.float32)
        for t in range(len(error) - 1, -1, -1):
            given, new, keep, out, value, before, c = steps[t]
            dh = dh + error[t]
            bent = np.tanh(c)
            dc = (dc + dh * out * (1 - bent**2)) * real[t]
            dz = np.concatenate(
                (dc * value * new * (1 - new), dc * before * keep * (1 - keep), dh * bent * out * (1 - out), dc * new * (1 - value**2)), axis=1
            )
            slope += given.T @ dz
            dh, dc = (dz @ w.T)[:, WIDTH:], dc * keep
        return slope

    def _pad(self, pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pages side by side, forward and backward, and where they have blocks."""
        size = max(map(len, pages))
        ahead, back = np.zeros((2, size, len(pages), WIDTH), np.float32)
        real = np.zeros((size, len(pages), 1), np.float32)
        for k, page in enumerate(pages):
            ahead[: len(page), k], back[: len(page), k], real[: len(page), k] = page, page[::-1], 1
        return ahead, back, real

    def _both(self, pages: list[np.ndarray]) -> tuple[list[np.ndarray], tuple]:
        ahead, back, real = self._pad(pages)
        (forward, a), (backward, b) = self._read(ahead, real, self.weights[0]), self._read(back, real, self.weights[1])
        seen = [np.column_stack((forward[: len(p), k], backward[: len(p), k][::-1], np.ones(len(p)))) for k, p in enumerate(pages)]
        return seen, (a, b, real)

    def fit(self, pages: list[np.ndarray], truth: list[np.ndarray]) -> BlockLabeller:
        random = np.random.default_rng(SEED)
        mean, size = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        step = 0
        for _ in range(EPOCHS):
            order = random.permutation(len(pages))
            for at in range(0, len(order), BATCH):
                some = [pages[k] for k in order[at : at + BATCH]]
                seen, (a, b, real) = self._both(some)
                error = np.zeros((2, *real.shape[:2], HIDDEN), np.float32)
                top, count = np.zeros_like(self.weights[2]), real.sum()
                for k, (states, page) in enumerate(zip(seen, order[at : at + BATCH], strict=True)):
                    miss = (1 / (1 + np.exp(-states @ self.weights[2])) - truth[page]) / count
                    top += miss @ states
                    spread = np.outer(miss, self.weights[2][:-1])
                    error[0, : len(miss), k], error[1, : len(miss), k] = spread[:, :HIDDEN], spread[::-1, HIDDEN:]
                slopes = [self._learn(a, error[0], real, self.weights[0]), self._learn(b, error[1], real, self.weights[1]), top]
                step += 1
                for w, g, m, v in zip(self.weights, slopes, mean, size, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        return self

    def main_blocks(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, which blocks belong to the article."""
        found = [np.zeros(len(p), bool) for p in pages]
        order = sorted((k for k, p in enumerate(pages) if len(p)), key=lambda k: len(pages[k]))
        while order:
            width = max(1, min(256, 20_000 // len(pages[order[-1]])))
            some, order = order[-width:], order[:-width]
            for k, states in zip(some, self._both([pages[k] for k in some])[0], strict=True):
                found[k] = states @ self.weights[2] > 0
        return found


# Tags and the class words that page templates use for the parts of a page.
ARTICLE = (("article", "main", "div", "section", "td"), "article content post entry main story body text single page".split())
BESIDE = {
    "menu": (("nav", "ul", "div"), "nav menu navbar navigation breadcrumb links tabs".split()),
    "header": (("header", "div"), "header masthead top topbar logo brand tagline".split()),
    "advert": (("div", "aside", "section", "ins"), "ad ads advert advertisement sponsor sponsored promo banner".split()),
    "notice": (("div", "section", "dialog"), "cookie consent notice gdpr privacy modal popup alert newsletter".split()),
    "sidebar": (("aside", "div"), "sidebar side widget related recommended trending popular rail".split()),
    "form": (("form",), "search form login subscribe signup contact".split()),
    "comments": (("section", "div", "ol"), "comments comment reply replies discussion disqus respond thread".split()),
    "footer": (("footer", "div"), "footer bottom copyright legal colophon".split()),
}


def training_page(random: np.random.Generator, texts: list[str]) -> tuple[list[Block], list[int]]:
    """A made-up page that arranges real paragraphs as page templates do, with
    the label of each block."""
    pick = lambda options: options[random.integers(len(options))]
    blocks: list[Block] = []
    labels: list[int] = []

    def part(name: str, outer: tuple[str, ...] = ()) -> None:
        tags, words = BESIDE[name]
        tag = pick(tags)
        named = tag in ("div", "section", "ul", "ol", "td") or random.random() < 0.5
        path = (*outer, f"<{tag}>", *([pick(words)] if named else []))
        for _ in range(random.integers(1, 8 if name in ("menu", "comments", "sidebar") else 4)):
            text = pick(texts).split()
            if name == "menu" or name != "comments" and random.random() < 0.4:
                inner, text = pick((("<ul>", "<li>", "<a>"), ("<li>", "<a>"), ("<a>",), ("<label>",) if name == "form" else ("<li>",))), text[: random.integers(1, 5)]
            else:
                inner, text = pick((("<p>",), (), ("<div>",), ("<li>",), ("<h3>",))), text[: random.integers(3, 60)]
            blocks.append(((*path, *inner), " ".join(text)))
            labels.append(0)

    root = ("<html>", "<body>", *pick(((), (), ("<div>", "wrapper"), ("<div>", "container"))))
    for name in ("header", "notice", "menu", "advert", "sidebar", "form"):
        if random.random() < 0.5:
            part(name, root)
    tags, words = ARTICLE
    tag = pick(tags)
    path = (*root, f"<{tag}>", *([pick(words)] if tag in ("div", "section", "td") and random.random() < 0.9 or random.random() < 0.4 else []))
    for k in range(random.integers(1, 12)):
        inner = pick((("<h1>",), ("<header>", "<h1>"), ("<p>",))) if k == 0 else pick((("<p>",),) * 6 + (("<h2>",), ("<ul>", "<li>"), ("<blockquote>",), ("<p>", "<b>")))
        text = pick(texts).split()
        blocks.append(((*path, *inner), " ".join(text[: random.integers(2, 12)] if inner[-1] in ("<h1>", "<h2>") else text)))
        labels.append(1)
        if random.random() < 0.05:
            part(pick(("advert", "sidebar", "notice")), path)
    for name in ("comments", "sidebar", "advert", "form", "notice", "menu", "footer"):
        if random.random() < 0.45:
            part(name, pick((root, path)) if name == "comments" else root)
    return blocks, labels


def fit_block_labeller(pages: DataFrame, sample: int = SAMPLE_PAGES) -> BlockLabeller:
    """A labeller trained on made-up page layouts that hold paragraphs of at most
    ``sample`` of the ``pages``, so that it knows their languages."""
    drawn = pages.where(F.char_length("html").between(1, 20_000)).select("html").orderBy(F.xxhash64("html")).limit(sample)
    texts = sorted({text for r in drawn.collect() for _, text in page_blocks(r.html)}) or ["text"]
    random = np.random.default_rng(SEED)
    made = [training_page(random, texts) for _ in range(TRAINING_PAGES)]
    return BlockLabeller().fit([describe(b) for b, _ in made], [np.array(y) for _, y in made])


def main_texts(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages``: the article's
    blocks, one per line. Null and empty pages, and pages without an article, have an empty text."""
    labeller = fit_block_labeller(pages)

    @F.pandas_udf("string")
    def extract(htmls: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in htmls:
            texts = []
            for at in range(0, len(batch), 500):
                blocks = [page_blocks(html) for html in batch.iloc[at : at + 500]]
                chosen = labeller.main_blocks([describe(b) for b in blocks])
                texts += ["\n".join(t for (_, t), main in zip(b, c, strict=True) if main) for b, c in zip(blocks, chosen, strict=True)]
            yield pd.Series(texts, dtype=object)

    return pages.select("page_id", "url", extract("html").alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))
