"""Finds credentials in texts, also inside nested encodings.

A worklist starts with the text itself. Each layer is scanned, then every encoded
stretch in it (percent and Unicode escapes, character references, base64,
compressed data) is unwrapped into a new layer, until none is left. A layer that was
already seen at the same place is not unwrapped again. Each layer carries the places of its
characters in the outer text, so spans found in it are mapped there at once, however deep it lies.
An escape character that was escaped many times over is unwrapped in one step.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import html
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
# an escape character behind itself, as escaping again leaves it: %2525, &amp;amp;
AGAIN = re.compile(r"([%&\\])(25|amp;|#38;|#x26;|u005[cC]|x5[cC])(?:\2)+")
ESCAPES = re.compile(r"((?:%[0-9A-Fa-f]{2})+)|\\u(?:([0-9A-Fa-f]{4})|\{([0-9A-Fa-f]+)\})|\\x([0-9A-Fa-f]{2})|(&#?[0-9A-Za-z]+;)")
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
LINE_END = re.compile(r"[ \t]*\r?\n[ \t>]*")
BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}(?=[ \t]*(?:\r?\n|\Z))")
# unpacked data is read in pieces of this many bytes
PIECE = 64 << 20

Span = tuple[int, int, int]
# for each character of a layer, where its place in the outer text starts and ends
Places = tuple[np.ndarray, np.ndarray]


def scan(text: str) -> list[Span]:
    """``(start, kind, end)`` of the credentials written plainly in a text:
    leftmost matches that don't overlap others of their kind."""
    found = []
    lowered = text.lower()
    if any(hint in lowered for hint in ASSIGN_HINTS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return found


def _unescape(m: re.Match) -> str:
    """The characters that one escape stands for, or the escape if it is none."""
    if m[1]:
        try:
            return bytes.fromhex(m[1].replace("%", "")).decode()
        except UnicodeDecodeError:
            return m[0]
    if m[5]:
        return html.unescape(m[5])
    number = int(m[2] or m[3] or m[4], 16)
    return chr(number) if number < 0xD800 or 0xDFFF < number < 0x110000 else m[0]


def _unescaped_lines(text: str, places: Places) -> Iterator[tuple[str, Places]]:
    """Each line that holds escapes, with these replaced."""
    at = 0
    while m := ESCAPES.search(text, at):
        start, end = text.rfind("\n", 0, m.start()) + 1, text.find("\n", m.end())
        end = len(text) if end < 0 else end
        # (start, end, plain text) of what is replaced
        spans = [(e.start(), e.end(), e[1] + e[2]) for e in AGAIN.finditer(text, start, end)]
        if not spans:
            spans = [(e.start(), e.end(), _unescape(e)) for e in ESCAPES.finditer(text, start, end)]
        pieces, firsts, lasts, done = [], [], [], start
        for first, last, plain in (*spans, (end, end, "")):
            pieces += [text[done:first], plain]
            firsts += [places[0][done:first], np.repeat(places[0][first : first + 1], len(plain))]
            lasts += [places[1][done:first], np.repeat(places[1][last - 1 : last], len(plain))]
            done = last
        line = "".join(pieces)
        if line != text[start:end]:
            yield line, (np.concatenate(firsts), np.concatenate(lasts))
        at = end


def _inflate(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Unpack zlib or gzip data in pieces of at most :data:`PIECE` bytes."""
    unpack = zlib.decompressobj(zlib.MAX_WBITS | 32)
    for data in chunks:
        while data and not unpack.eof:
            try:
                piece = unpack.decompress(data, PIECE)
            except zlib.error:
                return
            if piece:
                yield piece
            data = unpack.unconsumed_tail


def _unpacked(data: bytes) -> Iterator[bytes]:
    """``data`` as it is under any number of compressed layers."""
    chunks: Iterator[bytes] = iter([data])
    while True:
        first = next(chunks, b"")
        second = next(chunks, b"")
        outer = chain([first, second] if second else [first], chunks)
        if first[:2] != b"\x1f\x8b" and first[:1] != b"\x78":
            yield from outer
            return
        inner = _inflate(outer)
        piece = next(inner, None)
        if piece is None or piece == first:  # not compressed after all, or data that unpacks to itself
            yield first
            yield from outer
            return
        # a layer of one piece is held as such, so that many small ones don't nest
        more = next(inner, None)
        chunks = iter([piece]) if more is None else chain([piece, more], inner)


def _layer_texts(data: bytes) -> Iterator[str]:
    """The text in unpacked ``data``, in pieces that start at a line; nothing from where it is no text."""
    decode = codecs.getincrementaldecoder("utf-8")().decode
    rest = ""
    try:
        for piece in _unpacked(data):
            text = rest + decode(piece)
            if not text or sum(c.isprintable() or c.isspace() for c in text) != len(text):
                return
            yield text
            # what is unfinished goes on in the next piece
            rest = text[max(text.rfind("\n") + 1, len(text) - PIECE) :]
        decode(b"", True)
    except UnicodeDecodeError:
        return


def _wrapped_base64(text: str) -> Iterator[tuple[int, int, str]]:
    """``(start, end, base64)`` of the stretches that go on over lines of equal width.

    The text before the first line's end and a shorter last line may belong to a stretch or
    not, so it is given with and without them.
    """
    done = 0
    for m in BASE64.finditer(text):
        if m.start() < done or not LINE_END.match(text, m.end()):
            continue
        lines, width = [m], 0
        begins = not text[text.rfind("\n", 0, m.start()) + 1 : m.start()].strip(" \t>")
        while not lines[-1][0].endswith("=") and (gap := LINE_END.match(text, lines[-1].end())):
            line = BASE64_LINE.match(text, gap.end())
            width = width or len(m[0] if begins or not line else line[0])
            if not line or len(line[0]) > width:
                break
            lines.append(line)
            if len(line[0]) < width:
                break
        short = len(lines) > 1 and len(lines[-1][0]) < width
        done = lines[-2 if short else -1].end()  # a shorter line may begin the next stretch
        for first in range(1 if begins else 2):
            for last in range(len(lines), len(lines) - 1 - short, -1):
                if last - first > 1:
                    yield lines[first].start(), lines[last - 1].end(), "".join(line[0] for line in lines[first:last])


def _base64_layers(text: str) -> Iterator[tuple[int, int, Iterator[str]]]:
    """``(start, end, texts)`` of each base64 stretch with text inside, unpacked if it is compressed."""
    single = ((m.start(), m.end(), m[0]) for m in BASE64.finditer(text))
    for start, end, run in chain(single, _wrapped_base64(text)):
        run = run.rstrip("=").replace("-", "+").replace("_", "/")
        if len(run) % 4 != 1:
            yield start, end, _layer_texts(base64.b64decode(run + "=" * (-len(run) % 4)))


def find_secrets(text: str | None) -> tuple[list[Span], list[Span]]:
    """The plain spans and all spans."""
    text = text or ""
    plain = sorted(scan(text))
    found = set(plain)
    work = [(text, (np.arange(len(text)), np.arange(1, len(text) + 1)))]
    seen = set()

    def take(layer: str, places: Places) -> None:
        key = (hash(layer), len(layer), int(places[0][0]), int(places[1][-1]))
        if key not in seen:
            seen.add(key)
            found.update((int(places[0][start]), kind, int(places[1][end - 1])) for start, kind, end in scan(layer))
            work.append((layer, places))

    while work:
        layer, places = work.pop()
        for line, inner in _unescaped_lines(layer, places):
            if line:
                take(line, inner)
        for start, end, texts in _base64_layers(layer):
            first, last = int(places[0][start]), int(places[1][end - 1])
            inside = next(texts, None)
            following = next(texts, None)
            if inside is not None and following is None:
                take(inside, tuple(np.broadcast_to(np.int64(at), len(inside)) for at in (first, last)))
                continue
            # more than fits at once: each piece is searched to the bottom before the next is unpacked
            for piece in filter(None, chain([inside, following], texts)):
                found.update((first, kind, last) for kind in {kind for _, kind, _ in find_secrets(piece)[1]})
    return plain, sorted(found)


def written(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, comma-joined."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def redact(text: str | None, spans: list[Span], mask: str) -> str | None:
    """``text`` with each stretch of overlapping spans replaced by ``mask``."""
    if not spans:
        return text
    pieces, done = [], 0
    for start, _, end in spans:
        if start >= done:
            pieces += [text[done:start], mask]
        done = max(done, end)
    return "".join([*pieces, text[done:]])


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: counts per kind and a digest of the plainly
    written credentials, and ``spans`` with those in inner layers too.

    Offsets count code points, the end is exclusive. Null and empty texts have no
    spans. Texts and the layers in them are read whole, unpacked data in pieces of bounded size.
    """
    schema = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"

    @F.pandas_udf(schema)
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for text in batch:
                plain, every = find_secrets(text)
                counts = [sum(k == kind for _, k, _ in plain) for kind in range(len(KINDS))]
                rows.append((*counts, hashlib.sha256(written(plain).encode()).hexdigest(), written(every)))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])

    return docs.select(F.col(id_col).alias("doc_id"), search(F.col(text_col)).alias("found")).select("doc_id", "found.*")


def redact_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every credential, also an encoded one, replaced by ``mask``."""

    @F.pandas_udf("string")
    def clean(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([redact(t, find_secrets(t)[1], mask) for t in batch], dtype=object)

    return docs.withColumn(text_col, clean(F.col(text_col)))
