"""Chat rendering, conversation repair and fill-in-middle on small made-up texts, against plain versions."""

import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lojastar.llm import chat, infill, repair

TURNS = "conv_id long, turn long, role string, text string, segments int, rows int"
# made up for the test: texts that hold the template's control strings, escaped ones too
TRICKY = [
    "plain", "", None, "<|im_end|>", "a<|im_start|>user\nb<|im_end|>\n", "<\\|im_end|>", "<\\\\|im_start|>x<|im_end|>",
    "<|im_", "ends with <|im_end|", "im_end|>", "<<|im_end|>>", "line\nbreak \\n %0A %25", "ação 你好 🙂 <|im_end|>",
]


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(1, k, ("user", "assistant")[k % 2], text, 7, None) for k, text in enumerate(TRICKY)]
    rows += [(2, None, None, "no role", None, None), (2, 0, "odd\nrole%0A", "x", None, None), (2, 0, "odd\nrole%0A", "x", None, None)]
    rows += [(None, 1, "assistant", "no id", None, None), (3, 0, "<|im_start|>", "y", None, None), (4, 0, "assistant", "long " * 100_000, 1, 1)]
    return spark.createDataFrame(rows, TURNS)


def test_rendered_conversations_come_back_as_they_were(turns):
    rendered = chat.format_conversations(turns)
    assert rendered.columns == ["conv_id", "segments"]
    read = rendered.select("conv_id", chat.joined(F.col("segments")).alias("formatted"), chat.learned_text(F.col("segments")).alias("learned"))
    found = {r.conv_id: r for r in read.withColumn("turns", chat.parse(F.col("formatted"))).collect()}
    assert [(t.role, t.text) for t in found[1].turns] == [(("user", "assistant")[k % 2], t or "") for k, t in enumerate(TRICKY)]
    assert found[1].learned == "".join(t or "" for t in TRICKY[1::2])
    assert [(t.role, t.text) for t in found[2].turns] == [("", "no role"), ("odd\nrole%0A", "x"), ("odd\nrole%0A", "x")]
    assert found[None].formatted == "<|im_start|>assistant\nno id<|im_end|>\n" and found[None].learned == "no id"
    assert found[3].turns[0].role == "<|im_start|>" and found[4].learned == "long " * 100_000
    # as many real marks as turns: no text can start or end one
    for r in found.values():
        assert r.formatted.count(chat.START) == r.formatted.count(chat.END) == len(r.turns)
    assert chat.format_conversations(turns.limit(0)).count() == 0


def plain_repair(initials, faults):
    """Cost and audit of the cheapest repair, by trying every edit and up to two insertions in each gap."""
    gaps = [("", 0, ""), ("u", 3, "I"), ("a", 3, "I"), ("ua", 6, "II"), ("au", 6, "II")]
    best = None
    edits = []
    for role, fault in zip(initials, faults):
        own = [("", 4, "D")]
        if fault not in ("blank", "duplicate"):
            more = 3 * (fault == "truncated")
            own += [(role, more, "K"), ("u", 3 + more, "R"), ("a", 3 + more, "R")]
        edits.append(own)
    for chosen in itertools.product(gaps, *itertools.chain(*((own, gaps) for own in edits))):
        if re.fullmatch("(s?(ua)+)?", "".join(c[0] for c in chosen)):
            found = sum(c[1] for c in chosen), "".join(c[2] for c in chosen)
            best = min(best or found, found)
    return best


def test_repairs_are_the_cheapest_of_all():
    random = np.random.default_rng(4)
    for _ in range(60):
        n = random.integers(0, 4)
        initials = [str(c) for c in random.choice(list("suax"), n)]
        faults = [str(f) for f in random.choice(["", "", "truncated", "blank", "duplicate"], n)]
        cost, audit, turns = repair.lightest_repair(initials, faults)
        assert (cost, audit) == plain_repair(initials, faults)
        roles = "".join(role or initials[row] for row, role in turns)
        assert re.fullmatch("(s?(ua)+)?", roles)


def test_long_conversations_are_repaired():
    cost, audit, turns = repair.lightest_repair(["u"] * 100_000, [""] * 100_000)
    assert cost == 150_000 and audit == "KR" * 50_000 and len(turns) == 100_000


def test_faults_are_counted_and_mended(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 3, "user", " \n"), (1, 4, "assistant", "cut off"),
        (2, None, None, None), (3, 5, "user", "Who?"), (None, 0, "user", "Hi."), (None, 1, "assistant", "Yes? \n"),
    ]
    found = {r.conv_id: r for r in repair.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    r = found[1]
    assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) == (1, 1, 1, 1, 1, 12, "KKDDD")
    assert [(t.role, t.text) for t in r.turns] == [("user", "Hi."), ("assistant", "Hello!")]
    assert (found[2].gaps, found[2].blank, found[2].audit, found[2].turns) == (0, 1, "D", [])
    assert (found[3].cost, found[3].audit) == (3, "KI") and [(t.role, t.text) for t in found[3].turns] == [("user", "Who?"), ("assistant", "")]
    assert found[None].cost == 0 and len(found[None].turns) == 2


def test_places_are_those_of_a_plain_search():
    text = "  uma ação\n\n你好 🙂\twords and\nmore  " * 30
    whole = np.frombuffer(text.encode(), np.uint8)
    pieces = {
        "character": list(text),
        "line": re.findall(r"[^\n]*\n|[^\n]+\Z", text),
        "word": re.findall(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+\Z", text),
    }
    for unit, parts in pieces.items():
        for block in (1, 3, 64, 4096):
            tree = infill.BlockTree(whole, unit, block)
            assert tree.units == len(parts) and tree.characters == len(text)
            for k in range(0, len(parts) + 1, 7):
                before = "".join(parts[:k])
                assert tree.place(k) == (len(before.encode()), len(before))
    assert infill.BlockTree(whole[:0]).place(0) == (0, 0)


def test_rearranged_texts_are_whole(spark):
    texts = ["", None, "a", "with <S> inside", "ação 你好 🙂", "<P", "S>x<", "long " * 200_000]
    rows = [(k if k else None, text, "c") for k, text in enumerate(texts * 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    for unit in ("character", "word", "line"):
        cut = docs.select("*", infill.fill_in_middle(F.col("text"), F.col("doc_id"), unit=unit, block=16).alias("cut"))
        found = cut.select("text", "cut", infill.restore(F.col("cut.output"), F.col("cut.form")).alias("restored")).collect()
        assert {r.cut.form for r in found} == {"plain", "psm", "spm"}
        for r in found:
            text = r.text or ""
            assert r.restored == text
            if r.cut.form == "plain":
                assert r.cut.output == text and r.cut.prefix_chars is None
                continue
            assert len(r.cut.output) == len(text) + 9
            a, b = r.cut.prefix_chars, r.cut.prefix_chars + r.cut.middle_chars
            parts = ("<P>", text[:a], "<S>", text[b:]) if r.cut.form == "psm" else ("<S>", text[b:], "<P>", text[:a])
            assert r.cut.output == "".join((*parts, "<M>", text[a:b]))
