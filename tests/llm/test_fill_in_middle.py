"""Fill-in-the-middle texts against a plain rendering of the rule. All texts are made up for the tests."""

import hashlib
import random
import re

import pytest

from myolake.llm import fill_in_middle as fim

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return doc_id, len(units), "plain", None, None, text, text
    spm = h[3] % 100 < 80
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(units), "spm" if spm else "psm", len(prefix), len(middle), output, text


def made(spark, rows):
    documents = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, output string, n int")
    return [tuple(r) for r in fim.restored(fim.fill_in_middle(documents)).collect()]


def test_texts_are_cut_and_restored(spark, monkeypatch):
    monkeypatch.setattr(fim, "WINDOW", 37)
    rng = random.Random(1)
    piece = lambda: rng.choice(["word", "é世界", " ", "\n\t ", "<P", "S>", "<", " ", "x" * 50])
    rows = [(i, "".join(piece() for _ in range(rng.randint(0, 40)))) for i in range(400)]
    rows += [(1000 + i, f"a {mark} b") for i, mark in enumerate(["<P>", "<S>", "<M>", "<m>"] * 5)]
    rows += [(None, "no id here"), (None, None), (5000, ""), (5001, " "), (5002, None), (7, rows[7][1])]
    key = lambda row: str(row)
    assert sorted(made(spark, rows), key=key) == sorted((expected(*row) for row in rows), key=key)


def test_one_very_long_text(spark):
    rows = [(i, "long ünit " * 400_000) for i in range(6)]
    found = made(spark, rows)
    assert {row[2] for row in found} > {"plain"} and sorted(found) == sorted(expected(*row) for row in rows)


def test_other_markers_and_rates(spark):
    documents = spark.createDataFrame([(i, f"one two <P> {i}") for i in range(50)], "doc_id long, text string")
    markers = fim.Markers("⟨pre⟩", "⟨suf⟩", "⟨mid⟩")
    rows = fim.restored(fim.fill_in_middle(documents, rate=100, suffix_first=0, markers=markers), markers).collect()
    assert all(r["form"] == "psm" and r["output"].startswith("⟨pre⟩") and r["restored"] == f"one two <P> {r['doc_id']}" for r in rows)
    with pytest.raises(ValueError):
        fim.fill_in_middle(documents, markers=fim.Markers("<<P>", "<S>", "<M>"))


def test_empty_table(spark):
    assert made(spark, []) == []
