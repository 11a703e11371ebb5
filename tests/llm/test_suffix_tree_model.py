"""The suffix tree's scores against a plain model. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from myolake.llm import byte_kernels, suffix_tree_model

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, least, gain, longest):
    """Scores from a tree in plain dictionaries; also how many contexts of each length it has."""
    texts = [[*WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None] for _, text in rows]
    learned = [t for t, (doc_id, _) in zip(texts, rows, strict=True) if doc_id is not None and doc_id % 5]
    runs = {k: Counter(tuple(t[i : i + k]) for t in learned for i in range(len(t) - k + 1)) for k in range(1, longest + 2)}
    total, distinct = sum(runs[1].values()), len(runs[1])
    single = lambda word: (runs[1][word,] + 0.1) / (total + 0.1 * (distinct + 1))
    tree = {}

    def chance(context, word):
        while context and context not in tree:
            context = context[1:]
        if not context:
            return single(word)
        listed, left = tree[context]
        return listed.get(word, 0) + left * chance(context[1:], word)

    for length in range(1, longest + 1):
        listed = defaultdict(dict)
        for run, n in runs[length + 1].items():
            if n >= least:
                listed[run[:-1]][run[-1]] = n
        found = {}
        for context, after in listed.items():
            whole, lower = runs[length][context], {w: chance(context[1:], w) for w in after}
            others = whole - sum(after.values())
            told = sum(n * math.log(n / whole / lower[w]) for w, n in after.items())
            told += others and others * math.log(others / whole / max(1 - sum(lower.values()), 1e-12))
            if told >= gain:
                found[context] = {w: (n - 0.5) / whole for w, n in after.items()}, 1 - sum(n - 0.5 for n in after.values()) / whole
        tree |= found
    scores = [
        (
            doc_id,
            len(t),
            sum(runs[1][w,] > 0 for w in t),
            total,
            pytest.approx(sum(math.log10(single(w)) for w in t)),
            pytest.approx(sum(math.log10(chance(tuple(t[max(0, i - longest) : i]), w)) for i, w in enumerate(t))),
        )
        for (doc_id, _), t in zip(rows, texts, strict=True)
    ]
    return scores, Counter(map(len, tree))


@pytest.mark.parametrize("small", [False, True])
def test_scores_match_a_plain_tree(spark, monkeypatch, small):
    if small:  # many ranges, blocks and partial sums
        for name, value in {"RANGE_BYTES": 5000, "BLOCK_BYTES": 9000, "HELD_KEYS": 300}.items():
            monkeypatch.setattr(suffix_tree_model, name, value)
    rng = random.Random(4)
    after = {i: rng.sample(range(60), 3) for i in range(60)}

    def text():
        words = [rng.randrange(60)]
        for _ in range(rng.randint(0, 50)):
            words.append(rng.choice(after[(words[-1] + words[max(0, len(words) - 2)]) % 60]) if rng.random() < 0.8 else rng.randrange(2000))
        return " ".join(f"W{w}" for w in words)

    rows = [(i, text()) for i in range(600)] + [(1000, None), (1001, ""), (1002, " \n"), (None, "w1 w2"), (1003, "w5 " * 30_000)]
    rows += [(1, text())] * 3
    documents = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, block int, score string")
    found = suffix_tree_model.score_texts(documents, F.col("doc_id") % 5 != 0, least_count=6, least_gain=5.0)
    columns = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    wanted, contexts = expected(rows, 6, 5.0, 2)
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    pairs = zip(sorted((tuple(r) for r in found.select(columns).collect()), key=key), sorted(wanted, key=key), strict=True)
    assert contexts[1] > 5 and contexts[2] > 5 and [a for a, b in pairs if a != b] == []


def test_nothing_to_learn_from(spark):
    documents = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in suffix_tree_model.score_texts(documents, F.lit(False)).collect()}
    assert rows[1]["n_tokens"] == 3 and rows[2]["n_tokens"] == 1 and rows[1]["n_known"] == rows[1]["score"] == 0
    assert suffix_tree_model.score_texts(documents.limit(0), F.lit(True)).count() == 0


def test_questions_of_a_block_do_not_depend_on_its_order():
    texts = [f"word{i % 7} word{i} Word{i % 3}" for i in range(500)] + ["", None]
    bits = np.full(1 << suffix_tree_model.FILTER_BITS - 6, ~np.uint64(0))
    keys, edges = suffix_tree_model._questions(pa.table({"text": texts}), bits, 3, 2)
    other, same_edges = suffix_tree_model._questions(pa.table({"text": texts[::-1]}), bits, 3, 2)
    assert keys.tolist() == other.tolist() == sorted(set(keys.tolist())) and edges.tolist() == same_edges.tolist()
    assert edges[-1] == len(keys) > 500


def test_texts_are_read_in_small_slices():
    batch = pa.record_batch({"text": ["x" * 100_000] * 50 + ["y" * 3_000_000]})
    sizes = [(len(rows), len(raw)) for rows, raw, _ in byte_kernels.text_slices(batch)]
    assert sum(n for n, _ in sizes) == 51 and sum(size for _, size in sizes) == 8_000_000
    assert all(size <= 600_000 or n == 1 for n, size in sizes)
