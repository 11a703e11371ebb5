"""The audit of sources against a plain count. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from myolake.llm import source_divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def expected(rows, least, top):
    documents, counts, out = defaultdict(Counter), defaultdict(Counter), []
    for text, lang, source in rows:
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        documents[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    for lang, seen in documents.items():
        kept = [term for term, n in seen.items() if n >= least]
        sources = [s for other, s in counts if other == lang]

        def share(count, kept=kept):
            whole = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 1) // whole for t in kept}

        shares = {s: share(counts[lang, s]) for s in sources}
        usual = share(sum((counts[lang, s] for s in sources), Counter()))
        for s, p in shares.items():
            pairs = [(sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o) for o, q in shares.items() if o != s]
            terms = [((p[t] - usual[t]) ** 2 // usual[t], t) for t in kept if counts[lang, s][t] and p[t] > usual[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, s, part, item, value, i) for i, (value, item) in enumerate(found, 1) if part == "pair" or i <= top]
    return sorted(out)


@pytest.mark.parametrize("small", [False, True])
def test_audit_matches_plain_counts(spark, monkeypatch, small):
    if small:  # many shards, passes and partial counts
        for name, value in {"SHARD_TERMS": 7, "PASS_BYTES": 500, "SLOT_BYTES": 400, "HELD_ROWS": 50}.items():
            monkeypatch.setattr(source_divergence, name, value)
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeÉé世Z") for _ in range(rng.randint(1, 4))) for _ in range(300)]
    text = lambda: " ".join(rng.choices(words, range(300, 0, -1), k=rng.randint(0, 60))) + rng.choice(["", "!", "1a"])
    rows = [(text(), rng.choice(["en", "de", None]), rng.choice(["a", "a", "a", "b", None, "ç"])) for _ in range(300)]
    rows += [(None, "en", "silent"), ("", "xx", "only"), ("unique terms here", "yy", "p"), ("others", "yy", "q")]
    rows += [rows[0]] * 5 + [("word " * 100_000 + "Tail", "en", "b")]
    documents = spark.createDataFrame([(*r, "t", 1) for r in rows], "text string, lang string, source string, term string, n int")
    found = source_divergence.audit_sources(documents, least_documents=3, top=10)
    assert sorted(map(tuple, found.collect())) == expected(rows, 3, 10)
    assert source_divergence.audit_sources(documents.limit(0)).count() == 0


def test_perfect_hash_numbers_all_keys():
    rng = np.random.default_rng(2)
    for n in (0, 1, 2, 5000):
        keys = rng.integers(0, 2**64, n, dtype=np.uint64)
        levels, order = source_divergence.perfect_hash(keys)
        assert sorted(order.tolist()) == list(range(n)) and sum(int(np.bitwise_count(x).sum()) for x in levels) == n
    assert source_divergence.perfect_hash(np.array([4, 4], np.uint64)) is None


def test_shares_stay_exact_for_large_counts():
    counts, total, terms = np.array([12_345_678_901_234, 0, 9]), 4_000_000_000_000_000, 77
    assert source_divergence.shares(counts, np.int64(total), terms).tolist() == [
        1 + 1_000_000_000 * (c + 1) // (total + terms) for c in counts.tolist()
    ]
