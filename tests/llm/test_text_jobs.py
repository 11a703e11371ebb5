"""The text and vector jobs against plain Python renderings of what they compute.

All texts and vectors are made up for the tests.
"""

import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from myolake.llm import decontamination, license_scan, quality_classifier, repeated_spans, shingle_join, source_mixing
from myolake.llm import token_counts, token_files, vector_search
from myolake.llm.string_runs import decode_run, front_code, merge_runs
from myolake.llm.tables import with_row_ids, written

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def texts(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_packed_ids_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 255, 256, 257, 3000):
        for top in (2, 300, 50_000, 2**33, 2**64 - 1):
            ids = rng.integers(0, top, n, dtype=np.uint64)
            ids[rng.random(n) < 0.5] &= np.uint64(3)
            words, run_words, escapes = token_files.pack(ids)
            assert (token_files.unpack(words, escapes) == ids).all()
            if n > 256:
                assert (token_files.unpack(words[run_words[1] :], escapes) == ids[256:]).all()


def test_texts_encode_like_the_tokenizer_alone():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    # Made-up texts with the end-of-text mark written out, and one mark split over two texts.
    marked = ["end <|endoftext|> next", "<|endoftext|><|endoftext|>", "a  <|endoftext|>b's", "x<|endof", "text|> y", "", "<|endoftext|", "<|<|endoftext|>  "]
    raw = np.frombuffer("".join(marked).encode(), np.uint8)
    ids, sizes = token_files.encode_texts(tokenizer, token_files.PieceIds({}), raw, np.cumsum([0, *map(len, marked)]))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in marked]
    assert len(expected[0]) == 4 and sizes.tolist() == [len(e) for e in expected]
    assert ids.tolist() == [i for e in expected for i in e]


def test_merged_runs_equal_sorted_counts():
    rng = random.Random(3)
    for _ in range(300):
        runs, total = [], Counter()
        for _ in range(rng.randint(0, 9)):
            counts = Counter(bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 12))) for _ in range(rng.randint(0, 12)))
            total += counts
            strings = sorted(counts)
            runs.append(decode_run(*front_code(strings), np.array([counts[s] for s in strings], "<i4").tobytes()))
        assert list(merge_runs(runs)) == sorted(total.items())


def test_repeated_spans_are_cut_everywhere(spark):
    rng = random.Random(5)
    base = ["".join(rng.choice("abcdefé \n") for _ in range(rng.randint(0, 300))) for _ in range(8)]
    rows = [(i, "".join(rng.choice(base)[rng.randint(0, 60) :] for _ in range(rng.randint(0, 3)))) for i in range(60)]
    rows += [(None, "a" * 300), (7, rows[7][1]), (200, None), (201, "")]
    span, seen = 40, Counter()
    data = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    for _, raw in data:
        seen.update(raw[i : i + span] for i in range(len(raw) - span + 1))
    expected = []
    for doc_id, raw in data:
        cut = bytearray(len(raw))
        for i in range(len(raw) - span + 1):
            if seen[raw[i : i + span]] > 1:
                cut[i : i + span] = b"\1" * span
        runs = sum(1 for i, c in enumerate(cut) if c and (i == 0 or not cut[i - 1]))
        expected.append((doc_id, len(raw), sum(cut), runs, bytes(x for x, c in zip(raw, cut, strict=True) if not c)))
    found = [(*r[:4], bytes(r[4])) for r in repeated_spans.without_repeats(texts(spark, rows), span, 8).collect()]
    assert Counter(found) == Counter(expected)


def test_common_passage_in_many_surroundings_is_not_compared_in_one_range(spark, monkeypatch):
    rng = random.Random(9)
    letters = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage = letters(60)
    rows = [(i, f"{letters(50)}{passage}{letters(50)}") for i in range(1500)]
    compared = []
    compare = repeated_spans._compare_ranges
    monkeypatch.setattr(repeated_spans, "SEGMENTS_PER_RANGE", 200)
    monkeypatch.setattr(repeated_spans, "_compare_ranges", lambda runs, *rest: compared.append(runs) or compare(runs, *rest))
    found = repeated_spans.without_repeats(texts(spark, rows), 40, 8).collect()
    seen = Counter(text[i : i + 40] for _, text in rows for i in range(len(text) - 39))
    for row, (_, text) in zip(sorted(found), rows, strict=True):
        cut = {j for i in range(len(text) - 39) if seen[text[i : i + 40]] > 1 for j in range(i, i + 40)}
        assert bytes(row["kept"]).decode() == "".join(c for j, c in enumerate(text) if j not in cut)
    sizes = Counter()
    for row in compared[0].collect():
        sizes[row["range"]] += len(row["counts"]) // 4
    assert max(sizes.values(), default=0) <= 400


def test_common_line_gives_one_stretch_per_text(spark, monkeypatch):
    rng = random.Random(12)
    letters = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    line = "same line\n" * 30
    rows = [(i, f"{letters(20)}{line}{letters(20)}") for i in range(200)]
    counted = []
    count = repeated_spans._count_spans
    monkeypatch.setattr(repeated_spans, "SEGMENTS_PER_RANGE", 20)
    monkeypatch.setattr(repeated_spans, "_count_spans", lambda pieces: counted.append(count(pieces)) or counted[-1])
    found = repeated_spans.without_repeats(texts(spark, rows), 40, 8).collect()
    assert len(found) == 200 and all(r["n_spans"] == 1 and r["n_removed"] >= len(line) for r in found)
    assert sum(c.count() for c in counted) == 200


def test_groups_of_near_copies_match_all_pairs(spark):
    rng = random.Random(2)
    vocabulary = [str(i) for i in range(300)]
    rows = []
    for _ in range(15):
        original = [rng.choice(vocabulary) for _ in range(rng.choice([3, 5, 8, 20, 80, 200]))]
        for _ in range(rng.randint(1, 8)):
            copy = list(original)
            for _ in range(rng.randint(0, max(1, len(copy) // 22))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(copy)))
    rows += [(1000, None), (1001, ""), (1002, "A b"), (1003, "a  B\n")]
    sets = []
    for _, text in rows:
        words = WORDS.findall(lower(text))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for (doc_id, _), g in zip(rows, group, strict=True):
        least[g] = min(least.get(g, doc_id), doc_id)
    expected = {(doc_id, len(s), least[g]) for (doc_id, _), s, g in zip(rows, sets, group, strict=True)}
    assert {tuple(r) for r in shingle_join.similar_documents(texts(spark, rows)).collect()} == expected


def test_changed_copies_of_one_text_are_not_compared_with_each_other(spark, monkeypatch):
    rng = random.Random(8)
    vocabulary = [str(i) for i in range(3000)]
    original = [rng.choice(vocabulary) for _ in range(200)]
    rows = [(0, " ".join(original))]
    for i in range(1, 200):
        # Near enough to the original, but not to most other copies.
        copy = list(original)
        for _ in range(4):
            copy[rng.randrange(200)] = rng.choice(vocabulary)
        rows.append((i, " ".join(copy)))
    pairs = []

    def store(df, job):
        stored = written(df, job)
        if job == "class-pairs":
            pairs.append(stored.count())
        return stored

    monkeypatch.setattr(shingle_join, "written", store)
    assert {r["component_id"] for r in shingle_join.similar_documents(texts(spark, rows)).collect()} == {0}
    assert sum(pairs) <= len(rows)


def test_benchmark_spans_are_found(spark):
    item = "one two three four five six seven eight nine ten eleven"
    rows = [(1, f"before {item.upper()} after"), (2, "one two three four"), (3, None), (4, "x short item, y"), (5, "")]
    benchmark = spark.createDataFrame([("a", item), ("b", "short item"), ("c", None), ("a", item)], "item_id string, text string")
    found = {r["doc_id"]: tuple(r)[1:] for r in decontamination.contamination(texts(spark, rows), benchmark).collect()}
    assert found == {1: (13, 11, ["a"]), 2: (4, 0, []), 3: (0, 0, []), 4: (4, 2, ["b"]), 5: (0, 0, [])}


def test_nearest_vectors_match_all_products(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=24).tolist()) for i in range(300)]
    rows += [(300, None), (301, [float("nan")] * 24), (302, rows[3][1]), (303, rows[3][1])]
    vectors = vector_search.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    whole = {r["vec_id"]: np.array(r["vector"]) for r in vectors.collect()}
    assert 300 not in whole and 301 not in whole
    found = vector_search.nearest(vectors.where("vec_id % 50 = 0"), vectors, 5).collect()
    expected = set()
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected


def test_token_counts_match_the_tokenizer(spark):
    from tokenizers import Tokenizer, models

    rng = random.Random(1)
    pieces = {c: rng.choice([-1.0, -2.0]) for c in "abcdé▁"}
    pieces |= {"".join(rng.choice("abcdé") for _ in range(rng.randint(2, 5))): rng.choice([-1.0, -2.0, -3.0]) for _ in range(60)}
    tokenizer = Tokenizer(models.Unigram([("<unk>", min(pieces.values())), *pieces.items()], 0, False))
    rows = [(i, " ".join("".join(rng.choice("abcdéx世") for _ in range(rng.randint(1, 30))) for _ in range(4))) for i in range(100)]
    rows += [(100, None), (101, ""), (102, "  a  b ")]

    def expected(text):
        coded = tokenizer.encode(f" {text}".replace(" ", "▁")) if text else None
        return sum(len(t.encode()) if i == 0 else 1 for i, t in zip(coded.ids, coded.tokens, strict=True)) if coded else 0

    found = {r["doc_id"]: r["n_tokens"] for r in token_counts.token_counts(texts(spark, rows), list(pieces.items())).collect()}
    assert found == {doc_id: expected(text) for doc_id, text in rows}


def test_mix_reaches_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, "w " * rng.randint(0, 40), rng.choice(["a", "b", "c", None])) for i in range(2000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = source_mixing.mix_sources(documents, source_mixing.rotating_schedules(documents)).toPandas()
    per_source = mixed.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"))
    assert len(mixed) == len(rows) and (mixed["taken"] <= 3 * mixed["size"]).all()
    assert ((per_source.taken - per_source.target).abs() <= 0.02 * per_source.target).all()


def test_token_files_follow_the_training_order(spark):
    rng = random.Random(7)
    rows = [(i, "w " * rng.randint(1, 9), "ab"[i % 2]) for i in range(200)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = written(corpus_pipeline.mix(spark, with_row_ids(documents), ""), "mixed")
    files = corpus_pipeline.write_tokens(spark, mixed, "").orderBy("start").collect()
    ordered = [r["doc_id"] for r in mixed.orderBy("training_position", "row_id").collect()]
    assert [r["doc_id"] for r in files] == ordered != sorted(ordered)


def test_rows_with_repeated_or_null_ids_are_handled_one_by_one(spark, tmp_path):
    rng = random.Random(10)
    text = lambda: " ".join(str(rng.randrange(10_000)) for _ in range(30))
    copied, copied_without_id, leaked = text(), text(), text()
    rows = [(1, copied)] * 5 + [(2, copied)] + [(None, copied_without_id)] * 3 + [(None, leaked)]
    clean = [(None, text()) for _ in range(20)] + [(3, text()) for _ in range(20)]
    documents = spark.createDataFrame([(*r, "a") for r in rows + clean], "doc_id long, text string, source string")
    spark.createDataFrame([("x", leaked)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = written(with_row_ids(documents), "documents")
    for stage in (corpus_pipeline.drop_near_copies, corpus_pipeline.drop_benchmark_text):
        kept = written(stage(spark, kept, str(tmp_path)), "kept")
    expected = Counter([(1, copied), (None, copied_without_id), *clean])
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == expected
    mixed = corpus_pipeline.mix(spark, kept, str(tmp_path)).collect()
    assert Counter((r["doc_id"], r["text"]) for r in mixed) == expected


def test_licenses_match_in_any_writing(spark):
    mit = license_scan.LICENSE_TEXTS[0][1]
    rows = [(1, f"Copyright (c) 2020 A. Person\n{mit.upper()}"), (2, "text\nreleased  under the MIT Licence"), (3, None), (4, "MIT")]
    found = {tuple(r) for r in license_scan.find_licenses(texts(spark, rows)).collect()}
    assert (2, "MIT", False, 1) in found and {r[0] for r in found} <= {1, 2}


def test_whole_licenses_match_with_any_heading(spark):
    known = {name: text for name, text in reversed(license_scan.LICENSE_TEXTS) if len(text) > 500}
    mit, isc = known["MIT"].removeprefix("MIT License\n\n"), known["ISC"].replace("the above copyright", "the above\ncopyright")
    folder = Path(license_scan.__file__).parent / "licenses"
    gpl = (folder / "GPL-2.0.txt").read_text()
    # The holders are made up for the test.
    cases = [
        ("MIT", mit),
        ("MIT", f"The MIT License (MIT)\n\nCopyright Example Inc.\n\n{mit}"),
        ("BSD-3-Clause", f"BSD 3-Clause License\n\nCopyright (c) 2020, Example Inc.\nAll rights reserved.\n\n{known['BSD-3-Clause']}"),
        ("ISC", f"ISC License\n\nCopyright Example Inc. and others\n\n{isc}"),
        ("GPL-2.0", gpl.partition("How to Apply")[0]),
        ("GPL-2.0", gpl.replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA")),
        *((name, (folder / f"{name}.txt").read_text()) for name in ("GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0", "Apache-2.0")),
    ]
    found = license_scan.find_licenses(texts(spark, [(i, text) for i, (_, text) in enumerate(cases)])).where("whole_text")
    assert {(r["doc_id"], r["license_id"]) for r in found.collect()} == {(i, name) for i, (name, _) in enumerate(cases)}


def test_quality_separates_junk_from_prose(spark):
    rng = random.Random(8)
    prose = lambda: " ".join(" ".join(rng.choice(["the", "river", "moved", "slowly", "north"]) for _ in range(9)).capitalize() + "." for _ in range(12))
    rows = [(i, prose()) for i in range(300)] + [(1000 + i, " ".join("###" + w + "$$$" for w in prose().split())) for i in range(60)]
    documents = texts(spark, [*rows, (5000, None), (5001, "")])
    rated = {r["doc_id"]: r["quality"] for r in quality_classifier.rate_quality(documents, quality_classifier.learn_quality(documents)).collect()}
    assert rated[5000] == rated[5001] == 0
    assert np.mean([rated[i] > 0.5 for i in range(300)]) > 0.95
    assert np.mean([rated[1000 + i] < 0.5 for i in range(60)]) > 0.95


@pytest.mark.parametrize("empty", ["doc_id long, text string"])
def test_empty_tables_give_empty_results(spark, empty):
    documents = spark.createDataFrame([], empty)
    assert shingle_join.similar_documents(documents).count() == 0
    assert repeated_spans.without_repeats(documents).count() == 0
    assert quality_classifier.rate_quality(documents, quality_classifier.learn_quality(documents)).count() == 0
    assert token_counts.token_counts(documents, [("a", -1.0)]).count() == 0
