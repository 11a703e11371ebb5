"""Nearest vectors against all products. The vectors are made up for the tests."""

import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from myolake.llm import vector_search
from myolake.llm.vector_search import best_in_block, nearest, whole_vectors


def test_search_with_odd_rows_runs_in_many_tasks(spark):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 1) for _ in range(24)]) for i in range(600)]
    rows += [(i, [rng.gauss(0, 1) for _ in range(3)]) for i in range(600, 604)]  # another length, fewer than five others
    rows += [(700, rows[50][1]), (701, rows[50][1]), (None, rows[50][1]), (702, None), (703, []), (704, [1.0, None]), (705, [float("nan")] * 24)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("a column of its own"))
    vectors = whole_vectors(table)
    usable = {r.vec_id: r.vector for r in vectors.collect()}
    assert set(usable) == {*range(604), 700, 701}
    found = defaultdict(list)
    result = nearest(vectors.where("vec_id % 50 = 0"), vectors, 5)
    for r in result.orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.rank, r.vec_id, r.score))
    for q, own in usable.items():
        if q % 50 == 0:
            scores = [(-sum(a * b for a, b in zip(own, v, strict=True)), i) for i, v in usable.items() if i != q and len(v) == len(own)]
            assert found.pop(q) == [(n, i, -s) for n, (s, i) in enumerate(sorted(scores)[:5], 1)]
    assert not found


def test_no_usable_vectors_give_no_rows(spark):
    vectors = whole_vectors(spark.createDataFrame([(0, None), (50, [])], "vec_id long, embedding array<double>"))
    assert nearest(vectors, vectors, 5).collect() == []


def test_vectors_without_structure_are_not_scored_pair_by_pair(monkeypatch):
    rng = np.random.default_rng(6)
    ids, vectors = np.arange(2000), rng.integers(-150, 150, (2000, 64))
    scored = []
    products = vector_search._whole_products
    monkeypatch.setattr(vector_search, "_whole_products", lambda *pairs: scored.append(len(pairs[2])) or products(*pairs))
    query, found, score = best_in_block(ids[:100], vectors[:100], ids, vectors, 5)
    for q in range(100):
        best = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]
        assert [(-s, i) for s, i in zip(score[query == q], found[query == q], strict=True)] == best
    assert 500 <= sum(scored) < 1000
