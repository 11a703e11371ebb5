"""A text quality classifier that learns without labels.

Simple rules vote on each text: good, poor or no opinion. Expectation-maximisation over the counts of
all vote patterns estimates how far each rule can be trusted, which gives every pattern a probability
of being good. Those probabilities are the labels on which a linear scorer over hashed text features
is trained; the scorer generalises beyond the rules and rates every document.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from myolake.llm.byte_kernels import LOWER, NOT_SPACE, byte_class, find_words, mix, prefix_sums, span_hashes, text_slices

FEATURES = 1024
# About this many documents, drawn by a hash of their ids, train the scorer.
TRAINING_DOCUMENTS = 3000
# A text is rated as if this many features of the average text were added to it.
AVERAGE_FEATURES = 400
KEEP_FROM = 0.5

UPPER = byte_class(bytes(range(65, 91)))
LETTER = byte_class(bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)))
SENTENCE_END = byte_class(b".!?")
# Marks that running text seldom has.
ODD_MARK = byte_class(b"#$%&*+/<=>@[\\]^_`{|}~!")

# Per rule: the measure, and the bounds below which it votes good and above which it votes poor.
RULES = (
    ("odd marks per word", 0.05, 0.3),
    ("share of capitals among letters", 0.15, 0.4),
    ("share of words that repeat the word before", 0.03, 0.15),
    ("share of words that repeat the second word before", 0.05, 0.15),
    ("share of bytes that are neither letters nor white space", 0.08, 0.2),
    ("words per sentence", 30.0, 80.0),
)


def _shapes() -> np.ndarray:
    """Byte classes for the features: letters by case, digits and white space fold together, and
    every mark stands for itself."""
    table = np.arange(256, dtype=np.uint64)
    table[65:91], table[97:123], table[128:], table[48:58] = 65, 97, 97, 48
    return table


SHAPE = _shapes()


class QualityModel(NamedTuple):
    weights: np.ndarray
    average: float  # mean weight of the average text's features
    bias: float
    good_by_votes: dict[str, float]


def _totals(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[offsets])


def _repeats(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether each word equals the one before it and the one before that in its text, and each
    text's first word."""
    starts, ends, first = find_words(raw, offsets, NOT_SPACE)
    words = span_hashes(prefix_sums(LOWER[raw]), starts, ends)
    place = np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))
    once, twice = ((place >= back) & (words == np.roll(words, back)) for back in (1, 2))
    return once, twice, first


def votes(raw: np.ndarray, offsets: np.ndarray) -> list[str]:
    """Per text one character for each rule: + good, - poor, 0 no opinion."""
    once, twice, first = _repeats(raw, offsets)
    # Shares are taken as if a few ordinary words were added, so that no single mark, number or
    # capital condemns a short text.
    words, size = np.diff(first) + 20, np.diff(offsets) + 120
    letters = _totals(LETTER[raw], offsets)
    measures = (
        _totals(ODD_MARK[raw], offsets) / words,
        _totals(UPPER[raw], offsets) / (letters + 100),
        _totals(once, first) / words,
        _totals(twice, first) / words,
        (_totals(NOT_SPACE[raw], offsets) - letters) / size,
        words / (_totals(SENTENCE_END[raw], offsets) + 1),
    )
    opinions = [np.where(m <= low, "+", np.where(m > high, "-", "0")) for m, (_, low, high) in zip(measures, RULES, strict=True)]
    return ["".join(v) for v in zip(*opinions, strict=True)]


def good_by_votes(patterns: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """Expectation-maximisation over pattern counts: the probability that a text with each pattern
    is good, given how often every rule votes each way for good and for poor texts."""
    if not patterns:
        return {}
    votes_of = np.array([[v == c for v in p for c in "+-0"] for p in patterns], float)
    count = np.array(list(patterns.values()), float)
    # Start from the view that one sign of poor text outweighs all good ones.
    good = np.where(votes_of[:, 1::3].any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        logs = []
        for share in (good, 1 - good):
            weight = count * share
            rates = (weight @ votes_of + 0.5) / (weight.sum() + 1.5)
            logs.append(votes_of @ np.log(rates) + np.log((weight.sum() + 1) / (count.sum() + 2)))
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return dict(zip(patterns, good.tolist(), strict=True))


def feature_lists(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) of all hashed features: three-byte shapes, and each word's repetition."""
    shape = SHAPE[raw]
    grams = shape[:-2] | shape[1:-1] << np.uint64(8) | shape[2:] << np.uint64(16) if len(raw) > 2 else shape[:0]
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    once, twice, first = _repeats(raw, offsets)
    word_text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    repetition = once + np.uint64(2) * twice + np.uint64(1 << 32)
    features = np.concatenate([mix(grams), mix(repetition)]) % np.uint64(FEATURES)
    return np.concatenate([text_of[: len(grams)], word_text]), features.astype(np.int64)


def learn_quality(documents: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Learn from unlabelled (doc_id, text) rows. Vote patterns are counted over all of them."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, raw, offsets in text_slices(batch):
                yield pa.RecordBatch.from_arrays([pa.array(votes(raw, offsets), pa.string())], ["pattern"])

    written_texts = documents.where(F.length("text") > 0).select("doc_id", "text")
    # At most 3 ** rules rows.
    patterns = {r["pattern"]: r["count"] for r in written_texts.mapInArrow(vote, "pattern string").groupBy("pattern").count().collect()}
    good = good_by_votes(dict(sorted(patterns.items())))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, offsets in text_slices(batch):
                text_of, features = feature_lists(raw, offsets)
                counts = np.bincount(text_of * FEATURES + features, minlength=len(rows) * FEATURES).astype(np.float32)
                vectors = counts.reshape(len(rows), FEATURES)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(votes(raw, offsets), pa.string()), pa.array([v.tobytes() for v in vectors], pa.binary())],
                    ["doc_id", "pattern", "counts"],
                )

    drawn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(1, sum(patterns.values())))) < training_documents
    sample = written_texts.where(drawn).mapInArrow(describe, "doc_id long, pattern string, counts binary").collect()
    sample.sort(key=lambda r: (r["doc_id"] is None, r["doc_id"], r["pattern"]))
    if not sample:
        return QualityModel(np.zeros(FEATURES), 0.0, 0.0, good)
    x = np.stack([np.frombuffer(r["counts"], np.float32) for r in sample]).astype(float)
    size = x.sum(axis=1, keepdims=True)
    average = (x / np.maximum(size, 1)).mean(axis=0)
    x = (x + AVERAGE_FEATURES * average) / (size + AVERAGE_FEATURES)
    weights, bias = _fit(x, np.array([good[r["pattern"]] for r in sample]))
    return QualityModel(weights, float(average @ weights), bias, good)


def _fit(x: np.ndarray, good: np.ndarray, steps: int = 400, decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """Logistic regression by gradient descent on standardised features; both classes weigh alike."""
    scale = 1 / (x.std(axis=0) + 1e-3)
    mean = x.mean(axis=0)
    z = (x - mean) * scale
    balance = good / max(good.sum(), 1e-9) + (1 - good) / max((1 - good).sum(), 1e-9)
    balance /= balance.sum()
    weights, bias = np.zeros(x.shape[1]), 0.0
    rate = 4 / (np.linalg.norm(z * np.sqrt(balance)[:, None], 2) ** 2 + 1)
    for _ in range(steps):
        error = balance * (1 / (1 + np.exp(-np.clip(z @ weights + bias, -50, 50))) - good)
        weights -= rate * (z.T @ error + decay * weights)
        bias -= rate * error.sum()
    return weights * scale, bias - float(mean @ (weights * scale))


def _rate(weights: np.ndarray, average: float, bias: float, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    text_of, features = feature_lists(raw, offsets)
    texts = len(offsets) - 1
    total = np.bincount(text_of, weights[features], texts) + AVERAGE_FEATURES * average
    mean = total / (np.bincount(text_of, minlength=texts) + AVERAGE_FEATURES)
    quality = 1 / (1 + np.exp(-np.clip(mean + bias, -50, 50)))
    return np.where(np.diff(offsets) > 0, quality, 0.0)


def rate_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, quality) for every row: the probability, 0 to 1, that it is good text. A null or
    empty text has quality 0."""
    shared = documents.sparkSession.sparkContext.broadcast((model.weights, model.average, model.bias))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, offsets in text_slices(batch):
                quality = pa.array(_rate(*shared.value, raw, offsets))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), quality], ["doc_id", "quality"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(rate, "doc_id long, quality double")


def good_documents(documents: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """The rows that a classifier learned from all of them rates ``keep_from`` or better, with
    all their columns."""
    model = learn_quality(documents)
    shared = documents.sparkSession.sparkContext.broadcast((model.weights, model.average, model.bias))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, offsets in text_slices(batch):
                yield rows.filter(pa.array(_rate(*shared.value, raw, offsets) >= keep_from))

    return documents.mapInArrow(choose, documents.schema)
