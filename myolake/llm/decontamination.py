"""Find benchmark passages inside training documents.

Each text is winnowed: of every window of consecutive word grams the smallest gram hash is kept as
a fingerprint, so two texts that share a full span always share a fingerprint inside it. Document
fingerprints that a benchmark item also has are extended to the whole spans around them, and the
spans are joined with the items' spans.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from myolake.llm.byte_kernels import (
    LOWER,
    byte_class,
    find_words,
    gram_hashes,
    prefix_sums,
    span_hashes,
    text_slices,
)
from myolake.llm.tables import written

SPAN_WORDS = 10
GRAM_WORDS = 5
# Fingerprints up to this number (16 MB) are sent to the tasks to drop unmatched document spans
# before the join; a larger benchmark is matched by the shuffled join alone.
FILTER_FINGERPRINTS = 2_000_000

# Word characters: ASCII letters and digits, and everything outside ASCII.
WORD_BYTES = byte_class(
    bytes(range(0x30, 0x3A)) + bytes(range(0x41, 0x5B)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
)


def _winnow(grams: np.ndarray, window: int) -> np.ndarray:
    """For each window of consecutive grams, the position of its smallest hash (the leftmost)."""
    if len(grams) < window:
        return np.zeros(0, np.int64)
    return np.lib.stride_tricks.sliding_window_view(grams, window).argmin(axis=1) + np.arange(len(grams) - window + 1)


def _spans(words: np.ndarray, first: np.ndarray, length: int, span_words: int, gram_words: int):
    """Starts of all spans of ``length`` words within one text, their hashes and fingerprints."""
    text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
    spans = gram_hashes(words, length)
    inside = text_of[: len(spans)] == text_of[length - 1 :][: len(spans)] if len(spans) else np.zeros(0, bool)
    starts = np.flatnonzero(inside)
    if length < span_words:  # the whole of a short item: its own hash is the fingerprint
        return starts, spans[starts], spans[starts], text_of[starts]
    grams = gram_hashes(words, gram_words)
    return starts, spans[starts], grams[_winnow(grams, length - gram_words + 1)[starts]], text_of[starts]


def _word_hashes(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    raw = LOWER[raw]
    starts, ends, first = find_words(raw, offsets, WORD_BYTES)
    return span_hashes(prefix_sums(raw), starts, ends), first


def benchmark_spans(benchmark: DataFrame, span_words: int = SPAN_WORDS, gram_words: int = GRAM_WORDS) -> DataFrame:
    """(item_id, span_length, span, fingerprint) for every span of every item. An item with fewer
    words than a span is one span; an item without words has none."""

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, offsets in text_slices(batch):
                words, first = _word_hashes(raw, offsets)
                sizes = np.diff(first)
                for length in np.unique(np.minimum(sizes, span_words)):
                    if length == 0:
                        continue
                    starts, span, fingerprint, text_of = _spans(words, first, int(length), span_words, gram_words)
                    own = np.minimum(sizes, span_words)[text_of] == length
                    yield pa.RecordBatch.from_arrays(
                        [
                            rows.column("item_id").take(pa.array(text_of[own])).cast(pa.string()),
                            pa.array(np.full(own.sum(), length, np.int32)),
                            pa.array(span[own].view(np.int64)),
                            pa.array(fingerprint[own].view(np.int64)),
                        ],
                        ["item_id", "span_length", "span", "fingerprint"],
                    )

    return benchmark.select("item_id", "text").mapInArrow(
        spans, "item_id string, span_length int, span long, fingerprint long"
    )


def contamination(
    documents: DataFrame, benchmark: DataFrame, span_words: int = SPAN_WORDS, gram_words: int = GRAM_WORDS
) -> DataFrame:
    """One row per doc_id: its words, the words inside benchmark spans, and the items found.

    Letters A-Z compare in lower case. A null or empty text has no words and no hits. Rows that
    repeat a doc_id count as one document with the hits of all of them. Items with a null id are
    found like others and listed as an empty id.
    """
    items = written(
        benchmark_spans(benchmark, span_words, gram_words).fillna("", ["item_id"]).distinct(), "benchmark-spans"
    )
    keys = items.select("span_length", "fingerprint").distinct()
    lengths = sorted(r[0] for r in keys.select("span_length").distinct().collect())
    known = None
    if keys.limit(FILTER_FINGERPRINTS + 1).count() <= FILTER_FINGERPRINTS:
        found = keys.toArrow()
        of_length, fingerprints = found["span_length"].to_numpy(), found["fingerprint"].to_numpy().view(np.uint64)
        known = {n: np.sort(fingerprints[of_length == n]) for n in lengths}
    shared = documents.sparkSession.sparkContext.broadcast(known)

    def document_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = shared.value
        names = ["doc_id", "n_words", "start", "span_length", "span"]
        for batch in batches:
            for rows, raw, offsets in text_slices(batch):
                words, first = _word_hashes(raw, offsets)
                nothing = pa.nulls(len(rows), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.diff(first)), nothing, nothing, pa.nulls(len(rows), pa.int64())], names
                )
                for length in lengths:
                    starts, span, fingerprint, text_of = _spans(words, first, length, span_words, gram_words)
                    if filters is not None:
                        place = np.searchsorted(filters[length], fingerprint)
                        hit = filters[length][np.minimum(place, len(filters[length]) - 1)] == fingerprint
                        starts, span, text_of = starts[hit], span[hit], text_of[hit]
                    yield pa.RecordBatch.from_arrays(
                        [
                            rows.column("doc_id").take(pa.array(text_of)),
                            pa.nulls(len(starts), pa.int64()),
                            pa.array((starts - first[text_of]).astype(np.int32)),
                            pa.array(np.full(len(starts), length, np.int32)),
                            pa.array(span.view(np.int64)),
                        ],
                        names,
                    )

    spans = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        document_spans, "doc_id long, n_words long, start int, span_length int, span long"
    )
    # One pass over the texts: each document's own row, and its spans that an item has.
    item_spans = items.select("item_id", "span_length", "span").distinct()
    matched = written(
        spans.join(item_spans, ["span_length", "span"], "left").where("start is null or item_id is not null"),
        "benchmark-hits",
    )
    hits = matched.where("start is not null")
    covered = (
        hits.select("doc_id", F.explode(F.sequence("start", F.expr("start + span_length - 1"))).alias("word"))
        .groupBy("doc_id", "word").agg(F.lit(1).alias("one"))
        .groupBy("doc_id").agg(F.count("*").alias("n_hit"))
    )
    found = hits.groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    sizes = matched.where("start is null").groupBy("doc_id").agg(F.max("n_words").alias("n_words"))
    return (
        sizes.join(covered, "doc_id", "left")
        .join(found, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        )
    )


def without_benchmark_text(documents: DataFrame, benchmark: DataFrame, key: str) -> DataFrame:
    """The documents that hold no benchmark span, with all their columns. ``key`` is a column that is
    unique per row, as doc_ids can repeat or be null."""
    found = contamination(documents.select(F.col(key).alias("doc_id"), "text"), benchmark)
    hit = found.where("n_hit > 0").select(F.col("doc_id").alias(key))
    return documents.join(hit, key, "left_anti").select(documents.columns)
