"""Remove long byte spans that occur more than once in a corpus.

Every span of ``SPAN_BYTES`` bytes has two anchors, the grams of smallest and of largest hash inside it.
Equal spans have equal anchors at equal places, so consecutive spans with the same anchors form a
segment, and a span can only repeat among segments whose anchored core repeats. Segments whose core
is unique, which is most of a corpus, are settled by counting core hashes.

Where all segments with one core are the same text, they are repeated as a whole. The others are
compared by sorting: each task sorts its segments as suffixes, front-codes them and sends them to
their range of the order, where the sorted runs are merged and every span inside is compared.

A passage that many documents hold in different surroundings puts a segment of each of them under one
core. The spans of such large cores are counted one by one, each by its own hash, so no task has to
hold all segments of a core.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from myolake.llm.byte_kernels import prefix_sums, ragged_positions, span_hashes, text_slices
from myolake.llm.string_runs import decode_run, front_code, merge_runs
from myolake.llm.tables import written

SPAN_BYTES = 200
GRAM_BYTES = 32
# Repeated cores that are sent to all tasks at once (36 MB); more of them take further passes.
CORES_PER_PASS = 4_000_000
# A task sends its sorted segments when it holds this many.
RUN_SEGMENTS = 50_000
# Segments that a range holds on average. A core with more than half of them counts as large.
SEGMENTS_PER_RANGE = 20_000

# Bits of a packed value that hold a gram's position within a batch slice.
POSITION_BITS = 28


class Segments(NamedTuple):
    start: np.ndarray  # first span start
    stop: np.ndarray  # after the last span start
    core: np.ndarray  # hash of the bytes from one anchor to the other
    content: np.ndarray  # hash of all bytes of the segment's spans


def _extremes(values: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest value of every window, from windows that grow by doubling."""
    low = high = values
    width = 1
    while width < window:
        step = min(width, window - width)
        low, high = np.minimum(low[:-step], low[step:]), np.maximum(high[:-step], high[step:])
        width += step
    return low, high


def find_segments(sums: np.ndarray, offsets: np.ndarray, span: int = SPAN_BYTES, gram: int = GRAM_BYTES) -> Segments:
    """The segments of all texts of a slice; texts shorter than a span have none."""
    n = len(sums) - span
    if n <= 0:
        return Segments(*(np.zeros(0, kind) for kind in (np.int64, np.int64, np.uint64, np.uint64)))
    at = np.arange(len(sums) - gram)
    bits = np.uint64(POSITION_BITS)
    position = np.uint64((1 << POSITION_BITS) - 1)
    grams = span_hashes(sums, at, at + gram) >> bits << bits
    # Equal hashes take the leftmost gram for both anchors.
    low, _ = _extremes(grams | at.astype(np.uint64), span - gram + 1)
    _, high = _extremes(grams | position - at.astype(np.uint64), span - gram + 1)
    low, high = (low & position).astype(np.int64), (position - (high & position)).astype(np.int64)
    first, last = np.minimum(low, high), np.maximum(low, high) + gram
    size = np.diff(offsets)
    text_end = np.repeat(offsets[1:], size)[:n]
    inside = np.arange(n) + span <= text_end
    border = np.ones(n + 1, bool)
    border[1:-1] = (first[1:] != first[:-1]) | (last[1:] != last[:-1]) | (text_end[1:] != text_end[:-1]) | (inside[1:] != inside[:-1])
    edges = np.flatnonzero(border)
    start, stop = edges[:-1], edges[1:]
    start, stop = start[inside[start]], stop[inside[start]]
    return Segments(start, stop, span_hashes(sums, first[start], last[start]), span_hashes(sums, start, stop + span - 1))


def _row_keys(documents: DataFrame) -> DataFrame:
    """Rows with a key of their own: equal rows share it, which is harmless, as all they hold is
    repeated alike."""
    return documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))


def _repeated_cores(documents: DataFrame, span: int, gram: int) -> DataFrame:
    """(core, n, same): the cores of more than one segment; ``same`` if these are all the same text."""

    def cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, raw, offsets in text_slices(batch):
                found = find_segments(prefix_sums(raw), offsets, span, gram)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.core.view(np.int64)), pa.array(found.content.view(np.int64))], ["core", "content"]
                )

    return (
        documents.select("text").mapInArrow(cores, "core long, content long")
        .groupBy("core")
        .agg(F.count("*").alias("n"), F.min("content").alias("least"), F.max("content").alias("most"))
        .where("n > 1")
        .select("core", "n", (F.col("least") == F.col("most")).alias("same"))
    )


_FOUND = "row_key long, start long, stop long, content long, range int, shared binary, sizes binary, rests binary, counts binary"
_FOUND += ", piece long, row_keys binary, starts binary, lengths binary, hashes binary"


def _segments_of_cores(
    keyed: DataFrame, cores: np.ndarray, same: np.ndarray, large: np.ndarray, ranges: int, span: int, gram: int
) -> DataFrame:
    """Three kinds of rows: stretches of span starts per text, settled if ``content`` is null, sorted
    runs of the segments that are still to be compared, and pieces: the segments of large cores in
    one slice of texts, with the hash of every span."""
    shared = keyed.sparkSession.sparkContext.broadcast((cores, same, large))
    names = [f.split()[0] for f in _FOUND.split(", ")]

    def rows(n: int, **columns: pa.Array) -> pa.RecordBatch:
        kinds = {f.split()[0]: {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[f.split()[1]] for f in _FOUND.split(", ")}
        return pa.RecordBatch.from_arrays([columns.get(c, pa.nulls(n, kinds[c])) for c in names], names)

    def runs(held: Counter) -> Iterator[pa.RecordBatch]:
        strings = sorted(held)
        # The first bytes of a string are its core's hash, which spreads evenly.
        of_range = [int.from_bytes(s[:4]) * ranges >> 32 for s in strings]
        edges = np.flatnonzero(np.diff([-1, *of_range, ranges]))
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            counts = np.array([held[s] for s in strings[a:b]], "<i4").tobytes()
            coded = (pa.array([x], pa.binary()) for x in (*front_code(strings[a:b]), counts))
            yield rows(1, range=pa.array([of_range[a]], pa.int32()), **dict(zip(names[5:9], coded, strict=True)))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cores, same, large = shared.value
        held: Counter = Counter()
        piece = TaskContext.get().partitionId() << 32
        for batch in batches:
            for texts, raw, offsets in text_slices(batch):
                sums = prefix_sums(raw)
                found = find_segments(sums, offsets, span, gram)
                place = np.minimum(np.searchsorted(cores, found.core), max(0, len(cores) - 1))
                known = cores[place] == found.core if len(cores) else np.zeros(len(found.core), bool)
                counted = known.copy()
                counted[known] = large[place[known]]
                if counted.any():
                    start, stop = found.start[counted], found.stop[counted]
                    text_of = np.searchsorted(offsets, start, "right") - 1
                    at = ragged_positions(start, stop - start)
                    fields = {
                        "row_keys": texts.column("row_key").to_numpy()[text_of],
                        "starts": start - offsets[text_of],
                        "lengths": stop - start,
                        "hashes": span_hashes(sums, at, at + span),
                    }
                    yield rows(1, piece=pa.array([piece]), **{k: pa.array([v.tobytes()], pa.binary()) for k, v in fields.items()})
                    piece += 1
                    known &= ~counted
                start, stop, core, content = (x[known] for x in found)
                settled = same[place[known]]
                text_of = np.searchsorted(offsets, start, "right") - 1
                yield rows(
                    len(start),
                    row_key=texts.column("row_key").take(pa.array(text_of)),
                    start=pa.array(start - offsets[text_of]),
                    stop=pa.array(stop - offsets[text_of]),
                    content=pa.array(content.view(np.int64), mask=settled),
                )
                data = raw.tobytes()
                for i in np.flatnonzero(~settled).tolist():
                    held[int(core[i]).to_bytes(8) + data[start[i] : stop[i] + span - 1]] += 1
                if len(held) > RUN_SEGMENTS:
                    yield from runs(held)
                    held.clear()
        yield from runs(held)

    return keyed.mapInArrow(find, _FOUND)


def _compare_ranges(runs: DataFrame, ranges: int, span: int) -> DataFrame:
    """(content, first, last): for each segment with repeated spans, where they begin, counted from
    the segment's start. Equal spans have equal cores and so meet in one range."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_range: dict[int, list] = {}
        for batch in batches:
            for row in batch.to_pylist():
                of_range.setdefault(row["range"], []).append(decode_run(row["shared"], row["sizes"], row["rests"], row["counts"]))
        for _, waiting in sorted(of_range.items()):
            merged = list(merge_runs(waiting))
            raw = np.frombuffer(b"".join(s[8:] for s, _ in merged), np.uint8)
            sizes = np.array([len(s) - 8 for s, _ in merged])
            ends = np.cumsum(sizes)
            sums = prefix_sums(raw)
            spans = sizes - span + 1
            segment = np.repeat(np.arange(len(merged)), spans)
            offset = np.arange(len(segment)) - np.repeat(np.cumsum(spans) - spans, spans)
            at = (ends - sizes)[segment] + offset
            _, which, times = np.unique(span_hashes(sums, at, at + span), return_inverse=True, return_counts=True)
            repeated = (times[which] > 1) | (np.array([n for _, n in merged])[segment] > 1)
            begins = repeated & ~(np.append(False, repeated[:-1]) & (offset > 0))
            ends_here = repeated & ~(np.append(repeated[1:], False) & np.append(offset[1:] > 0, False))
            content = span_hashes(sums, ends - sizes, ends)
            yield pa.RecordBatch.from_arrays(
                [pa.array(content[segment[begins]].view(np.int64)), pa.array(offset[begins]), pa.array(offset[ends_here] + 1)],
                ["content", "first", "last"],
            )

    return runs.repartition(ranges, "range").mapInArrow(compare, "content long, first long, last long")


def _count_spans(pieces: DataFrame) -> DataFrame:
    """(row_key, start, stop): where the repeated spans in the segments of large cores begin.

    A span is listed once per piece, however many of the piece's texts hold it, so the rows of the
    most common span are as few as the pieces.
    """

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, hashes in zip(batch.column("piece"), batch.column("hashes"), strict=True):
                values, times = np.unique(np.frombuffer(hashes.as_buffer(), np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(values), piece.as_py())), pa.array(values), pa.array(times)], ["piece", "hash", "n"]
                )

    def places(texts: pa.Table, repeats: pa.Table) -> pa.Table:
        row_keys, starts, lengths, hashes = (
            np.frombuffer(texts.column(c)[0].as_buffer(), np.int64) for c in ("row_keys", "starts", "lengths", "hashes")
        )
        repeated = np.isin(hashes, repeats.column("hash").to_numpy())
        segment = np.repeat(np.arange(len(lengths)), lengths)
        at = ragged_positions(starts, lengths)
        # A stretch runs on through segments that follow each other in a text.
        apart = (row_keys[1:] != row_keys[:-1]) | (starts[1:] != starts[:-1] + lengths[:-1])
        border = np.zeros(len(at), bool)
        border[(np.cumsum(lengths) - lengths)[np.append(True, apart)]] = True
        begins = repeated & (border | ~np.append(False, repeated[:-1]))
        ends_here = repeated & (np.append(border[1:], True) | ~np.append(repeated[1:], False))
        return pa.table({"row_key": row_keys[segment[begins]], "start": at[begins], "stop": at[ends_here] + 1})

    spans = pieces.select("piece", "hashes").mapInArrow(distinct, "piece long, hash long, n long")
    repeated = spans.groupBy("hash").agg(F.sum("n").alias("n")).where("n > 1").select("hash")
    repeats = spans.join(repeated, "hash").select("piece", "hash")
    return pieces.groupBy("piece").cogroup(repeats.groupBy("piece")).applyInArrow(places, "row_key long, start long, stop long")


def repeated_stretches(documents: DataFrame, span: int = SPAN_BYTES, gram: int = GRAM_BYTES) -> DataFrame:
    """(row_key, stretches): for every text with repeated spans the byte stretches [start, stop)
    that they cover; stretches can overlap."""
    keyed = _row_keys(documents)
    repeated = written(_repeated_cores(documents, span, gram), "repeated-cores")
    is_large = ~F.col("same") & (F.col("n") > SEGMENTS_PER_RANGE // 2)
    total, merged, large = repeated.agg(
        F.count("*"), F.sum(F.when(~F.col("same") & ~is_large, F.col("n"))), F.count_if(is_large)
    ).first()
    passes = max(1, -(-total // CORES_PER_PASS))
    ranges = max(1, -(-(merged or 0) // passes // SEGMENTS_PER_RANGE))
    results = []
    for i in range(passes):
        part = repeated.where(F.pmod(F.xxhash64("core"), F.lit(passes)) == i).select("core", "same", is_large.alias("large")).toArrow()
        cores = part["core"].to_numpy().view(np.uint64)
        order = np.argsort(cores)
        found = written(
            _segments_of_cores(
                keyed, cores[order], part["same"].to_numpy()[order], part["large"].to_numpy()[order], ranges, span, gram
            ),
            "repeated-segments",
        )
        inner = _compare_ranges(found.where("range is not null").select("range", "shared", "sizes", "rests", "counts"), ranges, span)
        places = found.where("row_key is not null")
        results.append(places.where("content is null").select("row_key", "start", "stop"))
        results.append(
            places.join(written(inner, "compared-segments"), "content")
            .select("row_key", (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last")).alias("stop"))
        )
        if large:
            results.append(_count_spans(found.where("piece is not null").select("piece", "row_keys", "starts", "lengths", "hashes")))
    stretches = results[0]
    for more in results[1:]:
        stretches = stretches.unionByName(more)
    # Equal rows list the same stretches once.
    return stretches.groupBy("row_key").agg(
        F.collect_set(F.struct("start", (F.col("stop") + span - 1).alias("stop"))).alias("stretches")
    )


def without_repeats(documents: DataFrame, span: int = SPAN_BYTES, gram: int = GRAM_BYTES) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and kept (its remaining bytes).

    Every byte inside a span of ``span`` bytes that also begins anywhere else, in the same text or in
    another, is removed, in all places. Spans are judged on the input, may overlap and never cross
    texts. A null text counts as empty. Repeated rows are documents of their own, so texts of a
    span or more that they hold are removed.
    """
    found = written(repeated_stretches(documents, span, gram), "repeated-stretches")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, offsets in text_slices(batch):
                lists = rows.column("stretches")
                sizes = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
                flat = lists.flatten()
                base = np.repeat(offsets[:-1], sizes)
                change = np.bincount(base + flat.field("start").to_numpy(), minlength=len(raw) + 1)
                change -= np.bincount(base + flat.field("stop").to_numpy(), minlength=len(raw) + 1)
                removed = np.cumsum(change)[:-1] > 0
                begins = removed & ~np.append(False, removed[:-1])[: len(raw)]
                inner = offsets[:-1][np.diff(offsets) > 0]
                begins[inner] = removed[inner]
                total, spans = (np.append(0, np.cumsum(x))[offsets] for x in (removed, begins))
                kept = [raw[a:b][~removed[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        pa.array(np.diff(offsets)),
                        pa.array(np.diff(total)),
                        pa.array(np.diff(spans)),
                        pa.array(kept, pa.binary()),
                    ],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    texts = _row_keys(documents).join(found, "row_key", "left")
    return texts.select(F.col("doc_id").cast("long"), "text", "stretches").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
