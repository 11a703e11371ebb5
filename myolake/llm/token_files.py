"""Token-id files: encoded documents packed into 64-bit words.

A file row is one block of consecutive documents. Its ids are packed word-aligned: the top four
bits of each little-endian word select how many ids of how many bits fill the other sixty, so small
ids take little room. Packing restarts every ``RUN`` ids, and ``run_words`` holds where each run's
words begin, so all runs of a block are packed, and any of them is decoded, without reading the
others. An id of 2^60 or more does not fit a word; its word holds an index into ``escapes``.
"""

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from myolake.llm.byte_kernels import prefix_sums, ragged_positions, span_hashes, text_slices

# (ids per word, bits per id) by selector, from the fullest word to the emptiest.
LAYOUTS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60))
ESCAPE = 15
RUN = 256

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0

FILE_COLUMNS = "shard int, block long, doc_ids binary, doc_sizes binary, n_ids long, words binary, run_words binary, escapes binary"


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, first word of each run, escapes) for unsigned 64-bit ids."""
    ids = ids.astype(np.uint64)
    runs = -(-len(ids) // RUN)
    ends = np.minimum(np.arange(1, runs + 1) * RUN, len(ids))
    escaped = ids >> np.uint64(60) != 0
    # For every position, the fullest layout that the ids from there on fit. A position that fits a
    # layout also fits all emptier ones, so each layout is tried only where the one before it fits.
    selector = np.full(len(ids), len(LAYOUTS) - 1, np.int8)
    left = np.repeat(ends, np.diff(np.append(np.arange(runs) * RUN, len(ids)))) - np.arange(len(ids))
    at, largest, taken = np.arange(len(ids)), ids, 1
    for s in range(len(LAYOUTS) - 2, -1, -1):
        count, bits = LAYOUTS[s]
        room = left[at] >= count
        at, largest = at[room], largest[room]
        for j in range(taken, count):
            largest = np.maximum(largest, ids[at + j])
        taken = count
        fits = largest < np.uint64(1 << bits)
        at, largest = at[fits], largest[fits]
        selector[at] = s
    counts = np.array([c for c, _ in LAYOUTS])[selector]
    # All runs step from word to word at the same time.
    at, chosen, of_run = np.arange(runs) * RUN, [], []
    active = np.arange(runs)
    while len(active):
        chosen.append(at[active])
        of_run.append(active)
        at[active] += counts[at[active]]
        active = active[at[active] < ends[active]]
    starts = np.sort(np.concatenate(chosen)) if chosen else np.zeros(0, np.int64)
    run_words = np.searchsorted(starts, np.arange(runs) * RUN)

    picked = selector[starts]
    words = picked.astype(np.uint64) << np.uint64(60)
    for s in np.unique(picked):
        count, bits = LAYOUTS[s]
        here = np.flatnonzero(picked == s)
        for j in range(count):
            words[here] |= (ids[starts[here] + j] & np.uint64((1 << 60) - 1)) << np.uint64(j * bits)
    out = np.flatnonzero(escaped[starts])
    words[out] = (np.uint64(ESCAPE) << np.uint64(60)) | np.arange(len(out), dtype=np.uint64)
    return words, run_words, ids[escaped]


def unpack(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The ids of any whole number of runs."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = np.array([c for c, _ in LAYOUTS] + [0, 1])[selector]
    ends = np.cumsum(counts)
    ids = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    for s in np.unique(selector):
        here = np.flatnonzero(selector == s)
        first = ends[here] - counts[here]
        if s == ESCAPE:
            ids[first] = escapes[(words[here] & np.uint64((1 << 60) - 1)).astype(np.int64)]
            continue
        count, bits = LAYOUTS[s]
        for j in range(count):
            ids[first + j] = (words[here] >> np.uint64(j * bits)) & np.uint64((1 << bits) - 1)
    return ids


def word_cuts(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions where the tokenizer's own splitting always begins a new piece: at each text, at
    white space after other characters, and at an ASCII mark or digit after an ASCII letter."""
    letter = ((raw | 32) >= 97) & ((raw | 32) <= 122)
    space = (raw == 32) | (raw == 10)
    cut = np.zeros(len(raw) + 1, bool)
    cut[1:-1] = (space[1:] & ~space[:-1] & (raw[:-1] < 128) & (raw[:-1] > 32)) | (letter[:-1] & ~letter[1:] & (raw[1:] < 128))
    cut[offsets] = True
    return np.flatnonzero(cut)


def added_token_places(tokenizer, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """(start, end) of every added token, such as an end-of-text mark, that is written out in a text.
    The tokenizer gives it its own id and splits the text around it before anything else."""
    contents = sorted((t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
    places, at, data = [], 0, raw.tobytes()
    pattern = re.compile(b"|".join(map(re.escape, contents)))
    while contents and (match := pattern.search(data, at)):
        text_end = int(offsets[np.searchsorted(offsets, match.start(), "right")])
        if match.end() > text_end:  # runs on into the next text
            match = pattern.search(data, match.start(), text_end)
        if match:
            places.append(match.span())
        at = match.end() if match else text_end
    return np.array(places, np.int64).reshape(-1, 2)


def _cut_around(cuts: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The cuts with each place as a piece of its own."""
    if not len(places):
        return cuts
    before = np.searchsorted(places[:, 0], cuts, "right") - 1
    inside = (before >= 0) & (cuts < places[before, 1])
    return np.union1d(cuts[~inside], places)


def _byte_letters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: printable Latin-1
    characters for themselves, and the characters from U+0100 on for the rest in order."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return {b: chr(b if b in printable else next(rest)) for b in range(256)}


BYTE_LETTERS = _byte_letters()


def _encode_pieces(tokenizer, pieces: list[str]) -> list[list[int]]:
    """Ids of each piece. A Latin word, perhaps after one space, is never split further before its
    bytes are merged, so it goes straight to the tokenizer's model."""
    is_word = [p[p[:1] == " " :].isalpha() and max(p) < "\u0250" for p in pieces]
    mixed = [p for p, word in zip(pieces, is_word, strict=True) if not word]
    others = iter(tokenizer.encode_batch_fast(mixed, add_special_tokens=False))
    model = tokenizer.model
    return [
        [t.id for t in model.tokenize(p.encode().decode("latin-1").translate(BYTE_LETTERS))] if word else next(others).ids
        for p, word in zip(pieces, is_word, strict=True)
    ]


class PieceIds:
    """Ids of pieces encoded so far, by the hash of the piece. Holds a million pieces at most, then
    starts afresh with the current ones."""

    limit = 1_000_000

    def __init__(self, memory: dict):
        self.memory = memory  # hashes (ascending), first, size, ids

    def look_up(self, tokenizer, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(first, size) of every distinct piece in the returned ids."""
        ends = np.frombuffer(pieces.buffers()[1], np.int64)[: len(pieces) + 1]
        raw = np.frombuffer(pieces.buffers()[2] or b"", np.uint8)
        hashes = span_hashes(prefix_sums(raw), ends[:-1], ends[1:])
        empty = {"hashes": np.zeros(0, np.uint64), "first": np.zeros(0, np.int64), "size": np.zeros(0, np.int32), "ids": np.zeros(0, np.uint32)}
        known = self.memory or empty
        if len(known["hashes"]) > self.limit:
            known = empty
        place = np.searchsorted(known["hashes"], hashes)
        new = np.flatnonzero(np.append(known["hashes"], np.uint64(0))[place] != hashes)
        encoded = _encode_pieces(tokenizer, pieces.take(pa.array(new)).cast(pa.large_string()).to_pylist())
        sizes = np.fromiter(map(len, encoded), np.int32, len(encoded))
        flat = np.fromiter((i for ids in encoded for i in ids), np.uint32, int(sizes.sum()))
        order = np.argsort(hashes[new])
        place = np.searchsorted(known["hashes"], hashes[new][order])
        first = len(known["ids"]) + np.cumsum(sizes) - sizes
        self.memory.update(
            hashes=np.insert(known["hashes"], place, hashes[new][order]),
            first=np.insert(known["first"], place, first[order]),
            size=np.insert(known["size"], place, sizes[order]),
            ids=np.concatenate([known["ids"], flat]),
        )
        place = np.searchsorted(self.memory["hashes"], hashes)
        return self.memory["first"][place], self.memory["size"][place], self.memory["ids"]


def encode_texts(tokenizer, known: PieceIds, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(ids, ids per text) of whole texts. Each distinct piece between cuts is encoded once."""
    cuts = _cut_around(word_cuts(raw, offsets), added_token_places(tokenizer, raw, offsets))
    buffers = [None, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(raw))]
    pieces = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, buffers).dictionary_encode()
    first, size, ids = known.look_up(tokenizer, pieces.dictionary)
    index = pieces.indices.to_numpy()
    total = np.append(0, np.cumsum(size[index]))
    return ids[ragged_positions(first[index], size[index])], np.diff(total[np.searchsorted(cuts, offsets)])


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_dir: str | None = None,
    end_id: int = END_ID,
    order: tuple[str, ...] = ("doc_id",),
) -> None:
    """Encode every text, end it with ``end_id`` and write the ids in ascending order of the
    ``order`` columns.

    A null or empty text is its end id alone. Nulls come first in the order. In doc_id order, rows
    that repeat a doc_id are written one after the other. ``tokenizer_dir`` must be readable on every executor; without
    it the environment variable TOKENIZER_DIR counts.
    """

    # Every Python worker keeps its copy of a broadcast value from task to task, and with it the ids
    # of the pieces it has met.
    memory = documents.sparkSession.sparkContext.broadcast({})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from pyspark import TaskContext
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
        shard, block = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows, raw, offsets in text_slices(batch, max_bytes=4 << 20):
                ids, sizes = encode_texts(tokenizer, PieceIds(memory.value), raw, offsets)
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                words, run_words, escapes = pack(ids)
                fields = (
                    pc.fill_null(rows.column("doc_id"), np.iinfo(np.int64).min).to_numpy(),
                    (sizes + 1).astype("<i8"),
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([shard], pa.int32()),
                        pa.array([block]),
                        *(pa.array([f.tobytes()]) for f in fields),
                        pa.array([len(ids)]),
                        pa.array([words.astype("<u8").tobytes()]),
                        pa.array([run_words.astype("<i8").tobytes()]),
                        pa.array([escapes.astype("<u8").tobytes()]),
                    ],
                    ["shard", "block", "doc_ids", "doc_sizes", "n_ids", "words", "run_words", "escapes"],
                )
                block += 1

    ordered = documents.withColumn("doc_id", F.col("doc_id").cast("long")).orderBy(*order).select("doc_id", "text")
    ordered.mapInArrow(encode, FILE_COLUMNS).write.option("compression", "uncompressed").parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of the files: doc_id, start (ids of all documents before it), n_tokens
    and ids_crc32 (of its ids as little-endian unsigned 32-bit integers)."""
    blocks = spark.read.schema(FILE_COLUMNS).parquet(folder)
    # One narrow row per block gives each block's place in the whole id sequence.
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("shard_start"))
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("shard", "block", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("block_start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from zlib import crc32

        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                doc_ids, sizes, words, escapes = (
                    np.frombuffer(row[name].as_buffer(), kind)
                    for name, kind in (("doc_ids", "<i8"), ("doc_sizes", "<i8"), ("words", "<u8"), ("escapes", "<u8"))
                )
                ids = unpack(words, escapes).astype("<u4")
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(sizes), row["shard"].as_py(), np.int32)),
                        pa.array(np.full(len(sizes), row["block"].as_py(), np.int64)),
                        pa.array(doc_ids, mask=doc_ids == np.iinfo(np.int64).min),
                        pa.array(ends - sizes),
                        pa.array(sizes),
                        pa.array([crc32(ids[a - n : a]) for a, n in zip(ends, sizes, strict=True)], pa.int64()),
                    ],
                    ["shard", "block", "doc_id", "offset", "n_tokens", "ids_crc32"],
                )

    documents = blocks.select("shard", "block", "doc_ids", "doc_sizes", "words", "escapes").mapInArrow(
        decode, "shard int, block long, doc_id long, offset long, n_tokens long, ids_crc32 long"
    )
    return (
        documents.join(starts, ["shard", "block"])
        .join(F.broadcast(shards), "shard")
        .select("doc_id", (F.col("shard_start") + F.col("block_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
    )
