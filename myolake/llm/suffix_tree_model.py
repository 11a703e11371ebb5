"""Score texts with a probabilistic suffix tree over words.

The tree holds contexts of different lengths, each with the distribution of the words that follow it. A
context has its place only if that distribution differs enough from the one of its next shorter suffix.
Each word of a text is then scored by the longest context in the tree that ends right before it.

Both the tree and the vocabulary grow with the corpus, so no task holds them whole. Runs of words are
64-bit hashes, which tasks count in sorted arrays and exchange by hash range. Only runs whose parts are
frequent are counted at all, as told by bitmaps of a fixed size, where a false hit costs a little work
and changes nothing. For scoring, documents are dealt into blocks; a block asks once for every word and
context it has, and the answers come back to it.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from myolake.llm.byte_kernels import LOWER, NOT_SPACE, find_words, gram_hashes, mix, prefix_sums, span_hashes, text_slices
from myolake.llm.tables import written

LONGEST_CONTEXT = 2
# A run of words that occurs less often has no entry of its own.
LEAST_COUNT = 32
# What a context must tell about the words after it, in nats over all its occurrences.
LEAST_GAIN = 20.0
# Taken off each count and given to the words that a context has no entry for.
DISCOUNT = 0.5
# Added to each word's count, so that unknown words have a share.
ADDED = 0.1

FILTER_BITS = 26
RANGE_BYTES = 32 << 20
BLOCK_BYTES = 32 << 20
# Counted keys that a task holds before it adds them up or sends them.
HELD_KEYS = 3_000_000

END = mix(np.array([0xE0F], np.uint64))[0]
# Turns the key of a run of words into the key of the context it forms.
CONTEXT = 0x5DEECE66D1234567


def packed(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second ones and so on, which compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpacked(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def packed_keys(keys: np.ndarray) -> bytes:
    """Ascending keys as differences."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data, "u8"), dtype=np.uint64)


class Tokens:
    """The words of a slice of texts as hashes, with an end after each text."""

    def __init__(self, raw: np.ndarray, offsets: np.ndarray):
        raw = LOWER[raw]
        starts, ends, first = find_words(raw, offsets, NOT_SPACE)
        self.words = np.insert(span_hashes(prefix_sums(raw), starts, ends), first[1:], END)
        self.sizes = np.diff(first) + 1
        self.text_of = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.place = np.arange(len(self.words)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        self._runs = {1: self.words}

    def runs(self, length: int) -> np.ndarray:
        """The key of the ``length`` tokens up to each token; only valid from the place of that length."""
        if length not in self._runs:
            self._runs[length] = np.append(np.zeros(length - 1, np.uint64), gram_hashes(self.words, length))[: len(self.words)]
        return self._runs[length]

    def before(self, length: int) -> np.ndarray:
        """The key of the ``length`` tokens before each token."""
        return np.append(np.uint64(0), self.runs(length)[:-1])


def _in_filter(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys >> np.uint64(64 - FILTER_BITS)
    return bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1) > 0


def _filter(keys: DataFrame) -> np.ndarray:
    """A bitmap of fixed size (8 MB) with the bits of all keys set."""
    at = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - FILTER_BITS}) & 63 as int))")
    words = keys.groupBy(F.shiftright(at, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return bits


def _summed(parts: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Distinct keys in order, the sums of their counts, and whatever else belongs to each key."""
    keys, counts, *others = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(keys)
    keys = keys[order]
    at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))[: len(keys)]
    return [keys[at], np.add.reduceat(counts[order], at) if len(at) else counts, *(x[order][at] for x in others)]


def _held_sums(parts: Iterator[list[np.ndarray]], all_at_once: bool = False) -> Iterator[list[np.ndarray]]:
    """Sums over the parts, in as few pieces as memory allows or in a single one."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size > HELD_KEYS:
            held = [_summed(held)]
            size = len(held[0][0])
            if size > HELD_KEYS // 2 and not all_at_once:
                yield held.pop()
                size = 0
            elif all_at_once:
                size = 0
    if held:
        yield _summed(held)


def _count(
    texts: DataFrame, keys_of: Callable[[Tokens], list[np.ndarray]], range_bits: int, least: int, others: tuple[str, ...] = ()
) -> DataFrame:
    """(key, n, others): the keys that ``keys_of`` gives at least ``least`` times."""
    names = ["key", "n", *others]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[list[np.ndarray]]:
            for batch in batches:
                for _, raw, offsets in text_slices(batch):
                    keys, *more = keys_of(Tokens(raw, offsets))
                    yield _summed([[keys, np.ones(len(keys), np.int64), *more]])

        for keys, *more in _held_sums(parts()):
            edges = np.searchsorted(keys >> np.uint64(64 - range_bits), np.arange((1 << range_bits) + 1, dtype=np.uint64))
            for r in np.flatnonzero(np.diff(edges)).tolist():
                part = slice(edges[r], edges[r + 1])
                row = [packed_keys(keys[part]), *(packed(x[part]) for x in more)]
                yield pa.RecordBatch.from_arrays([pa.array([r], pa.int32()), pa.array([row], pa.list_(pa.binary()))], ["range", "parts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[list[np.ndarray]]:
            for batch in batches:
                for keys, counts, *more in batch.column("parts").to_pylist():
                    yield [unpacked_keys(keys), unpacked(counts, "i8"), *(unpacked(x, "u8") for x in more)]

        for found in _held_sums(parts(), all_at_once=True):
            enough = found[1] >= least
            yield pa.RecordBatch.from_arrays([pa.array(x[enough].view(np.int64)) for x in found], names)

    runs = texts.select("text").mapInArrow(count, "range int, parts array<binary>")
    return runs.repartition(1 << range_bits, "range").mapInArrow(merge, ", ".join(f"{name} long" for name in names))


def _candidates(tokens: Tokens, length: int, bits: np.ndarray) -> np.ndarray:
    """Where runs of this length end whose two parts of one token less are both frequent."""
    frequent = _in_filter(bits, tokens.runs(length - 1)) & (tokens.place >= length - 2)
    return np.flatnonzero(frequent & np.append(False, frequent[:-1]) & (tokens.place >= length - 1))


def _run_counts(texts: DataFrame, words: DataFrame, longest: int, range_bits: int, least: int) -> dict[int, DataFrame]:
    """For each length from 2 the frequent runs: (key, n, context, suffix), the runs without their last
    and without their first word."""
    send = texts.sparkSession.sparkContext.broadcast
    filters = {1: send(_filter(words.where(F.col("n") >= least)))}
    for length in range(2, longest + 1):

        def keys_of(tokens: Tokens, length=length) -> list[np.ndarray]:
            # Half of the bits still tell far more than the filter holds, and are less to exchange.
            keys = tokens.runs(length)[_candidates(tokens, length, filters[length - 1].value)]
            return [keys >> np.uint64(32) << np.uint64(32)]

        filters[length] = send(_filter(_count(texts, keys_of, range_bits, least)))

    def runs_of(tokens: Tokens) -> list[np.ndarray]:
        found = []
        for length in range(2, longest + 1):
            at = _candidates(tokens, length, filters[length - 1].value)
            at = at[_in_filter(filters[length].value, tokens.runs(length)[at])]
            shorter = tokens.runs(length - 1)
            found.append([tokens.runs(length)[at], shorter[at - 1], shorter[at], np.full(len(at), length, np.uint64)])
        return [np.concatenate(x) for x in zip(*found, strict=True)]

    runs = written(_count(texts, runs_of, range_bits, least, ("context", "suffix", "length")), "word-runs")
    return {length: runs.where(F.col("length") == length) for length in range(2, longest + 1)}


def _grow(runs: DataFrame, shorter: DataFrame, least_gain: float) -> tuple[DataFrame, DataFrame]:
    """The next level of the tree from runs of words and the level above: (key, n, p) of one word less.

    Gives (key, n, p, kept) of the runs, where p is the last word's probability after the others, and
    the contexts that stay in the tree: (key, value), the logarithm of what is left for other words.
    """
    known = runs.join(shorter.select(F.col("key").alias("suffix"), F.col("p").alias("lower")), "suffix").join(
        shorter.select(F.col("key").alias("context"), F.col("n").alias("total")), "context"
    )
    n, total = F.col("n"), F.col("total")
    sums = known.groupBy("context").agg(
        F.first("total").alias("total"),
        F.sum("n").alias("listed"),
        (F.sum(n - DISCOUNT) / F.first("total")).alias("mass"),
        F.sum("lower").alias("lower_mass"),
        F.sum(n * F.log(n / total / F.col("lower"))).alias("gain"),
    )
    # All words without an entry count as one, so the measured difference is never too large.
    others = total - F.col("listed")
    gain = F.col("gain") + F.when(others > 0, others * F.log(others / total / F.greatest(1 - F.col("lower_mass"), F.lit(1e-12)))).otherwise(0)
    contexts = written(sums.where(gain >= least_gain).select("context", (1 - F.col("mass")).alias("left")), "contexts")
    level = known.join(contexts, "context", "left").select(
        "key",
        "n",
        F.when(F.col("left").isNull(), F.col("lower")).otherwise((n - DISCOUNT) / total + F.col("left") * F.col("lower")).alias("p"),
        F.col("left").isNotNull().alias("kept"),
    )
    states = contexts.select(F.col("context").bitwiseXOR(F.lit(CONTEXT)).alias("key"), F.log10("left").alias("value"))
    return written(level, "tree-level"), states


class Entries:
    """Keys with their values, found through a table of where the keys with the same first bits lie."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        bits = min(24, len(keys).bit_length() + 1)
        self.shift = np.uint64(64 - bits)
        self.first = np.searchsorted(self.keys >> self.shift, np.arange((1 << bits) + 1, dtype=np.uint64)).astype(np.int32)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each key's value, 0 for unknown ones, and whether it is known."""
        part = (keys >> self.shift).astype(np.int64)
        place, stop = self.first[part], self.first[part + 1]
        values, found = np.zeros(len(keys)), np.zeros(len(keys), bool)
        left = np.flatnonzero(place < stop)
        while len(left):
            hit = self.keys[place[left]] == keys[left]
            values[left[hit]], found[left[hit]] = self.values[place[left[hit]]], True
            left = left[~hit]
            place[left] += 1
            left = left[place[left] < stop[left]]
        return values, found


def _questions(texts: pa.Table, bits: np.ndarray, longest: int, range_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all words and contexts in a block of documents in order, and where each range begins."""

    def keys() -> Iterator[list[np.ndarray]]:
        for batch in texts.to_batches():
            for _, raw, offsets in text_slices(batch):
                tokens = Tokens(raw, offsets)
                wanted = [tokens.runs(length)[tokens.place >= length - 1] for length in range(2, longest + 1)]
                wanted += [tokens.before(length)[tokens.place >= length] ^ np.uint64(CONTEXT) for length in range(1, longest)]
                wanted = np.concatenate(wanted) if wanted else tokens.words[:0]
                found = np.unique(np.append(tokens.words, wanted[_in_filter(bits, wanted)]))
                yield [found, np.zeros(len(found), np.int8)]

    (wanted, _), = _held_sums(keys(), all_at_once=True)
    return wanted, np.searchsorted(wanted >> np.uint64(64 - range_bits), np.arange((1 << range_bits) + 1, dtype=np.uint64))


def _answers(model: DataFrame, blocks: DataFrame, sent: Broadcast, longest: int, range_bits: int) -> DataFrame:
    """(block, range, places, values): what the model holds of a block's questions in each range, and
    which of them these are, so that their keys need not be sent back."""

    def ask(table: pa.Table) -> pa.Table:
        wanted, edges = _questions(table, sent.value, longest, range_bits)
        ranges = np.flatnonzero(np.diff(edges))
        return pa.table({
            "block": pa.array([table.column("block")[0].as_py()] * len(ranges), pa.int64()),
            "range": pa.array(ranges),
            "keys": pa.array([packed_keys(wanted[edges[r] : edges[r + 1]]) for r in ranges], pa.binary()),
        })

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A range's entries come first, then the questions of all blocks."""
        entries, now = [], None
        for batch in batches:
            part_of = batch.column("range").to_numpy()
            asked = batch.column("block").is_valid().to_numpy(zero_copy_only=False)
            edges = np.flatnonzero(np.append(True, (part_of[1:] != part_of[:-1]) | (asked[1:] != asked[:-1])))
            for a, b in zip(edges, [*edges[1:], len(batch)], strict=True):
                if part_of[a] != now:
                    entries, known, now = [], None, part_of[a]
                if not asked[a]:
                    entries.append([batch.column(c)[a:b].to_numpy() for c in ("key", "value")])
                    continue
                if known is None:
                    keys, values = (np.concatenate(x) for x in zip(*entries, strict=True)) if entries else (np.zeros(0, np.int64), np.zeros(0))
                    known = Entries(keys.view(np.uint64), values)
                for i in range(a, b):
                    keys = unpacked_keys(batch.column("keys")[i].as_buffer())
                    values, found = known.find(keys)
                    row = [packed_keys(np.flatnonzero(found).astype(np.uint64)), packed(values[found])]
                    yield pa.RecordBatch.from_arrays(
                        [*(batch.column(c)[i : i + 1] for c in ("block", "range")), *(pa.array([x], pa.binary()) for x in row)],
                        ["block", "range", "places", "values"],
                    )

    asked = blocks.groupBy("block").applyInArrow(ask, "block long, range long, keys binary")
    part = F.shiftrightunsigned("key", 64 - range_bits).alias("range")
    both = model.select(part, "key", "value").unionByName(asked, allowMissingColumns=True)
    both = both.repartition(1 << range_bits, "range").sortWithinPartitions("range", F.col("block").isNotNull())
    return both.mapInArrow(answer, "block long, range long, places binary, values binary")


def score_texts(
    documents: DataFrame,
    learn_from: Column,
    longest_context: int = LONGEST_CONTEXT,
    least_count: int = LEAST_COUNT,
    least_gain: float = LEAST_GAIN,
) -> DataFrame:
    """One row per document: doc_id, learned_from, n_tokens, n_known, train_tokens, base_score, score.

    Tokens are runs of non-white-space, letters A-Z in lower case, and one end per text. ``score`` is the
    tree's log10 probability of the text, ``base_score`` that of single words with ``ADDED`` on
    each count. ``learn_from`` says which documents are learned from; null means they are not.

    A null or empty text is its end alone. Repeated rows are documents of their own, in learning too.
    Texts of any length are learned from and scored as a whole. An empty table gives no rows, and without
    anything to learn from all scores are 0. Columns other than those that ``learn_from`` names,
    doc_id and text are not read.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text", F.coalesce(learn_from, F.lit(False)).alias("learned_from"))
    learned = documents.where("learned_from")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    range_bits = max(1, (size // RANGE_BYTES).bit_length())
    longest = longest_context + 1

    words = written(_count(learned, lambda tokens: [tokens.words], range_bits, 1), "word-counts")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    whole = total + ADDED * (distinct + 1)
    level = words.where(F.col("n") >= least_count).select("key", "n", ((F.col("n") + ADDED) / whole).alias("p"))
    tree = None
    for _, runs in _run_counts(learned, words, longest, range_bits, least_count).items():
        level, states = _grow(runs, level, least_gain)
        more = level.where("kept").select("key", F.log10("p").alias("value")).union(states)
        # Single precision leaves bytes empty, which then take no room in the exchange.
        more = more.select("key", F.col("value").cast("float").cast("double").alias("value"))
        tree = more if tree is None else tree.union(more)

    model = words.select("key", F.col("n").cast("double").alias("value"))
    model, bits = (model.union(tree), _filter(tree)) if tree else (model, np.zeros(1 << FILTER_BITS - 6, np.uint64))
    sent = documents.sparkSession.sparkContext.broadcast(bits)

    def entries(texts: pa.Table, answers: pa.Table) -> Entries:
        asked, edges = _questions(texts, sent.value, longest, range_bits)
        rows = zip(*(answers.column(c).to_pylist() for c in ("range", "places", "values")), strict=True)
        parts = [(asked[edges[r] + unpacked_keys(places).astype(np.int64)], unpacked(values, "f8")) for r, places, values in rows]
        return Entries(*(np.concatenate(x) for x in zip(*parts, strict=True))) if parts else Entries(np.zeros(0, np.uint64), np.zeros(0))

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        known = entries(texts, answers)
        out = []
        for batch in texts.to_batches():
            for rows, raw, offsets in text_slices(batch):
                tokens = Tokens(raw, offsets)
                count, seen = known.find(tokens.words)
                base = np.log10((count + ADDED) / whole)
                best = base.copy()
                for length in range(1, longest):
                    left, in_tree = known.find(tokens.before(length) ^ np.uint64(CONTEXT))
                    entry, listed = known.find(tokens.runs(length + 1))
                    best = np.where(in_tree & (tokens.place >= length), np.where(listed, entry, best + left), best)
                sums = [np.bincount(tokens.text_of, x, len(rows)) for x in (seen, base, best)]
                columns = [pa.array(tokens.sizes), pa.array(sums[0].astype(np.int64)), pa.array(np.full(len(rows), total)), pa.array(sums[1]), pa.array(sums[2])]
                out.append(pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("learned_from"), *columns], names))
        return pa.Table.from_batches(out, kinds)

    names = ["doc_id", "learned_from", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    types = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    kinds = pa.schema(list(zip(names, types, strict=True)))
    count = 1 + size // BLOCK_BYTES
    partitions = max(2 * count, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Dealt once: the plan uses the same exchange for the questions and for the scores.
    blocks = documents.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(count))).repartition(partitions, "block")
    answers = _answers(model, blocks, sent, longest, range_bits)
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id long, learned_from boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
