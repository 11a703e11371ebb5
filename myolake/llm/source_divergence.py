"""Compare the vocabulary of every source of a language with the other sources' and the language's.

Terms in few documents are mostly noise and make up most of a vocabulary. A first pass counts exactly
in how many documents of its language each term occurs. The terms that are frequent enough are dealt
into shards, each with a minimal perfect hash function that numbers its terms without gaps. All tasks
get the functions together with the terms themselves, against which every find is verified. In the second
pass a known term is then a slot in its group's dense array of counts, and adding to it takes no table.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from myolake.llm.byte_kernels import LOWER, byte_class, find_words, mix, prefix_sums, span_hashes, text_slices
from myolake.llm.tables import written

# Letters, and all characters beyond ASCII.
TERM_BYTE = byte_class(bytes([*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]))
ONE = 1_000_000_000

SHARD_TERMS = 4096
# Terms sent to all tasks at once, in bytes. A larger vocabulary takes further passes.
PASS_BYTES = 128 << 20
# Dense counts that a task holds, in bytes, before it sends what it has counted.
SLOT_BYTES = 192 << 20
# Rows of partial counts that a task holds before it adds them up.
HELD_ROWS = 2_000_000


def _terms(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(text, code) of every term in order, and the distinct terms that the codes stand for."""
    starts, ends, first = find_words(raw, offsets, TERM_BYTE)
    places = np.append(0, np.cumsum(ends - starts))
    terms = pa.Array.from_buffers(
        pa.large_string(), len(starts), [None, pa.py_buffer(places), pa.py_buffer(LOWER[raw[TERM_BYTE[raw]]])]
    ).dictionary_encode()
    return np.repeat(np.arange(len(offsets) - 1), np.diff(first)), terms.indices.to_numpy().astype(np.int64), terms.dictionary


def _numbered(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    coded = column.cast(pa.large_string()).dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary


def _document_counts(documents: DataFrame) -> DataFrame:
    """(lang, term, n): in how many documents of each language a term occurs, added up per task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def added() -> pa.Table:
            table = pa.Table.from_batches(held).group_by(["lang", "term"]).aggregate([("n", "sum")])
            return table.rename_columns(["lang", "term", "n"])

        held, rows_held = [], 0
        for batch in batches:
            for rows, raw, offsets in text_slices(batch):
                text_of, code, terms = _terms(raw, offsets)
                lang_of, langs = _numbered(rows.column("lang"))
                once = np.unique(text_of * len(terms) + code)
                text_of, code = np.divmod(once, max(1, len(terms)))
                pairs, n = np.unique(lang_of[text_of] * len(terms) + code, return_counts=True)
                lang, code = np.divmod(pairs, max(1, len(terms)))
                held.append(pa.RecordBatch.from_arrays([langs.take(pa.array(lang)), terms.take(pa.array(code)), pa.array(n)], ["lang", "term", "n"]))
                rows_held += len(n)
                if rows_held > HELD_ROWS:
                    table = added()
                    held = table.to_batches()
                    if len(table) > HELD_ROWS // 2:
                        yield from held
                        held = []
                    rows_held = sum(map(len, held))
        if held:
            yield from added().to_batches()

    return documents.select("lang", "text").mapInArrow(count, "lang string, term string, n long").groupBy("lang", "term").agg(F.sum("n").alias("n"))


def _hashes(terms: pa.Array, salt: int) -> np.ndarray:
    """64-bit hashes of a large_string array's terms. Another salt gives unrelated hashes."""
    offsets = np.frombuffer(terms.buffers()[1], np.int64)[terms.offset : terms.offset + len(terms) + 1]
    data = terms.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[: offsets[-1]] if data is not None and len(terms) else np.zeros(0, np.uint8)
    return span_hashes(prefix_sums(raw ^ np.uint8(salt)), offsets[:-1], offsets[1:])


def _shard_of(hashes: np.ndarray, shards: np.ndarray) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * shards.astype(np.uint64) >> np.uint64(32)).astype(np.int64)


def _level_bits(hashes: np.ndarray, level: int, sizes: np.ndarray) -> np.ndarray:
    """The bit that each hash has on a level of its shard's function."""
    return (mix(hashes + np.uint64(level + 1)) % sizes.astype(np.uint64)).astype(np.int64)


def perfect_hash(hashes: np.ndarray) -> tuple[list[np.ndarray], np.ndarray] | None:
    """A minimal perfect hash function of distinct hashes, and the hashes' places in its order.

    On each level the hashes fall on bits. A hash alone on its bit stays there and sets it, the others
    go on to the next level; a hash's number is the count of set bits before its own. None if
    two hashes are equal.
    """
    if len(np.unique(hashes)) < len(hashes):
        return None
    left, levels, order = np.arange(len(hashes)), [], []
    while len(left):
        size = 64 * -(-len(left) // 48)
        bit = _level_bits(hashes[left], len(levels), np.full(len(left), size))
        alone = np.bincount(bit, minlength=size)[bit] == 1
        words = np.zeros(size // 64, np.uint64)
        np.bitwise_or.at(words, bit[alone] >> 6, np.uint64(1) << (bit[alone] & 63).astype(np.uint64))
        levels.append(words)
        order.append(left[alone][np.argsort(bit[alone])])
        left = left[~alone]
    return levels, np.concatenate(order) if order else left


def _shards(vocabulary: DataFrame) -> tuple[DataFrame, int]:
    """(lang, shard, shards, sizes, words, terms) of every shard, and the salt of their hashes."""
    per_lang = vocabulary.groupBy("lang").agg(F.ceil(F.count("*") / SHARD_TERMS).alias("shards"))
    sized = vocabulary.join(per_lang, "lang").select("lang", "term", "shards")
    for salt in range(256):

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hashes = _hashes(batch.column("term").cast(pa.large_string()), salt)
                shard = _shard_of(hashes, batch.column("shards").to_numpy())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shard)], [*batch.schema.names, "shard"])

        def build(table: pa.Table) -> pa.Table:
            terms = table.column("term").cast(pa.large_string()).combine_chunks()
            made = perfect_hash(_hashes(terms, salt))
            levels, order = made or ([], np.zeros(0, np.int64))
            return pa.table({
                "lang": table.column("lang")[:1],
                "shard": table.column("shard")[:1],
                "shards": table.column("shards")[:1],
                "sizes": pa.array([[len(x) for x in levels]], pa.list_(pa.int64())),
                "words": pa.array([b"".join(x.tobytes() for x in levels)], pa.binary()),
                "terms": pa.array([terms.take(pa.array(order)).to_pylist()], pa.list_(pa.string())),
            })

        dealt = sized.mapInArrow(deal, "lang string, term string, shards long, shard long")
        shards = written(
            dealt.groupBy("lang", "shard").applyInArrow(
                build, "lang string, shard long, shards long, sizes array<long>, words binary, terms array<string>"
            ),
            "vocabulary-shards",
        )
        # A shard without terms had two of one hash.
        if shards.where("size(terms) = 0").isEmpty():
            return shards, salt
    raise RuntimeError("no salt tells all terms of the vocabulary apart")


class Vocabulary:
    """The perfect hash functions of many shards side by side, and their terms in the same order."""

    def __init__(self, shards: pa.Table, salt: int):
        shards = shards.combine_chunks().sort_by([("lang", "ascending"), ("shard", "ascending")])
        self.salt = salt
        self.terms = pc.list_flatten(shards.column("terms")).combine_chunks().cast(pa.large_string())
        sizes = shards.column("sizes").to_pylist()
        self.levels = np.zeros((len(shards), max(map(len, sizes), default=0)), np.int64)  # 64-bit words
        for i, x in enumerate(sizes):
            self.levels[i, : len(x)] = x
        ends = np.cumsum(self.levels.ravel())
        self.first_word = (ends - self.levels.ravel()).reshape(self.levels.shape)
        self.words = np.frombuffer(b"".join(shards.column("words").to_pylist()), np.uint64)
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64))
        self.names = [(lang, shard) for lang, shard in zip(*(shards.column(c).to_pylist() for c in ("lang", "shard")), strict=True)]
        self.first_slot = np.append(0, np.cumsum(pc.list_value_length(shards.column("terms")).to_numpy()))
        self.place: dict[str, np.ndarray] = {}
        for i, ((lang, shard), n) in enumerate(zip(self.names, shards.column("shards").to_pylist(), strict=True)):
            self.place.setdefault(lang, np.full(n, -1))[shard] = i

    def slots_of(self, lang: str) -> tuple[int, int]:
        """The range of slots that the language's terms have here."""
        here = self.place.get(lang, np.zeros(0, np.int64))
        here = here[here >= 0]
        return (int(self.first_slot[here[0]]), int(self.first_slot[here[-1] + 1])) if len(here) else (0, 0)

    def find(self, lang: str, terms: pa.Array) -> np.ndarray:
        """The slots of a language's terms; -1 for those that are not here."""
        slots = np.full(len(terms), -1)
        if lang not in self.place or not len(terms):
            return slots
        hashes = _hashes(terms, self.salt)
        shard = self.place[lang][_shard_of(hashes, np.full(len(terms), len(self.place[lang])))]
        left = np.flatnonzero(shard >= 0)
        for level in range(self.levels.shape[1]):
            left = left[self.levels[shard[left], level] > 0]
            bit = _level_bits(hashes[left], level, 64 * self.levels[shard[left], level])
            word = self.first_word[shard[left], level] + (bit >> 6)
            mask = np.uint64(1) << (bit & 63).astype(np.uint64)
            hit = self.words[word] & mask != 0
            slots[left[hit]] = self.before[word[hit]] + np.bitwise_count(self.words[word[hit]] & (mask[hit] - np.uint64(1)))
            left = left[~hit]
        found = np.flatnonzero(slots >= 0)
        same = pc.equal(self.terms.take(pa.array(slots[found])), terms.take(pa.array(found))).to_numpy(zero_copy_only=False)
        slots[found[~same]] = -1
        return slots


def _group_counts(documents: DataFrame, shards: pa.Table, salt: int) -> DataFrame:
    """(lang, shard, source, slots, counts, total): what each task counted for a group in a shard."""
    sent = documents.sparkSession.sparkContext.broadcast(shards)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = Vocabulary(sent.value, salt), {}

        def counted() -> Iterator[pa.RecordBatch]:
            out = []
            for (lang, source), dense in counts.items():
                slots = np.flatnonzero(dense)
                slots_at = slots + known.slots_of(lang)[0]
                edges = np.searchsorted(slots_at, known.first_slot)
                for i in np.flatnonzero(np.diff(edges)).tolist():
                    part = slice(edges[i], edges[i + 1])
                    n = dense[slots[part]]
                    own = (slots_at[part] - known.first_slot[i]).astype(np.uint16)
                    out.append((lang, known.names[i][1], source, own.tobytes(), n.tobytes(), int(n.sum())))
            names = ["lang", "shard", "source", "slots", "counts", "total"]
            kinds = [pa.string(), pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.int64()]
            for at in range(0, len(out), 10_000):
                columns = zip(*out[at : at + 10_000], strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        for batch in batches:
            for rows, raw, offsets in text_slices(batch):
                text_of, code, terms = _terms(raw, offsets)
                lang_of, langs = _numbered(rows.column("lang"))
                source_of, sources = _numbered(rows.column("source"))
                group_of = lang_of * len(sources) + source_of
                pairs, times = np.unique(group_of[text_of] * len(terms) + code, return_counts=True)
                group, code = np.divmod(pairs, max(1, len(terms)))
                slots = {}
                for g in np.unique(group).tolist():
                    part = slice(*np.searchsorted(group, [g, g + 1]))
                    lang, source = langs[g // len(sources)].as_py(), sources[g % len(sources)].as_py()
                    low, high = known.slots_of(lang)
                    if low == high:
                        continue
                    if lang not in slots:
                        slots[lang] = known.find(lang, terms)
                    if (lang, source) not in counts:
                        if counts and sum(x.nbytes for x in counts.values()) + 4 * (high - low) > SLOT_BYTES:
                            yield from counted()
                            counts.clear()
                        counts[lang, source] = np.zeros(high - low, np.int32)
                    at = slots[lang][code[part]]
                    counts[lang, source][at[at >= 0] - low] += times[part][at >= 0].astype(np.int32)
        yield from counted()

    return documents.mapInArrow(count, "lang string, shard long, source string, slots binary, counts binary, total long")


def shares(counts: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(ONE * (count + 1) / (total + terms)), without a product that exceeds 64 bits."""
    whole = total + terms
    share, rest = np.divmod(counts + 1, whole)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, whole)
        share = share * 1000 + more
    return share + 1


def _compare_shards(parts: DataFrame, top: int) -> DataFrame:
    """(lang, source, part, item, value): each shard's share of the distance between two sources, and
    each source's ``top`` terms of the shard that it uses more than its language does."""

    def compared(head: dict, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        sources, n = [g["source"] for g in head["groups"]], head["terms_in_lang"]
        totals = np.array([g["total"] for g in head["groups"]])
        group = shares(counts, totals[:, None], n) if n else np.zeros((len(sources), 0), np.int64)
        names = pa.array(sources)
        for i, source in enumerate(sources):
            apart = np.zeros(len(sources), np.int64)
            for j in range(0, len(sources), 64):
                other = group[j : j + 64]
                apart[j : j + 64] = ((group[i] - other) ** 2 // other).sum(1)
            others = np.flatnonzero(np.arange(len(sources)) != i)
            yield rows(head["lang"], source, "pair", names.take(pa.array(others)), apart[others])
        if not n:
            return
        terms = pa.array(head["terms"], pa.string())
        by_name = np.argsort(pc.sort_indices(terms).to_numpy())
        usual = shares(counts.sum(0), totals.sum(), n)
        for i, source in enumerate(sources):
            more = np.flatnonzero((counts[i] > 0) & (group[i] > usual))
            value = (group[i, more] - usual[more]) ** 2 // usual[more]
            best = np.lexsort((by_name[more], -value))[:top]
            yield rows(head["lang"], source, "term", terms.take(pa.array(more[best])), value[best])

    def rows(lang: str, source: str, part: str, items: pa.Array, values: np.ndarray) -> pa.RecordBatch:
        same = [pa.array([x] * len(items), pa.string()) for x in (lang, source, part)]
        return pa.RecordBatch.from_arrays([*same, items, pa.array(values)], ["lang", "source", "part", "item", "value"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = None
        for batch in batches:
            for i in range(len(batch)):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                if row["groups"].is_valid:
                    if head:
                        yield from compared(head, counts)
                    head = {c: row[c].as_py() for c in ("lang", "terms", "terms_in_lang", "groups")}
                    number = {g["source"]: k for k, g in enumerate(head["groups"])}
                    counts = np.zeros((len(number), len(head["terms"])), np.int64)
                else:
                    slots = np.frombuffer(row["slots"].as_buffer(), np.uint16)
                    counts[number[row["source"].as_py()], slots] += np.frombuffer(row["counts"].as_buffer(), np.int32)
        if head:
            yield from compared(head, counts)

    ordered = parts.repartition("lang", "shard").sortWithinPartitions("lang", "shard", F.col("groups").isNull())
    return ordered.mapInArrow(compare, "lang string, source string, part string, item string, value long")


def audit_sources(documents: DataFrame, least_documents: int = 3, top: int = 200) -> DataFrame:
    """Where the sources of each language differ in their words: lang, source, part, item, value, rank.

    Terms are runs of letters, A-Z in lower case. A language keeps those in at least
    ``least_documents`` of its documents. With p and q as a term's shares in billionths, each with one
    occurrence added, the distance is the whole part of (p - q)^2 / q. Rows of the part ``pair`` sum it up
    over all terms for every other source of the language. Rows of the part ``term`` name the ``top``
    terms that a source uses more than its language as a whole. Greater values come first, then items in
    UTF-8 order.

    Null texts, languages and sources count as empty ones. A source without terms is listed and compared
    like any other. Repeated rows are documents of their own; texts of any length count as a whole;
    other columns are not read. An empty table gives no rows.
    """
    documents = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    vocabulary = written(_document_counts(documents).where(F.col("n") >= least_documents), "frequent-terms")
    shards, salt = _shards(vocabulary)
    size = shards.agg(F.sum(F.length(F.array_join("terms", "")) + 12 * F.size("terms"))).first()[0] or 0
    passes = -(-size // PASS_BYTES)
    counts = shards.select("lang", "shard", F.lit("").alias("source"), "words", "words", F.lit(0).cast("long")).toDF(
        "lang", "shard", "source", "slots", "counts", "total"
    ).limit(0)
    for i in range(passes):
        known = shards.where(F.pmod(F.xxhash64("lang", "shard"), F.lit(passes)) == i).toArrow()
        counts = counts.union(written(_group_counts(documents, known, salt), "group-counts"))

    totals = counts.groupBy("lang", "source").agg(F.sum("total").alias("total"))
    groups = documents.groupBy("lang", "source").agg(F.lit(0).cast("long").alias("total")).unionByName(totals)
    of_lang = groups.groupBy("lang", "source").agg(F.sum("total").alias("total")).groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("source", "total"))).alias("groups")
    )
    sizes = shards.groupBy("lang").agg(F.sum(F.size("terms")).alias("terms_in_lang"))
    heads = of_lang.join(sizes, "lang", "left").join(shards.select("lang", "shard", "terms"), "lang", "left").select(
        "lang",
        F.coalesce("shard", F.lit(0)).alias("shard"),
        "groups",
        F.coalesce("terms_in_lang", F.lit(0)).alias("terms_in_lang"),
        F.coalesce("terms", F.array().cast("array<string>")).alias("terms"),
    )
    found = written(_compare_shards(heads.unionByName(counts, allowMissingColumns=True), top), "shard-distances")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = found.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    ranked = pairs.withColumn("rank", F.row_number().over(order))
    terms = found.where("part = 'term'").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.unionByName(terms)
