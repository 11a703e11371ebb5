"""Link documents whose sets of five-word shingles are alike, and name the groups they form.

Two sets with a Jaccard similarity of at least 3/4 differ in at most a quarter of either set. So of
each set's shingles in hash order, a prefix of a quarter plus k holds at least k that both share.
Shingles that only one text has in its prefix cannot be among them, and a text with too few others
has no partner; that settles nearly all texts. For the rest the prefixes are indexed: rare shingles
one by one, and frequent ones as the combination of all that a text has, so that no common passage alone
brings texts together. Candidates are verified on their whole sets.

Texts already in one group are not compared with each other, which keeps large groups of copies
cheap: each text is first compared with the candidates it shares most with. Texts of different groups that
have the same shingles in common with others form a class, of which one text is compared.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from myolake.llm.byte_kernels import (
    LOWER,
    NOT_SPACE,
    find_words,
    gram_hashes,
    mix,
    prefix_sums,
    ragged_positions,
    span_hashes,
    text_slices,
)
from myolake.llm.components import connected_components
from myolake.llm.tables import narrow, settled, written

SHINGLE_WORDS = 5
# Prefixes are long enough for partners to share one shingle in this many of a text's.
SHARED_PART = 5
# Shared shingles sent to all tasks at once (48 MB); more of them take further passes.
SHINGLES_PER_PASS = 4_000_000
SHINGLES_PER_RANGE = 1_000_000
# A task sends its sorted shingles when it holds this many.
RUN_SHINGLES = 4_000_000
LEADER_ROUNDS = 3


def shingle_sets(raw: np.ndarray, offsets: np.ndarray, k: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes in ascending order, text after text, and where each
    text's begin. A text of fewer than ``k`` words has its whole word sequence as one shingle."""
    raw = LOWER[raw]
    starts, ends, first = find_words(raw, offsets, NOT_SPACE)
    words = span_hashes(prefix_sums(raw), starts, ends)
    n_words = np.diff(first)
    grams = gram_hashes(words, k)
    usual = np.maximum(n_words - k + 1, 0)
    hashes = [grams[ragged_positions(first[:-1], usual)]]
    text_of = [np.repeat(np.arange(len(n_words)), usual)]
    for length in range(1, k):
        short = np.flatnonzero(n_words == length)
        hashes.append(gram_hashes(words, length)[first[short]])
        text_of.append(short)
    hashes, text_of = np.concatenate(hashes), np.concatenate(text_of)
    order = np.lexsort((hashes, text_of))
    hashes, text_of = hashes[order], text_of[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (text_of[1:] != text_of[:-1]))[: len(hashes)]
    return hashes[new], np.searchsorted(text_of[new], np.arange(len(n_words) + 1))


def _certain_shared(n: np.ndarray) -> np.ndarray:
    """k of a text: how many shared shingles its prefix is made long enough for."""
    return 1 + n // SHARED_PART


def _after_prefix(n: np.ndarray) -> np.ndarray:
    """How many of a text's shingles come after its prefix."""
    return np.maximum(n - n // 4 - _certain_shared(n), 0)


def _least_shared(n: np.ndarray) -> np.ndarray:
    """How many shingles a text's prefix shares with any partner's; that can have 3/4 of its size."""
    return 1 + -(-3 * n // 4) // SHARED_PART


def _prefixes(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the prefix shingles of all texts, and their number per text."""
    n = np.diff(first)
    size = np.where(n > 0, n - _after_prefix(n), 0)
    return ragged_positions(first[:-1], size), size


def _describe(documents: DataFrame) -> DataFrame:
    """(row_key, doc_id, n_shingles, set_id) per row; equal sets have equal ids."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, offsets in text_slices(batch):
                hashes, first = shingle_sets(raw, offsets)
                n = np.diff(first)
                total = np.append(np.uint64(0), np.cumsum(mix(hashes)))[first]
                set_id = mix(np.diff(total) + n.astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("row_key"), rows.column("doc_id"), pa.array(n), pa.array(set_id.view(np.int64), mask=n == 0)],
                    ["row_key", "doc_id", "n_shingles", "set_id"],
                )

    return documents.select("row_key", "doc_id", "text").mapInArrow(
        describe, "row_key long, doc_id long, n_shingles long, set_id long"
    )


def _shared_shingles(texts: DataFrame, ranges: int) -> DataFrame:
    """(shingle, n): shingles in the prefixes of n > 1 texts. Tasks send sorted runs with counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def runs(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            shingles, counts = np.unique(np.concatenate(held), return_counts=True)
            of_range = ((shingles >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
            edges = np.searchsorted(of_range, np.arange(ranges + 1))
            for r in np.flatnonzero(np.diff(edges)).tolist():
                part = slice(edges[r], edges[r + 1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r], pa.int32()), pa.array([shingles[part].tobytes()]), pa.array([counts[part].astype(np.int32).tobytes()])],
                    ["range", "shingles", "counts"],
                )

        held, size = [], 0
        for batch in batches:
            for _, raw, offsets in text_slices(batch):
                hashes, first = shingle_sets(raw, offsets)
                held.append(hashes[_prefixes(hashes, first)[0]])
                size += len(held[-1])
                if size > RUN_SHINGLES:
                    yield from runs(held)
                    held, size = [], 0
        if held:
            yield from runs(held)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_range: dict[int, list] = {}
        for batch in batches:
            for row in batch.to_pylist():
                part = (np.frombuffer(row["shingles"], np.uint64), np.frombuffer(row["counts"], np.int32))
                of_range.setdefault(row["range"], []).append(part)
        for parts in of_range.values():
            shingles, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
            order = np.argsort(shingles, kind="stable")
            shingles, counts = shingles[order], counts[order]
            at = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1]))
            total = np.add.reduceat(counts, at)
            yield pa.RecordBatch.from_arrays(
                [pa.array(shingles[at][total > 1].view(np.int64)), pa.array(total[total > 1].astype(np.int32))], ["shingle", "n"]
            )

    return (
        texts.select("text").mapInArrow(count, "range int, shingles binary, counts binary")
        .repartition(ranges, "range").mapInArrow(merge, "shingle long, n int")
    )


def _shared_in_prefix(texts: DataFrame, shared: DataFrame) -> DataFrame:
    """(row_key, n_shingles, shared array<struct<n, shingle>>) of texts that can have a partner."""
    passes = max(1, -(-shared.count() // SHINGLES_PER_PASS))
    found = None
    for i in range(passes):
        part = shared.where(F.pmod(F.xxhash64("shingle"), F.lit(passes)) == i).toArrow()
        known = part["shingle"].to_numpy().view(np.uint64)
        order = np.argsort(known)
        sent = texts.sparkSession.sparkContext.broadcast((known[order], part["n"].to_numpy()[order]))

        def pick(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            known, counts = sent.value
            for batch in batches:
                for rows, raw, offsets in text_slices(batch):
                    hashes, first = shingle_sets(raw, offsets)
                    at, size = _prefixes(hashes, first)
                    prefix, text_of = hashes[at], np.repeat(np.arange(len(size)), size)
                    place = np.minimum(np.searchsorted(known, prefix), max(0, len(known) - 1))
                    hit = known[place] == prefix if len(known) else np.zeros(len(prefix), bool)
                    hits = np.bincount(text_of[hit], minlength=len(size))
                    n = np.diff(first)
                    enough = (hits >= _least_shared(n)) & (n > 0) if passes == 1 else hits > 0
                    hit &= enough[text_of]
                    ends = np.append(0, np.cumsum(np.where(enough, hits, 0)[enough]))
                    items = pa.StructArray.from_arrays([pa.array(counts[place[hit]]), pa.array(prefix[hit].view(np.int64))], ["n", "shingle"])
                    chosen = pa.array(np.flatnonzero(enough))
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("row_key").take(chosen), pa.array(n[enough]), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), items)],
                        ["row_key", "n_shingles", "shared"],
                    )

        part = texts.select("row_key", "text").mapInArrow(
            pick, "row_key long, n_shingles long, shared array<struct<n: int, shingle: long>>"
        )
        found = part if found is None else found.union(part)
    if passes > 1:
        found = found.groupBy("row_key", "n_shingles").agg(F.flatten(F.collect_list("shared")).alias("shared"))
        found = found.where(F.size("shared") > F.floor(F.ceil(F.col("n_shingles") * 0.75) / SHARED_PART))
    return found


def _index_keys(candidates: DataFrame) -> DataFrame:
    """(row_key, usual, key) for the index: shingles, rarest first, just enough that partners share one.

    ``usual`` tells how many texts hold a text's shingles, on average over its size: of many near copies, the
    ones that were changed least have the highest."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_key, n = (batch.column(c).to_numpy() for c in ("row_key", "n_shingles"))
            sizes = batch.column("shared").value_lengths().to_numpy().astype(np.int64)
            count, shingle = (batch.column("shared").flatten().field(c).to_numpy() for c in ("n", "shingle"))
            text_of = np.repeat(np.arange(len(n)), sizes)
            order = np.lexsort((shingle, count, text_of))
            place = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            kept = place <= (sizes - _least_shared(n))[text_of]
            usual = np.bincount(text_of, count, len(n)) / n
            yield pa.RecordBatch.from_arrays(
                [pa.array(row_key[text_of[kept]]), pa.array(usual[text_of[kept]]), pa.array(shingle[order[kept]])], ["row_key", "usual", "key"]
            )

    return candidates.mapInArrow(keys, "row_key long, usual double, key long")


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The (a, b) pairs whose whole sets have a Jaccard similarity of at least 3/4."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column("left_set"), batch.column("right_set")
            links = np.zeros(len(batch), bool)
            for i in range(len(batch)):
                x, y = np.frombuffer(left[i].as_buffer(), np.uint64), np.frombuffer(right[i].as_buffer(), np.uint64)
                if 4 * min(len(x), len(y)) < 3 * max(len(x), len(y)):
                    continue
                place = np.minimum(np.searchsorted(x, y), len(x) - 1)
                common = int((x[place] == y).sum())
                links[i] = 100 * common >= 75 * (len(x) + len(y) - common)
            yield batch.select(["a", "b"]).filter(pa.array(links))

    return (
        pairs.join(sets.toDF("a", "left_set"), "a").join(sets.toDF("b", "right_set"), "b")
        .select("a", "b", "left_set", "right_set").mapInArrow(verify, "a long, b long")
    )


def _whole_sets(texts: DataFrame) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, offsets in text_slices(batch):
                hashes, first = shingle_sets(raw, offsets)
                parts = [hashes[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([rows.column("row_key"), pa.array(parts, pa.binary())], ["row_key", "shingles"])

    return texts.select("row_key", "text").mapInArrow(sets, "row_key long, shingles binary").dropDuplicates(["row_key"])


def _with_groups(rows: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Add each text's group so far: its own key if it has no link yet."""
    if groups is None:
        return rows.withColumn("group", F.col("row_key"))
    return rows.join(groups.toDF("row_key", "component"), "row_key", "left").select(
        *rows.columns, F.coalesce("component", "row_key").alias("group")
    )


def _keys_of_several_groups(keys: DataFrame) -> DataFrame:
    """The rows whose key occurs in more than one group. Of keys that occur in the same texts, such as
    all those of one common passage, a single one stays."""
    texts = F.struct(F.count("*"), F.bit_xor(F.xxhash64("row_key")), F.min("row_key"), F.max("row_key"))
    several = (
        keys.groupBy("key").agg(F.min("group").alias("least"), F.max("group").alias("most"), texts.alias("texts"))
        .where("least <> most").groupBy("texts").agg(F.min("key").alias("key"))
    )
    return keys.join(several.select("key"), "key")


def linked_texts(texts: DataFrame, ranges: int) -> DataFrame:
    """(node, component) over the row keys of texts that have a partner among the others."""
    shared = written(_shared_shingles(texts, ranges), "shared-shingles")
    candidates = written(_shared_in_prefix(texts, shared).dropDuplicates(["row_key"]), "join-candidates")
    sets = written(_whole_sets(narrow(texts, candidates.select("row_key"), "row_key")), "shingle-sets")

    links, groups = None, None
    single = written(_index_keys(candidates), "index-keys")
    for turn in range(LEADER_ROUNDS):
        # One comparison per text: with the leader, a text of another group under a key, that it shares most
        # keys with. The most usual text leads: copies that were changed in different places are often linked
        # to the original alone. Only a random half can lead in a round, so that a text that one leader missed
        # meets another.
        keys = _with_groups(single, groups)
        in_turn = F.pmod(F.xxhash64(F.lit(turn), "row_key"), F.lit(2)) == 0
        leaders = keys.groupBy("key").agg(F.max(F.struct(in_turn, "usual", "group", "row_key")).alias("leader"))
        met = keys.join(leaders, "key").where("leader.group <> group").groupBy("row_key", "leader.row_key").count()
        met = met.toDF("b", "a", "n").groupBy("b").agg(F.max_by("a", F.struct("n", "a")).alias("a"))
        found = written(_verified(met.select("a", "b"), sets), "text-links")
        links = found if links is None else links.union(found)
        groups = settled(partial(connected_components, links), "text-groups")

    # Partners share a single key too, so only texts that do with another group can have more links.
    still_open = _keys_of_several_groups(_with_groups(single, groups)).select("row_key").distinct()
    unsettled = written(_with_groups(candidates.join(still_open, "row_key"), groups), "unsettled-texts")
    return connected_components(links.union(settled(partial(_links_between_groups, unsettled, sets), "text-links")))


def _of_several_groups(marks: DataFrame) -> DataFrame:
    """The rows whose shingle occurs in texts of more than one group."""
    spread = marks.groupBy("shingle").agg(F.min("group").alias("least"), F.max("group").alias("most"))
    return marks.join(spread.where("least <> most").select("shingle"), "shingle")


def _links_between_groups(texts: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b) links that join all groups with texts alike.

    What texts of different groups have in common are shingles that several groups have. Texts with the same
    ones form a class, however many they are, such as all those with one common passage. The sizes alone
    then tell who is linked: if a text is linked to any of a class, it is to the class's smallest one. So
    only the smallest texts of the classes are compared with each other. For each class that gives the
    largest size up to which its texts belong to the component of its smallest one. Classes that lie
    within one and the same group need no comparison.
    """
    in_prefix = _of_several_groups(texts.select("row_key", "n_shingles", "group", F.explode("shared.shingle").alias("shingle")))
    enough = F.floor(F.ceil(F.col("n_shingles") * 0.75) / SHARED_PART)
    possible = in_prefix.groupBy("row_key", "n_shingles", "group").count().where(F.col("count") > enough).drop("count")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                shingles = np.frombuffer(batch.column("shingles")[i].as_buffer(), np.int64)
                same = [pa.array(np.full(len(shingles), batch.column(c)[i].as_py())) for c in ("row_key", "n_shingles", "group")]
                yield pa.RecordBatch.from_arrays([*same, pa.array(shingles)], ["row_key", "n_shingles", "group", "shingle"])

    rows = written(possible.join(sets, "row_key").mapInArrow(spread, "row_key long, n_shingles long, group long, shingle long"), "open-shingles")
    common = written(_of_several_groups(rows), "common-shingles")
    # More than the common shingles cannot be shared, and partners share 3/4 of either text.
    marked = common.groupBy("row_key", "n_shingles", "group").agg(
        F.count("*").alias("n_common"), F.struct(F.count("*"), *(F.bit_xor(F.xxhash64(F.lit(i), "shingle")) for i in (1, 2))).alias("class")
    ).where("4 * n_common >= 3 * n_shingles")
    marked = written(marked, "text-classes")
    classes = marked.groupBy("class").agg(
        F.min(F.struct("n_shingles", "row_key")).alias("first"),
        F.first("n_common").alias("n_common"),
        F.min("group").alias("from_group"),
        F.max("group").alias("to_group"),
    )
    classes = written(classes.select("class", "n_common", "from_group", "to_group", "first.n_shingles", "first.row_key"), "classes")

    # Rarest shingles first, two sets with enough in common have one in common early on in both: the larger
    # text among those not needed for 3/4 of its size, the smaller one for 6/7.
    marks = written(common.select("row_key", "shingle").join(classes.drop("class"), "row_key"), "class-shingles")
    order = Window.partitionBy("row_key").orderBy("spread", "shingle")
    placed = marks.join(marks.groupBy("shingle").agg(F.count("*").alias("spread")), "shingle").withColumn("place", F.row_number().over(order))
    early = written(placed.where("place <= n_common - (3 * n_shingles + 3) div 4 + 1"), "class-prefixes")
    smaller = early.where("place <= n_common - (6 * n_shingles + 6) div 7 + 1").selectExpr(
        "shingle", "row_key AS a", "n_shingles AS a_n", "from_group AS a_from", "to_group AS a_to", "n_common - place AS a_after"
    )
    # From the first shingle in common on, no more can be shared than either text has left.
    enough_left = "7 * (1 + least(a_after, n_common - place)) >= 3 * (a_n + n_shingles)"
    near_size = "(a_n < n_shingles or a_n = n_shingles and a < row_key) and 4 * a_n >= 3 * n_shingles"
    apart = "least(a_from, from_group) < greatest(a_to, to_group)"
    pairs = written(smaller.join(early, "shingle").where(f"{near_size} and {apart} and {enough_left}").select("a", F.col("row_key").alias("b")).distinct(), "class-pairs")
    shared = marks.groupBy("row_key", "n_shingles").agg(F.collect_list("shingle").alias("shingles"))
    met = pairs.join(shared.toDF("a", "a_n", "a_shingles"), "a").join(shared.toDF("b", "b_n", "b_shingles"), "b").select(
        "a", "b", "a_n", "b_n", (7 * F.size(F.array_intersect("a_shingles", "b_shingles"))).alias("room")
    )
    met = written(met.where("3 * (a_n + b_n) <= room"), "class-links")

    rooms = met.selectExpr("a AS first", "room - 3 * b_n AS room").union(met.selectExpr("b", "room - 3 * a_n"))
    rooms = rooms.union(classes.selectExpr("row_key", "7 * n_common - 3 * n_shingles")).groupBy("first").agg(F.max("room").alias("room"))
    of_class = classes.select("class", F.col("row_key").alias("first")).join(rooms, "first")
    within = marked.join(of_class, "class").where("3 * n_shingles <= room and row_key <> first").select(F.col("first").alias("a"), F.col("row_key").alias("b"))
    return within.union(met.select("a", "b"))


def similar_documents(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest doc_id that links lead
    to, itself included.

    Words are runs of non-white-space, letters A-Z in lower case. Texts of fewer than five words
    compare as a whole. A null text or one without words has no shingles and no links. Repeated
    rows are equal texts and linked. A null doc_id never names a group with others in it.
    """
    keyed = documents.select(F.col("doc_id").cast("long"), "text").withColumn("row_key", F.xxhash64("doc_id", "text"))
    described = written(_describe(keyed), "document-sets")
    classes = written(
        described.where("set_id is not null").groupBy("set_id").agg(F.min("row_key").alias("row_key"), F.min("doc_id").alias("least")),
        "distinct-sets",
    )
    copies = described.where("set_id is not null").join(classes.select("row_key"), "row_key", "left_anti").select("row_key").distinct()
    texts = narrow(keyed, copies, "row_key", "left_anti")
    total = described.agg(F.sum("n_shingles")).first()[0] or 0
    groups = settled(partial(linked_texts, texts, max(1, -(-total // 3 // SHINGLES_PER_RANGE))), "text-groups")
    named = classes.join(groups.toDF("row_key", "component"), "row_key", "left").withColumn("component", F.coalesce("component", "row_key"))
    names = named.groupBy("component").agg(F.min("least").alias("component_id"))
    of_set = named.join(names, "component").select("set_id", "component_id")
    return described.join(of_set, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(documents: DataFrame, key: str) -> DataFrame:
    """The documents without near copies: of each group one row with the smallest doc_id stays, with
    all its columns. Documents without words all stay.

    ``key`` is a column that is unique per row, as doc_ids can repeat or be null. A row with a null
    doc_id stays only if its whole group has none.
    """
    texts = documents.select(F.col(key).alias("doc_id"), "text")
    groups = settled(partial(similar_documents, texts), "document-groups").toDF(key, "n_shingles", "component_id")
    members = written(groups.join(documents.select(key, "doc_id"), key), "group-members")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", F.col(key).alias("key")))
    kept = members.groupBy("component_id").agg(first["key"].alias(key)).select(key)
    dropped = members.select(key).join(kept, key, "left_anti")
    return narrow(documents, dropped, key, "left_anti").select(documents.columns)
