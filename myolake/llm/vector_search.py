"""Exact nearest vectors by inner product, with bounds from segment statistics.

For a vector cut into segments, the means and deviations of the segments bound its inner product
with another vector (Cauchy-Schwarz on what is left after taking out the means). Few long segments
give a cheap, loose bound and many short ones a tight one; each level drops candidates that cannot
reach the best k, and only survivors get their exact product. Where a level drops few, as it does for
vectors without any structure, the finer ones are left out.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 8192
QUERIES_AT_ONCE = 32
SEGMENTS = (1, 4, 16)

_BLOCK = "dim int, block long, ids binary, vectors binary"


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, vector array<long>): components scaled and rounded down. Vectors that are null or
    empty or hold a null, infinite or NaN component are left out, as are those without an id."""
    usable = "vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
    return vectors.where(usable).select(
        F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")
    )


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Pack vectors of equal length into blocks of at most ``rows``. Each task packs its own."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            lists = batch.column("vector")
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            for dim in np.unique(sizes):
                chosen = np.flatnonzero(sizes == dim)
                for at in range(0, len(chosen), rows):
                    part = batch.take(pa.array(chosen[at : at + rows]))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([dim], pa.int32()),
                            pa.array([block]),
                            pa.array([part.column("vec_id").to_numpy().tobytes()]),
                            pa.array([part.column("vector").flatten().to_numpy().tobytes()]),
                        ],
                        ["dim", "block", "ids", "vectors"],
                    )
                    block += 1

    return vectors.mapInArrow(pack, _BLOCK)


def _features(x: np.ndarray, segments: int) -> np.ndarray:
    """Vectors whose plain inner product is the upper bound for the given number of segments."""
    parts = np.array_split(x, min(segments, x.shape[1]), axis=1)
    means = [p.mean(axis=1) * np.sqrt(p.shape[1]) for p in parts]
    deviations = [p.std(axis=1) * np.sqrt(p.shape[1]) for p in parts]
    return np.stack(means + deviations, axis=1)


def _whole_products(queries: np.ndarray, vectors: np.ndarray, rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
    """Exact inner products of single pairs, in parts that bound the memory."""
    parts = [slice(i, i + (1 << 16)) for i in range(0, len(rows), 1 << 16)]
    return np.concatenate([np.zeros(0, np.int64), *(np.einsum("nd,nd->n", queries[rows[p]], vectors[cols[p]]) for p in parts)])


def best_in_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query index, candidate index, score) of each query's k best candidates in one block."""
    x, y = queries.astype(np.float64), vectors.astype(np.float64)
    levels = [(_features(x, n), _features(y, n)) for n in SEGMENTS if n < x.shape[1]]
    # Room for rounding in the bounds.
    slack = 1e-9 * np.linalg.norm(x, axis=1)[:, None] * np.linalg.norm(y, axis=1).max() + 1e-6
    out = [(np.zeros(0, np.int64),) * 3]
    for at in range(0, len(x), QUERIES_AT_ONCE):
        q = slice(at, at + QUERIES_AT_ONCE)
        left = np.arange(len(ids))  # candidates that are still possible for some of the queries
        possible = ids[None, :] != query_ids[q, None]
        for query_features, features in levels:
            if len(left) <= k:
                break
            before = np.count_nonzero(possible)
            bound = np.where(possible, query_features[q] @ features[left].T, -np.inf)
            # The k-th best score cannot fall below the least of any k exact ones.
            top = np.argpartition(-bound, k - 1)[:, :k]
            scores = np.einsum("qd,qkd->qk", x[q], y[left[top]])
            scores[~np.take_along_axis(possible, top, axis=1)] = -np.inf
            possible &= bound + slack[q] >= scores.min(axis=1, keepdims=True) - slack[q]
            some = possible.any(axis=0)
            left, possible = left[some], possible[:, some]
            # Finer bounds cost nearly as much as products, so they must be likely to save many.
            if 2 * np.count_nonzero(possible) > before:
                break
        # One matrix product scores all that is left. Only pairs that it cannot tell from the k best are scored
        # again in whole numbers.
        scores = np.where(possible, x[q] @ y[left].T, -np.inf)
        if len(left) > k:
            possible &= scores + slack[q] >= -np.partition(-scores, k - 1)[:, k - 1 : k] - slack[q]
        rows, cols = np.nonzero(possible)
        cols = left[cols]
        score = _whole_products(queries, vectors, rows + at, cols)
        order = np.lexsort((ids[cols], -score, rows))
        order = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        out.append((rows[order] + at, cols[order], score[order]))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def nearest(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` highest inner products, ties to the
    smaller vec_id, over all vectors of the query's length but those with its own id.

    Both tables are (vec_id long, vector array<long>). Each pair of a query block and a candidate
    block is one row of work, so no task holds more than two blocks, whatever the table sizes.
    Candidates are dealt into as many groups as the cluster has cores, and each group gets all query
    blocks, so that the search runs everywhere even if all vectors have one length. Rows that repeat a
    vec_id compete as rows of their own, but not for queries with that id.
    """
    groups = queries.sparkSession.sparkContext.defaultParallelism
    tasks = max(1, -(-queries.count() // QUERY_BLOCK))
    every_group = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    query_blocks = _blocks(queries.repartition(tasks), QUERY_BLOCK).toDF("dim", "query_block", "query_ids", "queries")
    # Blocks are numbered by the task that packs them, from its number shifted by 32 bits.
    candidates = _blocks(vectors.repartition(groups), CANDIDATE_BLOCK)
    candidates = candidates.withColumn("group", F.shiftright("block", 32).cast("int"))
    # With more partitions than groups, few groups share one.
    pairs = candidates.repartition(8 * groups, "dim", "group").join(query_blocks.withColumn("group", every_group), ["dim", "group"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, ids = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
                x = np.frombuffer(row["queries"], np.int64).reshape(len(query_ids), -1)
                y = np.frombuffer(row["vectors"], np.int64).reshape(len(ids), -1)
                q, c, score = best_in_block(query_ids, x, ids, y, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[q]), pa.array(ids[c]), pa.array(score)], ["query_id", "vec_id", "score"]
                )

    found = pairs.select("query_ids", "queries", "ids", "vectors").mapInArrow(
        search, "query_id long, vec_id long, score long"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
