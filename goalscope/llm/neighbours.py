"""Approximate nearest neighbours with forests of hash prefixes.

Each tree gives every vector a 64-bit string of hyperplane sides and keeps the
strings as a sorted array.  A query descends in each tree to the vectors with
the longest common prefix, which lie next to its own place in the array.  Then
it ascends in all trees at once, one bit at a time, until the ranges hold enough
candidates, whose exact cosines decide.

The index is a number of forests over a few thousand vectors each, so it grows
with the table while a task's memory stays the same.  Queries go to every
forest in blocks, and the best of all forests are kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goalscope.llm.tables import read_table

TREES = 48
BITS = 64
#: Vectors in one forest, and queries that search it together, on average.
FOREST_VECTORS = 16_384
BLOCK_QUERIES = 8_192
#: The ascent ends once all trees' ranges together hold this many times the forest's vectors, besides the query's own row.
#: Vectors without any structure need as much for 9 in 10 true neighbours.
CANDIDATE_SHARE = 1.2

FOUND_DDL = "query_id long, vec_id long, score double"


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class Forest:
    """Sorted arrays of hash strings over the rows of a matrix."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = 7):
        self.vectors = vectors
        self.planes = np.random.default_rng(seed).standard_normal((trees, vectors.shape[1], BITS))
        strings = self.strings(vectors)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """The hash string of each vector in each tree, first side in the highest bit."""
        places = np.uint64(1) << np.arange(BITS - 1, -1, -1, dtype=np.uint64)
        return np.array([((vectors @ planes) > 0) @ places for planes in self.planes])

    def candidates(self, vectors: np.ndarray, own: np.ndarray, k: int, share: float) -> Iterator[np.ndarray]:
        """Rows that share long enough prefixes with each query, for each query in turn: ``k`` others at least, if there are as many.

        ``own`` is 1 for queries that are rows of the forest themselves, else 0.
        """
        enough = share * len(self.vectors) + k + len(self.planes) * own
        strings = self.strings(vectors)
        low = np.zeros((len(self.planes), len(vectors)), np.int64)
        high = np.full_like(low, len(self.vectors))
        waiting = np.arange(len(vectors))
        for length in range(BITS, 0, -1):
            rest = np.uint64((1 << (BITS - length)) - 1)
            for tree, own in enumerate(strings):
                low[tree, waiting] = np.searchsorted(self.sorted[tree], own[waiting] & ~rest)
                high[tree, waiting] = np.searchsorted(self.sorted[tree], own[waiting] | rest, side="right")
            widths = (high - low)[:, waiting]
            # Trees may hold the same rows, but one range never repeats a row, so the widest must have k others.
            waiting = waiting[(widths.sum(0) < enough[waiting]) | (widths.max(0) < k + own[waiting])]
            if not len(waiting):
                break
        low[:, waiting], high[:, waiting] = 0, len(self.vectors)
        taken = np.zeros(len(self.vectors), bool)
        for query in range(len(vectors)):
            taken[:] = False
            for tree, order in enumerate(self.order):
                taken[order[low[tree, query]: high[tree, query]]] = True
            yield np.flatnonzero(taken)


def nearest_in_forest(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, share: float) -> Iterator[tuple]:
    """``(query_id, vec_id, cosine)`` of the ``k`` nearest candidates of each query, without the query's own row."""
    forest = Forest(vectors)
    lengths, query_lengths = np.sqrt((vectors * vectors).sum(1)), np.sqrt((queries * queries).sum(1))
    for i, rows in enumerate(forest.candidates(queries, np.isin(query_ids, ids).astype(int), k, share)):
        rows = rows[ids[rows] != query_ids[i]]
        scores = vectors[rows] @ queries[i] / (lengths[rows] * query_lengths[i])
        if len(rows) > k:
            rows = rows[scores >= np.partition(scores, len(rows) - k)[len(rows) - k] - 1e-12]
        # Exact sums don't depend on a vector's place in the matrix, so equal vectors tie.
        scores = np.array([math.fsum(vectors[row] * queries[i]) / (lengths[row] * query_lengths[i]) for row in rows])
        for at in np.lexsort((ids[rows], -scores))[:k]:
            yield int(query_ids[i]), int(ids[rows[at]]), float(scores[at])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, share: float = CANDIDATE_SHARE) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest cosine for each row of ``queries``: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored.  A
    row is no neighbour of a query with its own id.  Ties go to the smaller id.
    Null ids, and vectors that are null, empty, zero or not finite, take no part;
    vectors are compared with those of the same length.  Rows that repeat an id
    count once, by their largest vector in array order.
    """
    def ready(table: DataFrame) -> DataFrame:
        rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
        rows = rows.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
        return rows.groupBy("vec_id").agg(F.max("embedding").alias("embedding")).withColumn("length", F.size("embedding"))

    rows, asked = ready(vectors), ready(queries)
    forests, blocks = (max(1, -(-t.count() // n)) for t, n in ((vectors, FOREST_VECTORS), (queries, BLOCK_QUERIES)))
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    rows = rows.withColumn("forest", place(forests)).withColumn("block", every(blocks))
    asked = asked.withColumn("forest", every(forests)).withColumn("block", place(blocks))

    def search(index: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if index.num_rows and block.num_rows:
            matrix = lambda t: np.array(t["embedding"].combine_chunks().flatten()).reshape(t.num_rows, -1)
            found = list(nearest_in_forest(np.array(index["vec_id"]), matrix(index), np.array(block["vec_id"]), matrix(block), k, share))
        columns = zip(*found) if found else ((), (), ())
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    keys = ["length", "forest", "block"]
    found = rows.groupBy(keys).cogroup(asked.groupBy(keys)).applyInArrow(search, FOUND_DDL)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
