"""Approximate nearest neighbours by a permutation index.

Vectors that lie close together see a fixed set of pivots in much the same order.  Every vector is
represented by its nearest pivots in order, and posted in the inverted file of each with the
position that the pivot has there.  A query adds up, over the files of its own nearest pivots, how
little the positions differ (Spearman's footrule); the vectors that agree best are then compared by
their true distance.

The index is kept in segments of like size, and queries visit all of them in blocks.  How many
vectors of a segment are compared follows from a sample of queries, whose true neighbours show how
deep one has to look for the recall asked for.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcast.llm.storage import stored
from cabcast.llm.vectors import is_finite, lists, matrix

#: Pivots, and how many of them represent a vector.
PIVOTS, NEAREST = 256, 64
#: Vectors in a segment of the index, about.
SEGMENT = 4096
#: Queries that visit the index at once, and those that show how deep to look.
BLOCK, SAMPLE = 20_000, 200


def _orders(vectors: np.ndarray, pivots: np.ndarray, nearest: int) -> np.ndarray:
    """The numbers of the nearest pivots of each vector, the nearest first."""
    far = (pivots * pivots).sum(axis=1) - 2 * vectors @ pivots.T
    return np.argsort(far, axis=1, kind="stable")[:, :nearest]


def _distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors - query) ** 2).sum(axis=1))


class Segment:
    """Some of the indexed vectors, in the order of their ids, with their inverted files."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, orders: np.ndarray, k: int):
        # Of equal vectors only those with the smallest ids can be among the k nearest others.
        _, same = np.unique(vectors + 0.0, axis=0, return_inverse=True)
        by_value = np.argsort(same.ravel(), kind="stable")
        sizes = np.bincount(same.ravel())
        copy = np.empty(len(ids), np.int64)
        copy[by_value] = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        kept = copy <= k
        self.ids, self.vectors = ids[kept], vectors[kept]
        orders = orders[kept]
        self.depth = orders.shape[1]
        flat = np.argsort(orders.ravel(), kind="stable")
        self.rows, self.positions = flat // self.depth, flat % self.depth
        self.starts = np.searchsorted(orders.ravel()[flat], np.arange(int(orders.max(initial=0)) + 2))

    def footrule(self, order: np.ndarray) -> np.ndarray:
        """Footrule distance of all vectors to a query's pivot order; a pivot that one of the two
        lacks counts as its last."""
        total = np.full(len(self.ids), self.depth * (self.depth + 1))
        for position, pivot in enumerate(order):
            if pivot + 1 < len(self.starts):
                post = slice(self.starts[pivot], self.starts[pivot + 1])
                total[self.rows[post]] -= 2 * (self.depth - np.maximum(self.positions[post], position))
        return total

    def ranked(self, order: np.ndarray) -> np.ndarray:
        """A number per vector by which they sort as by footrule distance, then id."""
        return self.footrule(order) * len(self.ids) + np.arange(len(self.ids))


def _segments(batches: Iterator[pa.RecordBatch], width: int, k: int) -> Iterator[Segment]:
    """The segments of batches that are sorted by segment and id."""
    held: list[pa.RecordBatch] = []

    def made() -> Segment:
        table = pa.Table.from_batches(held).combine_chunks()
        ids, vectors, orders = (table[c].combine_chunks() for c in ("vec_id", "vector", "pivots"))
        return Segment(ids.to_numpy(), matrix(vectors, width), matrix(orders, len(orders[0])).astype(np.int64), k)

    last = None
    for batch in batches:
        numbers = batch.column("segment").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1), len(numbers)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                if held and numbers[start] != last:
                    yield made()
                    held = []
                held.append(batch.slice(start, end - start))
                last = numbers[start]
    if held:
        yield made()


def _visit(index: DataFrame, queries: tuple, k: int, share: float | None) -> DataFrame:
    """For each query the ``k`` nearest vectors that a task found: ``query_id``, ``vec_id``,
    ``score`` and ``depth``, the share of its segment that is as near or nearer by footrule distance.
    ``share``: how much of a segment is compared; null: everything."""
    sent = index.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, vectors, orders = sent.value
        best = [(np.zeros(0), np.zeros(0, np.int64), np.zeros(0))] * len(query_ids)
        for segment in _segments(batches, vectors.shape[1], k):
            n = len(segment.ids)
            for i, (query_id, vector, order) in enumerate(zip(query_ids, vectors, orders)):
                ranked = segment.ranked(order)
                count = n if share is None else min(n, max(math.ceil(share * n), k + 1))
                rows = np.argpartition(ranked, count - 1)[:count] if count < n else np.arange(n)
                rows = rows[segment.ids[rows] != query_id]
                score = _distances(segment.vectors[rows], vector)
                near = np.lexsort((segment.ids[rows], score))[:k]
                depth = np.array([(ranked <= ranked[r]).sum() / n for r in rows[near]]) if share is None else np.zeros(len(near))
                score, ids, depth = (np.concatenate(pair) for pair in zip(best[i], (score[near], segment.ids[rows[near]], depth)))
                near = np.lexsort((ids, score))[:k]
                best[i] = score[near], ids[near], depth[near]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(query_ids, [len(b[0]) for b in best]).astype(np.int64)),
             *(pa.array(np.concatenate([b[c] for b in best]) if best else np.zeros(0), kind)
               for c, kind in ((1, pa.int64()), (0, pa.float64()), (2, pa.float64())))],
            names=["query_id", "vec_id", "score", "depth"])

    found = index.mapInArrow(search, "query_id long, vec_id long, score double, depth double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _collected(queries: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = queries.select("vec_id", "vector", "pivots").toArrow().combine_chunks()
    ids, vectors, orders = (rows[c].combine_chunks() if rows.num_rows else None for c in rows.column_names)
    return ids.to_numpy(), matrix(vectors, width), matrix(orders, len(orders[0])).astype(np.int64)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, recall: float = 0.97,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of each query, as far as the index finds them.

    ``is_query`` marks the queries, by the column ``vec_id``.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the Euclidean distance; of equally near vectors the smaller id comes
    first.  With ``k`` other vectors or fewer, all of them are found.  ``recall`` is the share of
    true neighbours that the sampled queries must find.

    Vectors that are null, zero, hold null or non-finite components, differ in length from the one
    with the smallest id, or have no id take no part.  Repeated rows stay; a query doesn't find rows
    with its own id.  Other columns are ignored; an empty table gives no rows.
    """
    vector = F.col(vector_col).cast("array<double>")
    clean = (vectors.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"))
             .where(F.col("vec_id").isNotNull() & is_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0)))
    first = clean.orderBy("vec_id", "vector").select(F.size("vector")).first()
    result = "query_id long, rank int, vec_id long, score double"
    if first is None:
        return vectors.sparkSession.createDataFrame([], result)
    width = first[0]
    clean = clean.where(F.size("vector") == width)
    chosen = clean.select("vector").distinct().orderBy(F.xxhash64("vector"), "vector").limit(PIVOTS).toArrow()
    sent = clean.sparkSession.sparkContext.broadcast(matrix(chosen["vector"].combine_chunks(), width))
    nearest = min(NEAREST, chosen.num_rows)

    def represent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            orders = _orders(matrix(batch.column(1), width), sent.value, nearest)
            yield pa.RecordBatch.from_arrays([*batch.columns, lists(orders, pa.int16())], names=["vec_id", "vector", "pivots"])

    index = stored(clean.mapInArrow(represent, "vec_id long, vector array<double>, pivots array<smallint>"), "pivot_orders")
    segments = math.ceil(index.count() / SEGMENT)
    placed = stored(index.withColumn("segment", F.pmod(F.xxhash64("vec_id"), F.lit(segments)))
                    .repartition(segments, "segment").sortWithinPartitions("segment", "vec_id"), "pivot_segments")

    queries = (index.where(is_query).groupBy("vec_id").agg(F.min(F.struct("vector", "pivots")).alias("first"))
               .select("vec_id", "first.*"))
    sample = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE)
    if sample.isEmpty():
        return vectors.sparkSession.createDataFrame([], result)
    depths = _visit(placed, _collected(sample, width), k, None).select("depth").toPandas()["depth"]
    share = float(np.quantile(depths, recall)) if len(depths) else 1.0

    blocks = max(1, math.ceil(queries.count() / BLOCK))
    found = None
    for block in range(blocks):
        some = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)
        part = stored(_visit(placed, _collected(some, width), k, share), "neighbours")
        found = part if found is None else found.union(part)
    return found.select("query_id", "rank", "vec_id", "score")
