"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are learnt from all vectors by k-means in whole numbers, so that the result is the
same for any partitioning.  Most parts keep their entry from round to round, and bounds show it
without distances to all entries: each part is stored with its ``b`` closest entries, a lower bound
of the distance to each, and one outer bound for all other entries.  When entries move, the bounds
fall by as much.  Only where a bound no longer exceeds the distance to the own entry are distances
computed again, exactly; ``b`` shrinks to what the last round needed.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.llm.storage import small, stored
from cabcast.llm.vectors import is_finite, lists, matrix

#: Components are multiplied by this and rounded down.
SCALE = 1024
#: Scaled components of this size and more don't fit exact sums of squares.
LIMIT = 1 << 28
#: Closest entries stored at first, and the share of vectors that their number has to suffice for.
CLOSEST, SUFFICES = 16, 0.98


def _root(squares: np.ndarray) -> np.ndarray:
    """Square roots of whole numbers, rounded down."""
    roots = np.sqrt(squares.astype(float)).astype(np.int64)
    return roots - (roots * roots > squares)


def _all_squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all entries, exact."""
    widest = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    kind = float if 4 * points.shape[1] * int(widest) ** 2 < 1 << 53 else np.int64
    x, c = points.astype(kind), entries.astype(kind)
    return ((x * x).sum(axis=1)[:, None] + (c * c).sum(axis=1) - 2 * (x @ c.T)).astype(np.int64)


@dataclass
class Bounds:
    """Per point: its ``near`` entries, the own one first, a lower bound for each, and the ``outer``
    bound of all others."""

    near: np.ndarray
    low: np.ndarray
    outer: np.ndarray

    @classmethod
    def measured(cls, points: np.ndarray, entries: np.ndarray, b: int) -> tuple["Bounds", np.ndarray]:
        """Bounds from all distances, and the squared distance to the own entry."""
        squares = _all_squares(points, entries)
        order = np.argsort(squares, axis=1, kind="stable")[:, :b + 1]
        roots = _root(np.take_along_axis(squares, order, axis=1))
        outer = roots[:, b] if order.shape[1] > b else np.full(len(points), LIMIT)
        return cls(order[:, :b], roots[:, :b], outer), squares[np.arange(len(points)), order[:, 0]]

    def settle(self, points: np.ndarray, entries: np.ndarray, moved: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find every point's nearest entry after the entries ``moved`` so far at most.

        Returns the squared distances to them and how many near entries each point needed (one
        more than there are if it needed all entries)."""
        b = self.near.shape[1]
        self.low = np.maximum(self.low - moved[self.near], 0)
        self.outer = np.maximum(self.outer - moved.max(initial=0), 0)
        own = ((points - entries[self.near[:, 0]]) ** 2).sum(axis=1)
        self.low[:, 0] = _root(own)
        doubtful = self.low * self.low <= own[:, None]
        doubtful[:, 0] = True
        needed = b - np.argmax(doubtful[:, ::-1], axis=1)
        some = np.flatnonzero(needed > 1)
        near = self.near[some]
        squares = ((points[some, None, :] - entries[near]) ** 2).sum(axis=2)
        order = np.lexsort((near, squares), axis=1)
        squares = np.take_along_axis(squares, order, axis=1)
        self.near[some], self.low[some] = np.take_along_axis(near, order, axis=1), _root(squares)
        own[some] = squares[:, 0]
        every = np.flatnonzero(self.outer * self.outer <= own)
        if len(every):
            fresh, own[every] = Bounds.measured(points[every], entries, b)
            self.near[every], self.low[every], self.outer[every] = fresh.near, fresh.low, fresh.outer
            needed[every] = b + 1
        return own, needed

    def narrowed(self, b: int) -> "Bounds":
        """The same with only the first ``b`` near entries; the outer bound covers the others."""
        return Bounds(self.near[:, :b].copy(), self.low[:, :b].copy(),
                      np.minimum(self.outer, self.low[:, b:].min(axis=1, initial=LIMIT)))


def _assign(table: DataFrame, books: np.ndarray, moved: np.ndarray | None, had: int, b: int) -> DataFrame:
    """``table`` with every part's nearest entry and bounds, the squared error, and the number of
    near entries ``needed``.  ``moved``: how far each entry moved since the table's bounds, which
    hold ``had`` near entries; null if there are none yet."""
    sent = table.sparkSession.sparkContext.broadcast((books, moved))
    parts, _, width = books.shape
    kept = [c for c in table.columns if c not in ("near", "low", "outer", "error", "needed")]
    fields = ", ".join(f"`{c}` {table.schema[c].dataType.simpleString()}" for c in kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books, moved = sent.value
        for batch in batches:
            vectors = matrix(batch.column("vector"), parts * width).astype(np.int64).reshape(-1, parts, width)
            if moved is not None:
                near, low = (matrix(batch.column(c), parts * had).astype(np.int64).reshape(-1, parts, had) for c in ("near", "low"))
                outer = matrix(batch.column("outer"), parts).astype(np.int64)
            found, error, needed = [], np.zeros(len(vectors), np.int64), np.ones(len(vectors), np.int64)
            for p in range(parts):
                points = np.ascontiguousarray(vectors[:, p])
                if moved is None:
                    bounds, own = Bounds.measured(points, books[p], b)
                    needed[:] = b
                else:
                    bounds = Bounds(near[:, p], low[:, p], outer[:, p]).narrowed(b)
                    own, depth = bounds.settle(points, books[p], moved[p])
                    needed = np.maximum(needed, depth)
                found.append(bounds)
                error += own
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), lists(np.hstack([f.near for f in found]), pa.int32()),
                 lists(np.hstack([f.low for f in found]), pa.int32()),
                 lists(np.stack([f.outer for f in found], axis=1), pa.int32()), pa.array(error), pa.array(needed)],
                names=[*kept, "near", "low", "outer", "error", "needed"])

    return table.mapInArrow(run, f"{fields}, near array<int>, low array<int>, outer array<int>, error long, needed long")


def _updated(table: DataFrame, books: np.ndarray, b: int) -> np.ndarray:
    """The codebooks with every used entry at the mean of its parts, rounded down."""
    parts, entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            vectors = matrix(batch.column(0), parts * width).astype(np.int64).reshape(-1, parts, width)
            near = matrix(batch.column(1), parts * b).reshape(-1, parts, b)[:, :, 0]
            for p in range(parts):
                np.add.at(sums[p, :, :width], near[:, p], vectors[:, p])
                sums[p, :, width] += np.bincount(near[:, p], minlength=entries)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.ravel()[used])], names=["cell", "total"])

    totals = np.zeros((parts, entries, width + 1), np.int64)
    for row in (table.select("vector", "near").mapInArrow(add, "cell long, total long")
                .groupBy("cell").agg(F.sum("total").alias("total")).collect()):
        totals.ravel()[row["cell"]] = row["total"]
    counts = totals[:, :, width:]
    return np.where(counts > 0, totals[:, :, :width] // np.maximum(counts, 1), books)


def vector_codes(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, component) they refer to.

    Components are scaled by 1024 and rounded down.  Each part's codebook starts as that part of the
    ``entries`` vectors with the smallest ids (at most 256) and is improved ``rounds`` times.  The
    table has ``vec_id``, ``code`` (two hexadecimal digits per part), ``error`` (the squared
    distance between vector and entries) and ``label_error`` (the error summed over equal labels,
    null ones together).

    Vectors that are null, hold null, non-finite or huge components (2^18 and more), or differ in
    length from the one with the smallest id are left out.  Of equally near entries the first
    counts.  Repeated rows stay and count each; other columns are ignored; an empty table gives no
    rows.  The length of the vectors must be divisible by ``parts``.
    """
    scaled = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * SCALE))
    usable = vectors.where(is_finite(F.col(vector_col))).where(F.size(vector_col) > 0).where(
        ~F.exists(vector_col, lambda x: F.abs(x) >= LIMIT / SCALE))
    table = usable.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"),
                          scaled.cast("array<int>").alias("vector"))
    first = table.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select("vector").limit(entries).collect()
    length = len(first[0]["vector"]) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    starts = np.array([r["vector"] for r in first if len(r["vector"]) == length], np.int64).reshape(-1, parts, length // parts)
    books = starts.transpose(1, 0, 2).copy()
    table, moved = table.where(F.size("vector") == length), None
    had = b = min(CLOSEST, max(len(starts), 1))
    for _ in range(rounds if first else 0):
        table = stored(_assign(table, books, moved, had, b), "vector_bounds")
        better, had = _updated(table, books, b), b
        moved = np.ceil(np.sqrt(((better - books) ** 2).sum(axis=2).astype(float))).astype(np.int64) + 1
        books, b = better, _suffices(table, b)
    coded = stored(_assign(table, books, moved, had, b).select(
        "vec_id", "label", "error", F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda p: F.lpad(
            F.lower(F.hex(F.element_at("near", p * b + 1))), 2, "0")).alias("digits")), "vector_codes")
    errors = small(stored(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label_errors"))
    return coded.join(errors.withColumnRenamed("label", "same"), F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", F.array_join("digits", "").alias("code"), "error", "label_error"), books


def _suffices(table: DataFrame, b: int) -> int:
    """How many near entries were enough for nearly all vectors that didn't need all entries."""
    needed = {r["needed"]: r["count"] for r in table.groupBy("needed").count().collect() if r["needed"] <= b}
    total = 0
    for depth in sorted(needed):
        total += needed[depth]
        if total >= math.ceil(SUFFICES * sum(needed.values())):
            return max(depth, min(2, b))
    return b


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all codebook numbers in order, as decimal text with commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
