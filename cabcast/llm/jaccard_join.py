"""Exact Jaccard similarity join of documents on word shingles, and the groups it forms.

Jaccard distance is a metric, and so is the size of the symmetric difference of two sets.
The join uses both facts to compare few documents:

* Every single shingle is a pivot.  A document lies in the region of the pivots it
  contains; pivots have a common order, the most frequent last.  Two documents within the
  allowed distance differ in so few shingles that their first ``n - ceil(t * n) + 1``
  pivots must overlap, so a document is replicated to exactly those regions.
* A region is split again around the empty set, from which a document's distance is its
  size: a document goes to the region of its size class, and to the next one if a partner
  can lie across the boundary.
* Inside a region, the parity of shingle counts in hash buckets bounds the symmetric
  difference from below (a Hamming distance, again a metric) and discards most pairs.
* What remains is decided on the full sets.  Only links that connect two groups not yet
  connected are tested and returned, never all pairs of a group.

Regions too large for one task are cut into chunks, and every two chunks meet in a task of
their own, so that no region has to fit in memory.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.llm.components import connected_components
from cabcast.llm.storage import small, stored
from cabcast.llm.words import shingle_set

#: Shingles are kept as 48-bit hashes, six bytes each.
HASH_BYTES = 6
#: Pivots counted more often than this are ordered last, the most frequent ones at most.
FREQUENT, FREQUENT_PIVOTS = 4, 500_000
#: Documents of a region that are compared in one piece.
CHUNK = 2048


def _packed(hashes: np.ndarray) -> bytes:
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // HASH_BYTES, 8), np.uint8)
    wide[:, :HASH_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, HASH_BYTES)
    return wide.view("<u8").ravel()


def _hash_set(text: str | None, width: int) -> np.ndarray:
    return np.unique(shingle_set(text, width) >> np.uint64(16))


def _set_key(packed: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(packed, digest_size=8).digest(), "little", signed=True)


def _window(n: int, percent: int) -> int:
    """How many of its first pivots a set of ``n`` shares at least one of with any partner."""
    return n - -(-percent * n // 100) + 1


def document_sets(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """What the join keeps of each text's set: ``n_shingles``, ``set_key`` (equal for equal
    sets), the packed first ``pivots`` and the ``parity``.  The sets themselves are larger than
    the texts; they are made again where they are needed."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, pivots, parities = [], [], [], []
            for text in batch.column(1):
                hashes = _hash_set(text.as_py(), width)
                sizes.append(len(hashes))
                keys.append(_set_key(_packed(hashes)))
                pivots.append(_packed(hashes[:_window(len(hashes), percent)]))
                parities.append(_parity(hashes))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(pivots, pa.binary()), pa.array(parities, pa.binary())],
                names=["doc_id", "n_shingles", "set_key", "pivots", "parity"])

    return texts.select("doc_id", "text").mapInArrow(
        build, "doc_id long, n_shingles long, set_key long, pivots binary, parity binary")


def _windows(texts: DataFrame, width: int, percent: int, last: np.ndarray) -> DataFrame:
    """``set_key`` and the packed first ``pivots`` of each text's set, those in ``last`` put
    behind all others."""
    held = texts.sparkSession.sparkContext.broadcast(last)

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = held.value
        for batch in batches:
            keys, pivots = [], []
            for text in batch.column(0):
                hashes = _hash_set(text.as_py(), width)
                keys.append(_set_key(_packed(hashes)))
                if len(frequent):
                    late = frequent[np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)] == hashes
                    hashes = np.r_[hashes[~late], hashes[late]]
                pivots.append(_packed(hashes[:_window(len(hashes), percent)]))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(pivots, pa.binary())],
                                             names=["set_key", "pivots"])

    return texts.where("doc_id is not null").select("text").mapInArrow(order, "set_key long, pivots binary")


def _regions(windows: DataFrame) -> DataFrame:
    """A row for each set and each pivot whose region it lies in or near."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = batch.column(1).to_pylist()
            keys = np.repeat(batch.column(0).to_numpy(), [len(p) // HASH_BYTES for p in packed])
            yield pa.RecordBatch.from_arrays([pa.array(_unpacked(b"".join(packed)).astype(np.int64)), pa.array(keys)],
                                             names=["pivot", "set_key"])

    return windows.select("set_key", "pivots").mapInArrow(unpack, "pivot long, set_key long")


def _frequent_pivots(regions: DataFrame) -> np.ndarray:
    counts = regions.groupBy("pivot").count().where(F.col("count") > FREQUENT)
    top = counts.orderBy(F.desc("count"), "pivot").limit(FREQUENT_PIVOTS).select("pivot").toPandas()
    return np.sort(top["pivot"].to_numpy().astype(np.uint64))


def _parity(hashes: np.ndarray) -> bytes:
    """Bit i tells whether an odd number of the set's hashes falls in bucket i; there are
    one to two buckets per hash, enough to tell unrelated sets apart."""
    bits = max(64, 1 << max(len(hashes) - 1, 0).bit_length())
    odd = np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _folded(parities: list[bytes]) -> np.ndarray:
    """Parities as rows of one matrix, the longer ones folded to the shortest; folding by
    exclusive or keeps them parities."""
    words = min(map(len, parities)) // 8
    return np.array([np.bitwise_xor.reduce(np.frombuffer(p, "<u8").reshape(-1, words)) for p in parities])


def _candidates(members: DataFrame, percent: int, spanning: bool) -> DataFrame:
    """Pairs of a region's documents (``region``, ``a``, ``b``) that the parity bound can't
    rule out.

    ``spanning``: of these only enough to connect whatever they connect, nearest first; else
    all that join two different values of ``component``.
    """
    slack = (100 - percent) / (100 + percent)

    def compare(ids, sizes, groups, bits, first: int) -> tuple[np.ndarray, np.ndarray]:
        """first: rows before it meet only rows from it on; 0: all rows meet."""
        left, right, far = [], [], []
        for i in range(first or len(ids)):
            rest = slice(first or i + 1, None)
            distance = np.bitwise_count(bits[rest] ^ bits[i]).sum(axis=1, dtype=np.int64)
            fits = distance <= slack * (sizes[rest] + sizes[i]) + 1e-9
            fits &= np.minimum(sizes[rest], sizes[i]) * 100 >= percent * np.maximum(sizes[rest], sizes[i])
            if not spanning:
                fits &= groups[rest] != groups[i]
            found = np.flatnonzero(fits)
            left.append(np.full(len(found), i))
            right.append(found + (first or i + 1))
            far.append(distance[found])
        a, b = np.concatenate(left), np.concatenate(right)
        if not spanning or not len(a):
            return ids[a], ids[b]
        keep, root = [], np.arange(len(ids))
        for k in np.argsort(np.concatenate(far), kind="stable"):
            x, y = a[k], b[k]
            while root[x] != x:
                root[x] = x = root[root[x]]
            while root[y] != y:
                root[y] = y = root[root[y]]
            if x != y:
                root[max(x, y)] = min(x, y)
                keep.append(k)
        return ids[a[keep]], ids[b[keep]]

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_groups(batches):
            ids, sizes = rows["doc_id"].to_numpy(), rows["n"].to_numpy()
            order = np.argsort(rows["side"].to_numpy(), kind="stable")
            first = int((rows["side"].to_numpy() == 0).sum()) if (rows["side"].to_numpy() == 1).any() else 0
            if rows["cross"][0].as_py() and not first or len(ids) < 2:
                continue
            bits = _folded(rows["parity"].to_pylist())
            a, b = compare(ids[order], sizes[order], rows["component"].to_numpy()[order], bits[order], first)
            if len(a):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(a), rows["region"][0].as_py())), pa.array(np.minimum(a, b)),
                     pa.array(np.maximum(a, b))], names=["region", "a", "b"])

    return (members.repartition("region", "band", "x", "y").sortWithinPartitions("region", "band", "x", "y")
            .mapInArrow(pairs, "region long, a long, b long"))


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one (region, band, x, y) at a time, from batches sorted by these."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(c).to_numpy() for c in ("region", "band", "x", "y")])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            key = tuple(keys[:, start])
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def _chunked(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Give each row of ``members`` (region, doc_id, n, component) the size classes and chunk
    pairs that it takes part in, and its parities.  Documents without company are left out."""
    # Sizes of partners differ by a factor of 100 / percent at most: by one class, then.
    band = F.floor(F.log("n") / (1.0001 * max(math.log(100 / percent), 0.01))).cast("long")
    places = F.array(F.struct(band.alias("band"), F.lit(True).alias("own")), F.struct((band + 1).alias("band"), F.lit(False).alias("own")))
    banded = members.select("*", F.inline(places))
    # Documents that are all guests from the class below have met there.
    sizes = banded.groupBy("region", "band").agg(F.count("*").alias("count"), F.max("own").alias("own")).where(
        "count > 1 and own").select("region", "band", F.ceil(F.col("count") / CHUNK).alias("chunks"))
    chunk = F.pmod(F.xxhash64("doc_id"), F.col("chunks"))
    meets = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda other: F.struct(
        F.least(other, F.col("chunk")).alias("x"), F.greatest(other, F.col("chunk")).alias("y"),
        F.when(other < F.col("chunk"), 1).otherwise(0).alias("side")))
    return (banded.join(small(stored(sizes, "region_sizes")), ["region", "band"]).withColumn("chunk", chunk)
            .withColumn("meet", F.explode(meets)).join(sets.select("doc_id", "parity"), "doc_id")
            .select("region", "band", "doc_id", "n", "parity", "component", "meet.*",
                    (F.col("meet.x") != F.col("meet.y")).alias("cross")))


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    pairs = stored(pairs.select("a", "b").distinct(), "candidates")
    wanted = small(stored(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "wanted"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A text's set is larger than the text, so only a few go into one batch.
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                sets = [_hash_set(text.as_py(), width).astype(np.int64) for text in part.column(1)]
                offsets = np.cumsum([0, *map(len, sets)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sets)))],
                    names=["doc_id", "hashes"])

    needed = stored(texts.join(wanted, "doc_id", "left_semi").select("doc_id", "text")
                    .mapInArrow(build, "doc_id long, hashes array<long>"), "needed_sets")
    left = needed.select(F.col("doc_id").alias("a"), F.col("hashes").alias("left"))
    right = needed.select(F.col("doc_id").alias("b"), F.col("hashes").alias("right"))
    both, either = F.size(F.array_intersect("left", "right")), F.size("left") + F.size("right")
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * both.cast("long") >= percent * (either - both)).select("a", "b"))


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per document with the group that links of similar documents put it in.

    Two documents link when their sets of distinct ``width``-word shingles (words are split
    at ASCII white space, A-Z lower-cased; a shorter text is one shingle) have a Jaccard
    similarity of at least ``percent`` hundredths.  Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id that a chain of links reaches, the document's own
    included.  Null, empty and blank texts have no shingles and link with nothing.  Repeated
    rows stay repeated and share a group; a null id stays null, alone in its group, and
    links nothing.  Other columns are ignored; an empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sets = stored(document_sets(texts, width, percent), "shingle_sets")
    full = sets.where("n_shingles > 0 and doc_id is not null")
    classes = stored(full.groupBy("set_key").agg(F.min("doc_id").alias("class_id"), F.min("n_shingles").alias("n")),
                     "set_classes")

    frequent = _frequent_pivots(_regions(full))
    regions = _regions(stored(_windows(texts, width, percent, frequent), "windows"))
    # Regions with the same members hold the same pairs: one of them is enough.
    code = F.xxhash64("set_key")
    alike = (regions.groupBy("pivot")
             .agg(F.count("*").alias("rows"), F.sum(F.shiftrightunsigned(code, 33)).alias("high"),
                  F.sum(code.bitwiseAND(F.lit((1 << 31) - 1))).alias("low"))
             .where("rows > 1").groupBy("rows", "high", "low").agg(F.min("pivot").alias("pivot")))
    kept = small(stored(alike.select("pivot"), "regions"))
    members = (regions.join(kept, "pivot").distinct().join(classes, "set_key")
               .select(F.col("pivot").alias("region"), F.col("class_id").alias("doc_id"), "n"))
    members = stored(members, "region_members")

    alone = members.withColumn("component", F.lit(0).cast("long"))
    tree = stored(_candidates(_chunked(alone, full, percent), percent, True), "region_trees")
    links = stored(_confirmed(tree, texts, width, percent), "links")
    groups = connected_components(links)

    # A region whose tree is connected by now has no link left to find.
    ends = tree
    for end in ("a", "b"):
        found = groups.select(F.col("node").alias(end), F.col("component").alias(f"group_{end}"))
        ends = ends.join(found, end, "left").withColumn(f"group_{end}", F.coalesce(f"group_{end}", end))
    unsettled = stored(ends.where("group_a <> group_b").select("region").distinct(), "unsettled_regions")
    if not unsettled.isEmpty():
        open_members = (members.join(small(unsettled), "region", "left_semi")
                        .join(groups, F.col("doc_id") == F.col("node"), "left")
                        .select("region", "doc_id", "n", F.coalesce("component", "doc_id").alias("component")))
        rest = _candidates(_chunked(open_members, full, percent), percent, False).join(tree, ["a", "b"], "left_anti")
        groups = connected_components(links.union(_confirmed(rest, texts, width, percent)))

    return (sets.select("doc_id", "n_shingles", "set_key").join(classes.drop("n"), "set_key", "left")
            .join(groups, F.col("class_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.coalesce("component", "class_id", "doc_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))
