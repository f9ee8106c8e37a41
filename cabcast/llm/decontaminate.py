"""Find documents that contain benchmark items.

A window of a document is as long as the item it is held against.  Its SimHash fingerprint is
looked up in an index of the items' fingerprints, which is cut into RADIUS + 1 blocks: two
fingerprints that differ in at most RADIUS bits agree in one block at least, so the index
finds all of them.  Candidates are then decided exactly, by the weighted Jaccard similarity of
their shingles.  Only windows that share a shingle with the item are fingerprinted; any other
has a similarity of zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcast.llm.storage import small, stored

#: Words per shingle.
WIDTH = 5
#: Bits in which the fingerprints of similar windows differ at most: at a similarity of 0.8
#: about 10 of 64 are expected, with a standard deviation of 3.
RADIUS = 22


def _shingled(texts: DataFrame, name: str) -> DataFrame:
    """Replace ``text`` by its shingles.  The words, lower-case runs of letters and digits, are
    a column of their own, so that each text is split once.  A filter on the result, or a plain
    ``explode``, would be pushed below that column and split the text for every shingle."""
    words = F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), "")
    return (texts.withColumn("words", words).drop("text")
            .withColumn(name, _shingles(F.col("words"))).drop("words"))


def _shingles(words: Column) -> Column:
    """Hashes of all runs of WIDTH words, in order; fewer words are one run, none are none."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (WIDTH - 1), F.lit(1)))
    return F.when(F.size(words) > 0, F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, WIDTH)))).otherwise(
        F.array().cast("array<long>"))


def _simhash(shingles: Column) -> Column:
    """64 bits: each tells whether most of the shingles' hashes have it set."""
    bit = lambda b: F.aggregate(shingles, F.lit(0), lambda n, x: n + F.getbit(x, b))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda done, b: F.when(
        2 * bit(b) > F.size(shingles), done.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), b))).otherwise(done))


def _blocks(fingerprint: Column) -> Column:
    """RADIUS + 1 pieces of the fingerprint, with their numbers."""
    edges = [64 * k // (RADIUS + 1) for k in range(RADIUS + 2)]
    return F.array(*[F.struct(F.lit(k).alias("block"), F.shiftrightunsigned(fingerprint, a)
                              .bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("piece"))
                     for k, (a, b) in enumerate(zip(edges, edges[1:]))])


def _common(a: Column, b: Column) -> Column:
    """Size of the intersection of two arrays, repeated values counted as often as both have them."""
    count = lambda values, x: F.size(F.filter(values, lambda y: y == x))
    return F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(count(a, x), count(b, x)))


def _leaks(docs: DataFrame, benchmark: DataFrame, similarity: float) -> DataFrame:
    """``text_key``, ``item_id`` and ``similarity`` of every text that contains an item."""
    items = stored(_shingled(benchmark.where("text is not null").select("item_id", "text"), "item"), "benchmark_items")
    items = stored(items.where("size(item) > 0").withColumn("item_print", _simhash(F.col("item"))), "benchmark_prints")
    anchors = items.select("item_id", F.size("item").alias("length"), F.posexplode("item").alias("offset", "shingle"))
    anchors = small(stored(anchors, "benchmark_shingles"))

    texts = docs.where("text is not null").select(F.xxhash64("text").alias("text_key"), "text")
    suspects = (_shingled(texts, "shingles").select("text_key", F.explode_outer("shingles").alias("shingle"))
                .join(anchors.select("shingle"), "shingle", "left_semi").select("text_key").distinct())
    suspects = small(stored(suspects, "suspect_texts"))
    shingled = stored(_shingled(texts.join(suspects, "text_key", "left_semi").dropDuplicates(["text_key"]), "shingles"),
                      "suspect_shingles")

    # A shared shingle tells where in the text the item would start.
    last = F.greatest(F.col("size") - F.col("length"), F.lit(0))
    starts = (shingled.select("text_key", F.size("shingles").alias("size"), F.posexplode("shingles").alias("place", "shingle"))
              .join(anchors, "shingle")
              .select("text_key", "item_id", "length", F.least(F.greatest(F.col("place") - F.col("offset"), F.lit(0)), last).alias("start"))
              .distinct())
    windows = (starts.join(shingled, "text_key")
               .select("text_key", "item_id", F.slice("shingles", F.col("start") + 1, F.col("length")).alias("window"))
               .withColumn("window_print", _simhash(F.col("window"))))
    windows = stored(windows, "windows")
    index = items.select("item_id", F.inline(_blocks(F.col("item_print"))))
    near = (windows.select("text_key", "item_id", "window_print", F.inline(_blocks(F.col("window_print"))))
            .join(small(index), ["item_id", "block", "piece"]).select("text_key", "item_id", "window_print").distinct())
    both = (windows.join(near, ["text_key", "item_id", "window_print"], "left_semi").join(small(items), "item_id")
            .where(F.bit_count(F.col("window_print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
            .withColumn("common", _common(F.col("window"), F.col("item"))))
    share = F.col("common") / (F.size("window") + F.size("item") - F.col("common"))
    return (both.withColumn("similarity", share).where(F.col("similarity") >= similarity)
            .groupBy("text_key", "item_id").agg(F.max("similarity").alias("similarity")))


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id``, ``item_id`` and ``similarity`` for every document and benchmark item that it
    contains, whole or nearly so.

    Words are runs of letters and digits, compared in lower case.  Null and empty texts and
    items without words match nothing; an item of fewer than five words must match as one run
    within a text that is no longer.  Repeated documents give repeated rows; a null id stays
    null; other columns are ignored; empty tables give no rows.
    """
    leaks = stored(_leaks(docs, benchmark, similarity), "leaks")
    return (docs.select("doc_id", F.xxhash64("text").alias("text_key")).join(small(leaks), "text_key")
            .select("doc_id", "item_id", "similarity"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs``, all columns kept, that contain no benchmark item."""
    leaks = small(stored(_leaks(docs, benchmark, similarity).select("text_key").distinct(), "leaks"))
    return docs.join(leaks, F.xxhash64(docs["text"]) == leaks["text_key"], "left_anti")
