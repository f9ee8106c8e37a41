"""How far the sources of each language differ in what they write about.

The first pass over the corpus counts in how many documents of its language each term occurs and
keeps the frequent ones.  Their minimal perfect hashes, in shards, are sent to the executors, as
many shards at a time as fit a fixed size; the second pass then counts by adding to the slots of
one dense array per group, and needs no table of strings.  Smoothed shares of the terms, in exact
whole numbers, are compared between the sources of a language and with the language as a whole.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcast.llm.perfect_hash import PerfectHash, term_hashes
from cabcast.llm.storage import stored

#: Shares are whole numbers of this many parts, and every term counts as often more.
PARTS, SMOOTHING = 1_000_000_000, 5
#: Terms per shard of the perfect hashes, and bytes of shards that are broadcast at once.
SHARD_TERMS, BROADCAST_BYTES = 65_536, 48_000_000
#: Entries that a task holds at most: distinct terms in the first pass, slots in the second.
HELD_TERMS, HELD_SLOTS = 300_000, 8_000_000
#: Terms, and sources of each of two sides, that are compared in one piece.
BLOCK_TERMS, TILE = 4096, 64
#: Bytes of a text that are split into terms at once.
PIECE = 4_000_000

#: Letters A-Z become a-z, every other ASCII character parts terms.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def term_counts(text: bytes | None) -> Counter:
    """How often each term (a run of letters or non-ASCII characters) occurs in a UTF-8 text."""
    plain, counts, start = (text or b"").translate(_TERM_BYTES), Counter(), 0
    while start < len(plain):
        end = plain.find(b" ", start + PIECE)
        end = len(plain) if end < 0 else end
        counts.update(plain[start:end].split())
        start = end
    return counts


def frequent_terms(docs: DataFrame, least: int) -> DataFrame:
    """``lang`` and ``term`` of the terms in at least ``least`` of the language's documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = defaultdict(Counter)

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, terms in held.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(terms), pa.string()), pa.array(list(terms), pa.binary()),
                     pa.array(list(terms.values()), pa.int64())], names=["lang", "term", "n"])
            held.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                held[lang.as_py()].update(term_counts(text.as_py()).keys())
                if sum(map(len, held.values())) > HELD_TERMS:
                    yield from flush()
        yield from flush()

    return (docs.select("lang", F.col("text").cast("binary")).mapInArrow(count, "lang string, term binary, n long")
            .groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("lang", "term"))


def _shards(kept: DataFrame, sizes: DataFrame) -> DataFrame:
    """The perfect hash of each shard of each language's terms, as bytes."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = batch.column(2).to_numpy()
            shard = term_hashes(batch.column(1).to_pylist()) % shards.astype(np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shard.astype(np.int64))],
                                             names=["lang", "term", "shards", "shard"])

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        made = PerfectHash.build(rows["term"].map(bytes).tolist()).packed()
        return pd.DataFrame({"lang": rows["lang"][:1], "shards": rows["shards"][:1], "shard": rows["shard"][:1],
                             "bytes": [len(made)], "made": [made]})

    return (kept.join(sizes, "lang").select("lang", "term", F.ceil(F.col("v") / SHARD_TERMS).alias("shards"))
            .mapInArrow(place, "lang string, term binary, shards long, shard long")
            .groupBy("lang", "shard").applyInPandas(build, "lang string, shards long, shard long, bytes long, made binary"))


def _broadcast_groups(shards: DataFrame) -> Iterator[list]:
    """The shards' rows, in lists of at most ``BROADCAST_BYTES``."""
    held, size = [], 0
    for row in shards.toLocalIterator():
        if held and size + row["bytes"] > BROADCAST_BYTES:
            yield held
            held, size = [], 0
        held.append(row)
        size += row["bytes"]
    if held:
        yield held


def _recount(docs: DataFrame, shards: list) -> DataFrame:
    """``n`` uses of each ``term`` of the given shards by ``lang`` and ``source``, a row or more each."""
    sent = docs.sparkSession.sparkContext.broadcast([(r["lang"], r["shards"], r["shard"], bytes(r["made"])) for r in shards])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = defaultdict(list)
        for lang, total, shard, made in sent.value:
            tables[lang].append((total, shard, PerfectHash.unpacked(made)))
        slots: dict[tuple, np.ndarray] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source, which), counts in slots.items():
                used = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(used), pa.string()), pa.array([source] * len(used), pa.string()),
                     tables[lang][which][2].terms.take(pa.array(used)), pa.array(counts[used])],
                    names=["lang", "source", "term", "n"])
            slots.clear()

        for batch in batches:
            groups: dict[tuple, Counter] = defaultdict(Counter)
            for lang, source, text in zip(*batch.columns):
                if lang.as_py() in tables:
                    groups[lang.as_py(), source.as_py()].update(term_counts(text.as_py()))
            for (lang, source), counts in groups.items():
                words, uses = list(counts), np.fromiter(counts.values(), np.int64, len(counts))
                hashes = term_hashes(words)
                for which, (total, shard, table) in enumerate(tables[lang]):
                    here = np.flatnonzero(hashes % np.uint64(total) == np.uint64(shard))
                    found = table.find([words[i] for i in here], hashes[here])
                    dense = slots.setdefault((lang, source, which), np.zeros(len(table.terms), np.int64))
                    dense[found[found >= 0]] += uses[here[found >= 0]]
                if sum(map(len, slots.values())) > HELD_SLOTS:
                    yield from flush()
        yield from flush()

    return docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
        count, "lang string, source string, term binary, n long")


def _share(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(PARTS * (n + SMOOTHING) / (total + SMOOTHING * terms)), without overflow."""
    wide = (n + SMOOTHING).cast("decimal(20,0)") * F.lit(PARTS).cast("decimal(10,0)")
    return 1 + F.call_function("div", wide, (total + SMOOTHING * terms).cast("decimal(20,0)"))


def _differences(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """For two sources (``a`` < ``b``, numbered within ``lang``) the sum over their terms of how
    much more their shares differ than those of terms that neither uses."""
    tile = F.floor(F.col("k") / TILE)
    meets = F.transform(F.sequence(F.lit(0).cast("long"), F.floor((F.col("s") - 1) / TILE)), lambda other: F.struct(
        F.least(other, tile).alias("x"), F.greatest(other, tile).alias("y")))
    blocks = F.ceil(F.col("v") / BLOCK_TERMS)
    # A row without a term tells each block the share of the terms that a source doesn't use.
    idle = groups.where("v > 0 and s > 1").select(
        "lang", "k", "s", F.lit(None).cast("binary").alias("term"), F.col("unused").alias("p"),
        F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"))
    used = counts.where("s > 1").select("lang", "k", "s", "term", "p", F.pmod(F.xxhash64("term"), blocks).alias("block"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        base = rows[rows["term"].isna()].sort_values("k")
        uses = rows[rows["term"].notna()]
        sources, unused = base["k"].to_numpy(), base["p"].to_numpy()
        column, terms = pd.factorize(uses["term"].map(bytes))
        shares = np.repeat(unused[:, None], len(terms), axis=1)
        shares[np.searchsorted(sources, uses["k"].to_numpy()), column] = uses["p"]
        x, y = rows["x"].iloc[0], rows["y"].iloc[0]
        a, b, more = [], [], []
        for i in np.flatnonzero(sources // TILE == x):
            j = np.flatnonzero((sources // TILE == y) & (sources > sources[i]))
            a.append(np.full(len(j), sources[i]))
            b.append(sources[j])
            more.append(np.abs(shares[j] - shares[i]).sum(axis=1) - len(terms) * np.abs(unused[j] - unused[i]))
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "a": np.concatenate(a), "b": np.concatenate(b),
                             "more": np.concatenate(more)})

    return (idle.unionByName(used).select("*", F.inline(meets)).drop("s").groupBy("lang", "block", "x", "y")
            .applyInPandas(compare, "lang string, a long, b long, more long")
            .groupBy("lang", "a", "b").agg(F.sum("more").alias("more")))


def source_divergence(docs: DataFrame, least: int = 30, top: int = 50, lang_col: str = "lang",
                      source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Distances between the sources of each language, and what each source overuses.

    Terms are runs of letters and non-ASCII characters, A-Z lower-cased; those in fewer than
    ``least`` documents of a language don't count there.  A term's share in a group is
    ``1 + floor(10^9 (count + 5) / (N + 5 V))``, with N uses of all V kept terms.  Returns
    ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: in part ``pair`` every other
    source of the language with the summed differences of shares, in part ``term`` the ``top``
    terms whose share exceeds the language's most.

    Null languages, sources and texts count as empty ones; an empty text still makes its group
    occur; a group without terms has equal shares; repeated rows count each; other columns are
    ignored; an empty table gives no rows.
    """
    texts = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for name, c in
                          (("lang", lang_col), ("source", source_col), ("text", text_col))))
    kept = stored(frequent_terms(texts, least), "frequent_terms")
    sizes = kept.groupBy("lang").agg(F.count("*").alias("v"))
    counts = None
    for shards in _broadcast_groups(stored(_shards(kept, sizes), "term_shards")):
        found = stored(_recount(texts, shards).groupBy("lang", "source", "term").agg(F.sum("n").alias("n")), "term_uses")
        counts = found if counts is None else counts.union(found)
    if counts is None:
        counts = docs.sparkSession.createDataFrame([], "lang string, source string, term binary, n long")

    in_lang = Window.partitionBy("lang")
    groups = (texts.groupBy("lang", "source").count().drop("count")
              .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .join(sizes, "lang", "left").fillna(0, ["total", "v"])
              .withColumns({"k": F.row_number().over(in_lang.orderBy("source")).cast("long") - 1,
                            "s": F.count("*").over(in_lang), "lang_total": F.sum("total").over(in_lang)})
              .withColumn("unused", F.when(F.col("v") > 0, _share(F.lit(0), F.col("total"), F.col("v")))))
    groups = stored(groups, "term_groups")
    uses = (counts.withColumn("lang_n", F.sum("n").over(Window.partitionBy("lang", "term"))).join(groups, ["lang", "source"])
            .withColumns({"p": _share(F.col("n"), F.col("total"), F.col("v")),
                          "q": _share(F.col("lang_n"), F.col("lang_total"), F.col("v"))}))
    uses = stored(uses.select("lang", "source", "k", "s", "v", "term", "p", "q"), "term_shares")

    half = _differences(uses, groups)
    more = half.union(half.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "more"))
    one = groups.select("lang", "source", "v", F.col("k").alias("a"), F.col("unused").alias("p"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("k").alias("b"), F.col("unused").alias("q"))
    apart = (one.join(other, "lang").where("a <> b").join(more, ["lang", "a", "b"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item",
                     F.coalesce(F.col("v") * F.abs(F.col("p") - F.col("q")) + F.col("more"), F.lit(0)).alias("value")))
    overused = uses.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                          (F.col("p") - F.col("q")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = F.row_number().over(order).alias("rank")
    return apart.select("*", ranked).union(
        overused.select("*", ranked).where(F.col("rank") <= top).withColumn("item", F.col("item").cast("string")))
