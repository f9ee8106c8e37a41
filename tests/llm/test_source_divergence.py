"""Differences between sources against SQL, and the perfect hashes they are counted with.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter

import duckdb
import pytest

from cabcast.llm import divergence
from cabcast.llm.divergence import source_divergence, term_counts
from cabcast.llm.divergence_sql import SOURCE_DIFFERENCES_SQL
from cabcast.llm.perfect_hash import PerfectHash, term_hashes
from cabcast.llm.queries import source_differences

DOCS = "doc_id long, text string, lang string, source string, v long, term string"


def _expected(docs, least: int = 30, top: int = 50) -> list[tuple]:
    """The result worked out with Python's unbounded whole numbers."""
    rows = [(lang or "", source or "", term_counts((text or "").encode())) for _, text, lang, source, _, _ in docs]
    out = []
    for lang in {r[0] for r in rows}:
        found = Counter(t for la, _, c in rows if la == lang for t in c)
        kept = [t for t, n in found.items() if n >= least]
        uses = {s: Counter() for la, s, _ in rows if la == lang}
        for la, source, c in rows:
            if la == lang:
                uses[source].update(c)
        whole = sum(uses.values(), Counter())

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p, q = {s: shares(c) for s, c in uses.items()}, shares(whole)
        for s in uses:
            pairs = [(o, sum(abs(p[s][t] - p[o][t]) for t in kept)) for o in uses if o != s]
            terms = [(t, p[s][t] - q[t]) for t in kept if uses[s][t] and p[s][t] > q[t]]
            pairs.sort(key=lambda x: (-x[1], x[0].encode()))
            terms.sort(key=lambda x: (-x[1], x[0]))
            out += [(lang, s, "pair", o, v, k) for k, (o, v) in enumerate(pairs, 1)]
            out += [(lang, s, "term", t.decode(), v, k) for k, (t, v) in enumerate(terms[:top], 1)]
    return sorted(out)


@pytest.fixture
def docs():
    rng = random.Random(3)
    words = ["Taxi", "zone", "été", "x1y", "naïve", "Ride-share", "ZONE", "fare", "über", "日本", "tip"]
    rows = [(i, " ".join(rng.choice(words) + rng.choice(["", ",", "\n"]) for _ in range(rng.randrange(60))),
             rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", None, "ä"]), i, "x") for i in range(200)]
    return [*rows, rows[0], (900, None, "en", "silent", 1, None), (901, "", "tiny", "a", 1, None), (902, "lone", "tiny", "b", 1, None),
            (None, "taxi " * 20_000, "en", "a", 1, None)]


def test_equals_brute_force(spark, docs):
    table = spark.createDataFrame(docs, DOCS)
    assert sorted(map(tuple, source_divergence(table).collect())) == _expected(docs)


def test_many_small_broadcasts_blocks_and_tiles_change_nothing(spark, docs, monkeypatch):
    for name, value in {"SHARD_TERMS": 3, "BROADCAST_BYTES": 1, "BLOCK_TERMS": 2, "TILE": 2, "HELD_TERMS": 4, "HELD_SLOTS": 2, "PIECE": 7}.items():
        monkeypatch.setattr(divergence, name, value)
    table = spark.createDataFrame(docs, DOCS)
    assert sorted(map(tuple, source_divergence(table, least=5, top=3).collect())) == _expected(docs, 5, 3)


def test_empty_table_gives_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], DOCS)).collect() == []


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, which):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{data_root}/{which}/documents.parquet'")
    found = source_differences(spark, f"{data_root}/{which}")
    assert sorted(map(tuple, found.collect())) == sorted(con.execute(SOURCE_DIFFERENCES_SQL).fetchall())


def test_perfect_hash_gives_every_term_its_own_slot_and_no_other_word_any():
    terms = [f"t{i}".encode() for i in range(5000)]
    table = PerfectHash.unpacked(PerfectHash.build(terms).packed())
    assert sorted(table.find(terms, term_hashes(terms))) == list(range(5000))
    others = [f"u{i}".encode() for i in range(5000)]
    assert set(table.find(others, term_hashes(others))) == {-1}
    # Words that collide on every level are looked up by themselves.
    table.levels, table.before, table.rest = [], [], {t: i for i, t in enumerate(terms)}
    assert list(table.find(terms[:3] + others[:1], term_hashes(terms[:4]))) == [0, 1, 2, -1]
