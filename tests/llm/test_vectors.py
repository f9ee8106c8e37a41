"""Vector codes and nearest neighbours against brute force, on made-up vectors."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabcast.llm import nearest, vector_codes as codes_module
from cabcast.llm.nearest import nearest_neighbours
from cabcast.llm.vector_codes import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label string, vector string, near int, rank int"


def _table(spark, rows):
    return spark.createDataFrame([(i, v, label, "x", 1, 2) for i, v, label in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 8))
    made = [(i, (centres[rng.integers(30)] + 0.2 * rng.normal(size=8)).astype("float32").tolist(), str(rng.choice(["a", "b"])))
            for i in range(1500)]
    made += [(i, made[7][1], None) for i in range(1500, 1700)]
    return [*made, made[3], (1800, None, "a"), (1801, [1.0, None, *[0.0] * 6], "a"), (1802, [math.nan] * 8, "a"),
            (1803, [math.inf] * 8, "a"), (1804, [1.0, 2.0, 3.0, 4.0], "a"), (1805, [], "a")]


def _usable(rows):
    return [(i, v, label) for i, v, label in rows
            if v and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v)]


def _brute_codes(rows, entries, rounds):
    rows = sorted(_usable(rows), key=lambda r: (r[0], r[1]))
    points = np.array([np.floor(np.array(v) * 1024) for _, v, _ in rows]).astype(np.int64).reshape(len(rows), 4, 2)
    books = points[:entries].transpose(1, 0, 2).copy()
    for last in [*[False] * rounds, True]:
        squares = ((points[:, :, None] - books[None]) ** 2).sum(axis=3)
        best = squares.argmin(axis=2)
        for p in range(4):
            for e in set(best[:, p].tolist()) if not last else ():
                books[p, e] = points[best[:, p] == e, p].sum(axis=0) // (best[:, p] == e).sum()
    errors, by_label = squares.min(axis=2).sum(axis=1), defaultdict(int)
    for (_, _, label), error in zip(rows, errors):
        by_label[label] += int(error)
    return sorted((i, "".join(f"{b:02x}" for b in found), int(error), by_label[label])
                  for (i, _, label), found, error in zip(rows, best, errors)), books


@pytest.mark.parametrize("entries, closest", [(256, 16), (20, 3), (1, 16)])
def test_codes_equal_plain_k_means(spark, rows, monkeypatch, entries, closest):
    monkeypatch.setattr(codes_module, "CLOSEST", closest)
    found, books = vector_codes(_table(spark, rows), entries=entries, rounds=6)
    expected, expected_books = _brute_codes(rows, entries, 6)
    assert sorted(map(tuple, found.collect())) == expected
    assert (books == expected_books).all()


def test_most_vectors_keep_their_entry_without_all_distances(spark, rows, monkeypatch):
    computed = []
    measured = codes_module.Bounds.measured.__func__
    monkeypatch.setattr(codes_module.Bounds, "measured", classmethod(
        lambda cls, points, entries, b: computed.append(len(points)) or measured(cls, points, entries, b)))
    points = np.array([v for _, v, _ in _usable(rows)], float) * 1024 // 1
    points = points.astype(np.int64)
    bounds, _ = codes_module.Bounds.measured(points, points[:40], 8)
    entries = points[:40] + 3
    own, _ = bounds.settle(points, entries, np.full(40, 10))
    squares = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    assert (own == squares.min(axis=1)).all() and (bounds.near[:, 0] == squares.argmin(axis=1)).all()
    assert sum(computed[1:]) < len(points) / 2


def test_codes_of_an_empty_table(spark):
    assert vector_codes(_table(spark, []))[0].collect() == []


def _brute_neighbours(rows, k):
    rows = [r for r in _usable(rows) if r[0] is not None and any(r[1])]
    ids, points = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)
    out = {}
    for i in sorted(set(ids[ids % 20 == 0].tolist())):
        far = np.sqrt(((points - points[ids == i][0]) ** 2).sum(axis=1))
        others = np.flatnonzero(ids != i)
        best = others[np.lexsort((ids[others], far[others]))][:k]
        out[i] = list(zip(ids[best].tolist(), far[best].tolist()))
    return out


@pytest.mark.parametrize("segment, block", [(4096, 20_000), (300, 7)])
def test_neighbours_are_nearly_those_of_brute_force(spark, rows, monkeypatch, segment, block):
    monkeypatch.setattr(nearest, "SEGMENT", segment)
    monkeypatch.setattr(nearest, "BLOCK", block)
    rows = [*rows, (1820, [0.0] * 8, "a"), (None, rows[0][1], "a")]
    expected, found = _brute_neighbours(rows, 10), defaultdict(list)
    for r in nearest_neighbours(_table(spark, rows), F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    assert set(found) == set(expected)
    same = 0
    for i, near in found.items():
        assert [n[0] for n in near] == list(range(1, 11))
        assert [n[1:] for n in near] == sorted((n[1:] for n in near), key=lambda n: (n[1], n[0]))
        same += len({n[1] for n in near} & {e[0] for e in expected[i]})
    assert same >= 0.95 * 10 * len(expected)


def test_few_vectors_are_all_found(spark, rows):
    found = nearest_neighbours(_table(spark, rows[:6]), F.col("vec_id") == 0).collect()
    assert sorted(r["vec_id"] for r in found) == [1, 2, 3, 4, 5]
    assert nearest_neighbours(_table(spark, rows[:1]), F.col("vec_id") == 0).collect() == []
    assert nearest_neighbours(_table(spark, []), F.col("vec_id") == 0).collect() == []
