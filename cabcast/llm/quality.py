"""Quality scores of texts by a generalised additive model with pairwise interactions.

Every text becomes a few numbers about its characters, words and lines.  The model is a sum
of lookup tables, one per number and one for each of a few pairs.  They are learnt by cyclic
boosting: in turn, each table gets a small step along a shallow tree fitted to the current
errors.  Scoring adds table cells, for a whole batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.llm.labelled import TRAINING_ROWS, training_sample
from cabcast.llm.words import word_hashes

#: Bytes of a passage; a text's worst passage counts as well as the whole.
PASSAGE = 512

FEATURES = ("length", "word_length", "upper", "digits", "symbols", "bars", "marks", "runs", "new_words",
            "new_lines", "worst_upper", "worst_symbols", "worst_bars", "worst_digits")

_UPPER, _DIGIT, _SYMBOL, _BAR, _MARK = range(1, 6)
_KIND = np.zeros(256, np.uint8)
_KIND[33:127] = _SYMBOL
_KIND[[*range(97, 123), *map(ord, ".,'-")]] = 0
_KIND[65:91], _KIND[48:58] = _UPPER, _DIGIT
_KIND[ord("|")], _KIND[[ord("!"), ord("?")]] = _BAR, _MARK


def text_features(text: str | None) -> list[float]:
    """The numbers named in FEATURES; all zero for a null or blank text."""
    words = word_hashes(text)
    if not len(words):
        return [0.0] * len(FEATURES)
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    kinds = _KIND[raw]
    starts = np.arange(0, len(raw), PASSAGE)
    passage = np.bincount(kinds + 6 * (np.arange(len(raw)) // PASSAGE), minlength=6 * len(starts)).reshape(-1, 6)
    whole = passage.sum(axis=0) / len(raw)
    # A short last passage is judged as if it were half full, so that a few characters don't decide.
    size = np.maximum(np.diff(np.r_[starts, len(raw)]), min(len(raw), PASSAGE // 2))
    worst = (passage / size[:, None]).max(axis=0)
    lines = [line for line in text.split("\n") if line]
    return [np.log1p(len(raw)), len(raw) / len(words), whole[_UPPER], whole[_DIGIT], whole[_SYMBOL], whole[_BAR],
            whole[_MARK], float((raw[1:] == raw[:-1]).mean()) if len(raw) > 1 else 0.0,
            len(np.unique(words)) / len(words), len(set(lines)) / len(lines),
            worst[_UPPER], worst[_SYMBOL], worst[_BAR], worst[_DIGIT]]


@dataclass
class AdditiveModel:
    """Bin edges per feature, a table per feature and a table per chosen pair of features."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        bins = self._bins(x)
        total = np.full(len(x), self.base)
        for j, table in enumerate(self.tables):
            total += table[bins[:, j]]
        for (i, j), table in self.pairs.items():
            total += table[bins[:, i] * PAIR_BINS // BINS, bins[:, j] * PAIR_BINS // BINS]
        return 1 / (1 + np.exp(-total))

    def _bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(self.edges)], axis=1)


BINS, PAIR_BINS = 64, 8


def _tree_step(gradient: np.ndarray, weight: np.ndarray, leaves: int, penalty: float = 5.0) -> np.ndarray:
    """Newton steps of a tree with up to ``leaves`` leaves over ordered bins."""
    step = np.zeros(len(gradient))
    parts = [(0, len(gradient))]
    g, h = np.r_[0, np.cumsum(gradient)], np.r_[0, np.cumsum(weight)]
    gain = lambda a, b: (g[b] - g[a]) ** 2 / (h[b] - h[a] + penalty)
    while len(parts) < leaves:
        found = [(gain(a, c) + gain(c, b) - gain(a, b), a, c, b) for a, b in parts for c in range(a + 1, b)]
        best = max(found, default=(0,))
        if best[0] <= 1e-9:
            break
        _, a, c, b = best
        parts.remove((a, b))
        parts += [(a, c), (c, b)]
    for a, b in parts:
        step[a:b] = (g[b] - g[a]) / (h[b] - h[a] + penalty)
    return step


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 120, rate: float = 0.15, pairs: int = 4) -> AdditiveModel:
    """Fit by cyclic boosting: first the single tables, then those of the pairs whose cells
    explain most of what is left.  With labels of one kind or none the score is constant."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = AdditiveModel(float(np.log(share / (1 - share))), [], [np.zeros(BINS) for _ in FEATURES], {})
    for j in range(len(FEATURES)):
        cuts = np.quantile(x[:, j], np.linspace(0, 1, BINS + 1)[1:-1]) if len(x) else np.zeros(BINS - 1)
        model.edges.append(cuts)
    if not 0 < y.sum() < len(y):
        return model
    bins = model._bins(x)
    total = np.full(len(y), model.base)

    def errors():
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for j in range(len(FEATURES)):
            e, w = errors()
            step = rate * _tree_step(np.bincount(bins[:, j], e, BINS), np.bincount(bins[:, j], w, BINS), 4)
            model.tables[j] += step
            total += step[bins[:, j]]
    coarse = bins * PAIR_BINS // BINS
    cells = {p: coarse[:, p[0]] * PAIR_BINS + coarse[:, p[1]] for p in combinations(range(len(FEATURES)), 2)}
    e, w = errors()
    left = {p: (np.bincount(c, e) ** 2 / (np.bincount(c, w) + 5)).sum() for p, c in cells.items()}
    chosen = sorted(left, key=left.get, reverse=True)[:pairs]
    model.pairs = {p: np.zeros((PAIR_BINS, PAIR_BINS)) for p in chosen}
    for _ in range(rounds // 4):
        for p in chosen:
            e, w = errors()
            g = np.bincount(cells[p], e, PAIR_BINS ** 2).reshape(PAIR_BINS, -1)
            h = np.bincount(cells[p], w, PAIR_BINS ** 2).reshape(PAIR_BINS, -1)
            # A tree of depth two: split the first feature, then the second within each half.
            halves = _tree_step(g.sum(axis=1), h.sum(axis=1), 2)
            step = np.zeros_like(g)
            for rows in (halves == halves[0], halves != halves[0]):
                if rows.any():
                    step[rows] = _tree_step(g[rows].sum(axis=0), h[rows].sum(axis=0), 2)
            model.pairs[p] += rate * step
            total += (rate * step).ravel()[cells[p]]
    return model


def _features(docs: DataFrame, passed: str) -> DataFrame:
    """``passed`` (an integer column) and the text's numbers as one array."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [text_features(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.list_(pa.float64()))],
                                             names=[passed, "features"])

    return docs.select(F.col(passed).cast("long").alias(passed), "text").mapInArrow(
        build, f"{passed} long, features array<double>")


def train_quality_model(docs: DataFrame, labels: DataFrame, label: str = "quality", folds: int = 5,
                        held_out: int = 0, rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit the model on at most ``rows`` labelled documents outside the held-out fold."""
    sample = _features(training_sample(docs, labels, label, folds, held_out, rows), "label").toPandas()
    x = np.array(sample["features"].tolist(), float).reshape(-1, len(FEATURES))
    order = np.lexsort(np.c_[x, sample["label"]].T)  # the same sums for any order of rows
    return fit(x[order], sample["label"].to_numpy(float)[order])


def quality_scores(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row of ``docs``.

    Null, empty and blank texts count as texts whose numbers are all zero.  Repeated rows
    and null ids are scored like any other; other columns are ignored; an empty table gives
    no rows.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = np.array([text_features(text.as_py()) for text in batch.column(1)], float)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(x))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        build, "doc_id long, score double")
