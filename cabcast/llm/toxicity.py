"""Toxicity scores of texts, with disguised words restored first.

A noisy-channel model reads disguised spellings: each character may stand for itself or for
the letters it imitates, a doubled letter for one or two, and a gap for a word boundary or for
nothing; a character language model of the whole corpus picks the likeliest reading (Viterbi).  A lexicon of words and word stems,
learnt from labelled documents, then scores the restored text, allowing for its length.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lengths of the stems that count beside whole words.
STEMS = (4, 5, 6)
#: A word enters the lexicon if, by the lower end of a confidence interval this many standard
#: errors wide, more than ENTRY of its uses are in toxic texts.
CONFIDENCE, ENTRY = 2.6, 0.35

#: Share of gaps and doubled letters that are taken to be put in by mistake or on purpose.
SLIP = 0.05

#: Letters that a character imitates.
IMITATES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "bg", "7": "t", "8": "b", "9": "g", "2": "z",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c", "£": "l",
}
_DISGUISE = "".join(IMITATES)
_EDGE = ".,;:!?\"'()[]{}*#%&$|+-_/<>~`=\\"
#: Marks that imitate no letter part words.
_GAPS = sorted(set(_EDGE + "\u2013\u2014\u2026\u201c\u201d\u201e\u2018\u2019\u00ab\u00bb") - set(_DISGUISE))
_SINGLES = re.compile(r"(?<!\S)\S \S(?!\S)")
_RUNS = re.compile(r"(.)\1*", re.S)
_DOUBLED = re.compile(r"([^\W\d_])\1")
_SYMBOLS = 28  # a to z, any other letter, and everything between words


def _letter_code(char: str) -> int:
    return ord(char) - 97 if "a" <= char <= "z" else 26 if char.isalpha() else 27


_CODES = np.full(256, 27, np.int64)
_CODES[97:123] = _CODES[65:91] = np.arange(26)
_CODES[128:] = 26


#: Classes of characters that the reading of a gap can depend on: a to z, each disguise, other
#: digits, other letters, and all others; the space is the last one.
_CLASSES = [*"abcdefghijklmnopqrstuvwxyz", *IMITATES, "\u0660", "\u00e4", "\u00a7", " "]
_OTHER_DIGIT, _OTHER_LETTER, _OTHER, _SPACE = range(len(_CLASSES) - 4, len(_CLASSES))


_BASE = len(_CLASSES)
_DIGITS = np.array([char.isdigit() for char in _CLASSES])
#: The first and the last letter that each class may stand for.
_READINGS = [np.array([_letter_code(IMITATES.get(char, char)[k]) for char in _CLASSES]) for k in (0, -1)]


@lru_cache(maxsize=1)
def _class_of() -> np.ndarray:
    """The class of every character up to U+FFFF; those beyond count as U+FFFF."""
    classes = np.array([_OTHER_DIGIT if c.isdigit() else _OTHER_LETTER if c.isalpha() else _OTHER for c in map(chr, range(1 << 16))])
    for k, char in enumerate(_CLASSES[:-4]):
        classes[ord(char)] = k
    classes[32] = _SPACE
    return classes


@lru_cache(maxsize=1)
def _parts_words() -> np.ndarray:
    """Whether each character up to U+FFFF counts as a gap."""
    parts = np.zeros(1 << 16, bool)
    parts[[ord(c) for c in _GAPS]] = True
    return parts


def _pieces(text: str) -> list[str]:
    """What ``text`` consists of between its gaps."""
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    chars = np.where(_parts_words()[np.minimum(chars, 0xFFFF)], np.uint32(32), chars)
    return chars.tobytes().decode("utf-32-le", "surrogatepass").split()


def letter_counts(docs: DataFrame) -> np.ndarray:
    """How often each three successive letters occur in all texts, word edges included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SYMBOLS ** 3, np.int64)
        for batch in batches:
            for text in batch.column(0):
                codes = np.r_[27, 27, _CODES[np.frombuffer((text.as_py() or "").encode("utf-8", "surrogatepass"), np.uint8)], 27]
                total += np.bincount((codes[:-2] * _SYMBOLS + codes[1:-1]) * _SYMBOLS + codes[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["code", "n"])

    found = (docs.select("text").mapInArrow(count, "code long, n long")
             .groupBy("code").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(_SYMBOLS ** 3)
    counts[found["code"].to_numpy(np.int64)] = found["n"]
    return counts.reshape(_SYMBOLS, _SYMBOLS, _SYMBOLS)


class Restorer:
    """Reads disguised words under a letter model."""

    def __init__(self, counts: np.ndarray):
        pair = counts.sum(axis=2, keepdims=True)
        by_last = counts.sum(axis=0)
        fallback = (by_last + 0.1) / (by_last.sum(axis=1, keepdims=True) + 0.1 * _SYMBOLS)
        cost = -np.log((counts + 2 * fallback[None]) / (pair + 2)).astype(np.float64)
        # The price of leaving out a written gap or letter: what a symbol costs on average, and
        # that slips are rare.
        self._prepare(cost, float((counts * cost).sum() / max(counts.sum(), 1)) - math.log(SLIP))

    def _prepare(self, cost: np.ndarray, omission: float) -> None:
        self.cost, self.omission, self.table = cost, omission, cost.tolist()
        self.read = lru_cache(maxsize=50_000)(self._read)
        self.alone = lru_cache(maxsize=50_000)(self._alone)
        self.token = lru_cache(maxsize=100_000)(self._token)
        self.options = lru_cache(maxsize=10_000)(self._options)
        # Answers of _may_be_none, -1 for those not needed yet.
        self.gaps = np.full(_BASE ** 4, -1, np.int8)

    def __reduce__(self):
        return _restorer, (self.cost, self.omission)

    def _read(self, written: str) -> str:
        """The likeliest plain words behind ``written``, parted by spaces."""
        table = self.table
        best: dict[tuple[int, int], tuple[float, tuple | None]] = {(27, 27): (0.0, None)}
        for match in _RUNS.finditer(written):
            start, end = match.span()
            char = written[start]
            if char == " ":
                # Between letters set apart one by one a gap says nothing; elsewhere it was meant.
                apart = (start < 2 or written[start - 2] == " ") and (end + 1 >= len(written) or written[end + 1] == " ")
                options = [("", 27, False, 0.0 if apart else self.omission), (" ", 27, False, 0.0)]
            else:
                options = self.options(char, min(end - start, 3))
            following: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (cost, text) in best.items():
                after = table[a][b]
                for letters, code, twice, price in options:
                    c, state = cost + price, (a, b)
                    if letters and (b != 27 or letters != " "):
                        c, state = c + after[code], (b, code)
                        if twice:
                            c, state = c + table[b][code][code], (code, code)
                    known = following.get(state)
                    if known is None or c < known[0]:
                        following[state] = c, (text, letters) if letters else text
            best = following
        _, text = min(((cost + (self.table[a][b][27] if b != 27 else 0.0), text) for (a, b), (cost, text) in best.items()),
                      key=lambda found: found[0])
        letters = []
        while text:
            text, last = text
            letters.append(last)
        return " ".join("".join(reversed(letters)).split())

    def _options(self, char: str, length: int) -> list[tuple[str, int, bool, float]]:
        """What ``length`` equal characters (3: or more) may stand for: the letters, the code of each, whether
        there are two, and the price.  They stand for one or two; two of them rather for two."""
        options = [(letter * n, _letter_code(letter), n == 2, self.omission if n < length == 2 else 0.0)
                   for letter in IMITATES.get(char, char) for n in range(1, min(length, 2) + 1)]
        return [*options, (" ", 27, False, 0.0)] if char in _EDGE else options

    def _may_be_none(self, around: np.ndarray) -> np.ndarray:
        """Whether gaps may be none, by the classes of the two characters before and behind each.

        With two letters on each side the model needs no more to decide; single ones are left to
        ``_alone``."""
        joined = parted = np.inf
        for a, b, c, d in product(_READINGS, repeat=4):
            a, b, c, d = a[around[0]], b[around[1]], c[around[2]], d[around[3]]
            joined = np.minimum(joined, self.cost[a, b, c] + self.cost[b, c, d])
            parted = np.minimum(parted, self.cost[a, b, 27] + self.cost[b, 27, c] + self.cost[27, c, d])
        return (joined + self.omission < parted) & ~_DIGITS[around].all(axis=0) & (around != _SPACE).all(axis=0)

    def _open_gaps(self, pieces: list[str]) -> tuple[list[int], list[int]]:
        """The numbers of the gaps behind ``pieces`` that may be none, and those of single characters."""
        text = np.frombuffer(f"  {' '.join(pieces)}  ".encode("utf-32-le", "surrogatepass"), np.uint32)
        classes = _class_of()[np.minimum(text, 0xFFFF)]
        spaces = np.flatnonzero(classes == _SPACE)
        singles, gaps = np.flatnonzero(np.diff(spaces[1:-1]) == 2), spaces[2:-2]
        keys = ((classes[gaps - 2] * _BASE + classes[gaps - 1]) * _BASE + classes[gaps + 1]) * _BASE + classes[gaps + 2]
        answers = self.gaps[keys]
        if (answers < 0).any():
            new = np.unique(keys[answers < 0])
            self.gaps[new] = self._may_be_none(np.stack([new // _BASE ** k % _BASE for k in (3, 2, 1, 0)]))
            answers = self.gaps[keys]
        return np.flatnonzero(answers).tolist(), singles.tolist()

    def _alone(self, left: str, letter: str, right: str) -> tuple[bool, bool]:
        """Whether a single character belongs to the longer word before it, and to that behind."""
        written = [part for part in (left, letter, right) if part]
        read = self._read(" ".join(written)).split()
        if letter.isdigit() or len(read) == len(written):
            return False, False
        before = bool(left) and (len(read) == 1 or len(read[0]) > len(left))
        return before, bool(right) and (len(read) == 1 or not before)

    def _joinable(self, pieces: list[str]) -> Iterator[str]:
        """The stretches of ``pieces`` in which gaps are none, or may be between single characters."""
        joined, singles = self._open_gaps(pieces)
        gaps = set(joined)
        for k in singles:
            before, after = pieces[k - 1] if k else "", pieces[k + 1] if k + 1 < len(pieces) else ""
            joins = (len(before) > 0, len(after) > 0) if len(before) == 1 or len(after) == 1 else self.alone(before[-2:], pieces[k], after[:2])
            gaps.update(compress((k - 1, k), joins))
        first = last = None
        for k in sorted(gaps):
            if last is not None and k != last + 1:
                yield " ".join(pieces[first:last + 2])
                first = k
            first, last = k if first is None else first, k
        if last is not None:
            yield " ".join(pieces[first:last + 2])

    def _misspelt(self, word: str) -> bool:
        """Whether some doubled letter of a plain word may stand for one."""
        if not _DOUBLED.search(word):
            return False
        t = self.table
        for match in _DOUBLED.finditer(word):
            k = match.start()
            after = word[k + 2:k + 4]
            if after[:1] == word[k] or len(after) == 2 and after[0] == after[1]:
                return True
            b, c, d = (_letter_code(x) if x else 27 for x in (word[k - 1:k], word[k], after[:1]))
            if t[b][c][d] + self.omission < t[b][c][c] + t[c][c][d]:
                return True
        return False

    def words(self, text: str) -> set[str]:
        """The distinct lower-case words of ``text``, as written and disguised ones as read."""
        text = text.lower()
        found = set()
        for stretch in self._joinable(_pieces(text)):
            plain = stretch.replace(" ", "")
            if plain.isalpha() and not _SINGLES.search(stretch) and not self._misspelt(plain):
                found.add(plain)
            elif any(map(str.isalpha, plain)):
                found.update(self.read(stretch).split())
        found.update(chain.from_iterable(map(self.token, set(text.split()))))
        found.discard("")
        return found

    def _token(self, token: str) -> list[str]:
        """The words that a token without gaps stands for, as written and as read."""
        found = []
        if not token.isalpha():
            core = token.strip(_EDGE)
            if not core.isalpha():
                for part in re.split(r"[^\w@$!|+€(£]+", token.rstrip(_EDGE)):
                    if part and not part.isdigit():
                        found += [part] if part.isalpha() and not self._misspelt(part) else self._read(part).split()
                return found
            # Marks at a word's ends may be letters too: "$tupid".
            if token[0] in IMITATES and token[0] != token[-1]:
                found += self._read(token.rstrip(_EDGE)).split()
            token = core
        if self._misspelt(token):
            found += self._read(token).split()
        return [*found, token]


def _restorer(cost: np.ndarray, omission: float) -> Restorer:
    made = Restorer.__new__(Restorer)
    made._prepare(cost, omission)
    return made


def _entries(word: str) -> list[str]:
    """What a word can match in the lexicon: itself, and its stems, marked by a dash."""
    return [word, *(word[:n] + "-" for n in STEMS if len(word) >= n)]


def decoded(docs: DataFrame, restorer: Restorer, kept: str) -> DataFrame:
    """The column ``kept`` of ``docs``, the ``text`` and the distinct ``words`` read in it."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [sorted(restorer.words(text.as_py() or "")) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(words, pa.list_(pa.string()))], names=[kept, "text", "words"])

    return docs.select(F.col(kept).cast("long").alias(kept), "text").mapInArrow(build, f"{kept} long, text string, words array<string>")


def _uses(sample: DataFrame, only: frozenset[str] | None) -> DataFrame:
    """In how many contexts the entries of ``only`` (null: all) are used, by label.

    A context is the word before, so that copies of one document count once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries_of = lru_cache(maxsize=100_000)(lambda word: [e for e in _entries(word) if only is None or e in only])
        for batch in batches:
            entries, contexts, labels = [], [], []
            for label, text, read in zip(*batch.columns):
                words = [w.strip(_EDGE) for w in text.as_py().lower().split()]
                seen = {(e, before) for before, word in set(zip(["", *words], words)) if word.isalpha() for e in entries_of(word)}
                seen |= {(e, "") for word in set(read.as_py()).difference(words) for e in entries_of(word)}
                entries += [e for e, _ in seen]
                contexts += [c for _, c in seen]
                labels += [label.as_py()] * len(seen)
            yield pa.RecordBatch.from_arrays([pa.array(entries, pa.string()), pa.array(contexts, pa.string()),
                                              pa.array(labels, pa.int32())], names=["entry", "context", "label"])

    return (sample.select("label", "text", "words").mapInArrow(count, "entry string, context string, label int")
            .distinct().groupBy("entry", "label").count())


def learn_lexicon(sample: DataFrame) -> dict[str, float]:
    """Words and stems with the share of their uses that is toxic, cautiously estimated from
    a decoded, labelled sample."""
    fewest = math.ceil(CONFIDENCE ** 2 * ENTRY / (1 - ENTRY))
    toxic = {r["entry"]: r["count"] for r in
             _uses(sample.where("label = 1"), None).where(F.col("count") >= fewest).collect()}
    clean = {r["entry"]: r["count"] for r in _uses(sample.where("label = 0"), frozenset(toxic)).collect()}
    lexicon = {}
    for entry, hits in toxic.items():
        n = hits + clean.get(entry, 0)
        share, z = hits / n, CONFIDENCE
        low = (share + z * z / (2 * n) - z * math.sqrt(share * (1 - share) / n + z * z / (4 * n * n))) / (1 + z * z / n)
        if low > ENTRY:
            lexicon[entry] = low
    return lexicon


def _weigher(lexicon: dict[str, float]):
    """A function of a word: how strongly its lexicon entries speak for toxicity."""

    def weight(word: str) -> float:
        return -math.log(1 - max((lexicon[e] for e in _entries(word) if e in lexicon), default=0.0))

    return lru_cache(maxsize=100_000)(weight)


def _evidence(docs: DataFrame, restorer: Restorer, lexicon: dict[str, float]) -> DataFrame:
    """``doc_id``, how strongly lexicon words speak for toxicity, and the number of distinct words."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = _weigher(lexicon)
        for batch in batches:
            evidence, sizes = [], []
            for text in batch.column(1):
                words = restorer.words(text.as_py() or "")
                evidence.append(math.fsum(map(weight, words)))
                sizes.append(len(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(evidence, pa.float64()), pa.array(sizes, pa.float64())],
                names=["doc_id", "evidence", "words"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        build, "doc_id long, evidence double, words double")


def calibrate(sample: DataFrame, lexicon: dict[str, float]) -> list[float]:
    """Weights (constant, evidence, log of the word count) that turn evidence into the chance
    of being toxic: a logistic regression over the bounded, decoded sample."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = _weigher(lexicon)
        for batch in batches:
            words = [w.as_py() for w in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([math.fsum(map(weight, w)) for w in words], pa.float64()),
                 pa.array(list(map(float, map(len, words))), pa.float64())], names=["label", "evidence", "words"])

    rows = sample.select("label", "words").mapInArrow(build, "label long, evidence double, words double")
    rows = rows.toPandas().sort_values(["label", "evidence", "words"])
    x = np.c_[np.ones(len(rows)), rows["evidence"], np.log1p(rows["words"])]
    y, weights = rows["label"].to_numpy(float), np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        pull = x.T @ (y - p) - 0.01 * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(3), pull)
        weights += step * min(1, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return weights.tolist()


def toxicity_scores(docs: DataFrame, restorer: Restorer, lexicon: dict[str, float],
                    weights: list[float]) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) of every row of ``docs``.

    Null, empty and blank texts count as texts without words.  Repeated rows and null ids are
    scored like any other; other columns are ignored; an empty table gives no rows.
    """
    constant, evidence, length = weights
    total = F.lit(constant) + evidence * F.col("evidence") + length * F.log1p("words")
    return _evidence(docs, restorer, lexicon).select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))
