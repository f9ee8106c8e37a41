"""Context-triggered piecewise hashes: fingerprints that stay alike when a text is edited.

A rolling hash of the last few bytes decides where a text is cut, so an edit moves only the
cuts near it.  Each piece gives one symbol; the symbols in order are the fingerprint.  There
is one sequence for the block size that suits the text's length and one for twice that size,
so that fingerprints of texts up to about twice as long can be compared, by edit distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.llm.storage import stored
from cabcast.llm.words import byte_hash_sums, mixed

#: Bytes that the rolling hash sees, pieces that a text is cut into on average at most, and
#: bytes of the smallest block.
WINDOW, PIECES, SMALLEST_BLOCK = 7, 64, 4
_DIGITS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


def fingerprint(text: str) -> str:
    """``block:symbols:symbols`` with two characters a symbol; an empty text has no symbols."""
    data = text.encode("utf-8", "surrogatepass")
    block = SMALLEST_BLOCK
    while len(data) > PIECES * block:
        block *= 2
    if not data:
        return f"{block}::"
    sums, inverse = byte_hash_sums(data)
    rolled = mixed((sums[WINDOW:] - sums[:-WINDOW]) * inverse[:max(len(sums) - WINDOW, 0)]) if len(data) >= WINDOW else sums[:0]
    series = []
    for size in (block, 2 * block):
        cuts = np.flatnonzero((rolled & np.uint64(size - 1)) == 0) + WINDOW
        edges = np.unique(np.r_[0, cuts, len(data)])
        pieces = mixed((sums[edges[1:]] - sums[edges[:-1]]) * inverse[edges[:-1]])
        symbols = np.stack([_DIGITS[(pieces >> np.uint64(s)) & np.uint64(63)] for s in (40, 50)], axis=1)
        series.append(symbols.tobytes().decode())
    return f"{block}:{series[0]}:{series[1]}"


def _alike(a: str, b: str) -> float:
    """1 minus the edit distance (insertions and deletions) over the most it can be."""
    x = [a[i:i + 2] for i in range(0, len(a), 2)]
    y = [b[i:i + 2] for i in range(0, len(b), 2)]
    if not x or not y:
        return 0.0
    where: dict[str, int] = {}
    for i, symbol in enumerate(x):
        where[symbol] = where.get(symbol, 0) | 1 << i
    # The longest common subsequence, a whole row of the table in one integer.
    full = row = (1 << len(x)) - 1
    for symbol in y:
        hit = row & where.get(symbol, 0)
        row = ((row + hit) | (row - hit)) & full
    common = len(x) - row.bit_count()
    return 2 * common / (len(x) + len(y))


def likeness(a: str, b: str) -> float:
    """How alike two fingerprints are, from 0 to 1; 1 for equal ones, and 0 if their block
    sizes are more than a factor of two apart."""
    if a == b:
        return 1.0
    (m, *x), (n, *y) = a.split(":"), b.split(":")
    m, n = int(m), int(n)
    if m == n:
        return max(_alike(x[0], y[0]), _alike(x[1], y[1]))
    if m == 2 * n:
        return _alike(x[0], y[1])
    return _alike(x[1], y[0]) if n == 2 * m else 0.0


_RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, an edited version of it, and compare them.

    The edited text has its last third replaced by the start of the next document's text, in
    descending order of ``doc_id``; after the last document comes the first.  Returns one row
    per row of ``docs``: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (likeness to the edited and to
    the next text).  Null texts count as empty.  Rows with equal ids follow one another in
    order of their texts; null ids come last.  A lone row is its own successor, an empty
    table gives no rows, and other columns are ignored.

    The table is sorted once, by range.  Each task pairs neighbours in its range; the rows at
    its two ends are kept aside and paired afterwards, two for each task.
    """

    def judged(rows: list[tuple]) -> pa.RecordBatch:
        """rows: (id, text, fingerprint, next text, next fingerprint)."""
        out = []
        for doc_id, text, own, after, following in rows:
            third = len(text) // 3
            edited = text[:len(text) - third] + after[:third]
            changed = fingerprint(edited)
            out.append((doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                        own, changed, likeness(own, changed), likeness(own, following)))
        columns = list(zip(*out)) or [()] * 7
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          names=[field.split()[0] for field in _RESULT.split(", ")])

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                yield doc_id.as_py(), text.as_py() or ""

    def marked(batch: pa.RecordBatch, edge: str | None, text: str | None) -> pa.RecordBatch:
        n = batch.num_rows
        return pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([edge] * n, pa.string()), pa.array([text] * n, pa.string())],
            names=[*batch.schema.names, "edge", "text"])

    def end_row(doc_id, text, edge: str) -> pa.RecordBatch:
        empty = judged([(doc_id, "", fingerprint(""), "", fingerprint(""))])
        return marked(empty, edge, text)

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, held = None, []
        for doc_id, text in texts(batches):
            own = fingerprint(text)
            if before is None:
                yield end_row(doc_id, text, "first")
            else:
                held.append((*before, text, own))
                if len(held) == 500:
                    yield marked(judged(held), None, None)
                    held = []
            before = doc_id, text, own
        if held:
            yield marked(judged(held), None, None)
        if before is not None:
            yield end_row(before[0], before[1], "last")

    def between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = last = None
        for batch in batches:
            for doc_id, text, edge in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if edge == "last":
                    last = doc_id, text, fingerprint(text)
                    continue
                start = text if start is None else start
                if last:
                    yield judged([(*last, text, fingerprint(text))])
        if last:
            yield judged([(*last, start, fingerprint(start))])

    order = [F.desc_nulls_last("doc_id"), F.col("text")]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    paired = stored(rows.repartitionByRange(F.desc_nulls_last("doc_id")).sortWithinPartitions(*order)
                    .mapInArrow(within, _RESULT + ", edge string, text string"), "fingerprints")
    ends = (paired.where("edge is not null").select("doc_id", "text", "edge").repartition(1)
            .sortWithinPartitions(F.desc_nulls_last("doc_id"), "edge").mapInArrow(between, _RESULT))
    return paired.where("edge is null").drop("edge", "text").union(ends)
