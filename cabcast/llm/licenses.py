"""Find the licence of every file of a source tree.

Each line, paragraph and comment of a file, and the file as a whole, is compared with licence
templates (full texts, standard headers and short notices) by the cosine of their sparse TF-IDF
vectors.  A file without a licence of its own inherits that of the
licence file in its nearest ancestor directory, found by joining on the ancestors' paths.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.llm.storage import small, stored

#: Short notices that name a licence; ``common_licenses`` has the full texts and headers too.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
}
#: Cosine from which a text counts as a notice.
LIKENESS = 0.8

_WORD = re.compile(r"[^\W_]+(?:[.+-][^\W_]+)*")
#: Lines that name the owner, which differ between files under one licence.
_OWNER = re.compile(r"^\W*(?:copyright\b|\(c\)|©|all rights reserved).*$", re.I | re.M)
#: Comments: between marks, or successive lines that start with one.
_COMMENT = re.compile(r"/\*.*?\*/|<!--.*?-->|\"{3}.*?\"{3}|'{3}.*?'{3}"
                      r"|(?:^[ \t]*(?:#|//|--|;|%|\*|dnl\b|rem\b)[^\n]*(?:\n|\Z))+", re.S | re.M | re.I)
#: Between paragraphs: lines without letters or digits.
_GAP = re.compile(r"\n(?:[^\w\n]*\n)+")


def common_licenses() -> dict[str, list[str]]:
    """Full text, standard headers and notices of common licences by name."""
    found = {path.stem: path.read_text("utf-8").split("\n%%\n") for path in sorted(Path(__file__).with_name("license_texts").glob("*.txt"))}
    for name, notice in TEMPLATES.items():
        found.setdefault(name, []).append(notice)
    return found


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _counted(text: str) -> dict[str, float]:
    """Words with their damped counts; a text of owners alone has none."""
    return {w: 1 + math.log(n) for w, n in Counter(_words(_OWNER.sub("", text))).items()}


def _pieces(text: str) -> set[str]:
    """What may be a notice: the text, and its comments, paragraphs and lines."""
    comments = [m.group(0) for m in _COMMENT.finditer(text)]
    return {text, *comments, *(p for part in (text, *comments) for p in _GAP.split(part)), *text.split("\n")}


def _rarity(files: DataFrame, vocabulary: frozenset[str]) -> dict[str, float]:
    """Inverse document frequency of the templates' words over all files."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(vocabulary.intersection(_words(text.as_py() or "")))
                seen[""] += 1
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())],
                                         names=["word", "files"])

    found = {r["word"]: r["files"] for r in files.select("text").mapInArrow(count, "word string, files long")
             .groupBy("word").agg(F.sum("files").alias("files")).collect()}
    total = found.get("", 0)
    return {w: float(np.log((1 + total) / (1 + found.get(w, 0))) + 1) for w in vocabulary}


def scan_licenses(files: DataFrame, templates: Mapping[str, str | Sequence[str]] | None = None,
                  likeness: float = LIKENESS) -> DataFrame:
    """Add ``license``, ``similarity`` and ``license_from`` to ``path`` of every file.

    ``templates`` has one or more texts for each licence (null: ``common_licenses``).
    ``license_from`` is the file's own path, or that of the licence file (named LICENSE,
    LICENCE or COPYING in any case, with any ending such as .txt or -MIT) in the nearest ancestor directory.  Files without
    either have nulls, and so have null and empty texts in a tree without licence files.
    Several notices in one file: the most similar counts, then the first by name.  Words that
    no template has weigh as much as the templates' rarest.  Rows without a path inherit
    nothing; repeated rows stay; other columns are ignored; an empty table gives no rows.
    """
    templates = common_licenses() if templates is None else templates
    counted = [(name, _counted(text)) for name, texts in templates.items() for text in ([texts] if isinstance(texts, str) else texts)]
    idf = _rarity(files, frozenset(w for _, c in counted for w in c))
    rarest = max(idf.values(), default=1.0)
    weighted = [(name, {w: n * idf[w] for w, n in c.items()}) for name, c in counted if c]
    norms = [sum(v * v for v in c.values()) ** 0.5 for _, c in weighted]
    # A text without any of a template's key words can't reach the likeness: the others weigh too little.
    keys: dict[str, list[int]] = {}
    for k, (_, c) in enumerate(weighted):
        missing = (1 - likeness ** 2) * norms[k] ** 2
        for word in sorted(c, key=lambda w: (-idf[w], -c[w], w)):
            keys.setdefault(word, []).append(k)
            missing -= c[word] ** 2
            if missing < -1e-9:
                break

    def best(piece: str) -> tuple[float, str] | None:
        words = _counted(piece)
        if sum(w in idf for w in words) < 2:
            return None
        norm = sum((n * idf.get(w, rarest)) ** 2 for w, n in words.items()) ** 0.5
        found = []
        for k in {k for w in words if w in keys for k in keys[w]}:
            name, c = weighted[k]
            score = sum(n * idf[w] * c[w] for w, n in words.items() if w in c) / (norm * norms[k])
            if score >= likeness:
                found.append((-round(score, 9), name))
        return min(found, default=None)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                pieces = _pieces(text) if not keys.keys().isdisjoint(_words(text)) else ()
                score, name = min(filter(None, map(best, pieces)), default=(None, None))
                names.append(name)
                scores.append(None if score is None else -score)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=["path", "license", "similarity"])

    own = stored(files.select("path", "text").mapInArrow(scan, "path string, license string, similarity double"), "own_licenses")
    folder = F.regexp_replace("path", "[^/]*$", "")
    given = small(stored(own.where("license is not null").where(F.col("path").rlike(r"(?i)(^|/)(LICENSE|LICENCE|COPYING)([.-][^/]*)?$"))
                         .withColumn("folder", folder).groupBy("folder")
                         .agg(F.min(F.struct("path", "license", "similarity")).alias("given")), "folder_licenses"))
    # Every ancestor folder of a file: its path up to each slash, and the root.
    parts = F.split(folder, "/")
    ancestors = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(
        F.concat(F.slice(parts, 1, n - 1), F.array(F.lit(""))), "/"))
    inherited = (own.where("license is null and path is not null").select("path", folder.alias("own_folder")).select("own_folder", ancestors.alias("ancestors"))
                 .distinct().select("own_folder", F.explode("ancestors").alias("folder")).join(given, "folder")
                 .groupBy("own_folder").agg(F.max_by("given", F.length("folder")).alias("given")))
    inherited = small(stored(inherited, "inherited_licenses"))
    return (own.join(inherited, F.col("license").isNull() & (folder == F.col("own_folder")), "left")
            .select("path", F.coalesce("license", "given.license").alias("license"),
                    F.coalesce("similarity", "given.similarity").alias("similarity"),
                    F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("given.path")).alias("license_from")))
