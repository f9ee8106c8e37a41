"""Bounded samples of labelled documents, split by the id's checksum."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a model is fitted on, at most.
TRAINING_ROWS = 20_000


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row: crc32 of the id's text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def training_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int,
                    rows: int = TRAINING_ROWS) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents outside the held-out fold.

    Which ones is decided by a hash of the id, the same for any partitioning.  Rows without
    an id, a label or a text are left out; a repeated id counts once, with its larger label.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .where(fold("doc_id", folds) != held_out)
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return (docs.where("text is not null").select("doc_id", "text")
            .join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label"))
