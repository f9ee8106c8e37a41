"""Clean a text corpus for training: from raw documents to a weighted mixture.

Each stage takes all documents that the one before kept and returns those that it keeps.
``run`` writes every stage's result to the shared folder and reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.llm import queries
from cabcast.llm.decontaminate import without_leaks
from cabcast.llm.jaccard_join import similar_groups
from cabcast.llm.storage import small, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    scores = queries.toxicity_of(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _without(docs, scores.where(F.col("score") >= queries.POSITIVE).select("doc_id"))


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    scores = queries.quality_of(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _without(docs, scores.where(F.col("score") < queries.POSITIVE).select("doc_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    groups = similar_groups(docs)
    kept = _without(docs, groups.where("component_id <> doc_id").select("doc_id"))
    # Rows without an id are no copies of one another.
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).union(kept.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Weigh forms, languages and sources; ``copies`` tells how often a document is read."""
    return queries.mixture_of(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixture", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, from the ``documents`` table on."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``rejected``; rows without an id stay."""
    return docs.join(small(stored(rejected.distinct(), "rejected")), "doc_id", "left_anti").select(*docs.columns)
