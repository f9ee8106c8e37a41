"""The corpus jobs: each applies one operator, with production settings, to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.llm import quality, toxicity
from cabcast.llm.decontaminate import find_leaks
from cabcast.llm.divergence import source_divergence
from cabcast.llm.fuzzy_hash import edited_fingerprints
from cabcast.llm.html_text import main_text
from cabcast.llm.jaccard_join import similar_groups
from cabcast.llm.labelled import fold, training_sample
from cabcast.llm.mixture import mix_sources
from cabcast.llm.nearest import nearest_neighbours
from cabcast.llm.storage import stored
from cabcast.llm.vector_codes import codebooks_digest, vector_codes
from cabcast.llm.warc import archived_pages

#: A document counts as toxic, or as good, from this score on.
POSITIVE = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return similar_groups(_table(spark, data_dir, "documents"), width=4, percent=85)


def toxicity_of(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity scores of ``docs``, learnt from their labels but for a held-out quarter."""
    restorer = toxicity.Restorer(toxicity.letter_counts(docs))
    sample = training_sample(docs, labels, "toxic", folds=4, held_out=2)
    sample = stored(toxicity.decoded(sample, restorer, "label"), "sample")
    lexicon = toxicity.learn_lexicon(sample)
    return toxicity.toxicity_scores(docs, restorer, lexicon, toxicity.calibrate(sample, lexicon))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    return _judged(toxicity_of(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")),
                   folds=4, held_out=2)


def quality_of(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality scores of ``docs``, learnt from their labels but for a held-out fifth."""
    return quality.quality_scores(docs, quality.train_quality_model(docs, labels))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document."""
    return _judged(quality_of(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")),
                   folds=5, held_out=0)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


#: Texts from this length on are long forms, which weigh twice as much in the mixture, as does
#: English among the languages of each form.
LONG_FORM = 5000
MIXTURE_WEIGHTS = {("long",): 2.0, ("long", "en"): 2.0, ("short", "en"): 2.0}


def mixture_of(docs: DataFrame) -> DataFrame:
    """As many words as the corpus has, balanced over forms, their languages and their sources."""
    form = F.when(F.char_length("text") >= LONG_FORM, "long").otherwise("short")
    return mix_sources(docs, {"form": form, "language": F.col("lang"), "source": F.col("source")}, MIXTURE_WEIGHTS)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the mixture reads, and how often."""
    return mixture_of(_table(spark, data_dir, "documents")).select("doc_id", "lang", "source", "copies")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it."""
    return edited_fingerprints(_table(spark, data_dir, "documents"))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return main_text(_table(spark, data_dir, "pages"))


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a web archive of all pages holds, read back from it."""
    return archived_pages(_table(spark, data_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ, and which terms each overuses."""
    return source_divergence(_table(spark, data_dir, "documents"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, with their errors and a digest of the codebooks."""
    codes, books = vector_codes(_table(spark, data_dir, "embeddings"))
    return codes.withColumn("codebooks_sha256", F.lit(codebooks_digest(books)))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    return nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def _judged(scores: DataFrame, folds: int, held_out: int) -> DataFrame:
    return scores.select("doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), "score",
                         (F.col("score") >= POSITIVE).cast("int").alias("predicted"))
