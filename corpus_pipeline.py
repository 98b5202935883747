"""From raw documents to shards of training text, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; its result
is written as Parquet before the next stage reads it.  ``folder`` holds the
side tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.llm import decontamination, mixing, near_dedup, quality, sharding
from roadstats.llm.tables import read, written


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the quality model grades as good; it is fitted on those that have labels."""
    model = quality.fit(docs, quality.ratings_from_labels(read(spark, folder, "labels")))
    return quality.grade(docs, model).where("kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate class, the one with the smallest id.

    Documents without an id stay, and rows that repeat an id stay or go together.
    """
    copies = near_dedup.near_duplicates(docs).where("doc_id != class_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that contain no benchmark item."""
    return decontamination.mark(docs, read(spark, folder, "benchmark")).where(F.size("leaks") == 0).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source up to its share, in training order; a document taken twice is there twice."""
    return mixing.training_order(mixing.schedule_mix(docs))


def lay_out_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Spread the documents over equally large shards, moving as few bytes as possible."""
    return sharding.reshard(docs)


STAGES = [
    ("quality", drop_poor_documents),
    ("near duplicates", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", lay_out_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
