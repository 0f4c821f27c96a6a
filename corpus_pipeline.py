"""From crawled documents to packed training sequences, in stages.

Every stage reads what the one before kept and wrote, so a run can be looked at,
and resumed, between any two of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routeprio.llm import corpus, language_id, ngram_join, packing, toxicity
from routeprio.sources.store import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without text in a language that the corpus is labelled with."""
    return language_id.keep_determined(docs, language_id.train(docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops toxic documents, as learned from the table ``labels``."""
    labels = corpus.read(spark, sf_dir, "labels", "doc_id", "toxic")
    return toxicity.keep_civil(docs, toxicity.train_on_labels(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each class of near-duplicates."""
    return ngram_join.keep_one(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into sequences of 1024 tokens."""
    return packing.pack(docs)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` and returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), name)
    return docs
