"""Prepare a corpus for language-model training.

``STAGES`` lists the steps in order.  Each takes the session, the documents the
step before it kept, and the folder of input tables; all but the last return
documents with the same columns.  ``run`` applies them to the ``documents``
table, writes each result as Parquet and reads it again, so that a lost
executor never reaches back beyond one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenscope.llm import language_id, toxicity
from sirenscope.llm.ngram_join import near_duplicate_groups
from sirenscope.llm.packing import pack_documents
from sirenscope.operators.broadcast import maybe_broadcast
from sirenscope.session import cut_lineage, run_folder


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach."""
    return language_id.keep_identified(docs, language_id.learn(docs))


def without_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are not toxic, as the labels mark it."""
    return toxicity.keep_clean(docs, toxicity.learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = near_duplicate_groups(docs)
    extra = cut_lineage(groups.where("doc_id <> component_id").select("doc_id").distinct())
    return docs.join(maybe_broadcast(extra, 16), "doc_id", "left_anti").select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences for a byte-level model."""
    return pack_documents(docs, F.coalesce(F.octet_length("text"), F.lit(0)) + 1)


STAGES = [
    ("language", known_languages),
    ("toxicity", without_toxicity),
    ("near_duplicates", without_near_duplicates),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``; returns the packed sequences."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
