"""Ready-to-run text jobs, each a function of (spark, data_dir).

A job applies one operator, with its production parameters, to a whole table
of ``data_dir`` and returns the full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenscope.llm import katz, language_id, line_dedup, toxicity, whitening
from sirenscope.llm.bpe_stream import round_trip_digests
from sirenscope.llm.host_reputation import Rule, judge_urls
from sirenscope.llm.impact_search import top_k
from sirenscope.llm.ngram_join import near_duplicate_groups
from sirenscope.llm.packing import pack_documents
from sirenscope.llm.token_counts import token_counts
from sirenscope.llm.weighted_sampling import fingerprint_edits

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer_file(name: str) -> bytes:
    """Content of a vocabulary file (a few MB) in the folder TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that training must not see."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and whether it passes 4,096 tokens."""
    return token_counts(_table(spark, data_dir, "documents"), _tokenizer_file("piece_bpe_32k.model"), budget=4096)


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return round_trip_digests(_table(spark, data_dir, "documents"), _tokenizer_file("word_bpe_49k.json"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    documents = _table(spark, data_dir, "documents")
    model = language_id.learn(documents.where(~_in_fold(3, 1)))
    found = language_id.identify(documents, model)
    return found.select("doc_id", _in_fold(3, 1).alias("held_out"), "lang_pred", "score", "rejected")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document with its offending sentences, learned from two thirds of the labels."""
    documents = _table(spark, data_dir, "documents")
    model = toxicity.learn(documents, _table(spark, data_dir, "labels").where(~_in_fold(3, 1)))
    found = toxicity.score_documents(documents, model, least_score=0.7)
    return found.select("doc_id", _in_fold(3, 1).alias("held_out"), "score", "predicted", "offending")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by the url rules, else by what its host is known for."""
    return judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth embedding, the 20 others with the greatest inner product."""
    return top_k(_table(spark, data_dir, "embeddings"), lambda vec_id: vec_id % 20 == 0, k=20, scale=64)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with their likeness."""
    return fingerprint_edits(_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"), words=5, percent=75)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into sequences for a byte-level model: its UTF-8 bytes and an end mark."""
    return pack_documents(_table(spark, data_dir, "documents"), F.coalesce(F.octet_length("text"), F.lit(0)) + 1)


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document, learned from six sevenths of them."""
    documents = _table(spark, data_dir, "documents")
    model = katz.learn(documents.where(~_in_fold(7, 2)))
    return katz.score_documents(documents, model).select(
        "doc_id",
        _in_fold(7, 2).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def whitened_vectors(spark: SparkSession, data_dir: str, components: int = 8) -> DataFrame:
    """Every embedding, in whole steps of 1/1024, along the components of greatest variance.

    One row for each vector and component.  ``deviation`` is the exact squared
    distance from the mean, times the squared number of vectors ``n``; null where
    that passes the range of a long.
    """
    vectors = _table(spark, data_dir, "embeddings").withColumn("embedding", F.col("embedding").cast("array<double>"))
    steps = F.transform("embedding", lambda x: F.floor(x * 1024) + 100_000)
    vectors = vectors.where(whitening.usable(F.col("embedding"))).select("vec_id", steps.alias("steps"))
    model = whitening.fit(vectors, components, "steps")
    sums = F.lit([int(x) for x in model.sums]).cast("array<long>")
    apart = F.zip_with("steps", sums, lambda x, total: F.coalesce(x, F.lit(0)) * model.number - total)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    rows = vectors.select(F.struct("vec_id", deviation.alias("deviation")).alias("row"), "steps")
    whitened = whitening.whiten(rows, model, "row", "steps")
    error = whitening.covariance_error(whitened, model)
    explained = F.lit([float(x) for x in model.explained]).cast("array<double>")
    return whitened.select("row", F.posexplode("whitened").alias("place", "whitened")).select(
        "row.vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.number).cast("long").alias("n"),
        "row.deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of every document after lines that three or more share are left in the last of these only."""
    documents = _table(spark, data_dir, "documents")
    kept = line_dedup.drop_repeated_lines(documents, line_dedup.index_lines(documents))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
