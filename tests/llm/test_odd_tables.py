"""Every job over tables with nulls, repeated rows and repeated keys."""

import pytest

import corpus_pipeline
from sirenscope.llm import queries

PER_DOCUMENT = [
    "document_token_counts",
    "document_encodings",
    "document_languages",
    "document_toxicity",
    "document_probabilities",
    "documents_without_repeated_lines",
]


@pytest.mark.parametrize("name", PER_DOCUMENT)
def test_one_row_per_document(spark, data_root, name):
    documents = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    assert getattr(queries, name)(spark, f"{data_root}/odd").count() == documents.count()


@pytest.mark.parametrize("name", ["document_fingerprints", "near_duplicate_documents"])
def test_one_row_per_document_with_an_id(spark, data_root, name):
    documents = spark.read.parquet(f"{data_root}/odd/documents.parquet").where("doc_id is not null")
    assert getattr(queries, name)(spark, f"{data_root}/odd").count() == documents.count()


def test_other_tables(spark, data_root):
    folder = f"{data_root}/odd"
    assert queries.page_verdicts(spark, folder).count() == spark.read.parquet(f"{folder}/pages.parquet").count()
    assert queries.nearest_vectors(spark, folder).count() > 0
    assert queries.whitened_vectors(spark, folder).count() > 0
    assert corpus_pipeline.run(spark, folder).count() > 0
