"""Language identification: held-out accuracy, rejection and odd rows."""

import numpy as np
import pyarrow as pa

from sirenscope.llm import language_id, queries
from sirenscope.llm.word_hashes import column_bytes


def test_held_out_documents_are_named_right(spark, small_dir):
    found = queries.document_languages(spark, small_dir).toPandas()
    truth = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang").toPandas()
    joined = found.merge(truth, on="doc_id")
    held_out = joined[joined.held_out]
    assert len(found) == len(truth) and len(held_out) > 200
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98
    assert found.rejected.mean() < 0.01


def test_texts_do_not_touch_their_neighbours(spark, small_dir):
    texts = [r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").limit(60).collect()]
    model = language_id.train(["the and of with that"] * 20 + ["der und die nicht"] * 20, ["en"] * 20 + ["de"] * 20)
    together = model.confidences(*column_bytes(pa.array(["", "x", *texts, "ab", ""])))
    alone = [model.confidences(*column_bytes(pa.array([text])))[0] for text in ["", "x", *texts, "ab", ""]]
    assert np.allclose(together, alone)


def test_odd_rows(spark):
    english, german = "the old man and the sea ", "der alte mann und das meer "
    labelled = spark.createDataFrame(
        [(english * i, "en") for i in range(1, 30)] + [(german * i, "de") for i in range(1, 30)] + [(None, "fr"), ("x", None)],
        "text string, lang string",
    )
    model = language_id.learn(labelled)
    assert model.languages == ("de", "en")
    rows = [(1, None, 1), (2, "", 1), (3, "12 34 !?", 1), (4, english * 5000, 1), (5, german, 1), (5, german, 1), (None, "—", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, score int")
    found = sorted((r.doc_id or 0, r.lang_pred, r.rejected) for r in language_id.identify(frame, model).collect())
    und = language_id.UNDETERMINED
    assert found == [(0, und, True), (1, und, True), (2, und, True), (3, und, True), (4, "en", False), *[(5, "de", False)] * 2]
    assert language_id.learn(labelled.limit(0)) is None
    assert {r.lang_pred for r in language_id.identify(frame, None).collect()} == {und}
    assert language_id.identify(frame.limit(0), model).collect() == []
