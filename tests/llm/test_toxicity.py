"""Toxicity: held-out accuracy, located sentences and odd rows."""

from sirenscope.llm import queries, toxicity

# Made up for these tests: sentences with and without a rude word.
CLEAN = ["The old harbour opens at dawn. Boats leave before the tide turns.", "Bread is baked here. It sells out early."]
RUDE = ["The harbour opens at dawn. You are a total blockhead today. Boats leave.", "Bread is baked here. Such blockheads everywhere!"]


def _model(copies: int = 60) -> toxicity.ToxicityModel:
    texts = [f"{text} Note {i % 7}." for i in range(copies) for text in CLEAN + RUDE]
    return toxicity.train(texts, [0, 0, 1, 1] * copies)


def test_held_out_documents(spark, data_root):
    found = queries.document_toxicity(spark, f"{data_root}/sf0.1").where("held_out").toPandas()
    truth = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").select("doc_id", "toxic").toPandas()
    joined = found.merge(truth, on="doc_id")
    # About a tenth of this table's toxic documents hold no word that marks them.
    assert joined[joined.toxic == 1].predicted.mean() > 0.85
    assert joined[joined.toxic == 0].predicted.mean() < 0.01


def test_odd_rows_and_offending_sentences(spark):
    rows = [
        (1, None, "x"), (2, "", "x"), (3, "... !!", "x"), (4, CLEAN[0] * 3000, "x"), (5, RUDE[0], "x"), (5, RUDE[0], "x"),
        (None, CLEAN[0] * 50 + " What a BLOCKHEAD, he said. " + CLEAN[1], None),
    ]
    frame = spark.createDataFrame(rows, "doc_id long, text string, score string")
    found = sorted(toxicity.score_documents(frame, _model()).collect(), key=lambda r: r.doc_id or 0)
    assert [r.predicted for r in found] == [1, 0, 0, 0, 0, 1, 1]
    assert [r.score for r in found[1:4]] == [0, 0, 0]
    assert found[0].offending == ["What a BLOCKHEAD, he said"] and found[5].offending == ["You are a total blockhead today"]
    assert toxicity.score_documents(frame.limit(0), _model()).collect() == []


def test_without_both_labels_nothing_is_toxic(spark):
    documents = spark.createDataFrame([(i, text) for i, text in enumerate(CLEAN)], "doc_id long, text string")
    for labels in ([], [(0, 0)], [(0, None), (1, 1)]):
        model = toxicity.learn(documents, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert [r.score for r in toxicity.score_documents(documents, model).collect()] == [0, 0]
