"""The corpus pipeline: each stage's decisions take effect on whole documents."""

import corpus_pipeline


def test_stages_on_a_table(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    before = {r.doc_id: r for r in docs.collect()}
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, small_dir)
        assert result.schema == docs.schema
        kept[name] = {r.doc_id: r for r in result.collect()}
        assert all(before[key] == row for key, row in kept[name].items())
    assert len(kept["language"]) > 0.99 * len(before)
    assert 0.8 * len(before) < len(kept["toxicity"]) < len(before)
    texts = [r.text for r in kept["near_duplicates"].values()]
    assert len(set(texts)) == len(texts) and set(texts) <= {r.text for r in before.values()}


def test_whole_run_and_odd_documents(spark, data_root, tmp_path):
    long = "the boat leaves the harbour at dawn " * 4000
    # Made up: short texts in two languages, copies, and rows without a text.
    rows = [(i, f"{text} number {i}", lang, None, None) for i in range(40) for text, lang in (("the ship and the sea", "en"), ("das schiff und das meer", "de"))]
    rows = [(i, *r[1:]) for i, r in enumerate(rows)]
    rows += [(100, None, "en", "x", 0), (101, "", None, None, 0), (102, "12 !!", "en", "x", 5), (103, long, None, "x", None), (104, long, "en", "x", None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (1, None, None), (999, 0, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {*range(80), 103}
    empty = tmp_path / "empty"
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tmp_path}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(empty)).collect() == []
