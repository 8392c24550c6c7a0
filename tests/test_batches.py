"""Micro-batch tables and table versions after interrupted and repeated writes."""

from pyspark.sql.types import StructType

from sirenscope import jobs
from sirenscope.plans import refresh
from sirenscope.streaming import pages
from sirenscope.streaming.batches import read_batches, write_batch


def _batch(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v long")


def test_a_replay_after_an_interrupted_write_adds_each_row_once(spark, tmp_path):
    root, schema = str(tmp_path), StructType.fromDDL("v long")
    assert read_batches(spark, root, schema).count() == 0
    write_batch(_batch(spark, [1, 2]), root, 0)
    # An attempt that left whole part files but never committed.
    _batch(spark, [3, 4]).write.parquet(f"{root}/batch_id=1/attempt=0")
    (tmp_path / "batch_id=1" / "attempt=0" / "_SUCCESS").rename(tmp_path / "mark")
    assert sorted(r.v for r in read_batches(spark, root, schema).collect()) == [1, 2]
    for _ in range(2):
        write_batch(_batch(spark, [3, 4]), root, 1)
    assert sorted(tuple(r) for r in read_batches(spark, root, schema).collect()) == [(1, 0), (2, 0), (3, 1), (4, 1)]


def test_a_page_fetched_again_without_records_removes_its_rows(spark, tmp_path):
    body = '[{"incident_number": "F1", "type": "Aid"}]'
    for hour, text in ((1, body), (2, "[]")):
        row = f"SELECT 0L AS page_offset, 500L AS page_limit, timestamp '2025-01-01 0{hour}:00:00' AS fetched_at, 200L AS status, '{text}' AS body"
        spark.sql(row).write.parquet(f"{tmp_path}/landing/{hour}")
        pages.ingest_pages(spark, f"{tmp_path}/landing", f"{tmp_path}/table", f"{tmp_path}/progress")
        assert pages.current_calls(spark, f"{tmp_path}/table").count() == (1 if hour == 1 else 0)


def test_a_second_refresh_replaces_the_first(spark, data_root, tmp_path):
    folder, root, stamp = f"{data_root}/sf0.001", str(tmp_path), "2026-01-02 00:00:00"
    first = jobs.full_refresh(spark, folder, root, stamp)
    assert first.count() == 25 and {p.parent.name for p in tmp_path.glob("*/*/version=1")} == {*refresh.LAYERS, "quality_report"}
    before = {name: refresh.current_table(spark, root, name) for name in refresh.LAYERS}
    second = jobs.full_refresh(spark, folder, root, stamp)
    assert sorted(map(str, first.collect())) == sorted(map(str, second.collect()))
    for name, table in before.items():
        after = refresh.current_table(spark, root, name)
        assert "version=2" in after.inputFiles()[0]
        assert sorted(map(str, after.collect())) == sorted(map(str, table.collect())), name
