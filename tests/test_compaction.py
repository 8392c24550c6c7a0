"""Compaction of landed files: no stop at any point may lose or double a row."""

import pytest

from sirenscope.sinks import compaction, manifest
from sirenscope.sinks.compaction import compact_landed, read_landed

SCHEMA = "number long, `other column` string"


@pytest.fixture
def landing(spark, tmp_path):
    """Three months of made-up landings, with repeated rows; returns the folder and a function that lands more."""
    root = str(tmp_path / "my landing")

    def land(month, files, rows):
        for i in range(files):
            frame = spark.createDataFrame([(n, f"file {i % 3}") for n in range(rows)], SCHEMA).coalesce(1)
            frame.write.mode("append").parquet(f"{root}/load_month={month}/day={i}")

    land("2024-01", 5, 10)
    land("2024-02", 1, 7)
    land("2024-03", 2, 25)
    return root, land


def _schema(spark):
    return spark.createDataFrame([], SCHEMA).schema


def _rows(spark, root):
    return sorted(map(tuple, read_landed(spark, root, _schema(spark)).collect()))


def _compact(spark, root, max_rows):
    return {r[0].split("=")[1]: tuple(r[1:]) for r in compact_landed(spark, root, _schema(spark), max_rows).collect()}


def test_fewest_files_and_the_same_rows(spark, landing, tmp_path):
    root, land = landing
    before = _rows(spark, root)
    assert _compact(spark, root, 20) == {"2024-01": (5, 3, 50), "2024-02": (1, 1, 7), "2024-03": (2, 3, 50)}
    assert _rows(spark, root) == before and len(before) == 107
    files = sorted(tmp_path.rglob("*"))
    assert _compact(spark, root, 20) == {"2024-01": (3, 3, 50), "2024-02": (1, 1, 7), "2024-03": (3, 3, 50)}
    assert sorted(tmp_path.rglob("*")) == files
    # Later landings join what was compacted before; other months stay as they are.
    land("2024-02", 2, 30)
    assert len(_rows(spark, root)) == 167
    assert _compact(spark, root, 1000) == {"2024-01": (3, 1, 50), "2024-02": (3, 1, 67), "2024-03": (3, 1, 50)}
    assert len(_rows(spark, root)) == 167


def test_every_new_file_is_written_by_its_own_task(spark, landing, tmp_path):
    root, land = landing
    for month in range(4, 13):
        land(f"2024-{month:02}", 2, 5)
    assert len(_compact(spark, root, 20)) == 12
    written = [x.name for x in tmp_path.rglob("_compacted/**/part-*.parquet")]
    # Spark puts the number of the writing task first: part-00003-...
    assert len(written) == 15 and len({x.split("-")[1] for x in written}) == 15


@pytest.mark.parametrize("stop", ["before the manifest", "while writing it"])
def test_a_stop_changes_nothing_for_readers(spark, landing, monkeypatch, stop):
    root, _ = landing
    before = _rows(spark, root)
    with monkeypatch.context() as patched:
        if stop == "before the manifest":
            patched.setattr(compaction, "publish", lambda *_: 1 / 0)
        else:
            patched.setattr(manifest, "bytearray", lambda _: 1 / 0, raising=False)
        with pytest.raises(ZeroDivisionError):
            _compact(spark, root, 20)
    assert _rows(spark, root) == before
    assert _compact(spark, root, 20)["2024-01"] == (5, 3, 50)
    assert _rows(spark, root) == before


def test_two_runs_at_once_cannot_both_publish(spark, landing):
    root, _ = landing
    manifest.publish(spark, root, 1, {"files": {}, "replaced": []})
    with pytest.raises(RuntimeError, match="another writer"):
        manifest.publish(spark, root, 1, {"files": {}, "replaced": []})
