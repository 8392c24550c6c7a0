"""Applying landings one after the other against a full rebuild."""

import datetime

import pytest
from pyspark.sql import functions as F

from sirenscope import jobs
from sirenscope.operators import upsert
from sirenscope.operators.dedup import latest_call_snapshot
from sirenscope.plans import clean, enrich, incremental, summaries
from sirenscope.sinks.manifest import read_manifest

def _day():
    return F.to_date("_INGESTED_AT_UTC")


def _landing(spark, day, rows):
    """Made-up calls landed on one day."""
    frame = spark.createDataFrame(rows, "INCIDENT_NUMBER string, DATETIME string, TYPE string")
    return frame.select(
        "*",
        F.lit("1 MAIN ST").alias("ADDRESS"),
        F.lit("47.61").alias("LATITUDE"),
        F.lit("-122.33").alias("LONGITUDE"),
        F.lit(None).cast("struct<type:string,coordinates:array<double>>").alias("REPORT_LOCATION"),
        F.lit(f"2024-01-0{day} 08:00:00").cast("timestamp").alias("_INGESTED_AT_UTC"),
        F.lit(f"calls_{day}").alias("landed_path"),
    )


@pytest.fixture(scope="module")
def dimensions(spark, data_root):
    folder = f"{data_root}/sf0.001"
    census = clean.clean_census(spark.read.parquet(f"{folder}/census_rows.parquet").dropDuplicates(["geoid", "year"]))
    return incremental.Dimensions(jobs._latest_tracts(spark, folder), census, jobs.weather_hourly(spark, folder))


def _rows(frame, columns=None):
    return sorted(map(tuple, frame.select(columns or frame.columns).collect()), key=str)


def _check(spark, root, dimensions, landed, as_of=None):
    """All four summaries equal those of a rebuild from the landings so far."""
    facts = dimensions.enrich(latest_call_snapshot(landed))
    for name in ("weather_impact", "call_volume_trends", "spatial_hotspots", "calls_per_capita"):
        want = getattr(summaries, name)(facts)
        assert _rows(getattr(incremental, name)(spark, root, as_of), want.columns) == _rows(want), name
    if as_of is None:
        columns = [c for c in enrich.ENRICHED_COLUMNS if c != "incident_geography"]
        assert _rows(incremental.read_facts(spark, root, facts.schema), columns) == _rows(facts, columns)


def test_given_landings(spark, data_root, dimensions, tmp_path):
    root = str(tmp_path)
    calls = spark.read.parquet(f"{data_root}/sf0.001/fire_calls.parquet")
    cuts = [datetime.date(2019, 5, 1), datetime.date(2023, 2, 1)]
    parts = [calls.where(_day() < cuts[0]), calls.where((_day() >= cuts[0]) & (_day() < cuts[1])), calls.where(_day() >= cuts[1])]
    for part in (parts[0], parts[2], parts[1], parts[1]):
        incremental.apply_landings(spark, root, part, _day(), dimensions)
    _check(spark, root, dimensions, calls)


def test_every_landing_date_of_a_backlog_counts(spark, dimensions, tmp_path):
    root = str(tmp_path)
    one, two = ("2019-05-01T10:00:00", "2020-05-01T10:00:00")
    landings = [
        _landing(spark, 1, [("F1", one, "Aid"), ("F2", two, "Aid"), (None, one, "Fire"), (None, one, "Fire")]),
        _landing(spark, 2, [("F1", "unknown", "Aid"), ("F2", two, "Fire"), ("F3", one, None)]),
        _landing(spark, 3, [("F1", two, "Aid"), ("F2", two, "Aid"), (None, one, "Fire")]),
    ]
    every = landings[0].union(landings[1]).union(landings[2])
    incremental.apply_landings(spark, root, every, _day(), dimensions)
    for day in (1, 2, 3):
        date = datetime.date(2024, 1, day)
        _check(spark, root, dimensions, every.where(_day() <= F.lit(date)), date)
    _check(spark, root, dimensions, every)


def test_a_call_whose_new_time_is_unreadable_leaves_its_year(spark, dimensions, tmp_path):
    root = str(tmp_path)
    first = _landing(spark, 1, [("F1", "2019-05-01T10:00:00", "Aid"), ("F2", "2020-05-01T10:00:00", "Aid")])
    incremental.apply_landings(spark, root, first, _day(), dimensions)
    before = read_manifest(spark, root)[1]["facts"]
    incremental.apply_landings(spark, root, _landing(spark, 2, [("F1", "unknown", "Aid")]), _day(), dimensions)
    # The year without calls is gone, the other one was not written again.
    assert before.keys() == {"2019", "2020"} and read_manifest(spark, root)[1]["facts"] == {"2020": before["2020"]}
    assert [str(r.incident_date)[:4] for r in incremental.weather_impact(spark, root).collect()] == ["2020"]


def test_a_landing_applied_again_writes_nothing(spark, dimensions, tmp_path):
    root = str(tmp_path)
    one, two = ("2019-05-01T10:00:00", "2020-05-01T10:00:00")
    first = _landing(spark, 1, [("F1", one, "Aid"), ("F2", two, "Aid"), (None, one, "Fire"), ("F3", "unknown", "Aid")])
    second = _landing(spark, 2, [("F1", one, "Fire"), ("F4", one, "Aid")])
    for landing in (first, second):
        incremental.apply_landings(spark, root, landing, _day(), dimensions)
    files = sorted(tmp_path.rglob("*"))
    for landing in (second, first, first.union(second)):
        incremental.apply_landings(spark, root, landing, _day(), dimensions)
    assert sorted(tmp_path.rglob("*")) == files
    _check(spark, root, dimensions, first.union(second))


def test_more_revised_calls_than_can_be_broadcast(spark, dimensions, tmp_path, monkeypatch):
    root = str(tmp_path)
    monkeypatch.setattr(incremental, "maybe_broadcast", lambda rows, _: rows)
    times = ["2019-05-01T10:00:00", "2020-05-01T10:00:00", "unknown"]
    landings = [_landing(spark, day, [(f"F{i}", times[(i + day) % 3], "Aid") for i in range(day, 12)] * 2) for day in (1, 2, 3)]
    for landing in (landings[1], landings[0], landings[2]):
        incremental.apply_landings(spark, root, landing, _day(), dimensions)
    _check(spark, root, dimensions, landings[0].union(landings[1]).union(landings[2]))


def test_rows_without_a_number_are_written_as_rejected(spark, tmp_path):
    root = str(tmp_path)
    batch = _landing(spark, 1, [("F1", "2019-05-01T10:00:00", "Aid"), (None, "2019-05-01T10:00:00", "Fire")])
    upsert.apply_landings(spark, root, batch, _day())
    assert [r.TYPE for r in upsert.read_rejected(spark, root, batch.schema).collect()] == ["Fire"]
    assert [r.INCIDENT_NUMBER for r in upsert.read_current(spark, root, batch.schema).collect()] == ["F1"]


def test_the_latest_landing_wins_in_any_order(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    landings = [_landing(spark, day, [(f"F{i}", str(day), "Aid") for i in range(day, 9)]) for day in range(1, 6)]
    monkeypatch.setattr(upsert, "MERGE_SHARE", 1.5)
    merged = set()
    for landing in (landings[2], landings[0], landings[4], landings[1], landings[2], landings[3]):
        upsert.apply_landings(spark, root, landing, _day())
        merged.add(len(read_manifest(spark, root)[1]["changes"]))
    assert len(merged) > 1
    found = {r.INCIDENT_NUMBER: int(r.DATETIME) for r in upsert.read_current(spark, root, landings[0].schema).collect()}
    assert found == {f"F{i}": min(i, 5) for i in range(1, 9)}


def test_landings_do_not_write_the_table_over_and_over(spark, tmp_path):
    root = str(tmp_path)
    for day in range(1, 9):
        upsert.apply_landings(spark, root, _landing(spark, day, [(f"F{day}-{i}", "2019-05-01T10:00:00", "Aid") for i in range(50)]), _day())
    written = spark.read.option("recursiveFileLookup", "true").parquet(*[str(tmp_path / x) for x in ("base", "changes")])
    assert upsert.read_current(spark, root, _landing(spark, 1, [("F1", "", "")]).schema).count() == 400
    assert written.count() <= 1000
