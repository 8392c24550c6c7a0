"""Daily counts from a stream of made-up landings: repeats, late calls and wrong dates."""

import datetime
import time

from sirenscope.streaming.daily_counts import count_calls, current_counts, late_calls

COLUMNS = (
    "INCIDENT_NUMBER string, DATETIME string, TYPE string, ADDRESS string, LATITUDE string, LONGITUDE string, "
    "REPORT_LOCATION struct<type:string,coordinates:array<double>>, _INGESTED_AT_UTC timestamp"
)


def test_each_call_counts_once_until_it_is_too_late(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")

    def land(day, *calls):
        landed = datetime.datetime.fromisoformat(f"{day}T12:00:00+00:00")
        rows = [(number, f"{called}T10:00:00", kind, None, None, None, None, landed) for number, called, kind in calls]
        frame = spark.createDataFrame(rows, COLUMNS)
        frame.write.parquet(f"{landing}/{day}")
        count_calls(spark, landing, frame.schema, state, str(tmp_path / "checkpoint"), datetime.timedelta(days=30))
        found = {(str(r.incident_date)[:10], r.incident_type): r.calls for r in current_counts(spark, state).collect()}
        return found, sorted(r.incident_number or "" for r in late_calls(spark, state).collect())

    found, late = land("2024-01-02", ("F1", "2024-01-01", "Aid"), ("F2", "2099-01-01", "Aid"), (None, "2024-01-01", None), (None, "2024-01-01", None))
    assert found == {("2024-01-01", "Aid"): 1, ("2099-01-01", "Aid"): 1, ("2024-01-01", None): 2} and late == []
    # A repeated landing counts no more, a late call within the bound does.
    found, late = land("2024-01-20", ("F1", "2024-01-01", "Fire"), ("F3", "2024-01-01", "Aid"))
    assert found[("2024-01-01", "Aid")] == 2 and ("2024-01-01", "Fire") not in found and late == []
    land("2024-03-20", ("F4", "2024-03-19", "Aid"))
    found, late = land("2024-03-21", ("F5", "2024-01-01", "Aid"), ("F6", "2024-03-20", "Aid"), (None, "2023-01-01", "Aid"))
    assert found[("2024-01-01", "Aid")] == 2 and found[("2024-03-20", "Aid")] == 1 and late == ["", "F5"]


def test_many_calls_are_counted_within_a_minute(spark, tmp_path):
    """Made-up calls, each number landed twice: counting must not cost a step of its own for each number."""
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    calls = spark.range(200_000).selectExpr(
        "concat('F', id % 100000) as INCIDENT_NUMBER", "'2024-01-01T10:00:00' as DATETIME", "if(id < 100000, 'Aid', 'Fire') as TYPE",
        "'' as ADDRESS", "'' as LATITUDE", "'' as LONGITUDE", "cast(null as struct<type:string,coordinates:array<double>>) as REPORT_LOCATION",
        "timestamp '2024-01-02 00:00:00' + make_interval(0, 0, 0, cast(id div 100000 as int)) as _INGESTED_AT_UTC",
    )
    calls.write.parquet(f"{landing}/first")
    start = time.monotonic()
    count_calls(spark, landing, calls.schema, state, str(tmp_path / "checkpoint"))
    assert [(r.incident_type, r.calls) for r in current_counts(spark, state).collect()] == [("Aid", 100_000)]
    assert time.monotonic() - start < 60
