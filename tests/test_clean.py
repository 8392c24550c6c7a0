import datetime

import pytest
from pyspark.errors import PySparkException

from sirenscope.operators import dedup
from sirenscope.plans import clean
from sirenscope.plans.weather import weather_hourly

CALL_SCHEMA = (
    "INCIDENT_NUMBER string, DATETIME string, TYPE string, ADDRESS string, LATITUDE string, "
    "LONGITUDE string, REPORT_LOCATION struct<type:string,coordinates:array<double>>, "
    "_INGESTED_AT_UTC timestamp, landed_path string"
)
T0 = datetime.datetime(2024, 2, 1, 6, 0)


def _calls(spark, rows):
    return spark.createDataFrame(rows, CALL_SCHEMA)


def test_coordinates_fall_back_independently(spark):
    # Call numbers, addresses and coordinates here are made up for the test.
    rows = [
        ("F1", "2024-01-05T10:05:00.000", "Aid", "1 Main", None, "-122.3", ("Point", [-122.4, 47.6]), T0, "p1"),
        ("F2", "2024-01-05 11:00:00", "Aid", "2 Main", None, None, None, T0, "p1"),
        ("F3", "2024-01-05T12:00:00", "Aid", "3 Main", "47.1", "-122.1", ("Point", []), T0, "p1"),
    ]
    out = {r["incident_number"]: r for r in clean.clean_incidents(_calls(spark, rows)).collect()}
    assert (out["F1"]["latitude"], out["F1"]["longitude"]) == (47.6, -122.3)
    assert out["F1"]["incident_geography"] == (-122.3, 47.6)
    assert out["F2"]["incident_geography"] is None
    assert out["F3"]["incident_geography"] == (-122.1, 47.1)
    assert out["F1"]["incident_hour"] == 10 and out["F1"]["incident_year"] == 2024


def test_bad_times_drop_rows(spark):
    rows = [
        ("F1", "junk", "Aid", None, None, None, None, T0, "p"),
        ("F2", "2024-02-30T10:00:00", "Aid", None, None, None, None, T0, "p"),
        ("F3", None, "Aid", None, None, None, None, T0, "p"),
        ("F4", "2024-02-29T10:00:00", "Aid", None, None, None, None, T0, "p"),
    ]
    got = [r["incident_number"] for r in clean.clean_incidents(_calls(spark, rows)).collect()]
    assert got == ["F4"]


def test_non_numeric_coordinate_fails(spark):
    rows = [("F1", "2024-01-05T10:05:00", "Aid", None, "abc", "-122.3", None, T0, "p")]
    with pytest.raises(PySparkException):
        clean.clean_incidents(_calls(spark, rows)).collect()


def test_quarantine_reasons_and_multiset(spark):
    rows = [
        (None, "junk", "Aid", None, "abc", None, None, T0, "p"),
        ("F2", "", "Aid", None, None, None, None, T0, "p"),
        ("F3", "2024-01-05T10:05:00", "Aid", None, "4x", None, None, T0, "p"),
        ("F4", "2024-01-05T10:05:00", "Aid", None, "47.5", "-122.2", None, T0, "p"),
        ("F4", "2024-01-05T10:05:00", "Aid", None, "47.5", "-122.2", None, T0, "p"),
    ]
    good, bad = clean.split_landed_calls(_calls(spark, rows))
    assert sorted((r["INCIDENT_NUMBER"] or "", r["reason"]) for r in bad.collect()) == sorted(
        [("", "missing_number"), ("F2", "bad_time"), ("F3", "bad_coordinate")]
    )
    assert good.count() == 2


def test_income_sentinel_and_strict_integers(spark):
    rows = spark.createDataFrame(
        [("100", "-666666666", "57", "041", "000100", 2019, "57041000100", "p"),
         ("0", "-999999999", "57", "041", "000200", 2019, "57041000200", "p"),
         (None, None, "57", "041", "000300", 2019, None, "p")],
        "B01003_001E string, B19013_001E string, state string, county string, tract string, year long, geoid string, landed_path string",
    )
    out = clean.clean_census(rows, "2024-02-01 00:00:00").collect()
    assert [(r["total_population"], r["median_household_income"]) for r in out] == [(100, None), (0, -999999999)]
    assert out[0]["tract_code"] == "000100"
    bad = spark.createDataFrame([("12.5", "1", "57", "041", "1", 2019, "g", "p")], rows.schema)
    with pytest.raises(PySparkException):
        clean.clean_census(bad).collect()


def test_latest_call_snapshot_rules(spark):
    t1, t2 = T0, T0 + datetime.timedelta(days=3)
    rows = [
        ("F1", "2024-01-05T10:05:00", "Aid", None, None, None, None, t1, "a"),
        ("F1", "2024-01-05T10:05:00", "Medic", None, None, None, None, t2, "b"),
        ("F1", "2024-01-05T10:05:00", "Fire", None, None, None, None, t2, "b"),
        (None, "2024-01-05T10:05:00", "Aid", None, None, None, None, t1, "a"),
        (None, "2024-01-05T10:05:00", "Aid", None, None, None, None, t1, "a"),
        (None, "2024-01-06T10:05:00", "Aid", None, None, None, None, t1, "a"),
    ]
    out = dedup.latest_call_snapshot(_calls(spark, rows)).collect()
    kept = sorted((r["INCIDENT_NUMBER"] or "", r["TYPE"], r["DATETIME"]) for r in out)
    assert kept == [("", "Aid", "2024-01-05T10:05:00"), ("", "Aid", "2024-01-06T10:05:00"), ("F1", "Fire", "2024-01-05T10:05:00")]


def test_weather_hourly_prefers_latest_minute_and_keeps_nulls(spark):
    schema = ", ".join(f"{raw} {'double' if kind == 'double' else 'bigint' if kind == 'bigint' else 'string'}" for raw, _, kind in clean.WEATHER_FIELDS)
    names = [raw for raw, _, _ in clean.WEATHER_FIELDS]

    def report(minute, temp, date_minute=None):
        values = {n: None for n in names}
        values.update(STATION="S1", Station_name="Test", LATITUDE=47.5, LONGITUDE=-122.3, ELEVATION=1.0,
                      Year=2024, Month=1, Day=5, Hour=10, Minute=minute, temperature=temp)
        values["DATE"] = f"2024-01-05T10:{date_minute if date_minute is not None else minute:02d}:00"
        return tuple(values[n] for n in names)

    df = spark.createDataFrame([report(13, 5.0), report(53, None), report(None, 7.0, 30)], schema)
    hourly = weather_hourly(clean.clean_weather(df, "2024-02-01 00:00:00")).collect()
    assert len(hourly) == 1 and hourly[0]["observed_minute"] is None and hourly[0]["temperature_c"] == 7.0
    df = spark.createDataFrame([report(13, 5.0), report(53, None)], schema)
    hourly = weather_hourly(clean.clean_weather(df)).collect()
    assert hourly[0]["observed_minute"] == 53 and hourly[0]["temperature_c"] is None
