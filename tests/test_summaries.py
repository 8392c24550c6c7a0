import datetime

from pyspark.sql import functions as F

from sirenscope.plans import enrich, summaries

ENRICHED_SCHEMA = (
    "incident_number string, incident_timestamp timestamp_ntz, incident_year bigint, incident_month bigint, "
    "incident_day bigint, incident_hour bigint, incident_type string, address string, latitude double, "
    "longitude double, incident_geography struct<lon:double,lat:double>, ingested_at_utc timestamp_ntz, "
    "tract_geoid string, tract_name string, tract_full_name string, census_year bigint, total_population bigint, "
    "median_household_income bigint, temperature_c double, temperature_f double, relative_humidity_pct double, "
    "wind_speed_mps double, precipitation_6hr_mm double, visibility_km double, present_weather string"
)


# Enriched call rows below are made up for the tests.
def row(ts, type_=None, tract=None, year=None, pop=None, income=None, temp_f=None, precip=None, wx=None):
    t = datetime.datetime.fromisoformat(ts)
    return (
        "F", t, t.year, t.month, t.day, t.hour, type_, None, None, None, None, t,
        tract, tract, tract, year, pop, income, None, temp_f, None, None, precip, None, wx,
    )


def frame(spark, rows):
    return spark.createDataFrame(rows, ENRICHED_SCHEMA)


def test_fahrenheit_rounds_per_reading(spark):
    df = spark.createDataFrame([(0.0,), (-40.0,), (21.7,), (None,)], "c double")
    got = [r[0] for r in df.select(enrich.celsius_to_fahrenheit(F.col("c"))).collect()]
    assert got == [32.0, -40.0, 71.1, None]


def test_weather_impact_is_call_weighted(spark):
    rows = [row("2024-01-05 10:05:00", "b", precip=2.0, wx="RA"), row("2024-01-05 10:15:00", "a", precip=2.0, wx="RA"),
            row("2024-01-05 10:25:00", "c", precip=2.0), row("2024-01-05 11:00:00", None), row("2024-01-05 12:00:00", None)]
    out = summaries.weather_impact(frame(spark, rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert r["total_incidents"] == 5 and r["total_precipitation_mm"] == 6.0
    assert r["most_common_incident_type"] == "a" and r["dominant_weather_condition"] == "RA"
    assert r["avg_temperature_f"] is None


def test_call_volume_trends_rolls_over_rows(spark):
    rows = [row("2024-01-03 10:00:00", "x")] * 10 + [row("2024-02-03 10:00:00", "x")] * 20
    rows += [row("2024-06-03 10:00:00", "x")] * 55 + [row("2024-06-04 10:00:00", "x")] * 5
    out = {r["incident_month"].month: r for r in summaries.call_volume_trends(frame(spark, rows)).collect()}
    assert [out[m]["rolling_3_month_avg_incidents"] for m in (1, 2, 6)] == [10.0, 15.0, 30.0]
    assert out[6]["active_incident_days"] == 2 and out[6]["avg_daily_incidents"] == 30.0


def test_rates_ranks_and_quintiles(spark):
    rows = [row("2019-03-01 10:00:00", "a", "g1", 2019, 2021, 1)]
    rows += [row("2019-03-01 10:00:00", "a", "g0", 2019, 0, 1)]
    rows += [row("2019-03-01 10:00:00", "a", "gn", 2019, None, 1)]
    df = frame(spark, rows)
    hot = {r["tract_geoid"]: r for r in summaries.spatial_hotspots(df).collect()}
    per = {r["tract_geoid"]: r for r in summaries.calls_per_capita(df).collect()}
    assert hot["g1"]["incidents_per_1000_residents"] == 0.5
    assert per["g1"]["incidents_per_1000_residents"] == 0.49
    assert hot["gn"]["incidents_per_1000_residents"] is None and "gn" not in per
    assert per["g0"]["incidents_per_1000_residents"] is None and per["g0"]["incident_burden_rank"] == 1


def test_dense_rank_nulls_first_and_quintile_sizes(spark):
    # Tract populations chosen so the rates are NULL, 9, 9 and 4 per 1,000.
    rows = [row("2019-03-01 10:00:00", "a", "t0", 2019, 0)]
    for t, n in (("t1", 9), ("t2", 9), ("t3", 4)):
        rows += [row("2019-03-01 10:00:00", "a", t, 2019, 1000)] * n
    out = {r["tract_geoid"]: r["incident_burden_rank"] for r in summaries.calls_per_capita(frame(spark, rows)).collect()}
    assert out == {"t0": 1, "t1": 2, "t2": 2, "t3": 3}
    rows = []
    for i in range(7):
        rows += [row("2019-03-01 10:00:00", "a", f"s{i}", 2019, 1000)] * (i + 1)
    q = sorted((r["incidents_per_1000_residents"], r["incident_burden_quintile"]) for r in summaries.calls_per_capita(frame(spark, rows)).collect())
    assert [b for _, b in sorted(q, reverse=True)] == [1, 1, 2, 2, 3, 4, 5]


def test_census_year_without_data_leaves_tract_summaries(spark):
    rows = [row("2025-03-01 10:00:00", "a", "g1", None, None)]
    df = frame(spark, rows)
    assert summaries.spatial_hotspots(df).count() == 0
    assert summaries.calls_per_capita(df).count() == 0
    assert summaries.weather_impact(df).count() == 1
