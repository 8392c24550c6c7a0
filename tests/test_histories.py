"""Versions, episodes and weather as of a call, against plain restatements over all rows."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from sirenscope import jobs
from sirenscope.operators.dedup import latest_call_snapshot
from sirenscope.plans import clean
from sirenscope.plans.histories import VERSIONED_FIELDS, address_call_episodes


def test_versions_reproduce_every_past_snapshot(spark, small_dir):
    landed = spark.read.parquet(f"{small_dir}/fire_calls.parquet").filter("INCIDENT_NUMBER is not null")
    history = jobs.call_version_history(spark, small_dir).cache()
    columns = ["INCIDENT_NUMBER", *VERSIONED_FIELDS]
    text = lambda frame: sorted(map(str, frame.select(columns).collect()))
    for day in ("2017-03-01", "2021-09-15", "2030-01-01"):
        then = F.lit(day).cast("timestamp")
        valid = history.filter((F.col("valid_from") <= then) & (F.col("valid_to").isNull() | (F.col("valid_to") > then)))
        assert text(valid) == text(latest_call_snapshot(landed.filter(F.col("_INGESTED_AT_UTC") <= then)))
    assert history.filter("version > 1").count() > 0


def test_episodes(spark, small_dir):
    calls = clean.clean_incidents(latest_call_snapshot(spark.read.parquet(f"{small_dir}/fire_calls.parquet")))
    at_address = defaultdict(list)
    for r in calls.select("address", "incident_timestamp", "incident_type").collect():
        if key := " ".join((r.address or "").split()).upper():
            at_address[key].append((r.incident_timestamp, r.incident_type))
    expected = set()
    for key, rows in at_address.items():
        rows.sort(key=lambda x: x[0])
        runs = [[rows[0]]]
        for row in rows[1:]:
            if row[0] - runs[-1][-1][0] <= dt.timedelta(minutes=30):
                runs[-1].append(row)
            else:
                runs.append([row])
        expected |= {(key, run[0][0], run[-1][0], len(run), len({t for _, t in run if t is not None})) for run in runs}
    assert {tuple(r) for r in jobs.address_call_episodes(spark, small_dir).collect()} == expected


def test_an_episode_goes_on_over_midnight(spark):
    times = ["2024-01-01 23:30:00", "2024-01-01 23:50:00", "2024-01-02 00:20:00", "2024-01-02 00:50:01"]
    rows = [(" 1  main st", t, "Aid") for t in times]
    calls = spark.createDataFrame(rows, "address string, t string, incident_type string").withColumn("incident_timestamp", F.col("t").cast("timestamp_ntz"))
    assert sorted((str(r.episode_end), r.calls) for r in address_call_episodes(calls).collect()) == [(times[2], 3), (times[3], 1)]


def test_weather_before_each_call(spark, small_dir):
    found = jobs.call_weather_as_of(spark, small_dir)
    reports = jobs.clean_weather(spark, small_dir).filter("station_id = 'XSW00090017'").select("observed_at_utc", "temperature_c", "precipitation_6hr_mm").collect()
    by_day = defaultdict(list)
    for r in reports:
        by_day[r.observed_at_utc.date()].append(r)
    picked = found.filter("pmod(xxhash64(incident_number), 20) = 0").collect()
    assert len(picked) > 200
    for call in picked:
        at = call.incident_timestamp
        near = by_day[at.date()] + by_day[at.date() - dt.timedelta(days=1)]
        for measure in ("temperature_c", "precipitation_6hr_mm"):
            told = [(r.observed_at_utc, r[measure]) for r in near if r[measure] is not None and at - dt.timedelta(hours=6) <= r.observed_at_utc <= at]
            assert call[measure] == (max(told)[1] if told else None)
