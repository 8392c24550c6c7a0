import datetime

from pyspark.sql import functions as F

from sirenscope.plans.forecast import daily_volume_forecast, forecast_error


def test_forecast_recovers_a_weekly_pattern(spark):
    # Made-up history: type "a" has 3 calls on Mondays and 1 on other days.
    start = datetime.date(2023, 1, 2)
    rows = []
    for i in range(2 * 365):
        d = start + datetime.timedelta(days=i)
        for _ in range(3 if d.weekday() == 0 else 1):
            rows.append(("a", datetime.datetime.combine(d, datetime.time(12))))
    calls = spark.createDataFrame(rows, "incident_type string, incident_timestamp timestamp_ntz")
    out = {r["forecast_date"]: r["expected_calls"] for r in daily_volume_forecast(calls, 14).collect()}
    assert len(out) == 14
    for d, v in out.items():
        want = 3.0 if d.weekday() == 0 else 1.0
        assert abs(v - want) < 0.2, (d, v)


def test_held_out_squared_error_beats_zero_forecast(spark, small_dir):
    from sirenscope import jobs

    calls = jobs._deduplicated_calls(spark, small_dir)
    last = calls.agg(F.max(F.to_date("incident_timestamp"))).first()[0]
    cut = last - datetime.timedelta(days=28)
    fc = daily_volume_forecast(calls, 28, history_end=cut)
    held = calls.filter(F.to_date("incident_timestamp") > F.lit(cut))
    err = forecast_error(fc, held).agg(F.sum("mean_squared_error")).first()[0]
    zero = fc.withColumn("expected_calls", F.lit(0.0))
    zero_err = forecast_error(zero, held).agg(F.sum("mean_squared_error")).first()[0]
    assert err < zero_err
