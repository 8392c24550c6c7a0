"""Daily call volume forecast per call type.

A multiplicative seasonal baseline: for each type, the expected count of a
day is its recent level (mean daily calls over the last ``level_days`` of
history) times a weekday factor and a month-of-year factor, each the mean
over all history on that weekday (or in that month) divided by the type's
overall daily mean.  Days without calls count as zero: means divide sums by
the number of calendar days of each weekday or month, counted from the
calendar rather than materialised per type.  Future days are generated per
type with ``sequence``, so no cross join is needed.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _calendar_counts(spark, first: datetime.date, last: datetime.date, key: str, expr) -> DataFrame:
    days = spark.createDataFrame([(first, last)], "lo date, hi date").select(
        F.explode(F.sequence("lo", "hi")).alias("d")
    )
    return days.groupBy(expr(F.col("d")).alias(key)).agg(F.count("*").alias(f"_days_{key}"))


def daily_volume_forecast(
    calls: DataFrame,
    horizon_days: int = 28,
    level_days: int = 365,
    history_end: datetime.date | None = None,
) -> DataFrame:
    """Expected calls per type and day for ``horizon_days`` after the history.

    ``calls`` are cleaned calls; rows after ``history_end`` (default: the
    last day with calls) are ignored, which lets a caller hold out recent
    weeks and score the forecast against them.
    """
    spark = calls.sparkSession
    daily = calls.filter(F.col("incident_type").isNotNull()).select(
        "incident_type", F.to_date("incident_timestamp").alias("d")
    )
    span = daily.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).first()
    if span["lo"] is None:
        return spark.createDataFrame([], "incident_type string, forecast_date date, expected_calls double")
    first = span["lo"]
    last = history_end or span["hi"]
    daily = daily.filter(F.col("d") <= F.lit(last))
    n_days = (last - first).days + 1
    level_start = max(first, last - datetime.timedelta(days=level_days - 1))
    n_level = (last - level_start).days + 1

    per_type = daily.groupBy("incident_type").agg(
        (F.count("*") / F.lit(n_days)).alias("_mean"),
        (F.count_if(F.col("d") >= F.lit(level_start)) / F.lit(n_level)).alias("_level"),
    )
    weekday = F.weekday
    by_weekday = daily.groupBy("incident_type", weekday("d").alias("wd")).agg(F.count("*").alias("_n_wd"))
    by_month = daily.groupBy("incident_type", F.month("d").alias("m")).agg(F.count("*").alias("_n_m"))
    wd_days = _calendar_counts(spark, first, last, "wd", weekday)
    m_days = _calendar_counts(spark, first, last, "m", F.month)

    future = per_type.select(
        "incident_type",
        "_mean",
        "_level",
        F.explode(
            F.sequence(
                F.lit(last + datetime.timedelta(days=1)), F.lit(last + datetime.timedelta(days=horizon_days))
            )
        ).alias("forecast_date"),
    ).withColumns({"wd": weekday("forecast_date"), "m": F.month("forecast_date")})
    joined = (
        future.join(by_weekday, ["incident_type", "wd"], "left")
        .join(F.broadcast(wd_days), "wd", "left")
        .join(by_month, ["incident_type", "m"], "left")
        .join(F.broadcast(m_days), "m", "left")
    )
    wd_factor = F.try_divide(F.coalesce("_n_wd", F.lit(0)) / F.col("_days_wd"), F.col("_mean"))
    m_factor = F.try_divide(F.coalesce("_n_m", F.lit(0)) / F.col("_days_m"), F.col("_mean"))
    expected = F.col("_level") * F.coalesce(wd_factor, F.lit(1.0)) * F.coalesce(m_factor, F.lit(1.0))
    return joined.select("incident_type", "forecast_date", expected.alias("expected_calls"))


def forecast_error(forecast: DataFrame, actual_calls: DataFrame) -> DataFrame:
    """Mean absolute and squared error per type against held-out cleaned calls.

    The forecast is an expected value, so squared error is the loss it
    minimises; for rare types absolute error favours predicting zero.
    """
    actual = (
        actual_calls.filter(F.col("incident_type").isNotNull())
        .groupBy("incident_type", F.to_date("incident_timestamp").alias("forecast_date"))
        .agg(F.count("*").alias("actual_calls"))
    )
    scored = forecast.join(actual, ["incident_type", "forecast_date"], "left").withColumn(
        "actual_calls", F.coalesce("actual_calls", F.lit(0))
    )
    return scored.groupBy("incident_type").agg(
        F.avg(F.abs(F.col("expected_calls") - F.col("actual_calls"))).alias("mean_absolute_error"),
        F.avg((F.col("expected_calls") - F.col("actual_calls")) ** 2).alias("mean_squared_error"),
        F.avg("actual_calls").alias("mean_actual_calls"),
    )
