"""Hourly weather: one report per station and clock hour, and coverage gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sirenscope.functions.timestamps import truncate
from sirenscope.operators.dedup import keep_first


def weather_hourly(weather: DataFrame) -> DataFrame:
    """Keep one whole cleaned report per station and hour.

    The report with the greatest minute field wins, a NULL minute ranking
    above every value (the hour's latest report lacks it most often); then
    the latest time; then the remaining scalar columns ascending, NULLs last.
    Measurements are not consulted, so the chosen row may carry NULLs.
    """
    scalar = [
        f.name
        for f in weather.schema.fields
        if f.name not in ("station_id", "observed_minute", "observed_at_utc")
        and f.dataType.typeName() not in ("struct", "array", "map")
    ]
    return keep_first(
        weather,
        ["station_id", truncate("hour", F.col("observed_at_utc"))],
        [F.col("observed_minute").desc_nulls_first(), F.col("observed_at_utc").desc()]
        + [F.col(c).asc_nulls_last() for c in scalar],
    )


def weather_coverage_gaps(hourly: DataFrame) -> DataFrame:
    """Per station and year: reported hours, missing hours and the longest gap.

    A gap is a run of consecutive clock hours without a report, counted from
    the year's first hour to its last, so leading and trailing gaps count.
    """
    hours = hourly.select(
        "station_id",
        F.year("observed_at_utc").cast("long").alias("year"),
        F.unix_seconds(truncate("hour", F.col("observed_at_utc")).cast("timestamp")).alias("_h"),
    ).distinct()
    w = Window.partitionBy("station_id", "year").orderBy("_h")
    year_start = F.unix_seconds(F.make_timestamp(F.col("year").cast("int"), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)))
    year_end = F.unix_seconds(F.make_timestamp((F.col("year") + 1).cast("int"), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)))
    gaps = hours.withColumns(
        {
            "_prev": F.lag("_h").over(w),
            "_start": year_start,
            "_end": year_end,
        }
    ).withColumn(
        "_gap_before",
        (F.col("_h") - F.coalesce(F.col("_prev"), F.col("_start") - 3600)) / 3600 - 1,
    )
    per_year = gaps.groupBy("station_id", "year").agg(
        F.count("*").alias("hours_reported"),
        F.max("_gap_before").alias("_inner_gap"),
        F.max("_h").alias("_last"),
        F.first("_end").alias("_end"),
        F.first("_start").alias("_start"),
    )
    hours_in_year = ((F.col("_end") - F.col("_start")) / 3600).cast("long")
    trailing = (F.col("_end") - F.col("_last")) / 3600 - 1
    return per_year.select(
        "station_id",
        "year",
        hours_in_year.alias("hours_in_year"),
        F.col("hours_reported").cast("long"),
        (hours_in_year - F.col("hours_reported")).alias("hours_missing"),
        F.greatest(F.col("_inner_gap"), trailing).cast("long").alias("longest_gap_hours"),
    )


# Reference SQL (DuckDB) for the coverage report: distinct reported clock
# hours per station and year, gaps between them and to the year's ends.
WEATHER_COVERAGE_GAPS_SQL = r"""
WITH obs AS (
  SELECT STATION AS station_id,
         CASE WHEN regexp_full_match(DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
              THEN try_cast(replace(DATE, 'T', ' ') AS TIMESTAMP) END AS ts
  FROM weather_obs),
hours AS (SELECT DISTINCT station_id, CAST(year(ts) AS BIGINT) AS year, date_trunc('hour', ts) AS h
          FROM obs WHERE ts IS NOT NULL),
gaps AS (
  SELECT station_id, year, h,
         date_diff('hour',
                   coalesce(lag(h) OVER (PARTITION BY station_id, year ORDER BY h),
                            make_timestamp(year, 1, 1, 0, 0, 0) - INTERVAL 1 HOUR), h) - 1 AS gap_before
  FROM hours),
per_year AS (
  SELECT station_id, year, count(*) AS hours_reported, max(gap_before) AS inner_gap, max(h) AS last_h
  FROM gaps GROUP BY station_id, year)
SELECT station_id, year,
       date_diff('hour', make_timestamp(year, 1, 1, 0, 0, 0), make_timestamp(year + 1, 1, 1, 0, 0, 0)) AS hours_in_year,
       hours_reported,
       date_diff('hour', make_timestamp(year, 1, 1, 0, 0, 0), make_timestamp(year + 1, 1, 1, 0, 0, 0))
         - hours_reported AS hours_missing,
       greatest(inner_gap, date_diff('hour', last_h, make_timestamp(year + 1, 1, 1, 0, 0, 0)) - 1) AS longest_gap_hours
FROM per_year
"""
