"""The four summary tables derived from the call fact table.

All aggregate with partial (map-side) aggregation, so a hot group key costs
one small partial row per input partition rather than a skewed shuffle.
Weather means are call-weighted: they average the weather attached to call
rows, and the daily precipitation total adds the six-hour reading once per
call.  Rounding is half away from zero on exact decimal values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sirenscope.functions.numeric import exact_mean, exact_sum, ratio, scaled_ratio
from sirenscope.functions.timestamps import truncate

TRACT_YEAR_KEYS = [
    "census_year",
    "tract_geoid",
    "tract_name",
    "tract_full_name",
    "total_population",
    "median_household_income",
]


def most_common(value: str):
    """Aggregate: most frequent non-NULL value, ties to the smallest."""
    return F.mode(F.col(value), deterministic=True)


def per_thousand_rounded_twice(incidents, population):
    """``round(round(n / pop, 6) * 1000, 2)`` exactly; NULL for a zero population."""
    millionths = scaled_ratio(incidents, population, 6)
    return ratio(millionths, F.lit(10), 0) / 100


def spatial_hotspots(enriched: DataFrame) -> DataFrame:
    """Per tract and census year: count, rate, mean weather, commonest type.

    Needs a tract and a census year; a NULL population is its own group and
    gives a NULL rate.
    """
    rows = enriched.filter(F.col("tract_geoid").isNotNull() & F.col("census_year").isNotNull())
    agg = rows.groupBy(*TRACT_YEAR_KEYS).agg(
        F.count("*").alias("total_incidents"),
        exact_mean(F.col("temperature_f"), 1).alias("avg_temperature_f"),
        exact_mean(F.col("precipitation_6hr_mm"), 2).alias("avg_precipitation_mm"),
        most_common("incident_type").alias("most_common_incident_type"),
    )
    return agg.select(
        *TRACT_YEAR_KEYS,
        "total_incidents",
        per_thousand_rounded_twice(F.col("total_incidents"), F.col("total_population")).alias(
            "incidents_per_1000_residents"
        ),
        "avg_temperature_f",
        "avg_precipitation_mm",
        "most_common_incident_type",
    )


def weather_impact(enriched: DataFrame) -> DataFrame:
    """Per day with calls: count, call-weighted weather and dominant values."""
    day = truncate("day", F.col("incident_timestamp")).alias("incident_date")
    return enriched.groupBy(day).agg(
        F.count("*").alias("total_incidents"),
        exact_mean(F.col("temperature_f"), 1).alias("avg_temperature_f"),
        exact_mean(F.col("relative_humidity_pct"), 1).alias("avg_relative_humidity_pct"),
        exact_mean(F.col("wind_speed_mps"), 2).alias("avg_wind_speed_mps"),
        exact_mean(F.col("visibility_km"), 2).alias("avg_visibility_km"),
        exact_sum(F.col("precipitation_6hr_mm"), 2).alias("total_precipitation_mm"),
        most_common("present_weather").alias("dominant_weather_condition"),
        most_common("incident_type").alias("most_common_incident_type"),
    )


def call_volume_trends(enriched: DataFrame) -> DataFrame:
    """Per month and call type: count, active days, daily mean, rolling mean.

    Active days come from a first aggregation to (type, day), which map-side
    combines to at most one row per type and day per partition; the month
    aggregation then runs on that small table.  The rolling mean spans three
    rows of one type, so months without calls are skipped, not zero.
    """
    daily = enriched.groupBy(
        "incident_type", truncate("day", F.col("incident_timestamp")).alias("_day")
    ).agg(F.count("*").alias("_n"))
    monthly = daily.groupBy(
        truncate("month", F.col("_day")).alias("incident_month"), "incident_type"
    ).agg(F.sum("_n").alias("total_incidents"), F.count("*").alias("active_incident_days"))
    w = Window.partitionBy("incident_type").orderBy("incident_month").rowsBetween(-2, 0)
    return monthly.select(
        "incident_month",
        "incident_type",
        F.col("total_incidents").cast("long"),
        F.col("active_incident_days").cast("long"),
        ratio(F.col("total_incidents"), F.col("active_incident_days"), 2).alias(
            "avg_daily_incidents"
        ),
        ratio(F.sum("total_incidents").over(w), F.count("*").over(w), 2).alias(
            "rolling_3_month_avg_incidents"
        ),
    )


def calls_per_capita(enriched: DataFrame, nulls_first: bool = True) -> DataFrame:
    """Per tract and census year with known population: rate, rank, quintile (see ``call_burden``)."""
    rows = enriched.filter(F.col("tract_geoid").isNotNull() & F.col("total_population").isNotNull())
    return call_burden(rows.groupBy(*TRACT_YEAR_KEYS).agg(F.count("*").alias("total_incidents")), nulls_first)


def call_burden(counts: DataFrame, nulls_first: bool = True) -> DataFrame:
    """Rate, rank and quintile from ``total_incidents`` per tract and census year.

    The rate divides in double precision and rounds to 2 places; a zero
    population gives a NULL rate, which ranks first by default.  Equal rates
    share a dense rank; quintiles break ties by tract and then the other
    group columns so they are deterministic.
    """
    rate = F.round(
        F.try_divide(F.col("total_incidents").cast("double"), F.col("total_population").cast("double"))
        * 1000,
        2,
    )
    rated = counts.withColumn("incidents_per_1000_residents", rate)
    r = F.col("incidents_per_1000_residents")
    order = r.desc_nulls_first() if nulls_first else r.desc_nulls_last()
    by_year = Window.partitionBy("census_year")
    tie_break = [F.col(c).asc_nulls_last() for c in TRACT_YEAR_KEYS[1:]]
    return rated.select(
        *TRACT_YEAR_KEYS,
        "total_incidents",
        "incidents_per_1000_residents",
        F.dense_rank().over(by_year.orderBy(order)).cast("long").alias("incident_burden_rank"),
        F.ntile(5).over(by_year.orderBy(order, *tie_break)).cast("long").alias(
            "incident_burden_quintile"
        ),
    )


def _over_enriched(select_sql: str, enriched_sql: str | None = None) -> str:
    """A summary's reference SQL over the fact table's (by default, not deduplicated)."""
    from sirenscope.plans.enrich import INCIDENT_ENRICHED_SQL

    return f"WITH enriched AS ({enriched_sql or INCIDENT_ENRICHED_SQL}){select_sql}"


# Reference SQL (DuckDB) over the fact table's reference SQL.  Doubles round
# half up through their shortest decimal text, as Spark's round does.
CALLS_PER_CAPITA_BODY = """
, grouped AS (
  SELECT census_year, tract_geoid, tract_name, tract_full_name, total_population, median_household_income,
         count(*) AS total_incidents
  FROM enriched WHERE tract_geoid IS NOT NULL AND total_population IS NOT NULL
  GROUP BY census_year, tract_geoid, tract_name, tract_full_name, total_population, median_household_income),
rated AS (
  SELECT *, CAST(round(CAST(CAST(CAST(total_incidents AS DOUBLE) / NULLIF(total_population, 0) * 1000 AS VARCHAR)
                       AS DECIMAL(38, 18)), 2) AS DOUBLE) AS incidents_per_1000_residents
  FROM grouped)
SELECT census_year, tract_geoid, tract_name, tract_full_name, total_population, median_household_income,
       total_incidents, incidents_per_1000_residents,
       dense_rank() OVER (PARTITION BY census_year ORDER BY incidents_per_1000_residents DESC NULLS FIRST)
         AS incident_burden_rank,
       ntile(5) OVER (PARTITION BY census_year ORDER BY incidents_per_1000_residents DESC NULLS FIRST,
                      tract_geoid ASC NULLS LAST, tract_name ASC NULLS LAST, tract_full_name ASC NULLS LAST,
                      total_population ASC NULLS LAST, median_household_income ASC NULLS LAST)
         AS incident_burden_quintile
FROM rated
"""
CALLS_PER_CAPITA_SQL = _over_enriched(CALLS_PER_CAPITA_BODY)

CALL_VOLUME_TRENDS_BODY = """
, monthly AS (
  SELECT date_trunc('month', incident_timestamp) AS incident_month, incident_type, count(*) AS total_incidents,
         count(DISTINCT date_trunc('day', incident_timestamp)) AS active_incident_days
  FROM enriched GROUP BY 1, 2),
rolled AS (
  SELECT *, sum(total_incidents) OVER w AS s3, count(*) OVER w AS n3
  FROM monthly WINDOW w AS (PARTITION BY incident_type ORDER BY incident_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT incident_month, incident_type, total_incidents, active_incident_days,
       ((200 * total_incidents + active_incident_days) // (2 * active_incident_days)) / 100.0 AS avg_daily_incidents,
       ((200 * s3 + n3) // (2 * n3)) / 100.0 AS rolling_3_month_avg_incidents
FROM rolled
"""
CALL_VOLUME_TRENDS_SQL = _over_enriched(CALL_VOLUME_TRENDS_BODY)


def _mean_sql(col: str, places: int) -> str:
    """Exact mean of a measure in millionths, rounded half away from zero."""
    k = 10 ** (6 - places)
    m = f"CAST(round({col} * 1000000) AS HUGEINT)"
    return (
        f"CASE WHEN count({col}) > 0 THEN CAST(sign(sum({m})) * ((2 * abs(sum({m})) + count({col}) * {k}) "
        f"// (2 * count({col}) * {k})) AS DOUBLE) / {10 ** places} END"
    )


def _sum_sql(col: str, places: int) -> str:
    k = 10 ** (6 - places)
    m = f"CAST(round({col} * 1000000) AS HUGEINT)"
    return f"CAST(sign(sum({m})) * ((2 * abs(sum({m})) + {k}) // (2 * {k})) AS DOUBLE) / {10 ** places}"


def _mode_sql(keys: list[str], value: str, name: str, where: str) -> str:
    key_list = ", ".join(keys)
    return f"""{name}_counts AS (
  SELECT {key_list}, {value} AS v, count(*) AS cnt FROM enriched WHERE {where} AND {value} IS NOT NULL
  GROUP BY {key_list}, {value}),
{name} AS (
  SELECT {key_list}, arg_min(v, struct_pack(a := -cnt, b := v)) AS mode_value FROM {name}_counts GROUP BY {key_list})"""


def _join_on(keys: list[str], left: str, right: str) -> str:
    return " AND ".join(f"{left}.{k} IS NOT DISTINCT FROM {right}.{k}" for k in keys)


_HOTSPOT_FILTER = "tract_geoid IS NOT NULL AND census_year IS NOT NULL"
SPATIAL_HOTSPOTS_BODY = f"""
, grouped AS (
  SELECT {", ".join(TRACT_YEAR_KEYS)}, count(*) AS total_incidents,
         {_mean_sql("temperature_f", 1)} AS avg_temperature_f,
         {_mean_sql("precipitation_6hr_mm", 2)} AS avg_precipitation_mm
  FROM enriched WHERE {_HOTSPOT_FILTER} GROUP BY {", ".join(TRACT_YEAR_KEYS)}),
{_mode_sql(TRACT_YEAR_KEYS, "incident_type", "type_mode", _HOTSPOT_FILTER)}
SELECT {", ".join("g." + k for k in TRACT_YEAR_KEYS)}, g.total_incidents,
       CASE WHEN g.total_population > 0 THEN
         ((2 * g.total_incidents * 1000000 + g.total_population) // (2 * g.total_population) + 5) // 10 / 100.0
       END AS incidents_per_1000_residents,
       g.avg_temperature_f, g.avg_precipitation_mm, m.mode_value AS most_common_incident_type
FROM grouped g LEFT JOIN type_mode m ON {_join_on(TRACT_YEAR_KEYS, "g", "m")}
"""
SPATIAL_HOTSPOTS_SQL = _over_enriched(SPATIAL_HOTSPOTS_BODY)

WEATHER_IMPACT_BODY = f"""
, daily AS (SELECT date_trunc('day', incident_timestamp) AS incident_date, * FROM enriched),
grouped AS (
  SELECT incident_date, count(*) AS total_incidents,
         {_mean_sql("temperature_f", 1)} AS avg_temperature_f,
         {_mean_sql("relative_humidity_pct", 1)} AS avg_relative_humidity_pct,
         {_mean_sql("wind_speed_mps", 2)} AS avg_wind_speed_mps,
         {_mean_sql("visibility_km", 2)} AS avg_visibility_km,
         {_sum_sql("precipitation_6hr_mm", 2)} AS total_precipitation_mm
  FROM daily GROUP BY incident_date),
{_mode_sql(["incident_date"], "present_weather", "wx_mode", "TRUE").replace("FROM enriched", "FROM daily")},
{_mode_sql(["incident_date"], "incident_type", "type_mode", "TRUE").replace("FROM enriched", "FROM daily")}
SELECT g.*, w.mode_value AS dominant_weather_condition, t.mode_value AS most_common_incident_type
FROM grouped g LEFT JOIN wx_mode w ON g.incident_date = w.incident_date
LEFT JOIN type_mode t ON g.incident_date = t.incident_date
"""
WEATHER_IMPACT_SQL = _over_enriched(WEATHER_IMPACT_BODY)
