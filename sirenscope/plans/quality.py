"""Data-quality checks: not-null and unique declarations, profiles, keys.

Each table is scanned once for all its not-null checks (one aggregate of
per-column NULL counts); a unique check is one grouped count.  Results are
unioned into a report DataFrame rather than collected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The declared checks of the derived tables: table -> (not-null columns,
# unique columns).
DECLARED_CHECKS = {
    "clean_incidents": (["incident_number", "incident_timestamp", "ingested_at_utc"], []),
    "clean_weather": (["station_id", "observed_at_utc", "station_geography"], []),
    "clean_census": (["tract_geoid", "census_year"], []),
    "clean_tracts": (["tract_geoid", "tract_geography"], ["tract_geoid"]),
    "incident_enriched": (["incident_number", "incident_timestamp"], []),
    "spatial_hotspots": (["census_year", "tract_geoid", "total_incidents"], []),
    "weather_impact": (["incident_date", "total_incidents"], ["incident_date"]),
    "call_volume_trends": (["incident_month", "incident_type", "total_incidents"], []),
    "calls_per_capita": (["census_year", "tract_geoid", "total_incidents"], []),
}

REPORT_SCHEMA = "table_name string, column_name string, check_name string, failures long, passed boolean"


def null_counts(table_name: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``table_name``, ``column_name``, ``row_count``, ``null_count``."""
    agg = df.agg(
        F.count("*").alias("_rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(columns)],
    )
    stacked = agg.select(
        F.lit(table_name).alias("table_name"),
        F.col("_rows").alias("row_count"),
        F.stack(
            F.lit(len(columns)),
            *[item for i, c in enumerate(columns) for item in (F.lit(c), F.col(f"_n{i}"))],
        ).alias("column_name", "null_count"),
    )
    return stacked.select("table_name", "column_name", "row_count", "null_count")


def not_null_checks(table_name: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    counts = null_counts(table_name, df, columns)
    return counts.select(
        "table_name",
        "column_name",
        F.lit("not_null").alias("check_name"),
        F.col("null_count").cast("long").alias("failures"),
        (F.col("null_count") == 0).alias("passed"),
    )


def unique_check(table_name: str, df: DataFrame, column: str) -> DataFrame:
    """Failures: distinct non-NULL values that occur more than once."""
    repeated = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("_n"))
        .filter(F.col("_n") > 1)
    )
    return repeated.agg(F.count("*").alias("failures")).select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit("unique").alias("check_name"),
        F.col("failures").cast("long"),
        (F.col("failures") == 0).alias("passed"),
    )


def quality_report(tables: Mapping[str, DataFrame], checks=DECLARED_CHECKS) -> DataFrame:
    """All declared checks over ``tables`` (name -> DataFrame), one row each."""
    parts = []
    for name, (not_null, unique) in checks.items():
        df = tables[name]
        parts.append(not_null_checks(name, df, not_null))
        for col in unique:
            parts.append(unique_check(name, df, col))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report


def column_null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL counts of every top-level column of each table, one pass per table."""
    parts = []
    for name, df in tables.items():
        counts = null_counts(name, df, df.columns)
        parts.append(
            counts.select(
                "table_name",
                "column_name",
                F.col("row_count").cast("long"),
                F.col("null_count").cast("long"),
                (F.col("null_count") == 0).alias("passed"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repeated_keys(table_name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values (no NULL part) found in more than one row, with counts."""
    present = df
    for k in key:
        present = present.filter(F.col(k).isNotNull())
    counts = present.groupBy(*key).agg(F.count("*").alias("occurrences")).filter(F.col("occurrences") > 1)
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.array(*[F.lit(k) for k in key]).alias("key_columns"),
        F.array(*[F.col(k).cast("string") for k in key]).alias("key_value"),
        F.col("occurrences").cast("long"),
    )


# Reference SQL (DuckDB) for the repeated keys of the landed tables.
KEY_UNIQUENESS_CHECK_SQL = """
SELECT 'fire_calls' AS table_name, ['INCIDENT_NUMBER'] AS key_columns, [INCIDENT_NUMBER] AS key_value,
       count(*) AS occurrences
FROM fire_calls WHERE INCIDENT_NUMBER IS NOT NULL GROUP BY INCIDENT_NUMBER HAVING count(*) > 1
UNION ALL
SELECT 'census_rows', ['geoid', 'year'], [geoid, CAST(year AS VARCHAR)], count(*)
FROM census_rows WHERE geoid IS NOT NULL AND year IS NOT NULL GROUP BY geoid, year HAVING count(*) > 1
UNION ALL
SELECT 'tract_shapes', ['GEOID'], [GEOID], count(*)
FROM tract_shapes WHERE GEOID IS NOT NULL GROUP BY GEOID HAVING count(*) > 1
"""


# Top-level columns of the landed tables, in stored order.
LANDED_COLUMNS = {
    "fire_calls": ["INCIDENT_NUMBER", "DATETIME", "TYPE", "ADDRESS", "LATITUDE", "LONGITUDE", "REPORT_LOCATION",
                   "_INGESTED_AT_UTC", "landed_path"],
    "call_pages": ["page_offset", "page_limit", "fetched_at", "status", "body"],
    "weather_obs": ["STATION", "Station_name", "DATE", "LATITUDE", "LONGITUDE", "ELEVATION", "Year", "Month", "Day",
                    "Hour", "Minute", "temperature", "dew_point_temperature", "wet_bulb_temperature",
                    "relative_humidity", "station_level_pressure", "sea_level_pressure", "pressure_3hr_change",
                    "wind_direction", "wind_speed", "precipitation_6_hour", "visibility", "pres_wx_MW1", "REM",
                    "temperature_Quality_Code", "wind_speed_Quality_Code", "visibility_Quality_Code",
                    "temperature_Report_Type", "landed_path"],
    "census_responses": ["year", "requested_at", "status", "body"],
    "census_rows": ["B01003_001E", "B19013_001E", "state", "county", "tract", "year", "geoid", "landed_path"],
    "tract_shapes": ["GEOID", "STATEFP", "COUNTYFP", "TRACTCE", "NAME", "NAMELSAD", "MTFCC", "FUNCSTAT", "ALAND",
                     "AWATER", "INTPTLAT", "INTPTLON", "geometry", "landed_path"],
}

COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS row_count, "
    f'count(*) FILTER (WHERE "{col}" IS NULL) AS null_count, count(*) FILTER (WHERE "{col}" IS NULL) = 0 AS passed '
    f"FROM {table}"
    for table, cols in LANDED_COLUMNS.items()
    for col in cols
)


def _quality_report_sql() -> str:
    from sirenscope.plans import summaries
    from sirenscope.plans.clean import CLEAN_INCIDENTS_SQL
    from sirenscope.plans.enrich import INCIDENT_ENRICHED_SQL

    weather_time = (
        r"CASE WHEN regexp_full_match(DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') "
        r"THEN try_cast(replace(DATE, 'T', ' ') AS TIMESTAMP) END"
    )
    tables = {
        "clean_incidents": CLEAN_INCIDENTS_SQL,
        "clean_weather": f"SELECT STATION AS station_id, {weather_time} AS observed_at_utc, "
        "CASE WHEN LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL THEN 1 END AS station_geography "
        f"FROM weather_obs WHERE ({weather_time}) IS NOT NULL",
        "clean_census": "SELECT geoid AS tract_geoid, year AS census_year FROM census_rows WHERE geoid IS NOT NULL",
        "clean_tracts": "SELECT GEOID AS tract_geoid, geometry AS tract_geography FROM tract_shapes WHERE GEOID IS NOT NULL",
        "incident_enriched": INCIDENT_ENRICHED_SQL,
        "spatial_hotspots": summaries.SPATIAL_HOTSPOTS_SQL,
        "weather_impact": summaries.WEATHER_IMPACT_SQL,
        "call_volume_trends": summaries.CALL_VOLUME_TRENDS_SQL,
        "calls_per_capita": summaries.CALLS_PER_CAPITA_SQL,
    }
    parts = []
    for name, (not_null, unique) in DECLARED_CHECKS.items():
        source = f"({tables[name]})"
        for col in not_null:
            parts.append(
                f"SELECT '{name}' AS table_name, '{col}' AS column_name, 'not_null' AS check_name, "
                f"count(*) FILTER (WHERE {col} IS NULL) AS failures, "
                f"count(*) FILTER (WHERE {col} IS NULL) = 0 AS passed FROM {source}"
            )
        for col in unique:
            parts.append(
                f"SELECT '{name}', '{col}', 'unique', count(*), count(*) = 0 FROM "
                f"(SELECT {col} FROM {source} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1)"
            )
    return "\nUNION ALL\n".join(parts)


QUALITY_REPORT_SQL = _quality_report_sql()
