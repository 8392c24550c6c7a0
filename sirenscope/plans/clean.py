"""Typed, cleaned tables built from the landed inputs.

Each function takes the landed DataFrame and returns the cleaned one; none
deduplicates (that is the job of the snapshot operators).  Numeric text is
cast strictly, so text that is not a number fails the job instead of turning
silently into NULL; times use the forgiving ISO parse and drop the row when it
fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenscope.functions import geometry as G
from sirenscope.functions.numeric import NUMBER_PATTERN, strict_number
from sirenscope.functions.timestamps import parse_iso_timestamp, utc_wall_clock

# The census "not available" code for median household income.
INCOME_NOT_AVAILABLE = -666666666

INCIDENT_COLUMNS = [
    "incident_number",
    "incident_timestamp",
    "incident_year",
    "incident_month",
    "incident_day",
    "incident_hour",
    "incident_type",
    "address",
    "latitude",
    "longitude",
    "incident_geography",
    "ingested_at_utc",
]

# Landed weather field -> cleaned column, with the cleaned type, in output order.
WEATHER_FIELDS = [
    ("STATION", "station_id", "string"),
    ("Station_name", "station_name", "string"),
    ("DATE", "observed_at_utc", None),
    ("Year", "observed_year", "bigint"),
    ("Month", "observed_month", "bigint"),
    ("Day", "observed_day", "bigint"),
    ("Hour", "observed_hour", "bigint"),
    ("Minute", "observed_minute", "bigint"),
    ("LATITUDE", "latitude", "double"),
    ("LONGITUDE", "longitude", "double"),
    ("ELEVATION", "elevation_meters", "double"),
    ("temperature", "temperature_c", "double"),
    ("dew_point_temperature", "dew_point_c", "double"),
    ("wet_bulb_temperature", "wet_bulb_temperature_c", "double"),
    ("relative_humidity", "relative_humidity_pct", "double"),
    ("station_level_pressure", "station_pressure_hpa", "double"),
    ("sea_level_pressure", "sea_level_pressure_hpa", "double"),
    ("pressure_3hr_change", "pressure_3hr_change_hpa", "double"),
    ("wind_direction", "wind_direction_degrees", "double"),
    ("wind_speed", "wind_speed_mps", "double"),
    ("precipitation_6_hour", "precipitation_6hr_mm", "double"),
    ("visibility", "visibility_km", "double"),
    ("pres_wx_MW1", "present_weather", "string"),
    ("REM", "weather_remark", "string"),
    ("temperature_Quality_Code", "temperature_qc", "string"),
    ("wind_speed_Quality_Code", "wind_speed_qc", "string"),
    ("visibility_Quality_Code", "visibility_qc", "string"),
    ("temperature_Report_Type", "report_type", "string"),
]
WEATHER_COLUMNS = [out for _, out, _ in WEATHER_FIELDS] + ["station_geography", "transformed_at_utc"]
WEATHER_RAW_COLUMNS = [raw for raw, _, _ in WEATHER_FIELDS]

CENSUS_COLUMNS = [
    "tract_geoid",
    "state_fips",
    "county_fips",
    "tract_code",
    "census_year",
    "total_population",
    "median_household_income",
    "transformed_at_utc",
]

TRACT_COLUMNS = [
    "tract_geoid",
    "state_fips",
    "county_fips",
    "tract_code",
    "tract_name",
    "tract_full_name",
    "land_area_sq_meters",
    "water_area_sq_meters",
    "centroid_latitude",
    "centroid_longitude",
    "tract_wkt",
    "tract_geography",
    "transformed_at_utc",
]


def run_timestamp(run_ts) -> Column:
    """The audit stamp of a run: a given value, or the query's start time."""
    if run_ts is None:
        return F.current_timestamp()
    return F.lit(run_ts).cast("timestamp")


def location_coordinate(text: Column, location: Column, index: int) -> Column:
    """A coordinate from its text field, else from the GeoJSON ``[lon, lat]``."""
    return F.coalesce(strict_number(text), F.get(location["coordinates"], index))


def clean_incidents(calls: DataFrame, keep_raw_location: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed calls: one row per landed row whose call time parses.

    Latitude and longitude each fall back to the GeoJSON location on their
    own; the point needs both.  Repeated rows and call numbers are kept.
    With ``keep_raw_location`` the raw ``_lat_text``, ``_lon_text`` and
    ``_location`` fields are kept too, for location audits.  ``keep`` names
    other columns to carry along at the end.
    """
    ts = parse_iso_timestamp(F.col("DATETIME"))
    typed = calls.select(
        F.col("INCIDENT_NUMBER").alias("incident_number"),
        ts.alias("incident_timestamp"),
        F.col("TYPE").alias("incident_type"),
        F.col("ADDRESS").alias("address"),
        F.col("LATITUDE").alias("_lat_text"),
        F.col("LONGITUDE").alias("_lon_text"),
        F.col("REPORT_LOCATION").alias("_location"),
        utc_wall_clock(F.col("_INGESTED_AT_UTC")).alias("ingested_at_utc"),
        *keep,
    ).filter(F.col("incident_timestamp").isNotNull())
    lat = location_coordinate(F.col("_lat_text"), F.col("_location"), 1)
    lon = location_coordinate(F.col("_lon_text"), F.col("_location"), 0)
    with_coords = typed.withColumns({"latitude": lat, "longitude": lon})
    t = F.col("incident_timestamp")
    return with_coords.select(
        "incident_number",
        "incident_timestamp",
        F.year(t).cast("long").alias("incident_year"),
        F.month(t).cast("long").alias("incident_month"),
        F.dayofmonth(t).cast("long").alias("incident_day"),
        F.hour(t).cast("long").alias("incident_hour"),
        "incident_type",
        "address",
        "latitude",
        "longitude",
        G.make_point(F.col("longitude"), F.col("latitude")).alias("incident_geography"),
        "ingested_at_utc",
        *(["_lat_text", "_lon_text", "_location"] if keep_raw_location else []),
        *keep,
    )


def clean_weather(reports: DataFrame, run_ts=None) -> DataFrame:
    """Typed weather reports: one row per report whose time parses.

    Quality codes are carried, not applied; repeated reports are kept.
    """
    cols = []
    for raw, out, kind in WEATHER_FIELDS:
        if kind is None:
            cols.append(parse_iso_timestamp(F.col(raw)).alias(out))
        else:
            cols.append(F.col(raw).cast(kind).alias(out))
    typed = reports.select(*cols).filter(F.col("observed_at_utc").isNotNull())
    return typed.withColumns(
        {
            "station_geography": G.make_point(F.col("longitude"), F.col("latitude")),
            "transformed_at_utc": run_timestamp(run_ts),
        }
    )


def clean_census(rows: DataFrame, run_ts=None) -> DataFrame:
    """Typed tract-year demographics; the not-available income code is NULL."""
    income = F.col("B19013_001E").cast("long")
    return rows.filter(F.col("geoid").isNotNull()).select(
        F.col("geoid").alias("tract_geoid"),
        F.col("state").alias("state_fips"),
        F.col("county").alias("county_fips"),
        F.col("tract").alias("tract_code"),
        F.col("year").cast("long").alias("census_year"),
        F.col("B01003_001E").cast("long").alias("total_population"),
        F.nullif(income, F.lit(INCOME_NOT_AVAILABLE)).alias("median_household_income"),
        run_timestamp(run_ts).alias("transformed_at_utc"),
    )


def clean_tracts(shapes: DataFrame, run_ts=None) -> DataFrame:
    """Typed tract attributes with the boundary both as WKT and as a polygon."""
    return shapes.filter(F.col("GEOID").isNotNull()).select(
        F.col("GEOID").alias("tract_geoid"),
        F.col("STATEFP").alias("state_fips"),
        F.col("COUNTYFP").alias("county_fips"),
        F.col("TRACTCE").alias("tract_code"),
        F.col("NAME").alias("tract_name"),
        F.col("NAMELSAD").alias("tract_full_name"),
        F.col("ALAND").cast("long").alias("land_area_sq_meters"),
        F.col("AWATER").cast("long").alias("water_area_sq_meters"),
        F.col("INTPTLAT").cast("double").alias("centroid_latitude"),
        F.col("INTPTLON").cast("double").alias("centroid_longitude"),
        F.col("geometry").alias("tract_wkt"),
        G.parse_wkt_polygon(F.col("geometry")).alias("tract_geography"),
        run_timestamp(run_ts).alias("transformed_at_utc"),
    )


QUARANTINE_COLUMNS = [
    "INCIDENT_NUMBER",
    "DATETIME",
    "TYPE",
    "ADDRESS",
    "LATITUDE",
    "LONGITUDE",
    "_INGESTED_AT_UTC",
    "landed_path",
]


def quarantine_reason(calls: DataFrame) -> Column:
    """Why a landed call row cannot be cleaned, or NULL when it can.

    The first that applies: no call number, no valid time, coordinate text
    that is not a number.
    """
    lat, lon = F.col("LATITUDE"), F.col("LONGITUDE")
    bad_number = ~lat.rlike(NUMBER_PATTERN) | ~lon.rlike(NUMBER_PATTERN)
    return (
        F.when(F.col("INCIDENT_NUMBER").isNull(), "missing_number")
        .when(parse_iso_timestamp(F.col("DATETIME")).isNull(), "bad_time")
        .when(bad_number, "bad_coordinate")
    )


def split_landed_calls(calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows unchanged, quarantined rows with ``reason``).

    Together they are exactly the input multiset.
    """
    reason = quarantine_reason(calls)
    clean_rows = calls.filter(reason.isNull())
    quarantined = calls.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    return clean_rows, quarantined


# Reference SQL (DuckDB, tables registered as views under their names).
# The ISO time test and parse shared by the call queries.
ISO_TIME_SQL = r"""CASE WHEN regexp_full_match(DATETIME, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
         THEN try_cast(replace(DATETIME, 'T', ' ') AS TIMESTAMP) END"""

CLEAN_INCIDENTS_SQL = f"""
WITH typed AS (
  SELECT INCIDENT_NUMBER AS incident_number, {ISO_TIME_SQL} AS incident_timestamp, TYPE AS incident_type,
         ADDRESS AS address,
         coalesce(CAST(LATITUDE AS DOUBLE), REPORT_LOCATION.coordinates[2]) AS latitude,
         coalesce(CAST(LONGITUDE AS DOUBLE), REPORT_LOCATION.coordinates[1]) AS longitude,
         CAST(_INGESTED_AT_UTC AS TIMESTAMP) AS ingested_at_utc
  FROM fire_calls)
SELECT incident_number, incident_timestamp,
       CAST(year(incident_timestamp) AS BIGINT) AS incident_year, CAST(month(incident_timestamp) AS BIGINT) AS incident_month,
       CAST(day(incident_timestamp) AS BIGINT) AS incident_day, CAST(hour(incident_timestamp) AS BIGINT) AS incident_hour,
       incident_type, address, latitude, longitude,
       CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL
            THEN struct_pack(lon := longitude, lat := latitude) END AS incident_geography,
       ingested_at_utc
FROM typed WHERE incident_timestamp IS NOT NULL
"""

CALL_QUARANTINE_SQL = f"""
SELECT INCIDENT_NUMBER, DATETIME, TYPE, ADDRESS, LATITUDE, LONGITUDE, _INGESTED_AT_UTC, landed_path, reason
FROM (
  SELECT *, CASE
    WHEN INCIDENT_NUMBER IS NULL THEN 'missing_number'
    WHEN ({ISO_TIME_SQL}) IS NULL THEN 'bad_time'
    WHEN (LATITUDE IS NOT NULL AND try_cast(LATITUDE AS DOUBLE) IS NULL)
      OR (LONGITUDE IS NOT NULL AND try_cast(LONGITUDE AS DOUBLE) IS NULL) THEN 'bad_coordinate'
  END AS reason
  FROM fire_calls)
WHERE reason IS NOT NULL
"""
