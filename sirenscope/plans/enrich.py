"""The call fact table: every call with its tract, demographics and weather.

Three left joins.  Tract: a point-in-polygon grid join.  Census: tract and
the call's year.  Weather: the same clock hour at one station.  The census
and hourly-weather sides are small dimension tables: each is checkpointed
once, measured and broadcast, so at any scale the fact table streams
through one map-only stage with no shuffle of the calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenscope.functions.numeric import round_exact
from sirenscope.functions.timestamps import truncate
from sirenscope.operators.broadcast import DEFAULT_BROADCAST_LIMIT_BYTES, maybe_broadcast
from sirenscope.operators.spatial_join import DEFAULT_CELLS_PER_DEGREE, point_in_polygon_join, polygon_cells
from sirenscope.plans.clean import INCIDENT_COLUMNS
from sirenscope.session import cut_lineage

DEFAULT_STATION = "XSW00090017"

ENRICHED_COLUMNS = INCIDENT_COLUMNS + [
    "tract_geoid",
    "tract_name",
    "tract_full_name",
    "census_year",
    "total_population",
    "median_household_income",
    "temperature_c",
    "temperature_f",
    "relative_humidity_pct",
    "wind_speed_mps",
    "precipitation_6hr_mm",
    "visibility_km",
    "present_weather",
]


def celsius_to_fahrenheit(c):
    """``c * 9 / 5 + 32`` rounded half up to one place, per reading."""
    return round_exact(c * 9 / 5 + 32, 1)


ENRICH_TRACT_COLUMNS = ["tract_geoid", "tract_name", "tract_full_name"]


def tract_cells(
    tracts: DataFrame,
    tract_columns: list[str] | None = None,
    cells_per_degree: int = DEFAULT_CELLS_PER_DEGREE,
) -> DataFrame:
    """The grid cell table of cleaned tracts, built once and checkpointed.

    Pass it to ``incident_enriched`` or ``call_tract_assignment`` when the
    same tracts are joined repeatedly (incremental refreshes, streams).
    """
    keep = tract_columns or ENRICH_TRACT_COLUMNS
    return cut_lineage(
        polygon_cells(tracts.select(*keep, "tract_geography"), "tract_geography", keep, cells_per_degree)
    )


def call_tract_assignment(
    incidents: DataFrame,
    tracts: DataFrame,
    tract_columns: list[str] | None = None,
    cells_per_degree: int = DEFAULT_CELLS_PER_DEGREE,
    broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES,
    cells: DataFrame | None = None,
) -> DataFrame:
    """Each call row with every tract whose polygon strictly contains it.

    ``tracts`` is a cleaned tract table (``tract_geoid``, ``tract_geography``).
    Calls without a point or outside every tract keep one row with NULL
    tract columns.
    """
    keep = tract_columns or ["tract_geoid"]
    return point_in_polygon_join(
        incidents,
        "longitude",
        "latitude",
        tracts.select(*keep, "tract_geography"),
        "tract_geography",
        keep,
        cells_per_degree,
        broadcast_limit_bytes,
        cells,
    )


def with_demographics(
    incidents: DataFrame,
    tracts: DataFrame,
    census: DataFrame,
    cells_per_degree: int = DEFAULT_CELLS_PER_DEGREE,
    broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES,
    cells: DataFrame | None = None,
) -> DataFrame:
    """Attach to each call its tracts and their census figures for the call year.

    Every combination of matches is one row; a step without a match keeps one
    row with NULLs, so repeated tract or census rows repeat calls.
    """
    with_tract = call_tract_assignment(
        incidents,
        tracts,
        ENRICH_TRACT_COLUMNS,
        cells_per_degree,
        broadcast_limit_bytes,
        cells,
    )
    demographics = census.select(
        F.col("tract_geoid").alias("_c_geoid"),
        "census_year",
        "total_population",
        "median_household_income",
    )
    demographics = maybe_broadcast(cut_lineage(demographics), 96, broadcast_limit_bytes)
    return with_tract.join(
        demographics,
        (F.col("tract_geoid") == F.col("_c_geoid"))
        & (F.col("incident_year") == F.col("census_year")),
        "left",
    ).drop("_c_geoid")


def incident_enriched(
    incidents: DataFrame,
    tracts: DataFrame,
    census: DataFrame,
    hourly_weather: DataFrame,
    station: str | None = DEFAULT_STATION,
    cells_per_degree: int = DEFAULT_CELLS_PER_DEGREE,
    broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES,
    cells: DataFrame | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Attach tract, census figures for the call year and same-hour weather.

    Every combination of matches is one row; a step without a match keeps
    one row with NULLs, so repeated tract or census rows repeat calls.  With
    ``station=None`` all stations join, one row per station-hour.  ``keep``
    names other call columns to carry along at the end.
    """
    with_census = with_demographics(incidents, tracts, census, cells_per_degree, broadcast_limit_bytes, cells)
    weather = hourly_weather
    if station is not None:
        weather = weather.filter(F.col("station_id") == station)
    weather = weather.select(
        truncate("hour", F.col("observed_at_utc")).alias("_w_hour"),
        "temperature_c",
        celsius_to_fahrenheit(F.col("temperature_c")).alias("temperature_f"),
        "relative_humidity_pct",
        "wind_speed_mps",
        "precipitation_6hr_mm",
        "visibility_km",
        "present_weather",
    )
    weather = maybe_broadcast(cut_lineage(weather), 96, broadcast_limit_bytes)
    joined = with_census.join(
        weather, truncate("hour", F.col("incident_timestamp")) == F.col("_w_hour"), "left"
    )
    return joined.select(*ENRICHED_COLUMNS, *keep)


# Reference SQL (DuckDB, tables registered as views under their names).
# Tract edges from WKT text: every innermost bracket is a ring, every pair of
# consecutive vertices an edge (DuckDB lists are 1-based).
TRACT_EDGES_SQL = r"""
rings AS (
  SELECT tract_row, tract_geoid, tract_name, tract_full_name,
         unnest(regexp_extract_all(wkt, '\(([^()]+)\)', 1)) AS ring,
         unnest(range(1, len(regexp_extract_all(wkt, '\(([^()]+)\)', 1)) + 1)) AS ring_no
  FROM tracts),
vertices AS (
  SELECT tract_row, ring_no, unnest(string_split(ring, ',')) AS v,
         unnest(range(1, len(string_split(ring, ',')) + 1)) AS i
  FROM rings),
points AS (
  SELECT tract_row, ring_no, i,
         CAST(string_split(trim(v), ' ')[1] AS DOUBLE) AS x, CAST(string_split(trim(v), ' ')[2] AS DOUBLE) AS y
  FROM vertices),
edges AS (
  SELECT a.tract_row, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
  FROM points a JOIN points b ON a.tract_row = b.tract_row AND a.ring_no = b.ring_no AND b.i = a.i + 1),
boxes AS (
  SELECT tract_row, min(least(x1, x2)) AS x0, max(greatest(x1, x2)) AS x9,
         min(least(y1, y2)) AS y0, max(greatest(y1, y2)) AS y9
  FROM edges GROUP BY tract_row)
"""

# Calls (a CTE named ``calls`` with ``call_row``, ``longitude``, ``latitude``)
# against tracts (a CTE named ``tracts``): the call rows each tract strictly
# contains, by even-odd crossing count with points on edges excluded.
CONTAINMENT_SQL = TRACT_EDGES_SQL + r""",
candidates AS (
  SELECT c.call_row, b.tract_row, c.longitude AS px, c.latitude AS py
  FROM calls c JOIN boxes b
    ON c.longitude BETWEEN b.x0 AND b.x9 AND c.latitude BETWEEN b.y0 AND b.y9),
tested AS (
  SELECT k.call_row, k.tract_row,
         count(*) FILTER (WHERE ((e.y1 > k.py) <> (e.y2 > k.py))
                           AND ((k.px - e.x1) * (e.y2 - e.y1) - (k.py - e.y1) * (e.x2 - e.x1)) * sign(e.y2 - e.y1) < 0)
           AS crossings,
         count(*) FILTER (WHERE (k.px - e.x1) * (e.y2 - e.y1) = (k.py - e.y1) * (e.x2 - e.x1)
                           AND k.px BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                           AND k.py BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge
  FROM candidates k JOIN edges e ON e.tract_row = k.tract_row
  GROUP BY k.call_row, k.tract_row),
inside AS (SELECT call_row, tract_row FROM tested WHERE crossings % 2 = 1 AND on_edge = 0)
"""


def _latest_tracts_cte() -> str:
    return """
tracts AS (
  SELECT row_number() OVER () AS tract_row, GEOID AS tract_geoid, NAME AS tract_name, NAMELSAD AS tract_full_name,
         geometry AS wkt
  FROM (SELECT *, row_number() OVER (
          PARTITION BY GEOID ORDER BY landed_path DESC, geometry ASC, STATEFP, COUNTYFP, TRACTCE, NAME, NAMELSAD,
                       MTFCC, FUNCSTAT, ALAND, AWATER, INTPTLAT, INTPTLON) AS rn
        FROM tract_shapes WHERE GEOID IS NOT NULL)
  WHERE rn = 1)"""


def _calls_cte(source_sql: str) -> str:
    return f"""
cleaned AS ({source_sql}),
calls AS (SELECT row_number() OVER () AS call_row, * FROM cleaned)"""


def _clean_incidents_sql() -> str:
    from sirenscope.plans.clean import CLEAN_INCIDENTS_SQL

    return CLEAN_INCIDENTS_SQL


CALL_TRACT_ASSIGNMENT_SQL = (
    "WITH "
    + _latest_tracts_cte()
    + ","
    + _calls_cte(_clean_incidents_sql())
    + ",\n"
    + CONTAINMENT_SQL
    + """
SELECT c.incident_number, c.incident_timestamp, c.latitude, c.longitude, t.tract_geoid
FROM calls c LEFT JOIN inside i ON i.call_row = c.call_row LEFT JOIN tracts t ON t.tract_row = i.tract_row
"""
)


WEATHER_HOURLY_CTE = r"""
wclean AS (
  SELECT STATION AS station_id, Station_name AS station_name,
         CASE WHEN regexp_full_match(DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
              THEN try_cast(replace(DATE, 'T', ' ') AS TIMESTAMP) END AS observed_at_utc,
         Year AS observed_year, Month AS observed_month, Day AS observed_day, Hour AS observed_hour,
         Minute AS observed_minute, LATITUDE AS latitude, LONGITUDE AS longitude, ELEVATION AS elevation_meters,
         temperature AS temperature_c, dew_point_temperature AS dew_point_c,
         wet_bulb_temperature AS wet_bulb_temperature_c, relative_humidity AS relative_humidity_pct,
         station_level_pressure AS station_pressure_hpa, sea_level_pressure AS sea_level_pressure_hpa,
         pressure_3hr_change AS pressure_3hr_change_hpa, wind_direction AS wind_direction_degrees,
         wind_speed AS wind_speed_mps, precipitation_6_hour AS precipitation_6hr_mm, visibility AS visibility_km,
         pres_wx_MW1 AS present_weather, REM AS weather_remark, temperature_Quality_Code AS temperature_qc,
         wind_speed_Quality_Code AS wind_speed_qc, visibility_Quality_Code AS visibility_qc,
         temperature_Report_Type AS report_type
  FROM weather_obs),
hourly AS (
  SELECT * FROM (
    SELECT *, date_trunc('hour', observed_at_utc) AS w_hour, row_number() OVER (
      PARTITION BY station_id, date_trunc('hour', observed_at_utc)
      ORDER BY observed_minute DESC NULLS FIRST, observed_at_utc DESC,
               station_name ASC NULLS LAST, observed_year ASC NULLS LAST, observed_month ASC NULLS LAST,
               observed_day ASC NULLS LAST, observed_hour ASC NULLS LAST, latitude ASC NULLS LAST,
               longitude ASC NULLS LAST, elevation_meters ASC NULLS LAST, temperature_c ASC NULLS LAST,
               dew_point_c ASC NULLS LAST, wet_bulb_temperature_c ASC NULLS LAST,
               relative_humidity_pct ASC NULLS LAST, station_pressure_hpa ASC NULLS LAST,
               sea_level_pressure_hpa ASC NULLS LAST, pressure_3hr_change_hpa ASC NULLS LAST,
               wind_direction_degrees ASC NULLS LAST, wind_speed_mps ASC NULLS LAST,
               precipitation_6hr_mm ASC NULLS LAST, visibility_km ASC NULLS LAST, present_weather ASC NULLS LAST,
               weather_remark ASC NULLS LAST, temperature_qc ASC NULLS LAST, wind_speed_qc ASC NULLS LAST,
               visibility_qc ASC NULLS LAST, report_type ASC NULLS LAST) AS rn
    FROM wclean WHERE observed_at_utc IS NOT NULL)
  WHERE rn = 1 AND station_id = 'XSW00090017')"""

def incident_enriched_sql(deduplicate: bool = False, latest_dimensions: bool | None = None) -> str:
    """Reference SQL of the fact table.

    ``deduplicate`` first keeps the latest landing of calls, census rows and
    tracts; ``latest_dimensions`` does so for census rows and tracts only.
    """
    if latest_dimensions is None:
        latest_dimensions = deduplicate
    from sirenscope.operators.dedup import (
        LATEST_CALL_SNAPSHOT_SQL,
        LATEST_CENSUS_SNAPSHOT_SQL,
        LATEST_TRACT_SNAPSHOT_SQL,
    )

    calls_source = _clean_incidents_sql()
    census_source = "census_rows"
    tract_source = "SELECT * FROM tract_shapes WHERE GEOID IS NOT NULL"
    if deduplicate:
        calls_source = calls_source.replace("FROM fire_calls)", f"FROM ({LATEST_CALL_SNAPSHOT_SQL}))")
    if latest_dimensions:
        census_source = f"({LATEST_CENSUS_SNAPSHOT_SQL})"
        tract_source = LATEST_TRACT_SNAPSHOT_SQL
    return (
        f"""WITH
tracts AS (
  SELECT row_number() OVER () AS tract_row, GEOID AS tract_geoid, NAME AS tract_name, NAMELSAD AS tract_full_name,
         geometry AS wkt
  FROM ({tract_source})),"""
        + _calls_cte(calls_source)
        + ",\n"
        + CONTAINMENT_SQL
        + f""",
census AS (
  SELECT geoid AS c_geoid, CAST(year AS BIGINT) AS census_year, CAST(B01003_001E AS BIGINT) AS total_population,
         NULLIF(CAST(B19013_001E AS BIGINT), -666666666) AS median_household_income
  FROM {census_source} WHERE geoid IS NOT NULL),"""
        + WEATHER_HOURLY_CTE
        + """
SELECT c.incident_number, c.incident_timestamp, c.incident_year, c.incident_month, c.incident_day, c.incident_hour,
       c.incident_type, c.address, c.latitude, c.longitude, c.incident_geography, c.ingested_at_utc,
       t.tract_geoid, t.tract_name, t.tract_full_name, s.census_year, s.total_population, s.median_household_income,
       w.temperature_c,
       CAST(round(CAST(CAST(w.temperature_c * 9 / 5 + 32 AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS temperature_f,
       w.relative_humidity_pct, w.wind_speed_mps, w.precipitation_6hr_mm, w.visibility_km, w.present_weather
FROM calls c
LEFT JOIN inside i ON i.call_row = c.call_row
LEFT JOIN tracts t ON t.tract_row = i.tract_row
LEFT JOIN census s ON s.c_geoid = t.tract_geoid AND s.census_year = c.incident_year
LEFT JOIN hourly w ON w.w_hour = date_trunc('hour', c.incident_timestamp)
"""
    )


INCIDENT_ENRICHED_SQL = incident_enriched_sql()
