"""Keep the latest landing of each key.

Landed tables accumulate every load, so a key (a call number, a tract-year,
a tract) can appear once per landing.  These operators keep one version per
key with a total, deterministic order, via ``row_number`` over a window
partitioned by the key.  Spark limits each group to one row before the
shuffle as well as after it (``WindowGroupLimit``), so hot keys do not pile
up in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, partition_by: Sequence[Column | str], order_by: Sequence[Column]) -> DataFrame:
    """One row per partition key: the first under ``order_by``."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def latest_landing_first(columns: Sequence[str]) -> list[Column]:
    """Order that puts the latest landing of a call first: greatest ``_INGESTED_AT_UTC``, then greatest
    ``landed_path``, then the smallest other columns in their order with NULLs last."""
    rest = [c for c in columns if c not in ("INCIDENT_NUMBER", "_INGESTED_AT_UTC", "landed_path")]
    return [F.col("_INGESTED_AT_UTC").desc(), F.col("landed_path").desc(), *(F.col(c).asc_nulls_last() for c in rest)]


def latest_call_snapshot(calls: DataFrame) -> DataFrame:
    """Latest landing per call number.

    The first row by ``latest_landing_first`` wins.  Rows without a call number
    are all kept, identical ones once: each distinct such row forms its own group.
    """
    cols = calls.columns
    number = F.col("INCIDENT_NUMBER")
    null_identity = F.when(number.isNull(), F.struct(*[F.col(c) for c in cols]))
    return keep_first(
        calls,
        [number, null_identity],
        latest_landing_first(cols),
    )


def latest_census_snapshot(rows: DataFrame) -> DataFrame:
    """Rows of the latest landing of each (geoid, year), each distinct row once.

    Rows with a NULL geoid are dropped.  Copies are removed first, with a
    map-side combine, so a snapshot landed many times cannot pile its copies
    into one task; the window then sees at most one row per landing of a key.
    """
    w = Window.partitionBy("geoid", "year")
    return (
        rows.filter(F.col("geoid").isNotNull())
        .dropDuplicates()
        .withColumn("_latest", F.max("landed_path").over(w))
        .filter(F.col("landed_path") == F.col("_latest"))
        .drop("_latest")
    )


def latest_tract_snapshot(shapes: DataFrame) -> DataFrame:
    """One row per GEOID: greatest ``landed_path``, then smallest geometry text."""
    rest = [c for c in shapes.columns if c not in ("GEOID", "landed_path", "geometry")]
    return keep_first(
        shapes.filter(F.col("GEOID").isNotNull()),
        ["GEOID"],
        [F.col("landed_path").desc(), F.col("geometry").asc_nulls_last()]
        + [F.col(c).asc_nulls_last() for c in rest],
    )


# Reference SQL (DuckDB, tables registered as views under their names) for
# the snapshot rules above.
LATEST_CENSUS_SNAPSHOT_SQL = """
SELECT DISTINCT c.*
FROM census_rows c
JOIN (SELECT geoid, year, max(landed_path) AS latest
      FROM census_rows WHERE geoid IS NOT NULL GROUP BY geoid, year) m
  ON c.geoid = m.geoid AND c.year = m.year AND c.landed_path = m.latest
"""

LATEST_TRACT_SNAPSHOT_SQL = """
SELECT GEOID, STATEFP, COUNTYFP, TRACTCE, NAME, NAMELSAD, MTFCC, FUNCSTAT, ALAND, AWATER,
       INTPTLAT, INTPTLON, geometry, landed_path
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY GEOID
    ORDER BY landed_path DESC, geometry ASC NULLS LAST, STATEFP ASC NULLS LAST, COUNTYFP ASC NULLS LAST,
             TRACTCE ASC NULLS LAST, NAME ASC NULLS LAST, NAMELSAD ASC NULLS LAST, MTFCC ASC NULLS LAST,
             FUNCSTAT ASC NULLS LAST, ALAND ASC NULLS LAST, AWATER ASC NULLS LAST, INTPTLAT ASC NULLS LAST,
             INTPTLON ASC NULLS LAST) AS rn
  FROM tract_shapes WHERE GEOID IS NOT NULL)
WHERE rn = 1
"""

LATEST_CALL_SNAPSHOT_SQL = """
SELECT INCIDENT_NUMBER, DATETIME, TYPE, ADDRESS, LATITUDE, LONGITUDE, REPORT_LOCATION, _INGESTED_AT_UTC, landed_path
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY INCIDENT_NUMBER,
      CASE WHEN INCIDENT_NUMBER IS NULL THEN
        struct_pack(d := DATETIME, t := TYPE, a := ADDRESS, la := LATITUDE, lo := LONGITUDE,
                    r := REPORT_LOCATION, i := _INGESTED_AT_UTC, p := landed_path) END
    ORDER BY _INGESTED_AT_UTC DESC, landed_path DESC, DATETIME ASC NULLS LAST, TYPE ASC NULLS LAST,
             ADDRESS ASC NULLS LAST, LATITUDE ASC NULLS LAST, LONGITUDE ASC NULLS LAST,
             REPORT_LOCATION ASC NULLS LAST) AS rn
  FROM fire_calls)
WHERE rn = 1
"""
