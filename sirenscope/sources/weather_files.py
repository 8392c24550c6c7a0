"""One station's yearly observation files, read as one table.

Files are named by station and year.  Years whose file is missing are
reported and skipped; the scan fails when no file exists.  Each year is cast
to one declared schema before the union, because Parquet schema merging fails
when a column's type changes between years.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sirenscope.functions.schemas import schema

log = logging.getLogger(__name__)

DEFAULT_STATION = "XSW00090017"
DEFAULT_PATH_TEMPLATE = "{root}/{year}/{station}_{year}.parquet"
# Columns of the yearly files that downstream cleaning reads, with types.
YEARLY_SCHEMA = schema(
    "STATION string, Station_name string, DATE string, Year bigint, Minute bigint, "
    "temperature double, REM string, temperature_Report_Type string, landed_path string"
)


class NoWeatherFiles(FileNotFoundError):
    """No yearly file exists for the station in the requested range."""


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def yearly_weather_scan(
    spark: SparkSession,
    root: str,
    station: str = DEFAULT_STATION,
    first_year: int = 2010,
    last_year: int = 2025,
    schema: StructType = YEARLY_SCHEMA,
    path_template: str = DEFAULT_PATH_TEMPLATE,
) -> DataFrame:
    """All rows of the station's files for ``first_year`` to ``last_year``."""
    frames = []
    skipped = []
    for year in range(first_year, last_year + 1):
        path = path_template.format(root=root.rstrip("/"), station=station, year=year)
        if not _exists(spark, path):
            skipped.append(year)
            continue
        df = spark.read.parquet(path)
        frames.append(df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]))
    if skipped:
        log.warning("weather years skipped for %s, no file: %s", station, skipped)
    if not frames:
        raise NoWeatherFiles(f"no weather file for {station} in {first_year}-{last_year}")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
