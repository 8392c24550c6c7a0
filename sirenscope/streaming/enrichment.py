"""Enrich calls as they land: a stream joined to static dimensions.

The landing stream is cleaned and left-joined to the static tract cells,
census rows and hourly weather exactly as the batch fact table is built;
static sides are broadcast after their size is measured, so each
micro-batch is a map-only pass.  The enriched rows are appended to a Parquet
table whose sink log makes every landed row enriched exactly once across
restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sirenscope.plans.clean import clean_incidents
from sirenscope.plans.enrich import DEFAULT_STATION, incident_enriched


def enrich_new_calls(
    spark: SparkSession,
    landing_dir: str,
    source_schema: StructType,
    tracts: DataFrame,
    census: DataFrame,
    hourly_weather: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    station: str | None = DEFAULT_STATION,
    cells: DataFrame | None = None,
) -> None:
    """Enrich all landing files not seen before and append them, then stop.

    ``cells`` optionally passes the tracts' prebuilt cell table
    (``plans.enrich.tract_cells``) so restarts do not rebuild it.
    """
    stream = spark.readStream.schema(source_schema).option("recursiveFileLookup", "true").parquet(landing_dir)
    enriched = incident_enriched(clean_incidents(stream), tracts, census, hourly_weather, station, cells=cells)
    query = (
        enriched.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start(table_dir)
    )
    query.awaitTermination()
