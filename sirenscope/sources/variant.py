"""Landed records as one semi-structured value, and typed reads from it.

Some landing layers keep each record whole in one column and pick fields
out later.  ``as_variant`` wraps every row of a table into one ``variant``
column; ``variant_field`` reads a field (or an array element, with a path
such as ``$.REPORT_LOCATION.coordinates[1]``) as a given type, NULL when
the key is missing, the value is JSON null or the index is out of range.
Field names are case-sensitive.  Both are Spark built-ins, evaluated on the
JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenscope.sources.pages import FEED_RECORD, parsed_body


def as_variant(df: DataFrame, column: str = "record") -> DataFrame:
    """One ``variant`` column per row holding the whole record."""
    return df.select(F.to_variant_object(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias(column))


def variant_field(record: Column, path: str, data_type: str = "string") -> Column:
    """The value at ``path`` (``$.KEY`` or ``$.KEY[i]``) cast to ``data_type``."""
    return F.try_variant_get(record, path, data_type)


def feed_records(pages: DataFrame, column: str = "record") -> DataFrame:
    """Every record of saved feed pages as one value with all its keys, and the page's ``fetched_at``."""
    bodies = pages.select("fetched_at", parsed_body("array<variant>").alias("_records"))
    return bodies.select(F.explode("_records").alias(column), "fetched_at")


def landed_fields(records: DataFrame, column: str = "record") -> DataFrame:
    """Landed call fields read from whole feed records, and ``new_fields``, the names of all other keys."""
    record = F.col(column)
    known = [field.name for field in FEED_RECORD.fields]
    location = F.struct(
        variant_field(record, "$.report_location.type").alias("type"),
        variant_field(record, "$.report_location.coordinates", "array<double>").alias("coordinates"),
    )
    keys = F.map_keys(record.cast("map<string,variant>"))
    return records.select(
        *[variant_field(record, f"$.{name}").alias(name.upper()) for name in known if name != "report_location"],
        F.when(variant_field(record, "$.report_location", "variant").isNotNull(), location).alias("REPORT_LOCATION"),
        F.col("fetched_at").alias("_INGESTED_AT_UTC"),
        F.array_sort(F.array_except(keys, F.array(*map(F.lit, known)))).alias("new_fields"),
    )
