"""Declared schemas built without a running session.

``StructType.fromDDL`` needs a live Spark context, which Python workers
lack, so module-level schemas are declared from (name, type) pairs.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "date": DateType(),
    "string": StringType(),
    "long": LongType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "timestamp": TimestampType(),
    "timestamp_ntz": TimestampNTZType(),
}


def schema(text: str) -> StructType:
    """``"a string, b long"`` to a StructType of nullable fields (flat types only)."""
    fields = []
    for item in text.split(","):
        name, kind = item.split()
        fields.append(StructField(name, _TYPES[kind]))
    return StructType(fields)
