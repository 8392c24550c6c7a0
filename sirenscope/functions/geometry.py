"""Polygon values as plain Spark columns.

A polygon value is ``array<array<array<struct<lon:double, lat:double>>>>``:
parts (one for a POLYGON), each a list of rings (outer ring first, then
holes, in text order), each a list of vertices with the closing vertex kept.
Parsing and printing WKT, bounding boxes and edge lists are built from native
string and higher-order array functions, so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    StructField,
    StructType,
)

POINT = StructType([StructField("lon", DoubleType()), StructField("lat", DoubleType())])
RING = ArrayType(POINT)
POLYGON = ArrayType(ArrayType(RING))
EDGE = StructType(
    [
        StructField("x1", DoubleType()),
        StructField("y1", DoubleType()),
        StructField("x2", DoubleType()),
        StructField("y2", DoubleType()),
    ]
)

_KEYWORD = r"(?i)^\s*(MULTIPOLYGON|POLYGON)\s*"


def make_point(lon: Column, lat: Column) -> Column:
    """``(lon, lat)`` when both are present, else NULL."""
    return F.when(lon.isNotNull() & lat.isNotNull(), F.struct(lon.alias("lon"), lat.alias("lat")))


def is_multipolygon(wkt: Column) -> Column:
    return F.upper(F.ltrim(wkt)).startswith("MULTIPOLYGON")


def _vertex(text: Column) -> Column:
    coords = F.split(F.trim(text), r"\s+")
    return F.when(
        F.size(coords) == 2,
        F.struct(
            F.get(coords, 0).cast("double").alias("lon"),
            F.get(coords, 1).cast("double").alias("lat"),
        ),
    ).otherwise(F.raise_error(F.concat(F.lit("malformed WKT vertex: "), text)))


def parse_wkt_polygon(wkt: Column) -> Column:
    """WKT ``POLYGON`` or ``MULTIPOLYGON`` text to a polygon value.

    A POLYGON body is wrapped in one more pair of brackets so both kinds share
    one path: strip the three outer brackets, split parts on ``)), ((``, rings
    on ``), (`` and vertices on commas.  Malformed text fails the job through
    the strict numeric cast or ``raise_error``; NULL stays NULL.
    """
    keyword = F.upper(F.regexp_extract(wkt, _KEYWORD, 1))
    body = F.trim(F.regexp_replace(wkt, _KEYWORD, ""))
    body = F.when(keyword == "POLYGON", F.concat(F.lit("("), body, F.lit(")"))).when(
        (keyword == "MULTIPOLYGON") | wkt.isNull(), body
    ).otherwise(F.raise_error(F.concat(F.lit("not a polygon WKT: "), F.substring(wkt, 1, 60))))
    inner = F.regexp_replace(body, r"^\(\s*\(\s*\(\s*|\s*\)\s*\)\s*\)$", "")
    parts = F.split(inner, r"\)\s*\)\s*,\s*\(\s*\(")
    return F.transform(
        parts,
        lambda part: F.transform(
            F.split(part, r"\)\s*,\s*\("),
            lambda ring: F.transform(F.split(ring, ","), _vertex),
        ),
    )


def _format_ring(ring: Column) -> Column:
    return F.concat(
        F.lit("("),
        F.array_join(
            F.transform(
                ring,
                lambda p: F.concat(p["lon"].cast("string"), F.lit(" "), p["lat"].cast("string")),
            ),
            ", ",
        ),
        F.lit(")"),
    )


def _format_part(part: Column) -> Column:
    return F.concat(F.lit("("), F.array_join(F.transform(part, _format_ring), ", "), F.lit(")"))


def polygon_to_wkt(polygon: Column, multi: Column) -> Column:
    """Polygon value back to WKT; ``multi`` chooses MULTIPOLYGON over POLYGON.

    Coordinates print as Spark's shortest round-trip decimal text, so parsing
    the result gives back exactly the same doubles.
    """
    multi_text = F.concat(
        F.lit("MULTIPOLYGON ("), F.array_join(F.transform(polygon, _format_part), ", "), F.lit(")")
    )
    single_text = F.concat(F.lit("POLYGON "), _format_part(F.get(polygon, 0)))
    return F.when(multi, multi_text).otherwise(single_text)


def all_vertices(polygon: Column) -> Column:
    return F.flatten(F.flatten(polygon))


def polygon_edges(polygon: Column) -> Column:
    """Every ring edge of every part as ``struct<x1, y1, x2, y2>``.

    Even-odd crossing counts over this flat list decide containment for
    polygons with holes and for multipolygons alike.
    """
    rings = F.flatten(polygon)
    per_ring = F.transform(
        rings,
        lambda ring: F.transform(
            F.slice(ring, 1, F.greatest(F.size(ring) - 1, F.lit(0))),
            lambda p, i: F.struct(
                p["lon"].alias("x1"),
                p["lat"].alias("y1"),
                ring[i + 1]["lon"].alias("x2"),
                ring[i + 1]["lat"].alias("y2"),
            ),
        ),
    )
    return F.flatten(per_ring)


def bounding_box(polygon: Column) -> Column:
    """``struct<min_lon, max_lon, min_lat, max_lat>`` over all vertices."""
    v = all_vertices(polygon)
    lons = F.transform(v, lambda p: p["lon"])
    lats = F.transform(v, lambda p: p["lat"])
    return F.struct(
        F.array_min(lons).alias("min_lon"),
        F.array_max(lons).alias("max_lon"),
        F.array_min(lats).alias("min_lat"),
        F.array_max(lats).alias("max_lat"),
    )


def point_on_edges(px: Column, py: Column, edges: Column) -> Column:
    """True when the point lies on any edge (vertices included)."""
    return F.exists(
        edges,
        lambda e: (
            ((px - e["x1"]) * (e["y2"] - e["y1"]) == (py - e["y1"]) * (e["x2"] - e["x1"]))
            & (px >= F.least(e["x1"], e["x2"]))
            & (px <= F.greatest(e["x1"], e["x2"]))
            & (py >= F.least(e["y1"], e["y2"]))
            & (py <= F.greatest(e["y1"], e["y2"]))
        ),
    )


def crossings(px: Column, py: Column, edges: Column) -> Column:
    """Number of edges crossed by the ray from the point toward +longitude.

    An edge counts when it straddles the point's latitude (half-open, so a
    vertex on the ray is counted once and horizontal edges never) and meets
    the ray east of the point.  The side test is a cross product, so there is
    no division.
    """
    return F.size(
        F.filter(
            edges,
            lambda e: ((e["y1"] > py) != (e["y2"] > py))
            & (
                ((px - e["x1"]) * (e["y2"] - e["y1"]) - (py - e["y1"]) * (e["x2"] - e["x1"]))
                * F.signum(e["y2"] - e["y1"])
                < 0
            ),
        )
    )


def strictly_contains(px: Column, py: Column, edges: Column) -> Column:
    """Even-odd containment with the boundary excluded."""
    return ((crossings(px, py, edges) % 2) == 1) & ~point_on_edges(px, py, edges)
