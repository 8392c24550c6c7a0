"""Tract geometry reports: polygon structure, shared boundaries, clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenscope.functions import geometry as G
from sirenscope.operators.graph import connected_components

# Cell size, in cells per degree, for finding candidate shared edges; only
# edges that meet in a cell are compared.
NEIGHBOR_CELLS_PER_DEGREE = 512
# Largest distance, in degrees, at which two segments count as collinear.
COLLINEAR_TOLERANCE = 1e-9


def tract_polygon_summary(tracts: DataFrame) -> DataFrame:
    """Per tract: parts, rings, holes, vertices, bounding box, multi flag.

    ``tracts`` holds ``GEOID`` and the WKT ``geometry``.
    """
    poly = G.parse_wkt_polygon(F.col("geometry"))
    parsed = tracts.select("GEOID", G.is_multipolygon(F.col("geometry")).alias("is_multi"), poly.alias("_p"))
    rings = F.flatten("_p")
    box = G.bounding_box(F.col("_p"))
    return parsed.select(
        "GEOID",
        "is_multi",
        F.size("_p").cast("long").alias("parts"),
        F.size(rings).cast("long").alias("rings"),
        (F.size(rings) - F.size("_p")).cast("long").alias("holes"),
        F.size(G.all_vertices(F.col("_p"))).cast("long").alias("vertices"),
        box["min_lon"].alias("min_lon"),
        box["max_lon"].alias("max_lon"),
        box["min_lat"].alias("min_lat"),
        box["max_lat"].alias("max_lat"),
    )


def _edges_by_cell(tracts: DataFrame, c: float, suffix: str) -> DataFrame:
    edges = tracts.select(
        F.col("tract_geoid").alias(f"g{suffix}"),
        F.posexplode(G.polygon_edges(F.col("tract_geography"))).alias(f"i{suffix}", "_e"),
    )
    e = F.col("_e")
    return edges.select(
        f"g{suffix}",
        f"i{suffix}",
        e["x1"].alias(f"ax{suffix}"),
        e["y1"].alias(f"ay{suffix}"),
        e["x2"].alias(f"bx{suffix}"),
        e["y2"].alias(f"by{suffix}"),
        F.explode(
            F.sequence(F.floor(F.least(e["x1"], e["x2"]) * c), F.floor(F.greatest(e["x1"], e["x2"]) * c))
        ).alias("_cx"),
        F.sequence(F.floor(F.least(e["y1"], e["y2"]) * c), F.floor(F.greatest(e["y1"], e["y2"]) * c)).alias(
            "_cys"
        ),
    ).select("*", F.explode("_cys").alias("_cy")).drop("_cys")


# Overlaps up to this many degrees are rounding, as where two boundaries meet in a point.
POINT_LENGTH = 1e-12


def tract_neighbors(tracts: DataFrame, cells_per_degree: int = NEIGHBOR_CELLS_PER_DEGREE) -> DataFrame:
    """Pairs of tracts whose boundaries share a stretch of positive length.

    Edges are bucketed by the fine grid cells their boxes cover and compared
    only within a cell (an equi-join on the cell).  Two edges share length
    when they are collinear within ``COLLINEAR_TOLERANCE``; the overlap is the
    second edge projected onto the first.  Each edge pair is counted once even
    when it meets in several cells.
    """
    c = float(cells_per_degree)
    left = _edges_by_cell(tracts, c, "1")
    right = _edges_by_cell(tracts, c, "2")
    pairs = left.join(right, ["_cx", "_cy"]).filter(F.col("g1") < F.col("g2"))
    pairs = pairs.dropDuplicates(["g1", "i1", "g2", "i2"])
    dx = F.col("bx1") - F.col("ax1")
    dy = F.col("by1") - F.col("ay1")
    squared = dx * dx + dy * dy
    length = F.sqrt(squared)

    def offset(px, py):
        return F.abs(dx * (py - F.col("ay1")) - dy * (px - F.col("ax1"))) / length

    def along(px, py):
        return (dx * (px - F.col("ax1")) + dy * (py - F.col("ay1"))) / squared

    t1 = along(F.col("ax2"), F.col("ay2"))
    t2 = along(F.col("bx2"), F.col("by2"))
    lo = F.greatest(F.least(t1, t2), F.lit(0.0))
    hi = F.least(F.greatest(t1, t2), F.lit(1.0))
    collinear = (length > 0) & (offset(F.col("ax2"), F.col("ay2")) <= COLLINEAR_TOLERANCE) & (
        offset(F.col("bx2"), F.col("by2")) <= COLLINEAR_TOLERANCE
    )
    shared = pairs.select(
        "g1", "g2", F.when(collinear & (hi > lo), (hi - lo) * length).alias("_shared")
    ).filter(F.col("_shared") > POINT_LENGTH)
    return shared.groupBy(F.col("g1").alias("tract_a"), F.col("g2").alias("tract_b")).agg(
        F.sum("_shared").alias("shared_length")
    )


def hot_tract_clusters(per_capita: DataFrame, neighbors: DataFrame, census_year: int = 2024) -> DataFrame:
    """Connected groups of a year's highest-burden (quintile 1) tracts."""
    hot = (
        per_capita.filter((F.col("census_year") == census_year) & (F.col("incident_burden_quintile") == 1))
        .groupBy("tract_geoid")
        .agg(F.sum("total_incidents").alias("_incidents"))
    )
    hot_ids = hot.select(F.col("tract_geoid").alias("_id"))
    links = (
        neighbors.join(hot_ids.withColumnRenamed("_id", "tract_a"), "tract_a")
        .join(hot_ids.withColumnRenamed("_id", "tract_b"), "tract_b")
        .select(F.col("tract_a").alias("src"), F.col("tract_b").alias("dst"))
    )
    labels = connected_components(hot.select(F.col("tract_geoid").alias("id")), links)
    members = hot.join(labels, hot["tract_geoid"] == labels["id"]).select(
        "tract_geoid", F.col("component").alias("cluster_id"), "_incidents"
    )
    sizes = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"), F.sum("_incidents").cast("long").alias("cluster_incidents")
    )
    return members.join(sizes, "cluster_id").select(
        "tract_geoid", "cluster_id", "cluster_size", "cluster_incidents"
    )


# Reference SQL (DuckDB) for the polygon summary, counting brackets and
# coordinate pairs in the text of the latest tract boundaries.
TRACT_POLYGON_SUMMARY_SQL = r"""
WITH latest AS (
  SELECT GEOID, geometry FROM (
    SELECT *, row_number() OVER (PARTITION BY GEOID ORDER BY landed_path DESC, geometry ASC) AS rn
    FROM tract_shapes WHERE GEOID IS NOT NULL)
  WHERE rn = 1),
counted AS (
  SELECT GEOID, upper(trim(geometry)) LIKE 'MULTIPOLYGON%' AS is_multi,
         CAST(len(regexp_extract_all(geometry, '\(\s*\(')) AS BIGINT) AS parts,
         CAST(len(regexp_extract_all(geometry, '\(\s*[-+0-9.]')) AS BIGINT) AS rings,
         regexp_extract_all(geometry, '([-+0-9.eE]+)\s+([-+0-9.eE]+)', 1) AS lons,
         regexp_extract_all(geometry, '([-+0-9.eE]+)\s+([-+0-9.eE]+)', 2) AS lats
  FROM latest)
SELECT GEOID, is_multi, parts, rings, rings - parts AS holes, CAST(len(lons) AS BIGINT) AS vertices,
       list_min(list_transform(lons, lambda x: CAST(x AS DOUBLE))) AS min_lon,
       list_max(list_transform(lons, lambda x: CAST(x AS DOUBLE))) AS max_lon,
       list_min(list_transform(lats, lambda x: CAST(x AS DOUBLE))) AS min_lat,
       list_max(list_transform(lats, lambda x: CAST(x AS DOUBLE))) AS max_lat
FROM counted
"""
