"""Point-in-polygon join on a grid of cells.

Spark has no spatial join, and a bare containment predicate would plan as a
nested-loop join.  Instead every polygon is exploded to the grid cells its
bounding box covers, carrying only the edges that can matter for points in
that cell (those reaching the cell's latitude band and not lying wholly west
of it).  A point has exactly one cell, so the join is an equi-join on the cell
key with the exact even-odd test inside the join condition: unmatched points
keep one row, and no deduplication is needed.

The cell table is broadcast when its measured size allows; otherwise both
sides shuffle on the cell key and adaptive execution splits hot cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenscope.functions import geometry as G
from sirenscope.operators.broadcast import DEFAULT_BROADCAST_LIMIT_BYTES, maybe_broadcast
from sirenscope.session import cut_lineage

DEFAULT_CELLS_PER_DEGREE = 512


def polygon_cells(
    polygons: DataFrame,
    polygon_col: str,
    keep: list[str],
    cells_per_degree: int = DEFAULT_CELLS_PER_DEGREE,
) -> DataFrame:
    """One row per polygon and grid cell that may hold its points.

    Output columns: ``keep``, ``_cx``, ``_cy``, ``_uniform`` and ``_edges``.
    Edges are first spread over the grid rows (latitude bands) their boxes
    cover and gathered per polygon and row.  A cell of a row can hold points
    of the polygon only between the row's westmost and eastmost edge; it
    keeps the row's edges that reach its column or lie east of it, which are
    all an eastward ray from a point of the cell can meet.  When no edge's
    box covers the cell, the boundary does not enter it, so all its points
    share the inside test of its centre, decided here once: such cells are
    dropped when outside and need no per-point test when inside.  Cell
    indices come from ``floor(coordinate * cells_per_degree)`` for edges and
    points alike, so the cuts are exact.
    """
    c = float(cells_per_degree)
    numbered = polygons.select(*keep, F.col(polygon_col).alias("_poly")).withColumn(
        "_pid", F.monotonically_increasing_id()
    )
    edges = numbered.select(*keep, "_pid", F.explode(G.polygon_edges(F.col("_poly"))).alias("e"))
    e = F.col("e")
    cell_edges = edges.select(
        *keep,
        "_pid",
        F.struct(
            e["x1"].alias("x1"),
            e["y1"].alias("y1"),
            e["x2"].alias("x2"),
            e["y2"].alias("y2"),
            F.floor(F.least(e["x1"], e["x2"]) * c).alias("cx0"),
            F.floor(F.greatest(e["x1"], e["x2"]) * c).alias("cx1"),
        ).alias("e"),
        F.floor(F.least(e["y1"], e["y2"]) * c).alias("_cy0"),
        F.floor(F.greatest(e["y1"], e["y2"]) * c).alias("_cy1"),
    )
    rows = cell_edges.select(*keep, "_pid", "e", F.explode(F.sequence("_cy0", "_cy1")).alias("_cy"))
    bands = rows.groupBy("_pid", "_cy", *keep).agg(
        F.collect_list("e").alias("_row_edges"),
        F.min("e.cx0").alias("_west"),
        F.max("e.cx1").alias("_east"),
    )
    cells = bands.select(
        *keep, "_cy", "_row_edges", F.explode(F.sequence("_west", "_east")).alias("_cx")
    )
    reach = F.filter("_row_edges", lambda x: x["cx1"] >= F.col("_cx"))
    cells = cells.select(*keep, "_cx", "_cy", reach.alias("_band"))
    touched = F.exists("_band", lambda x: x["cx0"] <= F.col("_cx"))
    centre_x = (F.col("_cx") + 0.5) / c
    centre_y = (F.col("_cy") + 0.5) / c
    classified = cells.withColumns(
        {
            "_uniform": ~touched,
            "_centre_in": G.strictly_contains(centre_x, centre_y, F.col("_band")),
        }
    )
    plain = F.transform(
        "_band",
        lambda x: F.struct(x["x1"].alias("x1"), x["y1"].alias("y1"), x["x2"].alias("x2"), x["y2"].alias("y2")),
    )
    return classified.filter(~F.col("_uniform") | F.col("_centre_in")).select(
        *keep,
        "_cx",
        "_cy",
        "_uniform",
        F.when(F.col("_uniform"), F.array().cast(G.ArrayType(G.EDGE))).otherwise(plain).alias("_edges"),
    )


def point_in_polygon_join(
    points: DataFrame,
    lon_col: str,
    lat_col: str,
    polygons: DataFrame,
    polygon_col: str,
    polygon_keep: list[str],
    cells_per_degree: int = DEFAULT_CELLS_PER_DEGREE,
    broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES,
    cells: DataFrame | None = None,
) -> DataFrame:
    """Left join every point to each polygon that strictly contains it.

    ``cells`` may pass a table already built by ``polygon_cells`` with the
    same ``cells_per_degree``, so repeated joins against the same polygons
    build it once.

    A point with a NULL coordinate, or inside no polygon, keeps one row with
    NULL polygon columns; a point inside several polygons gets one row each.
    Containment is planar in longitude and latitude, with boundaries
    excluded.  ``polygon_keep`` columns must not clash with ``points``.
    """
    c = float(cells_per_degree)
    # The cell table is small and built once: checkpointed, then measured and
    # broadcast (or shuffled on the cell key when it is too large).
    if cells is None:
        cells = cut_lineage(polygon_cells(polygons, polygon_col, polygon_keep, cells_per_degree))
    cells = maybe_broadcast(
        cells, F.size("_edges") * 40 + 64 * (len(polygon_keep) + 3), broadcast_limit_bytes
    )
    px, py = F.col(lon_col), F.col(lat_col)
    keyed = points.withColumns(
        {"_pcx": F.floor(px * c), "_pcy": F.floor(py * c)}
    )
    cond = (
        (keyed["_pcx"] == cells["_cx"])
        & (keyed["_pcy"] == cells["_cy"])
        & (cells["_uniform"] | G.strictly_contains(px, py, cells["_edges"]))
    )
    return keyed.join(cells, cond, "left").drop("_pcx", "_pcy", "_cx", "_cy", "_uniform", "_edges")
