"""Point-in-polygon join against a brute-force even-odd test."""

import random

from pyspark.sql import functions as F

from sirenscope.functions import geometry as G
from sirenscope.jobs import _latest_tracts
from sirenscope.operators.spatial_join import point_in_polygon_join

SQUARE_WITH_HOLE = "POLYGON ((0 0, 1 0, 1 1, 0 1, 0 0), (0.25 0.25, 0.25 0.75, 0.75 0.75, 0.75 0.25, 0.25 0.25))"
ISLAND = "MULTIPOLYGON (((0.4 0.4, 0.6 0.4, 0.6 0.6, 0.4 0.6, 0.4 0.4)), ((2 0, 3 0, 3 1, 2 0)))"
OVERLAP = "POLYGON ((0.9 0.9, 1.5 0.9, 1.5 1.5, 0.9 1.5, 0.9 0.9))"


def _on_segment(px, py, x1, y1, x2, y2):
    cross = (px - x1) * (y2 - y1) - (py - y1) * (x2 - x1)
    return cross == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2)


def brute_contains(rings, px, py):
    inside = False
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            if _on_segment(px, py, x1, y1, x2, y2):
                return False
            if (y1 > py) != (y2 > py) and px < x1 + (py - y1) * (x2 - x1) / (y2 - y1):
                inside = not inside
    return inside


def _shapes(spark, rows):
    df = spark.createDataFrame(rows, "tract_geoid string, wkt string")
    return df.select("tract_geoid", G.parse_wkt_polygon(F.col("wkt")).alias("poly"))


def _join(spark, shapes, points, cells=4):
    pts = spark.createDataFrame(points, "id long, lon double, lat double")
    out = point_in_polygon_join(pts, "lon", "lat", shapes, "poly", ["tract_geoid"], cells_per_degree=cells)
    return sorted((r["id"], r["tract_geoid"]) for r in out.collect())


def test_holes_islands_edges_and_overlaps(spark):
    shapes = _shapes(spark, [("a", SQUARE_WITH_HOLE), ("b", ISLAND), ("c", OVERLAP)])
    points = [
        (1, 0.1, 0.1),  # inside a
        (2, 0.3, 0.3),  # in a's hole, outside the island
        (3, 0.5, 0.5),  # on the island inside a's hole
        (4, 0.0, 0.5),  # on a's edge
        (5, 1.0, 1.0),  # a's vertex, inside c
        (6, 0.95, 0.95),  # inside a and c
        (7, None, 0.5),  # no point
        (8, 5.0, 5.0),  # outside everything
        (9, 2.9, 0.5),  # inside the triangle part of b
        (10, 0.25, 0.5),  # on the hole's edge
    ]
    got = _join(spark, shapes, points)
    assert got == sorted(
        [(1, "a"), (2, None), (3, "b"), (4, None), (5, "c"), (6, "a"), (6, "c"), (7, None), (8, None), (9, "b"), (10, None)]
    )


def test_result_does_not_depend_on_cell_size(spark):
    shapes = _shapes(spark, [("a", SQUARE_WITH_HOLE), ("b", ISLAND), ("c", OVERLAP)])
    rnd = random.Random(7)
    points = [(i, rnd.uniform(-0.2, 3.2), rnd.uniform(-0.2, 1.6)) for i in range(300)]
    results = {c: _join(spark, shapes, points, c) for c in (1, 3, 16, 64)}
    assert len({tuple(v) for v in results.values()}) == 1


def test_real_tracts_match_brute_force(spark, small_dir):
    tracts = _latest_tracts(spark, small_dir).select("tract_geoid", "tract_geography")
    polys = {r["tract_geoid"]: [[(p["lon"], p["lat"]) for p in ring] for part in r["tract_geography"] for ring in part] for r in tracts.collect()}
    boxes = [
        (min(x for ring in rings for x, _ in ring), max(x for ring in rings for x, _ in ring),
         min(y for ring in rings for _, y in ring), max(y for ring in rings for _, y in ring))
        for rings in polys.values()
    ]
    lo_x, hi_x = min(b[0] for b in boxes), max(b[1] for b in boxes)
    lo_y, hi_y = min(b[2] for b in boxes), max(b[3] for b in boxes)
    rnd = random.Random(11)
    points = [(i, rnd.uniform(lo_x, hi_x), rnd.uniform(lo_y, hi_y)) for i in range(400)]
    shapes = tracts.withColumnRenamed("tract_geography", "poly")
    got = _join(spark, shapes, points, 128)
    want = []
    for i, x, y in points:
        hits = [g for g, rings in polys.items() if brute_contains(rings, x, y)]
        want += [(i, g) for g in hits] or [(i, None)]
    assert got == sorted(want)


def test_join_plans_as_hash_join_without_python(spark, small_dir):
    from sirenscope import jobs

    plan = jobs.incident_enriched(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
