"""Grid cell rates and weekly surges against direct calculation."""

import datetime
import math
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from sirenscope import jobs
from sirenscope.functions import geometry as G
from sirenscope.plans import locations, surges

#: A square with a hole that turns the same way as its outside, and a triangle beside it.
SHAPES = "MULTIPOLYGON (((0.5 0.5, 3.5 0.5, 3.5 3.5, 0.5 3.5, 0.5 0.5), (1 1, 2.5 1, 2.5 2, 1 2, 1 1)), ((5 0, 7 0, 5 1, 5 0)))"


def test_cell_shares_of_a_shape_with_a_hole(spark):
    tracts = spark.createDataFrame([("a", SHAPES), ("b", None)], "tract_geoid string, wkt string")
    shares = locations.tract_cell_shares(tracts.select("tract_geoid", G.parse_wkt_polygon(F.col("wkt")).alias("tract_geography")), 1)
    found = {(r.cell_x, r.cell_y): r.share * 8.5 for r in shares.collect()}
    square = {(x, y): (0.5 if x in (0, 3) else 1) * (0.5 if y in (0, 3) else 1) for x, y in product(range(4), range(4))}
    expected = square | {(2, 1): 0.5, (5, 0): 0.75, (6, 0): 0.25}
    del expected[1, 1]
    assert found == pytest.approx(expected)


def test_rates_keep_all_residents_and_calls(spark, small_dir):
    rates = jobs.grid_call_rates(spark, small_dir).cache()
    found = {r[0]: (r[1], r[2]) for r in rates.groupBy("census_year").agg(F.sum("population"), F.sum("calls")).collect()}
    enriched = jobs.enriched_from_tables(spark, small_dir, deduplicate=True).where("total_population is not null")
    calls = dict(enriched.groupBy("incident_year").count().collect())
    tracts = jobs.latest_tract_snapshot(spark, small_dir).select(F.col("GEOID").alias("geoid"))
    census = jobs.latest_census_snapshot(spark, small_dir).join(tracts, "geoid")
    people = {r[0]: r[1] for r in census.groupBy("year").agg(F.sum(F.col("B01003_001E").cast("long"))).collect()}
    assert {year: n for year, (_, n) in found.items() if n} == calls
    assert {year: total for year, (total, _) in found.items()} == pytest.approx({y: n for y, n in people.items() if n is not None})


def _surge(calls, places, week):
    """Highest score over every area and period, straight from the definition."""
    year = {k: n for k, n in calls.items() if week - 52 < k[1] <= week}
    every, found = sum(year.values()), []

    def distance(a, b):
        (la, lo), (lb, lp) = (map(math.radians, places[x]) for x in (a, b))
        return math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - lp) / 2) ** 2

    for centre, edge, weeks in product(places, places, range(1, 5)):
        area = [x for x in places if distance(centre, x) <= distance(centre, edge)]
        inside = sum(n for (x, _), n in year.items() if x in area)
        c = sum(n for (x, w), n in year.items() if x in area and w > week - weeks)
        expected = inside * sum(n for (_, w), n in year.items() if w > week - weeks) / every
        if 2 * inside <= every and c > expected:
            score = c * math.log(c / expected) + (every - c) * math.log((every - c) / (every - expected))
            found.append((-round(score, 9), len(area), weeks, sorted(area), c))
    return min(found) if found else None


def test_surges_match_the_definition(spark):
    monday = datetime.datetime(2024, 1, 1)
    places = {"a": (47.0, -122.0), "b": (47.1, -122.0), "c": (47.3, -122.1), "d": (47.3, -121.7), "e": (47.9, -122.0)}
    calls = Counter({(x, w): 1 + (7 * w + 3 * i) % 4 for i, x in enumerate(places) for w in range(57) if x != "e" and (w + i) % 5})
    calls["b", 54] += 9
    rows = [(x, monday + datetime.timedelta(weeks=w, hours=5 * i)) for (x, w), n in calls.items() for i in range(n)]
    rows.append((None, monday - datetime.timedelta(weeks=9)))
    assigned = spark.createDataFrame(rows, "tract_geoid string, incident_timestamp timestamp_ntz")
    tracts = spark.createDataFrame([(k, *v) for k, v in places.items()], "tract_geoid string, centroid_latitude double, centroid_longitude double")
    found = {r.week_start: (-round(r.score, 9), len(r.tract_geoids), r.weeks, r.tract_geoids, r.calls) for r in surges.weekly_hotspot_scan(assigned, tracts).collect()}
    expected = {(monday + datetime.timedelta(weeks=w)).date(): _surge(calls, places, w) for w in range(51, 57)}
    assert found == {k: v for k, v in expected.items() if v}
    assert surges.weekly_hotspot_scan(assigned.limit(0), tracts).collect() == []


def test_refresh_from_fetched_sources(spark, small_dir, tmp_path):
    first, second = (jobs.raw_source_refresh(spark, small_dir, str(tmp_path), run_ts="2026-02-01 00:00:00") for _ in range(2))
    assert first.count() == second.count() > 0 and first.exceptAll(second).count() == 0
    tracts = spark.read.parquet(f"{tmp_path}/silver/clean_tracts/version=2")
    assert tracts.select("county_fips").distinct().count() == 3
