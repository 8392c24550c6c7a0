"""Where calls happen: repaired locations and call rates of grid cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sirenscope.functions import geometry as G
from sirenscope.functions.text import address_key
from sirenscope.plans.calls import DEDUPLICATED_CALLS_SQL, DEFAULT_CELLS_PER_DEGREE
from sirenscope.plans.enrich import call_tract_assignment


def call_location_repair(calls: DataFrame) -> DataFrame:
    """Give calls without a usable location the one most calls at their address have.

    ``calls`` are cleaned calls, one row each.  A location is usable when both
    coordinates are present and not both 0.  ``location_source`` says whether
    the location was ``recorded``, comes from the ``address`` or is missing
    (``none``).  Ties between locations go to the smallest latitude, then
    longitude.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    recorded = lat.isNotNull() & lon.isNotNull() & ~((lat == 0) & (lon == 0))
    keyed = calls.select("incident_number", "incident_timestamp", "address", "latitude", "longitude").withColumns(
        {"_key": address_key(F.col("address")), "_recorded": recorded}
    )
    places = keyed.where("_recorded and _key is not null").groupBy("_key", "latitude", "longitude").agg(F.count("*").alias("n"))
    usual = places.groupBy("_key").agg(F.min(F.struct(-F.col("n"), "latitude", "longitude")).alias("_usual"))
    found = F.when(F.col("_recorded"), F.struct("latitude", "longitude")).otherwise(
        F.when(F.col("_usual").isNotNull(), F.struct("_usual.latitude", "_usual.longitude"))
    )
    source = F.when(F.col("_recorded"), "recorded").when(F.col("_usual").isNotNull(), "address").otherwise("none")
    return keyed.join(usual, "_key", "left").select(
        "incident_number",
        "incident_timestamp",
        "address",
        found["latitude"].alias("latitude"),
        found["longitude"].alias("longitude"),
        source.alias("location_source"),
    )


def tract_cell_shares(tracts: DataFrame, cells_per_degree: int = DEFAULT_CELLS_PER_DEGREE) -> DataFrame:
    """Share of each tract's area that lies in each grid cell: ``tract_geoid``, ``cell_x``, ``cell_y``, ``share``.

    The area of a ring is the integral of x over y along its edges.  Edges are
    cut at the borders of cells.  A piece adds the strip between it and the west
    side of its own cell, and one full cell width to every cell further west, so
    a running sum from east to west gives the area in all cells of a grid row.
    Rings after the first of a part are holes, whichever way they turn.
    """
    c = float(cells_per_degree)
    parts = tracts.select("tract_geoid", F.posexplode("tract_geography").alias("part", "rings"))
    rings = parts.select("tract_geoid", "part", F.posexplode("rings").alias("ring", "points"))
    edges = rings.select("tract_geoid", "part", "ring", F.explode(G.polygon_edges(F.array(F.array("points")))).alias("e"))
    edges = edges.select("tract_geoid", "part", "ring", *[(F.col(f"e.{name}") * c).alias(name) for name in ("x1", "y1", "x2", "y2")])

    by_row = edges.where("y1 <> y2").withColumn(
        "cell_y", F.explode(F.sequence(F.floor(F.least("y1", "y2")), F.floor(F.greatest("y1", "y2"))))
    )
    start, end = (F.greatest(F.least(F.col(y), F.col("cell_y") + 1), F.col("cell_y")) for y in ("y1", "y2"))
    slope = (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1"))
    by_row = by_row.withColumns(
        {"rise": end - start, "xa": F.col("x1") + (start - F.col("y1")) * slope, "xb": F.col("x1") + (end - F.col("y1")) * slope}
    )
    west, east = F.least("xa", "xb"), F.greatest("xa", "xb")
    pieces = by_row.withColumn("cell_x", F.explode(F.sequence(F.floor(west), F.floor(east))))
    low, high = F.greatest(west, F.col("cell_x")), F.least(east, F.col("cell_x") + 1)
    rise = F.col("rise") * F.when(east > west, (high - low) / (east - west)).otherwise(1.0)

    row = ["tract_geoid", "part", "ring", "cell_y"]
    sums = pieces.groupBy(*row, "cell_x").agg(
        F.sum(rise * ((low + high) / 2 - F.col("cell_x"))).alias("strip"), F.sum(rise).alias("rise")
    )
    from_east = Window.partitionBy(*row).orderBy(F.desc("cell_x"))
    sums = sums.withColumns(
        {
            "beyond": F.coalesce(F.sum("rise").over(from_east.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
            "next": F.coalesce(F.lead("cell_x").over(from_east) + 1, "cell_x"),
        }
    )
    # Cells up to the next piece in the west lie wholly inside or outside the ring.
    cells = sums.withColumn("x", F.explode(F.sequence("next", "cell_x")))
    own = F.col("x") == F.col("cell_x")
    cells = cells.withColumn("area", F.col("beyond") + F.when(own, F.col("strip")).otherwise(F.col("rise")))
    turn = F.signum(F.sum("area").over(Window.partitionBy("tract_geoid", "part", "ring")))
    signed = cells.withColumn("area", F.col("area") * turn * F.when(F.col("ring") == 0, 1).otherwise(-1))
    areas = signed.groupBy("tract_geoid", F.col("x").alias("cell_x"), "cell_y").agg(F.sum("area").alias("area"))
    # Rounding leaves traces of area in cells that a boundary only touches.
    areas = areas.where("area > 1e-9")
    share = F.col("area") / F.sum("area").over(Window.partitionBy("tract_geoid"))
    return areas.select("tract_geoid", "cell_x", "cell_y", share.alias("share"))


def grid_call_rates(
    calls: DataFrame, tracts: DataFrame, census: DataFrame, cells_per_degree: int = DEFAULT_CELLS_PER_DEGREE
) -> DataFrame:
    """Calls per 1,000 residents of square grid cells, per census year.

    The residents of each tract with a boundary and a known population are
    spread evenly over its area.  Calls count where their point lies in such a
    tract, once each.  A cell without residents has no rate.
    """
    c = float(cells_per_degree)
    shaped = tracts.where(F.size("tract_geography") > 0)
    counted = census.where("total_population is not null").select("tract_geoid", "census_year", "total_population")
    residents = (
        tract_cell_shares(shaped, cells_per_degree)
        .join(counted, "tract_geoid")
        .groupBy("census_year", "cell_x", "cell_y")
        .agg(F.sum(F.col("total_population") * F.col("share")).alias("population"))
    )
    # Many calls share a point, so each point is placed once.
    points = calls.where("latitude is not null and longitude is not null")
    points = points.groupBy("incident_year", "longitude", "latitude").agg(F.count("*").alias("calls"))
    placed = call_tract_assignment(points, shaped).withColumnRenamed("incident_year", "census_year")
    inside = placed.join(counted, ["tract_geoid", "census_year"]).dropDuplicates(["census_year", "longitude", "latitude"])
    cell = [F.floor(F.col(name) * c).alias(alias) for name, alias in (("longitude", "cell_x"), ("latitude", "cell_y"))]
    located = inside.groupBy("census_year", *cell).agg(F.sum("calls").alias("calls"))
    population, number = F.coalesce("population", F.lit(0.0)), F.coalesce("calls", F.lit(0))
    return residents.join(located, ["census_year", "cell_x", "cell_y"], "full").select(
        "census_year",
        "cell_x",
        "cell_y",
        population.alias("population"),
        number.alias("calls"),
        F.when(population > 0, number / population * 1000).alias("incidents_per_1000_residents"),
    )


# Reference SQL (DuckDB) for repaired call locations.
CALL_LOCATION_REPAIR_SQL = rf"""
WITH calls AS ({DEDUPLICATED_CALLS_SQL}),
keyed AS (
  SELECT *, NULLIF(upper(trim(regexp_replace(ADDRESS, '\s+', ' ', 'g'))), '') AS address_key,
         lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0) AS recorded
  FROM calls),
places AS (SELECT address_key, lat, lon, count(*) AS n FROM keyed WHERE recorded AND address_key IS NOT NULL GROUP BY ALL),
usual AS (
  SELECT * FROM places QUALIFY row_number() OVER (PARTITION BY address_key ORDER BY n DESC, lat, lon) = 1)
SELECT INCIDENT_NUMBER AS incident_number, ts AS incident_timestamp, ADDRESS AS address,
       CASE WHEN recorded THEN k.lat ELSE u.lat END AS latitude,
       CASE WHEN recorded THEN k.lon ELSE u.lon END AS longitude,
       CASE WHEN recorded THEN 'recorded' WHEN u.n IS NOT NULL THEN 'address' ELSE 'none' END AS location_source
FROM keyed k LEFT JOIN usual u USING (address_key)
"""
