"""Boundary archives: real editions, deleted records, and files that do not match."""

import io
import struct
import zipfile

import pytest
from pyspark.sql import functions as F

from sirenscope import jobs
from sirenscope.functions import geometry as G
from sirenscope.sources.archives import decode_archive

# Made up for these tests: one-ring tracts, some of them deleted or without a shape.
SQUARE = [(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0), (0.0, 0.0)]


def _archive(names: list[str], shapes: list[bool]) -> bytes:
    shp = bytes(100)
    for i, drawn in enumerate(shapes, 1):
        points = b"".join(struct.pack("<dd", x + i, y) for x, y in SQUARE)
        body = struct.pack("<i4diii", 5, 0, 0, 0, 0, 1, 5, 0) + points if drawn else struct.pack("<i", 0)
        shp += struct.pack(">ii", i, len(body) // 2) + body
    field = b"GEOID".ljust(11, b"\0") + b"C" + bytes(4) + bytes([4]) + bytes(15)
    records = b"".join((b"*" if x.startswith("-") else b" ") + x.strip("-").ljust(4).encode() for x in names)
    dbf = struct.pack("<4BIHH", 3, 0, 0, 0, len(names), 65, 5) + bytes(20) + field + b"\r" + records
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        archive.writestr("tracts.shp", shp)
        archive.writestr("tracts.dbf", dbf)
    return out.getvalue()


def test_deleted_records_keep_their_shape_from_others():
    rows = list(decode_archive(_archive(["A", "-B", "C", "D"], [True, True, False, True]), "x.zip"))
    assert [r["GEOID"] for r in rows] == ["A", "C", "D"] and rows[1]["geometry"] is None
    assert rows[0]["geometry"].startswith("POLYGON ((1.0 0.0") and rows[2]["geometry"].startswith("POLYGON ((4.0 0.0")


def test_unequal_numbers_of_shapes_and_records_fail():
    for names, shapes in ((["A", "B"], [True]), (["A"], [True, True])):
        with pytest.raises(ValueError):
            list(decode_archive(_archive(names, shapes), "x.zip"))


def test_downloaded_archives(spark, small_dir):
    found = jobs.tract_archive_scan(spark, small_dir)
    own = found.where("COUNTYFP = '041' and archive_path like '%2024%'").where("geometry is not null")
    landed = spark.read.parquet(f"{small_dir}/tract_shapes.parquet").select("GEOID", F.col("NAMELSAD").alias("name")).distinct()
    both = own.join(landed, "GEOID").collect()
    assert len(both) > 50 and all(r.NAMELSAD == r.name for r in both)
    assert found.where("geometry is not null").select(G.parse_wkt_polygon(F.col("geometry")).alias("p")).where("p is null").count() == 0
    assert found.groupBy("archive_path", "GEOID").count().where("count > 1").count() == 0
