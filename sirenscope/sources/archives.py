"""Zipped boundary archives to tract rows with WKT geometry.

An archive holds a polygon shape file (``.shp``) and its attribute table
(``.dbf``).  Archives are read with Spark's ``binaryFile`` source, one row
per archive, and decoded in ``mapInPandas`` so archives are parsed in
parallel, one task each; rows are emitted in batches so a large archive
never sits whole in memory twice.  Shape files store outer rings clockwise
and holes counter-clockwise; each hole is attached to the outer ring that
contains it, and rings are written back in WKT's order (outer rings
counter-clockwise, holes clockwise).  Only polygon shapes are accepted.
"""

from __future__ import annotations

import io
import struct
import zipfile
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from sirenscope.functions.schemas import schema

POLYGON_SHAPE = 5
NULL_SHAPE = 0
BATCH_ROWS = 1000
#: Attribute columns of the yearly tract editions.
TRACT_ATTRIBUTES = [
    "GEOID", "STATEFP", "COUNTYFP", "TRACTCE", "NAME", "NAMELSAD", "MTFCC", "FUNCSTAT", "ALAND", "AWATER", "INTPTLAT", "INTPTLON",
]


def _signed_area(ring: list[tuple[float, float]]) -> float:
    return sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in zip(ring, ring[1:])) / 2.0


def _ring_contains(ring: list[tuple[float, float]], x: float, y: float) -> bool:
    inside = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            inside = not inside
    return inside


def _format(v: float) -> str:
    return repr(float(v))


def polygon_wkt(rings: list[list[tuple[float, float]]]) -> str:
    """WKT for shape-file rings: clockwise rings are outers, others holes."""
    outers, holes = [], []
    for ring in rings:
        (outers if _signed_area(ring) < 0 else holes).append(ring)
    parts = [[list(reversed(o))] for o in outers]
    for hole in holes:
        x, y = hole[0]
        # An island may lie in another part's hole: its own holes are in both outer rings.
        around = [i for i, outer in enumerate(outers) if _ring_contains(outer, x, y)]
        if not around:
            raise ValueError("hole outside every outer ring")
        parts[min(around, key=lambda i: abs(_signed_area(outers[i])))].append(list(reversed(hole)))

    def ring_text(r):
        return "(" + ", ".join(f"{_format(a)} {_format(b)}" for a, b in r) + ")"

    def part_text(p):
        return "(" + ", ".join(ring_text(r) for r in p) + ")"

    if len(parts) == 1:
        return "POLYGON " + part_text(parts[0])
    return "MULTIPOLYGON (" + ", ".join(part_text(p) for p in parts) + ")"


def shapes(shp: bytes) -> Iterator[list[list[tuple[float, float]]] | None]:
    """Rings of each record of a polygon shape file (None for a null shape)."""
    pos = 100
    while pos < len(shp):
        _, length_words = struct.unpack(">ii", shp[pos : pos + 8])
        content = shp[pos + 8 : pos + 8 + 2 * length_words]
        pos += 8 + 2 * length_words
        (shape_type,) = struct.unpack("<i", content[:4])
        if shape_type == NULL_SHAPE:
            yield None
            continue
        if shape_type != POLYGON_SHAPE:
            raise ValueError(f"unsupported shape type {shape_type}")
        num_parts, num_points = struct.unpack("<ii", content[36:44])
        starts = list(struct.unpack(f"<{num_parts}i", content[44 : 44 + 4 * num_parts]))
        base = 44 + 4 * num_parts
        coords = struct.unpack(f"<{2 * num_points}d", content[base : base + 16 * num_points])
        points = list(zip(coords[0::2], coords[1::2]))
        bounds = starts[1:] + [num_points]
        yield [points[a:b] for a, b in zip(starts, bounds)]


def attributes(dbf: bytes) -> tuple[list[str], Iterator[list[str | None] | None]]:
    """Field names and text values of each record of a dBase table (None for a deleted one)."""
    num_records, header_len, record_len = struct.unpack("<IHH", dbf[4:12])
    names, widths = [], []
    pos = 32
    while dbf[pos] != 0x0D:
        names.append(dbf[pos : pos + 11].split(b"\0", 1)[0].decode("ascii"))
        widths.append(dbf[pos + 16])
        pos += 32

    def records():
        for i in range(num_records):
            start = header_len + i * record_len
            rec = dbf[start : start + record_len]
            if rec[:1] == b"*":
                yield None
                continue
            values, off = [], 1
            for w in widths:
                text = rec[off : off + w].decode("utf-8").strip()
                values.append(text if text else None)
                off += w
            yield values

    return names, records()


def decode_archive(content: bytes, path: str) -> Iterator[dict]:
    """One dict per record: text attributes, ``geometry`` WKT and ``archive_path``."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        members = {n.rsplit(".", 1)[-1].lower(): n for n in z.namelist()}
        if "shp" not in members or "dbf" not in members:
            raise ValueError(f"{path}: archive lacks a .shp or .dbf member")
        shp, dbf = z.read(members["shp"]), z.read(members["dbf"])
    names, records = attributes(dbf)
    # The n-th record describes the n-th shape; a deleted record still has its shape.
    for rings, values in zip(shapes(shp), records, strict=True):
        if values is None:
            continue
        row = dict(zip(names, values))
        row["geometry"] = polygon_wkt(rings) if rings else None
        row["archive_path"] = path
        yield row


def read_archives(
    archives: DataFrame, attribute_names: list[str], name_column: str = "archive_name", content_column: str = "content"
) -> DataFrame:
    """Tract rows from a table of archives: text attributes, ``geometry`` and ``archive_path`` (the archive's name).

    ``attribute_names`` lists the attribute columns to return.  A tract whose
    shape is null has a null geometry; deleted records are left out.
    """
    out_schema = schema(", ".join(f"{n} string" for n in attribute_names + ["geometry", "archive_path"]))
    columns = out_schema.fieldNames()

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for name, content in zip(pdf.iloc[:, 0], pdf.iloc[:, 1]):
                rows = ([row.get(c) for c in columns] for row in decode_archive(bytes(content), name))
                while batch := list(islice(rows, BATCH_ROWS)):
                    yield pd.DataFrame(batch, columns=columns)

    return archives.select(name_column, content_column).mapInPandas(decode, out_schema)


def tract_archive_scan(spark: SparkSession, archive_dir: str, attribute_names: list[str]) -> DataFrame:
    """Tract rows from every ``*.zip`` archive under ``archive_dir``."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.zip")
        .option("recursiveFileLookup", "true")
        .load(archive_dir)
    )
    return read_archives(files, attribute_names, "path", "content")
