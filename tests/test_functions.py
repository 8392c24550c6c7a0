import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sirenscope.functions import geometry as G
from sirenscope.functions.numeric import exact_mean, ratio, round_exact
from sirenscope.functions.text import address_key
from sirenscope.functions.timestamps import parse_iso_timestamp


def test_iso_timestamp_accepts_only_the_iso_layout(spark):
    texts = [
        ("2016-02-11T06:40:00.000", datetime.datetime(2016, 2, 11, 6, 40)),
        ("2016-02-11 06:40:00", datetime.datetime(2016, 2, 11, 6, 40)),
        ("2016-02-11T06:40:00.5", datetime.datetime(2016, 2, 11, 6, 40, 0, 500000)),
        ("2016-02-30T10:00:00.000", None),
        ("0000-00-00T00:00:00.000", None),
        ("2016-02-11", None),
        ("01/24/2016 04:34:11 PM", None),
        ("not-a-date", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r["ts"] for r in df.select(parse_iso_timestamp(F.col("t")).alias("ts")).collect()]
    assert got == [want for _, want in texts]


def test_ratio_rounds_half_away_from_zero_exactly(spark):
    df = spark.createDataFrame([(1, 8), (5, 2), (-5, 2), (1, 3), (2, 3), (7, 0)], "n long, d long")
    got = [r[0] for r in df.select(ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [0.13, 2.5, -2.5, 0.33, 0.67, None]


def test_exact_mean_and_round_use_decimal_values(spark):
    df = spark.createDataFrame([(1.005,), (1.015,), (None,)], "x double")
    assert df.agg(exact_mean(F.col("x"), 2)).first()[0] == 1.01
    got = [r[0] for r in df.select(round_exact(F.col("x"), 2)).collect()]
    assert got == [1.01, 1.02, None]


def test_address_key_normalises_case_and_space(spark):
    df = spark.createDataFrame([("  525 Harbor \t Crest  Av ",), ("   ",), (None,)], "a string")
    got = [r[0] for r in df.select(address_key(F.col("a"))).collect()]
    assert got == ["525 HARBOR CREST AV", None, None]


POLYGON_WKT = "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0), (4 4, 4 6, 6 6, 6 4, 4 4))"
MULTI_WKT = "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)), ((5 5, 6 5, 6 6, 5 5), (5.2 5.1, 5.8 5.1, 5.8 5.2, 5.2 5.1)))"


def test_wkt_parse_and_print_round_trip(spark):
    df = spark.createDataFrame([(POLYGON_WKT,), (MULTI_WKT,), ("POLYGON((-122.5 47.25,-122.4 47.25,-122.4 47.3,-122.5 47.25))",)], "w string")
    parsed = df.select("w", G.parse_wkt_polygon(F.col("w")).alias("p"), G.is_multipolygon(F.col("w")).alias("m"))
    rows = parsed.collect()
    assert len(rows[0]["p"]) == 1 and len(rows[0]["p"][0]) == 2
    assert rows[0]["p"][0][1][0] == (4.0, 4.0)
    assert len(rows[1]["p"]) == 2 and len(rows[1]["p"][1]) == 2
    assert rows[2]["p"][0][0][0] == (-122.5, 47.25)
    printed = parsed.select(G.polygon_to_wkt(F.col("p"), F.col("m")).alias("w2"), "p")
    back = printed.select(G.parse_wkt_polygon(F.col("w2")).alias("p2"), "p", "w2").collect()
    for r in back:
        assert r["p2"] == r["p"]
    assert back[0]["w2"].startswith("POLYGON ((")
    assert back[1]["w2"].startswith("MULTIPOLYGON (((")


def test_malformed_wkt_fails(spark):
    df = spark.createDataFrame([("POLYGON ((0 0, 1 x, 1 1, 0 0))",)], "w string")
    with pytest.raises(PySparkException):
        df.select(G.parse_wkt_polygon(F.col("w"))).collect()
    df = spark.createDataFrame([("LINESTRING (0 0, 1 1)",)], "w string")
    with pytest.raises(PySparkException):
        df.select(G.parse_wkt_polygon(F.col("w"))).collect()


def test_kmeans_clusters_cover_all_points(spark):
    from sirenscope.plans.calls import call_location_clusters

    # Two made-up groups of call points far apart, plus a placeholder at zero.
    rows = [(float(-122.3 + i * 1e-4), 47.6, "p") for i in range(20)]
    rows += [(float(-122.1 + i * 1e-4), 47.4, "p") for i in range(10)]
    rows += [(0.0, 0.0, "p")]
    df = spark.createDataFrame(rows, "longitude double, latitude double, t string").withColumn(
        "incident_geography", F.struct(F.col("longitude").alias("lon"), F.col("latitude").alias("lat"))
    )
    out = call_location_clusters(df, k=2).collect()
    assert sorted(r["calls"] for r in out) == [10, 20]
    assert all(r["within_sum_of_squares"] < 1e-4 for r in out)


def test_variant_records_round_trip(spark, small_dir):
    from sirenscope.sources.tables import read_table
    from sirenscope.sources.variant import as_variant, variant_field

    calls = read_table(spark, small_dir, "fire_calls").limit(200)
    wrapped = as_variant(calls)
    r = F.col("record")
    read = wrapped.select(
        variant_field(r, "$.INCIDENT_NUMBER").alias("INCIDENT_NUMBER"),
        variant_field(r, "$.DATETIME").alias("DATETIME"),
        variant_field(r, "$.LATITUDE").alias("LATITUDE"),
        variant_field(r, "$.REPORT_LOCATION.coordinates[1]", "double").alias("lat"),
        variant_field(r, "$.report_location", "string").alias("wrong_case"),
    )
    want = calls.select(
        "INCIDENT_NUMBER", "DATETIME", "LATITUDE", F.get("REPORT_LOCATION.coordinates", 1).alias("lat")
    ).collect()
    got = read.collect()
    assert [tuple(g)[:4] for g in got] == [tuple(w) for w in want]
    assert all(g["wrong_case"] is None for g in got)
