"""Input that must fail or be set aside rather than pass as something else.  All values are made up."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sirenscope.functions.numeric import NUMBER_PATTERN, strict_number
from sirenscope.functions.timestamps import parse_iso_timestamp
from sirenscope.plans.calls import heavy_hitter_addresses
from sirenscope.sources import pages, variant
from sirenscope.sources.archives import polygon_wkt


def test_only_decimal_text_is_a_number(spark):
    good = {"47.6": 47.6, " -122.33 ": -122.33, "+.5": 0.5, "7.": 7.0, "1e2": 100.0}
    bad = ["NaN", "Infinity", "-inf", "47.6d", "1f", "", ".", "4 7", "0x1"]
    frame = spark.createDataFrame([(x,) for x in [*good, *bad]], "text string")
    assert {r.text for r in frame.where(F.col("text").rlike(NUMBER_PATTERN)).collect()} == good.keys()
    found = frame.where(F.col("text").isin(*good)).select("text", strict_number(F.col("text")).alias("value")).collect()
    assert {r.text: r.value for r in found} == good
    for text in bad:
        with pytest.raises(PySparkException, match="not a number"):
            frame.where(F.col("text") == text).select(strict_number(F.col("text"))).collect()


def test_a_time_followed_by_a_line_feed_is_no_time(spark):
    frame = spark.createDataFrame([("2024-01-02T03:04:05",), ("2024-01-02T03:04:05\n",)], "text string")
    assert [r[0] is None for r in frame.select(parse_iso_timestamp(F.col("text"))).collect()] == [False, True]


@pytest.mark.parametrize("read", [pages.paged_call_rows, variant.feed_records])
def test_a_cut_off_page_fails(spark, read):
    whole = '[{"incident_number": "F1"}, {"incident_number": "F2"}]'
    frame = spark.createDataFrame([(0, 200, whole), (500, 200, "[]")], "page_offset long, status long, body string")
    frame = frame.withColumn("fetched_at", F.current_timestamp())
    assert read(frame).count() == 2
    for cut in (whole[:-1], whole[:30], "<html>", ""):
        with pytest.raises(PySparkException, match="no JSON array"):
            read(frame.withColumn("body", F.lit(cut))).collect()


def test_a_hole_belongs_to_the_smallest_ring_around_it():
    square = lambda a, b: [(a, a), (a, b), (b, b), (b, a), (a, a)]
    rings = [square(0, 100), square(20, 40), square(10, 50)[::-1], square(25, 30)[::-1]]
    island = polygon_wkt(rings).split(")), ((")[1]
    assert island.count("(") == 1 and "25.0 25.0" in island and "10.0 10.0" in polygon_wkt(rings).split(")), ((")[0]


def test_frequent_addresses_within_their_bounds(spark):
    """Many rare addresses among some near the threshold; the summary tracks far fewer than there are."""
    near = F.when(F.col("id") % 100 < 40, (F.col("id") % 100 / 2).cast("int")).otherwise(1_000 + F.col("id"))
    calls = spark.range(400_000).select(F.concat_ws(" ", near.cast("string"), F.lit("Main St")).alias("address"))
    for share in (0.02, 0.021):
        found = {r.address_key: r.estimated_calls for r in heavy_hitter_addresses(calls, share).collect()}
        assert all(8_000 <= n <= 8_000 + share * 40_000 for n in found.values())
        assert len(found) == 20 or (share > 0.02 and len(found) <= 20)
