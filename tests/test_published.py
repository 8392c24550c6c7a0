"""Tables found by name, and calls cleaned from whole feed records."""

import json

from sirenscope import jobs
from sirenscope.plans import clean, refresh


def test_names_follow_the_latest_complete_build(spark, data_root, tmp_path):
    folder, root = f"{data_root}/sf0.001", f"{tmp_path}/tables"
    first = sorted(map(tuple, jobs.layer_table_publish(spark, folder, root).collect()))
    assert [x[:2] for x in first] == sorted(refresh.PUBLISHED.values()) and all(x[3] > 1 for x in first)
    assert spark.table("gold.gld_incident_enriched").schema == jobs.incident_enriched(spark, folder).schema
    assert sorted(map(tuple, jobs.layer_table_publish(spark, folder, root).collect())) == first
    assert "version=2" in spark.table("silver.slv_911_calls").inputFiles()[0]


def test_records_equal_the_landed_ones_and_new_keys_are_named(spark, small_dir):
    found = jobs.feed_record_cleaning(spark, small_dir)
    expected = clean.clean_incidents(jobs.paged_call_ingest(spark, small_dir))
    assert sorted(map(str, found.drop("new_fields").collect())) == sorted(map(str, expected.collect()))
    assert found.filter("exists(new_fields, x -> x like ':@%')").count() > 0


def test_odd_records(spark, tmp_path):
    # Made up: coordinates as numbers, unknown keys, nulls and a record without a time.
    records = [
        {"incident_number": "F1", "datetime": "2024-01-02T03:04:05", "latitude": 47.5, "longitude": "-122.25", "zone": None, "Beat": {"a": 1}},
        {"datetime": "2024-01-02T03:04:05", "report_location": {"type": "Point", "coordinates": [-122.5, 47.25]}, "type": None},
        {"incident_number": "F3"},
    ]
    page = f"SELECT 0L AS page_offset, 500L AS page_limit, timestamp '2025-01-01' AS fetched_at, 200L AS status, '{json.dumps(records)}' AS body"
    spark.sql(page).write.parquet(f"{tmp_path}/call_pages.parquet")
    found = sorted(jobs.feed_record_cleaning(spark, str(tmp_path)).collect(), key=lambda r: r.incident_number or "")
    assert [(r.incident_number, r.latitude, r.longitude, r.new_fields) for r in found] == [(None, 47.25, -122.5, []), ("F1", 47.5, -122.25, ["Beat", "zone"])]
