"""Downloading a paged feed through a made-up fetch function."""

import datetime

import pytest
from pyspark.errors import PySparkException

from sirenscope import jobs
from sirenscope.sources.feed import IncompletePage, PageRange, count_pages, fetch_pages

RUN_TIME = datetime.datetime(2025, 3, 4, 5, 6, tzinfo=datetime.timezone.utc)


def _record(i):
    """A made-up call record; every third has no address, and the first hundred no location."""
    found = {"incident_number": f"F{i // 2}", "datetime": f"2025-01-01T00:00:{i % 60:02}", ":@extra": "x"}
    if i % 3:
        found["address"] = f" {i} Main St "
    if i >= 100:
        found["report_location"] = {"type": "Point", "coordinates": [i / 8, -i / 8]}
    return found


def _feed(records, broken=()):
    def fetch(offset, limit):
        if offset in broken:
            raise ConnectionError("no answer")
        return records[offset : offset + limit]

    return fetch


@pytest.mark.parametrize("records, limit", [(0, 5), (1, 5), (250, 7), (250, 50), (250, 1000)])
def test_every_record_lands_once(spark, tmp_path, records, limit):
    feed = [_record(i) for i in range(records)]
    landed = jobs.call_feed_download(spark, _feed(feed), RUN_TIME, limit, str(tmp_path / "landing"))
    found = [(r.INCIDENT_NUMBER, r.DATETIME, r.ADDRESS, r.LATITUDE, r.REPORT_LOCATION and r.REPORT_LOCATION.coordinates) for r in landed.collect()]
    want = [(r["incident_number"], r["datetime"], r.get("address"), None, r.get("report_location", {}).get("coordinates")) for r in feed]
    assert sorted(found, key=str) == sorted(want, key=str)
    if records:
        assert (tmp_path / "landing/load_year=2025/load_month=03/load_day=04").is_dir()
        assert landed.selectExpr("unix_seconds(min(_INGESTED_AT_UTC))").first()[0] == int(RUN_TIME.timestamp())


def test_a_page_that_cannot_be_fetched_fails_the_job(spark, tmp_path):
    feed = [_record(i) for i in range(250)]
    with pytest.raises(PySparkException, match="no answer"):
        jobs.call_feed_download(spark, _feed(feed, broken={50}), RUN_TIME, 10, str(tmp_path / "landing"))
    assert not list(tmp_path.rglob("*.parquet"))


def test_the_end_is_found_with_few_requests():
    asked = []

    def fetch(offset, limit):
        asked.append(offset)
        return [{}] * max(0, min(limit, 1_000_003 - offset))

    assert count_pages(fetch, 10) == 100_001 and len(asked) < 40


def test_records_that_arrive_meanwhile_are_read_and_gaps_are_errors():
    feed = [{"n": i} for i in range(25)]
    pages = fetch_pages(_feed(feed), 10, PageRange(10, None))
    assert len(next(pages)) == 10
    feed += [{"n": i} for i in range(25, 37)]
    assert [len(x) for x in pages] == [10, 7]
    shrunk = lambda offset, limit: feed[offset : offset + limit - (offset == 10)]
    for end in (20, None):
        with pytest.raises(IncompletePage):
            list(fetch_pages(shrunk, 10, PageRange(0, end)))
