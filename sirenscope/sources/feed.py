"""Download of a paged feed as a Spark data source.

A feed is known only by a function ``fetch(offset, limit)`` that returns the
records at positions ``offset`` to ``offset + limit`` (from 0) as dictionaries,
and an empty list past the end.  Its length is found by probing: offsets double
until a page is empty, then the gap is halved, so even a feed of a billion
records takes some sixty requests.  The pages are then read in parallel, one
range of them per task.

No page is ever skipped.  A request that raises fails its task, and with it, once
Spark's own retries are used up, the job.  So does a page that has fewer records
than asked for although others follow.  The last range has no end: it is read
up to the first empty page, so records that arrive meanwhile are not missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Fetch = Callable[[int, int], list[dict]]


class IncompletePage(RuntimeError):
    """A page of the feed has fewer records than its place in the feed demands."""


@dataclass
class PageRange(InputPartition):
    """Pages from record ``start`` to record ``end``, or to the feed's end if that is None."""

    start: int
    end: int | None


def count_pages(fetch: Fetch, limit: int) -> int:
    """Number of pages before the first empty one."""
    low, high = 0, 1
    while fetch((high - 1) * limit, limit):
        low, high = high, high * 2
    # Page number low (from 1) has records, page number high has none.
    while high - low > 1:
        middle = (low + high) // 2
        if fetch((middle - 1) * limit, limit):
            low = middle
        else:
            high = middle
    return low


def fetch_pages(fetch: Fetch, limit: int, pages: PageRange) -> Iterator[list[dict]]:
    """The records of each page of a range, in order."""
    offset, short = pages.start, None
    while pages.end is None or offset < pages.end:
        records = fetch(offset, limit)
        if len(records) > limit:
            raise IncompletePage(f"the page at offset {offset} has {len(records)} records, more than the {limit} asked for")
        if pages.end is None and not records:
            return
        if short is not None or (pages.end is not None and len(records) < limit):
            raise IncompletePage(f"the page at offset {offset if short is None else short} is not full, but more records follow it")
        if len(records) < limit:
            short = offset
        yield records
        offset += limit


class _FeedReader(DataSourceReader):
    def __init__(self, fetch: Fetch, limit: int, pages_per_task: int, schema: StructType):
        self._fetch, self._limit, self._pages_per_task, self._schema = fetch, limit, pages_per_task, schema

    def partitions(self) -> list[PageRange]:
        pages = count_pages(self._fetch, self._limit)
        starts = [page * self._limit for page in range(0, max(pages, 1), self._pages_per_task)]
        return [PageRange(start, end) for start, end in zip(starts, [*starts[1:], None])]

    def read(self, partition: PageRange) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        for records in fetch_pages(self._fetch, self._limit, partition):
            yield pa.RecordBatch.from_pylist(records, schema)


def read_feed(
    spark: SparkSession, fetch: Fetch, schema: StructType, limit: int = 5000, pages_per_task: int = 20
) -> DataFrame:
    """Every record of the feed as one row with the fields of ``schema``.

    Keys are matched exactly; an absent key gives NULL, a key that ``schema``
    does not name is left out, and a value of another type fails the job.
    ``fetch`` runs on the executors and must be picklable.
    """

    class FeedSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return "paged_feed"

        def schema(self) -> StructType:
            return schema

        def reader(self, schema: StructType) -> DataSourceReader:
            return _FeedReader(fetch, limit, pages_per_task, schema)

    spark.dataSource.register(FeedSource)
    return spark.read.format("paged_feed").load()
