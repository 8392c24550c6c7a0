"""Timestamp parsing and bucketing.

Text times are accepted only in the ISO layout ``YYYY-MM-DD``, then ``T`` or
one space, then ``hh:mm:ss`` with an optional fraction, and only when they name
a real date and time.  Everything else parses to NULL.  Spark's own cast would
also accept a bare date, so the layout is checked first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"


def parse_iso_timestamp(text: Column) -> Column:
    """ISO text to ``timestamp_ntz``; NULL when absent, malformed or impossible."""
    return F.when(text.rlike(ISO_DATETIME_PATTERN), text.try_cast("timestamp_ntz"))


def truncate(unit: str, ts: Column) -> Column:
    """Start of the hour, day or month of ``ts`` as ``timestamp_ntz``.

    ``date_trunc`` returns a zoned timestamp; the session is pinned to UTC so
    the cast back is exact.
    """
    return F.date_trunc(unit, ts).cast("timestamp_ntz")


def utc_wall_clock(ts: Column) -> Column:
    """A zoned timestamp as its UTC wall-clock ``timestamp_ntz`` (UTC session)."""
    return ts.cast("timestamp_ntz")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a zoned timestamp (UTC session)."""
    return F.to_date(ts)
