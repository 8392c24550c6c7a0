"""Text keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def address_key(address: Column) -> Column:
    """Trimmed, inner white space collapsed to one space, upper-cased.

    Empty results become NULL so that callers can drop them with one test.
    """
    key = F.upper(F.trim(F.regexp_replace(address, r"\s+", " ")))
    return F.when(key != "", key)
