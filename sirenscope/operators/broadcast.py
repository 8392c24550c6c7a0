"""Broadcast only what is measured to be small.

A side is broadcast when a cheap aggregate over it proves its size is under
a limit; otherwise the join falls back to a shuffle on its keys, where
adaptive execution can still split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def measured_bytes(df: DataFrame, row_bytes: Column | int) -> int:
    """Upper estimate of ``df``'s size: the sum of a per-row byte estimate."""
    per_row = row_bytes if isinstance(row_bytes, Column) else F.lit(row_bytes)
    total = df.agg(F.sum(per_row.cast("long")).alias("b")).first()["b"]
    return int(total or 0)


def maybe_broadcast(
    df: DataFrame,
    row_bytes: Column | int,
    limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """``broadcast(df)`` when its measured size is within ``limit_bytes``."""
    if measured_bytes(df, row_bytes) <= limit_bytes:
        return F.broadcast(df)
    return df
