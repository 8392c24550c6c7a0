"""Helpers for operators that read text through Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20


def slices(batches: Iterator[pa.RecordBatch], text: int = 1, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the text column of each slice holds about ``most``
    bytes.  A longer text stands alone; no text is cut."""
    for batch in batches:
        rows = batch.num_rows
        if not rows:
            continue
        sizes = batch.column(text).fill_null("").cast(pa.large_string())
        ends = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset : sizes.offset + rows + 1]
        at = 0
        while at < rows:
            upto = int(np.searchsorted(ends, ends[at] + most, "right")) - 1
            upto = min(max(upto, at + 1), rows)
            yield batch.slice(at, upto - at)
            at = upto


def strings(column: pa.Array) -> list[str]:
    """The column's texts, with null read as empty."""
    return column.fill_null("").to_pylist()
