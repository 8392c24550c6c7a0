"""Exact top-k search over vectors with an impact-ordered index.

Components become whole numbers, their impacts.  A block of vectors is indexed
by impact: its first segment holds the postings (vector, dimension) of the
greatest impacts, the next one smaller impacts, and so on.  Queries are scored
a segment at a time.  What the segments not yet read can still add to a score
is bounded by the lengths of the query and of the vector's unread part, so
after each segment it is known which vectors may still belong to the best k.
Reading stops only when that proof leaves few of them, and those are scored
again exactly.  As embeddings have few zeros, a segment is kept as a matrix
with zeros for the postings of other segments.

Queries and indexed vectors meet block by block, so no task holds more than
one block of each, and no pair of rows is ever a row of a table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Least absolute impacts of the segments, as shares of the greatest in the block.
SEGMENTS = (0.35, 0.15, 0.05, 0.0)
#: Reading stops early when at most this share of a block can still be among the best.
FEW = 1 / 16

_BLOCK = "block long, ids binary, impacts binary"


def _pack(rows: pa.Table) -> pa.Table:
    """One row for a block: its ids in ascending order and their impacts (float64, row by row)."""
    order = np.argsort(rows["id"].to_numpy())
    impacts = rows["impacts"].combine_chunks()
    lengths = np.diff(impacts.offsets.to_numpy())
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = impacts.flatten().to_numpy()
    content = [[rows["block"][0].as_py()], [rows["id"].to_numpy()[order].tobytes()], [matrix[order].tobytes()]]
    return pa.table(dict(zip(("block", "ids", "impacts"), content)), pa.schema([("block", pa.int64()), ("ids", pa.binary()), ("impacts", pa.binary())]))


def _unpack(ids: bytes, impacts: bytes) -> tuple[np.ndarray, np.ndarray]:
    found = np.frombuffer(ids, np.int64)
    return found, np.frombuffer(impacts, np.float64).reshape(len(found), -1)


class ImpactIndex:
    """Segments of a block of vectors, greatest impacts first."""

    def __init__(self, ids: np.ndarray, impacts: np.ndarray):
        self.ids, self.impacts = ids, impacts
        sizes = np.abs(impacts)
        left, self.segments, self.last_read = np.ones(impacts.shape, bool), [], 0
        for share in SEGMENTS:
            taken = left & (sizes >= share * sizes.max(initial=0))
            left &= ~taken
            unread = np.sqrt((impacts**2 * left).sum(axis=1))
            self.segments.append((impacts * taken, unread))

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each query the positions and scores of its k best, by score and then by smaller id.

        A vector with the query's own id is left out.  ``last_read`` tells how
        many segments the search has read.
        """
        width = min(queries.shape[1], self.impacts.shape[1])
        queries = queries[:, :width]
        length = np.sqrt((queries**2).sum(axis=1))
        # Whole numbers are exact in 32-bit floats up to 2**24.
        small = length.max(initial=0) * np.sqrt((self.impacts**2).sum(axis=1)).max(initial=0) < 1 << 24
        kind = np.float32 if small else np.float64
        own = np.searchsorted(self.ids, ids)
        itself = np.flatnonzero(self.ids[np.minimum(own, len(self.ids) - 1)] == ids)
        scores = np.zeros((len(queries), len(self.ids)), kind)
        scores[itself, own[itself]] = -np.inf
        k = min(k, len(self.ids))
        for number, (segment, unread) in enumerate(self.segments, 1):
            scores += queries.astype(kind) @ segment[:, :width].astype(kind).T
            # A little more than the bound, for the rounding of the bound itself.
            doubt = (length[:, None] * unread * (1 + 1e-5)).astype(kind)
            at_least = np.partition(scores - doubt, len(self.ids) - k, axis=1)[:, len(self.ids) - k]
            possible = scores + doubt >= at_least[:, None]
            if number == len(self.segments) or possible.mean() <= FEW:
                break
        self.last_read = number
        for i, members in enumerate(map(np.flatnonzero, possible)):
            members = members[np.isfinite(scores[i, members])]
            exact = self.impacts[members, :width] @ queries[i]
            best = np.lexsort((self.ids[members], -exact))[:k]
            yield i, members[best], exact[best]


def top_k(
    vectors: DataFrame,
    is_query: Callable[[Column], Column],
    k: int = 20,
    scale: float = 64.0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    indexed_block: int = 4096,
    query_block: int = 1024,
) -> DataFrame:
    """The k vectors with the greatest inner product for every query, exactly.

    Queries are the rows for whose id ``is_query`` gives a true condition; every other row is a candidate, and so is every query for the
    others.  Components are taken as ``floor(scale * x)``.  Returns ``query_id``,
    ``rank`` (from 1), the id column and ``score``; ties go to the smaller id.

    Vectors that are null, empty, or hold a null or a non-finite component, and
    rows with a null id, take no part.  An id that repeats counts once, with the
    least of its vectors; missing components count as 0.  Other input columns
    are ignored, whatever their names.
    """
    numbers = F.col("vector").cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(vectors[id_column].cast("long").alias("id"), vectors[vector_column].alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & finite)
    rows = rows.groupBy("id").agg(F.min(F.transform(numbers, lambda x: F.floor(x * scale).cast("double"))).alias("impacts"))
    asked = is_query(F.col("id"))
    sizes = vectors.select(vectors[id_column].cast("long").alias("id")).agg(F.count("id"), F.count_if(asked)).first()
    blocks, asked_blocks = sizes[0] // indexed_block + 1, sizes[1] // query_block + 1

    def packed(frame: DataFrame, number: int) -> DataFrame:
        return frame.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(number))).groupBy("block").applyInArrow(_pack, _BLOCK)

    queries = packed(rows.where(asked), asked_blocks).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
        F.col("ids").alias("query_ids"),
        F.col("impacts").alias("query_impacts"),
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexed, index = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                block = batch.column(0)[row].as_py()
                # The query blocks of an indexed block follow one another.
                if block != indexed:
                    indexed, index = block, ImpactIndex(*_unpack(*(batch.column(i)[row].as_py() for i in (1, 2))))
                query_ids, query_impacts = _unpack(*(batch.column(i)[row].as_py() for i in (3, 4)))
                found = [
                    (np.full(len(members), query_ids[i]), index.ids[members], scores)
                    for i, members, scores in index.search(query_ids, query_impacts, k)
                ]
                columns = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in columns], ["query_id", "id", "score"])

    pairs = packed(rows, blocks).join(queries, "block").select("block", "ids", "impacts", "query_ids", "query_impacts")
    found = pairs.mapInArrow(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_column), "score"
    )
