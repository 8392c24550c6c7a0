"""Best-fit packing of texts into training sequences of several permitted lengths.

Pieces are placed from the longest to the shortest, each into the open sequence
that it fills best.  If none has room, a sequence opens with the permitted
length that costs least per unit it is likely to hold.  At the end each
sequence shrinks to the shortest permitted length that holds its content.

Pieces are dealt at random to groups of bounded size that are packed side by
side; what groups lose at their ends is less than a sequence each.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenscope.session import cut_lineage

GROUP_ROWS = 50_000


def sequence_cost(length: int, fixed: float = 256.0, attention: float = 65_536.0) -> float:
    """Cost of training on one sequence: a fixed part, one per unit, and one that grows with the square."""
    return fixed + length + length * length / attention


def best_fit(
    sizes: np.ndarray, lengths: Sequence[int], cost: Callable[[int], float] = sequence_cost
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each piece its sequence, its place in it, and the sequence's final length.

    No piece may be longer than the longest permitted length.
    """
    lengths = sorted(lengths)
    left = int(sizes.sum())
    rooms: list[tuple[int, int]] = []  # (room, sequence), ascending
    opened: list[int] = []
    sequence, place = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for i in np.argsort(-sizes, kind="stable"):
        size = int(sizes[i])
        at = bisect_left(rooms, (size, -1))
        if at < len(rooms):
            room, own = rooms.pop(at)
        else:
            # What is left to place bounds what a new sequence can hold.
            room = min((x for x in lengths if x >= size), key=lambda x: (cost(x) / max(1, min(x, left)), x))
            own = len(opened)
            opened.append(room)
        sequence[i], place[i] = own, opened[own] - room
        if room > size:
            insort(rooms, (room - size, own))
        left -= size
    content = np.bincount(sequence, sizes, len(opened)).astype(np.int64)
    final = np.asarray(lengths)[np.searchsorted(lengths, content)]
    return sequence, place, final[sequence]


def pack_documents(
    documents: DataFrame,
    length: Column,
    lengths: Sequence[int] = (2_048, 4_096, 8_192, 16_384),
    id_column: str = "doc_id",
) -> DataFrame:
    """Pack texts of given ``length`` (in tokens, bytes or any unit) into sequences.

    A text longer than the longest permitted length is cut into pieces of that
    length and a rest.  Returns one row per piece: the id column, ``start`` and
    ``length`` within the text, ``sequence`` (a number), ``place`` (where the
    piece begins in it) and ``sequence_length``.

    A null or negative length counts as 0, and such a text is one piece of no
    length.  Null ids and repeated rows are kept and packed each; other input
    columns are ignored, whatever their names.
    """
    longest = max(lengths)
    sized = documents.select(documents[id_column].alias("id"), F.greatest(F.coalesce(length, F.lit(0)), F.lit(0)).cast("long").alias("size"))
    # Numbers written once deal rows with equal or null ids to all groups, and stay the same when a task is repeated.
    sized = cut_lineage(sized.withColumn("row", F.monotonically_increasing_id()))
    number = F.greatest(F.ceil(F.col("size") / longest), F.lit(1))
    groups = (sized.agg(F.sum(number)).first()[0] or 0) // GROUP_ROWS + 1
    pieces = sized.select("id", "size", "row", F.explode(F.sequence(F.lit(0).cast("long"), number - 1)).alias("piece"))
    pieces = pieces.select(
        "id",
        (F.col("piece") * longest).alias("start"),
        F.least(F.lit(longest), F.col("size") - F.col("piece") * longest).alias("length"),
        F.pmod(F.xxhash64("row", "piece"), F.lit(groups)).alias("group"),
    )
    names = [id_column, "start", "length", "sequence", "place", "sequence_length"]

    def pack(rows: pa.Table) -> pa.Table:
        # Rows come in any order; sorted ones give the same packing on every run.
        rows = rows.sort_by([("id", "ascending"), ("start", "ascending"), ("length", "ascending")])
        sequence, place, final = best_fit(rows["length"].to_numpy(), lengths)
        sequence += rows["group"][0].as_py() << 32
        return pa.table([rows["id"], rows["start"], rows["length"], sequence, place, final], names)

    schema = f"`{id_column}` {pieces.dtypes[0][1]}, start long, length long, sequence long, place long, sequence_length long"
    return pieces.groupBy("group").applyInArrow(pack, schema)
