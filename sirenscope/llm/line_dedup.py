"""Removal of lines that many documents share, through a perfect hash of the lines.

Every line is known by a 64-bit hash.  Hashes found in several documents are
dealt into shards, and each shard numbers its hashes without gaps by a minimal
perfect hash: bits that each belong to one hash alone, in a few levels.  At
its number a hash has its fingerprint, the number of documents that hold the
line and the greatest id among them, in plain arrays.

Documents send the hashes of their lines, packed by shard, to the arrays and
get back the places of the lines to remove.  No line is ever joined to another,
and a line that fills a third of a corpus is asked for like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenscope.llm.arrow_text import slices
from sirenscope.llm.word_hashes import mix
from sirenscope.operators.broadcast import maybe_broadcast
from sirenscope.session import cut_lineage

#: Lines in a shard, on average.
SHARD_LINES = 1 << 20
#: White space that does not tell lines apart.
BLANKS = " \t\n\x0b\f\r"
_STEP = 0x9E3779B97F4A7C15


def _places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(hashes + np.uint64((level + 1) * _STEP % (1 << 64))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Numbers distinct 64-bit hashes from 0 without gaps.

    On each level every remaining hash has one bit; it is set if the hash is
    alone there, and the others go on to the next level.  The number of a hash
    is the count of bits set before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self._ranks = np.cumsum(np.concatenate([[False], *levels]), dtype=np.int64)
        self._starts = np.cumsum([0, *map(len, levels)])

    @classmethod
    def build(cls, hashes: np.ndarray) -> PerfectHash:
        levels = []
        while len(hashes):
            places = _places(hashes, len(levels), len(hashes) + len(hashes) // 2 + 1)
            alone = np.bincount(places, minlength=len(hashes) + len(hashes) // 2 + 1) == 1
            levels.append(alone)
            hashes = hashes[~alone[places]]
        return cls(levels)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash; any number, or -1, for hashes it was not built from."""
        found = np.full(len(hashes), -1)
        left = np.arange(len(hashes))
        for level, bits in enumerate(self.levels):
            places = _places(hashes[left], level, len(bits))
            hit = bits[places]
            found[left[hit]] = self._ranks[self._starts[level] + places[hit]]
            left = left[~hit]
        return found


class LineShard:
    """Lines of one shard: how many documents hold each, and the greatest id of these."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, last: np.ndarray):
        self.index = PerfectHash.build(hashes)
        order = np.argsort(self.index.numbers(hashes))
        self.arrays = [x[order] for x in (hashes, counts, last)]

    def pack(self) -> bytes:
        sizes = np.array([len(self.arrays[0]), len(self.index.levels), *map(len, self.index.levels)], np.int64)
        return b"".join([sizes.tobytes(), *(x.tobytes() for x in self.arrays), *(np.packbits(x).tobytes() for x in self.index.levels)])

    @classmethod
    def unpack(cls, data: bytes) -> LineShard:
        number, levels = np.frombuffer(data, np.int64, 2).tolist()
        sizes = np.frombuffer(data, np.int64, levels, 16).tolist()
        at = 16 + 8 * levels
        found = cls.__new__(cls)
        found.arrays = [np.frombuffer(data, kind, number, at + 8 * number * i) for i, kind in enumerate((np.uint64, np.int64, np.int64))]
        at += 24 * number
        bits = []
        for size in sizes:
            packed = np.frombuffer(data, np.uint8, (size + 7) // 8, at)
            bits.append(np.unpackbits(packed, count=size).astype(bool))
            at += len(packed)
        found.index = PerfectHash(bits)
        return found

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of documents and greatest id for each hash; 0 documents for lines not in the shard."""
        prints, counts, last = self.arrays
        numbers = self.index.numbers(hashes)
        held = (numbers >= 0) & (prints[numbers] == hashes)
        return np.where(held, counts[numbers], 0), last[numbers]


def _line_hashes(text: Column, least_letters: int) -> Column:
    """The hash of each line, null for lines too short to count."""

    def line_hash(line: Column) -> Column:
        key = F.translate(F.btrim(line, F.lit(BLANKS)), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
        return F.when(F.char_length(key) >= least_letters, F.xxhash64(key))

    return F.transform(F.split(text, "\n"), line_hash)


def _rows(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = F.coalesce(documents[text_column].cast("string"), F.lit(""))
    # A null id is less than any other.
    number = F.coalesce(documents[id_column].cast("long"), F.lit(-(1 << 63)))
    return documents.select(documents[id_column].alias("id"), number.alias("number"), text.alias("text"))


def index_lines(
    documents: DataFrame, least_letters: int = 20, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Arrays of all lines that occur in two documents or more, by ``shard``, packed as ``data``; ``shards`` is their number.

    Lines are compared without white space at their ends and with A-Z as a-z.
    Lines with fewer than ``least_letters`` code points are left out.  Every row
    is a document.  Ids are whole numbers.
    """
    hashes = F.array_distinct(F.array_compact(_line_hashes(F.col("text"), least_letters)))
    lines = _rows(documents, id_column, text_column).select("number", F.explode(hashes).alias("line"))
    lines = lines.groupBy("line").agg(F.count("*").alias("documents"), F.max("number").alias("last")).where("documents > 1")
    lines = cut_lineage(lines)
    shards = lines.count() // SHARD_LINES + 1

    def build(rows: pa.Table) -> pa.Table:
        arrays = [rows[x].to_numpy() for x in ("line", "documents", "last")]
        data = LineShard(arrays[0].view(np.uint64), *arrays[1:]).pack()
        return pa.table({"shard": rows["shard"][:1], "shards": pa.array([shards], pa.int64()), "data": pa.array([data], pa.binary())})

    dealt = lines.withColumn("shard", F.pmod("line", F.lit(shards)))
    return cut_lineage(dealt.groupBy("shard").applyInArrow(build, "shard long, shards long, data binary"))


def drop_repeated_lines(
    documents: DataFrame,
    index: DataFrame,
    least_documents: int = 3,
    least_letters: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Every text without the lines that ``least_documents`` documents or more share.

    Such a line stays in the document with the greatest id that holds it, as often
    as it occurs there.  ``index`` comes from ``index_lines`` with the same
    ``least_letters``.  Returns the id column, ``text`` (the other lines, unchanged
    and in order), ``n_lines`` (before) and ``n_dropped``.

    A null or empty text is one empty line.  Null ids are less than all others.
    Repeated rows are kept; rows that share the greatest id all keep the line.
    Other input columns are ignored, whatever their names.
    """
    rows = _rows(documents, id_column, text_column)
    shards = (index.agg(F.max("shards")).first()[0]) or 1
    # A text is known by its id and a hash, so answers find it again on any executor.
    rows = rows.withColumn("digest", F.xxhash64("text", "number"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = batch.column(2)
            ends = lines.offsets.to_numpy()
            row = np.repeat(np.arange(len(lines)), np.diff(ends))
            place = np.arange(ends[0], ends[-1]) - ends[row]
            asked = lines.flatten()
            valid = asked.is_valid().to_numpy(zero_copy_only=False)
            row, place, asked = row[valid], place[valid], asked.drop_null().to_numpy()
            shard = asked % shards
            order = np.argsort(shard, kind="stable")
            starts = np.flatnonzero(np.diff(shard[order], prepend=-1))
            offsets = pa.array(np.append(starts, len(order)), pa.int32())
            columns = [*(x.to_numpy()[row] for x in batch.columns[:2]), place, asked]
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x[order])) for x in columns]
            yield pa.RecordBatch.from_arrays([pa.array(shard[order][starts]), *lists], ["shard", "number", "digest", "place", "line"])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                if batch.column(0)[row].as_py() != known:
                    known, held = batch.column(0)[row].as_py(), LineShard.unpack(batch.column(5)[row].as_py())
                number, digest, place, line = (batch.column(i)[row].values.to_numpy() for i in range(1, 5))
                count, last = held.look_up(line.view(np.uint64))
                lost = np.flatnonzero((count >= least_documents) & (last != number))
                # Lines of one text lie together.
                starts = np.flatnonzero(np.diff(digest[lost], prepend=0) | (np.arange(len(lost)) == 0))
                places = pa.ListArray.from_arrays(pa.array(np.append(starts, len(lost)), pa.int32()), pa.array(place[lost]))
                yield pa.RecordBatch.from_arrays([pa.array(number[lost][starts]), pa.array(digest[lost][starts]), places], ["number", "digest", "places"])

    packed = "array<long>"
    asked = rows.select("number", "digest", _line_hashes(F.col("text"), least_letters).alias("lines"))
    asked = asked.mapInArrow(send, f"shard long, number {packed}, digest {packed}, place {packed}, line {packed}")
    found = asked.join(maybe_broadcast(index.select("shard", "data"), F.octet_length("data")), "shard")
    lost = found.mapInArrow(look_up, f"number long, digest long, places {packed}")
    # Copies of a row ask the same and get one answer.
    lost = cut_lineage(lost.groupBy("number", "digest").agg(F.flatten(F.collect_set("places")).alias("places")))
    marked = rows.join(maybe_broadcast(lost, F.size("places") * 8 + 64), ["number", "digest"], "left").select("id", "text", "places")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            kept, before, dropped = [], [], []
            for text, places in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                lines = text.split("\n")
                gone = set(places or ())
                kept.append("\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else text)
                before.append(len(lines))
                dropped.append(len(gone))
            columns = [batch.column(0), pa.array(kept, pa.string()), pa.array(before, pa.int64()), pa.array(dropped, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [id_column, "text", "n_lines", "n_dropped"])

    return marked.mapInArrow(keep, f"`{id_column}` {rows.dtypes[0][1]}, text string, n_lines long, n_dropped long")
