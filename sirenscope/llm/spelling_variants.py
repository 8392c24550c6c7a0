"""Groups of spelling variants: words that differ by one letter from a much commoner one.

Candidates come from pivotal grams.  A word's pairs of neighbouring letters are
put in one order for all words, the rarest first.  Its prefix holds its first
three pairs in that order, and its pivots are the two of these that share no
letter and are rarest together.  One edit can spoil only one of two pivots, so
of two words one edit apart, the pivot of one is always found in the prefix of
the other: at the same place, or one further where a letter was added or taken
away.  The edit is on one side of that pivot, so both words also agree on the
whole other side, which is part of the key.  Most candidates that are left are
told apart by which letters they hold an odd number of times, the others by
their edit distance.

Runs of hundreds of letters, which are no real words, may repeat one pair all
along.  They are found by their halves instead, one of which any edit leaves as it is.
"""

from __future__ import annotations

import hashlib
import math
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenscope.llm.arrow_text import slices
from sirenscope.operators.broadcast import maybe_broadcast
from sirenscope.session import cut_lineage

#: Runs of Latin letters, accented ones included.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Pairs of letters are numbered below this; pairs of Latin letters all have numbers of their own.
PAIRS = 1 << 16
#: Pairs in a prefix: one more than one edit can spoil, as two pairs can share a letter.
PREFIX = 3
#: Words of this many letters are the longest found by pairs and the shortest found by halves.
LONG = 255


def letter_runs(documents: DataFrame, text_column: str = "text", pattern: str = LETTERS) -> DataFrame:
    """All input columns and ``word``, one row for every run of letters, with A-Z in lower case.

    A text that is null or has no letters gives no row.
    """
    text = F.translate(documents[text_column].cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return documents.select("*", F.explode(F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).alias("word"))


def _letters(word: str) -> np.ndarray:
    return np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.int64)


def _pairs(letters: np.ndarray) -> np.ndarray:
    """Numbers of the pairs of neighbouring letters, by place."""
    return (letters[:-1] * 256 + letters[1:]) % PAIRS


def _odd(letters: np.ndarray) -> int:
    """A bit for each letter, set if the word holds it an odd number of times; one edit turns two bits at most."""
    return int(np.bitwise_xor.reduce(1 << letters % 63))


def prefix(ranks: np.ndarray) -> list[tuple[int, int]]:
    """(place, rank) of the rarest pairs, by place; all of equal rank are in or out together."""
    last = np.partition(ranks, PREFIX - 1)[PREFIX - 1]
    places = np.flatnonzero(ranks <= last)
    return list(zip(places.tolist(), ranks[places].tolist()))


def pivots(grams: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The two pairs of least total rank that share no letter.

    ``cheapest[i]`` is the best single pair among the first i + 1, so each pair
    in turn finds its best partner among those that end before it begins.
    """
    cheapest: list[tuple[int, int]] = []
    best, found = math.inf, []
    before = 0
    for gram in grams:
        while grams[before][0] <= gram[0] - 2:
            before += 1
        if before and cheapest[before - 1][1] + gram[1] < best:
            best, found = cheapest[before - 1][1] + gram[1], [cheapest[before - 1], gram]
        cheapest.append(min(cheapest[-1:] + [gram], key=lambda x: x[1]))
    return found


def _key(rank: int, place: int, length: int, side: int, text: str) -> int:
    """Key of a pair of letters at a place of a word so long, with the text on one side of it."""
    return ((((rank << 9) + place << 9) + length << 1) + side << 27) + (zlib.crc32(text.encode()) >> 5)


def _found_by(word: str, grams: list[tuple[int, int]]) -> list[int]:
    """Keys of the pairs in a word's prefix."""
    sides = lambda place: enumerate((word[:place], word[place + 2 :]))
    return [_key(rank, place, len(word), side, text) for place, rank in grams for side, text in sides(place)]


def _asks_for(word: str, grams: list[tuple[int, int]]) -> list[int]:
    """Keys that a word one edit away has, if it holds one of this word's pivots."""
    keys = []
    for place, rank in pivots(grams):
        for longer in (0, 1, -1):
            # An edit after the pivot leaves its place; one before it moves the pivot by what the word gains.
            keys.append(_key(rank, place, len(word) + longer, 0, word[:place]))
            if place + longer >= 0:
                keys.append(_key(rank, place + longer, len(word) + longer, 1, word[place + 2 :]))
    return keys


def _half_keys(word: str) -> list[int]:
    """Keys of the halves that a word shares with others as long, or one letter longer or shorter."""
    keys = []
    for shorter, longer in ((0, 0), (0, 1), (-1, 0)):
        least = len(word) + shorter
        for half in (word[: least // 2], word[least // 2 - least :]):
            named = f"{least} {least + longer - shorter} {len(keys) % 2} {half}".encode()
            keys.append(-1 - int.from_bytes(hashlib.blake2b(named, digest_size=7).digest()))
    return keys


def _one_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    same = len(os.path.commonprefix((a, b)))
    return a != b and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def _join(asked: DataFrame, found: DataFrame) -> DataFrame:
    """Pairs of different words of which the first asks for a key that the second is found by."""
    found = found.withColumnsRenamed({"word": "near", "n": "near_n", "last": "near_last", "odd": "near_odd"})
    # The word whose prefix ends with the rarer pair is the one whose pivot the other must hold.
    possible = "last <= near_last and bit_count(odd ^ near_odd) <= 2 and word <> near"
    return asked.join(found, "key").where(possible).select("word", "n", "near", "near_n")


def _near_by_pairs(words: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(PAIRS, np.int64)
        for batch in batches:
            for word in batch.column(0).to_pylist():
                np.add.at(total, _pairs(_letters(word)), 1)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pair", "times"])

    counts = np.zeros(PAIRS, np.int64)
    for row in words.select("word").mapInArrow(count, "pair long, times long").groupBy("pair").agg(F.sum("times")).collect():
        counts[row[0]] = row[1]
    ranks = np.empty(PAIRS, np.int64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(PAIRS)

    def keys(make: Callable[[str, list[tuple[int, int]]], list[int]]) -> DataFrame:
        def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, text=0, most=1 << 16):
                found, lasts, odd = [], [], []
                for word in batch.column(0).to_pylist():
                    letters = _letters(word)
                    grams = prefix(ranks[_pairs(letters)])
                    found.append(make(word, grams))
                    lasts.append(max(rank for _, rank in grams))
                    odd.append(_odd(letters))
                taken = np.repeat(np.arange(len(found)), [len(x) for x in found])
                columns = [*batch.columns, pa.array(lasts, pa.int64()), pa.array(odd, pa.int64())]
                rows = pa.RecordBatch.from_arrays(columns, ["word", "n", "last", "odd"]).take(pa.array(taken))
                yield rows.append_column("key", pa.array([key for x in found for key in x], pa.int64()))

        return words.mapInArrow(index, "word string, n long, last long, odd long, key long")

    return _join(keys(_asks_for), keys(_found_by)).where(F.levenshtein("word", "near", 1) == 1)


def _near_by_halves(words: DataFrame) -> DataFrame:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text=0):
            yield batch.filter(pa.array(map(_one_apart, batch.column(0).to_pylist(), batch.column(2).to_pylist()), pa.bool_()))

    half_keys = F.udf(lambda word: _half_keys(word), "array<long>")
    keys = words.select("*", F.explode(half_keys("word")).alias("key"), F.lit(0).alias("last"), F.lit(0).alias("odd"))
    return _join(keys, keys).mapInArrow(verify, "word string, n long, near string, near_n long")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words (``word``, ``n``, ``near``, ``near_n``) one inserted, deleted or replaced letter
    apart, in both directions, once each.  ``words`` has distinct words of four letters or more, and ``n``."""
    words = words.select("word", "n")
    pairs = _near_by_pairs(words.where(F.char_length("word") <= LONG)).union(_near_by_halves(words.where(F.char_length("word") >= LONG)))
    turned = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.inline(F.array(F.struct("word", "n", "near", "near_n"), turned))).distinct()


def group_variants(
    words: DataFrame, word_column: str = "word", least_letters: int = 7, least_times: int = 2, ratio: int = 10
) -> DataFrame:
    """Name for every word the commoner spelling it is probably a variant of.

    ``words`` has one row for each time a word occurs.  Words with fewer letters
    or occurrences than given, and nulls, take no part.  Two words are near if
    they differ by one inserted, deleted or replaced letter.  A word's ``form``
    is its near word with the most occurrences, the smallest one by code points
    if several have as many, provided that occurs ``ratio`` times as often as the
    word; else null.  ``root`` is reached by following forms to the last one.

    Returns ``word``, ``form``, ``root``, ``n`` (occurrences), ``n_near`` (near
    words) and ``form_n``.  Other input columns are ignored, whatever their names.
    """
    if least_letters <= PREFIX or ratio < 2:
        raise ValueError("words need at least four letters, and forms must be commoner than their variants")
    counts = words.select(words[word_column].cast("string").alias("word")).where(F.char_length("word") >= least_letters)
    counts = cut_lineage(counts.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_times))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(counts).groupBy("word", "n").agg(F.count("*").alias("n_near"), best)
    common = -F.col("best.less") >= F.col("n") * ratio
    near = cut_lineage(
        near.select("word", "n_near", F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n"))
    )
    # Every form is ``ratio`` times commoner than the last, so few steps lead to any root; each join doubles them.
    most = counts.agg(F.max("n")).first()[0] or 1
    roots = near.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(1 + math.log(most, ratio)))):
        further = maybe_broadcast(roots.select(F.col("word").alias("root"), F.col("root").alias("further")), F.octet_length("root") + 64)
        roots = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
    found = counts.join(near, "word", "left").join(roots, "word", "left")
    return found.select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )
