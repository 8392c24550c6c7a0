"""Language-model scores from a Katz backoff model over words and word pairs.

Every word is counted, and so is every pair of neighbouring words.  Small counts
are discounted as Good and Turing estimate; what that frees in a context goes to
the words never seen after it, in proportion to how often they occur at all,
with a backoff weight that makes the context's probabilities sum to exactly one.

The table of pairs grows with the texts and is never in one place.  It is dealt
into parts by context; only the pairs of the most frequent contexts are spread
over all parts.  Texts are scored where the pairs are: each sends its own pairs
to the parts and gets back sums.  Pairs travel packed, one array for each part
of a slice of texts, in which frequent words take two bytes.

Counts of the most frequent words travel with the model.  The other words of the
texts go on, packed by hash, to where their counts are; no such word is frequent
enough to make one part much larger than the others.
"""

from __future__ import annotations

import gc
import time
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from sirenscope.llm.arrow_text import slices
from sirenscope.llm.word_hashes import Words, mix, sums
from sirenscope.session import cut_lineage

#: Counts above this are taken as they are.
RELIABLE = 5
#: Words whose counts travel with the model, and contexts whose pairs are spread over all parts.
CARRIED, SPREAD = 65_000, 1_024
#: Parts of the pair table are as many as shuffle partitions, and more where they would hold more tokens than this.
PART_TOKENS = 1 << 24
#: Number of the end of a text, which is also the context of its first word.  Carried words have the next
#: numbers, by falling count; any other word is known by its hash, which is negative.
END = 0

_HASH = np.uint64(1 << 63)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LONG = 0xFFFF
_PACKED = "part long, data binary"


def discounts(kinds: dict[int, int]) -> np.ndarray:
    """Katz's factors for counts 0 to ``RELIABLE + 1``, from the number of kinds with each count.

    Where the numbers of kinds are too irregular for the estimate, each of these
    counts loses half a unit instead.
    """
    found = np.ones(RELIABLE + 2)
    number = lambda count: kinds.get(count, 0)
    cut = (RELIABLE + 1) * number(RELIABLE + 1) / max(number(1), 1)
    for count in range(1, RELIABLE + 1):
        share = (count + 1) * number(count + 1) / (count * number(count)) if number(count) else 0.0
        found[count] = (share - cut) / (1 - cut) if cut < 1 else 0.0
    # A greater count must stay the greater one.
    regular = (found[1:-1] < 1).all() and (np.diff(found * np.arange(RELIABLE + 2)) > 0).all()
    if not regular:
        found[1:-1] = 1 - 0.5 / np.arange(1, RELIABLE + 1)
    return found


def _discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return counts * factors[np.minimum(counts, RELIABLE + 1)]


@dataclass(frozen=True)
class Unigrams:
    """Counts of single words.  ``known`` are the hashes of the carried words, ascending,
    ``numbers`` their numbers; ``carried`` has the count of each number.

    What discounting frees is shared by words never seen, taken to be as many as
    those seen: each has the count ``unheard``.  ``total`` is the sum of all.
    """

    known: np.ndarray
    numbers: np.ndarray
    carried: np.ndarray
    factors: np.ndarray
    unheard: float
    total: float

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words with these counts, whatever comes before them."""
        return np.where(counts > 0, _discounted(counts, self.factors), self.unheard) / self.total

    def fill(self, pairs: np.ndarray) -> np.ndarray:
        """Pairs (context, word, count, count of the word alone) with the last, sent as 0, of carried words."""
        carried = pairs[1] >= 0
        pairs[3, carried] = self.carried[pairs[1, carried]]
        return pairs

    def pairs(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Each text's words with the end after them, and what comes before each."""
        hashes = _hashes(words)
        own = hashes
        if len(self.known):
            place = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
            own = np.where(self.known[place] == hashes, self.numbers[place], hashes)
        followed = np.insert(own, words.edges[1:], END)
        return np.insert(followed[:-1], 0, END), followed


@dataclass(frozen=True)
class KatzModel:
    """``counts`` is the table of all words (``word``, ``count``) and ``pairs`` that of all
    pairs, packed by part.  ``spread`` has the sums of the contexts found in all parts.
    """

    counts: DataFrame
    tokens: int
    kinds: int
    unigrams: Unigrams
    pairs: DataFrame
    parts: int
    factors: np.ndarray
    spread: np.ndarray


def _hashes(words: Words) -> np.ndarray:
    return (words.hashes | _HASH).view(np.int64)


def _key(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(mix(before.view(np.uint64)) + word.view(np.uint64) * _MULTIPLIER)


def _part(before: np.ndarray, word: np.ndarray, parts: int) -> np.ndarray:
    """Part of each pair: that of its context, or any for the most frequent contexts."""
    spread = (before >= 0) & (before < SPREAD)
    return (np.where(spread, _key(before, word), mix(before.view(np.uint64))) % np.uint64(parts)).astype(np.int64)


def pack(*columns: np.ndarray) -> bytes:
    """Columns of whole numbers as compressed bytes; small numbers take two each."""
    values = np.concatenate(columns).astype(np.int64)
    long = (values < 0) | (values >= _LONG)
    data = np.where(long, _LONG, values).astype(np.uint16).tobytes() + values[long].tobytes()
    return np.array([len(values), len(data)]).tobytes() + pa.compress(data, "zstd", asbytes=True)


def unpack(data: bytes, columns: int) -> np.ndarray:
    """The columns given to ``pack``, as rows of a matrix."""
    number, size = np.frombuffer(data, np.int64, 2)
    data = pa.decompress(data[16:], int(size), "zstd", asbytes=True)
    values = np.frombuffer(data, np.uint16, number).astype(np.int64)
    values[values == _LONG] = np.frombuffer(data, np.int64, offset=2 * int(number))
    return values.reshape(columns, -1)


def _deal(part: np.ndarray, *columns: np.ndarray) -> tuple[list[int], list[bytes]]:
    """The parts that rows belong to, and the packed rows of each."""
    order = np.argsort(part, kind="stable")
    part, columns = part[order], [x[order] for x in columns]
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    return part[starts].tolist(), [pack(*(x[a:b] for x in columns)) for a, b in zip(starts, [*starts[1:], len(part)])]


def _packed(parts: list[int], data: list[bytes]) -> pa.Table:
    return pa.table({"part": pa.array(parts, pa.int64()), "data": pa.array(data, pa.binary())})


def _add_up(before: np.ndarray, word: np.ndarray, count: np.ndarray, *more: np.ndarray) -> list[np.ndarray]:
    """One row for each pair, by context, with the sum of its counts."""
    order = np.lexsort((word, before))
    before, word = before[order], word[order]
    starts = np.flatnonzero(np.append(True, (before[1:] != before[:-1]) | (word[1:] != word[:-1]))[: len(order)])
    total = np.add.reduceat(count[order], starts) if len(starts) else count
    return [before[starts], word[starts], total, *(x[order][starts] for x in more)]


def _contexts(before: np.ndarray, count: np.ndarray, own: np.ndarray, factors: np.ndarray, unigrams: Unigrams) -> tuple[np.ndarray, np.ndarray]:
    """Contexts of pairs in their order, and for each the sums of counts, discounted counts and followers' probabilities."""
    starts = np.flatnonzero(np.append(True, before[1:] != before[:-1])[: len(before)])
    values = np.stack([count, _discounted(count, factors), unigrams.probability(own)], axis=1)
    return before[starts], sums(values, np.append(starts, len(before)))


def weights(found: np.ndarray, unheard: float) -> tuple[np.ndarray, np.ndarray]:
    """From a context's sums, what a discounted count is multiplied by and the backoff weight."""
    total, kept, seen = found.T
    # Where no count was small enough to give anything, one more event pays for the unseen ones.
    rest = np.maximum(1 - kept / np.maximum(total, 1), 1 / (total + 1))
    return (1 - rest) / np.maximum(kept, 1e-300), rest / np.maximum(1 - seen, unheard)


def _count_words(texts: DataFrame) -> tuple[DataFrame, int, int, Unigrams]:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text=0, most=2 << 20):
            found, times = np.unique(_hashes(Words(batch.column(0))), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(times)], ["word", "count"])

    counts = texts.mapInArrow(count_words, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))
    counts = cut_lineage(counts)
    number = texts.count()
    total = counts.agg(F.sum("count"), F.count("*")).first()
    tokens, kinds = (total[0] or 0) + number, total[1] + (number > 0)
    # How many words have each count tells from which count on they are few enough to be carried.
    small = {r["count"]: r.kinds for r in counts.groupBy("count").agg(F.count("*").alias("kinds")).collect()}
    sizes = np.array(sorted(small, reverse=True), np.int64)
    few = sizes[np.cumsum([small[x] for x in sizes.tolist()]) <= CARRIED]
    top = counts.where(F.col("count") >= int(few[-1])).collect() if len(few) else []
    top = sorted(((r["count"], r.word) for r in top), key=lambda x: (-x[0], x[1]))
    carried, known = np.array(top, np.int64).reshape(-1, 2).T
    order = np.argsort(known)
    if number:
        small[number] = small.get(number, 0) + 1
    factors = discounts(small)
    freed = sum(count * kinds_ * (1 - factors[count]) for count, kinds_ in small.items() if count <= RELIABLE)
    unigrams = Unigrams(known[order], order + 1, np.append(number, carried), factors, (freed or 1.0) / max(kinds, 1), tokens + (0 if freed else 1))
    return counts, tokens, kinds, unigrams


def learn(documents: DataFrame, text_column: str = "text") -> KatzModel:
    """Count all words and all pairs of neighbouring words of all texts; a null text counts as empty."""
    texts = documents.select(documents[text_column].cast("string").alias("text"))
    counts, tokens, kinds, unigrams = _count_words(texts)
    parts = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), tokens // PART_TOKENS)

    def count_pairs(carried: bool):
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, text=0, most=2 << 20):
                before, word = unigrams.pairs(Words(batch.column(0)))
                taken = (word >= 0) == carried
                before, word, times = _add_up(before[taken], word[taken], np.ones(taken.sum(), np.int64))
                if carried:
                    found = _deal(_part(before, word, parts), before, word, times, np.zeros_like(times))
                else:
                    found = _deal((mix(word.view(np.uint64)) % np.uint64(parts)).astype(np.int64), before, word, times)
                yield from _packed(*found).to_batches()

        return count

    def add_counts(rows: pa.Table) -> pa.Table:
        # All pairs that end in a word are here, so their counts sum to its own.
        before, word, times = _add_up(*np.concatenate([unpack(x, 3) for x in rows["data"].to_pylist()], axis=1))
        _, place = np.unique(word, return_inverse=True)
        own = np.bincount(place, times).astype(np.int64)[place]
        return _packed(*_deal(_part(before, word, parts), before, word, times, own))

    def merge(rows: pa.Table) -> pa.Table:
        found = _add_up(*np.concatenate([unpack(x, 4) for x in rows["data"].to_pylist()], axis=1))
        return _packed([rows["part"][0].as_py()], [pack(*found)])

    others = texts.mapInArrow(count_pairs(False), _PACKED).groupBy("part").applyInArrow(add_counts, _PACKED)
    pairs = texts.mapInArrow(count_pairs(True), _PACKED).union(others).groupBy("part").applyInArrow(merge, _PACKED)
    pairs = cut_lineage(pairs)

    def count_kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(1):
                times = unpack(data.as_py(), 4)[2]
                found = np.bincount(times[times <= RELIABLE + 1], minlength=RELIABLE + 2)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(RELIABLE + 2)), pa.array(found)], ["count", "kinds"])

    small = pairs.mapInArrow(count_kinds, "count long, kinds long").groupBy("count").agg(F.sum("kinds").alias("kinds"))
    factors = discounts({r["count"]: r.kinds for r in small.collect()})

    def sum_spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(1):
                before, _, times, own = unigrams.fill(unpack(data.as_py(), 4))
                taken = (before >= 0) & (before < SPREAD)
                found, values = _contexts(before[taken], times[taken], own[taken], factors, unigrams)
                yield pa.RecordBatch.from_arrays([pa.array(found), *map(pa.array, values.T)], ["before", "total", "kept", "seen"])

    sums_ = pairs.mapInArrow(sum_spread, "before long, total double, kept double, seen double").groupBy("before")
    spread = np.zeros((SPREAD, 3))
    for r in sums_.agg(F.sum("total"), F.sum("kept"), F.sum("seen")).collect():
        spread[r.before] = r[1:]
    return KatzModel(counts, tokens, kinds, unigrams, pairs, parts, factors, spread)


def _forget_finished_plans(spark: SparkSession) -> None:
    """Let Spark delete shuffle files that only finished plans use.

    It does so when the plans' objects are collected as garbage.  An idle driver
    would do that only after all texts are scored, with both sets of files on disk.
    """
    gc.collect()
    # Python's side tells the JVM of its dropped objects from a thread of its own.
    time.sleep(2)
    spark.sparkContext._jvm.System.gc()


def score_documents(
    documents: DataFrame, model: KatzModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """log10 probability of every whole text, its end included.

    Returns the id column, ``n_tokens`` (words and the end), ``n_known`` (tokens
    seen in training), ``base_score`` (the sum of log10((c + 1) / (N + V + 1))
    over tokens with count c among N tokens of V kinds) and ``score`` (the
    model's).  A null text counts as empty and has its end alone.  Null ids and
    repeated rows are kept; other input columns are ignored, whatever their names.
    """
    picked = documents.select(documents[id_column].alias("id"), documents[text_column].cast("string").alias("text"))
    _forget_finished_plans(documents.sparkSession)
    unigrams, parts, factors, spread = model.unigrams, model.parts, model.factors, model.spread
    unheard = unigrams.unheard / unigrams.total
    kind = picked.dtypes[0][1]
    empty = lambda fields: to_arrow_schema(picked.sparkSession.createDataFrame([], fields).schema)
    sent_fields = f"part long, row long, id {kind}, tokens long, data binary"
    fields = f"part long, row long, id {kind}, tokens long, words binary, sums binary"
    values = f"id {kind}, tokens long, known long, base double, score double"
    sent_schema, schema, summed_schema = empty(sent_fields), empty(fields), empty(values)

    def table(number: int, columns: dict[str, object], schema: pa.Schema) -> pa.Table:
        """Rows with the given columns, and nulls in the others."""
        return pa.table([pa.array(columns[x.name], x.type) if x.name in columns else pa.nulls(number, x.type) for x in schema], schema=schema)

    def row_sums(rows: np.ndarray, *columns: np.ndarray) -> np.ndarray:
        """The rows of each run of equal rows and the sums of the columns, as a matrix of 8-byte values."""
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        return np.stack([rows[starts].view(float), *(sums(x.astype(float), np.append(starts, len(rows))) for x in columns)])

    def deal_sums(found: list[np.ndarray]) -> pa.Table:
        """Row sums, added up and packed by the part that each text belongs to."""
        columns = np.concatenate([np.zeros((4, 0)), *found], axis=1)
        columns = columns[:, np.argsort(columns[0].view(np.int64), kind="stable")]
        columns = row_sums(columns[0].view(np.int64), *columns[1:])
        rows = columns[0].view(np.int64)
        part = rows % parts
        order = np.argsort(part, kind="stable")
        starts = np.flatnonzero(np.diff(part[order], prepend=-1))
        runs = [order[a:b] for a, b in zip(starts, [*starts[1:], len(order)])]
        data = [columns[:, run].tobytes() for run in runs]
        return table(len(starts), {"part": part[order][starts], "sums": data}, schema)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in slices(batches, most=2 << 20):
            words = Words(batch.column(1))
            before, word = unigrams.pairs(words)
            tokens = np.diff(words.edges) + 1
            rows = np.arange(batch.num_rows)
            # One row for each text, and the pairs of the slice for each part.
            own = [rows % parts, rows + row, batch.column(0), tokens, pa.nulls(len(rows), pa.binary())]
            yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in own], schema=sent_schema)
            part, data = _deal(_part(before, word, parts), np.repeat(rows, tokens), before, word)
            none = [pa.nulls(len(part), x) for x in sent_schema.types[2:4]]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(np.full(len(part), row)), *none, pa.array(data, pa.binary())], schema=sent_schema)
            row += batch.num_rows

    def look_up(sent: pa.Table, pairs: pa.Table) -> pa.Table:
        texts, asked = sent.filter(sent["data"].is_null()), sent.filter(sent["data"].is_valid())
        own = {x: texts[x].combine_chunks() for x in ("row", "id", "tokens")}
        found = [table(len(texts), own | {"part": texts["row"].to_numpy() % parts}, schema)]
        here_sums = []
        others = []
        held = unpack(pairs["data"][0].as_py(), 4) if len(pairs) else np.zeros((4, 0), np.int64)
        before, word, times, own = unigrams.fill(held)
        contexts, values = _contexts(before, times, own, factors, unigrams)
        shared = (contexts >= 0) & (contexts < SPREAD)
        values[shared] = spread[contexts[shared]]
        scale, _ = weights(values, unheard)
        scale = np.repeat(scale, np.diff(np.append(np.searchsorted(before, contexts), len(before))))
        # What a pair seen in training adds to the probability its second word has by itself.
        gain = np.log10(scale * _discounted(times, factors) / unigrams.probability(own))
        keys = _key(before, word)
        order = np.argsort(keys)
        keys, gain = keys[order], gain[order]
        # A context that is spread may have none of its pairs here.
        contexts, values = np.append(contexts[~shared], np.arange(SPREAD)), np.concatenate([values[~shared], spread])
        by = np.argsort(contexts)
        contexts, values = contexts[by], values[by]
        back = np.where(values[:, 0] > 0, np.log10(weights(values, unheard)[1]), 0.0)
        carried_base, carried_score = np.log10(unigrams.carried + 1), np.log10(unigrams.probability(unigrams.carried))
        for first, data in zip(asked["row"].to_pylist(), asked["data"].to_pylist()):
            rows, before, word = unpack(data, 3)
            place = np.minimum(np.searchsorted(contexts, before), len(contexts) - 1)
            score = np.where(contexts[place] == before, back[place], 0.0)
            if len(keys):
                pair = _key(before, word)
                place = np.minimum(np.searchsorted(keys, pair), len(keys) - 1)
                score = np.where(keys[place] == pair, gain[place], score)
            here = word >= 0
            at = np.where(here, word, END)
            score += np.where(here, carried_score[at], 0.0)
            base = np.where(here, carried_base[at], 0.0)
            here_sums.append(row_sums(rows + first, here & (unigrams.carried[at] > 0), base, score))
            others.append(np.stack([rows[~here] + first, word[~here]]))
        # The counts of other words are elsewhere.  Rows are sent as steps from one to the next, which are small.
        rows, word = np.concatenate(others, axis=1) if others else np.zeros((2, 0), np.int64)
        order = np.lexsort((rows, word % parts))
        rows, word = rows[order], word[order]
        starts = np.flatnonzero(np.diff(word % parts, prepend=-1))
        ends = [*starts[1:], len(rows)]
        data = [pack(np.diff(rows[a:b], prepend=0), word[a:b]) for a, b in zip(starts, ends)]
        found.append(table(len(starts), {"part": word[starts] % parts, "words": data}, schema))
        return pa.concat_tables([*found, deal_sums(here_sums)])

    def look_up_alone(sent: pa.Table, counts: pa.Table) -> pa.Table:
        """Add what words that are not carried have by themselves; texts pass through."""
        found = []
        words, times = counts["word"].to_numpy(), counts["count"].to_numpy()
        order = np.argsort(words)
        words, times = np.append(words[order], 0), np.append(times[order], 0)
        for data in sent["words"].drop_null().to_pylist():
            steps, word = unpack(data, 2)
            place = np.searchsorted(words[:-1], word)
            count = np.where(words[place] == word, times[place], 0)
            found.append(row_sums(np.cumsum(steps), count > 0, np.log10(count + 1), np.log10(unigrams.probability(count))))
        # The sums of the texts that belong here are added up before they go on.
        found += [np.frombuffer(x).reshape(4, -1) for x in sent["sums"].drop_null().to_pylist()]
        return pa.concat_tables([sent.filter(sent["row"].is_valid()).cast(schema), deal_sums(found)])

    def add_up(rows: pa.Table) -> pa.Table:
        """One row for each text, with all its sums."""
        texts = rows.filter(rows["row"].is_valid()).sort_by("row")
        parts_ = [np.frombuffer(x).reshape(4, -1) for x in rows["sums"].drop_null().to_pylist()]
        place = np.searchsorted(texts["row"].to_numpy(), np.concatenate([x[0].view(np.int64) for x in parts_]))
        known, base, score = (np.bincount(place, np.concatenate([x[i] for x in parts_]), len(texts)) for i in (1, 2, 3))
        own = {x: texts[x].combine_chunks() for x in ("id", "tokens")}
        return table(len(texts), own | {"known": known.astype(np.int64), "base": base, "score": score}, summed_schema)

    asked = picked.mapInArrow(send, sent_fields).groupBy("part").cogroup(model.pairs.groupBy("part")).applyInArrow(look_up, fields)
    alone = model.counts.withColumn("part", F.pmod("word", F.lit(parts)))
    dealt = asked.groupBy("part").cogroup(alone.groupBy("part")).applyInArrow(look_up_alone, fields)
    summed = dealt.groupBy("part").applyInArrow(add_up, values).withColumnRenamed("id", id_column)
    spread_ = float(np.log10(model.tokens + model.kinds + 1))
    return summed.select(
        id_column,
        F.col("tokens").alias("n_tokens"),
        F.col("known").alias("n_known"),
        (F.col("base") - F.col("tokens") * spread_).alias("base_score"),
        "score",
    )
