"""Document fingerprints by consistent weighted sampling.

Every word of a text has a weight.  For each of many samples a word draws
gamma-distributed numbers from its hash, always the same ones, and with its
weight they give it an arrival; the word that arrives first is the sample.  Two
texts agree on a sample with a probability that equals their generalised
Jaccard similarity: the sum of the lesser weights over the sum of the greater.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenscope.llm.arrow_text import slices, strings
from sirenscope.llm.word_hashes import Words, mix, sums

SAMPLES = 96
_AT_ONCE = 4096
_STEP = np.arange(1, SAMPLES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def word_weight(times: np.ndarray) -> np.ndarray:
    """Weight of a word that a text has so many times: repeats count less and less."""
    return 1 + np.log(times)


def _arrivals(words: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Logarithm of each word's arrival in each sample, given its weight."""
    found = np.empty((len(words), SAMPLES), np.float32)
    part = lambda bits, shift: (((bits >> np.uint64(shift)) & np.uint64(0x1FFFFF)).astype(np.float32) + 0.5) / (1 << 21)
    for at in range(0, len(words), _AT_ONCE):
        bits = mix(words[at : at + _AT_ONCE, None] + _STEP)
        more = mix(bits)
        # Two gamma numbers of shape 2 (sums of two exponential ones) and an even one.
        rate = -np.log(part(bits, 0) * part(bits, 21))
        late = -np.log(part(more, 0) * part(more, 21))
        even = part(bits, 42)
        steps = np.floor(np.log(weights[at : at + _AT_ONCE, None]).astype(np.float32) / rate + even)
        found[at : at + _AT_ONCE] = np.log(late) - rate * (steps - even) - rate
    return found


def signatures(column: pa.Array) -> np.ndarray:
    """``SAMPLES`` 16-bit samples for each text; all zero for a text without words."""
    words = Words(column)
    known, terms = np.unique(words.hashes, return_inverse=True)
    rows = np.repeat(np.arange(len(column)), np.diff(words.edges))
    pairs, times = np.unique(rows << 32 | terms, return_counts=True)
    # Arrivals depend on word and weight alone, so each such combination is drawn once.
    kinds, places = np.unique((pairs & 0xFFFFFFFF) << 24 | np.minimum(times, (1 << 24) - 1), return_inverse=True)
    arrivals = _arrivals(known[kinds >> 24], word_weight(kinds & 0xFFFFFF))
    edges = np.searchsorted(pairs >> 32, np.arange(len(column) + 1))
    first = np.zeros((len(column), SAMPLES), np.float32)
    # Texts are taken together until they have some thousand words, to bound memory.
    at = 0
    while at < len(column):
        upto = max(at + 1, int(np.searchsorted(edges, edges[at] + 4 * _AT_ONCE, "right")) - 1)
        upto = min(upto, len(column))
        own = edges[at : upto + 1]
        first[at:upto] = sums(arrivals[places[own[0] : own[-1]]], own - own[0], np.minimum)
        at = upto
    return (mix(first.view(np.uint32).astype(np.uint64)) >> np.uint64(48)).astype(np.uint16) * (np.diff(edges) > 0)[:, None]


def to_text(signature: np.ndarray) -> str:
    return base64.b64encode(signature.astype("<u2").tobytes()).decode()


def likeness(one: str, other: str) -> float:
    """Share of equal samples of two fingerprints: an estimate of the texts' similarity."""
    samples = [np.frombuffer(base64.b64decode(x), "<u2") for x in (one, other)]
    return float((samples[0] == samples[1]).mean())


def fingerprints(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column and ``fingerprint`` of every whole text.

    A null text counts as empty; all texts without words share one fingerprint.
    Null ids and repeated rows are kept as they are; other input columns are
    ignored, whatever their names.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = pa.array(map(to_text, signatures(batch.column(1))), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], [id_column, "fingerprint"])

    picked = documents.select(documents[id_column], documents[text_column].cast("string"))
    return picked.mapInArrow(sample, f"`{id_column}` {picked.dtypes[0][1]}, fingerprint string")


def _beside_next(documents: DataFrame) -> DataFrame:
    """Rows (group, guest, id, text) so that each row's next one follows it in its group.

    Groups are ranges of ids.  The first row of the next group is a guest at the
    end of its neighbour's, and the very first row at the end of the last.
    """
    groups = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / groups for i in range(1, groups)]
    cuts = documents.agg(F.percentile_approx("id", shares, max(10_000, 20 * groups))).first()[0] or []
    group = F.size(F.filter(F.lit(sorted(set(cuts))), lambda cut: cut < F.col("id"))) if cuts else F.lit(0)
    heads = documents.groupBy(group.alias("group")).agg(F.max("id").alias("id")).orderBy("group").collect()
    # The head of each group is also the row after the last one of the group above.
    hosts = {head.id: heads[(i + 1) % len(heads)].group for i, head in enumerate(heads)}
    at_home = F.struct(group.alias("group"), F.lit(False).alias("guest"))
    places = F.array(at_home)
    if hosts:
        host = F.create_map(*[F.lit(x) for pair in hosts.items() for x in pair])[F.col("id")]
        away = F.struct(host.alias("group"), F.lit(True).alias("guest"))
        places = F.when(host.isNull(), places).otherwise(F.array(at_home, away))
    return documents.select(F.inline(places), "id", "text")


def fingerprint_edits(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every text and an edited version of it, and compare them.

    The edit replaces the last third of a text by the beginning of the next text
    in descending order of ids (the last one's next is the first).  Returns the
    id, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``: the likeness of the text's fingerprint to
    the edited and to the next text's.

    A null text counts as empty.  Rows with a null id have no next text and are
    left out; ids must be whole numbers.  Of rows with equal ids each is followed
    by another.  Other input columns are ignored, whatever their names.
    """
    picked = documents.select(documents[id_column].alias("id"), F.coalesce(documents[text_column], F.lit("")).alias("text"))
    rows = _beside_next(picked.where("id is not null"))
    rows = rows.repartition("group").sortWithinPartitions("group", "guest", F.desc("id"), "text")
    names = [id_column, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple = ()  # the row that waits for its next one: group, guest, id, text, signature
        for batch in slices(batches, text=3, most=3 << 20):
            groups, guests, ids = (last[i : i + 1] + tuple(batch.column(i).to_pylist()) for i in range(3))
            texts = [*last[3:4], *strings(batch.column(3))]
            pairs = [i for i in range(len(texts) - 1) if not guests[i] and groups[i] == groups[i + 1]]
            thirds = [len(texts[i]) // 3 for i in pairs]
            edited = [texts[i][: len(texts[i]) - n] + texts[i + 1][:n] for i, n in zip(pairs, thirds)]
            new = texts[len(last[3:4]) :]
            found = signatures(pa.array(new + edited, pa.large_string()))
            own = np.concatenate([last[4][None], found[: len(new)]]) if last else found[: len(new)]
            changed = found[len(new) :]
            last = groups[-1], guests[-1], ids[-1], texts[-1], own[-1]
            columns = [
                pa.array([ids[i] for i in pairs], pa.int64()),
                pa.array([len(texts[i]) for i in pairs], pa.int64()),
                pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited], pa.string()),
                pa.array([to_text(own[i]) for i in pairs], pa.string()),
                pa.array(map(to_text, changed), pa.string()),
                pa.array((own[pairs] == changed).mean(axis=1) if pairs else [], pa.float64()),
                pa.array((own[pairs] == own[[i + 1 for i in pairs]]).mean(axis=1) if pairs else [], pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    return rows.mapInArrow(
        compare,
        f"`{id_column}` long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )
