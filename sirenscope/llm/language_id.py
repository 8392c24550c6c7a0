"""Language identification with averaged subword embeddings.

A text is the mean of the embeddings of its hashed runs of two to four bytes,
and a linear softmax over that mean names the language.  Embeddings and
softmax are trained together by stochastic gradient descent on windows of a
bounded sample of labelled texts.  A part of the sample is kept out of the
training; there the softmax is given the temperature that makes its
confidence honest, and the confidence below which a text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenscope.llm.arrow_text import slices
from sirenscope.llm.word_hashes import column_bytes, sums

UNDETERMINED = "und"
BUCKETS_BITS = 15
SIZES = (2, 3, 4)

_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[:128] = 32
_LETTERS[ord("a") : ord("z") + 1] = _LETTERS[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def _subwords(data: np.ndarray, edges: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each run length, the buckets of all byte runs and where each text's runs begin and end.

    Digits, punctuation and white space all read as one space; runs of nothing
    else are left out by giving them to the first bucket, which stays zero.
    """
    letters = _LETTERS[data].astype(np.uint32)
    rows = len(edges) - 1
    for size in SIZES:
        if len(letters) < size:
            return
        runs, told = np.zeros(len(letters) - size + 1, np.uint32), np.zeros(len(letters) - size + 1, bool)
        for i in range(size):
            part = letters[i : len(letters) - size + 1 + i]
            runs |= part << np.uint32(8 * i)
            told |= part != 32
        buckets = (runs * np.uint32(0x9E3779B1) ^ np.uint32(size * 0x2545F491)) * np.uint32(0x85EBCA6B)
        buckets = (buckets >> np.uint32(32 - BUCKETS_BITS)) * told
        # A run that goes on into the next text belongs to neither.
        for i in range(1, size):
            over = edges[1:rows] - i
            buckets[over[(over >= 0) & (over < len(buckets))]] = 0
        yield buckets, np.minimum(edges, len(buckets))


@dataclass(frozen=True)
class LanguageModel:
    """``scores`` holds each bucket's embedding times the softmax weights (bucket x language)."""

    languages: tuple[str, ...]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float
    least_confidence: float

    def confidences(self, data: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Calibrated probability of each language for each text."""
        totals = np.zeros((len(edges) - 1, len(self.languages)), np.float64)
        counts = np.zeros(len(edges) - 1)
        for buckets, ends in _subwords(data, edges):
            counts += sums((buckets > 0).astype(np.int64), ends)
            for i in range(len(self.languages)):
                totals[:, i] += sums(self.scores[:, i][buckets], ends)
        return _softmax((totals / np.maximum(counts, 1)[:, None] + self.bias) / self.temperature)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def train(
    texts: list[str],
    labels: list[str],
    dimensions: int = 16,
    epochs: int = 5,
    rate: float = 0.5,
    false_rejections: float = 0.0005,
    seed: int = 7,
) -> LanguageModel:
    """Fit embeddings and softmax on labelled windows of text.

    A fifth of the windows sets the temperature and the least confidence, which
    rejects at most ``false_rejections`` of these windows.
    """
    random = np.random.default_rng(seed)
    languages = tuple(sorted(set(labels)))
    embeddings = random.normal(0, 0.1, (1 << BUCKETS_BITS, dimensions)).astype(np.float32)
    embeddings[0] = 0
    weights, bias = np.zeros((dimensions, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    examples = []
    for text, label in zip(texts, labels):
        data = np.frombuffer(text.encode(), np.uint8)
        found = [buckets for buckets, _ in _subwords(data, np.array([0, len(data)]))]
        buckets, counts = np.unique(np.concatenate(found or [np.zeros(0, np.uint32)]), return_counts=True)
        kept = buckets > 0
        if kept.any():
            shares = counts[kept] / counts[kept].sum()
            examples.append((buckets[kept], shares.astype(np.float32), languages.index(label)))
    order = random.permutation(len(examples))
    kept_out, used = order[: len(order) // 5], order[len(order) // 5 :]
    steps, done = max(1, epochs * len(used)), 0
    for _ in range(epochs):
        for i in random.permutation(used):
            buckets, shares, label = examples[i]
            mean = shares @ embeddings[buckets]
            error = _softmax(mean @ weights + bias)
            error[label] -= 1
            step = np.float32(rate * (1 - done / steps))
            back = weights @ error
            weights -= step * np.outer(mean, error)
            bias -= step * 0.1 * error
            embeddings[buckets] -= step * np.minimum(1, 20 * shares)[:, None] * back
            done += 1
    temperature, least = 1.0, 0.0
    if len(kept_out):
        scores = np.array([examples[i][1] @ embeddings[examples[i][0]] @ weights + bias for i in kept_out], np.float64)
        truth = np.array([examples[i][2] for i in kept_out])
        loss = lambda t: -np.log(_softmax(scores / t)[range(len(truth)), truth] + 1e-300).mean()
        temperature = min(np.geomspace(0.2, 5, 60), key=loss)
        least = float(np.quantile(_softmax(scores / temperature).max(axis=1), false_rejections))
    return LanguageModel(languages, embeddings @ weights, bias, float(temperature), min(least, 0.5))


def learn(
    labelled: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    sampled_texts: int = 3_000,
    window: int = 240,
) -> LanguageModel | None:
    """Train on a sample of about ``sampled_texts`` rows, the same number per language.

    Each row gives three windows of ``window`` characters from all over the text,
    so the driver receives a bounded amount whatever the table's size.  Rows
    with a null or empty text or a null label are left out.  None if no row is left.
    """
    rows = labelled.select(labelled[text_column].alias("text"), labelled[label_column].cast("string").alias("label"))
    rows = rows.where("label is not null and length(text) > 0")
    counts = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, sampled_texts / len(counts) / n)])
    chance = lambda salt: F.pmod(F.xxhash64("text", F.lit(salt)), F.lit(1 << 20)) / (1 << 20)
    start = lambda salt: (chance(salt) * F.greatest(F.length("text") - window, F.lit(1))).cast("int") + 1
    picked = rows.where(chance(0) < share[F.col("label")]).select(
        "label", *[F.substring("text", start(i), F.lit(window)).alias(f"part{i}") for i in (1, 2, 3)]
    ).distinct()
    found = sorted({(text, r.label) for r in picked.collect() for text in r[1:]})
    return train([text for text, _ in found], [label for _, label in found])


def _name(model: LanguageModel | None, column: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, confidence and rejection of each text."""
    data, edges = column_bytes(column)
    # ASCII letters are counted at once; only other texts are read again.
    plain = sums((_LETTERS[data] != 32) & (data < 128), edges, np.logical_or)
    spoken = np.array([bool(x) or any(map(str.isalpha, column[i].as_py() or "")) for i, x in enumerate(plain)], bool)
    if model is None:
        return [UNDETERMINED] * len(spoken), np.zeros(len(spoken)), np.ones(len(spoken), bool)
    found = model.confidences(data, edges)
    scores = np.where(spoken, found.max(axis=1), 0.0)
    names = [model.languages[i] if x else UNDETERMINED for i, x in zip(found.argmax(axis=1), spoken)]
    return names, scores, ~spoken | (scores < model.least_confidence)


def identify(
    documents: DataFrame, model: LanguageModel | None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Name the language of every whole text.

    Returns the id column, ``lang_pred``, ``score`` (calibrated probability) and
    ``rejected`` (too little confidence, or no language).  A text that is null or
    has no letter, and every text if ``model`` is None, gets ``und`` with score 0
    and is rejected.  Null ids and repeated rows are kept as they are; other
    input columns are ignored, whatever their names.
    """

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            names, scores, rejected = _name(model, batch.column(1))
            columns = [batch.column(0), pa.array(names, pa.string()), pa.array(scores), pa.array(rejected)]
            yield pa.RecordBatch.from_arrays(columns, [id_column, "lang_pred", "score", "rejected"])

    picked = documents.select(documents[id_column], documents[text_column].cast("string"))
    schema = f"`{id_column}` {picked.dtypes[0][1]}, lang_pred string, score double, rejected boolean"
    return picked.mapInArrow(name, schema)


def keep_identified(documents: DataFrame, model: LanguageModel | None, text_column: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text ``identify`` does not reject."""
    text = documents.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text=text):
            yield batch.filter(pa.array(~_name(model, batch.column(text))[2]))

    return documents.mapInArrow(keep, documents.schema)
