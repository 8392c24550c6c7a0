"""Toxicity of texts, learned from document labels and located in sentences.

Labels say whether a document is toxic, not where.  A document is therefore a
bag of sentences: each sentence has a probability of its own, a logistic
function of its words, and the document is toxic if any sentence is
(noisy-or).  Training moves the sentence scores through that formula, so blame
settles on the sentences that toxic documents have and clean ones lack.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenscope.llm.arrow_text import slices
from sirenscope.llm.word_hashes import Words, column_bytes, sums

BUCKET_BITS = 22
BEGINNINGS = (4, 5, 6)

_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = False
_STOPS = np.zeros(256, bool)
_STOPS[list(b".!?\n")] = True


class _Sentences:
    """Word features of all sentences of a column of texts.

    ``features`` has a row per word: buckets of the word and of its first bytes,
    so that inflected forms share what is learned.  Bucket 0 means "none".
    Sentence j has the words ``edges[j]`` to ``edges[j + 1]``; text i has the
    sentences ``texts[i]`` to ``texts[i + 1]``.
    """

    def __init__(self, column: pa.Array):
        self.words = words = Words(column, _BETWEEN)
        bucket = lambda hashes: (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
        columns = [bucket(words.hashes)]
        for size in BEGINNINGS:
            longer = words.ends - words.starts > size
            ends = np.where(longer, words.starts + size, words.ends)
            columns.append(bucket(words.parts(words.starts, ends) + np.uint64(size)) * longer)
        self.features = np.stack(columns, axis=1)
        # A word said again and again tells no more than once.
        self.features[1:][words.hashes[1:] == words.hashes[:-1]] = 0
        stops = np.cumsum(_STOPS[words.data], dtype=np.int64)[words.starts]
        first = np.ones(len(stops) + 1, bool)
        first[1:-1] = stops[1:] != stops[:-1]
        first[words.edges] = True
        self.edges = np.flatnonzero(first)
        self.texts = np.searchsorted(self.edges, words.edges)


def _chance(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.minimum(scores, 25)))


@dataclass(frozen=True)
class ToxicityModel:
    """The few features that speak for toxicity, their weights, and every sentence's bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def table(self) -> np.ndarray:
        """Weights of all buckets."""
        table = np.zeros(1 << BUCKET_BITS, np.float32)
        table[self.features] = self.weights
        return table

    def sentence_chances(self, sentences: _Sentences, table: np.ndarray) -> np.ndarray:
        """Each sentence's chance to be toxic; 0 without a feature that speaks for it,
        so that length alone never condemns a text."""
        scores = sums(sum(table[column] for column in sentences.features.T).astype(np.float64), sentences.edges)
        return np.where(scores != 0, _chance(scores + self.bias), 0.0)


def _any(chances: np.ndarray, sentences: _Sentences) -> np.ndarray:
    """Noisy-or: each text's chance that any of its sentences is toxic."""
    return 1 - np.exp(sums(np.log1p(-chances), sentences.texts))


def _telling(examples: list[np.ndarray], labels: np.ndarray, least_sigmas: float) -> np.ndarray:
    """Features that toxic texts hold more often than chance explains, by ``least_sigmas``."""
    held, held_toxic = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for example, toxic in zip(examples, labels):
        features = np.unique(example)
        held[features] += 1
        held_toxic[features] += toxic
    share = labels.mean()
    excess = (held_toxic - share * held) / np.sqrt(np.maximum(held, 1) * share * (1 - share) + 1e-9)
    excess[0] = 0
    return np.flatnonzero(excess > least_sigmas)


def train(
    texts: list[str], labels: list[int], epochs: int = 40, rate: float = 0.4, least_sigmas: float = 4.5, seed: int = 11
) -> ToxicityModel:
    """Fit word weights through the noisy-or by stochastic gradient descent.

    Only features that are clearly more frequent in toxic texts get a weight.
    Steps shrink with what a feature has moved before, so that frequent words
    settle quickly and rare ones cannot jump.  Without texts of both labels
    nothing can be told apart, and every score will be 0.
    """
    if len(set(labels)) < 2:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0, np.float32), -np.inf)
    labels = np.asarray(labels, np.int64)
    # Of a text only its features and the edges of its sentences are kept, which take little memory.
    examples = [(x.features, x.edges) for x in (_Sentences(pa.array([text])) for text in texts)]
    features = _telling([x for x, _ in examples], labels, least_sigmas)
    place = np.full(1 << BUCKET_BITS, -1, np.int32)
    place[features] = np.arange(len(features))
    bags = []
    for (found, edges), toxic in zip(examples, labels):
        words, kinds = np.nonzero(place[found] >= 0)
        sentence, local = np.unique(np.searchsorted(edges, words, "right"), return_inverse=True)
        if len(sentence):
            bags.append((place[found[words, kinds]], local, len(sentence), toxic))
    weights, moved = np.zeros(len(features)), np.full(len(features), 1e-2)
    bias, bias_moved = -5.0, 1.0
    random = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in random.permutation(len(bags)):
            told, local, count, toxic = bags[i]
            chances = _chance(np.bincount(local, weights[told], count) + bias)
            clean = np.exp(np.log1p(-chances).sum())
            # How the log-loss of the whole text changes with each sentence's score.
            scale = -clean / max(1 - clean, 1e-9) if toxic else 1.0
            slope = np.bincount(told, scale * chances[local], len(features))[told]
            moved[told] += slope**2
            weights[told] -= rate * slope / np.sqrt(moved[told])
            slope = scale * chances.sum()
            bias_moved += slope**2
            bias -= rate * slope / np.sqrt(bias_moved)
    return ToxicityModel(features, weights.astype(np.float32), float(bias))


def learn(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    sampled_texts: int = 6_000,
    longest: int = 12_000,
) -> ToxicityModel:
    """Train on a sample of about ``sampled_texts`` labelled texts, a third of them toxic.

    ``labels`` has ids and labels (1: toxic, 0: clean; others are left out).  The
    sample takes whole texts of up to ``longest`` characters, so the driver
    receives a bounded amount whatever the tables' size.
    """
    marked = labels.select(labels[id_column].alias("id"), labels[label_column].alias("toxic")).where("toxic in (0, 1)")
    counts = {r.toxic: r["count"] for r in marked.groupBy("toxic").count().collect()}
    clean, toxic = (sampled_texts * part / 3 / counts.get(label, 1) for label, part in ((0, 2), (1, 1)))
    chance = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / (1 << 20)
    picked = marked.where(chance < F.when(F.col("toxic") == 1, toxic).otherwise(clean))
    texts = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text"))
    rows = texts.where(F.length("text").between(1, longest)).join(F.broadcast(picked), "id").select("text", "toxic")
    found = sorted((r.text, r.toxic) for r in rows.distinct().collect())
    return train([text for text, _ in found], [toxic for _, toxic in found])


def score_documents(
    documents: DataFrame,
    model: ToxicityModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    least_score: float = 0.7,
) -> DataFrame:
    """Score every whole text and name its offending sentences.

    Returns the id column, ``score`` (chance that the text is toxic),
    ``predicted`` (1 from ``least_score`` on, else 0) and ``offending`` (the
    sentences of a predicted text that are more likely toxic than not, or its
    likeliest one).  A text that is null or without a word has score 0.  Null
    ids and repeated rows are kept as they are; other input columns are ignored,
    whatever their names.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.table()
        for batch in slices(batches):
            sentences = _Sentences(batch.column(1))
            chances = model.sentence_chances(sentences, table)
            scores = _any(chances, sentences)
            raw, _ = column_bytes(batch.column(1))
            starts = sentences.words.starts[sentences.edges[:-1]]
            ends = sentences.words.ends[sentences.edges[1:] - 1]
            offending: list[list[str]] = [[] for _ in scores]
            for i in np.flatnonzero(scores >= least_score):
                own = np.arange(sentences.texts[i], sentences.texts[i + 1])
                worst = own[chances[own] >= min(0.5, chances[own].max())]
                offending[i] = [raw[starts[j] : ends[j]].tobytes().decode() for j in worst]
            columns = [
                batch.column(0),
                pa.array(scores),
                pa.array((scores >= least_score).astype(np.int32)),
                pa.array(offending, pa.list_(pa.string())),
            ]
            yield pa.RecordBatch.from_arrays(columns, [id_column, "score", "predicted", "offending"])

    picked = documents.select(documents[id_column], documents[text_column].cast("string"))
    schema = f"`{id_column}` {picked.dtypes[0][1]}, score double, predicted int, offending array<string>"
    return picked.mapInArrow(score, schema)


def keep_clean(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text", least_score: float = 0.7
) -> DataFrame:
    """The rows, with all their columns, whose text scores below ``least_score``."""
    text = documents.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.table()
        for batch in slices(batches, text=text):
            sentences = _Sentences(batch.column(text))
            yield batch.filter(pa.array(_any(model.sentence_chances(sentences, table), sentences) < least_score))

    return documents.mapInArrow(keep, documents.schema)
