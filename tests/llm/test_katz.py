"""Katz model: counts and base scores against plain counting, normalisation, odd rows."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from sirenscope.llm import katz, queries


def _tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def test_whole_table(spark, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    held_out = {key for key in texts if zlib.crc32(str(key).encode()) % 7 == 2}
    counts = Counter(token for key, text in texts.items() if key not in held_out for token in _tokens(text))
    every, spread = sum(counts.values()), sum(counts.values()) + len(counts) + 1
    found = queries.document_probabilities(spark, small_dir).collect()
    assert {r.doc_id for r in found} == set(texts) and len(found) == len(texts)
    for r in found:
        tokens = _tokens(texts[r.doc_id])
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id in held_out, len(tokens), every)
        assert r.n_known == sum(counts[x] > 0 for x in tokens)
        assert r.base_score == pytest.approx(sum(math.log10((counts[x] + 1) / spread) for x in tokens))
    assert sum(r.score for r in found if r.held_out) > 0.9 * sum(r.base_score for r in found if r.held_out)


def _plain_model(texts: list[str]):
    """Katz probabilities of a word after another, over dicts of all words and all pairs."""
    pairs = Counter(pair for text in texts for pair in zip([b"", *_tokens(text)], _tokens(text)))
    words = Counter(token for text in texts for token in _tokens(text))
    one, two = (katz.discounts(Counter(x.values())) for x in (words, pairs))
    kept = lambda count, factors: count * factors[min(count, katz.RELIABLE + 1)]
    freed = sum(words.values()) - sum(kept(x, one) for x in words.values())
    every = sum(words.values())
    alone = lambda word: (kept(words[word], one) if word in words else freed / len(words)) / every
    after = {}
    for (before, word), count in pairs.items():
        after.setdefault(before, {})[word] = count
    sums = {x: (sum(y.values()), sum(kept(z, two) for z in y.values()), sum(map(alone, y))) for x, y in after.items()}

    def probability(before: bytes, word: bytes) -> float:
        if before not in after:
            return alone(word)
        seen, (total, held, others) = after[before], sums[before]
        rest = max(1 - held / total, 1 / (total + 1))
        if word in seen:
            return (1 - rest) * kept(seen[word], two) / held
        return rest * alone(word) / (1 - others)

    return words, probability


@pytest.mark.parametrize("carried", [50, katz.CARRIED])
def test_every_pair_counts(spark, monkeypatch, carried):
    monkeypatch.setattr(katz, "CARRIED", carried)
    pick = np.random.default_rng(2)
    words = [f"w{min(int(x), 9000)}" for x in pick.zipf(1.2, 30_000)]
    texts = [" ".join(words[i : i + 100]) for i in range(0, len(words), 100)]
    counts, probability = _plain_model(texts[:200])
    for before in (b"", b"w1", b"w7", texts[0].split()[-1].encode(), b"unheard"):
        heard = sum(probability(before, word) for word in counts)
        assert heard + len(counts) * probability(before, b"unheard") == pytest.approx(1)
    model = katz.learn(spark.createDataFrame([(x,) for x in texts[:200]], "text string"))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.score for r in katz.score_documents(frame, model).collect()}
    for i, text in enumerate(texts):
        tokens = _tokens(text)
        assert found[i] == pytest.approx(sum(math.log10(probability(*x)) for x in zip([b"", *tokens], tokens)))


def test_pairs_of_rare_words(spark):
    texts = [f"a{i} b{i}" for i in range(3000)] * 2
    model = katz.learn(spark.createDataFrame([(x,) for x in texts], "text string"))
    frame = spark.createDataFrame([(1, "a2900 b2900"), (2, "a2900 b2901")], "doc_id long, text string")
    found = {r.doc_id: r.score for r in katz.score_documents(frame, model).collect()}
    assert found[1] > found[2] + 1


def test_pairs_seen_in_training_are_likelier(spark):
    texts = ["new york is far"] * 30 + ["old york is near"] * 3 + [f"word{i} and word{i + 1}" for i in range(60)]
    model = katz.learn(spark.createDataFrame([(x,) for x in texts], "text string"))
    rows = [(1, "new york"), (2, "york new"), (3, "unheard unseen"), (4, None), (5, ""), (5, ""), (None, "NEW\tyork"), (6, "far " * 50_000)]
    frame = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, score double")
    found = {r.doc_id: r for r in katz.score_documents(frame, model).collect()}
    assert found[1].score > found[2].score > found[3].score and found[None].score == pytest.approx(found[1].score)
    assert (found[3].n_known, found[4].n_tokens, found[6].n_tokens) == (1, 1, 50_001)
    assert found[4].score == found[5].score and katz.score_documents(frame, model).count() == len(rows)
    assert katz.score_documents(frame.limit(0), model).collect() == []
    untaught = katz.score_documents(frame, katz.learn(frame.limit(0))).collect()
    assert len(untaught) == len(rows) and all(math.isfinite(r.score) and r.n_known == 0 for r in untaught)
