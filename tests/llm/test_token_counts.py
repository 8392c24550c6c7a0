"""Prefix token counts against encoding each prefix with the library."""

import os
import random

import pytest
import sentencepiece

from sirenscope.llm.token_counts import PrefixCounter, longest_within, prefix_counts, token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(MODEL, "rb") as file:
        return file.read()


def test_every_prefix_has_the_count_of_its_encoding(model):
    counter, library = PrefixCounter(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    letters, pick = list("abcdeéthin  ▁▁\n\t$#<>0日本語𝒳ß.,'\x00"), random.Random(1)
    made_up = ["".join(pick.choice(letters) for _ in range(pick.randrange(40))) for _ in range(400)]
    for text in [*made_up, " " * 50, "a" + " " * 40 + "b\n\n", "internationalization <s> </s>", "x" * 100]:
        counts = prefix_counts(counter.steps(text))
        assert counts.tolist() == [len(library.encode(text[:i])) for i in range(len(text) + 1)], repr(text)


def test_budget_questions(model):
    steps = PrefixCounter(model).steps("one two three four internationalization")
    counts = prefix_counts(steps)
    for budget in range(counts[-1] + 2):
        cut = longest_within(steps, budget)
        assert counts[cut] <= budget and (counts[cut + 1 :] > budget).all()


def test_odd_rows(spark, model):
    long = "word " * 30_000
    rows = [(1, None, "x"), (2, "", "x"), (3, long, "x"), (3, long, "x"), (None, "a b", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = sorted(((r.doc_id or 0, r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts(frame, model).collect()))
    count = len(library.encode(long))
    assert found == [(0, 3, 2, False), (1, 0, 0, False), (2, 0, 0, False)] + [(3, len(long), count, True)] * 2
    assert token_counts(frame.limit(0), model).collect() == []
