"""Spelling variants against comparing every pair of words."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sirenscope.llm.spelling_variants import group_variants, letter_runs, pivots


def _one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def expected(words, letters=7, times=2, ratio=10) -> set:
    counts = {w: n for w, n in Counter(words).items() if w is not None and len(w) >= letters and n >= times}
    near = {w: [x for x in counts if _one_apart(w, x)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best is not None and counts[best] >= ratio * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def _found(spark, words, **options) -> list:
    frame = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    return [tuple(r) for r in group_variants(frame, **options).collect()]


@pytest.mark.parametrize("letters", ["ab", "abcdefgh", "éèxyzœ日本"])
def test_against_every_pair(spark, letters):
    random.seed(len(letters))
    base = ["".join(random.choices(letters, k=random.randint(4, 12))) for _ in range(60)]
    words = base[:10] * 40
    for word in base * 8:
        place = random.randrange(len(word))
        words += [word[:place] + random.choice([word[place:], word[place + 1 :], random.choice(letters) + word[place:]])] * random.randint(1, 4)
    found = _found(spark, words, least_letters=4, ratio=3)
    assert set(found) == expected(words, 4, 2, 3) and len(found) == len(set(found))


def test_forms_are_followed_to_the_root(spark):
    words = ["colouring"] * 2_000 + ["colourng"] * 150 + ["colorng"] * 12 + ["clorng"] * 1 + ["colouringg"] * 200
    found = {r[0]: r[1:3] for r in _found(spark, words, least_times=1, least_letters=6)}
    assert found["clorng"] == ("colorng", "colouring")
    assert found["colorng"] == ("colourng", "colouring")
    assert found["colouringg"] == ("colouring", "colouring")
    assert found["colouring"] == (None, "colouring")


def test_pivots_share_no_letter_and_are_cheapest():
    grams = [(0, 5), (1, 1), (2, 2), (5, 9)]
    assert pivots(grams) == [(0, 5), (2, 2)]
    assert pivots([(0, 1), (1, 1), (2, 1)]) == [(0, 1), (2, 1)]


def test_runs_and_odd_rows(spark):
    texts = [None, "", "12 \n", "Straße, COOPÉRATION coopÉration it's", "x" * 50_000]
    frame = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, other string")
    found = Counter(r.word for r in letter_runs(frame).select("word").collect())
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    assert found == Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    long = ["x" * 50_000] * 2 + ["x" * 50_001] * 30 + [None] * 3 + ["short"] * 5
    assert set(_found(spark, long)) == expected(long)
    assert _found(spark, [None]) == []
    with pytest.raises(ValueError):
        group_variants(frame.withColumn("word", F.col("text")), least_letters=3)


def test_whole_table(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet").where("doc_id < 150")
    words = letter_runs(documents).select("word")
    assert {tuple(r) for r in group_variants(words).collect()} == expected([r.word for r in words.collect()])


def test_long_words(spark):
    random.seed(8)
    words = []
    for length in (253, 254, 255, 256, 257, 600):
        word = "".join(random.choices("abc", k=length))
        words += [word] * 40 + ["y" * length] * 3
        for place in (0, 1, length // 2 - 1, length // 2, length - 1):
            words += [word[:place] + x + word[place + cut :] for x, cut in (("", 1), ("z", 0), ("z", 1)) for _ in range(2)]
    assert set(_found(spark, words)) == expected(words)
