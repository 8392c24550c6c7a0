"""Top-k search against scoring every pair."""

import math

import numpy as np
import pytest

from sirenscope.llm import queries
from sirenscope.llm.impact_search import ImpactIndex, top_k


def _expected(vectors: dict[int, list[float]], asked, k: int) -> set:
    whole = {i: [math.floor(64 * x) for x in v] for i, v in vectors.items()}
    found = set()
    for q in filter(asked, whole):
        scores = sorted((-sum(map(int.__mul__, whole[q], v)), i) for i, v in whole.items() if i != q)
        found |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)}
    return found


def test_whole_table_against_every_pair(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()
    vectors = {r.vec_id: r.embedding for r in rows if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)}
    found = {tuple(r) for r in queries.nearest_vectors(spark, small_dir).collect()}
    assert found == _expected(vectors, lambda i: i % 20 == 0, 20)


def test_search_of_embeddings_stops_before_the_last_segment(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").where("vec_id < 4096").orderBy("vec_id").collect()
    ids, impacts = np.array([r.vec_id for r in rows]), np.floor(64 * np.array([r.embedding for r in rows], np.float64))
    index = ImpactIndex(ids, impacts)
    assert len(list(index.search(ids[::20], impacts[::20], 20))) == len(ids[::20])
    assert index.last_read < len(index.segments)


@pytest.mark.parametrize("shape", ["clustered", "sparse", "equal"])
def test_early_stops_lose_nothing(shape):
    random = np.random.default_rng(3)
    impacts = {
        "clustered": lambda: np.round(random.integers(-40, 40, (8, 32))[random.integers(0, 8, 600)] + random.normal(0, 2, (600, 32))),
        "sparse": lambda: np.round(random.exponential(6, (600, 32)) * (random.random((600, 32)) < 0.1)),
        "equal": lambda: np.repeat(random.integers(-9, 9, (3, 32)), 200, axis=0).astype(float),
    }[shape]()
    ids = np.arange(600) * 3
    for i, members, scores in ImpactIndex(ids, impacts).search(ids[:50], impacts[:50], 7):
        every = impacts @ impacts[i]
        order = [j for j in np.lexsort((ids, -every)) if j != i][:7]
        assert members.tolist() == order and scores.tolist() == every[order].tolist()


def test_odd_rows(spark):
    bad = [(1, None), (2, []), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 0.0]), (None, [1.0, 1.0])]
    good = [(0, [1.0, 0.5]), (20, [0.5, 0.5]), (6, [1.0, 0.5]), (6, [1.0, 0.5]), (7, [-1.0, 0.25]), (8, [1.0])]
    frame = spark.createDataFrame([(*r, 1) for r in bad + good], "vec_id long, embedding array<float>, score int")
    found = {tuple(r) for r in top_k(frame, lambda i: i % 20 == 0, k=3, indexed_block=2, query_block=1).collect()}
    assert found == _expected({i: v + [0.0] * (2 - len(v)) for i, v in good}, lambda i: i % 20 == 0, 3)
    assert top_k(frame.limit(0), lambda i: i % 20 == 0).collect() == []
    assert top_k(frame.where("vec_id = 0"), lambda i: i % 20 == 0).collect() == []
