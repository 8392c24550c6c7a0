"""Packing: nothing lost, nothing overlapping, little waste."""

import numpy as np
from pyspark.sql import functions as F

from sirenscope.llm import packing, queries


def _check(rows, sizes: dict, lengths) -> float:
    """Every text is covered once and pieces fill their sequence from the start; returns the share of padding."""
    texts, sequences = {}, {}
    for r in rows:
        texts.setdefault(r[0], []).append((r.start, r.length))
        sequences.setdefault(r.sequence, []).append((r.place, r.length, r.sequence_length))
    assert set(texts) == set(sizes)
    for key, pieces in texts.items():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert ends[-1] == sizes[key] and [a for a, _ in sorted(pieces)] == [0, *ends[:-1]]
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n, _ in sorted(pieces)])
        assert [a for a, *_ in sorted(pieces)] == [0, *ends[:-1]]
        (length,) = {x for *_, x in pieces}
        assert length == min(x for x in lengths if x >= ends[-1])
    return 1 - sum(sizes.values()) / sum(pieces[0][2] for pieces in sequences.values())


def test_whole_table(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    sizes = {r.doc_id: len((r.text or "").encode()) + 1 for r in documents.collect()}
    assert _check(queries.packed_documents(spark, small_dir).collect(), sizes, (2048, 4096, 8192, 16384)) < 0.05


def test_several_lengths_waste_less_than_one(spark):
    sizes = np.random.default_rng(1).integers(1, 1000, 3000)
    waste = lambda lengths: 1 - sizes.sum() / sum(dict(zip(*(x.tolist() for x in packing.best_fit(sizes, lengths)[::2]))).values())
    assert waste((256, 512, 1024)) <= waste((1024,)) < 0.02
    # Without a fixed part short sequences are cheapest, with a large one long sequences are.
    final = lambda fixed: packing.best_fit(sizes, (256, 512, 1024), lambda n: packing.sequence_cost(n, fixed))[2]
    assert len(set(final(0))) > 1 and np.mean(final(10_000)) > np.mean(final(0))


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, 0, "x"), (3, -4, "x"), (4, 100_001, "x"), (5, 64, "x"), (None, 7, None)]
    frame = spark.createDataFrame(rows, "doc_id long, n long, length string")
    found = packing.pack_documents(frame, F.col("n"), (32, 64)).collect()
    assert _check(found, {1: 0, 2: 0, 3: 0, 4: 100_001, 5: 64, None: 7}, (32, 64)) < 0.01
    twice = packing.pack_documents(frame.union(frame), F.col("n"), (32, 64)).collect()
    assert len(twice) == 2 * len(found) and sum(r.length for r in twice) == 2 * 100_072
    assert packing.pack_documents(frame.limit(0), F.col("n")).collect() == []


def test_equal_ids_spread_over_all_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_ROWS", 500)
    for key in ("null", "7"):
        frame = spark.range(5000).selectExpr(f"cast({key} as long) as doc_id", "id % 50 + 1 as n")
        found = packing.pack_documents(frame, F.col("n"), (64, 128)).collect()
        groups = np.unique([r.sequence >> 32 for r in found], return_counts=True)[1]
        assert groups.sum() == 5000 and groups.max() < 700
