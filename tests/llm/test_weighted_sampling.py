"""Fingerprints: agreement with exact similarity, the edits, and odd rows."""

import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow as pa

from sirenscope.llm import queries
from sirenscope.llm.weighted_sampling import fingerprint_edits, fingerprints, likeness, signatures


def _similarity(one: str, other: str) -> float:
    weights = [{w: 1 + math.log(n) for w, n in Counter(t.encode().lower().split()).items()} for t in (one, other)]
    words = set(weights[0]) | set(weights[1])
    part = lambda pick: sum(pick(x.get(w, 0) for x in weights) for w in words)
    return part(min) / part(max)


def test_samples_agree_as_often_as_texts_are_alike():
    base = [f"word{i}" for i in range(300)]
    for share in (0.1, 0.5, 0.9):
        cut = int(300 * share)
        texts = [" ".join(base + base[:40]), " ".join(base[:cut] * 2 + [f"other{i}" for i in range(300 - cut)])]
        found = []
        for salt in range(30):  # other words each time, to average over many samples
            one, other = signatures(pa.array([t.replace("o", f"o{salt}") for t in texts]))
            found.append((one == other).mean())
        assert abs(np.mean(found) - _similarity(*texts)) < 0.03


def _expected(rows: dict[int, str]) -> dict:
    order = sorted(rows, reverse=True)
    found = {}
    for key, after in zip(order, order[1:] + order[:1]):
        text, third = rows[key], len(rows[key]) // 3
        found[key] = text[: len(text) - third] + rows[after][:third], rows[after]
    return found


def test_edits_of_the_whole_table(spark, small_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    found = queries.document_fingerprints(spark, small_dir).collect()
    expected = _expected(texts)
    prints = {r.doc_id: r.fingerprint for r in found}
    assert len(found) == len(texts) == len(prints)
    for r in found:
        edited, after = expected[r.doc_id]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and r.n_chars == len(texts[r.doc_id])
        assert r.near_edited == likeness(r.fingerprint, r.edited_fingerprint)
        assert after != texts[r.doc_id] or r.near_next == 1
    assert np.mean([r.near_edited > r.near_next for r in found]) > 0.95
    assert {r.doc_id: r.fingerprint for r in fingerprints(spark.read.parquet(f"{small_dir}/documents.parquet")).collect()} == prints


def test_odd_rows(spark):
    rows = [(5, None, 1), (7, "", 1), (9, "One two  THREE", 1), (11, "one TWO three\n", 1), (13, "x " * 60_000, 1), (None, "lost", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_chars int")
    found = {r.doc_id: r for r in fingerprint_edits(frame).collect()}
    assert set(found) == {5, 7, 9, 11, 13}
    assert found[9].fingerprint == found[11].fingerprint and found[5].fingerprint == found[7].fingerprint
    assert (found[11].near_next, found[7].near_next, found[9].near_next) == (1, 1, 0)
    alone = fingerprint_edits(frame.where("doc_id = 9")).collect()
    assert [(r.doc_id, r.near_next) for r in alone] == [(9, 1)]
    assert fingerprint_edits(frame.limit(0)).collect() == []
    assert len(fingerprint_edits(frame.union(frame)).collect()) == 10
