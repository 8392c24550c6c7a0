"""Removal of repeated lines against doing it with plain dictionaries."""

import hashlib

import numpy as np

from sirenscope.llm import line_dedup, queries
from sirenscope.llm.line_dedup import LineShard, PerfectHash, drop_repeated_lines, index_lines

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _key(line: str) -> str:
    return line.strip(" \t\n\x0b\f\r").translate(LOWER)


def expected(rows, documents=3, letters=20) -> list:
    number = lambda doc_id: -(1 << 63) if doc_id is None else doc_id
    holders = {}
    for doc_id, text in rows:
        for key in {_key(x) for x in (text or "").split("\n")}:
            holders.setdefault(key, []).append(number(doc_id))
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        gone = [len(_key(x)) >= letters and len(holders[_key(x)]) >= documents and max(holders[_key(x)]) != number(doc_id) for x in lines]
        result.append((doc_id, "\n".join(x for x, lost in zip(lines, gone) if not lost), len(lines), sum(gone)))
    return sorted(result, key=str)


def test_whole_table(spark, small_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    found = sorted((tuple(r) for r in queries.documents_without_repeated_lines(spark, small_dir).collect()), key=str)
    want = [(i, lines, lost, hashlib.sha256(text.encode()).hexdigest()) for i, text, lines, lost in expected(rows)]
    assert found == sorted(want, key=str) and sum(r[2] for r in found) > 0


def test_odd_rows_in_many_shards(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 3)
    common = [f"this line number {i} is found in many documents" for i in range(20)]
    rows = [(i, "\n".join(["own line of document %d, and long enough" % i, *common[i % 5 : 5 + i % 7], "short"])) for i in range(30)]
    rows += [(7, None), (None, common[3]), (None, None), (40, ""), (41, "\n\n"), (42, " \t" + common[4].upper() + "\r\n" + common[4])]
    rows += [(43, "\n".join(common * 300)), (42, common[4]), (43, common[1]), (44, "x" * 300_000), (5, rows[5][1]), (5, rows[5][1])]
    frame = spark.createDataFrame([(*r, "other", 1) for r in rows], "doc_id long, text string, line string, digest int").repartition(5)
    index = index_lines(frame)
    assert index.count() > 1
    for least in (2, 3, 12):
        found = sorted((tuple(r) for r in drop_repeated_lines(frame, index, least).collect()), key=str)
        assert found == expected(rows, least)
    empty = frame.limit(0)
    assert drop_repeated_lines(empty, index_lines(empty)).collect() == []
    assert drop_repeated_lines(frame, index_lines(empty)).count() == len(rows)


def test_perfect_hash_numbers_without_gaps():
    hashes = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 50_000, np.uint64))
    assert sorted(PerfectHash.build(hashes).numbers(hashes).tolist()) == list(range(len(hashes)))
    shard = LineShard.unpack(LineShard(hashes, np.arange(len(hashes)), -np.arange(len(hashes))).pack())
    counts, last = shard.look_up(hashes)
    assert (counts == np.arange(len(hashes))).all() and (last == -counts).all()
    assert not shard.look_up(hashes + np.uint64(1 << 63))[0].any()
