"""Near-duplicate groups against comparing every pair of texts."""

import random

import pytest

from sirenscope.llm import ngram_join, queries


def _expected(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int, int]]:
    sets = {}
    for key, text in rows:
        words = (text or "").encode().lower().split()
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    holders = {}
    for key, own in sets.items():
        for shingle in own:
            holders.setdefault(shingle, []).append(key)
    label, links = {key: key for key in sets}, dict.fromkeys(sets, 0)

    def root(key):
        while label[key] != key:
            key = label[key]
        return key

    for key, own in sets.items():
        for other in {x for shingle in own for x in holders[shingle] if x < key}:
            if 100 * len(own & sets[other]) >= 75 * len(own | sets[other]):
                a, b = sorted((root(key), root(other)))
                label[b] = a
                links[key] += 1
                links[other] += 1
    return {key: (len(own), root(key), links[key]) for key, own in sets.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_whole_table_against_every_pair(spark, data_root, folder):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()]
    found = {r[0]: tuple(r[1:]) for r in queries.near_duplicate_documents(spark, f"{data_root}/{folder}").collect()}
    assert found == _expected(rows)


def test_large_groups_of_near_copies(spark, monkeypatch):
    """Chains of edits, a passage that most texts share, and small limits, so that every branch runs."""
    for name, value in (("FREQUENT", 6), ("SENT_SINGLY", 3), ("BLOCK", 16)):
        monkeypatch.setattr(ngram_join, name, value)
    pick = random.Random(9)
    word = lambda: f"w{pick.randrange(5000)}"
    passage, rows = [word() for _ in range(60)], []
    for size in (30, 80, 200, 600):
        base = [word() for _ in range(size)]
        for _ in range(60):
            text = base.copy()
            for _ in range(pick.randrange(max(2, size // 25))):
                text[pick.randrange(size)] = word()
            rows.append(text + passage * (pick.random() < 0.4))
    rows = [(i * 7, " ".join(text)) for i, text in enumerate(rows)]
    found = {r[0]: tuple(r[1:]) for r in ngram_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()}
    expected = _expected(rows)
    assert found == expected and len({x[1] for x in expected.values()}) < 200


def test_odd_rows(spark):
    long = " ".join(str(i) for i in range(60_000))
    rows = [(9, None), (8, ""), (7, " \n"), (6, "One two"), (5, "one  TWO"), (4, "two one"), (12, long), (11, long + " x"), (None, "one two")]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_shingles int")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in ngram_join.near_duplicate_groups(frame).collect()}
    assert found == _expected([r for r in rows if r[0] is not None])
    assert ngram_join.near_duplicate_groups(frame.limit(0)).collect() == []
    assert len(ngram_join.near_duplicate_groups(frame.union(frame)).collect()) == 16


def test_low_threshold_links_frequent_shingles(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "FREQUENT", 1)
    pick, texts = random.Random(5), []
    for family in range(40):
        words = [f"f{family}w{i}" for i in range(600)]
        size = pick.choice([64, pick.randint(20, 250)])
        texts += [" ".join(words[:n]) for n in (size, pick.choice([2 * size, 2 * size + 1]))]
    sets = [set(x.split()) for x in texts]
    label = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if 2 * len(one & other) >= len(one | other):
                label = [min(label[i], label[j]) if x in (label[i], label[j]) else x for x in label]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = ngram_join.near_duplicate_groups(frame, words=1, percent=50).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(label))
