"""Groups of near-duplicate texts by an exact similarity join on word shingles.

Two texts are linked when the Jaccard similarity of their sets of word n-grams
reaches a threshold.  All linked pairs are found, in four steps.

1. Every shingle is counted over all texts.  Shingles travel packed: a slice of
   texts sends each part of the hash range one array.  A shingle that one text
   alone has cannot match, so only the others come back to their slice.
2. Each text sorts its shingles, rare ones first, and indexes a prefix long
   enough that linked texts must meet in it.  Rare shingles are indexed alone.
   Frequent ones are indexed in pairs, for which the prefix is extended: a text
   divides them into as many classes as the extension is long, so linked texts
   must share two of one class.
3. Texts that meet in the index form clusters.
4. Within a cluster all texts are compared exactly, block by block.

Texts with equal shingle sets are one node throughout and are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenscope.llm.arrow_text import slices
from sirenscope.llm.word_hashes import Words, mix, sums
from sirenscope.operators.graph import component_roots
from sirenscope.session import cut_lineage

#: A shingle of more texts than this is indexed in pairs.
FREQUENT = 64
#: A shingle that more texts of a slice have than this is sent once, with their number.
SENT_SINGLY = 32
#: Texts compared in one task at a time.
BLOCK = 512

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)


def shingles(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, ascending within each, and where each text's begin and end.

    A text with fewer words than a shingle has one shingle of all its words.
    """
    found = Words(column)
    counts = np.diff(found.edges)
    rows = np.repeat(np.arange(len(counts)), counts)
    last = found.edges[1:][rows]
    first = found.edges[:-1][rows]
    at = np.arange(len(rows))
    begins = (at + words <= last) | (at == first)
    at, last, rows = at[begins], last[begins], rows[begins]
    hashes = np.zeros(len(at), np.uint64)
    padded = np.concatenate([found.hashes, np.zeros(words, np.uint64)])
    for i in range(words):
        hashes = hashes * _MULTIPLIER + np.where(at + i < last, padded[at + i], np.uint64(0))
    hashes = mix(hashes)
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], np.searchsorted(rows[new], np.arange(len(counts) + 1))


def _nodes(hashes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """One number for each set of shingles."""
    return (mix(sums(mix(hashes + np.uint64(1)), edges) + np.diff(edges).astype(np.uint64)) >> np.uint64(1)).astype(np.int64)


def _new(*keys: np.ndarray) -> np.ndarray:
    """Where sorted rows differ from the one before."""
    found = np.ones(len(keys[0]), bool)
    found[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return found


_SENT = "slice long, part long, hashes binary, texts binary, times binary, ids binary, nodes binary, sizes binary, lists binary"
_SENT_SCHEMA = pa.schema([(x.split()[0], pa.int64() if x.endswith("long") else pa.binary()) for x in _SENT.split(", ")])
_INDEXED = "id long, node long, size long, key long, pair boolean"
_INDEXED_NAMES = [x.split()[0] for x in _INDEXED.split(", ")]


def _rows(rows: list[tuple]) -> pa.Table:
    columns = zip(*rows) if rows else [[]] * len(_SENT_SCHEMA)
    return pa.Table.from_arrays([pa.array(x, kind) for x, kind in zip(columns, _SENT_SCHEMA.types)], schema=_SENT_SCHEMA)


def _send(words: int, parts: int):
    """Step 1a: for each slice one row per part of the hash range, and one that describes its texts.

    Within a part 32 bits of a hash are kept.  Shingles that become equal by that
    are counted and indexed as one, which can only add texts to compare.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(slices(batches, most=3 << 20)):
            hashes, edges = shingles(batch.column(1), words)
            sizes, nodes = np.diff(edges), _nodes(hashes, edges)
            texts = np.repeat(np.arange(len(sizes), dtype=np.uint32), sizes)
            keys = (hashes >> np.uint64(32)) % np.uint64(parts) << np.uint64(32) | hashes & _LOW
            order = np.lexsort((texts, keys))
            keys, texts = keys[order], texts[order]
            once = _new(keys, texts)
            keys, texts = keys[once], texts[once]
            starts = np.flatnonzero(_new(keys)) if len(keys) else np.zeros(0, np.int64)
            times = np.diff(np.append(starts, len(keys)))
            # Of a frequent shingle only the first entry goes out; its texts stay in the slice's own row.
            many = np.repeat(times > SENT_SINGLY, times)
            lists = np.stack([keys[many], texts[many].astype(np.uint64)])
            kept, alone = ~many, np.ones(len(keys), np.uint32)
            kept[starts], alone[starts] = True, np.where(times > SENT_SINGLY, times, 1)
            keys, texts, alone = keys[kept], texts[kept], alone[kept]
            # In the order of texts their numbers take little room.
            order = np.lexsort((texts, keys >> np.uint64(32)))
            keys, texts, alone = keys[order], texts[order], alone[order]
            cuts = np.searchsorted(keys >> np.uint64(32), np.arange(parts + 1, dtype=np.uint64))
            low = (keys & _LOW).astype(np.uint32)
            rows = [
                (first + number, part, low[a:b].tobytes(), texts[a:b].tobytes(), alone[a:b].tobytes(), *[None] * 4)
                for part, (a, b) in enumerate(zip(cuts, cuts[1:]))
                if b > a
            ]
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            rows.append((first + number, number % parts, *[None] * 3, *(x.tobytes() for x in (ids, nodes, sizes, lists))))
            yield from _rows(rows).to_batches()

    return send


def _count(rows: pa.Table) -> pa.Table:
    """Step 1b: over one part of the hash range, keep the shingles of several texts; ``times`` becomes their number."""
    sent = rows.filter(rows["hashes"].is_valid())
    entries = list(zip(*(sent[name].to_pylist() for name in ("slice", "part", "hashes", "texts", "times"))))
    found = []
    if entries:
        hashes, times = (np.frombuffer(b"".join(x[i] for x in entries), np.uint32) for i in (2, 4))
        _, places = np.unique(hashes, return_inverse=True)
        counts, at = np.bincount(places, times).astype(np.uint32)[places], 0
        for name, part, own, texts, _ in entries:
            own, texts = np.frombuffer(own, np.uint32), np.frombuffer(texts, np.uint32)
            count, at = counts[at : at + len(own)], at + len(own)
            shared = count > 1
            if shared.any():
                found.append((name, part, *(x[shared].tobytes() for x in (own, texts, count)), *[None] * 4))
    return pa.concat_tables([rows.filter(rows["ids"].is_valid()).cast(_SENT_SCHEMA), _rows(found)])


def _classes(sizes: np.ndarray) -> np.ndarray:
    """Number of classes for frequent shingles: a power of two that grows with the set."""
    return 1 << np.maximum(0, np.floor(np.log2(np.maximum(sizes, 16) / 16))).astype(np.int64)


def _index(percent: int):
    """Step 2: index keys of each text of a slice, and one row without a key per text."""

    def index(rows: pa.Table) -> pa.Table:
        head = rows.filter(rows["ids"].is_valid())
        ids, nodes, sizes = (np.frombuffer(head[name][0].as_py(), np.int64) for name in ("ids", "nodes", "sizes"))
        listed, members = np.frombuffer(head["lists"][0].as_py(), np.uint64).reshape(2, -1)
        told = rows.filter(rows["hashes"].is_valid())
        hashes, texts, times = (np.frombuffer(b"".join(told[name].to_pylist()), np.uint32) for name in ("hashes", "texts", "times"))
        parts = np.repeat(told["part"].to_numpy(), [len(x) // 4 for x in told["hashes"].to_pylist()]).astype(np.uint64)
        hashes = parts << np.uint64(32) | hashes
        # Put the texts of frequent shingles back in the place of their single entry.
        apart = np.isin(hashes, listed)
        order = np.argsort(hashes[apart])
        number = times[apart][order][np.searchsorted(hashes[apart][order], listed)]
        hashes = np.concatenate([hashes[~apart], listed])
        texts = np.concatenate([texts[~apart], members.astype(np.uint32)]).astype(np.int64)
        times = np.concatenate([times[~apart], number])
        order = np.lexsort((hashes, times, texts))
        hashes, texts, times = hashes[order], texts[order], times[order]
        edges = np.searchsorted(texts, np.arange(len(ids) + 1))
        # Shingles of one text alone come first in the order and take up room in the prefix.
        place = np.arange(len(texts)) - edges[texts] + (sizes - np.diff(edges))[texts]
        spare = sizes + (-percent * sizes // 100)  # size less the least overlap of a link
        rare = times <= FREQUENT
        keys, owners, paired = [], [], []
        low, high = _classes(sizes * percent // 100), _classes(-(-sizes * 100 // percent))
        # Linked texts may differ in size, so each serves the class numbers of all its partners.
        for doubled in range(int(np.log2(high // low).max(initial=0)) + 1):
            classes = low << doubled
            inside = (place < (spare + classes + 1)[texts]) & (classes <= high)[texts]
            alone = inside & rare
            keys.append(mix(hashes[alone]))
            owners.append(texts[alone])
            paired.append(np.zeros(alone.sum(), bool))
            own, own_hashes = texts[inside & ~rare], hashes[inside & ~rare]
            group = (own_hashes % classes[own].astype(np.uint64)).astype(np.int64)
            order = np.lexsort((own_hashes, group, own))
            own, own_hashes, group = own[order], own_hashes[order], group[order]
            salt = classes[own].astype(np.uint64)
            apart = 1
            while apart < len(own):
                same = (own[apart:] == own[:-apart]) & (group[apart:] == group[:-apart])
                if not same.any():
                    break
                keys.append(mix(mix(own_hashes[:-apart][same]) + own_hashes[apart:][same] * _MULTIPLIER + salt[apart:][same]))
                owners.append(own[apart:][same])
                paired.append(np.ones(same.sum(), bool))
                apart += 1
        keys, owners, paired = map(np.concatenate, (keys, owners, paired))
        # Equal texts of a slice speak once.
        order = np.lexsort((nodes[owners], keys))
        keys, owners, paired = keys[order], owners[order], paired[order]
        once = _new(keys, nodes[owners])
        keys, owners, paired = (keys[once] >> np.uint64(1)).astype(np.int64), owners[once], paired[once]
        every = pa.table([ids, nodes, sizes, pa.nulls(len(ids), pa.int64()), pa.nulls(len(ids), pa.bool_())], _INDEXED_NAMES)
        return pa.concat_tables([every, pa.table([ids[owners], nodes[owners], sizes[owners], keys, paired], _INDEXED_NAMES)])

    return index


def _links(percent: int):
    """Step 4: compare the texts of one or two blocks of a cluster.

    Returns for each linked text how many others it is linked with and, in
    ``dst``, a text of its group (itself, if no other stands for the group).
    """

    def links(rows: pa.Table) -> pa.Table:
        nodes, once = np.unique(rows["node"].to_numpy(), return_index=True)
        ids, copies, own = (rows[name].to_numpy()[once] for name in ("id", "copies", "own"))
        sets = [np.frombuffer(x, np.uint64) for x in rows["set"].take(once).to_pylist()]
        sizes = np.array([len(x) for x in sets])
        owners, hashes = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
        order = np.argsort(hashes, kind="stable")
        owners, hashes = owners[order], hashes[order]
        column = np.cumsum(_new(hashes)) - 1
        shared = np.bincount(column)[column] > 1
        owners, column = owners[shared], np.unique(column[shared], return_inverse=True)[1]
        # Sets as rows of zeros and ones: their products are the sizes of the intersections.
        common, width = np.zeros((len(sets), len(sets)), np.float32), 8192
        for at in range(0, column.max(initial=-1) + 1, width):
            a, b = np.searchsorted(column, [at, at + width])
            held = np.zeros((len(sets), column[b - 1] - at + 1), np.float32)
            held[owners[a:b], column[a:b] - at] = 1
            common += held @ held.T
        common[np.diag_indices(len(sets))] = sizes
        common = common.astype(np.int64)
        linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
        label, new = None, np.arange(len(sets))
        while label is None or (new != label).any():
            label = new
            new = np.where(linked, label, len(sets)).min(axis=1)
            new = np.minimum(new, label)
        # Pairs within a block are counted where it meets itself.
        counted = linked & ((own[:, None] != own) | (rows["one"][0] == rows["two"][0]))
        counted[np.diag_indices(len(sets))] = False
        partners = counted @ copies
        kept = (partners > 0) | (label != np.arange(len(sets)))
        content = [ids[kept], nodes[kept], ids[label[kept]], nodes[label[kept]], partners[kept]]
        return pa.table(content, ["src_id", "src_node", "dst_id", "dst_node", "partners"])

    return links


def near_duplicate_groups(
    documents: DataFrame,
    words: int = 5,
    percent: int = 75,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group texts whose shingle sets have a Jaccard similarity of ``percent`` or more, directly or through others.

    Returns the id column (long), ``n_shingles``, ``component_id``, the smallest
    id of the text's group, and ``n_links``, the number of other rows whose text
    is that similar to this one itself.  A text that is null or has no word has no
    shingle and is alone, except for rows of its own id.  Rows with a null id are
    left out; repeated rows are kept.  Other input columns are ignored, whatever
    their names.
    """
    parts = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    picked = documents.select(documents[id_column].cast("long").alias("id"), documents[text_column].alias("text"))
    picked = picked.where("id is not null")
    sent = picked.mapInArrow(_send(words, parts), _SENT)
    counted = sent.groupBy("part").applyInArrow(_count, _SENT)
    indexed = cut_lineage(counted.groupBy("slice").applyInArrow(_index(percent), _INDEXED))
    texts = indexed.where("key is null").select("id", "node", "size")

    keys = indexed.where("key is not null").select("key", "pair", "node")
    first = keys.groupBy("key", "pair").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first <> last")
    meetings = keys.join(first, ["key", "pair"]).where("node <> first").select(F.col("node").alias("src"), F.col("first").alias("dst"))
    roots = component_roots(meetings)
    members = cut_lineage(roots.union(roots.select("component", "component").distinct()).toDF("node", "cluster"))

    blocks = members.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    speakers = cut_lineage(texts.where("size > 0").groupBy("node").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    compared = members.join(speakers, "node").join(blocks, "cluster")
    columns = ["node", "cluster", "blocks", "id", "copies"]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text=5):
            hashes, edges = shingles(batch.column(5), words)
            sets = pa.array([hashes[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())
            found = pa.RecordBatch.from_arrays([*batch.columns[:5], sets], [*columns, "set"])
            # Another text under the same id is not the one that was asked for.
            yield found.filter(pa.array(_nodes(hashes, edges) == found["node"].to_numpy()))

    sets = (
        compared.join(picked.where(F.length("text") > 0), "id")
        .select(*columns, "text")
        .mapInArrow(hashed, "node long, cluster long, blocks long, id long, copies long, set binary")
    )
    own, other = F.pmod(F.xxhash64("node"), F.col("blocks")), F.col("other")
    # A block meets itself and every other block of its cluster.
    pairs = sets.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pairs = pairs.select("cluster", F.least("own", other).alias("one"), F.greatest("own", other).alias("two"), "own", "node", "id", "copies", "set")
    links = cut_lineage(
        pairs.groupBy("cluster", "one", "two").applyInArrow(
            _links(percent), "src_id long, src_node long, dst_id long, dst_node long, partners long"
        )
    )

    # Texts are ordered by their smallest id, so the least one of a group holds the group's smallest id.
    joined = links.select(*[F.struct(F.col(f"{end}_id").alias("id"), F.col(f"{end}_node").alias("node")).alias(end) for end in ("src", "dst")])
    groups = component_roots(joined).select(F.col("id.node").alias("node"), F.col("component.id").alias("least"))
    partners = links.groupBy(F.col("src_node").alias("node")).agg(F.sum("partners").alias("partners"))
    labels = speakers.join(groups, "node", "left").join(partners, "node", "left")
    labels = cut_lineage(
        labels.select("node", F.coalesce("least", "id").alias("least"), (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    # Texts without a word share a node but no link.
    return texts.join(labels, "node", "left").select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.coalesce("least", "id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
