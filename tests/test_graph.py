"""Connected components on shapes that need many or few rounds."""

import random

from sirenscope.operators.graph import connected_components


def _expected(vertices, edges):
    label = {v: v for v in vertices}

    def root(v):
        while label[v] != v:
            v = label[v]
        return v

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        label[b] = a
    return {v: root(v) for v in vertices}


def test_long_chains_stars_and_scattered_edges(spark):
    pick = random.Random(4)
    order = pick.sample(range(3000), 3000)
    chain = list(zip(order, order[1:]))
    star = [(5000, i) for i in range(5001, 5400)]
    scattered = [(pick.randrange(6000, 6500), pick.randrange(6000, 6500)) for _ in range(260)]
    vertices, edges = range(7000), chain + star + scattered
    found = connected_components(
        spark.createDataFrame([(v,) for v in vertices], "id long"), spark.createDataFrame(edges, "src long, dst long")
    )
    assert {r.id: r.component for r in found.collect()} == _expected(vertices, edges)


def test_without_edges_everyone_is_alone(spark):
    vertices = spark.createDataFrame([(3,), (1,), (3,)], "id long")
    edges = spark.createDataFrame([(1, 1)], "src long, dst long")
    assert sorted(map(tuple, connected_components(vertices, edges).collect())) == [(1, 1), (3, 3)]
