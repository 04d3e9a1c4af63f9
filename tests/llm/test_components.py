import random

import pytest

from tyrelens.llm.components import connect


def brute_force(edges):
    root = {node: node for edge in edges for node in edge if edge[0] != edge[1]}
    while True:
        before = dict(root)
        for a, b in edges:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return root


@pytest.mark.parametrize(
    "edges",
    [
        [],
        [(1, 1)],
        [(1, 2), (2, 1), (1, 2)],
        [(i, i + 1) for i in range(40)],
        [(0, i) for i in range(1, 50)] + [(i, 100 + i) for i in range(1, 50, 7)],
        [(random.Random(i).randrange(80), random.Random(i + 999).randrange(80)) for i in range(60)],
    ],
    ids=["empty", "loop", "repeated", "chain", "star", "random"],
)
def test_every_node_gets_the_smallest_reachable_root(spark, edges):
    found = connect(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(found) == len({row["node"] for row in found})
    assert {row["node"]: row["root"] for row in found} == brute_force(edges)
