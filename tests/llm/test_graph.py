"""Connected components against a plain search over random graphs."""

from __future__ import annotations

import random

import pytest

from reelspark.llm.graph import components


def smallest_reachable(edges):
    root = {n: n for e in edges for n in e}
    for _ in root:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("edges", [
    [], [(1, 1)], [(n, n + 1) for n in range(40)], [(7, n) for n in range(300)],
    [tuple(random.Random(5).sample(range(400), 2)) for _ in range(3)]
    + [(random.Random(n).randrange(300), random.Random(-n - 1).randrange(300)) for n in range(170)],
], ids=["none", "loop", "path", "star", "random"])
def test_components_are_named_by_their_smallest_node(spark, edges):
    got = components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = smallest_reachable([e for e in edges if e[0] != e[1]])
    assert len(got) == len(want) and {r["node"]: r["component"] for r in got} == want
