"""Components of long chains, stars and odd edge lists, against union-find."""

import random

import pytest

from fleetlabel.operators import components
from fleetlabel.session import new_run_dir


def _expected(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None:
            a, b = sorted((find(a), find(b)))
            parent[b] = a
    return {x: find(x) for x in parent}


def _chain():
    """The smallest name at one end, the next smallest at the other."""
    names = [0, *random.Random(1).sample(range(2, 1000), 998), 1]
    return list(zip(names, names[1:]))


@pytest.mark.parametrize("edges", [
    _chain(), [(i, i + 1) for i in range(300)], [(7, i) for i in range(400)] + [(7, 7), (900, 900), (7, 3), (3, 7), (None, 5), (5, None)],
    [(random.Random(i).randrange(500), random.Random(-i).randrange(500)) for i in range(1, 300)], []])
def test_against_union_find(spark, edges, monkeypatch):
    rounds = []
    step = components._large_star
    monkeypatch.setattr(components, "_large_star", lambda e: rounds.append(1) or step(e))
    found = components.component_labels(spark, spark.createDataFrame(edges, "a long, b long"), new_run_dir(spark, "test"))
    assert {r.node: r.component for r in found.collect()} == _expected(edges)
    assert len(rounds) <= 20
