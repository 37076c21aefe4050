"""Connected components agree with union-find on random graphs with string vertices."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adlens.operators import graph

names = st.text(alphabet="ab:Z 0", min_size=1, max_size=3)


def _expected(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    return {v: min(g) for g in groups.values() for v in g}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=st.lists(st.tuples(names, names), min_size=1, max_size=40))
def test_matches_union_find(spark, pairs):
    edges = spark.createDataFrame(pairs, "src string, dst string")
    got = {r["id"]: r["component"] for r in graph.connected_components(edges).collect()}
    assert got == _expected(pairs)
