"""Hot vertices in component rounds, and people behind shared identifiers."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from adlens.operators import graph
from tests.helpers import event_rows


@pytest.fixture()
def small_partitions(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k"}
    old = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in old.items():
        spark.conf.set(key, value) if value is not None else spark.conf.unset(key)


def test_joins_on_a_hot_vertex_are_split(spark, workdir, small_partitions):
    # Vertex 50000 has most others as neighbours, half of them smaller than itself.
    edges = spark.range(100_000).where("id <> 50000").repartition(8).selectExpr(
        "greatest(id, 50000) as src", "least(id, 50000) as dst")
    plans = {}

    def write(df, name):
        df.write.parquet(f"{workdir}/{name}")
        df.collect()
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return spark.read.parquet(f"{workdir}/{name}")

    found = graph._round(write(edges, "edges"), write)
    found.collect()
    plans["round"] = found._jdf.queryExecution().executedPlan().toString()
    assert "skew=true" in plans["large"] and "skew=true" in plans["round"]


@pytest.mark.parametrize("written_from", [0, 10 ** 9])
def test_components_with_and_without_written_tables(spark, monkeypatch, written_from):
    monkeypatch.setattr(graph, "WRITTEN_FROM", written_from)
    chain = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 200)]
    found = graph.connected_components(spark.createDataFrame(chain, "src long, dst long")).collect()
    assert {r.id: r.component for r in found} == {
        **dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 140), 100), 200: 200}


def test_large_graphs_of_texts_move_numbers(spark, monkeypatch):
    moved = []

    def one_round(edges, write, run=graph._round):
        moved.append({kind for _, kind in edges.select("src", "dst").dtypes})
        return run(edges, write)

    monkeypatch.setattr(graph, "WRITTEN_FROM", 0)
    monkeypatch.setattr(graph, "_round", one_round)
    # The smallest text comes first by code point: capitals, small letters, other scripts, symbols beyond them.
    links = [("b", "a"), ("b", "Z"), ("云", "b"), ("\U0001f600", "\uffee"), ("10", "9"), ("9", "9"), ("", "x"), ("own", "own"), ("b", "a")]
    found = graph.connected_components(spark.createDataFrame(links, "src string, dst string"),
                                       spark.createDataFrame([("alone",), ("a",)], "id string")).collect()
    assert sorted((r.id, r.component) for r in found) == sorted({
        **dict.fromkeys(["a", "b", "Z", "云"], "Z"), **dict.fromkeys(["\U0001f600", "\uffee"], "\uffee"),
        **dict.fromkeys(["10", "9"], "10"), "": "", "x": "", "own": "own", "alone": "alone"}.items())
    assert moved and all(kinds == {"bigint"} for kinds in moved)


def test_identity_hubs(spark):
    rng = random.Random(5)
    rows = []
    for person in range(30):
        for _ in range(4):
            ids = {"imei": rng.choice([f"i{person}", "shared", ""]), "mac": rng.choice([f"m{person}", "02:00", ""]),
                   "idfa": rng.choice([f"f{person}", f"g{person}", "", " "])}
            rows.append(ids)
    rows += rows[:9] + [{"imei": "alone"}, {"imei": "shared", "mac": "02:00"}]
    names = {"imei": "IM", "mac": "MC", "idfa": "ID"}
    events = [[f"{names[k]}: {v}" for k, v in row.items() if v.strip()] for row in rows]
    partners: dict = defaultdict(lambda: defaultdict(set))
    for ids in events:
        for a in ids:
            partners[a]["none"] |= set()
            for b in ids:
                if a[:2] != b[:2]:
                    partners[a][b[:2]].add(b)
    count = {i: max(map(len, kinds.values())) for i, kinds in partners.items()}
    person = {i: i for i, n in count.items() if n <= 4}
    changed = True
    while changed:
        changed = False
        for ids in events:
            group = [i for i in ids if i in person]
            low = min((person[i] for i in group), default=None)
            changed |= any(person[i] != low for i in group)
            person.update(dict.fromkeys(group, low))
    found = graph.identity_hubs(event_rows(spark, rows), 4).collect()
    assert {r.id: (r.partners, r.hub, r.person) for r in found} == {i: (n, n > 4, person.get(i)) for i, n in count.items()}
    assert len(found) == len(count) and {r.id for r in found if r.hub} == {"IM: shared", "MC: 02:00"}


def test_rounds_send_no_table_through_the_driver(spark):
    edges = spark.range(1, 50).selectExpr("id AS src", "id DIV 2 AS dst")
    labels = edges.selectExpr("src AS id", "dst AS component")
    for found in (graph._round(edges, lambda df, name: df), graph.component_members(spark.range(50), labels)):
        plan = found._jdf.queryExecution().toString()
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
