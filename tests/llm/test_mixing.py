"""Mixing against a plain water-filling loop and its own promises on skewed sources."""

from __future__ import annotations

import random

import pytest

from adlens.llm.mixing import MOST, SHARE, WEIGHTS, mix, source_targets, take


def plain_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(names)}
    left, target, open_ = SHARE * sum(sizes.values()), dict.fromkeys(names, 0.0), set(names)
    while left > 1e-9 and open_:
        unit = left / sum(weight[s] for s in open_)
        for s in open_:
            target[s] += unit * weight[s]
        left = sum(max(0.0, target[s] - MOST * sizes[s]) for s in open_)
        full = {s for s in open_ if target[s] >= MOST * sizes[s]}
        target.update({s: MOST * sizes[s] for s in full})
        open_ -= full
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 1, "b": 1000, "c": 3, None: 50, "é": 0, "Z": 7},
    {None: 5}, {"a": 0, "b": 0}, {f"s{i}": 1 + i ** 3 for i in range(20)}])
def test_targets_share_out_by_weight(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in source_targets(table).collect()}
    assert found == pytest.approx(plain_targets(sizes))


def test_mix_keeps_to_targets_and_reruns_agree(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.choice([1, 5, 40, 300]), rng.choice(["hot"] * 6 + ["a", "b", None]), 0)
            for i in range(3000)]
    rows += [(5000 + i, "same words here", "hot", 0) for i in range(1500)] + [(9000, None, "a", 0)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    found = mix(docs).toPandas()
    assert len(found) == len(rows)
    assert found.copies.between(0, 2).all()
    taken = (found["copies"] * found["size"]).groupby(found.source.fillna("none")).sum()
    target = found.groupby(found.source.fillna("none")).target.first()
    assert ((taken - target).abs() <= 0.03 * target).all()
    again = mix(docs.repartition(7)).toPandas()
    key = ["doc_id", "copies"]
    assert found[key].sort_values(key).values.tolist() == again[key].sort_values(key).values.tolist()
    mixed = take(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == found.copies.sum()


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix(docs).count() == take(docs).count() == 0
