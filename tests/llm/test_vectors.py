"""Near-duplicate vectors against comparing every pair."""

from __future__ import annotations

import math

import numpy as np
import pytest

from adlens.llm import vectors
from adlens.llm.vectors import near_duplicates


def plain_result(rows: list[tuple]) -> list[tuple[int, int, int]]:
    def usable(v) -> bool:
        return v is not None and None not in v and all(map(math.isfinite, v)) and any(v)

    links = {i: set() for i in range(len(rows))}
    for i, (_, a, _) in enumerate(rows):
        for j, (_, b, _) in enumerate(rows):
            if i != j and usable(a) and usable(b) and len(a) == len(b):
                if np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.9:
                    links[i].add(j)
    found = []
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            todo += (new := links[todo.pop()] - seen)
            seen |= new
        found.append((rows[i][0], len(links[i]), min(rows[j][0] for j in seen)))
    return sorted(found)


@pytest.mark.parametrize(("dimensions", "block"), [(3, 25), (24, 40), (24, 4096)])
def test_equals_comparing_all_pairs(spark, monkeypatch, dimensions, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    rng = np.random.default_rng(dimensions)
    centres = rng.normal(size=(30, dimensions))
    points = [*rng.normal(size=(60, dimensions)), *np.repeat(centres[:20], 4, axis=0) + rng.normal(size=(80, dimensions)) * 0.25,
              *(centres[20] + rng.normal(size=(60, dimensions)) * 0.1)]
    odd = [None, [], [0.0] * dimensions, [1.0, None], [float("nan")] * dimensions, [float("inf"), 1.0], [2.0, 1.0], [4.0, 2.0]]
    rows = [(int(i), v, 0) for i, v in zip(rng.permutation(1000), [*(p.tolist() for p in points), *odd])]
    rows += rows[:2]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n_links int").repartition(3)
    found = near_duplicates(table).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == plain_result(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in near_duplicates(table).collect()] == [(1, 0, 1, True)]
    assert near_duplicates(table.limit(0)).count() == 0


def test_each_vector_travels_a_few_times_only(spark):
    rng = np.random.default_rng(4)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(40_000, 8)))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    kind = vectors._number_type(table)
    valid = vectors._valid_vectors(table, kind)
    pivots = [bytes(r.vector) for r in valid.limit(vectors.cell_count(len(rows))).collect()]
    assert len(pivots[0]) == 8 * 4
    cells = vectors.Cells(pivots, kind)
    vectors._measure(valid, cells)
    assert vectors.cell_count(1_000_000) <= 32
    assert vectors._deal(valid, cells).count() <= vectors.FEW_CELLS * len(rows)


def test_large_blocks_are_compared_piece_by_piece(spark, monkeypatch):
    monkeypatch.setattr(vectors, "AT_ONCE", 7)
    monkeypatch.setattr(vectors, "FEW_CELLS", 2)
    rng = np.random.default_rng(5)
    points = np.repeat(rng.normal(size=(12, 6)), 6, axis=0) + rng.normal(size=(72, 6)) * 0.3
    rows = [(int(i), v.tolist(), 0) for i, v in zip(rng.permutation(1000), points)]
    found = near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n_links int")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == plain_result(rows)
