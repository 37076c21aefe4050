"""Removal of repeated passages against looking at every window."""

from __future__ import annotations

import random
import re

import pytest

from adlens.llm import passages
from adlens.llm.passages import remove_repeats


def plain_result(rows: list[tuple]) -> list[tuple]:
    first: dict[tuple, int] = {}
    split = [(doc, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc, text, *_ in rows]
    for doc, words in split:
        for i in range(len(words) - 49):
            key = tuple(words[i:i + 50])
            first[key] = min(first.get(key, doc), doc)
    found = []
    for doc, words in split:
        removed = set()
        for i in range(len(words) - 49):
            if first[tuple(words[i:i + 50])] < doc:
                removed |= set(range(i, i + 50))
        found.append((doc, len(words), len(removed), " ".join(w for i, w in enumerate(words) if i not in removed)))
    return sorted(found)


@pytest.mark.parametrize("common", [5000, 6])
def test_equals_looking_at_every_window(spark, monkeypatch, common):
    monkeypatch.setattr(passages, "COMMON", common)
    monkeypatch.setattr(passages, "SHARD_PIECES", 40)
    rng = random.Random(2)

    def fresh(n: int) -> list[str]:
        return [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]

    shared = [fresh(n) for n in (49, 50, 51, 60, 130, 400)]
    texts: list[str | None] = [None, "", "x " * 49, "x " * 50, "x " * 51, "x " * 300, "x y " * 200]
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(1, 4)):
            passage = list(rng.choice(shared))
            if rng.random() < 0.4:
                passage[rng.randrange(len(passage))] = "changed"
            parts += fresh(rng.choice([0, 0, 3, 70])) + passage[rng.choice([0, 0, 7]):]
        texts.append(rng.choice([" ", "\n", "\t "]).join(parts))
    texts += texts[-1:] * 8
    rng.shuffle(texts)
    rows = [(3 * i, text, 0) for i, text in enumerate(texts)]
    rows += rows[:3]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int").repartition(4)
    assert sorted(map(tuple, remove_repeats(docs).collect())) == plain_result(rows)


def test_odd_rows(spark):
    text = " ".join(map(str, range(60)))
    docs = spark.createDataFrame([(None, text), (4, text), (5, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in remove_repeats(docs).collect()) == [(0, 0), (4, 0), (5, 60)]
    assert remove_repeats(docs.limit(0), digest=True).count() == 0
