"""Near-duplicate groups against comparing every pair of texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from adlens.llm import jaccard
from adlens.llm.jaccard import keep_one, near_duplicates


def plain_components(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = ({tuple(words[k:k + 5]) for k in range(len(words) - 4)} if len(words) >= 5
                   else {tuple(words)} if words else set())
    parent = {i: i for i in sets}

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(s), root(i)) for i, s in sets.items()}


def copies(rng: random.Random, base: list[str], n: int, edits: int) -> list[str]:
    found = []
    for _ in range(n):
        words = list(base)
        for _ in range(rng.randint(0, edits)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(10 ** 6)}"
        found.append(" ".join(words))
    return found


@pytest.mark.parametrize(("block", "common"), [(16, 1000), (4096, 5)])
def test_equals_comparing_all_pairs(spark, monkeypatch, block, common):
    monkeypatch.setattr(jaccard, "BLOCK", block)
    monkeypatch.setattr(jaccard, "COMMON_TEXTS", common)
    rng = random.Random(11)
    texts: list[str | None] = [None, "", "  ", "one", "One", "one two three four", "ONE two three four", "É a", "é a"]
    passage = " ".join(f"p{i}" for i in range(60))
    for size in (7, 12, 30, 80, 200, 600):
        base = [f"w{rng.randrange(10 ** 6)}" for _ in range(size)]
        texts += copies(rng, base, 12, max(1, size // 25))
    texts += copies(rng, [f"h{i}" for i in range(100)], 70, 4)  # a large group of near copies
    texts += [f"{passage} {' '.join(f'q{rng.randrange(10 ** 6)}' for _ in range(rng.randint(1, 20)))}" for _ in range(40)]
    texts += [texts[-1]] * 30
    rng.shuffle(texts)
    rows = {10 * i + 3: text for i, text in enumerate(texts)}
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows.items()], "doc_id long, text string, n_shingles int")
    found = near_duplicates(docs.repartition(5)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain_components(rows)
    kept = keep_one(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {c for _, c in plain_components(rows).values()}


def test_odd_rows(spark):
    words = "some words that make up a text of more than five"
    docs = spark.createDataFrame([(2, words, "a"), (2, words, "a"), (None, words, "b"), (3, None, "c"), (1, words, None)],
                                 "doc_id long, text string, component_id string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicates(docs).collect()) == [
        (0, 1), (1, 1), (2, 1), (2, 1), (3, 3)]
    assert sorted(r.doc_id or 0 for r in keep_one(docs).collect()) == [0, 1, 3]
    assert near_duplicates(docs.limit(0)).count() == keep_one(docs.limit(0)).count() == 0


def test_rows_that_share_an_id_are_texts_of_their_own(spark):
    rng = random.Random(2)
    one, other = ([f"{name}{i}" for i in range(90)] for name in "ab")
    rows = [(1, " ".join(one)), (1, " ".join(other)), (2, copies(rng, one, 1, 0)[0] + " end"), (3, " ".join(other) + " end"),
            (4, None), (4, "alone"), (5, "alone"), (4, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4}
    assert sorted(map(str, map(tuple, keep_one(docs).collect()))) == sorted(map(str, [rows[0], rows[1], rows[4], rows[5]]))


def test_searched_parts_never_rule_out_a_link():
    rng = np.random.default_rng(1)
    sets = []
    for size in rng.integers(1, 300, 60):
        base = rng.integers(0, 1 << 63, size).astype(np.uint64) * np.uint64(2)
        for _ in range(3):
            changed = base[rng.random(size) > 0.06]
            sets.append(np.unique(np.append(changed, rng.integers(0, 1 << 63, rng.integers(0, 1 + size // 15)).astype(np.uint64))))
    sets = [s for s in sets if len(s)]
    parts = [jaccard.short(jaccard.searched(s)) for s in sets]
    found = jaccard.possibly_linked(parts, np.array(list(map(len, sets))))
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
             if 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))]
    assert len(links) > 20 and all(found[i] == found[j] for i, j in links)
    assert len(set(found.tolist())) > 20


def test_texts_with_one_common_shingle_part_in_large_regions_too(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 16)
    rng = np.random.default_rng(3)
    parts = [np.append(rng.integers(1, 1 << 32, 30), 0).astype(np.uint32) for _ in range(60)]
    parts[50] = parts[7]
    sets = spark.createDataFrame([(i, 100, p.tobytes()) for i, p in enumerate(parts)], "key long, size long, part binary")
    regions = sets.selectExpr("0L AS region", "key")
    assert sorted(map(tuple, jaccard._screened(regions, sets).collect())) == [(7, 7), (7, 50)]
