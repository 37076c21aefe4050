"""Filter interactions against applying the filters one after another."""

from __future__ import annotations

import random
from itertools import permutations

from adlens.llm.filter_audit import audit


def plain_result(docs: list[tuple], labels: dict) -> dict:
    def words(text: str) -> list[str]:
        return text.translate(dict.fromkeys(map(ord, "\t\n\x0b\f\r"), " ")).replace(" ", "\0").strip("\0").split("\0")

    def fails(row: tuple) -> set[str]:
        doc, text = row[0], row[1] or ""
        found = [w for w in words(text) if w]
        checks = {"A": len(found) < 100, "B": 100 * len(set(found)) < 80 * len(found),
                  "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text), "D": any(c in text for c in "#$%&*|"),
                  "E": doc is not None and any(d is not None and d < doc and (t or "") == text for d, t, *_ in docs)}
        return {name for name, failed in checks.items() if failed}

    parts: dict = {}
    for row in docs:
        parts.setdefault(row[2] or "", []).append((fails(row), *labels.get(row[0], (0, 0))))
    expected = {}
    for part, rows in parts.items():
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                removed = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                shapley[name] += len(removed)
                expected[part, "".join(order), step] = [
                    len(left), len(removed), sum(name in r[0] for r in rows) - len(removed),
                    sum(r[0] == {name} for r in rows), sum(r[1] == 1 for r in removed), sum(r[2] == 1 for r in removed)]
        for (p, order, step), values in expected.items():
            if p == part:
                values.append(shapley[order[step - 1]])
    return expected


def test_equals_applying_filters_in_every_order(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "Few Words", "A|B"]
    for _ in range(60):
        pool = [f"w{i}" for i in range(rng.choice([40, 90, 400]))]
        text = rng.choice([" ", "\n", "  "]).join(rng.choices(pool, k=rng.choice([20, 99, 100, 101, 150])))
        text = "".join(c.upper() if rng.random() < rng.choice([0, 0.3]) else c for c in text)
        texts.append(text + rng.choice(["", "", "", "#", " 50%"]))
    docs = [(i, rng.choice(texts), rng.choice(["en", "de", None, ""]), "x") for i in range(300)]
    docs += docs[:3] + [(None, texts[1], "en", "x"), (None, texts[9], "en", "x"), (5, texts[8], "fr", "x")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 200)]
    marks = {i: (quality, toxic) for i, quality, toxic in labels}
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, part string").repartition(5)
    labelled = spark.createDataFrame([*labels, labels[0], (None, 1, 1)], "doc_id long, quality int, toxic int")
    found = audit(table, labelled).collect()
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in found} == plain_result(docs, marks)
    assert len(found) == 4 * 600


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit(docs, labels).count() == 0
    rows = audit(spark.createDataFrame([(1, None, None)], docs.schema), labels).collect()
    assert len(rows) == 600 and {r.part for r in rows} == {""}
