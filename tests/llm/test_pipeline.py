"""The corpus pipeline keeps clean documents and lets each stage take effect."""

from __future__ import annotations

import os

from corpus_pipeline import STAGES, run


def test_stages(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    before, left = docs, [docs.count()]
    for name, stage in STAGES[:-1]:
        before = stage(spark, before, sf001)
        before.write.parquet(path := f"{spark.sparkContext.getCheckpointDir()}/test-{name}")
        before = spark.read.parquet(path)
        assert before.columns == docs.columns
        left.append(before.count())
    everything, clean, distinct, masked, _ = left
    assert 0.85 * everything < clean < everything
    assert 0.75 * clean < distinct < clean
    assert masked == distinct
    assert before.where("text rlike '@mail[0-9]'").count() == 0


def test_run(spark, sf001):
    tokens = run(spark, sf001)
    assert tokens.columns == ["doc_id", "lang", "source", "n_chars", "ids", "decoded"]
    assert tokens.where("size(ids) > 0").count() > 500


def test_stages_take_odd_rows(spark, sf0001):
    text = " ".join(f"word{i}" for i in range(80))
    extra = {"size": 777, "target": "kept", "score": 0.5, "predicted": 1, "_source": "x", "text_": None}
    rows = [(1, text, "en", "a"), (1, text, "en", "a"), (1, "another text under the same id", None, "a"), (2, f"{text} end", "en", None),
            (3, None, None, None), (4, "", "de", "b"), (None, "no id", "en", "b"), (5, "long " * 200_000, "en", "b")]
    docs = spark.createDataFrame(
        [(*row, 0, *extra.values()) for row in rows],
        "doc_id long, text string, lang string, source string, n_chars long, size int, target string, score double, "
        "predicted int, _source string, text_ string")
    kept = {}
    for name, stage in STAGES:
        found = stage(spark, docs, sf0001)
        if name != "token_ids":
            assert found.columns == docs.columns
        kept[name] = found.collect()
        assert all(r[c] == value for r in kept[name] for c, value in extra.items())
        assert stage(spark, docs.limit(0), sf0001).count() == 0
    assert len(kept["toxicity"]) == len(kept["personal_data"]) == len(kept["token_ids"]) == len(rows)
    assert sorted((r.doc_id or 0, len(r.text or "")) for r in kept["near_duplicates"]) == [
        (0, 5), (1, 30), (1, len(text)), (3, 0), (4, 0), (5, 1_000_000)]
