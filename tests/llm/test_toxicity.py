"""Held-out accuracy on the test tables and defined results for odd rows."""

from __future__ import annotations

import os

import pyarrow as pa

from adlens.llm.queries import document_toxicity
from adlens.llm.toxicity import FEATURES, features, fit, score


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    found = document_toxicity(spark, folder).join(labels, "doc_id").where("held_out").toPandas()
    assert found.score.between(0, 1).all()
    toxic = found[found.toxic == 1]
    # A part of the toxic labels falls on texts without anything toxic in them.
    assert (toxic.predicted == 1).mean() > 0.6
    assert (found[found.toxic == 0].predicted == 0).mean() > 0.98


def test_features():
    # Made up for this test.
    texts = pa.array(["You are an id1ot !! STOP", "the idiot spoke of a far away land and then you came", None])
    found = dict(zip(FEATURES, (f.to_pylist() for f in features(texts, {"idiot": 2.0})), strict=True))
    assert found["lexicon_density"] == [1 / 6, 1 / 12, 0]
    assert found["near_second_person"] == [1 / 6, 0, 0]
    assert found["obfuscation"] == [1 / 6, 0, 0]
    assert found["capitals"][0] == 1 / 6


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (2, "", 5), (3, "a b " * 50_000, 5)],
                                 "doc_id long, text string, capitals int")
    labels = spark.createDataFrame([(1, 0), (2, None)], "doc_id long, toxic int")
    found = score(docs, fit(docs, labels), docs.columns)
    assert found.columns == [*docs.columns, "score", "predicted"]
    assert {r.score for r in found.collect()} == {0.0}
    assert found.count() == 4
    assert score(docs.limit(0), fit(docs.limit(0), labels.limit(0)), ["doc_id"]).count() == 0
