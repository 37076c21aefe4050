"""The forward sum against every segmentation, and held-out accuracy on the test tables."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pyarrow as pa
import pytest

from adlens.llm.language import LanguageModel, Pieces, fit, forward, identify, read_pieces
from adlens.llm.queries import document_language, piece_vocabulary_path


def test_forward_sums_all_segmentations():
    pieces = Pieces(["a", "b", "ab", "ba", "aba", "bb"])
    probability = np.random.default_rng(1).random((2, 7))
    units = ["a", "abab", "bbaba", "ab?b"]
    lattice = pieces.lattice(units)
    found = forward(lattice, probability)[:, lattice.ends]
    for u, unit in enumerate(units):
        total = np.zeros(2)
        for cuts in itertools.product([0, 1], repeat=len(unit) - 1):
            bounds = [0, *(i + 1 for i, cut in enumerate(cuts) if cut), len(unit)]
            parts = [unit[a:b].replace("?", "\x01") for a, b in itertools.pairwise(bounds)]
            if all(part in pieces.pieces for part in parts):
                total += np.prod([probability[:, pieces.pieces.index(p)] for p in parts], axis=0)
        assert found[:, u] == pytest.approx(total)


def test_long_words_of_unseen_characters():
    pieces = Pieces(["\u2581", "a", "b", "ab"])
    # As after a large sample, in which the first language has no b and the second no a.
    model = LanguageModel(["x", "y"], pieces, np.array([[1e-9, 1, 50, 1e-9, 1e-9], [1e-9, 1, 1e-9, 50, 1e-9]]))
    texts = ["b" * 500, "a a", "b b", "é" * 30_000 + " a", "", "b" * 47 + "a" * 60]
    languages, scores = model.predict(pa.array(texts))
    assert languages.to_pylist() == ["y", "x", "y", "x", "und", "x"]
    assert np.isfinite(scores.to_numpy()).all()


def test_words_are_scored_whole():
    pieces = Pieces(["\u2581", "a", "b", "ab"])
    model = LanguageModel(["x"], pieces, np.array([[1e-3, 1, 0.5, 0.5, 0.25]]))
    # Each ab has two segmentations of probability 1/4, wherever it stands in the word.
    assert model.word_scores(["ab" * 100])[0] == pytest.approx(100 * np.log(0.5))


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    found = document_language(spark, sf001).join(docs, "doc_id").where("held_out").toPandas()
    assert len(found) > 100
    assert (found.lang_pred == found.lang).mean() > 0.95
    assert found.score.between(0, 1).all()


def test_odd_rows(spark):
    rows = [(1, "der die das und nicht " * 9, "de", 0), (2, "the and of with that " * 9, "en", 0),
            (3, None, "en", 0), (4, "", None, 0), (5, "12 | 34", "de", 0), (6, "und nicht das", None, 0),
            (6, "und nicht das", None, 0), (7, "x" * 100_000, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    pieces = read_pieces(piece_vocabulary_path())
    found = identify(docs, fit(docs, pieces), ["doc_id", "score"]).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.lang_pred for r in found if r.doc_id < 7} == {
        1: "de", 2: "en", 3: "und", 4: "und", 5: "und", 6: "de"}
    nothing = identify(docs, fit(docs.limit(0), pieces), ["doc_id"]).collect()
    assert {r.lang_pred for r in nothing} == {"und"}
