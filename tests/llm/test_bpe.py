"""Encoding by distinct words equals the tokenizer run on whole texts, and decoding undoes it."""

from __future__ import annotations

import hashlib
import struct

import pytest
from tokenizers import Tokenizer

from adlens.llm.bpe import decode, encode, read_tokenizer, round_trip_digests
from adlens.llm.queries import vocabulary_path

# Made up for this test: special tokens, combining marks, odd white space and casing.
TEXTS = [None, "", " \n\t ", "Don't they'll I'M, you''s", "a<|endoftext|>b <|startoftext|>", "x\0y",
         "É é J̌ ΑΣ İi K", "a\x1cb c\x85d　e", "日本語 テキスト 12345 😀👍🏽", "plain words, plain words.",
         "the thing " * 30_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "old") for i, text in enumerate([*TEXTS, TEXTS[3]])]
    return spark.createDataFrame(rows, "doc_id long, text string, ids_sha256 string")


def test_digests_equal_the_tokenizer_on_whole_texts(docs):
    tokenizer = Tokenizer.from_file(vocabulary_path())
    found = round_trip_digests(docs, read_tokenizer(vocabulary_path()), ["doc_id", "ids_sha256"])
    for row, doc in zip(found.orderBy("doc_id").collect(), docs.orderBy("doc_id").collect(),
                        strict=True):
        ids = tokenizer.encode(doc.text or "", add_special_tokens=False).ids
        text = tokenizer.decode(ids, skip_special_tokens=False)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_encode_then_decode(docs):
    definition = read_tokenizer(vocabulary_path())
    encoded = encode(docs, definition)
    assert encoded.columns == ["doc_id", "text", "ids_sha256", "ids"]
    decoded = {r.doc_id: r.decoded for r in decode(encoded, definition).collect()}
    assert decoded[0] == decoded[1] == ""
    assert decoded[9] == "plain</w> words</w> ,</w> plain</w> words</w> .</w>"
    assert encode(docs.limit(0), definition).count() == 0
