"""Byte-pair encoding and decoding with a public vocabulary.

A vocabulary whose pieces never cross white space encodes a text as the ids of
its words, one after another. Each slice of texts is therefore turned into a
table of distinct words, every distinct word is encoded once, and the ids are
joined back by word position. Decoding joins each id with its piece.

A null text counts as empty and has no ids. Repeated rows are kept.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

from adlens.llm.texts import map_texts, split_words

# How the vocabulary splits lower-cased text before it merges characters.
ASCII_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
# A tokenizer takes much memory by itself, so its tasks work on small slices of
# text and remember a limited number of pieces.
SLICE_BYTES = 2 << 20
PIECES_KEPT = 1 << 16


def read_tokenizer(path: str) -> str:
    """The tokenizer definition as text, read once by the caller and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class Codec:
    """A tokenizer in a task, with the pieces it met last."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.encode_piece = functools.lru_cache(PIECES_KEPT)(self._encode_piece)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        pieces = [""] * (max(vocabulary.values()) + 1)
        for piece, token in vocabulary.items():
            pieces[token] = piece
        self.pieces = pa.array(pieces, pa.string())

    def _encode_piece(self, piece: str) -> tuple[int, ...]:
        if piece.isascii() and piece.isalpha() and piece.islower():
            return tuple(token.id for token in self.tokenizer.model.tokenize(piece))
        return tuple(self.tokenizer.encode(piece, add_special_tokens=False).ids)

    def encode_word(self, word: str) -> list[int] | tuple[int, ...]:
        """The token ids of a word.

        A word of ASCII characters is first split as the vocabulary splits it,
        so that a word with a comma or a capital shares the work of the plain
        word. A word that may hold a special token is encoded whole.
        """
        if not word.isascii() or "<|" in word:
            return self.encode_piece(word)
        return [i for piece in ASCII_PIECES.findall(word.lower()) for i in self.encode_piece(piece)]


# One codec per worker process; looked up once per slice of texts.
_codec = functools.cache(Codec)


def encode_texts(texts: pa.Array, definition: str) -> pa.LargeListArray:
    """The token ids of each text."""
    words = split_words(texts)
    ids = list(map(_codec(definition).encode_word, words.values.to_pylist()))
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    table = np.fromiter((i for word in ids for i in word), np.int32, int(sizes.sum()))
    begins = np.cumsum(sizes) - sizes
    each = sizes[words.codes]
    ends = np.cumsum(each)
    positions = np.arange(each.sum()) + np.repeat(begins[words.codes] - ends + each, each)
    offsets = np.append(0, ends)[words.starts]
    return pa.LargeListArray.from_arrays(pa.array(offsets), pa.array(table[positions]))


def decode_ids(ids: pa.Array, definition: str) -> pa.Array:
    """The text of each list of ids: its pieces, joined by one space."""
    pieces = _codec(definition).pieces.take(ids.flatten())
    sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), pieces), " ")


def encode(docs: DataFrame, definition: str) -> DataFrame:
    """Add ``ids``, the token ids of ``text``, to the other columns of ``docs``."""
    return map_texts(docs, "ids array<int>",
                     lambda texts: [encode_texts(texts, definition).cast(pa.list_(pa.int32()))],
                     keep=docs.columns, most=SLICE_BYTES)


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """Replace ``ids`` by ``decoded``, the text that they stand for."""
    kept = [c for c in encoded.columns if c not in ("ids", "decoded")]
    schema = StructType([*(encoded.schema[c] for c in kept), StructField("decoded", StringType())])

    def run(batches):
        for batch in batches:
            decoded = decode_ids(batch.column("ids"), definition)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), decoded],
                                             names=schema.names)

    return encoded.select(*kept, "ids").mapInArrow(run, schema)


def encode_and_decode(docs: DataFrame, definition: str) -> DataFrame:
    """Replace ``text`` by its ``ids`` and ``decoded``, the text they stand for, in one pass."""
    def compute(texts: pa.Array) -> list[pa.Array]:
        ids = encode_texts(texts, definition)
        return [ids.cast(pa.list_(pa.int32())), decode_ids(ids, definition)]

    return map_texts(docs, "ids array<int>, decoded string", compute,
                     keep=[c for c in docs.columns if c != "text"], most=SLICE_BYTES)


def _sha256(data: memoryview, offsets: np.ndarray) -> pa.Array:
    return pa.array([hashlib.sha256(data[a:b]).hexdigest()
                     for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)],
                    pa.string())


def round_trip_digests(docs: DataFrame, definition: str, keep: list[str]) -> DataFrame:
    """Encode and decode every text and return digests of both, beside the ``keep`` columns.

    ``ids_sha256`` covers the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` the decoded text in UTF-8.
    """
    def compute(texts: pa.Array) -> list[pa.Array]:
        ids = encode_texts(texts, definition)
        offsets = ids.offsets.to_numpy()
        decoded = decode_ids(ids, definition)
        _, ends, data = decoded.buffers()
        return [pa.array(np.diff(offsets)),
                _sha256(memoryview(ids.values.to_numpy().astype("<u4")).cast("B"), 4 * offsets),
                _sha256(memoryview(data or b""), np.frombuffer(ends, np.int32)[:len(decoded) + 1])]

    return map_texts(docs, "n_tokens bigint, ids_sha256 string, decoded_sha256 string",
                     compute, keep, most=SLICE_BYTES)
