"""Whole texts as Arrow batches, and their words as dictionary codes.

Words are maximal runs of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Texts are worked on in slices of about this many bytes, so that a task's
# memory does not depend on the size of its partition. A longer text is a
# slice of its own.
SLICE_BYTES = 6 << 20

IN_WORD = np.ones(256, bool)
IN_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[ord("A"):ord("Z") + 1] += 32


class Words(NamedTuple):
    """The words of some texts: ``values[codes[starts[i]:starts[i + 1]]]`` are those of text i."""

    values: pa.Array
    codes: np.ndarray
    starts: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins; a null text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts into dictionary-coded words; ``lower`` folds A-Z first."""
    data, offsets = text_bytes(texts)
    inside = IN_WORD[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    first[begins] = inside[begins]  # a word never runs on into the next text
    starts = np.searchsorted(np.flatnonzero(first), offsets)
    letters = data[inside]
    word_offsets = np.append(np.flatnonzero(first[inside]), len(letters))
    if lower:
        letters = LOWER_ASCII[letters]
    words = pa.Array.from_buffers(pa.large_string(), len(word_offsets) - 1,
                                  [None, pa.py_buffer(word_offsets), pa.py_buffer(letters)])
    coded = words.dictionary_encode()
    return Words(coded.dictionary, coded.indices.to_numpy(), starts)


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most`` bytes of text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    start = size = 0
    for row, more in enumerate(sizes.tolist()):
        if size and size + more > most:
            yield batch.slice(start, row - start)
            start, size = row, 0
        size += more
    if start < batch.num_rows:
        yield batch.slice(start)


def map_texts(docs: DataFrame, fields: str, compute: Callable[[pa.Array], Iterable[pa.Array]],
              keep: list[str], text: str = "text", most: int = SLICE_BYTES) -> DataFrame:
    """Compute columns from whole texts, an Arrow slice of about ``most`` bytes at a time.

    ``fields`` declares the new columns in DDL and ``compute`` returns them,
    in that order, for an array of texts. The columns in ``keep`` pass
    through; one that has the name of a new column gives way to it.
    """
    new = StructType.fromDDL(fields)
    keep = [c for c in keep if c not in new.names]
    schema = StructType([*(docs.schema[c] for c in keep), *new])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, most):
                arrays = [*(part.column(c) for c in keep), *compute(part.column(text))]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return docs.select(*dict.fromkeys([*keep, text])).mapInArrow(run, schema)
