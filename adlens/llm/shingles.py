"""Hashes of words and of runs of words, the same in every task."""

from __future__ import annotations

import numpy as np
import xxhash

from adlens.llm.texts import Words

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(31)


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values."""
    hashes = (hashes ^ (hashes >> _SHIFT)) * _ODD
    return (hashes ^ (hashes >> np.uint64(29))) * _ODD ^ (hashes >> _SHIFT)


def word_hashes(words: Words) -> np.ndarray:
    """The hash of each word in order; each distinct word is hashed once."""
    values = words.values.to_pylist()
    table = np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))
    return table[words.codes]


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` words, at the place of its first word."""
    total = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for i in range(size):
        total = mix(total + hashes[i:i + len(total)])
    return total


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text; a shorter text is one shingle."""
    hashes = word_hashes(words)
    runs = run_hashes(hashes, size)
    sets = []
    for start, end in zip(words.starts[:-1].tolist(), words.starts[1:].tolist(), strict=True):
        if end - start >= size:
            sets.append(np.unique(runs[start:end - size + 1]))
        else:  # none for a text without words
            sets.append(run_hashes(hashes[start:end], end - start)[:end > start])
    return sets
