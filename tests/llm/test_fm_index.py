"""Backward search against looking at every window."""

from __future__ import annotations

import numpy as np
import pytest

from adlens.llm.fm_index import FMIndex


@pytest.mark.parametrize("seed", range(12))
def test_covered_equals_looking_at_every_window(seed):
    rng = np.random.default_rng(seed)
    letters, window = int(rng.integers(1, 5)), int(rng.integers(2, 7))
    texts = [rng.integers(0, letters, int(rng.integers(1, 40))) for _ in range(25)]
    owners = rng.integers(0, 20, len(texts))
    index = FMIndex(texts, owners)
    found = index.covered(owners, window)
    seen: dict[tuple, int] = {}
    for text, owner in zip(texts, owners):
        for i in range(len(text) - window + 1):
            key = tuple(text[i:i + window])
            seen[key] = min(seen.get(key, 99), owner)
    for text, owner, end in zip(texts, owners, index.ends):
        plain = np.zeros(len(text), bool)
        for i in range(len(text) - window + 1):
            if seen[tuple(text[i:i + window])] < owner:
                plain[i:i + window] = True
        assert found[end - len(text):end].tolist() == plain.tolist()
