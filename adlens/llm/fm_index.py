"""A compressed full-text index over sequences of numbers, searched backwards.

The index holds the Burrows-Wheeler transform of the texts in a wavelet matrix:
one bit per symbol and level, with a running count for every 64 bits. Searches
for many patterns advance together, one symbol a step.
"""

from __future__ import annotations

import numpy as np


class Bits:
    """Packed bits that count the ones before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.frombuffer(packed.tobytes() + bytes(8 + -len(packed) % 8), np.uint64)
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64))[:-1].astype(np.int32)

    def ones(self, places: np.ndarray) -> np.ndarray:
        word = places >> 6
        rest = self.words[word] & ((np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1))
        return self.before[word] + np.bitwise_count(rest)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffixes in order, by sorting on prefixes of doubling length."""
    size = len(text)
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    length = 1
    while True:
        after = np.zeros(size, np.int64)
        after[:size - length] = rank[length:] + 1
        key = rank * (size + 1) + after
        order = np.argsort(key, kind="stable")
        rank = np.empty(size, np.int64)
        rank[order] = np.cumsum(np.append(0, key[order][1:] != key[order][:-1]))
        if rank[order[-1]] == size - 1:
            return order
        length *= 2


class FMIndex:
    """Texts of several owners, indexed to find runs that a smaller owner has as well."""

    def __init__(self, texts: list[np.ndarray], owners: np.ndarray):
        self.sizes = np.array([len(t) for t in texts])
        self.ends = np.cumsum(self.sizes + 1) - 1  # each text is followed by a separator
        symbols = np.zeros(int(self.ends[-1]) + 1, np.int64)
        inside = np.ones(len(symbols), bool)
        inside[self.ends] = False
        symbols[inside] = np.unique(np.concatenate(texts), return_inverse=True)[1] + 1
        self.symbols = symbols
        # Separators differ from each other, so that no suffix compares beyond its text.
        order = suffix_order(np.where(inside, symbols + len(texts), np.cumsum(~inside)))
        self.first = np.searchsorted(np.sort(symbols), np.arange(symbols.max() + 2))
        transform = symbols[order - 1]
        self.levels: list[tuple[Bits, int]] = []
        self.depth = int(symbols.max()).bit_length()
        for level in reversed(range(self.depth)):
            bit = (transform >> level & 1).astype(bool)
            self.levels.append((Bits(bit), int(len(bit) - bit.sum())))
            transform = np.concatenate([transform[~bit], transform[bit]])
        # Where each symbol's block starts after the last level.
        self.blocks = np.zeros(int(symbols.max()) + 1, np.int64)
        self.blocks = self._descend(np.arange(len(self.blocks)), self.blocks)
        # The smallest owner in any range of suffixes, from overlapping powers of two.
        self.least = [np.repeat(owners, self.sizes + 1)[order]]
        while 2 << len(self.least) - 1 <= len(symbols):
            half = 1 << len(self.least) - 1
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def _descend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for level, (bits, zeros) in zip(reversed(range(self.depth)), self.levels, strict=True):
            ones = bits.ones(place)
            place = np.where(symbol >> level & 1, zeros + ones, place - ones)
        return place

    def prepend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that start with ``symbol`` and go on with one of ``low`` to ``high``."""
        found = self._descend(np.concatenate([symbol, symbol]), np.concatenate([low, high]))
        found = found.reshape(2, -1) + self.first[symbol] - self.blocks[symbol]
        return found[0], found[1]

    def smallest_owner(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        power = np.frexp((high - low).astype(np.float64))[1] - 1
        found = np.empty(len(low), np.int64)
        for p in np.unique(power):
            at = power == p
            found[at] = np.minimum(self.least[p][low[at]], self.least[p][high[at] - (1 << p)])
        return found

    def covered(self, owners: np.ndarray, window: int) -> np.ndarray:
        """Mark symbols in a run of ``window`` or more that a text of a smaller owner has too.

        Every text is matched from its right end leftwards for as long as such a
        text goes on in the same way. After a mismatch, the next run that is long
        enough must reach past it, which tells where to start again.
        """
        changes = np.zeros(len(self.symbols) + 1, np.int64)
        start = self.ends - self.sizes
        right, at = self.ends.copy(), self.ends.copy()
        low, high = np.zeros_like(at), np.full_like(at, len(self.symbols))
        active = np.flatnonzero(self.sizes >= window)
        while len(active):
            symbol = self.symbols[at[active] - 1]
            new_low, new_high = self.prepend(symbol, low[active], high[active])
            goes_on = new_low < new_high
            goes_on[goes_on] = (self.smallest_owner(new_low[goes_on], new_high[goes_on])
                                < owners[active[goes_on]])
            on = active[goes_on]
            low[on], high[on] = new_low[goes_on], new_high[goes_on]
            at[on] -= 1
            ended = np.concatenate([active[~goes_on], on[at[on] == start[on]]])
            long = ended[right[ended] - at[ended] >= window]
            np.add.at(changes, at[long], 1)
            np.add.at(changes, right[long], -1)
            right[ended] = np.minimum(right[ended] - 1, at[ended] + window - 1)
            at[ended], low[ended], high[ended] = right[ended], 0, len(self.symbols)
            active = active[right[active] - start[active] >= window]
        return np.cumsum(changes)[:-1] > 0
