"""An FM-index over integer sequences, with numpy ranks for many phrases at once."""

from __future__ import annotations

import numpy as np


class BitVector:
    """Bits with constant-time counts of the ones before a place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, dtype=bool)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def rank(self, at: np.ndarray) -> np.ndarray:
        low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & low)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1


class WaveletTree:
    """Ranks of any symbol in a sequence: one bit vector per bit of the symbols."""

    def __init__(self, symbols: np.ndarray):
        self.shifts = range(max(1, int(symbols.max(initial=0)).bit_length()) - 1, -1, -1)
        self.levels: list[tuple[BitVector, int]] = []
        for shift in self.shifts:
            ones = (symbols >> shift) & 1 == 1
            self.levels.append((BitVector(ones), len(symbols) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs before the place ``at``."""
        start = np.zeros_like(at)
        for shift, (bits, zeros) in zip(self.shifts, self.levels):
            one = (symbol >> shift) & 1 == 1
            a, b = bits.rank(start), bits.rank(at)
            start = np.where(one, zeros + a, start - a)
            at = np.where(one, zeros + b, at - b)
        return at - start

    def get(self, at: np.ndarray) -> np.ndarray:
        symbol = np.zeros_like(at)
        for bits, zeros in self.levels:
            one, ones = bits.get(at), bits.rank(at)
            symbol = symbol * 2 + one
            at = np.where(one, zeros + ones, at - ones)
        return symbol


def suffix_order(text: np.ndarray) -> np.ndarray:
    """All suffixes of ``text`` in order; each 0 is an end mark of its own, by place.

    Ranks of doubling length are sorted until they are distinct, which takes
    as many rounds as the longest stretch without a 0 has binary digits.
    """
    ends = np.flatnonzero(text == 0)
    rank = text.astype(np.int64) + len(ends)
    rank[ends] = np.arange(len(ends))
    step, n = 1, len(text)
    while True:
        order = np.argsort(rank)
        ordered = rank[order]
        new = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
        rank[order] = new
        if new[-1] == n - 1:
            return order
        after = np.zeros(n, dtype=np.int64)
        after[:-step] = rank[step:] + 1
        rank = rank * (n + 1) + after
        step *= 2


class FMIndex:
    """Finds phrases in ``text``, whose symbols are positive and whose last symbol is 0.

    Occurrences never span a 0.  Every ``sample``-th position is stored, and so
    is each position after a 0; the others are found by stepping back to one.
    """

    def __init__(self, text: np.ndarray, sample: int = 8):
        order = suffix_order(text)
        self.size = len(text)
        before = text[order - 1]
        self.tree = WaveletTree(before)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])
        known = (order % sample == 0) | (before == 0)
        self.sampled, self.places = BitVector(known), order[known]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges [low, high) of the phrases (one per row, equally long), by backward search."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), self.size, dtype=np.int64)
        alive = np.arange(len(phrases))
        for k in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[alive, k]
            low[alive] = self.first[symbol] + self.tree.rank(symbol, low[alive])
            high[alive] = self.first[symbol] + self.tree.rank(symbol, high[alive])
            alive = alive[low[alive] < high[alive]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The text position of each row."""
        found = np.empty(len(rows), dtype=np.int64)
        open_, steps = np.arange(len(rows)), 0
        while len(open_):
            known = self.sampled.get(rows)
            found[open_[known]] = self.places[self.sampled.rank(rows[known])] + steps
            open_, rows = open_[~known], rows[~known]
            symbol = self.tree.get(rows)
            rows = self.first[symbol] + self.tree.rank(symbol, rows)
            steps += 1
        return found
