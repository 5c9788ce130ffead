"""An FM-index over words that grows all phrases of a text by one word at a time."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_STEP = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: list[bytes], seed: int = 0) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words), np.uint64, len(words))


def longer_hash(word: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Hashes of phrases, from those of their first word and of the rest."""
    mixed = (word ^ (rest * _STEP)) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(31))


@dataclass
class Phrases:
    """Phrases of one length: a row that begins with each, how often it occurs and its hash."""

    length: int
    row: np.ndarray
    count: np.ndarray
    value: np.ndarray
    frequent: np.ndarray | None = None  # which of them may grow


class PhraseIndex:
    """Suffixes of a sequence of words, sorted by their first few words.

    The rows that begin with one phrase form an interval.  ``follow`` names for each row the row
    of the suffix one word later; it is the inverse of the Burrows-Wheeler step from a row to the
    one before.  Intervals grow both ways: adding a word at the end splits an interval into
    smaller ones inside it, adding one in front leads over ``follow``.

    Word 0 marks the end of a piece of text, which no phrase spans.
    """

    def __init__(self, names: bytes, hashes: np.ndarray, sizes: np.ndarray, follow: np.ndarray):
        self.joined = names  # the words of the numbers from 1, with spaces between them
        self.hashes = hashes  # theirs, and a 0 before them
        self.sizes = sizes  # rows that begin with each number
        self.follow = follow

    @cached_property
    def names(self) -> pa.Array:
        return pa.array(self.joined.split(b" "), pa.binary()).cast(pa.string())

    @cached_property
    def _second_hashes(self) -> np.ndarray:
        return np.concatenate([[np.uint64(0)], word_hashes(self.joined.split(b" "), seed=1)])

    @classmethod
    def build(cls, words: np.ndarray, names: list[bytes], depth: int) -> PhraseIndex:
        """The index of ``words`` (numbers, the last one 0) for phrases of up to ``depth`` words."""
        rank, known = words.astype(np.int64), 1
        while True:
            ahead = np.zeros_like(rank)
            ahead[:-known] = rank[known:]
            rank = rank * (int(rank.max()) + 1) + np.where(words == 0, 0, ahead)
            order = np.argsort(rank, kind="stable")
            known *= 2
            if known >= depth or known >= len(words):
                break
            ordered = rank[order]
            rank[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
        row = np.empty(len(words) + 1, dtype=np.int32)
        row[order] = np.arange(len(words))
        row[-1] = 0  # what follows the last end mark is never asked for
        return cls(b" ".join(names), np.concatenate([[np.uint64(0)], word_hashes(names)]),
                   np.bincount(words, minlength=len(names) + 1).astype(np.int32), row[order + 1])

    def to_bytes(self) -> bytes:
        """All of it; ``follow`` mostly grows by little, so its steps are what takes least room."""
        steps = np.diff(self.follow, prepend=np.int32(0)).view(np.uint8).reshape(-1, 4).T
        parts = [self.joined, self.hashes.tobytes(), self.sizes.tobytes(), steps.tobytes()]
        packed = [pa.compress(x, "zstd", asbytes=True) for x in parts]
        return np.array([*map(len, parts), *map(len, packed)]).tobytes() + b"".join(packed)

    @classmethod
    def from_bytes(cls, data: bytes) -> PhraseIndex:
        lengths = np.frombuffer(data[:64], np.int64).tolist()
        at, parts = 64, []
        for full, packed in zip(lengths[:4], lengths[4:]):
            parts.append(pa.decompress(data[at:at + packed], full, "zstd", asbytes=True))
            at += packed
        steps = np.ascontiguousarray(np.frombuffer(parts[3], np.uint8).reshape(4, -1).T).view(np.int32).ravel()
        return cls(parts[0], np.frombuffer(parts[1], np.uint64), np.frombuffer(parts[2], np.int32),
                   np.cumsum(steps, dtype=np.int32))

    def intervals(self, longest: int, seed: np.ndarray) -> Iterator[Phrases]:
        """All phrases of one word, then of two, up to ``longest``.

        Set ``frequent`` of what is given before asking for the next: a phrase is only given if it
        is frequent both without its last and without its first word.
        """
        first = np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)
        inside = whole = first != 0  # whole: the row's phrase ends no later than its piece
        interval, start, value = first, np.cumsum(self.sizes) - self.sizes, longer_hash(self.hashes, seed)
        for length in range(1, longest + 1):
            if length > 1:
                ahead = interval[self.follow]
                whole = inside & good[interval] & good[ahead]
                opens = np.ones(len(first), dtype=bool)
                opens[1:] = (first[1:] != first[:-1]) | (ahead[1:] != ahead[:-1])
                start = np.flatnonzero(opens)
                value = longer_hash(self.hashes[first[start]], value[ahead[start]])
                interval = np.cumsum(opens, dtype=np.int32) - 1
            kept = np.flatnonzero(whole[np.minimum(start, len(first) - 1)] & (np.diff(start, append=len(first)) > 0))
            found = Phrases(length, start[kept], np.diff(start, append=len(first))[kept], value[kept])
            yield found
            good = np.zeros(len(start), dtype=bool)
            good[kept[found.frequent]] = True

    def _words_from(self, row: np.ndarray, length: int) -> Iterator[np.ndarray]:
        """The numbers of the words that each ``row`` begins with, one place after the other."""
        first_row = np.cumsum(self.sizes)
        for _ in range(length):
            yield np.searchsorted(first_row, row, "right")
            row = self.follow[row]

    def second_hash(self, row: np.ndarray, length: int, seed: np.ndarray) -> np.ndarray:
        """Hashes of the first ``length`` words of each ``row`` that don't depend on :attr:`Phrases.value`."""
        value = np.repeat(seed, len(row))
        for word in self._words_from(row, length):
            value = longer_hash(self._second_hashes[word], value)
        return value

    def text_of(self, row: np.ndarray, length: int) -> pa.Array:
        """The first ``length`` words of each ``row``, joined by spaces."""
        parts = [self.names.take(pa.array(word - 1)) for word in self._words_from(row, length)]
        return pc.binary_join_element_wise(*parts, " ")
