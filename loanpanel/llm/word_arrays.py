"""Words of many texts at once, found on the bytes of an Arrow column."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: What a byte is: part of a word, a gap between words, or a gap that also ends a piece of text.
WORD, GAP, END = 0, 1, 2


@dataclass
class Words:
    """Words in the order of the texts."""

    code: np.ndarray  # the number of each word in ``names``
    row: np.ndarray  # its text
    opens: np.ndarray  # True for the first word of a text or piece
    names: pa.Array  # the distinct words, as bytes


def byte_kinds(gaps: bytes, ends: bytes = b"") -> np.ndarray:
    """What each of the 256 bytes is."""
    kinds = np.zeros(256, dtype=np.uint8)
    kinds[list(gaps)] = GAP
    kinds[list(ends)] = END
    return kinds


def find_words(texts: pa.Array, kinds: np.ndarray, folded: np.ndarray | None = None) -> Words:
    """The words of a column of texts; NULL has none.  ``folded`` maps bytes before they are read."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    limits = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data or b"", np.uint8)[limits[0]:limits[-1]]
    limits = limits - limits[0]
    if folded is not None:
        raw = folded[raw]
    kind = kinds[raw]
    inside = kind == WORD
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = np.flatnonzero(np.diff(limits))
    first[limits[filled]] = inside[limits[filled]]
    last[limits[filled + 1] - 1] = inside[limits[filled + 1] - 1]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    row = np.searchsorted(limits[1:], starts, "right")
    ends = np.cumsum(kind == END, dtype=np.int32)[starts]
    opens = np.ones(len(starts), dtype=bool)
    opens[1:] = (row[1:] != row[:-1]) | (ends[1:] != ends[:-1])
    # Words and the gaps after them take turns in one array; every other entry is a word.
    turns = np.column_stack([starts, stops]).astype(np.int32).ravel()
    both = pa.Array.from_buffers(pa.binary(), max(0, len(turns) - 1),
                                 [None, pa.py_buffer(turns), pa.py_buffer(np.ascontiguousarray(raw))])
    coded = both.take(pa.array(np.arange(0, len(both), 2))).dictionary_encode()
    return Words(coded.indices.to_numpy(), row, opens, coded.dictionary)
