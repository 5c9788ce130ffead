"""Bounded-space packing of documents into training sequences.

Each partition keeps a fixed number of open windows.  A document longer than a
window fills whole windows first; what is left is placed where it fits best.
When it fits nowhere, the fullest window is filled with the head of the piece
if its gap is worth a cut, and leaves.  So memory is bounded whatever the size
of a partition, and no row is shuffled to pack it.

The windows still open at the end of each partition are merged: groups of
partitions pack theirs into each other, again by best fit.

Result, one row per piece: the document's ``doc_id``, ``start`` in its
document, ``length``, ``ids`` and their checksum ``ids_crc32``, ``doc_tokens``,
and ``sequence_id`` with the piece's ``offset`` in it.  NULL and empty texts are
a single end id.  Repeated rows are packed as separate documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanpanel.llm.encoder import shared_encoder
from loanpanel.llm.shared_files import stored

#: Windows are numbered by partition: partition * 2^32 + number.
_PER_PARTITION = 1 << 32
_PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
    ("ids", pa.list_(pa.int32())), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()),
    ("window", pa.int64()), ("offset", pa.int64()), ("done", pa.bool_())])
_PIECES_DDL = ("doc_id long, start long, length long, ids array<int>, ids_crc32 long, "
               "doc_tokens long, window long, offset long, done boolean")


class OpenWindows:
    """At most ``space`` open windows of ``size`` places; items are placed by best fit."""

    def __init__(self, size: int, space: int):
        self.size, self.space = size, space
        self.used: dict[int, int] = {}
        self.made = 0

    def fullest(self) -> int:
        return max(self.used, key=self.used.get)

    def best_fit(self, length: int) -> int | None:
        """The open window that ``length`` leaves with the smallest gap, if it fits in any."""
        room = self.size - length
        fitting = [(used, -w) for w, used in self.used.items() if used <= room]
        return -max(fitting)[1] if fitting else None

    def open(self) -> int:
        self.used[self.made] = 0
        self.made += 1
        return self.made - 1

    def put(self, window: int, length: int) -> int:
        """Place ``length`` in ``window`` and return its offset there."""
        offset = self.used[window]
        self.used[window] = offset + length
        return offset


def place(windows: OpenWindows, length: int, least_cut: int) -> Iterator[tuple[int, int, int, int | None]]:
    """Place an item of ``length``: yields (start in the item, window, offset, window that left)."""
    start = 0
    while length - start >= windows.size:
        window = windows.open()
        windows.put(window, windows.size)
        del windows.used[window]
        yield start, window, 0, window
        start += windows.size
    while start < length:
        rest = length - start
        window = windows.best_fit(rest)
        if window is None and len(windows.used) < windows.space:
            window = windows.open()
        if window is not None:
            offset = windows.put(window, rest)
            full = windows.used[window] == windows.size
            if full:
                del windows.used[window]
            yield start, window, offset, window if full else None
            return
        window = windows.fullest()
        gap = windows.size - windows.used[window]
        if gap >= least_cut:
            yield start, window, windows.put(window, gap), window
            start += gap
        else:
            yield start, window, -1, window
        del windows.used[window]


def _pack_partition(tokenizer: str, end_id: int, size: int, space: int, least_cut: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer, end_id)
        windows = OpenWindows(size, space)
        first = TaskContext.get().partitionId() * _PER_PARTITION
        waiting: dict[int, list[tuple]] = {}  # the pieces of each open window
        ready: list[tuple] = []

        def flush(pieces: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*pieces))
            ids = columns[3]
            ends = np.cumsum([0, *map(len, ids)])
            columns[3] = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                  pa.array(np.concatenate(ids).astype(np.int32)))
            return pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, _PIECES)],
                schema=_PIECES)

        for batch in batches:
            keys = batch.column(0).to_pylist()
            for row, ids, ends in encoder.encode(batch.column(1)):
                for i, (a, b) in enumerate(zip([0, *ends[:-1]], ends)):
                    doc, n = ids[a:b], int(b - a)
                    steps = list(place(windows, n, least_cut))
                    placed = [s for s in steps if s[2] >= 0]
                    for start, window, offset, left in steps:
                        if offset >= 0:
                            stop = next((s[0] for s in placed if s[0] > start), n)
                            piece = doc[start:stop].copy()
                            waiting.setdefault(window, []).append(
                                (keys[row + i], start, stop - start, piece,
                                 crc32(piece.astype("<u4", copy=False)), n, first + window, offset))
                        if left is not None:
                            ready += [(*p, True) for p in waiting.pop(left)]
                    if len(ready) >= 2000:
                        yield flush(ready)
                        ready = []
        ready += [(*p, False) for pieces in waiting.values() for p in pieces]
        if ready:
            yield flush(ready)

    return pack


def _merge(size: int, space: int):
    """Best-fit of whole open windows into sequences; one group of partitions per call."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = OpenWindows(size, space)
        names: dict[int, int] = {}
        for batch in batches:
            found = [[], [], []]
            for window, used in zip(*(c.to_pylist() for c in batch.columns)):
                into = windows.best_fit(used)
                if into is None:
                    if len(windows.used) >= space:
                        del windows.used[windows.fullest()]
                    into = windows.open()
                    names[into] = window  # a sequence keeps the number of its first window
                for column, value in zip(found, (window, names[into], windows.put(into, used))):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found],
                                             ["window", "sequence_id", "base"])
    return merge


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048,
                   open_windows: int = 64, least_cut: int = 16, group: int = 256,
                   id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack every document into sequences of at most ``size`` ids.

    ``open_windows`` bounds the memory of a partition, ``least_cut`` is the
    smallest gap that a document is cut for, and ``group`` the number of
    partitions whose leftover windows are merged together.
    """
    pieces = stored(docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).alias("text"))
                    .mapInArrow(_pack_partition(tokenizer, end_id, size, open_windows, least_cut),
                                _PIECES_DDL), "pieces")
    left = pieces.where(~F.col("done"))
    # A row of two numbers per open window, largest first within its group of partitions.
    gathered = (left.groupBy("window").agg(F.sum("length").alias("used"))
                .withColumn("group", F.floor(F.col("window") / F.lit(_PER_PARTITION * group)))
                .repartition("group").sortWithinPartitions("group", F.desc("used"), "window"))
    merged = gathered.select("window", "used").mapInArrow(
        _merge(size, open_windows), "window long, sequence_id long, base long")
    columns = ["doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens"]
    return (pieces.where("done").select(*columns, F.col("window").alias("sequence_id"), "offset")
            .unionByName(left.join(merged, "window").select(
                *columns, "sequence_id", (F.col("base") + F.col("offset")).alias("offset"))))
