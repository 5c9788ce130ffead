"""Periodic runs: stretches of words that repeat themselves three times or more.

*Candidates.*  A run of period ``q`` says each of its windows of words again ``q`` words
later.  Only stretches covered by windows that soon recur can therefore hold a run, and a run
never reaches beyond its stretch.  All other words are passed over.

*Runs.*  Ukkonen's suffix trees of a stretch and of its reversal answer in constant time how
far two places agree to the right and to the left.  Each run has a Lyndon root, which starts
at some word and ends before the next smaller suffix, or before the next greater one.  Each
such candidate is extended both ways from its root.

Texts are split by the tasks that read them, so nothing is shuffled.  Defined results: a
text that is NULL, empty or blank has no words and no runs; repeated rows are judged each on
its own; other columns pass through, and the new column's name never clashes with theirs.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanpanel.llm.columns import free_name, hex_digest
from loanpanel.llm.encoder import slices_by_size
from loanpanel.llm.suffix_tree import SuffixTree
from loanpanel.llm.word_arrays import byte_kinds, find_words

_KINDS = byte_kinds(b" \t\n\v\f\r")
_RUN = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")])
_FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(_RUN)),
                       T.StructField("strongest", _RUN), T.StructField("collapsed", T.StringType())])
_ARROW_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_ARROW_FOUND = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(_ARROW_RUN)), ("strongest", _ARROW_RUN),
                          ("collapsed", pa.string())])


def _next_below(rank: list[int]) -> list[int]:
    """For each place the next one with a smaller rank, or the length if there is none."""
    found, open_ = [len(rank)] * len(rank), []
    for i, r in enumerate(rank):
        while open_ and rank[open_[-1]] > r:
            found[open_.pop()] = i
        open_.append(i)
    return found


def runs_of(words: np.ndarray, least: int = 24, times: int = 3) -> list[tuple[int, int, int]]:
    """All maximal runs as (start, length, period), sorted.

    A run repeats its period at least ``times`` (two or more) times and has ``least`` words.
    """
    n = len(words)
    if n < least:
        return []
    small = np.unique(words, return_inverse=True)[1]
    ahead, behind = SuffixTree(small), SuffixTree(small[::-1])
    rank = ahead.rank[:n]
    place = np.tile(np.arange(n), 2)
    after = np.array(_next_below(rank.tolist()) + _next_below((-rank).tolist()))
    place, after = place[after < n], after[after < n]
    right = ahead.common(place, after)
    inner = place > 0
    left = np.zeros_like(right)
    left[inner] = behind.common(n - place[inner], n - after[inner])
    start, period = place - left, after - place
    length = after + right - start
    kept = (length >= times * period) & (length >= least)
    return sorted(set(zip(start[kept].tolist(), length[kept].tolist(), period[kept].tolist())),
                  key=lambda run: (run[0], run[2]))


def repeated_stretches(code: np.ndarray, row: np.ndarray, least: int, times: int) -> list[tuple[int, int]]:
    """[start, stop) of the stretches of words that could hold a run."""
    # The shortest run still says a window this long twice at any distance of one period.
    width = max(1, least // times)
    if len(code) < least:
        return []
    mixed = (code.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    n = len(code) - width + 1
    window = row[:n].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    for k in range(width):
        window = window * np.uint64(0xBF58476D1CE4E5B9) + mixed[k:k + n]
    inside = np.flatnonzero(row[:n] == row[width - 1:])
    order = inside[np.argsort(window[inside], kind="stable")]
    same = window[order[1:]] == window[order[:-1]]
    first, second = order[:-1][same], order[1:][same]  # each window and where it is said next
    border = np.flatnonzero(row[1:] != row[:-1]) + 1
    while True:
        edge = np.zeros(len(code) + 1, dtype=np.int64)
        for windows in (first, second):
            edge[windows] += 1
            edge[windows + width] -= 1
        covered = np.cumsum(edge[:-1]) > 0
        change = np.flatnonzero(np.diff(np.concatenate([[0], covered, [0]]).astype(np.int8)) != 0)
        cuts = border[covered[border] & covered[border - 1]]
        starts, stops = np.sort(np.concatenate([change[::2], cuts])), np.sort(np.concatenate([change[1::2], cuts]))
        # A run's windows return within its period, a small part of the stretch that holds it.
        size = (stops - starts)[np.searchsorted(starts, first, "right") - 1]
        near = (second - first) * times <= size
        if near.all():
            break
        first, second = first[near], second[near]
    long = stops - starts >= least
    return list(zip(starts[long].tolist(), stops[long].tolist()))


def find_runs(docs: DataFrame, text: str = "text", least: int = 24, times: int = 3) -> DataFrame:
    """``docs`` and, last, a struct column about their runs of words.

    ``n_words``; ``runs`` (``start`` as a word number from 0, ``length`` and ``period`` in words),
    sorted by start and period; ``strongest``, the one that repeats most often (ties: the first);
    and ``collapsed``, the text's words joined by spaces with each run cut to its first period.
    """
    name, column = free_name(docs, "periodic"), docs.columns.index(text)

    def search(texts: pa.Array) -> list[dict]:
        words = find_words(texts, _KINDS)
        bounds = np.searchsorted(words.row, np.arange(len(texts) + 1))
        runs: dict[int, list[tuple[int, int, int]]] = {}
        for a, b in repeated_stretches(words.code, words.row, least, times):
            found = runs_of(words.code[a:b], least, times)
            if found:
                doc = int(words.row[a])
                runs.setdefault(doc, []).extend((a - int(bounds[doc]) + s, n, p) for s, n, p in found)
        rows = []
        for i, (value, n) in enumerate(zip(texts, np.diff(bounds).tolist())):
            own, said = runs.get(i, []), (value.as_py() or "").encode().split()
            if own:
                kept = np.ones(n, dtype=bool)
                for s, length, p in own:
                    kept[s + p:s + length] = False
                said = [said[k] for k in np.flatnonzero(kept).tolist()]
            best = min(own, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=None)
            rows.append({"n_words": n, "runs": [dict(zip(_RUN.names, run)) for run in own],
                         "strongest": best and dict(zip(_RUN.names, best)), "collapsed": b" ".join(said).decode()})
        return rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices_by_size(batch.column(column)):
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(search(part.column(column)), _ARROW_FOUND)],
                                                 [*batch.schema.names, name])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(name, _FOUND)]))


def describe_runs(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its id, how many runs its text has, the strongest one, and digests to compare
    runs and collapsed texts by.

    ``exponent_milli`` says how often the strongest run repeats, in thousandths and rounded down.
    """
    marked = find_runs(docs.select(id_column, text), text)
    found = F.col(marked.columns[-1])
    best = found["strongest"]
    lines = F.transform(found["runs"], lambda r: F.concat(F.concat_ws(",", *[r[n].cast("string") for n in _RUN.names]),
                                                          F.lit("\n")))
    return marked.select(
        id_column, F.size(found["runs"]).cast("long").alias("n_runs"), best["start"].alias("start"),
        best["length"].alias("length"), best["period"].alias("period"),
        F.expr(f"1000 * `{marked.columns[-1]}`.strongest.length div `{marked.columns[-1]}`.strongest.period")
        .alias("exponent_milli"),
        hex_digest(F.array_join(lines, "")).alias("runs_sha256"), hex_digest(found["collapsed"]).alias("collapsed_sha256"))
