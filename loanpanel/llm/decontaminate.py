"""Benchmark decontamination with an FM-index per shard of training text.

Benchmark items are cut into windows of ``width`` consecutive words; a shorter
item is one window.  Each task indexes its documents shard by shard and looks
up all windows at once: backward search through wavelet-tree ranks gives the
occurrences, sampled suffix positions locate them, and overlapping ones merge
into removal spans.  Only stretches of words that the benchmark uses can hold a
window, so only those are indexed.  Documents are never shuffled.

The items lie in blocks of bounded size in the shared folder.  A task holds one
block at a time, so the benchmark may be as large as it likes.

Defined results: words are runs of ASCII letters, digits and all characters
beyond ASCII, compared with A-Z lower-cased; NULL texts have none.  An item
without an id removes its words but is not listed.  Other columns pass through.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanpanel.llm.columns import free_name
from loanpanel.llm.encoder import slices_by_size
from loanpanel.llm.fm_index import FMIndex
from loanpanel.llm.shared_files import new_folder, open_filesystem

_WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
#: Maps UTF-8 bytes to word bytes: capitals to small letters, what parts words to spaces.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
              for c in range(256))
_ITEMS_PER_BLOCK = 20_000


def words_of_text(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


class Phrases:
    """The windows of some benchmark items, as numbers of their own vocabulary."""

    def __init__(self, items: list[tuple[str | None, str | None]], width: int):
        windows: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
        for item, text in items:
            words = words_of_text(text)
            for i in range(max(1, len(words) - width + 1) if words else 0):
                windows[tuple(words[i:i + width])].update([] if item is None else [item])
        self.vocabulary: dict[bytes, int] = {}
        by_length = defaultdict(list)
        for window, owners in windows.items():
            by_length[len(window)].append(
                ([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in window], owners))
        self.groups = [(n, np.array([w for w, _ in found]), [o for _, o in found])
                       for n, found in sorted(by_length.items())]
        self.shortest = min(by_length, default=0)

    def find(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray, list[set[str]]]]:
        """Occurrences in ``words`` (numbers; 0: not in the vocabulary): length, places, owners."""
        edges = np.flatnonzero(np.diff(np.concatenate([[0], words != 0, [0]]).astype(np.int8)))
        starts, stops = edges[::2], edges[1::2]
        long = stops - starts >= self.shortest
        starts, sizes = starts[long], (stops - starts)[long] + 1  # with a 0 after each stretch
        if not self.groups or not len(starts):
            return
        ends = np.cumsum(sizes)
        place = np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1])
        text = words[np.minimum(place, len(words) - 1)]
        text[ends - 1] = 0
        index = FMIndex(text)
        for length, phrases, owners in self.groups:
            fits = phrases.max(axis=1) < len(index.first) - 1
            rows = np.flatnonzero(fits)
            low, high = index.search(phrases[rows])
            n = high - low
            if n.sum():
                after = np.cumsum(n)
                at = index.locate(np.repeat(low - (after - n), n) + np.arange(after[-1]))
                yield length, place[at], [owners[r] for r in np.repeat(rows, n)]


@lru_cache(maxsize=1)
def _load(folder: str, name: str, width: int) -> Phrases:
    files, base = open_filesystem(folder)
    with files.open_input_file(f"{base}/{name}") as source:
        return Phrases([tuple(x) for x in json.loads(source.read())], width)


def _write_blocks(items: DataFrame, item_id: str, text: str) -> tuple[str, list[str]]:
    """Items in files of a bounded number each; the files' folder and names."""
    folder = new_folder(items.sparkSession, "benchmark")
    files, base = open_filesystem(folder)
    files.create_dir(base, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = open_filesystem(folder)
        for batch in batches:
            rows = list(zip(*(c.to_pylist() for c in batch.columns)))
            for a in range(0, len(rows), _ITEMS_PER_BLOCK):
                name = f"{uuid.uuid4().hex}.json"  # a repeated task's first files are never named
                with files.open_output_stream(f"{base}/{name}") as out:
                    out.write(json.dumps(rows[a:a + _ITEMS_PER_BLOCK]).encode())
                yield pa.RecordBatch.from_pydict({"name": [name]})

    found = items.select(F.col(item_id).cast("string"), text).coalesce(
        max(1, items.count() // _ITEMS_PER_BLOCK)).mapInArrow(write, "name string").collect()
    return folder, sorted(r.name for r in found)


def _merged(hit: np.ndarray) -> np.ndarray:
    """[start, stop) of each run of hit words."""
    return np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]]).astype(np.int8))).reshape(-1, 2)


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = 10, text: str = "text",
                       item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` and, last, a struct column: ``n_words``, ``n_hit``, ``items`` (sorted as
    strings) and ``spans``, the character ranges to remove."""
    folder, blocks = _write_blocks(benchmark, item_id, item_text)
    found = T.StructType([
        T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("spans", T.ArrayType(T.ArrayType(T.IntegerType())))])
    kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                      ("spans", pa.list_(pa.list_(pa.int32())))])
    name = free_name(docs, "contamination")
    column = docs.columns.index(text)

    def search(texts: list[str | None]) -> list[dict]:
        words = [words_of_text(t) for t in texts]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(sizes + 1) - sizes - 1  # a 0 after each document
        hit = np.zeros(int(sizes.sum()) + len(sizes), dtype=bool)
        items: dict[int, set[str]] = defaultdict(set)
        for block in blocks:
            phrases = _load(folder, block, width)
            number = phrases.vocabulary.get
            numbers = np.zeros(len(hit), dtype=np.int64)
            for a, ws in zip(starts.tolist(), words):
                numbers[a:a + len(ws)] = np.fromiter(map(number, ws, repeat(0)), np.int64, len(ws))
            for length, places, owners in phrases.find(numbers):
                for k in range(length):
                    hit[places + k] = True
                for doc, names in zip((np.searchsorted(starts, places, "right") - 1).tolist(), owners):
                    items[doc] |= names
        rows = []
        for i, (a, n) in enumerate(zip(starts.tolist(), sizes.tolist())):
            own = hit[a:a + n]
            spans = []
            if own.any():
                at = [m.span() for m in _WORD.finditer(texts[i].translate(_CAPITALS))]
                spans = [[at[s][0], at[e - 1][1]] for s, e in _merged(own).tolist()]
            rows.append({"n_words": n, "n_hit": int(own.sum()), "items": sorted(items.get(i, ())), "spans": spans})
        return rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices_by_size(batch.column(column)):
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(search(part.column(column).to_pylist()), kind)],
                    [*batch.schema.names, name])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(name, found)]))


_CAPITALS = {c: c + 32 for c in range(65, 91)}


def remove_contamination(docs: DataFrame, benchmark: DataFrame, width: int = 10,
                         text: str = "text") -> DataFrame:
    """``docs`` with all benchmark passages cut out of their texts; every row stays."""
    marked = find_contamination(docs, benchmark, width, text)
    spans = F.col(marked.columns[-1])["spans"]
    # What lies between the removed spans, in order.
    starts = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s[1]))
    stops = F.concat(F.transform(spans, lambda s: s[0]), F.array(F.length(text)))
    rest = F.array_join(F.zip_with(starts, stops, lambda a, b: F.substr(text, a + 1, b - a)), "")
    cleaned = F.when(F.size(spans) > 0, rest).otherwise(F.col(text))
    return marked.select(*[cleaned.alias(c) if c == text else F.col(c) for c in docs.columns])
