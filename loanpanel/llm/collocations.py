"""Collocations: phrases whose words occur together far more often than apart.

*Shards.*  Each task turns its texts into FM-indexes over word numbers, one for each language
and a bounded number of words, and writes them to the shared folder.  Texts are read once and
never shuffled.

*Counts.*  Phrases are grown from the shards' intervals, one word at a time.  A phrase can only be
frequent if it is so without its first and without its last word, so no others are grown.  The
counts of one length are first summed by part of a hash, which tells the shards through a bit table
of bounded size what may be frequent.  Phrases that share such a part or a bit let more through, but
never hide one.  What came through is summed again by two whole hashes, 128 bits, which tell all
phrases apart.  A task adds up several shards first, so what is sent grows with the number of
phrases and not with the number of shards that have them.  In the end, one of the shards that have
a frequent phrase spells it out.

*Scores.*  What remains are frequent phrases only.  Their parts, extensions and scores are
joins and sums of exact numbers.

Defined results: NULL texts have no words; texts without a language count as ``und``; repeated
rows count as often as they occur; a table without frequent phrases gives no rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanpanel.llm.encoder import slices_by_size
from loanpanel.llm.phrase_index import PhraseIndex, Phrases, longer_hash, word_hashes
from loanpanel.llm.shared_files import new_folder, open_filesystem, stored
from loanpanel.llm.word_arrays import byte_kinds, find_words

NO_LANGUAGE = "und"
#: Words that a task gathers before it writes its shards.
SHARD_WORDS = 4_000_000
#: Bits for each frequent phrase in the table that shards read, and its largest size (32 MB).
_BITS_EACH, _MOST_BITS = 16, 1 << 28
#: Bits of one row of that table.
_PIECE = 1 << 20
#: Words for each part of the hashes that are summed in one task.
_PART_WORDS = 1 << 22
#: Bits within a part, and those at the end of a hash that are not used then.
_PART_BITS, _UNUSED = 31, 33
#: Phrases that a task holds, with their counts so far, before it sends them on (40 MB).
_HELD = 1_000_000

_KINDS = byte_kinds(b" \t", b".,;:!?\n\v\f\r")
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class _Shard:
    """The words of one language that a task has gathered so far."""

    def __init__(self):
        self.numbers: dict[bytes, int] = {}
        self.parts: list[np.ndarray] = []

    def add(self, names: list[bytes], code: np.ndarray, opens: np.ndarray) -> None:
        """Words as places in ``names``; ``opens`` marks those that begin a piece."""
        used = np.unique(code)
        number = np.zeros(len(names), dtype=np.int32)
        number[used] = [self.numbers.setdefault(names[i], len(self.numbers) + 1) for i in used.tolist()]
        marked = np.zeros(len(code) + int(opens.sum()), dtype=np.int32)
        marked[np.arange(len(code)) + np.cumsum(opens) - 1] = number[code]  # an end mark after each piece
        self.parts.append(marked)

    def index(self, depth: int) -> PhraseIndex:
        return PhraseIndex.build(np.concatenate(self.parts), list(self.numbers), depth)


def write_shards(texts: DataFrame, depth: int, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Index ``texts`` (``lang``, ``text``); per shard and word: ``lang``, ``shard`` (a file), ``phrase``, ``n``."""
    folder = new_folder(texts.sparkSession, "phrase-index")
    files, base = open_filesystem(folder)
    files.create_dir(base, recursive=True)

    def written(shards: dict[str, _Shard]) -> Iterator[pa.RecordBatch]:
        files, base = open_filesystem(folder)
        for lang, shard in shards.items():
            index = shard.index(depth)
            name = f"{uuid.uuid4().hex}.index"  # a repeated task's first files are never named
            with files.open_output_stream(f"{base}/{name}") as target:
                target.write(index.to_bytes())
            n = len(index.names)
            yield pa.RecordBatch.from_pydict({
                "lang": [lang] * n, "shard": [f"{folder}/{name}"] * n, "phrase": index.names,
                "n": index.sizes[1:].astype(np.int64)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards: dict[str, _Shard] = {}
        gathered = 0
        for batch in batches:
            for a, b in slices_by_size(batch.column(1)):
                words = find_words(batch.column(1).slice(a, b - a), _KINDS, _LOWER)
                names = words.names.to_pylist()
                langs = batch.column(0).slice(a, b - a).dictionary_encode()
                of_word = langs.indices.to_numpy()[words.row]
                for k in np.unique(of_word).tolist():
                    at = of_word == k
                    shards.setdefault(langs.dictionary[k].as_py(), _Shard()).add(names, words.code[at], words.opens[at])
                gathered += len(words.code)
                if gathered >= shard_words:
                    yield from written(shards)
                    shards, gathered = {}, 0
        yield from written(shards)

    return texts.mapInArrow(run, "lang string, shard string, phrase string, n long")


def _seed(lang: str) -> np.ndarray:
    """What the hashes of a language's phrases start from."""
    return np.array([xxhash.xxh64_intdigest(lang)], np.uint64)


@dataclass
class _Table:
    """Bits, in a folder, that are set for the hashes of all frequent phrases of one length."""

    folder: str
    size: int

    def reader(self) -> Callable[[np.ndarray], np.ndarray]:
        files, base = open_filesystem(self.folder)
        bits = np.zeros(self.size // 8, dtype=np.uint8)
        table = pq.read_table(base, filesystem=files)
        for piece, held in zip(table["piece"].to_pylist(), table["bits"]):
            bits[piece * (_PIECE // 8):(piece + 1) * (_PIECE // 8)] = np.frombuffer(held.as_py(), np.uint8)

        def has(value: np.ndarray) -> np.ndarray:
            bit = (value >> np.uint64(_UNUSED)).astype(np.int64) % self.size
            return (bits[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1

        return has


def _read_index(shard: str) -> PhraseIndex:
    files, path = open_filesystem(shard)
    with files.open_input_file(path) as source:
        return PhraseIndex.from_bytes(source.read())


def _grown(names: Iterable[str], langs: Iterable[str], tables: list[_Table],
           longest: int) -> Iterator[tuple[tuple[str, str], PhraseIndex, Phrases]]:
    """Phrases of each length in each shard; those that miss the table of their length do not grow."""
    readers = [t.reader() for t in tables]
    for name, lang in zip(names, langs):
        index = _read_index(name)
        for phrases in index.intervals(longest, _seed(lang)):
            if phrases.length <= len(readers):
                phrases.frequent = readers[phrases.length - 1](phrases.value)
            else:
                phrases.frequent = np.zeros(len(phrases.value), dtype=bool)
            yield (name, lang), index, phrases


def _hashes_of_words(frequent: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            seeds = np.concatenate([_seed(x) for x in langs.dictionary.to_pylist()] or [np.empty(0, np.uint64)])
            value = longer_hash(word_hashes(batch["phrase"].cast(pa.binary()).to_pylist()), seeds[langs.indices])
            yield pa.RecordBatch.from_arrays([pa.array((value >> np.uint64(_UNUSED)).astype(np.int64))], ["hash"])

    return frequent.select("lang", "phrase").mapInArrow(run, "hash long")


def _part_width(words: int) -> int:
    """With how many bits a hash names its part; the bits within the part follow."""
    width = 0
    while (_PART_WORDS << width) < words:
        width += 1
    return width


def _frequent_hashes(shards: DataFrame, words: int, tables: list[_Table], least: int) -> DataFrame:
    """Hashes of the frequent phrases one word longer than those of the last of ``tables``.

    Shards send sorted parts of hashes with their counts, a few bytes for each phrase.  The more
    ``words`` there are, the more parts, so that a part stays small, and the more bits are compared.
    """
    length, width = len(tables) + 1, _part_width(words)
    parts = 1 << width

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, phrases in _grown(batch["shard"].to_pylist(), batch["lang"].to_pylist(), tables, length):
                if phrases.length < length:
                    continue
                order = np.argsort(phrases.value)
                value, count = phrases.value[order] >> np.uint64(_UNUSED - width), phrases.count[order]
                part = (value >> np.uint64(_PART_BITS)).astype(np.int64)
                key = (value & np.uint64((1 << _PART_BITS) - 1)).astype(np.int32)
                limits = np.searchsorted(part, np.arange(parts + 1)).astype(np.int32)
                steps = np.diff(key, prepend=np.int32(0))
                opens = limits[:-1][np.diff(limits) > 0]
                steps[opens] = key[opens]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(parts)), pa.ListArray.from_arrays(limits, pa.array(steps)),
                     pa.ListArray.from_arrays(limits, pa.array(count.astype(np.int32)))], ["part", "steps", "counts"])

    def add_up(table: pa.Table) -> pa.Table:
        keys = np.concatenate([np.cumsum(x.values.to_numpy(), dtype=np.int64) for x in table["steps"]])
        counts = np.concatenate([x.values.to_numpy() for x in table["counts"]])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        opens = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else order
        totals = np.add.reduceat(counts[order].astype(np.int64), opens) if len(keys) else order
        found = (table["part"][0].as_py() << _PART_BITS) + keys[opens][totals >= least]
        return pa.table({"hash": found >> width})

    return (shards.mapInArrow(send, "part long, steps array<int>, counts array<int>")
            .groupBy("part").applyInArrow(add_up, "hash long"))


def _table_of(hashes: DataFrame) -> _Table:
    frequent = stored(hashes, "frequent-hashes")
    size, wanted = _PIECE, frequent.count() * _BITS_EACH
    while size < min(wanted, _MOST_BITS):
        size *= 2

    def fill(table: pa.Table) -> pa.Table:
        bits = np.zeros(_PIECE, dtype=bool)
        bits[table["bit"].to_numpy()] = True
        return pa.table({"piece": table["piece"][:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    folder = new_folder(hashes.sparkSession, "frequent-phrases")
    bit = F.col("hash") % size
    (frequent.select((bit / _PIECE).cast("long").alias("piece"), (bit % _PIECE).alias("bit")).distinct()
     .groupBy("piece").applyInArrow(fill, "piece long, bits binary").write.parquet(folder))
    return _Table(folder, size)


def _summed(entries: list[np.ndarray], pick: int) -> list[np.ndarray]:
    """One entry for each phrase (two hashes, occurrences, shard, row, size), in order of its hashes.

    Any shard that has a phrase can spell it; hash number ``pick`` deals the phrases out evenly.
    """
    first, second, n, *place = entries
    order = np.lexsort((second, first))
    opens = np.ones(len(order), dtype=bool)
    opens[1:] = (np.diff(first[order]) != 0) | (np.diff(second[order]) != 0)
    opens = np.flatnonzero(opens)
    one = order[opens]
    chosen = order[opens + entries[pick][one] % np.diff(opens, append=len(order))]
    return [first[one], second[one], np.add.reduceat(n[order], opens) if len(opens) else n, *[c[chosen] for c in place]]


def frequent_phrases(shards: DataFrame, words: int, tables: list[_Table], longest: int, least: int) -> DataFrame:
    """Phrases of 2 to ``longest`` words with ``least`` occurrences in all ``shards`` of their language.

    Each is one row (``lang``, ``phrase``, ``size``, ``a``), spelled out by one of the shards that have it.
    A task adds up the shards of one language before it sends anything.
    """
    width, most = _part_width(words), _HELD
    entry = {"first": "long", "second": "long", "n": "long", "number": "long", "row": "int", "size": "int"}

    def packed(entries: list[np.ndarray]) -> pa.RecordBatch:
        value = entries[0].view(np.uint64)
        part = (value >> np.uint64(_UNUSED - width) >> np.uint64(_PART_BITS)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        held, opens = np.unique(part[order], return_index=True)
        limits = pa.array(np.append(opens, len(part)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(limits, pa.array(c[order])) for c in entries]
        return pa.RecordBatch.from_arrays([pa.array(held), *lists], ["part", *entry])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, held = [], 0
        for batch in batches:
            number_of = dict(zip(batch["shard"].to_pylist(), batch["number"].to_pylist()))
            for (shard, lang), index, phrases in _grown(number_of, batch["lang"].to_pylist(), tables, longest):
                if phrases.length == 1:
                    continue
                chosen = np.flatnonzero(phrases.frequent)
                row = phrases.row[chosen].astype(np.int32)
                gathered.append([
                    phrases.value[chosen].view(np.int64),
                    index.second_hash(row, phrases.length, _seed(lang)).view(np.int64),
                    phrases.count[chosen].astype(np.int64), np.full(len(row), number_of[shard]), row,
                    np.full(len(row), phrases.length, np.int32)])
                held += len(row)
                if held >= 2 * most:
                    gathered = [_summed([np.concatenate(c) for c in zip(*gathered)], 1)]
                    held = len(gathered[0][0])
                    if held >= most:
                        yield packed(gathered[0])
                        gathered, held = [], 0
        if held:
            yield packed(_summed([np.concatenate(c) for c in zip(*gathered)], 1))

    def add_up(table: pa.Table) -> pa.Table:
        _, _, n, *place = _summed([pc.list_flatten(table[c]).to_numpy() for c in entry], 0)
        return pa.table([c[n >= least] for c in (n, *place)], ["a", "number", "row", "size"])

    def spell(table: pa.Table) -> pa.Table:
        index = _read_index(table["shard"][0].as_py())
        size, spelled = table["size"].to_numpy(), []
        for length in np.unique(size).tolist():
            part = table.filter(pa.array(size == length))
            spelled.append(pa.table({"lang": part["lang"], "phrase": index.text_of(part["row"].to_numpy(), length),
                                     "size": part["size"], "a": part["a"]}))
        return pa.concat_tables(spelled)

    lists = ", ".join(f"{c} array<{kind}>" for c, kind in entry.items())
    tasks = 4 * shards.sparkSession.sparkContext.defaultParallelism
    return (shards.repartitionByRange(tasks, "lang", "shard").mapInArrow(send, f"part long, {lists}")
            .groupBy("part").applyInArrow(add_up, "a long, number long, row int, size int")
            .join(shards, "number").groupBy("shard").applyInArrow(spell, "lang string, phrase string, size int, a long"))


def count_phrases(docs: DataFrame, longest: int = 4, least: int = 30, lang: str = "lang", text: str = "text",
                  shard_words: int = SHARD_WORDS) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times in their language.

    Returns them as ``lang``, ``phrase``, ``size`` (words) and ``a`` (occurrences), and each
    language's number of words as ``lang`` and ``n``.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit(NO_LANGUAGE)).alias("lang"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"))
    words = stored(write_shards(texts, longest, shard_words), "words")
    sizes = stored(words.groupBy("lang").agg(F.sum("n").alias("n")), "sizes")
    shards = words.select("lang", "shard").distinct().withColumn("number", F.monotonically_increasing_id())
    shards = stored(shards, "shards")
    spread = shards.repartition(max(1, shards.count()))  # a shard is little to read and much to work on
    total = sizes.agg(F.sum("n")).first()[0] or 0
    singles = words.groupBy("lang", "phrase").agg(F.sum("n").alias("a")).where(F.col("a") >= least)
    singles = stored(singles.select("lang", "phrase", F.lit(1).alias("size"), "a"), "frequent-words")
    tables = [_table_of(_hashes_of_words(singles))]
    while len(tables) < longest:
        tables.append(_table_of(_frequent_hashes(spread, total, tables, least)))

    found = frequent_phrases(shards, total, tables, longest, least)
    return stored(found.unionByName(singles), "phrases"), sizes


def mine_collocations(docs: DataFrame, top: int = 2000, longest: int = 4, least: int = 30, scale: int = 2_000_000,
                      swallowed: int = 80, lang: str = "lang", text: str = "text",
                      shard_words: int = SHARD_WORDS) -> DataFrame:
    """The ``top`` collocations of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase that occurs ``a`` times is cut into two parts, which occur ``l`` and ``r`` times.
    Its score is ``scale * a / (l + r)``, rounded down, at the cut where that is lowest.  A phrase
    goes if ``swallowed`` percent of its occurrences or more lie within one longer phrase.
    """
    phrases, sizes = count_phrases(docs, longest, least, lang, text, shard_words)
    long = phrases.where("size >= 2")
    words = F.split("phrase", " ")
    cuts = (long.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .withColumn("left", F.array_join(F.slice(words, F.lit(1), F.col("k")), " "))
            .withColumn("right", F.array_join(F.slice(words, F.col("k") + 1, F.col("size")), " ")))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side])
    score = F.expr(f"cast(a as decimal(20, 0)) * {scale} div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    # One word more at either end; what lies within a still longer phrase lies within one of these.
    inner = F.array(F.slice(words, F.lit(1), F.col("size") - 1), F.slice(words, F.lit(2), F.col("size") - 1))
    wider = (long.where("size >= 3").select("lang", "a", F.explode(inner).alias("inner"))
             .groupBy("lang", F.array_join("inner", " ").alias("phrase")).agg(F.max("a").alias("wider")))
    kept = (scored.join(wider, ["lang", "phrase"], "left")
            .where(F.expr(f"wider is null or cast(wider as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * {swallowed}"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    best_first = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The first ones of each part, then of fewer parts, so that no task sorts a whole language.
    for parts in (1024, 32, 1):
        part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(parts))).orderBy(*best_first)
        kept = kept.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    return (kept.join(sizes, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
