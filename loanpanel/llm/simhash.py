"""SimHash near-dedup with vantage-point trees.

*Fingerprints.*  A text's words (ASCII letters lower-cased) form shingles; each
is hashed to 64 bits with XXH64, seed 42.  A bit of the fingerprint is set when
more than half of the hashes have it.  Texts with fewer words than a shingle
hash their whole sequence; texts without words have fingerprint zero.

*Links.*  Equal fingerprints are one node.  Two nodes link when they differ in at
most ``distance`` bits.  Random fingerprints lie about 32 bits apart, so a tree
over all of them could prune next to nothing at a radius of a few bits.  They
are therefore first partitioned by their distance on bands of bits: cut into
``distance + 2`` bands, two fingerprints within ``distance`` agree wholly on at
least two of them, so every link lies in a shard of nodes that agree on two
bands.  Small shards compare their nodes directly.  A larger one builds a
vantage-point tree over the whole distance: a branch beyond the triangle bound is
pruned, one on the boundary is searched, and a ball so small that all its nodes
lie within ``distance`` of each other is linked without comparing them.

*Groups.*  A shard emits each node's link to the smallest id it reaches there,
never all pairs.  Links are joined to groups by repeated star contraction on
Spark; no list of links or groups reaches the driver.

Defined results: rows without an id get a fingerprint and no group, and link
nothing; repeated ids are one node per fingerprint; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanpanel.llm.shared_files import stored

#: Nodes of a shard that are compared directly, and a leaf's size in larger trees.
_LEAF = 64
#: Hashes whose bits are counted at a time.
_COUNTED = 1 << 14


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The unsigned 64-bit fingerprint of a text."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), 42)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:-shingle].tolist()]
    stops = (ends[shingle - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, stops)),
                         np.uint64, len(stops))
    counts = np.zeros(64, dtype=np.int64)
    for a in range(0, len(hashes), _COUNTED):
        block = hashes[a:a + _COUNTED].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4, id_column: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit integer, of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)),
                                np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col(id_column).cast("long"), text).mapInArrow(run, "doc_id long, bits long")


class _Groups:
    """Union-find over the nodes of one shard."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def root(self, i: int) -> int:
        parent = self.parent
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def link(self, i: int, others: np.ndarray) -> None:
        a = self.root(i)
        for b in {self.root(j) for j in others.tolist()}:
            self.parent[max(a, b)] = a = min(a, b)


def _apart(bits: np.ndarray, one: np.uint64) -> np.ndarray:
    return np.bitwise_count(bits ^ one)


@dataclass
class _Ball:
    """A branch: all its ``nodes``, and the vantage point that splits them unless it is a leaf."""

    nodes: np.ndarray
    point: int = -1
    radius: int = 0
    inside: _Ball | None = None
    outside: _Ball | None = None
    group: int = -1  # a node whose group holds the whole branch


class VantagePointTree:
    """Groups the nodes of a shard that are joined by links of at most ``distance`` bits."""

    def __init__(self, bits: np.ndarray, distance: int):
        self.bits, self.distance = bits, distance
        self.groups = _Groups(len(bits))
        self.tree = self._build(np.arange(len(bits)))
        self._settle(self.tree)
        for i in range(len(bits)):
            self._search(i)

    def _build(self, nodes: np.ndarray) -> _Ball:
        if len(nodes) <= _LEAF:
            return _Ball(nodes)
        point = int(nodes[len(nodes) // 2])
        far = _apart(self.bits[nodes], self.bits[point])
        self.groups.link(point, nodes[far <= self.distance])
        if int(far.max()) * 2 <= self.distance:
            return _Ball(nodes)  # any two of them lie within the distance
        radius = int(np.median(far))
        if radius == far.max():
            radius -= 1
        inside = far <= radius
        return _Ball(nodes, point, radius, self._build(nodes[inside]), self._build(nodes[~inside]))

    def _settle(self, ball: _Ball) -> None:
        """Mark branches that building has already joined; their own nodes skip them."""
        if ball.inside:
            self._settle(ball.inside)
            self._settle(ball.outside)
        if len({self.groups.root(i) for i in ball.nodes.tolist()}) == 1:
            ball.group = int(ball.nodes[0])

    def _search(self, i: int) -> None:
        stack, one = [self.tree], self.bits[i]
        while stack:
            ball = stack.pop()
            if ball.group >= 0 and self.groups.root(ball.group) == self.groups.root(i):
                continue
            if ball.inside is None:
                self.groups.link(i, ball.nodes[_apart(self.bits[ball.nodes], one) <= self.distance])
                continue
            far = int(np.bitwise_count(self.bits[ball.point] ^ one))
            if far <= ball.radius + self.distance:
                stack.append(ball.inside)
            if far > ball.radius - self.distance:
                stack.append(ball.outside)


def _shard_links(shard: np.ndarray, bits: np.ndarray, node: np.ndarray,
                 distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, smallest node of its group there) of whole shards, sorted by shard and node."""
    edges = np.flatnonzero(np.concatenate([[True], shard[1:] != shard[:-1], [True]]))
    sizes = np.diff(edges)
    run = np.repeat(np.arange(len(sizes)), sizes)
    linked = sizes > _LEAF
    for k in range(1, min(_LEAF, int(sizes.max(initial=1)))):
        near = (run[k:] == run[:-k]) & (_apart(bits[k:], bits[:-k]) <= distance)
        linked[run[k:][near]] = True
    a, b = [], []
    for r in np.flatnonzero(linked):
        at = slice(edges[r], edges[r + 1])
        groups = VantagePointTree(bits[at], distance).groups
        roots = np.fromiter(map(groups.root, range(sizes[r])), np.int64, sizes[r])
        moved = np.flatnonzero(roots != np.arange(sizes[r]))
        a.append(node[at][moved])
        b.append(node[at][roots[moved]])
    none = [np.empty(0, np.int64)]
    return np.concatenate(a or none), np.concatenate(b or none)


def near_links(nodes: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``a > b`` between ids of ``nodes`` (``node``, ``bits``) that join all groups."""
    bands = np.array_split(np.arange(64), distance + 2)
    masks = [int(np.bitwise_or.reduce(np.uint64(1) << np.concatenate([x, y]).astype(np.uint64)).view(np.int64))
             for x, y in combinations(bands, 2)]
    sharded = (nodes.select("node", "bits", F.explode(F.array(*[
        F.xxhash64(F.lit(k), F.col("bits").bitwiseAND(F.lit(m))) for k, m in enumerate(masks)])).alias("shard"))
        .repartition("shard").sortWithinPartitions("shard", "node").select("shard", "bits", "node"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 3  # the last shard, which the next batch may continue
        waiting: list[list[np.ndarray]] = []

        def links(columns: list[np.ndarray]) -> pa.RecordBatch:
            a, b = _shard_links(columns[0], columns[1].view(np.uint64), columns[2], distance)
            return pa.RecordBatch.from_pydict({"a": a, "b": b})

        for batch in batches:
            new = [c.to_numpy() for c in batch.columns]
            waiting.append(new)
            if not len(new[0]) or new[0][0] == new[0][-1]:
                continue  # one shard fills the batch
            held = [np.concatenate(c) for c in zip(held, *waiting)]
            waiting = []
            cut = int(np.searchsorted(held[0], held[0][-1]))
            yield links([c[:cut] for c in held])
            held = [c[cut:] for c in held]
        held = [np.concatenate(c) for c in zip(held, *waiting)]
        if len(held[0]):
            yield links(held)

    return sharded.mapInArrow(run, "a long, b long").distinct()


def contract(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest id that it reaches over ``links`` (``a > b``).

    Alternates the two star steps of connected components until nothing
    moves; a long chain shrinks by a constant factor each time.
    """
    def state(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()

    now = stored(links, "links")
    before = state(now)
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = (both.join(least, "a").where(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .where(F.col("a") != F.col("b")).unionByName(low.withColumnRenamed("low", "b")).distinct())
        now = stored(small, "links")
        after = state(now)
        if after == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = after


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, distance: int = 4,
                          id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``."""
    marked = stored(fingerprints(docs, shingle, id_column, text), "fingerprints")
    nodes = marked.where(F.col("doc_id").isNotNull()).groupBy("bits").agg(F.min("doc_id").alias("node"))
    # An id that repeats with other texts is several nodes of one name, and so one group.
    groups = contract(near_links(nodes, distance).where(F.col("a") != F.col("b")))
    named = (nodes.join(groups, "node", "left")
             .select("bits", F.coalesce("root", "node").alias("component_id")))
    return marked.join(named, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, shingle: int = 4, distance: int = 4,
                           id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with only the row of the smallest id of each group; rows without an id stay."""
    groups = near_duplicate_groups(docs, shingle, distance, id_column, text)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias(id_column)).distinct()
    return (docs.join(kept, id_column, "left_semi").dropDuplicates([id_column])
            .unionByName(docs.where(F.col(id_column).isNull())))
