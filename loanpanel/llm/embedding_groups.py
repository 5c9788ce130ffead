"""Near-duplicate embeddings by spherical k-means and blocked cosine products.

*Vectors.*  Equal vectors of one label are one node with a weight, so a text that was
embedded a million times is compared once.

*Cells.*  Spherical k-means, fitted on a bounded sample, gives each node the cell of the
centre with the greatest cosine.  Links across a border are not lost: unit vectors with a
cosine of at least ``similarity`` lie within ``r = sqrt(2 - 2 * similarity)`` of each other,
so a node can only link into another cell if it lies within ``r`` of the plane between both
centres.  Such a node also visits that cell.  Of two cells only the one with the smaller
number is visited, so each pair is compared once.

*Products.*  The nodes of a cell and label are cut into blocks of bounded size, and one
matrix product compares two blocks.  A cell that holds a large share of all rows becomes
many such products, never one large task.  A product gives back how many vectors each node
links with and the smallest node that it reaches there, never the pairs.

Defined results: a vector that is NULL, empty, zero or has a NULL, NaN or infinite component
links with nothing, nor does one without a label or an id; vectors of unequal length do not
link; rows that repeat an id count as vectors of their own; an empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanpanel.llm.shared_files import stored
from loanpanel.llm.simhash import contract

#: Nodes per cell to aim for, and the most cells; more cells save work but never change results.
CELL_NODES, MOST_CELLS = 4096, 1024
#: Sampled nodes per cell that the centres are fitted on.
SAMPLE_PER_CELL = 32
#: Nodes of a block; two blocks meet in one task at a time.
BLOCK_NODES = 2048
#: Centres closer than this cosine count as one.
_SAME_CENTRE = 0.8


def unit_vectors(vectors: pa.Array, length: int) -> np.ndarray:
    """Vectors as rows of length one, with zeros up to ``length`` components."""
    sizes = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), length))
    rows[np.arange(length) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # the square of a huge component would overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _apart(centres: np.ndarray) -> np.ndarray:
    """``centres`` without those that nearly repeat an earlier one."""
    kept: list[np.ndarray] = []
    for one in centres:
        if not kept or (np.array(kept) @ one).max() < _SAME_CENTRE:
            kept.append(one)
    return np.array(kept)


def fit_centres(sample: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Centres of spherical k-means over unit vectors: at most ``cells``, all well apart."""
    centres = _apart(sample)[:cells]
    for _ in range(rounds):
        home = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)
    return _apart(centres)


def _usable(vector: Column) -> Column:
    """True for vectors that have a direction."""
    return (F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists(vector, lambda x: x != 0))


def _assigned(nodes: DataFrame, centres: np.ndarray, similarity: float) -> DataFrame:
    """``nodes`` once in their own cell and once in each that they visit."""
    length, reach = centres.shape[1], math.sqrt(2 - 2 * similarity) + 1e-9
    between = np.linalg.norm(centres[:, None] - centres[None], axis=2)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = unit_vectors(batch["vector"], length) @ centres.T
            own = near.argmax(axis=1)
            gap = near[np.arange(len(own)), own][:, None] - near
            visits = (gap <= reach * between[own]) & (np.arange(len(centres)) < own[:, None])
            visits[np.arange(len(own)), own] = True
            row, cell = np.nonzero(visits)
            yield pa.RecordBatch.from_arrays(
                [*batch.take(pa.array(row)).columns, pa.array(cell.astype(np.int32)), pa.array(cell != own[row])],
                [*batch.schema.names, "cell", "visitor"])

    schema = "node long, label string, vector array<double>, weight long, cell int, visitor boolean"
    return nodes.select("node", "label", "vector", "weight").mapInArrow(assign, schema)


def _reached(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it reaches."""
    first = np.arange(len(linked))
    done = ~linked.any(axis=1)
    for i in range(len(linked)):
        if done[i]:
            continue
        group = linked[i].copy()
        group[i] = True
        new = group
        while new.any():
            new = linked[new].any(axis=0) & ~group
            group |= new
        first[group] = i
        done |= group
    return first


def _blocks(placed: DataFrame, block_nodes: int) -> DataFrame:
    """``placed`` with one row for each product of two blocks that a node takes part in.

    Blocks of one cell, label and vector length meet if both live there or one lives there and
    the other visits.
    """
    group = ["label", "length", "cell"]
    sized = placed.withColumn("length", F.size("vector"))
    counts = sized.groupBy(*group).agg(
        *[F.greatest(F.lit(1), F.ceil(F.count_if(c) / block_nodes)).cast("int").alias(name)
          for name, c in (("own", ~F.col("visitor")), ("visiting", F.col("visitor")))])
    mine = F.pmod(F.xxhash64("node"), F.when(F.col("visitor"), F.col("visiting")).otherwise(F.col("own"))).cast("int")

    def meetings(kind: str, n: str, low, high) -> Column:
        return F.transform(F.sequence(F.lit(0), F.col(n) - 1), lambda j: F.struct(
            F.lit(kind).alias("kind"), low(j).cast("int").alias("a"), high(j).cast("int").alias("b")))

    among = meetings("own", "own", lambda j: F.least("block", j), lambda j: F.greatest("block", j))
    guests = meetings("guest", "visiting", lambda j: F.col("block"), lambda j: j)
    hosts = meetings("guest", "own", lambda j: j, lambda j: F.col("block"))
    return (sized.join(counts, group).withColumn("block", mine)
            .withColumn("pair", F.explode(F.when(F.col("visitor"), hosts).otherwise(F.concat(among, guests))))
            .select(*group, "pair.*", "node", "weight", "vector",
                    F.when(F.col("pair.kind") == "own", F.col("block") == F.col("pair.b"))
                    .otherwise(F.col("visitor")).alias("second")))


def _compared(meetings: DataFrame, similarity: float) -> DataFrame:
    """Per node and product: the weight of what it links with, and the smallest node reached."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("node")
        rows = unit_vectors(table["vector"].combine_chunks(), table["length"][0].as_py())
        near = rows @ rows.T >= similarity
        second = table["second"].to_numpy()
        if second.any() and not second.all():
            near &= second[:, None] != second  # each block has been compared with itself elsewhere
        elif table["kind"][0].as_py() == "guest" or table["a"][0].as_py() != table["b"][0].as_py():
            near[:] = False  # the other block is empty
        np.fill_diagonal(near, False)
        node, weight = table["node"].to_numpy(), table["weight"].to_numpy()
        linked = np.flatnonzero(near.any(axis=1))
        return pa.table({"node": node[linked], "links": near[linked] @ weight, "root": node[_reached(near)[linked]]})

    return (meetings.groupBy("label", "length", "cell", "kind", "a", "b")
            .applyInArrow(compare, "node long, links long, root long"))


def link_embeddings(vectors: DataFrame, similarity: float = 0.98, id_column: str = "vec_id",
                    vector: str = "embedding", label: str = "label", cell_nodes: int = CELL_NODES,
                    block_nodes: int = BLOCK_NODES) -> DataFrame:
    """Per row: its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors link when their labels are equal and their cosine is at least ``similarity``.
    ``component_id`` is the smallest id that a row reaches over links, and ``kept`` marks the
    row that has it.
    """
    values = F.transform(F.col(vector).cast("array<double>"), lambda x: x + F.lit(0.0))  # -0.0 becomes 0.0
    rows = stored(vectors.select(F.col(id_column).alias("id"), F.col(label).cast("string").alias("label"),
                                 values.alias("vector"))
                  .withColumn("usable", F.coalesce(_usable(F.col("vector")), F.lit(False))
                              & F.col("id").isNotNull() & F.col("label").isNotNull())
                  .withColumn("key", F.xxhash64("label", "vector")), "vectors")
    same = ["key", "label", "vector"]
    nodes = stored(rows.where("usable").groupBy(*same).agg(
        F.min("id").cast("long").alias("node"), F.count("*").alias("weight")), "nodes")
    size = nodes.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("length")).first()
    cells = min(MOST_CELLS, math.ceil(size["n"] / cell_nodes))
    if size["n"]:
        sample = nodes.orderBy("key", "node").limit(cells * SAMPLE_PER_CELL).select("vector").toArrow()
        centres = fit_centres(unit_vectors(sample["vector"].combine_chunks(), size["length"]), cells)
        found = stored(_compared(_blocks(_assigned(nodes, centres, similarity), block_nodes), similarity), "links")
    else:
        found = vectors.sparkSession.createDataFrame([], "node long, links long, root long")
    groups = contract(found.where("node != root").select(F.col("node").alias("a"), F.col("root").alias("b")).distinct())
    totals = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = (nodes.join(totals, "node", "left").join(groups, "node", "left")
             .select(*same, F.lit(True).alias("usable"), (F.coalesce("links", F.lit(0)) + F.col("weight") - 1)
                     .cast("long").alias("n_links"), F.coalesce("root", "node").alias("component_id")))
    component = F.coalesce("component_id", F.col("id"))
    return rows.join(named, [*same, "usable"], "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.cast("long").alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
