"""Links and groups of embeddings against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from loanpanel.llm.embedding_groups import link_embeddings

SCHEMA = "vec_id long, embedding array<double>, label int, node string"


def made_vectors() -> list[tuple]:
    """Made-up vectors: loose ones, a chain, a large group of near copies and exact copies."""
    rng = np.random.default_rng(3)
    rows = list(rng.normal(size=(150, 8)))
    centre = rng.normal(size=8)
    rows += [centre + rng.normal(size=8) * 0.09 for _ in range(120)]
    turn = np.radians(9)
    rows += [[np.cos(turn * i), np.sin(turn * i)] + [0.0] * 6 for i in range(25)]
    rows += [rows[0]] * 40 + [np.array(rows[1]) * 3]
    order = rng.permutation(len(rows))
    return [(int(i) + 1, [float(x) for x in rows[k]], int(k % 7 == 0), "x") for i, k in enumerate(order)]


ODD = [(900, None, 0, None), (901, [0.0] * 8, 0, None), (902, [1.0, None], 0, None), (903, [], 0, None),
       (904, [float("nan"), 1.0], 0, None), (905, [float("inf"), 1.0], 0, None), (906, [1.0, 0.0], None, None),
       (907, [1.0, 0.0], 0, None), (907, [1.0, 0.0], 0, None), (None, [1.0, 0.0], 0, None),
       (908, [-0.0, 1e200], 0, None), (909, [0.0, 1e-200], 0, None), (910, [1.0, 0.0, 0.0], 0, None)]


def plain(rows: list[tuple], similarity: float) -> list[tuple]:
    """The same result by comparing all pairs of rows."""
    def unit(r):
        v = r[1]
        if r[0] is None or r[2] is None or not v or None in v or not np.isfinite(v).all() or not any(v):
            return None
        v = np.array(v) / np.abs(v).max()
        return v / np.linalg.norm(v)

    units = [unit(r) for r in rows]
    links = [[j for j, b in enumerate(units) if j != i and a is not None and b is not None and len(a) == len(b)
              and rows[i][2] == rows[j][2] and a @ b >= similarity] for i, a in enumerate(units)]
    found = []
    for i, r in enumerate(rows):
        group, new = {i}, [i]
        while new:
            new = [j for k in new for j in links[k] if j not in group and not group.add(j)]
        least = None if r[0] is None else min(rows[j][0] for j in group)
        found.append((r[0], len(links[i]), least, r[0] == least))
    return found


def _key(rows):
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("cell_nodes,block_nodes", [(4096, 2048), (20, 2048), (20, 16), (1000, 16)])
def test_links_equal_a_comparison_of_all_pairs(spark, cell_nodes, block_nodes):
    rows = made_vectors() + ODD
    found = link_embeddings(spark.createDataFrame(rows, SCHEMA), cell_nodes=cell_nodes, block_nodes=block_nodes)
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert _key(found.collect()) == _key(plain(rows, 0.98))


def test_table_without_rows_or_without_usable_vectors(spark):
    assert link_embeddings(spark.createDataFrame([], SCHEMA)).collect() == []
    one = link_embeddings(spark.createDataFrame(ODD[:1], SCHEMA)).collect()
    assert [tuple(r) for r in one] == [(900, 0, 900, True)]
