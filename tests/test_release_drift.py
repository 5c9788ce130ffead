"""Drift from quantile sketches against exact shares of sorted values."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from loanpanel.operators.drift import COMPARED, release_drift
from loanpanel.operators.staging import stage_origination, stage_performance
from loanpanel.sources.snapshot import read_table


def values_of(staged, columns):
    found = defaultdict(list)
    for r in staged.select("year", "quarter", *columns).collect():
        for c in columns:
            found[r[0], r[1], c].append(r[c])
    return found


@pytest.mark.parametrize("table", ["origination", "performance"])
def test_drift_is_within_its_bounds(spark, odd_dir, table):
    stage = stage_origination if table == "origination" else stage_performance
    old, new = read_table(spark, odd_dir, table).where("year != 2023 or quarter != 2"), read_table(spark, odd_dir, f"{table}_reload")
    before, after = values_of(stage(old), COMPARED[table]), values_of(stage(new), COMPARED[table])
    newest = max(k[:2] for k in before)
    rows = release_drift(table, old, new).collect()
    assert sorted((r["year"], r["quarter"], r["column"]) for r in rows) == sorted(after)
    for r in rows:
        key = (r["year"], r["quarter"], r["column"])
        base = key[:2] if key in before else newest
        assert (r["baseline_year"], r["baseline_quarter"]) == base and r["table_name"] == table
        b = sorted(v for v in after[key] if v is not None)
        a = sorted(v for v in before[*base, key[2]] if v is not None)
        assert (r["rows"], r["nulls"]) == (len(after[key]), len(after[key]) - len(b))
        if not b:
            assert (r["p05"], r["p50"], r["p95"], r["distance"]) == (None,) * 4
            continue
        for name, p in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            assert bisect_left(b, r[name]) / len(b) <= p + 0.01 and bisect_right(b, r[name]) / len(b) >= p - 0.01
        exact = max(abs(bisect_right(a, x) / len(a) - bisect_right(b, x) / len(b)) for x in a + b)
        assert abs(r["distance"] - exact) <= 0.006


def test_nothing_published_yet(spark, odd_dir):
    new = read_table(spark, odd_dir, "origination_reload")
    rows = release_drift("origination", new.limit(0), new).collect()
    assert rows and all(r["baseline_year"] is None and r["distance"] is None and r["rows"] > 0 for r in rows)
