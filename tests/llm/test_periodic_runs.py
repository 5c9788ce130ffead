"""Periodic runs against a search that tries every start and period."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanpanel.llm.periodic_runs import describe_runs, find_runs, runs_of
from loanpanel.llm.suffix_tree import SuffixTree


def plain_runs(words: list, least: int = 24, times: int = 3) -> list[tuple[int, int, int]]:
    """Runs by walking along each period; a multiple of a run's period is not a period of its own."""
    found, n = {}, len(words)
    for p in range(1, n // times + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            length = j + p - i
            if j > i and length >= max(least, times * p) and (i, length) not in found:
                found[i, length] = p
            i = j + 1
    return sorted(((i, length, p) for (i, length), p in found.items()), key=lambda r: (r[0], r[2]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40))
def test_runs_of_short_sequences(words):
    assert runs_of(np.array(words, dtype=np.int64), 4, 2) == plain_runs(words, 4, 2)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 3), min_size=2, max_size=30))
def test_tree_sorts_suffixes_and_measures_agreement(words):
    tree = SuffixTree(np.array(words))
    assert sorted(range(len(words)), key=lambda i: words[i:]) == np.argsort(tree.rank[:-1]).tolist()
    a, b = map(np.array, zip(*[(i, j) for i in range(len(words)) for j in range(len(words)) if i != j]))
    for i, j, n in zip(a, b, tree.common(a, b)):
        rest = min(len(words) - i, len(words) - j)
        assert n == next((k for k in range(rest) if words[i + k] != words[j + k]), rest)


def texts() -> list[tuple[int | None, str | None, str]]:
    """Made-up texts: odd ones, plain ones, and some that repeat a part of themselves."""
    rng = random.Random(5)
    rows = [None, "", " \n\t\v ", "one", "a " * 23, "a " * 24, "x y " * 30, "é 中 " * 40]
    for i in range(120):
        said = [rng.choice("abcdefghij") * rng.randint(1, 3) for _ in range(rng.randint(0, 300))]
        for _ in range(rng.randint(0, 3)):
            at, period = rng.randrange(len(said) + 1), rng.randint(1, 30)
            said[at:at] = (said[at:at + period] * 9)[:rng.randint(10, 150)]
        rows.append(rng.choice([" ", "\n", " \t"]).join(said))
    rows += [rows[-1], " ".join(str(i) for i in range(40_000)) + " end" * 50]
    return [(i if i % 50 else None, t, "kept") for i, t in enumerate(rows)]


def test_texts_equal_the_plain_search(spark):
    rows = texts()
    found = find_runs(spark.createDataFrame(rows, "doc_id long, text string, periodic string").coalesce(2))
    assert found.columns == ["doc_id", "text", "periodic", "periodic_"]
    got = {(r.doc_id, r.text): r.periodic_ for r in found.collect()}
    assert {r.periodic for r in found.select("periodic").collect()} == {"kept"}
    for doc_id, text, _ in rows:
        one = got[doc_id, text]
        words = (text or "").encode().split()
        runs = [(len(words) - 50, 50, 1)] if len(words) > 30_000 else plain_runs(words)
        assert one.n_words == len(words) and [tuple(r) for r in one.runs] == runs
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
        assert (one.strongest and tuple(one.strongest)) == best
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert one.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)


def test_table_without_rows(spark):
    assert find_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("n", [0, 1, 23])
def test_too_few_words(n):
    assert runs_of(np.zeros(n, dtype=np.int64)) == []


def test_description_of_runs(spark):
    rows = [(1, "z " + "x y " * 15), (2, None)]
    one, none = describe_runs(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(one) == (1, 1, 1, 30, 2, 15000, hashlib.sha256(b"1,30,2\n").hexdigest(),
                          hashlib.sha256(b"z x y").hexdigest())
    assert tuple(none) == (2, 0, None, None, None, None, *[hashlib.sha256(b"").hexdigest()] * 2)
