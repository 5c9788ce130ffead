"""Collocations against counts of every phrase in a plain loop."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from loanpanel.llm import collocations
from loanpanel.llm.collocations import mine_collocations

SCHEMA = "lang string, text string, phrase int"


def plain(rows, top, least, longest=4, scale=2_000_000, swallowed=80):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text, *_ in rows:
        lang = "und" if lang is None else lang
        folded = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", folded):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for k in range(1, longest + 1):
                counts[lang].update(" ".join(words[i:i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        phrases = {p: p.split(" ") for p, a in f.items() if " " in p and a >= least}
        within = Counter()
        for p, w in phrases.items():
            for i in range(len(w)):
                for j in range(i + 2, len(w) + 1):
                    if j - i < len(w):
                        part = " ".join(w[i:j])
                        within[part] = max(within[part], f[p])
        ranked = []
        for p, w in phrases.items():
            if 100 * within[p] >= swallowed * f[p]:
                continue
            cuts = []
            for k in range(1, len(w)):
                left, right = f[" ".join(w[:k])], f[" ".join(w[k:])]
                cuts.append((scale * f[p] // (left + right), k, left, right))
            score, _, left, right = min(cuts)
            ranked.append((-score, -f[p], p.encode(), (p, f[p], left, right, sizes[lang], score)))
        found += [(lang, i + 1, *r[-1]) for i, r in enumerate(sorted(ranked)[:top])]
    return sorted(found)


def made_texts():
    """Made-up texts with set phrases, odd bytes and pieces of all lengths."""
    rng = random.Random(11)
    words = ["a", "B", "é", "中", "x\0", "Straße", "d", "e", "it's", "\x1c"]
    fixed = ["new York city hall", "a b c", "é 中 é 中", "D d d d"]
    rows = [(None, None, 1), ("en", "", 1), ("en", " \t\n.;", 1), (None, "a b a b a b", 1), ("", "a b, a b a b", 1)]
    for i in range(300):
        said = "".join(rng.choice(words + fixed) + rng.choice([" "] * 9 + ["  ", "\t", ".", ", ", "\n", "\r\n"])
                       for _ in range(rng.randint(1, 60)))
        rows.append((rng.choice(["en", "en", "en", "de", None]), said, i))
    return rows + [("en", "again and again. " * 3000, 0)]


@pytest.mark.parametrize("shard_words,top", [(4_000_000, 2000), (500, 15)])
def test_collocations_equal_plain_counts(spark, shard_words, top):
    rows = made_texts()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = mine_collocations(docs, top=top, least=5, shard_words=shard_words)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == plain(rows, top, 5)


def test_no_frequent_phrase_and_no_rows(spark):
    assert mine_collocations(spark.createDataFrame([("en", "one two", 1)], SCHEMA)).collect() == []
    assert mine_collocations(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("held", [1, 1_000_000])
def test_a_phrase_of_many_shards_is_spelled_out_once(spark, monkeypatch, held):
    monkeypatch.setattr(collocations, "_HELD", held)
    spelled, frequent_phrases = [], collocations.frequent_phrases
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *a: spelled.append(frequent_phrases(*a)) or spelled[-1])
    docs = spark.createDataFrame([("en", "one two three", i) for i in range(40)], SCHEMA).repartition(8)
    collocations.count_phrases(docs, longest=3)
    assert sorted(map(tuple, spelled[0].select("phrase", "a").collect())) == [
        ("one two", 40), ("one two three", 40), ("two three", 40)]
