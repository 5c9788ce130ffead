"""Line dedup against a plain search for templates over all lines."""

from __future__ import annotations

import random
from itertools import combinations

from loanpanel.llm.line_templates import EQUAL_TOKENS, PARTS, TEMPLATE_DOCS, drop_repeated_lines

NAMES = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "sta") for b in ("bel", "dor", "fin", "gat", "hum", "jes", "pol")]


def line(rng: random.Random, n: int) -> list[str]:
    return [rng.choice(NAMES) + rng.choice(NAMES) for _ in range(n)]


def kept_lines(spark, texts: list[str]) -> list[str]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in drop_repeated_lines(docs).orderBy("doc_id").collect()]


def has_digit(token: str) -> bool:
    return any(c in "0123456789" for c in token)


def varying_parts(tokens: list[str]) -> int:
    fixed = sum(not has_digit(t) for t in tokens)
    return next((v for v in (2, 1) if fixed - -(-len(tokens) * v // PARTS) >= EQUAL_TOKENS), 0)


def plain_search(texts: list[str]) -> list[str]:
    """Lines of one sentence each, compared token by token."""
    rows = [(d, i, t.split()) for d, text in enumerate(texts) for i, t in enumerate(text.split("\n"))]
    gone = {(d, i) for d, i, tokens in rows if any(e < d and tokens == other for e, _, other in rows)}
    for d, i, tokens in rows:
        n, vary = len(tokens), varying_parts(tokens)
        for fixed in combinations(range(PARTS), PARTS - vary) if vary else ():
            places = [p for k in fixed for p in range(n * k // PARTS, n * (k + 1) // PARTS)]
            alike = {e for e, _, other in rows if len(other) == n and varying_parts(other) == vary and all(
                other[p] == tokens[p] or has_digit(tokens[p]) and has_digit(other[p]) for p in places)}
            if len(alike) >= TEMPLATE_DOCS and min(alike) < d:
                gone.add((d, i))
    return ["\n".join(" ".join(t) for e, i, t in rows if e == d and (d, i) not in gone) for d in range(len(texts))]


def test_equals_a_plain_search(spark):
    rng = random.Random(5)
    notices = [line(rng, n) for n in (10, 12, 16, 21, 34)]
    texts = []
    for d in range(60):
        lines = [line(rng, rng.choice([9, 12, 16, 21]))]
        for notice in rng.sample(notices, 2):
            changed = list(notice)
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                changed[rng.randrange(len(changed))] = rng.choice(NAMES) + rng.choice(["", str(d)])
            lines.append(changed)
        texts.append("\n".join(" ".join(x) for x in lines))
    got = kept_lines(spark, texts)
    assert got == plain_search(texts)
    assert sum(map(len, got)) < 0.8 * sum(map(len, texts))


def test_unrelated_lines_that_share_words_hide_no_notice(spark):
    rng = random.Random(6)
    notice = line(rng, 20)
    # Four earlier lines, each with another quarter of the notice.
    others = [line(rng, 5 * k) + notice[5 * k:5 * k + 5] + line(rng, 15 - 5 * k) for k in range(4)]
    copies = [notice[:9] + [name] + notice[10:] for name in NAMES[:8]]
    texts = [" ".join(x) for x in others + copies]
    assert kept_lines(spark, texts) == texts[:5] + [""] * 7


def test_a_passage_is_found_in_lines_of_any_length(spark):
    rng = random.Random(7)
    shared = " ".join(line(rng, 10)) + ". "
    for n in (3, 8, 40):
        own = [" ".join(line(rng, n)) + ". " for _ in range(2)]
        assert kept_lines(spark, [own[0] + shared + "End", own[1] + shared + "Stop"]) == [
            own[0] + shared + "End", own[1] + "Stop"]


def test_white_space_between_words_does_not_count(spark):
    words = line(random.Random(8), 12)
    assert kept_lines(spark, [" ".join(words), "\t".join(words), "  ".join(words) + " "]) == [" ".join(words), "", ""]
