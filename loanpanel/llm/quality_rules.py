"""Quality rules: a threshold table compiled into one projection.

Every rule bounds one measure of a text.  The table is compiled into a single
``select`` of built-in functions: no row leaves the JVM and nothing is
shuffled, so the cost is that of reading the texts once.

A text fails the *base* rules when it has fewer than 10 words or when more
than 20 % of its words lie in five-word windows that it repeats.  The rest of
the table bounds length, symbol, stop-word and line ratios.

Defined results for odd input: NULL and blank texts have no words and fail;
extra columns pass through ``keep_good`` untouched; repeated rows are judged
alike.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanpanel.llm.columns import let, words_of

#: Frequent function words of languages in Latin script, in lower case: English, German, French,
#: Spanish, then Italian, Portuguese, Dutch, Swedish, Polish, Czech, Finnish and Turkish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "with", "as", "was", "on", "be",
    "at", "by", "this", "are", "or", "from",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "sich", "des", "auf", "für", "ist",
    "im", "dem", "nicht", "ein", "eine", "als",
    "de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui",
    "dans", "par", "sur", "au",
    "el", "y", "los", "se", "del", "las", "por", "con", "para", "una", "su", "al", "lo",
    "il", "di", "che", "e", "è", "non", "per", "della", "sono", "nel",
    "o", "a", "do", "da", "em", "um", "uma", "não", "os", "no",
    "het", "een", "van", "niet", "op", "te", "zijn", "met", "voor", "dat",
    "och", "att", "det", "som", "av", "är", "på", "till", "ett", "med",
    "i", "w", "na", "z", "nie", "jest", "że", "się", "od", "oraz",
    "v", "je", "s", "že", "ve", "byl", "které", "jako", "jsou", "pro",
    "ja", "ei", "oli", "että", "hän", "mutta", "ovat", "kun", "myös", "joka",
    "ve", "bir", "bu", "için", "ile", "olan", "çok", "daha", "ama", "gibi",
)
#: UTF-8 bytes per character from which a text is in a script, or a language, without stop words here.
OTHER_SCRIPT = 1.15
#: Characters that mark leftovers of markup, tables and templates.
SYMBOLS = "#*$%&|<>"
#: A repeated passage is a window of so many words found twice or more.
REPEAT_WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """``low <= measure <= high``; a bound of None is open.  ``base`` rules are hard limits."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None
    base: bool = False


#: Measures are SQL expressions over the counts of ``text_counts``.
RULES = (
    Rule("enough words", "n_words", low=10, base=True),
    Rule("few repeated passages", "100 * n_repeat_words - 20 * n_words", high=0, base=True),
    Rule("word length", "word_chars / n_words", low=1.5, high=25),
    Rule("symbols per word", "n_symbols / n_words", high=0.25),
    Rule("exclamation marks per word", "n_exclamations / n_words", high=0.25),
    # Short texts may lack stop words by chance, so the first 50 words are free.
    Rule("stop words", f"if(n_bytes > {OTHER_SCRIPT} * n_chars, 0, n_stop_words - 0.04 * (n_words - 50))", low=0),
    # One repeat, such as a title below its text, is free.
    Rule("repeated lines", "(n_dup_lines - 1) / n_lines", high=0.3),
)


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of REPEAT_WINDOW words that the text holds twice or more.

    Windows are compared by 64-bit hash.  Texts without a repeat, by far the
    most, stop at the comparison of two sizes; the others sort their windows.
    """
    width = REPEAT_WINDOW

    def hashes(ws: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(ws) - width),
                           lambda i: F.xxhash64(*[F.get(ws, i + k) for k in range(width)]))

    def repeated_starts(hs: Column) -> Column:
        ranked = F.sort_array(F.transform(hs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ranked, lambda r: F.sort_array(F.transform(
            F.filter(F.transform(r, lambda x, k: F.struct(
                x["i"].alias("i"),
                (x["h"].eqNullSafe(F.get(r, k - 1)["h"])
                 | x["h"].eqNullSafe(F.get(r, k + 1)["h"])).alias("twice"))),
                lambda x: x["twice"]),
            lambda x: x["i"])))

    def covered(starts: Column) -> Column:
        return F.aggregate(
            F.transform(starts, lambda s, k: F.coalesce(
                F.least(F.lit(width), F.get(starts, k + 1) - s), F.lit(width))),
            F.lit(0).cast("long"), lambda total, n: total + n)

    return let(words, lambda ws: F.when(F.size(ws) <= width, F.lit(0).cast("long")).otherwise(
        let(hashes(ws), lambda hs: F.when(
            F.size(F.array_distinct(hs)) == F.size(hs), F.lit(0).cast("long")).otherwise(
            let(repeated_starts(hs), covered)))))


def _occurrences(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def text_counts(text: Column) -> Column:
    """The counts that rules are stated over, as one struct."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(F.struct(words_of(text).alias("words"), lines.alias("lines")), lambda a: F.struct(
        F.size(a["words"]).cast("long").alias("n_words"),
        F.length(whole).cast("long").alias("n_chars"),
        F.octet_length(whole).cast("long").alias("n_bytes"),
        (F.length(F.array_join(a["words"], ""))).cast("long").alias("word_chars"),
        _occurrences(whole, SYMBOLS).cast("long").alias("n_symbols"),
        _occurrences(whole, "!").cast("long").alias("n_exclamations"),
        F.size(a["lines"]).cast("long").alias("n_lines"),
        (F.size(a["lines"]) - F.size(F.array_distinct(a["lines"]))).cast("long").alias("n_dup_lines"),
        _repeated_words(a["words"]).alias("n_repeat_words"),
        F.size(F.filter(a["words"], lambda w: w.isin(*dict.fromkeys(STOP_WORDS))))
         .cast("long").alias("n_stop_words")))


def _passes(rule: Rule) -> Column:
    measure, ok = F.expr(rule.measure), F.lit(True)
    if rule.low is not None:
        ok = ok & (measure >= rule.low)
    if rule.high is not None:
        ok = ok & (measure <= rule.high)
    return F.coalesce(ok, F.lit(False))


def _all(rules: list[Rule]) -> Column:
    return reduce(lambda a, b: a & b, [_passes(r) for r in rules], F.lit(True))


def _judged(docs: DataFrame, text: str, rules: tuple[Rule, ...]) -> DataFrame:
    """``doc`` (the whole row), the counts, ``base_failed`` and ``kept``."""
    base = [r for r in rules if r.base]
    rest = [r for r in rules if not r.base]
    # The division in a ratio is only reached by texts with words.
    return (docs.select(F.struct("*").alias("doc"), text_counts(F.col(text)).alias("counts"))
            .select("doc", "counts.*")
            .withColumn("base_failed", ~_all(base))
            .withColumn("kept", F.when(F.col("base_failed"), F.lit(False)).otherwise(_all(rest))))


def judge(docs: DataFrame, text: str = "text", id_column: str = "doc_id",
          rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: its id, the counts, ``base_failed`` and ``kept``."""
    judged = _judged(docs.select(id_column, text), text, rules)
    return judged.select(F.col("doc")[id_column].alias(id_column),
                         *[c for c in judged.columns if c != "doc"])


def keep_good(docs: DataFrame, text: str = "text",
              rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text passes every rule."""
    return _judged(docs, text, rules).where("kept").select("doc.*")
