"""Line dedup by log templates: lines that recur across documents are dropped.

Every line is read sentence by sentence, so an added word or a longer line around it
cannot hide a copied passage.  A sentence goes in two cases:

* An earlier document has the same sentence, word for word.  Short sentences are
  ordinary speech, so inside a line of several they must recur with a neighbour.
* It is an instance of a template that an earlier document has, and that at least
  ``TEMPLATE_DOCS`` documents have in all.  Sentences are read like log messages,
  through a tree of fixed depth: by the number of tokens and of parts that may vary,
  then by the first of ``PARTS`` equal parts that the template fixes, then by its other
  fixed parts.  Two parts may vary, else one, if that leaves ``EQUAL_TOKENS`` tokens
  fixed.  Each leaf is one template, so unrelated sentences never share one.  Tokens with
  a digit are always variable and fix nothing, so rows of numbers are no template.

A sentence stays in the document with the smallest id and is dropped from all others,
so nothing is lost to the corpus.  Lines with fewer than ``min_tokens`` tokens and
``SHORT`` characters are ordinary speech too often and always stay, as do repeats
inside one document.

Only hashes are shuffled to find the sentences, never their text, and a hot line is
combined before it moves.  Defined results: a NULL text stays NULL; rows with
the same id count as one document; rows without an id come last in order and
keep their place; extra columns pass through.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanpanel.llm.columns import free_name, let, words_of
from loanpanel.llm.shared_files import stored

#: Characters from which a sentence inside a line needs no neighbour.
ALONE = 60
#: Characters from which a line of few tokens is judged: a notice, or a script without spaces.
SHORT = 20
#: After a sentence of 20 characters or more; shorter ones belong to the next.
SENTENCE_END = r"(?<=[.!?]\x20)(?<=[^.!?]{20}..)(?=.)"
#: The same for lines with full stops that no space follows.
ANY_SENTENCE_END = r"(?:(?<=[.!?]\x20)(?<=[^.!?]{20}..)|(?<=[。！？])(?<=[^。！？]{20}.))(?=.)"
#: What makes a template: documents, and fixed tokens.
TEMPLATE_DOCS, EQUAL_TOKENS = 3, 8
PARTS = 5
BROADCAST_ROWS = 1_000_000
#: A token with a digit, between single spaces.
VARIABLE = r"(?<![^\x20])[^\x200-9]*+[0-9][^\x20]*+"


def _has_any(text: Column, characters: str) -> Column:
    return reduce(lambda a, b: a | b, [F.contains(text, F.lit(c)) for c in characters])


def _pieces(text: Column) -> Column:
    """The sentences of a text: ``line`` (its number) and ``text``."""
    return F.flatten(F.transform(F.split(text, "\n"), lambda line, i: F.transform(
        F.when(_has_any(line, "。！？"), F.split(line, ANY_SENTENCE_END)).otherwise(F.split(line, SENTENCE_END)),
        lambda piece: F.struct(i.alias("line"), piece.alias("text")))))


def _exact_keys(pieces: Column, min_tokens: int) -> Column:
    """Per piece, its ``text`` and the ``keys`` by which it recurs word for word."""
    hashed = F.transform(pieces, lambda p: F.struct(
        p["line"].alias("line"), p["text"].alias("text"), F.xxhash64(p["text"]).alias("hash")))

    def of(hs: Column) -> Column:
        def keys(p: Column, i: Column) -> Column:
            before, after = F.when(i > 0, F.get(hs, i - 1)), F.get(hs, i + 1)
            beside = [F.when(q["line"] == p["line"], F.xxhash64(*pair)) for q, pair in (
                (before, (before["hash"], p["hash"], F.lit(0))), (after, (p["hash"], after["hash"], F.lit(1))))]
            single = ~before["line"].eqNullSafe(p["line"]) & ~after["line"].eqNullSafe(p["line"])
            short = (F.length(p["text"]) < SHORT) & (F.size(words_of(p["text"])) < min_tokens)
            return F.struct(p["text"].alias("text"), F.when(F.length(p["text"]) >= ALONE, F.array(p["hash"])).when(
                single, F.when(~short, F.array(p["hash"]))).otherwise(F.array_compact(F.array(*beside))).alias("keys"))
        return F.transform(hs, keys)

    return let(hashed, of)


def _with_parts(pieces: DataFrame) -> DataFrame:
    """``text`` replaced by ``parts``, hashes of its parts, and ``vary``, how many of them may differ
    in a template; both are NULL where too few tokens would be fixed."""
    read = pieces.withColumn("text", F.when(F.col("text").rlike("[0-9]"), F.regexp_replace("text", VARIABLE, "<*>"))
                             .otherwise(F.col("text")))
    n = F.size("tokens")
    read = (read.withColumn("tokens", F.split("text", " "))
            .withColumn("fixed", n - F.when(
                F.contains("text", F.lit("<*>")), n - F.size(F.array_remove("tokens", "<*>"))).otherwise(0)))
    vary = (F.when(F.col("fixed") - F.ceil(n * 2 / PARTS) >= EQUAL_TOKENS, 2)
            .when(F.col("fixed") - F.ceil(n / PARTS) >= EQUAL_TOKENS, 1).cast("byte"))
    ends = [F.floor(n * k / PARTS).cast("int") for k in range(PARTS + 1)]
    parts = F.array(*[F.xxhash64(n, F.lit(k), F.slice("tokens", ends[k] + 1, ends[k + 1] - ends[k]))
                      for k in range(PARTS)])
    return (read.withColumn("vary", vary).withColumn("parts", F.when(F.col("vary").isNotNull(), parts))
            .drop("text", "tokens", "fixed"))


def _small(keys: DataFrame, name: str) -> DataFrame:
    """``keys`` stored, and sent to all tasks when they are few, so that what is joined to them stays in place."""
    keys = stored(keys, name)
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def _leaves(first: Column) -> Column:
    """The templates of a piece whose first fixed part has the number ``first``."""
    def fixing(k: int, vary: int) -> Column:
        return F.array(*[F.xxhash64(F.lit(vary), *[F.get("parts", F.lit(i)) for i in chosen])
                         for chosen in combinations(range(PARTS), PARTS - vary) if chosen[0] == k])
    leaves = F.when(F.lit(False), F.array().cast("array<long>"))
    for vary in (1, 2):
        for k in range(vary + 1):
            leaves = leaves.when((first == k) & (F.col("vary") == vary), fixing(k, vary))
    return leaves


def _of_templates(placed: DataFrame) -> DataFrame:
    """The pieces of templates, but for those in a template's first document."""
    nodes = placed.where("vary IS NOT NULL").select(
        "id", "version", "rank", "position", "vary", "parts",
        F.posexplode(F.slice("parts", F.lit(1), F.col("vary") + 1)).alias("first", "node"))
    often = nodes.groupBy("node").count().where(F.col("count") >= TEMPLATE_DOCS).select("node")
    leaves = nodes.join(_small(often, "common-nodes"), "node").select(
        "id", "version", "rank", "position", F.explode(_leaves(F.col("first"))).alias("leaf"))
    templates = (leaves.select("leaf", "rank").distinct().groupBy("leaf")
                 .agg(F.count("*").alias("docs"), F.min("rank").alias("earliest"))
                 .where(F.col("docs") >= TEMPLATE_DOCS).select("leaf", "earliest"))
    return leaves.join(_small(templates, "templates"), "leaf").where(F.col("rank") > F.col("earliest"))


def repeated_lines(docs: DataFrame, min_tokens: int = 4, id_column: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """What to drop: ``id``, ``version`` (hash of the row's text) and ``positions`` of pieces, from 0."""
    # Words are compared, not the white space between them.
    plain = ~_has_any(F.col(text), "\t\v\f\r") & ~F.contains(F.col(text), F.lit("  "))
    pieces = let(plain, lambda spaced: F.transform(_pieces(F.col(text)), lambda p: F.struct(
        p["line"].alias("line"),
        F.when(spaced, F.trim(p["text"])).otherwise(F.array_join(words_of(p["text"]), " ")).alias("text"))))
    placed = stored(_with_parts(
        docs.where(F.col(text).isNotNull())
        .select(F.col(id_column).alias("id"), F.xxhash64(text).alias("version"),
                F.coalesce(F.col(id_column).cast("long"), F.lit((1 << 63) - 1)).alias("rank"),
                F.posexplode(_exact_keys(pieces, min_tokens)).alias("position", "piece"))
        .select("id", "version", "rank", "position", "piece.*")), "lines")
    exact = placed.select("id", "version", "rank", "position", F.explode("keys").alias("key"))
    # Keys of more than one document, with the first of these documents.
    recurring = (exact.groupBy("key").agg(F.min("rank").alias("first"), F.max("rank").alias("last"))
                 .where(F.col("first") != F.col("last")).select("key", "first"))
    same = exact.join(_small(recurring, "recurring"), "key").where(F.col("rank") > F.col("first"))
    columns = ["id", "version", "position"]
    return (same.select(*columns).unionByName(_of_templates(placed).select(*columns))
            .groupBy("id", "version").agg(F.collect_set("position").alias("positions")))


def drop_repeated_lines(docs: DataFrame, min_tokens: int = 4, id_column: str = "doc_id",
                        text: str = "text", dropped: str | None = None) -> DataFrame:
    """``docs`` without the lines and sentences that recur; ``dropped`` names an optional count column."""
    found = repeated_lines(docs, min_tokens, id_column, text)
    inside = docs.select(F.struct("*").alias("doc"), F.col(id_column).alias("key"),
                         F.xxhash64(text).alias("hash"))
    joined = inside.join(found, F.col("key").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("version")), "left")

    def kept(pieces: Column) -> Column:
        # A line feed follows the last piece that is left of a line.
        return let(F.array_except(F.sequence(F.lit(0), F.size(pieces) - 1), "positions"), lambda places: F.array_join(
            F.transform(places, lambda i, k: F.concat(F.get(pieces, i)["text"], F.when(
                F.get(pieces, F.get(places, k + 1))["line"] != F.get(pieces, i)["line"], "\n").otherwise(""))), ""))

    whole = F.col("doc")[text]
    cleaned = F.when(F.col("positions").isNull(), whole).otherwise(let(_pieces(whole), kept))
    columns = [cleaned.alias(c) if c == text else F.col("doc")[c].alias(c) for c in docs.columns]
    if dropped:
        columns.append(F.coalesce(F.size("positions"), F.lit(0)).cast("long").alias(free_name(docs, dropped)))
    return joined.select(*columns)
