"""Chat formatting with a grammar that reads its own output back.

A conversation becomes one text of turns::

    <s>[INST]user[/INST]What a speaker says</s>

The reader is deterministic: it cuts the text at every control string
(``<s>``, ``</s>``, ``[INST]``, ``[/INST]``) and takes four parts for a turn.  A
conversation is first rendered as it is and read back.  When the recovered
turns differ from the source, because a text holds a control string or
something that looks like an escaped one, it is rendered again with a
backslash set inside each such string, which the reader takes out.  That text
is read back identically, whatever the turns say.

Everything is built-in functions; a conversation's turns meet in one row, since
that row is the result.  Defined results: NULL roles and texts are empty; turns
are ordered by their number, then role and text, and repeated rows are turns
of their own; turns without a conversation id form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanpanel.llm.columns import hex_digest, let

CONTROL = r"</?s>|\[/?INST\]"
#: A control string with any number of backslashes after its bracket.
_ESCAPABLE = r"([<\[])(\\*/?(?:s>|INST\]))"
_ESCAPED = r"([<\[])\\(\\*/?(?:s>|INST\]))"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPABLE, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2")


def render(turns: Column) -> Column:
    """The segments of a conversation, in order: ``text`` and whether the loss covers it.

    Joined, they are the formatted text.  Only what an assistant says is learned.
    """
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(F.concat(F.lit("<s>[INST]"), t["role"], F.lit("[/INST]")).alias("text"),
                 F.lit(False).alias("loss")),
        F.struct(t["text"].alias("text"), (t["role"] == "assistant").alias("loss")),
        F.struct(F.lit("</s>").alias("text"), F.lit(False).alias("loss")))))


def joined(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def parse(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of ``role`` and ``text``."""
    return let(F.split(formatted, CONTROL), lambda parts: F.when(F.size(parts) < 5, F.array().cast(
        "array<struct<role:string,text:string>>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / 4).cast("int") - 1), lambda k: F.struct(
            unescape(F.get(parts, k * 4 + 2)).alias("role"),
            unescape(F.get(parts, k * 4 + 3)).alias("text")))))


def _rendered(turns: Column) -> Column:
    """Segments that ``parse`` reads back as ``turns``; escaped only where that is needed."""
    escaped = F.transform(turns, lambda t: F.struct(
        escape(t["role"]).alias("role"), escape(t["text"]).alias("text")))
    return let(render(turns), lambda plain: F.when(parse(joined(plain)) == turns, plain)
               .otherwise(render(escaped)))


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``segments`` with the loss mask."""
    said = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                    F.coalesce(text, F.lit("")).alias("text"))
    gathered = turns.groupBy(conversation).agg(F.sort_array(F.collect_list(said)).alias("turns"))
    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return gathered.select(conversation, let(let(source, _rendered), lambda s: F.struct(
        joined(s).alias("formatted"), s.alias("segments"))).alias("out")).select(conversation, "out.*")


def describe_formatted(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """What each formatted conversation holds, read back from the text and its loss mask."""
    turns = let(parse(F.col("formatted")), lambda ts: F.struct(
        F.size(ts).cast("long").alias("n_turns"),
        hex_digest(F.array_join(F.transform(ts, lambda t: F.concat(
            t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")).alias("turns_sha256")))
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    loss = let(F.array_join(learned, ""), lambda t: F.struct(
        F.length(t).cast("long").alias("loss_chars"), hex_digest(t).alias("loss_sha256")))
    return formatted.select(conversation, turns.alias("t"), loss.alias("l"),
                            F.length("formatted").cast("long").alias("formatted_chars")).select(
        conversation, "t.*", "l.*", "formatted_chars")
