"""Ready-made jobs: each applies one text operator to a whole table of a snapshot.

Every job takes a session and the folder that holds ``documents.parquet`` and
its companions.  Tokenizer files come from the folder ``tokenizers``, by default
the one that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanpanel.llm.collocations import mine_collocations
from loanpanel.llm.columns import hex_digest, read_table
from loanpanel.llm.decontaminate import find_contamination
from loanpanel.llm.embedding_groups import link_embeddings
from loanpanel.llm.language import fit_languages, identify_language
from loanpanel.llm.line_templates import drop_repeated_lines
from loanpanel.llm.main_text import extract_main_text
from loanpanel.llm.packing import pack_documents
from loanpanel.llm.quality_rules import judge
from loanpanel.llm.shared_files import new_folder
from loanpanel.llm.simhash import near_duplicate_groups
from loanpanel.llm.token_files import describe_token_files, write_token_files
from loanpanel.llm.toxicity import fit_toxicity, score_toxicity


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def _fold(id_column: str, folds: int):
    """The fold of a row: a checksum of its id, which learning must not see."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def main_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page, without what surrounds it."""
    found = extract_main_text(read_table(spark, tables_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def token_files_report(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token files of all documents and describe them from what was written."""
    folder = new_folder(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), folder,
                      tokenizer_file("word_bpe_49k.json", tokenizers), end_id=2)
    return describe_token_files(spark, folder)


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how much of them."""
    marked = find_contamination(read_table(spark, tables_dir, "documents").select("doc_id", "text"),
                                read_table(spark, tables_dir, "benchmark"))
    found = F.col(marked.columns[-1])
    return marked.select("doc_id", found["n_words"].alias("n_words"), found["n_hit"].alias("n_hit"),
                         F.size(found["items"]).cast("long").alias("n_items"),
                         hex_digest(F.array_join(found["items"], ",")).alias("items_sha256"),
                         (found["n_hit"] > 0).alias("contaminated"))


def line_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document has, and how many went."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, dropped="n_dropped")


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document; a fifth of the labels is held out of learning."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = fit_toxicity(docs, labels.where(_fold("doc_id", 5) != 0))
    return score_toxicity(docs, model).select(
        "doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def packing_report(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2,048 ids."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"),
                            tokenizer_file("byte_bpe_50k.json", tokenizers), end_id=1)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a third of them is held out of learning."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_languages(docs.where(_fold("doc_id", 3) != 1))
    return identify_language(docs, model).select(
        "doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score", "ambiguous")


def near_duplicates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and its group of near duplicates."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts behind the quality rules for every document, and the verdict."""
    return judge(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")


def embedding_links_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many vectors each embedding links with, and the group that it belongs to."""
    return link_embeddings(read_table(spark, tables_dir, "embeddings"))


def collocations_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language that belong together most."""
    return mine_collocations(read_table(spark, tables_dir, "documents"))
