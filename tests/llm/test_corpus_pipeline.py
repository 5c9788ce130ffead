"""The whole corpus pipeline on a few documents made for the test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from loanpanel.llm.shared_files import stored

WORDS = ("the of and to in is that for it with river stone house light water road hill bread garden winter "
         "letter window table morning paper bridge market singer winding quiet").split()


def prose(seed: int, n: int = 150) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_each_stage_takes_out_what_it_should_and_nothing_else(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    question = prose(90, 14)
    notice = "\nThis page was written for the friends of the old bridge and may be shared with all of them"
    near = prose(3).split()
    near[70] = "lantern"
    texts = {1: prose(1) + notice, 2: prose(2) + notice, 3: prose(3), 4: prose(3), 5: " ".join(near),
             6: "too short", 7: None, 8: f"{prose(8)} {question} {prose(9)}", 9: prose(10)}
    spark.createDataFrame([(i, t, "en", "x") for i, t in texts.items()],
                          "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == columns
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert sorted(kept["quality rules"]) == [1, 2, 3, 4, 5, 8, 9]
    lines = kept["line dedup"]
    assert (lines[1], lines[2].strip()) == (texts[1], prose(2)) and not lines[4]
    final = kept["decontamination"]
    assert {1, 2, 3, 8, 9} <= set(final) and question not in final[8]
    assert {i: final[i] for i in (1, 3, 9)} == {i: texts[i] for i in (1, 3, 9)}
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
