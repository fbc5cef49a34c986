"""What the duplicate stages of the corpus pipeline keep."""

from __future__ import annotations

import corpus_pipeline

#: Made-up texts; the second differs from the first in one word of many.
WORDS = [f"word{i}" for i in range(120)]
FIRST, NEAR, OTHER = " ".join(WORDS), " ".join([*WORDS[:-1], "else"]), "some short text of its own"
SCHEMA = "doc_id long, text string, mark string, row string"


def kept(frame):
    return sorted(((r.doc_id, r.text) for r in frame.collect()), key=str)


def test_exact_stage_keeps_one_of_equal_texts(spark):
    rows = [(1, FIRST), (2, FIRST.replace(" ", "  ")), (None, FIRST), (None, OTHER), (None, OTHER), (4, NEAR), (4, NEAR),
            (2, "another text under a doc_id that repeats")]
    docs = spark.createDataFrame([(*r, "m", "r") for r in rows], SCHEMA)
    got = corpus_pipeline.exact_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    assert kept(got) == sorted([(1, FIRST), (None, OTHER), (4, NEAR), rows[-1]], key=str)


def test_near_stage_keeps_the_first_of_a_group_and_rows_without_id(spark):
    rows = [(3, FIRST), (7, NEAR), (8, OTHER), (None, "text without an id"), (9, None)]
    docs = spark.createDataFrame([(*r, "m", "r") for r in rows], SCHEMA)
    got = corpus_pipeline.near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    assert kept(got) == sorted([r for r in rows if r[0] != 7], key=str)


def test_stages_take_an_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert corpus_pipeline.exact_duplicates(spark, docs, "").isEmpty()
    assert corpus_pipeline.near_duplicates(spark, docs, "").isEmpty()
