"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns those it keeps itself, with all
their columns; the last one returns the packed pieces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.exact_dedup import exact_dedup, text_digest
from tidemark.llm.language import NO_LANGUAGE, fit_languages, label_languages
from tidemark.llm.ngram_join import ngram_join
from tidemark.llm.packing import pack_documents
from tidemark.llm.queries import PACKED_END_ID
from tidemark.llm.tokens import tokenizer_file
from tidemark.llm.toxicity import fit_toxicity, score_toxicity
from tidemark.session import run_dir


def whole_rows(docs: DataFrame) -> DataFrame:
    """Each document's row as one value beside its text, to be carried through an operator."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")


def toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are likelier toxic than not."""
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_toxicity(whole_rows(docs), model, "row").where("score < 0.5").select("row.*")


def language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are in no language: null texts and those without a letter."""
    found = label_languages(whole_rows(docs), fit_languages(docs), "row")
    return found.where(F.col("lang_pred") != NO_LANGUAGE).select("row.*")


def exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first of equal texts; a row that is there twice stays once."""
    def mark(digest):
        return F.concat_ws(":", F.col("doc_id").cast("string"), digest).alias("mark")

    kept = exact_dedup(docs).where("kept").select(mark(F.col("text_sha256")))
    rows = whole_rows(docs).select("row", F.col("row.doc_id").alias("doc_id"), text_digest("text").alias("digest"))
    return rows.select("row", mark(F.col("digest"))).join(kept, "mark", "left_semi").dropDuplicates(["mark"]).select("row.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, and rows without a doc_id, which join no group."""
    repeated = ngram_join(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(repeated, "doc_id", "left_anti").select(*docs.columns)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs, tokenizer_file(), PACKED_END_ID)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", toxicity),
    ("language", language),
    ("exact_duplicates", exact_duplicates),
    ("near_duplicates", near_duplicates),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = run_dir(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
