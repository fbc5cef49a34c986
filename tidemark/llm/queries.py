"""The text operators applied to whole tables of a data folder: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.alignment import align_tokenizers
from tidemark.llm.embedding_dedup import embedding_dedup
from tidemark.llm.exact_dedup import exact_dedup
from tidemark.llm.language import fit_languages, label_languages
from tidemark.llm.merge_dropout import decode_pieces, encode_pieces, piece_file
from tidemark.llm.merkle import merkle_manifest
from tidemark.llm.ngram_join import ngram_join
from tidemark.llm.packing import pack_documents
from tidemark.llm.sharding import interleave_shards
from tidemark.llm.token_counts import byte_tokenizer_file, count_tokens
from tidemark.llm.token_files import read_token_file, write_token_file
from tidemark.llm.tokens import tokenizer_file
from tidemark.llm.toxicity import fit_toxicity, score_toxicity
from tidemark.session import run_dir

#: Ids that end a document in token files and in packed sequences.
FILE_END_ID, PACKED_END_ID = 2, 1
SHARDS = 40
#: Tokens that fit the context of a small model.
CONTEXT_TOKENS = 512


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def fold(folds: int):
    """A document's fold for hold-out tests, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingle sets are at least 80 % alike."""
    return ngram_join(documents(spark, data_dir))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equally labelled vectors with a cosine of at least 0.93."""
    return embedding_dedup(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text but for white space."""
    return exact_dedup(documents(spark, data_dir))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; those in fold 0 of 5 are held out of training."""
    docs, labels = documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_toxicity(docs, labels.where(fold(5) != 0))
    return (score_toxicity(docs, model)
            .select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_sentences"))


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as one token file, read it back and digest what each document got."""
    folder = run_dir(spark, "token-file")
    write_token_file(documents(spark, data_dir), folder, tokenizer_file(), FILE_END_ID)
    return read_token_file(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge-dropout pieces of every document and whether they spell its text."""
    pieces = encode_pieces(documents(spark, data_dir), piece_file())
    return (decode_pieces(pieces, piece_file())
            .select("doc_id", (F.octet_length("pieces") / 4).cast("long").alias("n_pieces"), F.crc32("pieces").alias("pieces_crc32"),
                    F.col("decoded").eqNullSafe(F.col("text")).alias("lossless")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document and its spans; documents in fold 2 of 4 are held out of training."""
    docs = documents(spark, data_dir)
    found = label_languages(docs, fit_languages(docs.where(fold(4) != 2)))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "spans")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus in 40 shards with the same mixture of sources."""
    return (interleave_shards(documents(spark, data_dir), SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus packed into training sequences of 4096 tokens."""
    return pack_documents(documents(spark, data_dir), tokenizer_file(), PACKED_END_ID)


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash tree of the corpus, checked against a copy in which half of the documents lost their line breaks."""
    stripped = F.when(fold(2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return merkle_manifest(documents(spark, data_dir), stripped)


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document's byte-level tokens and SentencePiece pieces line up, and how common its pairs of ids are."""
    return align_tokenizers(documents(spark, data_dir), byte_tokenizer_file(), piece_file()).documents


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it is too long for a small model's context."""
    counts = count_tokens(documents(spark, data_dir), byte_tokenizer_file())
    return counts.select("*", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))
