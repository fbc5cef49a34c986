"""Token files: whole texts as frequency-ranked ids in a byte-aligned variable-length code.

The more frequent an id, the smaller its rank and the fewer bytes it takes.  A document's data bytes
hold its ranks, one to four bytes each, and its separate control bytes hold their lengths, four to a
byte, so decoding is a table lookup for whole arrays instead of a loop over bits.

A token file is a folder of two Parquet tables, so Spark commits, retries and reads it on any store:
``ranks`` (the ids by rank) and ``documents``, whose files follow each other in ascending doc_id order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.blocks import binaries
from tidemark.llm.tokens import TEXTS_AT_ONCE, encoded, vocabulary_size
from tidemark.session import run_dir

#: Lengths of the four values that a control byte describes.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1


def pack(ranks: np.ndarray, sizes: np.ndarray) -> list[tuple[bytes, bytes]]:
    """(control bytes, data bytes) of each document; their ranks, below 2**32, follow each other in ``ranks``."""
    ranks, first = ranks.astype("<u4"), np.cumsum(sizes) - sizes
    length = 1 + (ranks > 0xFF).view(np.int8) + (ranks > 0xFFFF).view(np.int8) + (ranks > 0xFFFFFF).view(np.int8)
    data = ranks.view(np.uint8)[(np.arange(4) < length[:, None]).ravel()].tobytes()
    data_end = np.append(0, np.cumsum(length, dtype=np.int64))[np.append(first, len(ranks))].tolist()
    quads = -(-sizes // 4)  # a document's control bytes start anew
    control_end = np.append(0, np.cumsum(quads))
    codes = np.zeros(4 * control_end[-1], np.uint8)
    codes[np.arange(len(ranks)) + np.repeat(4 * control_end[:-1] - first, sizes)] = length - 1
    control = (codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)).tobytes()
    return [(control[c:d], data[e:f]) for c, d, e, f in zip(control_end[:-1].tolist(), control_end[1:].tolist(), data_end[:-1], data_end[1:], strict=True)]


def unpack(control: bytes, data: bytes, sizes: np.ndarray) -> np.ndarray:
    """The ranks that ``pack`` wrote for documents of these ``sizes``, whose bytes follow each other."""
    quads = -(-sizes // 4)
    length = LENGTHS[np.frombuffer(control, np.uint8)].ravel()
    place = np.arange(len(length)) - np.repeat(4 * (np.cumsum(quads) - quads), 4 * quads)
    length = length[place < np.repeat(sizes, 4 * quads)]  # a document's last control byte may have room to spare
    out = np.zeros((len(length), 4), np.uint8)
    out[np.arange(4) < length[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").ravel()


def _tokenised(path: str, end_id: int, kind: str, size: int):
    """Documents with their ids and, after a task's last one, how often it met each id."""
    end = int(end_id).to_bytes(4, "little")
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("id", pa.int64()), ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for doc_ids, texts in encoded(batches, path):
            ids = np.frombuffer(b"".join([t + end for t in texts]), "<u4").astype(kind)
            total += np.bincount(ids, minlength=size)
            ends = np.cumsum([len(t) // 4 + 1 for t in texts]) * ids.itemsize
            none = pa.nulls(len(texts), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), binaries(ids, ends), none, none], schema=schema)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.nulls(len(used), pa.int64()), pa.nulls(len(used), pa.binary()), pa.array(used), pa.array(total[used])], schema=schema)

    return run


def _coded(rank_of, kind: str):
    schema = pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), ("place", pa.int64()), ("n_tokens", pa.int64()),
                        ("control", pa.binary()), ("data", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                texts = some["ids"].to_pylist()
                sizes = np.array([len(t) for t in texts]) // np.dtype(kind).itemsize
                control, data = zip(*pack(rank_of.value[np.frombuffer(b"".join(texts), kind)], sizes), strict=True)
                places = place + np.cumsum(sizes) - sizes
                place += int(sizes.sum())
                columns = [some["doc_id"], [part] * len(some), places, sizes, control, data]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)],
                                                 schema=schema)

    return run


def write_token_file(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text of ``docs`` (doc_id, text; other columns are ignored) into a new token file.

    Each document's ids end with ``end_id``; a null or empty text is that id alone.  Rows without a
    doc_id come first.  Ids are ranked by their counts over all documents; ties by id.
    """
    spark = docs.sparkSession
    size = max(vocabulary_size(tokenizer), end_id + 1)
    kind = "<u2" if size <= 1 << 16 else "<u4"
    plain = run_dir(spark, "token-ids")  # texts are tokenised once, for the counts and for the file
    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .mapInArrow(_tokenised(tokenizer, end_id, kind, size), "doc_id long, ids binary, id long, n long")
     .write.option("compression", "zstd").parquet(plain))
    tokenised = spark.read.parquet(plain).where("ids IS NOT NULL").select("doc_id", "ids")
    counts = spark.read.parquet(plain).where("id IS NOT NULL").groupBy("id").agg(F.sum("n").alias("n"))
    ids = [r.id for r in counts.orderBy(F.desc("n"), "id").collect()]  # at most the vocabulary
    spark.createDataFrame([(i, r) for r, i in enumerate(ids)], "id long, rank long").coalesce(1).write.parquet(f"{folder}/ranks")
    rank_of = np.zeros(size, np.uint32)
    rank_of[ids] = np.arange(len(ids))
    (tokenised.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_coded(spark.sparkContext.broadcast(rank_of), kind),
                 "doc_id long, part int, place long, n_tokens long, control binary, data binary")
     .write.option("compression", "none").parquet(f"{folder}/documents"))


def read_token_file(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a token file: doc_id, start (ids of all documents before it), n_tokens, ids (little-endian u4)."""
    stored = spark.read.parquet(f"{folder}/documents")
    by_rank = spark.read.parquet(f"{folder}/ranks").orderBy("rank").toPandas()["id"].to_numpy("<u4")
    shared = spark.sparkContext.broadcast(by_rank)  # at most the vocabulary

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                sizes = some["n_tokens"].to_numpy()
                ids = shared.value[unpack(b"".join(some["control"].to_pylist()), b"".join(some["data"].to_pylist()), sizes)]
                kept = some.select(["doc_id", "part", "place", "n_tokens"])
                yield pa.RecordBatch.from_arrays([*kept.columns, binaries(ids, 4 * np.cumsum(sizes))], [*kept.schema.names, "ids"])

    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("held"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each file: small at any size of the corpus.
    parts = parts.select("part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"))
    return (stored.mapInArrow(decoded, "doc_id long, part int, place long, n_tokens long, ids binary")
            .join(F.broadcast(parts), "part").select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids"))

