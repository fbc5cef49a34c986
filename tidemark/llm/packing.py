"""Packing tokenised documents into training sequences by bounded-space online best-fit.

Each packing task keeps a fixed number of sequences open, found through a bitset keyed by free space.
A piece goes to the open sequence that it fills best; when too many are open, the fullest closes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tokens import encoded
from tidemark.session import ensure_checkpoint_dir

SEQUENCE_TOKENS = 4096
OPEN_SEQUENCES = 2048
#: Tokens that one task packs: its memory and time stay the same at every size of the corpus.
TASK_TOKENS = 1 << 26
_PIECE_TYPES = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())


class BestFit:
    """Places lengths one at a time: ``place`` gives (sequence number, offset)."""

    def __init__(self, room: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES):
        self.room, self.most_open = room, most_open
        self.free = 0  # bit s: some open sequence has s tokens free
        self.by_free: list[list[int]] = [[] for _ in range(room + 1)]
        self.n_open = self.made = 0

    def _take(self, space: int) -> int:
        sequence = self.by_free[space].pop()
        if not self.by_free[space]:
            self.free &= ~(1 << space)
        self.n_open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        fitting = self.free >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.room, self.made
            self.made += 1
        left = space - length
        if left:
            self.by_free[left].append(sequence)
            self.free |= 1 << left
            self.n_open += 1
            if self.n_open > self.most_open:
                self._take((self.free & -self.free).bit_length() - 1)
        return sequence, self.room - space


def _pieces(path: str, end_id: int, room: int):
    end = int(end_id).to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in encoded(batches, path):
            rows = [(doc_id, k, at // 4, min(4 * room, len(ids) - at) // 4, zlib.crc32(ids[at:at + 4 * room]))
                    for doc_id, ids in zip(doc_ids, (t + end for t in texts), strict=True)
                    for k, at in enumerate(range(0, len(ids), 4 * room))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _PIECE_TYPES, strict=True)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def _packed(room: int, most_open: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, task = BestFit(room, most_open), TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = np.array([packer.place(n) for n in batch["length"].to_pylist()], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(placed[:, 0] + task), pa.array(placed[:, 1])],
                                             [*batch.schema.names, "sequence_id", "offset"])

    return run


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, room: int = SEQUENCE_TOKENS,
                   most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """Place every document in sequences of at most ``room`` tokens, one row per piece.

    Columns: doc_id, piece (from 0), start (the document's ids before it), length, ids_crc32,
    sequence_id and offset (the piece's place in its sequence, without gaps).  A document is its ids and
    ``end_id``; only one longer than ``room`` is cut, into full pieces and a rest.

    ``docs`` needs doc_id and text; other columns are ignored.  A null or empty text is ``end_id``
    alone.  Repeated rows are packed each; a null doc_id stays null.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    pieces = (docs.mapInArrow(_pieces(tokenizer, end_id, room),
                              "doc_id long, piece int, start long, length long, ids_crc32 long").checkpoint())
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    order = F.xxhash64("doc_id", "piece")
    return (pieces.withColumn("order", order).repartition(-(-tokens // TASK_TOKENS) or 1, "order")
            .sortWithinPartitions("order", "doc_id", "piece").drop("order")
            .mapInArrow(_packed(room, most_open), "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                                  "sequence_id long, offset long"))
