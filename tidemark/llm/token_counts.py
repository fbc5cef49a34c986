"""Token counts of whole texts, without their ids.

A byte-level BPE tokenizer cuts a text into pre-tokens and each of them into pieces by itself.  So pieces
are counted once for each distinct pre-token of the corpus, these counts are joined to the pre-tokens'
frequencies in each document, and a document's count is their sum.

The frequencies travel in buckets: all of a pre-token's documents meet in one, a block's share of it is one
row, and what goes back to the block is a number for each document.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.blocks import REMEMBERED_CHARACTERS, spaced_units, text_blocks, text_slices
from tidemark.llm.tokens import WordCache, byte_characters

BYTE_BPE_FILE = "byte_bpe_50k.json"
CACHED_UNITS = 200_000
#: A pre-token in a larger share of a block's documents is counted there, so none fills a bucket alone.
COMMON = 1 / 64
#: Documents for which there is one more bucket of pre-tokens, most buckets, and pre-tokens whose counts a task remembers.
BUCKET_DOCUMENTS = 1 << 15
MOST_BUCKETS = 1 << 12
COUNTED_PRETOKENS = 1_000_000

#: Units for which cutting needs no Unicode tables, and how they are cut.
_PLAIN = re.compile("[ -~À-ÖØ-öø-ÿ]*")
_PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-zÀ-ÖØ-öø-ÿ]+| ?[0-9]+| ?[^ A-Za-zÀ-ÖØ-öø-ÿ0-9]+| +(?![^ ])| +")

_HEADS = pa.list_(pa.struct([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64())]))
_ROWS = pa.schema([("block", pa.int64()), ("bucket", pa.int32()), ("pretokens", pa.string()), ("places", pa.binary()),
                   ("times", pa.binary()), ("documents", _HEADS)])


def byte_tokenizer_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], BYTE_BPE_FILE)


@functools.lru_cache(1)
def _splitter(path: str) -> PreTokens:
    return PreTokens(path)


class PreTokens:
    """Cuts text into a tokenizer's pre-tokens and counts the pieces of one."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True)))) if added else None
        self.characters = dict(enumerate(byte_characters()))
        self.in_vocabulary = WordCache(self.pieces, len(self.vocabulary))
        self.units = WordCache(self.of_unit, CACHED_UNITS)

    def pieces(self, pretoken: str) -> int:
        return len(self.tokenizer.model.tokenize(pretoken))

    def cut(self, text: str) -> list[str]:
        """The pre-tokens of a text without added tokens, each of its bytes as a printable character."""
        if not _PLAIN.fullmatch(text):
            return [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        parts = _PARTS.findall(text)
        if text.isascii():
            return [p.replace(" ", self.characters[0x20]) for p in parts]
        return [p.encode().decode("latin-1").translate(self.characters) for p in parts]

    def of_unit(self, unit: str) -> tuple[int, list[str]]:
        """Tokens of added tokens and of pre-tokens in the vocabulary, and the other pre-tokens.

        The former are at most as many as the vocabulary, so each task counts them itself.
        """
        parts = self.added.split(unit) if self.added else [unit]
        known, others = len(parts) - 1, []
        for part in parts:
            for pretoken in self.cut(part):
                if pretoken in self.vocabulary:
                    known += self.in_vocabulary[pretoken]
                else:
                    others.append(pretoken)
        return known, others

    def frequencies(self, text: str) -> tuple[int, Counter]:
        """The same for a whole text, with how often each pre-token occurs."""
        known, others = 0, Counter()
        for k, part in enumerate(text_slices(text)):
            units = spaced_units(part)
            if k == 0:  # no space stands before the text
                known, first = self.of_unit(units.pop(0)[1:])
                others.update(first)
            for unit, n in Counter(units).items():
                n_known, rest = self.units[unit] if len(unit) <= REMEMBERED_CHARACTERS else self.of_unit(unit)
                known += n * n_known
                for pretoken in rest:
                    others[pretoken] += n
        return known, others


def _frequencies(path: str, buckets: int):
    """Of each block: a row with its documents, and one for each bucket of pre-tokens with the places where they occur."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = _splitter(path)
        for block, doc_ids, texts in text_blocks(batches):
            number: dict[str, int] = {}
            known, keys, times, sizes = np.zeros(len(texts), np.int64), array("q"), array("q"), []
            for at, text in enumerate(texts):
                known[at], others = splitter.frequencies(text)
                keys.extend([number.setdefault(p, len(number)) for p in others])
                times.extend(others.values())
                sizes.append(len(others))
            key, n, place = np.array(keys, np.int64), np.array(times, np.int64), np.repeat(np.arange(len(texts)), sizes)
            pretokens = np.array(list(number), object)
            common = np.bincount(key, minlength=len(number)) > COMMON * len(texts)
            pieces = np.zeros(len(number), np.int64)
            pieces[common] = [splitter.pieces(p) for p in pretokens[common]]
            np.add.at(known, place, n * pieces[key])
            heads = [{"doc_id": d, "n_bytes": len(t.encode()), "n_tokens": k} for d, t, k in zip(doc_ids, texts, known.tolist(), strict=True)]
            yield pa.RecordBatch.from_pylist([{"block": block, "bucket": block % buckets, "documents": heads}], _ROWS)

            bucket = np.array([crc32(p.encode()) % buckets for p in number], np.int64)
            bucket[common] = buckets  # counted above
            order = np.lexsort((key, bucket[key]))
            key, n, place = key[order], n[order], place[order].astype("<u2")
            ends = np.searchsorted(bucket[key], np.arange(buckets), "right")
            for k, (i, j) in enumerate(zip([0, *ends.tolist()], ends.tolist(), strict=False)):
                if i < j:
                    found, first = np.unique(key[i:j], return_index=True)
                    row = {"block": block, "bucket": k, "pretokens": " ".join(pretokens[found]), "places": np.repeat(place[i:j], n[i:j]).tobytes(),
                           "times": np.add.reduceat(n[i:j], first).astype("<u4").tobytes()}
                    yield pa.RecordBatch.from_pylist([row], _ROWS)

    return run


def _joined(path: str):
    """Count the pieces of each bucket's pre-tokens and give them to the documents in which these occur."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = WordCache(_splitter(path).pieces, COUNTED_PRETOKENS)
        for batch in batches:
            for row in batch.to_pylist():
                if row["pretokens"] is not None:
                    counts = np.array([pieces[p] for p in row["pretokens"].split(" ")])
                    tokens = np.bincount(np.frombuffer(row["places"], "<u2"), np.repeat(counts, np.frombuffer(row["times"], "<u4")))
                    places = np.flatnonzero(tokens)
                    row |= {"pretokens": None, "places": places.astype("<u2").tobytes(), "times": tokens[places].astype("<u4").tobytes()}
                yield pa.RecordBatch.from_pylist([row], _ROWS)

    return run


def _summed(rows: pa.Table) -> pa.Table:
    """Add what was found for a block to its documents."""
    documents = pa.concat_arrays([c.drop_null().flatten() for c in rows["documents"].chunks])
    doc_id, n_bytes, known = documents.flatten()
    total = known.to_numpy().copy()
    for places, tokens in zip(rows["places"].drop_null().to_pylist(), rows["times"].drop_null().to_pylist(), strict=True):
        total[np.frombuffer(places, "<u2")] += np.frombuffer(tokens, "<u4")
    return pa.table({"doc_id": doc_id, "n_bytes": n_bytes, "n_tokens": total})


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document: doc_id, n_bytes (of its text in UTF-8) and n_tokens, as the tokenizer's library counts them.

    ``tokenizer`` is a ``tokenizers`` file of the byte-level BPE kind.  No begin or end tokens are added;
    added tokens written out in a text count as one each.

    ``docs`` needs doc_id and text; other columns are ignored.  A null or empty text has no tokens.
    Repeated rows are counted each, and a null doc_id stays null.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    buckets = min(MOST_BUCKETS, docs.sparkSession.sparkContext.defaultParallelism + docs.count() // BUCKET_DOCUMENTS)
    columns = ("block long, bucket int, pretokens string, places binary, times binary, "
               "documents array<struct<doc_id long, n_bytes long, n_tokens long>>")
    frequencies = docs.mapInArrow(_frequencies(tokenizer, buckets), columns)
    joined = frequencies.repartitionById(buckets, "bucket").mapInArrow(_joined(tokenizer), columns)
    return joined.groupBy("block").applyInArrow(_summed, "doc_id long, n_bytes long, n_tokens long")
