"""How two tokenizers' tokens line up over a corpus: which ids meet, how often, and where.

A token of one tokenizer and one of the other are linked when they cover a common byte.  For each pair of
ids and each block of documents, a compressed bitmap holds the documents in which the pair is linked, and
further bitmaps, its multiplicity planes, hold the binary digits of how often it is linked there beyond
once.  Blocks hold different documents, so putting a pair's bitmaps side by side ORs them, and their
population counts add up to its documents and links in the corpus.  The bitmaps then serve as postings
that bring each pair's score back to its documents.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.blocks import SLICE_CHARACTERS, binaries, text_blocks, text_slices
from tidemark.llm.tokens import byte_characters
from tidemark.session import run_dir

#: How the byte-level tokenizer splits a text before it merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_WHITE = re.compile(r"\s{2000}")
#: A bitmap with at least this share of its block's documents is stored as bits, else as their places.
DENSE = 1 / 16

_DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"
_DOCUMENTS = pa.list_(pa.struct([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                                 ("n_links", pa.int64()), ("groups", pa.string())]))
_ROWS = pa.schema([("block", pa.int64()), ("a", pa.int32()), ("b", pa.int32()), ("plane", pa.int32()), ("held", pa.int64()),
                   ("bits", pa.binary()), ("documents", _DOCUMENTS)])


class Parts(NamedTuple):
    """Aligned slices of texts: per slice its tokens, groups, groups as text and whether the tokens spell it; and all links.

    A link is a number made of both ids and of the place of its slice's document.
    """

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: list[bytes]
    spelled: list[bool]
    links: np.ndarray


def last_of_each(values: np.ndarray) -> np.ndarray:
    """Which numbers of an ascending array are the last of their kind."""
    return np.append(values[1:] != values[:-1], True)[:len(values)]


class Aligner:
    """Aligns a byte-level BPE file of ``tokenizers`` (a) with a SentencePiece model that puts a space before texts (b).

    The ids of a must be in the order in which they merge, as such files have them.
    """

    def __init__(self, path_a: str, path_b: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
        self.a.encode_special_tokens = True
        byte_of = {c: k for k, c in enumerate(byte_characters())}
        vocabulary = {i: t for t, i in self.a.get_vocab(with_added_tokens=False).items()}
        special = {i for i, t in self.a.get_added_tokens_decoder().items() if t.special}
        self.bytes_a = [bytes(byte_of.get(c, 0) for c in vocabulary.get(i, "")) for i in range(1 + max(vocabulary))]
        # The same vocabulary in a library that encodes several times as fast.
        self.fast_a = Encoding("a", pat_str=SPLIT, special_tokens={},
                               mergeable_ranks={t: i for i, t in enumerate(self.bytes_a) if t and i not in special})
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in ((i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size()))]
        self.length_a, self.length_b = (np.array([len(t) for t in told]) for told in (self.bytes_a, self.bytes_b))
        # Ids as text: each of a with what stands after it within its group or at its end, then those of b.
        self.shown = [b"%d%c" % (i, sign) for n, signs in ((len(self.bytes_a), b",|"), (len(self.bytes_b), b",;")) for i in range(n) for sign in signs]

    def ids_a(self, text: str) -> np.ndarray:
        """Ids of a text; strings of special tokens are plain text."""
        if _LONG_WHITE.search(text):  # more than the fast library's stack holds
            return np.array(self.a.encode(text, add_special_tokens=False).ids, np.int64)
        return self.fast_a.encode_to_numpy(text, disallowed_special=()).astype(np.int64)

    def align(self, places: list[int], parts: list[str]) -> Parts:
        """Align slices (not empty) of the documents at ``places``, all on one line of bytes."""
        of_a, of_b = [self.ids_a(f" {p}") for p in parts], [np.array(i, np.int64) for i in self.b.encode(parts, num_threads=1)]
        spelled = [b"".join(map(self.bytes_a.__getitem__, a.tolist())) == b"".join(map(self.bytes_b.__getitem__, b.tolist())) == f" {p}".encode()
                   for a, b, p in zip(of_a, of_b, parts, strict=True)]
        none = np.zeros(0, np.int64)
        of_a, of_b = ([i if good else none for i, good in zip(ids, spelled, strict=True)] for ids in (of_a, of_b))
        n_a, n_b = (np.array([len(i) for i in ids]) for ids in (of_a, of_b))
        a, b = np.concatenate(of_a), np.concatenate(of_b)
        end_a, end_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        # Between two neighbouring ends, whichever tokenizer's they are, lie the common bytes of one pair of tokens.
        ends = np.sort(np.concatenate([end_a, end_b]), kind="stable")
        common, ends = ends[:-1][ends[1:] == ends[:-1]], ends[last_of_each(ends)]
        at_a = np.searchsorted(end_a, ends)
        links = a[at_a] << 38 | b[np.searchsorted(end_b, ends)] << 12 | np.repeat(places, n_a)[at_a]
        group_a, group_b = np.searchsorted(common, end_a), np.searchsorted(common, end_b)
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        signs = np.concatenate([2 * a + last_of_each(group_a), 2 * (len(self.bytes_a) + b) + last_of_each(group_b)])[order].tolist()
        last = np.cumsum(n_a + n_b).tolist()
        groups = [b"".join(map(self.shown.__getitem__, signs[i:j]))[:-1] for i, j in zip([0, *last], last, strict=False)]
        part_ends = np.append(0, end_a)[np.cumsum(n_a)]
        return Parts(n_a, n_b, np.diff(np.searchsorted(common, part_ends, "right"), prepend=0), groups, spelled, links)


@functools.lru_cache(1)
def _aligner(path_a: str, path_b: str) -> Aligner:
    return Aligner(path_a, path_b)


def some_parts(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Slices of the texts that aren't empty, about a million characters at a time, with their texts' places."""
    places, parts, size = [], [], 0
    for place, text in enumerate(texts):
        for part in text_slices(text) if text else ():
            places.append(place)
            parts.append(part)
            size += len(part)
            if size >= SLICE_CHARACTERS:
                yield places, parts
                places, parts, size = [], [], 0
    if parts:
        yield places, parts


def counted(links: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each link once, in order, and how often it occurs."""
    link, n = np.concatenate(links), np.concatenate(times)
    order = np.argsort(link, kind="stable")
    first = np.flatnonzero(np.diff(link[order], prepend=-1))
    return link[order][first], np.add.reduceat(n[order], first) if len(n) else n


def bitmaps(link: np.ndarray, place: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(links, documents of each, compressed bitmaps) of links and document places in order.

    A bitmap is the places as 16-bit numbers, or a byte 1 and the bits when many of ``size`` documents are in it.
    """
    last = np.flatnonzero(last_of_each(link))
    held = np.diff(np.append(-1, last))
    places = place.astype("<u2")
    dense = np.flatnonzero(held >= max(2, size * DENSE))
    if not len(dense):
        return link[last], held, binaries(places, 2 * (last + 1))
    parts, done, length = [], 0, 2 * held
    for k in dense.tolist():
        begin, end = int(last[k] + 1 - held[k]), int(last[k] + 1)
        bits = np.zeros(size + -size % 16, bool)
        bits[places[begin:end]] = True
        parts += [places[done:begin].tobytes(), b"\x01", np.packbits(bits).tobytes()]
        done, length[k] = end, 1 + len(bits) // 8
    parts.append(places[done:].tobytes())
    return link[last], held, binaries(np.frombuffer(b"".join(parts), np.uint8), np.cumsum(length))


def set_places(bits: bytes) -> np.ndarray:
    """The documents of a compressed bitmap, whose length is odd if it is stored as bits."""
    return np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8, offset=1))) if len(bits) % 2 else np.frombuffer(bits, "<u2")


def _pair_bitmaps(path_a: str, path_b: str):
    """Of each block: a row with its documents, and a row for each pair of ids and plane."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(path_a, path_b)
        for block, doc_ids, texts in text_blocks(batches):
            sums, links, times = np.zeros((4, len(texts)), np.int64), [], []
            hashes, spoiled = {}, np.zeros(len(texts), bool)
            for places, parts in some_parts(texts):
                found = aligner.align(places, parts)
                for place, groups, spelled in zip(places, found.groups, found.spelled, strict=True):
                    if place in hashes:
                        hashes[place].update(b";" + groups)
                    else:
                        hashes[place] = hashlib.sha256(groups)
                    spoiled[place] |= not spelled
                np.add.at(sums, (slice(None), places), np.array([found.n_a, found.n_b, found.n_groups, found.n_a + found.n_b - found.n_groups]))
                link, n = np.unique(found.links, return_counts=True)
                links.append(link)
                times.append(n)
            sums[:, spoiled] = 0
            shown = [hashes[p].hexdigest() if p in hashes and not spoiled[p] else "" for p in range(len(texts))]
            documents = pa.StructArray.from_arrays([pa.array(doc_ids, pa.int64()), *map(pa.array, sums), pa.array(shown)], fields=list(_DOCUMENTS.value_type))
            yield pa.RecordBatch.from_arrays([pa.array([block]), *[pa.nulls(1, f.type) for f in list(_ROWS)[1:-1]],
                                              pa.ListArray.from_arrays([0, len(texts)], documents).cast(_DOCUMENTS)], schema=_ROWS)
            if not links:
                continue
            link, n = counted(links, times)
            whole = ~spoiled[link & 0xFFF]
            link, n = link[whole], n[whole]
            for plane in range(1 + int(n.max(initial=1) - 1).bit_length()):
                some = link if plane == 0 else link[(n - 1 >> plane - 1 & 1).astype(bool)]
                pair, held, bits = bitmaps(some >> 12, some & 0xFFF, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(pair), block)), pa.array((pair >> 26).astype(np.int32)), pa.array((pair & 0x3FFFFFF).astype(np.int32)),
                     pa.array(np.full(len(pair), plane, np.int32)), pa.array(held), bits, pa.nulls(len(pair), _DOCUMENTS)], schema=_ROWS)

    return run


def _scored(rows: pa.Table, scores: pa.Table) -> pa.Table:
    """Bring the scores of a block's pairs to its documents, through the pairs' bitmaps."""
    documents = pa.concat_arrays([c.flatten() for c in rows["documents"].chunks])
    columns = dict(zip((f.name for f in documents.type), documents.flatten(), strict=True))
    best, total = np.zeros((2, len(documents)), np.int64)
    scores = scores.sort_by([("a", "ascending"), ("b", "ascending")])
    scored = scores["a"].to_numpy().astype(np.int64) << 26 | scores["b"].to_numpy()
    all_links, all_best = scores["links"].to_numpy(), scores["best"].to_numpy()
    for batch in rows.filter(rows["a"].is_valid()).to_batches():
        at = np.searchsorted(scored, batch["a"].to_numpy().astype(np.int64) << 26 | batch["b"].to_numpy())
        places = [set_places(b) for b in batch["bits"].to_pylist()]
        sizes = [len(p) for p in places]
        place, times = np.concatenate(places), np.repeat(batch["times"].to_numpy(), sizes)
        np.add.at(total, place, times * np.repeat(all_links[at], sizes))
        is_best = np.repeat(all_best[at], sizes)
        np.add.at(best, place[is_best], times[is_best])
    return pa.table({**{k: columns[k] for k in ("doc_id", "n_a", "n_b", "n_groups", "n_links")}, "n_best": best, "count_sum": total,
                     "groups_sha256": columns["groups"]})


class Alignment(NamedTuple):
    """``pairs``: a, b, documents and links in the corpus, best (no other a has more links with b).

    ``documents``: per document n_a and n_b (tokens), n_groups (stretches between bytes where both
    tokenizers end a token), n_links, n_best (links of best pairs), count_sum (of the links that each
    link's pair has in the corpus) and groups_sha256 (of ``a1,a2|b1;a3|b2,b3``, the ids by group).
    """

    pairs: DataFrame
    documents: DataFrame


def align_tokenizers(docs: DataFrame, tokenizer_a: str, tokenizer_b: str) -> Alignment:
    """Align the tokens of every whole text by a byte-level BPE file (a) and a SentencePiece model (b).

    Special tokens aren't added, and written out in a text they are plain text.  ``docs`` needs doc_id and
    text; other columns are ignored.  A document has no tokens, and so no links, if its text is null or
    empty or if either tokenizer's tokens don't spell it.  Repeated rows count each; a null doc_id stays.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "token-pairs")
    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .mapInArrow(_pair_bitmaps(tokenizer_a, tokenizer_b), "block long, a int, b int, plane int, held long, bits binary, "
                                                          f"documents array<struct<{_DOCUMENT.replace(' ', ':').replace(',:', ',')}>>")
     .write.option("compression", "zstd").parquet(folder))
    # Plane 0 says that a pair is linked; plane k stands for 2 ** (k - 1) more links.
    times = F.when(F.col("plane") == 0, 1).otherwise(F.expr("shiftleft(1L, plane - 1)"))
    postings = spark.read.parquet(folder).where("a IS NOT NULL").select("block", "a", "b", "plane", "held", times.alias("times"))
    counts = postings.groupBy("a", "b").agg(F.sum(F.when(F.col("plane") == 0, F.col("held"))).alias("documents"),
                                            F.sum(F.col("held") * F.col("times")).alias("links"))
    most = counts.groupBy("b").agg(F.max("links").alias("most"))  # at most the vocabulary
    pairs = counts.join(F.broadcast(most), "b").select("a", "b", "documents", "links", (F.col("links") == F.col("most")).alias("best"))
    stored = run_dir(spark, "pair-counts")
    pairs.write.parquet(stored)
    pairs = spark.read.parquet(stored)
    # Only ids meet their scores here; the bitmaps are far larger and move once, to their block.
    scores = postings.where("plane = 0").select("block", "a", "b").join(pairs, ["a", "b"]).select("block", "a", "b", "links", "best")
    blocks = spark.read.parquet(folder).select("block", "a", "b", times.alias("times"), "bits", "documents")
    documents = blocks.groupBy("block").cogroup(scores.groupBy("block")).applyInArrow(
        _scored, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
    return Alignment(pairs, documents)
