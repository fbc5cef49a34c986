"""SentencePiece pieces of whole texts with seeded merge-dropout, and back.

A word's symbols merge best pair first, but a keyed hash makes some candidates be skipped.  The hash
knows the document and the place in it, so every occurrence of a word is cut anew, as subword
regularisation wants, while the same seed always gives the same pieces and decoding always gives the
text back.  The words of many texts merge in step, one candidate of each at a time.
"""

from __future__ import annotations

import heapq
import os
import random
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.llm.text import mix

PIECE_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: Characters that merge in step; a longer text is cut between words.
SLICE_CHARACTERS = 1 << 18
#: Words are merged with others of about their length; longer ones than the last width one by one.
WIDTHS = (4, 6, 8, 11, 16, 24, 64)
_WORD_START = re.compile("(?<! ) ")
_GONE = -1
_STEP = np.uint64(0x9E3779B97F4A7C15)


def piece_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_FILE)


class PieceCoder:
    """Encodes and decodes with the vocabulary of a SentencePiece BPE model that has byte pieces.

    Symbols are numbered by rank, so the pair that merges first is the one with the smallest result.
    Characters without a piece come after all pieces.
    """

    def __init__(self, path: str, dropout: float, seed: int = 0):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        self.texts = {i: model.id_to_piece(i).replace(SPACE, " ").encode() for i in plain} | {i: bytes([b]) for b, i in self.bytes.items()}
        self.dropout, self.seed = dropout, seed
        plain.sort(key=lambda i: -model.get_score(i))
        self.ids = np.array(plain, np.uint32)
        self.pieces = [model.id_to_piece(i) for i in plain]
        score = np.array([model.get_score(i) for i in plain])
        self.ranks = np.append(0, np.cumsum(score[1:] != score[:-1])).tolist()
        self.partners: dict[int, dict[int, int]] = defaultdict(dict)

    def _number(self, pieces: list[str]) -> None:
        """Number the symbols and lay out which pairs merge.

        The partners of symbol a lie at ``shift[a] + b``, in places that no other symbol's partners use.
        """
        symbols = {p: k for k, p in enumerate(pieces)}
        for c in sorted(set("".join(pieces)) - set(pieces)):
            symbols[c] = len(symbols)
        self.none = len(symbols)
        self.characters = np.full(0x110000, self.none, np.int32)
        for p, k in symbols.items():
            if len(p) == 1:
                self.characters[ord(p)] = k
        # A written SPACE sign is no space: it goes by its bytes and merges with nothing.
        self.characters[ord(" ")], self.characters[ord(SPACE)] = symbols.get(SPACE, self.none), self.none
        for k, p in enumerate(pieces):
            for cut in range(1, len(p)):
                a, b = p[:cut], p[cut:]
                if a in symbols and b in symbols and (b[0] != SPACE or not a.strip(SPACE)):  # words never merge
                    self.partners[symbols[a]][symbols[b]] = k
        size = 8 * sum(map(len, self.partners.values())) + 1
        self.shift = np.zeros(self.none + 1, np.intp)
        self.marks = mix(np.arange(self.none + 1, dtype=np.uint64))
        self.owner, self.merged = np.full((2, size + self.none + 1), self.none, np.int32)
        draw = random.Random(0)
        for a, row in sorted(self.partners.items(), key=lambda r: -len(r[1])):
            if len(row) > 1:
                b = np.array(list(row))
                at = draw.randrange(size)
                while (self.owner[at + b] != self.none).any():
                    at = draw.randrange(size)
                self.shift[a], self.owner[at + b], self.merged[at + b] = at, a, list(row.values())
        single = np.array([(a, b, k) for a, row in self.partners.items() if len(row) == 1 for b, k in row.items()], np.intp).reshape(-1, 3)
        place = self.none + np.flatnonzero(self.owner[self.none:] == self.none)[:len(single)]
        self.shift[single[:, 0]], self.owner[place], self.merged[place] = place - single[:, 1], single[:, 0], single[:, 2]

    def _pairs(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """What each pair merges to, or ``none``."""
        place = self.shift[a] + b
        return np.where(self.owner[place] == a, self.merged[place], self.none)

    def _merge(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, salts: np.ndarray, spaced: np.ndarray) -> None:
        """Merge within all words; a symbol stays at its first character's place and the others are _GONE."""
        pairs = np.append(self._pairs(symbols[:-1], symbols[1:]), self.none)
        size = np.ones(len(symbols), np.intp)  # of a symbol, at its first place
        back = size.copy()  # and at its last
        # Pieces of several spaces share one score: what merges first among them is a matter of place.
        alone = (lengths > WIDTHS[-1]) | spaced
        least = 0
        for width in WIDTHS:
            some = np.flatnonzero((lengths > least) & (lengths <= width) & ~alone)
            least = width
            self._merge_in_step(symbols, pairs, size, back, starts[some], lengths[some], salts[some], width)
        for w in np.flatnonzero(alone):
            symbols[starts[w]:starts[w] + lengths[w]] = self._merge_long(symbols[starts[w]:starts[w] + lengths[w]].tolist(), int(salts[w]))

    def _merge_in_step(self, symbols, pairs, size, back, start, length, salt, width) -> None:
        row = np.arange(width)[:, None]
        end = self.none * 64
        # Candidates by the place of their left symbol: result and place in one number, the next one is the smallest.
        agenda = np.where(row < length - 1, pairs[np.minimum(start + row, len(pairs) - 1)] * 64 + row, end).astype(np.int32)
        skipped = np.uint64(round(self.dropout * (1 << 32)))
        while True:
            best = agenda.min(0)
            word = np.flatnonzero(best < end)
            if not len(word):
                return
            if len(word) < 0.7 * len(best):
                agenda, best, start, salt = agenda.take(word, 1), best[word], start[word], salt[word]
                word = np.arange(len(word))
            n, flat = len(best), agenda.reshape(-1)
            best = best[word].astype(np.intp)
            at, result = best & 63, best >> 6
            flat[at * n + word] = end
            if skipped:
                draw = mix(salt[word] + at.astype(np.uint64) * _STEP ^ self.marks[result]) >> np.uint64(32)
                kept = np.flatnonzero(draw >= skipped)
                at, result, word = at[kept], result[kept], word[kept]
            first = start[word]
            a = first + at
            b = a + size[a]
            after = b + size[b]
            before = a - back[a - 1]
            symbols[a], symbols[b] = result, _GONE
            size[a] = back[after - 1] = after - a
            flat[(b - first) * n + word] = end
            flat[at * n + word] = self._pairs(result, symbols[after]) * 64 + at
            inner = np.flatnonzero(before >= first)
            before, word = before[inner], word[inner]
            place = before - first[inner]
            flat[place * n + word] = self._pairs(symbols[before], result[inner]) * 64 + place

    def _merge_long(self, symbols: list[int], salt: int) -> list[int]:
        n, draw, agenda = len(symbols), random.Random(salt).random, []
        after, before = [*range(1, n), -1], list(range(-1, n - 1))

        def offer(a: int, b: int) -> None:
            result = self.partners.get(symbols[a], {}).get(symbols[b])
            if result is not None:
                heapq.heappush(agenda, (self.ranks[result], a, b, symbols[a], symbols[b], result))

        for i in range(n - 1):
            offer(i, i + 1)
        while agenda:
            _, a, b, left, right, result = heapq.heappop(agenda)
            if after[a] != b or symbols[a] != left or symbols[b] != right or draw() < self.dropout:
                continue
            symbols[a], symbols[b] = result, _GONE
            after[a], after[b] = after[b], -2
            if after[a] >= 0:
                before[after[a]] = a
                offer(a, after[a])
            if before[a] >= 0:
                offer(before[a], a)
        return symbols

    def _encode(self, parts: list[str], keys: np.ndarray, begins: np.ndarray) -> list[bytes]:
        """Pieces of parts of texts, which start with a space; ``begins`` are their places in their texts."""
        if not self.partners:
            self._number(self.pieces)
        codes = np.frombuffer("\0".join([*parts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.cumsum([len(p) + 1 for p in parts])
        first = np.append(0, ends[:-1])
        symbols = self.characters[codes]
        symbols[ends - 1] = self.none  # keeps the texts apart
        opens = codes == 32
        opens[1:] &= codes[:-1] != 32
        starts = np.flatnonzero(opens)
        of = np.searchsorted(ends, starts, "right")
        salts = mix(keys[of]) + (starts - first[of] + begins[of]).astype(np.uint64) * _STEP
        self._merge(symbols, starts, np.diff(np.append(starts, len(codes))), salts, codes[starts + 1] == 32)
        kept = symbols != _GONE
        kept[ends - 1] = False
        place = np.flatnonzero(kept)
        symbols = symbols[place]
        known = symbols < len(self.ids)
        out = self.ids[np.where(known, symbols, 0)]
        if not known.all():
            spelt = [[self.bytes[b] for b in chr(c).encode("utf-8", "surrogatepass")] for c in codes[place[~known]].tolist()]
            count = np.ones(len(out), np.int64)
            count[~known] = [len(s) for s in spelt]
            out, place = np.repeat(out, count), np.repeat(place, count)
            out[np.repeat(~known, count)] = [i for s in spelt for i in s]
        cuts = np.searchsorted(place, np.append(first, ends[-1])).tolist()
        return [out[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    def encode_all(self, texts: list[str | None], documents: list[int]) -> list[bytes | None]:
        """Little-endian unsigned 32-bit piece ids of each text; an empty text has none and null stays null."""
        out: list[list[bytes]] = [[] for _ in texts]
        parts, of, begins, room = [], [], [], SLICE_CHARACTERS

        def flush() -> None:
            if parts:
                keys = mix(np.array([documents[i] for i in of], np.int64).astype(np.uint64) + np.uint64(self.seed % (1 << 64)) * _STEP)
                for i, ids in zip(of, self._encode(parts, keys, np.array(begins)), strict=True):
                    out[i].append(ids)
            for full in (parts, of, begins):
                full.clear()

        for i, text in enumerate(texts):
            text, at = " " + text if text else "", 0
            while at < len(text):
                cut = _WORD_START.search(text, at + SLICE_CHARACTERS) if len(text) - at > SLICE_CHARACTERS else None
                end = cut.start() if cut else len(text)
                parts.append(text[at:end])
                of.append(i)
                begins.append(at)
                room -= end - at
                at = end
                if room <= 0:
                    flush()
                    room = SLICE_CHARACTERS
        flush()
        return [None if t is None else b"".join(ids) for t, ids in zip(texts, out, strict=True)]

    def encode(self, text: str, document: int = 0) -> bytes:
        return self.encode_all([text], [document])[0]

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.texts.__getitem__, array("I", ids)))[1:].decode()


def encode_pieces(docs: DataFrame, model: str, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """Add ``pieces`` (raw little-endian unsigned 32-bit ids) to doc_id and text.

    A null text has null pieces and an empty one has none; rows may repeat; other columns are ignored.
    ``dropout`` is the share of merges skipped, drawn anew for every occurrence of a word: 0 gives the
    library's own pieces, 1 single characters.  A text without a doc_id is told apart by its hash.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PieceCoder(model, dropout, seed)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                pieces = coder.encode_all(part["text"].to_pylist(), part["document"].to_pylist())
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["text"], pa.array(pieces, pa.binary())], ["doc_id", "text", "pieces"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .withColumn("document", F.coalesce("doc_id", F.xxhash64("text"))).mapInArrow(run, "doc_id long, text string, pieces binary"))


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """Add ``decoded``, the text that ``pieces`` spell."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PieceCoder(model, 0)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = [None if p is None else coder.decode(p) for p in part["pieces"].to_pylist()]
                yield part.append_column("decoded", pa.array(texts, pa.string()))

    return encoded.mapInArrow(run, StructType([*encoded.schema]).add("decoded", "string"))
