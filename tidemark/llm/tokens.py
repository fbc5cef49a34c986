"""Token ids of whole texts from a ``tokenizers`` BPE file.

The vocabulary's splitting rules never join characters across white space, so a text's ids are its
words' ids in a row, and only words with rare characters have to go through the slower library.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa

from tidemark.llm.blocks import text_slices

WORD_BPE_FILE = "word_bpe_49k.json"
TEXTS_AT_ONCE = 256

#: Words with a character for which normalising or splitting needs Unicode tables.
_RARE_WORD = re.compile("(?<![^\\t\\n\\r ])[!-~À-ÖØ-öø-ÿ]*+[^\\t\\n\\r -~À-ÖØ-öø-ÿ][^\\t\\n\\r ]*")
_COMMON = re.compile("[\\t\\n\\r -~À-ÖØ-öø-ÿ]*")
_PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\\t\\n\\r a-zß-öø-ÿ0-9]+")


def tokenizer_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_BPE_FILE)


def vocabulary_size(path: str) -> int:
    """One more than the largest id of a ``tokenizers`` file."""
    from tokenizers import Tokenizer

    return max(Tokenizer.from_file(path).get_vocab().values()) + 1


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class WordCache(dict):
    """Remembers ``make(word)`` for recent words: when one generation is full, the one before it is dropped."""

    def __init__(self, make, limit: int):
        super().__init__()
        self.make, self.limit, self.older = make, limit, {}

    def __missing__(self, word):
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        value = self.older.get(word)
        if value is None:
            value = self.make(word)
        self[word] = value
        return value


class TextEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids, exactly as the library does without special tokens.

    Words of common characters are cut here and merged by a faster library, each piece with a line break as
    the sign of its end.  Its ranks are the ids, which are in the order in which this vocabulary merges.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        byte_of = {c: k for k, c in enumerate(byte_characters())}
        ranks = {bytes(byte_of[c] for c in token.removesuffix("</w>")) + b"\n" * token.endswith("</w>"): i
                 for token, i in self.whole.get_vocab(with_added_tokens=False).items() if not token.startswith("<|")}
        self.fast = Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})

    def _common(self, text: str) -> bytes:
        pieces = _PIECES.findall(text.lower())
        return self.fast.encode_to_numpy("\n".join([*pieces, ""]), disallowed_special=()).astype("<u4").tobytes() if pieces else b""

    def _by_library(self, text: str) -> bytes:
        return array("I", self.whole.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if "<|" in text:  # perhaps a special token
            return self._by_library(text)
        found = []
        for part in text_slices(text):
            if _COMMON.fullmatch(part):
                found.append(self._common(part))
                continue
            at = 0
            for word in _RARE_WORD.finditer(part):
                found += [self._common(part[at:word.start()]), self._by_library(word.group())]
                at = word.end()
            found.append(self._common(part[at:]))
        return b"".join(found)


def encoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[tuple[list[int], list[bytes]]]:
    """(doc_ids, ids) of a few hundred documents at a time from batches with columns doc_id and text."""
    encoder = TextEncoder(path)
    for batch in batches:
        for at in range(0, len(batch), TEXTS_AT_ONCE):
            part = batch.slice(at, TEXTS_AT_ONCE)
            yield part.column("doc_id").to_pylist(), [encoder.encode(t) for t in part.column("text").to_pylist()]
