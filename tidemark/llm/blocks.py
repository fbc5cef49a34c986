"""Blocks of documents: what an operator sends around for many documents at once instead of for each.

A block holds the documents that one task reads in a row, up to a bound of rows and of text, so that a
document is a small number in it.  Texts are cut into units, each a space and the word after it, which
repeat far more than texts do and which tokenizers treat apart from each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

BLOCK_DOCUMENTS = 4096
BLOCK_CHARACTERS = 1 << 24
SLICE_CHARACTERS = 1 << 20
#: Units longer than this, as in text without spaces, are not worth remembering.
REMEMBERED_CHARACTERS = 48

#: Unicode white space.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A space after white space belongs to the unit that it stands in.
_UNIT = re.compile(f" (?:[^ ]+|(?<=[{_WHITE}]) )*")
_BETWEEN = re.compile(f"(?<=[^{_WHITE}]) ")


def text_slices(text: str) -> Iterator[str]:
    """Slices of some million characters that make up ``text`` with a space between them; no unit is cut."""
    at = 0
    while len(text) - at > SLICE_CHARACTERS:
        cut = _BETWEEN.search(text, at + SLICE_CHARACTERS)
        if cut is None:
            break
        yield text[at:cut.start()]
        at = cut.end()
    yield text[at:]


def spaced_units(part: str) -> list[str]:
    """The units of a space and a slice."""
    return _UNIT.findall(f" {part}")


def text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[int | None], list[str]]]:
    """(block id, doc_ids, texts) from batches with columns doc_id and text; a null text is empty."""
    block, doc_ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            doc_ids.append(doc_id.as_py())
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if len(texts) == BLOCK_DOCUMENTS or size >= BLOCK_CHARACTERS:
                yield block, doc_ids, texts
                block, doc_ids, texts, size = block + 1, [], [], 0
    if texts:
        yield block, doc_ids, texts


def binaries(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column whose values follow each other in ``data`` and end at the bytes ``ends``."""
    offsets = np.append(0, ends).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])
