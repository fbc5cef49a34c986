"""Vectorised word hashing over Arrow text columns.

Words are runs of bytes other than space and \\x09-\\x0D.  A word's 64-bit hash
is a polynomial over random byte values, so it depends on the word alone, and
whole column slices are hashed with numpy instead of a Python loop per row.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Everything in ASCII but letters, and also digits: what is left are runs of letters.
NOT_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])

_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
#: The same values with A-Z read as a-z.
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The words of a slice of rows: ``hashes[first[i]:first[i + 1]]`` are those of row i of the slice."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """``_BASE ** k`` modulo 2**64 for k below n."""
    out = np.full(n, _BASE, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = powers(4096)


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``slice_bytes``: (first row, end row, bytes, row offsets).

    A row longer than that makes a slice of its own, never a cut text.  Nulls read as empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1)
        end = min(end, len(column))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def hash_words(data: np.ndarray, offsets: np.ndarray, space: np.ndarray = SPACE, fold_case: bool = True) -> Words:
    """Hash every word of the rows whose texts are ``data[offsets[i]:offsets[i + 1]]``."""
    inside = np.empty(len(data) + 1, bool)
    np.logical_not(space[data], out=inside[:-1])
    inside[-1] = False
    opens = inside[:-1].copy()
    opens[1:] &= ~inside[:-2]
    rows = offsets[:-1][offsets[:-1] < len(data)]
    opens[rows] = inside[rows]
    starts = np.flatnonzero(opens)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), first, starts, data)
    place = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.concatenate(([0], starts, [len(data)]))))
    longest = int(place.max()) + 1
    power = _POWERS if longest <= len(_POWERS) else powers(longest)
    values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data] * power[place]
    values[~inside[:-1]] = 0
    return Words(mix(np.add.reduceat(values, starts)), first, starts, data)
