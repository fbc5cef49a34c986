"""Sets of five-word shingles as sorted 64-bit hashes, computed a column slice at a time."""

from __future__ import annotations

import numpy as np

from tidemark.llm.text import Words, mix

SHINGLE_WORDS = 5
_STEP = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each row: (hashes, bounds), row i owning ``hashes[bounds[i]:bounds[i + 1]]``, ascending.

    A row of fewer than ``size`` words has its whole sequence as one shingle; a row without words has none.
    """
    n, first = len(words.hashes), words.first
    counts = np.diff(first)
    padded = np.append(words.hashes, np.zeros(size, np.uint64))
    full = np.zeros(n, np.uint64)
    for k in range(size):
        full = full * _STEP + padded[k:k + n]
    row = np.repeat(np.arange(len(counts)), counts)
    left = first[1:][row] - np.arange(n)
    keep = left >= size
    few = np.flatnonzero((counts > 0) & (counts < size))
    start, value = first[few], counts[few].astype(np.uint64)
    for k in range(size - 1):
        value = np.where(k < counts[few], mix(value * _STEP + padded[start + k]), value)
    full[start] = value
    keep[start] = True
    hashes, row = mix(full[keep]), row[keep]
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    hashes, row = hashes[fresh], row[fresh]
    return hashes, np.searchsorted(row, np.arange(len(counts) + 1))
