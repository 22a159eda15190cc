"""Word splitting over whole Arrow text columns, vectorised with numpy.

A text column holds all its texts as one run of UTF-8 bytes. The functions here
find and hash every word of such a run at once, so that the operators spend no
Python step per word. Texts are cut into pieces of a few megabytes, which
bounds the memory of the work arrays whatever the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1

SPACES = (0x20, *range(0x09, 0x0E))


def _classes(chars) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    return table


#: Bytes of words that end at ASCII white space only.
NON_SPACE = ~_classes(SPACES)
#: Bytes of words made of digits, letters and everything outside ASCII.
ALPHANUMERIC = _classes([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
#: Lower-cases A-Z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


class Words(NamedTuple):
    """Words of several texts in order: byte range, 64-bit hash, and for text i the words first[i]:first[i+1]."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=2)
def _powers(size: int, base: int) -> np.ndarray:
    steps = np.full(size, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of a polynomial hash before each byte, and the factor that moves a difference to place 0."""
    size = 1 << max(21, int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(size, _BASE)[: len(data)], out=sums[1:])
    return sums, _powers(size, pow(_BASE, -1, 1 << 64))


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range; equal bytes give equal hashes wherever they stand."""
    if not len(start):
        return np.zeros(0, dtype=np.uint64)
    sums, back = _prefix_sums(data)
    return mix((sums[end] - sums[start]) * back[start] + (end - start).astype(np.uint64))


def split_words(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Words of the texts data[bounds[i]:bounds[i+1]]: longest runs of word_bytes within one text."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[1:-1][edges]
    ends[edges - 1] = inside[1:-1][edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(start, end, range_hashes(data, start, end), np.searchsorted(start, bounds))


def combine(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of `width` neighbours."""
    n = max(0, len(hashes) - width + 1)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        total = mix(total + hashes[k : k + n] * np.uint64(2 * k + 3))
    return total


def text_pieces(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, bounds) of pieces of about PIECE_BYTES; null counts as empty.

    A text is never cut: one that is longer makes a piece of its own.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, side="right")) - 1)
        yield row, last, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last
