"""Vectorised word hashing over Arrow columns of UTF-8 text.

A word is a longest run of characters other than space and the control
characters 9 to 13. In UTF-8 those six are single bytes that occur in no other
character, so words are found byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

SPACES = (9, 10, 11, 12, 13, 32)

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(SPACES)] = False
#: Any odd base has an inverse modulo 2**64, which turns prefix sums into hashes of spans.
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_BYTE_VALUES = np.random.default_rng(20240601).integers(1, 2**63, 256, dtype=np.uint64)


@cache
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _power_pair(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and ``base**-i`` for ``i < size``; tables are kept in powers of two."""
    room = 1 << max(16, (size - 1).bit_length())
    return _powers(base, room)[:size], _powers(pow(base, -1, 2**64), room)[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of consecutive texts.

    ``data`` holds the texts' bytes end to end. ``starts`` and ``ends`` are each
    word's byte range, ``hashes`` its 64-bit hash. ``bounds`` has one entry more
    than there are texts: text ``i`` owns words ``bounds[i]`` to ``bounds[i + 1]``.
    ``first`` is the row of the first text in the scanned column.
    """

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def window_hashes(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words from each word on.

        Windows that run past the end of a text are included; ``window_starts``
        tells which lie within one.
        """
        n = len(self.hashes)
        if n < size:
            return np.empty(0, np.uint64)
        up, down = _power_pair(_WORD_BASE, n)
        sums = np.concatenate(([np.uint64(0)], np.cumsum(self.hashes * up)))
        return mix((sums[size:] - sums[:-size]) * down[: n - size + 1])

    def window_starts(self, size: int) -> np.ndarray:
        """True for each word from which ``size`` words follow in the same text."""
        left = np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(len(self.hashes))
        return (left >= size)[: max(0, len(self.hashes) - size + 1)]


def scan_words(column: pa.Array, chunk_bytes: int = 1 << 20, lower_ascii: bool = False) -> Iterator[Words]:
    """Words of a binary column, in runs of whole texts of about ``chunk_bytes``.

    Null counts as empty. A text longer than a chunk forms a chunk of its own.
    ``lower_ascii`` hashes A to Z like a to z.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    every_byte = np.frombuffer(buffer, dtype=np.uint8) if buffer else np.empty(0, np.uint8)
    values = _BYTE_VALUES.copy()
    if lower_ascii:
        values[65:91] = values[97:123]
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk_bytes, side="right")) - 1)
        data = every_byte[offsets[row] : offsets[stop]]
        edges = offsets[row : stop + 1] - offsets[row]
        inside = _IS_WORD[data]
        begins, finishes = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        finishes[:-1] &= ~inside[1:]
        inner = edges[1:-1][(edges[1:-1] > 0) & (edges[1:-1] < len(data))]
        begins[inner] = inside[inner]
        finishes[inner - 1] = inside[inner - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
        up, down = _power_pair(_BYTE_BASE, max(1, len(data)))
        sums = np.concatenate(([np.uint64(0)], np.cumsum(values[data] * up[: len(data)])))
        hashes = mix((sums[ends] - sums[starts]) * down[starts]) if len(starts) else np.empty(0, np.uint64)
        yield Words(row, data, starts, ends, hashes, np.searchsorted(starts, edges))
        row = stop
