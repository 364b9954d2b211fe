"""Words of Arrow text columns as 64-bit hashes, computed on whole byte buffers.

A word is a maximal run of characters other than space and the controls 0x09 to 0x0D. Letters
A-Z count as a-z if asked. Working on bytes avoids a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SEPARATORS = bytes([0x20, *range(0x09, 0x0E)])
# Any odd multiplier works: odd numbers have an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_SLICE_BYTES = 1 << 18


class Words(NamedTuple):
    hashes: np.ndarray  # one per word
    first: np.ndarray   # index of each text's first word, then the number of words
    start: np.ndarray   # byte where each word starts
    end: np.ndarray     # byte after each word


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> tuple[np.ndarray, np.ndarray]:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if lower:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    separator = np.zeros(256, bool)
    separator[list(SEPARATORS)] = True
    values[separator] = 0
    return values, separator


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def table(base):
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return table(_BASE), table(pow(_BASE, -1, 1 << 64))


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, at least ``size`` of each."""
    return _powers(1 << max(18, int(size).bit_length()))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string or binary column, and the byte where each text starts and the last one ends. Nulls are empty."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data, offsets.astype(np.int64)


def slices(column: pa.Array, limit: int = _SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts that fit the processor's cache.

    Yields first row, row after the last, bytes, and the texts' offsets in these bytes. A text
    longer than ``limit`` comes alone and whole.
    """
    if not len(column):
        return
    data, offsets = text_buffers(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Find and hash the words of the texts that ``offsets`` delimits in ``data``."""
    size = data.size
    if not size:
        empty = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(offsets.size, np.int64), empty, empty)
    values, separator = _byte_values(lower)
    inside = ~separator[data]
    edge = np.zeros(size + 1, bool)
    edge[offsets] = True
    start = inside.copy()
    start[1:] &= ~inside[:-1] | edge[1:-1]
    end = inside.copy()
    end[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(start), np.flatnonzero(end) + 1
    if not start.size:
        return Words(np.zeros(0, np.uint64), np.zeros(offsets.size, np.int64), start, end)
    up, down = powers(size)
    hashes = mix(np.add.reduceat(values[data] * up[:size], start) * down[start])
    return Words(hashes, np.searchsorted(start, offsets), start, end)


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within each text, and each run's text.

    A text with fewer words, but at least one, has its whole word sequence as its only run.
    """
    hashes, first = found.hashes, found.first
    counts = np.diff(first)
    up, _ = powers(size)
    owner = np.repeat(np.arange(counts.size), counts)
    left = np.repeat(first[1:], counts) - np.arange(hashes.size)  # words from here to the text's end
    total = np.zeros(hashes.size, np.uint64)
    for i in range(size):
        part = hashes[i:] * up[i + 1]
        short = left[:part.size] > i
        total[:part.size] += part * short
    whole = (left >= size) | ((np.arange(hashes.size) == first[owner]) & (counts[owner] < size))
    return mix(total[whole]), owner[whole]


def byte_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from every position on; positions near the end have none."""
    up, down = powers(data.size)
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    sums = np.zeros(data.size + 1, np.uint64)
    np.cumsum(values[data] * up[:data.size], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * down[:data.size - size + 1])
