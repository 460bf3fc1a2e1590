"""Texts of an Arrow batch as numpy arrays: words, their 64-bit hashes and hashes of word sequences.

All functions work on many texts at once, so a task spends its time in numpy and not per word.
Hashes have 64 bits and depend on the text alone: they agree between tasks, runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once, small enough for the processor's cache. A longer text is handled alone.
CHUNK_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes that are no ASCII white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
#: ASCII digits and lower-case letters, and every byte of a character beyond ASCII.
WORD_BYTES = np.zeros(256, dtype=bool)
WORD_BYTES[48:58] = WORD_BYTES[97:123] = WORD_BYTES[128:] = True

#: Lead bytes of UTF-8 characters by script.
SCRIPTS = {
    "latin": [*range(65, 91), *range(97, 123), *range(0xC3, 0xCA)],
    "greek": [0xCD, 0xCE, 0xCF],
    "cyrillic": [0xD0, 0xD1, 0xD2, 0xD3],
    "hebrew": [0xD6, 0xD7],
    "arabic": [0xD8, 0xD9, 0xDA, 0xDB],
    "indic": [0xE0],
    "kana": [0xE3],
    "han": [0xE4, 0xE5, 0xE6, 0xE7, 0xE8, 0xE9],
    "hangul": [0xEA, 0xEB, 0xEC, 0xED],
}

_BYTE_VALUE = np.random.default_rng(20240611).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15


def _powers(n: int, step: int) -> np.ndarray:
    out = np.full(n, step, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BYTE_POWER = _powers(1 << 12, 0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each number over the whole number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Texts:
    """UTF-8 bytes of consecutive texts; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    first: int  # row of the first text in its batch
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """Hashes of all words of some texts in order; text ``i`` has words ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray  # first byte of each word
    lengths: np.ndarray  # bytes of each word


def chunks(column: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The texts of a string column in order, some at a time; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + n + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    start = 0
    while start < n:
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + limit, side="right")) - 1)
        yield Texts(start, data[bounds[start] : bounds[end]], bounds[start : end + 1] - bounds[start])
        start = end


def words(texts: Texts, kept: np.ndarray, lower: bool = True) -> Words:
    """Maximal runs of ``kept`` bytes in each text, A-Z lower-cased first unless told otherwise."""
    data = LOWER[texts.data] if lower else texts.data
    inside = kept[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = texts.bounds[:-1]
    firsts = firsts[firsts < len(data)]
    begins[firsts] = inside[firsts]
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, texts.bounds)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), bounds, starts, starts)
    packed = data[inside]
    offsets = np.flatnonzero(begins[inside])
    lengths = np.diff(offsets, append=len(packed))
    within = np.arange(len(packed)) - np.repeat(offsets, lengths)
    longest = int(lengths.max())
    power = _BYTE_POWER if longest <= len(_BYTE_POWER) else _powers(longest, int(_BYTE_POWER[1]))
    return Words(mix(np.add.reduceat(_BYTE_VALUE[packed] * power[within], offsets)), bounds, starts, lengths)


def sequences(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive words; those that cross texts are for the caller to leave out."""
    total = max(0, len(hashes) - n + 1)
    out = np.zeros(total, dtype=np.uint64)
    factor = 1
    for k in range(n):
        factor = factor * _STEP % 2**64
        out += hashes[k : k + total] * np.uint64(factor)
    return mix(out + np.uint64(n))


def inside_texts(bounds: np.ndarray, n: int, total: int) -> np.ndarray:
    """True for each start of ``n`` words that end within the text where they start."""
    good = np.zeros(len(np.atleast_1d(bounds)) and int(bounds[-1]) + 1, dtype=np.int32)
    counts = np.diff(bounds)
    full = counts >= n
    np.add.at(good, bounds[:-1][full], 1)
    np.add.at(good, bounds[1:][full] - n + 1, -1)
    return np.cumsum(good)[:total] > 0
