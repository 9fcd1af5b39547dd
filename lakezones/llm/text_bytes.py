"""Numpy views of string columns inside Arrow tasks.

Texts of an Arrow batch lie end to end in one UTF-8 buffer.  Working on that
buffer, rather than on one Python string at a time, keeps a task's cost at a
few machine operations per byte, and cutting it into chunks bounds memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once; a longer text is a chunk of its own.
CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

#: Word characters of UTF-8 bytes, upper-case A-Z as lower case; 0 separates words.
_WORD_BYTE = np.zeros(256, np.uint8)
_WORD_BYTE[0x30:0x3A] = np.arange(0x30, 0x3A)
_WORD_BYTE[0x41:0x5B] = np.arange(0x61, 0x7B)
_WORD_BYTE[0x61:0x7B] = np.arange(0x61, 0x7B)
_WORD_BYTE[0x80:] = np.arange(0x80, 0x100)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column, and each text's start (and the end).

    A null text is empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def chunks(starts: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of up to ``limit`` bytes together, or of one longer text."""
    first, count = 0, len(starts) - 1
    while first < count:
        last = int(np.searchsorted(starts, starts[first] + limit, "right")) - 1
        last = min(max(last, first + 1), count)
        yield first, last
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that any bits of them can be used."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for k, base in enumerate((_BASE, _INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table, dtype=np.uint64)
    return _powers[0], _powers[1]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which :func:`hashes_between` reads the hash of any slice of ``data``."""
    power, _ = _power_table(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=sums[1:])
    return sums


def hashes_between(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice ``data[start:end]``, equal for equal bytes.

    Prefix sums of a polynomial give every slice's value with two reads,
    whatever its length.
    """
    return mix((sums[ends] - sums[starts]) * _power_table(len(sums))[1][starts])


def slice_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each slice ``data[start:end]`` (see :func:`hashes_between`)."""
    return hashes_between(prefix_sums(data), starts, ends)


def rolling_values(sums: np.ndarray, width: int) -> np.ndarray:
    """A value for every slice of ``width`` bytes, in order; its upper bits are well spread."""
    return (sums[width:] - sums[:-width]) * _power_table(len(sums))[1][:len(sums) - width]


def word_slices(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes with A-Z in lower case, start and end of every word, and the
    index of each text's first word (and the end).

    A word is a run of digits, letters a-z in either case and non-ASCII
    characters; it never crosses texts.
    """
    folded = _WORD_BYTE[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = folded != 0
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    inner = starts[(starts > 0) & (starts < len(data))]
    begins[inner] = inside[1:-1][inner]
    ends[inner - 1] = inside[1:-1][inner - 1]
    first = np.flatnonzero(begins)
    return folded, first, np.flatnonzero(ends) + 1, np.searchsorted(first, starts)


def words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and the index of each text's first word (and the end)."""
    folded, first, end, bounds = word_slices(data, starts)
    return slice_hashes(folded, first, end), bounds


def shingles(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words, and the index of each text's first run.

    A text of fewer words, but not none, has one run: all of its words.
    """
    if len(hashes) == 0:
        return hashes, np.zeros(len(bounds), np.int64)
    step, total = np.uint64(0xD6E8FEB86659FD93), np.zeros(len(hashes), np.uint64)
    lengths = np.diff(bounds)
    left = np.repeat(bounds[1:], lengths) - np.arange(len(hashes))  # words from here to the text's end
    for k in range(width):
        total *= step
        here = max(len(hashes) - k, 0)
        total[:here] += np.where(left[:here] > k, hashes[k:], np.uint64(0))
    keep = left >= width
    keep[bounds[:-1][(lengths > 0) & (lengths < width)]] = True
    index = np.concatenate([[0], np.cumsum(keep)])
    return mix(total[keep]), index[bounds]
