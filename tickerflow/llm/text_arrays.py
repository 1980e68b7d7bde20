"""Whole Arrow columns of text as byte arrays, and hashes of their words and windows.

Everything works on chunks of about a megabyte of text, so memory stays
bounded whatever the batch holds; one longer text makes a chunk of its own.
Hashes are 64-bit polynomial sums followed by a mixing step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes of words as people read them: letters and digits, and all of other alphabets.
LETTERS = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_BYTES_LOWER = _BYTES.copy()
_BYTES_LOWER[ord("A"):ord("Z") + 1] = _BYTES[ord("a"):ord("z") + 1]


def _power(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, kept between calls."""
    if len(_powers[base]) < n:
        grown = np.full(max(n, CHUNK_BYTES * 2), base, np.uint64)
        grown[0] = 1
        _powers[base] = np.cumprod(grown)
    return _powers[base][:n]


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=sums[1:])
    return sums


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair, equal for equal content."""
    sums = _prefix_sums(values)
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(values) + 1)[starts])


def prefix_hashes(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each value, the hash of its list (between ``bounds``) up to and including it."""
    starts = np.repeat(bounds[:-1], np.diff(bounds))
    return span_hashes(values, starts, np.arange(1, len(values) + 1))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive values."""
    n = len(values)
    if n < width:
        return np.zeros(0, np.uint64)
    sums = _prefix_sums(values)
    return mix((sums[width:] - sums[:n - width + 1]) * _power(_INVERSE, n - width + 1))


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of slices of a text column; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    rows = len(column)
    if not rows:
        return
    _, where, content = column.buffers()
    offsets = np.frombuffer(where, np.int64, rows + 1, column.offset * 8)
    data = np.frombuffer(content, np.uint8) if content is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < rows:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1)
        hi = min(hi, rows)
        yield lo, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        lo = hi


def words(data: np.ndarray, offsets: np.ndarray, solid: np.ndarray = ~_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and where each text's words begin.

    A word is a run of ``solid`` bytes, by default those other than space, tab,
    line feed, vertical tab, form feed and carriage return; it never crosses
    two texts.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    solid = solid[data]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    first[cuts] = solid[cuts]
    last = solid.copy()
    last[:-1] &= ~solid[1:]
    last[cuts - 1] = solid[cuts - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A hash for each word; ``lower`` treats A-Z as a-z."""
    return span_hashes((_BYTES_LOWER if lower else _BYTES)[data], starts, ends)


def byte_values(data: np.ndarray) -> np.ndarray:
    """A fixed random value for each byte, to hash windows of bytes."""
    return _BYTES[data]


def text_column(batch: pa.RecordBatch, name: str = "text") -> pa.Array:
    column = batch.column(name)
    return column.cast(pa.string()) if pa.types.is_null(column.type) else column


def join_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The ``kept`` words of each text joined by one space.

    ``starts``, ``ends`` and ``first`` are what :func:`words` found in ``data``.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[kept]
    starts, ends = starts[kept], ends[kept]
    inner = np.append(text[1:] == text[:-1], False)[:len(text)]  # a later word of the text follows
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts] = 1
    edges[ends + inner] -= 1  # the white space after a word becomes its separator
    joined = data.copy()
    joined[ends[inner]] = 0x20
    content = joined[np.cumsum(edges[:-1], dtype=np.int8) > 0]
    sizes = np.bincount(text, ends - starts + inner, len(first) - 1)
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int64)
    whole = pa.LargeStringArray.from_buffers(len(first) - 1, pa.py_buffer(offsets), pa.py_buffer(content))
    return whole.cast(pa.string())
