"""NumPy helpers that hash the tokens of many texts at once.

Texts are handled as one run of UTF-8 bytes with the offsets between them, the
layout in which Arrow delivers them, so no Python object is made per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

U64 = np.uint64
_RANDOM = np.random.default_rng(20240229)
BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=U64)
_A, _B = U64(0x9E3779B97F4A7C15), U64(0xC2B2AE3D27D4EB4F)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> U64(32))) * _A
    return x ^ (x >> U64(29))


def combined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two hashes; their order counts."""
    x = left * _B
    x += right
    x *= _A
    x ^= x >> U64(31)
    return x


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets between its texts; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    column = column.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(bounds: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Cut texts into runs ``[first, last)`` of about ``most`` bytes; a longer text stands alone."""
    cuts, first = [], 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, "right")) - 1)
        cuts.append((first, last))
        first = last
    return cuts


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and end byte of every word, and the offsets between the texts' words."""
    inside = ~IS_SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    heads = bounds[:-1][np.diff(bounds) > 0]  # a text's first byte begins a word, the byte before ends one
    starts[heads] = inside[heads]
    tails = heads[heads > 0] - 1
    ends[tails] = inside[tails]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, bounds)


_POWERS = np.cumprod(np.full(1 << 12, _A, U64), dtype=U64)


def word_hashes(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each word's bytes."""
    if not len(first):
        return np.zeros(0, U64)
    lengths = end - first
    powers = _POWERS
    if lengths.max() > len(powers):
        powers = np.cumprod(np.full(int(lengths.max()), _A, U64), dtype=U64)
    begin = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(begin, lengths)
    letters = data[place + np.repeat(first, lengths)]
    return mixed(np.add.reduceat(BYTE_VALUES[letters] * powers[place], begin) + lengths.astype(U64))


def rolling_each(tokens: np.ndarray, *widths: int) -> list[np.ndarray]:
    """For each width, the hash of every ``width`` consecutive tokens, by doubling."""
    results, covered, part, size = [None] * len(widths), [0] * len(widths), tokens, 1
    while True:
        for i, width in enumerate(widths):
            if width & size and len(tokens) >= width:
                n = len(tokens) - covered[i] - size + 1
                results[i] = part if results[i] is None else combined(results[i][:n], part[covered[i]:covered[i] + n])
                covered[i] += size
        if 2 * size > max(widths):
            return [np.zeros(0, U64) if r is None else r for r in results]
        part = combined(part[:-size], part[size:])
        size *= 2


def rolling(tokens: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive tokens."""
    return rolling_each(tokens, width)[0]


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order; sorting beats NumPy's hash table for 64-bit hashes."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return values[new]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    if len(values) < width:
        return values[:0]
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def gathered(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slices ``data[first:end]`` one after another, and their offsets."""
    lengths = end - first
    bounds = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    return data[np.arange(bounds[-1]) + np.repeat(first - bounds[:-1], lengths)], bounds
