"""Word hashes of many texts at once, on the bytes of an Arrow column.

A word is a run of bytes other than ASCII white space, with A-Z lowered.
Texts are hashed in groups of about a megabyte, so memory follows the longest
text and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GROUP_BYTES = 1 << 20
_RADIX = 0x9E3779B97F4A7C15 | 5
_U = np.uint64

_rng = np.random.default_rng(20240229)
_BYTE_VALUE = _rng.integers(1, 1 << 63, 256, dtype=_U) | _U(1)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]  # A-Z count as a-z
_PLACE = _rng.integers(1, 1 << 63, 64, dtype=_U) | _U(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (one-to-one)."""
    x = (x ^ (x >> _U(33))) * _U(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> _U(33))) * _U(0xC4CEB9FE1A85EC53)
    return x ^ (x >> _U(33))


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the radix and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers.get("up", ())) < n:
        size = max(n, GROUP_BYTES + (1 << 16))
        for name, base in (("up", _RADIX), ("down", pow(_RADIX, -1, 1 << 64))):
            table = np.full(size, _U(base))
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=_U)
    return _powers["up"], _powers["down"]


def text_groups(texts: pa.Array, group_bytes: int = GROUP_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets of each text in them) for runs of consecutive texts; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + group_bytes, "right")) - 1)
        last = min(last, len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = _SPACE):
    """Start and end of every word, and the number of words before each text."""
    gap = separator[data]
    begins = ~gap
    begins[1:] &= gap[:-1]
    inner = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[inner] = ~gap[inner]
    starts = np.flatnonzero(begins)
    stops = ~gap
    stops[:-1] &= gap[1:]
    stops[inner[1:] - 1] = ~gap[inner[1:] - 1]
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word."""
    up, down = power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum(_BYTE_VALUE[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(_U))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words; of all words as one run if there are fewer; sorted, distinct."""
    if not len(words):
        return words
    size = min(size, len(words))
    runs = len(words) - size + 1
    total = np.full(runs, _U(size))
    for k in range(size):
        total += words[k:k + runs] * _PLACE[k]
    total = np.sort(mix(total))
    return total[np.concatenate(([True], total[1:] != total[:-1]))]


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The shingle set of each text, as sorted 64-bit hashes."""
    for _, data, offsets in text_groups(texts):
        starts, ends, before = word_bounds(data, offsets)
        words = word_hashes(data, starts, ends)
        for k in range(len(offsets) - 1):
            yield shingles(words[before[k]:before[k + 1]], size)
