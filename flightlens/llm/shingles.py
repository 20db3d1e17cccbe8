"""Words and word shingles of whole texts as 64-bit hashes.

Used inside tasks that receive Arrow batches. Texts are hashed as UTF-8 bytes,
a few megabytes at a time, so memory doesn't follow the batch. Words are runs of
anything but ASCII white space, with A-Z in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Words in a shingle. A text with fewer words has one shingle, of all its words.
WIDTH = 5

CHUNK_BYTES = 1 << 20

_random = np.random.default_rng(5)
_BYTES = _random.integers(0, 2**64, 256, dtype=np.uint64)
_BYTES[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]
_PLACES = _random.integers(0, 2**64, WIDTH, dtype=np.uint64) | np.uint64(1)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        inverse = pow(_BASE, -1, 2**64)
        _powers = tuple(np.cumprod(np.r_[np.uint64(1), np.full(n - 1, b, np.uint64)]) for b in (_BASE, inverse))
    return _powers[0][:n], _powers[1]


def _words_between(data: np.ndarray, space: np.ndarray, edge: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word of ``data``; ``edge`` marks the first byte of each text."""
    n = len(data)
    starts = np.flatnonzero(~space & (np.r_[True, space[:-1]] | edge))
    ends = np.flatnonzero(~space & np.r_[space[1:] | edge[1:], True]) + 1
    power, inverse = _powers_to(n)
    total = np.r_[np.uint64(0), np.cumsum(_BYTES[data] * power)]
    value = (total[ends] - total[starts]) * inverse[starts]
    return mix(value + (ends - starts).astype(np.uint64)), starts


def texts(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The column's texts as consecutive slices: bytes, and where each text starts and the last one ends."""
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        chunk = chunk.cast(pa.large_string()).fill_null("")
        if not len(chunk):
            continue
        _, starts, data = chunk.buffers()
        at = np.frombuffer(starts, np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
        first = 0
        while first < len(chunk):
            last = max(first + 1, int(np.searchsorted(at, at[first] + CHUNK_BYTES, "right")) - 1)
            yield data[at[first] : at[last]], at[first : last + 1] - at[first]
            first = last


def words(data: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """The word hashes of each text, in order."""
    hashes, starts, begin = [], [], 0
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    while begin < len(data):  # more than once only for a text that is longer than a slice
        end = min(begin + 2 * CHUNK_BYTES, len(data))
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        part = data[begin:end]
        value, start = _words_between(part, _SPACE[part], edge[begin:end])
        hashes.append(value)
        starts.append(start + begin)
        begin = end
    if not hashes:
        return [np.empty(0, np.uint64)] * (len(at) - 1)
    return np.split(np.concatenate(hashes), np.searchsorted(np.concatenate(starts), at[1:-1]))


def shingles(word: np.ndarray) -> np.ndarray:
    """The shingle hashes of a text's word hashes, in order and with repeats."""
    width = min(WIDTH, len(word))
    if not width:
        return word
    total = np.full(len(word) - width + 1, width, np.uint64)
    for i in range(width):
        total += word[i : len(word) - width + 1 + i] * _PLACES[i]
    return mix(total)


def shingle_rows(column: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """The shingle hashes of each text of the column."""
    for data, at in texts(column):
        for word in words(data, at):
            yield shingles(word)
