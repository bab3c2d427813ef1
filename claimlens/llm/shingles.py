"""Hashed words and word shingles of whole Arrow columns, without a Python loop over words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Odd, so that it has an inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
MODULUS = 1 << 64
STEP = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
LOWER[ord("A"):ord("Z") + 1] += np.uint64(32)


def mixed(h: np.ndarray) -> np.ndarray:
    """``h`` with its bits well spread."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, A-Z in lower case, and where each text's words begin and end.

    The words of text i are those from ``bounds[i]`` to ``bounds[i + 1]``.
    Null texts have no words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    at = offsets[offsets < len(data)]
    begins[at] = inside[at]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    bounds = np.searchsorted(starts, offsets)
    hashes = np.zeros(len(starts), np.uint64)
    first = 0
    while first < len(starts):  # stretches of about a megabyte keep the arrays small
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + STEP)))
        low, high = starts[first], stops[last - 1]
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(LOWER[data[low:high]] * powers(BASE, high - low), out=sums[1:])
        back = powers(pow(BASE, -1, MODULUS), high - low)
        s, e = starts[first:last] - low, stops[first:last] - low
        hashes[first:last] = mixed((sums[e] - sums[s]) * back[s])
        first = last
    return hashes, bounds


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``words`` words as ascending hashes.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    hashes, bounds = word_hashes(texts)
    factors = powers(0xD6E8FEB86659FD93, words + 1)[1:]

    def joined(parts: list[np.ndarray]) -> np.ndarray:
        total = np.uint64(len(parts))
        for part, factor in zip(parts, factors):
            total = total + part * factor
        return mixed(total)

    n = len(hashes) - words + 1
    full = joined([hashes[i:i + n] for i in range(words)]) if n > 0 else None
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= words:
            out.append(np.unique(full[a:b - words + 1]))
        elif b > a:
            out.append(joined([hashes[i:i + 1] for i in range(a, b)]))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
