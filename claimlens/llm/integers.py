"""Counting, finding and compressing 64-bit integers inside a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Integers that a tally takes in before it first merges them.
STEP = 1 << 20


def packed(values: np.ndarray) -> bytes:
    """64-bit integers, compressed with equal bytes of sorted ones side by side."""
    raw = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    raw = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


class Tally:
    """Counts of 64-bit integers that come in parts."""

    def __init__(self):
        self.parts, self.held, self.distinct = [], 0, 0

    def add(self, values: np.ndarray, counts: np.ndarray) -> None:
        self.parts.append((values, counts))
        self.held += len(values)
        if self.held > 1.5 * self.distinct + STEP:
            self.result()

    def result(self) -> tuple[np.ndarray, np.ndarray]:
        """All different values in order, and their counts."""
        if len(self.parts) > 1:
            values, counts = (np.concatenate(c) for c in zip(*self.parts))
            self.parts = []  # frees their memory before sorting
            order = np.argsort(values)
            values, counts = values[order], counts[order]
            first = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
            self.parts = [(values[first], np.add.reduceat(counts, first))]
        self.held = self.distinct = len(self.parts[0][0])
        return self.parts[0]


class Places:
    """Finds integers in an array, by hash tables that each hold what found no room in those before."""

    def __init__(self, values: np.ndarray):
        self.values, self.tables = np.append(values, -1), []
        rest = np.arange(len(values))
        while len(rest):
            bits = max(4, int(len(rest) * 4 - 1).bit_length())
            table = np.full(1 << bits, len(values), np.int32)
            slots = self.slots(values[rest], bits)
            table[slots] = rest
            self.tables.append((bits, table))
            rest = rest[table[slots] != rest]

    def slots(self, values: np.ndarray, bits: int) -> np.ndarray:
        mixed = (values.view(np.uint64) ^ np.uint64(bits)) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - bits)).view(np.int64)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, or the array's length."""
        out = np.full(len(values), len(self.values) - 1, np.int32)
        rest = None
        for bits, table in self.tables:
            asked = values if rest is None else values[rest]
            at = table[self.slots(asked, bits)]
            hit = self.values[at] == asked
            if rest is None:
                out, rest = np.where(hit, at, out), np.flatnonzero(~hit)
            else:
                out[rest[hit]] = at[hit]
                rest = rest[~hit]
        return out
