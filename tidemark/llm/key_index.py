"""Minimal perfect hash index: distinct 64-bit keys to the numbers 0..n-1.

Each level is a bit array. A key that meets no other key at its place in a
level sets the bit there and is done; the others go on to the next level. The
number of set bits before a key's bit is its number. A stored fingerprint
tells keys that were never indexed, up to one in 2^32.
"""

from __future__ import annotations

import io

import numpy as np

from tidemark.llm.words import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    step = np.uint64((level + 1) * int(_STEP) & ((1 << 64) - 1))
    return (mix(keys + step) % np.uint64(size)).astype(np.int64)


class KeyIndex:
    """``values[i]`` belongs to ``keys[i]``; keys must be distinct."""

    def __init__(self, levels: list[np.ndarray], fingerprints: np.ndarray, values: np.ndarray):
        self.levels, self.fingerprints, self.values = levels, fingerprints, values
        self.ranks, before = [], 0
        for bits in levels:
            self.ranks.append(np.cumsum(bits, dtype=np.int64) - 1 + before)
            before += int(bits.sum())

    @classmethod
    def build(cls, keys: np.ndarray, values: np.ndarray, room: float = 2.0) -> KeyIndex:
        keys = keys.astype(np.int64).view(np.uint64)
        levels, rest = [], keys
        while len(rest):
            size = int(room * len(rest)) + 1
            at = _place(rest, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            rest = rest[~alone[at]]
        index = cls(levels, np.zeros(len(keys), np.uint32), np.zeros(len(keys), np.int64))
        slot = index._slots(keys)
        index.fingerprints[slot] = mix(keys ^ _STEP).astype(np.uint32)
        index.values[slot] = values
        return index

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        out, rest = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks, strict=True)):
            at = _place(keys[rest], level, len(bits))
            hit = bits[at]
            out[rest[hit]] = ranks[at[hit]]
            rest = rest[~hit]
        return out

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The values of ``keys``; -1 for a key that isn't in the index."""
        keys = keys.astype(np.int64).view(np.uint64)
        slot = self._slots(keys)
        if not len(self.values):
            return slot
        known = (slot >= 0) & (self.fingerprints[slot] == mix(keys ^ _STEP).astype(np.uint32))
        return np.where(known, self.values[slot], -1)

    def to_bytes(self) -> bytes:
        sizes = np.array([len(x) for x in self.levels], np.int64)
        bits = np.packbits(np.concatenate(self.levels)) if self.levels else np.zeros(0, np.uint8)
        out = io.BytesIO()
        np.savez(out, sizes=sizes, bits=bits, fingerprints=self.fingerprints, values=self.values)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> KeyIndex:
        x = np.load(io.BytesIO(data))
        bits = np.unpackbits(x["bits"], count=int(x["sizes"].sum())).astype(bool)
        return cls(np.split(bits, np.cumsum(x["sizes"])[:-1]) if len(x["sizes"]) else [], x["fingerprints"], x["values"])
