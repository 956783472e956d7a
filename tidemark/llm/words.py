"""Hashes of words and shingles for blocks of texts, as numpy arrays.

A word is a run of letters and digits; every non-ASCII character counts as a
letter. Case and all other characters are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
SEED = 20_240_501

_random = np.random.default_rng(SEED)
_BYTE_VALUE = _random.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_IS_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
_BASE = 0x9E3779B97F4A7C15 | 1


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER = _powers(_BASE, BLOCK_BYTES + 1)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), BLOCK_BYTES + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """Words of a block of texts: ``hashes`` in order, and for each text the
    index of its first word (``first`` has one more entry than texts)."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.first) - 1

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(self.texts), np.diff(self.first))


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a string column into (first row, rows) of about ``block_bytes``;
    a longer text is a block of its own. Nulls become empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False))
    row = 0
    while row < len(column):
        before = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, before + block_bytes, side="right")))
        yield row, column.slice(row, stop - row)
        row = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in a row, and the offset at which each begins
    (with one more entry, the end)."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_words(texts: pa.Array) -> Words:
    """Hash every word of the texts."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    inside = _IS_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cut = offsets[:-1][np.diff(offsets) > 0]
    begins[cut] = inside[cut]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    last = cut[cut > 0] - 1
    ends[last] = inside[last]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(hash_slices(data, starts, stops), np.searchsorted(starts, offsets).astype(np.int64))


def hash_slices(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash of each slice data[start:stop]. Slices are ascending and don't overlap."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        # pieces of at most a block, cut between words
        at = starts[i]
        j = max(i + 1, int(np.searchsorted(stops, at + BLOCK_BYTES, side="right")))
        if stops[j - 1] - at > BLOCK_BYTES:  # one word longer than a block
            hashes[i] = _fold(data[at : stops[i]])
        else:
            piece = data[at : stops[j - 1]]
            total = np.zeros(len(piece) + 1, dtype=np.uint64)
            np.cumsum(_BYTE_VALUE[piece] * _POWER[: len(piece)], out=total[1:])
            a, b = starts[i:j] - at, stops[i:j] - at
            hashes[i:j] = (total[b] - total[a]) * _INVERSE[a]
        i = j
    return mix(hashes)


def _fold(piece: np.ndarray) -> np.uint64:
    """Hash of one word of any length."""
    total = np.uint64(0)
    for i in range(0, len(piece), BLOCK_BYTES):
        part = piece[i : i + BLOCK_BYTES]
        total = mix(np.array([total + np.sum(_BYTE_VALUE[part] * _POWER[: len(part)])], dtype=np.uint64))[0]
    return total


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first word, hash) of every run of ``size`` words. A text with
    fewer words is one shorter run; a text without a word has none."""
    counts = np.diff(words.first)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(words.texts), n)
    first = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n) + words.first[:-1][text]
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    end = words.first[1:][text]
    total = np.zeros(len(text), dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + np.where(first + k < end, padded[first + k], np.uint64(k + 1))
    return text, first, mix(total)


def chain(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of each slice values[first:last], in its order. Slices are
    ascending in both ends."""
    out = np.empty(len(first), dtype=np.uint64)
    i = 0
    while i < len(first):
        at = int(first[i])
        j = max(i + 1, int(np.searchsorted(last, at + BLOCK_BYTES, side="right")))
        piece = values[at : int(last[j - 1])]
        power = _POWER[: len(piece)] if len(piece) <= BLOCK_BYTES else _powers(_BASE, len(piece))
        total = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(piece * power, out=total[1:])
        a = first[i:j] - at
        inverse = _INVERSE[a] if len(piece) <= BLOCK_BYTES else np.ones(1, np.uint64)
        out[i:j] = (total[last[i:j] - at] - total[a]) * inverse
        i = j
    return mix(out)
