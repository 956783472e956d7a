"""Sets of positions that return their k-th member without a scan.

Positions are split into chunks of 65,536. Each chunk is kept in the smallest
of three containers: an array of members, a bitmap, or runs of neighbours. The
running member counts of the chunks lead to the chunk that holds the k-th
member, and a search inside it to the position.
"""

from __future__ import annotations

import numpy as np

CHUNK = 1 << 16


class _Array:
    def __init__(self, members: np.ndarray):
        self.members = members.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.members[k])


class _Bitmap:
    def __init__(self, inside: np.ndarray):
        self.bytes = np.packbits(inside, bitorder="little")
        self.upto = np.cumsum(np.bitwise_count(self.bytes), dtype=np.int64)

    def select(self, k: int) -> int:
        at = int(np.searchsorted(self.upto, k, side="right"))
        k -= int(self.upto[at - 1]) if at else 0
        return 8 * at + int(np.flatnonzero(np.unpackbits(self.bytes[at : at + 1], bitorder="little"))[k])


class _Runs:
    def __init__(self, first: np.ndarray, last: np.ndarray):
        self.first = first.astype(np.uint16)
        self.upto = np.cumsum(last - first + 1)

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.upto, k, side="right"))
        return int(self.first[run]) + k - (int(self.upto[run - 1]) if run else 0)


def _container(inside: np.ndarray) -> _Array | _Bitmap | _Runs:
    """The smallest container: two bytes a member, a bit a position, or four bytes a run."""
    members = np.flatnonzero(inside)
    breaks = np.flatnonzero(np.diff(members) > 1)
    size = {_Array: 2 * len(members), _Bitmap: len(inside) // 8, _Runs: 4 * (len(breaks) + 1)}
    kind = min(size, key=size.get)
    if kind is _Array or not len(members):
        return _Array(members)
    if kind is _Bitmap:
        return _Bitmap(inside)
    return _Runs(members[np.append(0, breaks + 1)], members[np.append(breaks, len(members) - 1)])


class PositionSet:
    """The positions at which ``inside`` is true."""

    def __init__(self, inside: np.ndarray):
        chunks = [inside[i : i + CHUNK] for i in range(0, len(inside), CHUNK)]
        self.containers = [_container(c) for c in chunks]
        self.upto = np.cumsum([np.count_nonzero(c) for c in chunks], dtype=np.int64)

    def __len__(self) -> int:
        return int(self.upto[-1]) if len(self.upto) else 0

    def select(self, k: int) -> int:
        """The k-th smallest position, counted from 0."""
        if not 0 <= k < len(self):
            raise IndexError(k)
        at = int(np.searchsorted(self.upto, k, side="right"))
        return at * CHUNK + self.containers[at].select(k - (int(self.upto[at - 1]) if at else 0))
