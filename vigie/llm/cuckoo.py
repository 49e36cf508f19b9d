"""A cuckoo filter: set membership in two bytes a key, with deletions."""

from __future__ import annotations

import numpy as np

SLOTS = 4
MOST_MOVES = 500


class CuckooFilter:
    """Holds 16-bit fingerprints of 64-bit hashes; ``table`` has a row of four slots per bucket, 0 for a free one.

    A key has two possible buckets, and each follows from the other and the
    fingerprint, so a fingerprint can move without knowing its key.  Lookups never
    miss a key that was added; about one in 8,000 other keys seems to be present.
    Delete only keys that were added.
    """

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def for_keys(cls, keys: int) -> CuckooFilter:
        """An empty filter with room for twice as many keys."""
        buckets = 1 << max(4, int(np.ceil(np.log2(max(keys, 1) * 2 / SLOTS / 0.9))))
        return cls(np.zeros((buckets, SLOTS), dtype=np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, dtype=np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        bits = hashes.astype(np.int64).view(np.uint64)
        prints = (bits >> np.uint64(48)).astype(np.uint16)
        prints[prints == 0] = 1
        first = (bits & np.uint64(len(self.table) - 1)).astype(np.int64)
        return prints, first, first ^ self._jump(prints)

    def _jump(self, prints: np.ndarray) -> np.ndarray:
        return (prints.astype(np.int64) * 0x5BD1E995) & (len(self.table) - 1)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        prints, first, second = self._places(hashes)
        wanted = prints[:, None]
        return (self.table[first] == wanted).any(axis=1) | (self.table[second] == wanted).any(axis=1)

    def add(self, hashes: np.ndarray) -> bool:
        """Add the keys; False if the filter is too full, which leaves it unusable."""
        for mark, first, second in zip(*self._places(hashes), strict=True):
            if not self._add(mark, int(first), int(second)):
                return False
        return True

    def _add(self, mark: np.uint16, first: int, second: int) -> bool:
        for bucket in (first, second):
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return True
        bucket = second
        for move in range(MOST_MOVES):
            slot = move % SLOTS
            mark, self.table[bucket, slot] = self.table[bucket, slot], mark
            bucket ^= int(self._jump(np.array([mark]))[0])
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return True
        return False

    def remove(self, hashes: np.ndarray) -> None:
        for mark, *buckets in zip(*self._places(hashes), strict=True):
            for bucket in buckets:
                held = np.flatnonzero(self.table[bucket] == mark)
                if len(held):
                    self.table[bucket, held[0]] = 0
                    break
