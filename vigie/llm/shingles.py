"""Sets of word shingles, as sorted 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from vigie.llm import worker_memory

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)
#: Texts are taken in groups of about this many bytes.
GROUP_BYTES = 8 << 20


class _WordHashes(dict):
    """Hash of each word, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 300_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash for each pair of hashes, which depends on their order."""
    x = left * _FACTORS[0] + right
    x ^= x >> np.uint64(29)
    x *= _FACTORS[1]
    x ^= x >> np.uint64(32)
    return x


def shingle_sets(texts: list[str | None], width: int, hashes: dict[bytes, int]) -> list[np.ndarray]:
    """The distinct shingles of ``width`` words of each text, ascending.

    Words are separated by ASCII white space and compared with A-Z in lower case.
    A text with fewer words has one shingle of them all; one without words has none.
    """
    sets = []
    for text in texts:
        words = (text or "").encode().translate(_LOWER).split()
        values = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
        length = min(width, len(words))
        shingles = values[: len(values) - length + 1] if length else values
        for k in range(1, length):
            shingles = mixed(shingles, values[k : len(values) - length + 1 + k])
        shingles = np.sort(shingles)
        sets.append(shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])] if length else shingles)
    return sets


def grouped_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Rows with a ``text`` column in groups of bounded size, with their shingle sets."""
    worker_memory.drop_kept()
    hashes = _WordHashes()
    for batch in batches:
        rows_at_once = max(1, batch.num_rows * GROUP_BYTES // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, rows_at_once):
            rows = batch.slice(start, rows_at_once)
            yield rows, shingle_sets(rows.column("text").to_pylist(), width, hashes)
        worker_memory.give_back()
