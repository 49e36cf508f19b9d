"""Packs documents into as few training sequences of a fixed length as possible.

How many pieces there are of each length describes the whole problem, and lengths
are bounded by the sequence.  So the plan is made on that small table: first by the
dominance criterion of Martello and Toth, which fixes sets of pieces that no other
choice can beat, then by best fit in decreasing order for what remains.  The plan
says where the n-th piece of each length goes.  Spark numbers the pieces, and each
task looks up the places of its own.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigie.llm.tokens import encoded_batches, id_lists
from vigie.operators.common import broadcast_if_small
from vigie.session import small_arrow_batches
from vigie.sources.tables import stored

SEQUENCE_TOKENS = 1024
#: The count of earlier pieces, by task and length, is broadcast up to this size (about 50 MB).
ROWS_TO_BROADCAST = 1_000_000
PIECES = "part int, doc_id long, piece int, start long, length long, nth long, ids_crc32 long, tokens array<int>"


@dataclass(frozen=True)
class Fill:
    """``copies`` sequences that are filled alike, with runs of (length, number of pieces)."""

    copies: int
    runs: tuple[tuple[int, int], ...]


def fix_dominant(counts: dict[int, int], size: int) -> list[Fill]:
    """Take from ``counts`` the sets that dominate every other set holding the same largest piece.

    With the largest piece go, in turn:

    * nothing, if no other piece fits beside it;
    * the longest piece that fits, if it fills the sequence or if no two pieces fit;
    * the longest piece that fits and the longest beside both, if no three pieces fit
      and no fitting pair has a longer second piece.

    Taking pieces away only removes alternatives, so a set is fixed as often as its pieces last.
    """
    fixed = []
    for length in sorted(counts, reverse=True):
        while counts.get(length, 0):
            counts[length] -= 1
            room = size - length
            left = sorted(n for n, count in counts.items() if count and n <= room)
            smallest = [n for n in left[:3] for _ in range(min(counts[n], 3))][:3]
            companions: tuple[int, ...] | None = None
            if not left:
                companions = ()
            elif left[-1] == room or sum(smallest[:2]) > room or len(smallest) < 2:
                companions = (left[-1],)
            elif sum(smallest) > room or len(smallest) < 3:
                companions = _dominant_pair(counts, left, room)
            counts[length] += 1
            if companions is None:
                break
            chosen = defaultdict(int)
            for n in (length, *companions):
                chosen[n] += 1
            copies = min(counts[n] // k for n, k in chosen.items())
            for n, k in chosen.items():
                counts[n] -= copies * k
            fixed.append(Fill(copies, tuple(chosen.items())))
    return fixed


def _dominant_pair(counts: dict[int, int], left: list[int], room: int) -> tuple[int, int] | None:
    first = left[-1]
    beside = [n for n in left if n <= room - first and counts[n] > (n == first)]
    seconds = [n for n in left if any(m + n <= room and (m > n or counts[n] > 1) for m in left if m >= n)]
    return (first, beside[-1]) if beside and beside[-1] >= max(seconds, default=0) else None


def best_fit(counts: dict[int, int], size: int) -> list[Fill]:
    """Best fit in decreasing order, for all pieces of a length and all sequences filled alike at once."""
    open_: dict[int, list[Fill]] = defaultdict(list)  # by the room left

    def put(fill: Fill, room: int, length: int, count: int) -> int:
        """Fill these sequences with up to ``count`` pieces; how many pieces are left."""
        each = room // length
        full = min(fill.copies, count // each)
        rest = min(count - full * each, each - 1) if full < fill.copies else 0
        for copies, pieces in ((full, each), (1 if rest else 0, rest), (fill.copies - full - bool(rest), 0)):
            if copies:
                runs = fill.runs + (((length, pieces),) if pieces else ())
                open_[room - pieces * length].append(Fill(copies, runs))
        return count - full * each - rest

    for length in sorted(counts, reverse=True):
        count = counts[length]
        while count:
            room = min((r for r, fills in open_.items() if fills and r >= length), default=None)
            if room is None:
                count = put(Fill(-(-count // (size // length)), ()), size, length, count)
            else:
                count = put(open_[room].pop(), room, length, count)
    return [fill for fills in open_.values() for fill in fills]


class Places:
    """Looks up sequence and offset of the n-th piece of a length.

    One entry per run of the plan, sorted by length and first piece.  Their number
    depends on the sequence length, not on the number of documents.
    """

    def __init__(self, fills: list[Fill]):
        taken: dict[int, int] = defaultdict(int)
        entries, sequence = [], 0
        for fill in fills:
            offset = 0
            for length, pieces in fill.runs:
                entries.append((length, taken[length], pieces, sequence, offset))
                taken[length] += fill.copies * pieces
                offset += length * pieces
            sequence += fill.copies
        table = np.array(sorted(entries), dtype=np.int64).reshape(-1, 5)
        self.length, self.first, self.pieces, self.sequence, self.offset = table.T
        self.key = self._key(self.length, self.first)

    @staticmethod
    def _key(length: np.ndarray, nth: np.ndarray) -> np.ndarray:
        return (length.astype(np.int64) << 44) + nth

    def find(self, length: np.ndarray, nth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.key, self._key(length, nth), side="right") - 1
        copy, place = np.divmod(nth - self.first[at], self.pieces[at])
        return self.sequence[at] + copy, self.offset[at] + place * length


def encode_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    size: int = SEQUENCE_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Token ids of every document, ``end_id`` included, in pieces of at most ``size``; stored.

    Only documents longer than ``size`` are cut, and all their pieces but the first
    are full.  A null text counts as empty.  ``nth`` numbers the pieces of a length
    within one task's ``part``.  The checksum is over the ids as little-endian 32-bit integers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size + 1, dtype=np.int64)
        for rows, encoded in encoded_batches(batches, tokenizer_file, end_id):
            pieces = []
            for row, ids in enumerate(encoded):
                total = len(ids) // 4
                first = total % size or size
                bounds = [0, *range(first, total + 1, size)]
                pieces += [(row, k, a, b - a) for k, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False))]
            row, piece, start, length = np.array(pieces, dtype=np.int64).T
            nth = np.empty_like(length)
            for i, n in enumerate(length):
                nth[i] = seen[n]
                seen[n] += 1
            ids = [encoded[r][4 * a : 4 * (a + n)] for r, _, a, n in pieces]
            source = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("part").take(source), rows.column("doc_id").take(source), pa.array(piece, pa.int32()),
                    pa.array(start), pa.array(length), pa.array(nth), pa.array(map(zlib.crc32, ids), pa.int64()), id_lists(ids),
                ],
                names=["part", "doc_id", "piece", "start", "length", "nth", "ids_crc32", "tokens"],
            )

    rows = docs.select(F.spark_partition_id().alias("part"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    with small_arrow_batches(docs.sparkSession):
        return stored(rows.mapInArrow(cut, PIECES), "packing/pieces")


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces (with any columns besides ``part, length, nth``)."""
    per_part = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    per_part = stored(
        per_part.select("part", "length", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")),
        "packing/counts",
    )
    # At most one row per length up to ``size``.
    counts = {r.length: r.n for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = fix_dominant(counts, size) + best_fit(counts, size)
    places = pieces.sparkSession.sparkContext.broadcast(Places(plan))

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, nth: pa.Array) -> pa.Array:
        found = places.value.find(length.to_numpy(), nth.to_numpy())
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in found], names=["sequence_id", "offset"])

    numbered = pieces.join(broadcast_if_small(per_part.drop("n"), ROWS_TO_BROADCAST), ["part", "length"])
    placed = numbered.withColumn("place", place("length", F.col("earlier") + F.col("nth")))
    return placed.select(*[c for c in pieces.columns if c not in ("part", "nth")], "place.*")


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences: ``sequence_id`` and its ``tokens``, from packed pieces."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "tokens")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(pieces, lambda p: p.tokens)).alias("tokens"))
