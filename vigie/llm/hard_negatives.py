"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Each anchor has up to ``k`` positives.  For each of them the best negatives are wanted
whose score lies between a share of the positive's score and that score.  These
windows overlap, so the positives' scores, as upper limits, cut the scores into
disjoint slots.  Tasks keep the best ``k`` negatives of each slot; a window's
best are then found by going down from its own slot.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigie.sources.tables import stored

#: Anchors that are broadcast and scored at once: at most some 50 MB with 64 components each.
ANCHORS_AT_ONCE = 32_768
#: Quantised components lie within this, so that scores are exact 64-bit integers.
MAX_COMPONENT = 1 << 20
#: Scores are computed for so many anchors at once.
TILE_ANCHORS = 1024
BEST = "anchor_id long, slot int, score long, other_id long"


@dataclass(frozen=True)
class Block:
    """Anchors with their slots.  Slot ``j`` takes scores from ``lower[:, j]`` to ``upper[:, j]``; none where lower is above upper."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lower: np.ndarray
    upper: np.ndarray
    same_label: bool


def quantised(vectors: pa.Array, scale: int) -> np.ndarray:
    """One row of integers ``floor(scale * x)`` for each vector; shorter vectors end in zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(vectors), lengths.max(initial=0)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.clip(np.floor(scale * values), -MAX_COMPONENT, MAX_COMPONENT)
    return out


def _scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """All inner products.  Both element types hold every partial sum exactly; the smaller one is faster."""
    width = min(left.shape[1], right.shape[1])
    left, right = left[:, :width], right[:, :width]
    most = np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * max(width, 1)
    kind = np.float32 if most < 1 << 24 else np.float64
    return left.astype(kind) @ right.astype(kind).T


class _Best:
    """The best ``k`` rows of each slot of each anchor among the rows seen: higher scores first, then smaller ids."""

    def __init__(self, block: Block, k: int):
        self.block, self.k = block, k
        self.found = np.zeros((0, 4), dtype=np.int64)  # anchor, slot, score, id
        self.floor = block.lower.astype(np.float64)  # scores below can't get into the slot any more

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        start, size = 0, 64
        while start < len(ids):  # small steps first: they raise the floors, so later ones find few candidates
            part = slice(start, start + size)
            new = [
                self._candidates(at, ids[part], labels[part], vectors[part])
                for at in range(0, len(self.block.ids), TILE_ANCHORS)
            ]
            self._keep(np.concatenate([self.found, *new]))
            start, size = start + size, min(2 * size, 4096)

    def _candidates(self, at: int, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        block, tile = self.block, slice(at, at + TILE_ANCHORS)
        scores = _scores(block.vectors[tile], vectors)
        slots = []
        for j in range(block.upper.shape[1]):
            anchor, row = np.nonzero((scores >= self.floor[tile, j, None]) & (scores <= block.upper[tile, j, None]))
            same = block.labels[tile][anchor] == labels[row]
            fits = same & (block.ids[tile][anchor] != ids[row]) if block.same_label else ~same
            anchor, row = anchor[fits], row[fits]
            slots.append(np.stack([anchor + at, np.full(len(anchor), j), scores[anchor, row].astype(np.int64), ids[row]], axis=1))
        return np.concatenate(slots)

    def _keep(self, rows: np.ndarray) -> None:
        rows = rows[np.lexsort((rows[:, 3], -rows[:, 2], rows[:, 1], rows[:, 0]))]
        group = rows[:, 0] * self.block.upper.shape[1] + rows[:, 1]
        first = np.searchsorted(group, group)
        place = np.arange(len(rows)) - first
        self.found = rows[place < self.k]
        last = rows[place == self.k - 1]
        self.floor[last[:, 0], last[:, 1]] = last[:, 2]

    def result(self) -> pa.RecordBatch:
        anchor, slot, score, other = self.found.T
        return pa.record_batch(
            [pa.array(self.block.ids[anchor]), pa.array(slot.astype(np.int32)), pa.array(score), pa.array(other)],
            names=["anchor_id", "slot", "score", "other_id"],
        )


def _best_rows(rows: DataFrame, block: Block, k: int, scale: int) -> DataFrame:
    """The best ``k`` rows of each slot of each anchor of the block, over all rows."""
    shared = rows.sparkSession.sparkContext.broadcast(block)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(shared.value, k)
        for batch in batches:
            ids, labels = (batch.column(name).to_numpy() for name in ("id", "label"))
            best.add(ids, labels, quantised(batch.column("vector"), scale))
        yield best.result()

    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "other_id")
    return rows.mapInArrow(scan, BEST).withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place")


def _in_blocks(anchors: DataFrame, make: Callable[[pa.Table], DataFrame], name: str) -> DataFrame:
    """``make`` over blocks of anchors, each stored, as one table.  No more than one block is in the driver's memory."""
    n_blocks = 1 + anchors.count() // (ANCHORS_AT_ONCE // 2)  # hashing fills blocks unevenly, but not to the double
    of_block = F.pmod(F.xxhash64("id"), F.lit(n_blocks))
    done = None
    for number in range(n_blocks):
        part = stored(make(anchors.where(of_block == number).toArrow()), name)
        done = part if done is None else done.unionAll(part)
    return done


def usable_vectors(rows: DataFrame, id_col: str, vector: str, label: str) -> DataFrame:
    """``id, label, vector`` of the rows that can take part: all three there, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    rows = rows.where(F.col(id_col).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
    return rows.select(F.col(id_col).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"))


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    k: int = 5,
    percent: int = 80,
    scale: int = 256,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``, up to ``k`` negatives for each positive.

    A score is the inner product of two vectors, each component ``x`` taken as
    ``floor(scale * x)``.  An anchor's positives are its ``k`` best other rows of the same
    label; a positive's negatives are the best rows of other labels that score at least
    ``percent`` of the positive and no more than it.  Equal scores go by smaller id.

    Every anchor is compared with every row, in blocks.  Rows without id, label or
    vector, and those with a component that is null or not finite, take no part.  Where
    vectors differ in length, missing components count as zero.  Repeated rows count
    each; of anchors with one id only one, of the least label and vector, is used.  An
    anchor without positives, and a positive without negatives, has no row.
    """
    found = usable_vectors(rows, id_col, vector, label)
    marked = usable_vectors(rows.where(is_anchor), id_col, vector, label)
    anchors = stored(marked.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"), "negatives/anchors")

    def open_block(table: pa.Table, lower: np.ndarray, upper: np.ndarray, same_label: bool) -> Block:
        ids, labels = (table.column(name).to_numpy() for name in ("id", "label"))
        return Block(ids, labels, quantised(table.column("vector").combine_chunks(), scale), lower, upper, same_label)

    def positives_of(table: pa.Table) -> DataFrame:
        limit = np.full((len(table), 1), np.inf)
        return _best_rows(found, open_block(table, -limit, limit, True), k, scale)

    positives = _in_blocks(anchors, positives_of, "negatives/positives")
    least = F.floor(F.col("score") * percent / F.lit(100)).cast("long")  # the exact limit is applied at the end
    limits = positives.groupBy(F.col("anchor_id").alias("id")).agg(
        F.reverse(F.array_sort(F.collect_set("score"))).alias("upper"), F.min(least).alias("least")  # k scores at most
    )

    def negatives_of(table: pa.Table) -> DataFrame:
        upper = np.full((len(table), k), -np.inf)
        for i, scores in enumerate(table.column("upper").to_pylist()):
            upper[i, : len(scores)] = scores
        below = np.concatenate([upper[:, 1:], np.full((len(table), 1), -np.inf)], axis=1) + 1
        lower = np.maximum(below, table.column("least").to_numpy()[:, None])
        return _best_rows(found, open_block(table, lower, upper, False), k, scale)

    negatives = _in_blocks(stored(anchors.join(limits, "id"), "negatives/limits"), negatives_of, "negatives/slots")
    # At most k entries in each of k slots, the best first: higher slots hold higher scores.
    best_first = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), F.col("other_id").alias("id"))))
    slots = negatives.groupBy("anchor_id").agg(best_first.alias("entries"))
    score = F.col("positive_score")
    in_window = F.filter("entries", lambda e: (-e["minus"] <= score) & (-e["minus"] * 100 >= score * percent))
    pairs = positives.select("anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"))
    chosen = pairs.join(slots, "anchor_id").select("*", F.posexplode(F.slice(in_window, 1, k)).alias("place", "entry"))
    return chosen.select(
        "anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("entry.id").alias("negative_id"), "positive_score",
        (-F.col("entry.minus")).alias("negative_score"),
    )
