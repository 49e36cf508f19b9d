"""Links documents whose sets of word shingles have a high Jaccard similarity.

All shingles are put in one order: rare ones first, frequent ones last.  Two similar
sets must share something near the beginning of that order, so it is enough to index a
prefix of each set.  Rare shingles are indexed singly.  Where a prefix reaches the frequent
ones, single shingles would bring together far too many documents.  There the
prefix is extended, and pairs of neighbouring shingles are indexed instead.  Every
candidate is verified on the whole sets.

Documents with equal sets form one node, and only nodes are compared.  Documents that share an
index entry are first compared with one of them, twice.  Those that this leaves in different groups
are compared with each other, so that a large group of near copies costs about one
comparison per document and no link between groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigie.llm.components import connected_components
from vigie.llm.shingles import grouped_sets, mixed
from vigie.operators.common import broadcast_if_small
from vigie.sources.tables import stored, temporary_tables

#: A shingle is frequent from this number of documents on.
FREQUENT = 32
#: At most so many shingles, the most frequent ones, count as frequent: they are broadcast, at 8 bytes each.
MAX_FREQUENT = 1 << 20
#: Lists of doc_ids are broadcast up to this size (about 50 MB).
ROWS_TO_BROADCAST = 1_000_000
SKETCH_BITS = 512
SKETCH = [f"sketch_{i}" for i in range(SKETCH_BITS // 64)]
#: Sets with more shingles than this have a second, wider sketch, as the first tells little about them.
LARGE_SET = 700
WIDE_SKETCH_BITS = 8192
#: Index entries are sorted in parts of about this many, which take some 50 MB each.
ENTRIES_PER_PART = 1_000_000
#: So many of a node's index entries tell whether another node has met it already.
ENTRIES_TO_COMPARE = 8


@dataclass(frozen=True)
class Similarity:
    """Shingles of ``width`` words; linked if 100 * intersection >= ``percent`` * union (at least 70)."""

    width: int = 5
    percent: int = 80

    def most_missing(self, size: int) -> int:
        """How many shingles of a set of this size a similar set can lack."""
        return size - -(-self.percent * size // 100)

    def most_added(self, size: int, missing: int) -> int:
        """How many other shingles a similar set can have that lacks ``missing`` of these."""
        return 100 * (size - missing) // self.percent - size


def signatures(shingles: np.ndarray, frequent: np.ndarray, similarity: Similarity) -> np.ndarray:
    """Index entries of a set; similar sets have at least one in common.

    A similar set lacks at most m of these shingles, so the first m + 1 suffice if
    they are rare.  With fewer rare ones, either one of those is shared, or all of
    them are among the missing.  In the second case d of the frequent shingles may
    be missing and e strange ones lie between them.  They cut the shared ones into
    d + e + 1 runs at most, so among the first 2d + e + 2 two shared ones are neighbours.
    """
    known = np.searchsorted(frequent, shingles, side="right") > np.searchsorted(frequent, shingles)
    rare, common = shingles[~known], shingles[known]
    missing = similarity.most_missing(len(shingles))
    if len(rare) > missing:
        return rare[: missing + 1]
    added = max(similarity.most_added(len(shingles), missing), 0) + 1
    common = common[: 2 * (missing - len(rare)) + added + 2]
    return np.concatenate([rare, mixed(common[:-1], common[1:])])


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), _signed(np.concatenate([*arrays, np.empty(0, np.uint64)])))


def _node(shingles: np.ndarray) -> int:
    """One number for all equal sets."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes())


def _sketch(shingles: np.ndarray, cells: int = SKETCH_BITS) -> np.ndarray:
    """For each of so many cells, whether an odd number of shingles falls in it."""
    odd = np.bincount((shingles >> np.uint64(7)).astype(np.int64) % cells, minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _described(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Each document's node, set size and sketch.

    ``repeated`` has the shingles that different sets of a group of rows share, as
    often as they do, on the group's first row: the counts behind what is frequent.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sets in grouped_sets(batches, similarity.width):
            nodes = np.array([_node(s) for s in sets], dtype=np.uint64)
            _, firsts = np.unique(nodes, return_index=True)
            shingles, counts = np.unique(np.concatenate([sets[i] for i in firsts]), return_counts=True)
            again, nothing = np.repeat(shingles[counts > 1], counts[counts > 1]), np.empty(0, np.uint64)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"), _signed(nodes), pa.array([len(s) for s in sets], pa.int64()),
                    _lists([again, *[nothing] * (len(sets) - 1)]),
                    _lists([_sketch(s, WIDE_SKETCH_BITS) if len(s) > LARGE_SET else nothing for s in sets]),
                    *map(_signed, np.array([_sketch(s) for s in sets]).T.copy()),
                ],
                names=["doc_id", "node", "n_shingles", "repeated", "wide", *SKETCH],
            )

    schema = ", ".join(["doc_id long, node long, n_shingles long, repeated array<long>, wide array<long>", *[f"{c} long" for c in SKETCH]])
    return stored(docs.mapInArrow(describe, schema), "ngram_join/documents")


def _frequent(described: DataFrame) -> np.ndarray:
    counts = described.select(F.explode("repeated").alias("shingle")).groupBy("shingle").count()
    most = counts.where(F.col("count") >= FREQUENT).orderBy(F.desc("count"), "shingle").limit(MAX_FREQUENT)
    return np.sort(most.select("shingle").toPandas()["shingle"].to_numpy(np.int64).view(np.uint64))


def _indexed(docs: DataFrame, frequent: np.ndarray, similarity: Similarity) -> DataFrame:
    """``signature, node`` for the index entries that several nodes share."""
    known = docs.sparkSession.sparkContext.broadcast(frequent)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in grouped_sets(batches, similarity.width):
            distinct = {_node(s): s for s in sets if len(s)}
            entries = [signatures(s, known.value, similarity) for s in distinct.values()]
            counts = [len(e) for e in entries]
            nodes = np.repeat(np.array(list(distinct), dtype=np.uint64), counts)
            yield pa.RecordBatch.from_arrays(
                [_signed(np.concatenate([*entries, np.empty(0, np.uint64)])), _signed(nodes)], names=["signature", "node"]
            )

    # Most entries stand alone and go here; one shuffle brings equal ones together.
    equal = Window.partitionBy("signature")
    with temporary_tables(docs.sparkSession):
        # Stored first, so that no task holds texts and sorts entries at once.
        entries = stored(docs.mapInArrow(index, "signature long, node long"), "ngram_join/entries")
        dealt = entries.repartition(entries.count() // ENTRIES_PER_PART + 1, "signature")
        spans = dealt.withColumns({"first": F.min("node").over(equal), "last": F.max("node").over(equal)})
        shared = spans.where("first <> last").select("signature", "node").distinct()
        index = stored(shared, "ngram_join/index", lasting=True)
    # Two similar documents share many entries; of entries with the same nodes one is enough.
    nodes = [F.count("node"), F.min("node"), F.max("node"), F.bit_xor(F.xxhash64("node"))]
    lists = index.groupBy("signature").agg(*[n.alias(f"list_{i}") for i, n in enumerate(nodes)]).where("list_0 > 1")
    kept = lists.groupBy(*[f"list_{i}" for i in range(len(nodes))]).agg(F.min("signature").alias("signature"))
    return stored(index.join(kept.select("signature"), "signature"), "ngram_join/lists")


def _may_be_similar(percent: int) -> Column:
    """Whether nodes ``a`` and ``b`` can be similar by the sizes of their sets and by their sketches.

    Each cell that differs in the sketches stands for a shingle that only one of both sets has.
    """
    a, b = F.col("a.n_shingles"), F.col("b.n_shingles")
    apart = sum((F.bit_count(F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}"))) for c in SKETCH), F.lit(0))
    return (a * 100 >= b * percent) & (b * 100 >= a * percent) & (apart * (100 + percent) <= (a + b) * (100 - percent))


def _with_both(pairs: DataFrame, facts: DataFrame, name: str, how: str = "inner") -> DataFrame:
    """Pairs ``node, other`` with a column of ``facts`` for both, as ``node_<name>`` and ``other_<name>``.

    Both sides rename the same columns, so that Spark moves the facts once for both joins.
    """
    for side in ("node", "other"):
        known = facts.select(F.col("node").alias("of"), F.col(name).alias(f"{side}_{name}"))
        pairs = pairs.join(known, F.col(side) == F.col("of"), how).drop("of")
    return pairs


def _verified(
    pairs: DataFrame, docs: DataFrame, nodes: DataFrame, wide: DataFrame, similarity: Similarity
) -> DataFrame:
    """The pairs ``a, b`` of nodes whose whole sets are similar."""
    percent = similarity.percent
    known = pairs.join(nodes.alias("a"), F.col("a") == F.col("a.node")).join(nodes.alias("b"), F.col("b") == F.col("b.node"))
    left = known.where(_may_be_similar(percent)).select(
        "a.node", F.col("b.node").alias("other"), "a.doc_id", F.col("b.doc_id").alias("other_doc_id"),
        (F.col("a.n_shingles") + F.col("b.n_shingles")).alias("sizes"),
    )
    left = stored(left, "ngram_join/possible")
    paired = stored(left.select("node").union(left.select("other")).distinct(), "ngram_join/paired")
    wide = wide.join(broadcast_if_small(paired, ROWS_TO_BROADCAST), "node", "left_semi")
    left = _with_both(left, wide, "wide", "left")
    differing = F.zip_with("node_wide", "other_wide", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    apart = F.coalesce(F.aggregate(differing, F.lit(0), lambda n, m: n + m), F.lit(0))
    left = left.where(apart * (100 + percent) <= F.col("sizes") * (100 - percent)).drop("node_wide", "other_wide")
    left = stored(left, "ngram_join/pairs")

    wanted = left.select("doc_id").union(left.select("other_doc_id")).distinct()
    wanted = broadcast_if_small(stored(wanted, "ngram_join/wanted"), ROWS_TO_BROADCAST)
    # A null doc_id equals none in the join, and its text may be the only one of a node.
    texts = docs.join(wanted, "doc_id", "left_semi").union(docs.where("doc_id IS NULL"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in grouped_sets(batches, similarity.width):
            yield pa.RecordBatch.from_arrays([_signed(np.array([_node(s) for s in sets], np.uint64)), _lists(sets)], names=["node", "shingles"])

    sets = stored(texts.mapInArrow(read, "node long, shingles array<long>"), "ngram_join/sets")
    both = _with_both(left, sets, "shingles")
    common = F.size(F.array_intersect("node_shingles", "other_shingles"))
    counted = both.select(F.col("node").alias("a"), F.col("other").alias("b"), "sizes", common.alias("common"))
    return counted.where(F.col("common") * 100 >= (F.col("sizes") - F.col("common")) * percent).select("a", "b")


def _undecided(index: DataFrame, components: DataFrame) -> DataFrame:
    """The entries whose nodes are not all linked yet, with each node's component."""
    found = index.drop("component").join(components, "node", "left")
    found = found.withColumn("component", F.coalesce("component", "node"))
    several = found.groupBy("signature").agg(F.min("component").alias("c"), F.max("component").alias("d")).where("c <> d")
    return stored(found.join(several.select("signature"), "signature"), "ngram_join/undecided")


def _with_centres(index: DataFrame, order: Column) -> DataFrame:
    """Each entry's nodes with the first of them, if they are in different components."""
    centres = index.groupBy("signature").agg(F.min(F.struct(order.alias("order"), "node", "component")).alias("centre"))
    apart = index.join(centres, "signature").where("component <> centre.component")
    return apart.select(F.least("node", "centre.node").alias("a"), F.greatest("node", "centre.node").alias("b"))


def _across(index: DataFrame, nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """The pairs of an entry's nodes that are still in different components and can be similar.

    Nodes with many common entries are paired at the least of them, and at few others: each
    node brings its least entries along, not all of them, so that its rows stay small.
    """
    least = F.slice(F.array_sort(F.collect_list("signature")), 1, ENTRIES_TO_COMPARE)
    entries = index.groupBy("node").agg(least.alias("entries"))
    known = index.join(nodes.drop("doc_id"), "node").join(entries, "node")
    both = known.alias("a").join(known.alias("b"), F.col("a.signature") == F.col("b.signature"))
    apart = (F.col("a.component") != F.col("b.component")) & (F.col("a.node") < F.col("b.node"))
    earlier = F.array_min(F.array_intersect("a.entries", "b.entries")) < F.col("a.signature")
    found = both.where(apart & _may_be_similar(similarity.percent) & ~F.coalesce(earlier, F.lit(False)))
    return found.select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))


def similar_groups(
    docs: DataFrame, similarity: Similarity = Similarity(), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the smallest doc_id that links lead to from each document.

    Texts without words are linked with nothing.  Rows with a null doc_id take part
    and are named by the others of their group.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    described = _described(docs, similarity)
    facts = [F.first(c).alias(c) for c in ("n_shingles", *SKETCH)]
    nodes = stored(described.groupBy("node").agg(F.min("doc_id").alias("doc_id"), *facts), "ngram_join/nodes")
    index = _indexed(docs, _frequent(described), similarity)
    wide = described.where(F.size("wide") > 0).select("node", "wide").dropDuplicates(["node"])
    wide = stored(wide, "ngram_join/wide")

    def verified(pairs: DataFrame) -> DataFrame:
        with temporary_tables(docs.sparkSession):
            return stored(_verified(pairs, docs, nodes, wide, similarity), "ngram_join/links", lasting=True)

    # First all entries prefer the same centres, then each entry one of its own from a component that is left.
    seen = docs.sparkSession.createDataFrame([], "a long, b long")
    index, components = index.withColumn("component", F.col("node")), None
    for order in (F.col("node"), F.xxhash64("signature", "component"), None):
        index = _undecided(index, components) if components is not None else index
        pairs = _across(index, nodes, similarity) if order is None else _with_centres(index, order)
        pairs = stored(pairs.distinct().join(seen, ["a", "b"], "left_anti"), "ngram_join/candidates")
        links, seen = verified(pairs), seen.union(pairs)
        # Components found so far stand for the links behind them, which saves most of the way through the graph.
        components = connected_components(links if components is None else links.union(components))

    grouped = described.join(components, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")).alias("component")
    )
    grouped = stored(grouped, "ngram_join/grouped")
    named = grouped.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(stored(named, "ngram_join/named"), "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(
    docs: DataFrame, similarity: Similarity = Similarity(), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents, all columns as they were, with the one of smallest doc_id left of each group.

    Where doc_ids repeat or are null, the rows are numbered in their order, nulls last, and told apart by that.
    """
    ids = docs.select(F.col(id_col).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
    if not ids.where("id IS NULL OR rows > 1").isEmpty():
        # The hash spreads the rows of a frequent doc_id over several ranges.
        in_order = docs.orderBy(F.col(id_col).asc_nulls_last(), F.xxhash64(*docs.columns))
        numbered = in_order.select(
            F.monotonically_increasing_id().alias("number"), F.col(text_col).alias("text"), F.struct(*docs.columns).alias("row")
        )
        return keep_one_of_each(stored(numbered, "ngram_join/numbered"), similarity, "number", "text").select("row.*")
    with temporary_tables(docs.sparkSession):
        groups = similar_groups(docs, similarity, id_col, text_col)
        dropped = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(id_col))
        dropped = stored(dropped, "ngram_join/dropped", lasting=True)
    return docs.join(broadcast_if_small(dropped, ROWS_TO_BROADCAST), id_col, "left_anti")
