"""Removes lines that many documents share, and can take documents back out.

The index holds exact tables: which documents hold which line, and for each line
the number of its documents and the one that keeps it.  Cuckoo filters, one per
shard of the lines, hold the lines that are shared by enough documents.  Almost all
lines of a corpus fail the filters, so only few are looked up in the exact table.
Both the tables and the filters support deletions: when documents leave, their
lines return to the documents that had lost them.

Lines are compared without white space around them and with A-Z in lower case.  A
null text counts as one empty line.  Each row counts as one document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigie.functions.common import let
from vigie.llm.cuckoo import CuckooFilter
from vigie.sources.tables import stored

SPACES = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORTEST_LINE = 40
LEAST_DOCUMENTS = 5
#: The lines get more shards once a shard would have more shared lines than this.
LINES_PER_SHARD = 500_000
#: Filters are broadcast up to this total; beyond it every line is looked up in the exact table.
MAX_FILTER_BYTES = 64 << 20

REFERENCES = "doc_id long, a long, b long"
COUNTS = "a long, b long, documents long, keep_id long"
FILTERS = "shard int, filter binary"


@dataclass(frozen=True)
class LineIndex:
    """``references``: line, doc_id.  ``counts``: line, documents, keep_id.  ``filters``: shard, filter.

    A line is given by 128 bits of hash, in the columns ``a`` and ``b``.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _plain(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(SPACES)), UPPER, LOWER)


def _keyed(lines: DataFrame) -> DataFrame:
    """Replace ``line`` by its hashes, leaving out short lines."""
    others = [c for c in lines.columns if c != "line"]
    long_lines = lines.where(F.length("line") >= SHORTEST_LINE)
    return long_lines.select(*others, F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b"))


def _shard_number(shards: int) -> Column:
    return F.pmod(F.col("b"), F.lit(shards)).cast("int")


def _changed_filters(filters: DataFrame, changes: DataFrame, shards: int) -> DataFrame:
    """Apply ``changes`` (``a, b, added``) to the shards' filters.

    An overfull filter becomes null.  Until it is built anew, all lines of its shard go to the exact table.
    """

    def change(shard: tuple[int], old: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
        hashes, added = keys["a"].to_numpy(np.int64), keys["added"].to_numpy(bool)
        if len(old) and old["filter"].iloc[0] is None:
            return old
        cuckoo = CuckooFilter.from_bytes(old["filter"].iloc[0]) if len(old) else CuckooFilter.for_keys(added.sum())
        cuckoo.remove(hashes[~added])
        fits = cuckoo.add(hashes[added])
        return pd.DataFrame({"shard": [shard[0]], "filter": [cuckoo.to_bytes() if fits else None]})

    keyed = changes.select(_shard_number(shards).alias("shard"), "a", "added")
    both = filters.groupBy("shard").cogroup(keyed.groupBy("shard"))
    return stored(both.applyInPandas(change, FILTERS), "line_dedup/filters")


def _counted(references: DataFrame) -> DataFrame:
    return references.groupBy("a", "b").agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("keep_id"))


def build_index(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> LineIndex:
    """The index of these documents, with ``shards`` filters at least.  Their number grows with the shared lines."""
    new = docs.sparkSession.createDataFrame
    empty = LineIndex(new([], REFERENCES), new([], COUNTS), new([], FILTERS), shards)
    return insert(empty, docs, id_col, text_col)


def insert(index: LineIndex, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LineIndex:
    """The index with these documents added.

    If the shared lines outgrow the shards, all filters are built anew with more of
    them.  An overfull filter is built anew on its own.
    """
    lines = F.array_distinct(F.transform(_lines(F.col(text_col)), _plain))
    new = stored(_keyed(docs.select(F.col(id_col).alias("doc_id"), F.explode(lines).alias("line"))), "line_dedup/references")
    before = index.counts.withColumn("before", F.col("documents"))
    both = before.unionByName(_counted(new).withColumn("before", F.lit(0).cast("long")))
    sums = [F.sum("documents").alias("documents"), F.max("keep_id").alias("keep_id"), F.sum("before").alias("before")]
    counts = stored(both.groupBy("a", "b").agg(*sums), "line_dedup/counts")
    shared = counts.where(F.col("documents") >= LEAST_DOCUMENTS).withColumn("added", F.lit(True))
    none = docs.sparkSession.createDataFrame([], FILTERS)
    shards, lines_now = index.shards, shared.count()
    if lines_now > shards * LINES_PER_SHARD:
        shards = 2 * -(-lines_now // LINES_PER_SHARD)
        filters = _changed_filters(none, shared, shards)
    else:
        filters = _changed_filters(index.filters, shared.where(F.col("before") < LEAST_DOCUMENTS), shards)
    overfull = [r.shard for r in filters.where("filter IS NULL").select("shard").collect()]  # one row per shard at most
    if overfull:
        again = _changed_filters(none, shared.where(_shard_number(shards).isin(overfull)), shards)
        filters = filters.where("filter IS NOT NULL").unionByName(again)
    return LineIndex(index.references.unionByName(new), counts.drop("before"), filters, shards)


def delete(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index without the documents whose ids are in the column ``doc_id``."""
    left = stored(index.references.join(doc_ids, "doc_id", "left_anti"), "line_dedup/references")
    touched = stored(index.references.join(doc_ids, "doc_id", "left_semi").select("a", "b").distinct(), "line_dedup/touched")
    recounted = _counted(left.join(touched, ["a", "b"], "left_semi"))
    counts = stored(index.counts.join(touched, ["a", "b"], "left_anti").unionByName(recounted), "line_dedup/counts")
    shared = F.col("documents") >= LEAST_DOCUMENTS
    were = index.counts.where(shared).join(touched, ["a", "b"], "left_semi")
    fallen = were.join(counts.where(shared), ["a", "b"], "left_anti").withColumn("added", F.lit(False))
    return LineIndex(left, counts, _changed_filters(index.filters, fallen, index.shards), index.shards)


def _may_be_shared(lines: DataFrame, index: LineIndex) -> DataFrame:
    """The lines that the filters do not rule out."""
    if index.filters.agg(F.coalesce(F.sum(F.length("filter")), F.lit(0))).first()[0] > MAX_FILTER_BYTES:
        return lines
    tables = lines.sparkSession.sparkContext.broadcast({r.shard: r.filter for r in index.filters.collect()})

    @F.arrow_udf("boolean")
    def passes(shard: pa.Array, a: pa.Array) -> pa.Array:
        shards, hashes = shard.to_numpy(), a.to_numpy()
        found = np.zeros(len(shards), dtype=bool)
        for number, table in tables.value.items():
            of_shard = shards == number
            found[of_shard] = table is None or CuckooFilter(np.frombuffer(table, np.uint16).reshape(-1, 4)).has(hashes[of_shard])
        return pa.array(found)

    return lines.where(passes(_shard_number(index.shards), "a"))


def drop_shared_lines(docs: DataFrame, index: LineIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row`` (the document as it was), ``n_lines``, ``n_dropped`` and ``kept_text``.

    A line that at least ``LEAST_DOCUMENTS`` of the indexed documents hold stays
    only in the one with the largest doc_id.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    text, doc_id = F.col("row")[text_col], F.col("row")[id_col]
    # The hash is taken before the text is split: else each line would carry the whole text along.
    texts = rows.select(doc_id.alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    places = texts.select("doc_id", "text_hash", F.posexplode(_lines(F.col("text"))).alias("at", "line"))
    lines = _may_be_shared(_keyed(places.withColumn("line", _plain(F.col("line")))), index)
    shared = index.counts.where(F.col("documents") >= LEAST_DOCUMENTS)
    lost = lines.join(shared, ["a", "b"]).where(~F.col("doc_id").eqNullSafe(F.col("keep_id")))
    dropped = lost.groupBy("doc_id", "text_hash").agg(F.collect_set("at").alias("dropped"))
    joined = rows.join(dropped, doc_id.eqNullSafe(dropped.doc_id) & (F.xxhash64(text) == dropped.text_hash), "left")

    def kept(all_lines: Column) -> Column:
        numbers = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("dropped"))
        left = F.array_join(F.transform(numbers, lambda i: F.get(all_lines, i)), "\n")
        return F.struct(F.size(all_lines).cast("long").alias("n_lines"), left.alias("kept_text"))

    whole = F.struct(F.size(_lines(text)).cast("long").alias("n_lines"), F.coalesce(text, F.lit("")).alias("kept_text"))
    result = F.when(F.col("dropped").isNull(), whole).otherwise(let(_lines(text), kept))
    n_dropped = F.coalesce(F.size("dropped"), F.lit(0)).cast("long")
    return joined.select("row", n_dropped.alias("n_dropped"), result.alias("result")).select(
        "row", "result.n_lines", "n_dropped", "result.kept_text"
    )
