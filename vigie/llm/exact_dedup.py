"""Exact deduplication that shuffles only the rows whose text may occur twice.

The first pass hashes every text into a bit table and keeps the bits that were
hit more than once: a Bloom filter of possibly repeated texts.  The second pass
tests every row against it.  A row that fails the test is certainly unique and
passes straight through; the others are grouped by their SHA-256.

The filter takes ``BITS_PER_ROW`` bits for each row and never more than
``MAX_FILTER_BITS`` (4 million words of 64 bits, about 130 MB when broadcast).
In a corpus too large for that size more unique rows go through the grouping
step, and the result stays the same.

A null text counts as empty.  Of equal texts the row with the largest doc_id
stays; a null doc_id is smaller than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigie.sources.tables import stored

BITS_PER_ROW = 16
MAX_FILTER_BITS = 1 << 28
#: Positions that each text takes in the filter.
HASHES = 2


def _positions(text: Column, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(text, F.lit(seed)), F.lit(bits)) for seed in range(HASHES)]


def _filter_bits(rows: int, max_bits: int) -> int:
    bits = 1 << 10
    while bits < min(rows * BITS_PER_ROW, max_bits):
        bits *= 2
    return min(bits, max_bits)


def repeated_bits(texts: DataFrame, text: Column, bits: int) -> DataFrame:
    """The filter's non-zero words: ``word`` (position in the table) and ``hits`` (64 bits hit more than once)."""
    hit = texts.select(F.explode(F.array(*_positions(text, bits))).alias("position"))
    twice = hit.groupBy("position").count().where("count > 1")
    return twice.groupBy(F.shiftright("position", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(position % 64 AS int))")).alias("hits")
    )


def _with_suspicion(rows: DataFrame, text: Column, max_bits: int) -> DataFrame:
    """Add ``suspect``: false only for rows whose text occurs once."""
    bits = _filter_bits(rows.count(), max_bits)
    table = stored(repeated_bits(rows, text, bits), "exact_dedup/filter")
    positions = _positions(text, bits)
    out = rows.withColumns({f"position_{i}": p for i, p in enumerate(positions)})
    for i in range(HASHES):
        words = table.select(F.col("word").alias(f"word_{i}"), F.col("hits").alias(f"hits_{i}"))
        # At most bits / 64 rows: the filter's fixed size bounds the broadcast.
        out = out.join(F.broadcast(words), F.shiftright(f"position_{i}", 6) == F.col(f"word_{i}"), "left")
    hit = [F.expr(f"coalesce(getbit(hits_{i}, cast(position_{i} % 64 AS int)), 0) = 1") for i in range(HASHES)]
    suspect = hit[0]
    for other in hit[1:]:
        suspect = suspect & other
    return out.select(*rows.columns, suspect.alias("suspect"))


def copy_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_filter_bits: int = MAX_FILTER_BITS
) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the doc_id of the row that stays of the document's copies.
    Rows that repeat both doc_id and text count as copies; one of them is kept.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    tested = _with_suspicion(rows, F.col("text"), max_filter_bits)
    digest = F.sha2("text", 256).alias("text_sha256")
    once = tested.where("NOT suspect").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), digest,
    )
    # Stored, so that the row number which tells equal rows apart is drawn once.
    suspects = stored(
        tested.where("suspect").select("doc_id", digest, F.monotonically_increasing_id().alias("row")),
        "exact_dedup/suspects",
    )
    groups = suspects.groupBy("text_sha256").agg(
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size")
    )
    groups = stored(groups, "exact_dedup/groups")
    repeated = suspects.join(groups, "text_sha256").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256",
    )
    return once.unionByName(repeated)


def drop_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_filter_bits: int = MAX_FILTER_BITS
) -> DataFrame:
    """The documents, all columns as they were, with one row left of each group of equal texts."""
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    text = F.coalesce(F.col("row")[text_col], F.lit(""))
    tested = _with_suspicion(rows, text, max_filter_bits)
    # Copies are combined within each task before the shuffle, so a large group costs one row per task.
    kept = tested.where("suspect").groupBy(F.sha2(text, 256)).agg(
        F.max_by("row", F.struct(F.col("row")[id_col], F.xxhash64("row"))).alias("row")
    )
    return tested.where("NOT suspect").select("row.*").unionByName(kept.select("row.*"))
