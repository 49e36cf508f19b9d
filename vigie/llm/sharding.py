"""Shards ordered along a Hilbert curve over several metadata columns.

Each column is cut into equal-depth cells.  The curve visits the grid of cells so
that neighbours on it are close in every column.  Cutting the sorted rows into runs
of equal length gives shards that each span a small box of the grid, and a reader
that filters on any of the columns can skip most of them by their minima and maxima.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigie.operators.ordering import running_totals

#: Cells per column are 2 to this power.
CELL_BITS = 4


def hilbert_index(cell: tuple[int, ...], bits: int) -> int:
    """Position on the Hilbert curve of a cell, given by its coordinates of ``bits`` bits each.

    The coordinates are turned into the curve's transposed index (Skilling's
    method), whose bits are then interleaved.
    """
    x = list(cell)
    q = 1 << (bits - 1)
    while q > 1:
        for i in range(len(x)):
            if x[i] & q:
                x[0] ^= q - 1
            else:
                swap = (x[0] ^ x[i]) & (q - 1)
                x[0] ^= swap
                x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    mask, q = 0, 1 << (bits - 1)
    while q > 1:
        if x[-1] & q:
            mask ^= q - 1
        q >>= 1
    index = 0
    for b in range(bits - 1, -1, -1):
        for value in x:
            index = index << 1 | ((value ^ mask) >> b & 1)
    return index


def _text_cuts(rows: DataFrame, column: str, shares: list[float]) -> list[str | None]:
    """The first values that, with all before them, hold these shares of the rows.

    Each distinct value is counted once, so a frequent one costs no more than others.
    """
    counts = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    upto = running_totals(counts, ["value"], {"upto": F.col("rows")}, "sharding/values")
    total = upto.agg(F.max("upto")).first()[0] or 0
    return list(upto.agg(*[F.min(F.when(F.col("upto") >= share * total, F.col("value"))) for share in shares]).first())


def curve_position(rows: DataFrame, columns: list[str], bits: int = CELL_BITS) -> Column:
    """Where on the curve a row's cell lies.  Cells hold about equally many rows; nulls are in the first."""
    kinds = dict(rows.dtypes)
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    numbers = {c: F.col(c).cast("double") for c in columns if kinds[c] != "string"}
    quantiles = rows.agg(F.lit(0), *[F.percentile_approx(n, shares).alias(c) for c, n in numbers.items()]).first()
    cell = F.lit(0)
    for column in columns:
        value = numbers.get(column, F.col(column))
        cuts = quantiles[column] if column in numbers else _text_cuts(rows, column, shares)
        coordinate = sum((F.coalesce(value > F.lit(cut), F.lit(False)).cast("int") for cut in cuts or []), F.lit(0))
        cell = cell * (1 << bits) + coordinate
    grid = itertools.product(range(1 << bits), repeat=len(columns))
    curve = ",".join(str(hilbert_index(c, bits)) for c in grid)
    return F.get(F.expr(f"array({curve})"), cell)


def assign_shards(rows: DataFrame, columns: list[str], tie_breaker: str = "doc_id", shards: int = 16) -> DataFrame:
    """Add ``shard`` and ``slot`` (the row's place in its shard, from 0).

    Rows are in the order of the curve over ``columns`` and, within a cell, of
    ``tie_breaker``.  The shards' row counts differ by one at most.  Repeated rows get
    slots of their own.  Columns that are already named ``shard`` or ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot")
    total = rows.count()
    packed = rows.select(
        curve_position(rows, columns).alias("curve"), F.col(tie_breaker).alias("tie"),
        F.xxhash64(*rows.columns).alias("hash"), F.struct(*rows.columns).alias("row"),
    )
    numbered = running_totals(packed, ["curve", "tie", "hash"], {"number": F.lit(1)}, "sharding")
    at = F.col("number") - 1
    shard = F.expr(f"(number - 1) * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return numbered.withColumn("shard", shard).select(
        "row.*", F.col("shard").cast("int").alias("shard"), (at - first).alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder per shard, its rows in order."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
