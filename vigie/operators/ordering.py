"""Row numbers and running totals over a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigie.sources.tables import stored


def running_totals(rows: DataFrame, order: list[str], totals: dict[str, Column], work_name: str) -> DataFrame:
    """Add one inclusive running total per entry of ``totals``, in the order of the columns ``order``.

    The rows are range-partitioned by ``order`` and stored with the number of
    their range.  Each range is totalled, the totals (one row per range) are
    prefix-summed, and a window inside each range starts from its offset.  Let
    ``order`` end in columns that tell rows with one leading value apart, so that
    a frequent value can spread over several ranges.
    """
    names = list(totals)
    values = {f"_value_{i}": totals[name] for i, name in enumerate(names)}
    ranged = rows.withColumns(values).repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    ranged = stored(ranged, work_name)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("_range").agg(*[F.sum(v).alias(v) for v in values])
    offsets = sums.select(
        "_range", *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"{v}_before") for v in values]
    )
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    # One row per range: the number of partitions bounds what is broadcast.
    return ranged.join(F.broadcast(offsets), "_range").select(
        *rows.columns,
        *[(F.col(f"{v}_before") + F.sum(v).over(inside)).alias(name) for v, name in zip(values, names, strict=True)],
    )
