"""Small building blocks shared by the jobs: checked broadcasts, ranked top-k and shares of a total."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_POINTS = 5_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, weight: Column | None = None,
                       max_weight: int = MAX_BROADCAST_POINTS) -> DataFrame:
    """Mark a dimension for broadcast only when its size is proven below the bounds.

    ``weight`` measures rows whose size varies (polygon points per boundary cell);
    beyond either bound the join stays a shuffled equi-join.
    """
    measures = [F.count(F.lit(1)).alias("n")]
    if weight is not None:
        measures.append(F.coalesce(F.sum(weight), F.lit(0)).alias("w"))
    stats = df.agg(*measures).collect()[0]
    small = stats["n"] <= max_rows and (weight is None or stats["w"] <= max_weight)
    return F.broadcast(df) if small else df


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows in ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a TakeOrderedAndProject (a per-partition
    heap, then a merge of k rows per partition), so no full sort happens.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first k rows of each group; Spark inserts a partial limit before the shuffle."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= k)


def with_share(df: DataFrame, count_col: str, out: str = "percent") -> DataFrame:
    """Add ``100 * count / total`` where the total is a scalar subquery over the same rows."""
    total = df.select(F.sum(count_col)).scalar()
    return df.withColumn(out, (F.lit(100.0) * F.col(count_col) / total).cast("double"))
