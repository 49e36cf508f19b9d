"""A folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vigie.session import fresh_dir


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


# Paths and schemas of the tables stored in each open ``temporary_tables`` block, the innermost last.
_BLOCKS: ContextVar[tuple[list[tuple[str, StructType]], ...]] = ContextVar("temporary_tables", default=())


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Free the disk space of the tables that ``stored`` writes within this block once it ends.

    Only a table stored as ``lasting`` may be read afterwards.
    """
    made: list[tuple[str, StructType]] = []
    outer = _BLOCKS.set((*_BLOCKS.get(), made))
    try:
        yield
    finally:
        _BLOCKS.reset(outer)
    for path, schema in made:
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)


def stored(rows: DataFrame, name: str, lasting: bool = False) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor repeats none of the work before this point.  A ``lasting`` table outlives
    the innermost ``temporary_tables`` block and belongs to the one around it, if any.
    """
    path = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    blocks = _BLOCKS.get()[:-1] if lasting else _BLOCKS.get()
    if blocks:
        blocks[-1].append((path, rows.schema))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
