"""Sheet and wide-table jobs: conform, spread, write and reload the 42-column table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigie.operators import sheets as SH
from vigie.session import fresh_dir
from vigie.sources.match_tables import read_match_table, write_match_table
from vigie.sources.tables import read_table


def conform_match_sheet(spark: SparkSession, folder: str) -> DataFrame:
    return SH.conform_sheet(read_table(spark, folder, "match_sheet"))


def spread_officials(spark: SparkSession, folder: str) -> DataFrame:
    return SH.spread_officials(SH.conform_sheet(read_table(spark, folder, "match_sheet")))


def sheet_to_match_table(spark: SparkSession, folder: str) -> DataFrame:
    """The sheet job: write the subject's wide table as ';' text, and return it as read back."""
    out = fresh_dir(spark, "sheet_to_match_table")
    write_match_table(spread_officials(spark, folder), out)
    return read_match_table(spark, out)


def match_table_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_dir(spark, "match_table_csv")
    write_match_table(read_table(spark, folder, "match_table"), out)
    return read_match_table(spark, out)
