"""Portfolio item jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigie.operators import items as IT
from vigie.sources.tables import read_table


def filter_items_by_tags(spark: SparkSession, folder: str, selected=IT.DEFAULT_TAGS) -> DataFrame:
    return IT.filter_by_tags(read_table(spark, folder, "portfolio_items"), selected)
