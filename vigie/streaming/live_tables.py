"""Running aggregates kept as tables: each micro-batch writes only the rows that it changed.

A stream in update mode hands over the changed rows, one per key.  They are written to a
folder of their own, and a reader takes the latest row of each key.  Every ``merge_every``
epochs the table is merged into one folder, so the number of folders to read stays small.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vigie.session import fresh_dir

PUBLISHED_DATABASE = "global_temp"


def _as_it_is(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class Indicator:
    """An aggregate over posts with one row per key.

    ``shown`` is applied when the table is read.  A condition on the aggregate belongs
    there: a row that no longer meets it has to replace the one that did.
    """

    keys: tuple[str, ...]
    build: Callable[[DataFrame], DataFrame]
    shown: Callable[[DataFrame], DataFrame] = _as_it_is


class LiveTable:
    """The latest row of each key of a running aggregate, under ``path``.

    Folders are named by the epoch alone, so an epoch that runs again after a failure
    replaces its own rows.  Two sets of folders take turns: a read that is under way
    keeps its files until the set's next turn.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: tuple[str, ...], merge_every: int = 32):
        self.spark, self.path, self.keys, self.merge_every = spark, path, keys, merge_every
        self.columns = schema.names
        self.schema = StructType([*schema.fields]).add("_epoch", "long")
        # A table that exists already goes on from its last epoch.
        spark.createDataFrame([], self.schema).write.mode("append").parquet(self._folder(0))
        self.epoch = self._read(f"{path}/turn-*/step-*").agg(F.max("_epoch")).first()[0] or 0

    def _folder(self, epoch: int) -> str:
        turn, step = divmod(epoch, self.merge_every)
        return f"{self.path}/turn-{turn % 2}/step-{step}"

    def _read(self, *folders: str) -> DataFrame:
        # An epoch without changes may have left no folder.
        return self.spark.read.schema(self.schema).option("ignoreMissingFiles", "true").parquet(*folders)

    def _latest(self, rows: DataFrame) -> DataFrame:
        values = F.max_by(F.struct(*self.columns), "_epoch").alias("row")
        return rows.groupBy(*self.keys).agg(values).select("row.*")

    def _up_to(self, epoch: int) -> DataFrame:
        first = epoch - epoch % self.merge_every
        return self._read(*[self._folder(e) for e in range(first, epoch + 1)])

    def rows(self) -> DataFrame:
        """The table after its last epoch."""
        return self._latest(self._up_to(self.epoch))

    def write(self, changed: DataFrame, epoch: int) -> None:
        """Take over one epoch's changed rows."""
        rows = changed.withColumn("_epoch", F.lit(epoch).cast("long"))
        if epoch and epoch % self.merge_every == 0:
            merged = self._latest(self._up_to(epoch - 1).unionByName(rows))
            rows = merged.withColumn("_epoch", F.lit(epoch).cast("long"))
        rows.write.mode("overwrite").parquet(self._folder(epoch))
        self.epoch = epoch


def publish(
    posts: DataFrame, indicator: Indicator, name: str, path: str, checkpoint: str, every: str = "2 seconds"
) -> StreamingQuery:
    """Keep an indicator queryable with SQL as ``global_temp.<name>`` while the stream runs.

    The view changes once an epoch is written, so readers see whole epochs.  With the
    same path and checkpoint a later run goes on where this one stopped.
    """
    stream = indicator.build(posts)
    table = LiveTable(posts.sparkSession, path, stream.schema, indicator.keys)

    def show() -> None:
        indicator.shown(table.rows()).createOrReplaceGlobalTempView(name)

    def write(changed: DataFrame, epoch: int) -> None:
        table.write(changed, epoch)
        show()

    show()
    writer = stream.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(processingTime=every).start()


def final_rows(posts: DataFrame, indicator: Indicator, purpose: str) -> DataFrame:
    """Run an indicator over all that the stream has now, and return its rows."""
    spark, stream = posts.sparkSession, indicator.build(posts)
    table = LiveTable(spark, fresh_dir(spark, f"{purpose}/table"), stream.schema, indicator.keys)
    writer = stream.writeStream.outputMode("update").foreachBatch(table.write)
    writer = writer.option("checkpointLocation", fresh_dir(spark, f"{purpose}/checkpoint"))
    writer.trigger(availableNow=True).start().awaitTermination()
    return indicator.shown(table.rows())
