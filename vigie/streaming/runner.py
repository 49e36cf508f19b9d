"""Running streaming queries that append rows to files.

Checkpoints and outputs live under the session's shared folder
(``spark.checkpoint.dir``), one fresh folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vigie.session import fresh_dir


def run_append(
    stream: DataFrame,
    out: str,
    checkpoint: str,
    fmt: str = "parquet",
    once: bool = True,
    every: str = "10 seconds",
) -> StreamingQuery:
    """Append rows to a file sink; the sink's commit log makes the output exactly-once."""
    writer = (
        stream.writeStream.outputMode("append")
        .format(fmt)
        .option("path", out)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=every)
    return writer.start()


def append_result(spark: SparkSession, stream: DataFrame, purpose: str) -> DataFrame:
    """Run an append stream over all available input and read the committed files back."""
    out = fresh_dir(spark, f"{purpose}/out")
    query = run_append(stream, out, fresh_dir(spark, f"{purpose}/checkpoint"))
    query.awaitTermination()
    return spark.read.schema(stream.schema).parquet(out)
