"""An archive of the topic that holds each message once, however often a producer sent it.

Messages are told apart by a digest of their value.  Each micro-batch leaves out what earlier
ones archived: it looks only into the hash buckets that its own messages fall into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigie.streaming.messages import is_message, parse_messages, unreadable_records

#: An archive keeps the number of buckets that it began with.
BUCKETS = 64
POST_FIELDS = "sentiment int, tweet_id string, date string, user string, text string, produced_at string, event_time timestamp"


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The archived posts, with the digest of each one's message."""
    return spark.read.schema(f"{POST_FIELDS}, digest binary, epoch long, bucket int").parquet(f"{archive}/posts")


def read_quarantine(spark: SparkSession, archive: str) -> DataFrame:
    """The records that held no message, as they came."""
    return spark.read.schema("partition int, offset long, value binary, epoch long").parquet(f"{archive}/quarantine")


def _archive_epoch(records: DataFrame, archive: str, epoch: int) -> None:
    """Add one micro-batch.  Its folders are named by the epoch, so running it again replaces its own rows only."""
    unreadable_records(records).write.mode("overwrite").parquet(f"{archive}/quarantine/epoch={epoch}")
    digest = F.unhex(F.sha2("value", 256))
    messages = records.where(is_message(F.col("value"))).withColumn("digest", digest).dropDuplicates(["digest"])
    messages = messages.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(BUCKETS)).cast("int"))
    touched = [row.bucket for row in messages.select("bucket").distinct().collect()]  # at most BUCKETS
    archived = read_archive(records.sparkSession, archive).where((F.col("epoch") < epoch) & F.col("bucket").isin(touched))
    new = messages.join(archived.select("bucket", "digest"), ["bucket", "digest"], "left_anti")
    posts = parse_messages(new, keep=("digest", "bucket")).drop("partition", "offset", "broker_time")
    posts.write.mode("overwrite").partitionBy("bucket").parquet(f"{archive}/posts/epoch={epoch}")


def archive_records(records: DataFrame, archive: str, every: str | None = None) -> StreamingQuery:
    """Start archiving a stream of topic records under ``archive``.

    The checkpoint lies there too: a later run with the same folder goes on after the last
    record of this one.  Without ``every`` the query takes what there is and ends.
    """
    for table in ("posts", "quarantine"):  # readers and the first micro-batch find a table, if an empty one
        records.sparkSession.createDataFrame([], "digest binary").write.mode("append").parquet(f"{archive}/{table}")
    writer = records.writeStream.option("checkpointLocation", f"{archive}/checkpoint").foreachBatch(
        lambda batch, epoch: _archive_epoch(batch, archive, epoch)
    )
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()
