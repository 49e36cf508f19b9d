"""Post inputs and outputs: the labelled CSV corpus, line streams, topic records, the scored folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vigie.sources.tables import table_path

# Headerless corpus columns, in file order.
CORPUS_SCHEMA = T.StructType(
    [
        T.StructField("sentiment", T.IntegerType()),
        T.StructField("tweet_id", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)
CORPUS_DDL = "sentiment INT, tweet_id STRING, date STRING, query STRING, user STRING, text STRING"

# What the scoring service appends, and how the report reads it back.
SCORED_SCHEMA = T.StructType(
    [
        T.StructField("tweet_id", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("predicted_sentiment", T.DoubleType()),
    ]
)

# The record layout a topic reader returns.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Files that one micro-batch takes at most, so that a backlog is worked off in steps.
FILES_PER_BATCH = 1000

# Message fields inside a record's value.
MESSAGE_DDL = "sentiment STRING, tweet_id STRING, date STRING, user STRING, text STRING, produced_at STRING"


def read_posts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless quoted CSV of the six corpus columns; doubled quotes are escapes."""
    return spark.read.schema(CORPUS_SCHEMA).option("escape", '"').option("multiLine", "false").csv(path)


def corpus_table(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus as a typed table, read with its fixed schema."""
    return spark.read.schema(CORPUS_SCHEMA).parquet(table_path(folder, "post_corpus"))


def read_scored(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """A scored-posts folder read back with its explicit schema (JSON lines by default)."""
    return spark.read.schema(SCORED_SCHEMA).format(fmt).load(path)


def scored_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_scored(spark, table_path(folder, "scored_posts"), fmt="parquet")


def read_line_stream(spark: SparkSession, path: str, fmt: str = "text", **options: str) -> DataFrame:
    """Unbounded text lines in a ``value`` column; a watched folder by default.

    ``fmt="socket"`` with ``host``/``port`` options reads a TCP feed the same way.
    """
    reader = spark.readStream.format(fmt)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path) if fmt != "socket" else reader.load()


def topic_options(
    servers: str,
    topic: str,
    offsets: str = "earliest",
    max_per_trigger: int | None = None,
    min_partitions: int | None = None,
    **more: str,
) -> dict[str, str]:
    """How to subscribe to one topic of a Kafka broker.

    ``offsets`` counts only when a stream starts for the first time; later runs go on from
    their checkpoint.  If the broker has deleted records that a stream still needs, the stream
    fails instead of passing over them.  ``more`` takes further options of the connector as they
    are called there, such as ``{"kafka.security.protocol": "SSL"}``.
    """
    options = {
        "kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": offsets, "failOnDataLoss": "true",
        "maxOffsetsPerTrigger": max_per_trigger, "minPartitions": min_partitions, **more,
    }
    return {name: str(value) for name, value in options.items() if value is not None}


def read_topic(spark: SparkSession, options: dict[str, str], fmt: str = "kafka") -> DataFrame:
    """The raw records of a live topic, in the layout that all stream jobs take.

    Needs Spark's Kafka connector on the classpath; ``fmt`` names another source of such records.
    """
    records = spark.readStream.format(fmt).options(**options)
    if fmt != "kafka":
        records = records.schema(TOPIC_SCHEMA)
    return records.load().select(*TOPIC_SCHEMA.names)


def read_topic_files(
    spark: SparkSession, path: str, max_files_per_trigger: int = FILES_PER_BATCH, fmt: str = "parquet"
) -> DataFrame:
    """Topic records landed as files under ``path``, read as a stream with the topic layout."""
    reader = spark.readStream.schema(TOPIC_SCHEMA).format(fmt)
    return reader.option("maxFilesPerTrigger", str(max_files_per_trigger)).load(path)


def topic_table_path(folder: str) -> str:
    """The topic table for a stream reader, which takes folders and patterns but no single file.

    The braces make the name a pattern, so it finds the table stored as one file
    as well as a folder of part files.
    """
    return f"{folder.rstrip('/')}/{{post_stream.parquet}}"


def topic_table(spark: SparkSession, folder: str) -> DataFrame:
    """The topic records as a batch table."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(table_path(folder, "post_stream"))
