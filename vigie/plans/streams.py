"""Stream jobs over the topic records: typed posts, windowed indicators, alerts, trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vigie.session import fresh_dir
from vigie.sources.posts import FILES_PER_BATCH, read_line_stream, read_topic_files, topic_table, topic_table_path
from vigie.streaming import indicators as I
from vigie.streaming.archive import archive_records, read_archive
from vigie.streaming.live_tables import PUBLISHED_DATABASE, Indicator, final_rows, publish
from vigie.streaming.messages import parse_messages, posts_from_lines
from vigie.streaming.runner import append_result, run_append


def stream_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The topic table of a folder read as a stream from the beginning, typed."""
    return posts_from_files(spark, topic_table_path(folder))


def posts_from_files(spark: SparkSession, path: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Topic records landed under ``path``, read as a stream and typed.

    A large file can come as one piece.  Its records are dealt over the cluster before they
    are typed, which costs far more than moving them.
    """
    records = read_topic_files(spark, path, max_files_per_trigger)
    return parse_messages(records.repartition("partition", "offset"))


def parse_post_stream(spark: SparkSession, folder: str) -> DataFrame:
    return parse_messages(topic_table(spark, folder))


INDICATORS = {
    "volume_by_window": Indicator(("window_start",), I.volume_by_window),
    "sentiment_by_window": Indicator(("window_start",), I.sentiment_by_window),
    "hashtags_by_window": Indicator(("window_start", "hashtag"), I.hashtags_by_window),
    "mentions_by_window": Indicator(("window_start", "mention"), I.mentions_by_window),
    "running_user_stats": Indicator(("user",), I.running_user_stats),
    "sliding_sentiment_alerts": Indicator(("window_start",), I.sliding_sentiment, I.below_threshold),
}


def _indicator(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return final_rows(stream_posts(spark, folder), INDICATORS[name], name)


def volume_by_window(spark: SparkSession, folder: str) -> DataFrame:
    return _indicator(spark, folder, "volume_by_window")


def sentiment_by_window(spark: SparkSession, folder: str) -> DataFrame:
    return _indicator(spark, folder, "sentiment_by_window")


def hashtags_by_window(spark: SparkSession, folder: str) -> DataFrame:
    return _indicator(spark, folder, "hashtags_by_window")


def mentions_by_window(spark: SparkSession, folder: str) -> DataFrame:
    return _indicator(spark, folder, "mentions_by_window")


def trending_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    return I.trending(hashtags_by_window(spark, folder), "hashtag", 20)


def trending_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return I.trending(mentions_by_window(spark, folder), "mention", 20)


def running_user_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _indicator(spark, folder, "running_user_stats")


def sliding_sentiment_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return _indicator(spark, folder, "sliding_sentiment_alerts")


def watermarked_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    return append_result(spark, I.final_alerts(stream_posts(spark, folder)), "watermarked_alert_stream")


def archive_topic(spark: SparkSession, folder: str, archive: str | None = None) -> DataFrame:
    """Bring an archive (by default a new one) up to date with the topic, and return its posts."""
    archive = archive or fresh_dir(spark, "archive")
    archive_records(read_topic_files(spark, topic_table_path(folder)), archive).awaitTermination()
    return read_archive(spark, archive).drop("digest", "epoch", "bucket")


def live_indicators(spark: SparkSession, posts: DataFrame, work_dir: str, lateness: str | None = None) -> dict[str, StreamingQuery]:
    """Start the six indicator queries on one post stream, each published as ``global_temp.<name>``.

    Typing messages costs far more than counting them.  A query of its own, ``posts``, does it
    once and appends the typed posts to a folder that the six others follow.  It comes first:
    whoever waits for all queries in order has waited for every post.

    Posts, tables and checkpoints are kept under ``work_dir``; a later run with the same folder
    goes on from there.  With ``lateness``, such as ``"1 hour"``, a window is closed once
    posts that much later have come: its state is freed, and posts still missing are left
    out.  Without it every post counts, and state grows with the windows and their tags.
    """
    posts, folder = posts.select("event_time", "sentiment", "user", "text"), f"{work_dir}/posts/table"
    queries = {"posts": run_append(posts, folder, f"{work_dir}/posts/checkpoint", once=False, every="2 seconds")}
    typed = spark.readStream.schema(posts.schema).parquet(folder)
    timed = typed.withWatermark("event_time", lateness) if lateness else typed
    return queries | {
        # Users have no window to close, and posts without a time count for them.
        name: publish(typed if name == "running_user_stats" else timed, indicator, name,
                      f"{work_dir}/{name}/table", f"{work_dir}/{name}/typed_checkpoint")
        for name, indicator in INDICATORS.items()
    }


def follow_topic(spark: SparkSession, records: DataFrame, work_dir: str, lateness: str | None = None) -> dict[str, StreamingQuery]:
    """Start all jobs that watch a live topic on its raw records: the indicators and the archive.

    With the same ``work_dir`` a later run goes on where this one was stopped.
    """
    queries = live_indicators(spark, parse_messages(records), f"{work_dir}/indicators", lateness)
    return queries | {"archive": archive_records(records, f"{work_dir}/archive", every="1 minute")}


def live_sentiment_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """The live indicator job: six published tables, read with SQL while running, then stopped."""
    queries = live_indicators(spark, stream_posts(spark, folder), fresh_dir(spark, "live"))
    try:
        # Twice for the posts: by then no other query still sees their folder as it was before the last of them.
        for q in (queries["posts"], *queries.values()):
            q.processAllAvailable()
        result = spark.sql(
            "SELECT window_start, window_end, total, positives, negatives, mean_score "
            f"FROM {PUBLISHED_DATABASE}.sentiment_by_window"
        )
        out = fresh_dir(spark, "live/result")
        result.write.parquet(out)
    finally:
        for q in queries.values():
            q.stop()
    return spark.read.parquet(out)


def csv_line_posts(spark: SparkSession, lines_folder: str) -> DataFrame:
    """Quoted CSV lines arriving in a watched folder, typed with the corpus schema."""
    return append_result(spark, posts_from_lines(read_line_stream(spark, lines_folder)), "csv_line_posts")
