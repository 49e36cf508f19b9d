"""Windowed sentiment indicators, trending entities and alerts over typed posts.

Each function takes a batch or streaming DataFrame with ``event_time``,
``sentiment``, ``user`` and ``text`` and returns the aggregate; windows are
tumbling or sliding, aligned to the epoch, ``[start, end)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigie.functions.common import explode_rows
from vigie.functions.sentiment import sentiment_score
from vigie.functions.text import extract_entities
from vigie.operators.common import top_k


def _timed(posts: DataFrame) -> DataFrame:
    return posts.filter(F.col("event_time").isNotNull())


def volume_by_window(posts: DataFrame, size: str = "30 seconds") -> DataFrame:
    return (
        _timed(posts)
        .groupBy(F.window("event_time", size).alias("w"))
        .agg(F.count(F.lit(1)).alias("posts"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "posts")
    )


def sentiment_by_window(posts: DataFrame, size: str = "30 seconds") -> DataFrame:
    """Total, positives (4), negatives (0) and mean -1/0/+1 score; neutral posts count in both."""
    return (
        _timed(posts)
        .groupBy(F.window("event_time", size).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(F.col("sentiment") == 4).alias("positives"),
            F.count_if(F.col("sentiment") == 0).alias("negatives"),
            F.avg(sentiment_score(F.col("sentiment"))).alias("mean_score"),
        )
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "total",
            "positives",
            "negatives",
            "mean_score",
        )
    )


def entities_by_window(posts: DataFrame, marker: str, name: str, size: str = "1 minute") -> DataFrame:
    """Occurrences per window and entity under the ASCII rule of the stream jobs."""
    return (
        explode_rows(_timed(posts), ["event_time"], extract_entities(F.col("text"), marker, "ascii"), name)
        .groupBy(F.window("event_time", size).alias("w"), name)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), name, "occurrences")
    )


def hashtags_by_window(posts: DataFrame, size: str = "1 minute") -> DataFrame:
    return entities_by_window(posts, "#", "hashtag", size)


def mentions_by_window(posts: DataFrame, size: str = "1 minute") -> DataFrame:
    return entities_by_window(posts, "@", "mention", size)


def trending(window_counts: DataFrame, name: str, k: int = 20) -> DataFrame:
    """The k largest (window, entity) counts across all windows, not per window."""
    ranked = top_k(window_counts, [F.desc("occurrences"), F.asc("window_start"), F.asc(name)], k)
    return ranked.select("rank", "window_start", name, "occurrences")


def running_user_stats(posts: DataFrame) -> DataFrame:
    """All-time posts and mean score per user; state grows with the number of users."""
    return (
        posts.filter(F.col("user").isNotNull())
        .groupBy("user")
        .agg(F.count(F.lit(1)).alias("posts"), F.avg(sentiment_score(F.col("sentiment"))).alias("mean_score"))
    )


def _sliding(posts: DataFrame, size: str, slide: str) -> DataFrame:
    return posts.groupBy(F.window("event_time", size, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("total"), F.avg(sentiment_score(F.col("sentiment"))).alias("mean_score")
    )


def sliding_sentiment(posts: DataFrame, size: str = "1 minute", slide: str = "15 seconds") -> DataFrame:
    """Posts and mean score of every sliding window."""
    return _sliding(_timed(posts), size, slide).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total", "mean_score"
    )


def below_threshold(windows: DataFrame, below: float = -0.3) -> DataFrame:
    return windows.filter(F.col("mean_score") < below)


def sentiment_alerts(
    posts: DataFrame, size: str = "1 minute", slide: str = "15 seconds", below: float = -0.3
) -> DataFrame:
    """Sliding windows whose mean score is strictly below the threshold."""
    return below_threshold(sliding_sentiment(posts, size, slide), below)


def final_alerts(
    posts: DataFrame,
    lateness: str = "1 minute",
    size: str = "1 minute",
    slide: str = "15 seconds",
    below: float = -0.3,
) -> DataFrame:
    """Alerts emitted once, when the watermark passes the window end; later rows for it are dropped."""
    watermarked = _timed(posts).withWatermark("event_time", lateness)
    return (
        _sliding(watermarked, size, slide)
        .filter(F.col("mean_score") < below)
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total", "mean_score")
    )
