"""Post jobs: encodings, cleaning, entity extraction, class shares, running counts and samples."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigie.functions import sentiment as S
from vigie.functions.common import explode_rows
from vigie.functions.text import clean_post_text, extract_entities
from vigie.operators.common import top_k_per_group, with_share
from vigie.operators.ordering import running_totals

PRED = "predicted_sentiment"


def english_stop_words() -> list[str]:
    """Spark's default English stop-word list (181 words; has 'not' and 'no', not 'dont')."""
    return StopWordsRemover.loadDefaultStopWords("english")


def encode_sentiment(posts: DataFrame, col: str = "sentiment") -> DataFrame:
    """Add ``sentiment_score`` (-1/0/+1), ``label`` (0.0/1.0) and the display label of the label."""
    return (
        posts.withColumn("sentiment_score", S.sentiment_score(F.col(col)))
        .withColumn("label", S.sentiment_label01(F.col(col)))
        .withColumn("sentiment_label", S.display_label(F.col("label")))
    )


def clean_corpus(posts: DataFrame, text: str = "text", out: str = "clean_text") -> DataFrame:
    return posts.withColumn(out, clean_post_text(F.col(text)))


def entity_occurrences(
    posts: DataFrame, marker: str, rule: str, keep: list[str], out: str, text: str = "text"
) -> DataFrame:
    """One row per hashtag or mention occurrence, with its 1-based position in the text."""
    rows = explode_rows(posts, keep, extract_entities(F.col(text), marker, rule), out, position="position")
    return rows.select(*keep, "position", out)


def class_distribution(df: DataFrame, column: str) -> DataFrame:
    """Count and percentage per distinct value, null being its own class."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    return with_share(counts, "count").select(column, "count", "percent")


def cumulative_sentiment(scored: DataFrame) -> DataFrame:
    """Running positives, negatives, total and positive ratio, post by post in time order.

    Rows without an event time have no place in that order and are left out.
    """
    rows = scored.filter(F.col("event_time").isNotNull()).select("event_time", "tweet_id", PRED, "user", "text")
    running = running_totals(
        rows,
        ["event_time", "tweet_id", PRED, "user", "text"],
        {
            "cum_total": F.lit(1),
            "cum_positives": S.is_positive(F.col(PRED)).cast("long"),
            "cum_negatives": S.is_negative(F.col(PRED)).cast("long"),
        },
        "cumulative_sentiment",
    )
    return running.select(
        F.col("cum_total").alias("seq"), "tweet_id", "event_time", "cum_positives", "cum_negatives", "cum_total",
        (F.col("cum_positives") / F.col("cum_total")).alias("positive_ratio"),
    )


def sample_by_class(posts: DataFrame, n: int = 5, seed: int = 42, preview: int = 100) -> DataFrame:
    """Up to n example posts per raw class, chosen by a seeded hash; text cut to ``preview`` characters."""
    cols = [F.col(c) for c in posts.columns]
    order = [F.xxhash64(F.lit(seed), *cols), *cols]
    picked = top_k_per_group(posts, ["sentiment"], order, n, rank_col="_r")
    return picked.select("sentiment", "tweet_id", "user", F.substring("text", 1, preview).alias("text_preview"))
