"""Batch jobs over the labelled corpus and the scored-posts folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigie.functions.sentiment import display_label
from vigie.operators import post_report as PR
from vigie.operators import posts as P
from vigie.operators.influence import influence, mention_links
from vigie.sources.posts import corpus_table, scored_table
from vigie.sources.tables import stored


# --- labelled corpus -------------------------------------------------------

def encode_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return P.encode_sentiment(corpus_table(spark, folder))


def clean_post_text(spark: SparkSession, folder: str) -> DataFrame:
    return P.clean_corpus(corpus_table(spark, folder)).select("tweet_id", "text", "clean_text")


def _both_rules(spark: SparkSession, folder: str, marker: str, name: str) -> DataFrame:
    corpus = corpus_table(spark, folder)
    parts = [
        P.entity_occurrences(corpus, marker, rule, ["tweet_id"], name).select(
            "tweet_id", F.lit(rule).alias("rule"), "position", name
        )
        for rule in ("ascii", "unicode")
    ]
    return parts[0].unionByName(parts[1])


def extract_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    return _both_rules(spark, folder, "#", "hashtag")


def extract_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return _both_rules(spark, folder, "@", "mention")


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return P.class_distribution(corpus_table(spark, folder), "sentiment")


def sample_posts_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return P.sample_by_class(corpus_table(spark, folder), n=5, seed=42)


# --- scored folder report ----------------------------------------------------

def _counts(spark: SparkSession, folder: str, *kinds: str) -> DataFrame:
    return PR.count_features(scored_table(spark, folder), kinds)


def load_scored_posts(spark: SparkSession, folder: str) -> DataFrame:
    scored = scored_table(spark, folder)
    return scored.withColumn("sentiment_label", display_label(F.col("predicted_sentiment")))


def prediction_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return P.class_distribution(scored_table(spark, folder), "predicted_sentiment")


def sentiment_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return PR.sentiment_timeline(_counts(spark, folder, PR.TIME))


def user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return PR.user_profiles(_counts(spark, folder, PR.USER))


def most_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return PR.most_active_users(user_profiles(spark, folder))


def most_positive_users(spark: SparkSession, folder: str) -> DataFrame:
    return PR.most_positive_users(user_profiles(spark, folder))


def top_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    return PR.top_entities(_counts(spark, folder, PR.HASHTAG), PR.HASHTAG, 20)


def top_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return PR.top_entities(_counts(spark, folder, PR.MENTION), PR.MENTION, 15)


def hashtags_by_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return PR.hashtags_by_sentiment(_counts(spark, folder, PR.HASHTAG))


def word_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return PR.word_frequencies(_counts(spark, folder, PR.WORD))


def activity_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return PR.activity_matrix(_counts(spark, folder, PR.TIME))


def alert_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return PR.alert_minutes(_counts(spark, folder, PR.TIME))


def post_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return PR.post_kpis(stored(_counts(spark, folder, PR.TIME, PR.USER, PR.HASHTAG, PR.MENTION), "post_counts"))


def cumulative_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return P.cumulative_sentiment(scored_table(spark, folder))


def mention_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Which accounts matter in the network of mentions: mentions by influential accounts count more."""
    return influence(mention_links(scored_table(spark, folder)))


def compact_scored_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The scoring job's output as few large Parquet files, each row once.

    A replayed batch writes its rows again, equal in every column; all other rows stay.
    """
    return stored(scored_table(spark, folder).distinct().hint("rebalance"), "scored_compacted")


def _as_number(rows: DataFrame, column: str) -> Column:
    if isinstance(rows.schema[column].dataType, T.TimestampType):
        return F.unix_micros(column) / 1e6
    return F.col(column).cast("double")


def _as_key(rows: DataFrame, column: str) -> Column:
    if isinstance(rows.schema[column].dataType, T.TimestampType):
        return F.date_format(F.to_utc_timestamp(column, F.current_timezone()), "yyyy-MM-dd HH:mm:ss")
    return F.col(column).cast("string")


def _section(name: str, rows: DataFrame, *key: str) -> DataFrame:
    """One row per key and column that is neither text nor in the key."""
    measures = [
        F.struct(F.lit(f.name).alias("measure"), _as_number(rows, f.name).alias("value"))
        for f in rows.schema if f.name not in key and not isinstance(f.dataType, T.StringType)
    ]
    keyed = rows.select(F.concat_ws(":", *[_as_key(rows, k) for k in key]).alias("key"), F.explode(F.array(*measures)).alias("m"))
    return keyed.select(F.lit(name).alias("section"), "key", "m.measure", "m.value")


def sentiment_report_sections(spark: SparkSession, folder: str) -> DataFrame:
    """The whole report as one long table of ``section, key, measure, value``.

    Each section is one of the report's jobs.  Times are seconds since 1970 in values and
    UTC text in keys.  The posts are read twice: for all counts, and for the running ones.
    """
    counts = stored(PR.count_features(scored_table(spark, folder)), "report/counts")
    profiles = stored(PR.user_profiles(counts), "report/user_profiles")
    sections = [
        _section("classes", PR.class_shares(counts), "sentiment_label"),
        _section("sentiment_timeline", PR.sentiment_timeline(counts), "bin_start"),
        _section("cumulative_sentiment", P.cumulative_sentiment(scored_table(spark, folder)), "seq"),
        _section("most_active_users", PR.most_active_users(profiles), "user"),
        _section("most_positive_users", PR.most_positive_users(profiles), "user"),
        _section("user_profiles", profiles.where("active"), "user"),
        _section("top_hashtags", PR.top_entities(counts, PR.HASHTAG, 20), "hashtag"),
        _section("hashtags_by_sentiment", PR.hashtags_by_sentiment(counts), "class", "hashtag"),
        _section("top_mentions", PR.top_entities(counts, PR.MENTION, 15), "mention"),
        _section("word_frequencies", PR.word_frequencies(counts), "group", "word"),
        _section("activity_matrix", PR.activity_matrix(counts), "minute"),
        _section("alert_minutes", PR.alert_minutes(counts), "minute"),
        _section("post_kpis", PR.post_kpis(counts)),
    ]
    return reduce(DataFrame.unionByName, sections)


def sentiment_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report job: write all sections to a folder and return them as read back."""
    return stored(sentiment_report_sections(spark, folder), "sentiment_report")
