"""The batch report over scored posts (``tweet_id, user, text, event_time, predicted_sentiment``).

``count_features`` reads the posts once and counts their words, hashtags, mentions, users and
times by prediction.  The report's tables are rolled up from these counts, so each text is taken
apart only once, and a frequent word or a busy user is summed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigie.functions import sentiment as S
from vigie.functions.common import explode_rows
from vigie.functions.text import clean_post_text, extract_entities
from vigie.operators.common import top_k, top_k_per_group, with_share
from vigie.operators.posts import PRED, english_stop_words

WORD, HASHTAG, MENTION, USER, TIME = KINDS = ("word", "hashtag", "mention", "user", "time")
#: Times are counted in steps of this length; the report's bins are multiples of it.
STEP_SECONDS = 30


def count_features(scored: DataFrame, kinds: tuple[str, ...] = KINDS) -> DataFrame:
    """``kind, key, start, prediction`` with the posts that have it: ``n``, those with an id, first and last time.

    ``key`` names the word, hashtag, mention or user.  Of times, ``start`` is the step that
    a post falls into; posts without a time count there too.
    """
    micros, step = F.unix_micros("event_time"), F.lit(STEP_SECONDS * 1_000_000)
    words = F.filter(F.split(clean_post_text(F.col("text")), " "), lambda w: (w != "") & ~w.isin(english_stop_words()))
    values = {
        WORD: words,
        HASHTAG: extract_entities(F.col("text"), "#", "unicode"),
        MENTION: extract_entities(F.col("text"), "@", "unicode"),
        USER: F.array_compact(F.array("user")),
        TIME: F.array(F.lit(None).cast("string")),
    }

    def named(kind: str) -> Column:
        found = F.coalesce(values[kind], F.array().cast("array<string>"))
        return F.transform(found, lambda value: F.struct(F.lit(kind).alias("kind"), value.alias("key")))

    features = F.concat(*map(named, kinds))
    rows = explode_rows(scored, ["tweet_id", "event_time", F.col(PRED).alias("prediction")], features, "f")
    start = F.when(F.col("f.kind") == TIME, F.timestamp_micros(micros - F.pmod(micros, step)))
    return rows.groupBy("f.kind", "f.key", start.alias("start"), "prediction").agg(
        F.count(F.lit(1)).alias("n"), F.count("tweet_id").alias("with_id"),
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"),
    )


def _posts(condition: str = "true", count: str = "n") -> Column:
    n = F.when(F.expr(condition), F.col(count))
    return F.coalesce(F.sum(n), F.lit(0)).cast("long")


POSITIVE, NEGATIVE, PREDICTED = "prediction = 1.0", "prediction = 0.0", "prediction IS NOT NULL"


def _mean_prediction() -> Column:
    """Null where no post has a prediction."""
    return F.sum(F.col("prediction") * F.col("n")) / F.sum(F.when(F.expr(PREDICTED), F.col("n")))


def class_shares(counts: DataFrame) -> DataFrame:
    """Posts and their share per predicted class, with unknown ones as a class."""
    classes = counts.where(F.col("kind") == TIME).groupBy(S.display_label(F.col("prediction")).alias("sentiment_label"))
    return with_share(classes.agg(_posts().alias("count")), "count").select("sentiment_label", "count", "percent")


def _by_time(counts: DataFrame, every: str, name: str) -> DataFrame:
    timed = counts.where((F.col("kind") == TIME) & F.col("start").isNotNull())
    return timed.groupBy(F.window("start", every).start.alias(name))


def sentiment_timeline(counts: DataFrame, every: str = "30 seconds") -> DataFrame:
    """Per epoch-aligned bin: non-null predictions, positives, negatives and their mean."""
    return _by_time(counts, every, "bin_start").agg(
        _posts(PREDICTED).alias("predictions"), _posts(POSITIVE).alias("positives"), _posts(NEGATIVE).alias("negatives"),
        _mean_prediction().alias("mean_prediction"),
    )


def activity_matrix(counts: DataFrame, every: str = "1 minute") -> DataFrame:
    """Per minute and class, zero-filled: negatives and positives."""
    return _by_time(counts.where(PREDICTED), every, "minute").agg(_posts(NEGATIVE).alias("negatives"), _posts(POSITIVE).alias("positives"))


def alert_minutes(counts: DataFrame, threshold: float = 0.35, every: str = "1 minute") -> DataFrame:
    """Per minute: posts with a prediction, positive ratio, alert when strictly below the threshold."""
    minutes = _by_time(counts, every, "minute").agg(_posts(PREDICTED).alias("posts"), _mean_prediction().alias("positive_ratio"))
    return minutes.withColumn("alert", F.coalesce(F.col("positive_ratio") < threshold, F.lit(False)))


def user_profiles(counts: DataFrame, active_min: int = 3) -> DataFrame:
    """Per user: posts (non-null ids), mean prediction, positives, negatives, active flag."""
    users = counts.where(F.col("kind") == USER).groupBy(F.col("key").alias("user")).agg(
        _posts(count="with_id").alias("posts"), _mean_prediction().alias("mean_prediction"),
        _posts(POSITIVE).alias("positives"), _posts(NEGATIVE).alias("negatives"),
    )
    return users.withColumn("active", F.col("posts") >= active_min)


def most_active_users(profiles: DataFrame, k: int = 15) -> DataFrame:
    ranked = top_k(profiles, [F.desc("posts"), F.asc("user")], k)
    return ranked.select("rank", "user", "posts", "mean_prediction")


def most_positive_users(profiles: DataFrame, k: int = 10, min_posts: int = 3) -> DataFrame:
    eligible = profiles.filter((F.col("posts") >= min_posts) & F.col("mean_prediction").isNotNull())
    ranked = top_k(eligible, [F.desc("mean_prediction"), F.desc("posts"), F.asc("user")], k)
    return ranked.select("rank", "user", "posts", "mean_prediction")


def top_entities(counts: DataFrame, kind: str, k: int) -> DataFrame:
    """The k most frequent hashtags or mentions, with the total and distinct counts repeated on each row."""
    entities = counts.where(F.col("kind") == kind).groupBy(F.col("key").alias(kind)).agg(_posts().alias("occurrences"))
    # The one-row totals join every ranked row on a constant key (a broadcast of one row);
    # both sides read the same aggregate, whose shuffle Spark reuses.
    totals = entities.agg(
        F.coalesce(F.sum("occurrences"), F.lit(0)).cast("bigint").alias("total_occurrences"),
        F.count(F.lit(1)).cast("bigint").alias(f"distinct_{kind}s"),
    ).withColumn("_one", F.lit(1))
    ranked = top_k(entities, [F.desc("occurrences"), F.asc(kind)], k).withColumn("_one", F.lit(1))
    return ranked.join(F.broadcast(totals), "_one").select("rank", kind, "occurrences", "total_occurrences", f"distinct_{kind}s")


def hashtags_by_sentiment(counts: DataFrame, k: int = 10) -> DataFrame:
    """Top hashtags among positive predictions and among every other row."""
    group = F.when(F.expr(POSITIVE), F.lit("positive")).otherwise(F.lit("negative"))
    tags = counts.where(F.col("kind") == HASHTAG).groupBy(group.alias("class"), F.col("key").alias("hashtag")).agg(_posts().alias("occurrences"))
    ranked = top_k_per_group(tags, ["class"], [F.desc("occurrences"), F.asc("hashtag")], k)
    return ranked.select("class", "rank", "hashtag", "occurrences")


def word_frequencies(counts: DataFrame, k_all: int = 100, k_class: int = 80) -> DataFrame:
    """Top cleaned words overall, in positive and in negative predictions."""
    words = counts.where(F.col("kind") == WORD).groupBy(F.col("key").alias("word")).agg(
        _posts().alias("all"), _posts(POSITIVE).alias("positive"), _posts(NEGATIVE).alias("negative")
    )
    tops = [
        top_k(words.where(F.col(group) > 0), [F.desc(group), F.asc("word")], k).select(
            F.lit(group).alias("group"), "rank", "word", F.col(group).alias("occurrences")
        )
        for group, k in (("all", k_all), ("positive", k_class), ("negative", k_class))
    ]
    return tops[0].unionByName(tops[1]).unionByName(tops[2])


def post_kpis(counts: DataFrame, threshold: float = 0.35) -> DataFrame:
    """One row of headline numbers."""
    alerts = alert_minutes(counts, threshold).filter("alert").select(F.count(F.lit(1))).scalar()
    per_key = counts.where(F.col("kind") != WORD).groupBy("kind", "key").agg(
        _posts().alias("n"), _posts(POSITIVE).alias("positives"), _posts(NEGATIVE).alias("negatives"),
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"),
    )
    everything = f"kind = '{TIME}'"  # one row, of all posts
    base = per_key.agg(
        _posts(everything).alias("total"), _posts(everything, "positives").alias("positives"), _posts(everything, "negatives").alias("negatives"),
        *[F.count_if(F.col("kind") == kind).alias(f"distinct_{kind}s") for kind in (USER, HASHTAG, MENTION)],
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"),
    )
    span = F.coalesce((F.unix_micros("last_time") - F.unix_micros("first_time")).cast("double") / 1e6, F.lit(0.0))

    def percent(c: str) -> Column:
        return F.when(F.col("total") > 0, F.lit(100.0) * F.col(c) / F.col("total")).otherwise(F.lit(0.0))

    return base.select(
        "total", "positives", "negatives", percent("positives").alias("positive_percent"), percent("negatives").alias("negative_percent"),
        "distinct_users", "distinct_hashtags", "distinct_mentions", "first_time", "last_time", span.alias("span_seconds"),
        (F.col("total") / F.greatest(span, F.lit(1.0))).alias("posts_per_second"), alerts.cast("bigint").alias("alert_minutes"),
    )
