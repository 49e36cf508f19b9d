"""Jobs that keep data for later: the topic archive, the match history, compacted scores and the saved model."""

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from vigie.operators import matches as M
from vigie.plans import classify as PC
from vigie.plans import matches as PM
from vigie.plans import posts as PP
from vigie.plans import streams as PS
from vigie.sources.posts import corpus_table, scored_table, topic_table
from vigie.streaming.messages import is_message, unreadable_records


def test_archive_holds_each_message_once(spark, odd):
    records = topic_table(spark, odd)
    readable = records.where(is_message(F.col("value")))
    archived = PS.archive_topic(spark, odd)
    assert archived.count() == readable.select("value").distinct().count()
    assert unreadable_records(records).count() + readable.count() == records.count()
    posts = Counter(r["tweet_id"] for r in PS.parse_post_stream(spark, odd).select("tweet_id").distinct().collect())
    assert set(posts) - {None} == {r["tweet_id"] for r in archived.collect()} - {None}


def test_history_is_whole_and_in_order(spark, odd):
    facts = PM.subject_facts(spark, odd)
    rows = PM.match_chronology(spark, odd).orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, facts.count() + 1))

    def key(row):
        return [(row[c] is not None, row[c]) for c in M.CHRONOLOGY]

    assert [key(r) for r in rows] == sorted(map(key, facts.collect()))


def test_compacting_removes_only_equal_rows_and_can_be_repeated(spark, odd):
    compacted = Counter(map(tuple, PP.compact_scored_folder(spark, odd).collect()))
    assert compacted == Counter(set(map(tuple, scored_table(spark, odd).collect())))


def test_training_again_follows_the_corpus_and_keeps_the_path(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="vigie-test-")
    corpus = corpus_table(spark, sf0001)
    corpus.write.parquet(os.path.join(folder, "post_corpus.parquet"))
    before, path = PC.trained_model(spark, folder)
    # The same posts with their labels swapped, made up for the test.
    corpus.withColumn("sentiment", 4 - F.col("sentiment")).write.mode("overwrite").parquet(os.path.join(folder, "post_corpus.parquet"))
    spark.catalog.clearCache()
    assert PC.trained_model(spark, folder)[0] is before
    PC.train_sentiment_model(spark, folder)
    after, same = PC.trained_model(spark, folder)
    assert same == path and after is not before
    saved = PC.load_model(path).stages[-1].coefficients.toArray()
    assert (saved == after.stages[-1].coefficients.toArray()).all()
    assert list(saved) != list(before.stages[-1].coefficients.toArray())


def test_hourly_quality_counts_all_dated_posts(spark, sf0001):
    scored = PC.score_stream(spark, sf0001)
    hours = PC.live_model_quality(spark, sf0001).collect()
    dated = scored.where("event_time IS NOT NULL")
    assert sum(h["posts"] for h in hours) == dated.count()
    assert sum(h["label_positives"] for h in hours) == dated.where("sentiment = 4").count()
    right = dated.where("predicted_sentiment = CASE WHEN sentiment = 4 THEN 1.0 ELSE 0.0 END").count()
    assert sum(h["correct"] for h in hours) == right
    assert len({h["window_start"] for h in hours}) == len(hours)
