"""Job-level laws: streams equal batches, late rows are dropped, reruns add nothing, models agree."""

import datetime as dt
import json
import time
from collections import Counter

from pyspark.sql import functions as F

from tests.support import spark_rows
from vigie.operators import classify as C
from vigie.plans import classify as PC
from vigie.plans import streams as PS
from vigie.session import fresh_dir
from vigie.sources.posts import topic_table
from vigie.streaming import indicators as I
from vigie.streaming.messages import parse_messages
from vigie.streaming.runner import run_append


def test_complete_streams_equal_batch(spark, sf001):
    batch = parse_messages(topic_table(spark, sf001))
    assert spark_rows(PS.sentiment_by_window(spark, sf001)) == spark_rows(I.sentiment_by_window(batch))
    assert spark_rows(PS.running_user_stats(spark, sf001)) == spark_rows(I.running_user_stats(batch))


def test_watermark_drops_rows_behind_it(spark):
    # Invented topic records in three files: the last file holds a row far behind the watermark.
    folder = fresh_dir(spark, "tests/late")
    base = dt.datetime(2026, 3, 14, 12, 0, 0)

    def record(i, when, sentiment):
        msg = {"sentiment": sentiment, "tweet_id": str(i), "user": "u", "text": "t", "produced_at": when.isoformat()}
        return (b"u", json.dumps(msg).encode(), "posts", 0, i, when, 0)

    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    files = [
        [record(0, base, 0), record(1, base + dt.timedelta(seconds=5), 0)],
        [record(2, base + dt.timedelta(minutes=10), 4)],
        [record(3, base + dt.timedelta(minutes=11), 4)],
        [record(4, base + dt.timedelta(seconds=10), 4), record(5, base + dt.timedelta(minutes=20), 4)],
    ]
    for n, rows in enumerate(files):
        # Files arrive in modification-time order; keep their times apart so the order is defined.
        time.sleep(1.1)
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/f{n}")
    stream = parse_messages(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
                            .option("recursiveFileLookup", "true").parquet(folder))
    out, cp = fresh_dir(spark, "tests/late_out"), fresh_dir(spark, "tests/late_cp")
    run_append(I.final_alerts(stream), out, cp).awaitTermination()
    alerts = spark.read.parquet(out).collect()
    # The 12:10 row moves the watermark past the 12:00 windows, the next batch emits them, and the
    # positive at 12:00:10 arrives after that: it is dropped, so each window alerts once with two negatives.
    starts = Counter(r["window_start"] for r in alerts)
    assert set(starts.values()) == {1}
    assert all(r["total"] == 2 and r["mean_score"] == -1.0 for r in alerts if r["window_start"] <= base)
    assert len([r for r in alerts if r["window_start"] <= base]) == 4


def test_model_gate_and_agreement(spark, sf001):
    gate = PC.roc_auc_gate(spark, sf001).collect()[0]
    assert gate["passed"] and gate["auc"] > 0.70
    assert all(r["same"] for r in PC.model_roundtrip(spark, sf001).collect())
    model, _ = PC.trained_model(spark, sf001)
    batch = C.score(model, C.prepare(parse_messages(topic_table(spark, sf001)).drop("sentiment")))
    want = Counter((r["tweet_id"], r["text"], r["prediction"]) for r in batch.collect())
    got = Counter((r["tweet_id"], r["text"], r["predicted_sentiment"]) for r in PC.score_stream(spark, sf001).collect())
    assert got == want
    service = Counter((r["tweet_id"], r["text"], r["predicted_sentiment"]) for r in PC.stream_scoring_service(spark, sf001).collect())
    assert service == want


def test_auc_is_exact_with_ties(spark):
    preds = spark.createDataFrame([(0.9, 1.0), (0.5, 1.0), (0.5, 0.0), (0.1, 0.0)], "probability double, label double")
    assert abs(C.roc_auc(preds) - 0.875) < 1e-12


def test_classification_metrics_against_evaluator(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    preds = spark.createDataFrame([(1.0, 1.0), (1.0, 0.0), (0.0, 0.0), (0.0, 0.0), (1.0, 1.0), (0.0, 1.0)],
                                  "label double, prediction double")
    ours = C.classification_metrics(preds).collect()[0]
    for metric, col in (("accuracy", "accuracy"), ("f1", "f1"), ("weightedPrecision", "weighted_precision"),
                        ("weightedRecall", "weighted_recall")):
        ev = MulticlassClassificationEvaluator(metricName=metric, labelCol="label", predictionCol="prediction")
        assert abs(ev.evaluate(preds) - ours[col]) < 1e-12
    cm = {r["label"]: (r["pred_0"], r["pred_1"]) for r in C.confusion_matrix(preds.filter("label = 1.0")).collect()}
    assert cm == {0.0: (0, 0), 1.0: (1, 2)}


def test_vocabulary_matches_model(spark, sf001):
    model, _ = PC.trained_model(spark, sf001)
    vocab = PC.fit_vocabularies(spark, sf001)
    cvs = [s for s in model.stages if s.__class__.__name__ == "CountVectorizerModel"]
    blocks = {"tokens": "unigram", "bigrams": "bigram", "trigrams": "trigram"}
    for cv in cvs:
        block = blocks[cv.getInputCol()]
        ours = {r["term"] for r in vocab.filter(F.col("block") == block).collect()}
        assert ours == set(cv.vocabulary)


def test_live_tables_are_queryable_while_running(spark, sf0001):
    batch = parse_messages(topic_table(spark, sf0001))
    queries = PS.live_indicators(spark, PS.stream_posts(spark, sf0001), fresh_dir(spark, "tests/live"))
    try:
        for q in queries.values():
            q.processAllAvailable()
        assert all(q.isActive for q in queries.values())
        for name, indicator in PS.INDICATORS.items():
            published = spark.sql(f"SELECT * FROM global_temp.{name}")
            assert spark_rows(published) == spark_rows(indicator.shown(indicator.build(batch))), name
    finally:
        for q in queries.values():
            q.stop()


def test_stream_reads_a_topic_table_of_several_files(spark, sf0001, tmp_path):
    topic_table(spark, sf0001).repartition(3).write.parquet(f"{tmp_path}/post_stream.parquet")
    for job in (PS.volume_by_window, PS.watermarked_alert_stream):
        assert sorted(job(spark, str(tmp_path)).collect()) == sorted(job(spark, sf0001).collect())
