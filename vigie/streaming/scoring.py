"""The serving job: score each topic message with the saved model and append the results.

Scoring is stateless; the file sink's commit log and the checkpoint make the
output exactly-once across stops and restarts.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigie.functions.sentiment import sentiment_label01
from vigie.operators.classify import prepare, score

log = logging.getLogger(__name__)

SERVICE_COLUMNS = ["partition", "offset", "tweet_id", "user", "text", "event_time", "predicted_sentiment"]


def score_stream(posts: DataFrame, model: PipelineModel) -> DataFrame:
    """Clean and classify each post; works on a batch or a stream of typed posts."""
    scored = score(model, prepare(posts.drop("label")))
    return scored.withColumn("predicted_sentiment", F.col("prediction"))


def hourly_quality(scored: DataFrame) -> DataFrame:
    """Per hour: how often the predictions of scored posts agree with the sentiment that the messages carry."""
    label = sentiment_label01(F.col("sentiment"))
    hours = scored.where("event_time IS NOT NULL").groupBy(F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(label == 1.0).alias("label_positives"),
        F.count_if(F.col("predicted_sentiment") == 1.0).alias("predicted_positives"),
        F.count_if(F.col("predicted_sentiment") == label).alias("correct"),
    )
    return hours.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "posts", "label_positives", "predicted_positives", "correct", (F.col("correct") / F.col("posts")).alias("accuracy"),
    )


def service_rows(posts: DataFrame, model: PipelineModel) -> DataFrame:
    """What the service appends: ids, text, millisecond event time and the prediction."""
    scored = score_stream(posts, model)
    return scored.select(
        "partition", "offset", "tweet_id", "user", "text",
        F.date_trunc("millisecond", F.col("event_time")).alias("event_time"), "predicted_sentiment",
    )


def start_service(
    posts: DataFrame,
    model: PipelineModel,
    out: str,
    checkpoint: str,
    every: str = "10 seconds",
    fmt: str = "json",
    drain: bool = False,
) -> StreamingQuery:
    """Start appending scored rows to ``out`` on a processing-time trigger.

    ``drain`` processes what is available now (respecting the per-batch limit) and stops.
    """
    writer = (
        service_rows(posts, model).writeStream.outputMode("append")
        .format(fmt).option("path", out).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if drain else writer.trigger(processingTime=every)
    return writer.start()


def report_progress(query: StreamingQuery) -> list[dict]:
    """Rows and duration of each recent micro-batch, also logged."""
    batches = [
        {"batch": p.get("batchId"), "rows": p.get("numInputRows"), "duration_ms": p.get("durationMs", {}).get("triggerExecution")}
        for p in query.recentProgress
    ]
    for b in batches:
        log.info("batch %s: %s rows in %s ms", b["batch"], b["rows"], b["duration_ms"])
    return batches


def run_until_caught_up(query: StreamingQuery) -> list[dict]:
    """Let the service process everything available, report its batches, then stop it cleanly."""
    try:
        query.processAllAvailable()
        return report_progress(query)
    finally:
        query.stop()
