"""Classifier jobs over the labelled corpus, and the scoring services that use the model."""

from __future__ import annotations

import time

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigie.operators import classify as C
from vigie.plans.streams import posts_from_files, stream_posts
from vigie.session import fresh_dir
from vigie.sources.posts import corpus_table, read_scored
from vigie.sources.tables import stored
from vigie.streaming import scoring as SV
from vigie.streaming.live_tables import Indicator, final_rows

_MODELS: dict[tuple[str, str], tuple[PipelineModel, str]] = {}


def _split(spark: SparkSession, folder: str) -> DataFrame:
    return C.split_train_test(corpus_table(spark, folder))


def _prepared_parts(spark: SparkSession, folder: str):
    prepared = C.prepare(_split(spark, folder))
    return prepared.filter(F.col("part") == "train").drop("part"), prepared.filter(F.col("part") == "test").drop("part")


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def trained_model(spark: SparkSession, folder: str, refit: bool = False) -> tuple[PipelineModel, str]:
    """The corpus's model and the path it is saved at, which stays the same while the application runs.

    The first job that needs the model fits it.  ``refit`` fits it again on the corpus
    as it is now and overwrites the saved one, which later jobs then use.
    """
    key = (spark.sparkContext.applicationId, folder)
    if refit or key not in _MODELS:
        train_rows, _ = _prepared_parts(spark, folder)
        model = C.train(train_rows)
        path = _MODELS[key][1] if key in _MODELS else fresh_dir(spark, "models/sentiment")
        save_model(model, path)
        _MODELS[key] = (model, path)
    return _MODELS[key]


def _test_predictions(spark: SparkSession, folder: str) -> DataFrame:
    model, _ = trained_model(spark, folder)
    _, test_rows = _prepared_parts(spark, folder)
    return C.score(model, test_rows)


def tokenize_posts(spark: SparkSession, folder: str) -> DataFrame:
    return C.tokenize(C.prepare(corpus_table(spark, folder))).select("tweet_id", "tokens")


def post_ngrams(spark: SparkSession, folder: str) -> DataFrame:
    return C.tokenize(C.prepare(corpus_table(spark, folder))).select("tweet_id", "bigrams", "trigrams")


def split_train_test(spark: SparkSession, folder: str) -> DataFrame:
    return _split(spark, folder).select("tweet_id", "part")


def _tokenized_train(spark: SparkSession, folder: str) -> DataFrame:
    train_rows, _ = _prepared_parts(spark, folder)
    return C.tokenize(train_rows).select(
        "sentiment", "tweet_id", "date", "query", "user", "text", "tokens", "bigrams", "trigrams"
    )


def fit_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    return C.fit_vocabularies(C.document_terms(_tokenized_train(spark, folder), []))


def tfidf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """The weights a training row's terms have; texts are split into terms once, for the vocabulary and the weights."""
    rows, _ = _prepared_parts(spark, folder)
    docs = C.tokenize(C.numbered_documents(rows))
    terms = stored(C.document_terms(docs, ["tweet_id", "doc_seq"]), "document_terms")
    return C.tfidf_weights(terms, C.fit_vocabularies(terms), rows.select(F.count(F.lit(1))).scalar())


def score_corpus(spark: SparkSession, folder: str) -> DataFrame:
    model, _ = trained_model(spark, folder)
    return C.score(model, C.prepare(corpus_table(spark, folder))).select("tweet_id", "label", "probability", "prediction")


def roc_auc_gate(spark: SparkSession, folder: str) -> DataFrame:
    return C.auc_gate(_test_predictions(spark, folder))


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return C.classification_metrics(_test_predictions(spark, folder))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return C.confusion_matrix(_test_predictions(spark, folder))


def train_sentiment_model(spark: SparkSession, folder: str) -> DataFrame:
    """The training job: fit on 80%, evaluate on 20%, gate on AUC; the fit saves the model, overwriting."""
    trained_model(spark, folder, refit=True)
    # The held-out predictions feed the AUC and every metric; they are computed once.
    preds = _test_predictions(spark, folder).select("label", "probability", "prediction").persist(
        StorageLevel.MEMORY_AND_DISK
    )
    gate = C.auc_gate(preds).collect()[0]
    metrics = C.classification_metrics(preds).select(
        F.lit(gate["test_rows"]).cast("bigint").alias("test_rows"),
        F.lit(gate["auc"]).cast("double").alias("auc"),
        "accuracy", "f1", "weighted_precision", "weighted_recall",
        F.lit(gate["passed"]).cast("boolean").alias("passed"),
    )
    out = fresh_dir(spark, "train_sentiment_model/metrics")
    metrics.write.parquet(out)
    preds.unpersist()
    return spark.read.parquet(out)


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Save to the model's path (overwriting), reload from it, and compare predictions row by row.

    Both models score the same rows in one pass: the reloaded model runs on the
    output of the first, so no join or copy of the corpus is needed.
    """
    model, path = trained_model(spark, folder)
    save_model(model, path)
    reloaded = load_model(path)
    rows = C.prepare(corpus_table(spark, folder))
    before = C.score(model, rows).withColumnRenamed("prediction", "prediction_before").drop("probability")
    both = C.score(reloaded, before).withColumnRenamed("prediction", "prediction_after")
    return both.select("tweet_id", "prediction_before", "prediction_after",
                       (F.col("prediction_before") == F.col("prediction_after")).alias("same"))


def score_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and classify each streamed record with the saved model, statelessly."""
    _, path = trained_model(spark, folder)
    scored = SV.score_stream(stream_posts(spark, folder), load_model(path))
    rows = scored.select("tweet_id", "user", "text", "event_time", "sentiment", "clean_text", "predicted_sentiment")
    out = fresh_dir(spark, "score_stream/out")
    q = rows.writeStream.format("parquet").option("path", out).option(
        "checkpointLocation", fresh_dir(spark, "score_stream/checkpoint")
    ).trigger(availableNow=True).start()
    q.awaitTermination()
    return spark.read.schema(rows.schema).parquet(out)


def live_model_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the saved model on the topic, hour by hour; late posts update their hour."""
    _, path = trained_model(spark, folder)
    scored = SV.score_stream(stream_posts(spark, folder), load_model(path))
    return final_rows(scored, Indicator(("window_start",), SV.hourly_quality), "live_model_quality")


def stream_scoring_service(spark: SparkSession, folder: str) -> DataFrame:
    """The serving job: load the saved model, append scored JSON every 10 s, read the folder back."""
    _, path = trained_model(spark, folder)
    out, checkpoint = fresh_dir(spark, "scoring/out"), fresh_dir(spark, "scoring/checkpoint")
    SV.run_until_caught_up(SV.start_service(stream_posts(spark, folder), load_model(path), out, checkpoint))
    return read_scored(spark, out)


def restartable_scoring(spark: SparkSession, records_folder: str, model_path: str,
                        files_per_batch: int = 1, stop_after: int = 2) -> DataFrame:
    """Score with a per-batch limit, stop after some batches, restart from the checkpoint, finish."""
    out, checkpoint = fresh_dir(spark, "restart/out"), fresh_dir(spark, "restart/checkpoint")
    posts, model = posts_from_files(spark, records_folder, files_per_batch), load_model(model_path)
    first = SV.start_service(posts, model, out, checkpoint, every="1 second")
    try:
        deadline = time.time() + 600
        while time.time() < deadline:
            done = [p for p in first.recentProgress if p.get("numInputRows", 0) > 0]
            if len(done) >= stop_after or first.exception() is not None:
                break
            time.sleep(0.5)
    finally:
        first.stop()
    second = SV.start_service(posts, model, out, checkpoint, drain=True)
    second.awaitTermination()
    SV.report_progress(second)
    schema = "partition int, offset bigint, tweet_id string, user string, text string, event_time timestamp, predicted_sentiment double"
    return spark.read.schema(schema).json(out).select(*SV.SERVICE_COLUMNS)

