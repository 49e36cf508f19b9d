"""Live tables and the topic archive over several micro-batches, stops and restarts.  All messages are made up."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import spark_rows
from vigie.plans import streams as PS
from vigie.sources.posts import TOPIC_SCHEMA, read_topic, read_topic_files, topic_options
from vigie.streaming.archive import archive_records, read_archive, read_quarantine
from vigie.streaming.live_tables import LiveTable
from vigie.streaming.messages import parse_messages


def message(minute: int, text: str, sentiment: int = 4, user: str = "ana") -> bytes:
    return json.dumps({"sentiment": sentiment, "user": user, "text": text, "produced_at": f"2026-01-01T10:{minute:02}:00"}).encode()


class Topic:
    """A folder of topic records to which files are added."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.n = spark, str(folder), 0
        os.makedirs(self.folder, exist_ok=True)

    def add(self, *values: bytes | None) -> None:
        rows = [(None, v, "t", 0, self.n + i, None, 0) for i, v in enumerate(values)]
        self.n += len(rows)
        self.spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(self.folder)

    def records(self):
        return read_topic_files(self.spark, self.folder, 1)

    def posts(self):
        return parse_messages(self.records())

    def table(self):
        return self.spark.read.schema(TOPIC_SCHEMA).parquet(self.folder)


@pytest.mark.parametrize("merge_every", [2, 3, 32])
def test_table_holds_the_latest_row_of_each_key(spark, tmp_path, merge_every):
    def rows(*values):
        return spark.createDataFrame(values, "key string, n int")

    table = LiveTable(spark, f"{tmp_path}/t", rows().schema, ("key",), merge_every)
    assert table.rows().count() == 0
    want = {}
    changes = [{"a": 1, "b": 1}, {"b": 2}, {}, {"c": 1, "a": 5}, {"b": 3}, {"d": None}, {"a": 6}, {"e": 1}]
    for epoch, changed in enumerate(changes):
        for _ in range(2):  # the second time as after a failure
            table.write(rows(*changed.items()), epoch)
        want |= changed
        assert dict(map(tuple, table.rows().collect())) == want
    again = LiveTable(spark, f"{tmp_path}/t", rows().schema, ("key",), merge_every)
    assert dict(map(tuple, again.rows().collect())) == want


def test_an_epoch_writes_only_changed_windows(spark, tmp_path):
    topic = Topic(spark, tmp_path / "topic")
    topic.add(*[message(m, f"#one #tag{m}") for m in range(30)])
    work = str(tmp_path / "live")

    def run() -> None:
        queries = PS.live_indicators(spark, topic.posts(), work)
        try:
            for query in queries.values():
                query.processAllAvailable()
            batch = parse_messages(topic.table())
            for name, indicator in PS.INDICATORS.items():
                want = indicator.shown(indicator.build(batch))
                assert spark_rows(spark.table(f"global_temp.{name}")) == spark_rows(want), name
        finally:
            for query in queries.values():
                query.stop()

    run()
    topic.add(message(7, "#one more", sentiment=0))
    run()  # goes on from the checkpoint
    written = spark.read.parquet(f"{work}/hashtags_by_window/table/turn-0/step-1")
    assert [(r.hashtag, r.occurrences) for r in written.collect()] == [("one", 2)]


def test_each_record_is_typed_once_for_all_indicators(spark, tmp_path):
    topic = Topic(spark, tmp_path / "topic")
    topic.add(*[message(m, "#one @ana") for m in range(20)])
    queries = PS.live_indicators(spark, topic.posts(), str(tmp_path / "live"))
    try:
        for query in queries.values():
            query.processAllAvailable()
        sources = [source for query in queries.values() for p in query.recentProgress for source in p["sources"]]
        assert sum(s["numInputRows"] for s in sources if topic.folder in s["description"]) == 20
    finally:
        for query in queries.values():
            query.stop()


def test_an_alert_goes_when_its_window_recovers(spark, tmp_path):
    topic = Topic(spark, tmp_path / "topic")
    topic.add(message(1, "bad", sentiment=0))
    work = str(tmp_path / "live")
    for alerts in (4, 0):
        query = PS.live_indicators(spark, topic.posts(), work)
        for q in query.values():
            q.processAllAvailable()
            q.stop()
        assert spark.table("global_temp.sliding_sentiment_alerts").count() == alerts
        topic.add(message(1, "good"), message(1, "good again"))


def test_lateness_frees_state(spark, tmp_path):
    topic = Topic(spark, tmp_path / "topic")
    for minute in range(0, 50, 10):
        topic.add(message(minute, f"#tag{minute}"))
    kept = {}
    for lateness in (None, "5 minutes"):
        queries = PS.live_indicators(spark, topic.posts(), str(tmp_path / f"live-{lateness}"), lateness)
        for q in queries.values():
            q.processAllAvailable()
        kept[lateness] = queries["hashtags_by_window"].lastProgress["stateOperators"][0]["numRowsTotal"]
        assert spark.table("global_temp.hashtags_by_window").count() == 5  # freed windows stay in the table
        for q in queries.values():
            q.stop()
    assert kept["5 minutes"] < kept[None] == 5


def test_archive_goes_on_after_a_stop_without_repeating_a_message(spark, tmp_path):
    topic, archive = Topic(spark, tmp_path / "topic"), str(tmp_path / "archive")
    first, second, third = message(1, "one"), message(2, "two"), message(3, "three")
    topic.add(first, second, first, b"ping")
    archive_records(topic.records(), archive).awaitTermination()
    topic.add(second, third, None)
    topic.add(first, third, b'{"text": 5}', b"ping")
    for _ in range(2):  # the second run finds nothing new
        archive_records(topic.records(), archive).awaitTermination()
        assert Counter(r.text for r in read_archive(spark, archive).collect()) == Counter(["one", "two", "three", None])
        assert Counter(r.value for r in read_quarantine(spark, archive).collect()) == Counter([b"ping", None, b"ping"])


def test_archive_of_nothing(spark, tmp_path):
    topic, archive = Topic(spark, tmp_path / "topic"), str(tmp_path / "archive")
    topic.add()
    archive_records(topic.records(), archive).awaitTermination()
    assert read_archive(spark, archive).count() == read_quarantine(spark, archive).count() == 0


def test_subscription_options():
    assert topic_options("b1:9092,b2:9092", "posts", max_per_trigger=5000, **{"kafka.security.protocol": "SSL"}) == {
        "kafka.bootstrap.servers": "b1:9092,b2:9092", "subscribe": "posts", "startingOffsets": "earliest", "failOnDataLoss": "true",
        "maxOffsetsPerTrigger": "5000", "kafka.security.protocol": "SSL",
    }


def test_raw_records_feed_all_live_jobs(spark, tmp_path):
    topic = Topic(spark, tmp_path / "topic")
    topic.add(message(1, "#one"), message(1, "#one"), b"ping")
    queries = PS.follow_topic(spark, read_topic(spark, {"path": topic.folder}, fmt="parquet"), str(tmp_path / "work"))
    try:
        for query in queries.values():
            query.processAllAvailable()
        assert [r.occurrences for r in spark.table("global_temp.hashtags_by_window").collect()] == [2]
        assert read_archive(spark, f"{tmp_path}/work/archive").count() == 1
    finally:
        for query in queries.values():
            query.stop()


def test_records_of_one_file_are_typed_by_many_tasks(spark, tmp_path):
    topic = Topic(spark, tmp_path / "topic")
    topic.add(*[message(m % 60, f"post {m}") for m in range(200)])
    tasks = []

    def count_tasks(posts, _epoch) -> None:
        tasks.append(posts.select(F.spark_partition_id()).distinct().count())

    posts = PS.posts_from_files(spark, topic.folder)
    query = posts.writeStream.foreachBatch(count_tasks).option("checkpointLocation", str(tmp_path / "checkpoint"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # few records would be put together again
    try:
        query.trigger(availableNow=True).start().awaitTermination()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(tasks) > 1
