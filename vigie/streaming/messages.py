"""Typing raw post streams: JSON topic messages and quoted CSV lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigie.functions.common import let
from vigie.functions.json_values import json_object
from vigie.sources.posts import CORPUS_DDL

MESSAGE_FIELDS = ["sentiment", "tweet_id", "date", "user", "text", "produced_at"]
ISO_LOCAL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"

# CSV options for the quoted line format: doubled quotes escape, an empty
# unquoted field is null and a quoted empty field stays ''.
CSV_LINE_OPTIONS = {"escape": '"', "nullValue": "\u0000", "emptyValue": ""}


def iso_utc(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss[.f{1,6}]`` read as UTC, independent of the session zone; else null."""
    return let(text, lambda t: F.when(
        t.rlike(ISO_LOCAL),
        F.try_to_timestamp(F.concat(t, F.lit("+00:00")), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")),
    ))


def _typed(v: Column, kind: str, as_type: str) -> Column:
    return F.when(F.schema_of_variant(v) == kind, F.try_variant_get(v, "$", as_type))


def parse_messages(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Topic records to posts; a malformed message keeps its row with null fields.

    ``sentiment`` must be a JSON integer and the other fields JSON strings, else
    they are null; unknown fields are ignored; ``event_time`` comes from
    ``produced_at``.  The record's columns named in ``keep`` come last.  Works on
    batch and streaming frames alike.
    """
    obj = json_object(F.col("value").cast("string"))
    # The message is decoded once into a struct of variants; typing reads that struct.
    decoded = records.select(
        F.col("partition"), F.col("offset"), F.col("timestamp").alias("broker_time"),
        F.from_json(obj, ", ".join(f"{f} variant" for f in MESSAGE_FIELDS)).alias("_m"), *keep,
    )
    typed = [_typed(F.col("_m.sentiment"), "BIGINT", "int").alias("sentiment")] + [
        _typed(F.col(f"_m.{f}"), "STRING", "string").alias(f) for f in MESSAGE_FIELDS[1:]
    ]
    out = decoded.select("partition", "offset", "broker_time", *typed, *keep)
    event_time = iso_utc(F.col("produced_at")).alias("event_time")
    return out.select("partition", "offset", "broker_time", *MESSAGE_FIELDS, event_time, *keep)


def is_message(value: Column) -> Column:
    """Whether a record's value is one complete JSON object."""
    return json_object(value.cast("string")).isNotNull()


def unreadable_records(records: DataFrame) -> DataFrame:
    """The records that hold no message, as they came."""
    return records.where(~F.coalesce(is_message(F.col("value")), F.lit(False))).select("partition", "offset", "value")


def posts_from_lines(lines: DataFrame, event_time: str | None = None) -> DataFrame:
    """Quoted CSV lines (``value``) to typed posts with an arrival (or given event) time."""
    parsed = lines.select(F.from_csv(F.col("value"), CORPUS_DDL, CSV_LINE_OPTIONS).alias("d"), *(
        [F.col(event_time)] if event_time else []
    ))
    stamp = F.col(event_time) if event_time else F.current_timestamp()
    return parsed.select("d.*", stamp.alias("arrival_time"))
