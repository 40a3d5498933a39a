"""Decoding and auditing the review topic's envelope records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.parsing import json_object_text, parse_message_time
from revlens.operators.layers import MIN_TEXT_CHARS
from revlens.schemas import MESSAGE_WIRE_SCHEMA

REQUIRED_KEYS = ("timestamp", "user_id", "event_type", "app_id")


def decode_messages(envelope: DataFrame, keep_position: bool = True) -> DataFrame:
    """Parse each message's JSON value into the eight typed review fields.

    Null or non-object values give a row of nulls; a mistyped or out-of-range
    field nulls only itself. Only ISO-8601 time text with an offset becomes a
    timestamp. The broker time is kept as ``kafka_timestamp``; with
    ``keep_position`` the partition and offset that identify a message lead.
    """
    msg = F.from_json(json_object_text(F.col("value")), MESSAGE_WIRE_SCHEMA)
    parsed = envelope.select(
        *(["partition", "offset"] if keep_position else []),
        msg.alias("m"),
        F.col("timestamp").alias("kafka_timestamp"),
    )
    fields = [
        parse_message_time(F.col("m.timestamp")).alias("timestamp"),
        *[F.col(f"m.{f.name}").alias(f.name) for f in MESSAGE_WIRE_SCHEMA.fields[1:]],
    ]
    return parsed.select(
        *(["partition", "offset"] if keep_position else []), *fields, "kafka_timestamp"
    )


def published_reviews(envelope: DataFrame) -> DataFrame:
    """``app_id`` (BIGINT) and ``review_text`` of every message that is one JSON object with a whole number and a text there.

    Unlike the typed fields of ``decode_messages``, the id may have any size.
    """
    text = json_object_text(F.col("value"))
    parsed = F.from_json(text, "app_id double, review_text string")  # a double takes numbers alone, not digits in quotes
    exact = F.get_json_object(text, "$.app_id").try_cast("decimal(38,18)")
    found = envelope.select(parsed.alias("m"), exact.alias("exact")).filter(F.col("m.app_id").isNotNull() & (F.col("exact") % 1 == 0))
    return found.select(F.col("exact").try_cast("bigint").alias("app_id"), "m.review_text").dropna()


def quarantined(envelope: DataFrame, min_chars: int = MIN_TEXT_CHARS) -> DataFrame:
    """The messages that ``filter_reviews`` drops, with the first reason and their original bytes.

    Reasons, in order: ``no_value``; ``not_json`` (the value as a whole is not
    one JSON object); ``no_text``; ``short_text`` (under ``min_chars``
    characters once spaces are trimmed); ``bad_score``. Faults in other fields
    don't matter, as they don't keep a message out of the Silver table.
    """
    text = json_object_text(F.col("value"))
    message = F.from_json(text, MESSAGE_WIRE_SCHEMA)
    fields = envelope.withColumns({"__is_json": text.isNotNull(), "__message": message})
    review, score = F.col("__message.review_text"), F.col("__message.review_score")
    reason = (
        F.when(F.col("value").isNull(), "no_value")
        .when(~F.col("__is_json"), "not_json")
        .when(review.isNull(), "no_text")
        .when(F.length(F.trim(review)) < min_chars, "short_text")
        .when(score.isNull() | ~score.isin(1, -1), "bad_score")
    )
    return (
        fields.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("partition", "offset", F.col("timestamp").alias("kafka_timestamp"), "reason", "value")
    )


def contract_report(envelope: DataFrame, required=REQUIRED_KEYS) -> DataFrame:
    """How many messages carry each required top-level key (null values count)."""
    keys = F.json_object_keys(json_object_text(F.col("value")))
    has = [F.coalesce(F.array_contains(keys, k), F.lit(False)) for k in required]
    agg = envelope.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(h).alias(f"k{i}") for i, h in enumerate(has)],
    )
    rows = F.array(
        *[
            F.struct(F.lit(k).alias("required_key"), F.col(f"k{i}").alias("present"))
            for i, k in enumerate(required)
        ]
    )
    return agg.select(F.col("n"), F.inline(rows)).select(
        "required_key", "present", (F.col("n") - F.col("present")).alias("missing")
    )


def topic_volume(envelope: DataFrame) -> DataFrame:
    """End offset (largest offset + 1) and message count per topic partition."""
    return envelope.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("end_offset"), F.count(F.lit(1)).alias("messages")
    )


def topic_throughput(envelope: DataFrame, seconds: int = 10) -> DataFrame:
    """Messages and messages per second in each epoch-aligned interval of broker time."""
    w = F.window("timestamp", f"{int(seconds)} seconds")
    return (
        envelope.groupBy(w.alias("w"))
        .agg(F.count(F.lit(1)).alias("messages"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "messages",
            (F.col("messages") / F.lit(float(seconds))).alias("per_second"),
        )
    )


LATENESS_SECONDS = (60, 3600, 86400)


def message_lateness(decoded: DataFrame, thresholds=LATENESS_SECONDS) -> DataFrame:
    """Per UTC date of broker time: messages, those with an event time, and how many arrived late.

    Lateness is broker time minus event time in seconds; ``late_<s>s`` counts
    messages more than ``s`` seconds late, and ``max_lateness_seconds`` is the
    largest lateness seen (negative when every event time lies ahead of the
    broker). It shows how large a watermark must be for a windowed Gold
    aggregate to keep the late messages. Input is ``decode_messages`` output.
    """
    lateness = (F.unix_micros(F.col("kafka_timestamp")) - F.unix_micros(F.col("timestamp"))) / F.lit(1_000_000.0)
    rows = decoded.select(F.to_date(F.col("kafka_timestamp")).alias("broker_date"), lateness.alias("__late"))
    return rows.groupBy("broker_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("__late").alias("with_event_time"),
        *[F.count_if(F.col("__late") > s).alias(f"late_{s}s") for s in thresholds],
        F.max("__late").alias("max_lateness_seconds"),
    )


def replayed_messages(envelope: DataFrame) -> DataFrame:
    """Per topic partition and UTC broker date: messages, replays, and the largest replay gap.

    A message is a replay when the same value bytes were first seen at another
    position; the first copy is the earliest by (broker time, partition,
    offset). ``max_gap_seconds`` is the longest time from a first copy to a
    replay of it. Null values are never replays. This audits producer
    retries and re-sends before the Silver dedup hides them.

    Values are told apart by their SHA-256, so no message body is shuffled.
    The first copy of each repeated value comes from a partially aggregated
    grouping on that digest, so a value repeated millions of times is folded
    before the shuffle; joining it back is an equi-join whose hot keys
    adaptive execution splits (its skew-join handling), never a window that
    sorts all copies of one value in one task.
    """
    position = F.struct("timestamp", "partition", "offset")
    digests = envelope.select(F.unhex(F.sha2("value", 256)).alias("digest"), "timestamp", "partition", "offset")
    filled = digests.filter(F.col("digest").isNotNull())
    firsts = (
        filled.groupBy("digest")
        .agg(F.min(position).alias("__first"), F.count(F.lit(1)).alias("__copies"))
        .filter(F.col("__copies") > 1)
        .select("digest", "__first")
    )
    empty = digests.filter(F.col("digest").isNull())
    rows = filled.join(firsts, "digest", "left").unionByName(empty, allowMissingColumns=True)
    is_replay = F.col("__first").isNotNull() & (
        (F.col("partition") != F.col("__first.partition")) | (F.col("offset") != F.col("__first.offset"))
    )
    gap = (F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("__first.timestamp"))) / F.lit(1_000_000.0)
    return rows.groupBy("partition", F.to_date(F.col("timestamp")).alias("broker_date")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(is_replay).alias("replays"),
        F.max(F.when(is_replay, gap)).alias("max_gap_seconds"),
    )
