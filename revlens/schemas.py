"""The review event's schemas, declared once for batch and streaming."""

from __future__ import annotations

from pyspark.sql import types as T

MESSAGE_FIELDS = (
    "timestamp",
    "user_id",
    "event_type",
    "app_id",
    "app_name",
    "review_text",
    "review_score",
    "review_votes",
)

# The JSON payload as it is parsed: the time stays text so that only ISO-8601
# text with an offset becomes a timestamp (see ``decode_messages``).
MESSAGE_WIRE_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("app_id", T.IntegerType()),
        T.StructField("app_name", T.StringType()),
        T.StructField("review_text", T.StringType()),
        T.StructField("review_score", T.IntegerType()),
        T.StructField("review_votes", T.IntegerType()),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [T.StructField("timestamp", T.TimestampType())] + MESSAGE_WIRE_SCHEMA.fields[1:]
)

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

BRONZE_COLUMNS = MESSAGE_FIELDS + ("kafka_timestamp",)
SILVER_COLUMNS = MESSAGE_FIELDS + ("label",)
GOLD_COLUMNS = (
    "review_date",
    "app_id",
    "app_name",
    "total_reviews",
    "positive_count",
    "negative_count",
)

RAW_EXPORT_COLUMNS = (
    "app_id",
    "app_name",
    "review_text",
    "review_score",
    "review_votes",
    "timestamp_created",
)

SILVER_SCHEMA = T.StructType(
    MESSAGE_SCHEMA.fields + [T.StructField("label", T.IntegerType())]
)

BRONZE_SCHEMA = T.StructType(
    MESSAGE_SCHEMA.fields + [T.StructField("kafka_timestamp", T.TimestampType())]
)
