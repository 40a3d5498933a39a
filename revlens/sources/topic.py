"""The review topic: bounded and unbounded reads, and publishing messages.

With ``fmt="kafka"`` these go to Spark's Kafka connector (``source`` then
holds the connector options). Any other format reads or writes a folder of
files with the topic's envelope columns (key, value, topic, partition,
offset, timestamp, timestampType), which is how the jobs are tested.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.schemas import ENVELOPE_SCHEMA


def _kafka_options(source) -> dict:
    if isinstance(source, dict):
        return dict(source)
    raise TypeError("a Kafka source is a dict of connector options (bootstrap servers, topic)")


def read_topic_batch(spark: SparkSession, source, fmt: str = "parquet") -> DataFrame:
    """Every message from the earliest to the latest offset of each partition."""
    if fmt == "kafka":
        opts = _kafka_options(source)
        opts.setdefault("startingOffsets", "earliest")
        opts.setdefault("endingOffsets", "latest")
        return spark.read.format("kafka").options(**opts).load()
    return spark.read.format(fmt).schema(ENVELOPE_SCHEMA).load(source)


def read_topic_stream(
    spark: SparkSession, source, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """An unbounded read of the topic from its earliest offsets.

    Messages lost to retention are skipped rather than failing the query.
    """
    if fmt == "kafka":
        opts = _kafka_options(source)
        opts.setdefault("startingOffsets", "earliest")
        opts.setdefault("failOnDataLoss", "false")
        return spark.readStream.format("kafka").options(**opts).load()
    reader = spark.readStream.format(fmt).schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(stream_path(source))


def stream_path(source: str) -> str:
    """A path the file stream source accepts.

    The file source watches a folder; a single topic file is named through a
    one-file glob pattern instead, so that it is streamed like a folder.
    """
    if any(ch in source for ch in "*?[") or not os.path.isfile(source):
        return source
    return source[:-1] + "[" + source[-1] + "]"


def publish_messages(msgs: DataFrame, target, fmt: str = "parquet", topic: str = "game-reviews") -> None:
    """Publish rows holding a ``value`` column (UTF-8 JSON text), one keyless message each.

    On Kafka the producer waits for all replicas and retries three times.
    Elsewhere the rows are appended as envelope records; ``partition`` and
    ``offset`` are taken from the rows when present.
    """
    if fmt == "kafka":
        opts = _kafka_options(target)
        opts.setdefault("kafka.acks", "all")
        opts.setdefault("kafka.retries", "3")
        opts.setdefault("topic", topic)
        msgs.select(F.col("value").cast("binary").alias("value")).write.format("kafka").options(**opts).save()
        return
    cols = msgs.columns
    envelope = msgs.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        (F.col("partition") if "partition" in cols else F.lit(0)).cast("int").alias("partition"),
        (F.col("offset") if "offset" in cols else F.col("record_no")).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    envelope.write.format(fmt).mode("append").save(target)
