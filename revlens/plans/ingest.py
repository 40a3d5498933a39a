"""Ingest jobs: the raw export to topic messages, and audits of the topic."""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.parsing import DECIMAL_PATTERN, NA_TOKENS, parse_message_time
from revlens.operators import ingest as ingest_ops
from revlens.operators import layers as layer_ops
from revlens.operators import messages as message_ops
from revlens.schemas import MESSAGE_FIELDS
from revlens.session import fresh_folder, pin_utc
from revlens.sources.export import read_review_export
from revlens.sources.tables import overwrite_layer, read_layer, read_named, table_exists, table_path, write_report
from revlens.sources.topic import publish_messages, read_topic_batch

# The time given to records without one when a query runs without a caller's
# value: fixed, so that repeated runs give the same rows.
FIXED_DEFAULT_TS = _dt.datetime(2024, 2, 1, tzinfo=_dt.timezone.utc)


def _export(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_review_export(spark, table_path(tables_dir, "review_csv"))


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_topic_batch(spark, table_path(tables_dir, "review_topic"))


def validate_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export record with ``accepted`` and its first failed check."""
    return ingest_ops.validate_reviews(_export(spark, tables_dir)).select(
        "record_no", "accepted", "reject_reason"
    )


def normalize_reviews(spark: SparkSession, tables_dir: str, default_ts=FIXED_DEFAULT_TS) -> DataFrame:
    """Typed message fields of every accepted export record."""
    return ingest_ops.normalize_reviews(
        ingest_ops.validate_reviews(_export(spark, tables_dir)), default_ts=default_ts
    )


def ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted, rejected, positive and negative counts of the export."""
    return ingest_ops.ingest_summary(ingest_ops.validate_reviews(_export(spark, tables_dir)))


def reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected export records per first failed check."""
    return ingest_ops.reject_counts(ingest_ops.validate_reviews(_export(spark, tables_dir)))


def take_reviews(spark: SparkSession, tables_dir: str, n: int = 10, default_ts=FIXED_DEFAULT_TS) -> DataFrame:
    """The first ``n`` accepted records in file order, normalised."""
    return ingest_ops.take_reviews(normalize_reviews(spark, tables_dir, default_ts), n)


def publish_export(
    spark: SparkSession,
    export_path: str,
    topic_target,
    export_fmt: str = "parquet",
    topic_fmt: str = "parquet",
    default_ts=None,
    n: int = 0,
    report_path: str | None = None,
):
    """The ingest job: validate and normalise the export, publish accepted records.

    Rejected records are skipped and counted. Returns the ingest summary row
    (as a dict) and writes it as a table to ``report_path`` if one is given;
    the messages land in ``topic_target`` with ``offset`` equal
    to the record's ``record_no`` on partition 0.
    """
    pin_utc(spark)
    validated = ingest_ops.validate_reviews(read_review_export(spark, export_path, export_fmt))
    normalized = ingest_ops.normalize_reviews(validated, default_ts=default_ts)
    messages = ingest_ops.to_messages(ingest_ops.take_reviews(normalized, n))
    publish_messages(messages.withColumn("offset", F.col("record_no")), topic_target, topic_fmt)
    summary = ingest_ops.ingest_summary(validated).first().asDict()
    if report_path:
        write_report(spark, summary, report_path)
    return summary


def csv_to_topic(
    spark: SparkSession, tables_dir: str, default_ts=FIXED_DEFAULT_TS, n: int = 0, root: str | None = None
) -> DataFrame:
    """Publish the export to a topic folder, with the ingest summary beside it, and read the messages back."""
    root = root or fresh_folder(spark, "review-topic")
    target, report = os.path.join(root, "topic"), os.path.join(root, "ingest_summary")
    publish_export(spark, table_path(tables_dir, "review_csv"), target, default_ts=default_ts, n=n, report_path=report)
    return read_topic_batch(spark, target).select(
        F.col("offset").alias("record_no"), F.col("value").cast("string").alias("value")
    )


def resume_ingest(
    spark: SparkSession, tables_dir: str, default_ts=FIXED_DEFAULT_TS, root: str | None = None
) -> DataFrame:
    """Publish the accepted records whose review neither the topic nor an earlier run under ``root`` holds."""
    target = os.path.join(root or fresh_folder(spark, "resumed"), "topic")
    published = message_ops.published_reviews(_topic(spark, tables_dir))
    normalized = normalize_reviews(spark, tables_dir, default_ts)
    if table_exists(spark, target):
        published = published.unionByName(message_ops.published_reviews(read_topic_batch(spark, target)))
    # written before it is published, so that a repeated task can't publish another set of records
    missing = os.path.join(fresh_folder(spark, "unpublished"), "records")
    overwrite_layer(ingest_ops.unpublished_reviews(normalized, published), missing)
    records = read_layer(spark, missing)
    messages = ingest_ops.to_messages(records)
    publish_messages(messages.withColumn("offset", F.col("record_no")), target)
    return records.select("record_no", "user_id", "app_id", "app_name", "review_text", "review_score", "review_votes")


def csv_to_gold(spark: SparkSession, tables_dir: str, default_ts=FIXED_DEFAULT_TS) -> DataFrame:
    """Daily positive and negative counts per app, straight from the raw export."""
    normalized = normalize_reviews(spark, tables_dir, default_ts)
    typed = normalized.withColumn("timestamp", parse_message_time(F.col("timestamp")))
    silver = layer_ops.to_silver(typed.select(*MESSAGE_FIELDS))
    return layer_ops.daily_stats(silver)


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic message decoded, identified by partition and offset."""
    return message_ops.decode_messages(_topic(spark, tables_dir))


def message_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per broker date, messages arriving more than a minute, an hour and a day after their event time."""
    return message_ops.message_lateness(message_ops.decode_messages(_topic(spark, tables_dir), keep_position=False))


def replayed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition and broker date, messages whose exact bytes were first seen at another position."""
    return message_ops.replayed_messages(_topic(spark, tables_dir))


def contract_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages with and without each required key."""
    return message_ops.contract_report(_topic(spark, tables_dir))


def topic_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End offsets and message counts per partition."""
    return message_ops.topic_volume(_topic(spark, tables_dir))


def topic_throughput(spark: SparkSession, tables_dir: str, seconds: int = 10) -> DataFrame:
    """Messages per interval of broker time."""
    return message_ops.topic_throughput(_topic(spark, tables_dir), seconds)


def silver_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed Silver-style review table."""
    pin_utc(spark)
    return read_named(spark, tables_dir, "silver_reviews")


def _sql_na(col: str) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)
    return f"({col} IS NULL OR {col} IN ({tokens}))"


def _sql_number(col: str) -> str:
    stripped = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN coalesce(regexp_full_match({col}, '{DECIMAL_PATTERN[1:-1]}'), false) "
        f"AND isfinite(TRY_CAST({stripped} AS DOUBLE)) THEN TRY_CAST({stripped} AS DOUBLE) END"
    )


_PARSED_EXPORT_SQL = f"""
    SELECT *,
        {_sql_na('app_id')} AS m_app_id, {_sql_na('app_name')} AS m_app_name,
        {_sql_na('review_text')} AS m_text, {_sql_na('review_score')} AS m_score,
        {_sql_na('review_votes')} AS m_votes, {_sql_na('timestamp_created')} AS m_time,
        {_sql_number('app_id')} AS d_app_id, {_sql_number('review_score')} AS d_score,
        {_sql_number('review_votes')} AS d_votes, {_sql_number('timestamp_created')} AS d_time
    FROM review_csv
"""

_VALIDATED_SQL = f"""
    SELECT *, CASE
        WHEN m_app_id THEN 'missing_app_id'
        WHEN m_app_name THEN 'missing_app_name'
        WHEN m_text THEN 'missing_review_text'
        WHEN m_score THEN 'missing_review_score'
        WHEN d_score IS NULL THEN 'bad_review_score'
        WHEN NOT m_votes AND d_votes IS NULL THEN 'bad_review_votes'
        WHEN d_app_id IS NULL THEN 'bad_app_id'
    END AS reject_reason
    FROM ({_PARSED_EXPORT_SQL})
"""

# Accept or reject each export record (DuckDB SQL over the review_csv table).
VALIDATE_REVIEWS_SQL = f"""
SELECT record_no, reject_reason IS NULL AS accepted, reject_reason FROM ({_VALIDATED_SQL})
"""

# Rejected records per first failed check.
REJECT_COUNTS_SQL = f"""
SELECT reject_reason, count(*) AS records FROM ({_VALIDATED_SQL})
WHERE reject_reason IS NOT NULL GROUP BY reject_reason
"""

_SCORE_SQL = "CASE WHEN trunc(d_score) IN (1, -1) THEN trunc(d_score) WHEN trunc(d_score) > 0 THEN 1 ELSE -1 END"

# Accepted, rejected, positive and negative counts and shares.
INGEST_SUMMARY_SQL = f"""
SELECT accepted, rejected, positive, negative,
    CASE WHEN accepted > 0 THEN 100.0 * positive / accepted ELSE 0.0 END AS positive_pct,
    CASE WHEN accepted > 0 THEN 100.0 * negative / accepted ELSE 0.0 END AS negative_pct
FROM (
    SELECT count(*) FILTER (WHERE reject_reason IS NULL) AS accepted,
        count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected,
        count(*) FILTER (WHERE reject_reason IS NULL AND {_SCORE_SQL} = 1) AS positive,
        count(*) FILTER (WHERE reject_reason IS NULL AND {_SCORE_SQL} = -1) AS negative
    FROM ({_VALIDATED_SQL})
)
"""

# Typed message fields of each accepted record, with the fixed default time.
NORMALIZE_REVIEWS_SQL = f"""
SELECT record_no,
    CASE WHEN m_time THEN '{FIXED_DEFAULT_TS.strftime("%Y-%m-%dT%H:%M:%S+00:00")}'
         WHEN d_time IS NOT NULL AND trunc(d_time) BETWEEN -62135596800 AND 253402300799
         THEN strftime(timezone('UTC', to_timestamp(trunc(d_time)::BIGINT)), '%Y-%m-%dT%H:%M:%S+00:00')
         ELSE timestamp_created END AS timestamp,
    'u_' || substr(md5(CAST(trunc(d_app_id)::BIGINT AS VARCHAR) || '|' || substr(review_text, 1, 500)), 1, 12) AS user_id,
    'steam_review' AS event_type,
    trunc(d_app_id)::BIGINT AS app_id,
    app_name,
    substr(review_text, 1, 500) AS review_text,
    CAST({_SCORE_SQL} AS INTEGER) AS review_score,
    CASE WHEN m_votes THEN 0 ELSE trunc(d_votes)::BIGINT END AS review_votes
FROM ({_VALIDATED_SQL})
WHERE reject_reason IS NULL
"""

# Largest offset + 1 and messages per topic partition.
TOPIC_VOLUME_SQL = """
SELECT topic, "partition", max("offset") + 1 AS end_offset, count(*) AS messages
FROM review_topic GROUP BY topic, "partition"
"""

# Messages per partition and broker date, and those whose bytes were first seen at another position.
REPLAYED_MESSAGES_SQL = """
WITH f AS (
    SELECT *,
        first_value("timestamp") OVER w AS f_ts, first_value("partition") OVER w AS f_p,
        first_value("offset") OVER w AS f_o, count(*) OVER (PARTITION BY value) AS copies
    FROM review_topic
    WINDOW w AS (PARTITION BY value ORDER BY "timestamp" NULLS FIRST, "partition" NULLS FIRST, "offset" NULLS FIRST
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
), r AS (
    SELECT *, value IS NOT NULL AND copies > 1 AND ("partition" != f_p OR "offset" != f_o) AS is_replay FROM f
)
SELECT "partition", CAST(timezone('UTC', "timestamp") AS DATE) AS broker_date, count(*) AS messages,
    count(*) FILTER (WHERE is_replay) AS replays,
    max(CASE WHEN is_replay THEN (epoch_us("timestamp") - epoch_us(f_ts)) / 1000000.0 END) AS max_gap_seconds
FROM r GROUP BY 1, 2
"""

# Messages per epoch-aligned 10-second interval of broker time.
TOPIC_THROUGHPUT_SQL = """
SELECT to_timestamp(w) AS window_start, to_timestamp(w + 10) AS window_end,
    count(*) AS messages, count(*) / 10.0 AS per_second
FROM (SELECT CAST(floor(epoch("timestamp") / 10) * 10 AS BIGINT) AS w FROM review_topic)
GROUP BY w
"""
