"""Batch layer jobs: the topic to Bronze, Silver and Gold tables.

Each layer is written once and the next one reads the written table, so the
topic is scanned once per run and every layer's lineage is cut at a table in
the shared folder (a lost executor only redoes the current layer).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import layers as layer_ops
from revlens.operators import messages as message_ops
from revlens.plans.ingest import _topic, silver_table
from revlens.session import fresh_folder, pin_utc
from revlens.sources.snapshots import SnapshotWriter, read_snapshot, snapshot_exists
from revlens.sources.tables import overwrite_layer, read_layer, table_path, write_report
from revlens.sources.topic import read_topic_batch

LAYERS = ("bronze", "silver", "gold")


def layer_paths(root: str, fmt: str = "parquet") -> dict:
    """Where a run keeps its Bronze, Silver and Gold tables."""
    return {name: os.path.join(root, name) for name in LAYERS}


def write_bronze(spark: SparkSession, topic_source, root: str, fmt: str = "parquet", topic_fmt: str = "parquet") -> str:
    """Read the whole topic once, decode it and replace the Bronze table."""
    pin_utc(spark)
    bronze = layer_ops.to_bronze(message_ops.decode_messages(read_topic_batch(spark, topic_source, topic_fmt)))
    path = layer_paths(root)["bronze"]
    overwrite_layer(bronze, path, fmt)
    return path


def write_silver(spark: SparkSession, bronze_path: str, root: str, fmt: str = "parquet") -> str:
    """Filter, deduplicate and label Bronze into a replaced Silver table."""
    silver = layer_ops.to_silver(read_layer(spark, bronze_path, fmt))
    path = layer_paths(root)["silver"]
    overwrite_layer(silver, path, fmt)
    return path


def write_gold(spark: SparkSession, silver_path: str, root: str, fmt: str = "parquet") -> str:
    """Daily statistics of Silver into a replaced Gold table."""
    gold = layer_ops.daily_stats(read_layer(spark, silver_path, fmt))
    path = layer_paths(root)["gold"]
    overwrite_layer(gold, path, fmt)
    return path


def run_layers(spark: SparkSession, topic_source, root: str, fmt: str = "parquet", topic_fmt: str = "parquet") -> dict:
    """Bronze, then Silver from Bronze, then Gold from Silver; the layer counts go to the report table ``layer_counts``."""
    bronze = write_bronze(spark, topic_source, root, fmt, topic_fmt)
    silver = write_silver(spark, bronze, root, fmt)
    gold = write_gold(spark, silver, root, fmt)
    paths = {"bronze": bronze, "silver": silver, "gold": gold}
    counts = {name: read_layer(spark, path, fmt).count() for name, path in paths.items()}
    write_report(spark, counts, os.path.join(root, "layer_counts"))
    return paths


def batch_bronze(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The Bronze table a bounded read of the whole topic leaves."""
    root = root or fresh_folder(spark, "layers")
    return read_layer(spark, write_bronze(spark, table_path(tables_dir, "review_topic"), root))


def filter_reviews(spark: SparkSession, tables_dir: str, min_chars: int = layer_ops.MIN_TEXT_CHARS) -> DataFrame:
    """Decoded topic messages fit for Silver."""
    return layer_ops.filter_reviews(message_ops.decode_messages(_topic(spark, tables_dir)), min_chars)


def dedup_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (app_id, review_text) of the landed review table."""
    return layer_ops.dedup_reviews(silver_table(spark, tables_dir))


def batch_silver(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The Silver table built from the whole topic."""
    pin_utc(spark)
    root = root or fresh_folder(spark, "layers")
    decoded = message_ops.decode_messages(_topic(spark, tables_dir), keep_position=False)
    path = layer_paths(root)["silver"]
    overwrite_layer(layer_ops.to_silver(decoded), path)
    return read_layer(spark, path)


def merge_silver(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load the topic's reviews into the landed Silver table, each review once.

    The result is a snapshot table under ``root``. If there is one from an
    earlier load, the topic is merged into that instead of the landed table.
    """
    path = layer_paths(root or fresh_folder(spark, "merged"))["silver"]
    landed = read_snapshot(spark, path) if snapshot_exists(spark, path) else silver_table(spark, tables_dir)
    decoded = message_ops.decode_messages(_topic(spark, tables_dir), keep_position=False)
    arrived = layer_ops.label_reviews(layer_ops.filter_reviews(decoded))
    SnapshotWriter(path).write(layer_ops.merge_reviews(landed, arrived))
    return read_snapshot(spark, path)


def quarantine_messages(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Messages that cleaning drops, written to a quarantine table with their reason and original bytes."""
    path = os.path.join(root or fresh_folder(spark, "quarantine"), "quarantine")
    overwrite_layer(message_ops.quarantined(_topic(spark, tables_dir)), path)
    return read_layer(spark, path)


def daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold daily statistics of the landed review table."""
    return layer_ops.daily_stats(silver_table(spark, tables_dir))


def batch_layers(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Topic to Bronze, Silver and Gold in one run; returns Gold."""
    root = root or fresh_folder(spark, "layers")
    paths = run_layers(spark, table_path(tables_dir, "review_topic"), root)
    return read_layer(spark, paths["gold"])


def layer_counts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Row counts of the three layers a batch run builds."""
    root = root or fresh_folder(spark, "layers")
    run_layers(spark, table_path(tables_dir, "review_topic"), root)
    report = read_layer(spark, os.path.join(root, "layer_counts"))
    return report.select(F.col("name").alias("layer"), F.col("value").cast("bigint").alias("row_count"))


# Gold daily statistics of the landed review table (DuckDB SQL).
DAILY_STATS_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS review_date, app_id, app_name,
    count(*) AS total_reviews,
    count(*) FILTER (WHERE label = 1) AS positive_count,
    count(*) FILTER (WHERE label = 0) AS negative_count
FROM silver_reviews GROUP BY ALL
"""
