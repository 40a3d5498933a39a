"""Feature queries and the Gold feature table job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import features as fe
from revlens.plans.ingest import silver_table
from revlens.session import fresh_folder
from revlens.sources.tables import overwrite_layer, read_layer, write_report

FEATURE_TABLE_COLUMNS = (
    "app_id",
    "app_name",
    "user_id",
    "timestamp",
    "label",
    *fe.TEXT_FEATURES,
    "features",
    "classWeight",
)


def text_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five style features of every review."""
    return fe.text_features(silver_table(spark, tables_dir)).select("user_id", "label", *fe.TEXT_FEATURES)


def tokenize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model tokens of every review."""
    return fe.tokenize(silver_table(spark, tables_dir)).select("user_id", "label", "tokens")


def hashed_tf(spark: SparkSession, tables_dir: str, num_features: int = fe.NUM_HASH_FEATURES) -> DataFrame:
    """Long-form term counts per review and bucket."""
    tf = fe.hashed_tf(silver_table(spark, tables_dir), num_features)
    return fe.sparse_entries(tf, "tf", ["user_id"], "bucket", "tf")


def tf_idf(spark: SparkSession, tables_dir: str, min_doc_freq: int = fe.MIN_DOC_FREQ) -> DataFrame:
    """Long-form TF-IDF weights per review and bucket, IDF fitted on the whole table."""
    weighted = fe.tf_idf(silver_table(spark, tables_dir), min_doc_freq)
    return fe.sparse_entries(weighted, "tfidf", ["user_id"], "bucket", "tfidf")


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balancing weight per label over all rows."""
    return fe.class_weights(silver_table(spark, tables_dir))


def split_train_test(spark: SparkSession, tables_dir: str, train: float = 0.8, seed: int = 42) -> DataFrame:
    """Every review tagged 'train' or 'test' by a seeded hash."""
    silver = silver_table(spark, tables_dir)
    return silver.select("user_id", "label", fe.split_column(silver, train, seed).alias("split"))


def build_feature_table(silver: DataFrame, path: str, fmt: str = "parquet") -> dict:
    """Fit TF-IDF on ``silver``, assemble, weight and replace the feature table.

    The vector keeps its slot names in the column metadata. Returns the
    vector size and the class weights (a row per class), and writes them as a
    report table beside the features, at ``<path>_report``.
    """
    model = fe.fit_features(silver, with_clipped=False)
    assembled = fe.apply_features(model, silver)
    weighted = fe.with_class_weights(assembled, fit_on=fe.assembled_labels(silver))
    overwrite_layer(weighted.select(*FEATURE_TABLE_COLUMNS), path, fmt)
    stored = read_layer(silver.sparkSession, path, fmt)
    weights = {r["label"]: r["classWeight"] for r in stored.groupBy("label").agg(F.first("classWeight").alias("classWeight")).collect()}
    report = {"vector_size": fe.FEATURE_WIDTH, "class_weights": weights}
    figures = {"vector_size": fe.FEATURE_WIDTH} | {f"class_weight_{label}": weight for label, weight in weights.items()}
    write_report(silver.sparkSession, figures, f"{path}_report")
    return report


def feature_table(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The Gold feature table of the landed reviews, written and read back."""
    root = root or fresh_folder(spark, "features")
    path = os.path.join(root, "features")
    build_feature_table(silver_table(spark, tables_dir), path)
    return read_layer(spark, path)


# Class weights over all rows (DuckDB SQL over silver_reviews).
CLASS_WEIGHTS_SQL = """
SELECT label, count(*) AS rows,
    (SELECT count(*) FROM silver_reviews) / ((SELECT count(DISTINCT label) FROM silver_reviews) * count(*))::DOUBLE
        AS weight
FROM silver_reviews GROUP BY label
"""
