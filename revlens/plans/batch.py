"""The whole batch job: topic to layers, statistics, features, models and a report."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import models as mo
from revlens.operators.features import with_terms
from revlens.plans.analysis import eda_statistics
from revlens.plans.features import build_feature_table
from revlens.plans.layers import run_layers
from revlens.plans.models import train_all
from revlens.session import fresh_folder, log, pin_utc
from revlens.sources.tables import overwrite_layer, read_layer, table_path


def run_batch(spark: SparkSession, topic_source, root: str, topic_fmt: str = "parquet", names=mo.MODEL_NAMES) -> dict:
    """Topic to Bronze, Silver and Gold, the statistics report, features and ranked models.

    Each stage reads the table the previous one wrote. A failure in the
    statistics is recorded in the report and the run goes on; other stages
    abort the run. The nested report is written as JSON under ``root``.
    """
    pin_utc(spark)
    paths = run_layers(spark, topic_source, root, topic_fmt=topic_fmt)
    bronze, silver, gold = (read_layer(spark, paths[k]) for k in ("bronze", "silver", "gold"))
    eda = eda_statistics(bronze, silver, gold)
    terms = os.path.join(root, "terms")
    overwrite_layer(with_terms(silver), terms)  # the feature table and the training features differ only in their weights
    counted = read_layer(spark, terms)
    features = build_feature_table(counted, os.path.join(root, "features"))
    trained = train_all(counted, os.path.join(root, "models"), os.path.join(root, "runs"), names=names)
    report = {
        "eda": eda,
        "features": {
            "vector_size": features["vector_size"],
            "class_weights": {str(k): v for k, v in features["class_weights"].items()},
        },
        "models": trained["report"]["models"],
        "best_model": trained["report"]["best_model"],
        "split": trained["report"]["split"],
    }
    text = json.dumps(report, default=str)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(
        os.path.join(root, "report")
    )
    log.info("batch report written under %s", root)
    return {"report": report, "json": text, "paths": paths}


def batch_report(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run the whole batch job over the topic and return its report as one nested row."""
    root = root or fresh_folder(spark, "batch")
    run_batch(spark, table_path(tables_dir, "review_topic"), root)
    return spark.read.json(os.path.join(root, "report"))
