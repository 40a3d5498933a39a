"""Session helpers shared by all jobs."""

from __future__ import annotations

import logging
import os
import shutil
import tempfile
import uuid
from functools import lru_cache
from pathlib import Path

from pyspark.sql import SparkSession

UTC = "UTC"
log = logging.getLogger("revlens")


def pin_utc(spark: SparkSession) -> SparkSession:
    """Interpret and render every timestamp in UTC.

    Review times are UTC on the wire; dates, hours and week starts are only
    well defined when the session zone is pinned.
    """
    spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Every executor must reach it, so a machine-local folder is only chosen
    (and then recorded in the session) when Spark runs in local mode and
    nothing is configured. On a cluster an unset value is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        base = tempfile.mkdtemp(prefix="revlens-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", base)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint folder, for one run's tables."""
    return os.path.join(checkpoint_root(spark).rstrip("/"), f"{purpose}-{uuid.uuid4().hex}")


@lru_cache(maxsize=8)
def _ship(application: str, context) -> None:
    package = Path(__file__).resolve().parent
    archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='revlens-code-')}/revlens", "zip", package.parent, package.name)
    context.addPyFile(archive)


def share_package(spark: SparkSession) -> None:
    """Have this package at hand on executors that don't have it installed."""
    _ship(spark.sparkContext.applicationId, spark.sparkContext)
