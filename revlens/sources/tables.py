"""Layer tables by path, in any format Spark can read and write.

Parquet is the tested path; ``delta`` works the same way where the Delta
connector is installed (it also supports replacing the schema on overwrite).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    """Location of a named table inside a folder of tables."""
    suffix = ".parquet" if fmt == "parquet" else ""
    return os.path.join(folder, f"{name}{suffix}")


def read_layer(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The latest snapshot of the table at ``path``."""
    return spark.read.format(fmt).load(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything lies at ``path``, in whatever store it names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def read_named(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """The table ``name`` inside ``folder``."""
    return read_layer(spark, table_path(folder, name, fmt), fmt)


def append_layer(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append the rows of ``df`` to the table at ``path``."""
    df.write.format(fmt).mode("append").save(path)


def write_report(spark: SparkSession, figures: dict, path: str) -> None:
    """Replace the job report at ``path``: a table with one (name, value) row per figure."""
    rows = [(str(name), None if value is None else float(value)) for name, value in figures.items()]
    overwrite_layer(spark.createDataFrame(rows, "name string, value double").coalesce(1), path)


def overwrite_layer(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None) -> None:
    """Replace the rows, and the schema, of the table at ``path``."""
    writer = df.write.format(fmt).mode("overwrite")
    if fmt == "delta":
        writer = writer.option("overwriteSchema", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
