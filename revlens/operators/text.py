"""Word statistics and app rankings over review texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.text import WORD_STOP_WORDS, word_runs


def word_tokens(df: DataFrame, stop_words=WORD_STOP_WORDS, min_len: int = 3) -> DataFrame:
    """Content words of each review: letter runs of ``min_len``+, stop words removed."""
    return df.select("user_id", "label", word_runs(F.col("review_text"), stop_words, min_len).alias("tokens"))


def top_words(silver: DataFrame, k: int = 20, stop_words=WORD_STOP_WORDS, min_len: int = 3) -> DataFrame:
    """The ``k`` most frequent content words per label, counting occurrences.

    Counts are a partially aggregated ``explode`` + ``groupBy``; the per-label
    top-k is a ``row_number`` filter, which Spark plans as a group limit that
    also runs before the shuffle.
    """
    words = silver.select("label", F.explode(word_runs(F.col("review_text"), stop_words, min_len)).alias("token"))
    counts = words.groupBy("label", "token").agg(F.count(F.lit(1)).alias("occurrences"))
    w = Window.partitionBy("label").orderBy(F.desc("occurrences"), F.asc("token"))
    return counts.withColumn("__rank", F.row_number().over(w)).filter(F.col("__rank") <= k).drop("__rank")


def top_apps(silver: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` app names with the most reviews (null names left out)."""
    return (
        silver.filter(F.col("app_name").isNotNull())
        .groupBy("app_name")
        .agg(F.count(F.lit(1)).alias("reviews"))
        .orderBy(F.desc("reviews"), F.asc("app_name"))
        .limit(k)
    )


def top_apps_sentiment(silver: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` app names by reviews, with positive and negative counts."""
    return (
        silver.filter(F.col("app_name").isNotNull())
        .groupBy("app_name")
        .agg(F.count(F.lit(1)).alias("total"), F.sum("label").cast("bigint").alias("positive"))
        .select("app_name", "total", "positive", (F.col("total") - F.col("positive")).alias("negative"))
        .orderBy(F.desc("total"), F.asc("app_name"))
        .limit(k)
    )
