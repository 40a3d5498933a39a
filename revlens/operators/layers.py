"""Bronze, Silver and Gold: filtering, deduplication, labelling, daily stats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.calendar import review_date
from revlens.schemas import BRONZE_COLUMNS, MESSAGE_FIELDS, SILVER_COLUMNS

DEDUP_KEYS = ("app_id", "review_text")
MIN_TEXT_CHARS = 10


def to_bronze(decoded: DataFrame) -> DataFrame:
    """The Bronze projection: eight message fields and the broker time."""
    return decoded.select(*BRONZE_COLUMNS)


def has_text(min_chars: int = MIN_TEXT_CHARS) -> Column:
    """Whether ``review_text`` has ``min_chars``+ characters once U+0020 is trimmed (never null)."""
    text = F.col("review_text")
    return text.isNotNull() & (F.length(F.trim(text)) >= min_chars)


def filter_reviews(df: DataFrame, min_chars: int = MIN_TEXT_CHARS) -> DataFrame:
    """Keep rows with enough text and score 1 or -1."""
    return df.filter(has_text(min_chars) & F.col("review_score").isin(1, -1))


def dedup_reviews(df: DataFrame, keys=DEDUP_KEYS, first: Column | None = None) -> DataFrame:
    """One whole row per exact key; the survivor is deterministic.

    The lowest ``first`` wins if given, then the earliest ``timestamp`` (nulls
    last), then the lowest score, votes and app name. Written as a grouped
    ``min_by`` rather than a window so Spark combines copies map-side before
    the shuffle: a key with very many copies costs one partial row per map
    task, not one huge sorted group.
    """
    cols = df.columns
    order = F.struct(
        *([] if first is None else [first]),
        F.col("timestamp").isNull(),
        F.col("timestamp"),
        *[F.col(c) for c in ("review_score", "review_votes", "app_name", "user_id") if c in cols],
    )
    return (
        df.groupBy(*keys)
        .agg(F.min_by(F.struct(*[F.col(c) for c in cols]), order).alias("r"))
        .select(*[F.col(f"r.{c}").alias(c) for c in cols])
    )


def merge_reviews(landed: DataFrame, new: DataFrame) -> DataFrame:
    """The Silver table after a load: every key of either side once.

    A key that had landed keeps one of its landed rows, unchanged, so loading
    the same rows again changes nothing. Null app ids match each other.
    """
    columns = list(SILVER_COLUMNS)
    both = landed.select(*columns, F.lit(0).alias("__load")).unionByName(new.select(*columns, F.lit(1).alias("__load")))
    return dedup_reviews(both, first=F.col("__load")).select(*columns)


def label_reviews(df: DataFrame) -> DataFrame:
    """``label`` = 1 when the score is 1, else 0; the nine Silver columns."""
    return df.select(
        *MESSAGE_FIELDS, F.when(F.col("review_score") == 1, 1).otherwise(0).alias("label")
    ).select(*SILVER_COLUMNS)


def to_silver(decoded: DataFrame, min_chars: int = MIN_TEXT_CHARS) -> DataFrame:
    """Filter, then deduplicate, then label (the filter must come first)."""
    kept = filter_reviews(decoded, min_chars).select(*MESSAGE_FIELDS)
    return label_reviews(dedup_reviews(kept))


def daily_stats(silver: DataFrame) -> DataFrame:
    """Total, positive and negative reviews per UTC date, app id and app name."""
    return silver.groupBy(
        review_date(F.col("timestamp")).alias("review_date"), "app_id", "app_name"
    ).agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.count_if(F.col("label") == 1).alias("positive_count"),
        F.count_if(F.col("label") == 0).alias("negative_count"),
    )
