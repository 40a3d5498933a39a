"""Review volume over time: calendar fields, daily/hourly/weekly counts, trends.

Counts are grouped aggregates. The trailing means run over one row per
observed day (a few thousand rows even for decades of data), so an
unpartitioned window over that small, already aggregated input is safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.calendar import day_name, hour_of_day, review_date, week_start

TREND_ROWS = 7


def with_calendar(df: DataFrame) -> DataFrame:
    """UTC date, hour, weekday name and week start (Monday) of each row."""
    ts = F.col("timestamp")
    return df.select(
        "user_id",
        "timestamp",
        review_date(ts).alias("review_date"),
        hour_of_day(ts).alias("hour"),
        day_name(ts).alias("day_name"),
        week_start(ts).alias("week_start"),
    )


def _counts_by(df: DataFrame, key, name: str) -> DataFrame:
    return (
        df.filter(F.col("timestamp").isNotNull())
        .groupBy(key.alias(name))
        .agg(F.count(F.lit(1)).alias("reviews"))
    )


def daily_counts(silver: DataFrame) -> DataFrame:
    """Reviews per observed UTC date."""
    return _counts_by(silver, review_date(F.col("timestamp")), "review_date")


def hourly_counts(silver: DataFrame) -> DataFrame:
    """Reviews per observed UTC hour of day."""
    return _counts_by(silver, hour_of_day(F.col("timestamp")), "hour")


def weekly_counts(silver: DataFrame) -> DataFrame:
    """Reviews per observed week, named by its Monday."""
    return _counts_by(silver, week_start(F.col("timestamp")), "week_start")


def daily_sentiment(gold: DataFrame) -> DataFrame:
    """Positive and negative reviews per date across apps (null date left out)."""
    return (
        gold.filter(F.col("review_date").isNotNull())
        .groupBy("review_date")
        .agg(
            F.sum("positive_count").cast("bigint").alias("positive"),
            F.sum("negative_count").cast("bigint").alias("negative"),
        )
    )


def _trailing(n: int):
    return Window.orderBy("review_date").rowsBetween(-(n - 1), Window.currentRow)


def volume_trend(daily: DataFrame, n: int = TREND_ROWS) -> DataFrame:
    """Daily counts with a trailing ``n``-row mean, null until ``n`` rows are seen."""
    w = _trailing(n)
    return daily.select(
        "review_date",
        "reviews",
        F.when(F.count(F.lit(1)).over(w) == n, F.avg("reviews").over(w)).alias("rolling_mean"),
    )


def sentiment_trend(daily: DataFrame, n: int = TREND_ROWS) -> DataFrame:
    """Daily positive and negative counts with trailing means over up to ``n`` rows."""
    w = _trailing(n)
    return daily.select(
        "review_date",
        "positive",
        "negative",
        F.avg("positive").over(w).alias("positive_ma"),
        F.avg("negative").over(w).alias("negative_ma"),
    )


def peak_hour(hourly: DataFrame) -> DataFrame:
    """The busiest hour and its count; the earliest hour wins a tie."""
    return hourly.orderBy(F.desc("reviews"), F.asc("hour")).limit(1)


def top_app_days(gold: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` Gold rows with the most reviews (ties broken by the group key)."""
    return gold.orderBy(
        F.desc("total_reviews"), F.asc("review_date"), F.asc("app_id"), F.asc("app_name")
    ).limit(k)


def app_daily_sentiment(silver: DataFrame, days: int = TREND_ROWS) -> DataFrame:
    """Per app and UTC date: reviews, positives, positive share and its trailing ``days``-day share.

    The trailing share pools the app's reviews of the ``days`` calendar days
    ending at the date (missing days count as no reviews), so a quiet day does
    not weigh as much as a busy one. Rows without a time are left out.

    Rows are first aggregated to one per (app, date), so even an app holding
    a large share of all reviews adds only one row per day to its window
    partition; the window never sees raw reviews.
    """
    per_day = (
        silver.filter(F.col("timestamp").isNotNull())
        .groupBy("app_id", "app_name", review_date(F.col("timestamp")).alias("review_date"))
        .agg(F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("label") == 1).alias("positive"))
    )
    day_no = F.unix_date(F.col("review_date"))
    w = Window.partitionBy("app_id", "app_name").orderBy(day_no).rangeBetween(-(days - 1), Window.currentRow)
    return per_day.select(
        "app_id",
        "app_name",
        "review_date",
        "reviews",
        "positive",
        (F.col("positive") / F.col("reviews")).alias("positive_share"),
        F.sum("reviews").over(w).alias("reviews_window"),
        (F.sum("positive").over(w) / F.sum("reviews").over(w)).alias("positive_share_window"),
    )
