"""Exploratory statistics of the review table, as queries over a table folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from revlens.functions.text import WORD_STOP_WORDS
from revlens.operators import complaints
from revlens.operators import distributions as dist
from revlens.operators import layers as layer_ops
from revlens.operators import profile, reception, similarity
from revlens.operators import text as text_ops
from revlens.operators import themes
from revlens.operators import timeseries as ts
from revlens.operators.features import text_features as text_feature_columns
from revlens.operators.features import TEXT_FEATURES
from revlens.plans.ingest import _topic, silver_table
from revlens.session import fresh_folder, log
from revlens.sources.tables import overwrite_layer, read_layer


def overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct apps, first and last review time."""
    return profile.overview(silver_table(spark, tables_dir))


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and percent per label."""
    return profile.class_distribution(silver_table(spark, tables_dir))


def class_imbalance(spark: SparkSession, tables_dir: str, threshold: float = 2.0) -> DataFrame:
    """Majority to minority ratio and its flag."""
    return profile.class_imbalance(silver_table(spark, tables_dir), threshold)


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of app_id, review_score and review_votes."""
    return profile.describe_numeric(silver_table(spark, tables_dir))


def describe_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, distinct, top value and frequency of the text columns."""
    return profile.describe_categorical(silver_table(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count and percent per column."""
    return profile.null_profile(silver_table(spark, tables_dir))


def null_mask_sample(spark: SparkSession, tables_dir: str, n: int = 2000, seed: int = 42) -> DataFrame:
    """Missing-value flags of a seeded sample of rows."""
    return profile.null_mask_sample(silver_table(spark, tables_dir), n, seed)


def eda_statistics(bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> dict:
    """The statistics report as a dict; a failure is recorded and the run goes on."""
    try:
        row = profile.eda_report(bronze, silver, gold).first()
        return {"ok": True, **row.asDict()}
    except Exception as exc:  # the report records any statistics failure
        log.warning("statistics failed: %s", exc)
        return {"ok": False, "error": f"{type(exc).__name__}: {exc}"}


def eda_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row report over Bronze (the topic), Silver and Gold (daily stats of Silver)."""
    silver = silver_table(spark, tables_dir)
    return profile.eda_report(_topic(spark, tables_dir), silver, layer_ops.daily_stats(silver))


def with_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC date, hour, weekday name and week start of each review."""
    return ts.with_calendar(silver_table(spark, tables_dir))


def feature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, std, min and max of the label and the five text features."""
    feats = text_feature_columns(silver_table(spark, tables_dir))
    return profile.feature_summary(feats, ("label",) + TEXT_FEATURES)


def word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content words of each review."""
    return text_ops.word_tokens(silver_table(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Most frequent content words per label."""
    return text_ops.top_words(silver_table(spark, tables_dir), k)


def app_complaints(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per app, the words that set its negative reviews apart from those of the other apps."""
    return complaints.app_complaints(silver_table(spark, tables_dir), k)


def similar_apps(spark: SparkSession, tables_dir: str, k: int = 10, min_doc_freq: int = 5) -> DataFrame:
    """Per app, the other apps whose reviews use the most similar words."""
    return similarity.similar_apps(silver_table(spark, tables_dir), k, min_doc_freq)


def review_bombs(spark: SparkSession, tables_dir: str, max_days: int = 7) -> DataFrame:
    """Per app, the days in which its negative reviews most exceeded their usual share."""
    return reception.review_bombs(silver_table(spark, tables_dir), max_days)


def app_scorecard(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the Gold table that ranks apps by their reception, with their most helpful reviews."""
    path = os.path.join(root or fresh_folder(spark, "scorecard"), "app_scorecard")
    overwrite_layer(reception.app_scorecard(silver_table(spark, tables_dir)), path)
    return read_layer(spark, path)


def review_themes(
    spark: SparkSession, tables_dir: str, k: int = 10, min_doc_freq: int = 5, root: str | None = None
) -> DataFrame:
    """Words of every theme that the reviews hold; each review's themes are written to ``review_themes`` under ``root``."""
    silver = silver_table(spark, tables_dir)
    model = themes.fit_themes(silver, k, min_doc_freq)
    if model is None:
        return spark.createDataFrame([], "theme int, word string, weight double")
    overwrite_layer(themes.review_themes(model, silver), os.path.join(root or fresh_folder(spark, "themes"), "review_themes"))
    return themes.theme_words(model)


def top_apps(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """App names with the most reviews."""
    return text_ops.top_apps(silver_table(spark, tables_dir), k)


def top_apps_sentiment(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Top app names with positive and negative counts."""
    return text_ops.top_apps_sentiment(silver_table(spark, tables_dir), k)


def daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per UTC date."""
    return ts.daily_counts(silver_table(spark, tables_dir))


def hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per UTC hour of day."""
    return ts.hourly_counts(silver_table(spark, tables_dir))


def weekly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per week, named by its Monday."""
    return ts.weekly_counts(silver_table(spark, tables_dir))


def daily_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive and negative reviews per date, from Gold."""
    return ts.daily_sentiment(layer_ops.daily_stats(silver_table(spark, tables_dir)))


def volume_trend(spark: SparkSession, tables_dir: str, n: int = 7) -> DataFrame:
    """Daily counts with a trailing n-row mean."""
    return ts.volume_trend(daily_counts(spark, tables_dir), n)


def sentiment_trend(spark: SparkSession, tables_dir: str, n: int = 7) -> DataFrame:
    """Daily sentiment with trailing n-row means."""
    return ts.sentiment_trend(daily_sentiment(spark, tables_dir), n)


def app_daily_sentiment_share(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Per app and date, the positive share of reviews and its trailing ``days``-day share."""
    return ts.app_daily_sentiment(silver_table(spark, tables_dir), days)


def peak_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest UTC hour."""
    return ts.peak_hour(hourly_counts(spark, tables_dir))


def top_app_days(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Gold rows with the most reviews."""
    return ts.top_app_days(layer_ops.daily_stats(silver_table(spark, tables_dir)), k)


def length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, median, p99 and max text length."""
    return dist.length_stats(silver_table(spark, tables_dir))


def approx_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length summary with approximate quantiles."""
    return dist.approx_length_stats(silver_table(spark, tables_dir))


def length_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length mean, median and std per label."""
    return dist.length_by_class(silver_table(spark, tables_dir))


def vote_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vote mean, median, max and zero share."""
    return dist.vote_stats(silver_table(spark, tables_dir))


def votes_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean votes per label."""
    return dist.votes_by_class(silver_table(spark, tables_dir))


def length_histogram(spark: SparkSession, tables_dir: str, bins: int = 100) -> DataFrame:
    """Histogram of text lengths."""
    return dist.length_histogram(silver_table(spark, tables_dir), bins)


def vote_histogram(spark: SparkSession, tables_dir: str, bins: int = 100) -> DataFrame:
    """Histogram of positive vote counts."""
    return dist.vote_histogram(silver_table(spark, tables_dir), bins)


def density_by_class(spark: SparkSession, tables_dir: str, bins: int = 80, clip: float = 0.99) -> DataFrame:
    """Per-label density histograms of clipped lengths."""
    return dist.density_by_class(silver_table(spark, tables_dir), bins, clip)


def kde_by_class(spark: SparkSession, tables_dir: str, points: int = 300, clip: float = 0.99) -> DataFrame:
    """Per-label kernel density of clipped lengths."""
    return dist.kde_by_class(silver_table(spark, tables_dir), points, clip)


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot figures of votes per label."""
    return dist.box_stats(silver_table(spark, tables_dir))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlations of app id, score, votes and text length."""
    return dist.correlation_matrix(dist.with_text_length(silver_table(spark, tables_dir)))


def point_biserial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of score and votes with its t-test."""
    return dist.point_biserial(silver_table(spark, tables_dir))


_UTC_TS = "timezone('UTC', \"timestamp\")"
_LEN = "coalesce(length(review_text), 0)"

# Headline figures (DuckDB SQL over silver_reviews).
OVERVIEW_SQL = """
SELECT count(*) AS reviews, count(DISTINCT app_name) AS distinct_apps,
    min("timestamp") AS first_review, max("timestamp") AS last_review
FROM silver_reviews
"""

# Rows and percent per label.
CLASS_DISTRIBUTION_SQL = """
SELECT label, count(*) AS reviews, 100.0 * count(*) / (SELECT count(*) FROM silver_reviews) AS percent
FROM silver_reviews GROUP BY label
"""

# Majority to minority ratio.
CLASS_IMBALANCE_SQL = """
SELECT positives, negatives,
    greatest(positives, negatives) / greatest(least(positives, negatives), 1)::DOUBLE AS ratio,
    greatest(positives, negatives) / greatest(least(positives, negatives), 1)::DOUBLE > 2
        OR least(positives, negatives) = 0 AS imbalanced
FROM (SELECT count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives
      FROM silver_reviews)
"""

DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}::DOUBLE) AS mean,
        stddev_samp({c}::DOUBLE) AS std, min({c})::DOUBLE AS min,
        quantile_cont({c}::DOUBLE, 0.25) AS p25, quantile_cont({c}::DOUBLE, 0.5) AS p50,
        quantile_cont({c}::DOUBLE, 0.75) AS p75, max({c})::DOUBLE AS max FROM silver_reviews"""
    for c in ("app_id", "review_score", "review_votes")
)

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE "{c}" IS NULL) AS null_count,
        CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE "{c}" IS NULL) / count(*) ELSE 0.0 END
        AS null_pct FROM silver_reviews"""
    for c in (
        "timestamp", "user_id", "event_type", "app_id", "app_name",
        "review_text", "review_score", "review_votes", "label",
    )
)

WITH_CALENDAR_SQL = f"""
SELECT user_id, "timestamp", CAST({_UTC_TS} AS DATE) AS review_date, CAST(hour({_UTC_TS}) AS INTEGER) AS hour,
    dayname({_UTC_TS}) AS day_name, CAST(date_trunc('week', {_UTC_TS}) AS DATE) AS week_start
FROM silver_reviews
"""

DAILY_COUNTS_SQL = f"""
SELECT CAST({_UTC_TS} AS DATE) AS review_date, count(*) AS reviews
FROM silver_reviews WHERE "timestamp" IS NOT NULL GROUP BY 1
"""

HOURLY_COUNTS_SQL = f"""
SELECT CAST(hour({_UTC_TS}) AS INTEGER) AS hour, count(*) AS reviews
FROM silver_reviews WHERE "timestamp" IS NOT NULL GROUP BY 1
"""

WEEKLY_COUNTS_SQL = f"""
SELECT CAST(date_trunc('week', {_UTC_TS}) AS DATE) AS week_start, count(*) AS reviews
FROM silver_reviews WHERE "timestamp" IS NOT NULL GROUP BY 1
"""

DAILY_SENTIMENT_SQL = f"""
SELECT CAST({_UTC_TS} AS DATE) AS review_date,
    count(*) FILTER (WHERE label = 1) AS positive, count(*) FILTER (WHERE label = 0) AS negative
FROM silver_reviews WHERE "timestamp" IS NOT NULL GROUP BY 1
"""

VOLUME_TREND_SQL = f"""
SELECT review_date, reviews,
    CASE WHEN count(*) OVER w = 7 THEN avg(reviews) OVER w END AS rolling_mean
FROM ({DAILY_COUNTS_SQL})
WINDOW w AS (ORDER BY review_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

SENTIMENT_TREND_SQL = f"""
SELECT review_date, positive, negative, avg(positive) OVER w AS positive_ma, avg(negative) OVER w AS negative_ma
FROM ({DAILY_SENTIMENT_SQL})
WINDOW w AS (ORDER BY review_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

APP_DAILY_SENTIMENT_SHARE_SQL = f"""
WITH per_day AS (
    SELECT app_id, app_name, CAST({_UTC_TS} AS DATE) AS review_date,
        count(*) AS reviews, count(*) FILTER (WHERE label = 1) AS positive
    FROM silver_reviews WHERE "timestamp" IS NOT NULL GROUP BY 1, 2, 3
)
SELECT app_id, app_name, review_date, reviews, positive, positive / reviews AS positive_share,
    sum(reviews) OVER w AS reviews_window, sum(positive) OVER w / sum(reviews) OVER w AS positive_share_window
FROM per_day
WINDOW w AS (PARTITION BY app_id, app_name ORDER BY review_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

PEAK_HOUR_SQL = f"SELECT hour, reviews FROM ({HOURLY_COUNTS_SQL}) ORDER BY reviews DESC, hour LIMIT 1"

LENGTH_STATS_SQL = f"""
SELECT avg({_LEN}) AS mean_length, quantile_cont({_LEN}, 0.5) AS median_length,
    quantile_cont({_LEN}, 0.99) AS p99_length, max({_LEN})::BIGINT AS max_length
FROM silver_reviews
"""

LENGTH_BY_CLASS_SQL = f"""
SELECT label, avg({_LEN}) AS mean_length, quantile_cont({_LEN}, 0.5) AS median_length,
    stddev_samp({_LEN}) AS std_length
FROM silver_reviews GROUP BY label
"""

VOTE_STATS_SQL = """
SELECT avg(review_votes) AS mean_votes, quantile_cont(review_votes, 0.5) AS median_votes,
    max(review_votes) AS max_votes, 100.0 * count(*) FILTER (WHERE review_votes = 0) / count(*) AS zero_pct
FROM silver_reviews
"""

VOTES_BY_CLASS_SQL = "SELECT label, avg(review_votes) AS mean_votes FROM silver_reviews GROUP BY label"


def _histogram_sql(values_sql: str, bins: int = 100) -> str:
    return f"""
WITH v AS ({values_sql}),
b AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v HAVING count(*) > 0),
w AS (SELECT lo, (hi - lo) / {bins} AS w FROM b),
g AS (SELECT x, lo, w, CAST(floor((x - lo) / w) AS INTEGER) AS guess FROM v, w),
c AS (SELECT least(greatest(CASE WHEN x < lo + guess * w THEN guess - 1
                                 WHEN x >= lo + (guess + 1) * w THEN guess + 1 ELSE guess END, 0), {bins - 1}) AS bin,
             count(*) AS n
      FROM g GROUP BY 1)
SELECT g.bin::INTEGER AS bin, lo + g.bin * w AS lower, lo + (g.bin + 1) * w AS upper, coalesce(c.n, 0) AS reviews
FROM w, range({bins}) g(bin) LEFT JOIN c ON c.bin = g.bin
"""


LENGTH_HISTOGRAM_SQL = _histogram_sql(f"SELECT {_LEN}::DOUBLE AS x FROM silver_reviews")
VOTE_HISTOGRAM_SQL = _histogram_sql("SELECT review_votes::DOUBLE AS x FROM silver_reviews WHERE review_votes > 0")

BOX_STATS_SQL = """
WITH v AS (SELECT label, review_votes::DOUBLE AS x FROM silver_reviews WHERE review_votes IS NOT NULL),
q AS (SELECT label, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
      FROM v GROUP BY label),
w AS (SELECT q.label, q1, median, q3,
        least(min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)), q1) AS lower_whisker,
        greatest(max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)), q3) AS upper_whisker
      FROM v JOIN q USING (label) GROUP BY q.label, q1, median, q3)
SELECT w.label, q1, median, q3, lower_whisker, upper_whisker,
    count(*) FILTER (WHERE x < lower_whisker OR x > upper_whisker) AS outliers
FROM v JOIN w USING (label) GROUP BY w.label, q1, median, q3, lower_whisker, upper_whisker
"""

_CORR_VARS = {
    "app_id": "app_id::DOUBLE",
    "review_score": "review_score::DOUBLE",
    "review_votes": "review_votes::DOUBLE",
    "text_length": "length(review_text)::DOUBLE",
}

CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
        CASE WHEN regr_count({eb}, {ea}) >= 2 AND regr_sxx({eb}, {ea}) > 0 AND regr_syy({eb}, {ea}) > 0
             THEN {"1.0" if a == b else f"greatest(-1.0, least(1.0, regr_sxy({eb}, {ea}) / sqrt(regr_sxx({eb}, {ea}) * regr_syy({eb}, {ea}))))"}
        END AS r FROM silver_reviews"""
    for a, ea in _CORR_VARS.items()
    for b, eb in _CORR_VARS.items()
)

# Words that an app's negative reviews use more often than those of the others, by log-likelihood ratio.
APP_COMPLAINTS_SQL = f"""
WITH negative AS (SELECT row_number() OVER () AS id, app_name, review_text FROM silver_reviews WHERE label = 0),
used AS (
    SELECT DISTINCT id, app_name, word
    FROM (SELECT id, app_name, unnest(regexp_extract_all(lower(review_text), '[a-z]+')) AS word FROM negative)
    WHERE length(word) >= 3 AND word NOT IN ({", ".join(f"'{word}'" for word in WORD_STOP_WORDS)})
), counts AS (
    SELECT u.app_name, u.word, count(*)::DOUBLE AS a,
        (SELECT count(*) FROM used o WHERE o.word = u.word) - count(*)::DOUBLE AS b,
        (SELECT count(*) FROM negative o WHERE o.app_name = u.app_name)::DOUBLE AS n,
        (SELECT count(*) FROM negative)::DOUBLE AS total
    FROM used u WHERE u.app_name IS NOT NULL GROUP BY u.app_name, u.word
), cells AS (
    SELECT *, total - n AS rest, a + b AS using_it, total - a - b AS without FROM counts WHERE a * (total - n) > b * n
), scored AS (
    SELECT *, 2 * (a * ln(a * total / (n * using_it))
        + CASE WHEN b > 0 THEN b * ln(b * total / (rest * using_it)) ELSE 0 END
        + CASE WHEN n > a THEN (n - a) * ln((n - a) * total / (n * without)) ELSE 0 END
        + CASE WHEN rest > b THEN (rest - b) * ln((rest - b) * total / (rest * without)) ELSE 0 END) AS score
    FROM cells
)
SELECT app_name, word, CAST(row_number() OVER (PARTITION BY app_name ORDER BY round(score, 9) DESC, word) AS INTEGER) AS rank,
    a::BIGINT AS reviews, n::BIGINT AS app_reviews, score
FROM scored QUALIFY rank <= 10
"""

# Apps ranked by the lower end of the 95% interval of their positive share, with their most helpful reviews.
APP_SCORECARD_SQL = """
WITH r AS (SELECT DISTINCT * FROM silver_reviews WHERE app_id IS NOT NULL),
names AS (
    SELECT app_id, app_name FROM r WHERE app_name IS NOT NULL GROUP BY app_id, app_name
    QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY count(*) DESC, app_name) = 1
), helpful AS (
    SELECT app_id, label, review_text FROM r
    QUALIFY row_number() OVER (PARTITION BY app_id, label ORDER BY review_votes DESC NULLS LAST, review_text) = 1
), counts AS (
    SELECT app_id, count(*)::DOUBLE AS n, count(*) FILTER (WHERE label = 1) / count(*)::DOUBLE AS p FROM r GROUP BY app_id
), scored AS (
    SELECT app_id, n::BIGINT AS reviews, round(p * n)::BIGINT AS positives, round((p + 1.9208 / n
        - 1.96 * sqrt(p * (1 - p) / n + 0.9604 / (n * n))) / (1 + 3.8416 / n), 6) AS score
    FROM counts
)
SELECT s.app_id, n.app_name, reviews, positives, score, CAST(rank() OVER (ORDER BY score DESC) AS INTEGER) AS rank,
    up.review_text AS praise, down.review_text AS criticism
FROM scored s LEFT JOIN names n USING (app_id)
LEFT JOIN helpful up ON up.app_id = s.app_id AND up.label = 1
LEFT JOIN helpful down ON down.app_id = s.app_id AND down.label = 0
"""

# Per app, the period of up to 7 days with the most negative reviews beyond the app's usual share.
REVIEW_BOMBS_SQL = """
WITH r AS (SELECT DISTINCT * FROM silver_reviews WHERE app_id IS NOT NULL AND "timestamp" IS NOT NULL),
days AS (
    SELECT app_id, CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS n, count(*) FILTER (WHERE label = 0) AS m
    FROM r GROUP BY ALL
), apps AS (SELECT app_id, sum(n) AS total, sum(m) AS negative FROM days GROUP BY app_id),
periods AS (
    SELECT a.app_id, a.day AS first_day, b.day AS last_day, sum(d.n) AS n, sum(d.m) AS m
    FROM days a JOIN days b ON a.app_id = b.app_id AND b.day BETWEEN a.day AND a.day + 6
    JOIN days d ON d.app_id = a.app_id AND d.day BETWEEN a.day AND b.day
    GROUP BY ALL
)
SELECT app_id, first_day, last_day, n::BIGINT AS reviews, m::BIGINT AS negatives,
    (m * total - n * negative)::DOUBLE / total::DOUBLE AS excess
FROM periods JOIN apps USING (app_id) WHERE m * total > n * negative
QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY m * total - n * negative DESC, last_day - first_day, first_day) = 1
"""

# Per app, the ten apps with the most similar word weights.
SIMILAR_APPS_SQL = f"""
WITH used AS (
    SELECT app_id, unnest(regexp_extract_all(lower(review_text), '[a-z]+')) AS word FROM silver_reviews WHERE app_id IS NOT NULL
), counts AS (
    SELECT app_id, word, count(*) AS tf, count(*) OVER (PARTITION BY word) AS df FROM used
    WHERE length(word) >= 3 AND word NOT IN ({", ".join(f"'{word}'" for word in WORD_STOP_WORDS)}) GROUP BY app_id, word
), weights AS (
    SELECT app_id, word, tf * ln(((SELECT count(DISTINCT app_id) FROM silver_reviews) + 1) / (df + 1)) AS w
    FROM counts WHERE df >= 5
), norms AS (SELECT app_id, sqrt(sum(w * w)) AS norm FROM weights GROUP BY app_id),
pairs AS (
    SELECT a.app_id, b.app_id AS similar_app_id, round(sum(a.w * b.w) / any_value(x.norm * y.norm), 6) AS similarity
    FROM weights a JOIN weights b ON a.word = b.word AND a.app_id != b.app_id
    JOIN norms x ON x.app_id = a.app_id JOIN norms y ON y.app_id = b.app_id
    WHERE a.w > 0 AND b.w > 0 GROUP BY a.app_id, b.app_id
)
SELECT app_id, similar_app_id,
    CAST(row_number() OVER (PARTITION BY app_id ORDER BY similarity DESC, similar_app_id) AS INTEGER) AS rank, similarity
FROM pairs WHERE similarity > 0 QUALIFY rank <= 10
"""
