"""Queries equal their reference SQL, run by DuckDB over the same tables.

Both the regular tables and the odd ones (nulls, repeated rows and keys) are
compared.
"""

import datetime as dt
import math
import os

import duckdb
import pytest

from revlens.plans import analysis, evaluation, features, ingest, layers

CASES = {
    "validate_reviews": (ingest.validate_reviews, ingest.VALIDATE_REVIEWS_SQL),
    "normalize_reviews": (ingest.normalize_reviews, ingest.NORMALIZE_REVIEWS_SQL),
    "ingest_summary": (ingest.ingest_summary, ingest.INGEST_SUMMARY_SQL),
    "reject_counts": (ingest.reject_counts, ingest.REJECT_COUNTS_SQL),
    "topic_volume": (ingest.topic_volume, ingest.TOPIC_VOLUME_SQL),
    "topic_throughput": (ingest.topic_throughput, ingest.TOPIC_THROUGHPUT_SQL),
    "replayed_messages": (ingest.replayed_messages, ingest.REPLAYED_MESSAGES_SQL),
    "daily_stats": (layers.daily_stats, layers.DAILY_STATS_SQL),
    "overview": (analysis.overview, analysis.OVERVIEW_SQL),
    "class_distribution": (analysis.class_distribution, analysis.CLASS_DISTRIBUTION_SQL),
    "class_imbalance": (analysis.class_imbalance, analysis.CLASS_IMBALANCE_SQL),
    "describe_numeric": (analysis.describe_numeric, analysis.DESCRIBE_NUMERIC_SQL),
    "null_profile": (analysis.null_profile, analysis.NULL_PROFILE_SQL),
    "with_calendar": (analysis.with_calendar, analysis.WITH_CALENDAR_SQL),
    "daily_counts": (analysis.daily_counts, analysis.DAILY_COUNTS_SQL),
    "hourly_counts": (analysis.hourly_counts, analysis.HOURLY_COUNTS_SQL),
    "weekly_counts": (analysis.weekly_counts, analysis.WEEKLY_COUNTS_SQL),
    "daily_sentiment": (analysis.daily_sentiment, analysis.DAILY_SENTIMENT_SQL),
    "volume_trend": (analysis.volume_trend, analysis.VOLUME_TREND_SQL),
    "sentiment_trend": (analysis.sentiment_trend, analysis.SENTIMENT_TREND_SQL),
    "app_daily_sentiment_share": (analysis.app_daily_sentiment_share, analysis.APP_DAILY_SENTIMENT_SHARE_SQL),
    "peak_hour": (analysis.peak_hour, analysis.PEAK_HOUR_SQL),
    "length_stats": (analysis.length_stats, analysis.LENGTH_STATS_SQL),
    "length_by_class": (analysis.length_by_class, analysis.LENGTH_BY_CLASS_SQL),
    "vote_stats": (analysis.vote_stats, analysis.VOTE_STATS_SQL),
    "votes_by_class": (analysis.votes_by_class, analysis.VOTES_BY_CLASS_SQL),
    "length_histogram": (analysis.length_histogram, analysis.LENGTH_HISTOGRAM_SQL),
    "vote_histogram": (analysis.vote_histogram, analysis.VOTE_HISTOGRAM_SQL),
    "box_stats": (analysis.box_stats, analysis.BOX_STATS_SQL),
    "correlation_matrix": (analysis.correlation_matrix, analysis.CORRELATION_MATRIX_SQL),
    "confusion_matrix": (evaluation.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL),
    "classification_metrics": (evaluation.classification_metrics, evaluation.CLASSIFICATION_METRICS_SQL),
    "roc_auc": (evaluation.roc_auc, evaluation.ROC_AUC_SQL),
    "evaluator_auc": (evaluation.evaluator_auc, evaluation.EVALUATOR_AUC_SQL),
    "best_run": (evaluation.best_run, evaluation.BEST_RUN_SQL),
    "model_calibration": (evaluation.model_calibration, evaluation.MODEL_CALIBRATION_SQL),
    "dashboard_summary": (evaluation.dashboard_summary, evaluation.DASHBOARD_SUMMARY_SQL),
    "app_complaints": (analysis.app_complaints, analysis.APP_COMPLAINTS_SQL),
    "app_scorecard": (analysis.app_scorecard, analysis.APP_SCORECARD_SQL),
    "review_bombs": (analysis.review_bombs, analysis.REVIEW_BOMBS_SQL),
    "similar_apps": (analysis.similar_apps, analysis.SIMILAR_APPS_SQL),
    "class_weights": (features.class_weights, features.CLASS_WEIGHTS_SQL),
}
TABLES = ("review_csv", "review_topic", "silver_reviews", "scored_reviews", "model_runs")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    yield folder, con
    con.close()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_reference_sql(spark, tables, name):
    folder, duck = tables
    query, sql = CASES[name]
    got = query(spark, folder)
    expected = duck.execute(sql)
    assert [c.lower() for c in got.columns] == [d[0].lower() for d in expected.description]
    assert _rows(got.collect()) == _rows(expected.fetchall())
