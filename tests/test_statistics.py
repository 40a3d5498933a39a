"""Profiles, time series and distributions on small hand-made series."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from revlens.operators import distributions as dist
from revlens.operators import layers, profile, text, timeseries
from revlens.operators.features import text_features

SERIES = [0, 0, 0, 1, 2, 3, 4, 40]


@pytest.fixture()
def votes(spark):
    rows = [(v, 1 if i % 2 else 0, "x" * (v + 1)) for i, v in enumerate(SERIES)]
    return spark.createDataFrame(rows, "review_votes int, label int, review_text string")


def test_describe_numeric(votes):
    r = profile.describe_numeric(votes, ("review_votes",)).first()
    assert r["count"] == 8 and r["mean"] == pytest.approx(6.25)
    assert r["std"] == pytest.approx(13.719121, abs=1e-6)
    assert (r["p25"], r["p50"], r["p75"]) == pytest.approx((0.0, 1.5, 3.25))


def test_describe_numeric_empty_and_single(spark):
    df = spark.createDataFrame([(None, 5)], "a int, b int")
    rows = {r["column_name"]: r for r in profile.describe_numeric(df, ("a", "b")).collect()}
    assert rows["a"]["count"] == 0 and rows["a"]["mean"] is None
    assert rows["b"]["std"] is None and rows["b"]["p50"] == 5.0


def test_quantiles_and_histogram(votes):
    s = dist.length_stats(votes.withColumn("review_text", F.expr("repeat('x', review_votes)"))).first()
    assert s["p99_length"] == pytest.approx(37.48)
    h = dist.histogram(votes, "review_votes", 4).orderBy("bin").collect()
    assert [r["reviews"] for r in h] == [7, 0, 0, 1]
    assert [r["lower"] for r in h] == [0, 10, 20, 30] and h[-1]["upper"] == 40


def test_constant_histogram_spans_half(spark):
    df = spark.createDataFrame([(3,), (3,)], "v int")
    h = dist.histogram(df, "v", 2).orderBy("bin").collect()
    assert (h[0]["lower"], h[-1]["upper"]) == (2.5, 3.5)
    assert sum(r["reviews"] for r in h) == 2


def test_box_whiskers(votes):
    one = votes.withColumn("label", F.lit(1))
    r = dist.box_stats(one).first()
    assert (r["q1"], r["median"], r["q3"]) == pytest.approx((0, 1.5, 3.25))
    assert (r["lower_whisker"], r["upper_whisker"], r["outliers"]) == (0, 4, 1)


def test_trends(spark):
    days = [(dt.date(2024, 1, 1) + dt.timedelta(days=i), v) for i, v in enumerate(SERIES)]
    daily = spark.createDataFrame(days, "review_date date, reviews bigint")
    vt = [r["rolling_mean"] for r in timeseries.volume_trend(daily).orderBy("review_date").collect()]
    assert vt[:6] == [None] * 6 and vt[6:] == pytest.approx([10 / 7, 50 / 7])
    sent = spark.createDataFrame([(d, v, 0) for d, v in days], "review_date date, positive bigint, negative bigint")
    st = [r["positive_ma"] for r in timeseries.sentiment_trend(sent).orderBy("review_date").collect()]
    assert st == pytest.approx([0, 0, 0, 0.25, 0.6, 1, 10 / 7, 50 / 7])


def test_peak_hour_tie_goes_to_earliest(spark):
    hourly = spark.createDataFrame([(5, 3), (2, 3), (7, 1)], "hour int, reviews bigint")
    assert timeseries.peak_hour(hourly).first().asDict() == {"hour": 2, "reviews": 3}


def test_imbalance_with_one_class(spark):
    df = spark.createDataFrame([(1,), (1,)], "label int")
    r = profile.class_imbalance(df).first()
    assert r["ratio"] == 2.0 and r["imbalanced"] is True


def test_correlation_constant_is_null(spark):
    df = spark.createDataFrame([(1, 2.0, "ab"), (1, 3.0, "abc"), (1, 5.0, "abcd")], "app_id int, review_votes double, review_text string")
    df = df.withColumn("review_score", F.lit(1))
    rows = {(r["col_a"], r["col_b"]): r["r"] for r in dist.correlation_matrix(dist.with_text_length(df)).collect()}
    assert rows[("app_id", "review_votes")] is None
    assert rows[("review_votes", "review_votes")] == 1.0
    assert rows[("review_votes", "text_length")] == pytest.approx(0.9819805060619657)


def test_point_biserial_against_formula(spark):
    rows = [(1, 5), (1, 3), (-1, 0), (1, 4), (-1, 1), (-1, 0), (1, 2), (-1, None)]
    df = spark.createDataFrame(rows, "review_score int, review_votes int")
    r = dist.point_biserial(df).first()
    pairs = [(a, b) for a, b in rows if b is not None]
    n = len(pairs)
    mx, my = sum(a for a, _ in pairs) / n, sum(b for _, b in pairs) / n
    sxy = sum((a - mx) * (b - my) for a, b in pairs)
    sxx = sum((a - mx) ** 2 for a, _ in pairs)
    syy = sum((b - my) ** 2 for _, b in pairs)
    rho = sxy / math.sqrt(sxx * syy)
    t = rho * math.sqrt((n - 2) / (1 - rho * rho))
    assert r["n"] == n and r["r"] == pytest.approx(rho) and r["t"] == pytest.approx(t)
    assert dist.student_t_two_sided(2.0, 10) == pytest.approx(0.0733880347707)
    assert r["significant"] == (r["p_value"] < 0.05)


def test_kde_integrates_to_about_one(spark):
    rows = [(1, "x" * n) for n in range(10, 200, 3)] + [(0, "y" * n) for n in range(20, 120, 7)]
    df = spark.createDataFrame(rows, "label int, review_text string")
    k = dist.kde_by_class(df, points=300, clip=1.0)
    for label in (0, 1):
        pts = k.filter(F.col("label") == label).orderBy("point").collect()
        width = pts[1]["x"] - pts[0]["x"]
        area = sum(p["density"] for p in pts) * width
        assert 0.8 < area < 1.05


def test_density_by_class_integrates_to_one(spark):
    rows = [(i % 2, "z" * (5 + i)) for i in range(200)]
    d = dist.density_by_class(spark.createDataFrame(rows, "label int, review_text string"))
    for label in (0, 1):
        rs = d.filter(F.col("label") == label).collect()
        assert sum(r["density"] * (r["upper"] - r["lower"]) for r in rs) == pytest.approx(1.0)


def test_word_tokens_and_top_words(spark):
    df = spark.createDataFrame(
        [("u1", 1, "Great fun, LOVED it!! don't café"), ("u2", 1, "great great fun"), ("u3", 0, None)],
        "user_id string, label int, review_text string",
    )
    toks = {r["user_id"]: r["tokens"] for r in text.word_tokens(df).collect()}
    assert toks["u1"] == ["great", "fun", "loved", "don", "caf"]
    assert toks["u3"] == []
    top = {r["token"]: r["occurrences"] for r in text.top_words(df, k=2).collect()}
    assert top == {"great": 3, "fun": 2}


def test_letter_runs_match_full_lower_case(spark):
    from revlens.functions.text import letters_lowered

    texts = ["\u0130stanbul KELVIN 5\u212a", "Stra\u00dfe \u03a3\u0391\u03a3 \u01c5ungla", "plain ascii", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "review_text string")

    def runs(c):
        return F.regexp_extract_all(c, F.lit("([a-z]+)"), 1)

    rows = df.select(
        runs(F.lower("review_text")).alias("full"), runs(letters_lowered(F.col("review_text"))).alias("ascii")
    ).collect()
    assert all(r.full == r.ascii for r in rows)
    assert rows[0].ascii == ["i", "stanbul", "kelvin", "k"]


def test_app_daily_sentiment_window_counts_calendar_days(spark):
    def day(d, h=12):
        return dt.datetime(2024, 1, d, h, tzinfo=dt.timezone.utc)

    rows = [
        (1, "a", day(1), 1), (1, "a", day(1, 3), 0), (1, "a", day(2), 1),
        (1, "a", day(9), 0),  # 8 days after the first: days 1 and 2 are out of its window
        (2, None, day(1), 1), (2, None, None, 1),  # no time: left out
    ]
    df = spark.createDataFrame(rows, "app_id int, app_name string, timestamp timestamp, label int")
    got = {
        (r.app_id, r.review_date.day): (r.reviews, r.positive, r.positive_share, r.reviews_window, r.positive_share_window)
        for r in timeseries.app_daily_sentiment(df).collect()
    }
    assert got == {
        (1, 1): (2, 1, 0.5, 2, 0.5),
        (1, 2): (1, 1, 1.0, 3, pytest.approx(2 / 3)),
        (1, 9): (1, 0, 0.0, 1, 0.0),
        (2, 1): (1, 1, 1.0, 1, 1.0),
    }


def test_null_mask_sample_is_repeatable(spark):
    df = spark.createDataFrame([(i, None if i % 3 else "a") for i in range(50)], "k int, v string")
    a = profile.null_mask_sample(df.repartition(4), n=20, seed=7).collect()
    b = profile.null_mask_sample(df.repartition(2), n=20, seed=7).collect()
    assert len(a) == 20 and sorted(a) == sorted(b)
    assert profile.null_mask_sample(df, n=100).count() == 50


@pytest.fixture()
def few_reviews(spark):
    first, second = dt.datetime(2024, 5, 1, 9), dt.datetime(2024, 5, 2, 9)
    rows = [  # made-up reviews
        (1, "A", "aaa!", 0, 1, first),
        (1, "A", "Bé", 2, 1, first),
        (2, None, "c c", None, 0, first),
        (2, None, "", 7, 0, second),
        (1, "A", "😀" * 6, 1, 1, second),
    ]
    return spark.createDataFrame(rows, "app_id long, app_name string, review_text string, review_votes int, label int, timestamp timestamp")


def test_report_over_all_layers(few_reviews):
    gold = layers.daily_stats(few_reviews)
    report = profile.eda_report(few_reviews.union(few_reviews), few_reviews, gold).first().asDict()
    assert report == {
        "bronze_rows": 10, "silver_rows": 5, "gold_rows": 4, "distinct_apps": 2,
        "positives": 3, "negatives": 2, "positive_pct": 60.0, "negative_pct": 40.0,
        "avg_length": 3.0, "avg_length_pos": 4.0, "avg_length_neg": 1.5,
        "top_app": "A", "top_app_count": 3,
        "votes_mean": 2.5, "votes_median": 1, "votes_max": 7, "imbalance_ratio": 1.5,
    }


def test_report_over_empty_layers(few_reviews):
    none = few_reviews.limit(0)
    report = profile.eda_report(none, none, layers.daily_stats(none)).first()
    assert (report.bronze_rows, report.silver_rows, report.gold_rows, report.positives) == (0, 0, 0, 0)
    assert (report.positive_pct, report.avg_length, report.top_app, report.votes_max) == (0.0, 0.0, None, None)


def test_busiest_app_days_break_ties_by_key(few_reviews):
    days = timeseries.top_app_days(layers.daily_stats(few_reviews), 3).collect()
    assert [(d.review_date.day, d.app_id, d.total_reviews, d.positive_count) for d in days] == [(1, 1, 2, 2), (1, 2, 1, 0), (2, 1, 1, 1)]


def test_summary_of_text_features(few_reviews):
    features = text_features(few_reviews)
    found = {r.feature: r for r in profile.feature_summary(features, ("label", "text_length", "exclamation_count")).collect()}
    assert (found["label"]["count"], found["label"].mean, found["label"].max) == (5, pytest.approx(0.6), 1.0)
    lengths = found["text_length"]
    assert (lengths.mean, lengths.min, lengths.max) == (3.0, 0.0, 6.0) and lengths.std == pytest.approx(5**0.5)
    assert (found["exclamation_count"].mean, found["exclamation_count"].max) == (pytest.approx(0.2), 1.0)


def test_approximate_lengths_are_within_their_rank_error(spark):
    texts = spark.range(1, 20_001).select(F.expr("repeat('é', int(id % 1000) + 1)").alias("review_text"))
    exact, near = dist.length_stats(texts).first(), dist.approx_length_stats(texts).first()
    assert (near.mean_length, near.max_length) == (exact.mean_length, exact.max_length) == (500.5, 1000)
    assert abs(near.median_length - exact.median_length) <= 1 and abs(near.p99_length - exact.p99_length) <= 1
