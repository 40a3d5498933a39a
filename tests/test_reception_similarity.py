"""Scorecards, review bombs, similar apps, themes and resumed ingests, on small made-up reviews."""

import datetime as dt
import json
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from revlens.functions.text import word_runs
from revlens.operators import messages, reception, similarity, themes
from revlens.plans import analysis
from revlens.plans import ingest as jobs
from revlens.schemas import ENVELOPE_SCHEMA, SILVER_SCHEMA

DAY = dt.datetime(2024, 1, 1, 12)


def _silver(spark, rows):
    # made-up reviews: (day, app id, app name, text, votes, label)
    rows = [(None if day is None else DAY + dt.timedelta(days=day), None, "game_review", app, name, text, 2 * label - 1, votes, label) for day, app, name, text, votes, label in rows]
    return spark.createDataFrame(rows, SILVER_SCHEMA)


def test_scorecard(spark):
    rows = [(i, 1, "One", f"good {i}", i, 1) for i in range(8)] + [(i, 1, "Uno", f"bad {i}", None, 0) for i in range(2)]
    rows += [(0, 2, None, "fine", 3, 1), (0, 2, None, "fine", 3, 1), (0, 3, "b", "ok", -1, 1), (1, 3, "a", "aha", -1, 1), (None, None, "x", "y", 1, 1)]
    got = {r.app_id: r for r in reception.app_scorecard(_silver(spark, rows)).collect()}
    assert tuple(got[1]) == (1, "One", 10, 8, 0.490157, 1, "good 7", "bad 0")
    assert (got[2].reviews, got[2].app_name, got[2].criticism) == (1, None, None)
    assert (got[3].app_name, got[3].praise) == ("a", "aha")
    assert got[3].rank == 2 and got[2].rank == 3 and len(got) == 3
    equal = _silver(spark, [(0, i, "n", "t", 0, 1) for i in range(5)] + [(0, 9, "n", "t", 0, 0)])
    assert sorted(r["rank"] for r in reception.app_scorecard(equal).collect()) == [1, 1, 1, 1, 1, 6]


def _bomb(days, max_days):
    """Best period by trying all: {day: (reviews, negatives)}."""
    total, negative = (sum(v[i] for v in days.values()) for i in (0, 1))
    found = []
    for first in days:
        for last in days:
            if first <= last < first + max_days:
                n, m = (sum(v[i] for d, v in days.items() if first <= d <= last) for i in (0, 1))
                found.append((n * negative - m * total, last - first, first, last, n, m))
    best = min(found)
    return None if best[0] >= 0 else (best[2], best[3], best[4], best[5], pytest.approx(-best[0] / total))


def test_review_bombs(spark):
    example = [(0, 1, "a", f"p{i}", 0, 1) for i in range(3)] + [(1, 1, "a", f"n{i}", 0, 0) for i in range(2)]
    example += [(2, 1, "a", "p", 0, 1), (2, 1, "a", "n", 0, 0), (2, 1, "a", "n", 0, 0)]
    row = reception.review_bombs(_silver(spark, example)).first()
    assert (row.first_day, row.last_day, row.reviews, row.negatives) == (dt.date(2024, 1, 2), dt.date(2024, 1, 3), 4, 3)
    assert row.excess == pytest.approx(9 / 7)
    pick = random.Random(5)
    made, days = [], defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for app in range(40):
        for i in range(pick.randrange(1, 30)):
            day, label = pick.randrange(25), int(pick.random() < 0.6)
            made.append((day, app, "a", f"text {i}", 0, label))
            days[app][day][0] += 1
            days[app][day][1] += 1 - label
    made += [(None, 1, "a", "no time", 0, 0), (3, None, "a", "no app", 0, 0)]
    for max_days in (1, 7):
        found = reception.review_bombs(_silver(spark, made), max_days).collect()
        got = {r.app_id: ((r.first_day - DAY.date()).days, (r.last_day - DAY.date()).days, r.reviews, r.negatives, r.excess) for r in found}
        expected = {app: _bomb(of_app, max_days) for app, of_app in days.items()}
        assert got == {app: best for app, best in expected.items() if best}


@pytest.mark.parametrize("block_apps", [3, 1000])
def test_similar_apps(spark, block_apps):
    pick = random.Random(2)
    words = [f"word{chr(97 + i)}" for i in range(12)]
    rows = [(0, app, "a", " ".join(pick.choice(words[app % 5 :]) for _ in range(9)), 0, 1) for app in [*range(14), *range(14)]]
    rows += [(0, None, "a", "worda wordb", 0, 1), (0, 50, "a", "...", 0, 1), (0, 51, "a", "lonely", 0, 1)]
    got = {(r.app_id, r["rank"]): (r.similar_app_id, r.similarity) for r in similarity.similar_apps(_silver(spark, rows), 4, 3, block_apps).collect()}
    docs = defaultdict(Counter)
    for _, app, _, text, *_ in rows:
        if app is not None:
            docs[app].update(w for w in text.split() if w != "...")
    df = Counter(w for doc in docs.values() for w in doc)
    weigh = lambda doc: {w: tf * math.log((len(docs) + 1) / (df[w] + 1)) for w, tf in doc.items() if df[w] >= 3}
    vectors = {app: weigh(doc) for app, doc in docs.items()}
    norm = lambda v: math.sqrt(sum(x * x for x in v.values()))
    for app, v in vectors.items():
        cosine = lambda o: round(sum(x * o.get(w, 0) for w, x in v.items()) / (norm(v) * norm(o)), 6) if norm(v) * norm(o) else 0
        best = sorted((-cosine(o), other) for other, o in vectors.items() if other != app and cosine(o) > 0)[:4]
        assert [got.pop((app, rank)) for rank in range(1, len(best) + 1)] == [(other, pytest.approx(-c, abs=2e-6)) for c, other in best]
    assert not got


def test_themes_explain_the_reviews(spark, sf001, workdir):
    rows = analysis.review_themes(spark, sf001, root=workdir).collect()
    silver = spark.read.parquet(f"{sf001}/silver_reviews.parquet")
    reviews = [Counter(r.words) for r in silver.select(word_runs(F.col("review_text")).alias("words")).collect()]
    in_reviews = Counter(word for review in reviews for word in review)
    vocabulary = sorted(word for word, n in in_reviews.items() if n >= 5)
    place = {word: i for i, word in enumerate(vocabulary)}
    weights = np.zeros((10, len(vocabulary)))
    for r in rows:
        weights[r.theme, place[r.word]] = r.weight
    assert len(rows) == weights.size and weights.min() > 0
    assert weights.sum(axis=1) == pytest.approx(np.ones(10))
    counts = [np.array([[place[w], n] for w, n in review.items() if w in place], int).reshape(-1, 2).T for review in reviews]
    share = sum(np.bincount(at, n, len(vocabulary)) for at, n in counts)
    gain = 0
    for at, n in counts:
        if len(at):
            mix = np.full(10, 0.1)
            for _ in range(50):
                part = mix[:, None] * weights[:, at]
                mix = (part / part.sum(axis=0) * n).sum(axis=1) / n.sum()
            gain += (n * np.log(mix @ weights[:, at] / (share[at] / share.sum()))).sum()
    assert gain / share.sum() > 0.3
    held = spark.read.parquet(f"{workdir}/review_themes")
    assert held.count() == silver.count() and len(held.first().themes) == 10


def test_themes_found_together_are_those_of_each_review(monkeypatch):
    pick = np.random.default_rng(3)
    reviews = [sorted(pick.choice(30, size, replace=False).tolist()) for size in (3, 0, 12, 1, 7, 0)]
    slots, values = pa.array(reviews, pa.list_(pa.int32())), pa.array([[2.0] * len(r) for r in reviews])
    words, prior = pick.dirichlet(np.ones(30), 4).T, np.full(4, 0.1)
    filled, together, *_ = themes._find_themes(slots, values, words, prior)
    monkeypatch.setattr(themes, "TOGETHER", 1)
    assert filled.tolist() == [0, 2, 3, 4]
    assert together == pytest.approx(themes._find_themes(slots, values, words, prior)[1], abs=0.01)
    assert together.sum(axis=1) == pytest.approx([2 * len(reviews[i]) + 0.4 for i in filled], abs=0.01)


def test_no_themes_without_words(spark):
    assert themes.fit_themes(_silver(spark, [(0, 1, "a", "...", 0, 1)])) is None


def _envelope(spark, values):
    rows = [(None, bytearray(value.encode()) if value is not None else None, "reviews", 0, i, DAY, 0) for i, value in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_published_reviews_take_exact_ids_and_texts(spark):
    big = 9007199254740993
    values = [  # made-up messages, some deliberately corrupted
        json.dumps({"app_id": 5, "review_text": "Nice game "}, ensure_ascii=False),
        json.dumps({"app_id": big, "review_text": "x", "review_score": "?"}),
        '{"app_id": 7.0, "review_text": "y"}',
        '{"app_id": 7.5, "review_text": "y"}',
        '{"app_id": "8", "review_text": "y"}',
        '{"app_id": 9, "review_text": null}',
        '{"app_id": 9, "review_text": "y"} {}',
        '{"app_id": 9, "review_te',
        None,
    ]
    got = {tuple(r) for r in messages.published_reviews(_envelope(spark, values)).collect()}
    assert got == {(5, "Nice game "), (big, "x"), (7, "y")}


def test_resumed_ingest_completes_the_topic(spark, sf001, workdir):
    first = jobs.resume_ingest(spark, sf001, root=workdir).collect()
    normalized = {(r.app_id, r.review_text): r for r in jobs.normalize_reviews(spark, sf001).orderBy(F.desc("record_no")).collect()}
    topic = {tuple(r) for r in messages.published_reviews(spark.read.parquet(f"{sf001}/review_topic.parquet")).collect()}
    expected = {r.record_no: (r.user_id, r.review_votes) for key, r in normalized.items() if key not in topic}
    assert {r.record_no: (r.user_id, r.review_votes) for r in first} == expected and len(first) == len(expected) > 0
    assert jobs.resume_ingest(spark, sf001, root=workdir).count() == 0
