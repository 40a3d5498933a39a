"""Complaints per app and decision thresholds against brute force over small invented rows."""

import math
import os
import random
import re
from collections import Counter

import duckdb
import pytest

from revlens.functions.text import WORD_STOP_WORDS
from revlens.operators.complaints import app_complaints
from revlens.operators.evaluation import decision_threshold
from revlens.plans import evaluation


def _f1(pairs):
    """Support-weighted F1 of (label, predicted) pairs."""
    total = 0.0
    for side in (0, 1):
        hits = sum(y == p == side for y, p in pairs)
        support, predicted = sum(y == side for y, _ in pairs), sum(p == side for _, p in pairs)
        total += support * (2 * hits / (support + predicted) if hits else 0.0)
    return total / len(pairs)


def test_best_threshold_equals_trying_all(spark):
    pick = random.Random(5)
    groups = {
        "example": [(1, 0.9), (1, 0.4), (0, 0.3), (0, 0.2)],
        "ties": [(pick.randint(0, 1), pick.randint(0, 9) / 10) for _ in range(300)],
        "odd": [(1, None), (0, math.nan), (1, 0.7), (0, 0.7), (1, math.nan), (0, 0.1), (0, 1.0)],
        "one class": [(0, 0.2), (0, 0.8)],
        "none": [(1, None), (0, math.nan)],
    }
    rows = [(name, "m", y, None if p is None else [1 - p, p], float(pick.random() < 0.5)) for name, pairs in groups.items() for y, p in pairs]
    preds = spark.createDataFrame(rows, "run_id string, model string, label int, probability array<double>, prediction double")
    found = {r.run_id: r for r in decision_threshold(preds).collect()}
    assert found["example"].threshold == 0.4 and found["example"].best_f1 == 1.0
    for name, pairs in groups.items():
        at = lambda t, pairs=pairs: _f1([(y, int(p is not None and p >= t)) for y, p in pairs])
        tried = {p: at(p) for _, p in pairs if p is not None and not math.isnan(p)}
        assert found[name].f1 == pytest.approx(_f1([(r[2], int(r[4])) for r in rows if r[0] == name]))
        if not tried:
            assert found[name].threshold is None and found[name].best_f1 is None
            continue
        assert found[name].best_f1 == pytest.approx(max(tried.values()))
        assert tried[found[name].threshold] == pytest.approx(max(tried.values()))
    assert decision_threshold(preds.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_thresholds_of_stored_predictions_equal_reference_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    with duckdb.connect() as duck:
        duck.execute(f"CREATE VIEW scored_reviews AS SELECT * FROM '{tables}/scored_reviews.parquet'")
        expected = {(r[0], r[1]): r[3:] for r in duck.execute(evaluation.DECISION_THRESHOLD_SQL).fetchall()}
    found = {(r.run_id, r.model): (r.best_f1, r.f1) for r in evaluation.decision_threshold(spark, tables).collect()}
    assert found == {key: pytest.approx(value) for key, value in expected.items()}


def _brute_force(rows, k):
    negative = [(app, set(w for w in re.findall("[a-z]+", text.lower()) if len(w) > 2 and w not in WORD_STOP_WORDS)) for app, text, label in rows if label == 0]
    total = len(negative)
    using = Counter(w for _, words in negative for w in words)
    found = {}
    for app in {app for app, _ in negative} - {None}:
        own = [words for name, words in negative if name == app]
        n, ranked = len(own), []
        for word, a in Counter(w for words in own for w in words).items():
            b = using[word] - a
            if a * (total - n) > b * n:
                cells = [(a, n, a + b), (b, total - n, a + b), (n - a, n, total - a - b), (total - n - b, total - n, total - a - b)]
                ranked.append((-round(2 * sum(o * math.log(o * total / (r * c)) for o, r, c in cells if o), 9), word, a, n))
        for rank, (score, word, a, n) in enumerate(sorted(ranked)[:k], 1):
            found[app, word] = (rank, a, n, pytest.approx(-score, abs=1e-6))
    return found


def test_complaints_equal_brute_force(spark):
    pick = random.Random(3)
    words = ["crash", "crashes", "lag", "boring", "servers", "refund", "the", "ui", "Crash", "Lag!"]
    rows = [(pick.choice(["A", "B", "a", None, "C"]), " ".join(pick.choices(words, k=pick.randint(0, 6))), pick.randint(0, 1)) for _ in range(200)]
    rows += [("Only", "crash lag unique", 0)] * 3 + [("A", "", 0)]
    frame = spark.createDataFrame(rows, "app_name string, review_text string, label int")
    got = {(r.app_name, r.word): (r["rank"], r.reviews, r.app_reviews, r.score) for r in app_complaints(frame, 3).collect()}
    assert got == _brute_force(rows, 3)
    alone = frame.filter("app_name = 'Only'")
    assert app_complaints(alone).count() == 0 and app_complaints(frame.limit(0)).count() == 0
