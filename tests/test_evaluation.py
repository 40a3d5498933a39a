"""Evaluation against hand-worked figures, MLlib's evaluators and brute force."""

import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from revlens.operators import evaluation as ev
from revlens.operators import runs

PAIRS = [(1, 0.9), (1, 0.8), (0, 0.8), (1, 0.6), (1, 0.4), (1, 0.3), (0, 0.2), (0, 0.1)]


def _preds(spark, pairs, model="m"):
    rows = [
        ("r", model, y, [1 - s, s], [-s, s], 1.0 if s > 0.5 else 0.0)
        for y, s in pairs
    ]
    return spark.createDataFrame(
        rows,
        "run_id string, model string, label int, probability array<double>,"
        " raw_prediction array<double>, prediction double",
    )


def test_hand_worked_figures(spark):
    p = _preds(spark, PAIRS)
    c = ev.confusion_matrix(p).first()
    assert (c["tp"], c["fp"], c["fn"], c["tn"]) == (3, 1, 2, 2)
    m = ev.classification_metrics(p).first()
    assert m["accuracy"] == pytest.approx(0.625) and m["recall"] == pytest.approx(0.625)
    assert m["precision"] == pytest.approx(0.65625) and m["f1"] == pytest.approx(0.630952, abs=1e-6)
    assert ev.roc_auc(p).first()["auc"] == pytest.approx(0.766667, abs=1e-6)


def test_metrics_equal_mllib(spark):
    p = _preds(spark, PAIRS)
    ml = spark.createDataFrame(
        [(float(y), Vectors.dense([1 - s, s]), 1.0 if s > 0.5 else 0.0) for y, s in PAIRS],
        ["label", "probability", "prediction"],
    )
    m = ev.classification_metrics(p).first()
    for name, key in (("accuracy", "accuracy"), ("weightedPrecision", "precision"), ("weightedRecall", "recall"), ("f1", "f1")):
        assert MulticlassClassificationEvaluator(metricName=name).evaluate(ml) == pytest.approx(m[key])
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0).evaluate(ml)
    assert auc == pytest.approx(ev.roc_auc(p).first()["auc"])


def _brute_auc(pairs):
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    wins = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def _brute_curve(pairs):
    scores = sorted({s for _, s in pairs}, reverse=True)
    fps = [sum(1 for y, s in pairs if y == 0 and s >= t) for t in scores]
    tps = [sum(1 for y, s in pairs if y == 1 and s >= t) for t in scores]
    keep = [0] + [
        i for i in range(1, len(scores) - 1)
        if (fps[i - 1] - 2 * fps[i] + fps[i + 1]) != 0 or (tps[i - 1] - 2 * tps[i] + tps[i + 1]) != 0
    ] + ([len(scores) - 1] if len(scores) > 1 else [])
    P = sum(1 for y, _ in pairs if y == 1)
    N = len(pairs) - P
    return [(None, 0.0, 0.0)] + [(scores[i], fps[i] / N, tps[i] / P) for i in keep]


def test_many_scores_match_brute_force(spark):
    rng = random.Random(3)
    pairs = [(int(rng.random() < 0.7), round(rng.random(), 2)) for _ in range(3000)]
    p = _preds(spark, pairs).repartition(5)
    assert ev.roc_auc(p).first()["auc"] == pytest.approx(_brute_auc(pairs))
    got = [(r["threshold"], r["fpr"], r["tpr"]) for r in ev.roc_curve(p).orderBy("point").collect()]
    exp = _brute_curve(pairs)
    assert len(got) == len(exp)
    for g, e in zip(got, exp):
        assert g[0] == e[0] and g[1] == pytest.approx(e[1]) and g[2] == pytest.approx(e[2])
    assert got[-1][1:] == (1.0, 1.0)


def test_auc_null_without_a_class(spark):
    p = _preds(spark, [(1, 0.3), (1, 0.8)])
    assert ev.roc_auc(p).first()["auc"] is None
    assert ev.evaluator_auc(p).first()["auc_raw"] is None


def test_best_run_ignores_tags_and_maps_names(spark):
    rows = [
        ("a", "review_sentiment", "RandomForest", 0.8),
        ("b", "review_sentiment", "logreg_v2", 0.9),
        ("c", "review_sentiment", "NaiveBayes", None),
        ("d", "other", "GBT", 0.99),
    ]
    df = spark.createDataFrame(rows, "run_id string, experiment string, model string, auc double").withColumns(
        {c: F.lit(0.5) for c in ("accuracy", "f1", "precision", "recall")}
    )
    out = {r["run_id"]: r for r in runs.best_run(df).collect()}
    assert set(out) == {"a", "b"}
    assert out["b"]["is_best"] and out["b"]["display_name"] == "logreg_v2"
    assert out["a"]["display_name"] == "Random Forest" and out["a"]["rank"] == 2


def test_calibration_bins_and_short_probability_arrays(spark):
    rows = [
        ("r", "m", 1, [0.05, 0.95]),
        ("r", "m", 0, [0.15, 0.85]),
        ("r", "m", 1, [0.0, 1.0]),  # 1.0 falls in the last bin
        ("r", "m", 0, [0.9, 0.1]),
        ("r", "m", 1, [1.0]),  # no class-1 entry: left out, not an error
        ("r", "m", 0, None),
        ("r", "m", None, [0.4, 0.6]),  # no label: counted, not in the positive rate
    ]
    p = spark.createDataFrame(rows, "run_id string, model string, label int, probability array<double>")
    got = {r.bin: (r.rows, r.mean_probability, r.positive_rate) for r in ev.calibration(p).collect()}
    assert got == {
        9: (2, pytest.approx((0.95 + 1.0) / 2), 1.0),
        8: (1, pytest.approx(0.85), 0.0),
        1: (1, pytest.approx(0.1), 0.0),
        6: (1, pytest.approx(0.6), None),
    }
    assert ev.roc_auc(p).count() == 1


def test_auc_of_billions_of_rows(spark):
    counts = spark.createDataFrame(
        [("m", 0.9, 4 * 10**9, 0), ("m", 0.5, 0, 4 * 10**9)], "model string, score double, pos long, neg long"
    )
    assert ev.auc_from_counts(counts, ("model",)).first()["auc"] == 1.0
