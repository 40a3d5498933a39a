"""Values of whole queries on small tables that the tests write, and what training runs leave behind."""

import json
import os

import pytest
from pyspark.sql import functions as F

from revlens.operators import evaluation as ev
from revlens.operators import models as mo
from revlens.operators.distributions import regularized_incomplete_beta
from revlens.operators.runs import saved_model_auc
from revlens.plans import analysis, evaluation, features, ingest, layers, models

SILVER = (
    "app_id int, app_name string, user_id string, event_type string, review_text string, review_score int,"
    " review_votes int, label int, timestamp timestamp"
)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up reviews: app B leads, A and C tie, one app has no name and one text is null."""
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [
        (1, "A", "u1", "review", "good game", 1, 2, 1, "2024-01-01 10:00:00"),
        (1, "A", "u2", "review", "bad", -1, 0, 0, "2024-01-01 11:00:00"),
        (2, "B", "u3", "review", "good game", 1, 1, 1, "2024-01-02 10:00:00"),
        (2, "B", "u4", "review", "fine", 1, None, 1, "2024-01-02 10:30:00"),
        (2, "B", "u5", "review", None, -1, 0, 0, "2024-01-03 10:00:00"),
        (3, "C", "u6", None, "good game", 1, 5, 1, "2024-01-03 10:00:00"),
        (3, "C", "u7", None, "ok", -1, 0, 0, "2024-01-03 12:00:00"),
        (4, None, None, None, "GOOD game", 1, 0, 1, "2024-01-03 13:00:00"),
    ]
    frame = spark.createDataFrame([r[:-1] for r in rows], SILVER.rsplit(",", 1)[0])
    times = spark.createDataFrame([(r[2], r[-1]) for r in rows], "user_id string, t string")
    joined = frame.join(times, frame.user_id.eqNullSafe(times.user_id)).select(frame["*"], F.to_timestamp("t").alias("timestamp"))
    joined.write.parquet(os.path.join(folder, "silver_reviews.parquet"))
    joined.limit(0).write.parquet(os.path.join(folder, "empty", "silver_reviews.parquet"))
    return folder


def test_describe_categorical(spark, tables):
    found = {r["column_name"]: r[1:] for r in analysis.describe_categorical(spark, tables).collect()}
    assert found["review_text"] == (7, 5, "good game", 3)
    assert found["app_name"] == (7, 3, "B", 3)
    assert found["event_type"] == (5, 1, "review", 5)
    assert found["user_id"][:2] == (7, 7) and found["user_id"][3] == 1
    empty = analysis.describe_categorical(spark, os.path.join(tables, "empty")).collect()
    assert {tuple(r[1:]) for r in empty} == {(0, 0, None, None)} and len(empty) == 4


def test_top_apps(spark, tables):
    assert [tuple(r) for r in analysis.top_apps(spark, tables).collect()] == [("B", 3), ("A", 2), ("C", 2)]
    found = analysis.top_apps_sentiment(spark, tables).select("app_name", "total", "positive", "negative").collect()
    assert [tuple(r) for r in found] == [("B", 3, 2, 1), ("A", 2, 1, 1), ("C", 2, 1, 1)]
    assert analysis.top_apps(spark, os.path.join(tables, "empty")).count() == 0


def test_leaderboard(spark):
    rows = [("r1", "m", y, [1 - s, s], float(s > 0.5)) for y, s in [(1, 0.9), (0, 0.8), (1, 0.7), (0, 0.1)]]
    rows += [("r2", "m", y, [1 - s, s], float(s > 0.5)) for y, s in [(1, 0.9), (0, 0.2)]]
    rows += [("r3", "m", 1, [0.4, 0.6], 1.0)]
    preds = spark.createDataFrame(rows, "run_id string, model string, label int, probability array<double>, prediction double")
    runs = spark.createDataFrame([("r1", 2.5)], "run_id string, train_time_seconds double")
    board = {r["run_id"]: r for r in ev.leaderboard(preds, runs).collect()}
    assert [(board[r]["auc"], board[r]["accuracy"], board[r]["rank"]) for r in ("r2", "r1", "r3")] == [(1.0, 1.0, 1), (0.75, 0.75, 2), (None, 1.0, 3)]
    assert board["r1"]["train_time_seconds"] == 2.5 and board["r2"]["train_time_seconds"] is None


def test_incomplete_beta():
    assert regularized_incomplete_beta(0.3, 1, 1) == pytest.approx(0.3)
    assert regularized_incomplete_beta(0.4, 2, 3) == pytest.approx(0.5248)
    assert regularized_incomplete_beta(0.5, 5e6, 5e6) == pytest.approx(0.5, rel=1e-6)


def test_job_reports(spark, sf0001, tmp_path):
    report = lambda *path: {r["name"]: r["value"] for r in spark.read.parquet(os.path.join(str(tmp_path), *path)).collect()}
    published = ingest.csv_to_topic(spark, sf0001, root=str(tmp_path / "ingest")).count()
    assert report("ingest", "ingest_summary")["accepted"] == published
    gold = layers.batch_layers(spark, sf0001, root=str(tmp_path / "layers"))
    counts = report("layers", "layer_counts")
    assert counts["gold"] == gold.count() and counts["bronze"] >= counts["silver"] == gold.agg(F.sum("total_reviews")).first()[0]
    table = features.feature_table(spark, sf0001, root=str(tmp_path / "features"))
    weights = {f"class_weight_{r[0]}": r[1] for r in table.select("label", "classWeight").distinct().collect()}
    assert report("features", "features_report") == {"vector_size": 5005.0} | weights
    kept = table.groupBy("label").agg(F.sum("classWeight").alias("w")).collect()
    assert all(r["w"] == pytest.approx(table.count() / len(kept)) for r in kept)


def test_runs_keep_their_models(spark, sf0001, tmp_path):
    """Two runs into one folder leave two models, and the best one scores without training."""
    root, runs_path = str(tmp_path / "models"), str(tmp_path / "runs")
    silver = ingest.silver_table(spark, sf0001)
    first, second = (models.train_all(silver, root, runs_path, names=["LogisticRegression", "NaiveBayes"]) for _ in range(2))
    runs = spark.read.parquet(runs_path).collect()
    assert len({r["model_path"] for r in runs}) == 4
    for r in runs:
        mo.load_model(r["model"], r["model_path"])
    for out in (first, second):
        preds = spark.read.parquet(out["predictions"])
        aucs = {r["model"]: r["auc"] for r in ev.roc_auc(preds).collect()}
        assert {r["model"]: r["auc"] for r in out["ranked"].collect()} == pytest.approx(aucs)
    written = json.loads(spark.read.text(os.path.join(os.path.dirname(first["predictions"]), "results")).first()[0])
    assert written["best_model"] == max(first["report"]["models"], key=lambda m: m["auc"])["model"]
    scored = models.score_best(spark, sf0001, root=str(tmp_path / "unused"), runs_path=runs_path)
    best = min(runs, key=lambda r: (-r["auc"], r["run_id"]))
    assert {tuple(r) for r in scored.select("run_id", "model").distinct().collect()} == {(best["run_id"], best["model"])}
    assert not (tmp_path / "unused").exists()


def test_record_run_saves_each_model(spark, sf0001, tmp_path):
    silver = ingest.silver_table(spark, sf0001)
    sets = models.prepare_training(silver, str(tmp_path / "fit"), clipped=True)
    tree, _ = models.fit_stored("DecisionTree", sets, maxDepth=2)
    small = mo.joined(sets["feature_model"], tree)
    fitted = dict.fromkeys(("DecisionTree", "RandomForest", "GBT"), small)  # one small model stands in for the slow ones
    records = evaluation.record_run(spark, sf0001, root=str(tmp_path / "run"), fitted=fitted).collect()
    assert len(records) == 5
    for r in records:
        mo.load_model("DecisionTree" if r["model"] in fitted else r["model"], r["model_path"])
    runs = spark.read.parquet(str(tmp_path / "run" / "runs"))
    own = {r.model: r.auc for r in runs.select("run_id", "model", saved_model_auc(runs).alias("auc")).collect() if r.run_id in {x.run_id for x in records}}
    assert {m for m, auc in own.items() if auc is None} == set(fitted)
    assert all(0.3 < own[m] <= 1 for m in set(own) - set(fitted))
    best = models.score_best(spark, sf0001, runs_path=str(tmp_path / "run" / "runs"))
    rank = {r.model: r.auc if own[r.model] is None else own[r.model] for r in records}
    assert best.first().model == max((m for m in rank if m not in ("RandomForest", "GBT")), key=rank.get) or best.first().model in fitted
