"""Model quality, save/load round trips and importances on the sf0.01 reviews."""

import os

import pytest
from pyspark.sql import functions as F

from revlens.operators import evaluation as ev
from revlens.operators import models as mo
from revlens.plans.ingest import silver_table
from revlens.plans.models import prepare_training, train_one


@pytest.fixture(scope="module")
def training(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("training"))
    return root, prepare_training(silver_table(spark, sf001), root)


def _auc(scored):
    preds = scored.select(F.lit("r").alias("run_id"), F.lit("m").alias("model"), "label", "prob_positive")
    return ev.roc_auc(preds, score=F.col("prob_positive")).first()["auc"]


def test_split_sides_partition_the_rows(spark, sf001, training):
    _, sets = training
    assert sets["train"].count() + sets["test"].count() > 0.99 * silver_table(spark, sf001).count()
    weights = sets["train"].groupBy("label").agg(F.sum("classWeight").alias("w")).collect()
    n = sets["train"].count()
    assert all(r["w"] == pytest.approx(n / 2) for r in weights)


@pytest.mark.parametrize("name,floor", [("LogisticRegression", 0.75), ("NaiveBayes", 0.7), ("DecisionTree", 0.6)])
def test_quality_and_reload(spark, training, name, floor):
    root, sets = training
    model, seconds, path, scored = train_one(name, sets, os.path.join(root, "models"))
    assert seconds > 0
    assert _auc(scored) >= floor
    reloaded = mo.score(mo.load_model(name, path), sets["test"])
    a = sorted((r["user_id"] or "", round(r["prob_positive"], 12)) for r in scored.collect())
    b = sorted((r["user_id"] or "", round(r["prob_positive"], 12)) for r in reloaded.collect())
    assert a == b
    probs = scored.select(F.min("prob_positive"), F.max("prob_positive")).first()
    assert 0.0 <= probs[0] and probs[1] <= 1.0


def test_forest_importances(spark, training):
    root, sets = training
    model, _, _, scored = train_one("RandomForest", sets, os.path.join(root, "models"))
    assert _auc(scored) >= 0.7
    assert sum(model.featureImportances.toArray()) == pytest.approx(1.0)
    top = mo.feature_importance(model, sets["train"], k=15).collect()
    assert [r["rank"] for r in top] == list(range(1, 16))
    assert all(r["name"] for r in top)
    named = {r["slot"]: r["name"] for r in top if r["slot"] >= 5000}
    for slot, name in named.items():
        assert name == ("text_length", "word_count", "review_votes_d", "uppercase_ratio", "exclamation_count")[slot - 5000]
