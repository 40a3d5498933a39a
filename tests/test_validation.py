"""Models judged on unseen reviews: over time, across folds, on suspect labels and on a stream."""

import datetime as dt
import glob
import os
import shutil

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from revlens.operators import evaluation as ev
from revlens.operators import features as fe
from revlens.operators import messages
from revlens.operators import models as mo
from revlens.plans import models, validation
from revlens.plans.ingest import silver_table


def _usable(silver):
    return silver.filter("timestamp is not null and review_votes is not null")


def test_backtest_holds_up_and_ignores_the_future(spark, sf001, workdir):
    silver = silver_table(spark, sf001)
    found = {r.quarter: r for r in validation.backtest(silver, os.path.join(workdir, "all")).collect()}
    assert sorted(found) == [dt.date(2024, month, 1) for month in (1, 4, 7, 10)]
    for day, row in found.items():
        assert row.train_rows == _usable(silver).filter(F.col("timestamp") < F.lit(day)).count()
    assert sum(r.test_rows for r in found.values()) == _usable(silver).filter("timestamp >= '2024-01-01'").count()
    assert sum(r.auc * r.test_rows for r in found.values()) / sum(r.test_rows for r in found.values()) >= 0.7
    # other labels and words from April on leave the first quarter as it was
    later = F.col("timestamp") >= "2024-04-01"
    changed = silver.withColumns({"label": F.when(later, 1 - F.col("label")).otherwise(F.col("label")), "review_text": F.when(later, F.lit("good bad")).otherwise(F.col("review_text"))})
    again = {r.quarter: r for r in validation.backtest(changed, os.path.join(workdir, "changed")).collect()}
    first = dt.date(2024, 1, 1)
    assert again[first].auc == pytest.approx(found[first].auc, abs=1e-6)


def test_backtest_without_both_classes(spark, workdir):
    # made-up reviews: only positive ones before 2024
    rows = [(dt.datetime(2023, 5, 1), "fun", 0, 1), (dt.datetime(2024, 2, 1), "dull", 0, 0), (dt.datetime(2024, 5, 1), "fun", 1, 1), (None, "x", 0, 1), (dt.datetime(2024, 5, 1), "x", None, 1)]
    reviews = spark.createDataFrame(rows, "timestamp timestamp, review_text string, review_votes int, label int")
    got = sorted(tuple(r) for r in validation.backtest(reviews, os.path.join(workdir, "a")).collect())
    assert got == [(dt.date(2024, 1, 1), 1, 1, None), (dt.date(2024, 4, 1), 2, 1, None)]
    assert validation.backtest(reviews.limit(0), os.path.join(workdir, "b")).count() == 0


def test_tuning_saves_and_records_the_best(spark, sf001, workdir):
    silver, runs_path = silver_table(spark, sf001), os.path.join(workdir, "runs")
    models.seed_runs_table(spark, sf001, runs_path)
    before = spark.read.parquet(runs_path).count()
    rows = validation.tune(silver, os.path.join(workdir, "tuning"), runs_path).collect()
    assert [r.reg_param for r in rows] == [0.01, 0.1, 1.0]
    (best,) = [r for r in rows if r.is_best]
    assert best.mean_auc == max(r.mean_auc for r in rows) >= 0.7
    assert [r.test_auc is None for r in rows] == [not r.is_best for r in rows]
    runs = spark.read.parquet(runs_path)
    assert runs.count() == before + 1
    record = runs.join(spark.read.parquet(os.path.join(workdir, "tuning", "records")).select("run_id"), "run_id").first()
    assert dict(record.params)["regParam"] == str(best.reg_param) and record.auc == best.test_auc
    _, test = fe.split_train_test(silver)
    scored = mo.score(PipelineModel.load(record.model_path), fe.prepare_text(test))
    assert ev.auc_of(scored) == pytest.approx(best.test_auc)


def test_tuning_without_both_classes(spark, workdir):
    reviews = spark.createDataFrame([("fun", 0, 1)] * 9, "review_text string, review_votes int, label int")
    for number, frame in enumerate((reviews, reviews.limit(0))):
        rows = validation.tune(frame, os.path.join(workdir, str(number)), os.path.join(workdir, "runs")).collect()
        assert [tuple(r) for r in rows] == [(0.01, None, True, None), (0.1, None, False, None), (1.0, None, False, None)]


def test_suspect_labels(spark, sf001, workdir):
    silver = silver_table(spark, sf001)
    found = validation.suspect_labels(silver, workdir)
    keys = ["app_id", "review_text", "review_votes", "label"]
    expected = silver.filter("review_votes is not null").select(keys)
    assert found.select(keys).exceptAll(expected).count() == 0 and found.count() == expected.count()
    spread = found.groupBy("review_text", "review_votes").agg((F.max("prob_positive") - F.min("prob_positive")).alias("d"))
    assert spread.agg(F.max("d")).first()[0] < 1e-9
    assert ev.auc_of(found) >= 0.7
    wrong = (F.when(F.col("label") == 1, F.col("prob_positive")).otherwise(1 - F.col("prob_positive")) < 0.1) != F.col("suspect")
    assert found.filter(wrong).count() == 0


def test_no_task_holds_more_training_rows_as_reviews_grow(spark, workdir, monkeypatch):
    monkeypatch.setattr(validation, "TASK_ROWS", 50, raising=False)
    reviews = spark.range(600).selectExpr("concat('fun ', id) review_text", "0 review_votes", "int(id % 2) label").coalesce(1)
    stored = validation.store_term_counts(reviews, F.lit(0), os.path.join(workdir, "counts"))
    with validation.weighted(validation.fitted_features(stored), stored) as rows:
        sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 600 and max(sizes) <= 60
