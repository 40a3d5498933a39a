"""Checks of the sentiment classifier on reviews that it hasn't seen: over time, across folds, and label by label.

Each job splits the reviews in its own way and then does the same: features
that need no fitting are stored once, partitioned by split, and every model fits
its document frequencies, class weights and coefficients on its own training
rows alone. The number of models is set by parameters or by the calendar, never
by the number of reviews.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import evaluation as ev
from revlens.operators import features as fe
from revlens.operators import models as mo
from revlens.operators import runs as ru
from revlens.plans.ingest import silver_table
from revlens.plans.models import append_runs, seed_runs_table
from revlens.session import fresh_folder
from revlens.sources.tables import append_layer, overwrite_layer, read_layer

MODEL = "LogisticRegression"
#: Training rows that a task holds at most, but for chance: stored counts pack well, and a file's rows take far more room in memory.
TASK_ROWS = 100_000


def store_term_counts(reviews: DataFrame, part: Column, path: str, keep=()) -> DataFrame:
    """Label, term counts and style features of ``reviews``, stored in folders by ``part``.

    Reviews without a vote count are left out, as feature assembly would do.
    """
    counted = fe.hashed_tf(fe.prepare_text(reviews.filter(F.col("review_votes").isNotNull())))
    rows = counted.select("label", "tf", *fe.TEXT_FEATURES, *keep, part.alias("part"))
    overwrite_layer(rows, path, partition_by=["part"])
    return reviews.sparkSession.read.schema(rows.schema).parquet(path)  # there may be no file to tell the columns


def fitted_features(train: DataFrame) -> PipelineModel:
    """Document frequencies of the training rows, and the assembly of their features."""
    return Pipeline(stages=[fe.idf_stage(), fe.assembler_stage()]).fit(train)


def has_both_classes(rows: DataFrame) -> bool:
    return rows.select("label").distinct().limit(2).count() == 2


def spread(rows: DataFrame) -> DataFrame:
    """``rows`` in as many parts as their number asks for, if they lie in fewer."""
    parts = -(-rows.count() // TASK_ROWS)
    return rows.repartition(parts) if parts > rows.rdd.getNumPartitions() else rows


@contextmanager
def weighted(features: PipelineModel, train: DataFrame) -> Iterator[DataFrame]:
    """Assembled training rows with class weights counted there, kept while models are fitted on them."""
    rows = fe.with_class_weights(features.transform(spread(train)), train).persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _aucs(predictions: DataFrame, by: list[str]) -> DataFrame:
    return ev.roc_auc(predictions, by, F.col("prob_positive"))


def backtest(reviews: DataFrame, root: str, start: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Per calendar quarter from ``start``: the classifier trained on all earlier reviews, judged on that quarter.

    Reviews without a time or vote count are left out. ``auc`` is null if the
    earlier reviews or the quarter's lack a class.
    """
    quarter = F.to_date(F.date_trunc("quarter", "timestamp"))
    stored = store_term_counts(reviews.filter(F.col("timestamp").isNotNull()), quarter, os.path.join(root, "reviews"))
    sizes = stored.groupBy("part", "label").agg(F.count(F.lit(1)).alias("rows")).collect()  # a few rows per quarter
    path, results = os.path.join(root, "predictions"), []
    for day in sorted({row.part for row in sizes if row.part >= start}):
        earlier = [row for row in sizes if row.part < day]
        results.append((day, sum(row.rows for row in earlier), sum(row.rows for row in sizes if row.part == day)))
        if len({row.label for row in earlier}) == 2:
            train = stored.filter(F.col("part") < F.lit(day))  # reads the folders of earlier quarters only
            features = fitted_features(train)
            with weighted(features, train) as rows:
                model, _ = mo.fit_model(MODEL, rows)
            scored = mo.score(model, features.transform(stored.filter(F.col("part") == F.lit(day))))
            append_layer(scored.select(F.lit(day).alias("quarter"), "label", "prob_positive"), path)
    spark = reviews.sparkSession
    append_layer(spark.createDataFrame([], "quarter date, label int, prob_positive double"), path)  # there may be no model
    table = spark.createDataFrame(results, "quarter date, train_rows bigint, test_rows bigint")
    return table.join(_aucs(read_layer(spark, path), ["quarter"]), "quarter", "left")


def tune(reviews: DataFrame, root: str, runs_path: str, strengths=(0.01, 0.1, 1.0), folds: int = 3, seed: int = 42, experiment: str = ru.DEFAULT_EXPERIMENT) -> DataFrame:
    """Choose the L2 strength of the logistic regression by cross-validation, then train and save the best.

    Equal reviews share a fold. Folds depend on ``seed`` and the rows alone.
    The best strength is retrained on all training rows, saved with its features
    under ``root``, judged on the test rows and recorded in the runs table. Of
    equal strengths the smallest wins; without both classes there is no model.
    """
    spark = reviews.sparkSession
    train_rows, test_rows = fe.split_train_test(reviews)
    fold = F.pmod(F.xxhash64(F.lit(f"fold of seed {seed}"), *reviews.columns), F.lit(folds))
    train = store_term_counts(train_rows, fold, os.path.join(root, "train"))
    test = store_term_counts(test_rows, F.lit(0), os.path.join(root, "test"))
    path = os.path.join(root, "validation")
    append_layer(spark.createDataFrame([], "reg_param double, fold int, label int, prob_positive double"), path)
    for held_out in range(folds):
        others = train.filter(F.col("part") != held_out)
        if not has_both_classes(others):
            continue
        features = fitted_features(others)
        with weighted(features, others) as rows:
            fitted = {strength: mo.fit_model(MODEL, rows, regParam=strength)[0] for strength in strengths}
        for strength, model in fitted.items():
            scored = mo.score(model, features.transform(train.filter(F.col("part") == held_out)))
            append_layer(scored.select(F.lit(float(strength)).alias("reg_param"), F.lit(held_out).alias("fold"), "label", "prob_positive"), path)
    means = _aucs(read_layer(spark, path), ["reg_param", "fold"]).groupBy("reg_param").agg(F.avg("auc").alias("mean_auc"))
    found = {row.reg_param: row.mean_auc for row in means.collect()}  # one row per strength
    best = max(sorted(map(float, strengths)), key=lambda strength: -1.0 if found.get(strength) is None else found[strength])
    test_auc = _train_best(train, test, root, runs_path, best, experiment) if has_both_classes(train) else None
    rows = [(strength, found.get(strength), strength == best, test_auc if strength == best else None) for strength in map(float, strengths)]
    return spark.createDataFrame(rows, "reg_param double, mean_auc double, is_best boolean, test_auc double")


def _train_best(train: DataFrame, test: DataFrame, root: str, runs_path: str, strength: float, experiment: str) -> float | None:
    """Train on all training rows, save and record the model; returns its AUC on the test rows."""
    features = fitted_features(train)
    with weighted(features, train) as rows:
        model, seconds = mo.fit_model(MODEL, rows, regParam=strength)
    scored = mo.score(model, features.transform(test))
    path = os.path.join(root, "test_predictions")
    columns = (F.lit("tuned").alias("run_id"), F.lit(MODEL).alias("model"), "label", "raw_prediction", F.col("probability_arr").alias("probability"), "prediction")
    overwrite_layer(scored.select(*columns), path)
    params = {MODEL: mo.DEFAULT_PARAMS[MODEL] | {"regParam": strength}}
    records = ru.run_records(read_layer(train.sparkSession, path), experiment, os.path.join(root, "models"), params, {MODEL: seconds})
    overwrite_layer(records, os.path.join(root, "records"))
    stored = read_layer(train.sparkSession, os.path.join(root, "records"))
    record = stored.first()
    if record is None:  # no test rows
        return None
    text_stages = PipelineModel(stages=[*fe.token_stages(), fe.hashing_stage(), *features.stages])
    mo.joined(text_stages, model).write().overwrite().save(record.model_path)
    append_runs(train.sparkSession, stored, runs_path)
    return record.auc


def suspect_labels(reviews: DataFrame, root: str, limit: float = 0.1, folds: int = 5) -> DataFrame:
    """Every review with a vote count, scored by a model that never saw its text, and whether its label looks wrong.

    Distinct texts are dealt into folds, so copies of a text under any app share
    one. A label is suspect if the model gives it a probability below ``limit``.
    Without both classes in the other folds there is no probability.
    """
    spark = reviews.sparkSession
    fold = F.pmod(F.xxhash64("review_text"), F.lit(folds))
    stored = store_term_counts(reviews, fold, os.path.join(root, "reviews"), ("app_id", "review_text", "review_votes"))
    columns = ("app_id", "review_text", "review_votes", "label", "prob_positive")
    path = os.path.join(root, "scored")
    append_layer(stored.withColumn("prob_positive", F.lit(None).cast("double")).select(*columns).limit(0), path)
    for held_out in range(folds):
        others, own = stored.filter(F.col("part") != held_out), stored.filter(F.col("part") == held_out)
        if has_both_classes(others):
            features = fitted_features(others)
            with weighted(features, others) as rows:
                model, _ = mo.fit_model(MODEL, rows)
            scored = mo.score(model, features.transform(own))
        else:
            scored = own.withColumn("prob_positive", F.lit(None).cast("double"))
        append_layer(scored.select(*columns), path)
    own_label = F.when(F.col("label") == 1, F.col("prob_positive")).otherwise(1 - F.col("prob_positive"))
    return read_layer(spark, path).withColumn("suspect", F.coalesce(own_label < limit, F.lit(False)))


def backtest_model(spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2024, 1, 1), root: str | None = None) -> DataFrame:
    """Quality of the sentiment classifier on each quarter, trained on all reviews before it."""
    return backtest(silver_table(spark, tables_dir), root or fresh_folder(spark, "backtest"), start)


def tune_logistic(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Cross-validated L2 strengths of the logistic regression, the best one trained, saved and recorded."""
    root = root or fresh_folder(spark, "tuning")
    runs_path = os.path.join(root, "runs")
    seed_runs_table(spark, tables_dir, runs_path)
    return tune(silver_table(spark, tables_dir), root, runs_path)


def find_suspect_labels(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Reviews whose text contradicts their score, by models trained on other texts."""
    return suspect_labels(silver_table(spark, tables_dir), root or fresh_folder(spark, "suspects"))
