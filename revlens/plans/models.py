"""Training jobs: split, featurise, fit, score, evaluate, record and rank."""

from __future__ import annotations

import json
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import evaluation as ev
from revlens.operators import features as fe
from revlens.operators import models as mo
from revlens.operators import runs as ru
from revlens.operators.boosting import SharedBins
from revlens.plans.ingest import silver_table
from revlens.session import fresh_folder
from revlens.sources.tables import append_layer, overwrite_layer, read_layer, read_named, write_report

PREDICTION_COLUMNS = ("user_id", "label", "prob_positive", "prediction")


def prepare_training(silver: DataFrame, root: str, train: float = 0.8, seed: int = 42, clipped: bool = True) -> dict:
    """Split, fit features and class weights on the training rows, and store both sides.

    ``clipped`` adds the non-negative vector that naive Bayes needs. Class
    weights are counted on the stored rows, so each row is featurised once.

    Both sides are written as tables under ``root`` and read back, which cuts
    the lineage before the iterative fits: a lost executor recomputes from
    the stored features, not from the raw reviews.
    """
    train_df, test_df = fe.split_train_test(silver, train, seed)
    model = fe.fit_features(train_df, with_clipped=clipped)
    cols = ["user_id", "app_id", "label", "features", *(["features_nn"] if clipped else [])]
    paths = {"train": os.path.join(root, "train"), "test": os.path.join(root, "test")}
    overwrite_layer(fe.apply_features(model, train_df).select(*cols), paths["train"])
    overwrite_layer(fe.apply_features(model, test_df).select(*cols), paths["test"])
    spark = silver.sparkSession
    sets = {k: read_layer(spark, p) for k, p in paths.items()}
    sets["train"] = fe.with_class_weights(sets["train"])
    sets["feature_model"] = model
    return sets


def fit_stored(name: str, sets: dict, **params):
    """Fit one model on the stored training rows; returns (model, fit seconds).

    Tree models keep the rows in a form of their own, which they share if ``sets`` has ``shared_bins``.
    """
    if name in mo.TREE_MODELS:
        return mo.fit_model(name, sets["train"], shared=sets.get("shared_bins"), **params)
    train = sets["train"].persist()
    try:
        return mo.fit_model(name, train, "features_nn" if name == "NaiveBayes" else "features", **params)
    finally:
        train.unpersist()


def train_one(name: str, sets: dict, models_dir: str, **params):
    """Fit one model on the stored training rows, save it with its features and score the test rows."""
    model, seconds = fit_stored(name, sets, **params)
    path = os.path.join(models_dir, name)
    mo.joined(sets["feature_model"], model).write().overwrite().save(path)
    scored = mo.score(model, sets["test"])
    return model, seconds, path, scored


def _fit_query(spark: SparkSession, tables_dir: str, name: str, root: str | None = None) -> DataFrame:
    root = root or fresh_folder(spark, f"fit-{name}")
    sets = prepare_training(silver_table(spark, tables_dir), root, clipped=name == "NaiveBayes")
    _, seconds, _, scored = train_one(name, sets, os.path.join(root, "models"))
    write_report(spark, {"fit_seconds": seconds}, os.path.join(root, "fit_report"))
    return scored.select(*PREDICTION_COLUMNS)


def fit_logistic(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Held-out predictions of the weighted L2 logistic regression."""
    return _fit_query(spark, tables_dir, "LogisticRegression", root)


def fit_tree(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Held-out predictions of the weighted decision tree."""
    return _fit_query(spark, tables_dir, "DecisionTree", root)


def fit_forest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Held-out predictions of the weighted random forest."""
    return _fit_query(spark, tables_dir, "RandomForest", root)


def fit_gbt(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Held-out predictions of the weighted gradient-boosted trees."""
    return _fit_query(spark, tables_dir, "GBT", root)


def fit_naive_bayes(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Held-out predictions of multinomial naive Bayes on clipped features."""
    return _fit_query(spark, tables_dir, "NaiveBayes", root)


def score_reviews(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every assembled review scored by the saved (and reloaded) logistic regression."""
    root = root or fresh_folder(spark, "score")
    silver = silver_table(spark, tables_dir)
    sets = prepare_training(silver, root, clipped=False)
    _, _, path, _ = train_one("LogisticRegression", sets, os.path.join(root, "models"))
    return mo.score(PipelineModel.load(path), fe.prepare_text(silver)).select(
        "user_id",
        "label",
        "raw_prediction",
        F.col("probability_arr").alias("probability"),
        "prob_positive",
        "prediction",
    )


def feature_importance(spark: SparkSession, tables_dir: str, k: int = 15, model: str = "RandomForest", root: str | None = None) -> DataFrame:
    """The most important slots of the random forest (or boosted trees)."""
    root = root or fresh_folder(spark, "importance")
    sets = prepare_training(silver_table(spark, tables_dir), root, clipped=False)
    fitted, _, _, _ = train_one(model, sets, os.path.join(root, "models"))
    return mo.feature_importance(fitted, sets["train"], "features", k)


def train_all(silver: DataFrame, root: str, runs_path: str, experiment: str = ru.DEFAULT_EXPERIMENT, names=mo.MODEL_NAMES) -> dict:
    """Fit every model on one split, record one run per model and rank them.

    Test predictions of all models are stored as one table, evaluated from
    it, appended to the runs table and summarised in a JSON report.
    """
    spark = silver.sparkSession
    root = os.path.join(root, f"run-{uuid.uuid4().hex}")  # no run reads or replaces what another one wrote
    sets = prepare_training(silver, root, clipped="NaiveBayes" in names)
    models_dir = os.path.join(root, "models")
    pred_path = os.path.join(root, "predictions")
    seconds, params, paths = {}, {}, {}
    with SharedBins() as sets["shared_bins"]:
        for name in names:
            _, secs, path, scored = train_one(name, sets, models_dir)
            seconds[name], paths[name] = secs, path
            params[name] = mo.DEFAULT_PARAMS[name]
            pred = scored.select(
                F.lit(name).alias("run_id"),
                F.lit(name).alias("model"),
                "user_id",
                "app_id",
                "label",
                "raw_prediction",
                F.col("probability_arr").alias("probability"),
                "prediction",
            )
            append_layer(pred, pred_path)
    preds = read_layer(spark, pred_path)
    records = ru.run_records(preds, experiment, models_dir, params, seconds)
    records = records.withColumn("model_path", F.concat(F.lit(models_dir.rstrip("/") + "/"), F.col("model")))
    overwrite_layer(records, os.path.join(root, "records"))
    records = read_layer(spark, os.path.join(root, "records"))  # metrics are computed once
    append_runs(spark, records, runs_path)
    ranked = _rank_models(records)
    report = {
        "split": {"train": sets["train"].count(), "test": sets["test"].count()},
        "models": [r.asDict() for r in ranked.collect()],
    }
    report["best_model"] = report["models"][0]["model"] if report["models"] else None
    spark.createDataFrame([(json.dumps(report, default=str),)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(os.path.join(root, "results"))
    return {"ranked": ranked, "report": report, "models": paths, "predictions": pred_path}


def append_runs(spark: SparkSession, records: DataFrame, runs_path: str) -> None:
    """Append records to the runs table, in its column order when it exists."""
    try:
        existing = read_layer(spark, runs_path)
    except AnalysisException:
        append_layer(records, runs_path)
        return
    append_layer(ru.align_to_runs(records, existing.schema), runs_path)


def _rank_models(records: DataFrame) -> DataFrame:
    from pyspark.sql import Window

    w = Window.orderBy(F.desc_nulls_last("auc"), F.asc("model"))
    return records.select(
        "model",
        "auc",
        "auc_raw",
        "accuracy",
        "f1",
        "precision",
        "recall",
        "train_time_seconds",
        F.row_number().over(w).cast("int").alias("rank"),
    )


def seed_runs_table(spark: SparkSession, tables_dir: str, runs_path: str) -> None:
    """Start a runs table from the stored run log of the table folder."""
    overwrite_layer(read_named(spark, tables_dir, "model_runs"), runs_path)


def train_and_rank(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Fit, evaluate, record and rank the five classifiers."""
    root = root or fresh_folder(spark, "train")
    runs_path = os.path.join(root, "runs")
    seed_runs_table(spark, tables_dir, runs_path)
    out = train_all(silver_table(spark, tables_dir), root, runs_path)
    return out["ranked"]


def score_best(
    spark: SparkSession,
    tables_dir: str,
    root: str | None = None,
    experiment: str = ru.DEFAULT_EXPERIMENT,
    runs_path: str | None = None,
) -> DataFrame:
    """Score every assembled review with the saved model of the best recorded run.

    ``runs_path`` is the runs table, by default the one in ``tables_dir``. Runs
    are ranked as ``best_run`` does, and those whose model is no longer stored
    are passed over. Models are trained, and recorded under ``root``, only if
    no run has a stored one.
    """
    silver = silver_table(spark, tables_dir)
    runs = read_layer(spark, runs_path) if runs_path else read_named(spark, tables_dir, "model_runs")
    best = _best_stored(runs, experiment)
    if best is None:
        root = root or fresh_folder(spark, "best")
        runs_path = os.path.join(root, "runs")
        seed_runs_table(spark, tables_dir, runs_path)
        train_all(silver, root, runs_path, experiment)
        best = _best_stored(read_layer(spark, runs_path), experiment)
    if best is None:
        raise RuntimeError("no recorded run has a stored model")
    run_id, name, path = best
    scored = mo.score(PipelineModel.load(path), fe.prepare_text(silver))
    return scored.select(
        F.lit(run_id).alias("run_id"),
        F.lit(name).alias("model"),
        "user_id",
        "label",
        "prob_positive",
        "prediction",
    )


def _best_stored(runs: DataFrame, experiment: str) -> tuple[str, str, str] | None:
    """Run id, model name and model path of the best run whose model is stored.

    Where the model was fitted after the run's predictions were made, its own
    AUC counts, not that of the predictions.
    """
    own = ru.saved_model_auc(runs)
    ranked = ru.best_run(runs.withColumn("auc", F.coalesce(own, "auc")), experiment)
    ranked = ranked.join(runs.select("run_id", "model", "model_path"), "run_id")
    for run in ranked.filter("model_path is not null").orderBy("rank").toLocalIterator():
        name = _model_class_name(run["model"])
        if name and _is_stored(runs.sparkSession, run["model_path"]):
            return run["run_id"], name, run["model_path"]
    return None


def _is_stored(spark: SparkSession, path: str) -> bool:
    """Whether a saved model lies at ``path``; any fault but a missing path is raised."""
    try:
        spark.read.text(os.path.join(path, "metadata"))
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def save_models(silver: DataFrame, records: DataFrame, root: str, params: dict | None = None, models: dict | None = None) -> dict:
    """Save the model of every run record under the record's path.

    ``models`` holds fitted models by name, each with its features in one
    pipeline. The others are fitted on ``silver`` once per name, with their
    features under ``root``; their AUC on held-out reviews is returned by the
    records' model names.
    """
    models, measured, sets = dict(models or {}), {}, None
    with SharedBins() as shared:
        for record in records.select("model", "model_path").toLocalIterator():
            name = _model_class_name(record["model"]) or record["model"]
            if name not in models:
                sets = sets or prepare_training(silver, root) | {"shared_bins": shared}
                classifier, _ = fit_stored(name, sets, **(params or {}).get(record["model"], {}))
                models[name] = mo.joined(sets["feature_model"], classifier)
                measured[name] = ev.auc_of(mo.score(classifier, sets["test"]))
            models[name].write().overwrite().save(record["model_path"])
            if name in measured:
                measured[record["model"]] = measured[name]
    return measured


def _model_class_name(run_name: str):
    if run_name in mo.MODEL_CLASSES:
        return run_name
    for k, v in ru.DISPLAY_NAMES.items():
        if run_name == v:
            return k
    return None
