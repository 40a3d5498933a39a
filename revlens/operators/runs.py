"""The runs table: recording evaluated runs and picking the best one."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.operators import evaluation as ev

DEFAULT_EXPERIMENT = "review_sentiment"

# Display names of the five model names; other run names are shown as they are.
DISPLAY_NAMES = {
    "LogisticRegression": "Logistic Regression",
    "DecisionTree": "Decision Tree",
    "RandomForest": "Random Forest",
    "GBT": "GBT",
    "NaiveBayes": "Naive Bayes",
}

PARAMS_TYPE = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
)
RECORD_COLUMNS = (
    "run_id",
    "experiment",
    "model",
    "params",
    "status",
    "auc",
    "auc_raw",
    "accuracy",
    "f1",
    "precision",
    "recall",
    "train_time_seconds",
    "model_path",
)


def display_name(model: Column) -> Column:
    """The display name of a run's model name, falling back to the name itself."""
    mapping = F.create_map(*[x for k, v in DISPLAY_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, model), model)


def _kv_array(d: dict | None) -> Column:
    if not d:
        return F.array().cast(PARAMS_TYPE)
    return F.array(
        *[F.struct(F.lit(str(k)).alias("key"), F.lit(str(v)).alias("value")) for k, v in d.items()]
    ).cast(PARAMS_TYPE)


def run_records(
    preds: DataFrame,
    experiment: str,
    models_root: str,
    params: dict | None = None,
    fit_seconds: dict | None = None,
    by=ev.GROUP,
) -> DataFrame:
    """One new run record per (run, model) group of scored predictions.

    Metrics: exact AUC of the class-1 probability, AUC of the raw class-1
    score, accuracy and weighted F1, precision and recall. Each record gets
    a fresh 32-hex run id and a model path under ``models_root``.
    """
    params = params or {}
    fit_seconds = fit_seconds or {}
    metrics = (
        ev.classification_metrics(preds, by)
        .join(ev.roc_auc(preds, by), list(by), "left")
        .join(ev.evaluator_auc(preds, by), list(by), "left")
    )
    batch = uuid.uuid4().hex
    new_id = F.md5(F.concat_ws("|", F.lit(batch), *[F.col(c).cast("string") for c in by]))
    p_map = F.lit(None).cast(PARAMS_TYPE)
    t_map = F.lit(None).cast("double")
    for name, kv in params.items():
        p_map = F.when(F.col("model") == name, _kv_array(kv)).otherwise(p_map)
    for name, secs in fit_seconds.items():
        t_map = F.when(F.col("model") == name, F.lit(float(secs))).otherwise(t_map)
    return metrics.withColumn("__new_id", new_id).select(
        F.col("__new_id").alias("run_id"),
        F.lit(experiment).alias("experiment"),
        "model",
        F.coalesce(p_map, F.array().cast(PARAMS_TYPE)).alias("params"),
        F.lit("FINISHED").alias("status"),
        "auc",
        "auc_raw",
        "accuracy",
        "f1",
        "precision",
        "recall",
        t_map.alias("train_time_seconds"),
        F.concat(F.lit(models_root.rstrip("/") + "/"), F.col("__new_id")).alias("model_path"),
    )


#: Tag of a run whose saved model is not the one that made its predictions: the AUC of the saved model.
SAVED_MODEL_AUC = "saved_model_auc"


def with_saved_auc(records: DataFrame, measured: dict) -> DataFrame:
    """Run records with the AUC of their saved models, where measured, as a tag."""
    tags = F.array().cast(PARAMS_TYPE)
    for name, auc in measured.items():
        if auc is not None:
            tags = F.when(F.col("model") == name, _kv_array({SAVED_MODEL_AUC: auc})).otherwise(tags)
    return records.withColumn("tags", tags)


def saved_model_auc(runs: DataFrame) -> Column:
    """The AUC in the tag that ``with_saved_auc`` sets, else null."""
    if "tags" not in runs.columns:
        return F.lit(None).cast("double")
    tag = F.get(F.filter("tags", lambda tag: tag.key == SAVED_MODEL_AUC), F.lit(0))
    return tag["value"].try_cast("double")


def align_to_runs(records: DataFrame, runs_schema: T.StructType) -> DataFrame:
    """Records in the runs table's column order, missing columns as nulls."""
    now = F.current_timestamp()
    cols = []
    for f in runs_schema.fields:
        if f.name in records.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in ("start_time", "end_time"):
            cols.append(now.cast(f.dataType).alias(f.name))
        elif f.name == "tags":
            cols.append(F.array().cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return records.select(*cols)


def best_run(runs: DataFrame, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Runs of an experiment with an AUC, under display names, ranked by AUC.

    Stored tags (such as an old best-model mark) are ignored; the best run is
    derived at query time, ties broken by run id.
    """
    scored = runs.filter((F.col("experiment") == experiment) & F.col("auc").isNotNull())
    w = Window.partitionBy("experiment").orderBy(F.desc("auc"), F.asc("run_id"))
    ranked = scored.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.select(
        "run_id",
        display_name(F.col("model")).alias("display_name"),
        "auc",
        "accuracy",
        "f1",
        "precision",
        "recall",
        "rank",
        (F.col("rank") == 1).alias("is_best"),
    )
