"""Evaluation, run-log and dashboard queries over stored predictions and runs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.scalars import with_one_row
from revlens.operators import distributions as dist
from revlens.operators import evaluation as ev
from revlens.operators import layers as layer_ops
from revlens.operators import profile
from revlens.operators import runs as ru
from revlens.operators import text as text_ops
from revlens.operators import timeseries as ts
from revlens.plans.ingest import silver_table
from revlens.session import fresh_folder, pin_utc
from revlens.sources.tables import append_layer, overwrite_layer, read_layer, read_named


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_named(spark, tables_dir, "scored_reviews")


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_named(spark, tables_dir, "model_runs")


def evaluator_auc(spark: SparkSession, tables_dir: str, num_bins: int = 1000) -> DataFrame:
    """AUC of each model's raw class-1 score."""
    return ev.evaluator_auc(_scored(spark, tables_dir), num_bins=num_bins)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TP, TN, FP, FN per model."""
    return ev.confusion_matrix(_scored(spark, tables_dir))


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and weighted precision, recall and F1 per model."""
    return ev.classification_metrics(_scored(spark, tables_dir))


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC points per model, redundant inner points dropped."""
    return ev.roc_curve(_scored(spark, tables_dir))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC area per model."""
    return ev.roc_auc(_scored(spark, tables_dir))


def model_calibration(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Per model and probability decile, mean predicted probability against the observed positive rate."""
    return ev.calibration(_scored(spark, tables_dir), bins)


def decision_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability threshold at which each model's F1 is highest."""
    return ev.decision_threshold(_scored(spark, tables_dir))


def leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Models ranked by AUC with their metrics and fit times."""
    return ev.leaderboard(_scored(spark, tables_dir), _runs(spark, tables_dir))


def record_run(
    spark: SparkSession,
    tables_dir: str,
    experiment: str = ru.DEFAULT_EXPERIMENT,
    params: dict | None = None,
    fit_seconds: dict | None = None,
    root: str | None = None,
    fitted: dict | None = None,
) -> DataFrame:
    """Append one evaluated run record per scored model to a copy of the runs table.

    Each model is saved under its record's path: those in ``fitted`` (by model
    name, each one pipeline of features and classifier) as they are, the others
    fitted on the landed reviews with ``params``. A record's metrics are those of
    the scored predictions; the runs table tags it with the AUC of a model that
    was fitted here.
    """
    from revlens.plans.models import save_models

    root = root or fresh_folder(spark, "runs")
    runs_path = os.path.join(root, "runs")
    existing = _runs(spark, tables_dir)
    overwrite_layer(existing, runs_path)
    records = ru.run_records(_scored(spark, tables_dir), experiment, os.path.join(root, "models"), params, fit_seconds)
    new_path = os.path.join(root, "new_records")
    overwrite_layer(records, new_path)
    stored = read_layer(spark, new_path)
    measured = save_models(silver_table(spark, tables_dir), stored, root, params, fitted)
    append_layer(ru.align_to_runs(ru.with_saved_auc(stored, measured), existing.schema), runs_path)
    return stored.select(*ru.RECORD_COLUMNS)


def best_run(spark: SparkSession, tables_dir: str, experiment: str = ru.DEFAULT_EXPERIMENT) -> DataFrame:
    """Recorded runs of an experiment ranked by AUC under display names."""
    return ru.best_run(_runs(spark, tables_dir), experiment)


def summary_row(silver: DataFrame, runs: DataFrame, experiment: str = ru.DEFAULT_EXPERIMENT) -> DataFrame:
    """Review totals, distinct apps, models compared, best model and its AUC."""
    counts = silver.agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
        F.count_distinct("app_name").alias("distinct_apps"),
    )
    ranked = ru.best_run(runs, experiment)
    best = ranked.agg(
        F.count(F.lit(1)).alias("models_compared"),
        F.max_by("display_name", F.when(F.col("rank") == 1, F.lit(1))).alias("best_model"),
        F.max(F.when(F.col("rank") == 1, F.col("auc"))).alias("best_auc"),
    )
    return with_one_row(counts, best)


def dashboard_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's one-row summary."""
    return summary_row(silver_table(spark, tables_dir), _runs(spark, tables_dir))


def dashboard_frames(silver: DataFrame, scored: DataFrame, runs: DataFrame, importance: DataFrame | None = None) -> dict:
    """The DataFrames behind the eight dashboard panels and the summary row."""
    gold = layer_ops.daily_stats(silver)
    frames = {
        "model_comparison": ru.best_run(runs),
        "sentiment_trend": ts.sentiment_trend(ts.daily_sentiment(gold)),
        "length_density": dist.density_by_class(silver, bins=80),
        "length_density_summary": dist.density_by_class(silver, bins=60),
        "length_by_class": dist.length_by_class(silver),
        "length_kde": dist.kde_by_class(silver),
        "class_distribution": profile.class_distribution(silver),
        "confusion_matrix": ev.confusion_matrix(scored),
        "roc_curve": ev.roc_curve(scored),
        "top_apps": text_ops.top_apps_sentiment(silver, 20),
        "top_apps_summary": text_ops.top_apps_sentiment(silver, 10),
        "summary": summary_row(silver, runs),
    }
    if importance is not None:
        frames["feature_importance"] = importance
    return frames


def dashboard_tables(spark: SparkSession, tables_dir: str, root: str | None = None, with_importance: bool = True) -> DataFrame:
    """Write every dashboard table; returns (table, path, rows) per table written."""
    root = root or fresh_folder(spark, "dashboard")
    silver = silver_table(spark, tables_dir)
    importance = None
    if with_importance:
        from revlens.plans.models import feature_importance

        importance = feature_importance(spark, tables_dir, k=20, root=os.path.join(root, "forest"))
    frames = dashboard_frames(silver, _scored(spark, tables_dir), _runs(spark, tables_dir), importance)
    parts = []
    for name, frame in frames.items():
        path = os.path.join(root, name)
        overwrite_layer(frame, path)
        parts.append(
            read_layer(spark, path).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table"), F.lit(path).alias("path"), "rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Confusion counts per model (DuckDB SQL over scored_reviews).
CONFUSION_MATRIX_SQL = """
SELECT run_id, model,
    count(*) FILTER (WHERE label = 1 AND prediction = 1.0) AS tp,
    count(*) FILTER (WHERE label <> 1 AND prediction <> 1.0) AS tn,
    count(*) FILTER (WHERE label <> 1 AND prediction = 1.0) AS fp,
    count(*) FILTER (WHERE label = 1 AND prediction <> 1.0) AS fn
FROM scored_reviews GROUP BY run_id, model
"""

CLASSIFICATION_METRICS_SQL = f"""
WITH c AS ({CONFUSION_MATRIX_SQL}),
r AS (SELECT run_id, model, tp::DOUBLE AS tp, tn::DOUBLE AS tn, fp::DOUBLE AS fp, fn::DOUBLE AS fn,
        (tp + tn + fp + fn)::DOUBLE AS n FROM c),
p AS (SELECT *,
        CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1,
        CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
        CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0,
        CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0,
        (tp + fn) / n AS w1, (tn + fp) / n AS w0 FROM r)
SELECT run_id, model, (tp + tn) / n AS accuracy, w1 * p1 + w0 * p0 AS precision, w1 * r1 + w0 * r0 AS recall,
    w1 * CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END
        + w0 * CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f1
FROM p
"""


def _auc_sql(score: str, name: str) -> str:
    return f"""
WITH s AS (SELECT run_id, model, {score} AS score,
             count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
           FROM scored_reviews GROUP BY ALL),
c AS (SELECT *, sum(neg) OVER (PARTITION BY run_id, model ORDER BY score
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below FROM s)
SELECT run_id, model,
    CASE WHEN sum(pos) > 0 AND sum(neg) > 0
         THEN sum(pos * (coalesce(below, 0) + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS {name}
FROM c GROUP BY run_id, model
"""


ROC_AUC_SQL = _auc_sql("probability[2]", "auc")
EVALUATOR_AUC_SQL = _auc_sql("raw_prediction[2]", "auc_raw")

MODEL_CALIBRATION_SQL = """
WITH p AS (
    SELECT run_id, model, probability[2] AS p, label FROM scored_reviews
    WHERE probability[2] IS NOT NULL AND NOT isnan(probability[2])
)
SELECT run_id, model, b AS bin, b / 10 AS lower, (b + 1) / 10 AS upper, count(*) AS "rows",
    avg(p) AS mean_probability, avg(CASE WHEN label IS NULL THEN NULL WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS positive_rate
FROM (SELECT *, CAST(greatest(least(floor(p * 10), 9), 0) AS INTEGER) AS b FROM p)
GROUP BY run_id, model, b
"""

# The highest threshold that gives the best weighted F1, trying every distinct probability.
DECISION_THRESHOLD_SQL = """
WITH p AS (
    SELECT run_id, model, label, prediction, CASE WHEN NOT isnan(probability[2]) THEN probability[2] END AS p FROM scored_reviews
), tried AS (
    SELECT c.run_id, c.model, c.t, r.label, coalesce(CASE WHEN c.t IS NULL THEN r.prediction = 1 ELSE r.p >= c.t END, false) AS positive
    FROM (SELECT DISTINCT run_id, model, p AS t FROM p WHERE p IS NOT NULL
          UNION ALL SELECT DISTINCT run_id, model, NULL FROM p) c
    JOIN p r USING (run_id, model)
), counts AS (
    SELECT run_id, model, t, count(*) FILTER (WHERE positive AND label = 1)::DOUBLE AS tp,
        count(*) FILTER (WHERE positive AND label = 0)::DOUBLE AS fp, count(*) FILTER (WHERE NOT positive AND label = 1)::DOUBLE AS fn,
        count(*) FILTER (WHERE NOT positive AND label = 0)::DOUBLE AS tn
    FROM tried GROUP BY ALL
), scored AS (
    SELECT run_id, model, t, ((tp + fn) * CASE WHEN tp > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END
        + (tn + fp) * CASE WHEN tn > 0 THEN 2 * tn / (2 * tn + fp + fn) ELSE 0 END) / (tp + fp + fn + tn) AS f1
    FROM counts
)
SELECT run_id, model, arg_max(t, round(f1, 12) + t * 1e-14) FILTER (WHERE t IS NOT NULL) AS threshold,
    max(f1) FILTER (WHERE t IS NOT NULL) AS best_f1, max(f1) FILTER (WHERE t IS NULL) AS f1
FROM scored GROUP BY run_id, model
"""

BEST_RUN_SQL = """
SELECT run_id,
    CASE model WHEN 'LogisticRegression' THEN 'Logistic Regression' WHEN 'DecisionTree' THEN 'Decision Tree'
        WHEN 'RandomForest' THEN 'Random Forest' WHEN 'GBT' THEN 'GBT' WHEN 'NaiveBayes' THEN 'Naive Bayes'
        ELSE model END AS display_name,
    auc, accuracy, f1, precision, recall,
    CAST(row_number() OVER (ORDER BY auc DESC, run_id) AS INTEGER) AS rank,
    row_number() OVER (ORDER BY auc DESC, run_id) = 1 AS is_best
FROM model_runs WHERE experiment = 'review_sentiment' AND auc IS NOT NULL
"""

DASHBOARD_SUMMARY_SQL = f"""
SELECT s.*, b.models_compared, b.best_model, b.best_auc
FROM (SELECT count(*) AS total_reviews, count(*) FILTER (WHERE label = 1) AS positives,
        count(*) FILTER (WHERE label = 0) AS negatives, count(DISTINCT app_name) AS distinct_apps
      FROM silver_reviews) s,
     (SELECT count(*) AS models_compared, max(display_name) FILTER (WHERE rank = 1) AS best_model,
        max(auc) FILTER (WHERE rank = 1) AS best_auc FROM ({BEST_RUN_SQL})) b
"""
