"""Evaluation of scored predictions: confusion counts, metrics, ROC curves and AUC.

Predictions are first counted per (model, distinct score), and the counts are
stored in ranges of descending score, as many as the shuffle has partitions.
Running sums over scores are then computed in two levels so no model's scores
are sorted in one task: each range runs its own window, and the totals of the
higher ranges (at most one row per model and range) are broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.session import fresh_folder
from revlens.sources.tables import overwrite_layer, read_layer

GROUP = ("run_id", "model")


def positive_probability(preds: DataFrame, col: str = "probability") -> Column:
    """The class-1 element of a probability array or vector; null when there is none.

    ``try_element_at`` keeps a short or empty array from failing the job.
    """
    dtype = preds.schema[col].dataType.typeName()
    if dtype == "array":
        return F.try_element_at(F.col(col), F.lit(2))
    from pyspark.ml.functions import vector_to_array

    return F.try_element_at(vector_to_array(F.col(col)), F.lit(2))


def confusion_matrix(preds: DataFrame, by=GROUP, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """TP, TN, FP and FN per group; the positive class is label 1."""
    return preds.groupBy(*by).agg(*_confusion_counts(label, prediction))


def _confusion_counts(label: str = "label", prediction: str = "prediction") -> list[Column]:
    y, p = F.col(label) == 1, F.col(prediction) == 1.0
    return [
        F.count_if(y & p).alias("tp"),
        F.count_if(~y & ~p).alias("tn"),
        F.count_if(~y & p).alias("fp"),
        F.count_if(y & ~p).alias("fn"),
    ]


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return F.when((p + r) > 0, 2.0 * p * r / (p + r)).otherwise(F.lit(0.0))


def metrics_from_counts(counts: DataFrame, by=GROUP) -> DataFrame:
    """Accuracy and label-share weighted precision, recall and F1 from confusion counts."""
    tp, tn, fp, fn = (F.col(c).cast("double") for c in ("tp", "tn", "fp", "fn"))
    n = tp + tn + fp + fn
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    w1, w0 = _ratio(tp + fn, n), _ratio(tn + fp, n)
    return counts.select(
        *by,
        _ratio(tp + tn, n).alias("accuracy"),
        (w1 * p1 + w0 * p0).alias("precision"),
        (w1 * r1 + w0 * r0).alias("recall"),
        (w1 * _f1(p1, r1) + w0 * _f1(p0, r0)).alias("f1"),
    )


def classification_metrics(preds: DataFrame, by=GROUP) -> DataFrame:
    """Accuracy and weighted precision, recall and F1 per group."""
    return metrics_from_counts(confusion_matrix(preds, by), by).select(
        *by, "accuracy", "precision", "recall", "f1"
    )


def score_counts(preds: DataFrame, score: Column, by=GROUP, label: str = "label", extra=()) -> DataFrame:
    """Positives and negatives, and any ``extra`` aggregates, per (group, distinct score)."""
    return preds.groupBy(*by, score.alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"), *extra
    )


def in_ranges(counts: DataFrame, by=GROUP) -> DataFrame:
    """``score_counts`` stored with the number ``__b`` of their range; it rises as a group's scores fall.

    Predictions are read once for it, and the numbers survive lost executors.
    """
    path = fresh_folder(counts.sparkSession, "score-counts")
    ranges = counts.repartitionByRange(*by, F.desc("score")).withColumn("__b", F.spark_partition_id())
    overwrite_layer(ranges, path)
    return read_layer(counts.sparkSession, path)


def descending_scan(rows: DataFrame, by=GROUP) -> DataFrame:
    """Running sums over the distinct scores of ``in_ranges``, highest first, per group.

    Adds ``cum_pos`` / ``cum_neg`` (rows scoring at least this score),
    ``position`` (1 for the highest score), ``prev_pos`` / ``prev_neg`` and
    ``next_pos`` / ``next_neg`` (the neighbouring rows' running sums, null at
    the ends), and group totals ``P`` / ``N`` / ``points``.
    """
    by = list(by)
    per_bucket = rows.groupBy(*by, "__b").agg(
        F.sum("pos").alias("__bp"),
        F.sum("neg").alias("__bn"),
        F.count(F.lit(1)).alias("__bk"),
        F.max_by(F.struct("pos", "neg"), "score").alias("__first"),
    )
    wb = Window.partitionBy(*by).orderBy("__b")
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    per_bucket = per_bucket.select(
        *by,
        "__b",
        F.coalesce(F.sum("__bp").over(before), F.lit(0)).alias("__pp"),
        F.coalesce(F.sum("__bn").over(before), F.lit(0)).alias("__pn"),
        F.coalesce(F.sum("__bk").over(before), F.lit(0)).alias("__pk"),
        F.lead("__first").over(wb).alias("__next_first"),
        "__bp",
        "__bn",
        F.sum("__bp").over(whole).alias("P"),
        F.sum("__bn").over(whole).alias("N"),
        F.sum("__bk").over(whole).alias("points"),
    )
    w = Window.partitionBy(*by, "__b").orderBy(F.desc("score"))
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = rows.join(F.broadcast(per_bucket), [*by, "__b"]).select(
        *by,
        "score",
        "pos",
        "neg",
        "P",
        "N",
        "points",
        "__b",
        "__next_first",
        (F.col("__pp") + F.sum("pos").over(run)).alias("cum_pos"),
        (F.col("__pn") + F.sum("neg").over(run)).alias("cum_neg"),
        (F.col("__pk") + F.row_number().over(w)).alias("position"),
        F.lead("pos").over(w).alias("__lead_pos"),
        F.lead("neg").over(w).alias("__lead_neg"),
        (F.col("__pp") + F.col("__bp")).alias("__end_pos"),
        (F.col("__pn") + F.col("__bn")).alias("__end_neg"),
    )
    first_overall = F.col("position") == 1
    last_overall = F.col("position") == F.col("points")
    prev_pos = F.col("cum_pos") - F.col("pos")
    prev_neg = F.col("cum_neg") - F.col("neg")
    in_bucket_next = F.col("__lead_pos").isNotNull()
    next_pos = F.when(in_bucket_next, F.col("cum_pos") + F.col("__lead_pos")).otherwise(
        F.col("__end_pos") + F.col("__next_first.pos")
    )
    next_neg = F.when(in_bucket_next, F.col("cum_neg") + F.col("__lead_neg")).otherwise(
        F.col("__end_neg") + F.col("__next_first.neg")
    )
    return scanned.select(
        *by,
        "__b",
        "score",
        "pos",
        "neg",
        "P",
        "N",
        "points",
        "cum_pos",
        "cum_neg",
        "position",
        F.when(~first_overall, prev_pos).alias("prev_pos"),
        F.when(~first_overall, prev_neg).alias("prev_neg"),
        F.when(~last_overall, next_pos).alias("next_pos"),
        F.when(~last_overall, next_neg).alias("next_neg"),
    )


def auc_from_counts(counts: DataFrame, by=GROUP) -> DataFrame:
    """Exact AUC per group: P(positive scores above negative), ties counting half."""
    return _auc(in_ranges(counts, by), by)


def _auc(ranges: DataFrame, by=GROUP) -> DataFrame:
    s = descending_scan(ranges, by)
    below = F.col("N") - F.col("cum_neg")
    return s.groupBy(*by).agg(
        F.sum(F.col("pos") * (below + 0.5 * F.col("neg"))).alias("__num"),
        F.first("P").alias("P"),
        F.first("N").alias("N"),
    ).select(
        *by,
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("__num") / (F.col("P").cast("double") * F.col("N"))).alias("auc"),
    )


def roc_auc(preds: DataFrame, by=GROUP, score: Column | None = None) -> DataFrame:
    """Exact area under each group's ROC curve of the positive-class probability."""
    score = positive_probability(preds) if score is None else score
    return auc_from_counts(score_counts(preds, score, by), by)


def auc_of(scored: DataFrame, score: str = "prob_positive") -> float | None:
    """Exact area under the ROC curve of all rows; None without both classes."""
    found = roc_auc(scored.select(F.lit(1).alias("all"), "label", score), ["all"], F.col(score)).first()
    return found["auc"] if found else None


def evaluator_auc(preds: DataFrame, by=GROUP, num_bins: int = 1000, raw_col: str = "raw_prediction") -> DataFrame:
    """AUC of the raw class-1 score, the figure runs are historically ranked by.

    Computed exactly, which is what a curve of ``num_bins = 0`` gives and is
    within the down-sampling tolerance of any bin count.
    """
    raw = positive_probability(preds, raw_col)
    return auc_from_counts(score_counts(preds, raw, by), by).withColumnRenamed("auc", "auc_raw")


def roc_curve(preds: DataFrame, by=GROUP, drop_intermediate: bool = True, score: Column | None = None) -> DataFrame:
    """ROC points per group at each distinct score (descending), with (0, 0) in front.

    A point that is neither first nor last is dropped when both its false and
    true positive counts have a zero second difference. Kept points are
    numbered by a second two-level running count.
    """
    by = list(by)
    score = positive_probability(preds) if score is None else score
    ranges = in_ranges(score_counts(preds, score, by), by)
    s = descending_scan(ranges, by)
    inner = F.col("prev_pos").isNotNull() & F.col("next_pos").isNotNull()
    drop = inner & _zero2("prev_pos", "cum_pos", "next_pos") & _zero2("prev_neg", "cum_neg", "next_neg")
    kept = s.filter(~drop) if drop_intermediate else s
    numbered = _number_descending(kept, by)
    curve = numbered.select(
        *by,
        F.col("point").cast("int").alias("point"),
        F.col("score").alias("threshold"),
        _rate("cum_neg", "N").alias("fpr"),
        _rate("cum_pos", "P").alias("tpr"),
    )
    origin = ranges.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).select(
        *by,
        F.lit(0).alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
        F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"),
    )
    return origin.unionByName(curve)


def _zero2(prev: str, cur: str, nxt: str) -> Column:
    return (F.col(prev) - 2 * F.col(cur) + F.col(nxt)) == 0


def _rate(c: str, total: str) -> Column:
    return F.when(F.col(total) > 0, F.col(c) / F.col(total))


def _number_descending(rows: DataFrame, by) -> DataFrame:
    """Add ``point``: 1.. in descending score order per group, in two levels."""
    per_bucket = rows.groupBy(*by, "__b").agg(F.count(F.lit(1)).alias("__k"))
    wb = Window.partitionBy(*by).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(*by, "__b", F.coalesce(F.sum("__k").over(wb), F.lit(0)).alias("__before"))
    w = Window.partitionBy(*by, "__b").orderBy(F.desc("score"))
    return rows.join(F.broadcast(per_bucket), [*by, "__b"]).withColumn(
        "point", F.col("__before") + F.row_number().over(w)
    )


def leaderboard(preds: DataFrame, runs: DataFrame | None = None, by=GROUP) -> DataFrame:
    """One row per group: AUC, accuracy, F1, precision, recall, fit time and rank by AUC.

    All metrics come from one table of counts per score, so the predictions are read once.
    """
    ranges = in_ranges(score_counts(preds, positive_probability(preds), by, extra=_confusion_counts()), by)
    confusion = ranges.groupBy(*by).agg(*[F.sum(c).alias(c) for c in ("tp", "tn", "fp", "fn")])
    metrics = metrics_from_counts(confusion, by).join(_auc(ranges, by), list(by), "left")
    if runs is not None and "run_id" in by:
        times = runs.groupBy("run_id").agg(F.max("train_time_seconds").alias("train_time_seconds"))
        metrics = metrics.join(times, "run_id", "left")
    else:
        metrics = metrics.withColumn("train_time_seconds", F.lit(None).cast("double"))
    w = Window.orderBy(F.desc_nulls_last("auc"), *[F.asc(c) for c in by])
    return metrics.select(
        *by,
        "auc",
        "accuracy",
        "f1",
        "precision",
        "recall",
        "train_time_seconds",
        F.row_number().over(w).cast("int").alias("rank"),
    )


def decision_threshold(preds: DataFrame, by=GROUP) -> DataFrame:
    """Per group, the class-1 probability from which predicting 1 gives the highest weighted F1.

    Every distinct probability is tried, from running counts of the labels at
    or above it. Of equally good ones the highest is returned. ``f1`` is the
    same measure of the stored predictions. Rows without a probability (null or
    NaN) count as predicted 0; a group of only such rows has no threshold.
    """
    by = list(by)
    p = positive_probability(preds)
    score = F.when(~F.isnan(p), p)
    ranges = in_ranges(score_counts(preds, score, by, extra=_confusion_counts()), by)
    tried = descending_scan(ranges.select(*by, "score", "pos", "neg", "__b"), by).filter(F.col("score").isNotNull())
    counts = tried.select(
        *by,
        "score",
        F.col("cum_pos").alias("tp"),
        F.col("cum_neg").alias("fp"),
        (F.col("P") - F.col("cum_pos")).alias("fn"),
        (F.col("N") - F.col("cum_neg")).alias("tn"),
    )
    best = metrics_from_counts(counts, [*by, "score"]).groupBy(*by).agg(F.max(F.struct("f1", "score")).alias("__best"))
    stored = ranges.groupBy(*by).agg(*[F.sum(c).alias(c) for c in ("tp", "tn", "fp", "fn")])
    return metrics_from_counts(stored, by).join(best, by, "left").select(
        *by, F.col("__best.score").alias("threshold"), F.col("__best.f1").alias("best_f1"), "f1"
    )


def calibration(preds: DataFrame, bins: int = 10, by=GROUP, label: str = "label", probability: str = "probability") -> DataFrame:
    """Reliability table: per group and probability bin, mean predicted probability and observed positive rate.

    Bin ``b`` holds class-1 probabilities in [b / bins, (b + 1) / bins); 1.0
    falls in the last bin. Rows without a probability (null or NaN) are left
    out; ``positive_rate`` is over rows with a label. A plain grouped
    aggregate, partially aggregated before the shuffle.
    """
    p = positive_probability(preds, probability)
    rows = preds.select(*by, p.alias("__p"), F.col(label).alias("__y")).filter(
        F.col("__p").isNotNull() & ~F.isnan("__p")
    )
    b = F.greatest(F.least(F.floor(F.col("__p") * bins), F.lit(bins - 1)), F.lit(0)).cast("int")
    return (
        rows.groupBy(*by, b.alias("bin"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("__p").alias("mean_probability"),
            F.avg((F.col("__y") == 1).cast("double")).alias("positive_rate"),
        )
        .select(
            *by,
            "bin",
            (F.col("bin") / F.lit(bins)).alias("lower"),
            ((F.col("bin") + 1) / F.lit(bins)).alias("upper"),
            "rows",
            "mean_probability",
            "positive_rate",
        )
    )
