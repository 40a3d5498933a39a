"""The five sentiment classifiers, fitted with MLlib on weighted features.

All fit ``features`` to ``label`` with ``classWeight`` as row weight; the
parameters below are the defaults. Every tree model takes seed 42 so a
refit on the same data gives the same model.
"""

from __future__ import annotations

import time

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    GBTClassificationModel,
    LogisticRegression,
    LogisticRegressionModel,
    NaiveBayes,
    NaiveBayesModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.boosting import SharedBins, SparseGBTClassifier
from revlens.operators.forest import SparseDecisionTreeClassifier, SparseRandomForestClassifier

MODEL_NAMES = ("LogisticRegression", "DecisionTree", "RandomForest", "GBT", "NaiveBayes")

TREE_MODELS = ("DecisionTree", "RandomForest", "GBT")

DEFAULT_PARAMS = {
    "LogisticRegression": {"maxIter": 100, "regParam": 0.1, "elasticNetParam": 0.0},
    "DecisionTree": {"maxDepth": 10, "minInstancesPerNode": 5, "seed": 42},
    "RandomForest": {"numTrees": 100, "maxDepth": 8, "seed": 42},
    "GBT": {"maxIter": 50, "maxDepth": 6, "stepSize": 0.1, "seed": 42},
    "NaiveBayes": {"smoothing": 1.0, "modelType": "multinomial"},
}

_ESTIMATORS = {
    "LogisticRegression": LogisticRegression,
    "DecisionTree": SparseDecisionTreeClassifier,
    "RandomForest": SparseRandomForestClassifier,
    "GBT": SparseGBTClassifier,
    "NaiveBayes": NaiveBayes,
}

MODEL_CLASSES = {
    "LogisticRegression": LogisticRegressionModel,
    "DecisionTree": DecisionTreeClassificationModel,
    "RandomForest": RandomForestClassificationModel,
    "GBT": GBTClassificationModel,
    "NaiveBayes": NaiveBayesModel,
}


def estimator(name: str, features_col: str = "features", **params):
    """The MLlib estimator for a model name with the default parameters, overridable."""
    merged = {**DEFAULT_PARAMS[name], **params}
    return _ESTIMATORS[name](
        featuresCol=features_col, labelCol="label", weightCol="classWeight", **merged
    )


def fit_model(name: str, train: DataFrame, features_col: str = "features", shared: SharedBins | None = None, **params):
    """Fit a named model; returns (model, fit seconds).

    Tree models fitted to the same rows can share their ranges of values through ``shared``.
    """
    est = estimator(name, features_col, **params)
    if name in TREE_MODELS:
        est.shared = shared
    started = time.perf_counter()
    model = est.fit(train.withColumn("label", F.col("label").cast("double")))
    return model, time.perf_counter() - started


def fit_logistic(train: DataFrame, **params):
    """L2 logistic regression: 100 iterations, regParam 0.1, no L1 part."""
    return fit_model("LogisticRegression", train, **params)


def fit_tree(train: DataFrame, **params):
    """Decision tree: depth 10, at least 5 rows per node."""
    return fit_model("DecisionTree", train, **params)


def fit_forest(train: DataFrame, **params):
    """Random forest: 100 trees of depth 8."""
    return fit_model("RandomForest", train, **params)


def fit_gbt(train: DataFrame, **params):
    """Gradient-boosted trees: 50 rounds of depth 6, step 0.1."""
    return fit_model("GBT", train, **params)


def fit_naive_bayes(train: DataFrame, features_col: str = "features", **params):
    """Multinomial naive Bayes with smoothing 1 on non-negative features."""
    return fit_model("NaiveBayes", train, features_col, **params)


def score(model, df: DataFrame) -> DataFrame:
    """Add raw scores, probabilities, prediction and ``prob_positive``."""
    out = model.transform(df)
    return out.withColumns(
        {
            "raw_prediction": vector_to_array(F.col("rawPrediction")),
            "probability_arr": vector_to_array(F.col("probability")),
        }
    ).withColumns(
        {
            "prob_positive": F.col("probability_arr")[1],
            "prediction": F.when(F.col("probability_arr")[1] > 0.5, 1.0).otherwise(0.0),
        }
    )


def joined(feature_model: PipelineModel, classifier) -> PipelineModel:
    """Fitted features and the classifier trained on them as one model, stored and loaded together.

    It scores reviews that went through ``features.prepare_text``.
    """
    return PipelineModel(stages=[*feature_model.stages, classifier])


def load_model(name: str, path: str):
    """The classifier alone, of the given model name, from a model stored at ``path``."""
    classifier = PipelineModel.load(path).stages[-1]
    if not isinstance(classifier, MODEL_CLASSES[name]):
        raise ValueError(f"{path} holds a {type(classifier).__name__}, not a {name}")
    return classifier


def feature_importance(model, features: DataFrame, features_col: str = "features", k: int = 15) -> DataFrame:
    """The ``k`` slots of largest importance of a tree ensemble, with stored slot names.

    Importances are model parameters (one value per slot), so they become a
    small DataFrame; names come from the vector's ``ml_attr`` metadata, else
    ``Feature_<slot>``.
    """
    spark = features.sparkSession
    imp = model.featureImportances.toArray().tolist()
    names = _slot_names(features, features_col)
    rows = [(i, names.get(i, f"Feature_{i}"), float(v)) for i, v in enumerate(imp)]
    table = spark.createDataFrame(rows, "slot int, name string, importance double")
    return (
        table.orderBy(F.desc("importance"), F.asc("slot"))
        .limit(k)
        .withColumn("rank", F.row_number().over(_rank_window()).cast("int"))
        .select("rank", "slot", "name", "importance")
    )


def _rank_window():
    from pyspark.sql import Window

    return Window.orderBy(F.desc("importance"), F.asc("slot"))


def _slot_names(df: DataFrame, col: str) -> dict:
    meta = df.schema[col].metadata.get("ml_attr", {})
    names = {}
    for group in meta.get("attrs", {}).values():
        for attr in group:
            if "name" in attr:
                names[int(attr["idx"])] = attr["name"]
    return names
