import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import transform

from revlens.operators import boosting, forest, models

WIDTH = 30


@pytest.fixture(scope="module")
def rows(spark):
    pick = np.random.default_rng(3)
    values = (pick.integers(-2, 5, (900, WIDTH)) * (pick.random((900, WIDTH)) < 0.4)).astype(float)
    labels = (values[:, 0] - values[:, 1] * (values[:, 2] > 0) + pick.normal(0, 1, 900) > 0).astype(float)
    found = [(i, v, label, 1.0 + i % 3) for i, (v, label) in enumerate(zip(values.tolist(), labels.tolist(), strict=True))]
    frame = spark.createDataFrame(found, "id int, v array<double>, label double, weight double")
    return frame.withColumn("features", array_to_vector("v")).drop("v").repartition(3, "id").persist()


def chances(model, rows) -> np.ndarray:
    scored = model.transform(rows).select("id", vector_to_array("probability")[1].alias("p"))
    return np.array([row.p for row in scored.orderBy("id").collect()])


@pytest.mark.parametrize("params", [{"maxDepth": 6, "minInstancesPerNode": 5}, {"maxDepth": 0}])
@pytest.mark.parametrize("most", [forest.MOST_RANGES, 500])
def test_a_tree_is_that_of_mllib(rows, monkeypatch, params, most):
    monkeypatch.setattr(forest, "MOST_RANGES", most)
    wanted, found = (learner(weightCol="weight", **params).fit(rows) for learner in (DecisionTreeClassifier, forest.SparseDecisionTreeClassifier))
    assert found.numNodes == wanted.numNodes
    assert np.allclose(chances(found, rows), chances(wanted, rows), atol=1e-9)
    assert np.allclose(found.featureImportances.toArray(), wanted.featureImportances.toArray(), atol=1e-9)


def test_values_between_those_learned_from_go_where_mllib_sends_them(rows):
    other = rows.withColumn("features", array_to_vector(transform(vector_to_array("features"), lambda value: value * 0.7)))
    wanted, found = (learner(maxDepth=4).fit(rows) for learner in (DecisionTreeClassifier, forest.SparseDecisionTreeClassifier))
    assert np.allclose(chances(found, other), chances(wanted, other), atol=1e-9)


def test_a_forest_is_as_good_as_that_of_mllib_and_comes_out_the_same_again(rows):
    train, test = rows.filter("id % 3 > 0"), rows.filter("id % 3 = 0")
    labels = np.array([row.label for row in test.orderBy("id").collect()])
    params = {"numTrees": 40, "maxDepth": 5, "seed": 42, "weightCol": "weight"}
    wanted, found, again = (learner(**params).fit(train) for learner in (RandomForestClassifier, *[forest.SparseRandomForestClassifier] * 2))
    auc = lambda p: np.mean([(p[labels == 1, None] > p[labels == 0]) + 0.5 * (p[labels == 1, None] == p[labels == 0])])
    assert auc(chances(found, test)) > auc(chances(wanted, test)) - 0.03
    assert found.toDebugString.split("\n")[1:] == again.toDebugString.split("\n")[1:]
    assert len({tree.toDebugString.split("\n", 1)[1] for tree in found.trees}) == 40


@pytest.mark.parametrize("name", ["DecisionTree", "RandomForest"])
def test_memory_follows_the_values_not_the_slots(spark, name):
    width = 400_000  # one number for each slot of every row would take 3 GB
    found = [(i, Vectors.sparse(width, {i % 7: 1.0, 7 + i: 2.0}), float(i % 7 < 3), 1.0) for i in range(2000)]
    wide = spark.createDataFrame(found, ["id", "features", "label", "classWeight"])
    model, _ = models.fit_model(name, wide, maxDepth=3)
    assert model.numFeatures == width


def test_models_of_the_same_rows_sort_values_into_ranges_once(rows, monkeypatch):
    made, find = [], boosting.find_bins
    monkeypatch.setattr(boosting, "find_bins", lambda *args: made.append(args) or find(*args))
    train, small = rows.withColumnRenamed("weight", "classWeight"), {"DecisionTree": {}, "RandomForest": {"numTrees": 5}, "GBT": {"maxIter": 3}}
    alone = [chances(models.fit_model(name, train, maxDepth=3, **params)[0], rows) for name, params in small.items()]
    assert len(made) == 3
    with boosting.SharedBins() as shared:
        together = [chances(models.fit_model(name, train, shared=shared, maxDepth=3, **params)[0], rows) for name, params in small.items()]
    assert len(made) == 4
    assert np.array_equal(alone, together)
