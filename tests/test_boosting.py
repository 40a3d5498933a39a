import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from revlens.operators import boosting

WIDTH = 6


def table() -> tuple[np.ndarray, np.ndarray]:
    pick = np.random.default_rng(7)
    values = pick.integers(-2, 5, (400, WIDTH)) * (pick.random((400, WIDTH)) < 0.5)
    noise = pick.normal(0, 1, 400)
    return values.astype(float), (values[:, 0] - values[:, 1] * (values[:, 2] > 0) + noise > 0).astype(float)


@pytest.fixture(scope="module")
def rows(spark):
    values, labels = table()
    found = [(i, v, label, 1.0 + i % 3) for i, (v, label) in enumerate(zip(values.tolist(), labels.tolist(), strict=True))]
    frame = spark.createDataFrame(found, "id int, v array<double>, label double, weight double")
    return frame.withColumn("features", array_to_vector("v")).drop("v").repartition(3).persist()


def test_boosted_trees_score_as_those_of_mllib(rows):
    params = {"maxIter": 6, "maxDepth": 3, "stepSize": 0.3, "seed": 1, "weightCol": "weight"}
    scores = []
    for learner in (GBTClassifier, boosting.SparseGBTClassifier):
        scored = learner(**params).fit(rows).transform(rows).select("id", vector_to_array("probability")[1].alias("p"))
        scores.append([row.p for row in scored.orderBy("id").collect()])
    assert np.allclose(*scores, atol=1e-9)


def test_a_split_reads_only_the_rows_that_hold_its_slot(rows):
    bins = boosting.find_bins(rows, "features", WIDTH, 32)
    shared = rows.sparkSession.sparkContext.broadcast(bins)
    split = lambda slot, value: int(np.flatnonzero((bins.slot == slot) & (bins.start == value))[0])
    tree = boosting.Tree(np.array([split(0, 2), split(1, -1), split(2, 1), 0, 0, 0, 0]), *np.zeros((4, 7)))
    blocks = boosting._blocks(rows.orderBy("id").coalesce(1), "features", shared).toArrow()
    ((starts, held, weight, _),) = boosting._opened(blocks.to_batches())
    values, _ = table()
    left = values[:, 0] < 2
    wanted = np.where(left, 3 + (values[:, 1] >= -1), 5 + (values[:, 2] >= 1))
    assert boosting._nodes(tree, bins, starts, held, len(weight)).tolist() == wanted.tolist()
    assert len(held) == np.count_nonzero(values)


def test_blocks_hold_no_more_rows_than_two_bytes_number():
    batch = pa.table({"slots": pa.array([[1]] * 70_000), "values": pa.array([[1.0]] * 70_000)}).to_batches()[0]
    sizes = [part.num_rows for part in boosting._together([batch, batch])]
    assert sum(sizes) == 140_000 and max(sizes) <= boosting.BLOCK


def test_scores_are_carried_from_round_to_round(rows, monkeypatch):
    shared = rows.sparkSession.sparkContext.broadcast(boosting.find_bins(rows, "features", WIDTH, 32))
    blocks = boosting._blocks(rows, "features", shared).rdd.map(boosting._unscored).persist()
    added, slope = [], boosting._sloped

    def sloped(source, trees, steps, bins):
        added.append(len(trees))
        return slope(source, trees, steps, bins)

    monkeypatch.setattr(boosting, "_sloped", sloped)
    monkeypatch.setattr(boosting, "AFRESH", 3)
    carried, _ = boosting.boost(blocks, shared, 6, 2, 0.3)
    assert added == [1, 1, 3, 1, 1]
    monkeypatch.setattr(boosting, "AFRESH", 1)
    afresh, _ = boosting.boost(blocks, shared, 6, 2, 0.3)
    assert all(np.allclose(one.value, other.value) for one, other in zip(carried, afresh, strict=True))
