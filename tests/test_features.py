"""Text features, tokens, hashing, TF-IDF, class weights, splits and clipping."""

import math

import pytest
from pyspark.ml.feature import HashingTF
from pyspark.ml.linalg import SparseVector, Vectors
from pyspark.sql import functions as F

from revlens.operators import features as fe


@pytest.fixture()
def reviews(spark):
    rows = [
        ("u1", 1, "Great fun, LOVED it!!", 3),
        ("u2", 0, " The  Game, is GOOD! ", 0),
        ("u3", 1, "", None),
        ("u4", 1, "tab\there nbsp", -2),
    ]
    return spark.createDataFrame(rows, "user_id string, label int, review_text string, review_votes int")


def test_text_features(reviews):
    r = {x["user_id"]: x for x in fe.text_features(reviews).collect()}
    one = r["u1"]
    assert (one["text_length"], one["word_count"], one["exclamation_count"]) == (21.0, 4.0, 2.0)
    assert one["uppercase_ratio"] == pytest.approx(6 / 21)
    assert r["u2"]["word_count"] == 6.0
    assert r["u3"]["word_count"] == 1.0 and r["u3"]["uppercase_ratio"] == 0.0
    assert r["u3"]["review_votes_d"] is None
    assert r["u4"]["word_count"] == 2.0


def test_tokens_and_buckets(reviews):
    toks = {r["user_id"]: (r["raw_tokens"], r["tokens"]) for r in fe.tokenize(reviews).collect()}
    assert toks["u2"] == (["", "the", "", "game,", "is", "good!"], ["", "", "game,", "good!"])
    h = HashingTF(numFeatures=5000)
    assert [h.indexOf(t) for t in ("game", "great", "fun", "")] == [3975, 750, 4319, 3372]


def test_hashed_tf_long_form_sums_to_token_count(reviews):
    tf = fe.hashed_tf(reviews)
    long = fe.sparse_entries(tf, "tf", ["user_id"], "bucket", "tf")
    sums = {r["user_id"]: r["s"] for r in long.groupBy("user_id").agg(F.sum("tf").alias("s")).collect()}
    counts = {r["user_id"]: len(r["tokens"]) for r in tf.collect()}
    assert all(sums.get(u, 0) == n for u, n in counts.items())


def test_idf_formula(spark):
    docs = [(f"u{i}", 1, "alpha beta" if i < 6 else "alpha", 0) for i in range(8)]
    df = spark.createDataFrame(docs, "user_id string, label int, review_text string, review_votes int")
    weighted = fe.tf_idf(df, min_doc_freq=7)
    long = fe.sparse_entries(weighted, "tfidf", ["user_id"], "bucket", "tfidf")
    h = HashingTF(numFeatures=5000)
    got = {(r["user_id"], r["bucket"]): r["tfidf"] for r in long.collect()}
    assert got[("u0", h.indexOf("alpha"))] == pytest.approx(math.log(9 / 9))
    assert got[("u0", h.indexOf("beta"))] == 0.0


def test_class_weights(spark):
    df = spark.createDataFrame([(1,)] * 4 + [(0,)] * 2, "label int")
    w = {r["label"]: r["weight"] for r in fe.class_weights(df).collect()}
    assert w == {1: 0.75, 0: 1.5}


def test_split_is_repeatable_and_near_share(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("user_id"), (F.col("id") % 2).alias("label"))
    a = fe.split_column(df.repartition(7))
    first = {r["user_id"]: r["s"] for r in df.repartition(7).select("user_id", a.alias("s")).collect()}
    second = {r["user_id"]: r["s"] for r in df.repartition(2).select("user_id", fe.split_column(df).alias("s")).collect()}
    assert first == second
    n_train = sum(1 for v in first.values() if v == "train")
    assert abs(n_train - 0.8 * 20000) <= 3 * math.sqrt(0.16 * 20000) + 1


def test_clip_negative(spark):
    df = spark.createDataFrame(
        [(Vectors.dense([-1.0, 0.0, 2.0]),), (None,)], ["features"]
    )
    out = [r["features_nn"] for r in fe.clip_negative(df).collect()]
    assert list(out[0]) == [0.0, 0.0, 2.0] and out[1] is None
    sparse = spark.createDataFrame([(SparseVector(5000, {1: -3.0, 4: 2.0}),)], ["features"])
    got = fe.clip_negative(sparse).first()["features_nn"]
    assert isinstance(got, SparseVector) and got.size == 5000 and got[1] == 0.0 and got[4] == 2.0
    narrow = spark.createDataFrame([(SparseVector(10, {1: -3.0, 4: 2.0}),)], ["features"])
    assert isinstance(fe.clip_negative(narrow).first()["features_nn"], SparseVector)


def test_feature_vector_layout_and_names(spark, reviews):
    model = fe.fit_features(reviews)
    out = fe.apply_features(model, reviews)
    assert out.count() == 3
    row = out.filter(F.col("user_id") == "u1").first()
    assert row["features"].size == fe.FEATURE_WIDTH
    assert list(row["features"].toArray()[5000:]) == [21.0, 4.0, 3.0, pytest.approx(6 / 21), 2.0]
    neg = out.filter(F.col("user_id") == "u4").first()
    assert neg["features"][5002] == -2.0 and neg["features_nn"][5002] == 0.0
    attrs = out.schema["features"].metadata["ml_attr"]["attrs"]
    names = {a["idx"]: a["name"] for group in attrs.values() for a in group}
    assert names[5000] == "text_length" and names[5004] == "exclamation_count"


def test_texts_become_features_once(reviews):
    model = fe.fit_features(reviews)
    assembled = fe.apply_features(model, reviews)
    plan = assembled.select("features")._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "UDF" in line]
    both = [frame.select("user_id", "features", "features_nn").collect() for frame in (assembled, model.transform(fe.prepare_text(reviews)))]
    assert sorted(both[0], key=str) == sorted(both[1], key=str) and len(both[0]) < reviews.count()


def test_stored_terms_give_the_same_split_and_features_without_the_texts(reviews, workdir):
    reviews = reviews.unionByName(reviews.withColumn("review_text", F.lit(None).cast("string")))
    fe.with_terms(reviews).write.parquet(f"{workdir}/terms")
    counted = reviews.sparkSession.read.parquet(f"{workdir}/terms")
    found = []
    for frame in (reviews, counted):
        out = fe.apply_features(fe.fit_features(frame), frame.withColumn("split", fe.split_column(frame, 0.5)))
        found.append(out.select("user_id", "split", "features", "features_nn"))
    assert found[0].schema["features"].metadata == found[1].schema["features"].metadata
    assert sorted(found[0].collect(), key=str) == sorted(found[1].collect(), key=str)
    plan = found[1].select("features")._jdf.queryExecution().optimizedPlan().toString()
    assert "review_text" not in plan.split("Relation")[0]
