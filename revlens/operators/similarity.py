"""Apps whose reviews use similar words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.scalars import with_one_row
from revlens.functions.text import word_runs

DIGITS = 6
#: Apps that are compared with as many others at a time, and distinct words multiplied at a time.
BLOCK_APPS, BLOCK_WORDS = 1000, 4096


def app_vectors(silver: DataFrame, min_doc_freq: int = 5) -> DataFrame:
    """Per app id with a weighted word: ``words`` and their TF-IDF ``weights``, of length 1 as a vector.

    All reviews of an app form one document. Words in fewer than
    ``min_doc_freq`` documents, and those in all, weigh nothing and are left out.
    """
    reviews = silver.filter(F.col("app_id").isNotNull())
    used = reviews.select("app_id", F.explode(word_runs(F.col("review_text"))).alias("word"))
    counts = used.groupBy("app_id", "word").agg(F.count(F.lit(1)).alias("tf"))
    known = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df")).filter(F.col("df") >= min_doc_freq)
    total = reviews.agg(F.count_distinct("app_id").alias("documents"))
    weight = F.col("tf") * F.ln((F.col("documents") + 1) / (F.col("df") + 1))
    rows = with_one_row(counts.join(known, "word"), total).select("app_id", "word", weight.alias("weight")).filter("weight > 0")
    vectors = rows.groupBy("app_id").agg(F.sort_array(F.collect_list(F.struct("word", "weight"))).alias("parts"))
    norm = F.sqrt(F.aggregate("parts", F.lit(0.0), lambda total, part: total + part.weight * part.weight))
    return vectors.withColumn("norm", norm).select(
        "app_id",
        F.col("parts.word").alias("words"),
        F.transform("parts", lambda part: part.weight / F.col("norm")).alias("weights"),
    )


def _products(words: pa.ChunkedArray, weights: pa.ChunkedArray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dot products of the vectors in the rows ``left`` with those in the rows ``right``."""
    codes = words.combine_chunks().flatten().dictionary_encode().indices.to_numpy()
    values = weights.combine_chunks().flatten().to_numpy()
    rows = np.repeat(np.arange(len(words)), [len(row) for row in words])
    order = np.argsort(codes, kind="stable")
    codes, values, rows = codes[order], values[order], rows[order]
    total = np.zeros((len(left), len(right)))
    for first in range(0, int(codes[-1]) + 1, BLOCK_WORDS):
        part = slice(*np.searchsorted(codes, (first, first + BLOCK_WORDS)))
        dense = np.zeros((len(words), BLOCK_WORDS))
        dense[rows[part], codes[part] - first] = values[part]
        total += dense[left] @ dense[right].T
    return total


def similar_apps(silver: DataFrame, k: int = 10, min_doc_freq: int = 5, block_apps: int = BLOCK_APPS) -> DataFrame:
    """The ``k`` most similar other apps of each app id, by the cosine of their word vectors.

    Pairs that share no weighted word are left out. Ties go to the smaller id.

    Apps are dealt into blocks of about ``block_apps``, and each two blocks meet
    in one task, which multiplies their vectors and returns ``k`` partners per
    app. So a word that most apps use makes no more pairs than any other.
    """
    vectors = app_vectors(silver, min_doc_freq)
    blocks = F.ceil(F.col("apps") / block_apps)
    placed = with_one_row(vectors, silver.agg(F.count_distinct("app_id").alias("apps")))
    placed = placed.withColumns({"blocks": blocks, "block": F.pmod(F.xxhash64("app_id"), blocks)})
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    met = met.select(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "app_id", "words", "weights")

    def partners(key: tuple, table: pa.Table) -> pa.Table:
        low, high = (value.as_py() for value in key)
        table = table.sort_by("app_id")
        ids, block = table["app_id"].to_numpy(), table["block"].to_numpy()
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        found = []
        if len(left) and len(right):
            cosine = np.round(_products(table["words"], table["weights"], left, right), DIGITS)
            if low == high:
                np.fill_diagonal(cosine, 0)
            for some, others, values in ((left, right, cosine), (right, left, cosine.T))[: 1 if low == high else 2]:
                best = np.argsort(-values, axis=1, kind="stable")[:, :k]  # equal ones stay in order of their ids
                found.append((np.repeat(ids[some], best.shape[1]), ids[others][best].ravel(), np.take_along_axis(values, best, 1).ravel()))
        app, similar, values = (np.concatenate(part) for part in zip(*found, strict=True)) if found else (ids[:0], ids[:0], np.zeros(0))
        return pa.table({"app_id": app, "similar_app_id": similar, "similarity": values}).filter(pa.array(values > 0))

    pairs = met.groupBy("low", "high").applyInArrow(partners, "app_id int, similar_app_id int, similarity double")
    best = Window.partitionBy("app_id").orderBy(F.desc("similarity"), "similar_app_id")
    ranked = pairs.withColumn("rank", F.row_number().over(best).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("app_id", "similar_app_id", "rank", "similarity")
