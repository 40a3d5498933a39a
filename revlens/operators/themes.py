"""Themes of the reviews: a topic model over their content words.

The model is fitted by online variational Bayes, as MLlib's ``LDA`` does. Here a
task finds the themes of thousands of reviews together, not of one after the other.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.text import word_runs
from revlens.session import share_package

#: Priors below 1 favour few themes per review and few words per theme.
REVIEW_PRIOR, WORD_PRIOR = 0.1, 0.01
#: Passes of the fit, each over a share of the reviews.
PASSES, SHARE = 40, 0.3
#: A pass counts by (DELAY + its number) ** -DECAY.
DELAY, DECAY = 1024, 0.51
#: A review's themes are settled when they change by less on average, or after so many steps.
LEAST_CHANGE, STEPS = 1e-3, 100
#: Reviews whose themes are found together; more would leave the processor's cache.
TOGETHER = 1000
#: Words whose figures are summed together.
PART = 1 << 14


class ThemeModel(NamedTuple):
    """Counts a review's words and finds its themes."""

    counter: CountVectorizerModel
    words: np.ndarray  # how much of each word (row) each theme holds, as a count
    prior: np.ndarray  # of each theme in a review


def _digamma(x: np.ndarray) -> np.ndarray:
    near = x * (x + 3)
    up = 1 / (x + 4)
    square = up * up
    series = up / 2 + square * (1 / 12 - square * (1 / 120 - square / 252))
    return -np.log(up) - series - (2 * x + 3) * (2 * near + 2) / (near * (near + 2))  # the last is the sum of 1 / (x + i) below 4


def _trigamma(x: np.ndarray) -> np.ndarray:
    up = x + 6
    return 1 / up + 1 / (2 * up**2) + 1 / (6 * up**3) - 1 / (30 * up**5) + 1 / (42 * up**7) + sum(1 / (x + i) ** 2 for i in range(6))


def _expected(counts: np.ndarray, axis: int = -1) -> np.ndarray:
    """Expected logarithms of shares that follow a Dirichlet distribution."""
    return _digamma(counts) - _digamma(counts.sum(axis=axis, keepdims=True))


def _settle(sizes: np.ndarray, held: np.ndarray, number: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """The themes of reviews, as counts, whose words the themes hold by the rows of ``held``."""
    found = np.ones((len(sizes), len(prior)), np.float32)
    left, at = np.arange(len(sizes)), np.repeat(np.arange(len(sizes)), sizes)  # of reviews that aren't settled yet
    for _ in range(STEPS):
        if not len(left):
            break
        before = found[left]
        share = np.exp(_digamma(before))
        part = held * (number / np.einsum("ij,ij->i", share[at], held))[:, None]
        after = prior + share * np.add.reduceat(part, np.flatnonzero(np.diff(at, prepend=-1)), axis=0)
        found[left] = after
        moving = np.abs(after - before).mean(axis=1) >= LEAST_CHANGE
        if not moving.all():
            kept = moving[at]
            left, at, number, held = left[moving], (np.cumsum(moving) - 1)[at[kept]], number[kept], held[kept]
    return found


def _find_themes(slots: pa.Array, values: pa.Array, words: np.ndarray, prior: np.ndarray) -> tuple[np.ndarray, ...]:
    """Reviews with words, the themes of each as counts, and the ``slot``, number and row of each of their words."""
    sizes = slots.value_lengths().to_numpy()
    filled, sizes = np.flatnonzero(sizes), sizes[sizes > 0]
    slot, n = slots.flatten().to_numpy(), values.flatten().to_numpy()
    row = np.repeat(np.arange(len(filled)), sizes)
    ends, found = np.append(0, np.cumsum(sizes)), [np.zeros((0, len(prior)))]
    for first in range(0, len(sizes), TOGETHER):
        some = sizes[first : first + TOGETHER]
        own = slice(ends[first], ends[first + len(some)])
        found.append(_settle(some, words[slot[own]].astype(np.float32), n[own].astype(np.float32), prior.astype(np.float32)))
    found = np.concatenate(found)
    return filled, found, slot, n, row


def _one_pass(reviews: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, int]:
    """Sums over ``reviews``: each theme's count of each word, the expected logarithms of theme shares, and reviews with words."""
    shared = reviews.sparkSession.sparkContext.broadcast((np.exp(_expected(model[0], 0)), model[1]))
    size, k = model[0].shape

    def count(batches):
        words, prior = shared.value
        sums, logs, reviews = np.zeros((size, k)), np.zeros(k), 0
        for batch in batches:
            filled, found, slot, n, row = _find_themes(batch["slots"], batch["values"], words, prior)
            share, held = np.exp(_digamma(found))[row], words[slot]
            part = share * held
            part *= (n / part.sum(axis=1))[:, None]
            for theme in range(k):
                sums[:, theme] += np.bincount(slot, part[:, theme], size)
            logs, reviews = logs + _expected(found).sum(axis=0), reviews + len(filled)
        if reviews:
            parts = [np.append(logs, reviews), *(sums[first : first + PART] for first in range(0, size, PART))]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array([part.tobytes() for part in parts], pa.binary())], ["part", "sums"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(sums.as_buffer()) for sums in table["sums"])
        return pa.table({"part": table["part"][:1], "sums": pa.array([total.tobytes()], pa.binary())})

    schema = "part int, sums binary"
    found = sorted(reviews.mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect())
    shared.unpersist()
    if not found:
        return np.zeros((size, k)), np.zeros(k), 0
    first, *others = (np.frombuffer(row.sums) for row in found)
    return np.concatenate(others).reshape(size, k), first[:-1], int(first[-1])


def _next_prior(prior: np.ndarray, logs: np.ndarray, weight: float) -> np.ndarray:
    """A step of Newton's method towards the prior that suits the mean expected logarithms ``logs``."""
    slope, curve = logs - _expected(prior), -_trigamma(prior)
    shift = (slope / curve).sum() / (1 / _trigamma(prior.sum()) + (1 / curve).sum())
    new = prior - weight * (slope - shift) / curve
    return new if (new > 0).all() else prior


def with_words(silver: DataFrame) -> DataFrame:
    """``silver`` with the content ``words`` of each review."""
    return silver.withColumn("words", word_runs(F.col("review_text")))


def fit_themes(silver: DataFrame, k: int = 10, min_doc_freq: int = 5, seed: int = 42) -> ThemeModel | None:
    """A model of ``k`` themes over the words found in ``min_doc_freq`` or more reviews; None without such words.

    Spark's driver holds one number per theme and distinct word, so a larger
    ``min_doc_freq`` suits reviews in the billions.
    """
    reviews = with_words(silver).select("words")
    found = reviews.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count()
    vocabulary = found.filter(F.col("count") >= min_doc_freq).count()
    if not vocabulary:
        return None
    counter = CountVectorizer(inputCol="words", outputCol="word_counts", minDF=min_doc_freq, vocabSize=vocabulary).fit(reviews)
    share_package(silver.sparkSession)
    counted = _word_counts(counter.transform(reviews)).persist()  # every pass reads it
    try:
        total, pick = counted.count(), np.random.default_rng(seed)
        words, prior = pick.gamma(100, 1 / 100, (vocabulary, k)), np.full(k, REVIEW_PRIOR)
        for number in range(PASSES):
            sums, logs, n = _one_pass(counted.sample(SHARE, seed + number), (words, prior))
            if n:
                weight = (DELAY + number) ** -DECAY
                words = (1 - weight) * words + weight * (sums * (total / n) + WORD_PRIOR)
                prior = _next_prior(prior, logs / n, weight)
        return ThemeModel(counter, words, prior)
    finally:
        counted.unpersist()


def _word_counts(counted: DataFrame, *others: str) -> DataFrame:
    vector = F.unwrap_udt("word_counts")
    return counted.select(*others, vector["indices"].alias("slots"), vector["values"].alias("values"))


def theme_words(model: ThemeModel) -> DataFrame:
    """``theme``, ``word`` and ``weight``: every word's share of every theme."""
    size, k = model.words.shape
    shares = (model.words / model.words.sum(axis=0)).T.ravel()
    columns = {"theme": np.repeat(np.arange(k, dtype=np.int32), size), "word": model.counter.vocabulary * k, "weight": shares}
    return SparkSession.active().createDataFrame(pa.table(columns))


def review_themes(model: ThemeModel, silver: DataFrame) -> DataFrame:
    """``silver`` with ``themes``: how much of each theme a review holds; all 0 for one without known words."""
    share_package(silver.sparkSession)
    shared = silver.sparkSession.sparkContext.broadcast((np.exp(_expected(model.words, 0)), model.prior))

    @F.arrow_udf("array<double>")
    def themes(slots: pa.Array, values: pa.Array) -> pa.Array:
        filled, found, *_ = _find_themes(slots, values, *shared.value)
        shares = np.zeros((len(slots), found.shape[1]))
        shares[filled] = found / found.sum(axis=1, keepdims=True)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(slots) + 1) * found.shape[1], pa.int32()), pa.array(shares.ravel()))

    held = _word_counts(model.counter.transform(with_words(silver)), *silver.columns)
    return held.withColumn("themes", themes("slots", "values")).drop("slots", "values")
