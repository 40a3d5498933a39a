"""Words that one app's negative reviews use more often than those of all other apps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.scalars import with_one_row
from revlens.functions.text import WORD_STOP_WORDS, word_runs


def _surplus(observed: Column, row: Column, column: Column, total: Column) -> Column:
    """One cell's part of the log-likelihood ratio: O * ln(O / E), and 0 for an empty cell."""
    return F.when(observed > 0, observed * F.ln(observed * total / (row * column))).otherwise(0.0)


def log_likelihood(a: Column, b: Column, n: Column, rest: Column) -> Column:
    """Log-likelihood ratio of ``a`` of ``n`` reviews using a word against ``b`` of ``rest``."""
    a, b, n, rest = (c.cast("double") for c in (a, b, n, rest))
    total = n + rest
    using, without = a + b, total - a - b
    cells = ((a, n, using), (b, rest, using), (n - a, n, without), (rest - b, rest, without))
    return 2 * sum((_surplus(*cell, total) for cell in cells[1:]), _surplus(*cells[0], total))


def app_complaints(silver: DataFrame, k: int = 10, stop_words=WORD_STOP_WORDS, min_len: int = 3) -> DataFrame:
    """The ``k`` words per app name that set its negative reviews apart from those of the other apps.

    A review uses a word once, however often it holds it. Words that the app
    uses at a higher rate than the others are ranked by log-likelihood ratio,
    ties by word. Reviews without an app name count among the others only.

    Counts are folded before each shuffle, so a popular app or word costs one
    row per task. A word's total is a sum over its apps, not over its reviews.
    """
    negative = silver.filter(F.col("label") == 0)
    words = F.array_distinct(word_runs(F.col("review_text"), stop_words, min_len))
    used = negative.select("app_name", F.explode(words).alias("word"))
    counts = used.groupBy("app_name", "word").agg(F.count(F.lit(1)).alias("reviews"))
    counts = counts.withColumn("__using", F.sum("reviews").over(Window.partitionBy("word")))
    sizes = negative.groupBy("app_name").agg(F.count(F.lit(1)).alias("app_reviews"))
    rows = counts.join(sizes, "app_name")  # null names drop out here
    rows = with_one_row(rows, negative.agg(F.count(F.lit(1)).alias("__total")))
    a, n = F.col("reviews"), F.col("app_reviews")
    b, rest = F.col("__using") - a, F.col("__total") - n
    wide = lambda count: count.cast("decimal(18,0)")  # equal rates are told exactly, and large products fit
    more_often = wide(a) * wide(rest) > wide(b) * wide(n)  # false if there are no others
    scored = rows.filter(more_often).withColumn("score", log_likelihood(a, b, n, rest))
    best = Window.partitionBy("app_name").orderBy(F.desc("score"), F.asc("word"))
    ranked = scored.withColumn("rank", F.row_number().over(best).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("app_name", "word", "rank", "reviews", "app_reviews", "score")
