"""Data profiles of the review table: headline figures, classes, nulls, summaries.

Every profile is one aggregate (partial aggregation on each partition, one
small final merge) reshaped into rows with ``inline``; nothing row-level is
brought to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions.scalars import with_one_row
from revlens.functions.text import code_point_length

NUMERIC_COLUMNS = ("app_id", "review_score", "review_votes")
CATEGORICAL_COLUMNS = ("user_id", "event_type", "app_name", "review_text")
QUARTILES = (0.25, 0.5, 0.75)


def overview(silver: DataFrame) -> DataFrame:
    """Rows, distinct non-null app names, first and last review time."""
    return silver.agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("app_name").alias("distinct_apps"),
        F.min("timestamp").alias("first_review"),
        F.max("timestamp").alias("last_review"),
    )


def class_distribution(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows and percent of all rows per label value."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("reviews"))
    total = df.agg(F.count(F.lit(1)).alias("total"))
    return with_one_row(counts, total).select(
        label, "reviews", (100.0 * F.col("reviews") / F.col("total")).alias("percent")
    )


def class_counts(df: DataFrame, label: str = "label") -> DataFrame:
    """One row: positives (label 1) and negatives (label 0)."""
    return df.agg(
        F.count_if(F.col(label) == 1).alias("positives"),
        F.count_if(F.col(label) == 0).alias("negatives"),
    )


def imbalance_ratio(pos: Column, neg: Column) -> Column:
    """Majority over minority count, dividing by at least 1."""
    return F.greatest(pos, neg) / F.greatest(F.least(pos, neg), F.lit(1))


def class_imbalance(df: DataFrame, threshold: float = 2.0, label: str = "label") -> DataFrame:
    """Majority to minority ratio; flagged above ``threshold`` or when a class is empty."""
    c = class_counts(df, label)
    ratio = imbalance_ratio(F.col("positives"), F.col("negatives")).cast("double")
    return c.select(
        "positives",
        "negatives",
        ratio.alias("ratio"),
        ((ratio > threshold) | (F.least("positives", "negatives") == 0)).alias("imbalanced"),
    )


def describe_numeric(df: DataFrame, cols=NUMERIC_COLUMNS, quartiles: bool = True) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max per column."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"std{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
        if quartiles:
            aggs.append(F.percentile(x, list(QUARTILES)).alias(f"q{i}"))
    one = df.agg(*aggs)
    rows = []
    for i, c in enumerate(cols):
        fields = [
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").alias("count"),
            F.col(f"mean{i}").alias("mean"),
            F.col(f"std{i}").alias("std"),
            F.col(f"min{i}").alias("min"),
        ]
        if quartiles:
            fields += [F.col(f"q{i}")[k].alias(n) for k, n in enumerate(("p25", "p50", "p75"))]
        fields.append(F.col(f"max{i}").alias("max"))
        rows.append(F.struct(*fields))
    return one.select(F.inline(F.array(*rows)))


def describe_categorical(df: DataFrame, cols=CATEGORICAL_COLUMNS) -> DataFrame:
    """Filled count, distinct values, a most frequent value and its frequency per column.

    Values are unpivoted and counted per (column, SHA-256 of the value) with
    partial aggregation, then reduced per column: a hot value costs one
    partial row per task, and no long text is shuffled. One value per column
    is then looked up by its digest. Columns without values still get a row
    (0, 0, null, null).
    """
    pairs = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                    for c in cols
                ]
            )
        )
    ).filter(F.col("value").isNotNull())
    digests = pairs.withColumn("digest", F.unhex(F.sha2("value", 256)))
    per_value = digests.groupBy("column_name", "digest").agg(F.count(F.lit(1)).alias("n"))
    per_column = per_value.groupBy("column_name").agg(
        F.sum("n").alias("count"),
        F.count(F.lit(1)).alias("distinct"),
        F.max_by("digest", F.struct("n", "digest")).alias("digest"),
        F.max("n").alias("freq"),
    )
    top = digests.join(F.broadcast(per_column.select("column_name", "digest")), ["column_name", "digest"], "left_semi")
    per_column = per_column.join(top.groupBy("column_name").agg(F.any_value("value").alias("top")), "column_name")
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (
        F.broadcast(names)
        .join(per_column, "column_name", "left")
        .select(
            "column_name",
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
            F.coalesce(F.col("distinct"), F.lit(0)).cast("bigint").alias("distinct"),
            "top",
            F.col("freq").cast("bigint").alias("freq"),
        )
    )


def _null_test(df: DataFrame, c: str) -> Column:
    dtype = df.schema[c].dataType
    test = F.col(c).isNull()
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        test = test | F.isnan(F.col(c))
    return test


def null_profile(df: DataFrame) -> DataFrame:
    """Null count (NaN included) and percent of rows for every column."""
    one = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(_null_test(df, c)).alias(f"n{i}") for i, c in enumerate(df.columns)],
    )
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"))
            for i, c in enumerate(df.columns)
        ]
    )
    return one.select("rows", F.inline(rows)).select(
        "column_name",
        "null_count",
        F.when(F.col("rows") > 0, 100.0 * F.col("null_count") / F.col("rows"))
        .otherwise(0.0)
        .alias("null_pct"),
    )


def null_mask_sample(df: DataFrame, n: int = 2000, seed: int = 42) -> DataFrame:
    """0/1 missing flags per column for min(n, rows) rows drawn by a seeded hash.

    Rows are ranked by an xxhash64 of the seed and the whole row, so the draw
    depends only on seed and content (not on partitioning); a bounded top-n
    keeps at most ``n`` rows per task before the final merge.
    """
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    drawn = df.withColumn("__draw", key).orderBy("__draw").limit(n)
    return drawn.select(*[_null_test(df, c).cast("int").alias(f"{c}_missing") for c in df.columns])


def feature_summary(features: DataFrame, cols) -> DataFrame:
    """Count, mean, sample std, min and max (no quartiles) per column, as doubles."""
    return describe_numeric(features, cols, quartiles=False).withColumnRenamed("column_name", "feature")


def eda_report(bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """One row of 17 statistics over the three layers.

    Each part is a single aggregate; the one-row results are joined, so the
    report costs one pass per layer plus one grouping for the top app.
    """
    length = code_point_length(F.col("review_text"))
    label = F.col("label")
    s = silver.agg(
        F.count(F.lit(1)).alias("silver_rows"),
        (F.count_distinct("app_name") + F.max(F.col("app_name").isNull().cast("int"))).alias("distinct_apps"),
        F.count_if(label == 1).alias("positives"),
        F.count_if(label == 0).alias("negatives"),
        F.avg(length).alias("avg_length"),
        F.avg(F.when(label == 1, length)).alias("avg_length_pos"),
        F.avg(F.when(label == 0, length)).alias("avg_length_neg"),
        F.avg("review_votes").alias("votes_mean"),
        F.percentile_approx("review_votes", 0.5, 10000).alias("votes_median"),
        F.max("review_votes").alias("votes_max"),
    )
    top = (
        silver.groupBy("app_name")
        .agg(F.count(F.lit(1)).alias("top_app_count"))
        .orderBy(F.desc("top_app_count"), F.asc_nulls_last("app_name"))
        .limit(1)
        .withColumnRenamed("app_name", "top_app")
    )
    b = bronze.agg(F.count(F.lit(1)).alias("bronze_rows"))
    g = gold.agg(F.count(F.lit(1)).alias("gold_rows"))
    def pct(c):
        share = 100.0 * F.col(c) / F.col("silver_rows")
        return F.round(F.when(F.col("silver_rows") > 0, share).otherwise(0.0), 2)

    return (
        with_one_row(with_one_row(with_one_row(s, b), g), top)
        .select(
            "bronze_rows",
            "silver_rows",
            "gold_rows",
            F.col("distinct_apps").cast("bigint").alias("distinct_apps"),
            "positives",
            "negatives",
            pct("positives").alias("positive_pct"),
            pct("negatives").alias("negative_pct"),
            F.round(F.coalesce("avg_length", F.lit(0.0)), 1).alias("avg_length"),
            F.round(F.coalesce("avg_length_pos", F.lit(0.0)), 1).alias("avg_length_pos"),
            F.round(F.coalesce("avg_length_neg", F.lit(0.0)), 1).alias("avg_length_neg"),
            "top_app",
            "top_app_count",
            F.round("votes_mean", 2).alias("votes_mean"),
            F.col("votes_median").cast("bigint").alias("votes_median"),
            F.col("votes_max").cast("bigint").alias("votes_max"),
            F.round(imbalance_ratio(F.col("positives"), F.col("negatives")).cast("double"), 2).alias(
                "imbalance_ratio"
            ),
        )
    )
