"""How apps are received: a ranked scorecard, and the days when negative reviews piled up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.calendar import review_date

#: Standard normal quantile of a two-sided 95% interval.
Z_95 = 1.96
SCORE_DIGITS = 6


def wilson_lower_bound(positives: Column, n: Column, z: float = Z_95) -> Column:
    """Lower end of the Wilson interval for a share of ``positives`` in ``n``."""
    p = positives / n
    spread = z * F.sqrt(p * (1 - p) / n + z * z / (4 * n * n))
    return (p + z * z / (2 * n) - spread) / (1 + z * z / n)


def _most_helpful(label: int) -> Column:
    """Smallest of (no votes known, negated votes, text) among the reviews with ``label``: the most helpful text."""
    votes = F.col("review_votes")
    key = F.struct(votes.isNull().alias("unknown"), (-votes.cast("bigint")).alias("votes"), F.col("review_text").alias("text"))
    return F.min(F.when(F.col("label") == label, key))


def app_scorecard(silver: DataFrame) -> DataFrame:
    """One row per app id, ranked by the lower end of the 95% interval of its positive share.

    So an app with few reviews doesn't lead by luck. ``praise`` and
    ``criticism`` are the positive and the negative review with the most votes.
    Repeated rows count once; rows without an app id are left out. Ties between
    names or texts go to the smallest.

    Reviews are folded per app and name first, so a popular app costs one row
    per task and name.
    """
    reviews = silver.filter(F.col("app_id").isNotNull()).distinct()
    named = reviews.groupBy("app_id", "app_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("label") == 1).alias("up"),
        _most_helpful(1).alias("praise"),
        _most_helpful(0).alias("criticism"),
    )
    name = F.when(F.col("app_name").isNotNull(), F.struct((-F.col("n")).alias("n"), F.col("app_name").alias("name")))
    apps = named.groupBy("app_id").agg(
        F.min(name).getField("name").alias("app_name"),
        F.sum("n").alias("reviews"),
        F.sum("up").alias("positives"),
        F.min("praise").getField("text").alias("praise"),
        F.min("criticism").getField("text").alias("criticism"),
    )
    scored = apps.withColumn("score", F.round(wilson_lower_bound(F.col("positives"), F.col("reviews")), SCORE_DIGITS))
    # ranks come from the distinct scores: at most a million and one, however many apps there are
    per_score = scored.groupBy("score").agg(F.count(F.lit(1)).alias("apps"))
    higher = F.sum("apps").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1))
    ranks = per_score.select("score", (F.coalesce(higher, F.lit(0)) + 1).cast("int").alias("rank"))
    return scored.join(ranks, "score").select(
        "app_id", "app_name", "reviews", "positives", "score", "rank", "praise", "criticism"
    )


def review_bombs(silver: DataFrame, max_days: int = 7) -> DataFrame:
    """Per app id, the period of up to ``max_days`` days whose negative reviews most exceed the app's usual share.

    The excess is the number of negative reviews in the period less those
    expected from the app's share over all time. Apps whose reviews never exceed
    it give no row. Of equal periods the shortest counts, then the earliest.
    Repeated rows count once; rows without an app id or a time are left out.

    Only one row per app and day enters the search for periods. Excesses are
    compared as whole numbers, multiplied by the app's reviews.
    """
    dated = silver.filter(F.col("app_id").isNotNull() & F.col("timestamp").isNotNull()).distinct()
    days = dated.groupBy("app_id", review_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 0).alias("m")
    )
    app = Window.partitionBy("app_id")
    wide = lambda count: count.cast("decimal(18,0)")
    days = days.withColumns({"total": F.sum("n").over(app), "number": F.unix_date("day")})
    share = wide(F.col("m")) * wide(F.col("total")) - wide(F.col("n")) * wide(F.sum("m").over(app))
    days = days.withColumn("surplus", share.cast("decimal(38,0)"))
    before = app.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    running = {f"{c}_before": F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("n", "m", "surplus")}
    # the best period up to a day begins where the running surplus was lowest, at the latest such day
    start = F.struct(F.col("surplus_before").cast("decimal(38,0)").alias("surplus"), (-F.col("number")).alias("number"), "day", "n_before", "m_before")
    recent = app.orderBy("number").rangeBetween(1 - max_days, 0)
    ending = days.withColumns(running).withColumn("start", F.min(start).over(recent))
    period = F.struct(
        (F.col("start.surplus") - F.col("surplus_before") - F.col("surplus")).cast("decimal(38,0)").alias("order"),
        (F.col("number") + F.col("start.number")).alias("days"),
        F.col("start.day").alias("first_day"),
        F.col("day").alias("last_day"),
        (F.col("n_before") + F.col("n") - F.col("start.n_before")).alias("reviews"),
        (F.col("m_before") + F.col("m") - F.col("start.m_before")).alias("negatives"),
        "total",
    )
    best = ending.groupBy("app_id").agg(F.min(period).alias("p")).filter(F.col("p.order") < 0)
    return best.select(
        "app_id", "p.first_day", "p.last_day", "p.reviews", "p.negatives", (-F.col("p.order").cast("double") / F.col("p.total")).alias("excess")
    )
