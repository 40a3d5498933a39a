"""Distributions and associations: lengths, votes, histograms, densities, correlations.

Quantiles are exact (Spark's ``percentile``, linear interpolation at
q * (n - 1)); its buffer holds one entry per distinct value, and lengths and
votes have few distinct values however many rows there are. Histogram bounds
and per-class statistics are one-row (or one-row-per-class) aggregates that
are broadcast back, so binning stays a narrow projection.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.scalars import with_one_row
from revlens.functions.text import code_point_length

CORRELATION_COLUMNS = ("app_id", "review_score", "review_votes", "text_length")


def with_length(df: DataFrame, name: str = "length") -> DataFrame:
    """Add the code-point length of ``review_text`` (0 for null text)."""
    return df.withColumn(name, code_point_length(F.col("review_text")))


def length_stats(silver: DataFrame) -> DataFrame:
    """Mean, exact median and 99th percentile, and maximum text length."""
    n = code_point_length(F.col("review_text"))
    return silver.agg(
        F.avg(n).alias("mean_length"),
        F.percentile(n, 0.5).alias("median_length"),
        F.percentile(n, 0.99).alias("p99_length"),
        F.max(n).cast("bigint").alias("max_length"),
    )


def approx_length_stats(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact mean and maximum; approximate median and p99 (actual lengths, rank error 1/accuracy)."""
    n = code_point_length(F.col("review_text"))
    q = F.percentile_approx(n, [0.5, 0.99], accuracy)
    return silver.agg(F.avg(n).alias("mean_length"), q.alias("q"), F.max(n).alias("max_length")).select(
        "mean_length",
        F.col("q")[0].cast("bigint").alias("median_length"),
        F.col("q")[1].cast("bigint").alias("p99_length"),
        F.col("max_length").cast("bigint").alias("max_length"),
    )


def length_by_class(silver: DataFrame) -> DataFrame:
    """Mean, median and sample std of text length per label."""
    n = code_point_length(F.col("review_text"))
    return silver.groupBy("label").agg(
        F.avg(n).alias("mean_length"),
        F.percentile(n, 0.5).alias("median_length"),
        F.stddev_samp(n).alias("std_length"),
    )


def vote_stats(silver: DataFrame) -> DataFrame:
    """Mean, median, maximum votes and the percent of all rows with zero votes."""
    v = F.col("review_votes")
    return silver.agg(
        F.avg(v).alias("mean_votes"),
        F.percentile(v, 0.5).alias("median_votes"),
        F.max(v).alias("max_votes"),
        (100.0 * F.count_if(v == 0) / F.count(F.lit(1))).alias("zero_pct"),
    )


def votes_by_class(silver: DataFrame) -> DataFrame:
    """Mean of non-null votes per label."""
    return silver.groupBy("label").agg(F.avg("review_votes").alias("mean_votes"))


def _bin_of(v: Column, lo: Column, w: Column, bins) -> Column:
    """Bin index of v for bins [lo + i*w, lo + (i+1)*w), the last one closed."""
    guess = F.floor((v - lo) / w).cast("int")
    fixed = (
        F.when(v < lo + guess * w, guess - 1)
        .when(v >= lo + (guess + 1) * w, guess + 1)
        .otherwise(guess)
    )
    return F.least(F.greatest(fixed, F.lit(0)), bins - 1)


def _bounds(lo: Column, hi: Column):
    same = lo == hi
    return F.when(same, lo - 0.5).otherwise(lo), F.when(same, hi + 0.5).otherwise(hi)


def histogram(values: DataFrame, col: str, bins: int = 100, by=()) -> DataFrame:
    """Equal-width histogram of ``col`` over its [min, max], empty bins kept.

    With ``by`` each group is binned over its own range. A constant column
    spans ±0.5 around its value. No rows when there are no values.
    """
    by = list(by)
    v = F.col(col).cast("double")
    vals = values.select(*by, v.alias("__v")).filter(F.col("__v").isNotNull())
    stats = vals.groupBy(*by).agg(
        F.min("__v").alias("__lo0"), F.max("__v").alias("__hi0"), F.count(F.lit(1)).alias("__n")
    )
    lo, hi = _bounds(F.col("__lo0"), F.col("__hi0"))
    stats = stats.select(*by, lo.alias("__lo"), hi.alias("__hi"), "__n").withColumn(
        "__w", (F.col("__hi") - F.col("__lo")) / F.lit(bins)
    )
    joined = vals.join(F.broadcast(stats), by, "inner") if by else with_one_row(vals, stats)
    counts = joined.groupBy(
        *by, _bin_of(F.col("__v"), F.col("__lo"), F.col("__w"), F.lit(bins)).alias("bin")
    ).agg(F.count(F.lit(1)).alias("reviews"))
    grid = stats.select(*by, "__lo", "__w", "__n", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, [*by, "bin"], "left").select(
        *by,
        "bin",
        (F.col("__lo") + F.col("bin") * F.col("__w")).alias("lower"),
        (F.col("__lo") + (F.col("bin") + 1) * F.col("__w")).alias("upper"),
        F.coalesce(F.col("reviews"), F.lit(0)).cast("bigint").alias("reviews"),
        "__n",
        "__w",
    )
    return out


def length_histogram(silver: DataFrame, bins: int = 100) -> DataFrame:
    """Histogram of text lengths over all rows."""
    return histogram(with_length(silver), "length", bins).select("bin", "lower", "upper", "reviews")


def vote_histogram(silver: DataFrame, bins: int = 100) -> DataFrame:
    """Linear histogram of the positive vote counts."""
    positive = silver.filter(F.col("review_votes") > 0)
    return histogram(positive, "review_votes", bins).select("bin", "lower", "upper", "reviews")


def clipped_lengths(silver: DataFrame, clip: float = 0.99) -> DataFrame:
    """(label, length) rows with lengths above the global ``clip`` quantile dropped."""
    lengths = with_length(silver).select("label", "length")
    cut = lengths.agg(F.percentile("length", clip).alias("__cut"))
    return with_one_row(lengths, cut).filter(F.col("length") <= F.col("__cut")).select("label", "length", "__cut")


def density_by_class(silver: DataFrame, bins: int = 80, clip: float = 0.99) -> DataFrame:
    """Per-label density histograms of clipped lengths; each integrates to 1."""
    h = histogram(clipped_lengths(silver, clip), "length", bins, by=("label",))
    return h.select(
        "label",
        "bin",
        "lower",
        "upper",
        "reviews",
        (F.col("reviews") / (F.col("__n") * F.col("__w"))).alias("density"),
    )


def kde_by_class(silver: DataFrame, points: int = 300, clip: float = 0.99) -> DataFrame:
    """Gaussian kernel density of clipped lengths per label on a fixed grid.

    Bandwidth is Scott's rule, h = s * n^(-1/5). Values are first counted per
    (label, length), so the grid evaluation costs distinct lengths x points
    rather than rows x points; the grid is generated per value row and
    summed per (label, point) with partial aggregation.
    """
    vals = clipped_lengths(silver, clip)
    cut = vals.agg(F.max("__cut").alias("__cut"))
    per_value = vals.groupBy("label", "length").agg(F.count(F.lit(1)).alias("__c"))
    stats = with_one_row(
        vals.groupBy("label").agg(F.count(F.lit(1)).alias("__n"), F.stddev_samp("length").alias("__s")), cut
    ).withColumn(
        "__h", F.col("__s") * F.pow(F.col("__n").cast("double"), F.lit(-0.2))
    )
    grid_x = F.col("__cut") * F.col("point") / F.lit(points - 1)
    terms = per_value.join(F.broadcast(stats), "label").select(
        "label",
        "length",
        "__c",
        "__n",
        "__h",
        "__s",
        "__cut",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
    )
    z = (grid_x - F.col("length")) / F.col("__h")
    valid = (F.col("__n") >= 2) & (F.col("__s") > 0)
    contrib = F.when(valid, F.col("__c") * F.exp(-z * z / 2.0))
    summed = terms.groupBy("label", "point").agg(
        F.sum(contrib).alias("__sum"),
        F.first("__n").alias("__n"),
        F.first("__h").alias("__h"),
        F.first("__cut").alias("__cut"),
        F.first(valid).alias("__valid"),
    )
    norm = F.col("__n") * F.col("__h") * F.lit(math.sqrt(2.0 * math.pi))
    return summed.select(
        "label",
        F.col("point").cast("int").alias("point"),
        grid_x.alias("x"),
        F.when(F.col("__valid"), F.col("__sum") / norm).alias("density"),
    )


def box_stats(df: DataFrame, col: str = "review_votes", by: str = "label") -> DataFrame:
    """Quartiles, 1.5 IQR whiskers (never inside the box) and outlier counts per group."""
    vals = df.select(by, F.col(col).cast("double").alias("__v")).filter(F.col("__v").isNotNull())
    q = vals.groupBy(by).agg(F.percentile("__v", [0.25, 0.5, 0.75]).alias("__q")).select(
        by,
        F.col("__q")[0].alias("q1"),
        F.col("__q")[1].alias("median"),
        F.col("__q")[2].alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    whiskers = (
        vals.join(F.broadcast(q), by)
        .groupBy(by, "q1", "median", "q3")
        .agg(
            F.min(F.when(F.col("__v") >= lo_fence, F.col("__v"))).alias("__lo"),
            F.max(F.when(F.col("__v") <= hi_fence, F.col("__v"))).alias("__hi"),
        )
        .select(
            by,
            "q1",
            "median",
            "q3",
            F.least(F.col("__lo"), F.col("q1")).alias("lower_whisker"),
            F.greatest(F.col("__hi"), F.col("q3")).alias("upper_whisker"),
        )
    )
    outliers = (
        vals.join(F.broadcast(whiskers), by)
        .groupBy(by)
        .agg(
            F.count_if(
                (F.col("__v") < F.col("lower_whisker")) | (F.col("__v") > F.col("upper_whisker"))
            ).alias("outliers")
        )
    )
    return whiskers.join(outliers, by).select(
        by, "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"
    )


def _pearson(a: str, b: str):
    """Aggregates for Pearson r of two columns over pairwise-complete rows."""
    x, y = F.col(a).cast("double"), F.col(b).cast("double")
    return F.regr_count(y, x), F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x)


def _r(n: Column, sxy: Column, sxx: Column, syy: Column) -> Column:
    ok = (n >= 2) & (sxx > 0) & (syy > 0)
    return F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), sxy / F.sqrt(sxx * syy))))


def with_text_length(df: DataFrame) -> DataFrame:
    """Add ``text_length``: code points of review_text (null stays null)."""
    return df.withColumn("text_length", F.length("review_text"))


def correlation_matrix(df: DataFrame, cols=CORRELATION_COLUMNS) -> DataFrame:
    """Pairwise-complete Pearson correlations of every ordered pair, in long form.

    One aggregate computes co-moments of every unordered pair; null when
    fewer than two pairs or a variable is constant on them.
    """
    cols = list(cols)
    aggs, pairs = [], []
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            b = cols[j]
            n, sxy, sxx, syy = _pearson(a, b)
            k = len(pairs)
            aggs += [n.alias(f"n{k}"), sxy.alias(f"xy{k}"), sxx.alias(f"xx{k}"), syy.alias(f"yy{k}")]
            pairs.append((a, b, k))
    one = df.agg(*aggs)
    rows = []
    for a, b, k in pairs:
        r = _r(F.col(f"n{k}"), F.col(f"xy{k}"), F.col(f"xx{k}"), F.col(f"yy{k}"))
        if a == b:
            r = F.when(r.isNotNull(), F.lit(1.0))
        rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.alias("r")))
        if a != b:
            rows.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), r.alias("r")))
    return one.select(F.inline(F.array(*rows)))


def _beta_fraction(x: float, a: float, b: float, depth: int) -> float:
    """1 / (1 + d1 / (1 + d2 / ...)) cut after ``depth`` terms, evaluated from the innermost (DLMF 8.17.22)."""
    value = 1.0
    for term in range(depth, 0, -1):
        m, odd = divmod(term, 2)
        place = a + 2 * m
        if odd:
            d = -(a + m) * (a + b + m) * x / (place * (place + 1))
        else:
            d = m * (b - m) * x / ((place - 1) * place)
        value = 1.0 + d / value
    return 1.0 / value


def _converged_fraction(x: float, a: float, b: float) -> float:
    """The fraction at twice the depth until that no longer changes it; large ``a`` or ``b`` need more terms."""
    depth, last = 32, _beta_fraction(x, a, b, 16)
    while depth <= 1 << 20:
        value = _beta_fraction(x, a, b, depth)
        if abs(value - last) <= 1e-15 * abs(value):
            return value
        depth, last = 2 * depth, value
    return last


def regularized_incomplete_beta(x: float, a: float, b: float) -> float:
    """I_x(a, b) for x in [0, 1] and positive a, b."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _converged_fraction(x, a, b) / a
    return 1.0 - front * _converged_fraction(1.0 - x, b, a) / b


def student_t_two_sided(t: float, dof: float) -> float:
    """Two-sided tail probability of Student's t: I_{dof/(dof+t^2)}(dof/2, 1/2)."""
    if math.isinf(t):
        return 0.0
    return regularized_incomplete_beta(dof / (dof + t * t), dof / 2.0, 0.5)


def point_biserial(df: DataFrame, binary: str = "review_score", value: str = "review_votes") -> DataFrame:
    """Pearson r of a binary and a numeric column over complete pairs, with a t-test.

    t = r * sqrt((n - 2) / (1 - r^2)). The co-moments are one distributed
    aggregate; the two-sided p-value of Student's t with n - 2 degrees of
    freedom is then evaluated on that single summary row.
    """
    n, sxy, sxx, syy = _pearson(binary, value)
    one = df.agg(n.alias("n"), sxy.alias("sxy"), sxx.alias("sxx"), syy.alias("syy"))
    r = F.when(F.col("n") >= 3, _r(F.col("n"), F.col("sxy"), F.col("sxx"), F.col("syy")))
    summary = one.select(F.col("n").cast("bigint").alias("n"), r.alias("r")).first()
    count, rho = int(summary["n"]), summary["r"]
    t = p = significant = None
    if rho is not None:
        if abs(rho) >= 1.0:
            t, p = math.copysign(math.inf, rho), 0.0
        else:
            t = rho * math.sqrt((count - 2) / (1.0 - rho * rho))
            p = student_t_two_sided(t, count - 2.0)
        significant = p < 0.05
    return df.sparkSession.createDataFrame(
        [(count, rho, t, p, significant)], "n bigint, r double, t double, p_value double, significant boolean"
    )
