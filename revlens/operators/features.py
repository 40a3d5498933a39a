"""Model features: text-style columns, TF-IDF, assembled vectors, class weights, splits.

Tokenising, hashing, IDF and assembly are MLlib transformers (JVM-side);
document frequencies are reduced to a 5,000-slot vector, so nothing grows
with the data on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover, Tokenizer, VectorAssembler
from pyspark.ml.linalg import SparseVector, DenseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.scalars import with_one_row
from revlens.functions.text import exclamation_count, uppercase_ratio, word_count

TEXT_FEATURES = ("text_length", "word_count", "review_votes_d", "uppercase_ratio", "exclamation_count")
NUM_HASH_FEATURES = 5000
MIN_DOC_FREQ = 5
FEATURE_WIDTH = NUM_HASH_FEATURES + len(TEXT_FEATURES)


def text_features(df: DataFrame, votes: Column | None = None) -> DataFrame:
    """Add the five style features of ``review_text`` as doubles.

    Length in code points; pieces after splitting at white-space runs; votes;
    share of ASCII capitals (0 for empty text); count of '!'. ``votes``
    overrides the votes expression (for example clipped at 0).
    """
    text = F.col("review_text")
    v = F.col("review_votes") if votes is None else votes
    return df.withColumns(
        {
            "text_length": F.length(text).cast("double"),
            "word_count": word_count(text).cast("double"),
            "review_votes_d": v.cast("double"),
            "uppercase_ratio": uppercase_ratio(text).cast("double"),
            "exclamation_count": exclamation_count(text),
        }
    )


def token_stages(text_col: str = "review_text"):
    """Tokenizer (lower-case, split at each white-space character) and stop words."""
    return [
        Tokenizer(inputCol=text_col, outputCol="raw_tokens"),
        StopWordsRemover(inputCol="raw_tokens", outputCol="tokens"),
    ]


def tokenize(df: DataFrame) -> DataFrame:
    """Model tokens of each review: split at single white-space, stop words removed."""
    out = df
    for stage in token_stages():
        out = stage.transform(out)
    return out


def hashing_stage(num_features: int = NUM_HASH_FEATURES) -> HashingTF:
    """Raw term counts in ``num_features`` MurmurHash3 buckets."""
    return HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features)


def idf_stage(min_doc_freq: int = MIN_DOC_FREQ) -> IDF:
    """ln((N + 1) / (df + 1)) per bucket, 0 below ``min_doc_freq`` documents."""
    return IDF(inputCol="tf", outputCol="tfidf", minDocFreq=min_doc_freq)


def assembler_stage(output: str = "features", votes_col: str = "review_votes_d") -> VectorAssembler:
    """Slots 0-4999: TF-IDF; 5000-5004: the five style features. Skips invalid rows."""
    cols = [votes_col if c == "review_votes_d" else c for c in TEXT_FEATURES]
    return VectorAssembler(inputCols=["tfidf", *cols], outputCol=output, handleInvalid="skip")


def hashed_tf(df: DataFrame, num_features: int = NUM_HASH_FEATURES) -> DataFrame:
    """Add the ``tf`` vector of term counts."""
    return hashing_stage(num_features).transform(tokenize(df))


def sparse_entries(df: DataFrame, vector_col: str, keep, slot: str = "bucket", value: str = "value") -> DataFrame:
    """Long form of a vector column: one row per stored (slot, value) entry.

    Dense vectors list every slot; sparse ones only their stored entries.
    """
    parsed = df.select(*keep, F.unwrap_udt(vector_col).alias("__v"))
    v = F.col("__v")
    idx = F.when(v["type"] == 0, v["indices"]).otherwise(
        F.sequence(F.lit(0), F.size(v["values"]) - 1)
    )
    return parsed.select(*keep, F.inline(F.arrays_zip(idx.alias(slot), v["values"].alias(value))))


def tf_idf(df: DataFrame, min_doc_freq: int = MIN_DOC_FREQ, num_features: int = NUM_HASH_FEATURES) -> DataFrame:
    """Add ``tf`` and ``tfidf`` vectors, with the IDF fitted on ``df`` itself."""
    tf = hashed_tf(df, num_features)
    return idf_stage(min_doc_freq).fit(tf).transform(tf)


def class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Per label: rows and weight = N / (classes present * rows)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.agg(F.sum("rows").alias("__n"), F.count(F.lit(1)).alias("__c"))
    return with_one_row(counts, totals).select(
        label, "rows", (F.col("__n") / (F.col("__c") * F.col("rows"))).alias("weight")
    )


def with_class_weights(df: DataFrame, fit_on: DataFrame | None = None, label: str = "label") -> DataFrame:
    """Add ``classWeight`` from the class counts of ``fit_on`` (default: ``df``)."""
    weights = class_weights(df if fit_on is None else fit_on, label).select(
        label, F.col("weight").alias("classWeight")
    )
    return df.join(F.broadcast(weights), label, "left")


def complete(df: DataFrame) -> DataFrame:
    """Rows that feature assembly keeps, of those that went through ``prepare_text``.

    Their text is never null, and neither is what is counted in it, so only votes can be missing.
    """
    votes = F.col("review_votes_d")
    return df.filter(votes.isNotNull() & ~F.isnan(votes))


def assembled_labels(df: DataFrame, label: str = "label") -> DataFrame:
    """Labels of the rows that feature assembly keeps, found without building any feature vector."""
    return complete(prepare_text(df)).select(label)


def split_column(df: DataFrame, train: float = 0.8, seed: int = 42) -> Column:
    """'train' or 'test' from a seeded hash of the whole row, without what ``with_terms`` added.

    Depends only on seed and row content, so it is repeatable whatever the
    partitioning; equal rows land on the same side.
    """
    own = [c for c in df.columns if not (_has_terms(df) and c in TERM_COLUMNS)]
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in own]), F.lit(1_000_000))
    return F.when(h < F.lit(int(round(train * 1_000_000))), "train").otherwise("test")


def split_train_test(df: DataFrame, train: float = 0.8, seed: int = 42, method: str = "hash"):
    """(train, test) DataFrames; ``method="random"`` uses ``randomSplit`` instead."""
    if method == "random":
        a, b = df.randomSplit([train, 1.0 - train], seed)
        return a, b
    tagged = df.withColumn("__split", split_column(df, train, seed))
    return (
        tagged.filter(F.col("__split") == "train").drop("__split"),
        tagged.filter(F.col("__split") == "test").drop("__split"),
    )


def feature_pipeline(
    num_features: int = NUM_HASH_FEATURES, min_doc_freq: int = MIN_DOC_FREQ, with_clipped: bool = True
) -> Pipeline:
    """Tokenize, remove stop words, hash, IDF and assemble the 5,005-slot vector.

    With ``with_clipped`` a second vector ``features_nn`` is assembled with
    the votes slot clipped at 0. TF-IDF weights, lengths, counts and ratios
    are never negative, so this equals clipping every slot of ``features``
    at 0 while keeping the vector sparse (what naive Bayes needs).
    """
    stages = [*token_stages(), hashing_stage(num_features), idf_stage(min_doc_freq), assembler_stage()]
    if with_clipped:
        stages.append(assembler_stage("features_nn", "review_votes_nn"))
    return Pipeline(stages=stages)


def prepare_text(df: DataFrame) -> DataFrame:
    """Fill null text with '' and add the style features and the clipped votes."""
    filled = df.withColumn("review_text", F.coalesce(F.col("review_text"), F.lit("")))
    feats = text_features(filled)
    return feats.withColumn("review_votes_nn", F.greatest(F.col("review_votes_d"), F.lit(0.0)))


#: Columns that ``with_terms`` adds.
TERM_COLUMNS = (*TEXT_FEATURES, "review_votes_nn", "tf")


def with_terms(df: DataFrame) -> DataFrame:
    """Add all that features take from a text by itself: style features, clipped votes and term counts.

    Stored once, such rows serve any number of feature fits, which then don't read the texts again.
    """
    own = df.columns
    counted = hashed_tf(prepare_text(df.withColumn("__text", F.col("review_text"))))
    return counted.select(*[F.col("__text").alias(c) if c == "review_text" else c for c in own], *TERM_COLUMNS)


def _has_terms(df: DataFrame) -> bool:
    return set(TERM_COLUMNS) <= set(df.columns)


def fit_features(train: DataFrame, with_clipped: bool = True) -> PipelineModel:
    """Fit the feature pipeline (the IDF) on ``train`` rows."""
    pipeline = feature_pipeline(with_clipped=with_clipped)
    if not _has_terms(train):
        return pipeline.fit(prepare_text(train))
    return PipelineModel(stages=[stage.fit(train) if isinstance(stage, IDF) else stage for stage in pipeline.getStages()])


def apply_features(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Assembled features of ``df``; rows with a null or NaN feature are dropped.

    They are dropped first: an assembler that skips rows has every text turned
    into numbers twice, once to test the row and once to assemble it.
    """
    counted = _has_terms(df)
    out = complete(df if counted else prepare_text(df))
    for stage in model.stages:
        if counted and isinstance(stage, (Tokenizer, StopWordsRemover, HashingTF)):
            continue
        if isinstance(stage, VectorAssembler):
            stage = stage.copy({stage.handleInvalid: "error"})
        out = stage.transform(out)
    return out


def _clip_vector(v):
    if v is None:
        return None
    if isinstance(v, SparseVector):
        return SparseVector(v.size, v.indices, [max(x, 0.0) for x in v.values])
    return DenseVector([max(x, 0.0) for x in v.toArray()])


def clip_negative(df: DataFrame, col: str = "features", out: str = "features_nn") -> DataFrame:
    """Element-wise max(x, 0) of a vector column; sparse vectors stay sparse and nulls stay null."""
    return df.withColumn(out, F.udf(_clip_vector, VectorUDT())(F.col(col)))
