"""Exact deduplication by sorting the documents by content.

Splitters sampled from the first characters of the texts, and from a hash of the
whole where these are equal, deal the rows out by range. An external sort places
equal texts next to each other, and neighbours are compared in full. A
text that makes up a large share of all rows is dealt out over several ranges
by a salt; the few partial results of such texts are then merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.common import stored, whole_text

#: A text is dealt out over SALTS ranges if its copies exceed one part in HOT_SHARE of all rows.
#: So there are at most HOT_SHARE such texts, whatever the input.
HOT_SHARE = 1000
SALTS = 64
#: First characters by which texts are ranged. Spark's driver gets samples of these, never whole texts.
LEAD = 32


def hot_hashes(docs: DataFrame, text: Column) -> list[int]:
    """Hashes of the texts that many rows share; at most ``HOT_SHARE``."""
    total = docs.count()
    counts = docs.groupBy(F.xxhash64(text).alias("h")).agg(F.count("*").alias("n"))
    return [row.h for row in counts.where(F.col("n") * HOT_SHARE > total).where("n > 1").collect()]


def compared(docs: DataFrame) -> DataFrame:
    """``docs`` as the struct ``row``, with what its neighbours in content order say.

    Adds ``text_sha256``, ``salt``, ``hot``, and within equal texts of one salt
    ``best`` (largest doc_id), ``copies`` and ``leads`` (one row with that id).
    """
    text = whole_text("row.text")
    rows = docs.select(F.struct("*").alias("row"))
    hot = text.isNotNull() & F.xxhash64(text).isin(hot_hashes(rows, text))
    rows = rows.select("row", text.alias("text"), hot.alias("hot"))
    rows = rows.withColumn("salt", F.when(F.col("hot"), F.pmod(F.xxhash64("row.doc_id"), F.lit(SALTS))).otherwise(0))
    rows = rows.withColumns({"lead": F.substring("text", 1, LEAD), "h": F.xxhash64("text")})
    equal = Window.partitionBy("lead", "h", "salt", "text").orderBy(F.desc_nulls_last("row.doc_id"))
    group = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return rows.repartitionByRange("lead", "h", "salt").select(
        "row",
        "hot",
        "salt",
        F.first("row.doc_id").over(group).alias("best"),
        F.count("*").over(group).alias("copies"),
        (F.row_number().over(equal) == 1).alias("leads"),
        F.sha2("text", 256).alias("text_sha256"),
    )


def merged(marked: DataFrame) -> DataFrame:
    """The rows of ``compared`` with ``keep_id``, ``group_size`` and ``kept`` over all salts."""
    hot = marked.where("hot").groupBy("text_sha256", "salt").agg(F.max("best").alias("best"), F.max("copies").alias("copies"))
    hot = hot.groupBy("text_sha256").agg(F.max("best").alias("hot_best"), F.sum("copies").alias("hot_copies"))
    keep = F.coalesce("hot_best", "best")
    return marked.join(F.broadcast(hot), "text_sha256", "left").select(  # at most HOT_SHARE rows
        *marked.columns,
        keep.alias("keep_id"),
        F.coalesce("hot_copies", "copies").alias("group_size"),
        (F.col("leads") & F.col("row.doc_id").eqNullSafe(keep)).alias("kept"),
    )


def exact_groups(docs: DataFrame) -> DataFrame:
    """For every row, which row with the same text stays: the one with the largest doc_id.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. Texts are compared as they are; a null text equals the
    empty one. Of rows with equal text and doc_id one stays. A null doc_id
    counts as the smallest. An empty table gives no rows.
    """
    found = compared(docs.select("doc_id", "text"))
    small = found.withColumn("row", F.struct("row.doc_id"))
    return merged(stored(small, "exact-groups")).select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text, all its columns unchanged."""
    return merged(stored(compared(docs), "exact-copies")).where("kept").select("row.*")
