"""Exact token counts of a corpus for every context limit.

Documents are counted by encoded length. Every question about a limit then
reads that histogram: suffix sums say how many documents and tokens reach
beyond a limit, so totals, quantiles and truncated totals are exact without
another pass over the texts.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.bpe import SPLIT_PATTERN, _read, default_ranks
from revlens.llm.common import by_batch, map_batches, stored, texts

#: Lengths whose suffix sums one task works out.
BLOCK = 4096


@lru_cache(maxsize=1)
def _encoding(rank_file: bytes, pattern: str) -> tiktoken.Encoding:
    import base64

    lines = [line.split() for line in rank_file.splitlines() if line.strip()]
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks={base64.b64decode(t): int(r) for t, r in lines}, special_tokens={}
    )


def encoded_lengths(docs: DataFrame, rank_path: str | None = None, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every whole text; 0 for a null or empty one."""
    ranks = docs.sparkSession.sparkContext.broadcast(_read(rank_path or default_ranks()))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        encode = _encoding(ranks.value, pattern).encode_ordinary
        sizes = [len(encode(text.as_py())) for text in batch["text"]]
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64())], ["doc_id", "n_tokens"])

    return map_batches(texts(docs), by_batch(work), "doc_id long, n_tokens long")


def limit_table(lengths: DataFrame) -> DataFrame:
    """One row per occurring length, read as a context limit, from rows with ``n_tokens``.

    - ``documents``: documents of exactly that length
    - ``documents_within``, ``share_within``: those that fit the limit; the first
      row whose share reaches q is the q-quantile of the lengths
    - ``tokens_within``: tokens of the documents that fit
    - ``truncated_total``: tokens left when every document is cut at the limit
    - ``tokens_lost``: tokens that the cut drops

    Between two occurring lengths the truncated total grows by the number of
    longer documents per token, so the table answers every other limit too
    (``truncated_total_at``). Null lengths are left out; an empty input gives no rows.
    """
    histogram = lengths.where("n_tokens is not null").groupBy("n_tokens").agg(F.count("*").alias("documents"))
    histogram = stored(histogram, "token-histogram").withColumns({"tokens": F.expr("n_tokens * documents"), "block": F.expr(f"n_tokens div {BLOCK}")})
    blocks = histogram.groupBy("block").agg(F.sum("documents").alias("in_block"), F.sum("tokens").alias("tokens_in_block"))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("in_block").over(later), F.lit(0)).alias("documents_later"),
        F.coalesce(F.sum("tokens_in_block").over(later), F.lit(0)).alias("tokens_later"),
        F.sum("in_block").over(everything).alias("all_documents"),
        F.sum("tokens_in_block").over(everything).alias("all_tokens"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    beyond = histogram.join(blocks, "block").withColumns(
        {
            "documents_beyond": F.coalesce(F.sum("documents").over(longer), F.lit(0)) + F.col("documents_later"),
            "tokens_beyond": F.coalesce(F.sum("tokens").over(longer), F.lit(0)) + F.col("tokens_later"),
        }
    )
    return beyond.select(
        "n_tokens",
        "documents",
        F.expr("all_documents - documents_beyond").alias("documents_within"),
        F.expr("(all_documents - documents_beyond) / all_documents").alias("share_within"),
        F.expr("all_tokens - tokens_beyond").alias("tokens_within"),
        F.expr("all_tokens - tokens_beyond + n_tokens * documents_beyond").alias("truncated_total"),
        F.expr("tokens_beyond - n_tokens * documents_beyond").alias("tokens_lost"),
    )


def truncated_total_at(limits: DataFrame, limit: int) -> DataFrame:
    """One row: the tokens that are left when every document is cut at ``limit``."""
    return limits.agg(
        F.coalesce(F.sum(F.expr(f"least(n_tokens, {int(limit)}L) * documents")), F.lit(0)).alias("truncated_total")
    )
