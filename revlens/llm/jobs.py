"""The corpus operators applied to the tables of a folder, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import bpe, exact_dedup, fill_middle, html_text, licenses, lm_score, near_dedup, packing, quality, repeats, token_counts, warc
from revlens.session import fresh_folder
from revlens.sources.tables import read_named


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text they decode to."""
    coded = bpe.decode(bpe.encode(read_named(spark, tables_dir, "documents")))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.exact_groups(read_named(spark, tables_dir, "documents"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to deduplicated WARC files and list the records read back from them."""
    path = fresh_folder(spark, "warc")
    warc.write_archives(read_named(spark, tables_dir, "pages"), path)
    records = warc.resolve_revisits(warc.read_archives(spark, path))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def token_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens within and beyond every context limit."""
    return token_counts.limit_table(token_counts.encoded_lengths(read_named(spark, tables_dir, "documents")))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in the packed training sequences."""
    pieces = packing.pack(read_named(spark, tables_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.document_quality(read_named(spark, tables_dir, "documents"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of near-duplicates, by shingles of four words, that it belongs to."""
    return near_dedup.near_groups(read_named(spark, tables_dir, "documents"), size=4)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on all documents."""
    return lm_score.fit_and_score(read_named(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    found = html_text.main_text(read_named(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats an earlier one, and a digest of what remains."""
    found = repeats.without_repeats(read_named(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select(
        "row.doc_id",
        "n_bytes",
        F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span.length).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names or quotes, and where phrases name them."""
    found = licenses.labelled(licenses.scanned(read_named(spark, tables_dir, "documents")))
    starts = F.transform("places", lambda place: place.start)
    return found.select(
        "row.doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def filled_middles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is rearranged for filling in its middle, with digests of the result and of the text rebuilt from it."""
    made = fill_middle.rearranged(read_named(spark, tables_dir, "documents"))
    parts = fill_middle.parts(F.col("output"), F.col("form"))
    return made.withColumn("parts", parts).select(
        "row.doc_id",
        F.col("n_tokens").alias("n"),
        "form",
        F.length("parts.prefix").cast("long").alias("prefix_chars"),
        F.length("parts.middle").cast("long").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
