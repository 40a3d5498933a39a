"""Deduplicated web archives: pages with an equal payload are stored once.

Record headers, not payloads, are shuffled by payload digest to find the
response that each group keeps; every other page becomes a revisit record that
refers to it. Archives are written with Spark's text writer, one WARC file per
partition, so that they land in any store Spark can write and a lost task leaves
no partial file. Reading joins revisits to their responses again.
"""

from __future__ import annotations

import gzip
import io

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.common import map_batches

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
#: Digits of a number to base 32 as Spark's conv writes them.
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_END = "\r\n\r\n"

RECORDS = "page_id long, url string, record_type string, payload_digest string, refers_to long, payload binary"


def payload_digest(payload: Column) -> Column:
    """Bare upper-case base32 SHA-1 of a text in UTF-8."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in range(1, 41, 10)]
    return F.translate(F.concat(*groups), DIGITS, BASE32)


def resolve(pages: DataFrame) -> DataFrame:
    """Header fields per page: ``page_id``, ``payload_bytes``, ``payload_digest``, ``refers_to``.

    ``refers_to`` is the page that keeps the payload, null where the page itself
    does: of equal payloads, the one with the largest page_id.
    """
    headers = pages.select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), payload_digest(F.col("payload")).alias("payload_digest")
    )
    first = headers.groupBy("payload_digest").agg(F.max("page_id").alias("response_id"))
    return headers.join(first, "payload_digest").select(
        "page_id", "payload_bytes", "payload_digest", F.expr("nullif(response_id, page_id)").alias("refers_to")
    )


def _record(date: Column) -> Column:
    """The whole record of a page as text, without the blank lines that end it."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    uri = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("payload_bytes").cast("string"),
        F.lit("\r\n\r\n"),
    )
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    url = F.regexp_replace("url", r"[\x00-\x20\x7F]", "")
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", uri(F.col("page_id"))),
        line("WARC-Date", date),
        F.when(url != "", line("WARC-Target-URI", url)).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(REVISIT_PROFILE)), line("WARC-Refers-To", uri(F.col("refers_to"))))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )


def write_archives(pages: DataFrame, path: str, records_per_file: int = 5000) -> None:
    """Write ``pages`` (page_id, url, html) as gzipped WARC files in the new folder ``path``.

    A null html is an empty payload, a null or blank url leaves the target out.
    Pages without an id can't be referred to and are left out; of rows that
    share an id and a payload one is written.
    """
    pages = pages.where("page_id is not null").select(
        F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("payload")
    )
    headers = resolve(pages)
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    pages = pages.withColumn("own_digest", payload_digest(F.col("payload"))).alias("p")
    same = (F.col("p.page_id") == F.col("h.page_id")) & (F.col("own_digest") == F.col("payload_digest"))
    records = pages.join(headers.dropDuplicates(["page_id", "payload_digest"]).alias("h"), same).select(
        "h.*", "url", "payload"
    )
    records.select(_record(now).alias("value")).write.option("maxRecordsPerFile", records_per_file).text(
        path, compression="gzip", lineSep=RECORD_END
    )



def _parse(archive: io.BufferedIOBase):
    """Header fields and payload of each record of an archive, read one at a time."""
    while version := archive.readline():
        if not version.strip():
            continue
        fields = {}
        while (line := archive.readline().rstrip(b"\r\n")):
            name, _, value = line.partition(b":")
            fields[name.strip().lower().decode()] = value.strip().decode()
        block = archive.read(int(fields["content-length"]))
        yield fields, block.partition(b"\r\n\r\n")[2]


def _page(uri: str | None) -> int | None:
    return int(uri.removeprefix("<urn:page:").rstrip(">")) if uri else None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record below ``path``: its header fields and payload, which revisits lack."""

    def run(batches):
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for fields, payload in _parse(gzip.open(pa.BufferReader(content.as_buffer()))):
                    rows.append(
                        {
                            "page_id": _page(fields["warc-record-id"]),
                            "url": fields.get("warc-target-uri"),
                            "record_type": fields["warc-type"],
                            "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:"),
                            "refers_to": _page(fields.get("warc-refers-to")),
                            "payload": None if fields["warc-type"] == "revisit" else payload,
                        }
                    )
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]
    )
    return map_batches(spark.read.format("binaryFile").load(path).select("content"), run, RECORDS)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Records without payloads, each with the ``payload_bytes`` of its own or its response's payload."""
    headers = records.select(
        "page_id", "url", "record_type", "payload_digest", "refers_to", F.octet_length("payload").cast("long").alias("own_bytes")
    )
    responses = headers.where("record_type = 'response'").select(
        F.col("page_id").alias("response_id"), F.col("payload_digest").alias("digest"), F.col("own_bytes").alias("response_bytes")
    )
    joined = (F.col("refers_to") == F.col("response_id")) & (F.col("payload_digest") == F.col("digest"))
    return headers.join(responses, joined, "left").select(
        "page_id", "url", F.coalesce("own_bytes", "response_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )
