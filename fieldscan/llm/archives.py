"""Web archives (WARC 1.1) written and read as tables of record chunks.

Payloads are cut into chunks, each a segment record of its own, so neither writing nor
reading holds a whole archive record as one value.  Each segment carries the digest of its
block, and the last one the digest of the payload, updated chunk by chunk.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldscan.llm.tables import read_text_table
from fieldscan.session import staging_path

VERSION = b"WARC/1.1"
END = "\r\n\r\n"
CHUNK_BYTES = 256 * 1024
# Payloads under this size are stored again rather than referred to.
REVISIT_BYTES = 100


def chunks(payload: bytes, size: int = CHUNK_BYTES) -> Iterator[bytes]:
    """Pieces of a payload, cut between characters and inside any version mark.

    Records are told apart by the version mark, so no chunk may contain a whole one.
    """
    start = 0
    while start < len(payload) or not start:
        end = min(start + size, len(payload))
        while start < end < len(payload) and payload[end] & 0xC0 == 0x80:
            end -= 1
        mark = payload.find(VERSION, start, end)
        end = mark + 5 if mark >= 0 else end
        yield payload[start:end]
        if end >= len(payload):
            return
        start = end


def record(fields: dict[str, object], block: bytes) -> bytes:
    """One archive record without its closing blank lines; fields without a value are left out."""
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return VERSION + f"\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block


def header_url(url: str) -> str:
    """A URL for a header line: on one line, and without the version mark that begins a record."""
    mark = VERSION.decode()
    return " ".join(url.splitlines()).replace(mark, mark.replace("/", "%2F"))


def write_archive(pages: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` (null: empty) to a new folder.

    Of rows with equal payloads of REVISIT_BYTES or more, the one with the smallest page_id is
    stored as a response and the others refer to it; rows that repeat that page_id are stored
    too.  A row without page_id refers to another row's payload, never the other way round.
    Line breaks in URLs become spaces, and a version mark in them is percent-encoded.
    """
    payloads = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha2("html", 256))
    first = (
        payloads.where(F.octet_length("html") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1 and first is not null")
        .drop("n")
    )
    records = payloads.join(first, "digest", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    )

    written = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, size = [], 0
            for page, url, html, digest, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "html", "digest", "refers_to")), strict=True):
                identity, payload, running = f"<urn:uuid:{uuid.uuid4()}>", html.as_buffer(), hashlib.sha256()
                revisit = refers_to.is_valid
                common = {
                    "WARC-Date": written,
                    "WARC-Target-URI": header_url(url.as_py()) if url.is_valid else None,
                    "Page-ID": page.as_py(),
                }
                done, total = 0, len(payload)
                for number, chunk in enumerate([b""] if revisit else chunks(payload.to_pybytes()), 1):
                    running.update(chunk)
                    done += len(chunk)
                    last = revisit or done == total
                    fields = {
                        "WARC-Type": "revisit" if revisit else "response" if number == 1 else "continuation",
                        "WARC-Record-ID": identity if number == 1 else f"<urn:uuid:{uuid.uuid4()}>",
                        **common,
                        "WARC-Segment-Number": number if number > 1 or not last else None,
                        "WARC-Segment-Origin-ID": identity if number > 1 else None,
                        "WARC-Segment-Total-Length": total if number > 1 and last else None,
                        "WARC-Block-Digest": f"sha256:{hashlib.sha256(chunk).hexdigest()}",
                        "WARC-Payload-Digest": f"sha256:{digest.as_py() if revisit else running.hexdigest()}",
                        "Payload-Length": total if last else None,
                        "Refers-To-Page": refers_to.as_py(),
                    }
                    out.append(record(fields, chunk))
                    size += len(chunk)
                    if size >= 4 * CHUNK_BYTES:
                        yield pa.record_batch({"value": pa.array(out, pa.binary())})
                        out, size = [], 0
            if out:
                yield pa.record_batch({"value": pa.array(out, pa.binary())})

    rows = records.mapInArrow(segments, "value binary").select(F.col("value").cast("string"))
    rows.write.mode("append").option("lineSep", END).option("compression", compression).text(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Chunk table of an archive: a row per segment record, with its header fields and ``block``.

    ``intact`` tells whether the block has the length and digest that its header states.
    """
    lines = spark.read.option("lineSep", VERSION.decode() + "\r\n").text(path).where("value <> ''")
    head = lines.select(
        F.substring_index("value", END, 1).alias("head"), F.expr(f"cast(substring(value, instr(value, '{END}') + 4) as binary)").alias("rest")
    )

    def field(name: str) -> F.Column:
        value = F.regexp_extract("head", rf"(?:^|\n){name}: ([^\r]*)", 1)
        return F.when(value != "", value)

    return (
        head.select(
            F.coalesce(field("WARC-Segment-Origin-ID"), field("WARC-Record-ID")).alias("record_id"),
            F.coalesce(field("WARC-Segment-Number").cast("int"), F.lit(1)).alias("chunk"),
            field("WARC-Type").alias("type"),
            field("Page-ID").cast("long").alias("page_id"),
            field("WARC-Target-URI").alias("url"),
            field("Refers-To-Page").cast("long").alias("refers_to"),
            field("Payload-Length").cast("long").alias("payload_bytes"),
            F.substring_index(field("WARC-Payload-Digest"), ":", -1).alias("running_digest"),
            F.substring_index(field("WARC-Block-Digest"), ":", -1).alias("block_digest"),
            field("Content-Length").cast("int").alias("length"),
            "rest",
        )
        .withColumn("block", F.expr("substring(rest, 1, length)"))
        .withColumn("intact", (F.octet_length("block") == F.col("length")) & (F.sha2("block", 256) == F.col("block_digest")))
        .drop("rest", "block_digest")
    )


def archived_records(archive: DataFrame) -> DataFrame:
    """One row per record of a chunk table; fails if a chunk is damaged or missing."""
    whole = archive.groupBy("record_id").agg(
        F.min("page_id").alias("page_id"),
        F.max("payload_bytes").alias("payload_bytes"),
        F.max(F.struct("chunk", "running_digest"))["running_digest"].alias("payload_digest"),
        F.min(F.struct("chunk", "type"))["type"].alias("record_type"),
        F.min("refers_to").alias("refers_to"),
        F.sum("length").alias("stored"),
        (F.min("intact") & (F.max("chunk") == F.count("*"))).alias("intact"),
    )
    complete = F.col("intact") & ((F.col("record_type") == "revisit") | (F.col("stored") == F.col("payload_bytes")))
    return whole.where(F.when(complete, True).otherwise(F.raise_error(F.concat(F.lit("damaged archive record "), "record_id")).cast("boolean")))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in the shared checkpoint folder and list the records read back."""
    path = staging_path(spark, "archive")
    write_archive(read_text_table(spark, data_dir, "pages"), path)
    return archived_records(read_archive(spark, path)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
