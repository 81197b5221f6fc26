"""WARC archives: writing, reading, and replacing repeated payloads by revisit records.

Archives are written by Spark's text writer with the record end as line separator, and read
as binary files, so they can lie in any file system that Spark reaches. Only headers are
shuffled to find equal payloads; then the archives are written anew, with one response per
payload and a short revisit record for every other capture of it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regnet.llm.staging import staged

RECORD_END = "\r\n\r\n"
CAPTURE = "urn:capture:"
FILE_BYTES = 16_000_000
BATCH_BYTES = 8_000_000
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("file string, at long, capture_id long, type string, uri string, date string, "
           "payload_digest string, payload_bytes long, refers_to long, payload string")


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32: five hex digits are four base-32 digits."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(records: DataFrame, path: str) -> None:
    """Write ``records(capture_id, type, uri, date, payload_digest, payload_bytes, refers_to,
    payload)`` as compressed archives of about ``FILE_BYTES`` each at ``path``.

    A revisit record names the capture it refers to and carries no payload.
    """
    def header(name: str, value: Column) -> Column:
        return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")

    def urn(capture: str) -> Column:
        return F.concat(F.lit(f"<{CAPTURE}"), F.col(capture).cast("string"), F.lit(">"))

    revisit = F.col("type") == "revisit"
    block = F.concat(F.lit(HTTP_HEAD), F.when(revisit, "").otherwise(F.col("payload")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.col("type")),
        header("WARC-Record-ID", urn("capture_id")),
        header("WARC-Date", F.col("date")),
        header("WARC-Target-URI", F.regexp_replace("uri", r"[\x00-\x20\x7F]", "")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        header("WARC-Payload-Length", F.col("payload_bytes").cast("string")),
        header("WARC-Refers-To", F.when(revisit, urn("refers_to"))),
        header("WARC-Profile", F.when(revisit, F.lit(PROFILE))),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"), block)
    records.select(record.alias("value")).write.option("lineSep", RECORD_END) \
        .option("compression", "gzip").text(path)


def parse_archive(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, headers and block of each record."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8").split("\r\n")[1:]
        headers = {name.lower(): value for name, value in (line.split(": ", 1) for line in lines)}
        start = end + 4
        stop = start + int(headers["content-length"])
        yield at, headers, content[start:stop]
        at = stop + len(RECORD_END)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives at ``path``, with the file and offset of each.

    ``payload`` is null without ``payloads`` and for revisit records. Length and digest of every
    stored payload are computed anew; a record whose headers say otherwise is an error. A task
    holds one archive file at a time.
    """
    none = F.array().cast("array<string>")
    return _records(_files(spark, path).select("path", "content", none.alias("at"), none.alias("refers_to")), payloads)


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)


def _records(files: DataFrame, payloads: bool) -> DataFrame:
    """The records of ``files(path, content, at, refers_to)``. Those at the offsets ``at`` become
    revisits of the captures ``refers_to``."""
    def capture(value: str | None) -> int | None:
        return int(value.strip("<>").removeprefix(CAPTURE)) if value else None

    def record(headers: dict[str, str], block: bytes) -> tuple:
        digest, size = headers["warc-payload-digest"].removeprefix("sha1:"), int(headers["warc-payload-length"])
        payload = None
        if headers["warc-type"] != "revisit":
            payload = block[block.index(b"\r\n\r\n") + 4:]
            if len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                raise ValueError(f"payload of {headers['warc-record-id']} differs from its headers")
        return (capture(headers.get("warc-record-id")), headers["warc-type"], headers.get("warc-target-uri"),
                headers["warc-date"], digest, size, capture(headers.get("warc-refers-to")),
                payload.decode("utf-8") if payloads and payload is not None else None)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [field.split()[0] for field in RECORDS.split(", ")]

        def frame(found: list) -> pd.DataFrame:
            return pd.DataFrame(found, columns=columns).astype({"capture_id": "Int64", "refers_to": "Int64"})

        for batch in batches:
            for name, content, places, targets in batch.itertuples(index=False):
                revisits = dict(zip(places, targets))
                found, size = [], 0
                for at, headers, block in parse_archive(gzip.decompress(content)):
                    row = record(headers, block)
                    if str(at) in revisits:
                        target = revisits[str(at)]
                        row = (row[0], "revisit", *row[2:6], None if target is None else int(target), None)
                    found.append((name, at, *row))
                    size += len(row[-1] or "")
                    if size > BATCH_BYTES or len(found) >= 10_000:
                        yield frame(found)
                        found, size = [], 0
                yield frame(found)

    return files.mapInPandas(rows, RECORDS)


def archive_pages(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one response record per row of ``pages(page_id, url, html)``.

    The payload is the page in UTF-8, empty for null. ``date`` is the capture time, which the
    table doesn't hold.
    """
    payload = F.coalesce("html", F.lit(""))
    records = pages.select(
        F.col("page_id").alias("capture_id"), F.lit("response").alias("type"), F.col("url").alias("uri"),
        F.lit(date).alias("date"), base32_sha1(payload).alias("payload_digest"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        F.lit(None).cast("long").alias("refers_to"), payload.alias("payload"))
    total = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    write_archives(records.repartition(max(1, -(-total // FILE_BYTES))), path)


def deduplicate_archives(spark: SparkSession, source: str, target: str, min_bytes: int = 0) -> None:
    """Rewrite the archives at ``source`` so that every payload is stored once.

    Of the captures with equal payloads the one with the largest id is the response, and the
    others become revisits of it; payloads under ``min_bytes`` are always stored. Revisit
    records in the source take part: they are pointed at the response that is kept. Where an
    id is repeated, its first record in file order is the response.
    """
    headers = staged(read_archives(spark, source, payloads=False).select(
        "file", "at", "capture_id", "type", "payload_digest", "payload_bytes"), "headers")
    stored = headers.where((F.col("type") != "revisit") & (F.col("payload_bytes") >= min_bytes))
    originals = stored.groupBy("payload_digest", "payload_bytes").agg(F.max(F.struct(
        "capture_id", (-F.col("at")).alias("at"), "file")).alias("original"))
    place = F.struct("file", "at")
    repeated = headers.join(originals, ["payload_digest", "payload_bytes"]) \
        .where(place != F.struct("original.file", (-F.col("original.at")).alias("at")))
    # One short row per archive says which of its records become revisits, so payloads meet that
    # row and never each other. Spark knows the size of this written table when it plans the join.
    revisits = staged(repeated.groupBy(F.col("file").alias("path")).agg(F.collect_list(F.struct(
        F.col("at").cast("string").alias("at"),
        F.col("original.capture_id").cast("string").alias("refers_to"))).alias("r")), "revisits")
    none = F.array().cast("array<string>")
    files = _files(spark, source).join(revisits, "path", "left").select(
        "path", "content", F.coalesce("r.at", none).alias("at"), F.coalesce("r.refers_to", none).alias("refers_to"))
    write_archives(_records(files, payloads=True), target)
