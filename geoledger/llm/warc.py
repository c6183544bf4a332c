"""Web archives (WARC 1.1) written from and read into a table of payload chunks.

A payload is never handled whole: it travels as rows of a record's id and a chunk number, and
each row carries the size and the SHA-1 digest of the payload up to its end. Of records with
equal payloads the one with the smallest id is a response; the others are revisit records
that name it and hold no payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from geoledger.llm import storage
from geoledger.operators.joins import broadcast_if_bounded

CHUNK_BYTES = 256 * 1024
#: Pages of one digest are dealt to so many parts, as blank pages may be a large share of all.
DIGEST_PARTS = 16
#: Payload bytes that a reader hands on at a time.
BATCH_BYTES = 8 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
CHUNKS = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "chunk": pa.int64(),
        "data": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "is_last": pa.bool_(),
    }
)


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def payload_chunks(pages: DataFrame, smallest_revisit: int = 0, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The payload of every page in chunk rows that stand together and in order.

    Needs page_id, url and html; others are ignored. A null html is an empty payload of one
    empty chunk. Payloads of at least ``smallest_revisit`` bytes are stored once: copies name
    the response with the smallest page_id and have one chunk without data. Rows that share
    that page_id too are all responses. Copies are found by digests alone, before any payload
    is read on to be stored.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    rows = rows.withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload").cast("long")})
    part = F.pmod(F.xxhash64("page_id"), F.lit(DIGEST_PARTS)).cast("int").alias("part")
    digests = rows.where(F.col("size") >= smallest_revisit).select("page_id", "digest", part).checkpoint()
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("pages")).where("pages > 1")
    first = first.select("digest", "refers_to", F.explode(F.sequence(F.lit(0), F.lit(DIGEST_PARTS - 1))).alias("part"))
    copies = digests.join(first, ["digest", "part"]).where(~F.col("page_id").eqNullSafe(F.col("refers_to")))
    copies = copies.select(F.col("page_id").alias("copy_id"), F.col("digest").alias("copy_digest"), "refers_to").distinct().checkpoint()
    same = F.col("page_id").eqNullSafe(F.col("copy_id")) & (F.col("digest") == F.col("copy_digest"))
    known = rows.join(broadcast_if_bounded(copies, copies.count()), same, "left")
    stored = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b""))
    count = F.greatest(F.ceil(F.octet_length("stored") / chunk_bytes), F.lit(1))
    return (
        known.withColumn("stored", stored)
        .select("*", F.explode(F.sequence(F.lit(0).cast("long"), count.cast("long") - 1)).alias("chunk"))
        .select(
            "page_id", "url", "refers_to", "size", "digest", "chunk",
            F.substring("stored", (F.col("chunk") * chunk_bytes).cast("int") + 1, F.lit(chunk_bytes)).alias("data"),
        )
    )


def _header(row: dict, record_id: str) -> bytes:
    """The fields of a record; the payload's size is kept for revisits, which don't hold it."""
    revisit = row["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{record_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": "".join((row["url"] or "").splitlines()),
        "WARC-Payload-Digest": f"sha1:{_base32(bytes.fromhex(row['digest']))}",
        "Payload-Length": row["size"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(HTTP_HEAD) + (0 if revisit else row["size"]),
    }
    if revisit:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<urn:page:{row['refers_to']}>"}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n"


def write_archives(chunks: DataFrame, folder: str) -> list[str]:
    """Writes chunk rows as archives, one for each partition, and returns their paths.

    A payload that differs from its digest ends the job.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = storage.attempt_path(folder, TaskContext.get().partitionId(), ".warc.gz")
        with storage.create(path) as raw, pa.CompressedOutputStream(raw, "gzip") as out:
            left, seen = 0, hashlib.sha1()
            for batch in batches:
                for row in batch.to_pylist():
                    if row["chunk"] == 0:
                        out.write(_header(row, "" if row["page_id"] is None else str(row["page_id"])) + HTTP_HEAD)
                        left, seen = 0 if row["refers_to"] is not None else row["size"], hashlib.sha1()
                    out.write(row["data"])
                    seen.update(row["data"])
                    left -= len(row["data"])
                    if left == 0:
                        if row["refers_to"] is None and seen.hexdigest() != row["digest"]:
                            raise ValueError(f"the payload of page {row['page_id']} differs from its digest")
                        out.write(b"\r\n\r\n")
        yield pa.record_batch([[path]], ["path"])

    return [row.path for row in chunks.mapInArrow(run, "path string").collect()]


def _records(stream) -> Iterator[tuple]:
    """Chunk rows of one archive, each with the size and digest of the payload so far."""
    while line := stream.readline():
        if line.strip() != b"WARC/1.1":
            raise ValueError("a record does not start where it should")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().rstrip("\r\n").partition(": ")
            fields[name] = value
        left = int(fields["Content-Length"])
        while (line := stream.readline()).strip():
            left -= len(line)
        left -= len(line)
        number = lambda name: int(text) if (text := fields.get(name, "")[len("<urn:page:") : -1]) else None
        head = (number("WARC-Record-ID"), fields["WARC-Target-URI"], fields["WARC-Type"], number("WARC-Refers-To"))
        stated = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if fields["WARC-Type"] == "revisit":
            yield *head, 0, b"", int(fields["Payload-Length"]), stated, True
        else:
            chunk, size, digest = 0, 0, hashlib.sha1()
            while True:
                data = stream.read(min(left, CHUNK_BYTES))
                if len(data) < min(left, CHUNK_BYTES):
                    raise ValueError("a record is cut off")
                left, size = left - len(data), size + len(data)
                digest.update(data)
                yield *head, chunk, data, size, _base32(digest.digest()), left == 0
                chunk += 1
                if left == 0:
                    break
            if _base32(digest.digest()) != stated:
                raise ValueError(f"the payload of page {head[0]} differs from its digest")
        stream.read(4)


def read_archives(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The chunk table of the archives; a record's last chunk has the size and digest of its payload."""

    def read(_: int, path: str) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        with storage.open_stream(path) as raw, gzip.open(raw) as stream:
            for row in _records(stream):
                rows.append(row)
                held += len(row[5]) + 1000
                if held >= BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows)), CHUNKS)
                    rows, held = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), CHUNKS)

    return storage.read_files(spark, paths, read, from_arrow_schema(CHUNKS))
