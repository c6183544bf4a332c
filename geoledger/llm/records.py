"""Token ids as framed binary records with an offset index for reads in any order.

A record is its length (unsigned 64-bit), a masked CRC-32 of those eight bytes, the payload
and a masked CRC-32 of the payload, all little-endian. The payload is a document's id, a
byte that says whether it has one, and its token ids in the smallest unsigned type that
holds the vocabulary. The index beside each file lists where every record starts.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from geoledger.llm import storage
from geoledger.llm.tokens import text_encoder, load_tokenizer

HEAD, CRC, DOCUMENT = "<QI", "<I", "<?q"
DOCUMENTS = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "ids": pa.binary()})
#: The ids that a reader hands on at a time, unless one document has more.
READ_IDS = 2_000_000


def masked_crc(data: bytes) -> int:
    """A checksum that stays useful when the data hold checksums: rotated, plus a constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    size = struct.pack("<Q", len(payload))
    return size + struct.pack(CRC, masked_crc(size)) + payload + struct.pack(CRC, masked_crc(payload))


def unframe(stream) -> bytes:
    """The next payload; raises ValueError where a checksum or a length does not hold."""
    head = stream.read(struct.calcsize(HEAD))
    if len(head) < struct.calcsize(HEAD):
        raise ValueError("a record is cut off")
    size, crc = struct.unpack(HEAD, head)
    if masked_crc(head[:8]) != crc:
        raise ValueError("a record's length is damaged")
    body = stream.read(size + struct.calcsize(CRC))
    if len(body) < size + struct.calcsize(CRC) or masked_crc(body[:size]) != struct.unpack(CRC, body[size:])[0]:
        raise ValueError("a record's payload is damaged")
    return body[:size]


def write_records(docs: DataFrame, tokenizer: str, end_id: int, folder: str, partitions: int | None = None) -> list[tuple[str, int]]:
    """Writes every document's ids and ``end_id`` in ascending order of doc_id.

    Returns each file with the number of its ids, in that order. Needs columns ``doc_id`` and
    ``text``; others are ignored. A null or empty text is the end id alone. Null ids come
    first; rows with equal ids follow the hash of their text. Partitions are ranges of both,
    so that one repeated id is spread too.
    """
    id_type = "<u2" if max(load_tokenizer(tokenizer).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        path = storage.attempt_path(folder, part, f".{id_type[1:]}.records")
        encoder, total, offsets, at = text_encoder(tokenizer), 0, [], 0
        with storage.create(path) as out:
            for batch in batches:
                for doc_id, found in zip(batch["doc_id"].to_pylist(), encoder.encode(text.as_py() for text in batch["text"])):
                    known = doc_id is not None
                    ids = np.append(found, np.uint32(end_id)).astype(id_type)
                    offsets.append(at)
                    at += out.write(frame(struct.pack(DOCUMENT, known, doc_id or 0) + ids.tobytes()))
                    total += len(ids)
        with storage.create(f"{path}.index") as out:
            out.write(np.array(offsets, "<u8").tobytes())
        yield pa.record_batch([[part], [path], [total]], ["part", "path", "total"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("tie"))
    count = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(count, "doc_id", "tie").sortWithinPartitions("doc_id", "tie", "text")
    files = ordered.select("doc_id", "text").mapInArrow(run, "part long, path string, total long").collect()
    return [(f.path, f.total) for f in sorted(files, key=lambda f: f.part)]


def read_record(path: str, number: int) -> tuple[int | None, np.ndarray]:
    """The document id and the token ids of one record, found through the index."""
    with storage.open_file(f"{path}.index") as index:
        index.seek(8 * number)
        offset = int(np.frombuffer(index.read(8), "<u8")[0])
    with storage.open_file(path) as stream:
        stream.seek(offset)
        return _document(unframe(stream), path)


def _document(payload: bytes, path: str) -> tuple[int | None, np.ndarray]:
    known, doc_id = struct.unpack_from(DOCUMENT, payload)
    return (doc_id if known else None), np.frombuffer(payload, "<" + path.split(".")[-2], offset=struct.calcsize(DOCUMENT))


def read_records(spark: SparkSession, files: list[tuple[str, int]]) -> DataFrame:
    """Every document of the files: doc_id, start (ids of all documents before it), n_tokens and ids.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    bases = np.cumsum([0, *(total for _, total in files)]).tolist()

    def read(number: int, path: str) -> Iterator[pa.RecordBatch]:
        start, rows, held = bases[number], [], 0
        with storage.open_stream(f"{path}.index") as index:
            count = len(index.read()) // 8
        with storage.open_stream(path) as stream:
            for _ in range(count):
                doc_id, ids = _document(unframe(stream), path)
                rows.append((doc_id, start, len(ids), ids.astype("<u4").tobytes()))
                start += len(ids)
                held += len(ids)
                if held >= READ_IDS:
                    yield pa.record_batch(list(zip(*rows)), DOCUMENTS)
                    rows, held = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), DOCUMENTS)

    return storage.read_files(spark, [path for path, _ in files], read, from_arrow_schema(DOCUMENTS))
