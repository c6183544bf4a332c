"""Packs documents into training sequences of a fixed length.

Documents are cut into pieces of at most one sequence. First-fit decreasing then places the
pieces of each randomised group: the longest first, each into the first sequence with room,
which a tournament tree over the free room finds in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from geoledger.llm.columns import unused_name
from geoledger.llm.tokens import text_encoder

PIECES = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "doc_tokens": pa.int64(), "ids": pa.binary()})
#: Ids that a task holds as finished pieces, unless one document has more.
BATCH_IDS = 1_000_000
#: Bits of a sequence id that number the sequences within a group.
SEQUENCE_BITS = 32


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 0, length: int = 1024) -> DataFrame:
    """The token ids of every document, with an end id, in pieces of at most ``length`` ids.

    Needs columns ``doc_id`` and ``text``; others are ignored. A null or empty text is the
    end id alone. ``ids`` holds little-endian unsigned 32-bit integers; ``start`` counts the
    document's ids before the piece and ``doc_tokens`` all of them. Repeated rows give
    repeated pieces.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            rows, held = [], 0
            for doc_id, found in zip(batch["doc_id"].to_pylist(), encoder.encode(text.as_py() for text in batch["text"])):
                ids = np.append(found, np.uint32(end_id)).astype("<u4")
                for start in range(0, len(ids), length):
                    piece = ids[start : start + length]
                    rows.append((doc_id, start, len(piece), len(ids), piece.tobytes()))
                held += len(ids)
                if held > BATCH_IDS:
                    yield pa.record_batch(list(zip(*rows)), PIECES)
                    rows, held = [], 0
            if rows:
                yield pa.record_batch(list(zip(*rows)), PIECES)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, from_arrow_schema(PIECES))


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset within it of every length; ties keep their order."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)  # the children of node n are 2n and 2n + 1; each holds its largest leaf
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        size, node = int(lengths[item]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def pack(pieces: DataFrame, groups: int, capacity: int = 1024) -> DataFrame:
    """Every piece with its ``sequence_id`` and its ``offset`` there.

    Needs columns ``doc_id``, ``start`` and ``length`` (1 to ``capacity``) and keeps all
    others. ``groups`` is the number of randomised groups, each packed by one task: some
    thousand pieces a group leave little padding and little to hold. Equal rows of different
    partitions go to different groups, so many copies don't meet in one task. Pieces without a
    doc_id are packed as any other.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    group_name = unused_name(pieces, "packing_group")
    group = F.pmod(F.xxhash64(*columns, F.spark_partition_id()), F.lit(groups))
    kept = pieces.select(*columns).withColumn(group_name, group)
    schema = StructType([*kept.drop(group_name).schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def place(table: pa.Table) -> pa.Table:
        group = table[group_name][0].as_py()
        table = table.drop_columns(group_name).sort_by([("doc_id", "ascending"), ("start", "ascending")])
        bins, offsets = first_fit_decreasing(np.asarray(table["length"], np.int64), capacity)
        sequences = pa.array((group << SEQUENCE_BITS) + bins)
        return table.append_column("sequence_id", sequences).append_column("offset", pa.array(offsets))

    return kept.groupBy(group_name).applyInArrow(place, schema)


def packing_groups(docs: DataFrame, group_bytes: int = 8_000_000) -> int:
    """The number of groups at which each holds about ``group_bytes`` of text."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return 1 + size // group_bytes


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 1024) -> DataFrame:
    """Training sequences as pieces with their token ids; see ``token_pieces`` and ``pack``."""
    return pack(token_pieces(docs, tokenizer, length=length), packing_groups(docs), length)
