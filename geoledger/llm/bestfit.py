"""Packs documents into as few training sequences as possible, by the least slack a sequence can have.

Only documents longer than a sequence are cut. The pieces of a group are packed sequence by
sequence: the longest piece left is taken first, and a subset-sum table over all other lengths
left, kept as the bits of one integer, tells which combination fills the remaining room best.
Its pieces are removed, and the next sequence begins.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from geoledger.llm.packing import packing_groups, token_pieces

#: Bits of a sequence id that number the sequences within a group.
SEQUENCE_BITS = 32
#: Bytes of text whose pieces one task packs; about one sequence of each group stays partly empty.
GROUP_BYTES = 48_000_000


def fullest(left: dict[int, int], ascending: list[int], room: int) -> list[int]:
    """The lengths left whose sum comes closest to ``room`` without exceeding it, longer ones preferred.

    ``ascending`` has every length of ``left`` in that order. Bit n of ``rests`` tells whether
    some combination leaves n of the room. Copies of a length enter as bundles of 1, 2, 4 and so on.
    """
    rests, steps = 1 << room, []
    for at in range(bisect_right(ascending, room) - 1, -1, -1):
        length, bundle = ascending[at], 1
        copies = min(left[length], room // length)
        while copies:
            bundle = min(bundle, copies)
            steps.append((length, bundle, rests))
            rests |= rests >> length * bundle
            copies, bundle = copies - bundle, 2 * bundle
        if rests & 1:
            break
    rest, chosen = (rests & -rests).bit_length() - 1, []
    for length, bundle, before in reversed(steps):
        if not before >> rest & 1:  # only with this bundle is so little left
            chosen += [length] * bundle
            rest += length * bundle
    return chosen


def least_slack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset within it of every length (1 to ``capacity``)."""
    order = np.argsort(lengths, kind="stable")
    waiting = {int(lengths[x[0]]): x.tolist() for x in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(x)}
    left, ascending = {length: len(x) for length, x in waiting.items()}, list(waiting)
    sequences, offsets, number = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    while ascending:
        first, end = ascending[-1], 0
        left[first] -= 1
        for length in [first, *fullest(left, ascending, capacity - first)]:
            item = waiting[length].pop()
            sequences[item], offsets[item] = number, end
            end += length
            left[length] = len(waiting[length])
            if not left[length]:
                del ascending[bisect_left(ascending, length)]
        number += 1
    return sequences, offsets


def pack_tightly(pieces: DataFrame, groups: int, capacity: int = 4096) -> DataFrame:
    """Every piece with its ``sequence_id`` and its ``offset`` there.

    Needs a column ``length`` (1 to ``capacity``) and keeps all others; columns named like the
    results are replaced. Pieces are dealt at random into ``groups``, each packed by one task.
    Equal rows of different partitions go to different groups, so many copies don't meet in
    one task. An empty table gives no rows.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    group = F.pmod(F.xxhash64(*columns, F.spark_partition_id()), F.lit(groups)).alias("group")
    kept = pieces.select(group, F.col("length").cast("long").alias("length"), F.struct(*columns).alias("piece"))

    def place(table: pa.Table) -> pa.Table:
        sequences, offsets = least_slack(np.asarray(table["length"], np.int64), capacity)
        first = table["group"][0].as_py() << SEQUENCE_BITS
        return pa.table({"piece": table["piece"], "sequence_id": first + sequences, "offset": offsets})

    schema = StructType([kept.schema["piece"], StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return kept.groupBy("group").applyInArrow(place, schema).select("piece.*", "sequence_id", "offset")


def pack_whole_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """Training sequences as pieces with their token ids; see ``packing.token_pieces`` and ``pack_tightly``."""
    pieces = token_pieces(docs, tokenizer, end_id, capacity)
    return pack_tightly(pieces, packing_groups(docs, GROUP_BYTES), capacity)
