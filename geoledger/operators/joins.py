"""Join helpers."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def left_join_keyed_rows(left: DataFrame, right: DataFrame, keys: list[str], joinable: Column | None = None) -> DataFrame:
    """Left join that spreads the rows which cannot match.

    A shuffled join sends every row with a NULL key to the same task; when many rows have
    no key (no coordinates, no place code) that task holds them all. Here a further key
    equals the hash of the keys (not negative) on both sides, and a hash of the whole row
    (negative) for rows that cannot match, so one join serves all rows.
    ``joinable`` defaults to all keys being non-NULL.
    """
    if joinable is None:
        joinable = F.lit(True)
        for k in keys:
            joinable = joinable & F.col(k).isNotNull()
    hashable = [f.name for f in left.schema if not re.search("map<|variant", f.dataType.simpleString())]
    by_key = F.shiftrightunsigned(F.xxhash64(*[F.col(k).cast("string") for k in keys]), 1)
    by_row = -1 - F.shiftrightunsigned(F.xxhash64(*hashable), 1)
    spread = left.withColumn("_spread", F.when(joinable, by_key).otherwise(by_row))
    return spread.join(right.withColumn("_spread", by_key), [*keys, "_spread"], "left").drop("_spread")


# Rows of a key-only table (ids of extracts, files or sheets) that may be broadcast: a few
# tens of MB at most on every executor.
MAX_BROADCAST_KEY_ROWS = 1_000_000


def broadcast_if_bounded(keys: DataFrame, rows: int, max_rows: int = MAX_BROADCAST_KEY_ROWS) -> DataFrame:
    """``keys`` marked for broadcast when its counted ``rows`` stay within ``max_rows``.

    ``rows`` must be the row count of the materialised ``keys``. Beyond the bound the
    join is left to the planner, which shuffles both sides on the key.
    """
    return F.broadcast(keys) if rows <= max_rows else keys
