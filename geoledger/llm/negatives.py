"""Mines hard negatives: for every anchor and positive, the most similar rows of other labels that are not too similar.

Similarity is the inner product of whole numbers, so results are exact. A block of rows is read
column by column. Each anchor starts with the columns where its own numbers are largest. What
the columns not yet read can still add lies between their least and greatest values times the
anchor's numbers. Rows whose possible scores miss every window wanted leave the candidates, and
the few that stay until the last column have exact scores.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block, anchors compared with a block at a time, and blocks that one task compares at most.
BLOCK_ROWS, TOGETHER, BLOCKS = 2048, 4096, 64
#: Columns read between two looks at the candidates.
STEP = 8
#: Beyond any score.
FAR = 1 << 62


def in_windows(columns: np.ndarray, anchor: np.ndarray, alive: np.ndarray, least: np.ndarray, most: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows among ``alive`` that can be in the ``k`` best of any window, with their scores.

    ``columns`` has a row for each dimension. Window w takes scores from ``least[w]`` to ``most[w]``.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.sort(anchor[order] * np.stack([columns.min(axis=1), columns.max(axis=1)])[:, order], axis=0)
    rest = np.append(np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], [[0], [0]], axis=1)  # what columns from n on add, at least and at most
    scores, least = np.zeros(len(alive), columns.dtype), least.copy()
    for start in range(0, len(order), STEP):
        read = order[start : start + STEP]
        scores = scores + anchor[read] @ columns[read[:, None], alive]
        low, high = rest[:, start + len(read)]
        if len(scores) and high - low > np.ptp(scores):  # the columns left can still put any row before any other
            continue
        low, high = scores + low, scores + high
        for w, top in enumerate(most):
            inside = low[high <= top]
            if len(inside) >= k:  # k rows of the window reach this score for certain
                least[w] = max(least[w], np.partition(inside, -k)[-k])
        kept = ((high >= least[:, None]) & (low <= most[:, None])).any(axis=0)
        alive, scores = alive[kept], scores[kept]
        if not len(alive):
            break
    return alive, scores


def _members(rows: pa.Array) -> dict[str, np.ndarray]:
    """Ids, labels and vectors of a block, and the windows of anchors."""
    label, vec_id, vector, least, most = rows.flatten()
    return {
        "label": np.asarray(label),
        "vec_id": np.asarray(vec_id),
        "vector": np.asarray(vector.flatten(), np.int64).reshape(len(rows), -1),
        "least": least,
        "most": most,
    }


def _search(blocks: DataFrame, anchors: DataFrame, count: int, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows of every anchor's windows: anchor_id, window (from 0), rank, vec_id and score.

    ``anchors`` has label, vec_id, vector and the windows' ends least and most; ``count`` is their number.
    """
    session = blocks.sparkSession
    total = blocks.agg(F.max("block")).first()[0] + 1
    chunks = -(-count // TOGETHER)
    parts = min(total, max(-(-total // BLOCKS), -(-session.sparkContext.defaultParallelism // chunks)))
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    asking = anchors.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).cast("int").alias("chunk")).agg(
        F.collect_list(F.struct("label", "vec_id", "vector", "least", "most")).alias("members")
    )
    asking = asking.select("chunk", every(parts, "part"), F.lit(True).alias("asks"), "members")
    asked = blocks.select(every(chunks, "chunk"), (F.col("block") % parts).alias("part"), F.lit(False).alias("asks"), "members")

    def compare(table: pa.Table) -> pa.Table:
        asks, members = table["asks"].to_pylist(), table["members"]
        anchor = _members(members[asks.index(True)].values)
        least, most = ([np.asarray(x) for x in anchor[end].to_pylist()] for end in ("least", "most"))
        found: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for rows in (_members(members[i].values) for i, x in enumerate(asks) if not x):
            large = int(np.abs(rows["vector"]).max()) * int(np.abs(anchor["vector"]).max()) * rows["vector"].shape[1]
            kind = np.float64 if large < 1 << 53 else np.int64  # both are exact; the first is faster
            columns = np.ascontiguousarray(rows["vector"].T, kind)
            for n, vector in enumerate(anchor["vector"].astype(kind)):
                alike = rows["label"] == anchor["label"][n]
                alive = np.flatnonzero((alike if same_label else ~alike) & (rows["vec_id"] != anchor["vec_id"][n]))
                at, scores = in_windows(columns, vector, alive, least[n], most[n], k)
                ids, scores = rows["vec_id"][at], scores.astype(np.int64)
                for w, (low, high) in enumerate(zip(least[n], most[n])):
                    inside = (scores >= low) & (scores <= high)
                    if not inside.any():
                        continue
                    before = found.get((n, w), (ids[:0], scores[:0]))
                    both = np.append(before[0], ids[inside]), np.append(before[1], scores[inside])
                    best = np.lexsort((both[0], -both[1]))[:k]
                    found[n, w] = both[0][best], both[1][best]
                    if len(best) == k:
                        least[n][w] = both[1][best[-1]]
        results = [(np.full(len(ids), anchor["vec_id"][n]), np.full(len(ids), w), ids, scores) for (n, w), (ids, scores) in found.items()]
        columns = [np.concatenate(x) for x in zip(*results)] if results else [np.zeros(0, np.int64)] * 4
        return pa.table(dict(zip(("anchor_id", "window", "vec_id", "score"), columns)))

    found = asked.unionByName(asking).groupBy("chunk", "part").applyInArrow(compare, "anchor_id long, window long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95, scale: int = 256
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score of every anchor's hard negatives.

    Needs vec_id (unique), label (a whole number) and embedding; others are ignored. Components
    are multiplied by ``scale`` and rounded down. An anchor's positives are its ``positives``
    best rows of the same label. For each, up to ``negatives`` rows of other labels follow, the
    best whose score is ``least`` to ``most`` percent of the positive's. Equal scores go by vec_id.

    Rows take no part without vec_id, label or embedding, with a null or infinite component, one
    too large for scores of 64 bits, or an unusual number of components. An anchor without
    positives or negatives gives no rows, as does an empty table.
    """
    session, number = vectors.sparkSession, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)
    rows = vectors.select(F.col("label").cast("long").alias("label"), F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), is_anchor.alias("asks"))
    rows = rows.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.coalesce(F.forall("vector", number) & (F.size("vector") > 0), F.lit(False)))
    size, = rows.agg(F.mode(F.size("vector"), True)).first()
    nothing = session.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    if not size:
        return nothing
    limit = int((2**63 / 100 / size) ** 0.5)
    rows = rows.where((F.size("vector") == size) & F.forall("vector", lambda x: F.abs(x * scale) < limit))
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("int"))).checkpoint()
    count, anchors_count = rows.agg(F.count("*"), F.count_if("asks")).first()
    if not anchors_count:
        return nothing
    none = F.lit(None).cast("array<long>")
    block = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(-(-count // BLOCK_ROWS))).cast("int").alias("block")
    blocks = rows.groupBy(block).agg(F.collect_list(F.struct("label", "vec_id", "vector", none.alias("least"), none.alias("most"))).alias("members")).checkpoint()
    anchors = rows.where("asks").drop("asks")

    everything = anchors.withColumn("least", F.array(F.lit(-FAR))).withColumn("most", F.array(F.lit(FAR)))
    known = _search(blocks, everything, anchors_count, True, positives).checkpoint()
    share = lambda percent: F.col("score") * percent
    rounded = known.select(
        F.col("anchor_id").alias("vec_id"), "rank",
        ((share(least) + F.pmod(-share(least), F.lit(100))) / 100).cast("long").alias("least"),
        ((share(most) - F.pmod(share(most), F.lit(100))) / 100).cast("long").alias("most"),
    )
    windows = rounded.groupBy("vec_id").agg(F.array_sort(F.collect_list(F.struct("rank", "least", "most"))).alias("windows"))
    asking = anchors.join(windows, "vec_id").select("label", "vec_id", "vector", F.col("windows.least").alias("least"), F.col("windows.most").alias("most"))
    found = _search(blocks, asking, anchors_count, False, negatives)
    found = found.select("anchor_id", (F.col("window") + 1).cast("int").alias("place"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    known = known.select("anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(known, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
