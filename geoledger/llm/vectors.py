"""Searches vectors for those with the largest inner products.

Rows are spread over lists around centres fitted on a sample, and a query visits the nearest
lists: as many as some of the queries need for all of their true neighbours, which are found
by comparing these queries with every row. In a list, vectors are scanned in blocks of columns
after a random rotation, which makes the distance over the first columns an estimate of the
whole one: a test of that estimate abandons candidates early. What remains is ranked on the
original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COLUMNS = 16
#: Standard deviations by which an estimate has to exceed the bound before a candidate goes.
CERTAINTY = 2.1
#: Rows and queries of one list that one task compares; larger lists are compared in blocks.
UNIT_ROWS, UNIT_QUERIES = 8192, 2048
#: Rows of a list on average; every visit copies the query, so lists are not small.
LIST_ROWS = 4096
#: Queries compared with every row to see how many lists have to be visited.
MEASURED = 256
#: Queries whose products with a list are held at a time.
TOGETHER = 64


@dataclass
class ListIndex:
    centres: np.ndarray
    rotation: np.ndarray

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Squared distances to every centre, less the vector's own square."""
        return (self.centres**2).sum(axis=1) - 2 * vectors @ self.centres.T


def matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors of ``size`` numbers as rows."""
    return np.asarray(pc.list_flatten(column), np.float64).reshape(-1, size)


def usable(vector: Column | str, size: int | None = None) -> Column:
    """Whether a vector is not null or zero, holds only finite numbers and has the given length."""
    number = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)
    fits = F.lit(True) if size is None else F.size(vector) == size
    return F.coalesce(F.forall(vector, number) & F.exists(vector, lambda x: x != 0) & fits, F.lit(False))


def fit_lists(vectors: DataFrame, size: int, rows: int, sample: int = 20_000, rounds: int = 8, seed: int = 5) -> ListIndex:
    """Centres of lists of about ``LIST_ROWS`` rows, 1,024 at most, from about ``sample`` of the rows."""
    share = int(min(1.0, sample / max(rows, 1)) * (1 << 20))
    chosen = vectors.where(F.pmod(F.xxhash64("vec_id", "vector"), F.lit(1 << 20)) < share).select("vector").toArrow()
    known = np.array(chosen["vector"].to_pylist(), np.float64).reshape(-1, size)
    random = np.random.default_rng(seed)
    rotation = np.linalg.qr(random.normal(size=(size, size)))[0]
    distinct = np.unique(known, axis=0)
    count = max(1, min(rows // LIST_ROWS, 1024, len(distinct)))
    index = ListIndex(distinct[random.choice(len(distinct), count, replace=False)] if len(distinct) else np.zeros((1, size)), rotation)
    for _ in range(rounds if count > 1 else 0):
        nearest = index.distances(distinct).argmin(axis=1)
        order = np.argsort(nearest, kind="stable")
        filled, starts = np.unique(nearest[order], return_index=True)
        index.centres[filled] = np.add.reduceat(distinct[order], starts) / np.diff(np.append(starts, len(order)))[:, None]
    return index


def close(rows: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """For each query, how far products of equal vectors may differ by rounding."""
    return 1e-12 * np.sqrt((queries**2).sum(axis=1) * (rows**2).sum(axis=1).max(initial=0))


def compared(rows: np.ndarray, others: np.ndarray, queries: np.ndarray, k: int) -> Iterator[np.ndarray]:
    """For each query, positions of the ``k`` rows with the largest inner products, by whole products with all rows.

    ``others`` tells for each query which rows may be found. Rows that tie with the last are included.
    """
    found = np.where(others, queries @ rows.T, -np.inf)
    for scores, allowed, slack in zip(found, others, close(rows, queries)):
        least = np.partition(scores, -k)[-k] - slack if len(scores) > k else -np.inf
        yield np.flatnonzero((scores >= least) & allowed)


def candidates(rows: np.ndarray, others: np.ndarray, queries: np.ndarray, rotation: np.ndarray, k: int) -> Iterator[np.ndarray]:
    """As ``compared``, by the column scan, which may miss a few rows.

    The products with some rows give a first bound. Then the distances grow by one block of rotated
    columns at a time for all queries and rows left. A row leaves a query's candidates once its
    distance so far speaks against the bound, and the scan once no query keeps it.
    """
    size, first = rows.shape[1], min(len(rows), max(4 * k, 512))
    if first == len(rows):
        yield from compared(rows, others, queries, k)
        return
    known = np.where(others[:, :first], queries @ rows[:first].T, -np.inf)
    bound = np.partition(known, -k, axis=1)[:, -k] - close(rows, queries)
    squares, lengths = (rows**2).sum(axis=1), (queries**2).sum(axis=1)
    limit = np.maximum(squares + (lengths - 2 * bound)[:, None], 0).astype(np.float32)  # the squared distance at that product
    rounding = (1e-5 * (squares.max() + lengths)).astype(np.float32)[:, None]
    left, turned = (rows @ rotation).astype(np.float32), (queries @ rotation).astype(np.float32)
    at, kept, partial = np.arange(len(rows)), others, np.zeros(others.shape, np.float32)
    for start in range(0, size, COLUMNS):
        end = min(start + COLUMNS, size)
        part, turn = left[:, start:end], turned[:, start:end]
        partial = partial + (part**2).sum(axis=1) + (turn**2).sum(axis=1)[:, None] - 2 * turn @ part.T
        slack = (1 + CERTAINTY / end**0.5) ** 2 if end < size else 1
        kept = kept & (partial <= limit * np.float32(slack * end / size) + rounding)
        wanted = kept.any(axis=0)
        at, left, kept, partial, limit = at[wanted], left[wanted], kept[:, wanted], partial[:, wanted], limit[:, wanted]
    yield from (at[mine] for mine in kept)


def best_rows(
    rows: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, rotation: np.ndarray | None, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, positions and inner products of its ``k`` best rows, smaller ids first among equals.

    Rows with the query's own id are left out. With a ``rotation`` candidates come from the column scan.
    """
    for start in range(0, len(queries), TOGETHER):
        block, own = queries[start : start + TOGETHER], query_ids[start : start + TOGETHER]
        others = own[:, None] != ids
        found = compared(rows, others, block, k) if rotation is None else candidates(rows, others, block, rotation, k)
        for query, at in zip(block, found):
            scores = (rows[at] * query).sum(axis=1)
            order = np.lexsort((ids[at], -scores))[:k]
            yield at[order], scores[order]


def lists_needed(listed: DataFrame, index: ListIndex, k: int) -> int:
    """How many of its nearest lists a query visits until all true neighbours of ``MEASURED`` queries are found."""
    size = index.centres.shape[1]
    chosen = listed.where("asks").select("vec_id", "vector").dropDuplicates().orderBy(F.xxhash64("vec_id", "vector")).limit(MEASURED).toArrow()
    queries, query_ids = matrix(chosen["vector"], size), np.asarray(chosen["vec_id"].cast(pa.int64()).fill_null(-1))
    place = index.distances(queries).argsort(axis=1).argsort(axis=1)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lists, ids = matrix(batch["vector"], size), np.asarray(batch["list"]), np.asarray(batch["vec_id"].fill_null(-1))
            for number, (at, scores) in enumerate(best_rows(rows, ids, queries, query_ids, None, k)):
                columns = [np.full(len(at), number), ids[at], scores, place[number, lists[at]] + 1]
                yield pa.record_batch([pa.array(c) for c in columns], ["number", "vec_id", "score", "needed"])

    found = listed.select("vec_id", "vector", "list").mapInArrow(compare, "number long, vec_id long, score double, needed long")
    order = Window.partitionBy("number").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).agg(F.max("needed")).first()[0] or 0


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, probed: int = 24, seen: int = 4000) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` nearest rows found for every query.

    Needs vec_id and embedding; others are ignored. The score is the inner product in double
    precision; equal scores go by vec_id. A query visits at least ``probed`` lists and as many
    as hold ``seen`` rows, so small tables are searched whole. In larger ones it visits as many
    as ``lists_needed`` measures, which are all lists where the vectors have no clusters. Rows of the query's own vec_id
    are no candidates. Vectors that are null, zero, of unusual length, or not finite
    throughout take no part. Repeated rows are candidates each; repeated queries count once.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asks"))
    size, count = rows.where(usable("vector")).agg(F.mode(F.size("vector"), True), F.count("*")).first()
    if not count:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(usable("vector", size))
    index = fit_lists(rows, size, count)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = matrix(batch["vector"], size)
            yield pa.record_batch([*batch.columns, pa.array(index.distances(known).argmin(axis=1))], [*batch.schema.names, "list"])

    listed = rows.mapInArrow(assign, "vec_id long, vector array<double>, asks boolean, list long").checkpoint()
    held = np.zeros(len(index.centres), np.int64)
    for number, n in listed.groupBy("list").count().collect():
        held[number] = n
    probed = max(probed, lists_needed(listed, index, k)) if probed < len(held) else probed

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = index.distances(matrix(batch["vector"], size)).argsort(axis=1)
            before = np.cumsum(held[order], axis=1) - held[order]
            lists = [o[: max(probed, np.searchsorted(b, seen))] for o, b in zip(order, before)]
            yield pa.record_batch([batch["vec_id"], batch["vector"], pa.array(lists, pa.list_(pa.int64()))], ["vec_id", "vector", "lists"])

    asked = listed.where("asks").select("vec_id", "vector").dropDuplicates()
    visits = asked.mapInArrow(visit, "vec_id long, vector array<double>, lists array<long>")
    visits = visits.select("vec_id", "vector", F.explode("lists").alias("list")).checkpoint()
    sizes = listed.groupBy("list").agg(F.ceil(F.count("*") / UNIT_ROWS).alias("row_blocks"))
    sizes = sizes.join(visits.groupBy("list").agg(F.ceil(F.count("*") / UNIT_QUERIES).alias("query_blocks")), "list")
    sizes = F.broadcast(sizes)  # one row for each of at most 1,024 lists
    blocks = lambda name: F.explode(F.sequence(F.lit(0).cast("long"), F.col(name) - 1))
    salt = lambda name: F.pmod(F.xxhash64("vec_id", "vector"), F.col(name))
    base = listed.join(sizes, "list").select("list", salt("row_blocks").alias("i"), blocks("query_blocks").alias("j"), "vec_id", "vector", F.lit(False).alias("asks"))
    asking = visits.join(sizes, "list").select("list", blocks("row_blocks").alias("i"), salt("query_blocks").alias("j"), "vec_id", "vector", F.lit(True).alias("asks"))

    def compare(table: pa.Table) -> pa.Table:
        asks, ids = np.asarray(table["asks"]), np.asarray(table["vec_id"].cast(pa.int64()).fill_null(-1))
        known = matrix(table["vector"], size)
        rows, row_ids = known[~asks], ids[~asks]
        best = best_rows(rows, row_ids, known[asks], ids[asks], index.rotation, k)
        found = [(np.full(len(at), query_id), row_ids[at], scores) for query_id, (at, scores) in zip(ids[asks], best)]
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, t) for t in (np.int64, np.int64, np.float64)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    found = base.unionAll(asking).groupBy("list", "i", "j").applyInArrow(compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
