"""Finds test items inside documents of any length.

An item leaks into a document that holds at least a given share of its word shingles. Items
are partitioned by size, and all of one size class have a MinHash sketch of equal length: so
many of their smallest shingle hashes that a document which holds the required share cannot
miss them all. Every document is searched for the sketches in one pass, and what it finds is
verified by looking for the item's whole shingles in its text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoledger.llm.columns import unused_name
from geoledger.llm.similarity import row_key

WORDS = 5
#: Text of items that is searched for at once; more is searched in further passes.
BLOCK_BYTES = 4_000_000


def plain_words(text: Column | str) -> Column:
    """The text in lower case with single spaces around every word."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), r"[\x20\x09-\x0D]+", " ")), F.lit(" "))


def _shingles(words: str, width: int, make) -> Column:
    """``make`` of the words of every shingle; null where the column ``words`` has fewer.

    The words have to be a column: an expression would be evaluated again for every shingle.
    """
    starts = F.sequence(F.lit(0), F.size(words) - width)
    return F.when(F.size(words) >= width, F.transform(starts, lambda i: make([F.get(words, i + k) for k in range(width)])))


def _hash_of_few(words: str) -> Column:
    """The hash of all words where there are fewer than a shingle has."""
    by_size = [F.when(F.size(words) == n, F.xxhash64(*[F.get(words, F.lit(k)) for k in range(n)])) for n in range(1, WORDS)]
    return F.coalesce(*by_size)


def _items(benchmark: DataFrame) -> DataFrame:
    """Every item that has words, with its distinct shingles; one of fewer words is one shingle."""
    plain = benchmark.select("item_id", F.trim(plain_words("text")).alias("plain")).where("plain != ''").distinct()
    split = plain.withColumn("words", F.split("plain", " "))
    shingles = F.array_distinct(F.coalesce(_shingles("words", WORDS, lambda words: F.concat_ws(" ", *words)), F.array("plain")))
    hashes = F.coalesce(_shingles("words", WORDS, lambda words: F.xxhash64(*words)), F.array(_hash_of_few("words")))
    return split.select(
        "item_id",
        F.monotonically_increasing_id().alias("item"),
        F.least(F.size("words"), F.lit(WORDS)).alias("width"),
        shingles.alias("shingles"),
        F.array_distinct(hashes).alias("hashes"),
    )


def _sketches(items: DataFrame, share: float) -> DataFrame:
    """The smallest shingle hashes of each item: more than it may miss, by the largest size of its class."""
    size = F.size("shingles")
    largest = F.pow(2, F.floor(F.log2(size)) + 1) - 1
    length = (F.floor(largest * (1 - share) + 1e-9) + 1).cast("int")
    hashes = F.array_sort("hashes")
    return items.select("item", "width", F.explode(F.slice(hashes, F.lit(1), length)).alias("hash"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.8) -> DataFrame:
    """doc_id, row_key, item_id and containment of every item that a document holds.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other columns are ignored.
    Null and empty texts hold nothing and are held by nothing. ``row_key`` tells rows
    of one doc_id apart; equal rows give one result. Case and white space don't count.
    """
    items = _items(benchmark).checkpoint()
    size = items.agg(F.sum(F.octet_length(F.concat_ws(" ", "shingles")))).first()[0] or 0
    blocks = 1 + size // (BLOCK_BYTES * WORDS)
    widths = [row.width for row in _sketches(items, share).select("width").distinct().collect()] or [WORDS]
    plain = docs.select("doc_id", row_key().alias("row_key"), plain_words("text").alias("plain"))
    none = F.array().cast("array<bigint>")
    hashes = [F.coalesce(_shingles("words", n, lambda words: F.xxhash64(*words)), none) for n in widths]
    split = plain.where(F.col("plain").isNotNull()).withColumn("words", F.split(F.trim("plain"), " "))
    searched = split.select("doc_id", "row_key", "plain", F.explode(F.concat(*hashes)).alias("hash"))

    def search(block: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block)
        found = searched.join(F.broadcast(_sketches(own, share).select("item", "hash").distinct()), "hash")
        held = F.size(F.filter("shingles", lambda s: F.contains("plain", F.concat(F.lit(" "), s, F.lit(" ")))))
        verified = found.join(F.broadcast(own), "item").withColumn("containment", held / F.size("shingles"))
        return verified.where(F.col("containment") >= share - 1e-9).select("doc_id", "row_key", "item_id", "containment")

    return reduce(DataFrame.unionAll, map(search, range(blocks))).groupBy("doc_id", "row_key", "item_id").agg(
        F.max("containment").alias("containment")
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that hold no item, with all their columns; see ``find_leaks``."""
    key = unused_name(docs, "row_key")
    leaks = find_leaks(docs, benchmark, share).select(F.col("row_key").alias(key)).distinct()
    return docs.withColumn(key, row_key()).join(leaks, key, "left_anti").drop(key)
