"""Connected components of links between numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it reaches) for every node of the links ``a``, ``b``.

    Every round ties the larger neighbours of a node to its smallest one, then does so with
    the smaller ones, until all nodes hang on their root. The number of rounds grows with the
    logarithm of the longest path; each ends in a checkpoint.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    tied, before = links.where("a != b").select(larger, smaller).distinct().checkpoint(), None
    while (state := tied.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = state
        both = tied.unionAll(tied.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        tied = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = tied.groupBy("a").agg(F.min("b").alias("least"))
        moved = tied.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
        tied = moved.unionAll(least.select("a", F.col("least").alias("b"))).distinct().checkpoint()
    roots = tied.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return tied.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(roots)
