"""Merkle manifest of a table: one digest for all rows, and for every row the proof that it belongs.

The rows of each tree (a language, a source) are numbered in their order and cut into aligned
blocks. A block keeps each level of its part of the tree as one string of hexadecimal digests.
Substrings of a fixed width give the parents of the next level, and those beside a node are its
siblings, so no level is ever spread over rows. The last digests of the blocks are the rows of
the next tier, which is built the same way until one digest is left for each tree. These
digests, in the order of their trees, form one more tree with the root of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters of a digest, and levels of the tree that a block of 2 ** LEVELS nodes holds.
WIDTH, LEVELS = 64, 8
BLOCK = 1 << LEVELS


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of the columns' values, each as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that follows from a leaf and its proof."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def proof_digest(proof: Column | str) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf's to the root's."""
    return F.sha2(F.array_join(F.transform(proof, lambda beside: F.concat(beside["before"], beside["after"])), ""), 256)


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """``position`` of every node in its tree, from 0, and ``total``, the tree's nodes.

    Rows are sorted across all tasks. One small row for each task and tree then tells how many
    nodes lie in the tasks before, so a large tree is never in one task.
    """
    kept = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    kept = kept.withColumn("place", F.monotonically_increasing_id()).withColumn("task", F.shiftright("place", 33)).checkpoint()
    runs = kept.groupBy("tree", "task").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("tree", "task", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("total"))
    return kept.join(runs, ["tree", "task"]).withColumn("position", F.col("place") + F.col("shift")).drop("place", "task", "shift")


def _parents(level: Column) -> Column:
    pairs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (2 * WIDTH)).cast("int"))
    return F.array_join(F.transform(pairs, lambda i: F.sha2(level.substr(i * (2 * WIDTH) + 1, F.lit(2 * WIDTH)), 256)), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row for each aligned block: the rows of its nodes in order, and the strings of its levels."""
    grouped = nodes.groupBy("tree", "total", F.floor(F.col("position") / BLOCK).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("position", "digest", "row"))).alias("nodes")
    )
    lowest = F.array_join(F.transform("nodes", lambda node: node["digest"]), "")
    height = F.when(F.col("total") == 1, 0).otherwise(F.least(F.length(F.bin(F.col("total") - 1)), F.lit(LEVELS)))
    levels = F.aggregate(
        F.sequence(F.lit(1), height + 1),
        F.array().cast("array<string>"),
        lambda found, n: F.array_append(found, F.when(n == 1, F.col("lowest")).otherwise(_parents(F.element_at(found, -1)))),
    )
    return grouped.withColumn("lowest", lowest).select(
        "tree", "total", "block", levels.alias("levels"), F.transform("nodes", lambda node: node["row"]).alias("rows")
    )


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of every tier; in the last one each tree has a single block."""
    tiers = [_blocks(nodes).checkpoint()]
    while (tiers[-1].agg(F.max("total")).first()[0] or 0) > BLOCK:
        upper = tiers[-1].select(
            "tree",
            F.ceil(F.col("total") / BLOCK).alias("total"),
            F.col("block").alias("position"),
            F.element_at("levels", -1).alias("digest"),
            F.lit(None).cast("string").alias("row"),
        )
        tiers.append(_blocks(upper).checkpoint())
    return tiers


def _descend(tiers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Every row of the lowest tier with its proof, which ends in that of its tree's top, and the top's other columns."""

    def beside(place: Column, level: Column, n: Column) -> Column:
        node = F.call_function("shiftright", place, n)
        odd = node % 2 == 1
        segment = lambda i: level.substr((i * WIDTH + 1).cast("int"), F.lit(WIDTH))
        return F.struct(F.when(odd, segment(node - 1)).otherwise("").alias("before"), F.when(odd, "").otherwise(segment(node + 1)).alias("after"))

    found = tops.withColumn("position", F.lit(0).cast("long"))
    for blocks in reversed(tiers):
        rows = blocks.join(found.withColumnRenamed("position", "block").drop("row"), ["tree", "block"])
        rows = rows.select("*", F.posexplode("rows").alias("place", "row"))
        lower = F.transform(F.slice("levels", 1, F.size("levels") - 1), lambda level, n: beside(F.col("place"), level, n))
        rows = rows.withColumn("proof", F.concat(lower, "proof")).withColumn("position", F.col("block") * BLOCK + F.col("place"))
        found = rows.drop("total", "block", "levels", "rows", "place")
    return found


def prove(rows: DataFrame, tree: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Every row with ``subroot`` (its tree's), ``root`` (the table's) and ``proof``.

    ``leaf`` holds the row's digest (see ``row_digest``). A tree has the rows of one value of
    ``tree``, null included, ascending by ``order`` (nulls first) and then by leaf. Two
    neighbours become the digest of their joined text, and a last one without a neighbour that
    of its own. A tree of one row has that leaf as subroot. Subroots ascend by tree, null first.
    ``proof`` lists for every level the text ``before`` and ``after`` the node; see ``folded``.

    Repeated rows are leaves each. An empty table gives no rows. All columns are carried along,
    so leave out large ones; columns named like the results are replaced.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    leaves = rows.select(F.struct(tree).alias("tree"), F.col(order).alias("order"), F.col(leaf).alias("digest"), F.struct(*kept).alias("row"))
    tiers = _climb(_numbered(leaves, "order", "digest").drop("order"))
    top = F.element_at("levels", -1)
    subroots = tiers[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("order"), top.alias("digest"), F.struct("tree", top.alias("subroot")).alias("row"))
    upper = _climb(_numbered(subroots, "order").drop("order"))
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    trees = _descend(upper, upper[-1].select("tree", top.alias("root"), nothing.alias("proof")))
    return _descend(tiers, trees.select("row.tree", "row.subroot", "root", "proof")).select("row.*", "subroot", "root", "proof")
