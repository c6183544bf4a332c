"""Finds all documents whose sets of word shingles have a Jaccard similarity of at least 0.8.

Documents of equal sets are one node. Two sets can only be similar if they share one of
their rarest shingles, so nodes that share such a shingle, and whose sketches do not rule the
similarity out, form a cluster, and only clusters are searched. Within one, sets ask inverted
lists of shingles for the sets that occur often enough (DivideSkip): short lists are merged and
counted, and only sets with enough occurrences there are compared in the long lists, all at once by
bit maps. Sets that are connected already are not looked up again, and most of a large group of
copies is connected by comparing likely neighbours first, so it costs about one link for each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoledger.llm.columns import unused_name
from geoledger.llm.graphs import components
from geoledger.operators.joins import broadcast_if_bounded

WORDS = 5
#: Bytes of text that are hashed together; longer texts are hashed in parts.
BLOCK_BYTES = 1_000_000
#: Shingles are counted by this many of their leading bits; the counts fit a few megabytes.
CELL_BITS = 22
COUNT_ROWS = 16
CELLS_IN_ROW = (1 << CELL_BITS) // COUNT_ROWS
#: Counts of a partition and of all end here; what is more frequent counts as equal.
MOST_IN_PARTITION, MOST = 255, 65_535
#: Shingles that one task searches; larger clusters are searched block against block.
UNIT_SHINGLES = 2_000_000
#: Up to so many sets that share a rare shingle are compared by their sketches; more form a cluster unseen.
SMALL_GROUP = 32
#: A cluster of more sets is first searched for likely neighbours, in at most so many turns.
MANY_SETS, NEIGHBOUR_TURNS = 64, 16
#: The cost of a comparison by bit maps relative to a merged entry, which sets how many lists count as long.
LOOKUP_COST = 0.0085

_BASE = 0x9E3779B97F4A7C15
_FACTORS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    """The values with every bit spread over all others."""
    values = (values ^ values >> np.uint64(32)) * _FACTORS[0]
    values = (values ^ values >> np.uint64(29)) * _FACTORS[1]
    return values ^ values >> np.uint64(32)


def _powers(count: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(count - 1, _BASE, np.uint64)]), dtype=np.uint64)


def _word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, A-Z in lower case, and where the words start."""
    found = np.frombuffer(b" " + data + b" ", np.uint8)
    space = (found == 32) | (found >= 9) & (found <= 13)
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    lower = found + np.uint8(32) * ((found >= 65) & (found <= 90))
    within = np.arange(len(found)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(found)]])))
    terms = (lower.astype(np.uint64) + np.uint64(1)) * _powers(int((ends - starts).max()) + 1)[np.minimum(within, (ends - starts).max())]
    terms[space] = 0
    return _mixed(np.add.reduceat(terms, starts)), starts - 1


def _text_blocks(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    held, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "replace")
        if held and size + len(data) > BLOCK_BYTES:
            yield held
            held, size = [], 0
        held.append(data)
        size += len(data)
    if held:
        yield held


def _long_text_hashes(data: bytes) -> np.ndarray:
    """The word hashes of one text, in parts that end at white space."""
    found, start = [], 0
    while start < len(data):
        end = start + BLOCK_BYTES
        while end < len(data) and data[end] not in b" \t\n\v\f\r":
            end += 1
        found.append(_word_hashes(data[start:end])[0])
        start = end
    return np.concatenate(found)


def shingle_sets(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For blocks of texts: the sorted distinct shingle hashes of all, and where each text's begin and end.

    A shingle is five words in a row. A text of fewer words is one shingle, one without words
    has none.
    """
    for block in _text_blocks(texts):
        bounds = np.cumsum([0] + [len(data) + 1 for data in block])
        if len(block) == 1 and len(block[0]) > BLOCK_BYTES:
            words = _long_text_hashes(block[0])
            row = np.zeros(len(words), np.int64)
        else:
            words, starts = _word_hashes(b" ".join(block))
            row = np.searchsorted(bounds, starts, "right") - 1
        counts = np.bincount(row, minlength=len(block))
        first = np.cumsum(counts) - counts
        padded = np.concatenate([words, np.zeros(WORDS - 1, np.uint64)])
        left = np.repeat(first + counts, counts) - np.arange(len(words))  # words from here to the text's end
        total = np.zeros(len(words), np.uint64)
        for k in range(WORDS):
            total += np.where(left > k, padded[k : k + len(words)] * _FACTORS[k], np.uint64(k))
        kept = (left >= WORDS) | (np.arange(len(words)) == first[row])
        shingles, row = _mixed(total[kept]), row[kept]
        order = np.lexsort((shingles, row))
        shingles, row = shingles[order], row[order]
        new = np.append(True, (shingles[1:] != shingles[:-1]) | (row[1:] != row[:-1]))[: len(row)]
        yield shingles[new], np.searchsorted(row[new], np.arange(len(block) + 1))


def _set_ids(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number for each set, the same for equal sets."""
    sums = np.append(np.uint64(0), np.cumsum(_mixed(shingles + np.uint64(1)), dtype=np.uint64))
    return _mixed(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _sketches(shingles: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """For each set the parity of its shingles in at least three buckets for every four shingles.

    Sketches of two sets differ in no more bits than the sets differ in shingles.
    """
    found = []
    for start, end in zip(bounds, bounds[1:]):
        bits = max(64, 1 << max(0, int(0.75 * (end - start))).bit_length())
        odd = np.bincount((shingles[start:end] & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
        found.append(np.packbits(odd.astype(np.uint8)).tobytes())
    return found


def may_be_similar(size: int, sketch: bytes, other_size: int, other: bytes) -> bool:
    """False only for sets below the similarity: those differ in a ninth of their shingles at most."""
    while len(sketch) != len(other):  # the buckets of the finer one are joined in pairs
        if len(sketch) < len(other):
            sketch, other = other, sketch
        half = len(sketch) // 2
        sketch = (int.from_bytes(sketch[:half]) ^ int.from_bytes(sketch[half:])).to_bytes(half)
    return 9 * (int.from_bytes(sketch) ^ int.from_bytes(other)).bit_count() <= size + other_size


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every document, then the counts of the partition's shingles by cell."""
    names = ["doc_id", "row_key", "n_shingles", "set_id", "sketch", "cells", "counts"]
    types = [pa.int64()] * 4 + [pa.binary(), pa.int64(), pa.binary()]
    counts = np.zeros(1 << CELL_BITS, np.int64)
    for batch in batches:
        sizes, ids, sketches = [], [], []
        for shingles, bounds in shingle_sets(text.as_py() for text in batch["text"]):
            np.add.at(counts, _cells(shingles), 1)
            sizes.append(np.diff(bounds))
            ids.append(_set_ids(shingles, bounds))
            sketches += _sketches(shingles, bounds)
        if sizes:
            known = [batch["doc_id"], batch["row_key"], pa.array(np.concatenate(sizes)), pa.array(np.concatenate(ids))]
            yield pa.record_batch([*known, pa.array(sketches), *[pa.nulls(len(batch), t) for t in types[5:]]], names)
    parts = [part.astype(np.uint8).tobytes() for part in np.split(np.minimum(counts, MOST_IN_PARTITION), COUNT_ROWS)]
    empty = [pa.nulls(COUNT_ROWS, t) for t in types[:5]]
    yield pa.record_batch([*empty, pa.array(range(COUNT_ROWS), pa.int64()), pa.array(parts, pa.binary())], names)


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for all rows of the same cells, which are read one after the other."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for cells, part in zip(batch["cells"].to_pylist(), batch["counts"]):
            data = part.as_py()
            counts = np.frombuffer(data, np.uint8 if len(data) == CELLS_IN_ROW else np.uint16).astype(np.int64)
            totals[cells] = np.minimum(totals.get(cells, 0) + counts, MOST)
    rows = [total.astype(np.uint16).tobytes() for total in totals.values()]
    yield pa.record_batch([pa.array(list(totals), pa.int64()), pa.array(rows, pa.binary())], ["cells", "counts"])


def _rarest(cell_counts: np.ndarray):
    """Postings of the shingles of which similar sets share one: the rarest fifth of each set, and one more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shingles, bounds in shingle_sets(text.as_py() for text in batch["text"]):
                sizes = np.diff(bounds)
                row = np.repeat(np.arange(len(sizes)), sizes)
                order = np.lexsort((shingles, cell_counts[_cells(shingles)], row))
                chosen = order[np.arange(len(row)) - bounds[row] <= (sizes - -(-80 * sizes // 100))[row]]
                yield _postings(shingles[chosen].view(np.int64), _set_ids(shingles, bounds)[row[chosen]], sizes[row[chosen]])

    return run


def _grouped(*columns: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Distinct (key, set, ...) rows in order, where each row's key begins, and its rank there."""
    order = np.lexsort((columns[1], columns[0]))
    keys, sets = columns[0][order], columns[1][order]
    order = order[np.append(True, (keys[1:] != keys[:-1]) | (sets[1:] != sets[:-1]))[: len(keys)]]
    columns = [column[order] for column in columns]
    begins = np.flatnonzero(np.append(True, columns[0][1:] != columns[0][:-1])[: len(order)])
    begin = np.repeat(begins, np.diff(np.append(begins, len(order))))
    return columns, begin, np.arange(len(order)) - begin


def _postings(keys: np.ndarray, sets: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
    """Postings (``a`` equals ``b``) of the first sets of each shingle, and links from the very first to all further ones.

    Links have keys of their own, which spread them.
    """
    (keys, sets, sizes), begin, rank = _grouped(keys, sets, sizes)
    few = rank <= SMALL_GROUP
    links = np.unique(np.column_stack([sets[begin], sets])[~few], axis=0)
    spread = _mixed(links.view(np.uint64).sum(axis=1, dtype=np.uint64)).view(np.int64)
    a, b = np.concatenate([sets[few], links[:, 0]]), np.concatenate([sets[few], links[:, 1]])
    sizes = np.concatenate([sizes[few], np.zeros(len(links), np.int64)])
    return pa.record_batch([np.concatenate([keys[few], spread]), a, b, sizes], ["key", "a", "b", "size"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the sets of each shingle, from postings sorted by shingle.

    Sets of a small group are linked if their sizes allow it and are still to be compared
    (``seen`` is false); those of a large one all hang on its first.
    """
    rest = [np.zeros(0, np.int64)] * 3  # of the last shingle, which may go on
    for batch in _with_end(batches):
        if batch is None:
            found = rest
            links = np.zeros((0, 2), np.int64)
        else:
            keys, a, b, size = (np.asarray(batch[name]) for name in ("key", "a", "b", "size"))
            posting = a == b
            links = np.column_stack([a, b])[~posting]
            found = [np.append(x, y[posting]) for x, y in zip(rest, (keys, a, size))]
        (keys, sets, sizes), begin, rank = _grouped(*found)
        count = len(keys)
        done = count if batch is None else int(begin[-1]) if count else 0
        group_size = np.bincount(begin, minlength=count + 1)[begin]
        large = group_size > SMALL_GROUP
        links = np.concatenate([links, np.column_stack([sets[begin], sets])[large & (rank > 0)]])
        kept = np.arange(count) >= done
        rest = [column[kept & (rank <= SMALL_GROUP)] for column in (keys, sets, sizes)]
        unseen = [np.zeros((0, 2), np.int64)]
        for step in range(1, min(SMALL_GROUP, int(group_size.max()) if count else 0)):
            near = np.flatnonzero((rank[step:] >= step) & ~large[step:] & ~kept[step:])
            low, high = np.minimum(sizes[near], sizes[near + step]), np.maximum(sizes[near], sizes[near + step])
            near = near[100 * low >= 80 * high]
            unseen.append(np.column_stack([sets[near], sets[near + step]]))
        for pairs, seen in ((links, True), (np.concatenate(unseen), False)):
            pairs = np.unique(np.sort(pairs, axis=1), axis=0)
            yield pa.record_batch([pairs[:, 0], pairs[:, 1], np.full(len(pairs), seen)], ["a", "b", "seen"])


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose sketches allow the similarity."""
    for batch in batches:
        columns = [batch[name].to_pylist() for name in ("size_a", "sketch_a", "size_b", "sketch_b")]
        kept = pa.array([may_be_similar(*row) for row in zip(*columns)], pa.bool_())
        yield batch.select(["a", "b"]).filter(kept)


def _likely_links(lists: np.ndarray, sizes: np.ndarray, places: np.ndarray, sides: np.ndarray | None) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """The groups of sets that links between likely neighbours connect, and those links.

    Every turn sorts the sets by the smallest of their shingles in another random order, sets of
    the same one at random, and compares each set with the next. A few turns join
    most of a large group of near copies.
    """
    count, links = len(sizes), []
    starts, numbers = np.cumsum(sizes) - sizes, np.arange(count, dtype=np.uint64)
    names, group = np.arange(lists.max() + 1, dtype=np.uint64), np.arange(count)
    parents = list(range(count))

    def root(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for turn in range(1, NEIGHBOUR_TURNS + 1):
        salt = np.uint64(turn << 40)
        order = np.lexsort((_mixed(numbers + salt), np.minimum.reduceat(_mixed(names + salt)[lists], starts)))
        one, other = order[:-1], order[1:]
        open_ = group[one] != group[other]
        if sides is not None:
            open_ &= sides[one] != sides[other]
        one, other = one[open_], other[open_]
        length = sizes[one]
        own = np.repeat(starts[one] - np.cumsum(length) + length, length) + np.arange(length.sum())
        wanted = lists[own] * count + np.repeat(other, length)
        held = places[np.minimum(np.searchsorted(places, wanted), len(places) - 1)] == wanted
        overlap = np.bincount(np.repeat(np.arange(len(one)), length)[held], minlength=len(one))
        similar = 100 * overlap >= 80 * (length + sizes[other] - overlap)
        for a, b in zip(one[similar].tolist(), other[similar].tolist()):
            if root(a) != root(b):
                links.append((a, b))
                parents[root(a)] = root(b)
        group = np.array([root(node) for node in range(count)])
        if len(links) == count - 1 or not similar.any():
            break
    return group, links


def _bit(places: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (places % 64).astype(np.uint64)


def similar_pairs(sets: list[np.ndarray], sides: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect all similar sets, without those that follow from others.

    ``sides`` limits the search to pairs that differ in it. Sets of the largest group that
    likely neighbours form ask nothing: all others ask for them.
    """
    sizes = np.array([len(s) for s in sets])
    shingles, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(shingles, kind="stable")
    shingles, owners = shingles[order], owners[order]
    begins = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1]))
    names, lengths = shingles[begins], np.diff(np.append(begins, len(shingles)))
    list_of = np.repeat(np.arange(len(names)), lengths)
    places = list_of * len(sets) + owners  # sorted, for look-ups in any list
    group, links = np.arange(len(sets)), []
    if len(sets) > MANY_SETS:
        by_set = np.empty_like(list_of)
        by_set[order] = list_of
        group, links = _likely_links(by_set, sizes, places, sides)
    asked = group == np.argmax(np.bincount(group))
    frequent = lengths * 64 >= len(sets)
    column = np.cumsum(frequent) - 1  # 64 frequent shingles share a word of the bit maps
    bits = np.zeros((int(column[-1]) // 64 + 1, len(sets)), np.uint64)
    entry = frequent[list_of]
    np.bitwise_or.at(bits, (column[list_of[entry]] // 64, owners[entry]), _bit(column[list_of[entry]]))
    for one in np.flatnonzero(~asked).tolist():
        if len(links) == len(sets) - 1:
            break
        lists = np.searchsorted(names, sets[one])
        lists = lists[np.argsort(lengths[lists])]
        needed = -(-80 * len(lists) // 100)
        n_long = min(needed - 1, int(frequent[lists].sum()), int(needed / (LOOKUP_COST * np.log2(lengths[lists[-1]] + 1) + 1)))
        short, long = lists[: len(lists) - n_long], lists[len(lists) - n_long :]
        merged = np.repeat(begins[short] - np.cumsum(lengths[short]) + lengths[short], lengths[short]) + np.arange(lengths[short].sum())
        counts = np.bincount(owners[merged], minlength=len(sets))
        open_ = (counts >= needed - n_long) & (group != group[one]) & asked
        if sides is not None:
            open_ &= sides != sides[one]
        open_ = np.flatnonzero(open_)
        own = np.zeros(len(bits), np.uint64)
        np.bitwise_or.at(own, column[long] // 64, _bit(column[long]))
        words = np.flatnonzero(own)
        overlap = counts[open_] + np.bitwise_count(bits[np.ix_(words, open_)] & own[words, None]).sum(axis=0, dtype=np.int64)
        for other in open_[100 * overlap >= 80 * (sizes[one] + sizes[open_] - overlap)].tolist():
            if group[other] != group[one]:
                links.append((one, other))
                group[group == group[other]] = group[one]
        asked[one] = True
    return links


def _search(table: pa.Table) -> pa.Table:
    """The links of every cluster of a unit, or of one block of a cluster against another."""
    found = []
    cluster, ids, side = (np.asarray(table[name]) for name in ("cluster", "set_id", "side"))
    order = np.lexsort((ids, cluster))
    for rows in np.split(order, np.flatnonzero(np.diff(cluster[order])) + 1):
        rows = rows[np.append(True, np.diff(ids[rows]) != 0)]  # repeated rows
        sets = [np.frombuffer(table["shingles"][int(i)].as_py(), np.uint64) for i in rows]
        sides = side[rows] if len(set(side[rows].tolist())) > 1 else None
        found += [(ids[rows[a]], ids[rows[b]]) for a, b in similar_pairs(sets, sides)]
    a, b = zip(*found) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _own_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for shingles, bounds in shingle_sets(text.as_py() for text in batch["text"]):
            sets = [shingles[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
            names = [name for name in batch.schema.names if name != "text"]
            kept = [batch[name][at : at + len(sets)] for name in names]
            yield pa.record_batch([*kept, pa.array(sets, pa.binary())], [*names, "shingles"])
            at += len(sets)


def row_key() -> Column:
    """Tells rows apart by their doc_id and text."""
    return F.xxhash64("doc_id", "text")


def link_documents(docs: DataFrame) -> DataFrame:
    """Every row's doc_id, n_shingles and component_id, the smallest doc_id that its links reach.

    Needs columns ``doc_id`` and ``text``; others are ignored. Documents without words have no
    shingles and stand alone, also several of them. Rows of one doc_id but different texts are
    documents of their own, told apart by ``row_key``, and so are their groups by ``group_id``;
    a null doc_id only names a component that has no other.
    """
    texts = docs.select(F.col("doc_id").cast("long"), row_key().alias("row_key"), "text")
    schema = "doc_id long, row_key long, n_shingles long, set_id long, sketch binary, cells long, counts binary"
    measured = texts.mapInArrow(_measure, schema).checkpoint()
    documents = measured.where("cells is null").drop("cells", "counts")
    counted = measured.where("cells is not null").select("cells", "counts", F.spark_partition_id().alias("part"))
    for keys in (["cells", "part"], ["cells"]):  # first within each task's share of the partitions, then all
        counted = counted.repartition(*keys).select("cells", "counts").mapInArrow(_add_counts, "cells long, counts binary")
    cell_counts = np.concatenate([np.frombuffer(r.counts, np.uint16) for r in sorted(counted.collect())] or [np.zeros(1 << CELL_BITS, np.uint16)])

    postings = texts.select("text").mapInArrow(_rarest(cell_counts), "key long, a long, b long, size long")
    shared = postings.repartition("key").sortWithinPartitions("key").mapInArrow(_shared, "a long, b long, seen boolean")
    shared = shared.distinct().checkpoint()
    one_row = documents.groupBy("set_id", "n_shingles").agg(F.min("row_key").alias("row_key"), F.first("sketch").alias("sketch"))
    pairs = shared.where("not seen")
    for side in ("a", "b"):
        own = one_row.select(F.col("set_id").alias(side), F.col("n_shingles").alias(f"size_{side}"), F.col("sketch").alias(f"sketch_{side}"))
        pairs = pairs.join(own, side)
    clusters = components(pairs.mapInArrow(_compare, "a long, b long").unionAll(shared.where("seen").select("a", "b")))
    one_row = one_row.drop("sketch")
    members = clusters.join(one_row, F.col("node") == F.col("set_id")).drop("node").checkpoint()
    sizes = members.groupBy("root").agg(F.ceil(F.sum("n_shingles") / UNIT_SHINGLES).alias("blocks"))
    total = members.agg(F.sum("n_shingles")).first()[0] or 0
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    small = F.struct(F.pmod(F.xxhash64("root"), F.lit(1 + total // UNIT_SHINGLES)).alias("id"), F.lit(-1).cast("long").alias("i"), F.lit(-1).cast("long").alias("j"))
    block_pair = F.struct(F.col("root").alias("id"), F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"))
    units = (
        members.join(sizes, "root")
        .select("row_key", "set_id", F.col("root").alias("cluster"), "root", "blocks", own.alias("side"), other)
        .select("row_key", "set_id", "cluster", "side", F.when(F.col("blocks") == 1, small).otherwise(block_pair).alias("unit"))
    )
    units = units.checkpoint()
    sets = texts.join(broadcast_if_bounded(units, units.count()), "row_key").select("unit", "cluster", "side", "set_id", "text")
    sets = sets.mapInArrow(_own_sets, sets.drop("text").schema.add("shingles", "binary"))
    links = sets.groupBy("unit").applyInArrow(_search, "a long, b long")

    joined = documents.join(components(links), F.col("node") == F.col("set_id"), "left")
    joined = joined.withColumn("root", F.when(F.col("n_shingles") > 0, F.coalesce("root", "set_id")))
    least = joined.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return joined.join(least, "root", "left").select(
        "doc_id", "row_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.col("root").alias("group_id")
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """One row of each group of similar documents, with all its columns: the one with the smallest doc_id.

    Documents without words all stay. Rows equal in doc_id and text count as one; of others
    that share the smallest doc_id, or have none, any one stays, the same in every run.
    """
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first")
    alone = F.when(F.col("n_shingles") == 0, F.col("row_key"))
    key = unused_name(docs, "row_key")
    kept = link_documents(docs).groupBy("group_id", alone).agg(first).select(F.col("first.row_key").alias(key))
    return docs.withColumn(key, row_key()).join(kept, key, "left_semi").dropDuplicates([key]).drop(key)
