"""Filters pages by host and path rules through a cascade of Bloom filters.

A Bloom filter never misses a listed key but lets some others through. The cascade mends
that: its first level encodes the listed keys, the second the other keys of the corpus that
the first lets through, the third the listed keys that the second lets through, and so on
until no key errs. For every key of the corpus the number of levels passed then tells
exactly whether it is listed. Pages need no join: the levels travel as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BITS_PER_KEY = 10
HASHES = 5
#: The most that one level may take, as it is sent to every task: some 100 million keys.
MAX_LEVEL_BYTES = 128 << 20


@dataclass(frozen=True)
class Rule:
    """Fits a host and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


def url_host(url: Column | str) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without it."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column | str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def candidate_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every rule text that could fit: each parent domain with each start of the path, longest first."""
    labels = F.split(host, r"\.")
    hosts = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    lengths = F.filter(F.array(*[F.lit(n) for n in path_lengths]), lambda n: n <= F.char_length(path))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(lengths, lambda n: F.concat(h, F.substring(path, F.lit(1), n)))))
    return F.array_sort(keys, lambda a, b: F.char_length(b) - F.char_length(a))


def _places(key: Column, level: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(HASHES)]


def _bit(place: Column) -> Column:
    """The value of the place's bit within its byte."""
    return F.element_at(F.array(*[F.lit(1 << bit) for bit in range(8)]), (place % 8).cast("int") + 1)


def _passes(key: Column, level: int, filter_bytes: bytes) -> Column:
    """Whether every bit of the key is set at this level."""
    held = F.lit(bytearray(filter_bytes))
    found = F.lit(True)
    for place in _places(key, level, 8 * len(filter_bytes)):
        byte = F.conv(F.hex(F.substring(held, (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        found &= byte.bitwiseAND(_bit(place)) != 0
    return found


def _level(keys: DataFrame, level: int, count: int) -> bytes:
    """The bits of a table of keys. Bytes are summed up on the executors; only those set are fetched."""
    size = max(8, -(-count * BITS_PER_KEY // 8))
    if size > MAX_LEVEL_BYTES:
        raise ValueError(f"{count} keys need more than {MAX_LEVEL_BYTES} bytes in one level")
    places = keys.select(F.explode(F.array(*_places(F.col("key"), level, 8 * size))).alias("place"))
    held = places.groupBy((F.col("place") / 8).cast("int").alias("byte")).agg(
        F.bit_or(_bit(F.col("place"))).alias("bits")
    )
    found = bytearray(size)
    for row in held.toLocalIterator():
        found[row.byte] = row.bits
    return bytes(found)


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[bytes]:
    """The levels that tell the ``key`` rows of ``listed`` from all others of ``universe``.

    Keys outside both may be answered wrongly, so the universe has to hold every key that
    will be asked for. An empty list gives no levels. Null keys are left out.
    """
    listed = listed.select("key").where(F.col("key").isNotNull()).distinct()
    count = listed.count()
    if not count:
        return []
    levels = [_level(listed, 0, count)]
    passed = universe.select("key").where(F.col("key").isNotNull() & _passes(F.col("key"), 0, levels[0])).distinct()
    others = passed.join(listed, "key", "left_anti").checkpoint()
    sides = [others, listed]
    while count := sides[0].count():
        levels.append(_level(sides[0], len(levels), count))
        sides = [sides[1].where(_passes(F.col("key"), len(levels) - 1, levels[-1])).checkpoint(), sides[0]]
    return levels


def is_listed(key: Column, levels: list[bytes]) -> Column:
    """Whether a key of the universe is listed: it fails first at an odd level, or at none of an odd number."""
    found = F.lit(len(levels) % 2 == 1)
    for number in reversed(range(len(levels))):
        found = F.when(_passes(key, number, levels[number]), found).otherwise(F.lit(number % 2 == 1))
    return found


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow") -> DataFrame:
    """Every page with host, path, rule (the longest that fits, else null) and verdict.

    Needs a column ``url``; all others are kept, except those of the four names. A null url,
    or one without ``://``, has an empty host and path, so no rule fits it. Repeated pages are
    judged alike. Of two rules of one text the last counts.
    """
    spark = pages.sparkSession
    by_text = {rule.host + rule.path: rule for rule in rules}
    lengths = sorted({len(rule.path) for rule in by_text.values()}, reverse=True)
    kept = pages.drop("host", "path", "rule", "verdict")
    split = kept.withColumns({"host": url_host("url"), "path": url_path("url")})
    keys = candidate_keys(F.col("host"), F.col("path"), lengths)
    universe = split.select("host", "path").distinct().select(F.explode(keys).alias("key")) if by_text else None
    listed = build_cascade(_keys(spark, by_text), universe) if by_text else []
    blocked_keys = [text for text, rule in by_text.items() if rule.verdict == "block"]
    blocked = build_cascade(_keys(spark, blocked_keys), _keys(spark, by_text)) if by_text else []
    rule = F.get(F.filter(keys, lambda key: is_listed(key, listed)), F.lit(0)) if by_text else F.lit(None).cast("string")
    verdict = F.when(F.col("rule").isNull(), default).when(is_listed(F.col("rule"), blocked), "block").otherwise("allow")
    return split.withColumn("rule", rule).withColumn("verdict", verdict)


def _keys(spark: SparkSession, keys) -> DataFrame:
    return spark.createDataFrame([(key,) for key in keys], "key string")
