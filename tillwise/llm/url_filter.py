"""URL filtering through a cascade of Bloom filters.

Listed keys are host suffixes, alone or with the beginning of a path. A first Bloom filter
holds the listed keys; the keys of the corpus that pass it without being listed go into a
second one, the listed keys that pass that one into a third, and so on until none is
left. Because the cascade is built over every key that occurs in the corpus, the first
level that a key does not pass tells exactly whether it is listed, without a join.

Rules allow or block a host with its subdomains below a path; the longest that fits wins.
Pages that no rule fits are blocked if their host is on the blocklist, else allowed.

The cascade is split by key hash into parts of at most ``MAX_BYTES``, each shipped to the
executors by itself.

Defined cases: a null url, or one without ``://``, has an empty host and path, which no
rule fits, and is allowed.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType

from .common import ascii_lower, materialise

MAX_BYTES = 64 << 20

# Verdicts by host suffix and path beginning.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
# Words in a host name that put the host on the blocklist.
BLOCKED_WORDS = ("spam", "casino", "viagra", "porn", "xxx", "malware", "phishing")


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """``pages`` with ``host`` (A-Z lower-cased) and ``path`` of their ``url``."""
    part = lambda pattern: F.coalesce(F.regexp_extract("url", pattern, 1), F.lit(""))
    return pages.withColumns({
        "host": ascii_lower(part(r"://([^/?#]*)")), "path": part(r"(?s)^.*?://[^/?#]*([^?#]*)"),
    })


def candidate_keys(shapes: list[tuple[str, int, int]]) -> Column:
    """All keys under which a page may be listed. A shape is a verdict, how many parts of the
    host's end a key has and how many characters of the path's beginning."""
    keys = []
    for verdict, labels, length in shapes:
        fits = (F.size(F.split("host", r"\.")) >= labels) & (F.length("path") >= length) & (F.col("host") != "")
        site = F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length))
        keys.append(F.when(fits, F.concat(F.lit(f"{verdict} "), site)))
    return F.array_compact(F.array(*keys))


def _positions(first: np.ndarray, second: np.ndarray, level: int, hashes: int, bits: int) -> np.ndarray:
    """The bits of each key in a level's filter, from the two hashes of the key."""
    with np.errstate(over="ignore"):
        step = second.astype(np.uint64) * np.uint64(2 * level + 1) | np.uint64(1)
        start = first.astype(np.uint64) ^ (np.uint64(level) * np.uint64(0x9E3779B97F4A7C15))
        mixed = start[:, None] + np.arange(hashes, dtype=np.uint64) * step[:, None]
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return (mixed ^ (mixed >> np.uint64(32))) % np.uint64(bits)


@dataclass(frozen=True)
class Level:
    number: int
    hashes: int
    bits: np.ndarray  # one byte holds eight bits of the filter

    def passes(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        at = _positions(first, second, self.number, self.hashes, 8 * len(self.bits))
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).all(1)


def is_listed(levels: list[Level], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Exact membership for keys of the corpus: the number of levels passed is odd."""
    listed, open_keys = np.zeros(len(first), bool), np.arange(len(first))
    for level in levels:
        open_keys = open_keys[level.passes(first[open_keys], second[open_keys])]
        listed[open_keys] = level.number % 2 == 0
    return listed


def _filter_level(keys: DataFrame, number: int, n: int, others: int) -> Level:
    """A Bloom filter over ``keys``, its bits set by Spark."""
    hashes = max(1, round(log2(max(2, others / n))))
    size = max(8, ceil(1.5 * hashes * n / 8))

    @F.arrow_udf(ArrayType(LongType()))
    def positions(first: pa.Array, second: pa.Array) -> pa.Array:
        at = _positions(first.to_numpy(zero_copy_only=False), second.to_numpy(zero_copy_only=False), number, hashes, 8 * size)
        return pa.array(list(at.astype(np.int64)), pa.list_(pa.int64()))

    places = keys.select(F.explode(positions("first", "second")).alias("at"))
    words = places.selectExpr("at div 8 AS byte", "shiftleft(1, int(at % 8)) AS bit").groupBy("byte").agg(F.bit_or("bit").alias("bits"))
    data, found = np.zeros(size, np.uint8), words.toPandas()
    data[found["byte"].to_numpy(np.int64)] = found["bits"].to_numpy(np.uint8)
    return Level(number, hashes, data)


def _passes(level: Level, spark: SparkSession):
    """A column function: whether keys, given by their two hashes, pass one filter."""
    shared = spark.sparkContext.broadcast(level)

    @F.arrow_udf(BooleanType())
    def passes(first: pa.Array, second: pa.Array) -> pa.Array:
        return pa.array(shared.value.passes(first.to_numpy(zero_copy_only=False), second.to_numpy(zero_copy_only=False)))

    return passes


def build_cascade(universe: DataFrame) -> list[Level]:
    """The levels over all keys of the corpus: ``universe`` has the distinct keys' hashes
    ``first`` and ``second``, and ``listed``."""
    levels: list[Level] = []
    rest = universe
    while True:
        inside = len(levels) % 2 == 0
        sizes = dict(rest.groupBy("listed").count().collect())
        if not sizes.get(inside):
            return levels
        level = _filter_level(rest.where(F.col("listed") == inside), len(levels), sizes[inside], sizes.get(not inside, 0))
        levels.append(level)
        # The level's own keys are settled unless the next level holds them by mistake.
        passes = _passes(level, universe.sparkSession)
        rest = materialise(rest.where((F.col("listed") == inside) | passes("first", "second")), "url-keys")


def _hashes(key: str) -> list[Column]:
    return [F.xxhash64(key).alias("first"), F.xxhash64(F.lit(1), key).alias("second")]


def _members(levels: list[Level], spark: SparkSession):
    """A column function: which of each row's keys, given by two arrays of hashes, are listed."""
    shared = spark.sparkContext.broadcast(levels)

    @F.arrow_udf(ArrayType(BooleanType()))
    def members(first: pa.Array, second: pa.Array) -> pa.Array:
        flat = [a.flatten().to_numpy(zero_copy_only=False).astype(np.int64) for a in (first, second)]
        ends = np.cumsum([0, *(len(keys) for keys in first)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(is_listed(shared.value, *flat)))

    return members


def blocked_hosts(pages: DataFrame, words: tuple[str, ...] = BLOCKED_WORDS) -> DataFrame:
    """The hosts of ``pages`` (``host``) whose name holds one of the words."""
    return pages.select("host").distinct().where(F.col("host").rlike("|".join(words)))


def judge_urls(
    pages: DataFrame, rules: dict[str, str] = RULES, blocklist: DataFrame | None = None, max_bytes: int = MAX_BYTES
) -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that fits best (or null) and the
    ``verdict``, allow or block.

    ``blocklist`` has a column ``host``; without one it is ``blocked_hosts(pages)``.
    """
    spark = pages.sparkSession
    sites = with_host_and_path(pages)
    hosts = blocked_hosts(sites) if blocklist is None else blocklist.select("host").where("host != ''").distinct()
    listed = materialise(
        hosts.select(F.concat(F.lit("host "), "host").alias("key"))
        .union(spark.createDataFrame([(f"{verdict} {site}",) for site, verdict in rules.items()], "key string")),
        "url-list",
    )
    parts = F.split("key", " ", 2)
    host, path = F.regexp_extract(parts[1], "^[^/]*", 0), F.regexp_extract(parts[1], "/.*$", 0)
    shapes = listed.select(parts[0], F.size(F.split(host, r"\.")), F.length(path)).distinct().collect()
    keys = candidate_keys(sorted(map(tuple, shapes)))

    universe = materialise(
        sites.select(F.explode(keys).alias("key"), F.lit(False).alias("listed")).distinct()
        .union(listed.select("key", F.lit(True)))
        .groupBy("key").agg(F.max("listed").alias("listed")).select("listed", *_hashes("key")),
        "url-keys",
    )
    n, n_listed = universe.agg(F.count(F.lit(1)), F.count_if("listed")).first()
    cascades = max(1, ceil(n_listed * 2 * log2(max(2, n / max(1, n_listed))) / 8 / max_bytes))
    sites = sites.withColumns({"_keys": keys, "_listed": F.array().cast("array<string>")})
    for i in range(cascades):
        members = _members(build_cascade(universe.where(F.pmod("first", F.lit(cascades)) == i)), spark)
        own = F.filter("_keys", lambda k: F.pmod(F.xxhash64(k), F.lit(cascades)) == i) if cascades > 1 else F.col("_keys")
        sites = sites.withColumn("_own", own).withColumn(
            "_is", members(F.transform("_own", lambda k: F.xxhash64(k)), F.transform("_own", lambda k: F.xxhash64(F.lit(1), k)))
        )
        found = F.filter("_own", lambda k, at: F.get("_is", at))
        sites = sites.withColumn("_listed", F.concat("_listed", found)).drop("_own", "_is")
        if i < cascades - 1:
            sites = materialise(sites, "url-verdicts")  # ends this cascade's stage, and with it the memory it takes
    fitting = F.transform(
        F.filter("_listed", lambda k: ~k.startswith("host ")),
        lambda k: F.struct(F.length(F.substring_index(k, " ", -1)), F.substring_index(k, " ", -1).alias("rule"), F.substring_index(k, " ", 1).alias("verdict")),
    )
    return (
        sites.withColumn("_best", F.array_max(fitting))
        .withColumns({
            "rule": F.col("_best.rule"),
            "verdict": F.coalesce("_best.verdict", F.when(F.size("_listed") > 0, "block").otherwise("allow")),
        })
        .drop("_keys", "_listed", "_best")
    )
