"""Allow and block lists for URLs, tested without a join.

A cascade of Bloom filters stands for each list. The first holds the listed
keys; the second, all other keys of the corpus that the first lets through by
mistake; the third, the listed keys that the second lets through; and so on
until no mistake is left. For the keys the cascade was built over, which are
all that occur in the corpus, its answer is exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthclose.llm.staging import staged

ALLOW, BLOCK = "allow", "block"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass
class BloomFilter:
    """Bits in words of 64; ``level`` makes the hashes of each filter in a cascade its own."""

    level: int
    words: np.ndarray
    hashes: int

    def positions(self, key: str) -> list[int]:
        digest = xxhash.xxh3_128_intdigest(key.encode("utf-8", "replace"), self.level)
        first, second = digest >> 64, digest & (2**64 - 1) | 1
        return [(first + i * second) % (64 * len(self.words)) for i in range(self.hashes)]

    def __contains__(self, key: str) -> bool:
        return all(int(self.words[at >> 6]) >> (at & 63) & 1 for at in self.positions(key))


def bloom_filter(keys: DataFrame, level: int, error: float) -> BloomFilter:
    """A filter of the column ``key``; Spark sets the bits, and the driver gets the finished words."""
    size = keys.count()
    bits = max(64, math.ceil(-size * math.log(error) / math.log(2) ** 2))
    empty = BloomFilter(level, np.zeros(-(-bits // 64), np.uint64), max(1, round(-math.log2(error))))

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def positions(batch: pa.Array) -> pa.Array:
        return pa.array((empty.positions(key.as_py()) for key in batch), pa.list_(pa.int64()))

    at = keys.select(F.explode(positions("key")).alias("at"))
    words = at.groupBy(F.expr("at DIV 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, CAST(at % 64 AS int)))").alias("bits"))
    for row in words.toLocalIterator():
        empty.words[row.word] = row.bits & (2**64 - 1)
    return empty


def passes(bloom: BloomFilter) -> Callable[[Column], Column]:
    @F.arrow_udf(T.BooleanType())
    def test(keys: pa.Array) -> pa.Array:
        return pa.array((key.as_py() in bloom for key in keys), pa.bool_())

    return test


@dataclass
class Cascade:
    """Exact membership for the keys it was built over."""

    filters: list[BloomFilter]

    def __contains__(self, key: str) -> bool:
        for level, bloom in enumerate(self.filters):
            if key not in bloom:
                return level % 2 == 1
        return len(self.filters) % 2 == 1


def build_cascade(listed: DataFrame, universe: DataFrame, error: float = 0.01) -> Cascade:
    """A cascade for the column ``key`` of ``listed`` that is exact for every ``key`` of ``universe``.

    Its size follows the list and not the universe. An empty list has no member.
    """
    inside = listed.select("key").where("key IS NOT NULL").distinct()
    outside = universe.select("key").join(inside, "key", "left_anti")
    filters: list[BloomFilter] = []
    while not inside.isEmpty():
        bloom = bloom_filter(inside, len(filters), error)
        filters.append(bloom)
        inside, outside = staged(outside.where(passes(bloom)("key")), "url-filter-level"), inside
    return Cascade(filters)


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A to Z in lower case) and ``path`` of ``url``; both are empty if it is null or has no ``://``."""
    rest = F.coalesce(F.regexp_extract("url", "(?s)^.*?://(.*)$", 1), F.lit(""))
    parts = pages.withColumn("host", F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), CAPITALS, CAPITALS.lower()))
    return parts.withColumn("path", F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def rule_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every rule that could fit: the host or a domain above it, with a beginning of the path."""
    labels = F.split(host, r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda at: F.array_join(F.slice(labels, at, F.size(labels)), ".")
    )
    beginnings = F.array_compact(
        F.array(*(F.when(F.length(path) >= length, F.substring(path, 1, length)) for length in path_lengths))
    )
    keys = F.transform(domains, lambda domain: F.transform(beginnings, lambda start: F.concat(domain, start)))
    return F.when(host != "", F.flatten(keys)).otherwise(F.expr("CAST(array() AS array<string>)"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], otherwise: str = ALLOW) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages`` (``url`` and more).

    A rule is a verdict (``allow`` or ``block``), a host and the beginning of a
    path. It fits its host and all subdomains. Of several that fit, the longest
    decides, and its text becomes ``rule``. Without one, ``rule`` is null and
    the verdict is ``otherwise``, since the URL is on no list. If one key is on
    both lists, it is blocked.
    """
    spark = pages.sparkSession
    path_lengths = sorted({len(path) for _, _, path in rules})
    keyed = with_host_and_path(pages).withColumn("rule_keys", rule_keys(F.col("host"), F.col("path"), path_lengths))
    universe = staged(keyed.select(F.explode("rule_keys").alias("key")).distinct(), "url-filter-keys")
    cascades = []
    for verdict in (BLOCK, ALLOW):
        listed = spark.createDataFrame([(host + path,) for v, host, path in rules if v == verdict], "key string")
        cascades.append((verdict, build_cascade(listed, universe)))
    verdict_of = listed_verdicts(spark, cascades)
    fitting = F.filter(
        F.zip_with("rule_keys", verdict_of("rule_keys"), lambda key, verdict: F.struct(F.length(key).alias("length"), key.alias("rule"), verdict.alias("verdict"))),
        lambda fit: fit["verdict"].isNotNull(),
    )
    judged = keyed.withColumn("fit", F.array_max(fitting))
    return judged.select(
        *(f"`{name}`" for name in pages.columns if name not in ("host", "path", "rule", "verdict")),
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.lit(otherwise)).alias("verdict"),
    )


def listed_verdicts(spark: SparkSession, cascades: list[tuple[str, Cascade]]) -> Callable[[Column], Column]:
    """A column function from keys to the verdict of the first list that has each key, or null."""
    shared = spark.sparkContext.broadcast(cascades)

    @F.arrow_udf(T.ArrayType(T.StringType()))
    def verdicts(batch: pa.Array) -> pa.Array:
        lists = shared.value
        return pa.array(
            ([next((name for name, keys in lists if key in keys), None) for key in row.as_py()] for row in batch),
            pa.list_(pa.string()),
        )

    return verdicts
