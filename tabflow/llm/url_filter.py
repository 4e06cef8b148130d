"""Filtering URLs by host lists and path rules.

A cascade of Bloom filters holds a list of hosts. The first filter encodes the
listed hosts; the second those other hosts of the corpus that the first takes for
listed; the third the listed hosts that the second takes for others, and so on
until no mistake is left. As the cascade is built over every host that occurs, its
answers are exact for them, and a scan of the pages needs no join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.session import checkpoint_root, new_run_folder, path_join

#: Bits that a byte of a filter holds, so that each byte is an ASCII character.
BITS = 7
#: Listed hosts that share a cascade. It bounds the filters, which travel with each task.
PART_KEYS = 1_000_000


@dataclass(frozen=True)
class Rule:
    """`verdict` for a host, all its subdomains and the paths that begin with `path`."""

    verdict: str
    host: str
    path: str = "/"


def host_of(url: Column) -> Column:
    """What stands between the first :// and the path, query or fragment, A-Z in lower case."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(_lower(host), F.lit(""))


def _lower(host: Column) -> Column:
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def best_rule(rules: Iterable[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, or null."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        chosen = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _bits(key: Column, level: int, size: int, hashes: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level * 64 + k)), F.lit(size)) for k in range(hashes)]


@dataclass(frozen=True)
class BloomFilter:
    level: int
    size: int
    hashes: int
    data: bytes

    @classmethod
    def of(cls, keys: DataFrame, count: int, level: int, error: float) -> BloomFilter:
        """Encode the `count` values of column key."""
        hashes = max(1, round(-math.log2(error)))
        size = max(64, math.ceil(count * hashes / math.log(2)))
        bits = keys.select(F.explode(F.array(*_bits(F.col("key"), level, size, hashes))).alias("bit"))
        parts = bits.groupBy(F.floor(F.col("bit") / BITS).alias("byte")).agg(
            F.bit_or(F.call_function("shiftleft", F.lit(1), (F.col("bit") % BITS).cast("int"))).alias("value")
        )
        data = bytearray(size // BITS + 1)
        for row in parts.toLocalIterator():
            data[row.byte] = row.value
        return cls(level, size, hashes, bytes(data))

    def might_hold(self, key: Column) -> Column:
        held = F.lit(True)
        for bit in _bits(key, self.level, self.size, self.hashes):
            byte = F.ascii(F.substring(F.lit(self.data), F.floor(bit / BITS).cast("int") + 1, F.lit(1)).cast("string"))
            held = held & (F.getbit(byte, (bit % BITS).cast("int")) == 1)
        return held


def filter_cascade(listed: DataFrame, others: DataFrame, error: float = 0.05) -> list[BloomFilter]:
    """Filters that tell `listed` from `others`, tables of distinct values of column key."""
    checkpoint_root(listed.sparkSession)
    encoded, rest, filters = listed.checkpoint(), others, []
    count = encoded.count()
    while count:
        filters.append(BloomFilter.of(encoded, count, len(filters), error))
        mistaken = rest.where(filters[-1].might_hold(F.col("key"))).checkpoint()
        encoded, rest, count = mistaken, encoded, mistaken.count()
    return filters


def is_listed(filters: list[BloomFilter], key: Column) -> Column:
    """Whether a key of the universe is on the list."""
    answer = F.lit(len(filters) % 2 == 1)
    for level in reversed(range(len(filters))):
        answer = F.when(filters[level].might_hold(key), answer).otherwise(level % 2 == 1)
    return answer


def judge_urls(
    pages: DataFrame,
    rules: Iterable[Rule],
    listed: Column | DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    part_keys: int = PART_KEYS,
) -> DataFrame:
    """Allow or block every page.

    The longest rule that fits a URL decides. Where none does, a page is blocked
    if its host is on the blocklist. `listed` is that list: a table of any length
    with the column host, in which case, repeats and nulls don't matter, or an
    expression on the column host that puts hosts of the corpus on it. Both are
    only asked once per distinct host. Of a list longer than `part_keys`, each
    part has a cascade of its own and judges the pages whose hosts hash to it.

    Returns the id, host, path, rule (host and path of the rule that decided, or
    null) and verdict. A URL that is null or has no :// has an empty host and
    path. Every row is judged, repeated ones too; other columns are ignored.
    """
    spark = pages.sparkSession
    checkpoint_root(spark)
    parts = pages.select(F.col(id_column), host_of(F.col(url_column)).alias("host"), path_of(F.col(url_column)).alias("path"))
    universe = _universe(parts.select("host").distinct(), listed).checkpoint()
    number = max(1, -(-universe.agg(F.count_if("listed")).first()[0] // part_keys))
    if number == 1:
        return _judged(parts, universe, rules)

    folder, part = new_run_folder(spark, "judged-urls"), F.pmod(F.xxhash64("host"), F.lit(number))
    dealt, split = path_join(folder, "pages"), path_join(folder, "hosts")
    parts.withColumn("part", part).write.partitionBy("part").parquet(dealt)
    universe.withColumnRenamed("key", "host").withColumn("part", part).write.partitionBy("part").parquet(split)
    for k in range(number):
        hosts = spark.read.parquet(split).where(F.col("part") == k).select(F.col("host").alias("key"), "listed")
        judged = _judged(spark.read.parquet(dealt).where(F.col("part") == k).drop("part"), hosts, rules)
        judged.write.parquet(path_join(folder, "verdicts", f"part={k}"))
    return spark.read.schema(judged.schema).parquet(path_join(folder, "verdicts")).select(judged.columns)


def _universe(hosts: DataFrame, listed: Column | DataFrame) -> DataFrame:
    """Every distinct host as key, and whether it is listed."""
    if isinstance(listed, Column):
        return hosts.select(F.col("host").alias("key"), F.coalesce(listed, F.lit(False)).alias("listed"))
    names = listed.select(_lower(F.col("host")).alias("key")).distinct().withColumn("listed", F.lit(True))
    return hosts.select(F.col("host").alias("key")).join(names, "key", "left").select("key", F.coalesce("listed", F.lit(False)).alias("listed"))


def _judged(parts: DataFrame, universe: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Verdicts on pages whose hosts are all in `universe`."""
    filters = filter_cascade(universe.where("listed").select("key"), universe.where("not listed").select("key"))
    judged = parts.withColumn("listed", is_listed(filters, F.col("host"))).withColumn("best", best_rule(rules, F.col("host"), F.col("path")))
    fallback = F.when(F.col("listed"), "block").otherwise("allow")
    return judged.select(parts.columns[0], "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", fallback).alias("verdict"))
