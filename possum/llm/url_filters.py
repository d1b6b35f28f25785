"""Allow and block rules for urls, held in cascades of Bloom filters.

A rule names a host and the start of a path; it fits that host and its
subdomains. Every url has a few candidate keys, one for each host suffix and
path start that a rule could name. Level 1 of a cascade holds the listed keys.
Level 2 holds the corpus's other keys that level 1 lets through by mistake,
level 3 the listed ones that level 2 lets through, and so on until none is
left. For all keys of the corpus, membership is then exact, and looking up a url
needs no join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from possum.session import checkpointed

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty for null or a text without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, URL_PARTS, k), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


@dataclass(frozen=True)
class BloomFilter:
    bits: bytes
    n_bits: int
    n_hashes: int
    seed: int

    @staticmethod
    def positions(key: Column, n_bits: int, n_hashes: int, seed: int) -> list[Column]:
        hashed = F.xxhash64(F.lit(seed), key)
        first, step = F.shiftrightunsigned(hashed, 32), hashed.bitwiseAND(F.lit(0xFFFFFFFF))
        return [(first + step * F.lit(i)) % F.lit(n_bits) for i in range(n_hashes)]

    @classmethod
    def of(cls, keys: DataFrame, n_keys: int, error: float, seed: int) -> BloomFilter:
        """A filter for the column ``key``; the driver gets one row for each byte of the filter at most."""
        n_bits = max(64, math.ceil(-n_keys * math.log(error) / math.log(2) ** 2))
        n_hashes = max(1, round(n_bits / n_keys * math.log(2))) if n_keys * 30 > n_bits else 20
        at = keys.select(F.explode(F.array(*cls.positions(F.col("key"), n_bits, n_hashes, seed))).alias("at"))
        byte = at.groupBy(F.floor(F.col("at") / 8).alias("byte")).agg(F.bit_or(F.expr("shiftleft(1, cast(at % 8 as int))")).alias("value"))
        bits = bytearray(n_bits // 8 + 1)
        for row in byte.collect():
            bits[row.byte] = row.value
        return cls(bytes(bits), n_bits, n_hashes, seed)

    def may_hold(self, key: Column) -> Column:
        def is_set(at: Column) -> Column:
            byte = F.conv(F.hex(F.substring(F.lit(self.bits), (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10)
            return F.getbit(byte.cast("bigint"), (at % 8).cast("int")) == 1

        return reduce(Column.__and__, map(is_set, self.positions(key, self.n_bits, self.n_hashes, self.seed)))


@dataclass(frozen=True)
class FilterCascade:
    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(cls, universe: DataFrame, seed: int = 0) -> FilterCascade:
        """Encode which rows of ``universe(key, listed)`` are listed. Keys are distinct.

        The first level's error rate follows from the share of listed keys, so
        the whole cascade needs a few bytes for each listed key.
        """
        size = {row.listed: row.n for row in universe.groupBy("listed").agg(F.count("*").alias("n")).collect()}
        levels: list[BloomFilter] = []
        inside, outside = universe.where("listed"), universe.where("not listed")
        n_inside, n_outside = size.get(True, 0), size.get(False, 0)
        while n_inside:
            error = min(0.5, n_inside / max(1, n_outside) / math.sqrt(2)) if not levels else 0.5
            level = BloomFilter.of(inside, n_inside, error, seed + len(levels))
            levels.append(level)
            inside, outside = outside.where(level.may_hold(F.col("key"))), inside
            n_inside = inside.count()
        return cls(tuple(levels))

    def holds(self, key: Column) -> Column:
        """Exact for every key of the universe."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for depth, level in reversed(list(enumerate(self.levels))):
            answer = F.when(level.may_hold(key), answer).otherwise(F.lit(depth % 2 == 1))
        return answer


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages.

    ``rules`` has host, path and verdict (allow or block). The longest rule that
    fits wins, then the one with the longer host; a key listed under both
    verdicts blocks. A url that no rule fits has a null rule and the ``default``.
    """
    listed = rules.select(F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict").distinct()
    shapes = listed.agg(
        F.collect_set(F.size(F.split("host", r"\."))).alias("labels"), F.collect_set(F.length("path")).alias("lengths")
    ).first()
    host, path = host_and_path(F.col(url))
    ends = [F.substring_index("host", ".", -n) for n in sorted(shapes.labels)]
    keys = [
        F.when(F.length("path") >= n, F.struct((F.length(end) + n).alias("size"), F.length(end).alias("of_host"), F.concat(end, F.substring("path", 1, n)).alias("key")))
        for end in ends for n in sorted(shapes.lengths)
    ]
    found = pages.withColumns({"host": host, "path": path})
    candidates = F.array_compact(F.array(*keys)) if keys else F.array().cast("array<struct<size:int,of_host:int,key:string>>")
    universe = found.select(F.explode(candidates["key"]).alias("key")).distinct()
    named = listed.groupBy(F.concat("host", "path").alias("key")).agg(F.max("verdict").alias("verdict"))
    universe = checkpointed(universe.join(named, "key", "left"))
    any_rule = FilterCascade.of(universe.select("key", F.col("verdict").isNotNull().alias("listed")))
    blocks = FilterCascade.of(universe.where("verdict is not null").select("key", (F.col("verdict") == "block").alias("listed")), seed=1000)
    best = F.array_max(F.filter(candidates, lambda c: any_rule.holds(c["key"])))["key"]
    verdict = F.when(F.col("rule").isNull(), default).when(blocks.holds(F.col("rule")), "block").otherwise("allow")
    return found.withColumn("rule", best).withColumn("verdict", verdict)
