"""URL filters: explicit rules first, then hosts listed in a cascade of Bloom filters.

A rule names a host and a path prefix and holds for the host and its subdomains; the longest
fitting rule decides.  Pages without a rule are blocked if their host is listed, which it is
if its name holds one of the given words between dots and hyphens.

The list is kept as a filter cascade.  The first filter holds the listed keys; the second
holds the other keys that pass the first by mistake, the third the listed keys that pass the
second, and so on until no mistake is left.  Since every key that can occur takes part in
building it, membership is exact, and testing it needs no join.  The filters are constants
of the query plan, so their size is checked; a list beyond the limit is joined instead.

Null addresses and addresses without "://" have an empty host and path.  Repeated rows get
the same verdict.  An empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored

HASHES = 4
BITS_PER_KEY = HASHES / math.log(2)
MAX_FILTER_BYTES = 32 << 20
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class FilterCascade:
    """Exact membership in a set of listed keys, for keys of a known universe."""

    def __init__(self, universe: DataFrame) -> None:
        """universe has each possible key once: key string, listed boolean."""
        self.levels: list[tuple[int, str]] = []
        encoded, others = universe.where("listed"), universe.where("not listed")
        count = encoded.count()
        while count:
            size = 64 * math.ceil(max(1.0, count * BITS_PER_KEY / 64))
            self.levels.append((size, self._filter(encoded, len(self.levels), size)))
            encoded, others = others.where(self._passes(F.col("key"), len(self.levels) - 1)), encoded
            count = encoded.count()

    @staticmethod
    def _places(key: Column, level: int, size: int) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(size)) for i in range(HASHES)]

    def _filter(self, keys: DataFrame, level: int, size: int) -> str:
        """The filter's 64-bit words, separated by commas."""
        places = keys.select(F.explode(F.array(*self._places(F.col("key"), level, size))).alias("place"))
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("place") % 64).cast("int"))
        words = places.groupBy(F.shiftright("place", 6).alias("id")).agg(F.bit_or(bit).alias("word"))
        every = keys.sparkSession.range(size // 64).join(words, "id", "left")
        row = every.agg(F.array_sort(F.collect_list(F.struct("id", F.coalesce("word", F.lit(0)).alias("word")))).alias("w"))
        return row.select(F.array_join(F.col("w.word").cast("array<string>"), ",")).first()[0]

    def _passes(self, key: Column, level: int) -> Column:
        size, text = self.levels[level]
        words = F.split(F.lit(text), ",").cast("array<bigint>")
        tests = [F.call_function("getbit", F.get(words, F.shiftright(p, 6)), (p % 64).cast("int")) == 1
                 for p in self._places(key, level, size)]
        result = tests[0]
        for test in tests[1:]:
            result = result & test
        return result

    def contains(self, key: Column) -> Column:
        """Whether a key of the universe is listed."""
        result = F.lit(len(self.levels) % 2 == 1)
        for level in range(len(self.levels) - 1, -1, -1):
            result = F.when(self._passes(key, level), result).otherwise(F.lit(level % 2 == 1))
        return result


def with_listed(rows: DataFrame, key: str, universe: DataFrame, max_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """Add `listed boolean` to rows whose keys all occur in universe (key, listed)."""
    if universe.where("listed").count() * BITS_PER_KEY / 8 > max_bytes:
        listed = universe.where("listed").select(F.col("key").alias("_key"))
        joined = rows.join(listed, F.col(key) == F.col("_key"), "left")
        return joined.withColumn("listed", F.col("_key").isNotNull()).drop("_key")
    return rows.withColumn("listed", FilterCascade(universe).contains(F.col(key)))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, as a struct (length, rule, verdict), or null.

    rules maps "host/path" to "allow" or "block".
    """
    fits = []
    for rule, verdict in rules.items():
        domain, slash, rest = rule.partition("/")
        inside = (host == domain) | host.endswith("." + domain)
        entry = F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(inside & path.startswith(slash + rest), entry))
    return F.array_max(F.array_compact(F.array(*fits).cast("array<struct<length:int,rule:string,verdict:string>>")))


def judge_pages(pages: DataFrame, rules: dict[str, str], blocked: DataFrame | list[str]) -> DataFrame:
    """One row per page: page_id, host, path, rule (or null) and verdict (allow or block).

    Pages that no rule fits are blocked if `blocked` lists their host: a table of hosts (column
    host, in lower case), or words that make up names of unwanted hosts.
    """
    part = lambda i: F.coalesce(F.regexp_extract("url", ADDRESS, i), F.lit(""))
    addresses = pages.select("page_id", F.translate(part(1), UPPER, LOWER).alias("host"), part(2).alias("path"))
    ruled = addresses.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    hosts = ruled.select(F.col("host").alias("key")).distinct()
    if isinstance(blocked, DataFrame):
        known = blocked.select(F.col("host").alias("key")).distinct().withColumn("listed", F.lit(True))
        hosts = hosts.join(known, "key", "left").select("key", F.coalesce("listed", F.lit(False)).alias("listed"))
    else:
        words = F.array(*map(F.lit, blocked)).cast("array<string>")
        hosts = hosts.withColumn("listed", F.arrays_overlap(F.split("key", "[.-]"), words))
    verdict = F.when(F.col("listed"), "block").otherwise("allow")
    return with_listed(ruled, "host", stored(hosts, "hosts")).select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", verdict).alias("verdict")
    )


RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

BLOCKED_WORDS = [
    "ad", "ads", "adult", "bet", "bets", "betting", "casino", "escort", "gambling", "pharma",
    "pills", "poker", "porn", "sex", "slots", "spam", "tracker", "viagra", "warez", "xxx",
]
