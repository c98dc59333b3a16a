"""Verdicts on page URLs: host and path rules first, then membership of the host in a
block list, held as a cascade of Bloom filters.

A single Bloom filter lets some hosts through that nobody listed.  Here the complete set
of hosts that the corpus can ask about is known, so the mistakes can be listed too: the
first filter encodes the listed hosts, the second those unlisted hosts that the first
takes for listed, the third the listed hosts that the second takes for such mistakes, and
so on until a filter makes none.  The number of the first filter that rejects a host tells
exactly on which side it stands, without a join of pages and list.

A filter is one row with an array of 64-bit words, which reaches the pages as a scalar
subquery.  Its size is checked first: a list beyond ``FILTER_BYTES`` is split by the hash
of the host into as many cascades as it needs, each asked about its own share of pages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphsets.config import join_path, new_run_folder

#: Bits of a filter for each key and hash functions for each key: about 1 % of mistakes.
BITS_PER_KEY, HASHES = 10, 7
#: The largest filter that is sent to every task.
FILTER_BYTES = 16 << 20

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = "^(?s:.*?)://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, with A-Z lower-cased;
    empty for a null and for a URL without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty where there is no host part."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting rule as ``struct<rule, verdict>``, else null.  ``rules`` are
    (verdict, rule) pairs; a rule such as ``example.org/en/`` fits its host and all
    subdomains when the path starts with the rule's path."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r)):
        domain, slash, rest = rule.partition("/")
        fits.append(F.when(
            ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit(slash + rest)),
            F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def _places(key: Column, level: int, n_bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level * HASHES + i)), F.lit(n_bits)) for i in range(HASHES)]


class Cascade:
    """Exact membership of ``keys`` (columns ``key, listed``, each key once) in the listed ones."""

    def __init__(self, keys: DataFrame, folder: str):
        self.filters: list[tuple[DataFrame, int]] = []
        spark, side, pool = keys.sparkSession, True, keys
        while n := pool.where(F.col("listed") == side).count():
            level, n_words = len(self.filters), -(-n * BITS_PER_KEY // 64)
            places = pool.where(F.col("listed") == side).select(
                F.explode(F.array(*_places(F.col("key"), level, n_words * 64))).alias("place"))
            words = places.select(F.shiftright("place", 6).alias("word"),
                                  F.expr("shiftleft(1L, cast(place & 63 as int))").alias("bits")) \
                .unionByName(spark.range(n_words).select(F.col("id").alias("word"), F.lit(0).cast("bigint").alias("bits"))) \
                .groupBy("word").agg(F.bit_or("bits").alias("bits"))
            path = join_path(folder, f"filter={level}")
            words.groupBy().agg(F.array_sort(F.collect_list(F.struct("word", "bits")))["bits"].alias("bits")) \
                .write.parquet(path)
            self.filters.append((spark.read.parquet(path), n_words * 64))
            pool = pool.where((F.col("listed") == side) | self._takes(F.col("key"), level))
            side = not side

    def _takes(self, key: Column, level: int) -> Column:
        table, n_bits = self.filters[level]
        bits = table.scalar()
        hit = F.lit(True)
        for place in _places(key, level, n_bits):
            word = F.get(bits, F.shiftright(place, 6).cast("int"))
            hit = hit & (F.getbit(word, place.bitwiseAND(F.lit(63)).cast("int")) == 1)
        return hit

    def contains(self, key: Column) -> Column:
        """Whether a key of the key set is listed."""
        answer = F.lit(len(self.filters) % 2 == 1)
        for level in reversed(range(len(self.filters))):
            answer = F.when(self._takes(key, level), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def url_verdicts(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str]],
                 url: str = "url") -> DataFrame:
    """``pages`` with ``host, path, rule, verdict`` added (replacing columns of these names).

    ``listed`` has the blocked hosts in its column ``host``; nulls and repeats in it do not
    matter.  ``verdict`` is the fitting rule's, else ``block`` for a listed host and
    ``allow`` for any other, also for a null or malformed URL (whose host is empty).
    """
    spark = pages.sparkSession
    folder = new_run_folder(spark, "url-filter")
    hosts = pages.select(url_host(F.col(url)).alias("key")).distinct()
    blocked = listed.select(F.col("host").alias("key")).where("key is not null").distinct().withColumn("listed", F.lit(True))
    hosts.join(blocked, "key", "left").select("key", F.coalesce("listed", F.lit(False)).alias("listed")) \
        .write.parquet(join_path(folder, "keys"))
    keys = spark.read.parquet(join_path(folder, "keys"))
    shares = max(1, -(-keys.where("listed").count() * BITS_PER_KEY // (8 * FILTER_BYTES)))
    whole = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    out = None
    for i in range(shares):
        own = lambda key: F.pmod(F.hash(key), F.lit(shares)) == i
        cascade = Cascade(keys if shares == 1 else keys.where(own(F.col("key"))), join_path(folder, f"share-{i}"))
        found = matching_rule(F.col("host"), F.col("path"), rules)
        part = (whole if shares == 1 else whole.where(own(F.col("host")))).withColumns({
            "rule": found["rule"],
            "verdict": F.coalesce(found["verdict"], F.when(cascade.contains(F.col("host")), "block").otherwise("allow"))})
        out = part if out is None else out.unionByName(part)
    return out


def hosts_named(pages: DataFrame, words: Sequence[str], url: str = "url") -> DataFrame:
    """A block list of the hosts (column ``host``) that have one of ``words`` between dots
    or hyphens."""
    return pages.select(url_host(F.col(url)).alias("host")).distinct() \
        .where(F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, words))))
