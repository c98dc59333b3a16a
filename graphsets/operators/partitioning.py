"""Edge tables partitioned once for the joins a loop repeats every round, with hot
keys split.

An iterative traversal joins a changing table (a frontier, or every node's label) to
the same edge table in each round.  The edges are hash-partitioned on the join key
once and persisted, so no round shuffles them again.  Partitioning on the key alone
would put all edges of one key into one partition: a hub that is the endpoint of a
third of all edges would make one task handle a third of the work in every round.

So the edges are partitioned on ``(key, _salt)``.  A key holding more than its fair
share of rows, ``share = max(|E| / n, MIN_SHARE)`` for ``n`` partitions, is hot: its
edges are spread over ``k = ceil(rows / share)`` salts by a hash of another column, and
a probe row for it is copied to all ``k`` salts, so each edge still meets each probe
row exactly once.  Other keys have the single salt 0 and are not copied.  At most
``n`` keys can exceed ``|E| / n`` rows, so the hot-key table has at most ``n`` rows and is
broadcast with that bound.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from graphsets.operators.rounds import RoundTables

#: A key is never split below this many rows per salt, so small graphs stay unsalted.
MIN_SHARE = 10_000


def partition_with_hot_keys(pairs: DataFrame, key: str, spread: str,
                            partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """``(edges, hot)``: ``pairs`` plus ``_salt``, hash-partitioned on ``(key, _salt)``
    and persisted; and the hot keys as ``key, _k`` (at most ``partitions`` rows).

    ``spread`` is the column whose hash picks the salt of a hot key's row.  The caller
    unpersists ``edges`` when its loop ends.
    """
    spark = pairs.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = pairs.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = pairs.count()
        share = max(MIN_SHARE, -(-total // n))
        # At most n keys can hold more than total / n rows, so this collects <= n rows.
        hot_rows = pairs.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")) \
            .where(F.col("_rows") > share) \
            .select(key, F.least(F.lit(n), F.ceil(F.col("_rows") / F.lit(share))).cast("int").alias("_k")) \
            .collect()
        schema = StructType([StructField(key, pairs.schema[key].dataType),
                             StructField("_k", IntegerType(), False)])
        hot = spark.createDataFrame([(r[key], r["_k"]) for r in hot_rows], schema)
        salt = F.when(F.col("_k").isNull(), F.lit(0)) \
            .otherwise(F.pmod(F.xxhash64(F.col(spread)), F.col("_k"))).cast("int")
        edges = pairs.join(F.broadcast(hot), key, "left").withColumn("_salt", salt).drop("_k") \
            .repartition(n, key, "_salt").persist(StorageLevel.MEMORY_AND_DISK)
        edges.count()
    finally:
        pairs.unpersist()
    return edges, hot


def probe_salts(df: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """``df`` plus ``_salt``: one copy of each row per salt of its key (one copy, salt 0,
    for a key that is not hot), ready to join the partitioned edges on
    ``(key, _salt)``.  The join hashes these rows, so it does not sort the edges again in every round."""
    copies = F.coalesce(F.col("_k"), F.lit(1))
    return df.join(F.broadcast(hot), key, "left") \
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), copies - 1))).drop("_k").hint("shuffle_hash")


class KeyCounts(NamedTuple):
    """How many rows each key has: ``table`` is ``key, n``, and ``hot`` its rows for the keys with more than
    their fair share, of which there are at most as many as partitions."""

    table: DataFrame
    hot: DataFrame


def count_keys(rows: DataFrame, key: str) -> KeyCounts:
    """Count the rows of each key, nulls aside."""
    counts, seen = RoundTables(rows.sparkSession, label="key-counts").write_measured(
        rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("n")), 0, total=F.sum("n"))
    share = max(MIN_SHARE, (seen["total"] or 0) // int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return KeyCounts(counts, counts.where(F.col("n") > share))


def look_up_counts(rows: DataFrame, counts: KeyCounts, key: str, spread: str, name: str) -> DataFrame:
    """``rows`` plus ``name``, the number that ``counts`` has for the row's ``key`` (null for none).

    A plain join would bring all rows of a frequent key to one task.  Here the few hot keys are
    broadcast, and their rows, like those without a key, are dealt out by column ``spread``.
    """
    hot = counts.hot.select(F.col("key").alias(key), F.col("n").alias("_hot"))
    table = counts.table.select(F.col("key").alias(key), F.lit(-1).alias("_salt"), F.col("n").alias("_n"))
    alone = F.col("_hot").isNotNull() | F.col(key).isNull()
    return rows.join(F.broadcast(hot), key, "left") \
        .withColumn("_salt", F.when(alone, F.pmod(F.hash(spread), F.lit(1 << 16))).otherwise(-1)) \
        .join(table, [key, "_salt"], "left").withColumn(name, F.coalesce("_hot", "_n")).drop("_salt", "_hot", "_n")
