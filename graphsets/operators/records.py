"""Resolving a feed of token-set rows to one clean set per record.

A record may arrive several times: exact redeliveries, and re-sends with changed
content.  The rows with the greatest load time win; rows tied on that time are
pooled.  Tokens are flattened to ``(record_id, token)`` rows and de-duplicated there,
so the de-duplication is combined map-side and no step ever gathers all the rows of
one record id: a record re-sent millions of times costs no more than a record sent
once, after the partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_rows(feed: DataFrame, key: str = "record_id", ts: str = "loaded_at") -> DataFrame:
    """The rows of each key that carry its greatest ``ts``.

    The per-key maximum is a small partial aggregate; the join back to the feed is a
    many-to-one equi-join, which adaptive execution splits when one key is hot.
    """
    latest = feed.groupBy(key).agg(F.max(ts).alias("_latest"))
    return feed.join(latest, key).where(F.col(ts) == F.col("_latest")).drop("_latest")


def token_rows(rows: DataFrame, key: str = "record_id", tokens: str = "tokens") -> DataFrame:
    """Distinct non-NULL ``(record_id, token)`` pairs of the given rows."""
    return rows.select(F.col(key).alias("record_id"), F.explode(tokens).alias("token")) \
        .where(F.col("token").isNotNull()).distinct()


def clean_sets(feed: DataFrame, key: str = "record_id", tokens: str = "tokens",
               ts: str = "loaded_at") -> DataFrame:
    """``record_id, tokens, size, loaded_at, n_rows``: one row per record id.

    ``tokens`` is the ascending array of the distinct non-NULL tokens pooled from the
    record's rows at its greatest load time; ``n_rows`` counts those rows.  Records
    whose latest rows hold no token keep a row with an empty array.
    """
    rows = latest_rows(feed, key, ts)
    meta = rows.groupBy(F.col(key).alias("record_id")).agg(
        F.max(ts).alias("loaded_at"), F.count(F.lit(1)).alias("n_rows"))
    sets = token_rows(rows, key, tokens).groupBy("record_id") \
        .agg(F.array_sort(F.collect_list("token")).alias("tokens"))
    empty = F.array().cast(sets.schema["tokens"].dataType)
    return meta.join(sets, "record_id", "left").select(
        "record_id",
        F.coalesce(F.col("tokens"), empty).alias("tokens"),
        F.coalesce(F.size("tokens"), F.lit(0)).cast("bigint").alias("size"),
        "loaded_at",
        F.col("n_rows").cast("bigint").alias("n_rows"),
    )


def resolve_sets(feed: DataFrame, key: str = "record_id", tokens: str = "tokens",
                 ts: str = "loaded_at") -> DataFrame:
    """``record_id, tokens``: the clean set of every record id (empty sets kept)."""
    return clean_sets(feed, key, tokens, ts).select("record_id", "tokens")


def union_sets(records: DataFrame, key: str = "record_id", tokens: str = "tokens") -> DataFrame:
    """``record_id, tokens``: one set per id, the union of the tokens of all its rows
    (no load-time rule), for record files where a record may span several lines."""
    ids = records.select(F.col(key).alias("record_id")).distinct()
    sets = token_rows(records, key, tokens).groupBy("record_id") \
        .agg(F.array_sort(F.collect_list("token")).alias("tokens"))
    empty = F.array().cast(sets.schema["tokens"].dataType)
    return ids.join(sets, "record_id", "left") \
        .select("record_id", F.coalesce(F.col("tokens"), empty).alias("tokens"))
