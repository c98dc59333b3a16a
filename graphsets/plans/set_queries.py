"""Named queries over the landed basket feed (``basket_sets``) and titles
(``title_words``) in a folder of tables.

A basket's set is the distinct non-NULL tokens of its rows with the greatest load
time; every query below starts from that resolution.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphsets.config import join_path, new_run_folder
from graphsets.functions.words import normalise_words
from graphsets.operators import components, records, similarity, token_pairs
from graphsets.sources import sinks, tables
from graphsets.sources.logs import append_log, read_log

THRESHOLD = 0.5
NEAR_DUPLICATE_THRESHOLD = 0.8


def _sets(spark: SparkSession, folder: str) -> DataFrame:
    return records.resolve_sets(tables.basket_sets(spark, folder))


def similarity_join_two_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Baskets of the current catalogue matched with those of an older one."""
    old = records.resolve_sets(tables.read_table(spark, folder, "old_basket_sets"))
    return similarity.similarity_join_two(_sets(spark, folder), old, THRESHOLD)


def clean_basket_sets(spark: SparkSession, folder: str) -> DataFrame:
    """One clean set per basket id, written as Parquet and read back."""
    out = join_path(new_run_folder(spark, "clean-baskets"), "baskets")
    records.clean_sets(tables.basket_sets(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def token_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Number of baskets containing each token."""
    return similarity.token_frequencies(_sets(spark, folder))


def token_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """The basket vocabulary numbered from 0, rarest first."""
    return similarity.token_ranks(_sets(spark, folder))


def order_tokens_by_rarity(spark: SparkSession, folder: str) -> DataFrame:
    """Each basket's tokens in the global rarest-first order."""
    return similarity.order_tokens_by_rarity(_sets(spark, folder))


def record_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Each basket's rarest-token prefix for threshold 0.5."""
    ordered = similarity.order_tokens_by_rarity(_sets(spark, folder))
    return similarity.record_prefixes(ordered, THRESHOLD)


def inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    """For each token, the ascending ids of the baskets containing it.

    Built in two steps, per (token, id bucket) and then per token, so the sorting of
    a frequent token's list is shared by many tasks; the final row is as long as the
    token's posting list.
    """
    rows = records.token_rows(tables.basket_sets(spark, folder).transform(records.latest_rows))
    partial = rows.groupBy("token", (F.abs(F.hash("record_id")) % 64).alias("_b")) \
        .agg(F.array_sort(F.collect_list("record_id")).alias("_ids"))
    merged = partial.groupBy("token").agg(F.array_sort(F.flatten(F.collect_list("_ids"))).alias("record_ids"))
    return merged.select("token", "record_ids", F.size("record_ids").cast("bigint").alias("n_records"))


def prefix_index(spark: SparkSession, folder: str) -> DataFrame:
    """Prefix postings of every basket at threshold 0.5."""
    return similarity.prefix_index(record_prefixes(spark, folder))


def candidate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Basket pairs sharing a prefix token, one row per shared token."""
    return similarity.candidate_pairs(prefix_index(spark, folder))


def prune_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate pairs that pass the positional filter at 0.5."""
    return similarity.prune_candidates(candidate_pairs(spark, folder), THRESHOLD)


def jaccard_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Overlap and Jaccard similarity of each requested basket pair."""
    checks = tables.pair_checks(spark, folder)
    scored = similarity.jaccard_scores(checks, _sets(spark, folder))
    return scored.select("check_id", "id_a", "id_b", "overlap", "similarity")


def set_similarity_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every basket pair with Jaccard similarity >= 0.5."""
    return similarity.set_similarity_join(_sets(spark, folder), THRESHOLD)


def approx_set_similarity_join(spark: SparkSession, folder: str) -> DataFrame:
    """Basket pairs with Jaccard similarity >= 0.8.  The exact prefix-filtered join
    is used: at this threshold prefixes are short, so it is cheaper than hashing
    sketches and misses no pair."""
    return similarity.set_similarity_join(_sets(spark, folder), NEAR_DUPLICATE_THRESHOLD)


def write_similar_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Similar pairs written as ``(a,b)<TAB>similarity`` lines, read back."""
    out = new_run_folder(spark, "similar-pairs")
    written = sinks.write_similar_pairs(set_similarity_join(spark, folder), out)
    return sinks.read_lines(spark, written)


def top_k_similar_baskets(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Each basket's five most similar partners with Jaccard >= 0.5."""
    return similarity.top_k_partners(set_similarity_join(spark, folder), k)


def near_duplicate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of the pairs with Jaccard >= 0.8."""
    pairs = similarity.set_similarity_join(_sets(spark, folder), NEAR_DUPLICATE_THRESHOLD)
    comps = components.connected_components(pairs, "id_a", "id_b")
    return comps.select(F.col("node").alias("record_id"), F.col("component_id").alias("cluster_id"),
                        F.col("component_size").alias("cluster_size"))


def similar_pair_counts_by_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Number of pairs reaching each threshold 0.5, 0.6, ..., 1.0."""
    return similarity.pair_counts_by_threshold(_sets(spark, folder), [0.5, 0.6, 0.7, 0.8, 0.9, 1.0])


def similarity_join_new_batch(spark: SparkSession, folder: str, pair_table: str | None = None) -> DataFrame:
    """Pairs with Jaccard >= 0.5 involving a basket loaded on the latest UTC day,
    appended to the table of pairs in folder ``pair_table`` (by default a new one) and returned.
    Running a day again appends nothing."""
    clean = records.clean_sets(tables.basket_sets(spark, folder))
    day = F.floor(F.unix_micros("loaded_at") / F.lit(86_400_000_000))
    last_day = clean.agg(F.max(day)).collect()[0][0]
    table = pair_table or new_run_folder(spark, "pair-table")
    log, schema = join_path(table, "_days"), "day bigint, path string"
    done = read_log(spark, log, schema).where(F.col("day").eqNullSafe(last_day)).first()
    if done:
        return spark.read.parquet(done["path"])
    new_ids = clean.where(day == F.lit(last_day)).select("record_id")
    out = join_path(table, f"day={last_day}-{uuid.uuid4().hex[:8]}")
    similarity.similarity_join_new(clean.select("record_id", "tokens"), new_ids, THRESHOLD).write.parquet(out)
    append_log(spark, log, schema, [(last_day, out)])
    return spark.read.parquet(out)


def similar_pair_table(spark: SparkSession, pair_table: str) -> DataFrame:
    """All pairs that :func:`similarity_join_new_batch` appended to a table."""
    paths = [r["path"] for r in read_log(spark, join_path(pair_table, "_days"), "day bigint, path string").collect()]
    return spark.read.parquet(*paths)


def approx_frequent_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens in at least 0.1 % of the baskets, with their basket counts."""
    return similarity.frequent_tokens(_sets(spark, folder), 0.001)


def frequent_token_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Products bought together: token pairs that are in at least five baskets."""
    return token_pairs.frequent_pairs(_sets(spark, folder), 5)


def _titles(spark: SparkSession, folder: str) -> DataFrame:
    return tables.title_words(spark, folder).select("record_id", "words")


def title_similarity_join(spark: SparkSession, folder: str) -> DataFrame:
    """Title pairs whose normalised word sets have Jaccard >= 0.8."""
    sets = _titles(spark, folder).select("record_id", normalise_words(F.col("words")).alias("tokens"))
    return similarity.set_similarity_join(sets, NEAR_DUPLICATE_THRESHOLD)


def title_similarity_join_exact_words(spark: SparkSession, folder: str) -> DataFrame:
    """Title pairs whose exact word sets have Jaccard >= 0.8."""
    sets = _titles(spark, folder).select("record_id", F.col("words").alias("tokens"))
    return similarity.set_similarity_join(sets, NEAR_DUPLICATE_THRESHOLD)
