"""Exact Jaccard set-similarity self-join with prefix, length and positional filters.

Input ``records`` is ``record_id, tokens``: one row per record id (ids unique), tokens
of any orderable type.  Repeated and NULL tokens are ignored.

The join follows the prefix-filtering scheme (Xiao et al., "Efficient similarity
joins for near duplicate detection", WWW 2008) written as Spark joins:

1. Count, for every token, the records containing it, and order each record's tokens
   rarest first, ties by token (a global total order).
2. Keep each record's prefix: its first ``size - ceil(t * size) + 1`` tokens.  Two
   records with Jaccard >= t share at least one prefix token.
3. Index the prefix tokens as ``(token, record_id, pos, size)`` rows and equi-join the
   index with itself on the token.  The join key also carries a size bucket: a record
   of size s can only match sizes in [t*s, s/t], so each probe posting is replicated
   to the two or three geometric size buckets in that range and meets only postings of
   compatible size.  This splits a frequent token's postings by record size.
4. Inside the join condition, keep a pair only if at their shared token enough tokens
   remain in both records to reach the required overlap ``ceil(t/(1+t)*(|A|+|B|))``.
5. De-duplicate the surviving id pairs, attach both token arrays and verify exactly.

All bounds are integer arithmetic on the exact fraction t, and the final test is
``overlap * q >= p * union`` for t = p/q, so a ratio equal to t always qualifies.
Postings stay rows; no step collects a posting list, and tokens that are in very many records are
looked up apart from the others, so no task holds all rows of one token.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphsets.functions.numbers import ceil_times, ratio_at_least, threshold_fraction
from graphsets.operators.partitioning import count_keys, look_up_counts
from graphsets.operators.ranking import with_global_rank
from graphsets.operators.rounds import RoundTables


def _tokens(records: DataFrame) -> DataFrame:
    """Distinct non-NULL ``(record_id, token)`` rows."""
    return records.select("record_id", F.explode(F.array_distinct("tokens")).alias("token")) \
        .where(F.col("token").isNotNull())


def token_frequencies(records: DataFrame) -> DataFrame:
    """``token, freq``: the number of records containing each token."""
    return _tokens(records).groupBy("token").agg(F.count(F.lit(1)).alias("freq"))


def token_ranks(records: DataFrame) -> DataFrame:
    """``token, freq, token_rank``: the vocabulary numbered from 0, rarest first, ties
    by token.  Ranked with range partitions and per-partition offsets."""
    freq = token_frequencies(records)
    return with_global_rank(freq, [F.col("freq").asc(), F.col("token").asc()],
                            "token_rank", base=0).select("token", "freq", "token_rank")


def order_tokens_by_rarity(records: DataFrame) -> DataFrame:
    """``record_id, tokens, size``: each record's distinct tokens sorted by
    ``(freq, token)``, rarest first.  Empty records keep a row with size 0.

    The rows of tokens are written once and read for counting and for sorting.  A token that
    is in very many records is looked up apart, so its rows stay spread over all tasks
    (see :func:`graphsets.operators.partitioning.look_up_counts`)."""
    rows = RoundTables(records.sparkSession, label="tokens").write(
        records.select("record_id", F.explode_outer(F.array_distinct("tokens")).alias("token")), 0)
    with_freq = look_up_counts(rows, count_keys(rows, "token"), "token", "record_id", "freq")
    ordered = with_freq.groupBy("record_id").agg(F.array_sort(F.collect_list(
        F.when(F.col("token").isNotNull(), F.struct("freq", "token")))).alias("_o"))
    return ordered.select("record_id", F.transform("_o", lambda x: x["token"]).alias("tokens"),
                          F.size("_o").cast("bigint").alias("size"))


def prefix_length(size: Column, frac: Fraction) -> Column:
    """``size - ceil(size * t) + 1`` with an exact ceiling; 0 for an empty record."""
    return F.when(size == 0, F.lit(0).cast("bigint")) \
        .otherwise(size - ceil_times(size, frac) + 1).cast("bigint")


def record_prefixes(ordered: DataFrame, t: float) -> DataFrame:
    """``record_id, size, prefix_length, prefix``: the rarest-first prefix that any
    record pair reaching Jaccard ``t`` must share a token of."""
    frac = threshold_fraction(t)
    plen = prefix_length(F.col("size"), frac)
    return ordered.select("record_id", "size", plen.alias("prefix_length"),
                          F.slice("tokens", 1, plen.cast("int")).alias("prefix"))


def prefix_index(prefixes: DataFrame) -> DataFrame:
    """``token, record_id, pos, size``: one row per prefix posting, ``pos`` 0-based."""
    return prefixes.select("record_id", "size", F.posexplode("prefix").alias("pos", "token")) \
        .select("token", "record_id", F.col("pos").cast("bigint").alias("pos"), "size")


def candidate_pairs(index: DataFrame) -> DataFrame:
    """``token, id_a, pos_a, size_a, id_b, pos_b, size_b``: every pair of records that
    share a prefix token, smaller id first, one row per shared prefix token.

    The pairs of one token grow with the square of its postings, so a frequent token's
    pair grid is split into salted cells (see :func:`_salted_sides`)."""
    index = RoundTables(index.sparkSession, label="prefixes").write(index, 0)
    counted = look_up_counts(index, count_keys(index, "token"), "token", "record_id", "_postings")
    a, b = _salted_sides(
        counted.select(F.col("token").alias("_tok_a"), F.col("record_id").alias("id_a"),
                       F.col("pos").alias("pos_a"), F.col("size").alias("size_a"), "_postings"),
        counted.select(F.col("token").alias("_tok_b"), F.col("record_id").alias("id_b"),
                       F.col("pos").alias("pos_b"), F.col("size").alias("size_b"), "_postings"),
        F.col("_postings"))
    cond = (F.col("_tok_a") == F.col("_tok_b")) & (F.col("_sa_a") == F.col("_sa_b")) \
        & (F.col("_sb_a") == F.col("_sb_b")) & (F.col("id_a") < F.col("id_b"))
    return a.join(b, cond).select(F.col("_tok_a").alias("token"), "id_a", "pos_a", "size_a",
                                  "id_b", "pos_b", "size_b")


#: A frequent token's pair grid is cut into cells of about this many postings per side.
SALT_CELL = 2048


def _salted_sides(a: DataFrame, b: DataFrame, postings_a: Column,
                  postings_b: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Two-dimensional salting of a self-join on a token.

    A token with n postings gets k = ceil(n / SALT_CELL) slices; a
    posting of the probe side sits in slice ``hash(id) mod k`` of the first dimension
    and is copied to all k slices of the second, and the build side the other way
    round.  A pair of postings then meets in exactly one of the k*k cells, each cell
    holds about SALT_CELL postings per side, and tokens with at most SALT_CELL postings
    are not copied at all.  ``a`` and ``b`` carry ``id_a`` / ``id_b``.
    """
    postings_b = postings_a if postings_b is None else postings_b

    def slices(n: Column) -> Column:
        return F.greatest(F.lit(1), F.ceil(n / F.lit(SALT_CELL))).cast("int")

    ka, kb = slices(postings_a), slices(postings_b)
    a = a.withColumn("_k", ka) \
        .withColumn("_sa_a", F.pmod(F.xxhash64("id_a"), F.col("_k")).cast("int")) \
        .withColumn("_sb_a", F.explode(F.sequence(F.lit(0), F.col("_k") - 1))).drop("_k")
    b = b.withColumn("_k", kb) \
        .withColumn("_sb_b", F.pmod(F.xxhash64("id_b"), F.col("_k")).cast("int")) \
        .withColumn("_sa_b", F.explode(F.sequence(F.lit(0), F.col("_k") - 1))).drop("_k")
    return a, b


def required_overlap(size_a: Column, size_b: Column, frac: Fraction) -> Column:
    """``ceil(t / (1 + t) * (size_a + size_b))``, exactly."""
    p, q = frac.numerator, frac.denominator
    return ceil_times(size_a + size_b, Fraction(p, p + q))


def positional_ok(pos_a: Column, size_a: Column, pos_b: Column, size_b: Column,
                  frac: Fraction) -> Column:
    """Enough tokens remain after the shared one in both records to reach the overlap."""
    return F.least(size_a - pos_a, size_b - pos_b) >= required_overlap(size_a, size_b, frac)


def prune_candidates(candidates: DataFrame, t: float) -> DataFrame:
    """``id_a, id_b``: candidate pairs that can still reach the required overlap at
    some shared prefix token, each pair once."""
    frac = threshold_fraction(t)
    ok = positional_ok(F.col("pos_a"), F.col("size_a"), F.col("pos_b"), F.col("size_b"), frac)
    return candidates.where(ok).select("id_a", "id_b").distinct()


def jaccard_scores(pairs: DataFrame, records: DataFrame, a: str = "id_a",
                   b: str = "id_b") -> DataFrame:
    """``pairs`` plus ``overlap`` and ``similarity`` (|A∩B| / |A∪B|, unrounded).

    Ids without a record give NULLs; two empty sets give overlap 0 and a NULL
    similarity.  Every pair row is kept, in any id order.
    """
    sets = records.select("record_id", F.array_distinct(
        F.filter("tokens", lambda x: x.isNotNull())).alias("_s"))
    sa = sets.select(F.col("record_id").alias("_ka"), F.col("_s").alias("_sa"))
    sb = sets.select(F.col("record_id").alias("_kb"), F.col("_s").alias("_sb"))
    joined = pairs.join(sa, pairs[a] == sa["_ka"], "left").join(sb, F.col(b) == sb["_kb"], "left")
    both = F.col("_ka").isNotNull() & F.col("_kb").isNotNull()
    overlap = F.when(both, F.size(F.array_intersect("_sa", "_sb")).cast("bigint"))
    union = F.size("_sa") + F.size("_sb") - overlap
    return joined.withColumn("overlap", overlap) \
        .withColumn("similarity", F.try_divide(F.col("overlap").cast("double"), union.cast("double"))) \
        .drop("_ka", "_kb", "_sa", "_sb")


def _size_bucket(size: Column, base: float) -> Column:
    return F.floor(F.log(float(base), size.cast("double"))).cast("int")


def _bucket_base(frac: Fraction) -> float:
    # Buckets grow by 1/t, so [t*s, s/t] spans at most three of them; never finer
    # than 10 % steps, so a threshold near 1 does not fan out.
    return max(float(1 / frac), 1.1)


def _indexed(records: DataFrame, frac: Fraction) -> tuple[DataFrame, DataFrame]:
    """``(ordered, index)`` for the non-empty records, both written; index rows carry ``postings``,
    the number of prefixes with the token, which is small for the frequent ones."""
    store = RoundTables(records.sparkSession, label="similarity")
    ordered = store.write(order_tokens_by_rarity(records).where(F.col("size") > 0), 0, "ordered")
    plen = prefix_length(F.col("size"), frac).cast("int")
    index = store.write(ordered.select("record_id", "size", F.posexplode(F.slice("tokens", 1, plen)).alias("pos", "token"))
                        .select("token", "record_id", F.col("pos").cast("bigint").alias("pos"), "size"), 0, "index")
    return ordered, look_up_counts(index, count_keys(index, "token"), "token", "record_id", "postings")


def _filtered_candidates(probe: DataFrame, build: DataFrame, frac: Fraction,
                         ordered_pairs: bool = True) -> DataFrame:
    """Distinct ``(id_a, id_b)`` pairs passing the length and positional filters.

    ``probe`` postings are replicated to every size bucket their record can match;
    ``build`` postings sit in their own bucket.  With ``ordered_pairs`` the probe id is
    the smaller one (a self-join); otherwise any distinct ids pair and the output is
    put in (smaller, larger) order.
    """
    base = _bucket_base(frac)
    p, q = frac.numerator, frac.denominator
    lo = ceil_times(F.col("size"), frac)
    hi = F.floor(F.col("size") * F.lit(q) / F.lit(p)).cast("bigint")
    a = probe.select(
        F.col("token").alias("_tok_a"), F.col("record_id").alias("id_a"),
        F.col("pos").alias("pos_a"), F.col("size").alias("size_a"), "postings",
        F.explode(F.sequence(_size_bucket(lo, base), _size_bucket(hi, base))).alias("_bkt_a"))
    b = build.select(
        F.col("token").alias("_tok_b"), F.col("record_id").alias("id_b"),
        F.col("pos").alias("pos_b"), F.col("size").alias("size_b"), "postings",
        _size_bucket(F.col("size"), base).alias("_bkt_b"))
    a, b = _salted_sides(a, b, F.col("postings"))
    ids_ok = (F.col("id_a") < F.col("id_b")) if ordered_pairs else (F.col("id_a") != F.col("id_b"))
    cond = (F.col("_tok_a") == F.col("_tok_b")) & (F.col("_bkt_a") == F.col("_bkt_b")) \
        & (F.col("_sa_a") == F.col("_sa_b")) & (F.col("_sb_a") == F.col("_sb_b")) & ids_ok \
        & positional_ok(F.col("pos_a"), F.col("size_a"), F.col("pos_b"), F.col("size_b"), frac)
    pairs = a.drop("postings").join(b.drop("postings"), cond).select("id_a", "id_b")
    if not ordered_pairs:
        pairs = pairs.select(F.least("id_a", "id_b").alias("id_a"),
                             F.greatest("id_a", "id_b").alias("id_b"))
    return pairs.distinct()


def _verify(pairs: DataFrame, ordered: DataFrame, frac: Fraction) -> DataFrame:
    """``id_a, id_b, overlap, union_size, similarity`` for pairs reaching t exactly."""
    sa = ordered.select(F.col("record_id").alias("id_a"), F.col("tokens").alias("_ta"))
    sb = ordered.select(F.col("record_id").alias("id_b"), F.col("tokens").alias("_tb"))
    scored = pairs.join(sa, "id_a").join(sb, "id_b") \
        .select("id_a", "id_b",
                F.size(F.array_intersect("_ta", "_tb")).cast("bigint").alias("overlap"),
                (F.size("_ta") + F.size("_tb")).cast("bigint").alias("_total"))
    scored = scored.withColumn("union_size", F.col("_total") - F.col("overlap")).drop("_total")
    return scored.where(ratio_at_least(F.col("overlap"), F.col("union_size"), frac)) \
        .withColumn("similarity", F.col("overlap") / F.col("union_size"))


def similar_pairs_scored(records: DataFrame, t: float) -> DataFrame:
    """``id_a, id_b, overlap, union_size, similarity`` for every pair with Jaccard >= t."""
    frac = threshold_fraction(t)
    ordered, index = _indexed(records, frac)
    return _verify(_filtered_candidates(index, index, frac), ordered, frac)


def set_similarity_join(records: DataFrame, t: float) -> DataFrame:
    """``id_a, id_b, similarity``: every pair of records, ``id_a < id_b``, both sets
    non-empty, with Jaccard similarity >= t (inclusive, exact)."""
    return similar_pairs_scored(records, t).select("id_a", "id_b", "similarity")


def similarity_join_two(records: DataFrame, others: DataFrame, t: float) -> DataFrame:
    """``id_a, id_b, similarity``: every pair of a record of ``records`` and one of
    ``others`` with Jaccard similarity >= t.  Ids of the two tables are unrelated: equal
    ids are a pair like any other, and records of one table are never paired."""
    frac = threshold_fraction(t)
    of = lambda df, side: df.select(F.struct(F.lit(side).alias("side"), F.col("record_id").alias("id")).alias("record_id"), "tokens")
    ordered, index = _indexed(of(records, 0).unionByName(of(others, 1)), frac)
    pairs = _filtered_candidates(index.where("record_id.side = 0"), index.where("record_id.side = 1"), frac)
    return _verify(pairs, ordered, frac).select(F.col("id_a.id").alias("id_a"), F.col("id_b.id").alias("id_b"), "similarity")


def similarity_join_new(records: DataFrame, new_ids: DataFrame, t: float) -> DataFrame:
    """``id_a, id_b, similarity``: the pairs of :func:`set_similarity_join` that involve
    at least one record of ``new_ids`` (a one-column ``record_id`` table).  Only the new
    records' prefixes probe the index of the whole collection."""
    frac = threshold_fraction(t)
    ordered, index = _indexed(records, frac)
    probe = index.join(new_ids.select("record_id").distinct(), "record_id", "left_semi")
    pairs = _filtered_candidates(probe, index, frac, ordered_pairs=False)
    return _verify(pairs, ordered, frac).select("id_a", "id_b", "similarity")


def pair_counts_by_threshold(records: DataFrame, thresholds: list[float]) -> DataFrame:
    """``threshold, pair_count``: how many pairs reach each threshold, from one join at
    the smallest threshold and exact per-threshold tests on its overlaps."""
    fracs = [threshold_fraction(t) for t in thresholds]
    scored = similar_pairs_scored(records, float(min(fracs)))
    counts = scored.agg(*[
        F.count(F.when(ratio_at_least(F.col("overlap"), F.col("union_size"), f), 1)).alias(f"c{i}")
        for i, f in enumerate(fracs)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(float(t)).alias("threshold"), F.col(f"c{i}").cast("bigint").alias("pair_count"))
        for i, t in enumerate(thresholds)]))
    return counts.select(stacked.alias("r")).select("r.threshold", "r.pair_count")


def top_k_partners(pairs: DataFrame, k: int) -> DataFrame:
    """``record_id, rank, partner_id, similarity``: each record's ``k`` most similar
    partners (similarity descending, then partner id ascending), both directions.

    The rank filter lets Spark cut every partition to its own top ``k`` per record
    before the shuffle, so a record with very many partners ships at most ``k`` rows
    per map task.
    """
    both = pairs.select(F.col("id_a").alias("record_id"), F.col("id_b").alias("partner_id"), "similarity") \
        .unionByName(pairs.select(F.col("id_b").alias("record_id"),
                                  F.col("id_a").alias("partner_id"), "similarity"))
    w = Window.partitionBy("record_id").orderBy(F.col("similarity").desc(), F.col("partner_id").asc())
    return both.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k) \
        .select("record_id", F.col("rank").cast("bigint").alias("rank"), "partner_id", "similarity")


def frequent_tokens(records: DataFrame, min_share: float) -> DataFrame:
    """``token, approx_freq``: tokens contained in at least ``min_share`` of the
    records, with their record counts (exact counts, so any error bound holds)."""
    frac = Fraction(repr(float(min_share)))
    n_records = records.select("record_id").distinct().count()
    return token_frequencies(records) \
        .where(ratio_at_least(F.col("freq"), F.lit(n_records), frac)) \
        .select("token", F.col("freq").cast("bigint").alias("approx_freq"))
