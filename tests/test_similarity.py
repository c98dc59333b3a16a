"""Set-similarity operators on hand-made sets, decision cases, and brute force."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from graphsets.operators import records, similarity

SETS = {1: [1, 2, 3, 4], 2: [1, 2, 3, 5], 3: [4, 3, 2, 1], 4: [1, 2], 5: [7, 8, 9], 6: [],
        10: [1, 2, 3, 4, 5]}
PAIRS = {(1, 3): 1.0, (1, 10): 0.8, (2, 10): 0.8, (3, 10): 0.8, (1, 2): 0.6, (2, 3): 0.6,
         (1, 4): 0.5, (2, 4): 0.5, (3, 4): 0.5, (4, 10): 0.4}


def frame(spark, sets, token_type="bigint"):
    return spark.createDataFrame(list(sets.items()), f"record_id bigint, tokens array<{token_type}>")


def join(df, t):
    return {(r.id_a, r.id_b): r.similarity for r in similarity.set_similarity_join(df, t).collect()}


@pytest.mark.parametrize("t,count", [(1.0, 1), (0.8, 4), (0.5, 9), (0.4, 10)])
def test_threshold_is_inclusive(spark, t, count):
    got = join(frame(spark, SETS), t)
    assert got == {k: v for k, v in PAIRS.items() if v >= t}
    assert len(got) == count


def test_rarity_order(spark):
    ranks = similarity.token_ranks(frame(spark, SETS)).orderBy("token_rank").collect()
    assert [r.token for r in ranks] == [7, 8, 9, 5, 4, 3, 1, 2]
    ordered = {r.record_id: r.tokens for r in similarity.order_tokens_by_rarity(frame(spark, SETS)).collect()}
    assert ordered[10] == [5, 4, 3, 1, 2] and ordered[6] == []


def test_repeated_tokens_do_not_pair_a_record_with_itself(spark):
    got = join(frame(spark, {1: [7, 7, 8], 2: [7, 8]}), 1.0)
    assert got == {(1, 2): 1.0}


def test_prefix_bound_at_exact_product(spark):
    # 25 * 0.28 is 7.000000000000001 in doubles; the prefix must not lose a token.
    got = join(frame(spark, {1: list(range(1, 26)), 2: list(range(19, 26))}), 0.28)
    assert got == {(1, 2): 0.28}


def test_overlap_bound_at_exact_product(spark):
    got = join(frame(spark, {1: list(range(1, 16)), 2: list(range(10, 16))}), 0.4)
    assert got == {(1, 2): 0.4}


def test_input_order_does_not_matter(spark):
    reversed_sets = {k: list(reversed(v)) for k, v in reversed(list(SETS.items()))}
    assert join(frame(spark, reversed_sets).repartition(3), 0.5) == join(frame(spark, SETS), 0.5)


@pytest.mark.parametrize("bad", [0, 1.5, -0.1])
def test_threshold_outside_unit_interval_is_rejected(spark, bad):
    with pytest.raises(ValueError):
        similarity.set_similarity_join(frame(spark, SETS), bad)


def test_empty_records_never_pair(spark):
    assert join(frame(spark, {1: [], 2: []}), 0.5) == {}


def test_jaccard_scores_edge_cases(spark):
    sets = frame(spark, {1: [1, 2], 2: [2, 3], 3: [], 4: []})
    pairs = spark.createDataFrame([(1, 2), (2, 1), (1, 1), (3, 4), (1, 99)], "id_a bigint, id_b bigint")
    got = {(r.id_a, r.id_b): (r.overlap, r.similarity)
           for r in similarity.jaccard_scores(pairs, sets).collect()}
    assert got == {(1, 2): (1, 1 / 3), (2, 1): (1, 1 / 3), (1, 1): (2, 1.0), (3, 4): (0, None),
                   (1, 99): (None, None)}


def test_latest_rows_win_and_ties_pool(spark):
    import datetime as dt
    t1, t2 = dt.datetime(2026, 9, 1), dt.datetime(2026, 9, 2)
    feed = spark.createDataFrame(
        [(1, [1, 2], t1), (1, [3, None, 3], t2), (1, [4], t2), (2, None, t1), (3, [], t1)],
        "record_id bigint, tokens array<bigint>, loaded_at timestamp")
    got = {r.record_id: (r.tokens, r.size, r.n_rows) for r in records.clean_sets(feed).collect()}
    assert got == {1: ([3, 4], 2, 2), 2: ([], 0, 1), 3: ([], 0, 1)}


def brute(sets, t):
    frac = Fraction(repr(t))
    out = {}
    for (a, x), (b, y) in combinations(sorted(sets.items()), 2):
        x, y = set(x), set(y)
        if not x or not y:
            continue
        o, u = len(x & y), len(x | y)
        if Fraction(o, u) >= frac:
            out[(a, b)] = o / u
    return out


record_sets = st.dictionaries(st.integers(0, 40), st.lists(st.integers(0, 12), max_size=9),
                              min_size=2, max_size=16)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(sets=record_sets, t=st.sampled_from([0.3, 0.5, 0.6, 2 / 3, 0.75, 0.8, 1.0]))
def test_join_equals_all_pairs(spark, sets, t):
    assert join(frame(spark, sets), t) == brute(sets, t)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(sets=record_sets, new=st.sets(st.integers(0, 40), max_size=4))
def test_new_batch_join_equals_filtered_self_join(spark, sets, new):
    df = frame(spark, sets)
    ids = spark.createDataFrame([(i,) for i in new], "record_id bigint")
    got = {(r.id_a, r.id_b): r.similarity for r in similarity.similarity_join_new(df, ids, 0.5).collect()}
    assert got == {k: v for k, v in brute(sets, 0.5).items() if k[0] in new or k[1] in new}


def test_string_tokens(spark):
    sets = {1: ["a", "b", "c"], 2: ["a", "b", "c", "d"], 3: ["x"]}
    assert join(frame(spark, sets, "string"), 0.75) == {(1, 2): 0.75}


def test_counts_by_threshold_never_grow(spark):
    rows = similarity.pair_counts_by_threshold(frame(spark, SETS), [0.5, 0.6, 0.8, 1.0]).collect()
    assert [(r.threshold, r.pair_count) for r in rows] == [(0.5, 9), (0.6, 6), (0.8, 4), (1.0, 1)]


def test_top_k_partners(spark):
    pairs = similarity.set_similarity_join(frame(spark, SETS), 0.5)
    top = similarity.top_k_partners(pairs, 2).where("record_id = 1").orderBy("rank").collect()
    assert [(r.partner_id, r.similarity) for r in top] == [(3, 1.0), (10, 0.8)]


def test_salted_cells_find_the_same_pairs(spark, monkeypatch):
    # Tiny cells force every token of this collection to be split into salted slices.
    monkeypatch.setattr(similarity, "SALT_CELL", 1)
    sets = {i: [0, 1, i % 5 + 2, i % 7 + 10] for i in range(40)}
    sets.update({100: [0], 101: [0], 102: [0, 1]})
    assert join(frame(spark, sets), 0.5) == brute(sets, 0.5)
    index = similarity.prefix_index(similarity.record_prefixes(
        similarity.order_tokens_by_rarity(frame(spark, sets)), 0.5))
    rows = index.collect()
    expected = sorted((a.token, a.record_id, b.record_id) for a in rows for b in rows
                      if a.token == b.token and a.record_id < b.record_id)
    got = sorted((r.token, r.id_a, r.id_b) for r in similarity.candidate_pairs(index).collect())
    assert got == expected


def test_two_collections_equal_brute_force(spark):
    others = {1: [1, 2, 3], 3: [1, 2, 3, 4], 4: [9, 8], 7: [], 8: [7, 8, 9, 10]}
    got = similarity.similarity_join_two(frame(spark, SETS), frame(spark, others), 0.5).collect()
    expected = {(a, b): len(set(x) & set(y)) / len(set(x) | set(y))
                for a, x in SETS.items() for b, y in others.items() if x and y}
    assert len(got) == len({(r.id_a, r.id_b) for r in got})
    assert {(r.id_a, r.id_b): r.similarity for r in got} == {k: v for k, v in expected.items() if v >= 0.5}
