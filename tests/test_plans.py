"""Physical-plan properties: pruned and filtered scans, map-side partial aggregation,
no Cartesian products and no Python in the similarity join, and traversal rounds that
do not reshuffle the persisted edges."""

from __future__ import annotations

import os

from graphsets.operators import edge_stats, records, similarity


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_average_scan_reads_two_columns_and_pushes_the_null_filter(spark, small):
    edges = spark.read.parquet(os.path.join(small, "road_edges.parquet"))
    plan = plan_text(edge_stats.avg_incoming_weight(edges))
    assert "ReadSchema: struct<dst:bigint,weight:double>" in plan
    assert "IsNotNull(weight)" in plan
    assert "partial_avg" in plan


def test_similarity_join_has_no_cartesian_product_or_python(spark, small):
    sets = records.resolve_sets(spark.read.parquet(os.path.join(small, "basket_sets.parquet")))
    plan = plan_text(similarity.set_similarity_join(sets, 0.5))
    for forbidden in ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]:
        assert forbidden not in plan


def test_degrees_aggregate_partially_before_the_shuffle(spark, small):
    edges = spark.read.parquet(os.path.join(small, "road_edges.parquet"))
    plan = plan_text(edge_stats.node_degree_summary(edges))
    assert plan.index("partial_count") > plan.index("Exchange")


def test_traversal_rounds_shuffle_only_the_probe_side(spark, monkeypatch):
    from graphsets.operators import partitioning

    # Every key above its fair share is split, so node 0 (a third of the edges) is hot.
    monkeypatch.setattr(partitioning, "MIN_SHARE", 1)
    edges = spark.createDataFrame([(i, i % 7 if i % 3 else 0) for i in range(200)], "src bigint, dst bigint")
    adj, hot = partitioning.partition_with_hot_keys(edges, "dst", "src")
    assert [r.dst for r in hot.collect()] == [0]
    frontier = spark.createDataFrame([(k, 0.0) for k in range(7)], "dst bigint, d0 double")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = partitioning.probe_salts(frontier, "dst", hot).join(adj, ["dst", "_salt"])
        plan = plan_text(joined)
        assert joined.count() == 200
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
        adj.unpersist()
    # The probe side is shuffled to the edges' partitioning; the persisted edges are not.
    assert plan.count("ENSURE_REQUIREMENTS") == 1
    assert "InMemoryTableScan" in plan
