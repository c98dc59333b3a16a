"""Every query with reference SQL returns the same rows as DuckDB running that SQL,
on the small tables and on the copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest
from conftest import duck
from frames import rows_differ

from graphsets.plans import graph_queries
from graphsets.plans.reference_sql import BY_QUERY


ODD_SUBSET = ["avg_incoming_weight", "weight_partials", "node_degree_summary",
              "edge_feed_quality_report", "latest_edge_snapshot", "reachable_count",
              "clean_basket_sets", "token_frequencies", "jaccard_scores", "set_similarity_join",
              "read_edge_list", "quarantine_bad_edge_lines", "read_set_records",
              "quarantine_bad_set_lines", "title_similarity_join_exact_words",
              "shortest_paths_to", "shortest_distances_from_snapshot",
              "weakly_connected_components", "near_duplicate_clusters"]


def test_negative_cycle_sql_and_spark_agree_on_a_graph_with_one(spark):
    import duckdb

    from graphsets.operators import traversal

    # A hand-made graph: 1 -> 0 -> 1 weighs -1 in total, 5 -> 6 stands apart, 9 -> 8 has
    # no weight and 42 is in no edge.
    edges = [(1, 0, 1.0), (0, 1, -2.0), (5, 6, 1.0), (9, 8, None)]
    targets = [0, 6, 8, 42]
    con = duckdb.connect()
    con.execute("CREATE TABLE road_edges (src BIGINT, dst BIGINT, weight DOUBLE)")
    con.executemany("INSERT INTO road_edges VALUES (?, ?, ?)", edges)
    con.execute("CREATE TABLE probes (node BIGINT, kind VARCHAR)")
    con.executemany("INSERT INTO probes VALUES (?, 'target')", [(t,) for t in targets])
    expected = con.execute(BY_QUERY["negative_cycle_check"]).fetchall()
    assert sorted(expected) == [(0, True, True), (6, False, True), (8, False, True), (42, False, False)]
    got = traversal.negative_cycle_check(
        spark.createDataFrame(edges, "src bigint, dst bigint, weight double"),
        spark.createDataFrame([(t,) for t in targets], "target bigint")).collect()
    assert rows_differ(got, expected) is None


@pytest.mark.parametrize("folder_name", ["sf0.001", "sf0.01", "odd"])
def test_distinct_vertex_estimate_is_within_five_percent(spark, data_root, folder_name):
    import os

    folder = os.path.join(data_root, folder_name)
    estimate = graph_queries.approx_distinct_vertices(spark, folder).collect()[0]["approx_vertices"]
    exact = duck(folder).execute(
        "SELECT count(DISTINCT v) FROM (SELECT src AS v FROM road_edges UNION ALL "
        "SELECT dst FROM road_edges)").fetchone()[0]
    assert abs(estimate - exact) <= 0.05 * exact
