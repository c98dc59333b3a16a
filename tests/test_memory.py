"""Loops over large edge tables join them without sorting them again in each round."""

from __future__ import annotations

import pytest

from graphsets.operators import components, traversal
from graphsets.operators.rounds import RoundTables

EDGES = [(1, 2, 1.0), (2, 3, 1.0), (3, 4, 2.0), (1, 4, 9.0), (7, 8, 1.0)]


@pytest.fixture()
def plans(spark, monkeypatch):
    """The plans of all tables that loops write, with joins as for tables too large to broadcast."""
    seen = []
    write = RoundTables.write

    def noted(self, df, number, name="round"):
        seen.append(df._jdf.queryExecution().executedPlan().toString())
        return write(self, df, number, name)

    monkeypatch.setattr(RoundTables, "write", noted)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield seen
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_distance_search_does_not_sort_edges(spark, plans):
    edges = spark.createDataFrame(EDGES, "src bigint, dst bigint, weight double")
    found = traversal.shortest_distances(edges, traversal.targets_frame(edges, 4))
    assert {r.node: r.distance for r in found.collect()} == {4: 0.0, 3: 2.0, 2: 3.0, 1: 4.0}
    rounds = [p for p in plans if "InMemoryTableScan" in p and "weight" in p and "round" in p]
    assert rounds and not any("SortMergeJoin" in p for p in rounds)


def test_components_do_not_sort_edges(spark, plans):
    edges = spark.createDataFrame(EDGES, "src bigint, dst bigint, weight double")
    found = components.connected_components(edges)
    assert {r.node: r.component_id for r in found.collect()} == {1: 1, 2: 1, 3: 1, 4: 1, 7: 7, 8: 7}
    contracting = [p for p in plans if "next" in p or "_u" in p or "_end" in p]
    assert contracting and not any("SortMergeJoin" in p or "SortAggregate" in p for p in contracting)
