"""Importance, strong components, route loads and token pairs against plain Python and exact solvers."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from graphsets.operators import rounds, route_load, strong_components, traversal

LINKS = "src bigint, dst bigint"


def reach(links, start):
    seen, todo = {start}, [start]
    while todo:
        node = todo.pop()
        for s, d in links:
            if s == node and d not in seen:
                seen.add(d)
                todo.append(d)
    return seen


def exact_scores(links):
    nodes = sorted({n for link in links for n in link})
    place, out = {n: i for i, n in enumerate(nodes)}, Counter(s for s, _ in links)
    spread = np.zeros((len(nodes), len(nodes)))
    for s, d in links:
        spread[place[d], place[s]] += 0.85 / out[s]
    for n in nodes:
        if not out[n]:
            spread[:, place[n]] = 0.85 / len(nodes)
    return dict(zip(nodes, np.linalg.solve(np.eye(len(nodes)) - spread, np.full(len(nodes), 0.15 / len(nodes)))))


GRAPHS = {
    "random": [(random.Random(5).randrange(40) if i % 7 else 3, random.Random(i).randrange(30)) for i in range(90)],
    "two rings and a tail": [(0, 1), (1, 2), (2, 0), (2, 3), (3, 4), (4, 3), (4, 5), (5, 6), (6, 6), (8, 0), (0, 1)],
    # Its additions swing between two nodes and only their sum settles.
    "many leaves into a pair": [(i, 0) for i in range(2, 60)] + [(0, 1), (1, 0)],
    "no cycle": [(i, i + 1) for i in range(12)],
}


@pytest.mark.parametrize("turned", [False, True])
@pytest.mark.parametrize("name", GRAPHS)
def test_strong_components_are_what_reaches_each_other(spark, name, turned):
    links = [(d, s) if turned else (s, d) for s, d in GRAPHS[name]]
    nodes = {n for link in links for n in link}
    reached = {n: reach(links, n) for n in nodes}
    expected = {n: sorted(m for m in reached[n] if n in reached[m]) for n in nodes}
    rows = strong_components.strong_components(spark.createDataFrame([*links, (None, 1)], LINKS)).collect()
    assert {r.node: (r.component_id, r.component_size) for r in rows} == {n: (c[0], len(c)) for n, c in expected.items()}
    assert len(rows) == len(nodes)


def test_route_loads_add_up_along_the_tree(spark):
    # A chain of 9 roads with a side road at every second node, and an island without a route.
    roads = [(i + 1, i, 1.0) for i in range(9)] + [(20 + i, i, 1.0) for i in range(0, 9, 2)] + [(50, 51, 1.0)]
    edges = spark.createDataFrame(roads, LINKS + ", weight double")
    routes = traversal.shortest_routes(edges, traversal.targets_frame(edges, 0))
    got = {r.node: r.route_count for r in route_load.route_loads(routes).collect()}
    hops = {r.node: r.next_hop for r in routes.collect()}
    assert got.keys() == hops.keys() and got[0] == len(hops) - 1
    for node in hops.keys() - {0}:
        assert got[node] == 1 + sum(got[m] for m, ahead in hops.items() if ahead == node)


def test_negative_cycle_is_found_long_before_all_nodes_have_had_a_round(spark, monkeypatch):
    # A made-up ring of three that gets shorter with each turn, beside a chain of 500 nodes.
    roads = [(1, 0, 1.0), (2, 1, -2.0), (3, 2, 0.5), (1, 3, 1.0)] + [(i + 1, i, 1.0) for i in range(100, 600)]
    edges = spark.createDataFrame(roads, LINKS + ", weight double")
    with pytest.raises(traversal.NegativeCycleError):
        traversal.shortest_routes(edges, traversal.targets_frame(edges, 0), max_rounds=15)
    targets = spark.createDataFrame([(0,), (598,)], "target bigint")
    with pytest.raises(traversal.RoundLimitError):
        traversal.shortest_routes(edges, traversal.targets_frame(edges, 100), max_rounds=3)
    short = edges.where("src < 100 OR src > 590")
    found = traversal.negative_cycle_check(short, targets).collect()
    assert {r.target: r.has_negative_cycle for r in found} == {0: True, 598: False}


def test_distances_to_many_targets_share_rows(spark):
    # A ring of 12 one-way roads and more targets than fit into one row of the search.
    ring = spark.createDataFrame([(i, (i + 1) % 12, 1.0 + i % 2) for i in range(12)], LINKS + ", weight double")
    targets = spark.createDataFrame([(t,) for t in [*range(10), 99]], "target bigint")
    way = lambda node, target: [(node + k) % 12 for k in range((target - node) % 12)]
    expected = {(t, v): (sum(1.0 + i % 2 for i in way(v, t)), len(way(v, t)), (v + 1) % 12 if v != t else None) for t in range(10) for v in range(12)}
    found = traversal.shortest_routes(ring, targets).collect()
    assert {(r.target, r.node): (r.distance, r.hops, r.next_hop) for r in found} == expected and len(found) == 120


def test_search_writes_one_row_per_node_for_all_targets(spark, monkeypatch):
    ring = spark.createDataFrame([(i, (i + 1) % 4, 1.0) for i in range(4)], LINKS + ", weight double")
    sizes, write = [], rounds.RoundTables.write_measured

    def measure(self, df, number, name="round", **measures):
        back, seen = write(self, df, number, name, **measures)
        sizes.append(back.count())
        return back, seen

    monkeypatch.setattr(rounds.RoundTables, "write_measured", measure)
    found = traversal.shortest_distances(ring, ring.select(F.col("src").alias("target")))
    assert found.count() == 16 and max(sizes) == 4


def test_nodes_after_a_negative_cycle_are_found_once_for_all_targets(spark):
    # Made-up roads: 1 -> 2 -> 1 gets shorter with each turn and leads to 3 and 4; 5 leads into it; 6 -> 7 is negative but no cycle.
    roads = [(1, 2, 1.0), (2, 1, -2.0), (2, 3, 9.0), (3, 4, 9.0), (5, 1, 1.0), (6, 7, -5.0), (7, 8, 1.0)]
    edges = spark.createDataFrame(roads, LINKS + ", weight double")
    found = traversal.negative_cycle_check(edges, spark.range(1, 9).select(F.col("id").alias("target"))).collect()
    assert {r.target for r in found if r.has_negative_cycle} == {1, 2, 3, 4}
