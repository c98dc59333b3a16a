"""Graph operators on a small hand-made graph, decision cases, and brute-force
comparisons on random graphs."""

from __future__ import annotations

import heapq
import itertools

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from graphsets.operators import components, edge_stats, partitioning, traversal
from graphsets.sources import edge_lines

# A graph with a cycle, a self-loop, parallel edges, a node without out-edges, nodes
# without in-edges, a separate component, tied routes and a two-digit id.
GRAPH = """\
0 1 0 4.0
1 2 0 1.0
2 1 2 2.0
3 3 1 1.0
4 3 2 3.0
5 0 3 7.0
6 10 3 2.5
7 10 3 5.5
8 2 2 3.0
9 0 4 1.0
10 5 6 2.0
11 7 1 1.0
12 7 2 3.0
13 8 7 1.0
14 8 3 1.0"""

INCOMING = {0: 2.5, 1: 1.0, 2: 2.75, 3: 4.0, 4: 1.0, 6: 2.0, 7: 1.0}
OUTGOING = {0: 4.0, 1: 3.0, 2: 2.0, 3: 2.0, 5: 2.0, 7: 2.0, 8: 1.0, 10: 4.0}
ROUTES_TO_0 = {0: (0.0, "0"), 1: (3.0, "1->2->0"), 2: (1.0, "2->0"), 3: (4.0, "3->2->0"),
               7: (4.0, "7->2->0"), 8: (5.0, "8->3->2->0"), 10: (6.5, "10->3->2->0")}
REACHABLE = {0: 4, 1: 4, 2: 4, 3: 4, 4: 0, 5: 1, 6: 0, 7: 5, 8: 6, 10: 5}


def lines_frame(spark, text, file="f.txt"):
    rows = [(file, i + 1, line) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "file string, line_no bigint, line string")


@pytest.fixture(scope="module")
def graph(spark):
    return edge_lines.parse_edge_lines(lines_frame(spark, GRAPH)).cache()


def edges_frame(spark, triples):
    return spark.createDataFrame(triples, "src bigint, dst bigint, weight double")


def test_incoming_and_outgoing_averages(graph):
    assert {r.node: r.avg_weight for r in edge_stats.avg_incoming_weight(graph).collect()} == INCOMING
    assert {r.node: r.avg_weight for r in edge_stats.avg_outgoing_weight(graph).collect()} == OUTGOING


def test_sort_by_average_orders_ties_by_node(graph):
    rows = edge_stats.sort_by_avg_weight(edge_stats.avg_outgoing_weight(graph)).collect()
    assert [r.node for r in rows] == [0, 10, 1, 2, 3, 5, 7, 8]
    assert [r["rank"] for r in rows] == list(range(1, 9))


def test_merged_partials_equal_direct_average(spark, graph):
    batched = graph.withColumn("batch_id", (F.col("line_no") % 3).cast("bigint"))
    partials = edge_stats.weight_partials(batched).where("direction = 'in'")
    split = [partials.where(F.col("batch_id") == b) for b in range(3)]
    merged = edge_stats.merge_weight_partials(*split)
    assert {r.node: r.avg_weight for r in merged.collect()} == INCOMING


def test_last_batch_does_not_win_the_average(spark):
    batch1 = edges_frame(spark, [(1, 0, 1.0), (2, 0, 2.0)]).withColumn("batch_id", F.lit(1))
    batch2 = edges_frame(spark, [(3, 0, 9.0)]).withColumn("batch_id", F.lit(2))
    p = edge_stats.weight_partials(batch1.unionByName(batch2)).where("direction = 'in'")
    merged = edge_stats.merge_weight_partials(p.where("batch_id = 1"), p.where("batch_id = 2"))
    assert merged.collect()[0].avg_weight == 4.0


def test_shortest_paths_with_ties(graph):
    paths = traversal.shortest_paths(graph, traversal.targets_frame(graph, 0))
    got = {r.node: (r.distance, r.path) for r in paths.collect()}
    assert got == ROUTES_TO_0
    hops = {r.node: r.hops for r in paths.collect()}
    assert hops[8] == 3 and hops[0] == 0


def test_target_without_in_edges_and_unknown_target(graph):
    only = traversal.shortest_paths(graph, traversal.targets_frame(graph, 8)).collect()
    assert [(r.node, r.distance, r.path) for r in only] == [(8, 0.0, "8")]
    assert traversal.shortest_paths(graph, traversal.targets_frame(graph, 99)).count() == 0


def test_zero_weight_cycle_terminates(spark):
    edges = edges_frame(spark, [(1, 0, 0.0), (0, 1, 0.0)])
    got = {r.node: r.distance for r in traversal.shortest_distances(
        edges, traversal.targets_frame(edges, 0)).collect()}
    assert got == {0: 0.0, 1: 0.0}


def test_negative_weight_without_cycle(spark):
    edges = edges_frame(spark, [(1, 0, 2.0), (2, 1, -1.0)])
    got = {r.node: r.distance for r in traversal.shortest_distances(
        edges, traversal.targets_frame(edges, 0)).collect()}
    assert got == {0: 0.0, 1: 2.0, 2: 1.0}


def test_negative_cycle_raises_and_is_reported(spark):
    edges = edges_frame(spark, [(1, 0, 1.0), (0, 1, -2.0), (5, 6, 1.0)])
    with pytest.raises(traversal.NegativeCycleError):
        traversal.shortest_distances(edges, traversal.targets_frame(edges, 0))
    targets = spark.createDataFrame([(0,), (6,), (42,)], "target bigint")
    got = {r.target: (r.has_negative_cycle, r.in_graph)
           for r in traversal.negative_cycle_check(edges, targets).collect()}
    assert got == {0: (True, True), 6: (False, True), 42: (False, False)}


def test_reachable_counts(spark, graph):
    sources = spark.createDataFrame([(n,) for n in list(REACHABLE) + [99]], "source bigint")
    got = {r.source: r.reachable_count for r in traversal.reachable_counts(graph, sources).collect()}
    assert got == {**REACHABLE, 99: 0}
    assert traversal.reachable_count(graph, 99).collect()[0].reachable_count == 0


def test_null_weight_edge_still_connects(spark):
    edges = edges_frame(spark, [(1, 0, None)])
    assert edge_stats.avg_incoming_weight(edges).count() == 0
    assert sorted(r.node for r in traversal.reachable_from(edges, 1).collect()) == [0, 1]


def test_components_of_fixture(graph):
    got = {r.node: r.component_id for r in components.connected_components(graph).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 0, 4: 0, 7: 0, 8: 0, 10: 0, 5: 5, 6: 5}


def test_giant_component_among_small_ones(spark):
    # A hub with a long tail, and many pairs.
    hub = [(0, i) for i in range(1, 400)] + [(i, i + 1) for i in range(400, 460)] + [(399, 400)]
    pairs = [(i, i + 1) for i in range(1000, 1400, 2)]
    edges = spark.createDataFrame(hub + pairs, "src long, dst long")
    got = {r.node: (r.component_id, r.component_size) for r in components.connected_components(edges).collect()}
    assert got == {**{n: (0, 461) for n in range(461)}, **{n: (n - n % 2, 2) for n in range(1000, 1400)}}


# ---------------------------------------------------------------- brute force

def brute_routes(triples, target):
    """Least weight, then fewest edges, then smallest node sequence, by enumerating
    simple paths (weights are non-negative, so a best route is simple)."""
    nodes = {n for s, d, _ in triples for n in (s, d)}
    if target not in nodes:
        return {}
    best_w = {}
    for s, d, w in triples:
        best_w[(s, d)] = min(w, best_w.get((s, d), w))
    out = {}
    adj = {}
    for (s, d), w in best_w.items():
        adj.setdefault(s, []).append((d, w))
    for start in nodes:
        best = None
        stack = [(start, (start,), 0.0)]
        while stack:
            node, path, dist = stack.pop()
            if node == target:
                key = (dist, len(path) - 1, path)
                best = key if best is None or key < best else best
                continue
            for nxt, w in adj.get(node, []):
                if nxt not in path:
                    stack.append((nxt, path + (nxt,), dist + w))
        if best is not None:
            out[start] = (best[0], "->".join(map(str, best[2])), best[1])
    return out


def brute_levels(pairs, source):
    adj = {}
    for s, d in pairs:
        adj.setdefault(s, set()).add(d)
    nodes = {n for p in pairs for n in p}
    if source not in nodes:
        return {}
    levels = {source: 0}
    queue = [source]
    while queue:
        nxt = []
        for n in queue:
            for m in adj.get(n, ()):
                if m not in levels:
                    levels[m] = levels[n] + 1
                    nxt.append(m)
        queue = nxt
    return levels


small_graphs = st.lists(
    st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 4).map(float)),
    min_size=1, max_size=14)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(triples=small_graphs, target=st.integers(0, 6))
def test_routes_equal_brute_force(spark, triples, target):
    edges = edges_frame(spark, triples)
    got = {r.node: (r.distance, r.path, r.hops) for r in traversal.shortest_paths(
        edges, traversal.targets_frame(edges, target)).collect()}
    assert got == brute_routes(triples, target)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(triples=small_graphs, source=st.integers(0, 6))
def test_levels_equal_breadth_first_search(spark, triples, source):
    edges = edges_frame(spark, triples)
    seeds = spark.createDataFrame([(source,)], "source bigint")
    got = {r.node: r.level for r in traversal.bfs_levels(edges, seeds).collect()}
    assert got == brute_levels([(s, d) for s, d, _ in triples], source)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(triples=small_graphs)
def test_components_equal_union_find(spark, triples):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for s, d, _ in triples:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    expected = {n: min(m for m in parent if find(m) == find(n)) for n in parent}
    got = {r.node: r.component_id for r in components.connected_components(edges_frame(spark, triples)).collect()}
    assert got == expected


def test_dijkstra_agrees_on_fixture_distances(graph):
    # Plain Dijkstra on the reversed fixture graph as a second opinion.
    rows = [(r.src, r.dst, r.weight) for r in graph.collect()]
    rev = {}
    for s, d, w in rows:
        rev.setdefault(d, []).append((s, w))
    dist = {0: 0.0}
    heap = [(0.0, 0)]
    while heap:
        d, n = heapq.heappop(heap)
        if d > dist.get(n, float("inf")):
            continue
        for m, w in rev.get(n, []):
            if d + w < dist.get(m, float("inf")):
                dist[m] = d + w
                heapq.heappush(heap, (d + w, m))
    assert dist == {n: v[0] for n, v in ROUTES_TO_0.items()}
    assert list(itertools.islice(sorted(dist), 3)) == [0, 1, 2]


def test_hot_hub_is_split_and_answers_do_not_change(spark, monkeypatch):
    # With no minimum share, every key above its fair share of the edges is split.
    monkeypatch.setattr(partitioning, "MIN_SHARE", 1)
    # Node 0 has 29 in-edges and 30 out-edges out of 100, above the fair share of 25
    # for four partitions, in both directions.
    triples = [(i, 0, float(i % 3)) for i in range(1, 30)] + [(0, i, 1.0) for i in range(30, 60)] \
        + [(i, i + 1, 2.0) for i in range(30, 59)] + [(i, i - 1, 1.0) for i in range(2, 30, 3)] \
        + [(70, 71, 1.0), (71, 71, 0.0)]
    edges = edges_frame(spark, triples)
    for key, other in (("dst", "src"), ("src", "dst")):
        adj, hot = partitioning.partition_with_hot_keys(edges.select("src", "dst"), key, other)
        assert {r[key]: r["_k"] for r in hot.collect()}.get(0, 1) > 1
        assert sorted((r.src, r.dst) for r in adj.collect()) == sorted((s, d) for s, d, _ in triples)
        adj.unpersist()
    for target in (0, 35, 71):
        got = {r.node: (r.distance, r.path, r.hops) for r in traversal.shortest_paths(
            edges, traversal.targets_frame(edges, target)).collect()}
        assert got == brute_routes(triples, target)
    got = {r.node: r.level for r in traversal.bfs_levels(
        edges, spark.createDataFrame([(0,)], "source bigint")).collect()}
    assert got == brute_levels([(s, d) for s, d, _ in triples], 0)
    got = {r.node: r.component_id for r in components.connected_components(edges).collect()}
    assert got == {n: (70 if n >= 70 else 0) for s, d, _ in triples for n in (s, d)}
