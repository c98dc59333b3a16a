"""Distances out of the hub and weight quantiles against plain Python over the same table."""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict

import pytest

from graphsets.plans import graph_queries
from graphsets.sources.tables import road_edges


@pytest.fixture(scope="module")
def edges(spark, small):
    return road_edges(spark, small).select("src", "dst", "weight").collect()


def test_distances_from_hub(spark, small, edges):
    counts = Counter(e.dst for e in edges if e.dst is not None)
    hub = min(counts, key=lambda node: (-counts[node], node))
    out = defaultdict(list)
    for e in edges:
        if None not in (e.src, e.dst, e.weight):
            out[e.src].append((e.dst, e.weight))
    expected, heap = {}, [(0.0, hub)]
    while heap:
        distance, node = heapq.heappop(heap)
        if node not in expected:
            expected[node] = distance
            for to, weight in out[node]:
                heapq.heappush(heap, (distance + weight, to))
    got = {r.node: r.distance for r in graph_queries.shortest_distances_from(spark, small).collect()}
    assert got.keys() == expected.keys()
    assert all(math.isclose(got[node], expected[node], abs_tol=1e-9) for node in got)


def test_quantiles_keep_their_rank_error(spark, small, edges):
    weights = defaultdict(list)
    for e in edges:
        if e.weight is not None:
            weights[e.dst].append(e.weight)
    got = graph_queries.node_weight_quantiles(spark, small).collect()
    assert {r.node: r.edge_count for r in got} == {node: len(w) for node, w in weights.items()}
    for r in got:
        w = weights[r.node]
        for q, v in ((0.5, r.median_weight), (0.95, r.p95_weight)):
            assert v in w
            assert sum(x <= v for x in w) >= (q - 0.01) * len(w) and sum(x < v for x in w) <= (q + 0.01) * len(w)
