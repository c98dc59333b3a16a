"""Named queries over the landed edge feed (``road_edges``) in a folder of tables.

Each function takes ``(spark, folder)`` and returns a DataFrame.  Queries that write
(text folders, round tables, snapshots) put their output in a fresh folder under the
session's checkpoint folder.  "The main hub" is the destination named by the most
rows of the feed, ties by the smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphsets.config import join_path, new_run_folder
from graphsets.operators import components, edge_stats, importance, merges, route_load, strong_components, traversal
from graphsets.sources import sinks, tables


def _edges(spark: SparkSession, folder: str) -> DataFrame:
    return tables.road_edges(spark, folder)


def _hub(spark: SparkSession, folder: str):
    return traversal.main_hub(_edges(spark, folder).select("dst"))


def _probe_nodes(spark: SparkSession, folder: str, kind: str, name: str) -> DataFrame:
    return tables.probes(spark, folder).where(F.col("kind") == kind) \
        .select(F.col("node").alias(name)).distinct()


# ------------------------------------------------------------------- statistics

def avg_incoming_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Mean weight of each node's incoming edges in the feed."""
    return edge_stats.avg_incoming_weight(_edges(spark, folder))


def avg_outgoing_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Mean weight of each node's outgoing edges in the feed."""
    return edge_stats.avg_outgoing_weight(_edges(spark, folder))


def weight_partials(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch, direction and node: weighted degree and degree."""
    return edge_stats.weight_partials(_edges(spark, folder))


def merge_weight_partials(spark: SparkSession, folder: str) -> DataFrame:
    """Per-node incoming totals and means merged from per-batch summaries.  The
    summaries are written first; the merge reads only them."""
    out = join_path(new_run_folder(spark, "weight-partials"), "partials")
    edge_stats.weight_partials(_edges(spark, folder)).where(F.col("direction") == "in") \
        .write.parquet(out)
    return edge_stats.merge_weight_partials(spark.read.parquet(out))


def sort_by_avg_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Nodes ranked by outgoing average descending, ties by smaller id."""
    return edge_stats.sort_by_avg_weight(edge_stats.avg_outgoing_weight(_edges(spark, folder)))


def top_nodes_by_outgoing_average(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` nodes with the largest mean outgoing weight."""
    return edge_stats.top_by_avg_weight(edge_stats.avg_outgoing_weight(_edges(spark, folder)), k)


def node_degree_summary(spark: SparkSession, folder: str) -> DataFrame:
    """In/out degree and weighted degree of every node."""
    return edge_stats.node_degree_summary(_edges(spark, folder))


def edge_feed_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per load batch: rows, NULLs, self-loops, redeliveries, late and zero-weight rows."""
    return edge_stats.edge_feed_quality(_edges(spark, folder))


def approx_distinct_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct nodes (1 % relative standard deviation)."""
    return edge_stats.approx_distinct_nodes(_edges(spark, folder))


def upsert_node_weight_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming-weight summary per node, kept by merging load batches in order."""
    state = new_run_folder(spark, "node-summary")
    return merges.merge_summary_batches(_edges(spark, folder), state)


def latest_edge_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Latest measurement of every road segment, merged batch by batch."""
    state = new_run_folder(spark, "edge-snapshot")
    return merges.merge_edge_batches(_edges(spark, folder), state)


# ---------------------------------------------------------------------- graph

def graph_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Every node named by an edge."""
    return traversal.graph_vertices(_edges(spark, folder))


def reverse_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Each destination's weighted incoming (source, weight) pairs."""
    return traversal.reverse_adjacency(_edges(spark, folder))


def _routes_to_hub(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    edges = _edges(spark, folder)
    return traversal.shortest_routes(edges, traversal.targets_frame(edges, _hub(spark, folder)), state_dir=state_dir)


def _distances_to_hub(spark: SparkSession, folder: str, edges: DataFrame) -> DataFrame:
    return traversal.shortest_distances(edges, traversal.targets_frame(edges, _hub(spark, folder))).select("node", "distance")


def shortest_distances_to(spark: SparkSession, folder: str) -> DataFrame:
    """Least total weight from every node to the main hub."""
    return _distances_to_hub(spark, folder, _edges(spark, folder))


def shortest_distances_from(spark: SparkSession, folder: str) -> DataFrame:
    """Least total weight from the main hub, as a depot, to every node it reaches."""
    turned = _edges(spark, folder).select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    return _distances_to_hub(spark, folder, turned)


def node_weight_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 95th percentile of each node's incoming weights, to spot mis-measured segments."""
    return edge_stats.weight_quantiles(_edges(spark, folder))


def shortest_paths_to(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Least total weight and the chosen route from every node to the main hub.  A run that stopped
    resumes after its last complete round when it gets the same ``state_dir`` again."""
    routes = _routes_to_hub(spark, folder, state_dir=state_dir)
    return traversal.route_paths(routes).select("node", "distance", "path", "hops")


def next_hop_table(spark: SparkSession, folder: str) -> DataFrame:
    """Each node's next node on its chosen route to the main hub."""
    return _routes_to_hub(spark, folder).where(F.col("next_hop").isNotNull()) \
        .select("node", "next_hop", "distance", "hops")


def shortest_distances_from_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Least total weight to the main hub over each segment's latest measurement;
    rows without a segment id are used as they are."""
    edges = _edges(spark, folder)
    snapshot = merges.latest_per_edge(edges).select("src", "dst", "weight")
    anonymous = edges.where(F.col("edge_id").isNull()).select("src", "dst", "weight")
    current = snapshot.unionByName(anonymous)
    return _distances_to_hub(spark, folder, current)


def shortest_distances_multi_target(spark: SparkSession, folder: str) -> DataFrame:
    """Least total weight from every node to each requested target."""
    targets = _probe_nodes(spark, folder, "target", "target")
    return traversal.shortest_distances(_edges(spark, folder), targets)


def shortest_paths_multi_target(spark: SparkSession, folder: str) -> DataFrame:
    """Least total weight and the chosen route from every node to each target."""
    targets = _probe_nodes(spark, folder, "target", "target")
    return traversal.shortest_paths(_edges(spark, folder), targets)


def negative_cycle_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per requested target: is a negative cycle on some route to it?"""
    targets = _probe_nodes(spark, folder, "target", "target")
    return traversal.negative_cycle_check(_edges(spark, folder), targets)


def reachable_from(spark: SparkSession, folder: str) -> DataFrame:
    """Nodes reachable from the main hub, the hub included."""
    return traversal.reachable_from(_edges(spark, folder), _hub(spark, folder))


def reachable_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of other nodes the main hub reaches."""
    return traversal.reachable_count(_edges(spark, folder), _hub(spark, folder))


def reachable_counts_multi_source(spark: SparkSession, folder: str) -> DataFrame:
    """For each requested source, how many other nodes it reaches."""
    sources = _probe_nodes(spark, folder, "source", "source")
    return traversal.reachable_counts(_edges(spark, folder), sources)


def breadth_first_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Hop distance from the main hub to every node it reaches."""
    edges = _edges(spark, folder)
    hub = _hub(spark, folder)
    seeds = spark.createDataFrame([(hub,)], "source bigint")
    return traversal.bfs_levels(edges, seeds).select("node", "level")


def nodes_reaching_target(spark: SparkSession, folder: str) -> DataFrame:
    """Nodes with a directed route to the main hub."""
    return traversal.nodes_reaching(_edges(spark, folder), _hub(spark, folder))


def weakly_connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every node labelled with the smallest id of its undirected component."""
    return components.connected_components(_edges(spark, folder))


def strongly_connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Junctions grouped by whether they can all reach each other, which shows those with no
    way in or no way back."""
    return strong_components.strong_components(_edges(spark, folder))


def page_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Every junction's importance, by the links that lead to it and where they come from."""
    return importance.page_rank(_edges(spark, folder))


def route_load_by_node(spark: SparkSession, folder: str) -> DataFrame:
    """Bottlenecks: how many junctions' shortest routes to the main hub run through each."""
    return route_load.route_loads(_routes_to_hub(spark, folder)).select("node", "route_count")


# ---------------------------------------------------------------------- sinks

def write_node_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming averages written as ``node<TAB>average`` lines in node order, read back."""
    out = new_run_folder(spark, "node-averages")
    averages = edge_stats.avg_incoming_weight(_edges(spark, folder))
    written = sinks.write_node_averages(averages, out)
    return sinks.read_lines(spark, written)


def write_shortest_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Routes to the main hub written as ``node<TAB>distance<TAB>path`` lines, read back."""
    out = new_run_folder(spark, "shortest-paths")
    routes = traversal.route_paths(_routes_to_hub(spark, folder))
    written = sinks.write_shortest_paths(routes, out)
    return sinks.read_lines(spark, written)
