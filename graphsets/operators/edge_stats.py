"""Per-node edge-weight statistics.

Every aggregation here is algebraic (sum, count, min, max), so Spark combines it on
the map side before the shuffle: a node that is the endpoint of a third of all edges
still reaches the reducer as one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphsets.operators.ranking import with_global_rank


def weighted(edges: DataFrame, weight: str = "weight") -> DataFrame:
    """Edges that carry a weight; NULL weights take part in no weight statistic."""
    return edges.where(F.col(weight).isNotNull())


def avg_incoming_weight(edges: DataFrame, src: str = "src", dst: str = "dst",
                        weight: str = "weight") -> DataFrame:
    """``node, avg_weight``: mean weight of each node's incoming edges.  Every row is an
    edge (repeats, parallel edges and self-loops count); nodes without a weighted
    incoming edge have no row."""
    return weighted(edges, weight).groupBy(F.col(dst).alias("node")) \
        .agg(F.avg(weight).alias("avg_weight"))


def weight_quantiles(edges: DataFrame, dst: str = "dst", weight: str = "weight") -> DataFrame:
    """``node, edge_count, median_weight, p95_weight`` over each node's incoming edges.

    Both quantiles are weights of the node, at most a thousandth of its edges off the exact
    rank; a node with very many edges is merged from small summaries, never gathered."""
    return weighted(edges, weight).groupBy(F.col(dst).alias("node")).agg(
        F.count(weight).alias("edge_count"), F.percentile_approx(weight, [0.5, 0.95], 1000).alias("q")) \
        .select("node", "edge_count", F.col("q")[0].alias("median_weight"), F.col("q")[1].alias("p95_weight"))


def avg_outgoing_weight(edges: DataFrame, src: str = "src", dst: str = "dst",
                        weight: str = "weight") -> DataFrame:
    """``node, avg_weight``: mean weight of each node's outgoing edges."""
    return weighted(edges, weight).groupBy(F.col(src).alias("node")) \
        .agg(F.avg(weight).alias("avg_weight"))


def weight_partials(edges: DataFrame, batch: str = "batch_id", src: str = "src",
                    dst: str = "dst", weight: str = "weight") -> DataFrame:
    """``batch_id, direction, node, weight_sum, edge_count``: a mergeable summary of
    each batch, per node and direction ('in' groups by destination, 'out' by source).
    Both directions come from one scan and one shuffle."""
    ends = F.explode(F.array(
        F.struct(F.lit("in").alias("direction"), F.col(dst).alias("node")),
        F.struct(F.lit("out").alias("direction"), F.col(src).alias("node")),
    ))
    return weighted(edges, weight) \
        .select(F.col(batch).alias("batch_id"), F.col(weight).alias("w"), ends.alias("e")) \
        .groupBy("batch_id", F.col("e.direction").alias("direction"), F.col("e.node").alias("node")) \
        .agg(F.sum("w").alias("weight_sum"), F.count("w").alias("edge_count"))


def merge_weight_partials(*partials: DataFrame) -> DataFrame:
    """``node, weight_sum, edge_count, avg_weight`` from any number of summaries of
    one direction, without rereading edges: sums of sums, then one division."""
    if not partials:
        raise ValueError("need at least one summary")
    merged = partials[0].select("node", "weight_sum", "edge_count")
    for p in partials[1:]:
        merged = merged.unionByName(p.select("node", "weight_sum", "edge_count"))
    return merged.groupBy("node").agg(
        F.sum("weight_sum").alias("weight_sum"),
        F.sum("edge_count").cast("bigint").alias("edge_count"),
    ).withColumn("avg_weight", F.col("weight_sum") / F.col("edge_count"))


def sort_by_avg_weight(averages: DataFrame) -> DataFrame:
    """``node, avg_weight, rank``: ranked by average descending, then node ascending,
    and returned in rank order.  The rank is computed with a range partition and
    per-partition offsets, never by pulling all rows into one partition."""
    ranked = with_global_rank(averages, [F.col("avg_weight").desc(), F.col("node").asc()], "rank")
    return ranked.select("node", "avg_weight", "rank")


def top_by_avg_weight(averages: DataFrame, k: int) -> DataFrame:
    """``rank, node, avg_weight`` for the first ``k`` nodes by average descending, then
    node ascending.  Each partition keeps only its own top ``k`` before the merge."""
    top = averages.orderBy(F.col("avg_weight").desc(), F.col("node").asc()).limit(k)
    # The window runs over at most k rows.
    w = F.row_number().over(Window.orderBy(F.col("avg_weight").desc(), F.col("node").asc()))
    return top.select(w.cast("bigint").alias("rank"), "node", "avg_weight")


def node_degree_summary(edges: DataFrame, src: str = "src", dst: str = "dst",
                        weight: str = "weight") -> DataFrame:
    """``node, in_degree, out_degree, in_weight, out_weight`` for every node named by an
    edge.  Degrees count every row (NULL weights included); weighted degrees sum the
    non-NULL weights and are NULL when a direction has none."""
    ends = F.explode(F.array(
        F.struct(F.lit(True).alias("is_in"), F.col(dst).alias("node")),
        F.struct(F.lit(False).alias("is_in"), F.col(src).alias("node")),
    ))
    e = edges.select(F.col(weight).alias("w"), ends.alias("e"))
    is_in = F.col("e.is_in")
    return e.groupBy(F.col("e.node").alias("node")).agg(
        F.count(F.when(is_in, 1)).alias("in_degree"),
        F.count(F.when(~is_in, 1)).alias("out_degree"),
        F.sum(F.when(is_in, F.col("w"))).alias("in_weight"),
        F.sum(F.when(~is_in, F.col("w"))).alias("out_weight"),
    )


def approx_distinct_nodes(edges: DataFrame, relative_error: float = 0.01,
                          src: str = "src", dst: str = "dst") -> DataFrame:
    """One row ``approx_vertices``: a HyperLogLog++ estimate of the number of distinct
    endpoints.  Each task builds a fixed-size sketch; only sketches are shuffled."""
    nodes = edges.select(F.explode(F.array(F.col(src), F.col(dst))).alias("node"))
    return nodes.agg(F.approx_count_distinct("node", relative_error).cast("bigint")
                     .alias("approx_vertices"))


def edge_feed_quality(edges: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per load batch: ``row_count, null_edge_id, null_weight, self_loops,
    repeated_rows, late_rows, zero_weight``.

    Rows are first grouped on all seven columns (NULLs compare equal), so repeats are
    counted by the shuffle that is needed anyway; every other count is weighted by the
    group size.  ``late_rows`` are rows ingested more than ``late_after_seconds``
    after their event time.
    """
    cols = ["edge_id", "src", "dst", "weight", "batch_id", "event_ts", "ingest_ts"]
    distinct_rows = edges.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    c = F.col("_c")
    late = (F.unix_micros("ingest_ts") - F.unix_micros("event_ts")) > late_after_seconds * 1_000_000
    return distinct_rows.groupBy("batch_id").agg(
        F.sum(c).alias("row_count"),
        F.sum(F.when(F.col("edge_id").isNull(), c).otherwise(0)).alias("null_edge_id"),
        F.sum(F.when(F.col("weight").isNull(), c).otherwise(0)).alias("null_weight"),
        F.sum(F.when(F.col("src") == F.col("dst"), c).otherwise(0)).alias("self_loops"),
        (F.sum(c) - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum(F.when(late, c).otherwise(0)).alias("late_rows"),
        F.sum(F.when(F.col("weight") == 0.0, c).otherwise(0)).alias("zero_weight"),
    ).select("batch_id", *[F.col(n).cast("bigint").alias(n) for n in
                           ["row_count", "null_edge_id", "null_weight", "self_loops",
                            "repeated_rows", "late_rows", "zero_weight"]])
