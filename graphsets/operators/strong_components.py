"""Strongly connected components by forward and backward search.

A round gives every node the first node (in a fixed random order) from which it can be reached.
The nodes that can also reach that node back are its component.  All components
that are first in their surroundings are found in one round, each by its own search, and what
remains falls apart into independent pieces for the next.  Real graphs mostly have one giant
component, which the first round takes alone, searching from one well-linked node instead of
from all.  Nodes without links in or out of their piece cannot be in a cycle and are
trimmed before each search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphsets.operators.partitioning import partition_with_hot_keys, probe_salts
from graphsets.operators.rounds import RoundTables


def strong_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component_id, component_size`` for every node that an edge names: the smallest
    id and the number of nodes of the largest set in which all reach each other.

    Weights, repeated rows and self-loops play no part; rows with a null end are left out.
    """
    store = RoundTables(edges.sparkSession, label="strong-components")
    ends = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).dropna()
    nodes = store.write(ends.select(F.explode(F.array("src", "dst")).alias("node")).distinct(), 0, "nodes")
    left, n = store.write_counted(ends.where("src != dst").distinct(), 0, "left")
    found, turn = [], 0
    while n:
        left, n = _trim(store, left, n)
        if not n:
            break
        starts = _best_linked(left) if turn == 0 else left.select(F.col("src").alias("node")).distinct()
        first = _spread(left, starts.select("node", F.col("node").alias("first")), "src", "dst")
        source, sink = (first.select(F.col("node").alias(end), F.col("first").alias(f"_{end}")) for end in ("src", "dst"))
        inner = store.write(left.join(source, "src", "left").join(sink, "dst", "left")
                            .where(F.col("_src").eqNullSafe(F.col("_dst"))).select("src", "dst", F.col("_src").alias("first")), turn, "inner")
        roots = inner.where("first IS NOT NULL").select(F.col("first").alias("node")).distinct()
        members = store.write(_spread(inner.select("src", "dst"), roots.select("node", F.col("node").alias("first")), "dst", "src"), turn, "members")
        found.append(members)
        turn += 1
        gone = members.select("node")
        left, n = store.write_counted(
            inner.select("src", "dst").join(gone.withColumnRenamed("node", "src"), "src", "left_anti")
            .join(gone.withColumnRenamed("node", "dst"), "dst", "left_anti"), turn, "left")
    if not found:
        return nodes.select("node", F.col("node").alias("component_id"), F.lit(1).cast("bigint").alias("component_size"))
    placed = nodes.join(store.read_all("members"), "node", "left").select("node", F.coalesce("first", "node").alias("first"))
    placed = store.write(placed, 0, "placed")
    sizes = placed.groupBy("first").agg(F.min("node").alias("component_id"), F.count(F.lit(1)).alias("component_size"))
    return placed.join(sizes, "first").select("node", "component_id", "component_size")


def _trim(store: RoundTables, left: DataFrame, n: int) -> tuple[DataFrame, int]:
    """Drop edges out of nodes that none enters and into nodes that none leaves, again
    while that takes a tenth of them or more; the search copes with the rest."""
    while n:
        entered, has_out = left.select(F.col("dst").alias("src")).distinct(), left.select(F.col("src").alias("dst")).distinct()
        turn = (store.latest("trimmed") or 0) + 1
        kept, m = store.write_counted(left.join(entered, "src", "left_semi").join(has_out, "dst", "left_semi").select("src", "dst"), turn, "trimmed")
        shrunk = 10 * (n - m) >= n
        left, n = kept, m
        if not shrunk:
            break
    return left, n


def _best_linked(left: DataFrame) -> DataFrame:
    """The node with the most links in its rarer direction."""
    links = F.explode(F.array(F.struct(F.col("src").alias("node"), F.lit(1).alias("out")), F.struct(F.col("dst").alias("node"), F.lit(0).alias("out"))))
    degrees = left.select(links.alias("e")).groupBy("e.node").agg(F.sum("e.out").alias("n_out"), F.count(F.lit(1)).alias("n"))
    return degrees.orderBy(F.least("n_out", F.col("n") - F.col("n_out")).desc(), "node").limit(1).select("node")


def _spread(edges: DataFrame, starts: DataFrame, near: str, far: str) -> DataFrame:
    """``node, first``: of the start nodes from which each node can be reached, the first in the
    random order.  Edges lead from column ``near`` to column ``far``; ``starts`` holds ``node,
    first`` with each start's own id twice.  Nodes that no start reaches have no row."""
    store = RoundTables(edges.sparkSession, label="spread")
    order = lambda c: F.struct(F.xxhash64(c).alias("order"), F.col(c).alias("first"))
    adj, hot = partition_with_hot_keys(edges.select(near, far), near, far)
    try:
        newest, n = store.write_counted(starts.select("node", order("first").alias("mark")), 0)
        while n:
            step = probe_salts(newest.withColumnRenamed("node", near), near, hot).join(adj, [near, "_salt"]) \
                .groupBy(F.col(far).alias("node")).agg(F.min("mark").alias("mark"))
            known = store.read_all().withColumnRenamed("mark", "_mark")
            better = step.join(known, (step["node"] == known["node"]) & (known["_mark"] <= step["mark"]), "left_anti")
            newest, n = store.write_counted(better, store.latest() + 1)
    finally:
        adj.unpersist()
    return store.read_all().groupBy("node").agg(F.min("mark").alias("mark")).select("node", "mark.first")
