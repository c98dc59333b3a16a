"""Connected components of an undirected graph, labelled by their smallest node id.

Each round contracts the graph: every node moves to the one that comes first in a random order
among its neighbours and theirs (two grouped ``min``, combined map-side), edges follow their
ends, and those that have become loops or repeats vanish.  A star is done in one round, a giant
component soon has few edges, and only what still has to be joined is shuffled.  The moves of
all rounds, taken one after the other, lead every node to the last one left of its component.
What a join reads was written before, so adaptive execution can split the partition of a hub.
Minima are kept as plain numbers and joins hash their side of one row per node, so no task sorts edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphsets.operators.rounds import RoundTables


def connected_components(edges: DataFrame, a: str = "src", b: str = "dst") -> DataFrame:
    """``node, component_id, component_size`` for every node named by an edge,
    edges taken as undirected.  A node whose only edges are self-loops is a component
    of its own; an edge with a null end names no node."""
    store = RoundTables(edges.sparkSession, None, "components")
    ends = store.write(edges.select(F.col(a).alias("u"), F.col(b).alias("v")).dropna().distinct(), 0, "edges")
    named = ends.select(F.explode(F.array("u", "v")).alias("node"))
    moves, turn = [], 0
    left, n = store.write_counted(ends.where("u != v"), 0, "left")
    while n:
        order = lambda node: F.xxhash64(node, F.lit(turn))
        first = F.when(order("u") <= order("v"), F.col("u")).otherwise(F.col("v"))
        toward = lambda u, v: F.struct(F.col(u).alias("node"), F.col(v).alias("next"), first.alias("to"))
        earliest = F.min_by("to", order("to")).alias("to")
        both = left.select(F.explode(F.array(toward("u", "v"), toward("v", "u"))).alias("e")).select("e.*")
        near = store.write(both.groupBy("node").agg(earliest), turn, "near")
        moved = store.write(both.select("node", "next").join(near.select(F.col("node").alias("next"), "to").hint("shuffle_hash"), "next")
                            .groupBy("node").agg(earliest), turn, "moved")
        moves.append(moved)
        u = moved.select(F.col("node").alias("u"), F.col("to").alias("_u")).hint("shuffle_hash")
        v = moved.select(F.col("node").alias("v"), F.col("to").alias("_v")).hint("shuffle_hash")
        turn += 1
        left, n = store.write_counted(
            left.join(u, "u").join(v, "v").where("_u != _v")
            .select(F.least("_u", "_v").alias("u"), F.greatest("_u", "_v").alias("v")).distinct(), turn, "left")
    # From the last round back, where each node of a round ends up.
    final = None
    for moved in reversed(moves):
        if final is None:
            final = moved
        else:
            final = moved.join(final.select(F.col("node").alias("to"), F.col("to").alias("_end")).hint("shuffle_hash"), "to", "left") \
                .select("node", F.coalesce("_end", "to").alias("to"))
    if final is None:
        return named.distinct().select("node", F.col("node").alias("component_id"), F.lit(1).cast("bigint").alias("component_size"))
    placed = store.write(named.withColumn("to", F.lit(None)).unionByName(final).groupBy("node")
                         .agg(F.coalesce(F.max("to"), "node").alias("to")), 0, "placed")
    sizes = store.write(placed.groupBy("to").agg(
        F.min("node").alias("component_id"), F.count(F.lit(1)).alias("component_size")), 0, "sizes")
    return placed.join(sizes, "to").select("node", "component_id", "component_size")
