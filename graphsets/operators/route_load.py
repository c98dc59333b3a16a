"""How many routes to a target run through each node.

The chosen routes to one target form a tree, and a node's load is the size of its subtree.
Round k knows the part of a subtree that is less than 2**k steps away and adds the same part of
the subtrees that begin 2**k steps further up.  So the rounds grow with the logarithm of the
longest route, and sums are combined before they are shuffled, however many routes meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphsets.operators.rounds import RoundTables


def route_loads(routes: DataFrame) -> DataFrame:
    """``target, node, route_count``: the number of nodes, other than the target, whose route
    contains the node, itself included.  ``routes`` is ``target, node, hops, next_hop`` with one
    row for each node, as :func:`graphsets.operators.traversal.shortest_routes` returns it."""
    store = RoundTables(routes.sparkSession, label="route-load")
    most = {"n": F.max("hops")}
    now, seen = store.write_measured(
        routes.select("target", "node", "hops", F.col("next_hop").alias("ahead"), F.lit(1).cast("bigint").alias("load")), 0, **most)
    k = 0
    while seen["n"] is not None and 2 ** k <= seen["n"]:
        more = now.where("ahead IS NOT NULL").groupBy("target", F.col("ahead").alias("node")).agg(F.sum("load").alias("_more"))
        # Only routes that go on beyond the next doubling need to know where they lead.
        on = now.where(F.col("hops") >= 2 ** (k + 1)).select("target", "node", F.col("ahead").alias("via"))
        on = on.join(now.select("target", F.col("node").alias("via"), F.col("ahead").alias("_ahead")), ["target", "via"]).select("target", "node", "_ahead")
        k += 1
        now = store.write(now.join(more, ["target", "node"], "left").join(on, ["target", "node"], "left").select(
            "target", "node", "hops", F.col("_ahead").alias("ahead"), (F.col("load") + F.coalesce("_more", F.lit(0))).alias("load")), k)
    return now.select("target", "node", (F.col("load") - F.when(F.col("hops") == 0, 1).otherwise(0)).alias("route_count"))
