"""Graph traversals as loops of DataFrame plans: reachability, breadth-first levels,
and shortest distances and routes toward target nodes.

Edges are ``src, dst`` (plus ``weight`` for distances).  There is no vertex table:
a node exists if an edge names it.

Every loop is frontier-based: a round joins only the nodes that changed in the
previous round to their edges, aggregates per node, and compares with the state.
The edge table is de-duplicated once, hash-partitioned on the join key (with hot
keys split over several partitions, see :mod:`graphsets.operators.partitioning`) and
persisted, so no round shuffles the edges again; a small frontier is broadcast by
adaptive execution after it measures it.  A round writes a table of its own
(see :mod:`graphsets.operators.rounds`), which keeps plans short, survives executor loss and lets
a stopped job resume.  A search by levels writes only what it found, one for distances a row for each
node reached so far.  Only the number of new rows reaches the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphsets.operators.partitioning import partition_with_hot_keys, probe_salts
from graphsets.operators.ranking import with_global_rank
from graphsets.operators.rounds import RoundTables


class NegativeCycleError(RuntimeError):
    """A cycle of negative total weight reaches a target: distances are undefined."""


class RoundLimitError(RuntimeError):
    """The search was not finished within the rounds that the caller allowed."""


def main_hub(edges: DataFrame, dst: str = "dst"):
    """The destination named by the most edge rows, ties by the smallest id; None for
    an empty table.  One aggregate row per node, then a top-1 that keeps one row per
    partition."""
    top = edges.groupBy(F.col(dst).alias("node")).agg(F.count(F.lit(1)).alias("n")) \
        .orderBy(F.col("n").desc(), F.col("node").asc()).limit(1).collect()
    return top[0]["node"] if top else None


def graph_vertices(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node``: every distinct value named as source or destination."""
    return edges.select(F.explode(F.array(F.col(src), F.col(dst))).alias("node")) \
        .where(F.col("node").isNotNull()).distinct()


def reverse_adjacency(edges: DataFrame, src: str = "src", dst: str = "dst",
                      weight: str = "weight") -> DataFrame:
    """``node, in_edges, in_degree``: each destination's weighted incoming
    ``(src, weight)`` pairs, parallel and repeated edges kept, sorted by source then
    weight.  The array of a node is as long as its in-degree; the traversals here never
    build it and join the flat edge table instead."""
    e = edges.where(F.col(weight).isNotNull())
    return e.groupBy(F.col(dst).alias("node")).agg(
        F.array_sort(F.collect_list(F.struct(F.col(src).alias("src"), F.col(weight).alias("weight"))))
        .alias("in_edges")).withColumn("in_degree", F.size("in_edges").cast("bigint"))


def _claim(store: RoundTables, kind: str, edges: DataFrame, starts: DataFrame) -> None:
    """Tie a given state folder to these edges and start nodes."""
    total = lambda df: "{} ({})".format(*df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first())
    store.claim(f"{kind}: edges {total(edges)}, start nodes {total(starts)}")


def _nodes_in_graph(nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """The rows of ``nodes`` (column ``node``) named by some edge of ``pairs``."""
    as_src = nodes.join(pairs.select(F.col("src").alias("node")), "node", "left_semi")
    as_dst = nodes.join(pairs.select(F.col("dst").alias("node")), "node", "left_semi")
    return as_src.unionByName(as_dst).distinct()


# --------------------------------------------------------------------------- BFS

def bfs_levels(edges: DataFrame, sources: DataFrame, src: str = "src", dst: str = "dst",
               state_dir: str | None = None, max_rounds: int | None = None) -> DataFrame:
    """``source, node, level``: hop distance from every source (a one-column ``source``
    table) to every node it reaches along edge direction; each source has level 0 if
    an edge names it.  Weights are ignored; sources named by no edge give no rows.

    Each level is written as its own table.  A round joins the newest level to the
    edges and keeps the nodes that no level has yet, with one anti-join.
    """
    spark = edges.sparkSession
    pairs = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")) \
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()
    adj, hot = partition_with_hot_keys(pairs, "src", "dst")
    store = RoundTables(spark, state_dir, "bfs")
    try:
        if state_dir:
            _claim(store, "levels", adj.select("src", "dst"), sources.select("source").distinct())
        level = store.latest("level")
        if level is None:
            seeds = _nodes_in_graph(sources.select(F.col("source").alias("node")).distinct(), adj)
            level = 0
            newest, size = store.write_counted(seeds.select(
                F.col("node").alias("source"), "node", F.lit(0).cast("bigint").alias("level")), 0, "level")
        else:
            newest = store.read(level, "level")
            size = newest.count()
        while size > 0:
            if max_rounds is not None and level >= max_rounds:
                raise RoundLimitError(f"breadth-first search did not finish in {max_rounds} rounds")
            level += 1
            step = probe_salts(newest.select("source", F.col("node").alias("src")), "src", hot) \
                .join(adj, ["src", "_salt"]).select("source", F.col("dst").alias("node")).distinct()
            newest, size = store.write_counted(
                step.join(store.read_all("level"), ["source", "node"], "left_anti")
                .withColumn("level", F.lit(level).cast("bigint")), level, "level")
    finally:
        adj.unpersist()
    return store.read_all("level")


def reachable_from(edges: DataFrame, source, src: str = "src", dst: str = "dst",
                   state_dir: str | None = None) -> DataFrame:
    """``node``: nodes reachable from ``source`` by zero or more edges, the source
    included if an edge names it."""
    spark = edges.sparkSession
    seeds = spark.createDataFrame([(source,)], "source bigint")
    return bfs_levels(edges, seeds, src, dst, state_dir).select("node")


def reachable_count(edges: DataFrame, source, src: str = "src", dst: str = "dst",
                    state_dir: str | None = None) -> DataFrame:
    """One row ``reachable_count``: nodes other than ``source`` reachable from it."""
    reached = reachable_from(edges, source, src, dst, state_dir)
    return reached.where(F.col("node") != F.lit(source)) \
        .agg(F.count(F.lit(1)).cast("bigint").alias("reachable_count"))


def reachable_counts(edges: DataFrame, sources: DataFrame, src: str = "src", dst: str = "dst",
                     state_dir: str | None = None) -> DataFrame:
    """``source, reachable_count`` for every distinct source of a one-column
    ``source`` table; all sources advance together in one loop."""
    srcs = sources.select("source").distinct()
    levels = bfs_levels(edges, srcs, src, dst, state_dir)
    counts = levels.where(F.col("node") != F.col("source")).groupBy("source") \
        .agg(F.count(F.lit(1)).alias("reachable_count"))
    return srcs.join(counts, "source", "left") \
        .select("source", F.coalesce("reachable_count", F.lit(0)).cast("bigint").alias("reachable_count"))


def nodes_reaching(edges: DataFrame, target, src: str = "src", dst: str = "dst",
                   state_dir: str | None = None) -> DataFrame:
    """``node``: nodes other than ``target`` with a directed route to it (a search on
    the reversed edges)."""
    spark = edges.sparkSession
    seeds = spark.createDataFrame([(target,)], "source bigint")
    levels = bfs_levels(edges, seeds, src=dst, dst=src, state_dir=state_dir)
    return levels.where(F.col("node") != F.lit(target)).select("node")


# ---------------------------------------------------------------- shortest paths

#: So many targets share a row of the search, so each edge is read once for all of them.
TARGETS_IN_ROW = 8


def _weighted_pairs(edges: DataFrame, src: str, dst: str, weight: str) -> DataFrame:
    """The lightest weight per (src, dst); repeats and heavier parallel edges cannot
    be on a shortest route."""
    return edges.where(F.col(weight).isNotNull() & F.col(src).isNotNull() & F.col(dst).isNotNull()) \
        .groupBy(F.col(src).alias("src"), F.col(dst).alias("dst")) \
        .agg(F.min(weight).alias("weight"))


def _nodes_after_negative_cycles(pairs: DataFrame, state_dir: str | None = None) -> DataFrame | None:
    """``node``: every node that a cycle of negative total weight reaches; None if no edge weighs less than 0.

    The search looks for the lightest walk that ends at each node, wherever it begins.  An empty
    walk weighs 0, so only edges of negative weight and what follows them can do better.  A walk
    that passes the same node twice and got lighter has gone around a negative cycle.  To notice,
    every walk carries a ``mark``, the node where it stood in the last round whose number is a power of two
    (Brent's way of finding cycles): coming back to the mark shows a cycle soon after the search
    has entered it, however large the graph is.  Should a walk never meet its mark, getting lighter after |V|
    rounds shows the cycle.  From then on the node weighs minus infinity, and so does all that it reaches.
    """
    if pairs.where("weight < 0").isEmpty():
        return None
    store = RoundTables(pairs.sparkSession, state_dir, "negative-cycles")
    adj, hot = partition_with_hot_keys(pairs.select("src", "dst", "weight"), "src", "dst")
    endless = F.lit(float("-inf"))
    try:
        if state_dir:
            _claim(store, "negative cycles", adj.select("src", "dst", "weight"), adj.limit(0).select("src"))
        n_nodes = graph_vertices(adj).count()
        r = store.latest() or 0
        improved = store.read(r) if r else None
        n = improved.count() if r else 1
        while n > 0:
            if r == 0:
                best = adj.where("weight < 0").groupBy(F.col("dst").alias("node")).agg(F.min("weight").alias("total")) \
                    .withColumn("mark", F.lit(None).cast("bigint"))
            else:
                best = probe_salts(improved.withColumnRenamed("node", "src"), "src", hot).join(adj, ["src", "_salt"]) \
                    .select(F.col("dst").alias("node"), (F.col("total") + F.col("weight")).alias("total"), "mark").where("total < 0") \
                    .groupBy("node").agg(F.min(F.struct("total", "mark")).alias("c")).select("node", "c.*")
                known = store.read_all().select("node", F.col("total").alias("t0"))
                best = best.join(known, (best["node"] == known["node"]) & (known["t0"] <= best["total"]), "left_anti")
            r += 1
            improved, n = store.write_counted(best.select(
                "node", F.when((F.col("node") == F.col("mark")) | F.lit(r >= n_nodes), endless).otherwise(F.col("total")).alias("total"),
                (F.col("node") if r & (r - 1) == 0 else F.col("mark")).alias("mark")), r)
    finally:
        adj.unpersist()
    return store.read_all().where(F.col("total") == endless).select("node").distinct()


def _any(columns: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, columns)


def _search(edges: DataFrame, targets: DataFrame, src: str, dst: str, weight: str, state_dir: str | None,
            max_rounds: int | None, with_next_hop: bool) -> DataFrame:
    """``target, node, distance, hops`` and, if asked for, ``next_hop``: see :func:`shortest_routes`."""
    spark = edges.sparkSession
    adj, hot = partition_with_hot_keys(_weighted_pairs(edges, src, dst, weight), "dst", "src")
    store = RoundTables(spark, state_dir, "routes")
    try:
        if state_dir:
            _claim(store, "routes", adj.select("src", "dst", "weight"), targets.select("target").distinct())
        seeds = _nodes_in_graph(targets.select(F.col("target").alias("node")).distinct(), adj)
        places = with_global_rank(seeds, [F.col("node")], "number", 0)
        slots = range(max(1, min(places.count(), TARGETS_IN_ROW)))
        # Each target has rows for all nodes that reach it, so there are few enough targets to broadcast.
        places = F.broadcast(places.select(
            F.col("node").alias("target"), F.expr(f"number div {len(slots)}").alias("block"), (F.col("number") % len(slots)).cast("int").alias("slot")))
        spoiled = _nodes_after_negative_cycles(adj)
        if spoiled is not None and not places.join(spoiled, places["target"] == spoiled["node"], "left_semi").isEmpty():
            raise NegativeCycleError("a negative-weight cycle reaches a target; shortest distances are undefined")

        d, h, c = ([f"{name}{j}" for j in slots] for name in "dhc")
        # The number of the round comes from the data, so all rounds run the same compiled code.
        is_new = _any([F.col(x) == F.col("round") for x in h])
        r = store.latest()
        if r is None:
            r = 0
            at = lambda value, names: [F.when(F.col("slot") == j, F.lit(value)).alias(names[j]) for j in slots]
            state, n = store.write_counted(places.select(
                "block", F.col("target").alias("node"), *at(0.0, d), *at(0, h), F.lit(0).alias("round")), 0)
        else:
            state = store.read(r)
            n = state.where(is_new).count()
        while n > 0:
            if max_rounds is not None and r >= max_rounds:
                raise RoundLimitError(f"shortest routes did not settle in {max_rounds} rounds")
            r += 1
            newest = state.where(is_new).select("block", F.col("node").alias("dst"), "round", *[
                F.when(F.col(h[j]) == F.col("round"), F.col(d[j])).alias(d[j]) for j in slots])
            steps = probe_salts(newest, "dst", hot).join(adj, ["dst", "_salt"]) \
                .select("block", F.col("src").alias("node"), "round", *[(F.col(d[j]) + F.col("weight")).alias(c[j]) for j in slots])
            # One row per node with what was known and the best new offer.
            met = state.unionByName(steps, allowMissingColumns=True).groupBy("block", "node") \
                .agg((F.max("round") + 1).alias("round"), *[F.min(x).alias(x) for x in [*d, *h, *c]])
            closer = [F.coalesce(F.col(c[j]) < F.col(d[j]), F.col(c[j]).isNotNull()) for j in slots]
            state, seen = store.write_measured(met.select(
                "block", "node", *[F.when(closer[j], F.col(c[j])).otherwise(F.col(d[j])).alias(d[j]) for j in slots],
                *[F.when(closer[j], F.col("round")).otherwise(F.col(h[j])).alias(h[j]) for j in slots], "round"), r, n=F.count_if(is_new))
            n = seen["n"]
        if with_next_hop:
            state = store.write(_with_next_hops(state, adj, hot, d, h), r, "next-hops")
    finally:
        adj.unpersist()
    fields = {"distance": d, "hops": h, **({"next_hop": [f"a{j}" for j in slots]} if with_next_hop else {})}
    each = F.array(*[F.struct(F.lit(j).alias("slot"), *[F.col(x[j]).alias(name) for name, x in fields.items()]) for j in slots])
    found = state.select("block", "node", F.explode(each).alias("e")).select("block", "node", "e.*").where("distance IS NOT NULL")
    return found.join(places, ["block", "slot"]).select("target", "node", "distance", F.col("hops").cast("bigint").alias("hops"), *list(fields)[2:])


def _with_next_hops(state: DataFrame, adj: DataFrame, hot: DataFrame, d: list[str], h: list[str]) -> DataFrame:
    """``state`` plus the first step of each chosen route (``a0, a1, ...``): the smallest neighbour that is one
    edge nearer and whose distance and edge add up to the node's own.

    Where rounding makes two distances of a neighbour give the same sum, the neighbour may have got
    a route of more edges since.  Then the step goes to one that is truly closer, so steps never lead in a circle.
    """
    ahead = state.select("block", F.col("node").alias("dst"), *[F.col(x).alias(f"_{x}") for x in [*d, *h]])
    offers = probe_salts(ahead, "dst", hot).join(adj, ["dst", "_salt"]).drop("_salt").withColumnRenamed("src", "node")
    steps = []
    for j, (dj, hj) in enumerate(zip(d, h, strict=True)):
        fits = (F.col(f"_{dj}") + F.col("weight") == F.col(dj)) & (F.col(hj) > 0)
        steps.append(F.coalesce(F.min(F.when(fits & (F.col(f"_{hj}") + 1 == F.col(hj)), F.col("dst"))),
                                F.min(F.when(fits & (F.col(f"_{dj}") < F.col(dj)), F.col("dst")))).alias(f"a{j}"))
    return state.join(offers, ["block", "node"], "left").groupBy("block", "node") \
        .agg(*[F.min(x).alias(x) for x in [*d, *h]], *steps)


def shortest_routes(edges: DataFrame, targets: DataFrame, src: str = "src", dst: str = "dst",
                    weight: str = "weight", state_dir: str | None = None,
                    max_rounds: int | None = None) -> DataFrame:
    """``target, node, distance, hops, next_hop``: for every target of a one-column
    ``target`` table and every node with a directed route to it, the least total
    weight; among routes of that weight the fewest edges; and the first step of the
    numerically smallest such route (NULL for the target itself).

    Bellman-Ford on the reversed edges.  A node improved in round r got a route of
    exactly r edges, so a strictly smaller distance is the only improvement between
    rounds, and the round is the number of edges.  Comparing node sequences element by element
    reduces to comparing first steps, which are looked up once, after the last round.

    The state is one row per node with its distances to up to ``TARGETS_IN_ROW`` targets.  A round joins the
    nodes improved in the previous round to their in-edges and takes the minimum per node of these
    offers and the state, with one hash aggregation and no sort.

    A negative cycle that reaches a target raises :class:`NegativeCycleError` before the search begins.
    ``max_rounds`` ends the search with :class:`RoundLimitError`.  Given a ``state_dir``, a later
    call with the same edges and targets resumes after the last finished round.
    """
    return _search(edges, targets, src, dst, weight, state_dir, max_rounds, with_next_hop=True)


def shortest_distances(edges: DataFrame, targets: DataFrame, src: str = "src", dst: str = "dst",
                       weight: str = "weight", state_dir: str | None = None, max_rounds: int | None = None) -> DataFrame:
    """``target, node, distance`` for every node with a route to each target."""
    return _search(edges, targets, src, dst, weight, state_dir, max_rounds, with_next_hop=False).select("target", "node", "distance")


def route_paths(routes: DataFrame, state_dir: str | None = None) -> DataFrame:
    """``routes`` plus ``path``: the node ids from each node to its target, following
    ``next_hop``.  Built by pointer doubling: every row extends its partial route by
    the partial route of the node where it stops, so the route length covered doubles
    each round and a route of h edges needs about log2(h) rounds."""
    spark = routes.sparkSession
    store = RoundTables(spark, state_dir, "paths")
    unfinished = {"n": F.count_if(F.col("end").isNotNull())}
    cur, seen = store.write_measured(
        routes.select("target", "node", F.array("node").alias("seq"), F.col("next_hop").alias("end")),
        0, "step", **unfinished)
    step = 0
    while seen["n"] > 0:
        right = cur.select("target", F.col("node").alias("end"), F.col("seq").alias("_seq"),
                           F.col("end").alias("_end"))
        nxt = cur.join(right, ["target", "end"], "left").select(
            "target", "node",
            F.when(F.col("end").isNull(), F.col("seq")).otherwise(F.concat("seq", "_seq")).alias("seq"),
            F.when(F.col("end").isNull(), F.lit(None).cast("bigint")).otherwise(F.col("_end")).alias("end"))
        step += 1
        cur, seen = store.write_measured(nxt, step, "step", **unfinished)
    return routes.join(cur.select("target", "node", "seq"), ["target", "node"]) \
        .withColumn("path", F.concat_ws("->", F.transform("seq", lambda x: x.cast("string")))) \
        .drop("seq")


def shortest_paths(edges: DataFrame, targets: DataFrame, state_dir: str | None = None,
                   **kw) -> DataFrame:
    """``target, node, distance, path, hops``: least total weight and the chosen
    route (fewest edges, then the numerically smallest node sequence)."""
    routes = shortest_routes(edges, targets, state_dir=state_dir, **kw)
    paths_dir = None if state_dir is None else state_dir.rstrip("/") + "/paths"
    return route_paths(routes, paths_dir).select("target", "node", "distance", "path", "hops")


def single_target(df: DataFrame) -> DataFrame:
    return df.drop("target")


def targets_frame(edges: DataFrame, target) -> DataFrame:
    return edges.sparkSession.createDataFrame([(target,)], "target bigint")


def negative_cycle_check(edges: DataFrame, targets: DataFrame, src: str = "src",
                         dst: str = "dst", weight: str = "weight",
                         state_dir: str | None = None) -> DataFrame:
    """``target, has_negative_cycle, in_graph`` for every distinct target.

    ``has_negative_cycle`` is true when some negative-weight cycle has a node from which
    the target is reachable; one search finds all such nodes, however many targets there are.
    ``in_graph`` tells whether any edge row (weighted or not) names the target."""
    tg = targets.select("target").distinct()
    spoiled = _nodes_after_negative_cycles(_weighted_pairs(edges, src, dst, weight), state_dir)
    if spoiled is None:
        spoiled = edges.sparkSession.createDataFrame([], "node bigint")
    spoiled = spoiled.select(F.col("node").alias("target"), F.lit(True).alias("has_negative_cycle"))
    present = _nodes_in_graph(tg.select(F.col("target").alias("node")),
                              edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))) \
        .select(F.col("node").alias("target"), F.lit(True).alias("in_graph"))
    return tg.join(spoiled, "target", "left").join(present, "target", "left").select(
        "target",
        F.coalesce("has_negative_cycle", F.lit(False)).alias("has_negative_cycle"),
        F.coalesce("in_graph", F.lit(False)).alias("in_graph"))
