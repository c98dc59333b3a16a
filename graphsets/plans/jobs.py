"""Batch jobs over raw text files, runnable from the command line.

Every job reads ``file, line_no, line`` rows (from text files with
:func:`graphsets.sources.text_lines.read_text_lines`, or from a table that already
holds lines), writes its unreadable lines to a quarantine next to its output, writes
its result as a versioned text folder, and returns the result as a DataFrame.

Command line::

    python -m graphsets.plans.jobs incoming-average   INPUT OUTPUT
    python -m graphsets.plans.jobs outgoing-average   INPUT OUTPUT
    python -m graphsets.plans.jobs shortest-paths     INPUT OUTPUT [--target N] [--state FOLDER]
    python -m graphsets.plans.jobs reachable-count    INPUT [--source N] [--quarantine FOLDER]
    python -m graphsets.plans.jobs set-similarity     INPUT OUTPUT THRESHOLD
    python -m graphsets.plans.jobs load-edges         INPUT TABLE
    python -m graphsets.plans.jobs load-sets          INPUT TABLE

Without ``--target``/``--source`` the node that is the destination of the most valid
lines (ties by the smallest id) is used.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphsets.config import build_session, join_path, new_run_folder
from graphsets.functions.numbers import plain_decimal, threshold_fraction
from graphsets.operators import edge_stats, records, similarity, traversal
from graphsets.sources import edge_lines as edge_text
from graphsets.sources import set_lines as set_text
from graphsets.sources import sinks
from graphsets.sources.incremental import IncrementalLoader
from graphsets.sources.text_lines import new_version, read_text_lines, write_text_folder

EDGE_SCHEMA = "file string, line_no bigint, edge_id bigint, src bigint, dst bigint, weight double"
RECORD_SCHEMA = "file string, line_no bigint, record_id bigint, tokens array<bigint>"


def _quarantine_folder(output: str) -> str:
    return join_path(output, "quarantine")


def _write_quarantine(bad: DataFrame, output: str) -> None:
    write_parquet_version(bad, _quarantine_folder(output))


def write_parquet_version(df: DataFrame, folder: str) -> str:
    """Write ``df`` to a new ``v-<time>-<id>`` Parquet folder under ``folder``."""
    out = join_path(folder, new_version())
    df.write.mode("errorifexists").parquet(out)
    return out


def _edges_and_quarantine(lines: DataFrame, output: str) -> DataFrame:
    good, bad = edge_text.split_edge_lines(lines)
    _write_quarantine(bad, output)
    return good


def incoming_average_job(lines: DataFrame, output: str) -> tuple[DataFrame, str]:
    """Mean incoming weight per node as ``node<TAB>average`` lines in node order.
    Returns ``(node, avg_weight)`` and the text folder written."""
    edges = _edges_and_quarantine(lines, output)
    averages = edge_stats.avg_incoming_weight(edges)
    return averages, sinks.write_node_averages(averages, output)


def outgoing_average_ranked_job(lines: DataFrame, output: str) -> tuple[DataFrame, str]:
    """Mean outgoing weight per node, ranked (largest first, ties by smaller node),
    as ``node<TAB>average`` lines in rank order.  Returns ``(node, avg_weight, rank)``."""
    edges = _edges_and_quarantine(lines, output)
    ranked = edge_stats.sort_by_avg_weight(edge_stats.avg_outgoing_weight(edges))
    text = ranked.orderBy("rank").select(F.concat_ws(
        "\t", F.col("node").cast("string"), plain_decimal(F.col("avg_weight"))).alias("line"))
    return ranked, write_text_folder(text, output)


def shortest_paths_to_target_job(lines: DataFrame, output: str, target=None,
                                 state_dir: str | None = None) -> tuple[DataFrame, str]:
    """Least total weight and the chosen route from every node to ``target`` as
    ``node<TAB>distance<TAB>path`` lines in node order.  A stopped run that was given a
    ``state_dir`` resumes at its last complete round when it is started again with it; a folder that
    holds the rounds of other lines or another target is refused.  A negative cycle on a route to the
    target raises before anything is written."""
    edges = _edges_and_quarantine(lines, output)
    if target is None:
        target = traversal.main_hub(edges)
    routes = traversal.shortest_routes(edges, traversal.targets_frame(edges, target), state_dir=state_dir)
    paths = traversal.route_paths(routes).select("node", "distance", "path")
    return paths, sinks.write_shortest_paths(paths, output)


def reachable_count_job(lines: DataFrame, source=None, quarantine_to: str | None = None,
                        out=None) -> DataFrame:
    """Count the nodes other than ``source`` reachable along edge direction and print
    the number.  Only the endpoints are read, so a line with a bad weight is still an
    edge."""
    if quarantine_to:
        _write_quarantine(edge_text.quarantine_unweighted_edge_lines(lines), quarantine_to)
    edges = edge_text.parse_unweighted_edges(lines)
    if source is None:
        source = traversal.main_hub(edges)
    count = traversal.reachable_count(edges, source)
    value = count.collect()[0]["reachable_count"]
    print(value, file=out)
    return count


def set_similarity_join_job(lines: DataFrame, output: str, threshold: float) -> tuple[DataFrame, str]:
    """Every pair of records with Jaccard >= ``threshold`` as ``(a,b)<TAB>similarity``
    lines in pair order.  A record's set is the union of the tokens of all its lines.
    The threshold is checked before any work."""
    threshold_fraction(threshold)
    _write_quarantine(set_text.quarantine_set_lines(lines), output)
    parsed = set_text.parse_set_lines(lines)
    pairs = similarity.set_similarity_join(records.union_sets(parsed), threshold)
    return pairs, sinks.write_similar_pairs(pairs, output)


def edge_loader(spark: SparkSession, table: str) -> IncrementalLoader:
    """Incremental loader of edge-list files into a typed edge table."""
    return IncrementalLoader(spark, table, edge_text.split_edge_lines)


def set_loader(spark: SparkSession, table: str) -> IncrementalLoader:
    """Incremental loader of set-record files into a typed record table."""
    def parse(lines: DataFrame):
        return set_text.parse_set_lines(lines), set_text.quarantine_set_lines(lines)
    return IncrementalLoader(spark, table, parse)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="graphsets.plans.jobs")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ["incoming-average", "outgoing-average"]:
        p = sub.add_parser(name)
        p.add_argument("input")
        p.add_argument("output")
    p = sub.add_parser("shortest-paths")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("--target", type=int)
    p.add_argument("--state", help="folder for the rounds, with which a stopped run can be resumed")
    p = sub.add_parser("reachable-count")
    p.add_argument("input")
    p.add_argument("--source", type=int)
    p.add_argument("--quarantine", help="folder for unreadable lines (default: a new one under spark.checkpoint.dir)")
    p = sub.add_parser("set-similarity")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("threshold", type=float)
    for name in ["load-edges", "load-sets"]:
        p = sub.add_parser(name)
        p.add_argument("input")
        p.add_argument("table")
    args = parser.parse_args(argv)
    if args.job == "set-similarity":
        threshold_fraction(args.threshold)
    spark = build_session()
    if args.job in ("load-edges", "load-sets"):
        loader = edge_loader(spark, args.table) if args.job == "load-edges" else set_loader(spark, args.table)
        files = loader.load_path(args.input)
        print(f"loaded {len(files)} new file(s)")
        return 0
    lines = read_text_lines(spark, args.input)
    if args.job == "incoming-average":
        incoming_average_job(lines, args.output)
    elif args.job == "outgoing-average":
        outgoing_average_ranked_job(lines, args.output)
    elif args.job == "shortest-paths":
        shortest_paths_to_target_job(lines, args.output, args.target, args.state)
    elif args.job == "reachable-count":
        quarantine = args.quarantine or new_run_folder(spark, "reachable-count")
        reachable_count_job(lines, args.source, quarantine)
        print(f"unreadable lines: {_quarantine_folder(quarantine)}", file=sys.stderr)
    elif args.job == "set-similarity":
        set_similarity_join_job(lines, args.output, args.threshold)
    return 0


if __name__ == "__main__":
    sys.exit(main())
