"""Named queries over raw text lines (``edge_lines`` and ``set_lines``: one row per
received line with its file and line number) in a folder of tables.

They run the same code as the command-line jobs in :mod:`graphsets.plans.jobs`,
with the lines taken from the table instead of from text files, and write their
outputs under a fresh folder in the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphsets.config import join_path, new_run_folder
from graphsets.plans import jobs
from graphsets.sources import edge_lines as edge_text
from graphsets.sources import set_lines as set_text
from graphsets.sources import tables


def read_edge_list(spark: SparkSession, folder: str) -> DataFrame:
    """Typed edges parsed from the raw lines, written as Parquet and read back."""
    out = join_path(new_run_folder(spark, "edge-list"), "edges")
    edge_text.parse_edge_lines(tables.edge_lines(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def read_set_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records parsed from the raw lines, written as Parquet and read back."""
    out = join_path(new_run_folder(spark, "set-records"), "records")
    set_text.parse_set_lines(tables.set_lines(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def quarantine_bad_edge_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Edge lines that cannot be read, with the reason; written next to the edges."""
    base = new_run_folder(spark, "edge-list")
    good, bad = edge_text.split_edge_lines(tables.edge_lines(spark, folder))
    good.write.parquet(join_path(base, "edges"))
    bad.write.parquet(join_path(base, "quarantine"))
    return spark.read.parquet(join_path(base, "quarantine"))


def quarantine_bad_set_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Set-record lines that cannot be read, with the reason; written next to the records."""
    base = new_run_folder(spark, "set-records")
    lines = tables.set_lines(spark, folder)
    set_text.parse_set_lines(lines).write.parquet(join_path(base, "records"))
    set_text.quarantine_set_lines(lines).write.parquet(join_path(base, "quarantine"))
    return spark.read.parquet(join_path(base, "quarantine"))


def incoming_average_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean incoming weight per node from the raw lines, written as text."""
    averages, _ = jobs.incoming_average_job(tables.edge_lines(spark, folder),
                                            new_run_folder(spark, "incoming-average"))
    return averages


def outgoing_average_ranked_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked mean outgoing weight per node from the raw lines, written as text."""
    ranked, _ = jobs.outgoing_average_ranked_job(tables.edge_lines(spark, folder),
                                                 new_run_folder(spark, "outgoing-average"))
    return ranked


def shortest_paths_to_target_job(spark: SparkSession, folder: str) -> DataFrame:
    """Routes to the most common destination of the raw lines, written as text."""
    paths, _ = jobs.shortest_paths_to_target_job(tables.edge_lines(spark, folder),
                                                 new_run_folder(spark, "shortest-paths"))
    return paths


def reachable_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Nodes reachable from the most common destination of the raw lines."""
    out = new_run_folder(spark, "reachable-count")
    return jobs.reachable_count_job(tables.edge_lines(spark, folder), quarantine_to=out)


def set_similarity_join_job(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Similar record pairs from the raw set lines, written as text."""
    pairs, _ = jobs.set_similarity_join_job(tables.set_lines(spark, folder),
                                            new_run_folder(spark, "set-similarity"), threshold)
    return pairs


def load_edge_files_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Load every edge file not loaded before into a typed edge table; a second run
    finds nothing new.  Returns the table."""
    loader = jobs.edge_loader(spark, new_run_folder(spark, "edge-table"))
    lines = tables.edge_lines(spark, folder)
    loader.load_lines(lines)
    loader.load_lines(lines)
    return loader.table(jobs.EDGE_SCHEMA)


def load_set_files_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Load every set-record file not loaded before into a typed record table."""
    loader = jobs.set_loader(spark, new_run_folder(spark, "record-table"))
    lines = tables.set_lines(spark, folder)
    loader.load_lines(lines)
    loader.load_lines(lines)
    return loader.table(jobs.RECORD_SCHEMA)
