"""Readers for landed tables stored as Parquet, one ``<name>.parquet`` per table in a
folder.  Readers select only the columns a caller needs so that the scan prunes
everything else."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphsets.config import join_path

ROAD_EDGE_COLUMNS = ["edge_id", "src", "dst", "weight", "batch_id", "event_ts", "ingest_ts"]
BASKET_COLUMNS = ["record_id", "tokens", "batch_id", "loaded_at"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def road_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The landed edge feed: ``edge_id, src, dst, weight, batch_id, event_ts, ingest_ts``."""
    return read_table(spark, folder, "road_edges")


def basket_sets(spark: SparkSession, folder: str) -> DataFrame:
    """The landed basket feed: ``record_id, tokens, batch_id, loaded_at``."""
    return read_table(spark, folder, "basket_sets")


def title_words(spark: SparkSession, folder: str) -> DataFrame:
    """Titles as word arrays: ``record_id, words, lang, loaded_at``."""
    return read_table(spark, folder, "title_words")


def pair_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Requested basket pairs: ``check_id, id_a, id_b``."""
    return read_table(spark, folder, "pair_checks")


def probes(spark: SparkSession, folder: str) -> DataFrame:
    """Traversal requests: ``probe_id, kind ('target' | 'source'), node, issued_at``."""
    return read_table(spark, folder, "probes")


def edge_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw edge-list text already split into ``file, line_no, line`` rows."""
    return read_table(spark, folder, "edge_lines")


def set_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw set-record text already split into ``file, line_no, line`` rows."""
    return read_table(spark, folder, "set_lines")
