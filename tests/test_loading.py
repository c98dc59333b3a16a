"""Incremental file loading and batch-merged tables."""

from __future__ import annotations

import os

from frames import rows_differ
from pyspark.sql import functions as F

from graphsets.operators import merges
from graphsets.plans import jobs
from graphsets.sources import edge_lines, set_lines


def test_files_load_once_in_any_grouping(spark, small, scratch_dir):
    lines = spark.read.parquet(os.path.join(small, "edge_lines.parquet"))
    files = sorted(r.file for r in lines.select("file").distinct().collect())
    loader = jobs.edge_loader(spark, scratch_dir)
    first = lines.where(F.col("file").isin(files[: max(1, len(files) // 2)]))
    assert loader.load_lines(first)
    loader.load_lines(lines)
    assert loader.load_lines(lines) == []
    got = loader.table(jobs.EDGE_SCHEMA).collect()
    assert rows_differ(got, edge_lines.parse_edge_lines(lines).collect()) is None
    bad = loader.quarantine().collect()
    assert rows_differ(bad, edge_lines.quarantine_edge_lines(lines).collect()) is None


def test_interrupted_run_leaves_no_duplicates(spark, small, scratch_dir):
    lines = spark.read.parquet(os.path.join(small, "set_lines.parquet"))
    loader = jobs.set_loader(spark, scratch_dir)
    # A run that wrote its rows but stopped before logging its files.
    set_lines.parse_set_lines(lines).write.parquet(os.path.join(loader.data_path, "run_id=stopped"))
    loader.load_lines(lines)
    got = loader.table(jobs.RECORD_SCHEMA).collect()
    assert rows_differ(got, set_lines.parse_set_lines(lines).collect()) is None


def test_snapshot_merge_in_chunks_equals_one_merge(spark, small, scratch_dir):
    feed = spark.read.parquet(os.path.join(small, "road_edges.parquet"))
    one = merges.merge_edge_batches(feed, os.path.join(scratch_dir, "one")).collect()
    chunked_dir = os.path.join(scratch_dir, "chunked")
    early = feed.where(F.col("batch_id") < 1000700)
    merges.merge_edge_batches(early, chunked_dir, batches_per_commit=300)
    chunked = merges.merge_edge_batches(feed, chunked_dir, batches_per_commit=400).collect()
    assert rows_differ(chunked, one) is None
    again = merges.merge_edge_batches(feed, chunked_dir).collect()
    assert rows_differ(again, one) is None


def test_summary_counts_each_batch_once(spark, small, scratch_dir):
    feed = spark.read.parquet(os.path.join(small, "road_edges.parquet"))
    merges.merge_summary_batches(feed.where(F.col("batch_id") < 1000500), scratch_dir)
    merges.merge_summary_batches(feed.where(F.col("batch_id") < 1000500), scratch_dir)
    got = merges.merge_summary_batches(feed, scratch_dir).collect()
    expected = feed.where("weight IS NOT NULL").groupBy(F.col("dst").alias("node")).agg(
        F.sum("weight").alias("weight_sum"), F.count("weight").alias("edge_count"),
        F.avg("weight").alias("avg_weight"), F.max("batch_id").alias("last_batch_id")).collect()
    assert rows_differ(got, expected) is None
