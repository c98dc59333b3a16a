"""Tables kept current by merging load batches into them.

Without a transactional table format, a merge writes the next version of the table
to a fresh folder and then appends the merged batch ids, with that folder, to a
commit log.  The current table is the version named by the newest log entry, so:

* a batch already in the log is skipped, which makes re-merging a no-op;
* a run that stops before its log entry leaves an unreferenced folder and no change,
  and the next run starts again at the first batch not in the log;
* nothing is deleted; old versions stay readable until the owner removes them.

With Delta Lake or Apache Iceberg available, the same merges are one ``MERGE INTO``.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphsets.config import join_path
from graphsets.sources.logs import append_log, read_log

_LOG_SCHEMA = "version bigint, path string, batch_id bigint, committed_at double"


class MergedTable:
    """A folder holding table versions and a commit log of merged batches."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.log_path = join_path(folder, "_commits")

    def log(self) -> DataFrame:
        return read_log(self.spark, self.log_path, _LOG_SCHEMA)

    def merged_batches(self) -> DataFrame:
        return self.log().select("batch_id").distinct()

    def current(self) -> DataFrame | None:
        """The newest committed version, or None before the first merge."""
        top = self.log().orderBy(F.col("version").desc()).select("version", "path").limit(1).collect()
        if not top:
            return None
        return self.spark.read.parquet(top[0]["path"])

    def commit(self, table: DataFrame, batch_ids: list[int]) -> DataFrame:
        """Write ``table`` as the next version and log ``batch_ids`` as merged."""
        last = self.log().agg(F.max("version")).collect()[0][0]
        version = 0 if last is None else last + 1
        path = join_path(self.folder, f"version={version:06d}-{uuid.uuid4().hex[:8]}")
        table.write.mode("errorifexists").parquet(path)
        now = time.time()
        append_log(self.spark, self.log_path, _LOG_SCHEMA, [(version, path, int(b), now) for b in batch_ids])
        return self.spark.read.parquet(path)


def pending_batches(feed: DataFrame, table: MergedTable, batch_col: str = "batch_id") -> list[int]:
    """Batch ids of ``feed`` not yet merged, ascending.  One row per batch."""
    todo = feed.select(F.col(batch_col).alias("batch_id")).distinct() \
        .join(table.merged_batches(), "batch_id", "left_anti").orderBy("batch_id")
    return [r["batch_id"] for r in todo.collect()]


def _chunks(ids: list[int], size: int | None):
    if not size:
        yield ids
        return
    for i in range(0, len(ids), size):
        yield ids[i:i + size]


# ---------------------------------------------------------------- edge snapshot

SNAPSHOT_COLUMNS = ["edge_id", "src", "dst", "weight", "event_ts", "ingest_ts"]


def latest_per_edge(rows: DataFrame) -> DataFrame:
    """One row per non-NULL ``edge_id``: greatest ``ingest_ts``, then greatest
    ``event_ts``, then greatest weight (NULL lowest), then smallest ``src`` and ``dst``.
    ``max_by`` over a struct key is an ordinary partial aggregate."""
    order = F.struct(F.col("ingest_ts"), F.col("event_ts"), F.col("weight"),
                     (-F.col("src")).alias("nsrc"), (-F.col("dst")).alias("ndst"))
    row = F.struct(*[F.col(c) for c in SNAPSHOT_COLUMNS[1:]])
    return rows.where(F.col("edge_id").isNotNull()) \
        .groupBy("edge_id").agg(F.max_by(row, order).alias("r")) \
        .select("edge_id", *[F.col(f"r.{c}").alias(c) for c in SNAPSHOT_COLUMNS[1:]])


def merge_edge_batches(feed: DataFrame, folder: str, batches_per_commit: int | None = None,
                       batch_col: str = "batch_id") -> DataFrame:
    """Merge every not-yet-merged batch of ``feed`` into the edge snapshot at
    ``folder``, in ascending batch order, ``batches_per_commit`` batches per commit
    (all at once by default).  Returns the current snapshot."""
    spark = feed.sparkSession
    table = MergedTable(spark, folder)
    current = table.current()
    for ids in _chunks(pending_batches(feed, table, batch_col), batches_per_commit):
        if not ids:
            break
        batch = feed.where(F.col(batch_col).isin(ids)).select(*SNAPSHOT_COLUMNS)
        combined = batch if current is None else current.select(*SNAPSHOT_COLUMNS).unionByName(batch)
        current = table.commit(latest_per_edge(combined), ids)
    if current is None:
        return spark.createDataFrame([], feed.select(*SNAPSHOT_COLUMNS).schema)
    return current


# ----------------------------------------------------------- node weight summary

SUMMARY_COLUMNS = ["node", "weight_sum", "edge_count", "avg_weight", "last_batch_id"]


def _summarise(rows: DataFrame, batch_col: str) -> DataFrame:
    return rows.where(F.col("weight").isNotNull()).groupBy(F.col("dst").alias("node")).agg(
        F.sum("weight").alias("weight_sum"), F.count("weight").alias("edge_count"),
        F.max(batch_col).alias("last_batch_id"))


def merge_summary_batches(feed: DataFrame, folder: str, batches_per_commit: int | None = None,
                          batch_col: str = "batch_id") -> DataFrame:
    """Merge every not-yet-merged batch of ``feed`` into the incoming-weight summary at
    ``folder`` (sums and counts add up, ``last_batch_id`` is the greatest contributing
    batch).  A batch in the commit log is never counted twice."""
    spark = feed.sparkSession
    table = MergedTable(spark, folder)
    current = table.current()
    for ids in _chunks(pending_batches(feed, table, batch_col), batches_per_commit):
        if not ids:
            break
        delta = _summarise(feed.where(F.col(batch_col).isin(ids)), batch_col)
        parts = delta if current is None else \
            current.select("node", "weight_sum", "edge_count", "last_batch_id").unionByName(delta)
        merged = parts.groupBy("node").agg(
            F.sum("weight_sum").alias("weight_sum"),
            F.sum("edge_count").cast("bigint").alias("edge_count"),
            F.max("last_batch_id").alias("last_batch_id"))
        merged = merged.select("node", "weight_sum", "edge_count",
                               (F.col("weight_sum") / F.col("edge_count")).alias("avg_weight"),
                               "last_batch_id")
        current = table.commit(merged, ids)
    if current is None:
        return spark.createDataFrame([], "node bigint, weight_sum double, edge_count bigint, "
                                         "avg_weight double, last_batch_id bigint")
    return current.select(*SUMMARY_COLUMNS)
