"""Text files as numbered lines, and text folders written in a global order.

Reading keeps each line's file and 1-based line number, which the quarantine
outputs report.  Numbering is distributed: every file split is read by one task in
order, so a line's number is its offset within the split plus the line counts of
the earlier splits of the same file.  Only the per-split counts (one row per split)
are combined, never the lines themselves.

Written text folders are versioned: each write goes to a new ``v-<time>-<id>``
sub-folder and is then logged, and readers take the newest one in the log.  A newer write
therefore replaces the output without anything being deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphsets.config import join_path
from graphsets.sources.logs import append_log, read_log

_LOG_SCHEMA = "path string"

_ROW_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the row index in its low 33 bits


def _split_numbered(df: DataFrame, order_file: str) -> DataFrame:
    """Add ``_pos``: the 0-based position of each row in (file, split start, row) order,
    counted from the start of its file or, with ``order_file='__all__'``, of the folder."""
    tagged = df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    splits = tagged.groupBy("_file", "_block").agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    if order_file == "__all__":
        w = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    else:
        w = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file split: the window runs over a table bounded by the split count.
    offsets = splits.select("_file", "_block", "_first",
                            F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    return tagged.join(offsets, ["_file", "_block"]) \
        .withColumn("_pos", F.col("_offset") + (F.col("_mid") - F.col("_first")))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` as ``file, line_no, line``."""
    raw = spark.read.text(path)
    numbered = _split_numbered(raw, order_file="per_file")
    return numbered.select(
        F.col("_file").alias("file"),
        (F.col("_pos") + 1).alias("line_no"),
        F.col("value").alias("line"),
    )


def new_version() -> str:
    """A folder name that sorts after those given before, also within a second."""
    now = time.time_ns()
    second = time.strftime("%Y%m%dT%H%M%S", time.gmtime(now // 10**9))
    return f"v-{second}.{now % 10**9:09d}-{uuid.uuid4().hex[:8]}"


def write_text_folder(lines: DataFrame, path: str, line_col: str = "line") -> str:
    """Write one text line per row, in the DataFrame's order, to a new version folder
    under ``path``; returns that folder.  ``lines`` should be globally sorted
    (``orderBy``), which range-partitions it so that file-name order is line order."""
    out = join_path(path, new_version())
    lines.select(F.col(line_col).alias("value")).write.mode("errorifexists").text(out)
    append_log(lines.sparkSession, join_path(path, "_versions"), _LOG_SCHEMA, [(out,)])
    return out


def latest_text_folder(spark: SparkSession, path: str) -> str | None:
    """The newest finished version folder written by :func:`write_text_folder`."""
    return read_log(spark, join_path(path, "_versions"), _LOG_SCHEMA).agg(F.max("path")).first()[0]


def read_numbered_folder(spark: SparkSession, folder: str) -> DataFrame:
    """A written text folder read back as ``line_no, line``: ``line_no`` is the 1-based
    position in folder order (files by name, lines in file order)."""
    raw = spark.read.text(folder)
    numbered = _split_numbered(raw, order_file="__all__")
    return numbered.select((F.col("_pos") + 1).alias("line_no"), F.col("value").alias("line"))
