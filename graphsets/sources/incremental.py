"""Loading newly arrived text files into a typed table, each file exactly once.

Layout under the table folder:

* ``data/run_id=<id>/``        typed rows appended by each run (Parquet);
* ``quarantine/run_id=<id>/``  the run's unreadable lines with file, line number, reason;
* ``_loaded_files/``           the log: one row per loaded file and the run that loaded it.

A run parses only files absent from the log, writes their rows and quarantine under
a new run id, and then appends those files to the log.  Readers see only runs named
in the log, so a run that stops before logging leaves no visible rows, and the next
run loads the same files again under a new id: no file is lost or loaded twice.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphsets.config import join_path
from graphsets.sources.logs import append_log, read_if_written, read_log
from graphsets.sources.text_lines import read_text_lines

_LOG_SCHEMA = "file string, run_id string, loaded_at double"

Parser = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


class IncrementalLoader:
    """Append-only typed table fed by text files.

    ``parse`` turns ``file, line_no, line`` rows into ``(typed_rows, quarantine)``.
    """

    def __init__(self, spark: SparkSession, folder: str, parse: Parser):
        self.spark = spark
        self.folder = folder
        self.parse = parse
        self.data_path = join_path(folder, "data")
        self.quarantine_path = join_path(folder, "quarantine")
        self.log_path = join_path(folder, "_loaded_files")

    def loaded_files(self) -> DataFrame:
        return read_log(self.spark, self.log_path, _LOG_SCHEMA)

    def load_lines(self, lines: DataFrame) -> list[str]:
        """Load the files of ``lines`` (``file, line_no, line``) not loaded before;
        returns the files loaded by this run."""
        new_files = lines.select("file").distinct() \
            .join(self.loaded_files().select("file"), "file", "left_anti")
        files = [r["file"] for r in new_files.collect()]
        if not files:
            return []
        run_id = f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
        todo = lines.join(new_files, "file", "left_semi")
        good, bad = self.parse(todo)
        good.write.parquet(join_path(self.data_path, f"run_id={run_id}"))
        bad.write.parquet(join_path(self.quarantine_path, f"run_id={run_id}"))
        now = time.time()
        append_log(self.spark, self.log_path, _LOG_SCHEMA, [(f, run_id, now) for f in files])
        return files

    def load_path(self, path: str) -> list[str]:
        """Load the text files under ``path`` that are not in the log yet."""
        return self.load_lines(read_text_lines(self.spark, path))

    def _committed(self, path: str, empty_schema: str) -> DataFrame:
        rows = read_if_written(self.spark, path)
        if rows is None:
            return self.spark.createDataFrame([], empty_schema)
        return rows.join(self.loaded_files().select("run_id").distinct(), "run_id", "left_semi").drop("run_id")

    def table(self, empty_schema: str) -> DataFrame:
        """The typed rows of every logged run."""
        return self._committed(self.data_path, empty_schema)

    def quarantine(self) -> DataFrame:
        """The quarantined lines of every logged run."""
        return self._committed(self.quarantine_path,
                               "file string, line_no bigint, line string, reason string")
