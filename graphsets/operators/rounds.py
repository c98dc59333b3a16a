"""Round tables for iterative jobs.

Each round of an iterative operator is written as a Parquet table in the job's state
folder (under the session's checkpoint folder by default).  Writing cuts the lineage,
so plans do not grow with the number of rounds and a lost executor costs at most the
current round.  Every write goes to a fresh ``round=NNNNNN-<id>`` folder.

A job that was given a state folder also logs each finished round there, and a later run
with that folder goes on after the last one; a half-written round is not in the log and is
never read.  What the job was asked to do is logged as well, so a folder is not taken up
again for another question.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from graphsets.config import join_path, new_run_folder
from graphsets.sources.logs import append_log, read_log

_LOG_SCHEMA = "name string, number bigint, path string"
_PURPOSE = "purpose"


class OtherJobError(ValueError):
    """The state folder belongs to a job with other inputs or arguments."""


class RoundTables:
    """Versioned per-round tables under one folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None, label: str = "rounds"):
        self.spark = spark
        self.folder = folder or new_run_folder(spark, label)
        self._log = join_path(self.folder, f"_{label}_log") if folder else None
        self._written: dict[str, dict[int, str]] = {}
        self._schemas: dict[str, StructType] = {}
        if self._log:
            # One row per finished round.
            for name, number, path in read_log(spark, self._log, _LOG_SCHEMA).collect():
                self._written.setdefault(name, {})[number] = path

    def claim(self, purpose: str) -> None:
        """Say what the rounds are for.  Raises :class:`OtherJobError` if the folder holds the
        rounds of something else."""
        known = self._written.get(_PURPOSE, {}).get(0)
        if known is None:
            self._record(_PURPOSE, 0, purpose)
        elif known != purpose:
            raise OtherJobError(f"{self.folder} holds the state of another job: {known}, not {purpose}")

    def _record(self, name: str, number: int, path: str) -> None:
        if self._log:
            append_log(self.spark, self._log, _LOG_SCHEMA, [(name, number, path)])
        self._written.setdefault(name, {})[number] = path

    def latest(self, name: str = "round") -> int | None:
        """The number of the last finished round, if any."""
        return max(self._written.get(name, {}), default=None)

    def write(self, df: DataFrame, number: int, name: str = "round") -> DataFrame:
        """Write round ``number`` and return it read back from storage."""
        path = join_path(self.folder, f"{name}={number:06d}-{uuid.uuid4().hex[:8]}")
        df.write.mode("errorifexists").parquet(path)
        self._record(name, number, path)
        self._schemas[name] = df.schema
        return self.read(number, name)

    def write_measured(self, df: DataFrame, number: int, name: str = "round",
                       **measures: Column) -> tuple[DataFrame, dict]:
        """Write round ``number`` and take ``measures`` (aggregates by name) while writing,
        so no separate job is needed for them."""
        seen = Observation(f"{name}-{number}-{uuid.uuid4().hex[:6]}")
        back = self.write(df.observe(seen, *[m.alias(k) for k, m in measures.items()]), number, name)
        return back, seen.get

    def write_counted(self, df: DataFrame, number: int, name: str = "round") -> tuple[DataFrame, int]:
        """Write round ``number`` and count its rows while writing."""
        back, seen = self.write_measured(df, number, name, n=F.count(F.lit(1)))
        return back, int(seen["n"])

    def read(self, number: int, name: str = "round") -> DataFrame:
        return self._read(name, self._written[name][number])

    def read_all(self, name: str = "round") -> DataFrame:
        """All rounds of ``name`` as one scan, so small files pack into few tasks."""
        return self._read(name, *[path for _, path in sorted(self._written[name].items())])

    def _read(self, name: str, *paths: str) -> DataFrame:
        reader = self.spark.read
        if name in self._schemas:  # saves a look into the files
            reader = reader.schema(self._schemas[name])
        return reader.parquet(*paths)
