"""Commit logs: small append-only Parquet tables that say which writes are finished.

A job writes its rows first and then appends one line to its log; readers take only what the
log names.  So half-written folders are never read, and nothing has to be listed, renamed or
deleted.  Logs are read and written by Spark alone and work on any store that Spark can use.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The log at ``path``, without rows if nothing was ever logged there."""
    log = read_if_written(spark, path, schema)
    return spark.createDataFrame([], schema) if log is None else log


def read_if_written(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is none."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def append_log(spark: SparkSession, path: str, schema: str, rows: list[tuple]) -> None:
    """Add ``rows`` to the log at ``path``, all of them or none."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)
