"""Session-level settings shared by the iterative and stateful operators.

Iterative operators (traversals, connected components, ranking) cut their lineage by
writing each round as a table under the session's checkpoint folder, so a lost
executor costs at most one round and a stopped job can resume.  The folder is read
from the session (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``); it
must be a folder every executor can reach.  Only a local-mode session with no such
setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings the library is designed for.  Adaptive execution re-plans joins at
#: runtime: it broadcasts a join side only after measuring that it is small, splits
#: skewed shuffle partitions, and coalesces tiny ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "graphsets",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    Command-line jobs use this; library functions always take the caller's session.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for round tables and job state.

    Uses the session's checkpoint directory.  When none is set and the session runs
    in local mode, a fresh temporary folder is registered; on a cluster a missing
    setting is an error, because a machine-local folder would not survive the loss
    of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="graphsets-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder shared by all executors; iterative "
        "operators write their round tables there.")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of one job."""
    return join_path(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def join_path(base: str, *parts: str) -> str:
    """Join path segments without touching URI schemes (``hdfs://``, ``s3a://``)."""
    out = base.rstrip("/")
    for part in parts:
        out = out + "/" + part.strip("/")
    return out


def local_path(path: str) -> str | None:
    """The local file-system path for ``path`` if it is local, else None."""
    if path.startswith("file:"):
        return path[len("file:"):].lstrip("/") and "/" + path[len("file:"):].lstrip("/")
    if "://" in path:
        return None
    return os.path.abspath(path)
