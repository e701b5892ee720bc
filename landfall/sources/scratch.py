"""Scratch locations for staged data, kept in the shared checkpoint folder.

Jobs that stage intermediate tables (checked before they are published, or cut
from a long lineage) write them under the session's checkpoint directory, the
folder a cluster shares across executors.  A machine-local temporary folder is
used only for a local session that has no checkpoint directory configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; set one only for local sessions."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="landfall-checkpoints-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "no checkpoint directory: set spark.checkpoint.dir to a folder shared by the cluster"
    )


# Scratch locations handed out by this process; only these may be removed.
_MADE: set[str] = set()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique location for one run's staged data."""
    return fresh_folder(f"{checkpoint_root(spark)}/landfall", label)


def fresh_folder(parent: str, label: str) -> str:
    """A unique location under ``parent`` that nothing else uses; this process may remove it again."""
    path = f"{parent}/{label}-{uuid.uuid4().hex}"
    _MADE.add(path)
    return path


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a location that :func:`scratch_path` or :func:`fresh_folder` gave out in this process.

    Staged copies can be as large as the tables they feed, so a job removes
    them once the load that used them is done.  Any other path is refused.
    """
    if path not in _MADE:
        raise ValueError(f"not a scratch location of this run: {path}")
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)
    _MADE.discard(path)
