"""Intermediate tables in the cluster's shared folder, and joins with sides of a checked size."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.sources.scratch import remove_scratch, scratch_path

BROADCAST_ROWS = 200_000
# Deletes a query's shuffle files when it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Tables staged by this process and not yet removed, in order.
_STAGED: list[str] = []


def staged(frame: DataFrame, label: str) -> DataFrame:
    """Write a frame once to the shared folder and read it back.

    Cuts the lineage: executors lost later cost no recomputation before this
    point, and several uses do not compute the frame again.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, label)
    frame.write.parquet(path)
    _STAGED.append(path)
    return spark.read.schema(frame.schema).parquet(path)


def staged_parts(spark: SparkSession, parts: Iterable[DataFrame], label: str) -> tuple[DataFrame, str]:
    """Write frames of one schema one after another as one table; returns it and its path.

    What a part shuffles is deleted once the part is written, so the disk holds
    the table and the shuffles of a single part.
    """
    path = scratch_path(spark, label)
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        for part in parts:
            part.write.mode("append").option("compression", "zstd").parquet(path)
    finally:
        spark.conf.unset(CLEANUP) if before is None else spark.conf.set(CLEANUP, before)
    _STAGED.append(path)
    return spark.read.schema(part.schema).parquet(path), path


def remove_staged(spark: SparkSession, path: str) -> None:
    """Delete a staged table that nothing reads any more."""
    remove_scratch(spark, path)
    _STAGED.remove(path)


def staged_tables() -> int:
    """How many staged tables there are, to remove later ones by."""
    return len(_STAGED)


def remove_earlier(frame: DataFrame, since: int) -> None:
    """Delete all tables staged after the first ``since``, except the last one.

    For jobs that store one result after another: call it when the latest is
    stored and nothing else reads the tables that led to it.
    """
    for path in _STAGED[since:-1]:
        remove_scratch(frame.sparkSession, path)
    del _STAGED[since:-1]


def sized(frame: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a staged frame of narrow rows for broadcast if it has at most ``limit`` rows."""
    return F.broadcast(frame) if frame.count() <= limit else frame
