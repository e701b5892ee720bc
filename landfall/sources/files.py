"""Small files and folder listings through Hadoop's file systems, so that every path Spark reads works."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    """A path and its file system, as Java objects."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it does not exist."""
    path, system = _located(spark, folder)
    return sorted(entry.getPath().getName() for entry in system.listStatus(path)) if system.exists(path) else []


def read_small_text(spark: SparkSession, path: str) -> str:
    """A whole small file as text."""
    located, system = _located(spark, path)
    stream = system.open(located)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def publish_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Make a small file appear whole at a path that is still free.

    It is written under another name and renamed, so no reader ever finds a part
    of it.  Raises :class:`FileExistsError` if the path is taken.
    """
    folder, _, name = path.rpartition("/")
    unfinished = f"{folder}/.{name}-{uuid.uuid4().hex}"
    source, system = _located(spark, unfinished)
    target, _ = _located(spark, path)
    stream = system.create(source, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if system.exists(target) or not system.rename(source, target):
        system.delete(source, False)
        raise FileExistsError(path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they are absent."""
    located, system = _located(spark, path)
    system.mkdirs(located)


def publish_folder(spark: SparkSession, made: str, path: str) -> None:
    """Make a written folder appear whole at a path that is still free."""
    source, system = _located(spark, made)
    target, _ = _located(spark, path)
    if system.exists(target) or not system.rename(source, target):
        raise FileExistsError(path)
