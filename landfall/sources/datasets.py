"""Parquet datasets replaced whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def replace_dataset(df: DataFrame, path: str) -> None:
    """Write ``df`` as the only contents of the Parquet dataset at ``path``.

    Writing again to the same place leaves exactly one copy: the old files are
    replaced, never appended to.  Spark's commit protocol makes task retries
    after a lost executor safe.
    """
    df.write.mode("overwrite").parquet(path)


def read_dataset(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet dataset, optionally with a fixed schema."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
