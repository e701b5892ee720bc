"""Surrogate keys: distinct integers for the rows of staged Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_row_ids(df: DataFrame, name: str, start: int = 1, as_type: str = "int") -> DataFrame:
    """``df`` with a column of distinct ids from ``start`` on, one per row.

    ``df`` must be a scan of Parquet files (filters and projections on top are
    fine).  A row's id is its file's offset plus its index within that file.
    The offsets come from a table of one row per file (its highest row index
    plus one), summed in file order and broadcast: small by construction, and
    no row ever leaves its task.  File paths and row indexes belong to the
    data, not to how Spark splits or retries the scan, so the ids stay the
    same when tasks are rerun after a lost executor.  An unfiltered scan gets
    consecutive ids.  Casting to ``int`` fails rather than wraps in ANSI mode;
    callers check the range first.
    """
    tagged = df.withColumns(
        {"_lf_file": F.col("_metadata.file_path"), "_lf_row": F.col("_metadata.row_index")}
    )
    spans = tagged.groupBy("_lf_file").agg((F.max("_lf_row") + 1).alias("_lf_span"))
    before = Window.orderBy("_lf_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.select("_lf_file", F.coalesce(F.sum("_lf_span").over(before), F.lit(0)).alias("_lf_offset"))
    ids = (F.lit(start) + F.col("_lf_offset") + F.col("_lf_row")).cast(as_type)
    return tagged.join(F.broadcast(offsets), "_lf_file").select(ids.alias(name), *[F.col(c) for c in df.columns])
