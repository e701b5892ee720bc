"""Sorting out the rows that a warehouse table would refuse, each with one reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions import utf8_bytes
from landfall.operators import joins

REASONS = ("missing", "too_wide", "repeated_key")


def counted_rows(built: DataFrame) -> DataFrame:
    """The distinct rows of ``built`` (NULLs equal) with ``_times``, how often each occurs."""
    return built.groupBy(*built.columns).agg(F.count(F.lit(1)).alias("_times"))


def with_reason(rows: DataFrame, key: str, required: tuple[str, ...], widths: dict[str, int]) -> DataFrame:
    """``rows`` with a column ``reason``, NULL where the table takes the row.

    The first reason that applies counts: ``missing``, a required column is NULL;
    ``too_wide``, a text has more UTF-8 bytes than its column; ``repeated_key``,
    another of the rows has the same key.  ``rows`` must be distinct and stored,
    as its keys are read once more to find the repeated ones.
    """
    keys = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    repeated = keys.where(F.col("_rows") > 1).select(key, F.lit(True).alias("_repeated"))
    missing, too_wide = F.lit(False), F.lit(False)
    for column in required:
        missing |= F.col(column).isNull()
    for column, width in widths.items():
        too_wide |= F.coalesce(utf8_bytes(column) > width, F.lit(False))
    reason = F.when(missing, "missing").when(too_wide, "too_wide").when(F.col("_repeated"), "repeated_key")
    return rows.join(joins.sized(repeated), key, "left").select(*rows.columns, reason.alias("reason"))
