"""Data-quality checks that return a report, and a gate that enforces it.

Every check returns rows of ``(table_name, check_name, column_name, observed,
passed)``.  Column checks of one table share a single aggregation pass; key
checks need one grouping by the key, combined map-side first.  The report is
tiny (one row per check), so the gate may collect it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions import utf8_bytes

REPORT_COLUMNS = ("table_name", "check_name", "column_name", "observed", "passed")
REPORT_SCHEMA = "table_name string, check_name string, column_name string, observed bigint, passed boolean"


class QualityCheckError(RuntimeError):
    """Raised when a check fails; carries the failing report rows."""

    def __init__(self, failures: list[dict]):
        self.failures = failures
        detail = "; ".join(", ".join(f"{k}={v}" for k, v in f.items()) for f in failures)
        super().__init__(f"data quality check failed: {detail}")


def _passed(check: Column, observed: Column) -> Column:
    return F.when(check == F.lit("non_empty"), observed >= 1).otherwise(observed == 0)


def _report(df: DataFrame, table: str, items: list[tuple[str, str | None, Column]]) -> DataFrame:
    """One aggregation pass over ``df`` giving one report row per item."""
    if not items:
        return df.sparkSession.createDataFrame([], REPORT_SCHEMA)
    agg = df.agg(*[expr.cast("long").alias(f"_q{i}") for i, (_, _, expr) in enumerate(items)])
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(check).alias("check_name"),
                    F.lit(column).cast("string").alias("column_name"),
                    F.coalesce(F.col(f"_q{i}"), F.lit(0)).alias("observed"),
                )
                for i, (check, column, _) in enumerate(items)
            ]
        )
    ).alias("r")
    out = agg.select(rows).select(
        F.lit(table).alias("table_name"), "r.check_name", "r.column_name", F.col("r.observed").cast("long").alias("observed")
    )
    return out.withColumn("passed", _passed(F.col("check_name"), F.col("observed")))


def column_checks(
    df: DataFrame,
    table: str,
    *,
    non_empty: bool = False,
    required: Iterable[str] = (),
    widths: Mapping[str, int] | None = None,
) -> DataFrame:
    """Row count, NULLs in required columns and over-width values, in one pass.

    A width counts UTF-8 bytes; NULLs never count as over width.
    """
    items: list[tuple[str, str | None, Column]] = []
    if non_empty:
        items.append(("non_empty", None, F.count(F.lit(1))))
    return _report(df, table, items + column_items(required, widths or {}))


def column_items(required: Iterable[str], widths: Mapping[str, int]) -> list[tuple[str, str, Column]]:
    """The checks of single columns as aggregates of the rows that break them: ``(check, column, count)``."""
    missing = [("not_null", c, F.count_if(F.col(c).isNull())) for c in required]
    return missing + [("max_length", c, F.count_if(utf8_bytes(c) > F.lit(w))) for c, w in widths.items()]


def repeated_values(df: DataFrame, column: str | Column) -> DataFrame:
    """Values of ``column`` on more than one row, NULL as one value: ``(value, rows)``."""
    col = F.col(column) if isinstance(column, str) else column
    counts = df.groupBy(col.alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("rows") > 1)


def unique_check(df: DataFrame, table: str, column: str | Column, column_name: str | None = None) -> DataFrame:
    """``unique``: the number of distinct values (NULL included) on several rows."""
    name = column_name or (column if isinstance(column, str) else None)
    repeated = repeated_values(df, column)
    return _report(repeated, table, [("unique", name, F.count(F.lit(1)))])


def primary_key_check(df: DataFrame, table: str, key: str) -> DataFrame:
    """``primary_key``: NULL keys plus distinct non-NULL keys on several rows."""
    counts = df.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    observed = F.sum(F.when(F.col("k").isNull(), F.col("n")).otherwise(F.when(F.col("n") > 1, F.lit(1)).otherwise(0)))
    return _report(counts, table, [("primary_key", key, observed)])


def distinct_rows_check(df: DataFrame, table: str) -> DataFrame:
    """``distinct_rows``: rows minus distinct rows, NULLs equal to NULLs."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return _report(groups, table, [("distinct_rows", None, F.sum(F.col("_n") - 1))])


def failures(report: DataFrame) -> list[dict]:
    """The failing rows of a report, collected (a report is a handful of rows)."""
    return [r.asDict() for r in report.where(~F.col("passed")).collect()]


def require_passed(report: DataFrame) -> None:
    """Raise :class:`QualityCheckError` when any row of ``report`` failed."""
    failed = failures(report)
    if failed:
        raise QualityCheckError(failed)
