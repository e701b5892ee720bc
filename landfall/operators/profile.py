"""Missing-value profile: per column, placeholder values and real NULLs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions import is_placeholder_value

# Columns profiled per aggregation.  One aggregate over every column of a wide
# table generates a method too large for the JIT compiler; small groups stay
# compiled, and each group's scan reads only its own columns.
COLUMNS_PER_PASS = 8


def _profile_group(df: DataFrame, cols: list[str]) -> DataFrame:
    aggs = []
    for i, c in enumerate(cols):
        aggs.append(F.count_if(is_placeholder_value(F.col(c))).alias(f"_f{i}"))
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
    entries = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"_f{i}").alias("n_flagged"), F.col(f"_n{i}").alias("n_null"))
                for i, c in enumerate(cols)
            ]
        )
    ).alias("p")
    return df.agg(*aggs).select(entries).select(
        "p.column_name", F.col("p.n_flagged").cast("long").alias("n_flagged"), F.col("p.n_null").cast("long").alias("n_null")
    )


def profile_missing(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """``(column_name, n_flagged, n_null)`` for each column.

    ``n_flagged`` counts non-NULL values that contain ``NULL``, are empty or
    read as NaN; ``n_null`` counts NULLs.
    """
    cols = list(columns) if columns is not None else df.columns
    groups = [cols[i : i + COLUMNS_PER_PASS] for i in range(0, len(cols), COLUMNS_PER_PASS)]
    out = _profile_group(df, groups[0])
    for g in groups[1:]:
        out = out.unionByName(_profile_group(df, g))
    return out
