"""Small profiles of a table's columns that can be stored and combined.

A profile holds one sketch of the frequent values and one of the number of
different values for each column.  Both have a bounded size and can be merged, so
the profile of many deliveries comes from their stored profiles alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Values tracked per column: counts are off by less than 0.05 % of the rows.
TRACKED_VALUES = 8192
# Buckets of the distinct counts, as a power of two: a standard error of 0.8 %.
DISTINCT_BITS = 14
FREQUENT_SHARE = 0.01


def column_profiles(rows: DataFrame, delivery: str, columns: list[str]) -> DataFrame:
    """One row per delivery and column: ``(delivery, column_name, rows, frequent, different)``.

    Texts are told apart exactly, and NULL from the empty text.
    """
    def marked(name: str):
        return F.coalesce(F.concat(F.lit("="), F.col(f"`{name}`")), F.lit(""))

    sketches = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.call_function("approx_top_k_accumulate", marked(name), F.lit(TRACKED_VALUES)).alias("frequent"),
            F.hll_sketch_agg(F.col(f"`{name}`"), DISTINCT_BITS).alias("different"),
        )
        for name in columns
    ]
    profiled = rows.groupBy(F.col(f"`{delivery}`").alias("delivery")).agg(F.count(F.lit(1)).alias("rows"), F.array(*sketches).alias("sketches"))
    return profiled.select("delivery", "rows", F.inline("sketches"))


def frequent_values(profiles: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """Values that more than ``share`` of all profiled rows hold: ``(column_name, value, occurrences, distinct_values)``.

    A value is listed from 95 % of the share on, so that none is missed by an error
    of the sketch.
    """
    most = int(1.2 / share)
    merged = profiles.groupBy("column_name").agg(
        F.sum("rows").alias("rows"),
        F.call_function("approx_top_k_estimate", F.call_function("approx_top_k_combine", F.col("frequent"), F.lit(TRACKED_VALUES)), F.lit(most)).alias("found"),
        F.hll_sketch_estimate(F.hll_union_agg("different")).alias("distinct_values"),
    )
    each = merged.select("column_name", "rows", "distinct_values", F.inline("found"))
    value = F.when(F.col("item") != "", F.substring("item", 2, 2**31 - 1))
    return each.where(F.col("count") >= F.lit(0.95 * share) * F.col("rows")).select(
        "column_name", value.alias("value"), F.col("count").alias("occurrences"), "distinct_values")
