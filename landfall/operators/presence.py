"""How many of a group's members are present, from their first and last days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def present_by_day(stays: DataFrame, group: str, first: str, last: str) -> DataFrame:
    """``(group, day, present)`` for each day on which a group's number of members may change.

    A stay counts from its ``first`` to its ``last`` day, both included, and without
    end if ``last`` is NULL.  The number holds until the group's next row.  Stays are
    never expanded to days: each adds one where it begins and takes one away behind
    its end.  These changes are summed per day before any running total, so even the
    busiest group has only one row a day there.
    """
    begins = F.struct(F.col(first).cast("long").alias("day"), F.lit(1).alias("change"))
    ends = F.struct((F.col(last).cast("long") + 1).alias("day"), F.lit(-1).alias("change"))
    changes = stays.select(group, F.explode(F.array(begins, ends)).alias("at")).where("at.day is not null")
    daily = changes.groupBy(group, F.col("at.day").alias("day")).agg(F.sum("at.change").alias("change"))
    running = Window.partitionBy(group).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(group, "day", F.sum("change").over(running).alias("present"))
