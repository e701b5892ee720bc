"""The latest earlier row of another table (an as-of join)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.operators.joins import sized


def with_latest(rows: DataFrame, history: DataFrame, key: str, at: str, since: str, value: str) -> DataFrame:
    """``rows`` with ``since`` and ``value`` of the latest row of ``history`` at or before ``at``.

    Both frames have ``key``; ``history`` has one row for each key and ``since``.
    Rows whose key has only later history get NULLs, rows whose key has none are
    left out.  The search runs over each key's different times, not over its rows, so
    a key that holds a large share of all rows takes no more room than any other;
    the answers are joined back on key and time.
    """
    times = rows.select(key, F.col(at).alias("_at")).where(F.col("_at").isNotNull()).distinct()
    found = F.struct(F.col(since).alias("since"), F.col(value).alias("value"))
    known = history.select(key, F.col(since).alias("_at"), found.alias("_found"))
    asked = times.join(sized(history.select(key).distinct()), key, "left_semi").withColumn("_found", F.lit(None).cast(known.schema["_found"].dataType))
    # At equal times, history comes first and so counts.
    before = Window.partitionBy(key).orderBy("_at", F.col("_found").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = known.withColumn("_asked", F.lit(False)).unionByName(asked.withColumn("_asked", F.lit(True)))
    answers = both.withColumn("_found", F.last("_found", ignorenulls=True).over(before)).where("_asked").drop("_asked")
    answers = answers.select(F.col(key).alias("_key"), "_at", "_found")
    joined = rows.join(answers, (rows[key] == F.col("_key")) & (rows[at] == F.col("_at")))
    return joined.select(*[rows[name] for name in rows.columns], F.col("_found.since").alias(since), F.col("_found.value").alias(value))
