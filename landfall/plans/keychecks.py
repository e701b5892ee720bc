"""The raw key checks of the arrivals cleaning, computed with one narrow shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators import joins, quality
from landfall.operators.arrivals import clean_arrivals, key_check_candidates, shared_integer_keys
from landfall.sources.scratch import scratch_path


def arrival_key_checks(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """Both key checks of the cleaning job, with exact counts, in one narrow shuffle.

    ``unique`` on arrivals.cicid (raw text, a missing key as ``''``) and
    ``distinct_rows`` on the cleaned rows.  Every row that can break either
    check shares its integer cicid with another row or has none, so the
    integer keys on several rows are found first (staged: usually none or a
    few, then broadcast) and both checks run on those rows only.
    """
    shared_path = scratch_path(spark, "shared-keys")
    shared_integer_keys(raw).write.parquet(shared_path)
    shared = joins.sized(spark.read.parquet(shared_path))
    candidates = key_check_candidates(raw, shared)
    texts = candidates.select(F.coalesce(F.col("cicid"), F.lit("")).alias("cicid"))
    return quality.unique_check(texts, "arrivals", "cicid").unionByName(
        quality.distinct_rows_check(clean_arrivals(candidates), "immigration")
    )
