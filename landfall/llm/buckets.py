"""Comparing all members of shared buckets in tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.staging import sized, staged

BLOCK_ROWS = 1024
GROUP_ROWS = 16_384


def in_blocks(entries: DataFrame) -> DataFrame:
    """Deal bucket entries (``key``, ``id``) so that all pairs of a bucket meet exactly once.

    A crowded bucket is cut into blocks by a hash of the id, and every two blocks
    (``one``, ``other``) meet in a comparison of their own; pairs of one block
    meet where both are equal.  ``block`` is the entry's own block, and ``group``
    bundles comparisons into tasks.  Ids that are alone in a bucket are left out.
    """
    sizes = entries.groupBy("key").count().where("count > 1")
    sizes = staged(sizes.select("key", "count", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks")), "buckets")
    rows = sizes.agg(F.sum(F.col("count") * F.col("blocks"))).first()[0] or 0
    met = entries.join(sized(sizes.drop("count")), "key")
    met = met.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    met = met.withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.withColumn("one", F.least("block", "partner")).withColumn("other", F.greatest("block", "partner"))
    return met.withColumn("group", F.pmod(F.xxhash64("key", "one", "other"), F.lit(rows // GROUP_ROWS + 1))).drop("blocks", "partner")
