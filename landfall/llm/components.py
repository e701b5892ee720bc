"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.staging import remove_earlier, staged, staged_tables


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the node's smallest neighbour."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    moved = both.where("b > a").join(least, "a")
    return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Point every node and its smaller neighbours at the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def component_labels(links: DataFrame, first: str, second: str) -> DataFrame:
    """For every linked node that is not its component's smallest: ``node``, ``root``.

    Links are pairs of numbers in either order; repeated links and links of a
    node with itself are fine.  Each step combines before it shuffles and no
    node's neighbours are ever gathered in one place.  The number of steps grows
    with the logarithm of the component size.
    """
    one, other = F.col(first), F.col(second)
    current = links.where(one != other).select(F.greatest(one, other).alias("a"), F.least(one, other).alias("b"))
    before = staged_tables()
    current = staged(current.distinct(), "links")
    mark = None
    while True:
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark or not seen[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = seen
        current = staged(_small_star(_large_star(current)), "links")
        remove_earlier(current, before)
