"""Texts of nearest spelling between two tables, without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MOST_EDITS = 2


def _one_deleted(text: Column) -> Column:
    """All texts that deleting one character gives."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda at: F.concat(F.substring(text, 1, at - 1), F.substring(text, at + 1, F.length(text))))


def deletion_keys(text: Column, edits: int = MOST_EDITS) -> Column:
    """The text and all texts with up to ``edits`` characters deleted, each once.

    Two texts that few edits turn into each other share such a key: leave out
    what was replaced from both, and what was inserted from one.
    """
    found = level = F.array(text)
    for _ in range(edits):
        level = F.array_distinct(F.flatten(F.transform(level, _one_deleted)))
        found = F.concat(found, level)
    return F.array_distinct(found)


def nearest_spellings(left: DataFrame, right: DataFrame, one: str, other: str, edits: int = MOST_EDITS) -> DataFrame:
    """Pairs of texts at the least edit distance from ``one``, if at most ``edits``: ``(one, other, distance)``.

    Texts are compared in lower case and without spaces and tabs around them.  Edits
    are insertions, deletions and replacements of one character.  Only texts that
    share a key are compared; ties are all returned.
    """
    def keyed(frame: DataFrame, name: str, as_name: str) -> DataFrame:
        plain = F.lower(F.btrim(F.col(name), F.lit(" \t")))
        texts = frame.select(F.col(name).alias(as_name), plain.alias(f"plain_{as_name}")).where(F.col(name).isNotNull()).distinct()
        return texts.withColumn("key", F.explode(F.transform(deletion_keys(F.col(f"plain_{as_name}"), edits), lambda text: F.xxhash64(text))))

    pairs = keyed(left, one, "one").join(keyed(right, other, "other"), "key").drop("key").distinct()
    distance = F.levenshtein("plain_one", "plain_other", edits)
    near = pairs.select("one", "other", distance.alias("distance")).where("distance >= 0")
    best = F.min("distance").over(Window.partitionBy("one"))
    return near.withColumn("best", best).where("distance = best").select(F.col("one").alias(one), F.col("other").alias(other), "distance")
