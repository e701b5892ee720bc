"""Arrival records: cleaning into the air-arrival dimension and its key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions import lenient_int

AIR_MODE = 1
# The only raw columns the immigration dimension is built from.
USED_COLUMNS = ("cicid", "i94port", "i94mode", "visatype")


def filled(raw: DataFrame, columns: tuple[str, ...] = USED_COLUMNS) -> DataFrame:
    """The used raw columns with every missing value replaced by ``''``.

    Selecting only the used columns lets the scan read nothing else.
    """
    return raw.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])


def clean_arrivals(raw: DataFrame, mode: int = AIR_MODE) -> DataFrame:
    """Raw arrivals to the immigration dimension ``(cicid, i94port, visatype)``.

    Missing values become ``''``; ``cicid`` and ``i94mode`` are read as numbers
    truncated to 32-bit integers (NULL when not a number); only rows of the
    given travel mode (1, air) are kept.  Port and visa class are kept exactly
    as given.  A NULL mode can never match, so that filter also reaches the
    Parquet scan.
    """
    return (
        raw.where(F.col("i94mode").isNotNull())
        .transform(filled)
        .where(lenient_int("i94mode") == F.lit(mode))
        .select(lenient_int("cicid").alias("cicid"), "i94port", "visatype")
    )


def delivered_arrivals(raw: DataFrame) -> DataFrame:
    """Raw records of every travel mode, cleaned as the air arrivals, with ``by_air``."""
    by_air = F.coalesce(lenient_int("i94mode") == F.lit(AIR_MODE), F.lit(False))
    return filled(raw).select(lenient_int("cicid").alias("cicid"), "i94port", "visatype", by_air.alias("by_air"))


def arrival_mode(raw: DataFrame) -> DataFrame:
    """Each raw record's travel mode as an integer (NULL when not a number)."""
    return raw.select(lenient_int("i94mode").alias("mode"))


def key_check_candidates(raw: DataFrame, shared_keys: DataFrame) -> DataFrame:
    """Raw rows that could break a key check: integer key shared or missing.

    Two rows with the same raw ``cicid`` text, or two identical cleaned rows,
    always have the same integer ``cicid`` (or none), so they are all among
    these rows.  ``shared_keys`` holds the integer keys on several rows
    (column ``_key``).  Rows without an integer key get one of their own beyond
    the integers, so that a shuffle join spreads them instead of gathering them.
    """
    number = lenient_int(F.coalesce(F.col("cicid"), F.lit(""))).cast("long")
    beyond = F.lit(2**32)
    keyed = raw.withColumn("_key", F.coalesce(number, beyond + F.monotonically_increasing_id()))
    shared = shared_keys.select(F.col("_key").cast("long").alias("_key"), F.lit(True).alias("_shared"))
    marked = keyed.join(shared, "_key", "left")
    return marked.where((F.col("_key") >= beyond) | F.col("_shared")).drop("_key", "_shared")


def shared_integer_keys(raw: DataFrame) -> DataFrame:
    """Integer ``cicid`` values on more than one raw row: ``(_key)``.

    One shuffle of a single integer column, combined map-side.
    """
    keys = raw.select(lenient_int(F.coalesce(F.col("cicid"), F.lit(""))).alias("_key")).where(
        F.col("_key").isNotNull()
    )
    return keys.groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_key")
