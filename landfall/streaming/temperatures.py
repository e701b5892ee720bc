"""Streaming February statistics over readings that arrive late or repeated.

Readings are counted per ``(dt, city, reading)`` by a streaming aggregation:
copies in one batch are combined map-side before the shuffle, and the state
remembers every reading ever seen, so a copy arriving in a later batch only
updates a count.  A reading is new when its first and last sightings carry
the same batch timestamp (fixed per micro-batch and replayed unchanged).  No
watermark is used: a reading for an old month must still count whenever it
arrives.

The sink folds each batch's new readings into per-city partial statistics
(min, max, sum of hundredths, counts), keeps the latest two of them, and derives
the exact rounded mean from them.  A batch run again after a restart reads the
partials of the batch before it and rewrites its own, so nothing is doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.functions import exact_mean_2dp, reading_hundredths, rounded_reading
from landfall.operators.temperatures import FEBRUARY, UNITED_STATES, month_pattern
from landfall.sources.raw import TEMPERATURE_COLUMNS
from landfall.streaming.common import raw_stream, run_available, version_path

USED_COLUMNS = ("dt", "AverageTemperature", "City", "Country")
STATS_SCHEMA = "city string, min_temp double, avg_temp double, max_temp double"
PARTIALS_SCHEMA = (
    "city string, min_temp double, max_temp double, h_sum decimal(33,0), h_n long, nan long, pinf long, ninf long"
)


def _partials(readings: DataFrame) -> DataFrame:
    r = F.col("r")
    h = reading_hundredths(r)
    inf = F.lit(float("inf"))
    return readings.groupBy("city").agg(
        F.min(r).alias("min_temp"),
        F.max(r).alias("max_temp"),
        F.sum(h).alias("h_sum"),
        F.count(h).alias("h_n"),
        F.count_if(F.isnan(r)).alias("nan"),
        F.count_if(r == inf).alias("pinf"),
        F.count_if(r == -inf).alias("ninf"),
    )


def _merge(partials: DataFrame) -> DataFrame:
    """Partial statistics of several batches combined per city."""
    return partials.groupBy("city").agg(
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
        F.sum("h_sum").cast("decimal(33,0)").alias("h_sum"),
        *[F.sum(c).alias(c) for c in ("h_n", "nan", "pinf", "ninf")],
    )


def _previous(spark: SparkSession, partials_dir: str, batch_id: int) -> DataFrame | None:
    if batch_id == 0:
        return None
    return spark.read.schema(PARTIALS_SCHEMA).parquet(version_path(partials_dir, batch_id - 1))


def start_temperature_stats_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    *,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    raw = raw_stream(
        spark, source_dir, checkpoint_dir, TEMPERATURE_COLUMNS, USED_COLUMNS, fmt=fmt, max_files_per_trigger=max_files_per_trigger, available_now=available_now)
    sightings = (
        raw.where((F.col("Country") == F.lit(UNITED_STATES)) & F.col("dt").rlike(month_pattern(FEBRUARY)))
        .select(
            "dt",
            F.col("City").alias("city"),
            rounded_reading("AverageTemperature").alias("r"),
            F.current_timestamp().alias("seen"),
        )
        .groupBy("dt", "city", "r")
        .agg(F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"))
    )
    partials_dir = f"{output_dir}/partials"
    stats_dir = f"{output_dir}/stats"

    def sink(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("first_seen") == F.col("last_seen")).select("city", "r")
        merged = _partials(new)
        before = _previous(spark, partials_dir, batch_id)
        if before is not None:
            merged = _merge(before.unionByName(merged))
        merged.write.mode("overwrite").parquet(version_path(partials_dir, batch_id))
        current = spark.read.schema(PARTIALS_SCHEMA).parquet(version_path(partials_dir, batch_id))
        current.select(
            "city",
            "min_temp",
            exact_mean_2dp("h_sum", "h_n", "nan", "pinf", "ninf").alias("avg_temp"),
            "max_temp",
        ).write.mode("overwrite").parquet(stats_dir)

    writer = sightings.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def temperature_stats_stream(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str, **kw) -> DataFrame:
    """Process every arrived file, then return the current city statistics."""
    run_available(start_temperature_stats_stream(spark, source_dir, output_dir, checkpoint_dir, **kw))
    return spark.read.schema(STATS_SCHEMA).parquet(f"{output_dir}/stats")
