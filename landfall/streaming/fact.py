"""Streaming fact: arrivals cleaned and joined to fixed dimensions as they come.

The port and temperature dimensions are built before the stream starts and
joined to each micro-batch (a stream-static join, broadcast when their size
is proven small).  Fact ids continue from the highest id of the batches
already committed: each batch records its last id, so a batch run again after
a restart gets the same ids and replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from landfall.operators import joins
from landfall.operators.arrivals import USED_COLUMNS, clean_arrivals
from landfall.operators.keys import with_row_ids
from landfall.sources.raw import ARRIVAL_COLUMNS
from landfall.sources.scratch import remove_scratch, scratch_path
from landfall.streaming.common import BATCH_COLUMN, raw_stream, read_batches, run_available, version_path, write_batch

FACT_SCHEMA = "factid int, cicid int, city string, code string"
_LAST_IDS = "last_ids"
_LARGEST_FACT_ID = 2**31 - 1


def _last_id_before(spark: SparkSession, output_dir: str, batch_id: int) -> int:
    if batch_id == 0:
        return 0
    return spark.read.schema("last_id long").parquet(version_path(f"{output_dir}/{_LAST_IDS}", batch_id - 1)).first()[0]


def start_fact_stream(
    spark: SparkSession,
    source_dir: str,
    airportcode: DataFrame,
    temperature: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    *,
    temperature_keyed: bool = True,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append the fact rows of every arriving batch of raw arrival records."""
    ports = joins.ports_with_temperature(airportcode, temperature)
    bound = airportcode.count() if temperature_keyed else None
    ports = joins.sized(ports, row_bound=bound)
    raw = raw_stream(
        spark, source_dir, checkpoint_dir, ARRIVAL_COLUMNS, USED_COLUMNS, fmt=fmt, max_files_per_trigger=max_files_per_trigger, available_now=available_now)
    imm = clean_arrivals(raw)
    rows = imm.join(ports, imm["i94port"] == ports["code"], "inner").select(imm["cicid"], ports["city"], ports["code"])
    fact_dir = f"{output_dir}/fact"

    def sink(batch: DataFrame, batch_id: int) -> None:
        staged_path = scratch_path(spark, f"fact-batch-{batch_id}")
        try:
            number_and_write(batch, batch_id, staged_path)
        finally:
            remove_scratch(spark, staged_path)

    def number_and_write(batch: DataFrame, batch_id: int, staged_path: str) -> None:
        batch.write.parquet(staged_path)
        start = _last_id_before(spark, output_dir, batch_id) + 1
        staged = spark.read.parquet(staged_path)
        if start - 1 + staged.count() > _LARGEST_FACT_ID:
            raise OverflowError(f"fact ids of batch {batch_id} would pass {_LARGEST_FACT_ID}")
        numbered = with_row_ids(staged, "factid", start=start)
        write_batch(numbered.select("factid", "cicid", "city", "code"), fact_dir, batch_id)
        written = spark.read.parquet(f"{fact_dir}/{BATCH_COLUMN}={batch_id}").count()
        spark.createDataFrame([(start - 1 + written,)], "last_id long").write.mode("overwrite").parquet(
            version_path(f"{output_dir}/{_LAST_IDS}", batch_id)
        )

    writer = rows.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def fact_stream(
    spark: SparkSession,
    source_dir: str,
    airportcode: DataFrame,
    temperature: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    **kw,
) -> DataFrame:
    """Process every arrived file, then return all fact rows appended so far."""
    run_available(start_fact_stream(spark, source_dir, airportcode, temperature, output_dir, checkpoint_dir, **kw))
    return read_batches(spark, f"{output_dir}/fact", FACT_SCHEMA).select("factid", "cicid", "city", "code")
