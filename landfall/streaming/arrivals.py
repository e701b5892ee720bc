"""Streaming arrivals: cleaning with a cross-batch key check, and port counts.

Both key checks of the batch job span all batches.  Records with the same raw
cicid text, and identical cleaned rows, have the same number, so one bit for each
number ever seen tells which numbers of a batch are new.  The bits take as much
space as the range of 32-bit numbers at most, however long the stream runs.  Only
where a number repeats are the records themselves compared, with those of all
earlier batches, before the batch's rows are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.functions import lenient_int
from landfall.operators.arrivals import AIR_MODE, USED_COLUMNS, filled
from landfall.operators.quality import QualityCheckError
from landfall.sources.raw import ARRIVAL_COLUMNS
from landfall.streaming.common import BATCH_COLUMN, raw_stream, read_batches, run_available, version_path, write_batch

CLEANED_FIELDS = (("cicid", "int"), ("i94port", "string"), ("visatype", "string"))
IMMIGRATION_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in CLEANED_FIELDS)
RECORDS_SCHEMA = f"text string, {IMMIGRATION_SCHEMA}, by_air boolean"
PORT_COUNTS_SCHEMA = "i94port string, arrivals bigint"
# Numbers seen, as the bits of blocks of 64 neighbours; ``repeated`` if the latest batch brought one of a block again.
SEEN_SCHEMA = "block long, bits long, repeated boolean"


def _text_number() -> Column:
    """A number that equal raw texts share: their integer, or a hash if they have none."""
    return F.coalesce(F.col("cicid").cast("long"), F.xxhash64("text"))


def _row_number() -> Column:
    """A number that equal cleaned rows share."""
    return F.coalesce(F.col("cicid").cast("long"), F.xxhash64("i94port", "visatype"))


def seen_numbers(records: DataFrame, before: DataFrame | None) -> DataFrame:
    """The blocks of numbers seen ``before`` and in new records."""
    both = F.when(F.col("by_air") & F.col("cicid").isNull(), F.array(_text_number(), _row_number())).otherwise(F.array(_text_number()))
    bit = F.expr("shiftleft(1L, cast(number & 63 AS int))")
    seen = records.select(F.explode(both).alias("number")).select(F.shiftright("number", 6).alias("block"), bit.alias("bits"))
    if before is not None:
        seen = before.select("block", "bits").unionAll(seen)
    merged = seen.groupBy("block").agg(F.bit_or("bits").alias("bits"), F.sum(F.bit_count("bits")).alias("n"))
    return merged.select("block", "bits", (F.col("n") > F.bit_count("bits")).alias("repeated"))


def sightings(records: DataFrame, blocks: DataFrame) -> DataFrame:
    """How often each raw text and each cleaned row with a number in ``blocks`` occurs."""
    # A raw text has no row fields, and a cleaned row has no text.
    text = F.struct(_text_number().alias("number"), "text", *[F.lit(None).cast(t).alias(c) for c, t in CLEANED_FIELDS])
    row = F.struct(_row_number().alias("number"), F.lit(None).cast("string").alias("text"), "cicid", "i94port", "visatype")
    entries = records.select(F.explode(F.when(F.col("by_air"), F.array(text, row)).otherwise(F.array(text))).alias("entry")).select("entry.*")
    found = entries.withColumn("block", F.shiftright("number", 6)).join(blocks, "block", "left_semi")
    return found.groupBy("text", "cicid", "i94port", "visatype").agg(F.count(F.lit(1)).alias("seen"))


def require_first_sightings(seen: DataFrame) -> None:
    """Fail on raw keys or cleaned rows counted more than once, with one example of each."""
    is_text = F.col("text").isNotNull()
    found = seen.where("seen > 1").agg(
        F.count_if(is_text).alias("texts"),
        F.min("text").alias("text"),
        F.count_if(~is_text).alias("rows"),
        F.min(F.when(~is_text, F.struct("cicid", "i94port", "visatype"))).alias("row"),
    ).first()
    failed = []
    if found["texts"]:
        failed.append({"table_name": "arrivals", "check_name": "unique", "column_name": "cicid", "observed": found["texts"], "example": found["text"]})
    if found["rows"]:
        failed.append({"table_name": "immigration", "check_name": "distinct_rows", "observed": found["rows"], "example": found["row"].asDict()})
    if failed:
        raise QualityCheckError(failed)


def start_clean_arrivals_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    *,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Clean arriving records into the batch-partitioned immigration dataset.

    What the key checks need of earlier batches is kept beside ``checkpoint_dir``.
    """
    raw = raw_stream(
        spark, source_dir, checkpoint_dir, ARRIVAL_COLUMNS, USED_COLUMNS, fmt=fmt, max_files_per_trigger=max_files_per_trigger, available_now=available_now)
    by_air = F.coalesce(lenient_int("i94mode") == F.lit(AIR_MODE), F.lit(False))
    records = filled(raw).select(F.col("cicid").alias("text"), lenient_int("cicid").alias("cicid"), "i94port", "visatype", by_air.alias("by_air"))
    beside = checkpoint_dir.rstrip("/")
    records_dir, seen_dir = f"{beside}-records", f"{beside}-seen"

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, records_dir, batch_id)
        new = spark.read.schema(RECORDS_SCHEMA).parquet(f"{records_dir}/{BATCH_COLUMN}={batch_id}")
        before = spark.read.schema(SEEN_SCHEMA).parquet(version_path(seen_dir, batch_id - 1)) if batch_id else None
        seen_numbers(new, before).write.mode("overwrite").parquet(version_path(seen_dir, batch_id))
        repeated = spark.read.schema(SEEN_SCHEMA).parquet(version_path(seen_dir, batch_id)).where("repeated")
        if not repeated.isEmpty():
            require_first_sightings(sightings(read_batches(spark, records_dir, RECORDS_SCHEMA), repeated))
        write_batch(new.where("by_air").select("cicid", "i94port", "visatype"), output_dir, batch_id)

    writer = records.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def clean_arrivals_stream(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str, **kw) -> DataFrame:
    """Process every arrived file, then return the immigration rows written so far."""
    run_available(start_clean_arrivals_stream(spark, source_dir, output_dir, checkpoint_dir, **kw))
    return read_batches(spark, output_dir, IMMIGRATION_SCHEMA).select("cicid", "i94port", "visatype")


def start_arrivals_per_port_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    *,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Running arrival counts per port; the sink replaces the whole small result."""
    raw = raw_stream(
        spark, source_dir, checkpoint_dir, ARRIVAL_COLUMNS, ("i94port",), fmt=fmt, max_files_per_trigger=max_files_per_trigger, available_now=available_now)
    counts = raw.groupBy("i94port").agg(F.count(F.lit(1)).alias("arrivals"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_dir)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def arrivals_per_port_stream(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str, **kw) -> DataFrame:
    """Process every arrived file, then return the current per-port totals."""
    run_available(start_arrivals_per_port_stream(spark, source_dir, output_dir, checkpoint_dir, **kw))
    return spark.read.schema(PORT_COUNTS_SCHEMA).parquet(output_dir)
