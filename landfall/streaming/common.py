"""Shared pieces of the streaming jobs: sources, triggers and batch outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from landfall.sources.files import make_folder, names_in, publish_folder
from landfall.sources.raw import read_csv_columns, text_schema
from landfall.sources.scratch import fresh_folder

BATCH_COLUMN = "batch_id"
_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def start_landing(
    spark: SparkSession,
    source_dir: str,
    landed_dir: str,
    checkpoint_dir: str,
    columns: tuple[str, ...],
    required: tuple[str, ...],
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Turn CSV files that arrive in ``source_dir`` into Parquet files with ``columns``.

    The stream is one of file names only.  Each batch of files is read by the batch
    reader, so every file's columns are taken by its own header and a large file is
    split over tasks.  A file that lacks a required column fails its batch before
    any row is landed; other missing columns are NULL.  A batch appears whole or not
    at all, and a batch that is run again after a stop is not landed twice.
    """
    make_folder(spark, landed_dir)
    reader = spark.readStream.schema(_FILE_SCHEMA).format("binaryFile")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def land(batch: DataFrame, batch_id: int) -> None:
        name = f"batch-{batch_id}"
        if name in names_in(spark, landed_dir):
            return
        files = [row.path for row in batch.select("path").collect()]
        if files:
            unfinished = fresh_folder(landed_dir, f".{name}")
            read_csv_columns(spark, files, columns, required).write.parquet(unfinished)
            publish_folder(spark, unfinished, f"{landed_dir}/{name}")

    writer = reader.load(source_dir).select("path").writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(land)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def raw_stream(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    columns: tuple[str, ...],
    required: tuple[str, ...],
    *,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Raw files arriving in ``source_dir`` as a stream of text columns.

    CSV files are landed as Parquet first, by a stream of their own that keeps its
    files and progress beside ``checkpoint_dir`` (see :func:`start_landing`).  It has
    ended when this returns if only available files are wanted; else it runs on, and
    ``spark.streams`` tells if it fails.
    """
    reader = spark.readStream.schema(text_schema(columns)).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt != "csv":
        return reader.format(fmt).load(source_dir)
    beside = checkpoint_dir.rstrip("/")
    landing = start_landing(
        spark, source_dir, f"{beside}-landed", f"{beside}-landing", columns, required,
        max_files_per_trigger=max_files_per_trigger, available_now=available_now)
    if available_now:
        run_available(landing)
    return reader.parquet(f"{beside}-landed")


def write_batch(df: DataFrame, output_dir: str, batch_id: int) -> None:
    """Replace the output of one micro-batch, kept in its own partition folder."""
    df.write.mode("overwrite").parquet(f"{output_dir}/{BATCH_COLUMN}={batch_id}")


def version_path(folder: str, batch_id: int) -> str:
    """Where a batch keeps a result that only the next batch reads.

    Two places take turns, so a batch that is run again still finds the result of
    the one before it, and older ones don't pile up.
    """
    return f"{folder}/version={batch_id % 2}"


def read_batches(spark: SparkSession, output_dir: str, schema) -> DataFrame:
    """All rows written so far by a batch-partitioned streaming sink; none before its first batch."""
    if not names_in(spark, output_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(output_dir)


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with an ``availableNow`` trigger; raise its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
