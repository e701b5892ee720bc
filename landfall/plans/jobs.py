"""Batch jobs: the three cleaning jobs, the cleaning stage, and the fact build.

Each cleaning job reads a raw input, runs its checks, and only then replaces
its Parquet dataset; a failing check raises and writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.operators import quality
from landfall.operators.arrivals import clean_arrivals as clean_arrival_rows
from landfall.plans.keychecks import arrival_key_checks
from landfall.operators.ports import parse_port_lines
from landfall.operators.temperatures import city_temperature_stats as temperature_stats
from landfall.plans.model import MODEL_SQL, Dimensions
from landfall.sources import RawInputs, read_raw_table, replace_dataset
from landfall.sources.raw import format_of
from landfall.sources.scratch import remove_scratch, scratch_path
from landfall.warehouse import Warehouse

DATASETS = ("immigration", "temperature", "airportcode")


def clean_arrivals_job(spark: SparkSession, source: str, output: str, fmt: str | None = None) -> None:
    """Raw arrivals to the immigration dataset at ``output``.

    Fails before writing when a raw cicid text repeats (a missing one counts as
    ``''``) or when two cleaned rows are identical.  Text files are parsed once:
    the checks and the write read a staged copy of the columns they use.
    """
    raw = read_raw_table(spark, source, fmt).select("cicid", "i94port", "i94mode", "visatype")
    staging = None if (fmt or format_of(source)) == "parquet" else scratch_path(spark, "raw-arrivals")
    try:
        if staging:
            raw.write.parquet(staging)
            raw = spark.read.parquet(staging)
        quality.require_passed(arrival_key_checks(spark, raw))
        replace_dataset(clean_arrival_rows(raw), output)
    finally:
        if staging:
            remove_scratch(spark, staging)


def city_temperature_stats_job(spark: SparkSession, source: str, output: str, fmt: str | None = None) -> None:
    """Raw temperatures to the February statistics dataset at ``output``."""
    replace_dataset(temperature_stats(read_raw_table(spark, source, fmt)), output)


def parse_port_codes_job(spark: SparkSession, source: str, output: str, fmt: str | None = None) -> None:
    """Raw listing lines to the airport-code dataset at ``output``."""
    replace_dataset(parse_port_lines(read_raw_table(spark, source, fmt)), output)


def clean_raw_files_job(spark: SparkSession, inputs: RawInputs, output_folder: str) -> DataFrame:
    """Run the three cleaning jobs in order; report the rows each wrote.

    A failing check stops the run: later datasets are not written and keep
    their earlier contents.  Returns ``(dataset, rows)``.
    """
    out = output_folder.rstrip("/")
    fa, ft, fp = inputs.formats
    clean_arrivals_job(spark, inputs.arrivals, f"{out}/immigration", fa)
    city_temperature_stats_job(spark, inputs.city_temperatures, f"{out}/temperature", ft)
    parse_port_codes_job(spark, inputs.port_lines, f"{out}/airportcode", fp)
    counts = [(d, spark.read.parquet(f"{out}/{d}").count()) for d in DATASETS]
    return spark.createDataFrame(counts, "dataset string, rows bigint")


def _written(spark: SparkSession, label: str, job, source: str) -> DataFrame:
    path = scratch_path(spark, label)
    job(spark, source, path)
    return spark.read.parquet(path)


def clean_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the arrivals of ``folder`` into a fresh dataset and read it back."""
    return _written(spark, "immigration", clean_arrivals_job, RawInputs.in_folder(folder).arrivals)


def city_temperature_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Write the February city statistics of ``folder`` and read them back."""
    return _written(spark, "temperature", city_temperature_stats_job, RawInputs.in_folder(folder).city_temperatures)


def parse_port_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the port listing of ``folder`` into a dataset and read it back."""
    return _written(spark, "airportcode", parse_port_codes_job, RawInputs.in_folder(folder).port_lines)


def clean_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning stage over ``folder``, writing into a fresh output folder."""
    return clean_raw_files_job(spark, RawInputs.in_folder(folder), scratch_path(spark, "cleaned"))


def overwrite_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Write the parsed ports twice to one place; the second write replaces the first."""
    ports = parse_port_lines(RawInputs.in_folder(folder).read_port_lines(spark))
    path = scratch_path(spark, "airportcode")
    replace_dataset(ports, path)
    replace_dataset(ports, path)
    return spark.read.parquet(path)


def build_fact_job(spark: SparkSession, dims: Dimensions, warehouse: Warehouse) -> None:
    """Append the fact rows of ``dims`` to the warehouse fact table with new ids."""
    warehouse.create_if_absent(["fact"])
    warehouse.append("fact", dims.fact(), key_column="factid")


def build_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact from ``folder`` into a new, empty fact table; return the table."""
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    build_fact_job(spark, Dimensions.from_folder(spark, folder), warehouse)
    return warehouse.read("fact")


def append_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Two separate appends of the fact rows to an empty fact table; return the table."""
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    warehouse.reset(["fact"])
    dims = Dimensions.from_folder(spark, folder)
    warehouse.append("fact", dims.fact(), key_column="factid")
    warehouse.append("fact", dims.fact(), key_column="factid")
    return warehouse.read("fact")


def _reload(spark: SparkSession, folder: str, table: str, job, source: str) -> DataFrame:
    staged = scratch_path(spark, table)
    job(spark, source, staged)
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    warehouse.reset([table])
    warehouse.reload_from_dataset(table, staged)
    return warehouse.read(table)


def reload_immigration(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the immigration table with the cleaned arrivals of ``folder``."""
    return _reload(spark, folder, "immigration", clean_arrivals_job, RawInputs.in_folder(folder).arrivals)


def reload_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the temperature table with the February statistics of ``folder``."""
    return _reload(
        spark, folder, "temperature", city_temperature_stats_job, RawInputs.in_folder(folder).city_temperatures
    )


def reload_airportcode(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the airportcode table with the parsed listing of ``folder``."""
    return _reload(spark, folder, "airportcode", parse_port_codes_job, RawInputs.in_folder(folder).port_lines)


CLEAN_RAW_FILES_SQL = MODEL_SQL + " UNION ALL ".join(
    f"SELECT '{d}' AS dataset, count(*)::BIGINT AS rows FROM {d}" for d in DATASETS
)
