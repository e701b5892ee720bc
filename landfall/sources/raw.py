"""Raw inputs: header CSV files read as text, text listings read as lines.

The cleaning jobs receive every raw column as a nullable string.  CSV files are
read with their header and no type inference; the port listing is read as one
row per line.  Raw tables that were already converted to Parquet (all-string
columns) are read as they are.
"""

from __future__ import annotations

import os
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.sources.csvsplit import csv_records

# Columns of a raw arrivals file, in file order.
ARRIVAL_COLUMNS = (
    "cicid", "_c0", "i94yr", "i94mon", "i94cit", "i94res", "i94port", "arrdate", "i94mode", "i94addr",
    "depdate", "i94bir", "i94visa", "count", "dtadfile", "visapost", "occup", "entdepa", "entdepd",
    "entdepu", "matflag", "biryear", "dtaddto", "gender", "insnum", "airline", "admnum", "fltno", "visatype",
)
# Columns of a raw city temperatures file, in file order.
TEMPERATURE_COLUMNS = (
    "dt", "AverageTemperature", "AverageTemperatureUncertainty", "City", "Country", "Latitude", "Longitude",
)


def text_schema(columns: tuple[str, ...]) -> T.StructType:
    """All-text schema for raw files, as a stream reader needs it up front."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


# How raw CSV files are read, in batch and as streams.  An unquoted empty field
# reads as the null marker and so as NULL, while a quoted empty field stays ''; no
# text field consists of a NUL alone.
CSV_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "multiLine": "true",
    "escape": '"',
    "nullValue": "\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


# File headers read at the same time.
HEADER_READERS = 16


def csv_headers(spark: SparkSession, path: str | list[str]) -> dict[tuple[str, ...], list[str]]:
    """The distinct headers of the CSV files at ``path``, each with its files.

    Only the start of each file is read.  A blank name becomes ``_c`` and its
    position.  Files without any line are left out.
    """

    def columns(file: str) -> tuple[str, ...]:
        return tuple(spark.read.options(**CSV_OPTIONS).csv(file).columns)

    files = [unquote(file) for file in spark.read.text(path).inputFiles()]
    found = defaultdict(list)
    with ThreadPoolExecutor(HEADER_READERS) as pool:
        for file, header in zip(files, pool.map(columns, files)):
            if header:
                found[header].append(file)
    return dict(found)


def _split_size(spark: SparkSession) -> int:
    """Bytes of a file that Spark gives to one task."""
    jvm = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils
    return jvm.byteStringAsBytes(spark.conf.get("spark.sql.files.maxPartitionBytes"))


def _read_alike(spark: SparkSession, files: list[str], header: tuple[str, ...]) -> DataFrame:
    """CSV files with one header; those larger than a task's share are split at record starts."""
    sizes = spark.read.format("binaryFile").load(files).select("path", "length")
    large = [row.path for row in sizes.where(F.col("length") > _split_size(spark)).collect()]
    schema = text_schema(header)
    if not large:
        return spark.read.options(**CSV_OPTIONS).schema(schema).csv(files)
    options = {**CSV_OPTIONS, "header": "false"}
    parsed = csv_records(spark, large).select(F.from_csv("record", F.lit(schema.toDDL()), options).alias("fields")).select("fields.*")
    small = [row.path for row in sizes.where(F.col("length") <= _split_size(spark)).collect()]
    return parsed.unionByName(spark.read.options(**CSV_OPTIONS).schema(schema).csv(small)) if small else parsed


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV as all-text columns, named as in the header.

    An empty unquoted field is NULL; a quoted empty field stays ``''``.  Fields
    may be quoted and hold commas, quotes or line breaks; large files are still
    read by many tasks.  Each file's columns are taken by its own header, so files
    may order them differently; a column that only some files have is an error.
    """
    headers = csv_headers(spark, path)
    if not headers:
        return spark.read.options(**CSV_OPTIONS).csv(path)
    return reduce(DataFrame.unionByName, [_read_alike(spark, files, header) for header, files in headers.items()])


def read_csv_columns(spark: SparkSession, files: list[str], columns: tuple[str, ...], required: tuple[str, ...]) -> DataFrame:
    """``columns`` of CSV files, each by its file's own header; a column that a file lacks is NULL there.

    Raises :class:`ValueError` if any file lacks a required column.
    """
    headers = csv_headers(spark, files)
    for header, found in headers.items():
        missing = [name for name in required if name not in header]
        if missing:
            raise ValueError(f"no columns {missing} in {found}")
    parts = [
        _read_alike(spark, found, header).select(*[F.col(f"`{name}`") if name in header else F.lit(None).cast("string").alias(name) for name in columns])
        for header, found in headers.items()
    ]
    return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], text_schema(columns)))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text listing as one ``value`` row per line feed, tabs, padding and carriage returns kept."""
    return spark.read.option("lineSep", "\n").text(path)


def read_raw_table(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read a raw input by format: ``csv``, ``text`` or ``parquet``.

    Without an explicit format the path's extension decides; Parquet is the
    default.  Every column of the result must be text.
    """
    fmt = fmt or format_of(path)
    if fmt == "csv":
        df = read_csv_text(spark, path)
    elif fmt == "text":
        df = read_text_lines(spark, path)
    elif fmt == "parquet":
        df = spark.read.parquet(path)
    else:
        raise ValueError(f"unsupported raw format {fmt!r} for {path}")
    not_text = [f.name for f in df.schema.fields if not isinstance(f.dataType, T.StringType)]
    if not_text:
        raise TypeError(f"raw input {path} has non-text columns: {not_text}")
    return df


def format_of(path: str) -> str:
    ext = os.path.splitext(path.rstrip("/"))[1].lower()
    return {".csv": "csv", ".txt": "text", ".text": "text"}.get(ext, "parquet")


# File names of the raw inputs in a folder, per layout, with their formats.
LAYOUTS = {
    "parquet": (("arrivals.parquet", "parquet"), ("city_temperatures.parquet", "parquet"), ("port_lines.parquet", "parquet")),
    "csv": (("arrivals.csv", "csv"), ("city_temperatures.csv", "csv"), ("port_lines.txt", "text")),
}


@dataclass(frozen=True)
class RawInputs:
    """Locations of the three raw inputs of a warehouse refresh.

    Each location is a file or a folder of files.  Formats default to the
    path's extension (see :func:`read_raw_table`).
    """

    arrivals: str
    city_temperatures: str
    port_lines: str
    formats: tuple[str | None, str | None, str | None] = (None, None, None)

    @classmethod
    def in_folder(cls, folder: str | RawInputs, layout: str = "parquet") -> RawInputs:
        """The conventional names in ``folder``: Parquet tables, or CSV files and a text listing.

        Inputs that are already located are returned as they are, so every report
        takes them in place of a folder.
        """
        if isinstance(folder, RawInputs):
            return folder
        folder = folder.rstrip("/")
        (a, fa), (t, ft), (p, fp) = LAYOUTS[layout]
        return cls(f"{folder}/{a}", f"{folder}/{t}", f"{folder}/{p}", (fa, ft, fp))

    def read_arrivals(self, spark: SparkSession) -> DataFrame:
        return read_raw_table(spark, self.arrivals, self.formats[0])

    def read_city_temperatures(self, spark: SparkSession) -> DataFrame:
        return read_raw_table(spark, self.city_temperatures, self.formats[1])

    def read_port_lines(self, spark: SparkSession) -> DataFrame:
        return read_raw_table(spark, self.port_lines, self.formats[2])
