"""Small raw inputs built in the tests; every value is made up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.sources.raw import ARRIVAL_COLUMNS, TEMPERATURE_COLUMNS

# (cicid, i94port, i94mode, visatype); all other arrival columns stay NULL.
ARRIVALS = [
    ("1.0", "NYC", "1.0", "B2"),
    ("2.0", "NYC", "1.0", None),
    ("3.0", "POM", "1.0", "WT"),
    ("4.0", "POO", "1.0", "F1"),
    ("5.0", "NYC", "3.0", "B2"),
    ("6.0", "NYC", None, "B2"),
    ("7.0", None, "1.0", "B1"),
    ("8.0", "X01", "1.0", "WB"),
    ("9.0", "WAS", "1.0", "B2"),
    ("10.0", "INT", "1.0", "B2"),
]

# (dt, AverageTemperature, City, Country, Latitude)
TEMPERATURES = [
    ("2000-02-01", "1.005", "New York", "United States", "40N"),
    ("2001-02-01", "-2.666", "New York", "United States", "40N"),
    ("2002-02-01", None, "New York", "United States", "40N"),
    ("2000-03-01", "9.0", "New York", "United States", "40N"),
    ("2000-02-01", "4.001", "Portland", "United States", "45N"),
    ("2000-02-01", "4.004", "Portland", "United States", "43N"),
    ("2001-02-01", "7.0", "Portland", "United States", "45N"),
    ("2000-02-01", "3.0", "Winston-Salem", "United States", "36N"),
    ("2000-02-01", "-5.0", "Toronto", "Canada", "44N"),
]

PORT_LINES = [
    "   'NYC'\t=\t'NEW YORK, NY   '",
    "   'POM'\t=\t'PORTLAND, ME   '",
    "   'POO'\t=\t'PORTLAND, OR   '",
    "   'WAS'\t=\t'WASHINGTON DC  '",
    "   'INT'\t=\t'WINSTON-SALEM, NC'",
    "   'AGA'\t=\t'AGANA, GU      '",
    "   'EGT'\t=\t'EAST GATE, DOCK 2, AZ'",
    "   'X01'\t=\t'No PORT Code (X01)'",
    "   'X02'\t=\t'Collapsed (NYC)'",
]


def arrivals_df(spark: SparkSession, rows=ARRIVALS) -> DataFrame:
    full = []
    for cicid, port, mode, visa in rows:
        values = dict.fromkeys(ARRIVAL_COLUMNS)
        values.update(cicid=cicid, i94port=port, i94mode=mode, visatype=visa)
        full.append(tuple(values[c] for c in ARRIVAL_COLUMNS))
    schema = ", ".join(f"`{c}` string" for c in ARRIVAL_COLUMNS)
    return spark.createDataFrame(full, schema)


def temperatures_df(spark: SparkSession, rows=TEMPERATURES) -> DataFrame:
    full = [(dt, t, "0.1", city, country, lat, "74W") for dt, t, city, country, lat in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in TEMPERATURE_COLUMNS))


def ports_df(spark: SparkSession, lines=PORT_LINES) -> DataFrame:
    return spark.createDataFrame([(v,) for v in lines], "value string")


def write_inputs(spark: SparkSession, folder: str, arrivals=ARRIVALS, temperatures=TEMPERATURES, ports=PORT_LINES) -> str:
    """Write the three raw inputs as Parquet tables in the conventional layout."""
    arrivals_df(spark, arrivals).write.parquet(f"{folder}/arrivals.parquet")
    temperatures_df(spark, temperatures).write.parquet(f"{folder}/city_temperatures.parquet")
    ports_df(spark, ports).write.parquet(f"{folder}/port_lines.parquet")
    return folder
