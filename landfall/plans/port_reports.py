"""Reports over the port-code listing and its match to temperature cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import normalized_city, state_name
from landfall.operators import ports as port_ops
from landfall.operators.temperatures import city_temperature_stats
from landfall.plans.model import MODEL_SQL
from landfall.sources import RawInputs


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return RawInputs.in_folder(folder).read_port_lines(spark)


def _airportcode(spark: SparkSession, folder: str) -> DataFrame:
    return port_ops.parse_port_lines(_lines(spark, folder))


def _temperature_cities(spark: SparkSession, folder: str) -> DataFrame:
    stats = city_temperature_stats(RawInputs.in_folder(folder).read_city_temperatures(spark))
    return stats.select("city")


def parse_port_codes_table(spark: SparkSession, folder: str) -> DataFrame:
    """The parsed listing ``(code, city, statename)`` (not written)."""
    return _airportcode(spark, folder)


PARSE_PORT_CODES_SQL = MODEL_SQL + "SELECT code, city, statename FROM airportcode"


def placeholder_port_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines the parser drops as placeholders, each with its marker."""
    return port_ops.placeholder_lines(_lines(spark, folder))


PLACEHOLDER_PORT_LINES_SQL = (
    "SELECT value, CASE WHEN contains(value, 'No PORT Code') THEN 'No PORT Code' ELSE 'Collapsed' END AS marker "
    "FROM port_lines WHERE contains(value, 'No PORT Code') OR contains(value, 'Collapsed')"
)


def ports_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed ports and distinct city names per state name (NULL as one group)."""
    return _airportcode(spark, folder).groupBy("statename").agg(
        F.count(F.lit(1)).alias("ports"), F.count_distinct("city").alias("cities")
    )


PORTS_PER_STATE_SQL = MODEL_SQL + (
    "SELECT statename, count(*)::BIGINT AS ports, count(DISTINCT city)::BIGINT AS cities "
    "FROM airportcode GROUP BY statename"
)


def ports_without_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed port rows whose city has no February statistics (exact text)."""
    ports = _airportcode(spark, folder)
    cities = _temperature_cities(spark, folder)
    return ports.join(cities, ports["city"] == cities["city"], "left_anti")


PORTS_WITHOUT_TEMPERATURE_SQL = MODEL_SQL + (
    "SELECT code, city, statename FROM airportcode a "
    "WHERE NOT EXISTS (SELECT 1 FROM temperature t WHERE t.city = a.city)"
)


def case_only_city_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Port cities missing the temperature cities only by case or outer blanks.

    One row per (port row, temperature city) pair that matches after both
    sides are lower-cased and stripped of surrounding spaces and tabs.
    """
    ports = _airportcode(spark, folder)
    cities = _temperature_cities(spark, folder)
    unmatched = ports.join(cities, ports["city"] == cities["city"], "left_anti")
    left = unmatched.select("code", "city", normalized_city("city").alias("_norm"))
    right = cities.select(F.col("city").alias("temperature_city"), normalized_city("city").alias("_norm"))
    return left.join(right, "_norm", "inner").select("code", "city", "temperature_city")


CASE_ONLY_CITY_MISMATCHES_SQL = MODEL_SQL + (
    "SELECT a.code, a.city, t.city AS temperature_city FROM airportcode a "
    "JOIN temperature t ON trim(lower(a.city), ' ' || chr(9)) = trim(lower(t.city), ' ' || chr(9)) "
    "WHERE NOT EXISTS (SELECT 1 FROM temperature t2 WHERE t2.city = a.city)"
)


def port_state_suffixes(spark: SparkSession, folder: str) -> DataFrame:
    """Text after the comma of ports that get no state name, with port counts.

    An audit of what the parser leaves without a state: DC, territories,
    foreign countries, notes such as ``CA#ARPT``; NULL stands for no comma.
    """
    lines = _lines(spark, folder)
    parsed = lines.where(~port_ops.is_placeholder_line("value")).select(
        port_ops.state_suffix("value").alias("suffix")
    )
    stateless = parsed.where(state_name(F.col("suffix")).isNull())
    return stateless.groupBy("suffix").agg(F.count(F.lit(1)).alias("ports"))


PORT_STATE_SUFFIXES_SQL = MODEL_SQL + (
    "SELECT state AS suffix, count(*)::BIGINT AS ports FROM parsed_ports p "
    "WHERE NOT EXISTS (SELECT 1 FROM state_names s WHERE s.abbr = p.state) GROUP BY state"
)
