"""The warehouse model built lazily from the raw inputs.

``Dimensions`` holds the three cleaned dimensions as DataFrames (nothing runs
until an action) and derives the fact rows from them.  ``MODEL_SQL`` states
the same rules in DuckDB SQL over the raw tables; the reports' reference SQL
starts from it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from landfall.functions import STATE_NAMES
from landfall.operators import joins
from landfall.operators.arrivals import clean_arrivals
from landfall.operators.ports import parse_port_lines
from landfall.operators.temperatures import city_temperature_stats
from landfall.sources import RawInputs


@dataclass(frozen=True)
class Dimensions:
    """The three dimension tables, and where they came from."""

    immigration: DataFrame
    temperature: DataFrame
    airportcode: DataFrame
    # True when temperature holds one row per city (built by the statistics).
    temperature_keyed: bool = True

    @classmethod
    def from_raw(cls, spark: SparkSession, inputs: RawInputs) -> Dimensions:
        return cls(
            immigration=clean_arrivals(inputs.read_arrivals(spark)),
            temperature=city_temperature_stats(inputs.read_city_temperatures(spark)),
            airportcode=parse_port_lines(inputs.read_port_lines(spark)),
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Dimensions:
        return cls.from_raw(spark, RawInputs.in_folder(folder))

    def fact(self) -> DataFrame:
        """Fact rows ``(cicid, city, code)`` without fact ids."""
        return joins.fact_rows(
            self.immigration, self.airportcode, self.temperature, temperature_keyed=self.temperature_keyed
        )

    def fact_with(self, extra: list[str]) -> DataFrame:
        """Fact rows with more columns carried from each row's arrival."""
        return joins.fact_rows(
            self.immigration, self.airportcode, self.temperature,
            temperature_keyed=self.temperature_keyed, extra=extra,
        )

    def tables(self) -> dict[str, DataFrame]:
        return {"immigration": self.immigration, "temperature": self.temperature, "airportcode": self.airportcode}


def _duckdb_title_case(x: str) -> str:
    return f"array_to_string(list_transform(string_split({x}, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ')"


_STATE_VALUES = ", ".join(f"('{k}', '{v}')" for k, v in STATE_NAMES.items())
_LENIENT_INT = "try_cast(trunc(try_cast(trim({x}) AS DOUBLE)) AS INTEGER)"
_READING = (
    "CASE WHEN isnan(try_cast(trim(AverageTemperature) AS DOUBLE)) "
    "OR isinf(try_cast(trim(AverageTemperature) AS DOUBLE)) "
    "THEN try_cast(trim(AverageTemperature) AS DOUBLE) "
    "ELSE round(try_cast(trim(AverageTemperature) AS DECIMAL(18,9)), 2)::DOUBLE END"
)
_BODY = "string_split(value, '=')[2]"

# DuckDB statement of the model over the raw tables arrivals, city_temperatures
# and port_lines: CTEs immigration, airportcode, readings, temperature, fact.
MODEL_SQL = f"""
WITH immigration AS (
  SELECT {_LENIENT_INT.format(x="coalesce(cicid, '')")} AS cicid,
         coalesce(i94port, '') AS i94port,
         coalesce(visatype, '') AS visatype
  FROM arrivals
  WHERE {_LENIENT_INT.format(x="coalesce(i94mode, '')")} = 1
),
state_names(abbr, name) AS (VALUES {_STATE_VALUES}),
parsed_ports AS (
  SELECT translate(string_split(value, '=')[1], chr(39) || ' ' || chr(9), '') AS code,
         {_duckdb_title_case(f"lower(translate(string_split({_BODY}, ',')[1], chr(39) || chr(9), ''))")} AS city,
         translate(string_split({_BODY}, ',')[2], chr(39) || ' ', '') AS state
  FROM port_lines
  WHERE NOT contains(value, 'No PORT Code') AND NOT contains(value, 'Collapsed')
),
airportcode AS (
  SELECT p.code, p.city, s.name AS statename
  FROM parsed_ports p LEFT JOIN state_names s ON p.state = s.abbr
),
readings AS (
  SELECT DISTINCT dt, City AS city, {_READING} AS r
  FROM city_temperatures
  WHERE Country = 'United States' AND regexp_matches(dt, '\\d{{4}}-02-\\d{{2}}')
),
temperature AS (
  SELECT city, min(r) AS min_temp,
         (sign(sum(h)) * ((2 * abs(sum(h)) + count(h)) // nullif(2 * count(h), 0)))::DOUBLE / 100 AS avg_temp,
         max(r) AS max_temp
  FROM (SELECT city, r, CAST(round(r * 100) AS BIGINT) AS h FROM readings)
  GROUP BY city
),
fact AS (
  SELECT i.cicid, t.city, a.code
  FROM immigration i
  JOIN airportcode a ON i.i94port = a.code
  JOIN temperature t ON a.city = t.city
)
"""
