"""City temperatures: readings of one month and per-city statistics.

A reading is the monthly mean text rounded to 2 places.  Readings are made
distinct on ``(dt, City, reading)`` before aggregation, so repeated rows and
equal readings of namesake locations on one date count once.  The plan is two
shuffles on purpose: the distinct step is keyed by date, city and value (a busy
city spreads over many tasks), and the statistics are combined map-side before
the per-city shuffle, so no city's rows ever meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions import exact_mean_2dp, reading_hundredths, rounded_reading

UNITED_STATES = "United States"
FEBRUARY = 2
# Any four digits, a dash, two digits, a dash and two digits: a date in dt.
DATE_PATTERN = r"(\d{4})-(\d{2})-(\d{2})"


def month_pattern(month: int) -> str:
    """Unanchored pattern of ``yyyy-MM-dd`` for one month, as the jobs match it."""
    return rf"\d{{4}}-{month:02d}-\d{{2}}"


def month_readings(
    raw: DataFrame,
    month: int | None = FEBRUARY,
    country: str | None = UNITED_STATES,
    keep_country: bool = False,
) -> DataFrame:
    """Distinct ``(dt, city, [country,] average_temperature)`` readings.

    ``country`` keeps rows whose Country equals it exactly (the filter reaches
    the Parquet scan); ``None`` keeps every country.  ``month`` keeps rows whose
    dt contains a date of that month anywhere; ``None`` keeps every row that
    contains a date at all and adds the ``month`` column of the first date.
    """
    rows = raw
    if country is not None:
        rows = rows.where(F.col("Country") == F.lit(country))
    if month is not None:
        rows = rows.where(F.col("dt").rlike(month_pattern(month)))
    else:
        rows = rows.where(F.col("dt").rlike(DATE_PATTERN))
    cols: list[Column] = [F.col("dt"), F.col("City").alias("city")]
    if keep_country:
        cols.append(F.col("Country").alias("country"))
    if month is None:
        cols.append(F.regexp_extract("dt", DATE_PATTERN, 2).cast("int").alias("month"))
    cols.append(rounded_reading("AverageTemperature").alias("average_temperature"))
    return rows.select(*cols).dropDuplicates()


def february_us_readings(raw: DataFrame) -> DataFrame:
    """The readings behind the February statistics of US city names."""
    return month_readings(raw, FEBRUARY, UNITED_STATES)


def reading_stats(readings: DataFrame, keys: list[str], value: str = "average_temperature") -> DataFrame:
    """Minimum, exact rounded mean and maximum of readings per key.

    NULL readings are ignored; a key with only NULL readings gets NULL
    statistics.  NaN sorts above every number and makes the mean NaN.
    """
    r = F.col(value)
    h = reading_hundredths(r)
    inf = F.lit(float("inf"))
    agg = readings.groupBy(*keys).agg(
        F.min(r).alias("min_temp"),
        F.max(r).alias("max_temp"),
        F.sum(h).alias("_h_sum"),
        F.count(h).alias("_h_n"),
        F.count_if(F.isnan(r)).alias("_nan"),
        F.count_if(r == inf).alias("_pinf"),
        F.count_if(r == -inf).alias("_ninf"),
    )
    return agg.select(
        *keys,
        F.col("min_temp"),
        exact_mean_2dp("_h_sum", "_h_n", "_nan", "_pinf", "_ninf").alias("avg_temp"),
        F.col("max_temp"),
    )


def city_temperature_stats(raw: DataFrame) -> DataFrame:
    """February statistics per US city name: ``(city, min_temp, avg_temp, max_temp)``."""
    return reading_stats(february_us_readings(raw), ["city"])
