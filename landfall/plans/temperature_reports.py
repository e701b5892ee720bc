"""Reports over the monthly city temperature history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import rounded_reading
from landfall.operators import joins
from landfall.operators import temperatures as temps
from landfall.operators.latest import with_latest
from landfall.operators.profile import profile_missing
from landfall.plans.model import MODEL_SQL, _READING
from landfall.plans.arrival_reports import _profile_sql
from landfall.sources import RawInputs
from landfall.sources.raw import TEMPERATURE_COLUMNS

# Relative rank error of the approximate percentiles: 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return RawInputs.in_folder(folder).read_city_temperatures(spark)


def february_us_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct ``(dt, city, average_temperature)`` US February readings."""
    return temps.february_us_readings(_raw(spark, folder))


FEBRUARY_US_READINGS_SQL = MODEL_SQL + "SELECT dt, city, r AS average_temperature FROM readings"


def city_temperature_stats_table(spark: SparkSession, folder: str) -> DataFrame:
    """February minimum, exact mean and maximum per US city name (not written)."""
    return temps.city_temperature_stats(_raw(spark, folder))


CITY_TEMPERATURE_STATS_SQL = MODEL_SQL + "SELECT city, min_temp, avg_temp, max_temp FROM temperature"


def city_temperature_stats_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """February statistics per (country, city name), for every country."""
    readings = temps.month_readings(_raw(spark, folder), temps.FEBRUARY, country=None, keep_country=True)
    return temps.reading_stats(readings, ["country", "city"])


def _stats_sql(keys: str, readings: str) -> str:
    return (
        f"SELECT {keys}, min(r) AS min_temp, "
        "(sign(sum(h)) * ((2 * abs(sum(h)) + count(h)) // nullif(2 * count(h), 0)))::DOUBLE / 100 AS avg_temp, "
        f"max(r) AS max_temp FROM (SELECT *, CAST(round(r * 100) AS BIGINT) AS h FROM ({readings})) GROUP BY {keys}"
    )


CITY_TEMPERATURE_STATS_BY_COUNTRY_SQL = _stats_sql(
    "country, city",
    f"SELECT DISTINCT dt, City AS city, Country AS country, {_READING} AS r FROM city_temperatures "
    "WHERE regexp_matches(dt, '\\d{4}-02-\\d{2}')",
)


def temperature_stats_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics per US city name and calendar month, by the February rules."""
    readings = temps.month_readings(_raw(spark, folder), month=None)
    return temps.reading_stats(readings, ["city", "month"])


TEMPERATURE_STATS_BY_MONTH_SQL = _stats_sql(
    "city, month",
    f"SELECT DISTINCT dt, City AS city, "
    "CAST(regexp_extract(dt, '(\\d{4})-(\\d{2})-(\\d{2})', 2) AS INTEGER) AS month, "
    f"{_READING} AS r FROM city_temperatures "
    "WHERE Country = 'United States' AND regexp_matches(dt, '\\d{4}-\\d{2}-\\d{2}')",
)


def namesake_cities(spark: SparkSession, folder: str) -> DataFrame:
    """US city names shared by two or more locations (coordinate pairs)."""
    us = _raw(spark, folder).where(F.col("Country") == F.lit(temps.UNITED_STATES))
    locations = us.groupBy(F.col("City").alias("city")).agg(
        F.count_distinct("Latitude", "Longitude").alias("locations")
    )
    return locations.where(F.col("locations") >= 2)


NAMESAKE_CITIES_SQL = (
    "SELECT City AS city, count(DISTINCT (Latitude, Longitude))::BIGINT AS locations FROM city_temperatures "
    "WHERE Country = 'United States' GROUP BY City HAVING count(DISTINCT (Latitude, Longitude)) >= 2"
)

def repeated_reading_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows delivered more than once (all columns, NULLs equal), with copies."""
    raw = _raw(spark, folder).select(*TEMPERATURE_COLUMNS)
    return raw.groupBy(*TEMPERATURE_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


REPEATED_READING_ROWS_SQL = (
    f"SELECT {', '.join(TEMPERATURE_COLUMNS)}, count(*)::BIGINT AS copies FROM city_temperatures "
    f"GROUP BY ALL HAVING count(*) > 1"
)


def cities_without_readings(spark: SparkSession, folder: str) -> DataFrame:
    """US city names whose February rows all lack a reading, with their distinct rows."""
    readings = temps.february_us_readings(_raw(spark, folder))
    per_city = readings.groupBy("city").agg(
        F.count("average_temperature").alias("_readings"), F.count(F.lit(1)).alias("rows")
    )
    return per_city.where(F.col("_readings") == 0).select("city", "rows")


CITIES_WITHOUT_READINGS_SQL = MODEL_SQL + (
    "SELECT city, count(*)::BIGINT AS rows FROM readings GROUP BY city HAVING count(r) = 0"
)


def profile_missing_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Placeholder values and NULLs per column of the US February rows (repeats count)."""
    raw = _raw(spark, folder)
    rows = raw.where(
        (F.col("Country") == F.lit(temps.UNITED_STATES)) & F.col("dt").rlike(temps.month_pattern(temps.FEBRUARY))
    ).select("dt", rounded_reading("AverageTemperature").alias("AverageTemperature"), "City", "Country")
    return profile_missing(rows)


PROFILE_MISSING_READINGS_SQL = (
    "WITH rows AS (SELECT dt, CAST(" + _READING + " AS VARCHAR) AS AverageTemperature, City, Country "
    "FROM city_temperatures WHERE Country = 'United States' AND regexp_matches(dt, '\\d{4}-02-\\d{2}')) "
    + _profile_sql("rows", [(c, c) for c in ("dt", "AverageTemperature", "City", "Country")])
)


def approx_february_quantiles(spark: SparkSession, folder: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile February reading per US city.

    Each city's quantile sketch is built per task and merged, so a city with a
    huge share of readings never gathers its values in one place.  Every
    returned value is one of the city's readings, within ``1/accuracy`` of the
    exact rank.
    """
    readings = temps.february_us_readings(_raw(spark, folder)).where(F.col("average_temperature").isNotNull())
    q = F.percentile_approx("average_temperature", [0.1, 0.5, 0.9], accuracy)
    per_city = readings.groupBy("city").agg(q.alias("q"))
    return per_city.select("city", *[F.col("q")[i].alias(n) for i, n in enumerate(("p10", "p50", "p90"))])


def temperature_coverage_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Per US city name: first and last month with a reading, and the gaps between.

    A row's month is that of the first ``yyyy-MM-dd`` date in ``dt``; rows
    without one are left out.  ``months`` counts distinct months with at least
    one reading; ``missing_months`` the months between first and last without
    one.  Namesake locations merge, as in the statistics.  A city with no
    reading at all has NULL first and last months.
    """
    raw = _raw(spark, folder).where(
        (F.col("Country") == F.lit(temps.UNITED_STATES)) & F.col("dt").rlike(temps.DATE_PATTERN)
    )
    year = F.regexp_extract("dt", temps.DATE_PATTERN, 1).cast("int")
    month = F.regexp_extract("dt", temps.DATE_PATTERN, 2).cast("int")
    has_reading = rounded_reading("AverageTemperature").isNotNull()
    per_month = raw.select(
        F.col("City").alias("city"), F.when(has_reading, year * 12 + month - 1).alias("m")
    ).dropDuplicates()
    per_city = per_month.groupBy("city").agg(
        F.min("m").alias("first"), F.max("m").alias("last"), F.count("m").alias("months")
    )

    def label(m):
        return F.format_string("%04d-%02d", F.floor(m / 12).cast("int"), (m % 12 + 1).cast("int"))

    return per_city.select(
        "city",
        F.when(F.col("first").isNotNull(), label(F.col("first"))).alias("first_month"),
        F.when(F.col("last").isNotNull(), label(F.col("last"))).alias("last_month"),
        F.col("months").cast("long").alias("months"),
        (F.col("last") - F.col("first") + 1 - F.col("months")).cast("long").alias("missing_months"),
    )


TEMPERATURE_COVERAGE_BY_CITY_SQL = (
    "WITH r AS (SELECT City AS city, "
    "CAST(regexp_extract(dt, '(\\d{4})-(\\d{2})-(\\d{2})', 1) AS INTEGER) * 12 "
    "+ CAST(regexp_extract(dt, '(\\d{4})-(\\d{2})-(\\d{2})', 2) AS INTEGER) - 1 AS m, "
    f"({_READING}) IS NOT NULL AS has FROM city_temperatures "
    "WHERE Country = 'United States' AND regexp_matches(dt, '\\d{4}-\\d{2}-\\d{2}')), "
    "c AS (SELECT city, min(m) FILTER (WHERE has) AS f, max(m) FILTER (WHERE has) AS l, "
    "count(DISTINCT m) FILTER (WHERE has)::BIGINT AS months FROM r GROUP BY city) "
    "SELECT city, CASE WHEN f IS NOT NULL THEN printf('%04d-%02d', f // 12, f % 12 + 1) END AS first_month, "
    "CASE WHEN l IS NOT NULL THEN printf('%04d-%02d', l // 12, l % 12 + 1) END AS last_month, months, "
    "(l - f + 1 - months)::BIGINT AS missing_months FROM c"
)


def warming_trend_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Degrees per decade by which each location has warmed, with the seasons taken out.

    The trend is the slope of a straight line through the anomalies: each reading
    less the mean of its location in the same calendar month.  It follows from
    sums per calendar month, so no location's readings are ever gathered.  NULL if
    all readings are of one month.
    """
    place = ["city", "country", "latitude", "longitude"]
    reading = F.trim("AverageTemperature").try_cast("double")
    finite = F.abs(rounded_reading("AverageTemperature")) < float("inf")
    year, month = (F.regexp_extract("dt", temps.DATE_PATTERN, group).cast("int") for group in (1, 2))
    rows = _raw(spark, folder).where(finite & F.col("dt").rlike(temps.DATE_PATTERN)).select(
        *[F.col(name.title()).alias(name) for name in place], "dt", reading.alias("reading"), year.alias("year"), month.alias("month"))
    # Months are counted from the middle of the records, which keeps the sums exact.
    rows = rows.where("month between 1 and 12").dropDuplicates().withColumn("t", F.col("year") * 12 + F.col("month") - 12 * 1930)
    r, t = F.col("reading"), F.col("t").cast("double")
    monthly = rows.groupBy(*place, "month").agg(
        F.count(F.lit(1)).alias("n"), F.sum(r).alias("r"), F.sum(t).alias("t"), F.sum(t * r).alias("tr"), F.sum(t * t).alias("tt"),
        F.min("t").alias("first"), F.max("t").alias("last"), F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    # Anomalies add up to zero, so only their products with the time matter.
    product = F.sum(F.col("tr") - F.col("r") * F.col("t") / F.col("n"))
    spread = F.sum("tt") - F.sum("t") * F.sum("t") / F.sum("n")
    trend = F.when(F.min("first") < F.max("last"), F.round(120 * product / spread, 6))
    return monthly.groupBy(*place).agg(
        F.sum("n").alias("readings"), F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year"), trend.alias("trend"))


WARMING_TREND_BY_LOCATION_SQL = (
    "WITH r AS (SELECT DISTINCT City AS city, Country AS country, Latitude AS latitude, Longitude AS longitude, dt, "
    "try_cast(trim(AverageTemperature) AS DOUBLE) AS reading, regexp_extract(dt, '(\\d{4})-(\\d{2})-(\\d{2})', 1) AS y, "
    "regexp_extract(dt, '(\\d{4})-(\\d{2})-(\\d{2})', 2) AS m FROM city_temperatures WHERE regexp_matches(dt, '\\d{4}-\\d{2}-\\d{2}')), "
    "a AS (SELECT *, y::INTEGER AS year, y::INTEGER * 12 + m::INTEGER AS t, "
    "reading - avg(reading) OVER (PARTITION BY city, country, latitude, longitude, m) AS anomaly "
    "FROM r WHERE isfinite(reading) AND m::INTEGER BETWEEN 1 AND 12) "
    "SELECT city, country, latitude, longitude, count(*)::BIGINT AS readings, min(year) AS first_year, max(year) AS last_year, "
    "CASE WHEN min(t) < max(t) THEN round(120 * regr_slope(anomaly, t), 6) END AS trend FROM a GROUP BY city, country, latitude, longitude"
)


def latest_readings(arrivals: DataFrame, ports: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Arrivals with the latest reading of their port's city on or before the day of arrival.

    ``arrivals`` has ``cicid``, ``i94port`` and ``arrival_date``; ``ports`` is the
    parsed listing, ``temperatures`` the raw US table.  One row per arrival and
    port row whose city has any reading.  ``temperature`` is the exact mean of the
    city's different rounded readings of ``reading_date``; both are NULL if all
    readings are later.
    """
    day = F.when(F.col("dt").rlike(r"^\d{4}-\d{2}-\d{2}"), F.try_to_date(F.substring("dt", 1, 10), "yyyy-MM-dd"))
    readings = temperatures.where(F.col("Country") == temps.UNITED_STATES).select(
        F.col("City").alias("city"), day.alias("reading_date"), rounded_reading("AverageTemperature").alias("average_temperature"))
    readings = readings.where(F.col("reading_date").isNotNull() & (F.abs("average_temperature") < float("inf"))).dropDuplicates()
    daily = temps.reading_stats(readings, ["city", "reading_date"]).select("city", "reading_date", F.col("avg_temp").alias("temperature"))
    landed = arrivals.join(joins.sized(ports.select("code", "city")), F.col("i94port") == F.col("code")).select("cicid", "code", "city", "arrival_date")
    return with_latest(landed, daily, "city", "arrival_date", "reading_date", "temperature")
