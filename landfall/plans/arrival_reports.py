"""Reports over the raw and cleaned arrival records.

Per-port counts are aggregated before any join, so a port that carries a large
share of all arrivals is combined map-side and the joins see one row per port.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions import lenient_int, state_name
from landfall.operators import joins
from landfall.operators.arrivals import AIR_MODE, arrival_mode, clean_arrivals
from landfall.operators.ports import parse_port_lines
from landfall.operators.presence import present_by_day
from landfall.operators.profile import profile_missing
from landfall.operators.sketches import column_profiles, frequent_values
from landfall.plans.keychecks import arrival_key_checks
from landfall.plans.model import MODEL_SQL
from landfall.sources import RawInputs
from landfall.sources.raw import ARRIVAL_COLUMNS
from landfall.sources.scratch import scratch_path


def _count():
    return F.count(F.lit(1)).alias("arrivals")


def _raw_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return RawInputs.in_folder(folder).read_arrivals(spark)


def _immigration(spark: SparkSession, folder: str) -> DataFrame:
    return clean_arrivals(_raw_arrivals(spark, folder))


def _airportcode(spark: SparkSession, folder: str) -> DataFrame:
    return parse_port_lines(RawInputs.in_folder(folder).read_port_lines(spark))


def arrivals_per_port(spark: SparkSession, folder: str) -> DataFrame:
    """Raw arrival records per port text, all travel modes, NULL as one port."""
    return _raw_arrivals(spark, folder).groupBy("i94port").agg(_count())


ARRIVALS_PER_PORT_SQL = "SELECT i94port, count(*)::BIGINT AS arrivals FROM arrivals GROUP BY i94port"


def air_arrivals_per_port_visa(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned air arrivals per (port, visa class), ``''`` for a missing value."""
    return _immigration(spark, folder).groupBy("i94port", "visatype").agg(_count())


AIR_ARRIVALS_PER_PORT_VISA_SQL = MODEL_SQL + (
    "SELECT i94port, visatype, count(*)::BIGINT AS arrivals FROM immigration GROUP BY i94port, visatype"
)


def arrivals_per_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Raw arrival records per travel mode (1 air, 2 sea, 3 land, 9 not reported)."""
    return arrival_mode(_raw_arrivals(spark, folder)).groupBy("mode").agg(_count())


ARRIVALS_PER_MODE_SQL = (
    "SELECT try_cast(trunc(try_cast(trim(i94mode) AS DOUBLE)) AS INTEGER) AS mode, count(*)::BIGINT AS arrivals "
    "FROM arrivals GROUP BY 1"
)


def arrivals_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """Air arrivals per state name of their port; NULL for unknown or stateless ports.

    An arrival whose port code appears k times in the listing counts k times.
    """
    by_port = joins.arrivals_by_port(_immigration(spark, folder))
    ports = joins.sized(_airportcode(spark, folder).select("code", "statename"))
    matched = by_port.join(ports, by_port["i94port"] == ports["code"], "left")
    return matched.groupBy("statename").agg(F.sum("arrivals").cast("long").alias("arrivals"))


ARRIVALS_PER_STATE_SQL = MODEL_SQL + (
    "SELECT a.statename, count(*)::BIGINT AS arrivals "
    "FROM immigration i LEFT JOIN airportcode a ON i.i94port = a.code GROUP BY a.statename"
)


def immigration_with_ports(spark: SparkSession, folder: str) -> DataFrame:
    """Each air arrival with the city and state name of its port (inner match)."""
    imm = _immigration(spark, folder)
    ports = joins.sized(_airportcode(spark, folder))
    return imm.join(ports, imm["i94port"] == ports["code"], "inner").select(
        imm["cicid"], imm["i94port"], imm["visatype"], ports["city"], ports["statename"]
    )


IMMIGRATION_WITH_PORTS_SQL = MODEL_SQL + (
    "SELECT i.cicid, i.i94port, i.visatype, a.city, a.statename "
    "FROM immigration i JOIN airportcode a ON i.i94port = a.code"
)


def unmatched_arrival_ports(spark: SparkSession, folder: str) -> DataFrame:
    """Ports used by air arrivals that the listing does not know, with counts."""
    by_port = joins.arrivals_by_port(_immigration(spark, folder))
    codes = joins.sized(_airportcode(spark, folder).select("code"))
    return by_port.join(codes, by_port["i94port"] == codes["code"], "left_anti").select("i94port", "arrivals")


UNMATCHED_ARRIVAL_PORTS_SQL = MODEL_SQL + (
    "SELECT i94port, count(*)::BIGINT AS arrivals FROM immigration i "
    "WHERE NOT EXISTS (SELECT 1 FROM airportcode a WHERE a.code = i.i94port) GROUP BY i94port"
)


def top_ports(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` ports with the most air arrivals; ties by port in code-point order.

    The ordered limit keeps the top ``k`` per task and merges them, never
    sorting all ports in one place; ranks are numbered on those ``k`` rows.
    """
    by_port = joins.arrivals_by_port(_immigration(spark, folder))
    top = by_port.orderBy(F.col("arrivals").desc(), F.col("i94port").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("arrivals").desc(), F.col("i94port").asc()))
    return top.select(rank.cast("int").alias("rank"), "i94port", "arrivals")


TOP_PORTS_SQL = MODEL_SQL + (
    "SELECT CAST(row_number() OVER (ORDER BY arrivals DESC, i94port) AS INTEGER) AS rank, i94port, arrivals "
    "FROM (SELECT i94port, count(*)::BIGINT AS arrivals FROM immigration GROUP BY i94port) "
    "ORDER BY arrivals DESC, i94port LIMIT 10"
)


def check_raw_cicid_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Raw record keys occurring twice, before cleaning (a missing key is ``''``).

    Only rows whose integer key is shared or missing can repeat a text, so the
    exact count is taken over those (see :func:`arrival_key_checks`).
    """
    report = arrival_key_checks(spark, _raw_arrivals(spark, folder))
    return report.where(F.col("check_name") == "unique").select("table_name", "column_name", "observed", "passed")


CHECK_RAW_CICID_UNIQUE_SQL = (
    "SELECT 'arrivals' AS table_name, 'cicid' AS column_name, count(*)::BIGINT AS observed, count(*) = 0 AS passed "
    "FROM (SELECT coalesce(cicid, '') AS c FROM arrivals GROUP BY 1 HAVING count(*) > 1)"
)


def check_immigration_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows minus distinct cleaned rows (NULLs equal), and whether it is 0.

    Identical cleaned rows share their integer key, so the exact count is
    taken over rows whose key is shared or missing.
    """
    report = arrival_key_checks(spark, _raw_arrivals(spark, folder))
    return report.where(F.col("check_name") == "distinct_rows").select("observed", "passed")


CHECK_IMMIGRATION_DISTINCT_SQL = MODEL_SQL + (
    "SELECT observed, observed = 0 AS passed FROM ("
    "SELECT ((SELECT count(*) FROM immigration) - "
    "(SELECT count(*) FROM (SELECT DISTINCT cicid, i94port, visatype FROM immigration)))::BIGINT AS observed)"
)


def profile_missing_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Placeholder values and NULLs in every raw arrival column, one pass."""
    return profile_missing(_raw_arrivals(spark, folder))


def _profile_sql(table: str, columns: list[tuple[str, str]]) -> str:
    parts = []
    for name, expr in columns:
        flagged = (
            f"count(*) FILTER (WHERE {expr} IS NOT NULL AND (contains({expr}, 'NULL') OR {expr} = '' "
            f"OR coalesce(isnan(try_cast(trim({expr}) AS DOUBLE)), false)))"
        )
        parts.append(
            f"SELECT '{name}' AS column_name, {flagged}::BIGINT AS n_flagged, "
            f"count(*) FILTER (WHERE {expr} IS NULL)::BIGINT AS n_null FROM {table}"
        )
    return " UNION ALL ".join(parts)


PROFILE_MISSING_ARRIVALS_SQL = _profile_sql("arrivals", [(c, f'"{c}"') for c in ARRIVAL_COLUMNS])


CLEAN_ARRIVALS_SQL = MODEL_SQL + "SELECT cicid, i94port, visatype FROM immigration"


# Arrival days are counted from this date in the raw files.
ARRIVAL_DAY_ZERO = "1960-01-01"


def late_arrival_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per port: raw records, and those whose arrival day lies before the file's month.

    A monthly file also carries records that arrived in an earlier month.  The
    arrival day is ``arrdate`` days after 1960-01-01; the file month is
    ``(i94yr, i94mon)``.  Records without a readable day or month are not late;
    any day count is compared, however far from the file's month.
    """
    raw = _raw_arrivals(spark, folder)
    first_day = F.try_to_date(F.concat_ws("-", lenient_int("i94yr"), lenient_int("i94mon"), F.lit(1)), "y-M-d")
    late = F.coalesce(lenient_int("arrdate") < F.date_diff(first_day, F.lit(ARRIVAL_DAY_ZERO).cast("date")), F.lit(False))
    return raw.groupBy("i94port").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(late).alias("late_records")
    )


LATE_ARRIVAL_RECORDS_SQL = (
    "WITH r AS (SELECT i94port, try_cast(trunc(try_cast(trim(arrdate) AS DOUBLE)) AS INTEGER) AS d, "
    "try_cast(concat_ws('-', try_cast(trunc(try_cast(trim(i94yr) AS DOUBLE)) AS INTEGER), "
    "try_cast(trunc(try_cast(trim(i94mon) AS DOUBLE)) AS INTEGER), 1) AS DATE) AS first_day FROM arrivals) "
    "SELECT i94port, count(*)::BIGINT AS records, "
    "count(*) FILTER (WHERE d < date_diff('day', DATE '1960-01-01', first_day))::BIGINT AS late_records "
    "FROM r GROUP BY i94port"
)


def arrivals_by_address_state(spark: SparkSession, folder: str) -> DataFrame:
    """Air arrivals per state of address (``i94addr``) with its state name.

    Placeholder codes such as ``99`` or ``XX``, territories and NULL keep their
    own rows with no state name, so they can be told apart from real states.
    """
    raw = _raw_arrivals(spark, folder)
    air = raw.where(F.col("i94mode").isNotNull() & (lenient_int("i94mode") == F.lit(AIR_MODE)))
    per_state = air.groupBy("i94addr").agg(_count())
    return per_state.select("i94addr", state_name(F.col("i94addr")).alias("statename"), "arrivals")


ARRIVALS_BY_ADDRESS_STATE_SQL = MODEL_SQL + (
    "SELECT a.i94addr, s.name AS statename, count(*)::BIGINT AS arrivals FROM arrivals a "
    "LEFT JOIN state_names s ON s.abbr = a.i94addr "
    "WHERE try_cast(trunc(try_cast(trim(coalesce(a.i94mode, '')) AS DOUBLE)) AS INTEGER) = 1 "
    "GROUP BY a.i94addr, s.name"
)


def _air_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw air records with ``visatype``, ``''`` where missing."""
    raw = _raw_arrivals(spark, folder).where(F.col("i94mode").isNotNull() & (lenient_int("i94mode") == F.lit(AIR_MODE)))
    return raw.withColumn("visatype", F.coalesce("visatype", F.lit("")))


def stay_length_by_visa(spark: SparkSession, folder: str) -> DataFrame:
    """Least, median and greatest stay in days per visa class of air arrivals.

    A stay is ``depdate`` minus ``arrdate``, also where that is negative; records
    without both days are left out.  The median is exact.  Equal stays are
    counted first, so a common class brings one row per length to the median.
    """
    days = lenient_int("depdate").cast("long") - lenient_int("arrdate").cast("long")
    stays = _air_records(spark, folder).select("visatype", days.alias("days")).where("days is not null")
    counted = stays.groupBy("visatype", "days").agg(F.count(F.lit(1)).alias("stays"))
    return counted.groupBy("visatype").agg(
        F.min("days").alias("min_days"),
        F.percentile("days", 0.5, F.col("stays")).alias("median_days"),
        F.max("days").alias("max_days"),
    )


_AIR_SQL = (
    "WITH air AS (SELECT *, coalesce(visatype, '') AS visa, "
    "try_cast(trunc(try_cast(trim(arrdate) AS DOUBLE)) AS INTEGER)::BIGINT AS arrived, "
    "try_cast(trunc(try_cast(trim(depdate) AS DOUBLE)) AS INTEGER)::BIGINT AS departed FROM arrivals "
    "WHERE try_cast(trunc(try_cast(trim(i94mode) AS DOUBLE)) AS INTEGER) = 1) "
)
STAY_LENGTH_BY_VISA_SQL = _AIR_SQL + (
    "SELECT visa AS visatype, min(departed - arrived) AS min_days, median(departed - arrived)::DOUBLE AS median_days, "
    "max(departed - arrived) AS max_days FROM air WHERE departed - arrived IS NOT NULL GROUP BY visa"
)


def overstays_by_visa(spark: SparkSession, folder: str) -> DataFrame:
    """Air arrivals per visa class by how their departure compares with ``dtaddto``.

    ``dtaddto`` is the last allowed day as ``MMddyyyy``, or ``D/S`` for an open
    end; anything else is ``unknown``.  Each arrival counts in exactly one of
    ``in_time``, ``overstayed``, ``not_left``, ``open_ended`` and ``unknown``.
    """
    text = F.col("dtaddto")
    date = F.when((F.length(text) == 8) & text.rlike("^[0-9]{8}$"), F.try_to_date(text, "MMddyyyy"))
    allowed, departed = F.date_diff(date, F.lit(ARRIVAL_DAY_ZERO).cast("date")), lenient_int("depdate")
    outcome = (
        F.when(text == "D/S", "open_ended")
        .when(allowed.isNull(), "unknown")
        .when(departed.isNull(), "not_left")
        .when(departed > allowed, "overstayed")
        .otherwise("in_time")
    )
    found = _air_records(spark, folder).select("visatype", outcome.alias("outcome"))
    return found.groupBy("visatype").agg(
        _count(),
        *[F.count_if(F.col("outcome") == o).alias(o) for o in ("in_time", "overstayed", "not_left", "open_ended", "unknown")],
    )


OVERSTAYS_BY_VISA_SQL = _AIR_SQL + (
    ", days AS (SELECT visa, departed, dtaddto, date_diff('day', DATE '1960-01-01', CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}') "
    "THEN try_strptime(dtaddto, '%m%d%Y')::DATE END) AS allowed FROM air) "
    "SELECT visa AS visatype, count(*)::BIGINT AS arrivals, count(*) FILTER (WHERE departed <= allowed)::BIGINT AS in_time, "
    "count(*) FILTER (WHERE departed > allowed)::BIGINT AS overstayed, "
    "count(*) FILTER (WHERE allowed IS NOT NULL AND departed IS NULL)::BIGINT AS not_left, "
    "count(*) FILTER (WHERE dtaddto = 'D/S')::BIGINT AS open_ended, "
    "count(*) FILTER (WHERE allowed IS NULL AND dtaddto IS DISTINCT FROM 'D/S')::BIGINT AS unknown FROM days GROUP BY visa"
)


def visitors_present_by_port(spark: SparkSession, folder: str) -> DataFrame:
    """Air visitors per port of entry who are in the country, for each day on which their number may change.

    A visitor is present from ``arrdate`` to ``depdate`` (days since 1960-01-01),
    or without end if no departure is on record.  Records without an arrival day,
    or that leave before they arrive, are left out.
    """
    arrived, departed = lenient_int("arrdate"), lenient_int("depdate")
    stays = _air_records(spark, folder).select(F.coalesce("i94port", F.lit("")).alias("i94port"), arrived.alias("arrived"), departed.alias("departed"))
    stays = stays.where("arrived is not null and (departed is null or departed >= arrived)")
    return present_by_day(stays, "i94port", "arrived", "departed")


VISITORS_PRESENT_BY_PORT_SQL = _AIR_SQL + (
    ", stays AS (SELECT coalesce(i94port, '') AS i94port, arrived, departed FROM air "
    "WHERE arrived IS NOT NULL AND (departed IS NULL OR departed >= arrived)), "
    "days AS (SELECT i94port, arrived AS day FROM stays UNION SELECT i94port, departed + 1 FROM stays WHERE departed IS NOT NULL) "
    "SELECT d.i94port, d.day, count(s.arrived)::BIGINT AS present FROM days d LEFT JOIN stays s "
    "ON s.i94port = d.i94port AND s.arrived <= d.day AND (s.departed IS NULL OR s.departed >= d.day) GROUP BY d.i94port, d.day"
)


def frequent_values_by_column(spark: SparkSession, folder: str) -> DataFrame:
    """Values that more than 1 % of all arrival records hold, per column: placeholders show up among them.

    Each day's delivery is profiled once; the report reads the stored profiles only.
    """
    path = scratch_path(spark, "arrival-profiles")
    column_profiles(_raw_arrivals(spark, folder), "arrdate", list(ARRIVAL_COLUMNS)).write.parquet(path)
    return frequent_values(spark.read.parquet(path))
