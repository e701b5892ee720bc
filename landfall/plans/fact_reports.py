"""Reports over the arrivals fact.

The fact is one row per (air arrival, matching port row with a temperature
city).  Reports that only count fact rows per city or reason never build those
rows: arrivals are first counted per port (combined map-side), and the small
per-port counts are joined to the port and temperature dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions import reading_hundredths
from landfall.operators import joins
from landfall.operators.spelling import nearest_spellings
from landfall.plans.model import MODEL_SQL, Dimensions
from landfall.sources import RawInputs
from landfall.sources.scratch import scratch_path


def fact_arrivals_per_city(dims: Dimensions) -> DataFrame:
    """``(city, arrivals, ports)``: fact rows and distinct codes per city."""
    by_port = joins.arrivals_by_port(dims.immigration)
    pairs = joins.ports_with_temperature(dims.airportcode, dims.temperature)
    matched = by_port.join(pairs, by_port["i94port"] == pairs["code"], "inner")
    return matched.groupBy(pairs["city"]).agg(
        F.sum("arrivals").cast("long").alias("arrivals"), F.count_distinct(pairs["code"]).alias("ports")
    )


def fact_city_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per destination city: fact arrivals, distinct ports, February statistics."""
    dims = Dimensions.from_folder(spark, folder)
    per_city = fact_arrivals_per_city(dims)
    return per_city.join(dims.temperature, "city", "inner").select(
        "city", "arrivals", "ports", "min_temp", "avg_temp", "max_temp"
    )


FACT_CITY_SUMMARY_SQL = MODEL_SQL + (
    "SELECT f.city, f.arrivals, f.ports, t.min_temp, t.avg_temp, t.max_temp FROM "
    "(SELECT city, count(*)::BIGINT AS arrivals, count(DISTINCT code)::BIGINT AS ports FROM fact GROUP BY city) f "
    "JOIN temperature t ON t.city = f.city"
)


def top_arrival_cities(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` cities with most fact arrivals and their February mean."""
    dims = Dimensions.from_folder(spark, folder)
    per_city = fact_arrivals_per_city(dims)
    order = [F.col("arrivals").desc(), F.col("city").asc()]
    top = per_city.orderBy(*order).limit(k)
    ranked = top.join(dims.temperature.select("city", "avg_temp"), "city", "inner")
    return ranked.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "city", "arrivals", "avg_temp"
    )


TOP_ARRIVAL_CITIES_SQL = MODEL_SQL + (
    "SELECT CAST(row_number() OVER (ORDER BY f.arrivals DESC, f.city) AS INTEGER) AS rank, f.city, f.arrivals, "
    "t.avg_temp FROM (SELECT city, count(*)::BIGINT AS arrivals FROM fact GROUP BY city "
    "ORDER BY arrivals DESC, city LIMIT 10) f JOIN temperature t ON t.city = f.city ORDER BY rank"
)


def fact_dropouts(spark: SparkSession, folder: str) -> DataFrame:
    """Why air arrivals miss the fact: ``no_port``, ``no_temperature`` or ``in_fact``."""
    dims = Dimensions.from_folder(spark, folder)
    by_port = joins.arrivals_by_port(dims.immigration)
    cities = dims.temperature.select("city").distinct().withColumn("_has_temp", F.lit(True))
    port_flags = (
        dims.airportcode.select("code", "city")
        .join(cities, "city", "left")
        .groupBy("code")
        .agg(F.max(F.coalesce("_has_temp", F.lit(False))).alias("_has_temp"))
    )
    flagged = by_port.join(joins.sized(port_flags), by_port["i94port"] == port_flags["code"], "left")
    reason = (
        F.when(F.col("code").isNull(), F.lit("no_port"))
        .when(~F.col("_has_temp"), F.lit("no_temperature"))
        .otherwise(F.lit("in_fact"))
    )
    return flagged.groupBy(reason.alias("reason")).agg(F.sum("arrivals").cast("long").alias("arrivals"))


FACT_DROPOUTS_SQL = MODEL_SQL + (
    "SELECT CASE WHEN NOT EXISTS (SELECT 1 FROM airportcode a WHERE a.code = i.i94port) THEN 'no_port' "
    "WHEN NOT EXISTS (SELECT 1 FROM airportcode a JOIN temperature t ON a.city = t.city WHERE a.code = i.i94port) "
    "THEN 'no_temperature' ELSE 'in_fact' END AS reason, count(*)::BIGINT AS arrivals FROM immigration i GROUP BY 1"
)


def visa_mix_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows per (city, visa class), pairing each fact row with the arrivals of its cicid.

    A fact row comes from one arrival.  When its cicid is on no other arrival,
    that arrival is its only pair, so its own visa class is carried through
    the broadcast fact join and counted without any shuffle of rows.  Only
    cicids on several arrivals (found by one combining shuffle of the cicid
    column) go through the general pairing, where both sides are counted per
    cicid first, so a cicid shared by many rows meets as a handful of counted
    rows, never as all pairs.
    """
    dims = Dimensions.from_folder(spark, folder)
    imm = dims.immigration.where(F.col("cicid").isNotNull())
    # Staged once: usually a handful of keys, then provably small enough to
    # broadcast, so neither side's rows are shuffled to find their pairs.
    shared_path = scratch_path(spark, "shared-cicids")
    imm.groupBy("cicid").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("cicid").write.parquet(
        shared_path
    )
    shared = joins.sized(spark.read.parquet(shared_path))
    # Fact rows keep the visa class of the arrival they come from.
    own = Dimensions(imm, dims.temperature, dims.airportcode).fact_with(["visatype"])
    single = own.join(shared, "cicid", "left_anti").groupBy("city", "visatype").agg(F.count(F.lit(1)).alias("_c"))
    fact = own.join(shared, "cicid", "left_semi").groupBy("cicid", "city").agg(F.count(F.lit(1)).alias("_nf"))
    visas = imm.join(shared, "cicid", "left_semi").groupBy("cicid", "visatype").agg(F.count(F.lit(1)).alias("_na"))
    multi = fact.join(visas, "cicid", "inner").select("city", "visatype", (F.col("_nf") * F.col("_na")).alias("_c"))
    return single.unionByName(multi).groupBy("city", "visatype").agg(F.sum("_c").cast("long").alias("arrivals"))


VISA_MIX_BY_CITY_SQL = MODEL_SQL + (
    "SELECT f.city, i.visatype, count(*)::BIGINT AS arrivals FROM fact f JOIN immigration i ON f.cicid = i.cicid "
    "GROUP BY f.city, i.visatype"
)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the three raw inputs and the four built tables."""
    inputs = RawInputs.in_folder(folder)
    dims = Dimensions.from_raw(spark, inputs)
    by_port = joins.arrivals_by_port(dims.immigration)
    pairs = joins.ports_with_temperature(dims.airportcode, dims.temperature)
    fact_count = by_port.join(pairs, by_port["i94port"] == pairs["code"], "inner").agg(
        F.coalesce(F.sum("arrivals"), F.lit(0)).cast("long").alias("rows")
    )
    counted = {
        "arrivals": inputs.read_arrivals(spark),
        "city_temperatures": inputs.read_city_temperatures(spark),
        "port_lines": inputs.read_port_lines(spark),
        **dims.tables(),
    }
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n, df in counted.items()]
    parts.append(fact_count.select(F.lit("fact").alias("table_name"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_ROW_COUNTS_SQL = MODEL_SQL + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS rows FROM {t}"
    for t in ("arrivals", "city_temperatures", "port_lines", "immigration", "temperature", "airportcode", "fact")
)


def port_city_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Ports whose city has no February statistics, with the temperature cities of nearest spelling.

    At most two edits apart, case and outer white space aside.  ``arrivals`` is the
    number of air arrivals that the difference keeps out of the fact.
    """
    dims = Dimensions.from_folder(spark, folder)
    cities = dims.temperature.select(F.col("city").alias("temperature_city"))
    ports = dims.airportcode.where("city is not null").select("code", "city").distinct()
    missed = ports.join(cities, F.col("city") == F.col("temperature_city"), "left_anti")
    suggested = missed.join(nearest_spellings(missed, cities, "city", "temperature_city"), "city")
    by_port = joins.arrivals_by_port(dims.immigration)
    return suggested.join(by_port, F.col("code") == F.col("i94port"), "left").select(
        "code", "city", "temperature_city", "distance", F.coalesce("arrivals", F.lit(0)).alias("arrivals"))


PORT_CITY_SUGGESTIONS_SQL = MODEL_SQL + (
    ", missed AS (SELECT DISTINCT code, city FROM airportcode WHERE city IS NOT NULL AND city NOT IN (SELECT city FROM temperature WHERE city IS NOT NULL)), "
    "pairs AS (SELECT m.code, m.city, t.city AS temperature_city, "
    "levenshtein(lower(trim(m.city, chr(32) || chr(9))), lower(trim(t.city, chr(32) || chr(9))))::INTEGER AS distance FROM missed m, temperature t), "
    "near AS (SELECT * FROM pairs WHERE distance <= 2 QUALIFY distance = min(distance) OVER (PARTITION BY code, city)), "
    "counts AS (SELECT i94port, count(*)::BIGINT AS arrivals FROM immigration GROUP BY i94port) "
    "SELECT code, city, temperature_city, distance, coalesce(arrivals, 0) AS arrivals FROM near LEFT JOIN counts ON i94port = code"
)


def temperature_effect_by_visa(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of a destination city's February mean with its number of arrivals, per visa class and overall.

    Destination cities are those with statistics and a port; cities without arrivals
    of a class count with 0.  The row without ``visatype`` is for all arrivals.  The
    correlation comes from exact sums and is NULL if one side never varies.
    """
    dims = Dimensions.from_folder(spark, folder)
    hundredths = reading_hundredths("avg_temp")
    ports = dims.airportcode.select("code", "city").join(dims.temperature.select("city", hundredths.alias("mean")).where("mean is not null"), "city")
    cities = ports.select("city", "mean").distinct().agg(
        F.count(F.lit(1)).alias("cities"), F.sum("mean").alias("means"), F.sum(F.col("mean") * F.col("mean")).alias("squares"))
    by_port = dims.immigration.groupBy("i94port", "visatype").agg(F.count(F.lit(1)).alias("arrivals"))
    each = by_port.join(ports, by_port["i94port"] == ports["code"]).select("city", "mean", "visatype", "arrivals")
    per_visa = each.groupBy("city", "mean", "visatype").agg(F.sum("arrivals").cast("decimal(19,0)").alias("arrivals"))
    overall = each.groupBy("city", "mean").agg(F.sum("arrivals").cast("decimal(19,0)").alias("arrivals")).withColumn("visatype", F.lit(None).cast("string"))
    sums = [F.sum("arrivals").alias("arrivals"), F.sum(F.col("arrivals").cast("double") ** 2).alias("own"), F.sum(F.col("arrivals") * F.col("mean")).alias("both")]
    # The row for all arrivals is there even if there are none.
    totals = per_visa.groupBy("visatype").agg(*sums).unionByName(overall.agg(*sums).withColumn("visatype", F.lit(None).cast("string")))
    n, x = F.col("cities").cast("double"), F.coalesce(F.col("arrivals"), F.lit(0)).cast("double")
    means, squares = F.col("means").cast("double"), F.col("squares").cast("double")
    spread = (n * F.col("own") - x * x) * (n * squares - means * means)
    correlation = F.when(spread > 0, F.round((n * F.col("both").cast("double") - x * means) / F.sqrt(spread), 4))
    return totals.crossJoin(F.broadcast(cities)).select("visatype", "cities", x.cast("long").alias("arrivals"), correlation.alias("correlation"))


TEMPERATURE_EFFECT_BY_VISA_SQL = MODEL_SQL + (
    ", cities AS (SELECT city, avg_temp FROM temperature WHERE isfinite(avg_temp) AND city IN (SELECT city FROM airportcode)), "
    "landed AS (SELECT i.visatype, c.city FROM immigration i JOIN airportcode a ON i.i94port = a.code JOIN cities c ON c.city = a.city), "
    "visas AS (SELECT DISTINCT visatype, false AS every FROM landed UNION ALL SELECT NULL, true), "
    "counts AS (SELECT v.visatype, v.every, c.city, c.avg_temp, count(l.city) AS arrivals FROM visas v CROSS JOIN cities c "
    "LEFT JOIN landed l ON l.city = c.city AND (v.every OR l.visatype = v.visatype) GROUP BY ALL) "
    "SELECT visatype, count(*)::BIGINT AS cities, sum(arrivals)::BIGINT AS arrivals, "
    "CASE WHEN min(arrivals) < max(arrivals) AND min(avg_temp) < max(avg_temp) THEN round(corr(avg_temp, arrivals), 4) END AS correlation "
    "FROM counts GROUP BY visatype, every"
)
