"""Quality checks of the built warehouse tables, as reports.

The tables are built from the raw inputs exactly as a refresh builds them.
Checks that need fact ids stage the fact rows first, so ids are given over a
repeatable scan.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import lenient_int, utf8_bytes
from landfall.operators import quality
from landfall.operators.keys import with_row_ids
from landfall.operators.linkage import likely_pairs
from landfall.plans.model import MODEL_SQL, Dimensions
from landfall.sources.scratch import scratch_path
from landfall.warehouse.contracts import CONTRACTS, DIMENSIONS

log = logging.getLogger(__name__)

TABLE_ORDER = ("immigration", "temperature", "airportcode", "fact")


def stage_fact(spark: SparkSession, fact_rows: DataFrame) -> DataFrame:
    """Fact rows written to a staging folder and numbered 1, 2, ... as ``factid``."""
    path = scratch_path(spark, "fact-rows")
    fact_rows.write.parquet(path)
    staged = with_row_ids(spark.read.parquet(path), "factid", start=1)
    return CONTRACTS["fact"].conform(staged)


def built_tables(spark: SparkSession, folder: str, fact_ids: bool = False) -> dict[str, DataFrame]:
    """The four tables as a refresh builds them; fact ids only when asked."""
    dims = Dimensions.from_folder(spark, folder)
    fact = stage_fact(spark, dims.fact()) if fact_ids else dims.fact()
    return {**dims.tables(), "fact": fact}


def full_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Every check of every table: non_empty, unique fact cicid, not_null, max_length, primary_key."""
    parts = []
    for name in TABLE_ORDER:
        c = CONTRACTS[name]
        df = tables[name]
        parts.append(quality.column_checks(df, name, non_empty=True, required=c.required, widths=c.widths))
        if name == "fact":
            parts.append(quality.unique_check(df, name, "cicid"))
        parts.append(quality.primary_key_check(df, name, c.key))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs in each required column of the four built tables."""
    tables = built_tables(spark, folder)
    parts = [quality.column_checks(tables[n], n, required=CONTRACTS[n].required) for n in TABLE_ORDER]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "observed", "passed")


def check_max_length(spark: SparkSession, folder: str) -> DataFrame:
    """Values longer than their column's width in UTF-8 bytes, per column."""
    tables = built_tables(spark, folder)
    parts = [quality.column_checks(tables[n], n, widths=CONTRACTS[n].widths) for n in TABLE_ORDER]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    widths = F.create_map(
        *[F.lit(x) for n in TABLE_ORDER for col, w in CONTRACTS[n].widths.items() for x in (f"{n}.{col}", w)]
    )
    max_length = F.element_at(widths, F.concat_ws(".", "table_name", "column_name")).cast("int")
    return out.select("table_name", "column_name", max_length.alias("max_length"), "observed", "passed")


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """NULL keys plus repeated key values, per table key (fact ids as given)."""
    tables = built_tables(spark, folder, fact_ids=True)
    parts = [quality.primary_key_check(tables[n], n, CONTRACTS[n].key) for n in TABLE_ORDER]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "observed", "passed")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """All checks of a refresh, one row per table, check and column."""
    return full_report(built_tables(spark, folder, fact_ids=True))


def repeated_key_values(spark: SparkSession, folder: str) -> DataFrame:
    """Key values of the dimensions that are NULL or on several rows, with row counts."""
    tables = built_tables(spark, folder)
    parts = []
    for name in DIMENSIONS:
        key = CONTRACTS[name].key
        counts = tables[name].groupBy(F.col(key).cast("string").alias("key_value")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        bad = counts.where(F.col("key_value").isNull() | (F.col("rows") > 1))
        parts.append(bad.select(F.lit(name).alias("table_name"), "key_value", "rows"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def over_width_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values too long for their column, with byte length and row count.

    Rows are filtered on length before grouping, so only offending values are
    shuffled.
    """
    tables = built_tables(spark, folder)
    parts = []
    for name in TABLE_ORDER:
        for col, width in CONTRACTS[name].widths.items():
            over = tables[name].where(utf8_bytes(col) > F.lit(width)).groupBy(F.col(col).alias("value"))
            parts.append(
                over.agg(F.count(F.lit(1)).alias("rows")).select(
                    F.lit(name).alias("table_name"),
                    F.lit(col).alias("column_name"),
                    "value",
                    utf8_bytes("value").cast("int").alias("bytes"),
                    "rows",
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _gate(spark: SparkSession, report: DataFrame, schema: str, log_rows: bool = False) -> DataFrame:
    """Evaluate a small report once; raise when any row failed, else return it."""
    rows = report.collect()
    for r in rows if log_rows else ():
        log.info("quality check %s", r.asDict())
    failed = [r.asDict() for r in rows if not r["passed"]]
    result = spark.createDataFrame(rows, schema)
    if failed:
        raise quality.QualityCheckError(failed)
    return result


def dimensions_non_empty(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [
        tables[n].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n in DIMENSIONS
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.withColumn("passed", F.col("row_count") >= 1)


def check_dimensions_non_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each dimension, each logged; the run fails when any is empty."""
    report = dimensions_non_empty(built_tables(spark, folder))
    result = _gate(spark, report, "table_name string, row_count bigint, passed boolean", log_rows=True)
    return result


def fact_cicid_unique(fact: DataFrame) -> DataFrame:
    report = quality.unique_check(fact, "fact", "cicid")
    return report.select(F.col("observed").alias("repeated"), "passed")


def check_fact_cicid_unique(spark: SparkSession, folder: str) -> DataFrame:
    """cicid values on more than one fact row; the run fails unless there are none."""
    report = fact_cicid_unique(built_tables(spark, folder)["fact"])
    return _gate(spark, report, "repeated bigint, passed boolean")


# Reference SQL: the same checks over the DuckDB model.
_REQUIRED = [(n, c) for n in TABLE_ORDER for c in CONTRACTS[n].required]
_WIDTHS = [(n, c, w) for n in TABLE_ORDER for c, w in CONTRACTS[n].widths.items()]
_FACT_WITH_IDS = "(SELECT row_number() OVER () AS factid, * FROM fact)"


def _table_sql(name: str) -> str:
    return _FACT_WITH_IDS if name == "fact" else name


def _key_observed_sql(name: str, key: str) -> str:
    return (
        f"(SELECT coalesce(sum(CASE WHEN k IS NULL THEN n WHEN n > 1 THEN 1 ELSE 0 END), 0)::BIGINT "
        f"FROM (SELECT {key} AS k, count(*) AS n FROM {_table_sql(name)} GROUP BY 1))"
    )


CHECK_NOT_NULL_SQL = MODEL_SQL + " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, '{c}' AS column_name, o AS observed, o = 0 AS passed "
    f"FROM (SELECT count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS o FROM {n})"
    for n, c in _REQUIRED
)
CHECK_MAX_LENGTH_SQL = MODEL_SQL + " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, '{c}' AS column_name, {w} AS max_length, o AS observed, o = 0 AS passed "
    f"FROM (SELECT count(*) FILTER (WHERE octet_length(encode({c})) > {w})::BIGINT AS o FROM {n})"
    for n, c, w in _WIDTHS
)
CHECK_PRIMARY_KEY_SQL = MODEL_SQL + " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, '{CONTRACTS[n].key}' AS column_name, o AS observed, o = 0 AS passed "
    f"FROM (SELECT {_key_observed_sql(n, CONTRACTS[n].key)} AS o)"
    for n in TABLE_ORDER
)
QUALITY_REPORT_SQL = MODEL_SQL + " UNION ALL ".join(
    [f"SELECT '{n}', 'non_empty', NULL, count(*)::BIGINT, count(*) >= 1 FROM {n}" for n in TABLE_ORDER]
    + [
        "SELECT 'fact', 'unique', 'cicid', o, o = 0 FROM (SELECT count(*)::BIGINT AS o FROM "
        "(SELECT cicid FROM fact GROUP BY cicid HAVING count(*) > 1))"
    ]
    + [
        f"SELECT '{n}', 'not_null', '{c}', o, o = 0 FROM (SELECT count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS o FROM {n})"
        for n, c in _REQUIRED
    ]
    + [
        f"SELECT '{n}', 'max_length', '{c}', o, o = 0 FROM "
        f"(SELECT count(*) FILTER (WHERE octet_length(encode({c})) > {w})::BIGINT AS o FROM {n})"
        for n, c, w in _WIDTHS
    ]
    + [
        f"SELECT '{n}', 'primary_key', '{CONTRACTS[n].key}', o, o = 0 FROM (SELECT {_key_observed_sql(n, CONTRACTS[n].key)} AS o)"
        for n in TABLE_ORDER
    ]
)
REPEATED_KEY_VALUES_SQL = MODEL_SQL + " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, CAST({CONTRACTS[n].key} AS VARCHAR) AS key_value, count(*)::BIGINT AS rows "
    f"FROM {n} GROUP BY 2 HAVING key_value IS NULL OR count(*) > 1"
    for n in DIMENSIONS
)
OVER_WIDTH_VALUES_SQL = MODEL_SQL + " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, '{c}' AS column_name, {c} AS value, "
    f"CAST(octet_length(encode({c})) AS INTEGER) AS bytes, count(*)::BIGINT AS rows "
    f"FROM {n} WHERE octet_length(encode({c})) > {w} GROUP BY {c}"
    for n, c, w in _WIDTHS
)
CHECK_DIMENSIONS_NON_EMPTY_SQL = MODEL_SQL + " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*)::BIGINT AS row_count, count(*) >= 1 AS passed FROM {n}" for n in DIMENSIONS
)
CHECK_FACT_CICID_UNIQUE_SQL = MODEL_SQL + (
    "SELECT count(*)::BIGINT AS repeated, count(*) = 0 AS passed FROM "
    "(SELECT cicid FROM fact GROUP BY cicid HAVING count(*) > 1)"
)


# Fields of an arrival record by what they describe; numbers that only name the record are left out.
ARRIVAL_GROUPS = [
    ["airline", "fltno"],
    ["arrdate", "dtadfile"],
    ["depdate", "dtaddto"],
    ["i94bir", "biryear"],
    ["i94port", "i94addr"],
    ["i94cit", "i94res", "gender", "visatype", "visapost"],
]


def double_arrivals(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """Pairs of raw records that probably describe one arrival under two keys: ``(cicid, other_cicid, score)``.

    The staged copy of the compared fields stays in the checkpoint folder for the
    returned frame.
    """
    path = scratch_path(spark, "compared-arrivals")
    fields = [field for group in ARRIVAL_GROUPS for field in group]
    records = raw.select(lenient_int("cicid").alias("cicid"), *fields).where("cicid is not null")
    records.write.parquet(path)
    pairs = likely_pairs(spark.read.parquet(path), "cicid", ARRIVAL_GROUPS)
    return pairs.select(F.col("one").alias("cicid"), F.col("other").alias("other_cicid"), "score")
