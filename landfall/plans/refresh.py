"""A full warehouse refresh as one Spark application.

Steps: clean the raw files into staged datasets, build and number the fact
rows, check everything staged, and only then publish: create missing tables,
replace the three dimensions and refill the fact.  Bad data is reported before
anything is published.  The four tables change at once, as the last step: a
refresh stopped at any point leaves them as they were, and running it again ends
with the same tables as one uninterrupted run.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.quality import REPORT_SCHEMA, QualityCheckError
from landfall.plans.jobs import DATASETS, clean_raw_files_job
from landfall.plans.model import MODEL_SQL, Dimensions
from landfall.operators.keys import with_row_ids
from landfall.plans.quality_reports import full_report
from landfall.warehouse.contracts import CONTRACTS
from landfall.sources import RawInputs
from landfall.sources.scratch import remove_scratch, scratch_path
from landfall.warehouse import Warehouse

log = logging.getLogger(__name__)

# Names of the refresh steps, in order; ``on_step`` is called before each.
STEPS = (
    "clean",
    "stage_fact",
    "check",
    "create",
    "reload:immigration",
    "reload:temperature",
    "reload:airportcode",
    "truncate:fact",
    "append:fact",
    "publish",
)


def refresh_warehouse_job(
    spark: SparkSession,
    inputs: RawInputs,
    warehouse_root: str,
    on_step: Callable[[str], None] | None = None,
) -> DataFrame:
    """Rebuild and reload all four tables; return the quality report.

    Raises :class:`QualityCheckError` after reporting when any check fails,
    leaving the published tables untouched.
    """

    def step(name: str) -> None:
        log.info("refresh step %s", name)
        if on_step is not None:
            on_step(name)

    staging, fact_path = scratch_path(spark, "refresh"), scratch_path(spark, "fact-rows")
    try:
        return _staged_refresh(spark, inputs, warehouse_root, staging, fact_path, step)
    finally:
        remove_scratch(spark, staging)
        remove_scratch(spark, fact_path)


def _staged_refresh(
    spark: SparkSession, inputs: RawInputs, warehouse_root: str, staging: str, fact_path: str, step: Callable[[str], None]
) -> DataFrame:
    step("clean")
    clean_raw_files_job(spark, inputs, staging)
    staged = {d: spark.read.parquet(f"{staging}/{d}") for d in DATASETS}
    dims = Dimensions(staged["immigration"], staged["temperature"], staged["airportcode"])

    step("stage_fact")
    dims.fact().write.parquet(fact_path)
    fact_rows = spark.read.parquet(fact_path)
    fact = CONTRACTS["fact"].conform(with_row_ids(fact_rows, "factid", start=1))

    step("check")
    rows = full_report({**staged, "fact": fact}).collect()
    for r in rows:
        log.info("quality %s", r.asDict())
    report = spark.createDataFrame(rows, REPORT_SCHEMA)
    failed = [r.asDict() for r in rows if not r["passed"]]
    if failed:
        raise QualityCheckError(failed)

    warehouse = Warehouse(spark, warehouse_root)
    with warehouse.together():
        step("create")
        warehouse.create_if_absent()
        for d in DATASETS:
            step(f"reload:{d}")
            warehouse.reload(d, staged[d])
        step("truncate:fact")
        warehouse.truncate("fact")
        step("append:fact")
        warehouse.append("fact", fact_rows, key_column="factid", staged=True)
        step("publish")
    return report


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh a new warehouse from the raw inputs in ``folder``; return the report."""
    return refresh_warehouse_job(spark, RawInputs.in_folder(folder), scratch_path(spark, "warehouse"))


class _Stop(Exception):
    """An interruption of a refresh at a chosen step."""


def refresh_with_restart(
    spark: SparkSession, inputs: RawInputs, warehouse_root: str, stop_before: str
) -> DataFrame:
    """Stop a refresh just before ``stop_before``, then run it again to the end.

    Returns ``(table_name, rows)`` of the four tables afterwards.
    """

    def stop(name: str) -> None:
        if name == stop_before:
            raise _Stop(name)

    try:
        refresh_warehouse_job(spark, inputs, warehouse_root, on_step=stop)
    except _Stop:
        log.info("refresh stopped before %s; running again", stop_before)
    refresh_warehouse_job(spark, inputs, warehouse_root)
    warehouse = Warehouse(spark, warehouse_root)
    parts = [
        warehouse.read(t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
        for t in ("immigration", "temperature", "airportcode", "fact")
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_after_interrupt(spark: SparkSession, folder: str) -> DataFrame:
    """A refresh stopped before the fact rows were written, then rerun to completion."""
    return refresh_with_restart(
        spark, RawInputs.in_folder(folder), scratch_path(spark, "warehouse"), stop_before="append:fact"
    )


REFRESH_ROW_COUNTS_SQL = MODEL_SQL + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS rows FROM {t}"
    for t in ("immigration", "temperature", "airportcode", "fact")
)
