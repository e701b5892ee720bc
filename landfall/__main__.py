"""Command line: ``python -m landfall <command> ...``.

Commands:
  clean    INPUTS OUTPUT      run the three cleaning jobs into OUTPUT/{immigration,temperature,airportcode}
  refresh  INPUTS WAREHOUSE   rebuild, check and publish the four warehouse tables; with --quarantine FOLDER,
                              rows that a table refuses go there instead of failing the run
  load     CLEANED WAREHOUSE  load the datasets that clean wrote, then the fact
  merge    ARRIVALS WAREHOUSE bring the tables up to date with new and corrected arrival records
  append   ARRIVALS WAREHOUSE add one more arrivals file; a file with records that are loaded already is refused
  check    WAREHOUSE          run all quality checks on the stored tables; exit code 1 if one fails
  report   NAME INPUTS        print a report (e.g. fact_city_summary, quality_report)

INPUTS is a folder holding arrivals.parquet, city_temperatures.parquet and
port_lines.parquet, or with --raw-format csv arrivals.csv, city_temperatures.csv
and port_lines.txt (each a file or a folder of files).  ARRIVALS is one such file
or folder.

Run with spark-submit on a cluster; the session's spark.checkpoint.dir must
name a shared folder for staged data.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from landfall.operators.quality import REPORT_SCHEMA
from landfall.plans import arrival_reports, fact_reports, loads, port_reports, quality_reports, temperature_reports
from landfall.plans.jobs import clean_raw_files_job
from landfall.plans.refresh import refresh_warehouse_job
from landfall.sources import RawInputs, read_raw_table
from landfall.warehouse import Warehouse

REPORTS = {
    arrival_reports: """
        arrivals_per_port air_arrivals_per_port_visa arrivals_per_mode arrivals_per_state immigration_with_ports
        unmatched_arrival_ports top_ports check_raw_cicid_unique check_immigration_distinct profile_missing_arrivals
        late_arrival_records arrivals_by_address_state stay_length_by_visa overstays_by_visa
        visitors_present_by_port""",
    temperature_reports: """
        february_us_readings city_temperature_stats_by_country temperature_stats_by_month namesake_cities
        repeated_reading_rows cities_without_readings profile_missing_readings approx_february_quantiles
        temperature_coverage_by_city warming_trend_by_location""",
    port_reports: """
        placeholder_port_lines ports_per_state ports_without_temperature case_only_city_mismatches port_state_suffixes""",
    fact_reports: """
        fact_city_summary top_arrival_cities fact_dropouts visa_mix_by_city table_row_counts port_city_suggestions
        temperature_effect_by_visa""",
    quality_reports: """
        check_not_null check_max_length check_primary_key quality_report repeated_key_values over_width_values
        check_dimensions_non_empty check_fact_cicid_unique""",
}


def _report(name: str):
    for module, names in REPORTS.items():
        if name in names.split():
            return getattr(module, name)
    raise SystemExit(f"unknown report {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="landfall", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    sub = parser.add_subparsers(dest="command", required=True)
    clean = sub.add_parser("clean")
    clean.add_argument("inputs")
    clean.add_argument("output")
    refresh = sub.add_parser("refresh")
    refresh.add_argument("inputs")
    refresh.add_argument("warehouse")
    refresh.add_argument("--quarantine", help="new or replaced dataset for the rows set aside")
    load = sub.add_parser("load")
    load.add_argument("cleaned")
    load.add_argument("warehouse")
    merge, append = sub.add_parser("merge"), sub.add_parser("append")
    for command in (merge, append):
        command.add_argument("arrivals")
        command.add_argument("warehouse")
    check = sub.add_parser("check")
    check.add_argument("warehouse")
    report = sub.add_parser("report")
    report.add_argument("name")
    report.add_argument("inputs")
    report.add_argument("--rows", type=int, default=50)
    for command in (clean, refresh, report, merge, append):
        command.add_argument(
            "--raw-format", choices=("parquet", "csv"), default="parquet",
            help="parquet: *.parquet tables; csv: arrivals.csv, city_temperatures.csv and port_lines.txt",
        )
    args = parser.parse_args(argv)
    inputs = RawInputs.in_folder(args.inputs, layout=args.raw_format) if "inputs" in args else None

    spark = SparkSession.builder.appName(f"landfall-{args.command}").getOrCreate()
    if args.command == "clean":
        clean_raw_files_job(spark, inputs, args.output).show()
    elif args.command == "report":
        _report(args.name)(spark, inputs).show(args.rows, truncate=False)
    elif args.command == "refresh" and not args.quarantine:
        refresh_warehouse_job(spark, inputs, args.warehouse).show(100, truncate=False)
    else:
        return _on_warehouse(args, spark, inputs, Warehouse(spark, args.warehouse))
    return 0


def _on_warehouse(args: argparse.Namespace, spark: SparkSession, inputs: RawInputs | None, warehouse: Warehouse) -> int:
    if args.command == "refresh":
        loads.refresh_with_quarantine_job(spark, inputs, warehouse, args.quarantine).show()
    elif args.command == "load":
        loads.load_cleaned_job(args.cleaned, warehouse)
    elif args.command in ("merge", "append"):
        job = loads.merge_arrivals_job if args.command == "merge" else loads.append_arrivals_job
        job(spark, read_raw_table(spark, args.arrivals, args.raw_format), warehouse)
    else:
        rows = loads.check_warehouse_job(warehouse).collect()
        spark.createDataFrame(rows, REPORT_SCHEMA).show(len(rows), truncate=False)
        return 0 if all(row.passed for row in rows) else 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
