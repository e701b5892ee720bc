"""Every report with reference SQL agrees with DuckDB over the same raw tables."""

import math

import duckdb
import pytest

from landfall.operators.quality import QualityCheckError
from landfall.plans import arrival_reports as arr
from landfall.plans import fact_reports as fct
from landfall.plans import jobs
from landfall.plans import port_reports as prt
from landfall.plans import quality_reports as qual
from landfall.plans import refresh
from landfall.plans import temperature_reports as tmp

CASES = {
    "arrivals_per_port": (arr.arrivals_per_port, arr.ARRIVALS_PER_PORT_SQL),
    "air_arrivals_per_port_visa": (arr.air_arrivals_per_port_visa, arr.AIR_ARRIVALS_PER_PORT_VISA_SQL),
    "arrivals_per_mode": (arr.arrivals_per_mode, arr.ARRIVALS_PER_MODE_SQL),
    "arrivals_per_state": (arr.arrivals_per_state, arr.ARRIVALS_PER_STATE_SQL),
    "immigration_with_ports": (arr.immigration_with_ports, arr.IMMIGRATION_WITH_PORTS_SQL),
    "unmatched_arrival_ports": (arr.unmatched_arrival_ports, arr.UNMATCHED_ARRIVAL_PORTS_SQL),
    "top_ports": (arr.top_ports, arr.TOP_PORTS_SQL),
    "check_raw_cicid_unique": (arr.check_raw_cicid_unique, arr.CHECK_RAW_CICID_UNIQUE_SQL),
    "check_immigration_distinct": (arr.check_immigration_distinct, arr.CHECK_IMMIGRATION_DISTINCT_SQL),
    "profile_missing_arrivals": (arr.profile_missing_arrivals, arr.PROFILE_MISSING_ARRIVALS_SQL),
    "february_us_readings": (tmp.february_us_readings, tmp.FEBRUARY_US_READINGS_SQL),
    "city_temperature_stats_by_country": (tmp.city_temperature_stats_by_country, tmp.CITY_TEMPERATURE_STATS_BY_COUNTRY_SQL),
    "temperature_stats_by_month": (tmp.temperature_stats_by_month, tmp.TEMPERATURE_STATS_BY_MONTH_SQL),
    "namesake_cities": (tmp.namesake_cities, tmp.NAMESAKE_CITIES_SQL),
    "repeated_reading_rows": (tmp.repeated_reading_rows, tmp.REPEATED_READING_ROWS_SQL),
    "cities_without_readings": (tmp.cities_without_readings, tmp.CITIES_WITHOUT_READINGS_SQL),
    "profile_missing_readings": (tmp.profile_missing_readings, tmp.PROFILE_MISSING_READINGS_SQL),
    "placeholder_port_lines": (prt.placeholder_port_lines, prt.PLACEHOLDER_PORT_LINES_SQL),
    "ports_per_state": (prt.ports_per_state, prt.PORTS_PER_STATE_SQL),
    "ports_without_temperature": (prt.ports_without_temperature, prt.PORTS_WITHOUT_TEMPERATURE_SQL),
    "case_only_city_mismatches": (prt.case_only_city_mismatches, prt.CASE_ONLY_CITY_MISMATCHES_SQL),
    "fact_city_summary": (fct.fact_city_summary, fct.FACT_CITY_SUMMARY_SQL),
    "top_arrival_cities": (fct.top_arrival_cities, fct.TOP_ARRIVAL_CITIES_SQL),
    "fact_dropouts": (fct.fact_dropouts, fct.FACT_DROPOUTS_SQL),
    "visa_mix_by_city": (fct.visa_mix_by_city, fct.VISA_MIX_BY_CITY_SQL),
    "table_row_counts": (fct.table_row_counts, fct.TABLE_ROW_COUNTS_SQL),
    "check_not_null": (qual.check_not_null, qual.CHECK_NOT_NULL_SQL),
    "check_max_length": (qual.check_max_length, qual.CHECK_MAX_LENGTH_SQL),
    "check_primary_key": (qual.check_primary_key, qual.CHECK_PRIMARY_KEY_SQL),
    "quality_report": (qual.quality_report, qual.QUALITY_REPORT_SQL),
    "repeated_key_values": (qual.repeated_key_values, qual.REPEATED_KEY_VALUES_SQL),
    "over_width_values": (qual.over_width_values, qual.OVER_WIDTH_VALUES_SQL),
    "check_dimensions_non_empty": (qual.check_dimensions_non_empty, qual.CHECK_DIMENSIONS_NON_EMPTY_SQL),
    "check_fact_cicid_unique": (qual.check_fact_cicid_unique, qual.CHECK_FACT_CICID_UNIQUE_SQL),
    "clean_arrivals": (jobs.clean_arrivals, arr.CLEAN_ARRIVALS_SQL),
    "city_temperature_stats": (jobs.city_temperature_stats, tmp.CITY_TEMPERATURE_STATS_SQL),
    "parse_port_codes": (jobs.parse_port_codes, prt.PARSE_PORT_CODES_SQL),
    "clean_raw_files": (jobs.clean_raw_files, jobs.CLEAN_RAW_FILES_SQL),
    "overwrite_parquet": (jobs.overwrite_parquet, prt.PARSE_PORT_CODES_SQL),
    "reload_immigration": (jobs.reload_immigration, arr.CLEAN_ARRIVALS_SQL),
    "reload_temperature": (jobs.reload_temperature, tmp.CITY_TEMPERATURE_STATS_SQL),
    "reload_airportcode": (jobs.reload_airportcode, prt.PARSE_PORT_CODES_SQL),
    "visitors_present_by_port": (arr.visitors_present_by_port, arr.VISITORS_PRESENT_BY_PORT_SQL),
    "port_city_suggestions": (fct.port_city_suggestions, fct.PORT_CITY_SUGGESTIONS_SQL),
    "temperature_effect_by_visa": (fct.temperature_effect_by_visa, fct.TEMPERATURE_EFFECT_BY_VISA_SQL),
    "warming_trend_by_location": (tmp.warming_trend_by_location, tmp.WARMING_TREND_BY_LOCATION_SQL),
    "refresh_warehouse": (refresh.refresh_warehouse, qual.QUALITY_REPORT_SQL),
    "refresh_after_interrupt": (refresh.refresh_after_interrupt, refresh.REFRESH_ROW_COUNTS_SQL),
    "late_arrival_records": (arr.late_arrival_records, arr.LATE_ARRIVAL_RECORDS_SQL),
    "port_state_suffixes": (prt.port_state_suffixes, prt.PORT_STATE_SUFFIXES_SQL),
    "temperature_coverage_by_city": (tmp.temperature_coverage_by_city, tmp.TEMPERATURE_COVERAGE_BY_CITY_SQL),
    "arrivals_by_address_state": (arr.arrivals_by_address_state, arr.ARRIVALS_BY_ADDRESS_STATE_SQL),
    "stay_length_by_visa": (arr.stay_length_by_visa, arr.STAY_LENGTH_BY_VISA_SQL),
    "overstays_by_visa": (arr.overstays_by_visa, arr.OVERSTAYS_BY_VISA_SQL),
}
# Checks that fail, by design, on the odd tables (repeated port codes).
FAILS_ON_ODD = {"check_fact_cicid_unique", "refresh_warehouse", "refresh_after_interrupt"}


def normalized(rows):
    return sorted(
        (tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows), key=repr
    )


def duck(folder):
    con = duckdb.connect()
    for t in ("arrivals", "city_temperatures", "port_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scale(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    return request.param, folder, duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, scale, name):
    label, folder, con = scale
    query, sql = CASES[name]
    if label == "odd" and name in FAILS_ON_ODD:
        with pytest.raises(QualityCheckError):
            query(spark, folder).collect()
        return
    got = normalized(tuple(r) for r in query(spark, folder).collect())
    assert got == normalized(con.execute(sql).fetchall())
