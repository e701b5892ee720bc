"""Each quality check passes on good input and fails on input broken one way."""

import pytest
from pyspark.sql import functions as F

from landfall.operators import quality
from landfall.operators.arrivals import clean_arrivals
from landfall.operators.profile import profile_missing
from landfall.plans.model import Dimensions
from landfall.plans.quality_reports import full_report, stage_fact
from landfall.plans.jobs import clean_arrivals_job
from tests.fixtures import ARRIVALS, PORT_LINES, TEMPERATURES, arrivals_df, ports_df, temperatures_df
from landfall.operators.ports import parse_port_lines
from landfall.operators.temperatures import city_temperature_stats


def report_of(spark, arrivals=ARRIVALS, temperatures=TEMPERATURES, ports=PORT_LINES):
    dims = Dimensions(
        clean_arrivals(arrivals_df(spark, arrivals)),
        city_temperature_stats(temperatures_df(spark, temperatures)),
        parse_port_lines(ports_df(spark, ports)),
    )
    tables = {**dims.tables(), "fact": stage_fact(spark, dims.fact())}
    return {(r.table_name, r.check_name, r.column_name): (r.observed, r.passed) for r in full_report(tables).collect()}


def failed(report):
    return {k: v for k, v in report.items() if not v[1]}


def test_good_input_passes_every_check(spark):
    report = report_of(spark)
    assert failed(report) == {}
    assert report[("fact", "non_empty", None)] == (4, True)
    assert len(report) == 26


def test_repeated_port_line_breaks_keys_and_multiplies_facts(spark):
    report = report_of(spark, ports=PORT_LINES + [PORT_LINES[0]])
    assert failed(report) == {
        ("airportcode", "primary_key", "code"): (1, False),
        ("fact", "unique", "cicid"): (2, False),
    }
    assert report[("fact", "non_empty", None)] == (6, True)


def test_air_arrival_without_cicid_fails_not_null_and_key(spark):
    report = report_of(spark, arrivals=ARRIVALS + [(None, "NYC", "1.0", "B2")])
    assert failed(report) == {
        ("immigration", "not_null", "cicid"): (1, False),
        ("immigration", "primary_key", "cicid"): (1, False),
        ("fact", "not_null", "cicid"): (1, False),
    }


def test_city_without_readings_fails_not_null(spark):
    report = report_of(spark, temperatures=TEMPERATURES + [("2000-02-01", None, "Empty City", "United States", "1N")])
    assert {k for k in failed(report)} == {
        ("temperature", "not_null", "min_temp"),
        ("temperature", "not_null", "avg_temp"),
        ("temperature", "not_null", "max_temp"),
    }


def test_four_letter_code_fails_width(spark):
    report = report_of(spark, ports=PORT_LINES + ["   'ABCD'\t=\t'SOMEWHERE, NY'"])
    assert failed(report) == {("airportcode", "max_length", "code"): (1, False)}


def test_canada_only_leaves_temperature_and_fact_empty(spark):
    canada = [(dt, t, city, "Canada", lat) for dt, t, city, _, lat in TEMPERATURES]
    report = report_of(spark, temperatures=canada)
    assert failed(report) == {
        ("temperature", "non_empty", None): (0, False),
        ("fact", "non_empty", None): (0, False),
    }
    assert report[("fact", "unique", "cicid")] == (0, True)  # an empty fact passes


def test_width_counts_utf8_bytes(spark):
    city = "É" * 26  # 26 characters, 52 bytes
    report = report_of(spark, ports=PORT_LINES + [f"'ZZZ' = '{city}, NY'"])
    assert failed(report) == {("airportcode", "max_length", "city"): (1, False)}


def test_profile_counts_placeholders_and_nulls_apart(spark):
    df = spark.createDataFrame([(None,), ("",), ("NULLS",), ("NaN",), ("a",), (" nan ",), ("1.5",)], "v string")
    assert profile_missing(df).collect()[0].asDict() == {"column_name": "v", "n_flagged": 4, "n_null": 1}


def test_clean_job_fails_before_writing_on_repeated_raw_key(spark, tmp_folder):
    src = f"{tmp_folder}/arrivals.parquet"
    # '1.0' again, on a sea arrival: the raw check covers every mode.
    arrivals_df(spark, ARRIVALS + [("1.0", "NYC", "2.0", "B2")]).write.parquet(src)
    with pytest.raises(quality.QualityCheckError):
        clean_arrivals_job(spark, src, f"{tmp_folder}/immigration")
    with pytest.raises(Exception):
        spark.read.parquet(f"{tmp_folder}/immigration").count()


def test_clean_job_fails_on_identical_cleaned_rows(spark, tmp_folder):
    src = f"{tmp_folder}/arrivals.parquet"
    # '1' and '1.0' differ as text but clean to the same row.
    arrivals_df(spark, ARRIVALS + [("1", "NYC", "1.0", "B2")]).write.parquet(src)
    with pytest.raises(quality.QualityCheckError, match="distinct_rows"):
        clean_arrivals_job(spark, src, f"{tmp_folder}/immigration")


def test_candidate_key_checks_equal_direct_checks(spark):
    from landfall.plans.jobs import arrival_key_checks

    # Made-up keys: missing, non-numeric, equal as numbers but not as text, repeated in other modes.
    messy = ARRIVALS + [
        (None, "NYC", "1.0", "B2"), (None, "NYC", "1.0", "B2"), ("abc", "POM", "1.0", "WT"), ("abc", "POM", "2.0", "WT"),
        ("1", "NYC", "1.0", "B2"), ("1.00", "NYC", "1.0", "B2"), ("3", "POM", "1.0", "XX"), ("9.0", "WAS", "3.0", "B2"),
        ("11.5", "NYC", "1.0", "B2"), ("11.9", "NYC", "1.0", "B2"), ("12", "NYC", "1.0", None),
    ]
    raw = arrivals_df(spark, messy)
    got = {(r.table_name, r.check_name): r.observed for r in arrival_key_checks(spark, raw).collect()}
    keys = raw.select(F.coalesce(F.col("cicid"), F.lit("")).alias("cicid"))
    direct_unique = quality.unique_check(keys, "arrivals", "cicid").first().observed
    direct_distinct = quality.distinct_rows_check(clean_arrivals(raw), "immigration").first().observed
    assert got == {("arrivals", "unique"): direct_unique, ("immigration", "distinct_rows"): direct_distinct}
    # three rows clean to (1, NYC, B2), two to (NULL, NYC, B2), two to (11, NYC, B2)
    assert direct_unique == 3 and direct_distinct == 4
