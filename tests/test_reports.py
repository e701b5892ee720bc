"""Reports over small made-up inputs, with rows worked out by hand from the reports' rules."""

import tempfile

import pytest

from landfall.operators.quality import QualityCheckError
from landfall.plans import arrival_reports, fact_reports, port_reports, quality_reports, temperature_reports
from landfall.sources.raw import ARRIVAL_COLUMNS
from tests.fixtures import PORT_LINES, write_inputs

# The inputs hold missing ports and visa classes, tied counts, two Portlands, and a city that only case keeps apart.
ARRIVAL_REPORTS = {
    "arrivals_per_port": [("INT", 1), ("NYC", 4), ("POM", 1), ("POO", 1), ("WAS", 1), ("X01", 1), (None, 1)],
    "air_arrivals_per_port_visa": [
        ("", "B1", 1), ("INT", "B2", 1), ("NYC", "", 1), ("NYC", "B2", 1),
        ("POM", "WT", 1), ("POO", "F1", 1), ("WAS", "B2", 1), ("X01", "WB", 1),
    ],
    "arrivals_per_mode": [(1, 8), (3, 1), (None, 1)],
    "arrivals_per_state": [("Maine", 1), ("New York", 2), ("North Carolina", 1), ("Oregon", 1), (None, 3)],
    "immigration_with_ports": [
        (1, "NYC", "B2", "New York", "New York"), (10, "INT", "B2", "Winston-salem", "North Carolina"),
        (2, "NYC", "", "New York", "New York"), (3, "POM", "WT", "Portland", "Maine"),
        (4, "POO", "F1", "Portland", "Oregon"), (9, "WAS", "B2", "Washington Dc  ", None),
    ],
    "unmatched_arrival_ports": [("", 1), ("X01", 1)],
    "top_ports": [(1, "NYC", 2), (2, "", 1), (3, "INT", 1), (4, "POM", 1), (5, "POO", 1), (6, "WAS", 1), (7, "X01", 1)],
}
TEMPERATURE_REPORTS = {
    "february_us_readings": [
        ("2000-02-01", "New York", 1.01), ("2000-02-01", "Portland", 4.0), ("2000-02-01", "Winston-Salem", 3.0),
        ("2001-02-01", "New York", -2.67), ("2001-02-01", "Portland", 7.0), ("2002-02-01", "New York", None),
    ],
    "city_temperature_stats_by_country": [
        ("Canada", "Toronto", -5.0, -5.0, -5.0), ("United States", "New York", -2.67, -0.83, 1.01),
        ("United States", "Portland", 4.0, 5.5, 7.0), ("United States", "Winston-Salem", 3.0, 3.0, 3.0),
    ],
    "temperature_stats_by_month": [
        ("New York", 2, -2.67, -0.83, 1.01), ("New York", 3, 9.0, 9.0, 9.0),
        ("Portland", 2, 4.0, 5.5, 7.0), ("Winston-Salem", 2, 3.0, 3.0, 3.0),
    ],
    "namesake_cities": [("Portland", 2)],
    "profile_missing_readings": [("AverageTemperature", 0, 1), ("City", 0, 0), ("Country", 0, 0), ("dt", 0, 0)],
    "temperature_coverage_by_city": [
        ("New York", "2000-02", "2001-02", 3, 10), ("Portland", "2000-02", "2001-02", 2, 11),
        ("Winston-Salem", "2000-02", "2000-02", 1, 0),
    ],
}
PORT_REPORTS = {
    "placeholder_port_lines": [(PORT_LINES[7], "No PORT Code"), (PORT_LINES[8], "Collapsed")],
    "ports_per_state": [("Maine", 1, 1), ("New York", 1, 1), ("North Carolina", 1, 1), ("Oregon", 1, 1), (None, 3, 3)],
    "ports_without_temperature": [
        ("AGA", "Agana", None), ("EGT", "East Gate", None), ("INT", "Winston-salem", "North Carolina"),
        ("WAS", "Washington Dc  ", None),
    ],
    "case_only_city_mismatches": [("INT", "Winston-salem", "Winston-Salem")],
    "port_state_suffixes": [("DOCK2", 1), ("GU", 1), (None, 1)],
}
FACT_REPORTS = {
    "fact_city_summary": [("New York", 2, 1, -2.67, -0.83, 1.01), ("Portland", 2, 2, 4.0, 5.5, 7.0)],
    "top_arrival_cities": [(1, "New York", 2, -0.83), (2, "Portland", 2, 5.5)],
    "fact_dropouts": [("in_fact", 4), ("no_port", 2), ("no_temperature", 2)],
    "visa_mix_by_city": [("New York", "", 1), ("New York", "B2", 1), ("Portland", "F1", 1), ("Portland", "WT", 1)],
    "table_row_counts": [
        ("airportcode", 7), ("arrivals", 10), ("city_temperatures", 9), ("fact", 4), ("immigration", 8),
        ("port_lines", 9), ("temperature", 3),
    ],
}
# Inputs with a port listed twice, a visa class that is too wide, repeated readings and a city without any.
REPEATED = {
    "arrivals": [("1.0", "NYC", "1.0", "B2"), ("2.0", "NYC", "1.0", "W" * 11)],
    "temperatures": [("2000-02-01", "1.0", "New York", "United States", "40N")] * 3 + [("2000-02-01", None, "Lost", "United States", "1N")] * 2,
    "ports": ["'NYC'='NEW YORK, NY'"] * 2,
}
REPEATED_REPORTS = [
    (temperature_reports.repeated_reading_rows, [
        ("2000-02-01", "1.0", "0.1", "New York", "United States", "40N", "74W", 3),
        ("2000-02-01", None, "0.1", "Lost", "United States", "1N", "74W", 2),
    ]),
    (temperature_reports.cities_without_readings, [("Lost", 1)]),
    (quality_reports.repeated_key_values, [("airportcode", "NYC", 2)]),
    (quality_reports.over_width_values, [("immigration", "visatype", "W" * 11, 11, 1)]),
    (fact_reports.fact_city_summary, [("New York", 4, 1, 1.0, 1.0, 1.0)]),
]
CASES = [
    (getattr(module, name), expected)
    for module, reports in (
        (arrival_reports, ARRIVAL_REPORTS), (temperature_reports, TEMPERATURE_REPORTS),
        (port_reports, PORT_REPORTS), (fact_reports, FACT_REPORTS),
    )
    for name, expected in reports.items()
]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def folder(spark):
    return write_inputs(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/raw")


@pytest.fixture(scope="module")
def repeated(spark):
    return write_inputs(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/raw", **REPEATED)


@pytest.mark.parametrize("report, expected", CASES, ids=lambda value: getattr(value, "__name__", ""))
def test_report(spark, folder, report, expected):
    assert rows(report(spark, folder)) == sorted(expected, key=repr)


@pytest.mark.parametrize("report, expected", REPEATED_REPORTS, ids=lambda value: getattr(value, "__name__", ""))
def test_report_of_repeated_rows(spark, repeated, report, expected):
    assert rows(report(spark, repeated)) == sorted(expected, key=repr)


def test_repeated_ports_fail_the_fact_check(spark, repeated):
    with pytest.raises(QualityCheckError, match="repeated=2"):
        quality_reports.check_fact_cicid_unique(spark, repeated)


def test_a_listing_of_placeholders_fails_the_row_count_check(spark, tmp_folder):
    write_inputs(spark, tmp_folder + "/raw", ports=PORT_LINES[7:])
    with pytest.raises(QualityCheckError, match="airportcode"):
        quality_reports.check_dimensions_non_empty(spark, tmp_folder + "/raw")


def write_records(spark, folder, records):
    """Air arrivals with the given fields, all others NULL; ports and temperatures as usual."""
    full = [tuple({"cicid": str(n), "i94mode": "1.0", **record}.get(c) for c in ARRIVAL_COLUMNS) for n, record in enumerate(records)]
    spark.createDataFrame(full, ", ".join(f"`{c}` string" for c in ARRIVAL_COLUMNS)).write.parquet(f"{folder}/arrivals.parquet")
    return folder


def test_stay_lengths(spark, tmp_folder):
    stays = [("B2", "10.0", "15.0"), ("B2", "10.9", "12.0"), (None, "20", "10"), ("WT", "5", None), ("WT", "x", "9")]
    records = [{"visatype": visa, "arrdate": come, "depdate": gone} for visa, come, gone in stays]
    write_records(spark, tmp_folder, records + [{"i94mode": "2.0", "visatype": "B2", "arrdate": "1", "depdate": "99"}])
    assert rows(arrival_reports.stay_length_by_visa(spark, tmp_folder)) == [("", -10, -10.0, -10), ("B2", 2, 3.5, 5)]


def test_overstays(spark, tmp_folder):
    # 2016-02-01 is day 20485.
    ends = [("02012016", "20485.0"), ("02012016", "20486.0"), ("02012016", None), ("D/S", None), ("02302016", "1"), (None, "1"), ("2012016", "1"), ("02012016\n", "1")]
    write_records(spark, tmp_folder, [{"visatype": "B2", "dtaddto": end, "depdate": gone} for end, gone in ends])
    assert rows(arrival_reports.overstays_by_visa(spark, tmp_folder)) == [("B2", 8, 1, 1, 1, 1, 4)]


def test_states_of_address(spark, tmp_folder):
    write_records(spark, tmp_folder, [{"i94addr": code} for code in ("NY", "NY", "99", None)])
    assert rows(arrival_reports.arrivals_by_address_state(spark, tmp_folder)) == [("99", None, 1), ("NY", "New York", 2), (None, None, 1)]
