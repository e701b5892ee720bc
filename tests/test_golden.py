"""The cleaning jobs and the fact join on a small hand-made input."""

import pytest

from landfall.operators.arrivals import clean_arrivals
from landfall.operators.ports import parse_port_lines
from landfall.operators.temperatures import city_temperature_stats
from landfall.plans.model import Dimensions
from tests.fixtures import arrivals_df, ports_df, temperatures_df


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def dims(spark):
    return Dimensions(
        clean_arrivals(arrivals_df(spark)),
        city_temperature_stats(temperatures_df(spark)),
        parse_port_lines(ports_df(spark)),
    )


def test_immigration(dims):
    assert rows(dims.immigration) == sorted(
        [
            (1, "NYC", "B2"),
            (2, "NYC", ""),  # a missing visa class becomes ''
            (3, "POM", "WT"),
            (4, "POO", "F1"),
            (7, "", "B1"),  # 5 is not air, 6 has no mode
            (8, "X01", "WB"),
            (9, "WAS", "B2"),
            (10, "INT", "B2"),
        ],
        key=repr,
    )


def test_temperature(dims):
    # Ties round away from zero; the NULL and March readings are ignored;
    # Portland's two equal readings on one date count once (mean 5.5, not 5.0).
    assert rows(dims.temperature) == sorted(
        [("New York", -2.67, -0.83, 1.01), ("Portland", 4.0, 5.5, 7.0), ("Winston-Salem", 3.0, 3.0, 3.0)], key=repr
    )


def test_airportcode(dims):
    assert rows(dims.airportcode) == sorted(
        [
            ("NYC", "New York", "New York"),
            ("POM", "Portland", "Maine"),
            ("POO", "Portland", "Oregon"),
            ("WAS", "Washington Dc  ", None),  # no comma: padding stays, no state
            ("INT", "Winston-salem", "North Carolina"),
            ("AGA", "Agana", None),  # a territory is not a state
            ("EGT", "East Gate", None),  # two commas: the middle piece is no state
        ],
        key=repr,
    )


def test_fact(dims):
    assert rows(dims.fact()) == sorted(
        [(1, "New York", "NYC"), (2, "New York", "NYC"), (3, "Portland", "POM"), (4, "Portland", "POO")], key=repr
    )


def test_same_rows_with_ansi_mode_off(spark, dims):
    expected = {name: rows(df) for name, df in {**dims.tables(), "fact": dims.fact()}.items()}
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        lenient = Dimensions(
            clean_arrivals(arrivals_df(spark)),
            city_temperature_stats(temperatures_df(spark)),
            parse_port_lines(ports_df(spark)),
        )
        got = {name: rows(df) for name, df in {**lenient.tables(), "fact": lenient.fact()}.items()}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert got == expected


def test_results_do_not_depend_on_partitioning(spark, dims):
    spread = Dimensions(
        clean_arrivals(arrivals_df(spark).repartition(7)),
        city_temperature_stats(temperatures_df(spark).repartition(5)),
        parse_port_lines(ports_df(spark).repartition(3)),
    )
    assert rows(spread.fact()) == rows(dims.fact())
    assert rows(spread.temperature) == rows(dims.temperature)
