"""Column functions against exact Python arithmetic."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from landfall.functions import lenient_int, rounded_reading, state_name, title_case
from landfall.operators.temperatures import reading_stats


def test_lenient_int(spark):
    cases = {
        "7.0": 7, " 12.0 ": 12, "-3.7": -3, "1e3": 1000, "2147483647.9": 2147483647,
        "2147483648": None, "abc": None, "": None, None: None, "NaN": None,
        # texts a double parser reads but a decimal reader does not
        "0x1p3": None, "7.0d": None, "7.0F": None, "Infinity": None, "-Infinity": None,
        # long texts take the exact decimal path
        "2147483647.99999999999": 2147483647, "-2147483648.999999999999": -2147483648,
        "99999999999999999999.9": None, "1.5e-300": 0, "-0.5": 0, "+12.": 12, ".9": 0,
    }
    df = spark.createDataFrame([(k,) for k in cases], "x string")
    got = {r.x: r.i for r in df.select("x", lenient_int("x").alias("i")).collect()}
    assert got == cases


def test_rounded_reading_rounds_the_decimal_text(spark):
    cases = {"1.005": 1.01, "-2.665": -2.67, "2.675": 2.68, "-0.004": 0.0, "abc": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "x string")
    got = {r.x: r.r for r in df.select("x", rounded_reading("x").alias("r")).collect()}
    assert got == cases
    nan = spark.createDataFrame([("NaN",)], "x string").select(rounded_reading("x")).first()[0]
    assert nan != nan


def _exact_mean(values):
    hundredths = [int((Decimal(v) * 100).to_integral_value()) for v in values]
    mean = Decimal(sum(hundredths)) / Decimal(len(hundredths))
    return float(mean.quantize(Decimal(1), rounding=ROUND_HALF_UP) / 100)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-9999, max_value=9999), min_size=1, max_size=40))
def test_exact_mean_matches_decimal_arithmetic(spark, hundredths):
    values = [f"{Decimal(h) / 100:.2f}" for h in hundredths]
    df = spark.createDataFrame([("c", float(v)) for v in values], "city string, average_temperature double")
    got = reading_stats(df, ["city"]).first()
    assert got.avg_temp == _exact_mean(values)
    assert got.min_temp == min(float(v) for v in values)
    assert got.max_temp == max(float(v) for v in values)


def test_stats_with_nan_and_only_nulls(spark):
    df = spark.createDataFrame(
        [("a", 1.0), ("a", float("nan")), ("b", None), ("b", None)], "city string, average_temperature double"
    )
    got = {r.city: r for r in reading_stats(df, ["city"]).collect()}
    assert got["a"].min_temp == 1.0 and got["a"].max_temp != got["a"].max_temp and got["a"].avg_temp != got["a"].avg_temp
    assert (got["b"].min_temp, got["b"].avg_temp, got["b"].max_temp) == (None, None, None)


def test_title_case_and_states(spark):
    df = spark.createDataFrame([("WINSTON-SALEM", "NC"), (" MCALLEN  ", "DC"), ("ÑANDÚ", None)], "c string, s string")
    got = df.select(title_case("c").alias("t"), state_name(F.col("s")).alias("n")).collect()
    assert [tuple(r) for r in got] == [("Winston-salem", "North Carolina"), (" Mcallen  ", None), ("Ñandú", None)]


def test_surplus_decimals_are_cut_not_rounded(spark):
    texts = ["1.999999999999999999999", "-1.999999999999999999999", "2147483647.99999999999999999999999"]
    df = spark.createDataFrame([(x,) for x in texts], "x string")
    assert [r.i for r in df.select(lenient_int("x").alias("i")).collect()] == [1, -1, 2147483647]
    reading = spark.createDataFrame([("1.00499999999999999999999",)], "x string").select(rounded_reading("x")).first()[0]
    assert reading == 1.0
