"""Hot keys: one port with a third of all arrivals, many missing keys, many copies."""

import pytest
from pyspark.sql import functions as F

from landfall.operators import joins
from landfall.operators.arrivals import clean_arrivals
from landfall.operators.ports import parse_port_lines
from landfall.operators.temperatures import city_temperature_stats
from landfall.plans import fact_reports
from landfall.plans.jobs import clean_raw_files_job
from landfall.plans.model import Dimensions
from landfall.sources import RawInputs
from tests.fixtures import ARRIVALS, PORT_LINES, TEMPERATURES, arrivals_df, ports_df, temperatures_df, write_inputs


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def skewed_arrivals(n=3000):
    """Made-up arrivals: a third at NYC, a tail of other ports, some keys not numbers."""
    out = list(ARRIVALS)
    for i in range(n):
        port = "NYC" if i % 3 == 0 else ("POM", "POO", "WAS", "INT", "AGA", "ZZZ")[i % 6]
        cicid = f"{100 + i}.0" if i % 10 else f"k{i}"
        out.append((cicid, port, "1.0" if i % 7 else "3.0", ("B2", "WT", None)[i % 3]))
    return out


@pytest.fixture(scope="module")
def dims(spark):
    temps = TEMPERATURES + [("1999-02-01", "2.0", "New York", "United States", "40N")] * 500  # many copies
    return Dimensions(
        clean_arrivals(arrivals_df(spark, skewed_arrivals()).repartition(6)),
        city_temperature_stats(temperatures_df(spark, temps)),
        parse_port_lines(ports_df(spark, PORT_LINES + [PORT_LINES[0]])),  # NYC twice
    )


def test_shuffle_join_beyond_the_bound_equals_broadcast(spark, dims):
    broadcast = joins.fact_rows(dims.immigration, dims.airportcode, dims.temperature)
    shuffled = joins.fact_rows(dims.immigration, dims.airportcode, dims.temperature, max_broadcast_rows=0)
    assert rows(shuffled) == rows(broadcast)
    assert len(rows(broadcast)) > 1000


def test_copies_count_once_in_statistics(dims):
    ny = [r for r in dims.temperature.collect() if r.city == "New York"][0]
    assert (ny.min_temp, ny.max_temp) == (-2.67, 2.0)
    assert ny.avg_temp == round((1.01 - 2.67 + 2.0) / 3, 2)


def test_pre_aggregated_city_counts_equal_counting_fact_rows(dims):
    per_city = {r.city: (r.arrivals, r.ports) for r in fact_reports.fact_arrivals_per_city(dims).collect()}
    fact = dims.fact()
    direct = {
        r.city: (r.arrivals, r.ports)
        for r in fact.groupBy("city").agg(F.count(F.lit(1)).alias("arrivals"), F.count_distinct("code").alias("ports")).collect()
    }
    assert per_city == direct


def test_cleaning_reads_csv_and_text_inputs(spark, tmp_folder):
    arrivals_df(spark).write.option("header", True).option("escape", '"').csv(f"{tmp_folder}/arrivals.csv")
    temperatures_df(spark).write.option("header", True).option("escape", '"').csv(f"{tmp_folder}/temps.csv")
    ports_df(spark).write.text(f"{tmp_folder}/ports.txt")
    inputs = RawInputs(f"{tmp_folder}/arrivals.csv", f"{tmp_folder}/temps.csv", f"{tmp_folder}/ports.txt")
    counts = {r.dataset: r.rows for r in clean_raw_files_job(spark, inputs, f"{tmp_folder}/out").collect()}
    assert counts == {"immigration": 8, "temperature": 3, "airportcode": 7}
    parquet = RawInputs.in_folder(write_inputs(spark, f"{tmp_folder}/pq"))
    from_parquet = Dimensions.from_raw(spark, parquet)
    assert rows(spark.read.parquet(f"{tmp_folder}/out/airportcode")) == rows(from_parquet.airportcode)
    assert rows(spark.read.parquet(f"{tmp_folder}/out/temperature")) == rows(from_parquet.temperature)


def test_visa_mix_with_shared_cicids_equals_all_pairs(spark, tmp_folder):
    # Made-up arrivals where texts '1', '1.0' and '1.00' share cicid 1 (and 2 twice).
    arrivals = ARRIVALS[1:] + [("1", "NYC", "1.0", "F1"), ("1.00", "POM", "1.0", "B2"), ("1.0", "NYC", "1.0", "B2"),
                               ("2", "NYC", "1.0", "WT")]
    folder = write_inputs(spark, f"{tmp_folder}/raw", arrivals=arrivals)
    got = rows(fact_reports.visa_mix_by_city(spark, folder))
    dims = Dimensions.from_folder(spark, folder)
    f = dims.fact().alias("f")
    i = dims.immigration.alias("i")
    pairs = f.join(i, F.col("f.cicid") == F.col("i.cicid")).groupBy("f.city", "i.visatype").agg(
        F.count(F.lit(1)).alias("arrivals")
    )
    assert got == rows(pairs)
    assert ("New York", "B2", 4) in got  # two fact rows of cicid 1 times its two B2 arrivals
