"""Streams: restarts neither lose nor double rows; keys are checked across batches."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from landfall.operators.arrivals import clean_arrivals
from landfall.operators.ports import parse_port_lines
from landfall.operators.temperatures import city_temperature_stats
from landfall.plans.model import Dimensions
from landfall.streaming.arrivals import arrivals_per_port_stream, clean_arrivals_stream
from landfall.streaming.fact import fact_stream
from landfall.streaming.temperatures import temperature_stats_stream
from tests.fixtures import TEMPERATURES, arrivals_df, ports_df, temperatures_df


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def feed(df, source, parts):
    """Append ``df`` to the stream folder as ``parts`` files."""
    df.repartition(parts).write.mode("append").parquet(source)


def test_clean_stream_with_restart_equals_batch(spark, tmp_folder):
    src, out, chk = f"{tmp_folder}/src", f"{tmp_folder}/out", f"{tmp_folder}/chk"
    raw = arrivals_df(spark)
    feed(raw.where(F.col("cicid").isin("1.0", "2.0", "3.0", "5.0")), src, 2)
    clean_arrivals_stream(spark, src, out, chk, max_files_per_trigger=1)
    feed(raw.where(~F.col("cicid").isin("1.0", "2.0", "3.0", "5.0")), src, 3)
    got = clean_arrivals_stream(spark, src, out, chk, max_files_per_trigger=1)
    assert rows(got) == rows(clean_arrivals(raw))


def test_clean_stream_fails_on_key_seen_in_an_earlier_batch(spark, tmp_folder):
    src, out, chk = f"{tmp_folder}/src", f"{tmp_folder}/out", f"{tmp_folder}/chk"
    feed(arrivals_df(spark), src, 1)
    clean_arrivals_stream(spark, src, out, chk)
    feed(arrivals_df(spark, [("4.0", "NYC", "3.0", "B2")]), src, 1)  # '4.0' again, as a land arrival
    with pytest.raises(StreamingQueryException, match="check_name=unique, column_name=cicid, observed=1, example=4.0"):
        clean_arrivals_stream(spark, src, out, chk)


def test_port_counts_stream_with_restart(spark, tmp_folder):
    src, out, chk = f"{tmp_folder}/src", f"{tmp_folder}/out", f"{tmp_folder}/chk"
    raw = arrivals_df(spark)
    feed(raw.limit(4), src, 2)
    arrivals_per_port_stream(spark, src, out, chk, max_files_per_trigger=1)
    feed(raw.subtract(raw.limit(4)), src, 2)
    got = arrivals_per_port_stream(spark, src, out, chk, max_files_per_trigger=1)
    assert rows(got) == rows(raw.groupBy("i94port").agg(F.count(F.lit(1)).alias("arrivals")))


def test_temperature_stream_drops_copies_across_batches(spark, tmp_folder):
    src, out, chk = f"{tmp_folder}/src", f"{tmp_folder}/out", f"{tmp_folder}/chk"
    raw = temperatures_df(spark)
    feed(raw, src, 1)
    temperature_stats_stream(spark, src, out, chk)
    # The same rows again, late and in two more files: nothing may change.
    feed(raw, src, 2)
    got = temperature_stats_stream(spark, src, out, chk, max_files_per_trigger=1)
    assert rows(got) == rows(city_temperature_stats(temperatures_df(spark, TEMPERATURES)))


def test_fact_stream_gives_each_row_once_with_distinct_ids(spark, tmp_folder):
    src, out, chk = f"{tmp_folder}/src", f"{tmp_folder}/out", f"{tmp_folder}/chk"
    raw = arrivals_df(spark)
    ports = parse_port_lines(ports_df(spark))
    temps = city_temperature_stats(temperatures_df(spark))
    feed(raw.where(F.col("cicid").isin("1.0", "4.0")), src, 2)
    fact_stream(spark, src, ports, temps, out, chk, max_files_per_trigger=1)
    feed(raw.where(~F.col("cicid").isin("1.0", "4.0")), src, 2)
    got = fact_stream(spark, src, ports, temps, out, chk, max_files_per_trigger=1)
    ids = [r.factid for r in got.collect()]
    assert len(ids) == len(set(ids)) and min(ids) >= 1
    expected = Dimensions(clean_arrivals(raw), temps, ports).fact()
    assert rows(got.drop("factid")) == rows(expected)


def test_csv_stream_follows_the_header_and_keeps_line_breaks(spark, tmp_folder):
    # Made up for the test: an export with a row index first and a visa class broken over two lines.
    src = f"{tmp_folder}/src"
    raw = arrivals_df(spark, [("1.0", "NYC", "1.0", "B\n2"), ("2.0", "POM", "1.0", "WT")])
    indexed = raw.select(F.lit("77").alias("index"), *[F.col(f"`{name}`") for name in raw.columns])
    indexed.coalesce(1).write.option("header", True).option("escape", '"').csv(src)
    got = clean_arrivals_stream(spark, src, f"{tmp_folder}/out", f"{tmp_folder}/chk", fmt="csv")
    assert rows(got) == rows(clean_arrivals(raw))


@pytest.mark.parametrize("together", [True, False])
def test_clean_stream_fails_on_identical_cleaned_rows(spark, tmp_folder, together):
    src, out, chk = f"{tmp_folder}/src", f"{tmp_folder}/out", f"{tmp_folder}/chk"
    one, same = ("1", "NYC", "1.0", "B2"), ("1.0", "NYC", "1.0", "B2")
    feed(arrivals_df(spark, [one, same] if together else [one]), src, 1)
    if not together:
        assert rows(clean_arrivals_stream(spark, src, out, chk)) == [(1, "NYC", "B2")]
        feed(arrivals_df(spark, [same]), src, 1)
    with pytest.raises(StreamingQueryException, match="check_name=distinct_rows, observed=1"):
        clean_arrivals_stream(spark, src, out, chk)


def test_clean_stream_takes_one_number_with_different_fields(spark, tmp_folder):
    raw = arrivals_df(spark, [("1", "NYC", "1.0", "B2"), ("1.0", "POM", "1.0", "B2"), ("01", "NYC", "3.0", "B2")])
    feed(raw, f"{tmp_folder}/src", 1)
    got = clean_arrivals_stream(spark, f"{tmp_folder}/src", f"{tmp_folder}/out", f"{tmp_folder}/chk")
    assert rows(got) == [(1, "NYC", "B2"), (1, "POM", "B2")]


def test_clean_stream_remembers_keys_as_bits(spark, tmp_folder):
    chk = f"{tmp_folder}/chk"
    raw = arrivals_df(spark, [(f"{n}.0", "NYC", "1.0", "B2") for n in range(1000)])
    feed(raw, f"{tmp_folder}/src", 2)
    assert clean_arrivals_stream(spark, f"{tmp_folder}/src", f"{tmp_folder}/out", chk, max_files_per_trigger=1).count() == 1000
    assert spark.read.parquet(f"{chk}-seen/version=1").count() == 16
    assert not os.path.exists(f"{chk}/state")


def test_clean_stream_compares_keys_without_a_number(spark, tmp_folder):
    # Keys made up for the test.
    src, out, chk = f"{tmp_folder}/src", f"{tmp_folder}/out", f"{tmp_folder}/chk"
    feed(arrivals_df(spark, [("a", "NYC", "1.0", "B2"), ("b", "POM", "3.0", "B2"), ("c", "POM", "3.0", "B2")]), src, 1)
    assert rows(clean_arrivals_stream(spark, src, out, chk)) == [(None, "NYC", "B2")]
    feed(arrivals_df(spark, [("b", "NYC", "3.0", "B2"), ("d", "NYC", "1.0", "B2")]), src, 1)
    with pytest.raises(StreamingQueryException, match="(?s)observed=1, example=b.*check_name=distinct_rows, observed=1"):
        clean_arrivals_stream(spark, src, out, chk)


def test_streams_keep_only_the_latest_two_versions(spark, tmp_folder):
    ports, temps = parse_port_lines(ports_df(spark)), city_temperature_stats(temperatures_df(spark))
    feed(arrivals_df(spark), f"{tmp_folder}/arrivals", 4)
    fact_stream(spark, f"{tmp_folder}/arrivals", ports, temps, f"{tmp_folder}/fact", f"{tmp_folder}/chk1", max_files_per_trigger=1)
    feed(temperatures_df(spark), f"{tmp_folder}/readings", 4)
    got = temperature_stats_stream(spark, f"{tmp_folder}/readings", f"{tmp_folder}/stats", f"{tmp_folder}/chk2", max_files_per_trigger=1)
    assert rows(got) == rows(temps)
    for folder in ("fact/last_ids", "stats/partials"):
        assert sorted(os.listdir(f"{tmp_folder}/{folder}")) == ["version=0", "version=1"]


def write_csv(folder, name, header, *lines):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w") as file:
        file.write("\n".join([header, *lines, ""]))


def test_csv_files_land_in_an_empty_folder_each_with_its_own_header(spark, tmp_folder):
    # Made up for the test: an index first, another column order, and a column nobody knows.
    src, out, chk = f"{tmp_folder}/src", f"{tmp_folder}/out", f"{tmp_folder}/chk"
    os.makedirs(src)
    assert clean_arrivals_stream(spark, src, out, chk, fmt="csv").count() == 0
    write_csv(src, "a.csv", ",cicid,i94port,i94mode,visatype", "777,5.0,NYC,1.0,B2", '778,6.0,"","1.0","W\nT"')
    assert rows(clean_arrivals_stream(spark, src, out, chk, fmt="csv")) == [(5, "NYC", "B2"), (6, "", "W\nT")]
    write_csv(src, "b.csv", "visatype,note,i94mode,i94port,cicid", "F1,x,1.0,POM,7.0", ",,3.0,POM,8.0")
    write_csv(src, "c.csv", "i94mode,cicid,i94port,visatype", "1.0,9.0,,")
    got = clean_arrivals_stream(spark, src, out, chk, fmt="csv", max_files_per_trigger=1)
    assert rows(got) == [(5, "NYC", "B2"), (6, "", "W\nT"), (7, "POM", "F1"), (9, "", "")]
    write_csv(src, "d.csv", "i94mode,cicid,visatype", "1.0,10.0,B2")
    with pytest.raises(StreamingQueryException, match="i94port"):
        clean_arrivals_stream(spark, src, out, chk, fmt="csv")
    assert spark.read.parquet(out).count() == 4


def test_csv_stream_refuses_a_key_of_an_earlier_file(spark, tmp_folder):
    src, out, chk = f"{tmp_folder}/src", f"{tmp_folder}/out", f"{tmp_folder}/chk"
    write_csv(src, "a.csv", "cicid,i94port,i94mode,visatype", "1.0,NYC,1.0,B2")
    clean_arrivals_stream(spark, src, out, chk, fmt="csv")
    write_csv(src, "b.csv", "i94port,cicid,i94mode,visatype", "POM,1.0,1.0,B2")
    with pytest.raises(StreamingQueryException, match="column_name=cicid"):
        clean_arrivals_stream(spark, src, out, chk, fmt="csv")
