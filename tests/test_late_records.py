from landfall.plans.arrival_reports import late_arrival_records
from tests.fixtures import arrivals_df
from pyspark.sql import functions as F


def test_late_records_compare_any_day_with_the_first_of_the_file_month(spark, tmp_folder):
    # Day 20485 is 2016-02-01, counted from 1960-01-01.
    days = {
        "A": ("20485.0", "2016.0", "2.0", 0),
        "B": ("20484.0", "2016.0", "2.0", 1),
        "C": ("-199999.0", "2016.0", "2.0", 1),
        "D": ("-200001.0", "2016.0", "2.0", 1),
        "E": ("-2147483648", "2016.0", "2.0", 1),
        "F": ("1.0", "2016000000", "2.0", 0),
        "G": (None, "2016.0", "2.0", 0),
        "H": ("1.0", "2016.0", None, 0),
    }
    raw = arrivals_df(spark, [(f"{n}.0", port, "1.0", "B2") for n, port in enumerate(days)])
    for place, column in enumerate(("arrdate", "i94yr", "i94mon")):
        pairs = [F.lit(x) for port, values in days.items() for x in (port, values[place])]
        raw = raw.withColumn(column, F.create_map(*pairs)[F.col("i94port")])
    raw.write.parquet(f"{tmp_folder}/arrivals.parquet")
    got = {r.i94port: (r.records, r.late_records) for r in late_arrival_records(spark, tmp_folder).collect()}
    assert got == {port: (1, values[3]) for port, values in days.items()}
