"""As-of joins, nearest spellings and presence counts against comparing everything with everything."""

import random

from landfall.functions import rounded_reading
from landfall.operators.latest import with_latest
from landfall.operators.presence import present_by_day
from landfall.operators.sketches import column_profiles, frequent_values
from landfall.operators.spelling import nearest_spellings
from landfall.operators.temperatures import reading_stats


def edits(one, other):
    row = list(range(len(other) + 1))
    for at, letter in enumerate(one, 1):
        before, row[0] = row[0], at
        for place, match in enumerate(other, 1):
            before, row[place] = row[place], min(before + (letter != match), row[place] + 1, row[place - 1] + 1)
    return row[-1]


def test_latest_earlier_row_with_ties_gaps_and_late_histories(spark):
    drawn = random.Random(1)
    history = [(key, since, float(since)) for key, first in (("a", 0), ("b", 50), ("late", 1000)) for since in drawn.sample(range(first, first + 100), 12)]
    rows = [(number, drawn.choice(["a", "a", "a", "b", "late", "none", None]), drawn.choice([None, *range(0, 160)])) for number in range(900)]
    frame = spark.createDataFrame(rows, "id int, key string, at int").repartition(5)
    found = with_latest(frame, spark.createDataFrame(history, "key string, since int, value double"), "key", "at", "since", "value")
    expected = []
    for number, key, at in rows:
        if key in ("a", "b", "late") and at is not None:
            last = max((since for name, since, _ in history if name == key and since <= at), default=None)
            expected.append((number, key, at, last, None if last is None else float(last)))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_nearest_spellings_equal_comparing_all_pairs(spark):
    drawn = random.Random(2)
    cities = ["Élan", "San José", "Ab", "", "B", *("".join(drawn.choice("abc ") for _ in range(drawn.randrange(2, 8))) for _ in range(60))]
    ports = [" ab\t", "elan", "sAN JOSE", "zzzzzz", "", None, *("".join(drawn.choice("abC ") for _ in range(drawn.randrange(2, 8))) for _ in range(40))]
    left = spark.createDataFrame([(port,) for port in [*ports, "elan"]], "port string")
    right = spark.createDataFrame([(city,) for city in cities], "city string")
    expected = set()
    for port in ports:
        if port is not None:
            distances = {city: edits(port.lower().strip(" \t"), city.lower().strip(" \t")) for city in cities}
            least = min(distances.values())
            expected |= {(port, city, least) for city, distance in distances.items() if distance == least <= 2}
    found = nearest_spellings(left, right, "port", "city").collect()
    assert set(map(tuple, found)) == expected and len(found) == len(expected)


def test_presence_equals_counting_each_day(spark):
    drawn = random.Random(3)
    stays = [(drawn.choice("xy"), first, drawn.choice([None, first, first + drawn.randrange(30)])) for first in drawn.choices(range(50), k=200)]
    found = present_by_day(spark.createDataFrame(stays, "port string, first int, last int"), "port", "first", "last").collect()
    days = {(port, first) for port, first, _ in stays} | {(port, last + 1) for port, _, last in stays if last is not None}
    assert {(row.port, row.day) for row in found} == days and len(found) == len(days)
    for row in found:
        assert row.present == sum(port == row.port and first <= row.day and (last is None or last >= row.day) for port, first, last in stays)


def test_huge_readings_have_statistics(spark):
    texts = spark.createDataFrame([("1e17",), ("-1e17",), ("3",), ("1e19",)], "x string")
    readings = texts.select(rounded_reading("x").alias("average_temperature")).selectExpr("'c' as city", "*")
    row = reading_stats(readings, ["city"]).first()
    assert (row.min_temp, row.avg_temp, row.max_temp) == (-1e17, 2500000000000000000.75, 1e19)


def test_profiles_of_deliveries_combine_without_their_rows(spark):
    rows = [(str(number % 7), "99" if number % 3 else None, str(number)) for number in range(9000)] + [("x", "", "1")] * 1000
    profiles = column_profiles(spark.createDataFrame(rows, "day string, state string, `odd name` string"), "day", ["day", "state", "odd name"])
    assert profiles.count() == 24
    found = {(row.column_name, row.value): row for row in frequent_values(profiles, 0.05).collect()}
    assert {(column, value): row.occurrences for (column, value), row in found.items() if column == "state"} == {("state", "99"): 6000, ("state", None): 3000, ("state", ""): 1000}
    assert found["day", "x"].distinct_values == 8 and len([1 for column, _ in found if column == "day"]) == 8
    assert abs(found["odd name", "1"].distinct_values - 9000) < 450 and abs(found["odd name", "1"].occurrences - 1001) <= 10
