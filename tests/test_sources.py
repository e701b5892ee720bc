"""Raw readers: CSV as text with NULL and empty kept apart; text as lines."""

import io
import random

import pytest

from landfall.sources.csvsplit import entered_inside, left_open
from landfall.sources import read_csv_text, read_raw_table, read_text_lines


def test_csv_round_trip_keeps_null_empty_quotes_and_breaks(spark, tmp_folder):
    rows = [("a", None, "x,y"), ("", 'q"uote', "line\nbreak"), (None, "", " pad ")]
    df = spark.createDataFrame(rows, "c1 string, c2 string, c3 string")
    (
        df.write.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(f"{tmp_folder}/csv")
    )
    got = read_csv_text(spark, f"{tmp_folder}/csv")
    assert got.columns == ["c1", "c2", "c3"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(rows, key=repr)


def test_text_lines_keep_tabs_and_padding(spark, tmp_folder):
    lines = ["   'ABC'\t=\t'CITY, ST   '", "'X'='Y'", "  "]
    spark.createDataFrame([(v,) for v in lines], "value string").write.text(f"{tmp_folder}/txt")
    assert sorted(r.value for r in read_text_lines(spark, f"{tmp_folder}/txt").collect()) == sorted(lines)


def test_raw_table_rejects_typed_columns(spark, tmp_folder):
    spark.range(3).write.parquet(f"{tmp_folder}/typed.parquet")
    try:
        read_raw_table(spark, f"{tmp_folder}/typed.parquet")
    except TypeError:
        return
    raise AssertionError("a typed column was accepted as raw text")


def test_only_own_scratch_folders_are_removed(spark, tmp_folder):
    import os

    import pytest

    from landfall.sources.scratch import remove_scratch, scratch_path

    spark.range(2).write.parquet(f"{tmp_folder}/kept")
    with pytest.raises(ValueError):
        remove_scratch(spark, f"{tmp_folder}/kept")
    assert os.path.exists(f"{tmp_folder}/kept")
    made = scratch_path(spark, "probe")
    spark.range(2).write.parquet(made)
    remove_scratch(spark, made)
    assert spark.sparkContext.getCheckpointDir() and not os.path.exists(made.replace("file:", ""))


def test_csv_columns_follow_each_files_own_header(spark, tmp_folder):
    # Made up for the test: exports with a row index under a blank header, one with a line break in a field.
    files = {"one.csv": ',a,b\n0,a1,"b\n1"\n', "two.csv": ',b,a\n1,b2,a2\n2,"",\n', "three.csv": ",a,b\n3,a3,b3\n"}
    for name, text in files.items():
        with open(f"{tmp_folder}/{name}", "w") as file:
            file.write(text)
    got = read_csv_text(spark, tmp_folder).select("_c0", "a", "b")
    assert sorted(map(tuple, got.collect())) == [("0", "a1", "b\n1"), ("1", "a2", "b2"), ("2", None, ""), ("3", "a3", "b3")]


@pytest.mark.parametrize("size", ["64b", "700b"])
def test_large_csv_files_are_split_at_record_starts(spark, tmp_folder, size):
    # Made up for the test: every border of a small chunk falls into quotes, doubled quotes or line breaks somewhere.
    drawn = random.Random(size)
    fields = [None, "", "a", 'x"y', '""', "one\ntwo", "\n\n", "a,b", '"\n,"', "é\n" * 40, " pad ", 'in"side', '5" pipe']
    files = {}
    for name in ("one.csv", "two.csv"):
        rows = [[str(number), *[drawn.choice(fields) for _ in range(3)]] for number in range(300)]
        text = io.StringIO()
        text.write("id,a,b,c\n" if name == "one.csv" else 'id,"a",b,c\n')
        for row in rows:
            quoted = ['5" pipe' if value == '5" pipe' else "" if value is None else '"' + value.replace('"', '""') + '"' for value in row]
            text.write(",".join(quoted) + "\n")
        with open(f"{tmp_folder}/{name}", "w", newline="") as file:
            file.write(text.getvalue())
        files[name] = rows
    whole = sorted(map(tuple, read_csv_text(spark, tmp_folder).collect()), key=repr)
    assert whole == sorted((tuple(row) for rows in files.values() for row in rows), key=repr)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    try:
        split = read_csv_text(spark, tmp_folder)
        assert split.rdd.getNumPartitions() > 20
        assert sorted(map(tuple, split.collect()), key=repr) == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_quotes_that_stay_open():
    for line, outside, inside in [
        ("a,b", False, True), ('"a', True, False), ('a","b', True, True), ('"a""', True, False), ('""', False, True),
        ('x"y', False, False), ('"a","b', True, True), ('"a"b,"', True, True), ('""""', False, True), ("", False, True),
    ]:
        assert (left_open(line, False), left_open(line, True)) == (outside, inside), line


def test_chunk_states_follow_the_file(spark):
    drawn = random.Random(5)
    exits = [(f"f{number % 3}", number, drawn.random() < 0.5, drawn.random() < 0.5) for number in range(120)]
    expected, state = set(), {}
    for file, chunk, from_outside, from_inside in exits:
        if state.get(file, False):
            expected.add((file, chunk))
        state[file] = from_inside if state.get(file, False) else from_outside
    frame = spark.createDataFrame(exits, "file string, chunk long, from_outside boolean, from_inside boolean")
    assert {tuple(row) for row in entered_inside(frame).collect()} == expected


def test_text_lines_keep_carriage_returns(spark, tmp_folder):
    with open(f"{tmp_folder}/lines.txt", "w", newline="") as file:
        file.write("'A'\r'B'\n'C'\r\nlast")
    assert sorted(row.value for row in read_text_lines(spark, f"{tmp_folder}/lines.txt").collect()) == ["'A'\r'B'", "'C'\r", "last"]
