"""Records of large CSV files, read by many tasks although fields may hold line breaks.

Spark splits a text file at line ends, but a line end inside quotes doesn't end a
record.  A first pass works out what each chunk does to the quotes: whichever way
it is entered, inside or outside a quoted field, how is it left?  Put together in
file order, this tells how every chunk is really entered.  A second pass then cuts
each chunk into records, and the few that cross a border are put together again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_WHOLE, _REST, _START = 0, 1, 2
_ROWS_AT_ONCE = 16_384


def left_open(line: str, inside: bool) -> bool:
    """Whether a quoted field is open after a line that was entered ``inside`` one or not.

    A quote opens a field only as its first character; two quotes inside a quoted
    field stand for one.
    """
    if '"' not in line:
        return inside
    at = 0
    while True:
        if not inside:
            if line[at : at + 1] != '"':
                at = line.find(',"', at) + 1
                if not at:
                    return False
            at += 1
        end = line.find('"', at)
        while end >= 0 and line[end + 1 : end + 2] == '"':
            end = line.find('"', end + 2)
        if end < 0:
            return True
        inside, at = False, line.find(",", end) + 1
        if not at:
            return False


def _lines(spark: SparkSession, files: list[str]) -> DataFrame:
    lines = spark.read.option("lineSep", "\n").text(files)
    return lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("chunk"), "value")


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], str]]:
    for batch in batches:
        yield from zip(zip(batch["file"].to_pylist(), batch["chunk"].to_pylist()), batch["value"].to_pylist())


def _exits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every chunk, whether a field is open at its end if it was entered outside or inside one."""
    found: dict[tuple[str, int], tuple[bool, bool]] = {}
    for chunk, line in _chunks(batches):
        outside, inside = found.get(chunk, (False, True))
        if '"' in line or chunk not in found:
            found[chunk] = left_open(line, outside), left_open(line, inside)
    rows = [(*chunk, *exits) for chunk, exits in found.items()]
    names = ["file", "chunk", "from_outside", "from_inside"]
    yield pa.RecordBatch.from_pydict({name: [row[at] for row in rows] for at, name in enumerate(names)}, schema=pa.schema(
        [("file", pa.string()), ("chunk", pa.int64()), ("from_outside", pa.bool_()), ("from_inside", pa.bool_())]))


def entered_inside(exits: DataFrame) -> DataFrame:
    """The chunks (``file``, ``chunk``) that start inside a quoted field.

    A chunk either decides how it is left, keeps the state or turns it.  So the
    state before a chunk is that of the last decision, turned as often as there are
    turns after it.
    """
    before = Window.partitionBy("file").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    turns = F.sum(F.when(F.col("from_outside") & ~F.col("from_inside"), 1).otherwise(0)).over(before)
    counted = exits.withColumn("turns", F.coalesce(turns, F.lit(0)))
    decision = F.when(F.col("from_outside") == F.col("from_inside"), F.struct("from_outside", "turns"))
    last = counted.withColumn("last", F.last(decision, ignorenulls=True).over(before))
    start = F.coalesce(F.col("last.from_outside").cast("int"), F.lit(0))
    inside = (start + F.col("turns") - F.coalesce("last.turns", F.lit(0))) % 2 == 1
    return last.where(inside).select("file", "chunk")


def _cutter(inside: set[tuple[str, int]]):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made: list[tuple[str, int, int, str]] = []
        now, lines, opened, kind, header = None, [], False, _WHOLE, False

        def batch() -> pa.RecordBatch:
            columns = [pa.array([row[at] for row in made], type) for at, type in enumerate((pa.string(), pa.int64(), pa.int32(), pa.string()))]
            made.clear()
            return pa.RecordBatch.from_arrays(columns, names=["file", "chunk", "kind", "record"])

        def settle(ending: int) -> None:
            nonlocal header
            if lines and not header:
                made.append((*now, ending, "\n".join(lines)))
            header = header and not lines
            lines.clear()

        for chunk, line in _chunks(batches):
            if chunk != now:
                settle(_START if kind == _WHOLE else _REST)
                now, opened, header = chunk, chunk in inside, chunk[1] == 0
                kind = _REST if opened else _WHOLE
            lines.append(line)
            opened = left_open(line, opened)
            if not opened:
                settle(kind)
                kind = _WHOLE
                if len(made) >= _ROWS_AT_ONCE:
                    yield batch()
        settle(_START if kind == _WHOLE else _REST)
        yield batch()

    return cut


def csv_records(spark: SparkSession, files: list[str]) -> DataFrame:
    """Every record of the files as text in a column ``record``, headers and empty lines left out.

    Tasks get the list of chunks that start inside a quoted field: at most one short
    entry for each chunk of the input, and hardly any unless most text is quoted.
    """
    found = entered_inside(_lines(spark, files).mapInArrow(_exits, "file string, chunk long, from_outside boolean, from_inside boolean"))
    inside = {(row.file, row.chunk) for row in found.collect()}
    cut = _lines(spark, files).mapInArrow(_cutter(inside), "file string, chunk long, kind int, record string")
    first = Window.partitionBy("file").orderBy("chunk", "kind")
    broken = cut.where(F.col("kind") != _WHOLE).withColumn("number", F.sum(F.when(F.col("kind") == _START, 1).otherwise(0)).over(first))
    parts = F.sort_array(F.collect_list(F.struct("chunk", "kind", "record")))
    # Parts before the first start belong to a header that is longer than a chunk.
    joined = broken.where("number > 0").groupBy("file", "number").agg(F.array_join(F.transform(parts, lambda part: part["record"]), "\n").alias("record"))
    records = cut.where(F.col("kind") == _WHOLE).select("record").unionByName(joined.select("record"))
    plain = F.regexp_replace("record", r"\r$", "")
    return records.select(plain.alias("record")).where("record != ''")
