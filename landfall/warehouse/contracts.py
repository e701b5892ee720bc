"""Declared shape of the four warehouse tables.

Parquet tables accept NULL in a NOT NULL column, have no primary keys and no
identity columns, so the contracts are enforced by the loads and reported by
the quality checks instead.  Widths count UTF-8 bytes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class TableContract:
    name: str
    columns: tuple[tuple[str, str], ...]  # (name, Spark SQL type) in table order
    required: tuple[str, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)
    key: str | None = None
    # Column whose hash decides in which part of the table a row is stored.
    spread_by: str | None = None

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, _TYPES[t](), True) for c, t in self.columns])

    def conform(self, df: DataFrame) -> DataFrame:
        """The table's columns taken from ``df`` by name, in table order and type.

        Columns the table does not have are ignored; a missing column is an
        error.  Casts are exact (ANSI): a value that does not fit fails.
        """
        missing = [c for c in self.column_names if c not in df.columns]
        if missing:
            raise ValueError(f"{self.name}: input lacks columns {missing}")
        return df.select(*[_cast(F.col(c), t).alias(c) for c, t in self.columns])


_TYPES = {"int": T.IntegerType, "string": T.StringType, "double": T.DoubleType, "bigint": T.LongType}


def _cast(c: Column, t: str) -> Column:
    return c.cast(t)


IMMIGRATION = TableContract(
    name="immigration",
    columns=(("cicid", "int"), ("i94port", "string"), ("visatype", "string")),
    required=("cicid",),
    widths={"i94port": 10, "visatype": 10},
    key="cicid",
    spread_by="cicid",
)
TEMPERATURE = TableContract(
    name="temperature",
    columns=(("city", "string"), ("min_temp", "double"), ("avg_temp", "double"), ("max_temp", "double")),
    required=("city", "min_temp", "avg_temp", "max_temp"),
    widths={"city": 50},
    key="city",
)
AIRPORTCODE = TableContract(
    name="airportcode",
    columns=(("code", "string"), ("city", "string"), ("statename", "string")),
    required=("code",),
    widths={"code": 3, "city": 50, "statename": 50},
    key="code",
)
FACT = TableContract(
    name="fact",
    columns=(("factid", "int"), ("cicid", "int"), ("city", "string"), ("code", "string")),
    required=("cicid", "city", "code"),
    widths={"city": 50, "code": 3},
    key="factid",
    spread_by="cicid",
)

CONTRACTS: dict[str, TableContract] = {c.name: c for c in (IMMIGRATION, TEMPERATURE, AIRPORTCODE, FACT)}
DIMENSIONS = ("immigration", "temperature", "airportcode")
