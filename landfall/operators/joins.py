"""Joins of the large arrivals side to small dimensions.

A dimension is broadcast only behind a proven bound on its row count; beyond
the bound the join is a shuffle join, where adaptive execution splits skewed
partitions (one port of entry can carry a large share of all arrivals).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast to every task; a few short text columns per row.
DEFAULT_BROADCAST_ROWS = 1_000_000


def fits_broadcast(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, row_bound: int | None = None) -> bool:
    """Whether ``dim`` provably has at most ``max_rows`` rows.

    ``row_bound`` is an upper bound the caller already knows; otherwise the
    rows are counted, stopping as soon as the bound is exceeded.
    """
    if row_bound is not None and row_bound <= max_rows:
        return True
    return dim.limit(max_rows + 1).count() <= max_rows


def sized(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, row_bound: int | None = None) -> DataFrame:
    """``dim`` marked for broadcast when it fits, else unchanged."""
    return F.broadcast(dim) if fits_broadcast(dim, max_rows, row_bound) else dim


def ports_with_temperature(airportcode: DataFrame, temperature: DataFrame) -> DataFrame:
    """``(code, city)`` for every port row whose city has a temperature row.

    Exact text match; a NULL city matches nothing.  Repeated port rows or
    repeated temperature cities multiply the pairs.
    """
    temps = temperature.select("city")
    return airportcode.select("code", "city").join(temps, "city", "inner").select("code", "city")


def fact_rows(
    immigration: DataFrame,
    airportcode: DataFrame,
    temperature: DataFrame,
    *,
    temperature_keyed: bool = False,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    extra: list[str] | None = None,
) -> DataFrame:
    """Fact rows ``(cicid, city, code)``: arrivals whose port city has temperatures.

    The two dimensions are joined first; the result is keyed by port code and
    joined to the arrivals.  When the temperature table is known to hold one
    row per city (``temperature_keyed``), the pairs can be no more than the port
    rows, which bounds the broadcast without running the temperature work twice.
    ``extra`` names more arrival columns to carry along.
    """
    ports = ports_with_temperature(airportcode, temperature)
    bound = airportcode.limit(max_broadcast_rows + 1).count() if temperature_keyed else None
    side = sized(ports, max_broadcast_rows, bound)
    return immigration.join(side, immigration["i94port"] == side["code"], "inner").select(
        immigration["cicid"], side["city"], side["code"], *[immigration[c] for c in extra or []]
    )


def arrivals_by_port(immigration: DataFrame) -> DataFrame:
    """Air arrivals pre-aggregated per port: ``(i94port, arrivals)``.

    Counting before joining keeps a busy port to one row per task before any
    shuffle, and the later joins touch one row per port instead of per arrival.
    """
    return immigration.groupBy("i94port").agg(F.count(F.lit(1)).alias("arrivals"))
