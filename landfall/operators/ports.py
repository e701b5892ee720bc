"""Port-code listing: parsing lines such as ``'ABC' = 'CITY NAME, ST   '``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions import state_name, title_case

# Lines holding either marker stand for retired or merged codes, not ports.
PLACEHOLDER_MARKERS = ("No PORT Code", "Collapsed")


def is_placeholder_line(value: str = "value"):
    cond = F.lit(False)
    for marker in PLACEHOLDER_MARKERS:
        cond = cond | F.col(value).contains(marker)
    return cond


def state_suffix(value: str = "value"):
    """The piece after the first comma of the body, without quotes and spaces."""
    body = F.split(F.get(F.split(F.col(value), "="), 1), ",")
    return F.translate(F.get(body, 1), "' ", "")


def parse_port_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Listing lines to ``(code, city, statename)``, one row per kept line.

    Placeholder lines are dropped.  The code is the text before the first
    ``=`` without quotes, spaces or tabs.  The city is the text up to the first
    comma after it, without quotes and tabs, title-cased and never trimmed.
    The state is the piece after that comma without quotes and spaces; only
    an exact US state postal code gets a state name.
    """
    kept = lines.where(~is_placeholder_line(value))
    sides = F.split(F.col(value), "=")
    body = F.split(F.get(sides, 1), ",")
    state = state_suffix(value)
    return kept.select(
        F.translate(F.get(sides, 0), "' \t", "").alias("code"),
        title_case(F.translate(F.get(body, 0), "'\t", "")).alias("city"),
        state_name(state).alias("statename"),
    )


def placeholder_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """The lines the parser drops, each with the marker that removes it."""
    marker = F.when(F.col(value).contains(PLACEHOLDER_MARKERS[0]), F.lit(PLACEHOLDER_MARKERS[0]))
    for m in PLACEHOLDER_MARKERS[1:]:
        marker = marker.when(F.col(value).contains(m), F.lit(m))
    return lines.where(is_placeholder_line(value)).select(F.col(value).alias("value"), marker.alias("marker"))
