"""Text expressions: title case, byte widths and placeholder detection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: Column | str) -> Column:
    """Lower-case, then upper-case the first letter of each space-separated word.

    Only spaces separate words, so ``WINSTON-SALEM`` becomes ``Winston-salem``
    and ``MCALLEN`` becomes ``Mcallen``.  Padding is kept.
    """
    return F.initcap(F.lower(_col(c)))


def utf8_bytes(c: Column | str) -> Column:
    """Length of the text in UTF-8 bytes, the unit warehouse widths count in."""
    return F.octet_length(_col(c))


def is_placeholder_value(c: Column | str) -> Column:
    """True when a non-NULL value holds ``NULL``, is empty, or reads as NaN.

    This is the missing-value profile of the raw files: a real NULL is counted
    separately, never here.
    """
    c = _col(c).cast("string")
    # Only text containing "nan" can read as NaN; testing that first avoids a
    # failing number parse (costly) on every ordinary text value.
    could_be_nan = F.lower(c).contains("nan")
    reads_nan = F.when(could_be_nan, F.coalesce(F.isnan(F.trim(c).try_cast("double")), F.lit(False))).otherwise(
        F.lit(False)
    )
    return c.isNotNull() & (c.contains("NULL") | (c == F.lit("")) | reads_nan)


def normalized_city(c: Column | str) -> Column:
    """City text lower-cased and stripped of surrounding spaces and tabs."""
    return F.btrim(F.lower(_col(c)), F.lit(" \t"))
