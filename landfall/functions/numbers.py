"""Lenient number parsing and exact rounding.

Raw files carry every number as text, often float text such as ``7.0``.  Spark
runs with ANSI mode on, where a plain cast of such text to ``int`` fails and a
``try_cast`` to ``int`` silently gives NULL.  These helpers read the text as a
decimal first, which keeps the lenient results (truncation toward zero, NULL for
anything that is not a number) without raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leaves room for every 32-bit integer in a decimal of 38 digits.
_INT_TEXT_PLACES = 20
# Temperature text carries at most a few fractional digits; 18 keeps headroom.
_READING_PLACES = 18


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _decimal(text: Column, places: int) -> Column:
    """Text as a decimal with at most ``places`` decimals; further ones are cut, where a cast would round."""
    longer = F.regexp_replace(text, rf"^([^eE]*\.\d{{{places}}})\d+$", "$1")
    return F.when(F.length(text) > places, longer).otherwise(text).try_cast(f"decimal(38,{places})")


def lenient_int(c: Column | str) -> Column:
    """Text read as a decimal number and truncated toward zero to a 32-bit int.

    Surrounding spaces are ignored.  Empty, non-numeric or out-of-range text
    gives NULL, so ``'7.0'`` is 7, ``'-3.7'`` is -3 and ``'1e3'`` is 1000.
    """
    text = F.trim(_col(c))
    # Fast path: a double parse is much cheaper than a decimal one and, for a
    # text of at most 15 characters (at most 14 significant digits), truncates
    # to the same integer.  The double parser accepts more than decimals only
    # for NaN, Infinity, hex literals (0x...) and d/f suffixes; requiring a
    # final digit and no x leaves those to the exact decimal path.
    last = F.substring(text, -1, 1)
    plain = (
        (F.length(text) <= 15) & (last >= F.lit("0")) & (last <= F.lit("9"))
        & ~text.contains("x") & ~text.contains("X")
    )
    as_double = text.try_cast("double")
    dec = _decimal(text, _INT_TEXT_PLACES)
    # Truncate first: Spark's decimal-to-int range check looks at the untruncated
    # value and rejects texts such as 2147483647.99999999999.
    exact = F.when(dec >= 0, F.floor(dec)).otherwise(F.ceil(dec)).try_cast("int")
    return F.when(plain & as_double.isNotNull(), as_double.try_cast("int")).otherwise(exact)


def rounded_reading(c: Column | str) -> Column:
    """Text read as a number and rounded to 2 places, half away from zero.

    The rounding is done on the decimal value of the text, so ``'1.005'`` is
    1.01 (a double would give 1.0).  Missing or non-numeric text gives NULL;
    ``'NaN'`` and infinities keep their floating value.
    """
    text = F.trim(_col(c))
    as_double = text.try_cast("double")
    special = F.isnan(as_double) | (F.abs(as_double) == F.lit(float("inf")))
    exact = F.round(_decimal(text, _READING_PLACES), 2).cast("double")
    return F.when(special, as_double).otherwise(exact)


def reading_hundredths(r: Column | str) -> Column:
    """A finite 2-place reading as an exact count of hundredths.

    Readings have at most 20 digits before the point, so 22 digits hold any count.
    NULL for NULL, NaN and infinite readings, which the statistics handle apart.
    """
    r = _col(r)
    finite = ~F.isnan(r) & (F.abs(r) != F.lit(float("inf")))
    return F.when(finite, F.round(r * 100).cast("decimal(23,0)"))


def exact_mean_2dp(
    hundredths_sum: Column | str,
    finite_count: Column | str,
    nan_count: Column | str,
    pos_inf_count: Column | str,
    neg_inf_count: Column | str,
) -> Column:
    """Mean of 2-place readings, rounded half away from zero, computed exactly.

    The sum of integer hundredths and the count give the mean without floating
    error: ``sign(s) * ((2|s| + n) div 2n) / 100``.  NaN wins over everything,
    as do infinities of both signs; one infinity sign gives that infinity.
    NULL when there is no reading at all.
    """
    s, n = _col(hundredths_sum), _col(finite_count)
    nan, pinf, ninf = _col(nan_count), _col(pos_inf_count), _col(neg_inf_count)
    numerator = F.abs(s) * 2 + n
    # numerator minus its remainder is an exact multiple of 2n: integer division.
    quotient = ((numerator - F.pmod(numerator, n * 2)) / (n * 2)).cast("double")
    # Adding zero turns the -0.0 of a tiny negative mean into 0.0.
    mean = (F.signum(s) * quotient) / F.lit(100.0) + F.lit(0.0)
    return (
        F.when((nan > 0) | ((pinf > 0) & (ninf > 0)), F.lit(float("nan")))
        .when(pinf > 0, F.lit(float("inf")))
        .when(ninf > 0, F.lit(float("-inf")))
        .when(n > 0, mean)
    )
