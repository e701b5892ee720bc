"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from landfall.functions.numbers import (
    exact_mean_2dp,
    lenient_int,
    reading_hundredths,
    rounded_reading,
)
from landfall.functions.text import (
    is_placeholder_value,
    normalized_city,
    title_case,
    utf8_bytes,
)
from landfall.functions.states import STATE_NAMES, state_name

__all__ = [
    "STATE_NAMES",
    "exact_mean_2dp",
    "is_placeholder_value",
    "lenient_int",
    "normalized_city",
    "reading_hundredths",
    "rounded_reading",
    "state_name",
    "title_case",
    "utf8_bytes",
]
