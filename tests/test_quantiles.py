"""Approximate February percentiles stay within the promised rank error."""

import math

from landfall.operators.temperatures import february_us_readings
from landfall.plans.temperature_reports import approx_february_quantiles
from landfall.sources import RawInputs


def test_quantiles_within_rank_tolerance(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {r.city: r for r in approx_february_quantiles(spark, folder).collect()}
    readings = february_us_readings(RawInputs.in_folder(folder).read_city_temperatures(spark))
    by_city: dict[str, list[float]] = {}
    for r in readings.where("average_temperature IS NOT NULL").collect():
        by_city.setdefault(r.city, []).append(r.average_temperature)
    assert set(got) == set(by_city)
    for city, values in by_city.items():
        values.sort()
        n = len(values)
        for q, field in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            exact_rank = max(1, math.ceil(q * n))
            allowed = max(1, 0.01 * n)
            value = getattr(got[city], field)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (city, field, value)
            assert min(abs(r - exact_rank) for r in ranks) <= allowed, (city, field)
