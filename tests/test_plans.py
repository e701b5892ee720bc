"""Plan shapes that matter at scale: pruning, pushdown, broadcasts, no Python."""

import contextlib
import io

import pytest

from landfall.plans import arrival_reports as arr
from landfall.plans import fact_reports as fct
from landfall.plans import port_reports as prt
from landfall.plans import quality_reports as qual
from landfall.plans import temperature_reports as tmp
from landfall.plans.model import Dimensions

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def test_fact_join_broadcasts_checked_dimension_and_prunes_arrivals(spark, folder):
    text = plan(Dimensions.from_folder(spark, folder).fact())
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert "ReadSchema: struct<cicid:string,i94port:string,i94mode:string>" in text
    assert "PushedFilters: [IsNotNull(i94mode)]" in text


def test_country_filter_reaches_the_scan(spark, folder):
    text = plan(tmp.city_temperature_stats_table(spark, folder))
    assert "EqualTo(Country,United States)" in text
    # distinct readings, then per-city statistics combined map-side
    assert text.count("Exchange") >= 2 and "partial_min" in text


def test_top_k_never_sorts_everything_in_one_task(spark, folder):
    text = plan(arr.top_ports(spark, folder))
    assert "TakeOrderedAndProject" in text


@pytest.mark.parametrize(
    "query",
    [
        arr.arrivals_per_state, arr.profile_missing_arrivals, tmp.temperature_stats_by_month,
        tmp.approx_february_quantiles, prt.case_only_city_mismatches, fct.fact_dropouts,
        fct.visa_mix_by_city, qual.check_not_null, qual.over_width_values,
    ],
)
def test_reports_run_without_python(spark, folder, query):
    text = plan(query(spark, folder))
    assert not any(node in text for node in PYTHON_NODES)


def test_per_port_counts_are_combined_before_joining(spark, folder):
    text = plan(arr.arrivals_per_state(spark, folder))
    assert "partial_count" in text
