"""Tests for physical plan properties that affect performance on large tables."""

import io
from contextlib import redirect_stdout

import pytest

from starload.catalog import jobs
from starload.datasets import GENERATOR
from starload.operators.modelling import (
    build_fact,
    conform_to_silver,
    filter_loadable_rows,
)
from starload.sources.landed import Landed

JOBS = jobs()


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@pytest.fixture
def plan(spark, small_dir, configure):
    """Return a function that gets a job's physical plan with automatic broadcast joins disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 1000)
    return lambda name: get_query_plan(JOBS[name](spark, small_dir))


def test_single_plant_query_pushes_down_filter_without_shuffle(plan):
    query_plan = plan("generator_page_for_plant")
    assert query_plan.count("EqualTo(facility_id,730)") == 2
    assert "TakeOrderedAndProject" in query_plan and "partitioning" not in query_plan


def test_single_day_query_pushes_down_filter(spark, small_dir):
    assert "EqualTo(period,2024-10-15)" in get_query_plan(
        JOBS["generator_page_for_day"](spark, small_dir)
    )


def test_large_fact_pagination_uses_top_k_and_filter_pushdown(plan):
    query_plan = plan("generator_page_for_day")
    assert (
        "EqualTo(period,2024-10-15)" in query_plan
        and "TakeOrderedAndProject" in query_plan
    )
    assert "rangepartitioning" not in query_plan


def test_deduplication_uses_partial_aggregation_before_single_shuffle(plan):
    query_plan = plan("build_fact_generator")
    assert query_plan.count("Exchange") == 1 and "partial_max_by" in query_plan
    assert "SortAggregate" not in query_plan and "facility_name" not in query_plan


def test_load_filter_evaluates_period_regex_once(spark, small_dir):
    feed_df = Landed(spark, small_dir).read(GENERATOR.feed)
    query_plan = get_query_plan(
        build_fact(
            filter_loadable_rows(conform_to_silver(feed_df), GENERATOR), GENERATOR
        )
    )
    (filter_line,) = [line for line in query_plan.splitlines() if "+- Filter" in line]
    assert filter_line.count("RLIKE(period") == 1


@pytest.mark.parametrize(
    "name", ["dashboard_report", "largest_daily_swings", "top_plants_by_month"]
)
def test_rankings_apply_window_group_limit_before_shuffle(plan, name):
    limit_lines = [
        line for line in plan(name).splitlines() if "WindowGroupLimit" in line
    ]
    assert any(line.endswith("Partial") for line in limit_lines)


@pytest.mark.parametrize(
    "name",
    [
        "fill_daily_series",
        "fit_seasonal_trend",
        "outlier_readings",
        "reconcile_generators_to_plants",
        "reconcile_plants_to_national",
        "refresh_change_set",
        "reporting_gaps",
        "rolling_outage",
    ],
)
def test_job_uses_single_shuffle(plan, name):
    assert plan(name).count("Exchange") == 1


@pytest.mark.parametrize("name", ["page_sample", "required_fields_audit"])
def test_pages_are_parsed_once_without_python_udfs(plan, name):
    query_plan = plan(name)
    assert "Python" not in query_plan and "Pandas" not in query_plan
    assert query_plan.count(r"\G(") == 1
