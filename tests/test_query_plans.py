"""Tests for physical query plans: scans, shuffles and disallowed operators."""

import re

import pytest

from formguide.jobs import JOBS
from formguide.operators.skew import lookup_join
from formguide.plans.inputs import stored_features
from formguide.settings import MAX_BROADCAST_BYTES
from tests.support import LARGE_DATA_CONF, get_physical_plan, session_settings


def test_fixture_search_pushes_down_filters(plan_of):
    [pushed_filters] = re.findall(
        r"PushedFilters: (.*)", plan_of(JOBS["fixture_search"])
    )
    assert (
        "EqualTo(league" in pushed_filters
        and "GreaterThanOrEqual(match_date" in pushed_filters
    )


@pytest.mark.parametrize(
    ("name", "unread"),
    [("snapshot_diff", "notes"), ("holdout_metrics", "home_team")],
)
def test_unused_columns_are_pruned(plan_of, name, unread):
    schemas = re.findall(r"ReadSchema: (.*)", plan_of(JOBS[name]))
    assert schemas and not any(unread in schema for schema in schemas)


def test_ratings_form_and_rest_share_one_sort_without_python_udfs(plan_of):
    plan = plan_of(stored_features)
    assert (
        len(re.findall(r"Arguments: \[team#\d+ ASC NULLS FIRST, match_date", plan)) == 1
    )
    assert not re.search("Python|Arrow|Pandas|SinglePartition", plan)


def test_worst_misses_applies_partial_window_limit_before_shuffle(plan_of):
    assert "row_number(), 10, Partial" in plan_of(JOBS["worst_misses"])


@pytest.mark.parametrize("name", ["draw_margin_sweep"])
@pytest.mark.usefixtures("as_if_large")
def test_large_tables_are_neither_broadcast_nor_cross_joined(plan_of, name):
    assert not re.search("Broadcast|Cartesian", plan_of(JOBS[name]))


@pytest.mark.parametrize("value", ["text", "array(text)", "array(struct(id, text))"])
@pytest.mark.parametrize(("length", "is_broadcast"), [(10, True), (1000, False)])
def test_broadcast_size_estimate_includes_top_level_and_nested_strings(
    spark, value, length, is_broadcast
):
    text_df = spark.range(2).selectExpr("id", f"repeat('x', {length}) AS text")
    with session_settings(spark, LARGE_DATA_CONF | {MAX_BROADCAST_BYTES: "1000"}):
        joined_df = lookup_join(
            spark.range(9), text_df.selectExpr("id", f"{value} AS value"), ["id"]
        )
        assert ("Broadcast" in get_physical_plan(joined_df)) == is_broadcast
