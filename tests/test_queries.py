"""Tests for snapshot queries, with helpers for reference SQL lookup and plan checks."""

import importlib
import inspect
import re

import pytest

from lessontrail.catalog import QUERIES
from tests.support import get_physical_plan

# These queries are tested separately, against bounds or held-out days.
QUERIES_WITHOUT_SQL = {
    "approx_active_users",
    "approx_channel_overlap",
    "approx_heavy_addresses",
    "approx_watch_time_quantiles",
    "compact_event_days",
    "forecast_channel_users",
    "learner_segments",
    "predict_churn",
    "predict_order",
    "recommend_videos",
    "score_abnormal_users",
}
QUERIES_WITH_SQL = [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]


def get_reference_sql(query_name):
    package = inspect.getmodule(QUERIES[query_name]).__package__
    return getattr(importlib.import_module(f"{package}.sql"), query_name.upper())


def assert_plans_scale(result_df, written_plans):
    for plan in [*written_plans, get_physical_plan(result_df)]:
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan
        ), plan


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
def test_queries_without_sql_handle_edge_case_snapshot(
    spark, awkward, written_plans, name
):
    result_df = QUERIES[name](spark, awkward)
    assert_plans_scale(result_df, written_plans)
    assert result_df.collect()


@pytest.mark.parametrize("name", QUERIES)
def test_empty_snapshot(spark, empty, name):
    assert QUERIES[name](spark, empty).collect() == (
        [(0, 0)] if name == "study_feedback" else []
    )
