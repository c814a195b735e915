"""Physical plans: no Python UDFs or cartesian products, filters and columns pushed to the scan,
and per-deal windows partitioned by more than the deal alone."""

from __future__ import annotations

import pytest

from dealscope import queries as q
from tests.fixtures import GOLDEN, write_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = ["sales_funnel_monthly", "stage_regressions", "deal_current_state", "stage_durations",
           "owner_at_stage_entry", "open_deals_per_owner_month_end", "deal_generations", "deal_overlap",
           "data_quality_report", "time_to_first_call", "cohort_funnel_by_created_month"]


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_udf_and_no_cartesian(spark, data_dir, name):
    text = _plan(getattr(q, name)(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_field_filter_and_columns_reach_the_scan(spark, data_dir):
    df = q.late_owner_assignments(spark, f"{data_dir}/sf0.001")
    text = _plan(df)
    assert "PushedFilters: [IsNotNull(deal_id)]" in text
    assert "new_value" not in text.split("ReadSchema:")[1].split("\n")[0]
    hist = _plan(q.deal_stage_history(spark, f"{data_dir}/sf0.001"))
    assert "EqualTo(changed_field_key,stage_id)" in hist
    assert "BroadcastHashJoin" in hist or "BroadcastExchange" in hist


def test_distinct_count_reads_one_column(spark, data_dir):
    text = _plan(q.distinct_deals_in_changes(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<deal_id:bigint>" in text


def test_per_deal_windows_are_split_by_day(spark, data_dir):
    text = _plan(q.stage_regressions(spark, f"{data_dir}/sf0.001"))
    windows = [line for line in text.split("\n") if "Window [" in line]
    assert windows
    assert any("_bucket" in line for line in windows)


@pytest.mark.parametrize("name, most", [("deal_generations", 4), ("audit_deal_lifecycles", 5), ("deal_work_sessions", 2)])
def test_lifecycle_reports_shuffle_seldom(spark, scratch, name, most):
    plan = _plan(getattr(q, name)(spark, write_tables(spark, scratch, GOLDEN)))
    assert plan.count("Exchange hashpartitioning") <= most
